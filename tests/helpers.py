import datetime as dt
import math

import duckdb

TABLES = (
    "produccion",
    "extracto_pozos",
    "solicitudes_pronostico",
    "predicciones_holdout",
    "calibracion_intervalos",
    "metricas_publicadas",
)

TRAINING_SCHEMA = (
    "anio int, mes int, idpozo string, prod_pet double, iny_agua double, iny_gas double, tef double, "
    "tipoextraccion string, tipoestado string, tipopozo string, provincia string, cuenca string"
)


def training_row(idpozo, anio, mes, prod_pet, **kw):
    row = {
        "anio": anio,
        "mes": mes,
        "idpozo": idpozo,
        "prod_pet": prod_pet,
        "iny_agua": 0.0,
        "iny_gas": 0.0,
        "tef": 30.0,
        "tipoextraccion": "BM",
        "tipoestado": "activo",
        "tipopozo": "petrolifero",
        "provincia": "Neuquén",
        "cuenca": "Neuquina",
    }
    row.update(kw)
    return tuple(row[k] for k in [c.split()[0] for c in TRAINING_SCHEMA.split(", ")])


def months(start: dt.date, n: int):
    out, y, m = [], start.year, start.month
    for _ in range(n):
        out.append(dt.date(y, m, 1))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, list):
        return tuple(v)
    if isinstance(v, dt.datetime):
        return v.date()
    return v


def _sort_key(row):
    return tuple((x is None, str(x)) for x in row)


def close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=1e-6, abs_tol=1e-6)
    return a == b


def assert_same_rows(spark_rows, duck_rows, ordered=False):
    a = [tuple(_norm(v) for v in r) for r in spark_rows]
    b = [tuple(_norm(v) for v in r) for r in duck_rows]
    assert len(a) == len(b), f"{len(a)} rows != {len(b)} rows"
    if not ordered:
        a.sort(key=_sort_key)
        b.sort(key=_sort_key)
    for ra, rb in zip(a, b):
        assert len(ra) == len(rb)
        assert all(close(x, y) for x, y in zip(ra, rb)), f"{ra} != {rb}"
