"""Loader, fingerprint, bundle, stream and training job, on rows built here."""

import datetime as dt
import json
import tempfile

import pytest
from pyspark.sql import functions as F

from wellcast.operators import panel
from wellcast.sources.fingerprint import fingerprint
from wellcast.sources.tables import PRODUCTION_COLUMNS


def _production_row(**kw):
    row = {c: None for c, _ in PRODUCTION_COLUMNS}
    row.update(idempresa="E1", empresa="Empresa Uno", sigla="EU", fecha_data=dt.date(2024, 6, 1))
    row.update(kw)
    return tuple(row[c] for c, _ in PRODUCTION_COLUMNS)


def test_fingerprint_ignores_order_and_sees_changes(spark):
    rows = [(i, f"w{i % 3}", float(i) / 3) for i in range(200)] + [(1, "", None), (1, None, None)]
    df = spark.createDataFrame(rows, "a int, b string, c double")
    base = fingerprint(df).first()
    shuffled = fingerprint(df.repartition(5).orderBy(F.rand(3))).first()
    assert base == shuffled and len(base.huella) == 64 and base.registros == 202
    changed = fingerprint(df.withColumn("c", F.when(F.col("a") == 5, 0.0).otherwise(F.col("c")))).first()
    assert changed.huella != base.huella
    empty_vs_null = fingerprint(df.withColumn("b", F.coalesce("b", F.lit("")))).first()
    assert empty_vs_null.huella != base.huella
    doubled = fingerprint(df.unionByName(df.limit(1))).first()
    assert doubled.huella != base.huella
    shifted_a = spark.createDataFrame([("ab", "c"), (None, "")], "x string, y string")
    shifted_b = spark.createDataFrame([("a", "bc"), ("", None)], "x string, y string")
    assert fingerprint(shifted_a).first().huella != fingerprint(shifted_b).first().huella


def test_positional_lag_matches_brute_force(spark):
    rows = [
        ("A", 2024, 1, 5.0), ("A", 2024, 1, None), ("A", 2024, 1, 3.0), ("A", 2024, 4, 7.0),
        ("A", 2023, 12, None), ("B", 2024, 2, 1.0), ("B", 2024, 2, 1.0), ("B", 2025, 1, 2.0),
        (None, 2024, 1, 9.0), ("", 2024, 1, 4.0), ("", 2024, 2, 6.0),
    ]
    df = spark.createDataFrame(rows, "idpozo string, anio int, mes int, prod_pet double")
    got = sorted(
        ((r.idpozo, r.anio, r.mes, r.prod_pet, r.prod_pet_lag1) for r in panel.positional_lag_panel(df).collect()),
        key=str,
    )
    expected = []
    for well in {r[0] for r in rows if r[0] is not None}:
        seq = sorted(
            [r for r in rows if r[0] == well],
            key=lambda r: (r[1], r[2], r[3] is not None, r[3] if r[3] is not None else 0),
        )
        prev = None
        for i, r in enumerate(seq):
            expected.append((*r, prev if i else None))
            prev = r[3]
    assert got == sorted(expected, key=str)


def _requests(spark, n):
    body = {
        "mes": 3, "iny_agua_lag1": 0, "iny_gas_lag1": 0, "tef_lag1": 30, "tipoextraccion": "BM",
        "tipoestado": "activo", "tipopozo": "petrolifero", "provincia": "Neuquén", "cuenca": "Neuquina",
    }
    rows = []
    for i in range(n):
        b = json.dumps({**body, "prod_pet_lag1": float(i)}) if i % 5 else '{"mes": 5, "prod_pet_lag1": '
        rows.append((i, None, dt.datetime(2025, 1, 1, 0, i % 60), f"P{i}", b))
    return spark.createDataFrame(
        rows, "solicitud_id long, lote_id long, recibido_en timestamp, idpozo string, cuerpo string"
    )
