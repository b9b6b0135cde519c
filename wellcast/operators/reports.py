"""The production reports: twenty aggregate queries and eight views.

Each function takes the raw production table and returns a small result.
Repeated and revised rows all count, sums skip NULL (NULL when a group has no
value), and a NULL key forms its own group.  Every aggregation is a partial
(map-side) hash aggregate followed by one shuffle of the partial results, so
a company holding a third of the rows costs no more than any other.

The ``*_SQL`` constants state each result in DuckDB SQL over the same tables;
the tests compare the two.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OIL, GAS, WATER = "prod_pet", "prod_gas", "prod_agua"


def _sum(c: str, alias: str) -> Column:
    return F.sum(c).alias(alias)


def _avg(c: str, alias: str) -> Column:
    return F.avg(c).alias(alias)


def _wells() -> Column:
    return F.count_distinct("idpozo").alias("cantidad_pozos")


def _ranked(
    df: DataFrame, order: Sequence[Column], k: int = 10, position: str = "posicion"
) -> DataFrame:
    """First ``k`` rows by ``order``, numbered 1..k.

    ``orderBy().limit()`` runs as a distributed top-k (each task keeps its own
    best k); only those k rows are numbered.
    """
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias(position), *df.columns)


def total_oil(prod: DataFrame) -> DataFrame:
    return prod.agg(_sum(OIL, "produccion_total_petroleo"))


def total_gas(prod: DataFrame) -> DataFrame:
    return prod.agg(_sum(GAS, "produccion_total_gas"))


def total_water(prod: DataFrame) -> DataFrame:
    return prod.agg(_sum(WATER, "produccion_total_agua"))


def oil_by_year(prod: DataFrame) -> DataFrame:
    return (
        prod.groupBy("anio")
        .agg(_sum(OIL, "produccion_petroleo"))
        .orderBy(F.col("anio").asc_nulls_first())
    )


def gas_by_year(prod: DataFrame) -> DataFrame:
    return (
        prod.groupBy("anio")
        .agg(_sum(GAS, "produccion_gas"))
        .orderBy(F.col("anio").asc_nulls_first())
    )


def _by_key_desc(prod: DataFrame, key: str, aggs: Sequence[Column], by: str) -> DataFrame:
    return (
        prod.groupBy(key)
        .agg(*aggs)
        .orderBy(F.col(by).desc_nulls_last(), F.col(key).asc_nulls_first())
    )


def oil_by_province(prod: DataFrame) -> DataFrame:
    return _by_key_desc(prod, "provincia", [_sum(OIL, "produccion_petroleo")], "produccion_petroleo")


def oil_by_basin(prod: DataFrame) -> DataFrame:
    return _by_key_desc(prod, "cuenca", [_sum(OIL, "produccion_petroleo")], "produccion_petroleo")


def gas_by_basin(prod: DataFrame) -> DataFrame:
    return _by_key_desc(prod, "cuenca", [_sum(GAS, "produccion_gas")], "produccion_gas")


def _oil_gas_by(prod: DataFrame, key: str) -> DataFrame:
    return _by_key_desc(
        prod,
        key,
        [_sum(OIL, "produccion_petroleo"), _sum(GAS, "produccion_gas")],
        "produccion_petroleo",
    )


def by_extraction_type(prod: DataFrame) -> DataFrame:
    return _oil_gas_by(prod, "tipoextraccion")


def by_well_type(prod: DataFrame) -> DataFrame:
    return _oil_gas_by(prod, "tipopozo")


def by_resource_type(prod: DataFrame) -> DataFrame:
    return _oil_gas_by(prod, "tipo_de_recurso")


def by_formation(prod: DataFrame) -> DataFrame:
    return _oil_gas_by(prod.where(F.col("formacion").isNotNull()), "formacion")


def top_companies(prod: DataFrame, k: int = 10) -> DataFrame:
    agg = prod.groupBy("empresa").agg(_sum(OIL, "produccion_petroleo"))
    return _ranked(
        agg,
        [F.col("produccion_petroleo").desc_nulls_last(), F.col("empresa").asc_nulls_first()],
        k,
    )


def top_wells(prod: DataFrame, k: int = 10) -> DataFrame:
    keys = ["idpozo", "provincia", "cuenca"]
    agg = prod.groupBy(*keys).agg(_sum(OIL, "produccion_petroleo"))
    return _ranked(
        agg,
        [F.col("produccion_petroleo").desc_nulls_last()]
        + [F.col(k_).asc_nulls_first() for k_ in keys],
        k,
    )


def monthly_trend(prod: DataFrame) -> DataFrame:
    return (
        prod.groupBy("anio", "mes")
        .agg(
            _sum(OIL, "produccion_petroleo"),
            _sum(GAS, "produccion_gas"),
            _sum(WATER, "produccion_agua"),
        )
        .orderBy(F.col("anio").asc_nulls_first(), F.col("mes").asc_nulls_first())
    )


def avg_by_well(prod: DataFrame) -> DataFrame:
    return _by_key_desc(
        prod, "idpozo", [_avg(OIL, "promedio_petroleo"), _avg(GAS, "promedio_gas")], "promedio_petroleo"
    )


def deepest_wells(prod: DataFrame, k: int = 10) -> DataFrame:
    agg = (
        prod.where(F.col("profundidad").isNotNull())
        .groupBy("idpozo")
        .agg(_avg("profundidad", "profundidad_promedio"))
    )
    return _ranked(
        agg,
        [F.col("profundidad_promedio").desc_nulls_last(), F.col("idpozo").asc_nulls_first()],
        k,
    )


def injection_totals(prod: DataFrame) -> DataFrame:
    return prod.agg(
        _sum("iny_agua", "inyeccion_agua"),
        _sum("iny_gas", "inyeccion_gas"),
        _sum("iny_co2", "inyeccion_co2"),
        _sum("iny_otro", "inyeccion_otro"),
    )


def avg_by_province(prod: DataFrame) -> DataFrame:
    return _by_key_desc(
        prod, "provincia", [_avg(OIL, "promedio_petroleo"), _avg(GAS, "promedio_gas")], "promedio_petroleo"
    )


def wells_by_province(prod: DataFrame) -> DataFrame:
    return _by_key_desc(prod, "provincia", [_wells()], "cantidad_pozos")


# ---- views -----------------------------------------------------------------


def vw_produccion_mensual(prod: DataFrame) -> DataFrame:
    return prod.groupBy("anio", "mes").agg(
        _sum(OIL, "produccion_petroleo"),
        _sum(GAS, "produccion_gas"),
        _sum(WATER, "produccion_agua"),
        _sum("iny_agua", "inyeccion_agua"),
        _sum("iny_gas", "inyeccion_gas"),
    )


def vw_produccion_provincia(prod: DataFrame) -> DataFrame:
    return prod.groupBy("provincia").agg(
        _wells(),
        _sum(OIL, "produccion_petroleo"),
        _sum(GAS, "produccion_gas"),
        _sum(WATER, "produccion_agua"),
        _avg(OIL, "promedio_petroleo"),
        _avg(GAS, "promedio_gas"),
    )


def vw_produccion_cuenca(prod: DataFrame) -> DataFrame:
    return prod.groupBy("cuenca").agg(
        _wells(),
        _sum(OIL, "produccion_petroleo"),
        _sum(GAS, "produccion_gas"),
        _sum(WATER, "produccion_agua"),
    )


def vw_produccion_empresa(prod: DataFrame) -> DataFrame:
    return prod.groupBy("empresa").agg(
        _wells(),
        _sum(OIL, "produccion_petroleo"),
        _sum(GAS, "produccion_gas"),
        _avg(OIL, "promedio_petroleo"),
        _avg(GAS, "promedio_gas"),
    )


def vw_tipo_extraccion(prod: DataFrame) -> DataFrame:
    return prod.groupBy("tipoextraccion").agg(
        _wells(), _sum(OIL, "produccion_petroleo"), _sum(GAS, "produccion_gas")
    )


def vw_tipo_recurso(prod: DataFrame) -> DataFrame:
    return prod.groupBy("tipo_de_recurso").agg(
        _wells(), _sum(OIL, "produccion_petroleo"), _sum(GAS, "produccion_gas")
    )


def vw_produccion_pozo(prod: DataFrame) -> DataFrame:
    return prod.groupBy(
        "idpozo", "provincia", "cuenca", "empresa", "tipopozo", "tipoextraccion"
    ).agg(
        F.max("profundidad").alias("profundidad"),
        _sum(OIL, "produccion_petroleo"),
        _sum(GAS, "produccion_gas"),
        _avg("tef", "tef_promedio"),
    )


def vw_calidad_datos_mensual(prod: DataFrame) -> DataFrame:
    """Data-quality counters per (anio, mes).

    ``posibles_duplicados_pozo_mes`` is rows minus distinct (well, year,
    month) keys, a NULL well counting as one key; a NULL year or month makes
    the key NULL, so every row of such a group counts.  Rows are first
    reduced per month and well, which makes each distinct count a plain one.
    """
    wells = prod.groupBy("anio", "mes", "idpozo").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(F.col(OIL).isNull()).alias("_missing"),
        F.count_if(F.col(OIL) < 0).alias("_negative"),
        F.count_if((F.col("tef") < 0) | (F.col("tef") > 31)).alias("_days"),
    )
    blank = F.col("idpozo").isNull() | (F.trim("idpozo") == "")
    keyed = F.col("anio").isNotNull() & F.col("mes").isNotNull()
    no_well = F.coalesce("idpozo", F.lit("<NULL>")) == "<NULL>"  # an id spelled so shares the key of missing ones
    keys = F.count_if(keyed & ~no_well) + F.max((keyed & no_well).cast("int"))
    return wells.groupBy("anio", "mes").agg(
        F.sum("_rows").alias("cantidad_registros"),
        F.count("idpozo").alias("cantidad_pozos"),
        F.sum(F.when(blank, F.col("_rows")).otherwise(0)).alias("idpozo_faltante"),
        F.sum("_missing").alias("produccion_faltante"),
        F.sum("_negative").alias("produccion_negativa"),
        F.sum("_days").alias("tef_fuera_de_rango"),
        (F.sum("_rows") - keys).alias("posibles_duplicados_pozo_mes"),
    )


VIEWS = {
    "vw_produccion_mensual": vw_produccion_mensual,
    "vw_produccion_provincia": vw_produccion_provincia,
    "vw_produccion_cuenca": vw_produccion_cuenca,
    "vw_produccion_empresa": vw_produccion_empresa,
    "vw_tipo_extraccion": vw_tipo_extraccion,
    "vw_tipo_recurso": vw_tipo_recurso,
    "vw_produccion_pozo": vw_produccion_pozo,
    "vw_calidad_datos_mensual": vw_calidad_datos_mensual,
}


def publish_views(prod: DataFrame) -> list[str]:
    """Register the eight report views as temporary views over ``prod``."""
    for name, build in VIEWS.items():
        build(prod).createOrReplaceTempView(name)
    return list(VIEWS)


# ---- reference SQL (DuckDB) ------------------------------------------------

TOTAL_OIL_SQL = "SELECT SUM(prod_pet) AS produccion_total_petroleo FROM produccion"
TOTAL_GAS_SQL = "SELECT SUM(prod_gas) AS produccion_total_gas FROM produccion"
TOTAL_WATER_SQL = "SELECT SUM(prod_agua) AS produccion_total_agua FROM produccion"
OIL_BY_YEAR_SQL = """
SELECT anio, SUM(prod_pet) AS produccion_petroleo FROM produccion
GROUP BY anio ORDER BY anio NULLS FIRST"""
GAS_BY_YEAR_SQL = """
SELECT anio, SUM(prod_gas) AS produccion_gas FROM produccion
GROUP BY anio ORDER BY anio NULLS FIRST"""
OIL_BY_PROVINCE_SQL = """
SELECT provincia, SUM(prod_pet) AS produccion_petroleo FROM produccion
GROUP BY provincia ORDER BY produccion_petroleo DESC NULLS LAST, provincia NULLS FIRST"""
OIL_BY_BASIN_SQL = """
SELECT cuenca, SUM(prod_pet) AS produccion_petroleo FROM produccion
GROUP BY cuenca ORDER BY produccion_petroleo DESC NULLS LAST, cuenca NULLS FIRST"""
GAS_BY_BASIN_SQL = """
SELECT cuenca, SUM(prod_gas) AS produccion_gas FROM produccion
GROUP BY cuenca ORDER BY produccion_gas DESC NULLS LAST, cuenca NULLS FIRST"""
TOP_COMPANIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY produccion_petroleo DESC NULLS LAST, empresa NULLS FIRST) AS INTEGER) AS posicion,
       empresa, produccion_petroleo
FROM (SELECT empresa, SUM(prod_pet) AS produccion_petroleo FROM produccion GROUP BY empresa)
ORDER BY posicion LIMIT 10"""
TOP_WELLS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY produccion_petroleo DESC NULLS LAST, idpozo NULLS FIRST,
                               provincia NULLS FIRST, cuenca NULLS FIRST) AS INTEGER) AS posicion,
       idpozo, provincia, cuenca, produccion_petroleo
FROM (SELECT idpozo, provincia, cuenca, SUM(prod_pet) AS produccion_petroleo
      FROM produccion GROUP BY idpozo, provincia, cuenca)
ORDER BY posicion LIMIT 10"""


def _oil_gas_sql(key: str, where: str = "") -> str:
    return f"""
SELECT {key}, SUM(prod_pet) AS produccion_petroleo, SUM(prod_gas) AS produccion_gas
FROM produccion {where} GROUP BY {key}
ORDER BY produccion_petroleo DESC NULLS LAST, {key} NULLS FIRST"""


BY_EXTRACTION_TYPE_SQL = _oil_gas_sql("tipoextraccion")
BY_WELL_TYPE_SQL = _oil_gas_sql("tipopozo")
BY_RESOURCE_TYPE_SQL = _oil_gas_sql("tipo_de_recurso")
BY_FORMATION_SQL = _oil_gas_sql("formacion", "WHERE formacion IS NOT NULL")
MONTHLY_TREND_SQL = """
SELECT anio, mes, SUM(prod_pet) AS produccion_petroleo, SUM(prod_gas) AS produccion_gas,
       SUM(prod_agua) AS produccion_agua
FROM produccion GROUP BY anio, mes ORDER BY anio NULLS FIRST, mes NULLS FIRST"""
AVG_BY_WELL_SQL = """
SELECT idpozo, AVG(prod_pet) AS promedio_petroleo, AVG(prod_gas) AS promedio_gas
FROM produccion GROUP BY idpozo ORDER BY promedio_petroleo DESC NULLS LAST, idpozo NULLS FIRST"""
DEEPEST_WELLS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY profundidad_promedio DESC NULLS LAST, idpozo NULLS FIRST) AS INTEGER) AS posicion,
       idpozo, profundidad_promedio
FROM (SELECT idpozo, AVG(profundidad) AS profundidad_promedio FROM produccion
      WHERE profundidad IS NOT NULL GROUP BY idpozo)
ORDER BY posicion LIMIT 10"""
INJECTION_TOTALS_SQL = """
SELECT SUM(iny_agua) AS inyeccion_agua, SUM(iny_gas) AS inyeccion_gas,
       SUM(iny_co2) AS inyeccion_co2, SUM(iny_otro) AS inyeccion_otro FROM produccion"""
AVG_BY_PROVINCE_SQL = """
SELECT provincia, AVG(prod_pet) AS promedio_petroleo, AVG(prod_gas) AS promedio_gas
FROM produccion GROUP BY provincia ORDER BY promedio_petroleo DESC NULLS LAST, provincia NULLS FIRST"""
WELLS_BY_PROVINCE_SQL = """
SELECT provincia, COUNT(DISTINCT idpozo) AS cantidad_pozos FROM produccion
GROUP BY provincia ORDER BY cantidad_pozos DESC, provincia NULLS FIRST"""

VW_PRODUCCION_MENSUAL_SQL = """
SELECT anio, mes, SUM(prod_pet) AS produccion_petroleo, SUM(prod_gas) AS produccion_gas,
       SUM(prod_agua) AS produccion_agua, SUM(iny_agua) AS inyeccion_agua, SUM(iny_gas) AS inyeccion_gas
FROM produccion GROUP BY anio, mes"""
VW_PRODUCCION_PROVINCIA_SQL = """
SELECT provincia, COUNT(DISTINCT idpozo) AS cantidad_pozos, SUM(prod_pet) AS produccion_petroleo,
       SUM(prod_gas) AS produccion_gas, SUM(prod_agua) AS produccion_agua,
       AVG(prod_pet) AS promedio_petroleo, AVG(prod_gas) AS promedio_gas
FROM produccion GROUP BY provincia"""
VW_PRODUCCION_CUENCA_SQL = """
SELECT cuenca, COUNT(DISTINCT idpozo) AS cantidad_pozos, SUM(prod_pet) AS produccion_petroleo,
       SUM(prod_gas) AS produccion_gas, SUM(prod_agua) AS produccion_agua
FROM produccion GROUP BY cuenca"""
VW_PRODUCCION_EMPRESA_SQL = """
SELECT empresa, COUNT(DISTINCT idpozo) AS cantidad_pozos, SUM(prod_pet) AS produccion_petroleo,
       SUM(prod_gas) AS produccion_gas, AVG(prod_pet) AS promedio_petroleo, AVG(prod_gas) AS promedio_gas
FROM produccion GROUP BY empresa"""
VW_TIPO_EXTRACCION_SQL = """
SELECT tipoextraccion, COUNT(DISTINCT idpozo) AS cantidad_pozos, SUM(prod_pet) AS produccion_petroleo,
       SUM(prod_gas) AS produccion_gas
FROM produccion GROUP BY tipoextraccion"""
VW_TIPO_RECURSO_SQL = """
SELECT tipo_de_recurso, COUNT(DISTINCT idpozo) AS cantidad_pozos, SUM(prod_pet) AS produccion_petroleo,
       SUM(prod_gas) AS produccion_gas
FROM produccion GROUP BY tipo_de_recurso"""
VW_PRODUCCION_POZO_SQL = """
SELECT idpozo, provincia, cuenca, empresa, tipopozo, tipoextraccion,
       MAX(profundidad) AS profundidad, SUM(prod_pet) AS produccion_petroleo,
       SUM(prod_gas) AS produccion_gas, AVG(tef) AS tef_promedio
FROM produccion GROUP BY idpozo, provincia, cuenca, empresa, tipopozo, tipoextraccion"""
VW_CALIDAD_DATOS_MENSUAL_SQL = """
SELECT anio, mes,
       COUNT(*) AS cantidad_registros,
       COUNT(DISTINCT idpozo) AS cantidad_pozos,
       COUNT(*) FILTER (WHERE idpozo IS NULL OR trim(idpozo, ' ') = '') AS idpozo_faltante,
       COUNT(*) FILTER (WHERE prod_pet IS NULL) AS produccion_faltante,
       COUNT(*) FILTER (WHERE prod_pet < 0) AS produccion_negativa,
       COUNT(*) FILTER (WHERE tef < 0 OR tef > 31) AS tef_fuera_de_rango,
       COUNT(*) - COUNT(DISTINCT CASE WHEN anio IS NOT NULL AND mes IS NOT NULL
                                      THEN coalesce(idpozo, '<NULL>') || '|' || anio || '|' || mes END)
         AS posibles_duplicados_pozo_mes
FROM produccion GROUP BY anio, mes"""
