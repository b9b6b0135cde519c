"""Profiling of the raw production table.

Per-column statistics are computed in one pass over the table (one
aggregate with an expression per column) and then unpivoted, instead of one
job per column.  Exact quantiles use the bracketed rank selection of
``wellcast.functions.order_stats``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wellcast.functions.columns import row_hash
from wellcast.functions.order_stats import interpolated_quantiles

MEASURES = ("prod_pet", "prod_gas", "prod_agua", "iny_agua", "iny_gas", "iny_co2")
QUARTILES = (0.25, 0.5, 0.75)


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column: position, Spark type name, non-null count, total rows."""
    aggs = [F.count(F.col(f"`{c}`")).alias(f"c{i}") for i, c in enumerate(df.columns)]
    counts = df.agg(F.count(F.lit(1)).alias("registros"), *aggs)
    entries = [
        F.struct(
            F.lit(c).alias("columna"),
            F.lit(i + 1).alias("posicion"),
            F.lit(df.schema[c].dataType.simpleString()).alias("tipo"),
            F.col(f"c{i}").cast("long").alias("no_nulos"),
        )
        for i, c in enumerate(df.columns)
    ]
    return counts.select(F.explode(F.array(*entries)).alias("e"), "registros").select(
        "e.columna", "e.posicion", "e.tipo", "e.no_nulos", F.col("registros").cast("long")
    )


def null_counts(df: DataFrame) -> DataFrame:
    """Missing values per column, most first, ties by column position."""
    aggs = [F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c in enumerate(df.columns)]
    entries = [
        F.struct(F.lit(c).alias("columna"), F.lit(i).alias("pos"), F.col(f"n{i}").alias("nulos"))
        for i, c in enumerate(df.columns)
    ]
    return (
        df.agg(*aggs)
        .select(F.explode(F.array(*entries)).alias("e"))
        .select("e.columna", F.col("e.nulos").cast("long").alias("nulos"), "e.pos")
        .orderBy(F.col("nulos").desc(), "pos")
        .drop("pos")
    )


def duplicate_row_count(df: DataFrame) -> DataFrame:
    """Rows minus distinct rows over every column (NULL equals NULL).

    Rows are grouped by a 160-bit digest (two independent 64-bit xxHash
    values and a 32-bit Murmur3 hash of every column with its NULL flag)
    rather than by the columns themselves, so the shuffle carries a short
    key instead of long free-text notes; a collision is vanishingly
    unlikely even for billions of rows.
    """
    cols = list(df.columns)
    keyed = df.select(
        row_hash(cols, 1).alias("h1"),
        row_hash(cols, 2).alias("h2"),
        row_hash(cols, 3, murmur=True).alias("h3"),
    )
    per_row = keyed.groupBy("h1", "h2", "h3").agg(F.count(F.lit(1)).alias("c"))
    return per_row.agg(
        F.coalesce(F.sum(F.col("c") - 1), F.lit(0)).cast("long").alias("duplicados")
    )


def numeric_summary(df: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max per measure."""
    long = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("medida"), F.col(m).cast("double").alias("v")) for m in measures])
        ).alias("e")
    ).select("e.medida", "e.v")
    v = F.col("_v")
    moments = [
        F.avg(v).alias("media"),
        F.stddev_samp(v).alias("desvio"),
    ]
    stats = interpolated_quantiles(long, ["medida"], "v", QUARTILES, extra=moments)
    spark = df.sparkSession
    rows = []
    for m in measures:
        st = stats.get((m,), {})
        n = st.get("n", 0)
        rows.append(
            (
                m,
                int(n),
                st.get("media"),
                st.get("desvio"),
                st.get("min") if n else None,
                *[st.get(q) if n else None for q in QUARTILES],
                st.get("max") if n else None,
            )
        )
    return spark.createDataFrame(
        rows,
        "medida string, conteo long, media double, desvio double, minimo double, "
        "p25 double, p50 double, p75 double, maximo double",
    )


def cardinalities(df: DataFrame) -> DataFrame:
    return df.agg(
        F.count_distinct("idpozo").alias("pozos"),
        F.count_distinct("empresa").alias("empresas"),
        F.count_distinct("provincia").alias("provincias"),
        F.count_distinct("cuenca").alias("cuencas"),
    )


def observed_months(df: DataFrame) -> DataFrame:
    return (
        df.groupBy("mes")
        .agg(F.count(F.lit(1)).alias("registros"))
        .orderBy(F.col("mes").asc_nulls_first())
    )


def top_provinces(df: DataFrame, k: int = 10) -> DataFrame:
    """Top provinces by oil; rows without a province dropped, NULL oil as 0."""
    agg = (
        df.where(F.col("provincia").isNotNull())
        .groupBy("provincia")
        .agg(F.coalesce(F.sum("prod_pet"), F.lit(0.0)).alias("produccion_petroleo"))
    )
    order = [F.col("produccion_petroleo").desc(), F.col("provincia").asc()]
    top = agg.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("posicion"),
        "provincia",
        "produccion_petroleo",
    )


def oil_by_calendar_month(df: DataFrame) -> DataFrame:
    return (
        df.where(F.col("mes").isNotNull())
        .groupBy("mes")
        .agg(F.coalesce(F.sum("prod_pet"), F.lit(0.0)).alias("produccion_petroleo"))
        .orderBy("mes")
    )


def producing(df: DataFrame, target: str = "prod_pet") -> DataFrame:
    """Rows with positive production (NULL and zero excluded)."""
    return df.where(F.col(target) > 0)


def rows_by_calendar_month(df: DataFrame) -> DataFrame:
    return (
        producing(df)
        .where(F.col("mes").isNotNull())
        .groupBy("mes")
        .agg(F.count(F.lit(1)).alias("registros"))
        .orderBy("mes")
    )


def well_history(df: DataFrame) -> DataFrame:
    return (
        producing(df)
        .where(F.col("idpozo").isNotNull())
        .groupBy("idpozo")
        .agg(
            F.count(F.lit(1)).alias("registros"),
            F.avg("prod_pet").alias("produccion_media"),
            F.max("prod_pet").alias("produccion_max"),
        )
    )


def history_length_summary(df: DataFrame) -> DataFrame:
    """Number of producing wells and the distribution of their record counts."""
    hist = well_history(df).select(F.lit("registros").alias("g"), F.col("registros").cast("double").alias("v"))
    v = F.col("_v")
    stats = interpolated_quantiles(
        hist, ["g"], "v", QUARTILES, extra=[F.avg(v).alias("media"), F.stddev_samp(v).alias("desvio")]
    ).get(("registros",), {"n": 0})
    n = stats.get("n", 0)
    row = (
        int(n),
        stats.get("media"),
        stats.get("desvio"),
        stats.get("min") if n else None,
        *[stats.get(q) if n else None for q in QUARTILES],
        stats.get("max") if n else None,
    )
    return df.sparkSession.createDataFrame(
        [row],
        "pozos long, media double, desvio double, minimo double, p25 double, p50 double, "
        "p75 double, maximo double",
    )


# ---- reference SQL (DuckDB) ------------------------------------------------


def _column_profile_sql(columns: Sequence[tuple[str, str]]) -> str:
    parts = [
        f"SELECT '{c}' AS columna, CAST({i + 1} AS INTEGER) AS posicion, '{t}' AS tipo, "
        f"COUNT({c}) AS no_nulos, COUNT(*) AS registros FROM produccion"
        for i, (c, t) in enumerate(columns)
    ]
    return "\nUNION ALL\n".join(parts)


def _null_counts_sql(columns: Sequence[str]) -> str:
    parts = [
        f"SELECT '{c}' AS columna, COUNT(*) - COUNT({c}) AS nulos, {i} AS pos FROM produccion"
        for i, c in enumerate(columns)
    ]
    return "SELECT columna, nulos FROM (" + "\nUNION ALL\n".join(parts) + ") ORDER BY nulos DESC, pos"


def _numeric_summary_sql(measures: Sequence[str]) -> str:
    parts = [
        f"""SELECT '{m}' AS medida, COUNT({m}) AS conteo, AVG({m}) AS media, STDDEV_SAMP({m}) AS desvio,
       MIN({m}) AS minimo, quantile_cont({m}, 0.25) AS p25, quantile_cont({m}, 0.5) AS p50,
       quantile_cont({m}, 0.75) AS p75, MAX({m}) AS maximo, {i} AS o FROM produccion"""
        for i, m in enumerate(measures)
    ]
    return (
        "SELECT medida, conteo, media, desvio, minimo, p25, p50, p75, maximo FROM ("
        + "\nUNION ALL\n".join(parts)
        + ") ORDER BY o"
    )


def _production_columns():
    from wellcast.sources.tables import PRODUCTION_COLUMNS

    return [(c, t.simpleString()) for c, t in PRODUCTION_COLUMNS]


COLUMN_PROFILE_SQL = _column_profile_sql(_production_columns())
NULL_COUNTS_SQL = _null_counts_sql([c for c, _ in _production_columns()])
NUMERIC_SUMMARY_SQL = _numeric_summary_sql(MEASURES)
DUPLICATE_ROW_COUNT_SQL = """
SELECT (SELECT COUNT(*) FROM produccion) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM produccion))
       AS duplicados"""
CARDINALITIES_SQL = """
SELECT COUNT(DISTINCT idpozo) AS pozos, COUNT(DISTINCT empresa) AS empresas,
       COUNT(DISTINCT provincia) AS provincias, COUNT(DISTINCT cuenca) AS cuencas FROM produccion"""
OBSERVED_MONTHS_SQL = """
SELECT mes, COUNT(*) AS registros FROM produccion GROUP BY mes ORDER BY mes NULLS FIRST"""
TOP_PROVINCES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY produccion_petroleo DESC, provincia) AS INTEGER) AS posicion,
       provincia, produccion_petroleo
FROM (SELECT provincia, coalesce(SUM(prod_pet), 0) AS produccion_petroleo
      FROM produccion WHERE provincia IS NOT NULL GROUP BY provincia)
ORDER BY posicion LIMIT 10"""
OIL_BY_CALENDAR_MONTH_SQL = """
SELECT mes, coalesce(SUM(prod_pet), 0) AS produccion_petroleo FROM produccion
WHERE mes IS NOT NULL GROUP BY mes ORDER BY mes"""
ROWS_BY_CALENDAR_MONTH_SQL = """
SELECT mes, COUNT(*) AS registros FROM produccion
WHERE prod_pet > 0 AND mes IS NOT NULL GROUP BY mes ORDER BY mes"""
WELL_HISTORY_SQL = """
SELECT idpozo, COUNT(*) AS registros, AVG(prod_pet) AS produccion_media, MAX(prod_pet) AS produccion_max
FROM produccion WHERE prod_pet > 0 AND idpozo IS NOT NULL GROUP BY idpozo"""
HISTORY_LENGTH_SUMMARY_SQL = """
WITH h AS (SELECT idpozo, CAST(COUNT(*) AS DOUBLE) AS r FROM produccion
           WHERE prod_pet > 0 AND idpozo IS NOT NULL GROUP BY idpozo)
SELECT COUNT(*) AS pozos, AVG(r) AS media, STDDEV_SAMP(r) AS desvio, MIN(r) AS minimo,
       quantile_cont(r, 0.25) AS p25, quantile_cont(r, 0.5) AS p50, quantile_cont(r, 0.75) AS p75,
       MAX(r) AS maximo FROM h"""
