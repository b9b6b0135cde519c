"""Versions of the production table with a stored fingerprint and stored totals per month.

A version's folder holds two small tables: ``fingerprints`` (rows and a
fingerprint per month) and ``totals``.  Two versions are compared by their
fingerprints alone, and a new version takes the totals of unchanged months
from the one before, so only changed months are added up again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellcast.sources.fingerprint import fingerprint

MONTH = ("anio", "mes")


def month_totals(records: DataFrame) -> DataFrame:
    return records.groupBy(*MONTH).agg(F.sum("prod_pet").alias("produccion_petroleo"))


def _same_month(a: DataFrame, b: DataFrame):
    """NULL and months outside 1-12 are months of their own."""
    return a.anio.eqNullSafe(b.anio) & a.mes.eqNullSafe(b.mes)


def compare_versions(before: DataFrame, now: DataFrame) -> DataFrame:
    """Months whose fingerprints differ, with their number of rows in each version (0 if none)."""
    pairs = before.alias("a").join(now.alias("b"), _same_month(before, now), "full")
    month = [F.when(F.col("b.huella").isNull(), F.col(f"a.{c}")).otherwise(F.col(f"b.{c}")).alias(c) for c in MONTH]
    rows = [F.coalesce(f"{side}.registros", F.lit(0)).cast("long").alias(c)
            for side, c in (("a", "registros_antes"), ("b", "registros_ahora"))]
    return pairs.where(~F.col("a.huella").eqNullSafe(F.col("b.huella"))).select(*month, *rows)


def store_version(records: DataFrame, path: str, previous: str | None = None) -> None:
    """Store the fingerprints and totals of ``records`` in the new folder ``path``.

    ``previous`` is the folder of the version before; without it all months
    are added up.
    """
    spark = records.sparkSession
    fingerprint(records, by=MONTH).write.parquet(f"{path}/fingerprints")
    if previous is None:
        totals = month_totals(records)
    else:
        changed = changed_months(spark, previous, path)
        stored = spark.read.parquet(f"{previous}/totals")
        fresh = month_totals(records.join(changed, _same_month(records, changed), "left_semi"))
        totals = stored.join(changed, _same_month(stored, changed), "left_anti").unionByName(fresh)
    totals.write.parquet(f"{path}/totals")


def changed_months(spark: SparkSession, previous: str, path: str) -> DataFrame:
    """Months that differ between two stored versions, read from their fingerprints."""
    before, now = (spark.read.parquet(f"{p}/fingerprints") for p in (previous, path))
    return compare_versions(before, now)


def changed_totals(spark: SparkSession, previous: str, path: str) -> DataFrame:
    """``changed_months`` with the oil each holds in the later version; NULL if it holds no value."""
    changed, totals = changed_months(spark, previous, path), spark.read.parquet(f"{path}/totals")
    return changed.join(totals, _same_month(changed, totals), "left").select(changed["*"], "produccion_petroleo")


# ---- reference SQL (DuckDB) ------------------------------------------------

CHANGED_MONTHS_SQL = """
WITH a AS (SELECT * FROM produccion WHERE fecha_data <= DATE '2024-11-30'),
d AS ((SELECT * FROM a EXCEPT ALL SELECT * FROM produccion) UNION ALL (SELECT * FROM produccion EXCEPT ALL SELECT * FROM a)),
m AS (SELECT DISTINCT anio, mes FROM d),
n AS (SELECT anio, mes, count(*) AS filas, sum(prod_pet) AS oil FROM produccion GROUP BY ALL),
o AS (SELECT anio, mes, count(*) AS filas FROM a GROUP BY ALL)
SELECT m.anio, m.mes, coalesce(o.filas, 0) AS registros_antes, coalesce(n.filas, 0) AS registros_ahora,
       n.oil AS produccion_petroleo
FROM m LEFT JOIN n ON m.anio IS NOT DISTINCT FROM n.anio AND m.mes IS NOT DISTINCT FROM n.mes
       LEFT JOIN o ON m.anio IS NOT DISTINCT FROM o.anio AND m.mes IS NOT DISTINCT FROM o.mes"""
