"""Load rules, rule violations and repeated well-months of the raw records."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellcast.functions.columns import month_start


class MissingColumns(ValueError):
    """Raised with the sorted names of required columns that are absent."""


class RuleViolation(ValueError):
    """Raised when rows break a load rule; the message counts them per rule."""


def require_columns(df: DataFrame, required: Iterable[str]) -> None:
    missing = sorted(set(required) - set(df.columns))
    if missing:
        raise MissingColumns("missing required columns: " + ", ".join(missing))


RULE_NAMES = ("mes", "tef")


def load_rules() -> dict[str, Column]:
    """The load rules: month in 1-12 and non-negative operating days.

    A NULL value passes its rule.
    """
    return {"mes": F.col("mes").between(1, 12), "tef": F.col("tef") >= 0}


def _breaks(rule: Column) -> Column:
    return ~F.coalesce(rule, F.lit(True))


def broken_rules() -> Column:
    """The names of the load rules a row breaks, as an array."""
    return F.array_compact(F.array(*[F.when(_breaks(rule), F.lit(name)) for name, rule in load_rules().items()]))


def constraint_violations(df: DataFrame) -> DataFrame:
    """One row per (input row, broken rule), carrying the row's identity."""
    return (
        df.select(F.explode(broken_rules()).alias("regla"), "idpozo", "anio", "mes", "tef", "fechaingreso")
        .select("regla", "idpozo", "anio", "mes", "tef", "fechaingreso")
    )


def violation_counts(df: DataFrame) -> dict[str, int]:
    """Rows breaking each load rule, in one pass."""
    row = df.agg(
        *[F.count_if(_breaks(rule)).alias(name) for name, rule in load_rules().items()]
    ).first()
    return {name: int(row[name]) for name in RULE_NAMES}


def check_constraints(df: DataFrame) -> None:
    counts = violation_counts(df)
    broken = {k: v for k, v in counts.items() if v}
    if broken:
        detail = ", ".join(f"{k}: {v} rows" for k, v in broken.items())
        raise RuleViolation(f"rows break the load rules ({detail})")


def duplicate_well_months(
    df: DataFrame, id_col: str = "idpozo", target: str = "prod_pet"
) -> DataFrame:
    """Every complete record whose well and month occur more than once.

    Complete means a valid month, an id and a target.  Keys are counted with
    a partial (map-side) aggregation, and only the repeated keys are joined
    back to the rows: a key repeated a huge number of times costs one count
    per task, and adaptive execution splits its side of the join.
    """
    keyed = df.withColumn("fecha", month_start("anio", "mes")).where(
        F.col("fecha").isNotNull() & F.col(id_col).isNotNull() & F.col(target).isNotNull()
    )
    repeated = (
        keyed.groupBy(id_col, "fecha")
        .agg(F.count(F.lit(1)).alias("veces"))
        .where(F.col("veces") > 1)
    )
    return keyed.join(repeated, [id_col, "fecha"], "inner").select(
        id_col, "fecha", target, "rectificado", "fechaingreso", F.col("veces").cast("long")
    )


CONSTRAINT_VIOLATIONS_SQL = """
SELECT 'mes' AS regla, idpozo, anio, mes, tef, fechaingreso FROM produccion WHERE NOT (mes BETWEEN 1 AND 12)
UNION ALL
SELECT 'tef' AS regla, idpozo, anio, mes, tef, fechaingreso FROM produccion WHERE tef < 0"""
DUPLICATE_WELL_MONTHS_SQL = """
WITH k AS (
  SELECT *, CASE WHEN anio IS NOT NULL AND mes BETWEEN 1 AND 12 THEN make_date(anio, mes, 1) END AS fecha
  FROM produccion),
c AS (SELECT * FROM k WHERE fecha IS NOT NULL AND idpozo IS NOT NULL AND prod_pet IS NOT NULL)
SELECT idpozo, fecha, prod_pet, rectificado, fechaingreso,
       COUNT(*) OVER (PARTITION BY idpozo, fecha) AS veces
FROM c QUALIFY veces > 1"""
