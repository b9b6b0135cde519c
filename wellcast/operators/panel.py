"""The monthly panel: gap-aware previous-month features per entity.

A month counts as the previous one only when it is exactly one calendar
month earlier (December to January included).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wellcast.config import DEFAULT_SPEC, PanelSpec
from wellcast.functions.columns import month_start
from wellcast.operators.quality import require_columns
from wellcast.session import materialized


class DuplicateKeys(ValueError):
    """Raised when an entity repeats a month; the message cites examples."""


class EmptyPanel(ValueError):
    """Raised when no row keeps a consecutive previous month."""


def _panel_columns(spec: PanelSpec) -> list[str]:
    return [
        spec.id_col,
        spec.date_col,
        spec.year_col,
        spec.month_col,
        spec.target,
        *spec.operational,
        *spec.categorical,
        *spec.lag_columns,
    ]


def complete_rows(df: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Rows with a valid month, an id and a target, with the month column added."""
    require_columns(df, spec.required)
    cols = [spec.id_col, spec.year_col, spec.month_col, spec.target, *spec.operational, *spec.categorical]
    return (
        df.select(*dict.fromkeys(cols))
        .withColumn(spec.date_col, month_start(spec.year_col, spec.month_col))
        .where(
            F.col(spec.date_col).isNotNull()
            & F.col(spec.id_col).isNotNull()
            & F.col(spec.target).isNotNull()
        )
    )


def repeated_keys(rows: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """(id, month) keys that occur more than once, with their counts.

    A hash aggregate with map-side combining, so a hot key costs one
    partial count per task.
    """
    return (
        rows.groupBy(spec.id_col, spec.date_col)
        .agg(F.count(F.lit(1)).alias("veces"))
        .where(F.col("veces") > 1)
    )


def check_unique_months(rows: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> None:
    """Fail, with examples, if an entity has two rows in one month."""
    examples = repeated_keys(rows, spec).orderBy(spec.id_col, spec.date_col).limit(5).collect()
    if examples:
        shown = ", ".join(f"({r[0]!r}, {r[1]})" for r in examples)
        raise DuplicateKeys(f"an entity repeats a month; examples: {shown}")


def consecutive_lags(rows: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Attach the previous calendar month's values of the same entity.

    The row before counts only if it is exactly one month earlier; otherwise
    the lags are NULL.  Rows must be unique by (id, month), so an entity has at
    most one row a month and its window stays small.
    """
    by_month = Window.partitionBy(spec.id_col).orderBy(spec.date_col)
    before = F.lag(F.struct(spec.date_col, *spec.lagged_sources)).over(by_month)
    adjacent = F.col("_before")[spec.date_col] == F.add_months(spec.date_col, -1)
    return rows.withColumn("_before", before).select(
        *rows.columns,
        *[F.when(adjacent, F.col("_before")[c]).alias(c + spec.lag_suffix) for c in spec.lagged_sources],
    )


def prepare_panel(df: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Build the training panel, failing on repeated keys or an empty result.

    Order of the rules: incomplete rows go first (a NULL target leaves a
    gap), repeated keys fail, lags come from the previous calendar month, and
    only then are negative targets and rows without a lag dropped, so a
    negative value can still be a lag.  The panel is written as a Parquet
    table in the shared folder, sorted by month within each file: every
    later use (splits, fits, calibration) reads it with month filters pushed
    into the scan, and a lost executor does not send the job back to the
    raw scan.
    """
    rows = complete_rows(df, spec)
    check_unique_months(rows, spec)
    lagged = consecutive_lags(rows, spec).where(F.col(spec.target) >= 0)
    panel = materialized(
        lagged.where(F.col(spec.target_lag).isNotNull()).select(*_panel_columns(spec)),
        "panel",
        (spec.date_col,),
    )
    if panel.isEmpty():
        raise EmptyPanel("no row has a consecutive previous month")
    return panel


def positional_lag(df: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Previous record's target per entity by row order alone, no gap check.

    Rows need an id, year and month; ties within a month order by the target
    ascending, NULL first.  The lag is taken in two levels so that an entity
    holding a large share of the rows is not sorted in one task: a window
    over each (id, year, month) group gives the lag inside the group, and a
    one-row-per-group table (last value of each group, lagged per entity)
    gives the first row of each group the last value of the group before.
    """
    keys = [spec.id_col, spec.year_col, spec.month_col]
    rows = df.where(
        F.col(spec.id_col).isNotNull()
        & F.col(spec.year_col).isNotNull()
        & F.col(spec.month_col).isNotNull()
    )
    inner = Window.partitionBy(*keys).orderBy(F.col(spec.target).asc_nulls_first())
    within = rows.select(
        "*",
        F.lag(spec.target).over(inner).alias("_lag_in"),
        F.row_number().over(inner).alias("_rn"),
    )
    # Last value of a group in that order: the largest target, or NULL when
    # every target of the group is NULL.
    last = rows.groupBy(*keys).agg(F.max(spec.target).alias("_last"))
    per_entity = Window.partitionBy(spec.id_col).orderBy(spec.year_col, spec.month_col)
    boundary = last.select(*keys, F.lag("_last").over(per_entity).alias("_lag_prev"))
    return (
        within.join(boundary, keys, "left")
        .withColumn(
            spec.target_lag,
            F.when(F.col("_rn") == 1, F.col("_lag_prev")).otherwise(F.col("_lag_in")),
        )
        .drop("_lag_in", "_rn", "_lag_prev")
    )


def positional_lag_panel(df: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    return positional_lag(df, spec).select(
        spec.id_col, spec.year_col, spec.month_col, spec.target, spec.target_lag
    )


def lag_availability(df: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    lagged = positional_lag(df, spec)
    has = F.col(spec.target_lag).isNotNull()
    return lagged.agg(
        F.count(F.lit(1)).alias("registros"),
        F.count_if(has).alias("con_lag"),
        F.count_if(~has).alias("sin_lag"),
    )


def month_gaps(df: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Per entity: observed months, first and last month, and months missing between them.

    Counted over the complete rows the panel is built from; every missing
    month costs the following row its previous-month features.
    """
    rows = complete_rows(df, spec)
    per = rows.groupBy(spec.id_col).agg(
        F.count_distinct(spec.date_col).alias("meses"),
        F.min(spec.date_col).alias("primero"),
        F.max(spec.date_col).alias("ultimo"),
    )
    span = F.months_between("ultimo", "primero").cast("long") + 1
    return per.select(
        spec.id_col, "meses", "primero", "ultimo", (span - F.col("meses")).alias("meses_faltantes")
    )


PANEL_SQL = """
WITH k AS (
  SELECT *, CASE WHEN anio IS NOT NULL AND mes BETWEEN 1 AND 12 THEN make_date(anio, mes, 1) END AS fecha
  FROM extracto_pozos),
c AS (SELECT * FROM k WHERE fecha IS NOT NULL AND idpozo IS NOT NULL AND prod_pet IS NOT NULL),
l AS (
  SELECT *,
    lag(fecha) OVER w AS pf, lag(prod_pet) OVER w AS pp, lag(iny_agua) OVER w AS pa,
    lag(iny_gas) OVER w AS pg, lag(tef) OVER w AS pt
  FROM c WINDOW w AS (PARTITION BY idpozo ORDER BY fecha)),
p AS (
  SELECT idpozo, fecha, anio, mes, prod_pet, iny_agua, iny_gas, tef,
         tipoextraccion, tipoestado, tipopozo, provincia, cuenca,
         CASE WHEN pf + INTERVAL 1 MONTH = fecha THEN pp END AS prod_pet_lag1,
         CASE WHEN pf + INTERVAL 1 MONTH = fecha THEN pa END AS iny_agua_lag1,
         CASE WHEN pf + INTERVAL 1 MONTH = fecha THEN pg END AS iny_gas_lag1,
         CASE WHEN pf + INTERVAL 1 MONTH = fecha THEN pt END AS tef_lag1
  FROM l)
SELECT * FROM p WHERE prod_pet >= 0 AND prod_pet_lag1 IS NOT NULL"""

PREPARE_TRAINING_PANEL_SQL = PANEL_SQL

POSITIONAL_LAG_PANEL_SQL = """
SELECT idpozo, anio, mes, prod_pet,
       lag(prod_pet) OVER (PARTITION BY idpozo ORDER BY anio, mes, prod_pet NULLS FIRST) AS prod_pet_lag1
FROM extracto_pozos WHERE idpozo IS NOT NULL AND anio IS NOT NULL AND mes IS NOT NULL"""

LAG_AVAILABILITY_SQL = f"""
WITH p AS ({POSITIONAL_LAG_PANEL_SQL})
SELECT COUNT(*) AS registros, COUNT(prod_pet_lag1) AS con_lag, COUNT(*) - COUNT(prod_pet_lag1) AS sin_lag FROM p"""

WELL_GAPS_SQL = """
WITH k AS (
  SELECT idpozo, CASE WHEN anio IS NOT NULL AND mes BETWEEN 1 AND 12 THEN make_date(anio, mes, 1) END AS fecha,
         prod_pet FROM extracto_pozos),
c AS (SELECT * FROM k WHERE fecha IS NOT NULL AND idpozo IS NOT NULL AND prod_pet IS NOT NULL)
SELECT idpozo, COUNT(DISTINCT fecha) AS meses, MIN(fecha) AS primero, MAX(fecha) AS ultimo,
       CAST(date_diff('month', MIN(fecha), MAX(fecha)) + 1 - COUNT(DISTINCT fecha) AS BIGINT) AS meses_faltantes
FROM c GROUP BY idpozo"""
