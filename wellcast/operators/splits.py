"""Chronological, calendar and hashed splits of the panel.

Cutoffs count observed months of the panel, not calendar distance.  Only the
last few distinct months reach the driver; the labels are literal date
comparisons that Spark evaluates in the scan.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wellcast.config import DEFAULT_SPEC, PanelSpec
from wellcast.operators.panel import PANEL_SQL

TRAIN, VALIDATION, CALIBRATION, TEST = "train", "validation", "calibration", "test"
DEVELOPMENT = (TRAIN, VALIDATION)


class SplitError(ValueError):
    """Raised when the panel has too few observed months for the split."""


def last_months(df: DataFrame, count: int, date_col: str = "fecha") -> list[dt.date]:
    """The last ``count`` distinct months, ascending (distributed top-k)."""
    rows = (
        df.select(date_col)
        .where(F.col(date_col).isNotNull())
        .distinct()
        .orderBy(F.col(date_col).desc())
        .limit(count)
        .collect()
    )
    return sorted(r[0] for r in rows)


def holdout_cutoff(df: DataFrame, test_months: int = 3, date_col: str = "fecha") -> dt.date:
    if test_months < 1:
        raise SplitError("the test period needs at least one month")
    months = last_months(df, test_months + 1, date_col)
    if len(months) <= test_months:
        raise SplitError("the panel needs more observed months than test months")
    return months[-test_months]


def holdout_split(
    df: DataFrame, test_months: int = 3, spec: PanelSpec = DEFAULT_SPEC
) -> DataFrame:
    """Label rows train before the start of the last ``test_months`` months, else test."""
    corte = holdout_cutoff(df, test_months, spec.date_col)
    d = F.col(spec.date_col)
    return df.select(
        spec.id_col,
        spec.date_col,
        F.when(d < F.lit(corte), TRAIN).otherwise(TEST).alias("conjunto"),
        F.lit(corte).alias("corte"),
    )


def four_way_cutoffs(
    df: DataFrame,
    validation_months: int = 3,
    calibration_months: int = 3,
    test_months: int = 3,
    date_col: str = "fecha",
) -> dict[str, dt.date]:
    sizes = (validation_months, calibration_months, test_months)
    if min(sizes) < 1:
        raise SplitError("every period needs at least one month")
    reserved = sum(sizes)
    months = last_months(df, reserved + 1, date_col)
    if len(months) <= reserved:
        raise SplitError("the panel needs more observed months than the three periods")
    return {
        "corte_validacion": months[-reserved],
        "corte_calibracion": months[-(calibration_months + test_months)],
        "corte_test": months[-test_months],
    }


def split_label(date_col: str, cutoffs: dict[str, dt.date]):
    d = F.col(date_col)
    return (
        F.when(d < F.lit(cutoffs["corte_validacion"]), TRAIN)
        .when(d < F.lit(cutoffs["corte_calibracion"]), VALIDATION)
        .when(d < F.lit(cutoffs["corte_test"]), CALIBRATION)
        .otherwise(TEST)
    )


SPLIT_ORDER = (TRAIN, VALIDATION, CALIBRATION, TEST)
CUTOFF_NAMES = ("corte_validacion", "corte_calibracion", "corte_test")


def label_splits(
    panel: DataFrame,
    validation_months: int = 3,
    calibration_months: int = 3,
    test_months: int = 3,
    spec: PanelSpec = DEFAULT_SPEC,
) -> tuple[DataFrame, dict[str, dt.date]]:
    """The panel with a ``split`` column, and the three cutoffs.

    The cutoffs and the month column ride along as metadata of the
    ``split`` column, so ``rows_in`` can turn a split filter into a month
    range that reaches the Parquet scan.
    """
    cutoffs = four_way_cutoffs(
        panel, validation_months, calibration_months, test_months, spec.date_col
    )
    meta = {"cutoffs": {k: str(v) for k, v in cutoffs.items()}, "date_col": spec.date_col}
    labelled = panel.withColumn("split", split_label(spec.date_col, cutoffs).alias("split", metadata=meta))
    return labelled, cutoffs


def rows_in(labelled: DataFrame, *names: str) -> DataFrame:
    """Rows of the named splits.

    When the ``split`` column carries its cutoffs, the filter is stated as a
    month range (contiguous splits give one range), which Spark pushes into
    the scan; otherwise it filters on the label.
    """
    meta = labelled.schema["split"].metadata if "split" in labelled.columns else {}
    label = F.col("split").isin(*names)
    if "cutoffs" not in meta:
        return labelled.where(label)
    cut = [dt.date.fromisoformat(meta["cutoffs"][k]) for k in CUTOFF_NAMES]
    bounds = [None, *cut, None]
    idx = sorted(SPLIT_ORDER.index(n) for n in names)
    d = F.col(meta["date_col"])
    cond = None
    for i in idx:
        lo, hi = bounds[i], bounds[i + 1]
        part = F.lit(True)
        if lo is not None:
            part = part & (d >= F.lit(lo))
        if hi is not None:
            part = part & (d < F.lit(hi))
        cond = part if cond is None else cond | part
    if idx == list(range(idx[0], idx[-1] + 1)):
        lo, hi = bounds[idx[0]], bounds[idx[-1] + 1]
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (d >= F.lit(lo))
        if hi is not None:
            cond = cond & (d < F.lit(hi))
    return labelled.where(cond & label)


def temporal_split_labels(
    panel: DataFrame, spec: PanelSpec = DEFAULT_SPEC, **lengths: int
) -> DataFrame:
    labelled, cutoffs = label_splits(panel, spec=spec, **lengths)
    return labelled.select(
        spec.id_col,
        spec.date_col,
        "split",
        *[F.lit(v).alias(k) for k, v in cutoffs.items()],
    )


def split_summary(labelled: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    return labelled.groupBy("split").agg(
        F.min(spec.date_col).alias("desde"),
        F.max(spec.date_col).alias("hasta"),
        F.count(F.lit(1)).alias("filas"),
        F.count_distinct(spec.id_col).alias("pozos"),
    )


def development(labelled: DataFrame) -> DataFrame:
    """Train plus validation rows (one filter, duplicates kept)."""
    return rows_in(labelled, *DEVELOPMENT)


def calendar_month_split(df: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Producing rows split by calendar month, ignoring the year: 1-9 train, 10+ test."""
    return df.where((F.col(spec.target) > 0) & F.col(spec.month_col).isNotNull()).withColumn(
        "conjunto", F.when(F.col(spec.month_col) <= 9, TRAIN).otherwise(TEST)
    )


def calendar_month_split_summary(df: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    return calendar_month_split(df, spec).groupBy("conjunto").agg(
        F.count(F.lit(1)).alias("filas"),
        F.count_distinct(spec.id_col).alias("pozos"),
        F.count_distinct(spec.year_col).alias("anios"),
    )


def unit_hash(seed: int, *cols: str):
    """A uniform number in [0, 1) from the key columns and a seed.

    It depends only on the key, so a row keeps its value under any order,
    partitioning or addition of other rows.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    # Keep the low 53 bits: exactly representable as a double.
    return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)


def random_split(
    panel: DataFrame, seed: int = 42, train_share: float = 0.8, spec: PanelSpec = DEFAULT_SPEC
) -> DataFrame:
    u = unit_hash(seed, spec.id_col, spec.date_col)
    return panel.select(
        spec.id_col,
        spec.date_col,
        F.when(u < train_share, TRAIN).otherwise(TEST).alias("conjunto"),
    )


def known_vs_new_wells(labelled: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Test rows marked 'conocido' when the entity has development rows, else 'nuevo'.

    A left join to the distinct development ids: adaptive execution
    broadcasts the id list when it is small and shuffles both sides by id
    when it is not.
    """
    known = (
        development(labelled)
        .select(spec.id_col)
        .distinct()
        .withColumn("_known", F.lit(True))
    )
    test = rows_in(labelled, TEST)
    return test.join(known, spec.id_col, "left").withColumn(
        "estado_pozo", F.when(F.col("_known"), "conocido").otherwise("nuevo")
    ).drop("_known")


def bounded_sample(
    df: DataFrame, key_cols: Sequence[str], k: int = 5000, seed: int = 42
) -> DataFrame:
    """min(k, n) rows chosen by a seeded hash of the key, independent of partitioning.

    The chosen rows are those with the k smallest hashes.  A threshold on the
    hash, sized from the row count to keep about k rows plus a wide margin,
    filters first, so each task passes on only a few rows to the final top-k;
    if the threshold ever keeps fewer than k rows, the whole input is ranked.
    """
    u = unit_hash(seed, *key_cols)
    order = [F.col("_u"), *[F.col(c) for c in key_cols]]
    hashed = df.withColumn("_u", u)
    n = df.count()
    if n > 4 * k:
        share = min(1.0, (k + 8 * math.sqrt(k) + 100) / n)
        kept = hashed.where(F.col("_u") < F.lit(share))
        if kept.count() >= k:
            hashed = kept
    return hashed.orderBy(*order).limit(k).drop("_u")


def sample_with_maximum(
    predictions: DataFrame, k: int = 5000, seed: int = 42, spec: PanelSpec = DEFAULT_SPEC
) -> DataFrame:
    """Sampled (actual, predicted) pairs and their common maximum."""
    sample = bounded_sample(
        predictions.select(spec.id_col, spec.date_col, "real", "predicha"),
        [spec.id_col, spec.date_col],
        k,
        seed,
    )
    whole = Window.partitionBy()
    return sample.withColumn(
        "maximo", F.greatest(F.max("real").over(whole), F.max("predicha").over(whole))
    )


# ---- reference SQL (DuckDB) ------------------------------------------------

_MONTHS_SQL = "SELECT DISTINCT fecha FROM panel"
TEMPORAL_SPLIT_LABELS_SQL = f"""
WITH panel AS ({PANEL_SQL}),
m AS (SELECT fecha, row_number() OVER (ORDER BY fecha DESC) AS r FROM ({_MONTHS_SQL})),
c AS (SELECT MAX(CASE WHEN r = 9 THEN fecha END) AS corte_validacion,
             MAX(CASE WHEN r = 6 THEN fecha END) AS corte_calibracion,
             MAX(CASE WHEN r = 3 THEN fecha END) AS corte_test FROM m)
SELECT idpozo, fecha,
       CASE WHEN fecha < corte_validacion THEN 'train'
            WHEN fecha < corte_calibracion THEN 'validation'
            WHEN fecha < corte_test THEN 'calibration' ELSE 'test' END AS split,
       corte_validacion, corte_calibracion, corte_test
FROM panel, c"""
LABELLED_PANEL_SQL = f"""
WITH panel AS ({PANEL_SQL}),
m AS (SELECT fecha, row_number() OVER (ORDER BY fecha DESC) AS r FROM ({_MONTHS_SQL})),
c AS (SELECT MAX(CASE WHEN r = 9 THEN fecha END) AS cv,
             MAX(CASE WHEN r = 6 THEN fecha END) AS cc,
             MAX(CASE WHEN r = 3 THEN fecha END) AS ct FROM m)
SELECT panel.*,
       CASE WHEN fecha < cv THEN 'train' WHEN fecha < cc THEN 'validation'
            WHEN fecha < ct THEN 'calibration' ELSE 'test' END AS split
FROM panel, c"""
HOLDOUT_CUTOFF_SQL = f"""
WITH panel AS ({PANEL_SQL}),
m AS (SELECT fecha, row_number() OVER (ORDER BY fecha DESC) AS r FROM ({_MONTHS_SQL})),
c AS (SELECT MAX(CASE WHEN r = 3 THEN fecha END) AS corte FROM m)
SELECT idpozo, fecha, CASE WHEN fecha < corte THEN 'train' ELSE 'test' END AS conjunto, corte
FROM panel, c"""
SPLIT_SUMMARY_SQL = f"""
WITH l AS ({LABELLED_PANEL_SQL})
SELECT split, MIN(fecha) AS desde, MAX(fecha) AS hasta, COUNT(*) AS filas, COUNT(DISTINCT idpozo) AS pozos
FROM l GROUP BY split"""
KNOWN_VS_NEW_WELLS_SQL = f"""
WITH l AS ({LABELLED_PANEL_SQL}),
k AS (SELECT DISTINCT idpozo FROM l WHERE split IN ('train', 'validation'))
SELECT idpozo, fecha,
       CASE WHEN idpozo IN (SELECT idpozo FROM k) THEN 'conocido' ELSE 'nuevo' END AS estado_pozo
FROM l WHERE split = 'test'"""
CALENDAR_MONTH_SPLIT_SQL = """
SELECT CASE WHEN mes <= 9 THEN 'train' ELSE 'test' END AS conjunto, COUNT(*) AS filas,
       COUNT(DISTINCT idpozo) AS pozos, COUNT(DISTINCT anio) AS anios
FROM extracto_pozos WHERE prod_pet > 0 AND mes IS NOT NULL GROUP BY 1"""
