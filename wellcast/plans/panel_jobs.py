"""Jobs over the operator's training extract: panel, splits, baselines, drift, calibration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellcast.config import DEFAULT_SPEC
from wellcast.operators import conformal, drift, evaluation, history, panel, reconcile, scoring, splits
from wellcast.session import materialized
from wellcast.sources.fingerprint import fingerprint
from wellcast.sources.tables import EXTRACT, PRODUCTION, REQUESTS, read_table

SPEC = DEFAULT_SPEC


def extract(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, EXTRACT)


def prepared(spark: SparkSession, folder: str) -> DataFrame:
    return panel.prepare_panel(extract(spark, folder), SPEC)


def labelled(spark: SparkSession, folder: str) -> DataFrame:
    """The prepared panel with the four-way ``split`` label (3/3/3 months)."""
    out, _ = splits.label_splits(prepared(spark, folder), 3, 3, 3, SPEC)
    return out


def prepare_training_panel(spark: SparkSession, folder: str) -> DataFrame:
    return prepared(spark, folder)


def temporal_split_labels(spark: SparkSession, folder: str) -> DataFrame:
    return splits.temporal_split_labels(
        prepared(spark, folder), SPEC, validation_months=3, calibration_months=3, test_months=3
    )


def holdout_cutoff(spark: SparkSession, folder: str) -> DataFrame:
    return splits.holdout_split(prepared(spark, folder), 3, SPEC)


def calendar_month_split(spark: SparkSession, folder: str) -> DataFrame:
    return splits.calendar_month_split_summary(extract(spark, folder), SPEC)


def random_split(spark: SparkSession, folder: str) -> DataFrame:
    return splits.random_split(prepared(spark, folder), seed=42, train_share=0.8, spec=SPEC)


def split_summary(spark: SparkSession, folder: str) -> DataFrame:
    return splits.split_summary(labelled(spark, folder), SPEC)


def known_vs_new_wells(spark: SparkSession, folder: str) -> DataFrame:
    return splits.known_vs_new_wells(labelled(spark, folder), SPEC).select(
        SPEC.id_col, SPEC.date_col, "estado_pozo"
    )


def positional_lag_panel(spark: SparkSession, folder: str) -> DataFrame:
    return panel.positional_lag_panel(extract(spark, folder), SPEC)


def lag_availability(spark: SparkSession, folder: str) -> DataFrame:
    return panel.lag_availability(extract(spark, folder), SPEC)


def persistence_baseline(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.persistence_baseline(labelled(spark, folder), SPEC)


def mean_baseline(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.mean_baseline(labelled(spark, folder), SPEC)


def _dev_test(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    lab = labelled(spark, folder)
    return splits.development(lab), splits.rows_in(lab, splits.TEST)


def numeric_psi(spark: SparkSession, folder: str) -> DataFrame:
    dev, test = _dev_test(spark, folder)
    return drift.numeric_psi(dev, test, spec=SPEC)


def categorical_tvd(spark: SparkSession, folder: str) -> DataFrame:
    dev, test = _dev_test(spark, folder)
    return drift.categorical_tvd(dev, test, spec=SPEC)


def drift_report(spark: SparkSession, folder: str) -> DataFrame:
    dev, test = _dev_test(spark, folder)
    return drift.drift_report(dev, test, SPEC)


def calibrate_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Radii on the calibration months with the persistence model."""
    cal = splits.rows_in(labelled(spark, folder), splits.CALIBRATION)
    return conformal.calibrate(
        cal, SPEC.target, SPEC.target_lag, SPEC.target_lag, SPEC.coverage, SPEC.min_group_rows
    )


def dataset_fingerprint(spark: SparkSession, folder: str) -> DataFrame:
    return fingerprint(extract(spark, folder))


def well_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return panel.month_gaps(extract(spark, folder), SPEC)


def history_features(spark: SparkSession, folder: str) -> DataFrame:
    return history.history_features(extract(spark, folder), SPEC)


def production_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Wells whose oil stays far from their own past year for three months or more."""
    return history.production_alerts(history_features(spark, folder), SPEC)


def reconcile_extract(spark: SparkSession, folder: str) -> DataFrame:
    return reconcile.reconcile_extract(extract(spark, folder), read_table(spark, folder, PRODUCTION))


def request_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Each month's valid forecast requests against the rows the model was trained on."""
    requests = scoring.parse_requests(read_table(spark, folder, REQUESTS))
    day = F.date_from_unix_date(F.floor(F.unix_seconds("recibido_en") / 86400).cast("int"))  # in UTC
    typed = requests.select("valido", F.trunc(day, "month").alias("mes_recibido"), *SPEC.features)
    # Stored before it is filtered, so that each body is parsed once.
    monthly = materialized(typed, "requests").where("valido").drop("valido")
    found = drift.drift_by_period(splits.development(labelled(spark, folder)), monthly, "mes_recibido", SPEC)
    return found.select("mes_recibido", "feature", "metrica", "valor", "registros")
