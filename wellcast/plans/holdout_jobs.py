"""Jobs over saved holdout predictions, the stored calibration and published metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wellcast.config import RANDOM_FOREST
from wellcast.operators import conformal, evaluation, splits
from wellcast.sources.tables import (
    HOLDOUT_PREDICTIONS,
    INTERVAL_CALIBRATION,
    PUBLISHED_METRICS,
    read_table,
)


def holdout(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, HOLDOUT_PREDICTIONS)


def winner(spark: SparkSession, folder: str) -> DataFrame:
    """Holdout predictions of the saved winner."""
    return evaluation.winner_rows(holdout(spark, folder), RANDOM_FOREST)


def calibration_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, INTERVAL_CALIBRATION)


def regression_metrics(spark: SparkSession, folder: str) -> DataFrame:
    from wellcast.functions.metrics import regression_metrics as metrics

    return metrics(winner(spark, folder))


def metrics_by_model(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.metrics_by_model(holdout(spark, folder))


def metrics_by_province(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.metrics_by(winner(spark, folder), "provincia")


def metrics_by_basin(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.metrics_by(winner(spark, folder), "cuenca")


def metrics_by_band(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.metrics_by_band(winner(spark, folder))


def metrics_new_vs_known(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.metrics_by(winner(spark, folder), "estado_pozo")


def metrics_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.metrics_by_month(winner(spark, folder))


def error_by_band(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.error_by_band(winner(spark, folder))


def monthly_actual_vs_predicted(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.monthly_actual_vs_predicted(winner(spark, folder))


def holdout_evaluation_table(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.evaluation_table(winner(spark, folder))


def bounded_sample(spark: SparkSession, folder: str) -> DataFrame:
    return splits.sample_with_maximum(winner(spark, folder), k=5000, seed=42)


def audit_published_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """The audit table; ``run_audit`` also fails when a row does not coincide."""
    return evaluation.audit_published_metrics(
        holdout(spark, folder), read_table(spark, folder, PUBLISHED_METRICS)
    )


def run_audit(spark: SparkSession, folder: str) -> DataFrame:
    audit = audit_published_metrics(spark, folder)
    evaluation.assert_audit_passes(audit)
    return audit


def conformal_radius(spark: SparkSession, folder: str) -> DataFrame:
    return conformal.conformal_radius(holdout(spark, folder), ["modelo"], 0.9)


def interval_radius_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return conformal.interval_radius_lookup(winner(spark, folder), calibration_table(spark, folder))


def interval_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return conformal.interval_coverage(winner(spark, folder), calibration_table(spark, folder))


def interval_coverage_by_band(spark: SparkSession, folder: str) -> DataFrame:
    return conformal.coverage_by_band(winner(spark, folder), calibration_table(spark, folder))
