"""Jobs over the published production records, month by month: changes, quantiles, decline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellcast.operators import decline, sketches
from wellcast.session import materialized, new_run_folder
from wellcast.sources import versions
from wellcast.sources.tables import PRODUCTION, read_table

#: Publications up to this day make up the version that the current one is compared with.
PREVIOUS_CLOSE = "2024-11-30"


def changed_months(spark: SparkSession, folder: str) -> DataFrame:
    """Months changed by the publications after the previous close, with their refreshed oil."""
    records = read_table(spark, folder, PRODUCTION)
    run = new_run_folder(spark, "versions")
    before, now = f"{run}/before", f"{run}/now"
    versions.store_version(records.where(F.col("fecha_data") <= F.lit(PREVIOUS_CLOSE).cast("date")), before)
    versions.store_version(records, now, previous=before)
    return versions.changed_totals(spark, before, now)


def monthly_quantile_sketches(spark: SparkSession, folder: str) -> DataFrame:
    """Quantiles of six measures per year and over all years, from stored monthly summaries."""
    summaries = sketches.summarize_months(read_table(spark, folder, PRODUCTION))
    return sketches.yearly_quantiles(materialized(summaries, "monthly-sketches"))


def decline_curves(spark: SparkSession, folder: str) -> DataFrame:
    """The decline curve of every well with a year of oil after its best month."""
    return decline.decline_curves(read_table(spark, folder, PRODUCTION))
