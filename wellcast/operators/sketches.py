"""Quantiles of any period from small stored summaries of each month.

A summary is a KLL sketch: it has a bounded size, merges with others in any
order, and gives a value whose rank is nearly the one asked for.  A new month
is appended to the stored table without reading the earlier ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellcast.operators.profile import MEASURES

#: Size parameter of a sketch; ranks are then off by less than 0.4% of the values (at 99% confidence).
SIZE = 1000
QUANTILES = (0.05, 0.25, 0.5, 0.75, 0.95)


def summarize_months(records: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """One row per month as given (``anio``, ``mes``) and measure with its sketch; NULL values don't count."""
    sketches = [F.kll_sketch_agg_double(F.col(m).cast("double"), F.lit(SIZE)).alias(m) for m in measures]
    months = records.groupBy("anio", "mes").agg(*sketches)
    pairs = F.explode(F.array(*[F.struct(F.lit(m).alias("medida"), F.col(m).alias("resumen")) for m in measures]))
    return months.select("anio", "mes", pairs.alias("e")).select("anio", "mes", "e.*")


def merged_quantiles(summaries: DataFrame, period: Column, quantiles: Sequence[float] = QUANTILES) -> DataFrame:
    """Quantiles of every ``period`` and measure, from the summaries of its months.

    ``period`` is an expression over ``anio`` and ``mes``, or an array of
    periods that a month belongs to; NULL belongs to none.  A period without
    values for a measure has no rows for it.
    """
    merged = (
        summaries.where(F.kll_sketch_get_n_double("resumen") > 0)
        .withColumn("periodo", period)
        .where("periodo IS NOT NULL")
        .groupBy("periodo", "medida")
        .agg(F.kll_merge_agg_double("resumen", F.lit(SIZE)).alias("resumen"))
    )
    values = [
        F.struct(F.lit(float(q)).alias("cuantil"), F.kll_sketch_get_quantile_double("resumen", F.lit(float(q))).alias("valor"))
        for q in quantiles
    ]
    return merged.select(
        "periodo", "medida", F.kll_sketch_get_n_double("resumen").alias("registros"), F.explode(F.array(*values)).alias("e")
    ).select("periodo", "medida", "e.cuantil", "registros", "e.valor")


def yearly_quantiles(summaries: DataFrame) -> DataFrame:
    """Quantiles of each year, and of all months together under ``total``."""
    return merged_quantiles(summaries, F.explode(F.array(F.col("anio").cast("string"), F.lit("total"))))
