"""Regression metrics as one aggregation pass.

All metrics of a group come from the same partial aggregates, so grouped
metrics cost one shuffle of a few numbers per group and key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellcast.functions.columns import col, round_cents

METRIC_COLUMNS = ("registros", "mae", "rmse", "r2")


def metric_partials(actual: Column, predicted: Column) -> list[Column]:
    err = actual - predicted
    return [
        F.count(F.lit(1)).alias("_n"),
        F.avg(F.abs(err)).alias("_mae"),
        F.avg(err * err).alias("_mse"),
        F.sum(err * err).alias("_sse"),
        F.var_pop(actual).alias("_var"),
        F.min(actual).alias("_ymin"),
        F.max(actual).alias("_ymax"),
        F.max(F.abs(err)).alias("_maxerr"),
    ]


def finish_metrics(df: DataFrame, keep: Sequence[str], rounded: bool) -> DataFrame:
    """Turn the partial aggregates into registros, mae, rmse and r2.

    R² is 1 - SSres/SStot, which may be negative; NULL below two rows; for a
    constant actual value it is 1 on a perfect fit and 0 otherwise.
    """
    n = F.col("_n")
    sstot = F.col("_var") * n
    r2 = (
        F.when(n < 2, F.lit(None).cast("double"))
        .when(
            F.col("_ymin") == F.col("_ymax"),
            F.when(F.col("_maxerr") == 0, F.lit(1.0)).otherwise(F.lit(0.0)),
        )
        .otherwise(1 - F.col("_sse") / sstot)
    )
    mae, rmse = F.col("_mae"), F.sqrt(F.col("_mse"))
    if rounded:
        mae, rmse, r2 = round_cents(mae), round_cents(rmse), round_cents(r2)
    return df.select(
        *keep,
        n.cast("long").alias("registros"),
        mae.alias("mae"),
        rmse.alias("rmse"),
        r2.alias("r2"),
    )


def regression_metrics(
    df: DataFrame,
    actual: str = "real",
    predicted: str = "predicha",
    by: Sequence[str | Column] = (),
    rounded: bool = False,
) -> DataFrame:
    """MAE, RMSE, R² and row count, overall or per group (NULL keys kept)."""
    parts = metric_partials(col(actual), col(predicted))
    if by:
        agg = df.groupBy(*by).agg(*parts)
        keys = [c for c in agg.columns if not c.startswith("_")]
    else:
        agg = df.agg(*parts)
        keys = []
    return finish_metrics(agg, keys, rounded)
