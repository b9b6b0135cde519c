"""Decline curves: how fast each well's oil falls after its best month.

The curve is Arps' hyperbolic decline q(t) = qi / (1 + b di t)^(1/b), which
turns into qi exp(-di t) as b goes to 0, fitted to the logarithm of the oil.
"""

from __future__ import annotations

import functools

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from wellcast.functions.columns import month_start
from wellcast.streaming.current_records import reduce_records, rejection_reason

MIN_MONTHS = 12
#: Decline rates tried first; the steps around the best one are then cut finer.
RATES = np.concatenate([[0.0], np.logspace(-6, 0, 73)])
BENDS = np.linspace(0, 1, 21)
CURVE = StructType([StructField(name, DoubleType()) for name in ("qi", "di", "b", "error")])


def _log_fall(t: np.ndarray, di, b) -> np.ndarray:
    """ln(qi / q(t))."""
    x = di * t
    if np.all(b > 0):
        x *= b
        return np.log1p(x, out=x) / b
    return np.where(b > 0, np.log1p(b * x) / np.where(b > 0, b, 1.0), x)


def _errors(t: np.ndarray, y: np.ndarray, di: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Mean squared error for each row's bend and its rates; the best qi is known, which leaves a variance."""
    gap = _log_fall(t, di[..., None], b[:, None, None])
    gap += y
    gap -= gap.mean(axis=-1, keepdims=True)
    return np.einsum("ijk,ijk->ij", gap, gap) / len(t)


@functools.lru_cache(maxsize=4)
def _falls(months: int) -> np.ndarray:
    """ln(qi / q(t)) of the bends and rates tried first, for every month."""
    return _log_fall(np.arange(months), RATES[:, None], BENDS[:, None, None])


def _first_errors(t: np.ndarray, y: np.ndarray) -> np.ndarray:
    """``_errors`` of the bends and rates tried first, from sums over a table that all wells share."""
    falls = _falls(-(-(int(t[-1]) + 1) // 96) * 96)
    there, oil = np.zeros((2, falls.shape[-1]))
    there[t.astype(int)], oil[t.astype(int)] = 1, y - y.mean()
    # Not as matrix products: those would start threads in each of a machine's tasks.
    over = functools.partial(np.einsum, "ijk,k->ij")
    squares = over(_squares(falls.shape[-1]), there) + 2 * over(falls, oil) + (oil**2).sum()
    return (squares - over(falls, there) ** 2 / len(t)) / len(t)


@functools.lru_cache(maxsize=4)
def _squares(months: int) -> np.ndarray:
    return _falls(months) ** 2


def _best_rates(t: np.ndarray, y: np.ndarray, bends: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each bend b, the decline rate with the least error, and that error.

    The search starts from the rates ``first``.  Between three rates a convex error
    cannot fall further below the middle one than it rises beside it, so bends that
    cannot become the best any more are not searched further.
    """
    rates, least = np.zeros(len(bends)), np.full(len(bends), np.inf)
    left, tried = np.arange(len(bends)), np.tile(first, (len(bends), 1))
    for step in range(6):
        shared = step == 0 and bends is BENDS
        errors = _first_errors(t, y) if shared else _errors(t, y, tried, bends[left])
        rows, best = np.arange(len(left)), errors.argmin(axis=1)
        below, above = np.maximum(best - 1, 0), np.minimum(best + 1, tried.shape[1] - 1)
        rates[left], least[left] = tried[rows, best], errors[rows, best]
        rise = np.maximum(errors[rows, below], errors[rows, above]) - errors[rows, best]
        # Neighbouring rates may lie a fifth further apart on one side than on the other.
        near = (errors[rows, best] - 1.25 * rise <= least.min()) | (below == best) | (above == best)
        low, high = tried[rows, below][near], tried[rows, above][near]
        left, tried = left[near], low[:, None] + (high - low)[:, None] * np.linspace(0, 1, 17)
    return rates, least


def fit_decline(t: np.ndarray, oil: np.ndarray) -> tuple[float, float, float, float]:
    """(qi, di, b, error) with the least mean squared error of ln oil, 0 <= di <= 1 and 0 <= b <= 1.

    ``t`` counts whole months from 0, ascending.
    """
    y = np.log(oil)
    bends, first, found = BENDS, RATES, (np.inf, 0.0, 0.0)
    for _ in range(4):
        rates, errors = _best_rates(t, y, bends, first)
        i = int(errors.argmin())
        found = min(found, (float(errors[i]), float(rates[i]), float(bends[i])))
        beside = slice(max(i - 1, 0), i + 2)
        # A bend between two others has its best rate between theirs.
        low, high = np.searchsorted(RATES, [rates[beside].min(), rates[beside].max()])
        first = RATES[max(low - 3, 0) : high + 3]
        bends = np.linspace(bends[beside][0], bends[beside][-1], 9)
    error, di, b = found
    return float(np.exp((y + _log_fall(t, di, b)).mean())), di, b, error


@F.pandas_udf(CURVE)
def _curves(t: pd.Series, oil: pd.Series) -> pd.DataFrame:
    fits = [fit_decline(np.asarray(a, float), np.asarray(b, float)) for a, b in zip(t, oil)]
    return pd.DataFrame(fits, columns=CURVE.names)


def decline_curves(records: DataFrame, min_months: int = MIN_MONTHS) -> DataFrame:
    """One row per well with at least ``min_months`` months of oil from its best month on.

    ``records`` may hold every revision; the current one of each month counts,
    if it has oil.  Of equal best months the latest is taken.  Months without
    oil are left out of the fit.  A well has one value a month, so its list of
    months stays short however often they were published.
    """
    current = reduce_records(records.where(rejection_reason().isNull()))
    oil = current.select("idpozo", (F.col("anio") * 12 + F.col("mes") - 1).alias("month"), F.col("actual.prod_pet").alias("oil"))
    wells = oil.where("oil > 0").groupBy("idpozo").agg(
        F.max(F.struct("oil", "month")).alias("peak"), F.sort_array(F.collect_list(F.struct("month", "oil"))).alias("points")
    )
    start = F.col("peak.month")
    since = wells.select(
        "idpozo",
        month_start(F.floor(start / 12).cast("int"), (start % 12 + 1).cast("int")).alias("pico"),
        start.alias("start"),
        F.filter("points", lambda p: p.month >= start).alias("points"),
    ).where(F.size("points") >= min_months)
    fitted = since.withColumn("curve", _curves(F.transform("points", lambda p: p.month - F.col("start")), F.col("points.oil")))
    return fitted.select("idpozo", "pico", F.size("points").cast("long").alias("meses"), "curve.*")
