"""Scalar column expressions shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_cents(c: str | Column) -> Column:
    """Round half up to two decimals in doubles: floor(x * 100 + 0.5) / 100.

    Spark's ``round`` rounds the decimal representation, so 2.675 gives 2.68;
    this form is the same in every engine and NULL stays NULL.  Doubles from
    1e14 on have no cents to round and stay as they are.
    """
    v = col(c)
    return F.when(F.abs(v) < 1e14, F.floor(v * 100 + 0.5).cast("double") / 100).otherwise(v.cast("double"))


def month_start(year: str | Column, month: str | Column) -> Column:
    """First day of (year, month); NULL when either is NULL or out of range.

    ``make_date`` raises under ANSI mode for an invalid month, so the guard
    comes first.
    """
    y, m = col(year), col(month)
    valid = y.isNotNull() & m.isNotNull() & m.between(1, 12) & y.between(1, 9999)
    return F.when(valid, F.make_date(y, m, F.lit(1)))


def right_closed_band(
    value: str | Column,
    edges: Sequence[float],
    labels: Sequence[str],
    include_lowest: float | None = None,
) -> Column:
    """Label the right-closed band (edge_i, edge_i+1] that holds ``value``.

    ``labels`` has one more entry than ``edges``: the first label takes every
    value up to ``edges[0]`` and the last everything above ``edges[-1]``.
    With ``include_lowest`` the first band starts there, closed, and values
    below it get NULL.  NULL input gives NULL.
    """
    v = col(value)
    if len(labels) != len(edges) + 1:
        raise ValueError("labels must have one more entry than edges")
    expr = None
    for edge, label in zip(edges, labels[:-1]):
        cond = v <= F.lit(edge)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    expr = expr.otherwise(labels[-1])
    if include_lowest is not None:
        expr = F.when(v >= F.lit(include_lowest), expr)
    return F.when(v.isNotNull(), expr)


# Bands of actual production used by the training report (en dashes).
REPORT_BAND_EDGES = (10.0, 100.0, 500.0)
REPORT_BAND_LABELS = ("0–10", "10–100", "100–500", ">500")

# Five-way bands of the exploration notebook (hyphens); 0 is the lowest value.
NOTEBOOK_BAND_EDGES = (100.0, 500.0, 1000.0, 5000.0)
NOTEBOOK_BAND_LABELS = ("0-100", "100-500", "500-1000", "1000-5000", ">5000")


def report_band(value: str | Column) -> Column:
    return right_closed_band(value, REPORT_BAND_EDGES, REPORT_BAND_LABELS)


def notebook_band(value: str | Column) -> Column:
    return right_closed_band(
        value, NOTEBOOK_BAND_EDGES, NOTEBOOK_BAND_LABELS, include_lowest=0.0
    )


def is_finite(c: str | Column) -> Column:
    v = col(c)
    return v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))


def row_hash(columns: list[str], seed: int = 0, murmur: bool = False) -> Column:
    """A 64-bit (or 32-bit Murmur3) hash of whole rows over ``columns``.

    Each value is hashed with its NULL flag, in column order, so NULL and an
    empty string differ and values cannot shift between columns.  Different
    seeds give independent hashes.
    """
    parts = [F.lit(seed)]
    for c in columns:
        parts += [F.col(f"`{c}`"), F.col(f"`{c}`").isNull()]
    return F.hash(*parts) if murmur else F.xxhash64(*parts)
