"""Exact order statistics without pulling a column into one task.

Spark's exact ``percentile`` keeps every distinct value of a group in one
aggregation buffer, and a global ``row_number`` runs in a single task.  Here
a quantile sketch brackets each requested rank, and the next pass counts the
rows between and inside all brackets of a group at once, without copying a
value.  As long as the brackets may hold many values, they are sketched and
narrowed again; then their few distinct values are counted one by one.  Every
step places the ranks by exact counts, so a bracket that misses its rank only
costs another pass.

The groups (features, models, bins) are few: their counts and brackets are
collected to the driver, and at most ``BRACKET_VALUES`` distinct values a rank.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Evenly spaced quantiles that a sketch is asked for.
STEPS = 1000
#: A sketched quantile is off by at most n / ACCURACY ranks.
ACCURACY = 10_000
#: A bracket that may hold more distinct values than this is narrowed before they are counted one by one.
BRACKET_VALUES = 2_000

#: For each group and rank still open: the bracket's ends and the most values it may hold.
Brackets = dict[tuple, dict[int, tuple[float, float, float]]]


def _around(sketch: Sequence[float], rank: int, n: int) -> tuple[float, float, float]:
    """A bracket around ``rank`` among the ``n`` sketched values."""
    slack = n / ACCURACY + 1
    first = max(0, math.floor((rank - slack) / n * STEPS))
    last = min(STEPS, math.ceil((rank + 1 + slack) / n * STEPS))
    return sketch[first], sketch[last], min(n, (last - first) / STEPS * n + 2 * slack)


def _with_zones(data: DataFrame, keys: list[str], brackets: Brackets) -> DataFrame:
    """Number the stretches of each group's values in ``_zone``: odd inside a bracket, even outside.

    One row per group is broadcast, so no value is copied.
    """
    rows = []
    for group, ranks in brackets.items():
        apart: list[list[float]] = []
        for lo, hi, _ in sorted(ranks.values()):
            if apart and lo <= apart[-1][1]:
                apart[-1][1] = max(hi, apart[-1][1])
            else:
                apart.append([lo, hi])
        rows.append((*group, [lo for lo, _ in apart], [hi for _, hi in apart]))
    ends = T.ArrayType(T.DoubleType())
    fields = [T.StructField(k, data.schema[k].dataType) for k in keys]
    edges = data.sparkSession.createDataFrame(
        rows, T.StructType([*fields, T.StructField("_lows", ends), T.StructField("_highs", ends)])
    )
    same = [data[k].eqNullSafe(edges[k]) for k in keys] or F.lit(True)
    zone = F.lit(0)
    for i in range(max(len(r[-1]) for r in rows)):
        zone += F.when(F.get("_lows", F.lit(i)) <= F.col("_v"), 1).otherwise(0)
        zone += F.when(F.get("_highs", F.lit(i)) < F.col("_v"), 1).otherwise(0)
    return data.join(F.broadcast(edges), same).select(*(data[k] for k in keys), "_v", zone.alias("_zone"))


def _place(rows: list[Row], keys: list[str], wanted: dict[tuple, Sequence[int]], found: dict[tuple, dict]) -> Brackets:
    """Answer the ranks that fall on a single value; return brackets for the others."""
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[k] for k in keys)].append(row)
    left: Brackets = {}
    for group, ranks in wanted.items():
        stretches = iter(sorted(groups[group], key=lambda r: r["_min"]))
        below, row = 0, next(stretches)
        for rank in sorted(set(ranks)):
            while rank >= below + row["_n"]:
                below, row = below + row["_n"], next(stretches)
            if row["_min"] == row["_max"]:
                found[group][rank] = row["_min"]
            elif row["_q"]:
                left.setdefault(group, {})[rank] = _around(row["_q"], rank - below, row["_n"])
            else:
                left.setdefault(group, {})[rank] = (row["_min"], row["_max"], row["_n"])
    return left


def values_at_ranks(
    df: DataFrame, keys: Sequence[str], value: str, ranks: Callable[[int], Sequence[int]], extra: Sequence = ()
) -> tuple[dict[tuple, Row], dict[tuple, dict[int, float]]]:
    """Exact values at 0-based ranks of ``value`` within each group.

    ``df`` holds the group ``keys`` and a numeric ``value``; NULL and NaN are
    ignored.  ``ranks(n)`` lists the ranks wanted from a group of ``n``
    values.  ``extra`` aggregates (over the cast value ``_v``) ride along in
    the first pass.  Returns two dicts by group: a row with ``_n``, ``_min``,
    ``_max`` and the extras, and the value at each rank.
    """
    keys = list(keys)
    data = df.select(*keys, F.col(value).cast("double").alias("_v")).where("_v IS NOT NULL AND NOT isnan(_v)")
    counts = [F.count("_v").alias("_n"), F.min("_v").alias("_min"), F.max("_v").alias("_max")]
    sketch = lambda of: F.percentile_approx(of, [i / STEPS for i in range(STEPS + 1)], ACCURACY).alias("_q")

    first = data.groupBy(*keys).agg(*counts, sketch("_v"), *extra).collect()
    stats = {tuple(row[k] for k in keys): row for row in first}
    found: dict[tuple, dict[int, float]] = {group: {} for group in stats}
    left = _place(first, keys, {g: ranks(row["_n"]) for g, row in stats.items() if row["_n"]}, found)
    while left:
        zones = _with_zones(data, keys, left)
        inside = F.when(F.col("_zone") % 2 == 1, F.col("_v"))
        if max(most for group in left.values() for _, _, most in group.values()) > BRACKET_VALUES:
            rows = zones.groupBy(*keys, "_zone").agg(*counts, sketch(inside))
        else:
            rows = zones.groupBy(*keys, "_zone", inside.alias("_inside")).agg(*counts, F.lit(None).alias("_q"))
        left = _place(rows.collect(), keys, left, found)
    return stats, found


def interpolated_quantiles(
    df: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float], extra: Sequence = ()
) -> dict[tuple, dict]:
    """Quantiles interpolated linearly at position q * (n - 1) of the sorted values.

    This is the default of pandas and NumPy and of DuckDB's quantile_cont.
    Returns {group: {"n": count, q: value or None}}.
    """

    def ranks(n: int) -> list[int]:
        return [end for q in probs for end in (math.floor(q * (n - 1)), math.ceil(q * (n - 1)))]

    stats, found = values_at_ranks(df, keys, value, ranks, extra)
    result: dict[tuple, dict] = {}
    for group, row in stats.items():
        n, at = row["_n"], found[group]
        result[group] = {"n": n, "min": row["_min"], "max": row["_max"]}
        result[group] |= {k: v for k, v in row.asDict().items() if not k.startswith("_") and k not in keys}
        for q in probs:
            pos = q * (n - 1)
            low = at.get(math.floor(pos))
            result[group][q] = low if low is None else low + (at[math.ceil(pos)] - low) * (pos - math.floor(pos))
    return result


def conformal_rank(n: int, coverage: float) -> int:
    """1-based rank of the split-conformal radius: min(ceil((n+1)·coverage), n).

    Computed in exact rational arithmetic, so 70 · 0.9 is 63, not 64.
    """
    c = Fraction(str(coverage))
    return min(math.ceil((n + 1) * c), n)


def kth_smallest(
    df: DataFrame, keys: Sequence[str], value: str, coverage: float
) -> dict[tuple, tuple[int, int, float | None]]:
    """Per group: (n, k, k-th smallest value) with k = conformal_rank(n, coverage)."""
    stats, found = values_at_ranks(df, keys, value, lambda n: [conformal_rank(n, coverage) - 1])
    out = {}
    for group, row in stats.items():
        k = conformal_rank(row["_n"], coverage) if row["_n"] else 0
        out[group] = (row["_n"], k, found[group].get(k - 1))
    return out
