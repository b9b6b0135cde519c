"""Order-independent fingerprint of a table's multiset of rows.

Each row gets four independent 64-bit hashes of all its columns (each value
with its NULL flag, in column order).  Each hash is summed over all rows as
an exact decimal: addition does not depend on row order, file split or
partitioning, and a changed value, row or row count changes the sums except
with negligible chance.  The fingerprint is the SHA-256 of the row count and
the four sums.  The table is reduced by one aggregation with map-side
partial sums.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellcast.functions.columns import row_hash

WORDS = 4


def fingerprint(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row, or one per group of ``by``: registros and huella (64 lower-case hex characters)."""
    cols = list(df.columns)
    words = [row_hash(cols, seed).cast("decimal(20,0)").alias(f"w{seed}") for seed in range(WORDS)]
    sums = df.select(*by, *words).groupBy(*by).agg(
        F.count(F.lit(1)).alias("registros"),
        *[F.coalesce(F.sum(f"w{i}"), F.lit(0).cast("decimal(38,0)")).alias(f"s{i}") for i in range(WORDS)],
    )
    return sums.select(
        *by,
        "registros",
        F.sha2(
            F.concat_ws(
                "|", F.col("registros").cast("string"), *[F.col(f"s{i}").cast("string") for i in range(WORDS)]
            ),
            256,
        ).alias("huella"),
    )
