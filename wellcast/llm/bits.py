"""Fixed-size bit tables for cheap membership tests before a join."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of an id table: 8 MB, however many ids it holds.
ID_BITS = 1 << 26


def long_table(values: np.ndarray) -> Column:
    """A constant array of 64-bit integers; Spark folds it into one literal before running."""
    return F.split(F.lit(",".join(map(str, values.astype(np.int64)))), ",").cast("array<bigint>")


def id_table(ids: DataFrame) -> np.ndarray:
    """A bit table of the one long column of ``ids``; its size is fixed, so very many ids make it less selective."""
    key = F.col(ids.columns[0])
    folded = key.bitwiseXOR(F.shiftright(key, 26)).bitwiseXOR(F.shiftright(key, 52)).bitwiseAND(ID_BITS - 1)
    spots = ids.select(folded.alias("spot")).select(F.shiftright("spot", 6).alias("at"), F.expr("shiftleft(1L, cast(spot & 63 AS int))").alias("bit"))
    found = spots.groupBy("at").agg(F.bit_or("bit").alias("bits")).toArrow()
    table = np.zeros(ID_BITS // 64, np.int64)
    table[found["at"].to_numpy()] = found["bits"].to_numpy()
    return table


def in_table(table: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Whether each of the 64-bit ids may be in the table; False is certain."""
    ids = ids.view(np.int64)
    at = (ids ^ (ids >> 26) ^ (ids >> 52)) & (ID_BITS - 1)
    return (table[at >> 6] >> (at & 63) & 1).astype(bool)


def split_by_ids(rows: DataFrame, ids: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
    """Rows whose long ``column`` may be among ``ids``, and rows where it is certainly not.

    It spares joins the shuffle of rows that cannot match.  The bit table behind
    it has a fixed size, so with very many ids more rows count as possible
    matches; the join that follows decides.  Null ids never match.  Python sees
    the ids alone, never the rows.
    """
    table = id_table(ids.select(F.col(column).cast("long").alias("id")).where("id IS NOT NULL"))

    @F.pandas_udf("boolean")
    def known(key: pd.Series) -> pd.Series:
        return pd.Series(in_table(table, key.to_numpy(np.int64)))

    maybe = known(F.coalesce(F.col(f"`{column}`").cast("long"), F.lit(0))) & F.col(f"`{column}`").isNotNull()
    return rows.where(maybe), rows.where(~maybe)


def without(rows: DataFrame, ids: DataFrame, column: str) -> DataFrame:
    """The rows whose ``column`` is not among ``ids``; only rows that may match are shuffled."""
    maybe, other = split_by_ids(rows, ids, column)
    return other.unionByName(maybe.join(ids.select(column), column, "left_anti").select(rows.columns))
