"""Mixing sources to target weights, counted in words.

Every document gets a hash-random key.  Within its source the documents are
ranged by that key, and running sums of their sizes say where the source's
budget ends.  The running sum has two levels, key ranges and the documents
inside one range, so a source with a third of all rows is summed in many
tasks.  A budget above the source's size takes whole epochs first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Key ranges per source.
RANGES = 4096
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """Words each source should give (adds ``target``) from ``source`` and ``source_size``.

    Sources in code-point order, null last, take the weights in turn and
    split ``share`` times all words by them.  No target exceeds ``most``
    times its source's size; what is cut is shared anew by weight until none
    is above.  That end state sets every target to the lesser of its cap and
    weight x level; the level is the greatest one that a prefix of the
    sources, ordered by cap / weight, allows.  One row per source is sorted.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int")).cast("double"))
    capped = weighted.withColumn("cap", F.col("source_size") * F.lit(float(most)))
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    every = Window.partitionBy()
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    level = (share * F.sum("source_size").over(every) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / (
        F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    )
    return (
        capped.withColumn("level", level)
        .withColumn("level", F.max("level").over(every))
        .withColumn("target", F.least("cap", F.greatest(F.lit(0.0), F.col("weight") * F.col("level"))))
        .select("source", "source_size", "target")
    )


def mix_sources(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 0,
    keep_rows: bool = False,
) -> DataFrame:
    """How many words the mix takes from every document.

    Returns ``doc_id``, ``size`` (words of the whole text, 0 for null),
    ``source``, ``source_size``, ``target`` and ``taken``, one row per input row.
    Whole epochs count ``size`` each; the last, partial epoch runs through the
    source in key order and cuts its last document at the exact budget.
    The key depends on the id, the text and ``seed`` only, so reruns agree; equal
    repeated rows are counted each.  Null is a source of its own.  With
    ``keep_rows``, the column ``row`` holds all columns of the input row.
    """
    more = [F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")] if keep_rows else []
    sized = docs.select(
        F.col(doc_id).alias("doc_id"), word_count(F.col(text)).alias("size"), F.col(source).alias("source"),
        F.xxhash64(F.lit(seed), doc_id, text).alias("key"),
        F.concat(F.lit("="), F.col(source).cast("string")).alias("origin"), *more,
    ).withColumn("origin", F.coalesce("origin", F.lit("")))
    ranged = sized.withColumn("range", F.shiftright(F.shiftrightunsigned("key", 1), 63 - RANGES.bit_length() + 1))
    ranges = ranged.groupBy("source", "origin", "range").agg(F.sum("size").alias("range_size"))
    targets = source_targets(ranges.groupBy("source").agg(F.sum("range_size").alias("source_size")), weights, share, most)
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.withColumn("start", F.coalesce(F.sum("range_size").over(earlier), F.lit(0))).drop("range_size")
    budget = F.floor("target").cast("long")
    plan = (
        starts.alias("s")
        .join(targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source")))
        .select(
            "origin", "range", "start", "source_size", "target",
            F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0).alias("epochs"),
        )
        .withColumn("rest", budget - F.col("epochs") * F.col("source_size"))
    )
    inside = Window.partitionBy("origin", "range").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = ranged.withColumn("ahead", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    part = F.greatest(F.lit(0), F.least(F.col("size"), F.col("rest") - F.col("start") - F.col("ahead")))
    # The join reuses the partitioning of the running sums, so rows are shuffled once.
    return placed.join(plan, ["origin", "range"]).select(
        "doc_id", "size", "source", "source_size", "target",
        (F.col("epochs") * F.col("size") + part).cast("long").alias("taken"), *(["row"] if keep_rows else []),
    )


def write_out_mix(mixed: DataFrame, text: str = "text") -> DataFrame:
    """The rows of a mix, once per epoch that takes them, with their columns and ``epoch`` from 0.

    ``mixed`` comes from ``mix_sources`` with ``keep_rows``.  A document cut by its
    source's budget keeps its first words, joined by one space.  Documents
    without words take no part.  An input column named ``epoch`` is replaced.
    """
    columns = [c for c in mixed.schema["row"].dataType.names if c != "epoch"]
    copies = F.sequence(F.lit(0), F.ceil(F.col("taken") / F.col("size")).cast("int") - 1)
    rows = mixed.where("taken > 0").select("row", "size", "taken", F.explode(copies).alias("epoch"))
    rest = F.least(F.col("size"), F.col("taken") - F.col("epoch") * F.col("size")).cast("int")
    whole = F.col("row")[text]
    first_words = F.array_join(F.slice(F.regexp_extract_all(whole, F.lit(WORD), F.lit(0)), F.lit(1), rest), " ")
    cut = F.when(rest < F.col("size"), first_words).otherwise(whole)
    return rows.select(*((cut if c == text else F.col("row")[c]).alias(c) for c in columns), "epoch")


def mixed_documents(spark, folder: str) -> DataFrame:
    """Words taken from every document for a mix of all sources, 1.5 times the corpus in size."""
    mixed = mix_sources(spark.read.parquet(f"{folder}/documents.parquet"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")
