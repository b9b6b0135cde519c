"""A training corpus from raw documents: identify, deduplicate, decontaminate and mix.

Every stage takes (spark, docs, folder) and returns documents.  ``run`` writes each
stage's result to shared storage, from where the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellcast.llm.bits import split_by_ids, without
from wellcast.llm.decontamination import find_benchmark_items
from wellcast.llm.language_id import drop_unidentified, train_language_model
from wellcast.llm.mixing import mix_sources, write_out_mix
from wellcast.llm.near_duplicates import link_documents
from wellcast.llm.repeats import remove_repeats
from wellcast.session import materialized


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in none of the languages labelled in the corpus, such as encoded data or those without letters."""
    return drop_unidentified(docs, train_language_model(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of every class of near duplicates, and of repeated rows one."""
    linked = materialized(link_documents(docs), "linked")
    spare = linked.groupBy("doc_id").agg(F.min(F.col("doc_id") == F.col("component_id")).alias("leads"), F.count("*").alias("n"))
    spare = materialized(spare.where("n > 1 OR NOT leads").select(F.col("doc_id").alias("spare_id"), "leads"), "spare-copies")
    maybe, single = split_by_ids(docs, spare.withColumnRenamed("spare_id", "doc_id"), "doc_id")
    kept = maybe.join(spare, F.col("doc_id") == F.col("spare_id"), "left").where("coalesce(leads, true)")
    return single.unionByName(kept.select(docs.columns).dropDuplicates(["doc_id", "text"]))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 35 words or more found elsewhere; documents with nothing left go."""
    whole = docs.select("doc_id", "text", F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("row"))
    cut = remove_repeats(whole, keep_layout=True, carry=["row"]).where("n_removed = 0 OR n_removed < n_words")
    size = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("row.n_chars"))
    changed = {"text": F.col("text"), "n_chars": size.cast(docs.schema["n_chars"].dataType)}
    return cut.select(*(changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    found = find_benchmark_items(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return without(docs, materialized(found.select("doc_id").distinct(), "leaks"), "doc_id")


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents from each source up to its share of the mix, repeating epochs where needed."""
    return write_out_mix(mix_sources(docs, keep_rows=True))


STAGES = [
    ("language ID", identify_language),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("substring dedup", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing sources to target weights", mix_to_weights),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialized(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
