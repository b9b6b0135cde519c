"""Collocations: phrases whose words occur together more often than apart.

Words and phrases are mined in the manner of Toivonen.  A sample of the
documents proposes what may be frequent.  A full pass then counts the negative
border: whatever was not proposed although all its shorter parts were.  What
turns out to be frequent there is added and opens a new border, which further
passes count until no border phrase is frequent.  A last pass counts all that
was proposed or added.  The result is exact whatever the sample holds; a good
sample only saves counting and passes.

Borders are long lists of rare phrases, so they travel as packed 64-bit keys
with their counts; only phrases that may be frequent are ever spelled out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellcast.llm import words as w
from wellcast.llm.bits import id_table, in_table
from wellcast.session import materialized

#: Share of the documents that proposes phrases.
SAMPLE = 0.25
#: Bytes of text whose phrases are counted together before they leave a task.
COUNT_BYTES = 2 << 20
#: Parts in which each language's phrases are ranked before the last ranking.
RANK_PARTS = 64

# What a byte is: 0 part of a word, 1 a blank between words, 2 the end of a piece of text.
_KIND = np.zeros(256, np.uint8)
_KIND[[0x20, 0x09]] = 1
_KIND[[*b".,;:!?", *range(0x0A, 0x0E)]] = 2

_COUNTS = "lang string, size int, phrase string, n long"


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The lower-cased words of all texts, the text of each, and a number for the piece it lies in."""
    lower = pc.ascii_lower(pc.fill_null(texts, ""))
    offsets = np.frombuffer(lower.buffers()[1], np.int32)[lower.offset : lower.offset + len(lower) + 1]
    data = lower.buffers()[2]
    kind = _KIND[np.frombuffer(data, np.uint8)[: offsets[-1]]] if offsets[-1] else np.empty(0, np.uint8)
    edge = np.zeros(len(kind) + 1, bool)
    edge[offsets] = True
    inside = np.concatenate([[False], kind == 0, [False]])
    begins = np.flatnonzero(inside[1:-1] & (~inside[:-2] | edge[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | edge[1:])) + 1
    # Words and the gaps between them share one buffer; every second entry is a word.
    bounds = np.stack([begins, ends], 1).ravel().astype(np.int32)
    if not len(begins):
        return pa.array([], pa.string()), begins, begins
    mixed = pa.Array.from_buffers(pa.string(), len(bounds) - 1, [None, pa.py_buffer(bounds), data])
    piece = np.cumsum((kind == 2) | edge[:-1])[begins]
    return mixed.take(pa.array(np.arange(0, len(bounds), 2))), np.searchsorted(offsets, begins, side="right") - 1, piece


def _levels(part: pa.RecordBatch, longest: int, table: np.ndarray | None, earlier: np.ndarray | None):
    """The distinct words of a slice of texts, then its distinct phrases of two words, and so on.

    A phrase is open if the table may hold both its parts that are one word
    shorter; without a table, every phrase is.  Yields for each size the first
    place of each open phrase, its key, its count, whether the table may hold
    it, and whether it is open now but was not under the ``earlier`` table; and
    a function that spells phrases with their languages.
    """
    words, doc, piece = _words(part.column("text"))
    if not len(words):
        return
    coded, langs = words.dictionary_encode(), part.column("lang").dictionary_encode()
    spelled = coded.dictionary
    unit, word = np.unique(
        langs.indices.to_numpy()[doc].astype(np.int64) * len(spelled) + coded.indices.to_numpy(), return_inverse=True
    )
    lang_of, spelling = unit // len(spelled), unit % len(spelled)
    name = lambda values: pd.util.hash_array(values.to_numpy(zero_copy_only=False), categorize=False)
    hashes = w.mix(name(spelled)[spelling] ^ name(langs.dictionary)[lang_of])

    def spell(at: np.ndarray, size: int) -> tuple[pa.Array, pa.Array]:
        texts = [spelled.take(pa.array(spelling[word[at + k]])) for k in range(size)]
        return langs.dictionary.take(pa.array(lang_of[word[at]])), pc.binary_join_element_wise(*texts, " ")

    phrase, rolling = np.zeros(len(word), np.int64), np.zeros(len(word), np.uint64)
    passes = passed = np.ones(len(word) + 1, bool)
    for size in range(1, min(longest, len(word)) + 1):
        last = len(word) - size + 1
        both = lambda x: x[:last] & x[1 : last + 1]
        was_open = both(passed)
        at = np.flatnonzero(both(passes) & (piece[:last] == piece[size - 1 :]))
        rolling = rolling[:last] * w.STEP + hashes[word[size - 1 :]]
        _, first, inverse, n = np.unique(
            phrase[at] * len(unit) + word[at + size - 1], return_index=True, return_inverse=True, return_counts=True
        )
        first = at[first]
        keys = w.mix(rolling[first], size)
        held = np.zeros(len(first), bool) if table is None else in_table(table, keys)
        yield size, first, keys, n, held, ~was_open[first] if earlier is not None else ~held, spell
        phrase = np.zeros(last, np.int64)
        phrase[at] = inverse
        passes, before = np.zeros(last, bool), np.zeros(last, bool)
        passes[at] = True if table is None else held[inverse]
        if earlier is not None:
            before[at] = in_table(earlier, keys)[inverse] & was_open[at]
        passed = before


def _border_rows(longest: int, buckets: int, table: np.ndarray | None = None, earlier: np.ndarray | None = None):
    """Map texts to the keys and counts of open phrases that the table does not hold."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in w.slices(batches, size=COUNT_BYTES):
            for _, _, keys, n, held, fresh, _ in _levels(part, longest, table, earlier):
                keys, n = keys[~held & fresh], n[~held & fresh]
                if len(keys):
                    bucket = ((keys >> np.uint64(32)) % np.uint64(buckets)).astype(np.int32)
                    yield w.bucket_rows(bucket, {"keys": keys, "n": n.astype(np.uint32)})

    return rows


def _frequent_keys(least: int):
    def rows(table: pa.Table) -> pa.Table:
        keys, n = w.unpack(table["keys"], np.uint64), w.unpack(table["n"], np.uint32)
        order = np.argsort(keys)
        first = np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]))
        often = np.add.reduceat(n[order].astype(np.int64), first) >= least
        return pa.table({"key": keys[order[first[often]]].view(np.int64)})

    return rows


def _held_rows(longest: int, table: np.ndarray):
    """Map texts to the words and phrases that the table holds, with their counts, and to each language's number of words."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in w.slices(batches, size=COUNT_BYTES):
            for size, first, _, n, held, _, spell in _levels(part, longest, table, None):
                lang, phrase = spell(first[held], size)
                yield _counts(lang, size, phrase, n[held])
                if size == 1:
                    lang, _ = spell(first, size)
                    yield _counts(lang, 0, pa.array([""] * len(n), pa.string()), n)

    return rows


def _counts(lang: pa.Array, size: int, phrase: pa.Array, n: np.ndarray) -> pa.RecordBatch:
    if size == 0:
        total = pa.table({"lang": lang, "n": n}).group_by("lang").aggregate([("n", "sum")])
        lang, n = total["lang"].combine_chunks(), total["n_sum"].to_numpy()
        phrase = phrase.slice(0, len(n))
    return pa.RecordBatch.from_pydict(
        {"lang": lang, "size": pa.array(np.full(len(n), size, np.int32)), "phrase": phrase, "n": n.astype(np.int64)}
    )


def frequent_phrases(docs: DataFrame, longest: int, least: int) -> DataFrame:
    """Exact counts of all words and phrases of up to ``longest`` words that occur ``least`` times in a language.

    ``docs`` has the columns ``text`` and ``lang``.  Returns ``lang``, ``size``
    (words), ``phrase`` and ``n``; size 0 holds each language's number of words.
    """
    buckets = w.bucket_count(docs)

    def often(docs: DataFrame, rows, least: int) -> np.ndarray:
        packed = docs.mapInArrow(rows, "bucket int, keys binary, n binary")
        return id_table(packed.groupBy("bucket").applyInArrow(_frequent_keys(least), "key long"))

    table, earlier = often(docs.sample(SAMPLE, seed=1), _border_rows(longest, buckets), max(2, int(least * SAMPLE))), None
    # Each pass finds phrases at least one word longer than the pass before, so the longest ones close the search.
    for _ in range(longest):
        wider = table | often(docs, _border_rows(longest, buckets, table, earlier), least)
        if (wider == table).all():
            break
        table, earlier = wider, table
    counted = docs.mapInArrow(_held_rows(longest, table), _COUNTS).groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n"))
    return materialized(counted.where(f"size = 0 OR n >= {least}"), "phrases")


def _run(words: Column, begin: int, size) -> Column:
    return F.array_join(F.slice(words, begin + 1, size), " ")


def mine_phrases(
    docs: DataFrame, text: str = "text", lang: str = "lang", longest: int = 3, least: int = 10, top: int = 2000, inside: int = 50
) -> DataFrame:
    """Each language's ``top`` phrases of 2 to ``longest`` words by how strongly their words attract each other.

    Letters A-Z are lower-cased; phrases do not cross the marks ``. , ; : ! ?``
    or line ends.  A phrase with ``a`` >= ``least`` occurrences is cut in two
    where 1000000 * a * a / (l * r) is smallest, ``l`` and ``r`` being the
    occurrences of both parts; that value, rounded down, is its ``score``.
    Phrases that lie in a longer one with at least ``inside`` percent of their
    occurrences are left out.  Ties go to the more frequent, then to the first
    in byte order.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of
    the language) and ``score``.  A missing language counts as ``und``, a
    missing text as empty; repeated rows count each time; an empty table gives
    an empty result.  ``docs`` is read several times, so pass a stored table.
    """
    docs = docs.select(F.col(text).alias("text"), F.coalesce(F.col(lang), F.lit("und")).alias("lang"))
    counted = frequent_phrases(docs, longest, least)
    known = counted.where("size > 0").select("lang", "phrase", "n")
    phrases = counted.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"))
    words = F.split("phrase", " ")

    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", _run(words, 0, F.col("k")).alias("head"), F.array_join(F.slice(words, F.col("k") + 1, F.col("size")), " ").alias("tail"))
    cuts = cuts.join(known.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l")), ["lang", "head"])
    cuts = cuts.join(known.select("lang", F.col("phrase").alias("tail"), F.col("n").alias("r")), ["lang", "tail"])
    exact = {c: F.col(c).cast("decimal(15,0)") for c in "alr"}
    cuts = cuts.withColumn("square", F.lit(1000000).cast("decimal(7,0)") * (exact["a"] * exact["a"])).withColumn("both", exact["l"] * exact["r"])
    weakest = F.min(F.struct(F.expr("square div both").alias("score"), "k", "l", "r")).alias("cut")
    scored = cuts.groupBy("lang", "phrase", "a").agg(weakest)

    shorter = [
        F.when((F.col("size") > m) & (F.col("size") >= s + m), _run(words, s, m))
        for m in range(2, longest)
        for s in range(longest - m + 1)
    ]
    if shorter:
        parts = phrases.where("size > 2").select("lang", "a", F.explode(F.array(*shorter)).alias("phrase")).where("phrase IS NOT NULL")
        parts = parts.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
        scored = scored.join(parts, ["lang", "phrase"], "left").where(f"longer IS NULL OR 100 * longer < {inside} * a")

    order = [F.desc("cut.score"), F.desc("a"), "phrase"]
    part = F.pmod(F.hash("phrase"), F.lit(RANK_PARTS))
    first = scored.withColumn("part", part).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order)))
    ranked = first.where(F.col("rank") <= top).withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
    totals = counted.where("size = 0").select("lang", "n")
    return ranked.where(F.col("rank") <= top).join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"
    )


def document_phrases(spark, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of two or three words in each language of the documents."""
    return mine_phrases(spark.read.parquet(f"{folder}/documents.parquet"))
