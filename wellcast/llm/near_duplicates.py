"""Exact n-gram Jaccard join over whole documents, as classes of linked documents.

Relations between sets save most of the work of the join:

* documents with equal shingle sets are one set;
* a set that is verified to be similar to a leading set takes over the leader's
  answers, so only sets outside its class remain to be looked for;
* the index of rare shingles then finds exactly those remaining links.  Its
  lists are kept in blocks ordered by class, set size and shingle position.
  Two blocks are skipped together when their sizes or positions rule out the
  wanted overlap, and blocks of one class are never compared.

The first two steps only ever use verified links, and the last one is
complete, so the classes are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellcast.llm import words as w
from wellcast.llm.bits import split_by_ids
from wellcast.llm.components import components
from wellcast.session import materialized

#: Independent minimum hashes under which similar sets meet their leader.
LEADER_KEYS = 4
#: Shingles moved to the end of the index order because many documents hold them.
COMMON_SHINGLES = 1 << 17
#: Pairs of index entries looked at in one step inside a task.
PAIR_STEP = 1 << 21
#: Entries of one block of an index list.
BLOCK = 32

_SET = (
    "doc_id long, n_shingles int, set_a long, set_b long, leaders array<long>, "
    "sketch binary, rare binary, common array<long>, first_common int"
)


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of every text; a shorter text is one shingle."""
    hashes, starts = w.word_hashes(pc.ascii_lower(pc.fill_null(texts, "")))
    every = w.window_hashes(hashes, size)
    out = []
    for lo, hi in zip(starts[:-1].tolist(), starts[1:].tolist()):
        n = hi - lo
        out.append(np.unique(every[lo : hi - size + 1] if n >= size else w.window_hashes(hashes[lo:hi], n) if n else every[:0]))
    return out


def needed(a, b, percent: int):
    """Least overlap of sets of sizes ``a`` and ``b`` whose similarity reaches ``percent``."""
    return -(-(a + b) * percent // (100 + percent))


def _common_rows(size: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in w.slices(batches):
            found, count = np.unique(
                np.concatenate(shingle_sets(part.column("text"), size)), return_counts=True
            )
            often = count > 1
            yield pa.RecordBatch.from_pydict(
                {"shingle": found[often].view(np.int64), "n": count[often].astype(np.int64)}
            )

    return rows


def _common_shingles(docs: DataFrame, size: int) -> np.ndarray:
    """The most frequent shingles, rarest first, by lossy counting over all documents.

    They only set the order of the index, on which no result depends.
    """
    top = (
        docs.mapInArrow(_common_rows(size), "shingle long, n long")
        .groupBy("shingle")
        .agg(F.sum("n").alias("n"))
        .orderBy(F.desc("n"), "shingle")
        .limit(COMMON_SHINGLES)
        .toPandas()
    )
    return top["shingle"].to_numpy(np.int64).view(np.uint64)[::-1].copy()


def _sketch(values: np.ndarray) -> bytes:
    """A bitmap of the set, about two to four bits a shingle; its length is a power of two."""
    bits = max(64, 1 << int(2 * len(values) - 1).bit_length())
    table = np.zeros(bits, bool)
    table[(values & np.uint64(bits - 1)).astype(np.int64)] = True
    return np.packbits(table).tobytes()


def _set_rows(size: int, percent: int, common: np.ndarray):
    order = np.argsort(common)
    sorted_common = common[order]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in w.slices(batches):
            out = {name.split()[0]: [] for name in _SET.split(", ")}
            for doc_id, values in zip(part.column("doc_id").to_pylist(), shingle_sets(part.column("text"), size)):
                n = len(values)
                prefix = n - -(-n * percent // 100) + 1 if n else 0
                at = np.searchsorted(sorted_common, values)
                at[at == len(sorted_common)] = 0
                often = sorted_common[at] == values if len(sorted_common) else np.zeros(n, bool)
                rare = values[~often]
                rest = max(0, prefix - len(rare))
                ranked = common[np.sort(order[at[often]])[:rest]] if rest else values[:0]
                mixed = [w.mix(values, k) for k in range(2 + LEADER_KEYS)]
                out["doc_id"].append(doc_id)
                out["n_shingles"].append(n)
                out["set_a"].append(int(mixed[0].sum(dtype=np.uint64).view(np.int64)))
                out["set_b"].append(int(mixed[1].sum(dtype=np.uint64).view(np.int64)))
                out["leaders"].append([int(m.min().view(np.int64)) for m in mixed[2:]] if n else [])
                out["sketch"].append(_sketch(values) if n else b"")
                out["rare"].append(rare[:prefix].tobytes())
                out["common"].append(ranked.view(np.int64))
                out["first_common"].append(len(rare))
            yield pa.RecordBatch.from_pydict(out, schema=pa.schema([
                ("doc_id", pa.int64()), ("n_shingles", pa.int32()), ("set_a", pa.int64()), ("set_b", pa.int64()),
                ("leaders", pa.list_(pa.int64())), ("sketch", pa.binary()), ("rare", pa.binary()),
                ("common", pa.list_(pa.int64())), ("first_common", pa.int32()),
            ]))

    return rows


def _within_reach(percent: int):
    """Drop pairs whose sketches prove that the sets share too little."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for n, m, x, y in zip(*(batch.column(c).to_pylist() for c in ("n_a", "n_b", "sketch_a", "sketch_b"))):
                x, y = np.frombuffer(x, np.uint8), np.frombuffer(y, np.uint8)
                short = min(len(x), len(y))
                x = np.bitwise_or.reduce(x.reshape(-1, short))
                y = np.bitwise_or.reduce(y.reshape(-1, short))
                most = min(n - int(np.bitwise_count(x & ~y).sum()), m - int(np.bitwise_count(y & ~x).sum()))
                keep.append(most >= needed(n, m, percent))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return rows


def _similar(size: int, percent: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in w.slices(iter([batch]), "text_a"):
                keep = []
                left, right = (shingle_sets(part.column(c), size) for c in ("text_a", "text_b"))
                for x, y in zip(left, right):
                    both = len(np.intersect1d(x, y, assume_unique=True))
                    keep.append(100 * both >= percent * (len(x) + len(y) - both))
                yield part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return rows


def _verified(pairs: DataFrame, sets: DataFrame, docs: DataFrame, size: int, percent: int, step: str) -> DataFrame:
    """The pairs (columns ``a``, ``b``) whose whole texts are similar enough."""
    side = lambda x: sets.select(
        F.col("doc_id").alias(x), F.col("n_shingles").alias(f"n_{x}"), F.col("sketch").alias(f"sketch_{x}")
    )
    near = materialized(
        pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(_within_reach(percent), "a long, b long"),
        f"{step}-pairs",
    )
    texts, _ = split_by_ids(docs, near.select(F.explode(F.array("a", "b")).alias("doc_id")), "doc_id")
    both = near.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a").join(
        texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b"
    )
    return materialized(both.mapInArrow(_similar(size, percent), "a long, b long"), f"{step}-links")


def _posting_rows(buckets: int, mixed: np.ndarray):
    """Map sets to the entries of their index shingles: hash, document, class, set size, position."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, batch.num_rows, 4096):
                part = batch.slice(lo, 4096)
                rare = [np.frombuffer(x, np.uint64) for x in part.column("rare").to_pylist()]
                counts = np.array([len(x) for x in rare], np.int64)
                inside = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
                common = part.column("common")
                more = pc.list_value_length(common).to_numpy(zero_copy_only=False).astype(np.int64)
                late = np.arange(more.sum()) - np.repeat(np.cumsum(more) - more, more)
                late += np.repeat(part.column("first_common").to_numpy(), more)
                shared = pc.list_flatten(common).to_numpy(zero_copy_only=False).view(np.uint64)
                use = np.isin(shared, mixed)
                row = np.concatenate([np.repeat(np.arange(part.num_rows), counts), np.repeat(np.arange(part.num_rows), more)[use]])
                shingle = np.concatenate([*rare, shared[use]])
                if not len(shingle):
                    continue
                ids = part.column("doc_id").to_numpy()
                apart = part.column("component").to_numpy() ^ ids
                yield w.bucket_rows(
                    ((shingle >> np.uint64(32)) % np.uint64(buckets)).astype(np.int32),
                    {
                        "shingles": shingle.astype(np.uint32),
                        "ids": ids[row],
                        "apart": apart[row],
                        "sizes": part.column("n_shingles").to_numpy()[row],
                        "places": np.concatenate([inside, late[use]]).astype(np.int32),
                    },
                )

    return rows


def _partners(first: np.ndarray, last: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All (i, j) with first[i] <= j < last[i], in steps of about ``PAIR_STEP``."""
    count = np.maximum(last - first, 0)
    total = np.cumsum(count)
    lo = 0
    while lo < len(count):
        base = total[lo - 1] if lo else 0
        hi = max(lo + 1, int(np.searchsorted(total, base + PAIR_STEP, side="right")))
        c = count[lo:hi]
        i = np.repeat(np.arange(lo, hi), c)
        yield i, first[i] + np.arange(len(i)) - np.repeat(np.cumsum(c) - c, c)
        lo = hi


def _candidates(percent: int):
    """Pairs of one bucket that share an index shingle, lie in different classes and can reach the overlap."""

    def rows(table: pa.Table) -> pa.Table:
        names = (("shingles", np.uint32), ("ids", np.int64), ("apart", np.int64), ("sizes", np.int32), ("places", np.int32))
        shingles, ids, apart, sizes, places = (w.unpack(table[c], kind) for c, kind in names)
        order = np.argsort(shingles, kind="stable")
        met = np.diff(shingles[order]) == 0
        shared = np.zeros(len(order), bool)
        shared[1:] |= met
        shared[:-1] |= met
        pick = order[shared]
        shingles, ids, sizes, places = shingles[pick], ids[pick], sizes[pick].astype(np.int64), places[pick].astype(np.int64)
        group = apart[pick] ^ ids
        order = np.lexsort((places, sizes, group, shingles))
        shingles, ids, group, sizes, places = (x[order] for x in (shingles, ids, group, sizes, places))
        n = len(ids)
        found = [np.empty((0, 2), np.int64)]
        if n:
            new_list = np.diff(shingles, prepend=~shingles[:1]) != 0
            new_class = new_list | (np.diff(group, prepend=~group[:1]) != 0)
            run = np.flatnonzero(new_class)
            inside = np.arange(n) - np.repeat(run, np.diff(np.append(run, n)))
            block = np.flatnonzero(inside % BLOCK == 0)
            block_end = np.append(block[1:], n)
            least_place = np.minimum.reduceat(places, block)
            smallest, largest = np.minimum.reduceat(sizes, block), np.maximum.reduceat(sizes, block)
            list_of = np.cumsum(new_list)[block]
            class_of = np.cumsum(new_class)[block]
            after_class = np.searchsorted(class_of, class_of, side="right")
            after_list = np.searchsorted(list_of, list_of, side="right")
            for i, j in _partners(after_class, after_list):
                fits = (100 * largest[j] >= percent * smallest[i]) & (100 * largest[i] >= percent * smallest[j])
                most = largest[i] + largest[j]
                fits &= least_place[i] + least_place[j] <= most - 2 * needed(most, 0, percent) + 2
                i, j = i[fits], j[fits]
                width = block_end[j] - block[j]
                entries = block_end[i] - block[i]
                e = np.repeat(block[i], entries) + np.arange(entries.sum()) - np.repeat(np.cumsum(entries) - entries, entries)
                for x, y in _partners(np.repeat(block[j], entries), np.repeat(block[j] + width, entries)):
                    x = e[x]
                    overlap = needed(sizes[x] + sizes[y], 0, percent)
                    ok = (np.minimum(sizes[x], sizes[y]) >= overlap) & (
                        np.minimum(sizes[x] - places[x], sizes[y] - places[y]) >= overlap
                    )
                    pair = np.stack([np.minimum(ids[x[ok]], ids[y[ok]]), np.maximum(ids[x[ok]], ids[y[ok]])], 1)
                    found.append(np.unique(pair, axis=0))
        pairs = np.concatenate(found)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    return rows


def link_documents(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 5, percent: int = 75
) -> DataFrame:
    """Classes of documents linked by Jaccard similarity of their word shingles.

    Letters A-Z are lower-cased.  A document's set holds its distinct runs of
    ``shingle`` words; a shorter text counts as one shingle.  Two documents
    link when 100 * intersection >= ``percent`` * union.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id
    reachable by links.  Null, empty and blank texts have empty sets and link
    with nothing.  Equal repeated rows are each returned; rows without an id
    are left out.  ``docs`` is read several times, so pass a stored table.
    """
    if not 50 <= percent <= 100:
        raise ValueError("percent must lie between 50 and 100")
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).where("doc_id IS NOT NULL")
    common = _common_shingles(docs, shingle)
    every = materialized(docs.mapInArrow(_set_rows(shingle, percent, common), _SET), "sets")
    full = every.where("n_shingles > 0")
    same = ["n_shingles", "set_a", "set_b"]
    equal = materialized(full.groupBy(*same).agg(F.min("doc_id").alias("head")), "equal-sets")
    sets = full.join(equal.select(F.col("head").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])

    keyed = sets.select("doc_id", F.posexplode("leaders").alias("k", "key"))
    leader = keyed.groupBy("k", "key").agg(F.min("doc_id").alias("b"), F.count("*").alias("n")).where("n > 1")
    led = keyed.join(leader, ["k", "key"]).where("doc_id <> b").select(F.col("doc_id").alias("a"), "b").distinct()
    first = _verified(led, every, docs, shingle, percent, "leader")
    known = materialized(components(first), "classes")

    placed = sets.join(known.withColumnRenamed("id", "doc_id"), "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id")
    )
    mixed = (
        placed.select(F.explode("common").alias("shingle"), "component")
        .groupBy("shingle")
        .agg(F.min("component").alias("low"), F.max("component").alias("high"))
        .where("low < high")
        .toPandas()["shingle"]
        .to_numpy(np.int64)
        .view(np.uint64)
    )
    buckets = w.bucket_count(docs)
    others = (
        placed.select("doc_id", "component", "n_shingles", "rare", "common", "first_common")
        .mapInArrow(
            _posting_rows(buckets, mixed),
            "bucket int, shingles binary, ids binary, apart binary, sizes binary, places binary",
        )
        .groupBy("bucket")
        .applyInArrow(_candidates(percent), "a long, b long")
        .distinct()
    )
    second = _verified(others, every, docs, shingle, percent, "index")
    stars = known.where("id <> component").select(F.col("id").alias("a"), F.col("component").alias("b"))
    final = components(stars.unionByName(second)).withColumnRenamed("id", "head")
    heads = equal.join(final, "head", "left").withColumn("component", F.coalesce("component", "head"))
    return every.join(heads, same, "left").select(
        "doc_id",
        F.col("n_shingles").cast("long").alias("n_shingles"),
        F.coalesce("component", "doc_id").alias("component_id"),
    )


def linked_documents(spark, folder: str) -> DataFrame:
    """Near-duplicate class of every document: five-word shingles, similarity of 0.75 or more."""
    return link_documents(spark.read.parquet(f"{folder}/documents.parquet"))
