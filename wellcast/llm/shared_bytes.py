"""Removal of byte strings that an earlier document already holds, by distributed prefix doubling.

Prefix doubling names the strings that start at all positions of a corpus:
the name of a string is made from the names of its halves, so every round
doubles the length, and positions whose name is unique drop out.  Names are
64-bit fingerprints, so each text can build them by itself at growing offsets
and only has to learn which of them other documents hold.  Spark sorts names
with their positions for that in two rounds:

1. At half the wanted length, a sample of positions is enough: the least name
   among all that lie within a wanted string.  Equal strings choose alike, so a
   string can only be shared if its chosen position is.  All neighbouring
   strings that chose one position are also named as a whole, which settles
   long repeats at once.
2. At the full length, the positions still open are named and sorted.

Within a task, only the document with the smallest id asks for a string that
several documents hold; the others are settled there.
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
from wellcast.session import materialized

_PACKED = "bucket int, keys binary, strings binary, ids binary, places binary, widths binary"
_SPANS = "doc_id long, open boolean, spans array<int>"


def _bytes(texts: pa.Array, spare: int) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one array of bytes with ``spare`` zeros behind, and where each text starts."""
    texts = pc.fill_null(texts, "")
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.zeros(offsets[-1] - offsets[0] + spare, np.uint8)
    if texts.buffers()[2] is not None:
        data[: len(data) - spare] = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def prefix_names(data: np.ndarray, *lengths: int) -> list[np.ndarray]:
    """Names of the bytes from every position on, for each of the growing ``lengths`` (8 or more)."""

    def longer(name: np.ndarray, offset: int) -> np.ndarray:
        return w.mix(name[:-offset] * w.STEP + name[offset:])

    name = w.mix(np.ndarray((len(data) - 7,), np.uint64, data, strides=(1,)))
    size, out = 8, []
    for length in lengths:
        while 2 * size <= length:
            name, size = longer(name, size), 2 * size
        out.append(longer(name, length - size) if length > size else name)
    return out


def _first_least(values: np.ndarray, width: int) -> np.ndarray:
    """For every position, where the first of the least among the next ``width`` values lies."""
    at = np.arange(len(values), dtype=np.int32)
    have = 1
    while have < width:
        shift = min(have, width - have)
        right = values[shift:] < values[:-shift]
        values = np.minimum(values[shift:], values[:-shift])
        at = np.where(right, at[shift:], at[:-shift])
        have += shift
    return at


def _later_copies(ids: np.ndarray, *names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that brings equal names together, and which rows in it bear a name that an earlier document holds."""
    order = np.lexsort((ids, *names))
    new = np.zeros(len(order), bool)
    new[:1] = True
    for x in names:
        new[1:] |= x[order[1:]] != x[order[:-1]]
    return order, ids[order] > ids[order[new]][np.cumsum(new) - 1]


def _sample_rows(length: int, buckets: int):
    """Map texts to the sampled positions and the run of strings that chose each."""
    half = length // 2 - 1

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in w.slices(batches):
            data, starts = _bytes(part.column("text"), length + 8)
            at = w.window_starts(starts, length)
            if not len(at):
                continue
            short, full = prefix_names(data, half, length)
            chosen = _first_least(short, length - half + 1)[at]
            first = np.flatnonzero(np.diff(chosen, prepend=-1))
            begin, end = at[first], at[np.append(first[1:], len(at)) - 1]
            width = end - begin + 1
            keys = short[chosen[first]]
            strings = w.mix(full[begin] * w.STEP + full[end]) + width.astype(np.uint64)
            doc = np.searchsorted(starts, begin, side="right") - 1
            ids, places = part.column("doc_id").to_numpy()[doc], (begin - starts[doc]).astype(np.int32)
            order, later = _later_copies(ids, strings, keys)
            settled = np.zeros(len(ids), bool)
            settled[order[later]] = True
            bucket = np.where(settled, buckets + ids % buckets, (keys >> np.uint64(32)) % np.uint64(buckets)).astype(np.int32)
            yield w.bucket_rows(
                bucket,
                {"keys": keys.astype(np.uint32), "strings": strings, "ids": ids, "places": places, "widths": width.astype(np.uint16)},
            )

    return rows


def _to_documents(buckets: int, ids: np.ndarray, places: np.ndarray, widths: np.ndarray, asked: np.ndarray) -> pa.Table:
    found = {"ids": ids, "places": places, "widths": widths, "asked": asked}
    return pa.Table.from_batches([w.bucket_rows((ids % buckets).astype(np.int32), found)])


def _sorted_sample(buckets: int):
    """Runs of strings that an earlier document holds as a whole, and those it may hold in part."""

    def rows(table: pa.Table) -> pa.Table:
        ids, places, widths = w.unpack(table["ids"], np.int64), w.unpack(table["places"], np.int32), w.unpack(table["widths"], np.uint16)
        if table["bucket"][0].as_py() >= buckets:
            return _to_documents(buckets, ids, places, widths, np.zeros(len(ids), bool))
        keys = w.unpack(table["keys"], np.uint32)
        order, later = _later_copies(ids, w.unpack(table["strings"], np.uint64), keys)
        settled, left = order[later], order[~later]
        key = keys[left]
        first = np.flatnonzero(np.diff(key, prepend=~key[:1]))
        apart = np.minimum.reduceat(ids[left], first) < np.maximum.reduceat(ids[left], first)
        asked = left[np.repeat(apart, np.diff(np.append(first, len(left))))]
        pick = np.concatenate([settled, asked])
        return _to_documents(buckets, ids[pick], places[pick], widths[pick], np.arange(len(pick)) >= len(settled))

    return rows


def _spans(table: pa.Table) -> pa.Table:
    """Adjoining runs of each document as spans of string starts: begin, end, begin, end and so on."""
    ids, places = w.unpack(table["ids"], np.int64), w.unpack(table["places"], np.int32)
    ends, asked = places + w.unpack(table["widths"], np.uint16).astype(np.int32), w.unpack(table["asked"], np.bool_)
    order = np.lexsort((places, ids, asked))
    ids, places, ends, asked = ids[order], places[order], ends[order], asked[order]
    new_doc = (np.diff(ids, prepend=~ids[:1]) != 0) | np.diff(asked, prepend=False)
    begins = np.flatnonzero(new_doc | (places > np.append(0, ends[:-1])))
    spans = np.stack([places[begins], ends[np.append(begins[1:], len(ids)) - 1]], 1).ravel()
    docs = np.flatnonzero(new_doc)
    offsets = pa.array(np.append(np.searchsorted(begins, docs), len(begins)) * 2, pa.int32())
    return pa.table({"doc_id": ids[docs], "open": asked[docs], "spans": pa.ListArray.from_arrays(offsets, pa.array(spans, pa.int32()))})


def _covered(part: pa.RecordBatch, starts: np.ndarray, size: int, more: int) -> np.ndarray:
    """Which of ``size`` positions lie in the spans of their text, each made ``more`` positions longer."""
    spans = part.column("spans")
    count = pc.fill_null(pc.list_value_length(spans), 0).to_numpy(zero_copy_only=False) // 2
    edges = np.repeat(starts[:-1], count)[:, None] + pc.list_flatten(spans).to_numpy(zero_copy_only=False).reshape(-1, 2)
    change = np.zeros(size + 1, np.int32)
    np.add.at(change, edges[:, 0], 1)
    np.add.at(change, edges[:, 1] + more, -1)
    return np.cumsum(change[:-1]) > 0


def _open_rows(length: int, buckets: int):
    """Map texts with open positions to the full-length name of each."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in w.slices(batches):
            data, starts = _bytes(part.column("text"), length + 8)
            at = np.flatnonzero(_covered(part, starts, len(data), 0))
            if not len(at):
                continue
            names = prefix_names(data, length)[0][at]
            doc = np.searchsorted(starts, at, side="right") - 1
            ids, places = part.column("doc_id").to_numpy()[doc], (at - starts[doc]).astype(np.int32)
            order, later = _later_copies(ids, names)
            settled = np.zeros(len(ids), bool)
            settled[order[later]] = True
            bucket = np.where(settled, buckets + ids % buckets, (w.mix(names, 1) % np.uint64(buckets)).astype(np.int64))
            yield w.bucket_rows(bucket.astype(np.int32), {"names": names, "ids": ids, "places": places})

    return rows


def _sorted_open(buckets: int):
    """Positions whose full-length string an earlier document holds."""

    def rows(table: pa.Table) -> pa.Table:
        ids, places = w.unpack(table["ids"], np.int64), w.unpack(table["places"], np.int32)
        if table["bucket"][0].as_py() < buckets:
            order, later = _later_copies(ids, w.unpack(table["names"], np.uint64))
            ids, places = ids[order[later]], places[order[later]]
        return _to_documents(buckets, ids, places, np.ones(len(ids), np.uint16), np.zeros(len(ids), bool))

    return rows


def _cut(length: int):
    """Drop the bytes covered by a string that starts in one of the text's spans."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in w.slices(batches):
            data, starts = _bytes(part.column("text"), 0)
            gone = _covered(part, starts, len(data), length - 1)
            edge = np.zeros(len(data) + 1, bool)
            edge[starts] = True
            begins = gone & (~np.append(False, gone[:-1]) | edge[:-1])
            removed, spans, left = (np.append(0, np.cumsum(x))[starts] for x in (gone, begins, ~gone))
            kept = pa.py_buffer(np.ascontiguousarray(data[~gone]))
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": part.column("doc_id"),
                    "kept": pa.Array.from_buffers(pa.binary(), part.num_rows, [None, pa.py_buffer(left.astype(np.int32)), kept]),
                    "n_bytes": np.diff(starts),
                    "n_removed": np.diff(removed),
                    "n_spans": np.diff(spans),
                }
            )

    return rows


def remove_shared_bytes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = 50) -> DataFrame:
    """Cut every byte covered by a string of ``length`` bytes that also starts in a document with a smaller id.

    Texts are read as UTF-8; strings never cross documents, and all are judged
    on the input.  Returns ``doc_id`` (long), ``kept`` (the remaining bytes; a
    cut may split a character), ``n_bytes``, ``n_removed`` and ``n_spans`` (maximal removed runs), one
    row per input row.  A null text is empty.  Rows that repeat an id must hold
    the same text; they are no copies of each other.  Rows without an id are
    returned whole.  An empty table gives an empty result.  ``docs`` is read
    several times, so pass a stored table.
    """
    if length < 18:
        raise ValueError("length must be at least 18 bytes")
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    known = docs.where("doc_id IS NOT NULL")
    buckets = w.bucket_count(docs)
    by_document = "bucket int, ids binary, places binary, widths binary, asked binary"

    def spans(found: DataFrame, judge, step: str) -> DataFrame:
        judged = found.groupBy("bucket").applyInArrow(judge, by_document)
        return materialized(judged.groupBy("bucket").applyInArrow(_spans, _SPANS), step)

    sampled = spans(known.mapInArrow(_sample_rows(length, buckets), _PACKED), _sorted_sample(buckets), "sampled-spans")
    asked = sampled.where("open").select("doc_id", "spans")
    near, _ = split_by_ids(known, asked, "doc_id")
    names = near.join(asked, "doc_id").mapInArrow(_open_rows(length, buckets), "bucket int, names binary, ids binary, places binary")
    rest = spans(names, _sorted_open(buckets), "open-spans")
    removed = sampled.where("NOT open").unionByName(rest).groupBy("doc_id").agg(F.flatten(F.collect_list("spans")).alias("spans"))
    removed = materialized(removed, "removed-spans")

    touched, others = split_by_ids(docs, removed, "doc_id")
    cut = touched.join(removed, "doc_id", "left").mapInArrow(
        _cut(length), "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long"
    )
    whole = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    none = F.lit(0).cast("long")
    return cut.unionByName(
        others.select("doc_id", whole.alias("kept"), F.octet_length(whole).cast("long").alias("n_bytes"), none.alias("n_removed"), none.alias("n_spans"))
    )


def deduplicated_bytes(spark, folder: str) -> DataFrame:
    """Bytes kept of every document once strings of 50 bytes that an earlier one holds are cut."""
    cut = remove_shared_bytes(spark.read.parquet(f"{folder}/documents.parquet"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
