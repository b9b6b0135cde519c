"""Removal of long passages that occur more than once in a corpus.

A passage repeats if a window of ``window`` words starts at two or more
places.  Any such window holds one whole block of ``(window + 1) // 2``
words that starts at a multiple of that length in its own text.  So:

1. index the non-overlapping blocks of all texts, and probe them with the
   rolling windows of the same length from every position of every text;
2. extend the blocks hit twice or more to all windows around them, and find
   the windows that occur at several places;
3. drop every word that such a window covers; adjoining windows merge into
   the maximal repeat.

Hashes travel in packed buckets, about 3 to 4 bytes per word in the first
step.  A window that a task meets twice in its own texts is settled there,
so a passage found in a third of all texts sends one entry per task slice.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wellcast.llm import words as w
from wellcast.llm.bits import split_by_ids
from wellcast.session import materialized


def _spots(doc_ids: np.ndarray, starts: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Document id and word position within it of flat word positions."""
    doc = np.searchsorted(starts, at, side="right") - 1
    return doc_ids[doc], (at - starts[doc]).astype(np.int32)


def _probe_rows(block: int, buckets: int):
    """Map texts to their rolling windows (hash only) and aligned blocks (hash and place)."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in w.slices(batches):
            hashes, starts = w.word_hashes(part.column("text"))
            at = w.window_starts(starts, block)
            if not len(at):
                continue
            every = w.window_hashes(hashes, block)
            rolling = np.sort(every[at])
            new = np.diff(rolling, prepend=~rolling[0]) != 0
            again = np.flatnonzero(~new)
            second = again[new[again - 1]]
            rolling = rolling[np.sort(np.concatenate([np.flatnonzero(new), second]))]
            doc = np.searchsorted(starts, at, side="right") - 1
            aligned = at[(at - starts[doc]) % block == 0]
            ids, places = _spots(part.column("doc_id").to_numpy(), starts, aligned)
            own = every[aligned]
            yield _tagged(rolling, buckets, None, None)
            yield _tagged(own, buckets, ids, places)

    return rows


def _tagged(hashes: np.ndarray, buckets: int, ids, places) -> pa.RecordBatch:
    bucket = ((hashes >> np.uint64(32)) % np.uint64(buckets)).astype(np.int32)
    short = hashes.astype(np.uint32)
    if ids is None:
        batch = w.bucket_rows(bucket, {"seen": short})
        empty = pa.nulls(batch.num_rows, pa.binary())
        return pa.RecordBatch.from_arrays(
            [*batch.columns, empty, empty, empty], ["bucket", "seen", "asked", "ids", "places"]
        )
    batch = w.bucket_rows(bucket, {"asked": short, "ids": ids, "places": places})
    empty = pa.nulls(batch.num_rows, pa.binary())
    return pa.RecordBatch.from_arrays(
        [batch.column(0), empty, *batch.columns[1:]], ["bucket", "seen", "asked", "ids", "places"]
    )


def _hit_blocks(table: pa.Table) -> pa.Table:
    """Blocks whose hash the rolling windows of all texts show at least twice (once is the block itself)."""
    seen = np.sort(w.unpack(table["seen"], np.uint32))
    asked = w.unpack(table["asked"], np.uint32)
    count = np.searchsorted(seen, asked, side="right") - np.searchsorted(seen, asked, side="left")
    hit = count > 1
    return pa.table(
        {
            "doc_id": w.unpack(table["ids"], np.int64)[hit],
            "place": w.unpack(table["places"], np.int32)[hit],
        }
    )


def _window_rows(window: int, block: int, buckets: int):
    """Map texts with hit blocks to the windows around those blocks.

    Windows met twice in one slice are known repeats: their places go out
    under buckets of their own (from ``buckets`` on, dealt by document), and
    only one entry is left for other slices to find.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in w.slices(batches):
            hashes, starts = w.word_hashes(part.column("text"))
            valid = np.zeros(len(hashes) + 1, bool)
            valid[w.window_starts(starts, window)] = True
            blocks = part.column("blocks")
            sizes = pc.list_value_length(blocks).to_numpy(zero_copy_only=False)
            first = np.repeat(starts[:-1], sizes) + pc.list_flatten(blocks).to_numpy(zero_copy_only=False)
            reach = window - block
            near = np.unique((first[:, None] - np.arange(reach + 1)[None, :]).ravel())
            near = near[(near >= 0) & (near < len(hashes))]
            near = near[valid[near]]
            if not len(near):
                continue
            keys = w.window_hashes(hashes, window)[near]
            ids, places = _spots(part.column("doc_id").to_numpy(), starts, near)
            _, first_at, inverse, count = np.unique(
                keys, return_index=True, return_inverse=True, return_counts=True
            )
            known = count[inverse] > 1
            lead = np.zeros(len(keys), bool)
            lead[first_at] = True
            ask = lead | ~known
            bucket = (w.mix(keys, 1) % np.uint64(buckets)).astype(np.int32)
            yield w.bucket_rows(
                np.concatenate([bucket[ask], (buckets + ids[known] % buckets).astype(np.int32)]),
                {
                    "keys": np.concatenate([keys[ask], keys[known]]),
                    "ids": np.concatenate([ids[ask], ids[known]]),
                    "places": np.concatenate([places[ask], places[known]]),
                },
            )

    return rows


def _repeated_windows(buckets: int):
    """Places of the windows that several texts or places asked for, packed by document bucket."""

    def rows(table: pa.Table) -> pa.Table:
        keys = w.unpack(table["keys"], np.uint64)
        ids, places = w.unpack(table["ids"], np.int64), w.unpack(table["places"], np.int32)
        if table["bucket"][0].as_py() < buckets:
            order = np.argsort(keys)
            same = np.diff(keys[order]) == 0
            twice = np.zeros(len(keys), bool)
            twice[order[1:][same]] = True
            twice[order[:-1][same]] = True
            ids, places = ids[twice], places[twice]
        return pa.Table.from_batches(
            [w.bucket_rows((ids % buckets).astype(np.int32), {"ids": ids, "places": places})]
        )

    return rows


def _merged_spans(window: int):
    """Adjoining windows of each document as spans: begin, end, begin, end and so on."""

    def rows(table: pa.Table) -> pa.Table:
        ids, places = w.unpack(table["ids"], np.int64), w.unpack(table["places"], np.int32)
        order = np.lexsort((places, ids))
        ids, places = ids[order], places[order]
        new_doc = np.diff(ids, prepend=~ids[0]) != 0
        begins = np.flatnonzero(new_doc | (np.diff(places, prepend=places[0]) > window))
        ends = np.append(begins[1:], len(ids)) - 1
        spans = np.stack([places[begins], places[ends] + window], 1).ravel()
        first = np.searchsorted(begins, np.flatnonzero(new_doc))
        offsets = pa.array(np.append(first, len(begins)) * 2, pa.int32())
        return pa.table(
            {"doc_id": ids[new_doc], "spans": pa.ListArray.from_arrays(offsets, pa.array(spans, pa.int32()))}
        )

    return rows


def _cut(keep_layout: bool, carry: Sequence[str]):
    """Drop the covered words of each text and join the others with one space."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in w.slices(batches):
            words, starts = w.split_words(part.column("text"))
            spans = part.column("spans")
            count = pc.fill_null(pc.list_value_length(spans), 0).to_numpy(zero_copy_only=False) // 2
            edges = np.repeat(starts[:-1], count)[:, None] + pc.list_flatten(spans).to_numpy(
                zero_copy_only=False
            ).reshape(-1, 2)
            change = np.zeros(len(words) + 1, np.int64)
            np.add.at(change, edges[:, 0], 1)
            np.add.at(change, edges[:, 1], -1)
            keep = np.cumsum(change)[:-1] == 0
            before = np.concatenate([[0], np.cumsum(keep)])
            kept = pa.ListArray.from_arrays(
                pa.array(before[starts], pa.int32()), words.filter(pa.array(keep))
            )
            n_words = np.diff(starts)
            n_removed = n_words - np.diff(before[starts])
            left = pc.binary_join(kept, " ")
            if keep_layout:
                left = pc.if_else(pa.array(n_removed == 0), part.column("text"), left)
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": part.column("doc_id"),
                    "text": left,
                    "n_words": pa.array(n_words, pa.int64()),
                    "n_removed": pa.array(n_removed, pa.int64()),
                }
                | {name: part.column(name) for name in carry}
            )

    return rows


def remove_repeats(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = 35,
    keep_layout: bool = False, carry: Sequence[str] = (),
) -> DataFrame:
    """Cut every word covered by a ``window``-word passage that also starts anywhere else.

    Returns ``doc_id`` (long), ``text`` (the kept words joined by one space),
    ``n_words`` and ``n_removed``, one row per input row.  A null or blank
    text has no words and yields an empty text.  All windows are judged on
    the input, so every copy of a repeat goes, also within one text.
    Ids should be unique; equal repeated rows are copies of each other, and
    rows without an id are returned whole.  An empty table gives an empty result.
    With ``keep_layout``, texts that lose nothing stay as they were.  Columns
    named in ``carry`` are returned too; they must not bear a name given above.
    """
    if window < 2:
        raise ValueError("window must be at least 2 words")
    block = (window + 1) // 2
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"), *carry)
    known = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    buckets = w.bucket_count(docs)
    hits = materialized(
        known.mapInArrow(
            _probe_rows(block, buckets),
            "bucket int, seen binary, asked binary, ids binary, places binary",
        )
        .groupBy("bucket")
        .applyInArrow(_hit_blocks, "doc_id long, place int")
        .groupBy("doc_id")
        .agg(F.collect_set("place").alias("blocks")),
        "hit-blocks",
    )
    # Only texts that may have a hit, and later a repeat, are shuffled.
    near, _ = split_by_ids(known, hits, "doc_id")
    repeated = materialized(
        near.join(hits, "doc_id")
        .mapInArrow(
            _window_rows(window, block, buckets), "bucket int, keys binary, ids binary, places binary"
        )
        .groupBy("bucket")
        .applyInArrow(_repeated_windows(buckets), "bucket int, ids binary, places binary")
        .groupBy("bucket")
        .applyInArrow(_merged_spans(window), "doc_id long, spans array<int>"),
        "repeated-spans",
    )
    schema = StructType.fromDDL("doc_id long, text string, n_words long, n_removed long")
    for name in carry:
        schema = schema.add(docs.schema[name])
    cut = _cut(keep_layout, carry)
    touched, others = split_by_ids(docs, repeated, "doc_id")
    whole = others.withColumn("spans", F.lit(None).cast("array<int>"))
    return touched.join(repeated, "doc_id", "left").mapInArrow(cut, schema).unionByName(whole.mapInArrow(cut, schema))


def repeated_passages(spark, folder: str) -> DataFrame:
    """Words kept of every document once passages of 35 words found elsewhere are cut."""
    cut = remove_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
