"""Whole texts as arrays of word hashes, and hash buckets that spread them over a cluster.

A word is a longest run of characters other than the space and U+0009 to
U+000D.  A batch of texts becomes one flat array of 64-bit word hashes with
the offset of every text, so windows of words are hashed with array
arithmetic instead of a loop over words.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of text handled at once inside a task; one longer text is a slice of its own.
SLICE_BYTES = 2 << 20
#: Bytes of text whose hashes one bucket holds on average.
BUCKET_BYTES = 16 << 20

STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every input bit."""
    x = x + np.uint64((seed * 0xD1B54A32D192ED03 + 0x632BE59BD9B4E019) % (1 << 64))
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def give_back_memory() -> None:
    """Return freed memory to the machine; workers stay alive between tasks and would keep it."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def slices(
    batches: Iterator[pa.RecordBatch], text: str = "text", size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into runs of rows holding about ``size`` bytes of text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        part = (np.cumsum(lengths, dtype=np.int64) - 1) // size
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for lo, hi in zip(edges, edges[1:]):
            yield batch.slice(lo, hi - lo)
        give_back_memory()


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts in one array, and where each text's words start (one more entry ends the last)."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    ends = lists.offsets.to_numpy() - lists.offsets[0].as_py()
    flat = lists.flatten()
    real = pc.greater(pc.binary_length(flat), 0)
    before = np.concatenate([[0], np.cumsum(real.to_numpy(zero_copy_only=False))])
    return flat.filter(real), before[ends]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of all texts, and where each text starts."""
    words, starts = split_words(texts)
    if not len(words):
        return np.empty(0, np.uint64), starts
    coded = words.dictionary_encode()
    known = pd.util.hash_array(coded.dictionary.to_numpy(zero_copy_only=False), categorize=False)
    return known[coded.indices.to_numpy()], starts


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """The hash of the ``size`` words from every position on; the last ``size - 1`` positions have none."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for j in range(size):
        total *= STEP
        total += hashes[j : j + n]
    return mix(total, size)


def window_starts(starts: np.ndarray, size: int) -> np.ndarray:
    """Positions from which ``size`` words lie within one text."""
    inside = np.diff(starts) - size + 1
    inside = np.maximum(inside, 0)
    first = np.repeat(starts[:-1], inside)
    return first + np.arange(len(first)) - np.repeat(np.cumsum(inside) - inside, inside)


def bucket_count(docs: DataFrame, text: str = "text") -> int:
    """How many hash buckets the texts need for each to stay near ``BUCKET_BYTES``."""
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return max(8, -(-size // BUCKET_BYTES))


def bucket_rows(bucket: np.ndarray, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row per bucket that occurs, with the bucket's values of each column packed as bytes."""
    order = np.argsort(bucket, kind="stable")
    sorted_bucket = bucket[order]
    edges = np.append(np.flatnonzero(np.diff(sorted_bucket, prepend=-1)), len(bucket))
    out = {"bucket": pa.array(sorted_bucket[edges[:-1]], pa.int32())}
    for name, values in columns.items():
        packed = np.ascontiguousarray(values[order])
        offsets = (edges * packed.itemsize).astype(np.int32)
        out[name] = pa.Array.from_buffers(
            pa.binary(), len(edges) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(packed)]
        )
    return pa.RecordBatch.from_pydict(out)


def unpack(column: pa.ChunkedArray, dtype) -> np.ndarray:
    """All packed values of a column, one after another."""
    return np.frombuffer(b"".join(x for x in column.to_pylist() if x), dtype)
