"""Search for benchmark items in documents, also with changed numbers, names or units.

Texts become templates: numbers, names and units turn into typed
placeholders, other words into their lower-case letters.  Windows of template
words are joined by hash with those of the benchmark; a window of placeholders
only, such as a row of figures, must hold the same values.  A capitalised word that opens
a sentence may be a name or not, so windows are compared under both readings.  Windows of an item found
close together are added up, so words put in or left out do not hide it.  Where
enough line up, their placeholders are compared: each value of the item must stand
for one value in the document, unless enough windows are the same word for word.
A question asked again with other figures passes; unlike text does not.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellcast.llm import words as w

#: Template words in a window; a shorter item is one window, if it has at least SHORTEST words.
WINDOW = 8
SHORTEST = 5
#: From this length on, an item's windows are short enough for half of them to outlast one word put in anywhere.
SEVERAL = 12
#: Share of an item's windows that must line up in one place of a document.
COVERED = 0.5
#: How far an item's parts may have moved apart or together in a document, as a share of its length.
MOVED = 0.5
#: Benchmark items searched for in one pass over the documents; more items take more passes.
ITEMS_PER_PASS = 50_000

NUMBER = r"^[\p{P}\p{S}]*\d[\d.,:/]*(%|[\p{P}]*)$"
UNITS = (
    "% ° °c °f $ € £ mm cm m km in ft yd mi mg g kg t lb lbs oz ml cl l s sec min h hr hrs ms "
    "second seconds minute minutes hour hours day days week weeks month months year years "
    "meter meters metre metres kilometer kilometers mile miles foot feet inch inches yard yards "
    "gram grams kilogram kilograms pound pounds ounce ounces liter liters litre litres gallon gallons "
    "dollar dollars euro euros cent cents percent degree degrees kmh mph w kw v a"
).split()
_NUMBER, _NAME, _UNIT = (np.uint64(k) for k in (1, 2, 3))


def template(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Template hashes and value hash of every word of all texts, and where each text starts.

    A number is a word of digits; a unit is a unit word after a number; a name
    is a capitalised word that does not open a sentence or text, and in the second
    template any capitalised word.  Words without letters or digits are left out.
    """
    words, starts = w.split_words(texts)
    coded = words.dictionary_encode()
    form, index = coded.dictionary, coded.indices.to_numpy()
    as_bool = lambda x: x.to_numpy(zero_copy_only=False).astype(bool)
    bare = pc.replace_substring_regex(form, r"^[\p{P}\p{S}]+|[\p{P}\p{S}]+$", "")
    lower = pc.utf8_lower(bare)
    real = as_bool(pc.greater(pc.binary_length(lower), 0)) | as_bool(pc.is_in(pc.utf8_lower(form), pa.array(UNITS)))
    number = as_bool(pc.match_substring_regex(form, NUMBER))
    unit = as_bool(pc.or_(pc.is_in(lower, pa.array(UNITS)), pc.is_in(pc.utf8_lower(form), pa.array(UNITS))))
    name = as_bool(pc.match_substring_regex(bare, r"^\p{Lu}\p{Ll}"))
    ends = as_bool(pc.match_substring_regex(form, r"[.!?:][\p{P}]*$"))
    value = pd.util.hash_array(lower.to_numpy(zero_copy_only=False), categorize=False) if len(lower) else np.empty(0, np.uint64)
    keep = real[index]
    opens = np.ones(len(index) + 1, bool)
    opens[1:] = ends[index] if len(index) else False
    opens[starts[:-1]] = True
    opens = opens[:-1][keep] if len(index) else opens[:0]
    before = np.concatenate([[0], np.cumsum(keep)])
    starts, index = before[starts], index[keep]
    values, number, unit, name = value[index], number[index], unit[index], name[index]
    after_number = np.zeros(len(index), bool)
    after_number[1:] = number[:-1]
    after_number[starts[:-1][starts[:-1] < len(index)]] = False
    kind = np.where(number, _NUMBER, np.where(unit & after_number, _UNIT, np.where(name & ~opens, _NAME, values)))
    return kind, np.where(name & (kind > _UNIT), _NAME, kind), values, starts


def _window_keys(kind: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the template windows; a window of placeholders only stands for its values."""
    keys = w.window_hashes(kind, size)
    literal = np.concatenate([[0], np.cumsum(kind > _UNIT)])
    bare = literal[size:] == literal[:-size]
    return np.where(bare, w.window_hashes(values, size), keys) if len(keys) and bare.any() else keys


def _both_keys(kind: np.ndarray, named: np.ndarray, values: np.ndarray, size: int, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the windows from ``at`` on under both readings, each hash once, and where they start."""
    if not len(at):
        return np.empty(0, np.uint64), at
    keys, other = _window_keys(kind, values, size)[at], _window_keys(named, values, size)[at]
    differ = keys != other
    return np.append(keys, other[differ]), np.append(at, at[differ])


class _Index:
    """Windows of a set of benchmark items, by hash."""

    def __init__(self, ids: np.ndarray, texts: pa.Array):
        self.ids = ids
        self.kind, named, self.values, self.starts = template(texts)
        size = np.diff(self.starts)
        self.window = np.minimum(np.where(size >= SEVERAL, np.maximum((size + 1) // 3, SHORTEST), size), WINDOW)
        self.windows = size - self.window + 1
        self.needed = np.maximum(1, np.ceil(COVERED * self.windows)).astype(np.int64)
        keys, places, items = [], [], []
        for n in range(SHORTEST, WINDOW + 1):
            at = w.window_starts(self.starts, n)
            at = at[self.window[np.searchsorted(self.starts, at, side="right") - 1] == n]
            found, at = _both_keys(self.kind, named, self.values, n, at)
            item = np.searchsorted(self.starts, at, side="right") - 1
            keys.append(found), places.append(at - self.starts[item]), items.append(item)
        self.keys, self.places, self.items = (
            np.concatenate(x) if x else np.empty(0, kind)
            for x, kind in ((keys, np.uint64), (places, np.int64), (items, np.int64))
        )
        order = np.argsort(self.keys, kind="stable")
        self.keys, self.places, self.items = self.keys[order], self.places[order], self.items[order]
        self.sizes = sorted({int(n) for n in self.window if n >= SHORTEST})
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.keys >> np.uint64(44)] = True

    def look_up(self, keys: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every entry with one of ``keys``, as the key's value in ``at`` and the entry's number."""
        likely = np.flatnonzero(self.maybe[keys >> np.uint64(44)])
        keys, at = keys[likely], at[likely]
        lo = np.searchsorted(self.keys, keys, side="left")
        count = np.searchsorted(self.keys, keys, side="right") - lo
        entry = np.repeat(lo, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        return np.repeat(at, count), entry


def _consistent(ours: np.ndarray, theirs: np.ndarray) -> bool:
    """Whether each of our values stands for one of theirs."""
    pairs = np.unique(np.stack([ours, theirs], 1), axis=0)
    return len(np.unique(pairs[:, 0])) == len(pairs)


def _compared(places: np.ndarray, size: int, slot: np.ndarray) -> np.ndarray:
    """Words of an item in the windows from ``places`` on whose values count.

    Where a run of windows breaks off inside the item, placeholders at its edge are
    left out: they fit any value, so they may already face other text.
    """
    words = []
    for run in np.split(places, np.flatnonzero(np.diff(places) > size) + 1):
        lo, hi = int(run[0]), int(run[-1]) + size
        while 0 < lo < hi and slot[lo]:
            lo += 1
        while lo < hi < len(slot) and slot[hi - 1]:
            hi -= 1
        words.append(np.arange(lo, hi))
    return np.concatenate(words)


def _line_up(
    index: _Index, item: int, at: np.ndarray, place: np.ndarray, kind: np.ndarray, values: np.ndarray
) -> tuple[int, int] | None:
    """Most windows of an item found in one stretch of a document, and how many values differ there.

    ``at`` and ``place`` are where equal windows start in the document and the item, in
    order of their distance.  Windows at one distance are taken together, those at
    nearby distances added if their values agree.  None if too few line up.
    """
    own = slice(index.starts[item], index.starts[item + 1])
    item_kind, item_values = index.kind[own], index.values[own]
    size, windows, needed = int(index.window[item]), int(index.windows[item]), int(index.needed[item])
    moved = int(MOVED * len(item_kind))
    begin = at - place
    edges = np.append(np.flatnonzero(np.diff(begin, prepend=begin[0] - 1)), len(begin))
    offsets, counts = begin[edges[:-1]], np.diff(edges)
    lo, hi = np.searchsorted(offsets, offsets - moved), np.searchsorted(offsets, offsets + moved, side="right")
    best = None
    for seed in np.argsort(-counts, kind="stable"):
        if edges[hi[seed]] - edges[lo[seed]] < needed:
            continue
        near = np.arange(lo[seed], hi[seed])
        near = near[np.lexsort((np.abs(offsets[near] - offsets[seed]), -counts[near], near != seed))]
        base = offsets[near].min()
        taken, used = np.zeros(windows, bool), np.zeros(2 * moved + windows, bool)
        ours, theirs = np.empty(0, np.uint64), np.empty(0, np.uint64)
        for k in near:
            here, there = place[edges[k] : edges[k + 1]], at[edges[k] : edges[k + 1]] - base
            free = ~taken[here] & ~used[there]
            if not free.any():
                continue
            words = _compared(here[free], size, item_kind <= _UNIT)
            facing = words + offsets[k]
            slot = (kind[facing] == item_kind[words]) & (item_kind[words] <= _UNIT)
            more = np.append(ours, item_values[words[slot]]), np.append(theirs, values[facing[slot]])
            if _consistent(*more):
                ours, theirs = more
                taken[here[free]] = used[there[free]] = True
        found = int(taken.sum()), -int((ours != theirs).sum())
        if found[0] >= needed and (best is None or found > best):
            best = found
        if best == (windows, 0):
            break
    return best and (best[0], -best[1])


def _search_rows(index: _Index):
    longest = int(index.windows.max(initial=1))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in w.slices(batches):
            kind, named, values, starts = template(part.column("text"))
            found = {}
            for n in index.sizes:
                at, entry = index.look_up(*_both_keys(kind, named, values, n, w.window_starts(starts, n)))
                right = index.window[index.items[entry]] == n
                at, place, item = at[right], index.places[entry[right]], index.items[entry[right]]
                pair = (np.searchsorted(starts, at, side="right") - 1) * len(index.ids) + item
                pairs, distinct = np.unique(np.unique(pair * longest + place) // longest, return_counts=True)
                use = np.isin(pair, pairs[distinct >= index.needed[pairs % len(index.ids)]])
                at, place, pair = at[use], place[use], pair[use]
                order = np.lexsort((place, at - place, pair))
                at, place, pair = at[order], place[order], pair[order]
                new = (np.diff(at, prepend=-1) != 0) | (np.diff(place, prepend=-1) != 0) | (np.diff(pair, prepend=-1) != 0)
                at, place, pair = at[new], place[new], pair[new]
                edges = np.append(np.flatnonzero(np.diff(pair, prepend=-1)), len(pair))
                for lo, hi in zip(edges[:-1], edges[1:]):
                    d, i = divmod(int(pair[lo]), len(index.ids))
                    there, here = at[lo:hi], place[lo:hi]
                    best = _line_up(index, i, there, here, kind, values)
                    if best is None:
                        span = np.arange(n)
                        same = values[there[:, None] + span] == index.values[index.starts[i] + here[:, None] + span]
                        same = same.all(1)
                        best = _line_up(index, i, there[same], here[same], kind, values) if same.any() else None
                    if best is not None:
                        found[d, i] = best
            ids = part.column("doc_id").to_pylist()
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": pa.array([ids[d] for d, _ in found], part.column("doc_id").type),
                    "item_id": pa.array([int(index.ids[i]) for _, i in found], pa.int64()),
                    "coverage": pa.array([h / int(index.windows[i]) for (_, i), (h, _) in found.items()], pa.float64()),
                    "changed_slots": pa.array([c for _, c in found.values()], pa.int32()),
                }
            )

    return rows


def find_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
    item_id: str = "item_id", item_text: str = "text",
) -> DataFrame:
    """Benchmark items found in whole documents, one row per document row and item.

    Returns ``doc_id``, ``item_id``, ``coverage`` (share of the item's windows lined
    up at the best place) and ``changed_slots`` (placeholders whose value
    differs there).  Null or empty texts and items match nothing, nor do items
    of fewer than five template words, which are too short to tell from
    ordinary text.  The items are searched in passes of ``ITEMS_PER_PASS``.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    items = benchmark.select(F.col(item_id).cast("long").alias("item_id"), F.col(item_text).alias("text")).where(
        "item_id IS NOT NULL AND text IS NOT NULL"
    )
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, item_id long, coverage double, changed_slots int"
    passes = max(1, -(-items.count() // ITEMS_PER_PASS))
    found = None
    for k in range(passes):
        chosen = items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == k).orderBy("item_id", "text").toPandas()
        index = _Index(chosen["item_id"].to_numpy(np.int64), pa.array(chosen["text"], pa.string()))
        hits = docs.mapInArrow(_search_rows(index), schema) if index.sizes else docs.sparkSession.createDataFrame([], schema)
        found = hits if found is None else found.unionByName(hits)
    return found


def contaminated_documents(spark, folder: str) -> DataFrame:
    """Documents that hold benchmark items, with the items found."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = find_benchmark_items(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.groupBy("doc_id").agg(
        F.array_sort(F.collect_set("item_id")).alias("item_ids"),
        F.max("coverage").alias("coverage"),
        F.min("changed_slots").alias("changed_slots"),
    )
