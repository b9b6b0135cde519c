"""Alignment of two tokenizers over whole texts, and how often their tokens meet in a corpus.

Both tokenizers cut the same bytes, so their tokens can be matched by byte
offsets.  An offset where tokens of both end is a cut.  Cuts are found by
divide and conquer: look for a common end near the middle of an interval by
bisecting the other tokenizer's ends, then treat both halves in the same way;
an interval without a cut is one group.  All intervals of a slice of texts are
halved together, so the work is array arithmetic.

Tokens are linked when their byte ranges overlap.  Links are counted over the
corpus, so a token of one vocabulary can be mapped to its most usual partner in
the other.
"""

from __future__ import annotations

import functools
import itertools
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellcast.llm import words as w
from wellcast.session import materialized

#: How byte-level BPE splits text before merging.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Id pairs whose counts every task holds (about 2 MB); any other pair is rarer than one link in so many.
FREQUENT_PAIRS = 1 << 16
#: Bytes of text tokenized, and tokens of one vocabulary looked at, together inside a task.
TEXT_STEP, TOKEN_STEP = 1 << 20, 1 << 18


def _shown_bytes() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves, the other bytes for the characters from U+0100 on.
    """
    visible = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}


@functools.lru_cache(maxsize=4)
def byte_tokenizer(spec: bytes) -> tuple[tiktoken.Encoding, list[bytes]]:
    """A byte-level BPE tokenizer from the content of its JSON file, and the bytes of every id.

    Its ids must follow the order of merges.  Strings of special tokens are ordinary text.
    """
    parsed = json.loads(spec)
    vocabulary, byte_of = parsed["model"]["vocab"], _shown_bytes()
    special = {t["id"] for t in parsed.get("added_tokens", [])}
    merged = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in parsed["model"]["merges"]]
    if any(x >= y for x, y in zip(merged, merged[1:])):
        raise ValueError("the ids of the byte-level tokenizer do not follow its merges")
    ranks = {bytes(byte_of[c] for c in token): i for token, i in vocabulary.items() if i not in special}
    tokens = [b""] * (max(vocabulary.values()) + 1)
    for token, i in ranks.items():
        tokens[i] = token
    return tiktoken.Encoding("corpus", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={}), tokens


@functools.lru_cache(maxsize=4)
def piece_tokenizer(model: bytes) -> tuple[sentencepiece.SentencePieceProcessor, list[bytes]]:
    """A sentence-piece tokenizer from the content of its model file, and the bytes of every id."""
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    tokens = []
    for i in range(pieces.get_piece_size()):
        piece = pieces.id_to_piece(i)
        if pieces.is_byte(i):
            tokens.append(bytes([int(piece[3:-1], 16)]))
        else:
            tokens.append(b"" if pieces.is_control(i) else piece.replace("▁", " ").encode())
    if any(b" " in token.lstrip(b" ") for token in tokens) or pieces.normalize("a  \ufb01 ") != "▁a▁▁\ufb01▁":
        raise ValueError("the pieces must not cross words, and the tokenizer must not change texts")
    return pieces, tokens


def _piece_ids(pieces: sentencepiece.SentencePieceProcessor, data: bytes, starts: np.ndarray) -> pa.ListArray:
    """The piece ids of every text, each of which begins with a space in ``data``.

    No piece goes on after a word's end, so each distinct word with the spaces before it is encoded once.
    """
    blank = np.frombuffer(data, np.uint8) == 0x20
    edge = blank & ~np.append(False, blank[:-1])
    edge[starts[:-1]] = True
    bounds = np.append(np.flatnonzero(edge), len(data)).astype(np.int32)
    words = pa.Array.from_buffers(pa.string(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(data)])
    coded = words.dictionary_encode()
    # The tokenizer adds the first space by itself, except to an empty text.
    found = pieces.encode([word[1:] for word in coded.dictionary.to_pylist()], num_threads=1)
    found = [ids or [pieces.piece_to_id("▁")] for ids in found]
    size = np.fromiter(map(len, found), np.int32, len(found))
    ids = np.fromiter(itertools.chain.from_iterable(found), np.int32, int(size.sum()))
    known = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(size)), pa.int32()), pa.array(ids))
    ends = np.append(0, np.cumsum(size[coded.indices.to_numpy()]))
    return pa.ListArray.from_arrays(
        pa.array(ends[np.searchsorted(bounds, starts)], pa.int32()), known.take(coded.indices).flatten()
    )


def _exact(ids: pa.ListArray, tokens: pa.Array, data: bytes, starts: np.ndarray) -> np.ndarray:
    """Whether the tokens of each text give back its bytes."""
    spelled = tokens.take(ids.flatten())
    at = np.frombuffer(spelled.buffers()[1], np.int32)[ids.offsets.to_numpy()].tolist()
    joined, starts = (spelled.buffers()[2] or pa.py_buffer(b"")).to_pybytes(), starts.tolist()
    return np.array([joined[x:y] == data[lo:hi] for x, y, lo, hi in zip(at, at[1:], starts, starts[1:])], bool)


def _token_rows(spec: bytes, model: bytes):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (encoding, bytes_a), (pieces, bytes_b) = byte_tokenizer(spec), piece_tokenizer(model)
        bytes_a, bytes_b = pa.array(bytes_a, pa.binary()), pa.array(bytes_b, pa.binary())
        for part in w.slices(batches, size=TEXT_STEP):
            texts = [" " + text for text in part.column("text").fill_null("").to_pylist()]
            encoded = [text.encode() for text in texts]
            data, starts = b"".join(encoded), np.cumsum([0, *map(len, encoded)])
            own = [encoding.encode_to_numpy(text) for text in texts]
            edges = pa.array(np.cumsum([0, *map(len, own)]), pa.int32())
            ids_a = pa.ListArray.from_arrays(edges, pa.array(np.concatenate(own).astype(np.int32)))
            ids_b = _piece_ids(pieces, data, starts)
            same = _exact(ids_a, bytes_a, data, starts) & _exact(ids_b, bytes_b, data, starts) & (np.diff(starts) > 1)
            none = pa.scalar([], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": part.column("doc_id"),
                    "ids_a": ids_a if same.all() else pc.if_else(pa.array(same), ids_a, none),
                    "ids_b": ids_b if same.all() else pc.if_else(pa.array(same), ids_b, none),
                }
            )

    return rows


def tokenize_twice(
    docs: DataFrame, byte_file: str, piece_file: str, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Every text as token ids of both tokenizers (``ids_a``, ``ids_b``), stored so that no later step repeats it.

    ``byte_file`` is the JSON file of a byte-level BPE, ``piece_file`` the
    model file of a sentence-piece tokenizer.  The driver reads both and sends
    them to the tasks, so other machines need no copy.  No piece of the second
    may go on after the end of a word.  The first reads each
    text with a space in front, which the second adds by itself.  Texts that
    are null or empty, or that a tokenizer does not give back byte for byte,
    have no tokens.  ``row`` numbers the rows, as ids may be null or repeated.
    An empty table gives an empty result.
    """
    with open(byte_file, "rb") as a, open(piece_file, "rb") as b:
        rows = _token_rows(a.read(), b.read())
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    tokens = docs.mapInArrow(rows, "doc_id long, ids_a array<int>, ids_b array<int>")
    return materialized(tokens.withColumn("row", F.monotonically_increasing_id()), "tokens")


def shared_cuts(ends_a: np.ndarray, ends_b: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Tokens of A, in order, that end where a token of B ends.

    ``first`` and ``last`` bound intervals of A's tokens whose own ends are
    known to be cuts.  Where the middle of an interval is no cut, the search
    goes on around it, each time twice as far.
    """
    cuts = [last]
    reach = np.zeros(len(first), np.int64)
    while True:
        inner = last > first
        first, last, reach = first[inner], last[inner], reach[inner]
        if not len(first):
            return np.sort(np.concatenate(cuts))
        middle = (first + last - 1) // 2
        low, high = np.maximum(first, middle - reach), np.minimum(last - 1, middle + reach)
        width = high - low + 1
        begin = np.cumsum(width) - width
        owner = np.repeat(np.arange(len(low)), width)
        at = np.arange(len(owner)) + (low - begin)[owner]
        common = ends_b[np.searchsorted(ends_b, ends_a[at])] == ends_a[at]
        away = np.where(common, 2 * np.abs(at - middle[owner]) + (at > middle[owner]), np.iinfo(np.int64).max)
        nearest = np.minimum.reduceat(away, begin)
        cut = at[common & (away == nearest[owner])]
        found = nearest < np.iinfo(np.int64).max
        wider = ~found & ((low > first) | (high < last - 1))
        cuts.append(cut)
        first, last, reach = (
            np.concatenate([first[found], cut + 1, first[wider]]),
            np.concatenate([cut, last[found], last[wider]]),
            np.concatenate([np.zeros(2 * len(cut), np.int64), 2 * reach[wider] + 1]),
        )


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with about ``TOKEN_STEP`` tokens."""
    for batch in batches:
        if batch.num_rows:
            size = np.cumsum(pc.list_value_length(batch.column("ids_a")).to_numpy(zero_copy_only=False), dtype=np.int64)
            edges = [0, *(np.flatnonzero(np.diff(size // TOKEN_STEP)) + 1).tolist(), batch.num_rows]
            for lo, hi in zip(edges, edges[1:]):
                yield batch.slice(lo, hi - lo)


def _side(part: pa.RecordBatch, name: str, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All token ids of a side, their byte ends over all texts, and where each text's tokens start."""
    column = part.column(name)
    ids = column.flatten().to_numpy()
    sizes = pc.list_value_length(column).to_numpy(zero_copy_only=False)
    return ids, np.cumsum(lengths[ids]), np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def _lengths(spec: bytes, model: bytes) -> tuple[np.ndarray, np.ndarray]:
    return tuple(np.array([len(t) for t in tokens], np.int64) for tokens in (byte_tokenizer(spec)[1], piece_tokenizer(model)[1]))


def _links(a: tuple, b: tuple) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the A and B token of every link; links end where either token ends."""
    ends = np.union1d(a[1], b[1])
    return np.searchsorted(a[1], ends), np.searchsorted(b[1], ends)


def _written(ids: np.ndarray, edges: np.ndarray) -> pa.Array:
    """Ids in decimal, joined by commas between edges."""
    coded = pa.array(ids).dictionary_encode()
    shown = coded.dictionary.cast(pa.string()).take(coded.indices)
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(edges, pa.int32()), shown), ",")


def _group_rows(lengths: tuple[np.ndarray, np.ndarray]):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            a, b = _side(part, "ids_a", lengths[0]), _side(part, "ids_b", lengths[1])
            (ids_a, ends_a, starts_a), (ids_b, ends_b, starts_b) = a, b
            full = starts_a[1:] > starts_a[:-1]
            cuts = shared_cuts(ends_a, ends_b, starts_a[:-1][full], starts_a[1:][full] - 1)
            other = np.searchsorted(ends_b, ends_a[cuts])
            groups = pc.binary_join_element_wise(
                _written(ids_a, np.append(0, cuts + 1)), _written(ids_b, np.append(0, other + 1)), "|"
            )
            edges = np.searchsorted(cuts, starts_a)
            n_a, n_b, n_groups = np.diff(starts_a), np.diff(starts_b), np.diff(edges)
            yield pa.RecordBatch.from_pydict(
                {
                    "row": part.column("row"),
                    "doc_id": part.column("doc_id"),
                    "n_a": n_a,
                    "n_b": n_b,
                    "n_groups": n_groups,
                    "n_links": n_a + n_b - n_groups,
                    "groups": pc.binary_join(pa.ListArray.from_arrays(pa.array(edges, pa.int32()), groups), ";"),
                }
            )

    return rows


def align_tokens(tokens: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """The smallest groups of tokens of both tokenizers that cover the same bytes, per text.

    ``tokens`` comes from ``tokenize_twice``.  ``groups`` lists them in order, as in
    ``a1,a2|b1;a3|b2,b3`` with decimal ids, and is empty without tokens.
    ``n_a``, ``n_b``, ``n_groups`` and ``n_links`` count tokens, groups and links.
    """
    with open(byte_file, "rb") as a, open(piece_file, "rb") as b:
        lengths = _lengths(a.read(), b.read())
    return tokens.mapInArrow(
        _group_rows(lengths),
        "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string",
    )


def _pair_rows(lengths: tuple[np.ndarray, np.ndarray]):
    """Map tokens to the id pairs linked in a slice of texts and their number."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            a, b = _side(part, "ids_a", lengths[0]), _side(part, "ids_b", lengths[1])
            at_a, at_b = _links(a, b)
            pairs, n = np.unique(a[0][at_a].astype(np.int64) << 32 | b[0][at_b], return_counts=True)
            yield pa.RecordBatch.from_pydict({"pair": pairs, "n": n.astype(np.int64)})

    return rows


def count_links(tokens: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """How many links of the corpus hold each id pair, stored: ``a``, ``b``, ``n``, and ``best``.

    ``best`` marks the pairs with the highest count of their B id, ties included.
    """
    with open(byte_file, "rb") as a, open(piece_file, "rb") as b:
        lengths = _lengths(a.read(), b.read())
    pairs = tokens.mapInArrow(_pair_rows(lengths), "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    pairs = materialized(pairs.withColumn("b", F.col("pair").bitwiseAND(0xFFFFFFFF).cast("int")), "token-pairs")
    most = pairs.groupBy("b").agg(F.max("n").alias("most"))
    return materialized(
        pairs.join(most, "b").select(
            F.shiftright("pair", 32).cast("int").alias("a"), "b", "pair", "n", (F.col("n") == F.col("most")).alias("best")
        ),
        "token-links",
    )


def _score_rows(lengths: tuple[np.ndarray, np.ndarray], known: np.ndarray, counts: np.ndarray, best: np.ndarray):
    """Map tokens to each text's sums over frequent pairs, and one row for every rarer pair."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            a, b = _side(part, "ids_a", lengths[0]), _side(part, "ids_b", lengths[1])
            at_a, at_b = _links(a, b)
            pair = a[0][at_a].astype(np.int64) << 32 | b[0][at_b]
            text = np.searchsorted(at_a, a[2])
            place = np.minimum(np.searchsorted(known, pair), max(len(known) - 1, 0))
            often = known[place] == pair if len(known) else np.zeros(len(pair), bool)
            total = np.append(0, np.cumsum(np.where(often, counts[place], 0) if len(known) else pair * 0))
            top = np.append(0, np.cumsum(often & best[place] if len(known) else pair * 0))
            row = part.column("row").to_numpy()
            rare = np.flatnonzero(~often)
            rare_row = row[np.searchsorted(text, rare, side="right") - 1]
            yield pa.RecordBatch.from_pydict(
                {
                    "row": np.concatenate([row, rare_row]),
                    # A negative pair occurs nowhere; its values spread over the partitions of the join.
                    "pair": np.concatenate([-1 - row, pair[rare]]),
                    "n_best": np.concatenate([np.diff(top[text]), np.zeros(len(rare), np.int64)]),
                    "count_sum": np.concatenate([np.diff(total[text]), np.zeros(len(rare), np.int64)]),
                }
            )

    return rows


def score_links(tokens: DataFrame, links: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """How usual each text's links are: ``n_best`` links whose pair is ``best``, and ``count_sum`` over all links.

    ``links`` comes from ``count_links``.  Tasks look up the most frequent
    pairs themselves; the few links of all other pairs are joined, and none of
    those pairs is frequent enough to crowd a task.
    """
    with open(byte_file, "rb") as a, open(piece_file, "rb") as b:
        lengths = _lengths(a.read(), b.read())
    often = links.orderBy(F.desc("n"), "pair").limit(FREQUENT_PAIRS).select("pair", "n", "best").toPandas().sort_values("pair")
    known = often["pair"].to_numpy(np.int64)
    rows = _score_rows(lengths, known, often["n"].to_numpy(np.int64), often["best"].to_numpy(bool))
    found = tokens.mapInArrow(rows, "row long, pair long, n_best long, count_sum long")
    return (
        found.join(links.select("pair", "n", "best"), "pair", "left")
        .groupBy("row")
        .agg(
            F.sum(F.col("n_best") + F.coalesce(F.col("best").cast("long"), F.lit(0))).alias("n_best"),
            F.sum(F.col("count_sum") + F.coalesce("n", F.lit(0))).alias("count_sum"),
        )
    )


def aligned_documents(spark, folder: str) -> DataFrame:
    """Token groups and links of every document between a 50k byte-level and a 32k piece vocabulary."""
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    tokens = tokenize_twice(spark.read.parquet(f"{folder}/documents.parquet"), *files)
    groups = align_tokens(tokens, *files).withColumn(
        "groups_sha256", F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    )
    scores = score_links(tokens, count_links(tokens, *files), *files)
    return groups.drop("groups").join(scores, "row").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
