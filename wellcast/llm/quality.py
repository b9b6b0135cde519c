"""Text quality by nearest-neighbour voting among labelled texts.

A text is described by its words, and besides by how it is written: runs of
letters, capitals and digits shrink to one sign each, and three signs in a
row are a term; so are repeats of a word and the share of distinct words.
Term counts weighted by rarity over the whole corpus are projected on the
latent axes of the labelled texts.  Every text then meets every labelled
vector, in blocks, and the nearest vote with their cosine as weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellcast.llm import words as w
from wellcast.llm.language_id import is_held_out

#: Hashed sign trigrams; word-repeat and distinct-word terms follow them, then hashed words.
TRIGRAMS = 1024
REPEATS = 8
SHAPES = TRIGRAMS + 2 * REPEATS
WORDS = 4096
TERMS = SHAPES + WORDS
#: Texts described, and compared with all labelled vectors, at once.
BLOCK_ROWS = 1024


def _signs() -> np.ndarray:
    """Bytes to signs: letters a, capitals A, digits 0, other visible characters and blanks themselves."""
    table = np.arange(256, dtype=np.uint8)
    table[ord("a") : ord("z") + 1] = ord("a")
    table[0x80:] = ord("a")
    table[ord("A") : ord("Z") + 1] = ord("A")
    table[ord("0") : ord("9") + 1] = ord("0")
    return table


SIGNS = _signs()


def _hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of every word as written and in bare lower-case letters, and where each text starts."""
    words, starts = w.split_words(texts)
    if not len(words):
        return np.empty(0, np.uint64), np.empty(0, np.uint64), starts
    coded = words.dictionary_encode()
    bare = pc.utf8_lower(pc.replace_substring_regex(coded.dictionary, r"^[\p{P}\p{S}]+|[\p{P}\p{S}]+$", ""))
    index = coded.indices.to_numpy()
    written, named = (
        pd.util.hash_array(x.to_numpy(zero_copy_only=False), categorize=False)[index] for x in (coded.dictionary, bare)
    )
    return written, named, starts


def describe(texts: pa.Array) -> np.ndarray:
    """Damped shares of the terms in each whole text, of shapes and of words."""
    texts = texts.fill_null("")
    n = len(texts)
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + n + 1].astype(np.int64)
    data = texts.buffers()[2]
    signs = SIGNS[np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]] if data else np.empty(0, np.uint8)
    owner = np.repeat(np.arange(n, dtype=np.int32), np.diff(offsets))
    keep = np.ones(len(signs), bool)
    keep[1:] = (signs[1:] != signs[:-1]) | (owner[1:] != owner[:-1]) | ~np.isin(signs[1:], SIGNS[[97, 65, 48]])
    signs, owner = signs[keep].astype(np.uint64), owner[keep]
    out = np.zeros((n, TERMS), np.float32)
    if len(signs) > 2:
        inside = owner[2:] == owner[:-2]
        code = (signs[:-2] << np.uint64(16)) | (signs[1:-1] << np.uint64(8)) | signs[2:]
        term = (w.mix(code[inside], 3) % np.uint64(TRIGRAMS)).astype(np.int64)
        counts = np.bincount(owner[2:][inside].astype(np.int64) * TRIGRAMS + term, minlength=n * TRIGRAMS)
        out[:, :TRIGRAMS] = counts.reshape(n, TRIGRAMS)
    hashes, named, starts = _hashed_words(texts)
    size = np.maximum(np.diff(starts), 1)
    again = np.concatenate([[0], np.cumsum(np.diff(hashes, prepend=hashes[:1]) == 0)]) if len(hashes) else np.zeros(1, int)
    repeated = np.clip((again[starts[1:]] - again[starts[:-1]]) / size, 0, 1)
    distinct = np.array([len(np.unique(hashes[a:b])) for a, b in zip(starts[:-1], starts[1:])]) / size
    total = out[:, :TRIGRAMS].sum(1) + 1
    rows = np.arange(n)
    for k, part in enumerate((repeated, distinct)):
        step = np.minimum((part * REPEATS).astype(int), REPEATS - 1)
        out[rows, TRIGRAMS + k * REPEATS + step] = np.where(np.diff(starts) > 0, total / 4, 0)
    out[:, :SHAPES] /= total[:, None]
    holder = np.repeat(np.arange(n), np.diff(starts))
    term = (w.mix(named, 5) % np.uint64(WORDS)).astype(np.int64)
    out[:, SHAPES:] = np.bincount(holder * WORDS + term, minlength=n * WORDS).reshape(n, WORDS) / size[:, None]
    return np.sqrt(out)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slices of at most ``BLOCK_ROWS`` texts."""
    for part in w.slices(batches):
        for lo in range(0, part.num_rows, BLOCK_ROWS):
            yield part.slice(lo, BLOCK_ROWS)


def _main_axes(terms: np.ndarray, axes: int, rounds: int = 12) -> np.ndarray:
    """The directions in which the rows of ``terms`` are largest, by repeated projection of random ones."""
    found = np.random.default_rng(7).standard_normal((terms.shape[1], axes + 16)).astype(np.float32)
    for _ in range(rounds):
        found, _ = np.linalg.qr(terms.T @ (terms @ found))
    _, _, turn = np.linalg.svd(terms @ found, full_matrices=False)
    return found @ turn[:axes].T


@dataclass(frozen=True)
class QualityModel:
    rarity: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def project(self, terms: np.ndarray) -> np.ndarray:
        latent = (terms * self.rarity) @ self.axes
        return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)

    def without_terms(self) -> float:
        """Score of a text without terms: the share of good labels among such texts, with all labels as one more."""
        alike = self.labels[~self.vectors.any(axis=1)]
        return float((alike.sum() + self.labels.mean()) / (len(alike) + 1))


def _count_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    texts, holders = 0, np.zeros(TERMS, np.int64)
    for part in _blocks(batches):
        holders += (describe(part.column("text")) > 0).sum(0)
        texts += part.num_rows
    yield pa.RecordBatch.from_pydict({"term": np.arange(-1, TERMS, dtype=np.int32), "n": np.append(texts, holders)})


def _term_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in _blocks(batches):
        terms = describe(part.column("text")).astype(np.float16)
        yield pa.RecordBatch.from_pydict(
            {"label": part.column("label"), "terms": pa.array([x.tobytes() for x in terms], pa.binary())}
        )


def train_quality_model(
    docs: DataFrame, labels: DataFrame, sample: int = 4000, axes: int = 48
) -> QualityModel | None:
    """Fit on about ``sample`` labelled documents, chosen by a hash of their id.

    ``docs`` (doc_id, text) supplies the term statistics, all of it;
    ``labels`` (doc_id, label as 0 or 1) names the documents to learn from.
    The sample bounds what is broadcast later.  None if nothing is labelled.
    """
    labels = labels.where("doc_id IS NOT NULL AND label IS NOT NULL")
    share = min(1.0, sample / max(1, labels.count()))
    drawn = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    taught = (
        docs.join(F.broadcast(drawn.select("doc_id", F.col("label").cast("int").alias("label"))), "doc_id")
        .select("text", "label")
        .mapInArrow(_term_rows, "label int, terms binary")
        .toPandas()
        .sort_values(["label", "terms"], kind="stable")
    )
    if taught.empty:
        return None
    counts = docs.select("text").mapInArrow(_count_rows, "term int, n long").groupBy("term").sum("n").toPandas()
    counts = counts.set_index("term")["sum(n)"].sort_index().to_numpy()
    rarity = (np.log((1 + counts[0]) / (1 + counts[1:])) + 1).astype(np.float32)
    terms = np.frombuffer(b"".join(taught["terms"]), np.float16).reshape(-1, TERMS) * rarity
    model = QualityModel(rarity, _main_axes(terms, axes), terms[:0], taught["label"].to_numpy())
    latent = terms @ model.axes
    latent /= np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)
    return QualityModel(model.rarity, model.axes, latent, model.labels)


def _vote_rows(model: QualityModel | None, neighbours: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _blocks(batches):
            score = np.full(part.num_rows, 0.5)
            if model is not None:
                k = min(neighbours, len(model.labels))
                terms = describe(part.column("text"))
                cosine = model.project(terms) @ model.vectors.T
                near = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
                weight = np.maximum(np.take_along_axis(cosine, near, 1), 0).astype(np.float64) + 1e-6
                score = (weight * model.labels[near]).sum(1) / weight.sum(1)
                score[~terms.any(axis=1)] = model.without_terms()
            yield pa.RecordBatch.from_pydict(
                {"doc_id": part.column("doc_id"), "score": pa.array(np.clip(score, 0, 1), pa.float64())}
            )

    return rows


def score_quality(
    docs: DataFrame, model: QualityModel | None, doc_id: str = "doc_id", text: str = "text", neighbours: int = 15
) -> DataFrame:
    """Chance from 0 to 1 that each whole text is of good quality.

    Returns ``doc_id`` (type kept) and ``score``, one row per input row.  Null
    and empty texts have no terms, so no neighbour is nearer than another: they
    get the share of good labels among such texts, or among all if none is
    labelled.  Without a model every score is 0.5.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(_vote_rows(model, neighbours), f"doc_id {kind}, score double")


def document_quality(spark, folder: str) -> DataFrame:
    """Quality score of every document; one labelled document in four is held out from training."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    held_out = is_held_out(F.col("doc_id"), 4, 2)
    taught = labels.where(~held_out).select("doc_id", F.col("quality").alias("label"))
    scored = score_quality(docs, train_quality_model(docs.select("doc_id", "text"), taught))
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )
