"""Language identification by a linear-chain conditional random field over words.

Each word gets a label.  A word's features are its affixes, its inner
byte n-grams and, for frequent words, its entry in a learned lexicon; a
learned transition score ties neighbouring labels, so text that switches
language is labelled span by span.  Forward-backward gives each word's label
probabilities, and their mean over a whole text gives the text's language.
Text whose n-grams are too unusual for that language is in no learned one; how
unusual is measured on labelled documents kept out of the n-gram counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellcast.llm import words as w

#: Hashed n-gram and affix features; the lexicon has its own range above them.
NGRAMS = 1 << 15
LEXICON = 1 << 12
#: Words in a row that a training document lends to one training sequence.
SPAN = 16
SPANS_PER_DOCUMENT = 6
SPANS_PER_SEQUENCE = 4
#: Characters kept of a word in a span; writing without spaces has words as long as a text.
WORD_CHARS = 256
#: Documents drawn of every language at least, if it has as many.
LEAST_DRAWN = 100
#: Bytes of text labelled at once; every word takes several rows of label scores.
LABEL_BYTES = 1 << 19
#: Chance that the next span of a training sequence keeps the language.
STAY = 0.7

#: A text is foreign if it is so many times further below its language's mean than the lowest hundredth of known spans.
TOLERANCE = 4.0
#: N-grams in a span of ordinary words; texts with fewer get more leeway.
SPAN_NGRAMS = 200
#: Known spans needed to tell what is unusual in a language.
LEAST_KNOWN = 30

_SAMPLE = "lang string, known boolean, words array<string>"


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    lexicon: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray
    #: How much more often than by chance each n-gram occurs in each language, as a logarithm.
    usual: np.ndarray
    #: Mean of that over known spans of each language, and the least for a text of a span's length.
    mean: np.ndarray
    least: np.ndarray


def _clean(words: pa.Array) -> pa.Array:
    """Lower-case words reduced to their letters."""
    return pc.utf8_lower(pc.replace_substring_regex(words, r"[^\p{L}]+", ""))


def _features(words: pa.Array, lexicon: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all words, and the word each belongs to."""
    framed = pc.binary_join_element_wise("^", words, "$", "")
    offsets = np.frombuffer(framed.buffers()[1], np.int32)[: len(words) + 1].astype(np.int64)
    letters = np.frombuffer(framed.buffers()[2], np.uint8)[offsets[0] : offsets[-1]].astype(np.uint64)
    offsets = offsets - offsets[0]
    owner = np.repeat(np.arange(len(words)), np.diff(offsets))
    left = offsets[owner + 1] - np.arange(len(letters))
    first = np.arange(len(letters)) == offsets[owner]
    out, owners = [], []
    code = letters
    for n in (2, 3, 4):
        code = code[: len(letters) - n + 1] * np.uint64(257) + letters[n - 1 :]
        use = left[: len(code)] >= n
        if n == 4:
            use &= first[: len(code)] | (left[: len(code)] == n)
        out.append(w.mix(code[use], n) % np.uint64(NGRAMS))
        owners.append(owner[: len(code)][use])
    if len(lexicon) and len(words):
        known = pd.util.hash_array(words.to_numpy(zero_copy_only=False), categorize=False)
        at = np.minimum(np.searchsorted(lexicon, known), len(lexicon) - 1)
        hit = np.flatnonzero(lexicon[at] == known)
        out.append((NGRAMS + at[hit]).astype(np.uint64))
        owners.append(hit)
    return np.concatenate(out).astype(np.int64), np.concatenate(owners)


def _sums(features: np.ndarray, owner: np.ndarray, table: np.ndarray, n: int) -> np.ndarray:
    """Sum of the features' rows of ``table`` for each of ``n`` words."""
    return np.stack([np.bincount(owner, table[features, k], n) for k in range(table.shape[1])], 1).astype(np.float32)


def _usual_ngrams(
    features: np.ndarray, owner: np.ndarray, index: np.ndarray, truth: np.ndarray, known: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The model's ``usual``, ``mean`` and ``least``; spans marked ``known`` are measured and not counted."""
    size = int(index.max()) + 1
    ngram = features < NGRAMS
    features, owner = features[ngram], owner[ngram]
    usual = np.empty((NGRAMS, n), np.float32)
    for k in range(n):
        seen = np.bincount(index[(truth == k) & ~np.repeat(known, SPAN)], minlength=size)
        count = np.bincount(features, seen[owner], NGRAMS) + 0.5
        usual[:, k] = np.log(count / count.sum() * NGRAMS)
    total, parts = _sums(features, owner, usual, size), np.bincount(owner, minlength=size)
    span = total[index, truth].reshape(-1, SPAN).sum(1) / parts[index].reshape(-1, SPAN).sum(1)
    mean, least = np.zeros(n), np.full(n, -np.inf)
    for k in range(n):
        measured = span[known & (truth[::SPAN] == k)]
        if len(measured) >= LEAST_KNOWN:
            mean[k] = measured.mean()
            least[k] = max(0.0, mean[k] - TOLERANCE * (mean[k] - np.quantile(measured, 0.01)))
    return usual, mean, least


def _forward_backward(scores: np.ndarray, starts: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Label probabilities of every word, for many texts at once, one word position at a time.

    ``scores`` is overwritten.
    """
    scores -= scores.max(1, keepdims=True)
    emit = np.exp(scores, out=scores)
    move = np.exp(transitions - transitions.max()).astype(np.float32)
    lengths = np.diff(starts)
    order = np.argsort(-lengths, kind="stable")
    first = starts[:-1][order]
    active = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), side="left")
    ahead, behind = np.empty_like(emit), np.empty_like(emit)
    last = None
    for t, n in enumerate(active):
        at = first[:n] + t
        now = emit[at] if last is None else emit[at] * (last[:n] @ move)
        last = now / now.sum(1, keepdims=True)
        ahead[at] = last
    last = np.ones((0, emit.shape[1]), np.float32)
    for t in range(len(active) - 1, -1, -1):
        at = first[: active[t]] + t
        now = np.ones((len(at), emit.shape[1]), np.float32)
        if len(last):
            now[: len(last)] = last @ move.T
            now /= now.sum(1, keepdims=True)
        behind[at] = now
        last = now * emit[at]
    ahead *= behind
    ahead /= ahead.sum(1, keepdims=True)
    return ahead


def _sample_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of words from evenly spread places of each whole text; a text shorter than a span is repeated to fill one."""
    for part in w.slices(batches):
        words, starts = w.split_words(part.column("text"))
        size = np.diff(starts)
        spans = np.minimum(SPANS_PER_DOCUMENT, np.where(size > 0, np.maximum(size // SPAN, 1), 0))
        doc = np.repeat(np.arange(part.num_rows), spans)
        nth = np.arange(len(doc)) - np.repeat(np.cumsum(spans) - spans, spans)
        at = starts[doc] + nth * np.maximum(size[doc] - SPAN, 0) // np.maximum(spans[doc] - 1, 1)
        within = np.arange(SPAN) % np.minimum(size[doc], SPAN)[:, None]
        taken = pc.utf8_slice_codeunits(words, 0, WORD_CHARS).take(pa.array((at[:, None] + within).ravel()))
        yield pa.RecordBatch.from_pydict(
            {
                "lang": part.column("lang").take(pa.array(doc)),
                "known": part.column("known").take(pa.array(doc)),
                "words": pa.ListArray.from_arrays(pa.array(np.arange(len(doc) + 1) * SPAN, pa.int32()), taken),
            }
        )


def train_language_model(docs: DataFrame, sample: int = 4000, rounds: int = 240, seed: int = 7) -> LanguageModel | None:
    """Fit the model on about ``sample`` documents with columns doc_id, text and lang.

    Every language gets an equal part of the sample, or all its documents if it has
    fewer.  They are chosen by a hash of their id, and each lends a few spans from
    its whole text.  Training sequences splice spans of several
    languages, which teaches the transitions how seldom a language changes.
    Returns None if no labelled document has a word.
    """
    docs = docs.where("text IS NOT NULL AND lang IS NOT NULL")
    held = {r["lang"]: r["count"] for r in docs.groupBy("lang").count().collect()}
    if not held:
        return None
    quota = max(LEAST_DRAWN, sample // len(held))
    below = F.create_map(*(F.lit(x) for lang, n in held.items() for x in (lang, int(min(1.0, quota / n) * (1 << 30)))))
    drawn = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < below[F.col("lang")])
    spans = drawn.select("text", "lang", is_held_out(F.col("doc_id"), 5, 1).alias("known")).mapInArrow(_sample_rows, _SAMPLE).toPandas()
    if spans.empty:
        return None
    spans = spans.assign(key=[" ".join(x) for x in spans["words"]]).sort_values(["lang", "key"], kind="stable")
    languages = sorted(spans["lang"].unique())
    words = _clean(pa.array(np.concatenate(spans["words"].to_list()), pa.string()))
    truth = np.repeat(np.searchsorted(languages, spans["lang"].to_numpy(str)), SPAN)
    coded = words.dictionary_encode()
    vocabulary, index = coded.dictionary, coded.indices.to_numpy()
    seen = np.bincount(index, minlength=len(vocabulary))
    hashes = pd.util.hash_array(vocabulary.to_numpy(zero_copy_only=False), categorize=False)
    lexicon = np.sort(hashes[np.argsort(-seen, kind="stable")[:LEXICON]])
    features, owner = _features(vocabulary, lexicon)
    order = np.argsort(owner, kind="stable")
    features, owner = features[order], owner[order]
    begin = np.searchsorted(owner, np.arange(len(vocabulary) + 1))

    rng = np.random.default_rng(seed)
    n = len(languages)
    by_language = [np.flatnonzero(truth[::SPAN] == k) for k in range(n)]
    weights, transitions = np.zeros((NGRAMS + LEXICON, n)), np.zeros((n, n))
    weight_sum, transition_sum = np.full_like(weights, 1e-6), np.full_like(transitions, 1e-6)
    for _ in range(rounds):
        batch = 128
        label = np.empty((batch, SPANS_PER_SEQUENCE), np.int64)
        label[:, 0] = rng.integers(n, size=batch)
        for s in range(1, SPANS_PER_SEQUENCE):
            label[:, s] = np.where(rng.random(batch) < STAY, label[:, s - 1], rng.integers(n, size=batch))
        span = np.array([by_language[k][rng.integers(len(by_language[k]))] for k in label.ravel()])
        at = (span[:, None] * SPAN + np.arange(SPAN)).ravel()
        word, goal = index[at], truth[at]
        used, local = np.unique(word, return_inverse=True)
        size = begin[used + 1] - begin[used]
        own = np.repeat(np.arange(len(used)), size)
        picked = features[begin[used][own] + np.arange(len(own)) - np.repeat(np.cumsum(size) - size, size)]
        scores = np.stack([np.bincount(own, weights[picked, k], len(used)) for k in range(n)], 1)[local]
        length = SPAN * SPANS_PER_SEQUENCE
        edge, pairs = _gradient(scores.reshape(batch, length, n), goal.reshape(batch, length), transitions)
        per_word = np.stack([np.bincount(local, edge.reshape(-1, n)[:, k], len(used)) for k in range(n)], 1)
        slope = np.stack([np.bincount(picked, per_word[own, k], len(weights)) for k in range(n)], 1) / batch
        slope += 1e-5 * weights
        weight_sum += slope**2
        weights -= 0.2 * slope / np.sqrt(weight_sum)
        transition_sum += (pairs / batch) ** 2
        transitions -= 0.2 * pairs / batch / np.sqrt(transition_sum)
    usual = _usual_ngrams(features, owner, index, truth, spans["known"].to_numpy(bool), n)
    return LanguageModel(languages, lexicon, weights.astype(np.float32), transitions.astype(np.float32), *usual)


def _gradient(scores: np.ndarray, goal: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slope of the negative log-likelihood in the word scores and the transitions."""
    batch, length, n = scores.shape
    emit = np.exp(scores - scores.max(2, keepdims=True))
    move = np.exp(transitions)
    ahead, behind = np.empty_like(emit), np.ones_like(emit)
    for t in range(length):
        now = emit[:, t] * (ahead[:, t - 1] @ move) if t else emit[:, 0]
        ahead[:, t] = now / now.sum(1, keepdims=True)
    for t in range(length - 2, -1, -1):
        now = (behind[:, t + 1] * emit[:, t + 1]) @ move.T
        behind[:, t] = now / now.sum(1, keepdims=True)
    label = ahead * behind
    label /= label.sum(2, keepdims=True)
    edge = ahead[:, :-1, :, None] * move * (emit * behind)[:, 1:, None, :]
    pairs = (edge / edge.sum((2, 3), keepdims=True)).sum((0, 1))
    np.subtract.at(pairs, (goal[:, :-1].ravel(), goal[:, 1:].ravel()), 1)
    label[np.arange(batch)[:, None], np.arange(length), goal] -= 1
    return label, pairs


def _has_letters(text: pa.Array) -> np.ndarray:
    return pc.fill_null(pc.match_substring_regex(text, r"\p{L}"), False).to_numpy(zero_copy_only=False)


def judge_texts(text: pa.Array, model: LanguageModel | None, foreign: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Language and score of each text of an array; without ``foreign``, text in no learned language is ``und``."""
    found = _has_letters(text)
    if model is None or not found.any():
        return np.full(len(text), "und", object), np.zeros(len(text))
    words, starts = w.split_words(text)
    coded = words.dictionary_encode()
    clean = _clean(coded.dictionary)
    heard = pc.greater(pc.binary_length(clean), 0).to_numpy(zero_copy_only=False)
    features, holder = _features(clean, model.lexicon)
    scores = _sums(features, holder, model.weights, len(clean))
    index = coded.indices.to_numpy()
    chance = _forward_backward(scores[index], starts, model.transitions)
    chance *= heard[index][:, None]
    owner = np.repeat(np.arange(len(text)), np.diff(starts))
    total = np.stack([np.bincount(owner, chance[:, k], len(text)) for k in range(chance.shape[1])], 1)
    names = np.array([*model.languages, "und"], object)
    if not foreign:
        ngram = features < NGRAMS
        features, holder = features[ngram], holder[ngram]
        likely = total.argmax(1)
        usual = _sums(features, holder, model.usual, len(clean))[index, likely[owner]] * heard[index]
        parts = np.bincount(holder, minlength=len(clean))[index] * heard[index]
        size = np.maximum(np.bincount(owner, parts, len(text)), 1)
        usual = np.bincount(owner, usual, len(text)) / size
        mean = model.mean[likely]
        found = found & (usual >= mean - (mean - model.least[likely]) * np.sqrt(np.maximum(SPAN_NGRAMS / size, 1)))
    score = np.clip(total.max(1) / np.maximum(total.sum(1), 1e-9), 0, 1)
    return names[np.where(found, total.argmax(1), len(names) - 1)], np.where(found, score, 0.0)


def label_languages(docs: DataFrame, model: LanguageModel | None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Language of every whole text, with the mean probability of that label over its words.

    Returns ``doc_id`` (type kept), ``lang_pred`` and ``score`` from 0 to 1, one row per
    input row.  A null text or one without letters gets ``und`` and 0, as does every
    text if there is no model.  An empty table gives an empty result.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in w.slices(batches, size=LABEL_BYTES):
            names, score = judge_texts(part.column("text"), model)
            yield pa.RecordBatch.from_pydict(
                {"doc_id": part.column("doc_id"), "lang_pred": pa.array(names, pa.string()), "score": score}
            )

    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(rows, f"doc_id {kind}, lang_pred string, score double")


def drop_unidentified(docs: DataFrame, model: LanguageModel | None, least_score: float = 0.0, text: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns kept, whose text is in a learned language with at least ``least_score``.

    Without a model no language can be ruled out, so every text with letters stays.
    """

    @F.arrow_udf("boolean")
    def known(texts: pa.Array) -> pa.Array:
        keep = [np.empty(0, bool)]
        for part in w.slices(iter([pa.RecordBatch.from_arrays([texts], ["text"])]), size=LABEL_BYTES):
            if model is None:
                keep.append(_has_letters(part.column("text")))
                continue
            names, score = judge_texts(part.column("text"), model, foreign=False)
            keep.append((names != "und") & (score >= least_score))
        return pa.array(np.concatenate(keep).astype(bool))

    return docs.where(known(F.col(f"`{text}`")))


def is_held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold kept out of training, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))


def document_languages(spark, folder: str) -> DataFrame:
    """Predicted language of every document; one document in five is held out from training."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = is_held_out(F.col("doc_id"), 5, 0)
    model = train_language_model(docs.where(~held_out))
    return label_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
