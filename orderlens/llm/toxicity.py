"""Toxicity of texts from subword embeddings.

A word is the average of the embeddings of its character n-grams, and a linear
softmax tells how toxic it is. Embeddings and softmax are trained together, so
a misspelt word that was never seen is close to the word it shares n-grams
with. A text is as toxic as its worst word: an insult weighs the same in a
short and in a long text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.common import bound_arrow_batches, labelled_sample, slices, utf8

#: N-grams of these lengths in bytes, a space marking each end of a word.
NGRAMS = (3, 4, 5)

#: N-grams are hashed to 2 ** BITS embeddings.
BITS = 17

#: Text bytes scored in one go.
BYTES_AT_ONCE = 1 << 20


class ToxicityModel(NamedTuple):
    """Per n-gram, its share of the log odds; then the line that calibrates them."""

    ngram_scores: np.ndarray
    slope: float
    intercept: float


def _ngram_codes(spaced: bytes) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each n: n, every position's hashed n-gram, and whether it lies in one word."""
    letters = np.frombuffer(spaced, np.uint8)
    is_space = letters == 32
    code = letters.astype(np.uint32)
    crosses = np.zeros(len(letters), bool)
    for n in range(2, max(NGRAMS) + 1):
        code = code[:-1] * np.uint32(16777619) ^ letters[n - 1 :]
        crosses = crosses[:-1] | is_space[n - 2 : -1] if n > 2 else crosses[:-1]
        if n in NGRAMS:
            mixed = code * np.uint32(2654435761)
            yield n, (mixed ^ mixed >> np.uint32(15)) & np.uint32((1 << BITS) - 1), ~crosses


def word_scores(spaced: bytes, ngram_scores: np.ndarray) -> np.ndarray:
    """Mean n-gram score of every word in a text with a space around each word."""
    starts = np.flatnonzero(np.frombuffer(spaced, np.uint8) == 32)
    total = np.zeros(len(spaced), np.float32)
    for _, codes, valid in _ngram_codes(spaced):
        total[: len(codes)] += ngram_scores[codes] * valid
    lengths = np.diff(starts) - 1
    grams = sum(np.maximum(lengths + 3 - n, 0) for n in NGRAMS)
    return np.add.reduceat(total, starts[:-1]) / grams


def _worst_words(texts: list[bytes], ngram_scores: np.ndarray) -> np.ndarray:
    """Highest word score of each text; minus infinity without words."""
    worst = np.full(len(texts), -np.inf)
    held: list[tuple[int, list[bytes]]] = []
    size = 0

    def finish() -> None:
        if held:
            scores = word_scores(b" %b " % b" ".join(word for _, words in held for word in words), ngram_scores)
            ends = np.cumsum([len(words) for _, words in held])
            rows = np.array([row for row, _ in held])
            np.maximum.at(worst, rows, np.maximum.reduceat(scores, np.append(0, ends[:-1])))
            held.clear()

    for row, text in enumerate(texts):
        words = text.lower().split()
        step = max(len(words) * BYTES_AT_ONCE // max(len(text), 1), 1)
        for start in range(0, len(words), step):
            held.append((row, words[start : start + step]))
            size += min(len(text), BYTES_AT_ONCE)
            if size >= BYTES_AT_ONCE:
                finish()
                size = 0
    finish()
    return worst


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def train(
    texts: list[list[bytes]], toxic: np.ndarray, dims: int = 16, epochs: int = 80, rate: float = 0.05, decay: float = 1e-3, seed: int = 0
) -> np.ndarray:
    """Train embeddings and softmax together; returns each n-gram's log odds.

    ``texts`` has the distinct words of each. The words of a text are pooled by
    a soft maximum that starts as a plain mean, when all words learn from the
    text's label, and ends at the worst word. Adam updates all weights at once.
    """
    vocabulary = sorted({word for words in texts for word in words})
    number = {word: i for i, word in enumerate(vocabulary)}
    spaced = b" %b " % b" ".join(vocabulary)
    word_at = np.cumsum(np.frombuffer(spaced, np.uint8) == 32) - 1
    found = [(word_at[: len(codes)][valid], codes[valid]) for _, codes, valid in _ngram_codes(spaced)]
    gram_word, gram = (np.concatenate(parts) for parts in zip(*found, strict=True))
    per_word = np.bincount(gram_word, minlength=len(vocabulary)).astype(np.float32)
    word = np.array([number[w] for words in texts for w in words])
    sizes = np.array([len(words) for words in texts])
    text = np.repeat(np.arange(len(texts)), sizes)
    first = np.cumsum(sizes) - sizes

    random = np.random.default_rng(seed)
    embeddings = random.normal(0, 0.1, (1 << BITS, dims)).astype(np.float32)
    softmax = random.normal(0, 0.5, (dims, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    weights = [embeddings, softmax, bias]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    balance = np.where(toxic == 1, 0.5 / max(toxic.sum(), 1), 0.5 / max((1 - toxic).sum(), 1))
    for epoch in range(epochs):
        sharpness = 20.0 * epoch / epochs
        difference = softmax[:, 1] - softmax[:, 0]
        gram_score = embeddings @ difference
        score = (np.bincount(gram_word, gram_score[gram], len(vocabulary)) / per_word)[word]
        top = np.maximum.reduceat(score, first)
        share = np.exp(sharpness * (score - top[text]))
        total = np.add.reduceat(share, first)
        pooled = top + np.log(total / sizes) / sharpness if sharpness else np.add.reduceat(score, first) / sizes
        error = (_sigmoid(pooled + bias[1] - bias[0]) - toxic) * balance
        by_word = np.bincount(word, error[text] * share / total[text], len(vocabulary)) / per_word
        by_gram = np.bincount(gram, by_word[gram_word], 1 << BITS).astype(np.float32)
        to_softmax = by_gram @ embeddings
        gradients = [
            np.outer(by_gram, difference) + decay / len(texts) * embeddings,
            np.stack([-to_softmax, to_softmax], axis=1),
            np.array([-error.sum(), error.sum()], np.float32),
        ]
        for w, g, (mean, square) in zip(weights, gradients, moments, strict=True):
            mean += 0.1 * (g - mean)
            square += 0.01 * (g * g - square)
            w -= rate * (mean / (1 - 0.9 ** (epoch + 1))) / (np.sqrt(square / (1 - 0.99 ** (epoch + 1))) + 1e-8)
    seen = np.zeros(1 << BITS, bool)
    seen[gram] = True
    return np.where(seen, embeddings @ (softmax[:, 1] - softmax[:, 0]), 0).astype(np.float32)


def _calibrate(scores: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a logistic curve through scores with known labels."""
    centre, scale = scores.mean(), max(scores.std(), 1e-6)
    x = np.stack([(scores - centre) / scale, np.ones(len(scores))], axis=1)
    line = np.zeros(2)
    for _ in range(30):
        p = _sigmoid(x @ line)
        step = np.linalg.solve(x.T * (p * (1 - p)) @ x + np.diag([0.05, 1e-3]), x.T @ (toxic - p) - np.array([0.05, 1e-3]) * line)
        line += np.clip(step, -5, 5)
    return float(line[0] / scale), float(line[1] - line[0] * centre / scale)


def fit_toxicity(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", rows_per_label: int = 1500) -> ToxicityModel:
    """Train on ``docs`` (``doc_id, text``) with 0/1 ``labels``.

    At most ``rows_per_label`` documents of each label are used, the same in
    every run. Four fifths train
    the embeddings, the rest calibrates the score. Without rows of both labels
    every text scores 0.
    """

    def distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [b" ".join(sorted(set(text.lower().split()))) for text in utf8(batch, "text")]
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.binary())], ["words"])

    bound_arrow_batches(docs.sparkSession)
    texts, found = [], []
    for label in (0, 1):
        chosen = labels.where(F.col(label_col) == label).select("doc_id")
        sample = labelled_sample(docs.select("doc_id", "text"), chosen, rows_per_label).select("text")
        words = sorted(bytes(row[0]) for row in sample.mapInArrow(distinct_words, "words binary").collect())
        texts += [text.split() for text in words if text]
        found += [label] * sum(map(bool, words))
    toxic = np.array(found)
    kept_back = np.arange(len(texts)) % 5 == 4
    if len(set(toxic[kept_back])) < 2:
        kept_back[:] = False
    if len(set(found)) < 2:
        return ToxicityModel(np.zeros(1 << BITS, np.float32), 0.0, -30.0)
    learned = train([t for t, back in zip(texts, kept_back, strict=True) if not back], toxic[~kept_back])
    tested = kept_back if kept_back.any() else ~kept_back
    scores = _worst_words([b" ".join(t) for t, test in zip(texts, tested, strict=True) if test], learned)
    return ToxicityModel(learned, *_calibrate(scores, toxic[tested]))


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Probability from 0 to 1 that a whole text is toxic; 0 for NULL and empty texts."""

    @F.arrow_udf("double")
    def score(batch: pa.Array) -> pa.Array:
        worst = np.array([s for texts in slices(batch) for s in _worst_words([t or b"" for t in texts], model.ngram_scores)], float)
        return pa.array(np.where(np.isfinite(worst), _sigmoid(model.slope * np.maximum(worst, -1e6) + model.intercept), 0.0))

    return score(text.cast("binary"))
