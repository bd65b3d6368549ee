"""Language of a text by its nearest centroid.

A text becomes a normalised TF-IDF vector of byte trigrams over its letters.
Each language has several centroids, found by clustering, since its texts may
fall into kinds. The language of the centroid with the highest cosine wins; a
text that is far from all centroids is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.common import bound_arrow_batches, utf8

#: Trigrams are hashed to 2 ** BITS dimensions.
BITS = 12

#: Texts turned into vectors at once.
TEXTS_AT_ONCE = 512

#: A to Z in lower case, a to z and all bytes of non-ASCII characters stay; the rest parts words.
LETTERS_ONLY = bytes(b if b >= 128 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))

UNDETERMINED = "und"


class LanguageModel(NamedTuple):
    languages: list[str]  # one per centroid
    centroids: np.ndarray
    idf: np.ndarray


def trigram_counts(texts: list[bytes]) -> np.ndarray:
    """Hashed counts of the trigrams in each whole text, word edges included."""
    counts = np.zeros((len(texts), 1 << BITS), np.float32)
    for row, text in enumerate(texts):
        letters = b" %b " % b" ".join(text.translate(LETTERS_ONLY).split())
        codes = np.frombuffer(letters, np.uint8).astype(np.uint32)
        codes = (codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:]) * np.uint32(2654435761) >> np.uint32(32 - BITS)
        counts[row] = np.bincount(codes, minlength=1 << BITS)
    return counts


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def vectors(texts: list[bytes], idf: np.ndarray) -> np.ndarray:
    """Unit TF-IDF vectors; repeated trigrams count by their logarithm."""
    return _unit(np.log1p(trigram_counts(texts)) * idf)


def cluster(rows: np.ndarray, clusters: int, rounds: int = 12) -> np.ndarray:
    """Centroids of unit vectors by k-means on cosine, started from far-apart rows."""
    chosen = [_unit(rows.mean(axis=0, keepdims=True))[0]]
    for _ in range(min(clusters, len(rows)) - 1):
        chosen.append(rows[np.argmin((rows @ np.array(chosen).T).max(axis=1))])
    centroids = np.array(chosen)
    for _ in range(rounds):
        nearest = (rows @ centroids.T).argmax(axis=1)
        centroids = _unit(np.array([rows[nearest == c].mean(axis=0) if (nearest == c).any() else centroids[c] for c in range(len(centroids))]))
    return centroids


def fit_languages(labelled: DataFrame, clusters: int = 4, sample_rows: int = 4000) -> LanguageModel:
    """Learn centroids from rows of ``doc_id, text, lang``.

    Document frequencies are counted over all rows. The centroids are found on
    about ``sample_rows`` rows, as many from each language, drawn by the hash
    of the id. Rows with NULL text or language teach nothing.
    """
    bound_arrow_batches(labelled.sparkSession)
    labelled = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull())

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(1 << BITS, np.int64)
        for batch in batches:
            texts = utf8(batch, "text")
            for start in range(0, len(texts), TEXTS_AT_ONCE):
                found += (trigram_counts(texts[start : start + TEXTS_AT_ONCE]) > 0).sum(axis=0)
        seen = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(found[seen])], ["bucket", "n"])

    documents = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    idf = np.full(1 << BITS, np.log1p(sum(documents.values())) + 1, np.float32)
    counts = labelled.select("text").mapInArrow(frequencies, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    idf[counts["bucket"].to_numpy(int)] -= np.log1p(counts["n"].to_numpy(float))

    share = F.lit(0.0)
    for language, n in documents.items():
        share = F.when(F.col("lang") == language, sample_rows / len(documents) / n).otherwise(share)
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 32)) / float(1 << 32)

    def sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = vectors(utf8(batch, "text"), idf).astype(np.float16)
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array([row.tobytes() for row in rows], pa.binary())], ["lang", "vector"])

    sample = labelled.where(draw < share).select("text", "lang").mapInArrow(sampled, "lang string, vector binary").toPandas()
    languages, centroids = [], [np.empty((0, 1 << BITS))]
    for language, rows in sample.sort_values(["lang", "vector"]).groupby("lang"):
        found = cluster(np.array([np.frombuffer(v, np.float16) for v in rows["vector"]], np.float32), clusters)
        languages += [language] * len(found)
        centroids.append(found)
    return LanguageModel(languages, np.concatenate(centroids).astype(np.float32), idf)


def detect_language(text: Column, model: LanguageModel, min_cosine: float = 0.05) -> Column:
    """Struct of ``lang``, ``score`` (cosine, 0 to 1) and ``rejected``.

    NULL texts and texts without a letter are ``und`` with score 0, and
    rejected. A text whose best cosine is below ``min_cosine`` is rejected but
    still told its nearest language. Equal cosines go to the language that is
    first in order.
    """

    @F.arrow_udf("lang string, score double, rejected boolean")
    def nearest(batch: pa.Array) -> pa.Array:
        languages, scores = [], []
        for start in range(0, len(batch), TEXTS_AT_ONCE):
            texts = [t or b"" for t in batch.slice(start, TEXTS_AT_ONCE).to_pylist()]
            if not model.languages:
                languages += [UNDETERMINED] * len(texts)
                scores += [0.0] * len(texts)
                continue
            cosines = vectors(texts, model.idf) @ model.centroids.T
            for text, row, best in zip(texts, cosines, cosines.argmax(axis=1), strict=True):
                known = any(map(str.isalpha, text.decode()))
                languages.append(model.languages[best] if known else UNDETERMINED)
                scores.append(min(max(float(row[best]), 0.0), 1.0) if known else 0.0)
        rejected = [lang == UNDETERMINED or score < min_cosine for lang, score in zip(languages, scores, strict=True)]
        return pa.StructArray.from_arrays(
            [pa.array(languages, pa.string()), pa.array(scores, pa.float64()), pa.array(rejected, pa.bool_())], ["lang", "score", "rejected"]
        )

    return nearest(text.cast("binary"))
