"""Quality of documents from their text and from the sites they come from.

A logistic regression on character statistics gives each document its own
evidence. A document is also judged by its neighbours: the mean quality of the
other documents under its path, which for sparse paths leans on its host, and
for sparse hosts on the whole corpus (hierarchical empirical Bayes).
"""

from __future__ import annotations

from operator import eq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from orderlens.llm.common import bound_arrow_batches, labelled_sample, slices
from orderlens.session import broadcast_if_small, checkpointed

#: Bytes whose shares describe a text, beside white space and UTF-8's bytes from 128.
CHARACTER_GROUPS = (
    b"abcdefghijklmnopqrstuvwxyz",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:'\"()-",
    b"!?",
    b"|$%&*#@<>{}[]=_~^\\/+`",
)

#: Log odds beyond which a text is not trusted more.
MOST_EVIDENCE = 12.0


class QualityModel(NamedTuple):
    """Weights on standardised text statistics; the last one is the constant."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def log_odds(self, statistics: np.ndarray) -> np.ndarray:
        scores = (statistics - self.mean) / self.scale @ self.weights[:-1] + self.weights[-1]
        return np.clip(scores, -MOST_EVIDENCE, MOST_EVIDENCE)


def _group_table() -> np.ndarray:
    table = np.zeros((256, len(CHARACTER_GROUPS) + 2))
    table[128:, -1] = 1
    for i, group in enumerate((*CHARACTER_GROUPS, b" \t\n\v\f\r")):
        table[list(group), i] = 1
    return table


def text_statistics(texts: list[bytes | None]) -> np.ndarray:
    """One row per text: square roots of its character groups' shares and of the
    share of words that repeat the word before, and log length.

    Roots tell a few odd characters from none. Every byte of a text counts.
    """
    counts, repeats = np.zeros((len(texts), 256)), np.zeros((len(texts), 1))
    for row, text in enumerate(text or b"" for text in texts):
        counts[row] = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        words = text.split()
        repeats[row] = sum(map(eq, words, words[1:])) / max(len(words), 1)
    length = counts.sum(axis=1, keepdims=True)
    return np.hstack([np.sqrt(counts @ _group_table() / np.maximum(length, 1)), np.sqrt(repeats), np.log1p(length)])


@F.arrow_udf(ArrayType(DoubleType()))
def _statistics(text: pa.Array) -> pa.Array:
    return pa.array([row for texts in slices(text) for row in text_statistics(texts).tolist()], pa.list_(pa.float64()))


def fit_quality(docs: DataFrame, labels: DataFrame, label_col: str = "quality", max_rows: int = 20_000, ridge: float = 1.0) -> QualityModel:
    """Fit the text model on ``docs`` (``doc_id, text``) with 0/1 ``labels``.

    At most ``max_rows`` labelled documents are used, the same in every run.
    Without labels of both kinds, every text gets the share of good labels.
    """
    bound_arrow_batches(docs.sparkSession)
    rows = (
        labelled_sample(
            docs.select("doc_id", "text"), labels.where(F.col(label_col).isin(0, 1)).select("doc_id", F.col(label_col).alias("label")), max_rows
        )
        .select(_statistics(F.col("text").cast("binary")).alias("statistics"), "label")
        .toPandas()
    )
    width = len(CHARACTER_GROUPS) + 4
    x, y = np.array(rows["statistics"].tolist()).reshape(-1, width), rows["label"].to_numpy(float)
    mean = x.mean(axis=0) if len(x) else np.zeros(width)
    scale = np.maximum(x.std(axis=0) if len(x) else np.ones(width), 1e-6)
    weights = np.zeros(width + 1)
    weights[-1] = np.log((y.sum() + 1) / (len(y) - y.sum() + 1))
    if 0 < y.sum() < len(y):
        z = np.hstack([(x - mean) / scale, np.ones((len(x), 1))])
        penalty = np.diag([ridge] * width + [1e-6])
        for _ in range(25):  # Newton steps; the penalty keeps them finite
            p = 1 / (1 + np.exp(-np.clip(z @ weights, -30, 30)))
            step = np.linalg.solve(z.T * (p * (1 - p)) @ z + penalty, z.T @ (y - p) - penalty @ weights)
            weights = weights + step
            if np.abs(step).max() < 1e-6:
                break
    return QualityModel(mean, scale, weights)


def text_log_odds(text: Column, model: QualityModel) -> Column:
    """Log odds that a text is good, from the text alone; never NULL.

    Spark is told so, else a join or filter on the result has every text judged
    twice, by a second Python process.
    """

    @F.arrow_udf("double")
    def score(batch: pa.Array) -> pa.Array:
        return pa.array([score for texts in slices(batch) for score in model.log_odds(text_statistics(texts)).tolist()], pa.float64())

    return F.coalesce(score(text.cast("binary")), F.lit(0.0))


def _logit(p: Column) -> Column:
    return F.log(p / (1 - p))


def _shrinkage(groups: DataFrame, parent_mean: Column) -> Column:
    """How many documents of its own a group needs to outweigh its parent.

    The ratio of the variance within groups to that between them, from the
    groups' ``n``, ``good`` and ``squares``.
    """
    n, good = F.col("n"), F.col("good")
    within = F.sum(F.col("squares") - good * good / n) / F.greatest(F.sum(n) - F.count("*"), F.lit(1))
    spread = F.sum(n * (good / n - parent_mean) ** 2) - F.count("*") * within
    between = spread / F.greatest(F.sum(n) - F.sum(n * n) / F.sum(n), F.lit(1.0))
    return F.greatest(F.lit(1.0), F.least(F.lit(1e6), within / F.greatest(between, F.lit(1e-9))))


def site_priors(scored: DataFrame) -> DataFrame:
    """Sums per path and its host, for judging documents by their neighbours.

    ``scored`` has ``host, path, p``, the last being each document's own
    probability. Returns one row per host and path with the sums of both, the
    corpus mean and how strongly each level leans on the one above.
    """
    paths = checkpointed(
        scored.groupBy("host", "path").agg(F.sum("p").alias("good"), F.sum(F.col("p") * F.col("p")).alias("squares"), F.count("*").alias("n"))
    )
    hosts = paths.groupBy("host").agg(*[F.sum(c).alias(c) for c in ("good", "squares", "n")])
    everything = hosts.agg((F.sum("good") / F.sum("n")).alias("mean")).first()
    mean = F.lit(min(max(everything["mean"] or 0.5, 1e-4), 1 - 1e-4))
    host_lean = hosts.agg(_shrinkage(hosts, mean)).first()[0] or 1.0
    joined = paths.withColumnRenamed("host", "h").join(
        hosts.select("host", F.col("good").alias("host_good"), F.col("n").alias("host_n")), F.col("h").eqNullSafe(F.col("host"))
    )
    path_lean = joined.agg(_shrinkage(joined, F.col("host_good") / F.col("host_n"))).first()[0] or 1.0
    return joined.select(
        "host", "path", "good", "n", "host_good", "host_n", mean.alias("mean"), F.lit(host_lean).alias("host_lean"), F.lit(path_lean).alias("path_lean")
    )


def score_quality(docs: DataFrame, model: QualityModel, host: Column, path: Column, text_col: str = "text") -> DataFrame:
    """``docs`` with a struct column ``site_quality``.

    It holds ``score``, the probability that the document is good, its own
    ``evidence`` (log odds from the text) and the ``prior`` from its
    neighbours, in which the document itself doesn't count. A site with one
    document so has the corpus mean as prior. NULL hosts or paths form a site
    of their own; NULL and empty texts are judged alike. Texts are scanned
    twice and not shuffled while the table of sites is small.
    """
    evidence = text_log_odds(F.col(text_col), model)
    own = 1 / (1 + F.exp(-evidence))
    sites = site_priors(docs.select(host.alias("host"), path.alias("path"), own.alias("p")))
    site = broadcast_if_small(sites.select(F.struct(*sites.columns).alias("__site")))
    judged = docs.withColumn("__evidence", evidence).join(
        site, host.eqNullSafe(F.col("__site.host")) & path.eqNullSafe(F.col("__site.path"))
    )
    p = 1 / (1 + F.exp(-F.col("__evidence")))

    def part(name: str) -> Column:
        return F.col(f"__site.{name}")

    host_mean = (part("host_good") - p + part("host_lean") * part("mean")) / (part("host_n") - 1 + part("host_lean"))
    prior = (part("good") - p + part("path_lean") * host_mean) / (part("n") - 1 + part("path_lean"))
    prior = F.greatest(F.lit(1e-4), F.least(F.lit(1 - 1e-4), prior))
    score = 1 / (1 + F.exp(-(F.col("__evidence") - _logit(part("mean")) + _logit(prior))))
    return judged.select(
        *[docs[name] for name in docs.columns],
        F.struct(score.alias("score"), F.col("__evidence").alias("evidence"), prior.alias("prior")).alias("site_quality"),
    )
