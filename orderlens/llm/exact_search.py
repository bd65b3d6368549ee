"""Exact top-k search by inner product with distributed histogram selection.

The k-th highest score of a query is found without sorting its scores: every
task counts its scores in bins, the counts are summed, and the bin that holds
the k-th score is split into finer bins until it is a single value. A last
pass returns the few rows at or above that value.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.session import checkpointed

#: Queries sent to every task at once; more are taken in further blocks.
QUERY_BLOCK = 8192

#: Queries and candidates multiplied at once.
TILE = 512

BINS = 512


def _matrix(column: pd.Series) -> np.ndarray:
    return np.array(column.tolist(), np.float64).reshape(len(column), -1)


def _scores(frames: Iterator[pd.DataFrame], ids: np.ndarray, queries: np.ndarray) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Scores of a slice of queries against some candidates, with the candidates' ids.
    A query's own row scores below all others."""
    for frame in frames:
        for start in range(0, len(frame), 8 * TILE):
            part = frame.iloc[start : start + 8 * TILE]
            candidates, own = _matrix(part["vector"]), part["id"].to_numpy()
            for at in range(0, len(ids), TILE):
                rows = slice(at, min(at + TILE, len(ids)))
                scores = (queries[rows] @ candidates.T).astype(np.int64)
                scores[ids[rows, None] == own] = np.iinfo(np.int64).min
                yield rows, scores, own


def _count_bins(
    frames: Iterator[pd.DataFrame], ids: np.ndarray, queries: np.ndarray, low: np.ndarray, size: np.ndarray, k: int
) -> Iterator[pd.DataFrame]:
    """Scores per query in equal bins from ``low``, and in a last bin those at or
    above ``low + size``.

    Bins below a task's own k-th score are left out: the k-th score of all
    candidates can't be there.
    """
    counts = np.zeros((len(ids), BINS + 1), np.int64)
    for rows, scores, _ in _scores(frames, ids, queries):
        start = low[rows, None]
        bins = np.where(scores >= start + size[rows, None], BINS, (scores - start) // _width(size[rows, None]))
        flat = bins + np.arange(len(scores))[:, None] * (BINS + 1)
        counts[rows] += np.bincount(flat[scores >= start], minlength=len(scores) * (BINS + 1)).reshape(-1, BINS + 1)
    above = np.cumsum(counts[:, ::-1], axis=1)[:, ::-1] - counts
    query, bins = np.nonzero((counts > 0) & (above < k))
    yield pd.DataFrame({"query": query, "bin": bins, "n": counts[query, bins]})


def _width(size: np.ndarray) -> np.ndarray:
    return -(-size // BINS)


def _best_rows(frames, ids, queries, kth, ties) -> Iterator[pd.DataFrame]:
    """All scores above the k-th one, and this task's smallest ids that equal it."""
    tied: list[np.ndarray] = [np.empty((0, 2), np.int64)]
    for rows, scores, own in _scores(frames, ids, queries):
        real = scores > np.iinfo(np.int64).min
        query, row = np.nonzero(real & (scores > kth[rows, None]))
        yield pd.DataFrame({"query_id": ids[rows][query], "vec_id": own[row], "score": scores[query, row]})
        query, row = np.nonzero(real & (scores == kth[rows, None]))
        tied.append(np.stack([query + rows.start, own[row]], axis=1))
        if sum(map(len, tied)) > 1_000_000:
            tied = [_smallest(np.concatenate(tied), ties)]
    rest = _smallest(np.concatenate(tied), ties)
    yield pd.DataFrame({"query_id": ids[rest[:, 0]], "vec_id": rest[:, 1], "score": kth[rest[:, 0]]})


def _smallest(pairs: np.ndarray, ties: np.ndarray) -> np.ndarray:
    """Of (query, id) pairs, each query's ``ties[query]`` smallest ids."""
    pairs = pairs[np.lexsort((pairs[:, 1], pairs[:, 0]))]
    place = np.arange(len(pairs)) - np.searchsorted(pairs[:, 0], pairs[:, 0])
    return pairs[place < ties[pairs[:, 0]]]


def _kth_scores(candidates: DataFrame, ids: np.ndarray, queries: np.ndarray, reach: float, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Each query's k-th highest score, and how many scores are above it.

    ``reach`` is the largest norm of a candidate, which bounds all scores.
    With fewer than k candidates, the smallest possible score is returned.
    """
    most = np.ceil(np.sqrt((queries**2).sum(axis=1)) * reach).astype(np.int64) + 1
    low, size = -most, 2 * most + 1
    above = np.zeros(len(ids), np.int64)
    while (size > 1).any():

        def count(frames: Iterator[pd.DataFrame], low: np.ndarray = low, size: np.ndarray = size) -> Iterator[pd.DataFrame]:
            return _count_bins(frames, ids, queries, low, size, k)

        from_top = Window.partitionBy("query").orderBy(F.desc("bin"))
        at_kth = F.max(F.struct("bin", (F.col("up_to") - F.col("n")).alias("above")))
        found = (
            candidates.mapInPandas(count, "query long, bin long, n long")
            .groupBy("query", "bin")
            .agg(F.sum("n").alias("n"))
            .withColumn("up_to", F.sum("n").over(from_top))
            .where(F.col("up_to") >= k)
            .groupBy("query")
            .agg(at_kth.alias("at"))
            .select("query", "at.*")
            .toPandas()  # one row per query of the block
        )
        query, bins = found["query"].to_numpy(np.int64), found["bin"].to_numpy(np.int64)
        width, end, low, size = _width(size), low + size, low.copy(), np.ones_like(size)
        low[query] += bins * width[query]
        size[query] = np.minimum(width[query], end[query] - low[query])
        above[query] = found["above"].to_numpy(np.int64)
    return low, above


def top_k(
    vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding", query_block: int = QUERY_BLOCK
) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product per query.

    Returns ``query_id, rank`` (from 1), ``vec_id, score``; ties go to the
    smaller id and a query's own id is no candidate. Components must be whole
    numbers so small that scores are exact in double precision. Rows whose
    vector is NULL, empty or holds a NULL or non-finite component take no part.
    Queries are compared with vectors of their own length. With fewer than
    ``k`` candidates all are returned.

    Each block of queries is sent to the tasks, whose scans of the vectors
    need no shuffle; only bin counts and the best rows are shuffled.
    """

    def usable(rows: DataFrame) -> DataFrame:
        vector = F.col(vector_col).cast("array<double>")
        finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return rows.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector")).where(finite & (F.size("vector") > 0))

    asked = checkpointed(usable(queries).dropDuplicates(["id"]))
    lengths = asked.groupBy(F.size("vector").alias("size")).count().orderBy("size").collect()
    schema = "query_id long, vec_id long, score long"
    best = vectors.sparkSession.createDataFrame([], schema)
    for length in lengths:
        same = F.size("vector") == length["size"]
        candidates, queries_alike = usable(vectors).where(same), asked.where(same)
        norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
        reach = candidates.agg(F.max(norm)).first()[0] or 0.0
        blocks = -(-length["count"] // query_block)
        for block in range(blocks):
            part = queries_alike.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).orderBy("id").toPandas()
            if part.empty:
                continue
            ids, matrix = part["id"].to_numpy(np.int64), _matrix(part["vector"])
            kth, above = _kth_scores(candidates, ids, matrix, reach, k)

            def rows(frames: Iterator[pd.DataFrame], ids=ids, matrix=matrix, kth=kth, above=above) -> Iterator[pd.DataFrame]:
                return _best_rows(frames, ids, matrix, kth, k - above)

            best = best.union(candidates.mapInPandas(rows, schema))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
