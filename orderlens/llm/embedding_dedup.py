"""Near-duplicate vectors by cosine, compared in tiles along principal axes.

Rotating unit vectors to their principal axes gathers most of their length in
the leading dimensions. Two tiles of vectors are multiplied over those first;
what the other dimensions can add is bounded by the product of the remaining
norms, and pairs that can't reach the threshold any more are dropped before
the next dimensions are added. The survivors are verified on the stored
vectors.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.components import connected_components
from orderlens.session import checkpointed

#: Vectors per block; a pair of blocks is compared by one task.
BLOCK = 4096

#: Vectors per tile within a block.
TILE = 1024

#: Dimensions added between two looks at the bound.
STEP = 16

#: Room for rounding in the bound; the final check has none.
SLACK = 1e-9


def principal_axes(vectors: DataFrame, column: str = "embedding") -> np.ndarray | None:
    """Orthonormal axes of the vectors by falling variance, or None.

    The covariance is summed across partitions. Vectors whose length isn't the
    most common one are left out; they are compared without rotation.
    """
    sizes = vectors.groupBy(F.size(column).alias("size")).count().orderBy(F.desc("count"), "size").first()
    if sizes is None or sizes["count"] < 2:
        return None
    same = vectors.where(F.size(column) == sizes["size"]).select(array_to_vector(F.col(column)).alias("vector"))
    return PCA(k=sizes["size"], inputCol="vector", outputCol="rotated").fit(same).pc.toArray()


def near_in_tile(
    a: np.ndarray, b: np.ndarray, turned_a: np.ndarray, turned_b: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of unit vectors ``a`` and ``b`` with cosine >= ``threshold``."""
    dims = a.shape[1]
    rest_a = np.sqrt(np.maximum(np.cumsum(turned_a[:, ::-1] ** 2, axis=1)[:, ::-1], 0))
    rest_b = np.sqrt(np.maximum(np.cumsum(turned_b[:, ::-1] ** 2, axis=1)[:, ::-1], 0))
    at = min(STEP, dims)
    product = turned_a[:, :at] @ turned_b[:, :at].T
    bound = product + np.outer(rest_a[:, at], rest_b[:, at]) if at < dims else product
    rows, columns = np.nonzero(bound >= threshold - SLACK)
    product = product[rows, columns]
    while at < dims and len(rows):
        to = min(at + STEP, dims)
        product = product + np.einsum("ij,ij->i", turned_a[rows, at:to], turned_b[columns, at:to])
        bound = product + rest_a[rows, to] * rest_b[columns, to] if to < dims else product
        open_pairs = bound >= threshold - SLACK
        rows, columns, product, at = rows[open_pairs], columns[open_pairs], product[open_pairs], to
    exact = np.einsum("ij,ij->i", a[rows], b[columns]) >= threshold
    return rows[exact], columns[exact]


def _smallest_linked(n: int, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """For nodes 0 to n - 1, the smallest node reachable over the given links."""
    root = np.arange(n)
    while True:
        lowest = np.minimum(root[rows], root[columns])
        new = root.copy()
        np.minimum.at(new, root[rows], lowest)
        np.minimum.at(new, root[columns], lowest)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def compare_blocks(group: pd.DataFrame, axes: np.ndarray | None, threshold: float) -> pd.DataFrame:
    """Links between two blocks, or within one: per vector their number and a root.

    Instead of all links, each vector is returned with the smallest vector it
    reaches within this comparison, which keeps every connection.
    """
    group = group.sort_values("id", ignore_index=True)
    vectors = np.array(group["vector"].tolist(), np.float64)
    vectors /= np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]
    turned = vectors @ axes if axes is not None and len(axes) == vectors.shape[1] else vectors
    copies, block = group["copies"].to_numpy(), group["block"].to_numpy()
    sides = [np.flatnonzero(block == b) for b in np.unique(block)]
    if group["first"].iat[0] != group["second"].iat[0]:
        if len(sides) < 2:
            return pd.DataFrame({"id": [], "links": [], "root": []}).astype("int64")
    else:
        sides = sides * 2
    links, found = np.zeros(len(group), np.int64), []
    for i in range(0, len(sides[0]), TILE):
        for j in range(i if sides[0] is sides[1] else 0, len(sides[1]), TILE):
            own, other = sides[0][i : i + TILE], sides[1][j : j + TILE]
            rows, columns = near_in_tile(vectors[own], vectors[other], turned[own], turned[other], threshold)
            rows, columns = own[rows], other[columns]
            if sides[0] is sides[1] and i == j:  # each pair once, none with itself
                rows, columns = rows[rows < columns], columns[rows < columns]
            links += np.bincount(rows, copies[columns], len(group)).astype(np.int64)
            links += np.bincount(columns, copies[rows], len(group)).astype(np.int64)
            tile = np.union1d(rows, columns)
            root = _smallest_linked(len(tile), np.searchsorted(tile, rows), np.searchsorted(tile, columns))
            found.append(np.stack([tile, tile[root]], axis=1))
    pairs = np.concatenate(found)
    root = _smallest_linked(len(group), pairs[:, 0], pairs[:, 1])
    linked = links > 0
    ids = group["id"].to_numpy()
    return pd.DataFrame({"id": ids[linked], "links": links[linked], "root": ids[root[linked]]})


def near_duplicate_vectors(
    vectors: DataFrame, threshold: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding", group_col: str = "label"
) -> DataFrame:
    """Link vectors of one group whose cosine reaches ``threshold``.

    Returns per row ``id_col``, ``n_links`` (other vectors linked directly) and
    ``component_id`` (the smallest id reachable). Ids are whole numbers that
    don't repeat. A vector links with nothing if its group is NULL or if it is
    NULL, empty, all zeros or holds a NULL, NaN or infinite component; vectors
    of different lengths never link. Equal vectors are compared once, with
    their number, and the pairs of a large group are spread over many tasks.
    """
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(group_col).alias("label"), F.col(vector_col).cast("array<double>").alias("vector")
    )
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0)
    valid = rows.where(usable)
    distinct = checkpointed(valid.groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")))
    axes = principal_axes(distinct, "vector")

    blocks = distinct.groupBy("label", F.size("vector").alias("dims")).agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    placed = (
        distinct.withColumn("dims", F.size("vector"))
        .join(blocks, ["label", "dims"])
        .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .withColumn("first", F.least("block", "other"))
        .withColumn("second", F.greatest("block", "other"))
    )
    compared = checkpointed(
        placed.groupBy("label", "dims", "first", "second").applyInPandas(
            lambda group: compare_blocks(group, axes, threshold), "id long, links long, root long"
        )
    )
    links = compared.groupBy("id").agg(F.sum("links").alias("links"))
    roots = connected_components(compared.select("id", "root"))
    labelled = (
        distinct.join(links, "id", "left")
        .join(roots.withColumnRenamed("node", "id"), "id", "left")
        .select(
            "label",
            "vector",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("root", "id").alias("component_id"),
        )
    )
    linked = valid.join(labelled, ["label", "vector"]).select("id", "n_links", "component_id")
    alone = rows.where(~F.coalesce(usable, F.lit(False))).select("id", F.lit(0).cast("long"), "id")
    return linked.union(alone).withColumnRenamed("id", id_col)
