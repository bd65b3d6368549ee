"""Connected components of a graph whose links are too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.session import checkpointed


def _signature(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from every linked node: ``node, root``.

    ``links`` has two columns of one orderable type, in any direction, repeats
    and self-links allowed. Each component's smallest node is left out, as are
    nodes without links. Every round first links a node's larger neighbours to
    its smallest one, then its smaller neighbours and itself, which turns each
    component into a star in few rounds. Minima are taken before the shuffle,
    so a node with very many neighbours is no burden.
    """
    a, b = links.columns
    stars = checkpointed(
        links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct()
    )
    before, now = None, _signature(stars)
    while now != before and now[0]:
        both = stars.union(stars.select("root", "node")).toDF("node", "other")
        lowest = both.groupBy("node").agg(F.least("node", F.min("other")).alias("root"))
        larger = (
            both.join(lowest, "node")
            .where((F.col("other") > F.col("node")) & (F.col("other") != F.col("root")))
            .select(F.col("other").alias("node"), "root")
            .distinct()
        )
        lowest = larger.groupBy("node").agg(F.min("root").alias("lowest"))
        smaller = (
            larger.join(lowest, "node")
            .where(F.col("root") != F.col("lowest"))
            .select(F.col("root").alias("node"), F.col("lowest").alias("root"))
        )
        stars = checkpointed(smaller.union(lowest).distinct())
        before, now = now, _signature(stars)
    return stars
