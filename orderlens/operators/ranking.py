"""Exact cumulative-distribution scores without a global sort in one task.

A score of ``ceil(q * cume_dist)`` over an ascending order depends on only
``q - 1`` cut points: with ``n`` rows, let ``c_j`` be the value at ascending
rank ``floor(j * n / q) + 1``. Then a row scores ``1 + #{j : value >= c_j}``,
ties share a score, and the definition is met exactly.

The cut points are found in a distributed way, in two small jobs (shared by
all the scores computed together):

1. rows are counted per distinct value (a hot value collapses map side);
   approximate quantiles of the distinct values split them into ordered
   ranges. The range bounds (at most ``ranges - 1`` values) come back to
   the driver; they only balance the work and never change the result.
2. each distinct value gets its range by a binary search compiled into
   generated code; per-range totals (at most ``ranges`` rows, broadcast)
   give each range its offset; a running count inside each range plus its
   offset gives every distinct value its exact cumulative count; ``c_j`` is
   the smallest value whose cumulative count reaches its rank. Only the
   ``q - 1`` cut points come back.

The score itself is then a comparison with ``q - 1`` literals: no join back
on the customer and no window over all customers. Each range's running count
holds about 1/``ranges`` of the distinct values; raise ``ranges`` when the
distinct values per range outgrow one task's sort.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ByteType, DecimalType, IntegerType, LongType, ShortType

from orderlens.functions.columns import count_at_most

DEFAULT_RANGES = 64
LONG_MAX = 2**63 - 1


def value_scale(dtype) -> int:
    """Decimal places a value keeps when encoded as an exact long key."""
    if isinstance(dtype, DecimalType):
        return dtype.scale
    if isinstance(dtype, (ByteType, ShortType, IntegerType, LongType)):
        return 0
    raise TypeError(f"exact ranking needs integers or decimals, not {dtype.simpleString()}")


def exact_long_key(value: Column, scale: int) -> Column:
    """The value times 10^scale as a long: exact, and fast to hash, sort and compare.

    Decimals are kept as compact longs instead of arbitrary-precision
    objects; a value beyond the long range fails the job (ANSI cast).
    """
    if scale == 0:
        return value.cast("long")
    return (value * F.lit(10**scale)).cast("long")


def from_long_key(key, scale: int):
    """Back from :func:`exact_long_key` to an int or an exact Decimal."""
    if key is None:
        return None
    if scale == 0:
        return int(key)
    return Decimal(int(key)).scaleb(-scale)


def order_statistics(
    long_values: DataFrame,
    ranks: list,
    ranges: int = DEFAULT_RANGES,
    accuracy: int = 10000,
) -> dict:
    """Exact values at given ranks, for each group of a long (group, value) table.

    ``long_values`` has a string column ``_dim`` naming the group (few
    groups: their range bounds come back to the driver) and a ``long``
    column ``_v`` (see :func:`exact_long_key`). ``ranks``
    are functions from the group's row count ``n`` (a Column) to a 1-based
    ascending rank (a Column). Returns ``{group: ([value at each rank], n)}``
    over the non-NULL values; groups without values are absent.
    """
    counts = (
        long_values.select("_dim", F.col("_v").cast("long").alias("_v"))
        .where(F.col("_v").isNotNull())
        .groupBy("_dim", "_v")
        .agg(F.count(F.lit(1)).alias("_cnt"))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        fractions = [i / ranges for i in range(1, ranges)]
        bound_rows = counts.groupBy("_dim").agg(
            F.percentile_approx("_v", fractions, accuracy).alias("_b")
        ).collect()
        bounds = {r["_dim"]: sorted(set(int(b) for b in (r["_b"] or []) if b is not None)) for r in bound_rows}
        width = max((len(bs) for bs in bounds.values()), default=0)
        if width:
            # One search tree shared by all groups: each group's bounds are padded
            # with the largest long, which no value exceeds, to a common width.
            padded = F.create_map(
                *[
                    x
                    for name, bs in bounds.items()
                    for x in (F.lit(name), F.array(*[F.lit(b) for b in bs + [LONG_MAX] * (width - len(bs))]))
                ]
            )
            ranged = counts.withColumn("_b", padded[F.col("_dim")]).withColumn(
                "_rng", count_at_most(F.col("_v"), F.col("_b"), width)
            ).drop("_b")
        else:
            ranged = counts.withColumn("_rng", F.lit(0))
        totals = ranged.groupBy("_dim", "_rng").agg(F.sum("_cnt").alias("_tot"))
        before = Window.partitionBy("_dim").orderBy("_rng").rowsBetween(Window.unboundedPreceding, -1)
        per_dim = Window.partitionBy("_dim")
        # One row per (group, range): at most groups * ranges rows, safe to broadcast.
        offsets = totals.select(
            "_dim",
            "_rng",
            F.coalesce(F.sum("_tot").over(before), F.lit(0)).alias("_off"),
            F.sum("_tot").over(per_dim).alias("_n"),
        )
        within = Window.partitionBy("_dim", "_rng").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
        ranked = ranged.join(F.broadcast(offsets), ["_dim", "_rng"]).withColumn(
            "_cum", F.col("_off") + F.sum("_cnt").over(within)
        )
        targets = [rank(F.col("_n")) for rank in ranks]
        rows = ranked.groupBy("_dim").agg(
            F.max("_n").alias("_n"),
            *[F.min(F.when(F.col("_cum") >= k, F.col("_v"))).alias(f"c{j}") for j, k in enumerate(targets)],
        ).collect()
    finally:
        counts.unpersist()
    return {r["_dim"]: ([r[f"c{j}"] for j in range(len(ranks))], r["_n"]) for r in rows}


def cut_rank(j: int, buckets: int):
    """Rank ``floor(j * n / buckets) + 1`` in exact integer arithmetic."""
    return lambda n: (n * j - F.pmod(n * j, F.lit(buckets))) / buckets + 1


def median_ranks():
    """The two middle ranks: equal for an odd count."""
    return [lambda n: (n + 1 - F.pmod(n + 1, F.lit(2))) / 2, lambda n: (n - F.pmod(n, F.lit(2))) / 2 + 1]


def exact_rank_cuts_by_key(
    keys: dict[str, tuple[Column, int]],
    df: DataFrame,
    buckets: int = 5,
    ranges: int = DEFAULT_RANGES,
    accuracy: int = 10000,
) -> dict[str, list]:
    """Cut values of several ranking keys of one DataFrame, found together.

    ``keys`` maps a name to (column expression over ``df``, decimal scale).
    For each key the result lists the values at ascending ranks
    ``floor(j * n / buckets) + 1``, j = 1 .. buckets - 1, over its non-NULL
    values; a key without values gets an empty list. All keys share two
    jobs: they are stacked into one long (key, value) table first.
    """
    names = list(keys)
    stacked = df.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(n).alias("_dim"), exact_long_key(keys[n][0], keys[n][1]).alias("_v"))
                    for n in names
                ]
            )
        ).alias("_kv")
    ).select("_kv._dim", "_kv._v")
    found = order_statistics(
        stacked, [cut_rank(j, buckets) for j in range(1, buckets)], ranges=ranges, accuracy=accuracy
    )
    return {
        name: ([from_long_key(v, keys[name][1]) for v in found[name][0]] if name in found else [])
        for name in names
    }


def score_from_cuts(value: str | Column, cuts: list) -> Column:
    """``1 + #{j : value >= cuts[j]}``; every row scores 1 when there are no cuts."""
    v = F.col(value) if isinstance(value, str) else value
    score = F.lit(1)
    for cut in cuts:
        score = score + F.coalesce((v >= F.lit(cut)).cast("int"), F.lit(0))
    return score.cast("int")


def quantile_score(
    df: DataFrame,
    column: str,
    score_column: str,
    descending: bool = False,
    buckets: int = 5,
    ranges: int = DEFAULT_RANGES,
) -> DataFrame:
    """Add ``score_column = ceil(buckets * cume_dist)`` over ``column``.

    Ascending: the count is of rows with a value <= the row's own, so the
    largest values score highest. Descending: the count is of rows with a
    value >= the row's own, so the smallest values score highest (used for
    recency, where fewer days is better). Ties always share a score; if all
    values tie, everyone scores ``buckets``. Runs two small jobs on ``df``,
    which should be persisted by the caller.
    """
    return quantile_scores_by_key(df, {score_column: (column, descending)}, buckets, ranges)


def quantile_scores_by_key(
    df: DataFrame,
    specs: dict[str, tuple[str, bool]],
    buckets: int = 5,
    ranges: int = DEFAULT_RANGES,
) -> DataFrame:
    """Add several exact cumulative-distribution scores at once.

    ``specs`` maps a score column to (value column, descending). The cut
    points of all scores are found together in two jobs.
    """
    keys = {
        score: (-F.col(column) if descending else F.col(column), value_scale(df.schema[column].dataType))
        for score, (column, descending) in specs.items()
    }
    cuts = exact_rank_cuts_by_key(keys, df, buckets=buckets, ranges=ranges)
    return df.withColumns({score: score_from_cuts(keys[score][0], cuts[score]) for score in specs})


def approximate_cuts(df: DataFrame, key: Column, buckets: int = 5, accuracy: int = 10000) -> list:
    """Approximate cut values from one percentile sketch pass."""
    # ceil((j / buckets + eps) * n) = floor(j * n / buckets) + 1 for any n
    # below 1e11, so the sketch targets exactly the rank the exact score uses.
    fractions = [j / buckets + 1e-12 for j in range(1, buckets)]
    row = df.select(key.alias("_key")).agg(
        F.percentile_approx("_key", fractions, accuracy).alias("cuts")
    ).first()
    return list(row["cuts"]) if row is not None and row["cuts"] is not None else []


def approximate_quantile_score(
    df: DataFrame,
    column: str,
    score_column: str,
    descending: bool = False,
    buckets: int = 5,
    accuracy: int = 10000,
) -> DataFrame:
    """Like :func:`quantile_score` but with cut points from one approximate pass.

    Each cut point is an actual value whose rank lies within ``n / accuracy``
    of the exact cut rank; all rows share the same cut points, so ties still
    share a score. One aggregate over the rows, no sort.
    """
    key = F.col(column) if not descending else -F.col(column)
    cuts = approximate_cuts(df, key, buckets, accuracy)
    return df.withColumn(score_column, score_from_cuts(key, cuts))


def interpolated_percentiles(long_values: DataFrame, fractions: list[float], scale: int = 0) -> dict:
    """Exact percentiles with linear interpolation, per group of a long table.

    For fraction q over n sorted values the position is ``q * (n - 1)``
    (from 0); the result interpolates linearly between the two nearest
    ranks. ``long_values`` is as for :func:`order_statistics`, its keys
    encoded with ``scale`` decimal places. Returns
    ``{group: ([percentile per fraction], n)}`` with doubles.
    """
    ranks = []
    for q in fractions:
        ranks.append(lambda n, q=q: F.floor(F.lit(q) * (n - 1)) + 1)
        ranks.append(lambda n, q=q: F.ceil(F.lit(q) * (n - 1)) + 1)
    found = order_statistics(long_values, ranks)
    out = {}
    for group, (values, n) in found.items():
        result = []
        for i, q in enumerate(fractions):
            lo = float(from_long_key(values[2 * i], scale))
            hi = float(from_long_key(values[2 * i + 1], scale))
            pos = q * (n - 1)
            result.append(lo + (hi - lo) * (pos - math.floor(pos)))
        out[group] = (result, n)
    return out


def exact_medians(long_values: DataFrame, scales: dict[str, int] | None = None) -> dict:
    """Exact median per group (mean of the two middle values for an even count).

    ``scales`` gives each group's decimal scale (default 0).
    """
    found = order_statistics(long_values, median_ranks())
    scales = scales or {}
    out = {}
    for g, (v, n) in found.items():
        scale = scales.get(g, 0)
        lo, hi = float(from_long_key(v[0], scale)), float(from_long_key(v[1], scale))
        # The mean of the two middle values, written as the interpolation at 1/2.
        out[g] = (lo + (hi - lo) * 0.5, n)
    return out
