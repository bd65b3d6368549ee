"""Pearson chi-square test of independence and Cramér's V on a contingency table.

The counting (cells, margins, expected counts and the statistic) runs on
Spark over the table in long form; only the one-row statistic comes back
to the driver for the tail probability, which needs ``erfc`` for odd
degrees of freedom.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType


def chi_square_sf(x: float, dof: int) -> float:
    """P(X > x) for a chi-square variable with ``dof`` degrees of freedom.

    Closed forms of the regularised upper incomplete gamma function at
    half-integer shape: a finite Poisson sum for even ``dof``; ``erfc``
    plus a finite sum for odd ``dof``.
    """
    if dof <= 0:
        return 1.0
    if x <= 0:
        return 1.0
    half = x / 2.0
    if dof % 2 == 0:
        term, total = 1.0, 1.0
        for i in range(1, dof // 2):
            term *= half / i
            total += term
        return math.exp(-half) * total
    total = math.erfc(math.sqrt(half))
    # sum over i < (dof - 1) / 2 of half^(i + 1/2) / Gamma(i + 3/2)
    term = math.sqrt(half) / math.gamma(1.5)
    for i in range(0, (dof - 1) // 2):
        if i > 0:
            term *= half / (i + 0.5)
        total += math.exp(-half) * term
    return total


def table_shape(table: DataFrame, row: str, col: str) -> tuple[int, int]:
    """Number of distinct row and column values of a long contingency table."""
    shape = table.agg(F.count_distinct(row).alias("r"), F.count_distinct(col).alias("c")).first()
    return int(shape["r"]), int(shape["c"])


def chi_square_statistic(table: DataFrame, row: str, col: str, count: str = "n") -> DataFrame:
    """One-row chi2, dof, n, rows and columns of a long contingency table.

    Expected counts are row total x column total / N. Yates' continuity
    correction applies when, and only when, dof = 1. dof = 0 gives chi2 0.
    The margins are window sums over the table's cells (a few per row value).
    """
    r, c = table_shape(table, row, col)
    dof = max(r - 1, 0) * max(c - 1, 0)
    with_margins = table.select(
        F.col(count).cast("double").alias("_o"),
        F.sum(count).over(Window.partitionBy(row)).cast("double").alias("_rt"),
        F.sum(count).over(Window.partitionBy(col)).cast("double").alias("_ct"),
        F.sum(count).over(Window.partitionBy()).cast("double").alias("_n"),
    )
    expected = F.col("_rt") * F.col("_ct") / F.col("_n")
    gap = F.abs(F.col("_o") - expected)
    correction = F.least(F.lit(0.5), gap) if dof == 1 else F.lit(0.0)
    cell = F.try_divide((gap - correction) * (gap - correction), expected)
    chi2 = F.coalesce(F.sum(cell), F.lit(0.0)) if dof > 0 else F.lit(0.0)
    return with_margins.agg(
        chi2.alias("chi2"),
        F.lit(dof).cast("int").alias("dof"),
        F.coalesce(F.sum("_o"), F.lit(0.0)).cast("long").alias("n"),
        F.lit(r).cast("int").alias("rows"),
        F.lit(c).cast("int").alias("cols"),
    )


CHI_SQUARE_SCHEMA = StructType(
    [
        StructField("chi2", DoubleType(), False),
        StructField("dof", IntegerType(), False),
        StructField("p_value", DoubleType(), False),
        StructField("n", LongType(), False),
    ]
)


def chi_square_test(table: DataFrame, row: str, col: str, count: str = "n") -> tuple[DataFrame, dict]:
    """Chi-square test of a long contingency table.

    Returns the one-row result (chi2, dof, p_value, n) and the statistic's
    fields (including the table shape) for effect sizes.
    """
    # The small table is read twice (shape, statistic); keep it for that long.
    table = table.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        stat = chi_square_statistic(table, row, col, count).first().asDict()
    finally:
        table.unpersist()
    p_value = chi_square_sf(stat["chi2"], stat["dof"]) if stat["dof"] > 0 else 1.0
    chi2 = stat["chi2"] if stat["dof"] > 0 else 0.0
    spark = table.sparkSession
    result = spark.createDataFrame([(float(chi2), int(stat["dof"]), float(p_value), int(stat["n"]))], CHI_SQUARE_SCHEMA)
    return result, stat


def cramers_v(stat: dict) -> float | None:
    """sqrt(chi2 / (n (min(r, c) - 1))), no bias correction; None when undefined."""
    k = min(stat["rows"], stat["cols"])
    if k <= 1 or not stat["n"]:
        return None
    chi2 = stat["chi2"] if stat["dof"] > 0 else 0.0
    return math.sqrt(chi2 / (stat["n"] * (k - 1)))


def resampled_rates(counts: dict, resamples: int = 1000, level: float = 0.95, seed: int = 0) -> dict:
    """Confidence bounds, in per cent, for the share of hits in each group.

    ``counts`` has (hits, others) by group. Drawing as many rows as there are,
    with replacement, gives multinomial counts, so a bootstrap needs only the
    counts and costs the same for any number of rows. Resamples without a group
    don't count for it. The order of the groups doesn't matter.
    """
    groups = sorted(counts)
    cells = np.array([counts[g] for g in groups], np.float64).reshape(-1, 2)
    if not cells.sum():
        return {}
    drawn = np.random.default_rng(seed).multinomial(int(cells.sum()), cells.ravel() / cells.sum(), resamples).reshape(resamples, -1, 2)
    bounds = {}
    for i, group in enumerate(groups):
        sizes = drawn[:, i].sum(axis=1)
        rates = 100 * drawn[sizes > 0, i, 0] / sizes[sizes > 0]
        bounds[group] = tuple(float(x) for x in np.quantile(rates, [(1 - level) / 2, (1 + level) / 2])) if len(rates) else (None, None)
    return bounds
