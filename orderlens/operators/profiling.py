"""Profiling of the raw tables: sizes, gaps, keys, time coverage, statuses and order values.

Each profile is one distributed aggregate per table (or per value column);
results are small long-form DataFrames.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from orderlens.functions.columns import pct
from orderlens.operators.ranking import exact_long_key, interpolated_percentiles, value_scale
from orderlens.operators.quality import row_digests


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _count(df: DataFrame) -> Column:
    return df.agg(F.count(F.lit(1))).scalar()


def table_overview(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, columns, share of NULL cells and exact duplicate rows per table.

    Duplicates are rows minus distinct whole rows, NULLs equal to each
    other. Columns: table_name, rows, columns, pct_missing_cells, duplicate_rows.
    """
    parts = []
    for name, df in tables.items():
        cols = df.columns
        null_cells = sum((F.count_if(F.col(c).isNull()) for c in cols), F.lit(0))
        distinct_rows = _count(row_digests(df).distinct())
        stats = df.agg(F.count(F.lit(1)).alias("rows"), null_cells.alias("_null_cells"))
        parts.append(
            stats.select(
                F.lit(name).alias("table_name"),
                "rows",
                F.lit(len(cols)).cast("int").alias("columns"),
                pct("_null_cells", F.col("rows") * len(cols)).alias("pct_missing_cells"),
                (F.col("rows") - distinct_rows).alias("duplicate_rows"),
            )
        )
    return _union(parts)


def missing_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every column holding NULLs, with their count and share of the table's rows.

    Columns: table_name, column_name, nb_manquants, pct_manquants.
    """
    parts = []
    for name, df in tables.items():
        cols = df.columns
        counts = df.agg(
            F.count(F.lit(1)).alias("_rows"),
            *[F.count_if(F.col(c).isNull()).alias(f"_null_{c}") for c in cols],
        )
        long = counts.unpivot(["_rows"], [f"_null_{c}" for c in cols], "_column", "nb_manquants")
        parts.append(
            long.where(F.col("nb_manquants") > 0).select(
                F.lit(name).alias("table_name"),
                F.regexp_replace("_column", "^_null_", "").alias("column_name"),
                "nb_manquants",
                pct("nb_manquants", "_rows").alias("pct_manquants"),
            )
        )
    return _union(parts)


def missingness_by_group(df: DataFrame, group: str, column: str) -> DataFrame:
    """Rows with and without a value in ``column`` per non-NULL ``group`` value."""
    return (
        df.where(F.col(group).isNotNull())
        .groupBy(group)
        .agg(F.count_if(F.col(column).isNull()).alias("n_missing"), F.count(column).alias("n_present"))
    )


def key_cardinality(columns: Sequence[tuple[str, str, DataFrame]]) -> DataFrame:
    """Exact distinct non-NULL values and surplus rows (NULL counted as one value).

    One grouping per column gives both numbers: the groups (NULL one of
    them) and the rows summed over the groups. ``columns`` lists (table
    name, column name, table). Columns: table_name, column_name, n_distinct,
    n_surplus.
    """
    parts = []
    for table, column, df in columns:
        groups = df.groupBy(column).agg(F.count(F.lit(1)).alias("_rows"))
        parts.append(
            groups.agg(
                F.count(column).alias("n_distinct"),
                (F.coalesce(F.sum("_rows"), F.lit(0)) - F.count(F.lit(1))).alias("n_surplus"),
            ).select(
                F.lit(table).alias("table_name"),
                F.lit(column).alias("column_name"),
                "n_distinct",
                F.col("n_surplus").cast("long").alias("n_surplus"),
            )
        )
    return _union(parts)


def approx_key_cardinality(columns: Sequence[tuple[str, str, DataFrame]], rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct non-NULL values, relative error ``rsd``.

    One pass per table with no shuffle of the values themselves.
    """
    parts = [
        df.agg(F.approx_count_distinct(column, rsd).alias("n_distinct_approx")).select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "n_distinct_approx"
        )
        for table, column, df in columns
    ]
    return _union(parts)


def monthly_counts(df: DataFrame, ts: str) -> DataFrame:
    """Rows per calendar month of ``ts`` (months without rows are absent)."""
    return df.groupBy(F.trunc(F.to_date(ts), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_orders")
    )


def value_share(df: DataFrame, column: str, count_name: str = "n_orders") -> DataFrame:
    """Rows and share of each non-NULL value of ``column``, unrounded."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias(count_name))
    return counts.select(column, count_name, pct(count_name, F.sum(count_name).over(Window.partitionBy())).alias("pct"))


def delivered_order_values(order_headers: DataFrame, values: DataFrame) -> DataFrame:
    """Payment totals of orders whose status is exactly ``delivered`` (semi join)."""
    delivered = order_headers.where(F.col("order_status") == "delivered").select("order_id")
    return values.join(delivered, "order_id", "left_semi")


def _percentiles(values: DataFrame, column: str, fractions: list[float]) -> list:
    scale = value_scale(values.schema[column].dataType)
    long = values.select(F.lit("v").alias("_dim"), exact_long_key(F.col(column), scale).alias("_v"))
    found = interpolated_percentiles(long, fractions, scale)
    return found["v"][0] if "v" in found else [None] * len(fractions)


def value_summary(values: DataFrame, column: str) -> DataFrame:
    """count, mean, sample deviation, min, exact interpolated p50/p90/p99, max.

    Percentiles use position q * (n - 1) with linear interpolation, found by
    a distributed exact order-statistics search. Columns: n, mean, std, min,
    p50, p90, p99, max (doubles, n bigint).
    """
    p50, p90, p99 = _percentiles(values, column, [0.5, 0.9, 0.99])
    x = F.col(column).cast("double")
    return values.agg(
        F.count(column).alias("n"),
        (F.sum(column).cast("double") / F.count(column)).alias("mean"),
        F.stddev_samp(x).alias("std"),
        F.min(x).alias("min"),
        F.lit(p50).cast("double").alias("p50"),
        F.lit(p90).cast("double").alias("p90"),
        F.lit(p99).cast("double").alias("p99"),
        F.max(x).alias("max"),
    )


def iqr_outliers(values: DataFrame, column: str, k: float = 1.5) -> DataFrame:
    """Upper interquartile fence and the share of values strictly above it.

    Outliers are reported, never removed. Columns: q1, q3, upper_fence, share_above.
    """
    q1, q3 = _percentiles(values, column, [0.25, 0.75])
    if q1 is None:
        fence = None
    else:
        fence = q3 + k * (q3 - q1)
    x = F.col(column).cast("double")
    return values.agg(
        F.lit(q1).cast("double").alias("q1"),
        F.lit(q3).cast("double").alias("q3"),
        F.lit(fence).cast("double").alias("upper_fence"),
        F.try_divide(F.count_if(x > F.lit(fence)).cast("double"), F.count(column).cast("double")).alias(
            "share_above"
        ),
    )


def approx_percentiles(values: DataFrame, column: str, fractions: Sequence[float], accuracy: int = 10000) -> DataFrame:
    """One-pass approximate percentiles: each is an actual value within n / accuracy ranks.

    Columns: q, value_approx.
    """
    row = values.agg(F.percentile_approx(F.col(column), list(fractions), accuracy).alias("_p"))
    exploded = row.select(F.posexplode("_p").alias("_i", "_value"))
    spark = values.sparkSession
    qs = spark.createDataFrame([(i, float(q)) for i, q in enumerate(fractions)], "_i int, q double")
    return qs.join(exploded, "_i", "left").select("q", F.col("_value").cast("double").alias("value_approx"))


def zero_count(df: DataFrame, column: str) -> DataFrame:
    """Rows whose value equals exactly zero (NULL is not zero)."""
    return df.agg(F.count_if(F.col(column) == 0).cast(LongType()).alias("zero_rows"))


def monthly_customer_sketches(order_headers: DataFrame, customers: DataFrame, log_size: int = 14) -> DataFrame:
    """A small summary of who ordered in each month: ``month, sketch``.

    Sketches of several months can be united. With 2^14 registers an estimate is
    off by about 1 %.
    """
    orders = order_headers.select("customer_id", F.trunc(F.to_date("order_purchase_timestamp"), "month").alias("month"))
    people = orders.join(customers.select("customer_id", "customer_unique_id"), "customer_id")
    return people.groupBy("month").agg(F.hll_sketch_agg("customer_unique_id", log_size).alias("sketch"))


def customers_in_spans(sketches: DataFrame) -> DataFrame:
    """Estimated different customers for each pair of months and all between.

    Works on the sketches alone, of which there is one a month.
    Columns: first_month, last_month, customers_approx.
    """
    months = sketches.agg(F.collect_list("month")).scalar()
    starts = sketches.withColumn("months", months).select(
        F.explode(F.filter("months", lambda m: m <= F.col("month"))).alias("first_month"), "month", "sketch"
    )
    so_far = Window.partitionBy("first_month").orderBy("month")
    return starts.select(
        "first_month",
        F.col("month").alias("last_month"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(so_far)).alias("customers_approx"),
    )
