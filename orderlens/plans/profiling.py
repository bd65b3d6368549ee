"""Profiling jobs over the raw tables, with reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import profiling, segments
from orderlens.plans.context import OrderData
from orderlens.plans.publishing import clean_tables_root, commit_version, new_version, published_version
from orderlens.plans.segments import ORDER_VALUE_EDGES, histogram_sql
from orderlens.schemas import RAW_SCHEMAS, RAW_TABLES
from orderlens.session import checkpointed


def _overview_sql() -> str:
    parts = []
    for table in RAW_TABLES:
        cols = [f.name for f in RAW_SCHEMAS[table].fields]
        nulls = " + ".join(f"COUNT(*) FILTER (WHERE {c} IS NULL)" for c in cols)
        parts.append(
            f"SELECT '{table}' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows, "
            f"CAST({len(cols)} AS INTEGER) AS columns, "
            f"CASE WHEN COUNT(*) = 0 THEN NULL ELSE 100.0::DOUBLE * ({nulls})::DOUBLE "
            f"/ (COUNT(*) * {len(cols)})::DOUBLE END AS pct_missing_cells, "
            f"CAST(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {table})) AS BIGINT) "
            f"AS duplicate_rows FROM {table}"
        )
    return "\nUNION ALL\n".join(parts)


def _missing_sql() -> str:
    parts = []
    for table in RAW_TABLES:
        for c in [f.name for f in RAW_SCHEMAS[table].fields]:
            parts.append(
                f"SELECT '{table}' AS table_name, '{c}' AS column_name, "
                f"CAST(COUNT(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS nb_manquants, "
                f"100.0::DOUBLE * (COUNT(*) FILTER (WHERE {c} IS NULL))::DOUBLE / COUNT(*)::DOUBLE "
                f"AS pct_manquants FROM {table}"
            )
    return "SELECT * FROM (\n" + "\nUNION ALL\n".join(parts) + "\n) WHERE nb_manquants > 0"


TABLE_OVERVIEW_SQL = _overview_sql()

MISSING_VALUES_SQL = _missing_sql()

MISSING_DELIVERY_BY_STATUS_SQL = """
SELECT order_status,
       CAST(COUNT(*) FILTER (WHERE order_delivered_customer_date IS NULL) AS BIGINT) AS n_missing,
       CAST(COUNT(order_delivered_customer_date) AS BIGINT) AS n_present
FROM order_headers WHERE order_status IS NOT NULL GROUP BY order_status
"""

KEY_CARDINALITY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(COUNT(DISTINCT {c}) AS BIGINT) AS n_distinct, "
    f"CAST(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT {c} FROM {t})) AS BIGINT) AS n_surplus FROM {t}"
    for t, c in (("customers", "customer_id"), ("customers", "customer_unique_id"), ("reviews", "review_id"))
)

MONTHLY_ORDERS_SQL = """
SELECT date_trunc('month', order_purchase_timestamp)::DATE AS month, CAST(COUNT(*) AS BIGINT) AS n_orders
FROM order_headers GROUP BY 1
"""

STATUS_SHARE_SQL = """
SELECT order_status, CAST(COUNT(*) AS BIGINT) AS n_orders,
       100.0::DOUBLE * COUNT(*)::DOUBLE / (SUM(COUNT(*)) OVER ())::DOUBLE AS pct
FROM order_headers WHERE order_status IS NOT NULL GROUP BY order_status
"""

DELIVERED_VALUES_CTE = """
ov AS (
    SELECT order_id, SUM(payment_value) AS v FROM (SELECT DISTINCT * FROM payments) GROUP BY order_id
),
dv AS (
    SELECT v FROM ov WHERE order_id IN (SELECT order_id FROM order_headers WHERE order_status = 'delivered')
)"""

ORDER_VALUE_SUMMARY_SQL = (
    "WITH "
    + DELIVERED_VALUES_CTE
    + """
SELECT CAST(COUNT(v) AS BIGINT) AS n, SUM(v)::DOUBLE / COUNT(v)::DOUBLE AS mean,
       stddev_samp(v::DOUBLE) AS std, MIN(v)::DOUBLE AS min,
       quantile_cont(v::DOUBLE, 0.5) AS p50, quantile_cont(v::DOUBLE, 0.9) AS p90,
       quantile_cont(v::DOUBLE, 0.99) AS p99, MAX(v)::DOUBLE AS max
FROM dv"""
)

ORDER_VALUE_OUTLIERS_SQL = (
    "WITH "
    + DELIVERED_VALUES_CTE
    + """,
q AS (SELECT quantile_cont(v::DOUBLE, 0.25) AS q1, quantile_cont(v::DOUBLE, 0.75) AS q3 FROM dv)
SELECT q1, q3, q3 + 1.5 * (q3 - q1) AS upper_fence,
       (SELECT COUNT(*) FILTER (WHERE v::DOUBLE > q3 + 1.5 * (q3 - q1)) FROM dv)::DOUBLE
           / (SELECT COUNT(*) FROM dv)::DOUBLE AS share_above
FROM q"""
)

ORDER_VALUE_HISTOGRAM_SQL = "WITH " + DELIVERED_VALUES_CTE + histogram_sql("dv", "v", ORDER_VALUE_EDGES)

ZERO_PAYMENTS_SQL = "SELECT CAST(COUNT(*) FILTER (WHERE payment_value = 0) AS BIGINT) AS zero_rows FROM payments"

KEY_COLUMNS = (("customers", "customer_id"), ("customers", "customer_unique_id"), ("reviews", "review_id"))
PERCENTILE_FRACTIONS = (0.25, 0.5, 0.75, 0.9, 0.99)


def _raw(data: OrderData) -> dict[str, DataFrame]:
    return {name: data.table(name) for name in RAW_TABLES}


def _delivered_values(data: OrderData) -> DataFrame:
    return profiling.delivered_order_values(data.table("order_headers"), data.order_values)


def stored_order_values(data: OrderData) -> DataFrame:
    """Delivered order values, joined once for profiles that read them several times."""
    return checkpointed(_delivered_values(data).select("order_value"))


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, columns, share of missing cells and exact duplicates per raw table."""
    return profiling.table_overview(_raw(OrderData(spark, data_dir)))


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw column with NULLs, with their count and share."""
    return profiling.missing_values(_raw(OrderData(spark, data_dir)))


def missing_delivery_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order status crossed with a missing customer delivery date."""
    headers = OrderData(spark, data_dir).table("order_headers")
    return profiling.missingness_by_group(headers, "order_status", "order_delivered_customer_date")


def _key_columns(data: OrderData):
    return [(t, c, data.table(t)) for t, c in KEY_COLUMNS]


def key_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct per-order customer ids, persons and review ids, with surplus rows."""
    return profiling.key_cardinality(_key_columns(OrderData(spark, data_dir)))


def approx_key_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimates of the same distinct counts, within 1 % standard error."""
    return profiling.approx_key_cardinality(_key_columns(OrderData(spark, data_dir)))


def monthly_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per purchase month, every status."""
    return profiling.monthly_counts(OrderData(spark, data_dir).table("order_headers"), "order_purchase_timestamp")


def status_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of orders in each non-NULL status."""
    return profiling.value_share(OrderData(spark, data_dir).table("order_headers"), "order_status")


def order_value_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, extremes and exact percentiles of delivered order values."""
    return profiling.value_summary(stored_order_values(OrderData(spark, data_dir)), "order_value")


def order_value_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upper interquartile fence of delivered order values and the share above it."""
    return profiling.iqr_outliers(stored_order_values(OrderData(spark, data_dir)), "order_value")


def order_value_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered order values on 64 geometric bins, edges 10 x 1.12^i."""
    values = _delivered_values(OrderData(spark, data_dir))
    return segments.histogram_on_edges(values, "order_value", ORDER_VALUE_EDGES)


def approx_order_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-pass approximate percentiles of delivered order values."""
    values = _delivered_values(OrderData(spark, data_dir))
    return profiling.approx_percentiles(values, "order_value", PERCENTILE_FRACTIONS)


def zero_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment rows of exactly zero, every status; they are kept."""
    return profiling.zero_count(OrderData(spark, data_dir).table("payments"), "payment_value")


def customers_by_period_root(spark: SparkSession, data_dir: str) -> str:
    """Where the monthly summaries of ``data_dir`` are stored."""
    return f"{clean_tables_root(spark, data_dir)}/customers_by_period"


def store_customer_sketches(spark: SparkSession, data_dir: str) -> None:
    """Summarise who ordered in each month, for :func:`stored_customers_by_period`."""
    data, version = OrderData(spark, data_dir), new_version()
    base = f"{customers_by_period_root(spark, data_dir)}/versions/{version}"
    sketches = profiling.monthly_customer_sketches(data.table("order_headers"), data.table("customers"))
    sketches.coalesce(1).write.parquet(f"{base}/sketches")  # one small row a month
    commit_version(spark, base, version)


def stored_customers_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers in any span of months, from the stored summaries alone."""
    root = customers_by_period_root(spark, data_dir)
    return profiling.customers_in_spans(spark.read.parquet(f"{root}/versions/{published_version(spark, root)}/sketches"))


def distinct_customers_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated different customers in every span of months; stores the monthly summaries anew."""
    store_customer_sketches(spark, data_dir)
    return stored_customers_by_period(spark, data_dir)
