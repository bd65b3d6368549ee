"""Order-level building blocks: delivered orders, order values, first orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.sources.tables import distinct_rows

DELIVERED = "delivered"


def delivered_orders(order_headers: DataFrame, customers: DataFrame) -> DataFrame:
    """Delivered orders with the person and state behind each.

    Keeps orders whose status is exactly ``delivered`` and resolves the
    per-order ``customer_id`` to the person (``customer_unique_id``) and the
    state stored on that customer row. Orders without a customer row drop
    out. The status filter is pushed into the Parquet scan.

    Columns: order_id, customer_unique_id, customer_state, order_purchase_timestamp.
    """
    orders = order_headers.where(F.col("order_status") == DELIVERED).select(
        "order_id", "customer_id", "order_purchase_timestamp"
    )
    people = customers.select("customer_id", "customer_unique_id", "customer_state")
    return orders.join(people, "customer_id", "inner").select(
        "order_id", "customer_unique_id", "customer_state", "order_purchase_timestamp"
    )


def order_values(payments: DataFrame) -> DataFrame:
    """Sum of payments per order, computed before any join.

    Summing first keeps split payments (vouchers followed by a final
    payment) from multiplying an order into several rows. Exact repeated
    payment rows count once; a zero payment counts as a row; NULL values are
    ignored and an order whose values are all NULL gets NULL.

    Columns: order_id, order_value decimal(20,2).
    """
    rows = distinct_rows(payments, "payments", ["order_id", "payment_sequential", "payment_value"])
    return rows.groupBy("order_id").agg(F.sum("payment_value").cast("decimal(20,2)").alias("order_value"))


def paid_delivered_orders(delivered: DataFrame, values: DataFrame) -> DataFrame:
    """Delivered orders that have at least one payment row, with their value."""
    return delivered.join(values.select("order_id", "order_value"), "order_id", "inner")


def first_orders(delivered: DataFrame) -> DataFrame:
    """Each person's first delivered order, paid or not.

    The earliest purchase timestamp wins; among orders at the same second the
    smaller order id wins, so the result does not depend on row order. One
    min-of-struct aggregate per person, which pre-aggregates map side.

    Columns: customer_unique_id, order_id, order_purchase_timestamp.
    """
    first = delivered.groupBy("customer_unique_id").agg(
        F.min(F.struct("order_purchase_timestamp", "order_id")).alias("first")
    )
    return first.select(
        "customer_unique_id",
        F.col("first.order_id").alias("order_id"),
        F.col("first.order_purchase_timestamp").alias("order_purchase_timestamp"),
    )


def first_two_orders(delivered: DataFrame) -> DataFrame:
    """Each person's first and second delivered orders in (timestamp, order id) order.

    A top-2 per person: Spark inserts a partial group limit before the
    shuffle, so a person with a huge number of orders sends at most two rows
    per input partition.

    Columns: customer_unique_id, first_order_id, first_purchase,
    second_order_id, second_purchase (NULL when there is one order).
    """
    w = Window.partitionBy("customer_unique_id").orderBy("order_purchase_timestamp", "order_id")
    top2 = delivered.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= 2)
    return top2.groupBy("customer_unique_id").agg(
        F.max(F.when(F.col("_rn") == 1, F.col("order_id"))).alias("first_order_id"),
        F.max(F.when(F.col("_rn") == 1, F.col("order_purchase_timestamp"))).alias("first_purchase"),
        F.max(F.when(F.col("_rn") == 2, F.col("order_id"))).alias("second_order_id"),
        F.max(F.when(F.col("_rn") == 2, F.col("order_purchase_timestamp"))).alias("second_purchase"),
    )
