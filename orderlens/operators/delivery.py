"""Delivery delays and their link with review scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.columns import delay_bucket_label, delay_bucket_order, pct, ratio

NEGATIVE_MAX_SCORE = 2


def delivered_with_dates(order_headers: DataFrame) -> DataFrame:
    """Delivered orders that have a customer delivery date."""
    return order_headers.where(
        (F.col("order_status") == "delivered") & F.col("order_delivered_customer_date").isNotNull()
    )


def days_vs_estimate() -> F.Column:
    """Calendar date of delivery minus that of the estimate (NULL without estimate)."""
    return F.datediff(
        F.to_date("order_delivered_customer_date"), F.to_date("order_estimated_delivery_date")
    )


def delivery_delay(order_headers: DataFrame, reviews: DataFrame) -> DataFrame:
    """Each review of a delivered order with a delivery date, with delay and bucket.

    ``reviews`` must count exact repeats once. No customer row is needed.
    Buckets: <= -8, -7 to -1, 0, 1 to 7, >= 8 days; NULL without an estimate.

    Columns: review_id, order_id, review_score, days_vs_estimate,
    delivery_order, delivery, negative.
    """
    orders_ = delivered_with_dates(order_headers).select(
        "order_id", days_vs_estimate().alias("days_vs_estimate")
    )
    rows = reviews.select("review_id", "order_id", "review_score").join(orders_, "order_id", "inner")
    order = delay_bucket_order("days_vs_estimate")
    return rows.select(
        "review_id",
        "order_id",
        "review_score",
        "days_vs_estimate",
        order.alias("delivery_order"),
        delay_bucket_label(order).alias("delivery"),
        (F.col("review_score") <= NEGATIVE_MAX_SCORE).alias("negative"),
    )


def reviews_by_delivery(delays: DataFrame) -> DataFrame:
    """Review rows, mean score and negative share per delay bucket that occurs."""
    agg = (
        delays.where(F.col("delivery_order").isNotNull())
        .groupBy("delivery_order", "delivery")
        .agg(
            F.count(F.lit(1)).alias("commandes"),
            F.sum("review_score").alias("_sum"),
            F.count_if("negative").alias("_neg"),
        )
    )
    return agg.select(
        "delivery_order",
        "delivery",
        "commandes",
        ratio("_sum", "commandes").alias("note_moyenne"),
        pct("_neg", "commandes").alias("pct_avis_negatifs"),
    )


def late_delivery_share(delays: DataFrame) -> DataFrame:
    """Share of delay rows delivered after the estimate; NULL delays count as not late."""
    return delays.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("days_vs_estimate") > 0).alias("late_rows"),
    ).select("rows", "late_rows", pct("late_rows", "rows").alias("pct_late"))


def _late_orders(order_headers: DataFrame) -> DataFrame:
    return delivered_with_dates(order_headers).where(
        F.col("order_estimated_delivery_date").isNotNull()
    ).select("order_id", "customer_id", (days_vs_estimate() > 0).alias("_late"))


def late_delivery_by_seller(
    order_headers: DataFrame, order_items: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Late-delivery rate and negative-review share per seller.

    An order counts once per seller however many of its items that seller
    has. Review counts are pre-aggregated per order before the join, and the
    per-seller aggregate combines map side, so a seller holding a large
    share of all items does not overload one task.

    Columns: seller_id, orders, late_orders, pct_late, reviews, pct_negative.
    """
    pairs = order_items.select("order_id", "seller_id").distinct()
    per_order_reviews = reviews.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_reviews"),
        F.count_if(F.col("review_score") <= NEGATIVE_MAX_SCORE).alias("_negative"),
    )
    orders_ = _late_orders(order_headers).select("order_id", "_late").join(
        per_order_reviews, "order_id", "left"
    )
    joined = pairs.join(orders_, "order_id", "inner")
    agg = joined.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if("_late").alias("late_orders"),
        F.coalesce(F.sum("_reviews"), F.lit(0)).cast("long").alias("reviews"),
        F.coalesce(F.sum("_negative"), F.lit(0)).cast("long").alias("_neg"),
    )
    return agg.select(
        "seller_id",
        "orders",
        "late_orders",
        pct("late_orders", "orders").alias("pct_late"),
        "reviews",
        pct("_neg", "reviews").alias("pct_negative"),
    )


def late_delivery_by_state(order_headers: DataFrame, customers: DataFrame) -> DataFrame:
    """Late-delivery rate per customer state (NULL state is its own group)."""
    joined = _late_orders(order_headers).join(
        customers.select("customer_id", "customer_state"), "customer_id", "inner"
    )
    agg = joined.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("orders"), F.count_if("_late").alias("late_orders")
    )
    return agg.select("customer_state", "orders", "late_orders", pct("late_orders", "orders").alias("pct_late"))


def seller_scorecard(
    delivered: DataFrame, order_headers: DataFrame, order_items: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Per seller: delivered orders, items, item revenue, lateness, reviews and repeat customers.

    Orders are delivered orders with a known person (``delivered``). An
    order counts once per seller. Lateness covers the seller's orders with
    both a delivery and an estimated date; reviews are every review row of
    the seller's orders; a repeat customer bought from the seller in two or
    more delivered orders. Items are summed per (seller, order) first and
    review counts per order, so a seller holding a large share of all items
    is reduced map side before any shuffle by seller.

    Columns: seller_id, orders, items, revenue, dated_orders, late_orders,
    pct_late, reviews, pct_negative, customers, repeat_customers,
    pct_repeat_customers.
    """
    per_order_items = order_items.groupBy("seller_id", "order_id").agg(
        F.count(F.lit(1)).alias("_items"), F.sum("price").alias("_price")
    )
    dates = order_headers.where(F.col("order_status") == "delivered").select(
        "order_id",
        F.when(
            F.col("order_delivered_customer_date").isNotNull() & F.col("order_estimated_delivery_date").isNotNull(),
            days_vs_estimate() > 0,
        ).alias("_late"),
    )
    per_order_reviews = reviews.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_reviews"),
        F.count_if(F.col("review_score") <= NEGATIVE_MAX_SCORE).alias("_negative"),
    )
    joined = (
        per_order_items.join(delivered.select("order_id", "customer_unique_id"), "order_id", "inner")
        .join(dates, "order_id", "left")
        .join(per_order_reviews, "order_id", "left")
    )
    per_seller = joined.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("_items").cast("long").alias("items"),
        F.sum("_price").cast("decimal(20,2)").alias("revenue"),
        F.count("_late").alias("dated_orders"),
        F.count_if("_late").alias("late_orders"),
        F.coalesce(F.sum("_reviews"), F.lit(0)).cast("long").alias("reviews"),
        F.coalesce(F.sum("_negative"), F.lit(0)).cast("long").alias("_neg"),
    )
    loyalty = (
        joined.groupBy("seller_id", "customer_unique_id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("seller_id")
        .agg(F.count(F.lit(1)).alias("customers"), F.count_if(F.col("_n") >= 2).alias("repeat_customers"))
    )
    return per_seller.join(loyalty, "seller_id").select(
        "seller_id",
        "orders",
        "items",
        "revenue",
        "dated_orders",
        "late_orders",
        pct("late_orders", "dated_orders").alias("pct_late"),
        "reviews",
        pct("_neg", "reviews").alias("pct_negative"),
        "customers",
        "repeat_customers",
        pct("repeat_customers", "customers").alias("pct_repeat_customers"),
    )


def late_delivery_effect(delays: DataFrame, layers: DataFrame) -> DataFrame:
    """How much late delivery raises the odds of a negative review, like with like.

    ``delays`` is :func:`delivery_delay`; ``layers`` gives each order the columns
    besides ``order_id`` that are to be held equal (NULL is a value). The odds
    ratio is pooled over the layers (Mantel-Haenszel), the crude one ignores them.
    Above 1, late orders get more negative reviews.

    Columns: reviews, layers (with late and punctual rows), crude_odds_ratio,
    odds_ratio.
    """
    late, negative = F.col("days_vs_estimate") > 0, F.coalesce("negative", F.lit(False))
    same = [c for c in layers.columns if c != "order_id"]
    rows = delays.where(F.col("days_vs_estimate").isNotNull()).join(layers, "order_id", "left")
    cells = rows.groupBy(*same).agg(
        F.count_if(late & negative).alias("a"),
        F.count_if(late & ~negative).alias("b"),
        F.count_if(~late & negative).alias("c"),
        F.count_if(~late & ~negative).alias("d"),
    )
    a, b, c, d = (F.col(x).cast("double") for x in "abcd")
    n = a + b + c + d
    total = [F.sum(x) for x in (a, b, c, d)]
    return cells.agg(
        F.coalesce(F.sum(n), F.lit(0)).cast("long").alias("reviews"),
        F.count_if((a + b > 0) & (c + d > 0)).alias("layers"),
        F.try_divide(total[0] * total[3], total[1] * total[2]).alias("crude_odds_ratio"),
        F.try_divide(F.sum(a * d / n), F.sum(b * c / n)).alias("odds_ratio"),
    )


def first_item_layers(
    order_headers: DataFrame, customers: DataFrame, order_items: DataFrame, sellers: DataFrame, clean_products: DataFrame
) -> DataFrame:
    """Columns order_id, customer_state, seller_state, category: route and goods of an
    order's first item; NULL where unknown."""
    first = order_items.groupBy("order_id").agg(F.min(F.struct("order_item_id", "seller_id", "product_id")).alias("i"))
    return (
        order_headers.select("order_id", "customer_id")
        .join(customers.select("customer_id", "customer_state"), "customer_id", "left")
        .join(first.select("order_id", "i.seller_id", "i.product_id"), "order_id", "left")
        .join(sellers.select("seller_id", "seller_state"), "seller_id", "left")
        .join(clean_products.select("product_id", F.col("product_category_name_english").alias("category")), "product_id", "left")
        .select("order_id", "customer_state", "seller_state", "category")
    )
