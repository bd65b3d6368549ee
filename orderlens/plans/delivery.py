"""Delivery delay jobs: per-review delays, buckets, late shares by seller and state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import delivery, delivery_times, reviews
from orderlens.plans.context import OrderData
from orderlens.plans.segments import CLEAN_PRODUCTS_CTE

DELAY_CTE = """
rv AS (SELECT DISTINCT * FROM reviews),
o AS (
    SELECT order_id,
           CAST(order_delivered_customer_date::DATE - order_estimated_delivery_date::DATE AS INTEGER) AS days
    FROM order_headers
    WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
),
x AS (
    SELECT rv.review_id, rv.order_id, rv.review_score, o.days AS days_vs_estimate,
           CAST(CASE WHEN days <= -8 THEN 1 WHEN days <= -1 THEN 2 WHEN days = 0 THEN 3
                     WHEN days <= 7 THEN 4 WHEN days >= 8 THEN 5 END AS INTEGER) AS delivery_order
    FROM rv JOIN o USING (order_id)
),
delays AS (
    SELECT review_id, order_id, review_score, days_vs_estimate, delivery_order,
           CASE delivery_order WHEN 1 THEN '> 7 j d''avance' WHEN 2 THEN '1-7 j d''avance'
                WHEN 3 THEN 'à la date' WHEN 4 THEN '1-7 j de retard' WHEN 5 THEN '> 7 j de retard' END
               AS delivery,
           review_score <= 2 AS negative
    FROM x
)"""

DELIVERY_DELAY_SQL = "WITH " + DELAY_CTE + "\nSELECT * FROM delays"

REVIEWS_BY_DELIVERY_SQL = (
    "WITH "
    + DELAY_CTE
    + """
SELECT delivery_order, delivery, CAST(COUNT(*) AS BIGINT) AS commandes,
       SUM(review_score)::DOUBLE / COUNT(*)::DOUBLE AS note_moyenne,
       100.0::DOUBLE * (COUNT(*) FILTER (WHERE negative))::DOUBLE / COUNT(*)::DOUBLE AS pct_avis_negatifs
FROM delays WHERE delivery_order IS NOT NULL GROUP BY 1, 2"""
)

LATE_DELIVERY_SHARE_SQL = (
    "WITH "
    + DELAY_CTE
    + """
SELECT CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) FILTER (WHERE days_vs_estimate > 0) AS BIGINT) AS late_rows,
       CASE WHEN COUNT(*) = 0 THEN NULL ELSE
           100.0::DOUBLE * (COUNT(*) FILTER (WHERE days_vs_estimate > 0))::DOUBLE / COUNT(*)::DOUBLE END
           AS pct_late
FROM delays"""
)

LATE_ORDERS_CTE = """
lo AS (
    SELECT order_id, customer_id,
           order_delivered_customer_date::DATE > order_estimated_delivery_date::DATE AS late
    FROM order_headers
    WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
      AND order_estimated_delivery_date IS NOT NULL
)"""

LATE_DELIVERY_BY_SELLER_SQL = (
    "WITH "
    + LATE_ORDERS_CTE
    + """,
pairs AS (SELECT DISTINCT order_id, seller_id FROM order_items),
orv AS (
    SELECT order_id, COUNT(*) AS nr, COUNT(*) FILTER (WHERE review_score <= 2) AS nn
    FROM (SELECT DISTINCT * FROM reviews) GROUP BY 1
)
SELECT p.seller_id, CAST(COUNT(*) AS BIGINT) AS orders,
       CAST(COUNT(*) FILTER (WHERE lo.late) AS BIGINT) AS late_orders,
       100.0::DOUBLE * (COUNT(*) FILTER (WHERE lo.late))::DOUBLE / COUNT(*)::DOUBLE AS pct_late,
       CAST(COALESCE(SUM(orv.nr), 0) AS BIGINT) AS reviews,
       CASE WHEN COALESCE(SUM(orv.nr), 0) = 0 THEN NULL
            ELSE 100.0::DOUBLE * SUM(orv.nn)::DOUBLE / SUM(orv.nr)::DOUBLE END AS pct_negative
FROM pairs p JOIN lo USING (order_id) LEFT JOIN orv USING (order_id)
GROUP BY p.seller_id"""
)

LATE_DELIVERY_BY_STATE_SQL = (
    "WITH "
    + LATE_ORDERS_CTE
    + """
SELECT c.customer_state, CAST(COUNT(*) AS BIGINT) AS orders,
       CAST(COUNT(*) FILTER (WHERE lo.late) AS BIGINT) AS late_orders,
       100.0::DOUBLE * (COUNT(*) FILTER (WHERE lo.late))::DOUBLE / COUNT(*)::DOUBLE AS pct_late
FROM lo JOIN customers c USING (customer_id)
GROUP BY c.customer_state"""
)


SELLER_SCORECARD_SQL = """
WITH d AS (
    SELECT o.order_id, c.customer_unique_id
    FROM order_headers o JOIN customers c ON c.customer_id = o.customer_id
    WHERE o.order_status = 'delivered'
),
so AS (
    SELECT seller_id, order_id, COUNT(*) AS n_items, SUM(price) AS price
    FROM (SELECT DISTINCT * FROM order_items) GROUP BY seller_id, order_id
),
late AS (
    SELECT order_id,
           CASE WHEN order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL
                THEN order_delivered_customer_date::DATE > order_estimated_delivery_date::DATE END AS is_late
    FROM order_headers WHERE order_status = 'delivered'
),
orv AS (
    SELECT order_id, COUNT(*) AS nr, COUNT(*) FILTER (WHERE review_score <= 2) AS nn
    FROM (SELECT DISTINCT * FROM reviews) GROUP BY 1
),
j AS (
    SELECT so.*, d.customer_unique_id, late.is_late, orv.nr, orv.nn
    FROM so JOIN d USING (order_id) LEFT JOIN late USING (order_id) LEFT JOIN orv USING (order_id)
),
loyal AS (
    SELECT seller_id, COUNT(*) AS customers, COUNT(*) FILTER (WHERE n >= 2) AS repeat_customers
    FROM (SELECT seller_id, customer_unique_id, COUNT(*) AS n FROM j GROUP BY 1, 2) GROUP BY 1
),
agg AS (
    SELECT seller_id, COUNT(*) AS orders, SUM(n_items) AS items, SUM(price) AS revenue,
           COUNT(is_late) AS dated_orders, COUNT(*) FILTER (WHERE is_late) AS late_orders,
           COALESCE(SUM(nr), 0) AS reviews, COALESCE(SUM(nn), 0) AS neg
    FROM j GROUP BY 1
)
SELECT a.seller_id, CAST(a.orders AS BIGINT) AS orders, CAST(a.items AS BIGINT) AS items,
       CAST(a.revenue AS DECIMAL(20,2)) AS revenue, CAST(a.dated_orders AS BIGINT) AS dated_orders,
       CAST(a.late_orders AS BIGINT) AS late_orders,
       CASE WHEN a.dated_orders = 0 THEN NULL
            ELSE 100.0::DOUBLE * a.late_orders::DOUBLE / a.dated_orders::DOUBLE END AS pct_late,
       CAST(a.reviews AS BIGINT) AS reviews,
       CASE WHEN a.reviews = 0 THEN NULL ELSE 100.0::DOUBLE * a.neg::DOUBLE / a.reviews::DOUBLE END AS pct_negative,
       CAST(l.customers AS BIGINT) AS customers, CAST(l.repeat_customers AS BIGINT) AS repeat_customers,
       100.0::DOUBLE * l.repeat_customers::DOUBLE / l.customers::DOUBLE AS pct_repeat_customers
FROM agg a JOIN loyal l USING (seller_id)
"""

REALISTIC_DELIVERY_TIMES_SQL = """
WITH o AS (
    SELECT h.order_id, c.customer_state, order_purchase_timestamp::DATE AS bought,
           order_delivered_customer_date::DATE AS arrived, order_estimated_delivery_date::DATE AS promised
    FROM order_headers h JOIN customers c USING (customer_id)
    WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
      AND order_estimated_delivery_date IS NOT NULL
),
cut AS (SELECT (MAX(bought) - INTERVAL 6 MONTH)::DATE AS day FROM o),
sent AS (
    SELECT DISTINCT o.*, s.seller_state FROM o JOIN order_items i USING (order_id) JOIN sellers s USING (seller_id)
),
past AS (
    SELECT seller_state, customer_state, COUNT(*) AS past_orders,
           list_sort(list(arrived - bought))[CAST((9 * COUNT(*) + 9) // 10 AS BIGINT)] AS proposed_days
    FROM sent WHERE arrived <= (SELECT day FROM cut) GROUP BY 1, 2
),
later AS (SELECT * FROM sent WHERE bought > (SELECT day FROM cut))
SELECT p.seller_state, p.customer_state, CAST(p.past_orders AS BIGINT) AS past_orders,
       CAST(p.proposed_days AS INTEGER) AS proposed_days, CAST(COUNT(l.order_id) AS BIGINT) AS later_orders,
       SUM(l.promised - l.bought)::DOUBLE / NULLIF(COUNT(l.order_id), 0)::DOUBLE AS promised_days,
       CAST(COUNT(*) FILTER (WHERE l.arrived > l.promised) AS BIGINT) AS late_promised,
       CAST(COUNT(*) FILTER (WHERE l.arrived - l.bought > p.proposed_days) AS BIGINT) AS late_proposed
FROM past p LEFT JOIN later l ON l.seller_state IS NOT DISTINCT FROM p.seller_state
                             AND l.customer_state IS NOT DISTINCT FROM p.customer_state
GROUP BY p.seller_state, p.customer_state, p.past_orders, p.proposed_days
"""

NEGATIVE_REVIEW_WORDS_SQL = """
WITH texts AS (
    SELECT DISTINCT review_id, review_score, review_comment_message FROM reviews
    WHERE review_comment_message IS NOT NULL
),
kinds AS (
    SELECT COALESCE(review_score <= 2, FALSE) AS negative,
           list_distinct(regexp_extract_all(lower(review_comment_message), '[\\p{L}\\p{M}]+')) AS words
    FROM texts
),
counts AS (
    SELECT word, COUNT(*) FILTER (WHERE negative) AS neg, COUNT(*) FILTER (WHERE NOT negative) AS oth
    FROM (SELECT negative, unnest(words) AS word FROM kinds) GROUP BY 1
),
totals AS (SELECT COUNT(*) FILTER (WHERE negative) AS neg, COUNT(*) FILTER (WHERE NOT negative) AS oth FROM kinds)
SELECT c.word, CAST(c.neg AS BIGINT) AS negative_reviews, CAST(c.oth AS BIGINT) AS other_reviews,
       (c.neg::DOUBLE / NULLIF(t.neg, 0)::DOUBLE)
           / NULLIF(c.oth::DOUBLE / NULLIF(t.oth, 0)::DOUBLE, 0) AS over_use
FROM counts c CROSS JOIN totals t
"""

LATE_DELIVERY_EFFECT_SQL = (
    "WITH "
    + DELAY_CTE
    + ",\n"
    + CLEAN_PRODUCTS_CTE
    + """,
first AS (
    SELECT order_id, arg_min(seller_id, order_item_id) AS seller_id, arg_min(product_id, order_item_id) AS product_id
    FROM order_items GROUP BY 1
),
cells AS (
    SELECT COUNT(*) FILTER (WHERE days_vs_estimate > 0 AND negative)::DOUBLE AS a,
           COUNT(*) FILTER (WHERE days_vs_estimate > 0 AND NOT negative)::DOUBLE AS b,
           COUNT(*) FILTER (WHERE days_vs_estimate <= 0 AND negative)::DOUBLE AS c,
           COUNT(*) FILTER (WHERE days_vs_estimate <= 0 AND NOT negative)::DOUBLE AS d
    FROM delays JOIN order_headers h USING (order_id)
    LEFT JOIN customers cu ON cu.customer_id = h.customer_id LEFT JOIN first f ON f.order_id = h.order_id
    LEFT JOIN sellers s ON s.seller_id = f.seller_id LEFT JOIN cp ON cp.product_id = f.product_id
    WHERE days_vs_estimate IS NOT NULL
    GROUP BY customer_state, seller_state, product_category_name_english
)
SELECT CAST(COALESCE(SUM(a + b + c + d), 0) AS BIGINT) AS reviews,
       CAST(COUNT(*) FILTER (WHERE a + b > 0 AND c + d > 0) AS BIGINT) AS layers,
       SUM(a) * SUM(d) / NULLIF(SUM(b) * SUM(c), 0) AS crude_odds_ratio,
       SUM(a * d / (a + b + c + d)) / NULLIF(SUM(b * c / (a + b + c + d)), 0) AS odds_ratio
FROM cells"""
)


def _delays(data: OrderData) -> DataFrame:
    reviews = data.rows("reviews", ["review_id", "order_id", "review_score"])
    return delivery.delivery_delay(data.table("order_headers"), reviews)


def delivery_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each review of a delivered order with a delivery date: delay, bucket, negative flag."""
    return _delays(OrderData(spark, data_dir))


def reviews_by_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review counts, mean score and negative share per delivery-delay bucket."""
    return delivery.reviews_by_delivery(_delays(OrderData(spark, data_dir)))


def late_delivery_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of reviewed delivered orders that arrived after the estimate."""
    return delivery.late_delivery_share(_delays(OrderData(spark, data_dir)))


def late_delivery_by_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late-delivery rate and negative-review share per seller."""
    data = OrderData(spark, data_dir)
    items = data.rows("order_items", ["order_id", "order_item_id", "seller_id"])
    reviews = data.rows("reviews", ["review_id", "order_id", "review_score"])
    return delivery.late_delivery_by_seller(data.table("order_headers"), items, reviews)


def late_delivery_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late-delivery rate of delivered orders per customer state."""
    data = OrderData(spark, data_dir)
    return delivery.late_delivery_by_state(data.table("order_headers"), data.table("customers"))


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per seller: delivered orders, items, item revenue, lateness, reviews and repeat customers."""
    data = OrderData(spark, data_dir)
    items = data.rows("order_items", ["order_id", "order_item_id", "seller_id", "price"])
    reviews = data.rows("reviews", ["review_id", "order_id", "review_score"])
    return delivery.seller_scorecard(data.delivered, data.table("order_headers"), items, reviews)


def realistic_delivery_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """A delivery time per route that nine of ten past orders kept, tried on later orders."""
    data = OrderData(spark, data_dir)
    routes = delivery_times.routes_of_orders(data.table("order_items"), data.table("sellers"))
    return delivery_times.realistic_delivery_times(data.delivered, data.table("order_headers"), routes)


def late_delivery_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each order with the carrier is to arrive late."""
    data = OrderData(spark, data_dir)
    states = delivery_times.first_seller_states(data.table("order_items"), data.table("sellers"))
    return delivery_times.late_delivery_risk(data.table("order_headers"), data.table("customers"), states)


def negative_review_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of reviews with how much more often negative reviews use them."""
    return reviews.negative_review_words(OrderData(spark, data_dir).table("reviews"))


def late_delivery_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Odds ratio of negative reviews, late against punctual, on the same route and for the same category."""
    data = OrderData(spark, data_dir)
    layers = delivery.first_item_layers(
        *[data.table(t) for t in ("order_headers", "customers", "order_items", "sellers")], data.clean_products
    )
    return delivery.late_delivery_effect(_delays(data), layers)
