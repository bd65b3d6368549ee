"""Scoring jobs: delivered orders, order values, RFM values, scores and segments.

Each job takes a session and the folder holding the order tables. The
``*_SQL`` constants state the same results in DuckDB SQL over the raw tables
(registered as views under their table names); the tests compare the jobs
with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import orders, scoring
from orderlens.operators.quality import rfm_checks
from orderlens.plans.context import OrderData

# Shared DuckDB prelude: delivered orders, paid orders, RFM values.
RFM_VALUES_CTE = """
d AS (
    SELECT o.order_id, c.customer_unique_id, c.customer_state, o.order_purchase_timestamp
    FROM order_headers o JOIN customers c ON c.customer_id = o.customer_id
    WHERE o.order_status = 'delivered'
),
v AS (
    SELECT order_id, SUM(payment_value) AS order_value
    FROM (SELECT DISTINCT * FROM payments) GROUP BY order_id
),
p AS (SELECT d.*, v.order_value FROM d JOIN v USING (order_id)),
latest AS (
    SELECT customer_unique_id, customer_state FROM (
        SELECT customer_unique_id, customer_state, row_number() OVER (
            PARTITION BY customer_unique_id
            ORDER BY order_purchase_timestamp DESC, order_id DESC) AS rn
        FROM p) WHERE rn = 1
),
per_person AS (
    SELECT customer_unique_id,
        CAST((SELECT MAX(order_purchase_timestamp)::DATE FROM d)
             - MAX(order_purchase_timestamp)::DATE AS INTEGER) AS recency,
        CAST(COUNT(*) AS BIGINT) AS frequency,
        CAST(SUM(order_value) AS DECIMAL(20,2)) AS monetary
    FROM p GROUP BY customer_unique_id
),
rfm_values AS (
    SELECT a.customer_unique_id, l.customer_state, a.recency, a.frequency, a.monetary
    FROM per_person a JOIN latest l USING (customer_unique_id)
)"""

RFM_SEGMENTS_CTE = (
    RFM_VALUES_CTE
    + """,
ranked AS (
    SELECT *,
        COUNT(*) OVER (ORDER BY recency DESC
            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS a_r,
        COUNT(*) OVER (ORDER BY monetary
            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS a_m,
        COUNT(*) OVER () AS n
    FROM rfm_values
),
scores AS (
    SELECT customer_unique_id, customer_state, recency, frequency, monetary,
        CAST((5 * a_r + n - 1) // n AS INTEGER) AS r_score,
        CAST(CASE WHEN frequency = 1 THEN 1 WHEN frequency = 2 THEN 3
                  WHEN frequency <= 4 THEN 4 ELSE 5 END AS INTEGER) AS f_score,
        CAST((5 * a_m + n - 1) // n AS INTEGER) AS m_score
    FROM ranked
),
rfm AS (
    SELECT customer_unique_id, customer_state, recency, frequency, monetary,
        r_score, f_score, m_score,
        CAST(r_score + f_score + m_score AS INTEGER) AS rfm_total,
        CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm_code,
        CASE WHEN r_score >= 4 AND m_score >= 4 THEN 'Champions'
             WHEN r_score >= 3 AND m_score >= 3 THEN 'Potential Loyalists'
             WHEN r_score >= 4 AND m_score <= 2 THEN 'New Customers'
             WHEN r_score <= 2 AND m_score >= 4 THEN 'At Risk'
             WHEN r_score <= 2 AND m_score <= 2 THEN 'Lost'
             ELSE 'Need Attention' END AS segment,
        frequency >= 2 AS is_repeat_customer
    FROM scores
)"""
)

DELIVERED_ORDERS_SQL = """
SELECT o.order_id, c.customer_unique_id, c.customer_state, o.order_purchase_timestamp
FROM order_headers o JOIN customers c ON c.customer_id = o.customer_id
WHERE o.order_status = 'delivered'
"""

ORDER_VALUES_SQL = """
SELECT order_id, CAST(SUM(payment_value) AS DECIMAL(20,2)) AS order_value
FROM (SELECT DISTINCT * FROM payments) GROUP BY order_id
"""

LATEST_STATE_SQL = "WITH " + RFM_VALUES_CTE + "\nSELECT customer_unique_id, customer_state FROM latest"

RFM_VALUES_SQL = "WITH " + RFM_VALUES_CTE + "\nSELECT * FROM rfm_values"

RFM_QUINTILE_SCORES_SQL = (
    "WITH " + RFM_SEGMENTS_CTE + "\nSELECT customer_unique_id, recency, monetary, r_score, m_score FROM rfm"
)

FREQUENCY_SCORES_SQL = "WITH " + RFM_SEGMENTS_CTE + "\nSELECT customer_unique_id, frequency, f_score FROM rfm"

ASSIGN_SEGMENTS_SQL = (
    "WITH " + RFM_SEGMENTS_CTE + "\nSELECT customer_unique_id, r_score, m_score, segment FROM rfm"
)

RFM_CUSTOMER_SEGMENTS_SQL = "WITH " + RFM_SEGMENTS_CTE + "\nSELECT * FROM rfm"

CHECK_RFM_SQL = (
    "WITH "
    + RFM_SEGMENTS_CTE
    + """
SELECT 'unique_customer' AS "check",
       CAST(COUNT(*) - COUNT(DISTINCT customer_unique_id) AS DECIMAL(20,2)) AS value,
       COUNT(*) - COUNT(DISTINCT customer_unique_id) = 0 AS passed
FROM rfm
UNION ALL
SELECT 'scores_in_range',
       CAST(COUNT(*) FILTER (WHERE r_score NOT BETWEEN 1 AND 5 OR f_score NOT BETWEEN 1 AND 5
                              OR m_score NOT BETWEEN 1 AND 5) AS DECIMAL(20,2)),
       COUNT(*) FILTER (WHERE r_score NOT BETWEEN 1 AND 5 OR f_score NOT BETWEEN 1 AND 5
                         OR m_score NOT BETWEEN 1 AND 5) = 0
FROM rfm
UNION ALL
SELECT 'revenue_conserved', CAST(s - t AS DECIMAL(20,2)), s - t = 0
FROM (SELECT COALESCE((SELECT SUM(monetary) FROM rfm), 0) AS s,
             COALESCE((SELECT SUM(payment_value) FROM (SELECT DISTINCT * FROM payments) pay
                       WHERE pay.order_id IN (SELECT order_id FROM order_headers
                                              WHERE order_status = 'delivered')), 0) AS t)
"""
)


def delivered_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered orders with the person and state behind each."""
    return OrderData(spark, data_dir).delivered


def order_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment total per order id, summed before any join."""
    return OrderData(spark, data_dir).order_values


def latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """State on each scored person's latest paid delivered order."""
    data = OrderData(spark, data_dir)
    return scoring.latest_state(orders.paid_delivered_orders(data.delivered, data.order_values))


def rfm_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and monetary value per person."""
    return OrderData(spark, data_dir).rfm_values


def rfm_quintile_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact tie-preserving quintile scores on recency and monetary value."""
    scored = scoring.quintile_scores(OrderData(spark, data_dir).rfm_values)
    return scored.select("customer_unique_id", "recency", "monetary", "r_score", "m_score")


def frequency_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order count scored with fixed business thresholds."""
    scored = scoring.frequency_scores(OrderData(spark, data_dir).rfm_values)
    return scored.select("customer_unique_id", "frequency", "f_score")


def assign_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Behavioural segment of every scored person."""
    return OrderData(spark, data_dir).rfm.select("customer_unique_id", "r_score", "m_score", "segment")


def rfm_customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main result: RFM values, scores, code and segment per person.

    Also registered as the temporary view ``rfm_customer_segments``.
    """
    rfm = OrderData(spark, data_dir).rfm
    rfm.createOrReplaceTempView("rfm_customer_segments")
    return rfm


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores from approximate quintile cut points: one pass, no sort."""
    scored = scoring.quintile_scores(OrderData(spark, data_dir).rfm_values, approximate=True)
    return scoring.assign_segments(scored).select("customer_unique_id", "r_score", "m_score", "segment")


def check_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checks on the scores: unique customers, scores in range, revenue conserved."""
    data = OrderData(spark, data_dir)
    return rfm_checks(data.rfm, data.table("order_headers"), data.table("payments"))
