"""Retention jobs: cohorts, first orders and reviews, repurchase tests, 90-day and six-month returns."""

from __future__ import annotations

import calendar
import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from orderlens.operators import orders, retention, scoring, stats
from orderlens.plans.context import OrderData
from orderlens.plans.scoring import RFM_SEGMENTS_CTE
from orderlens.plans.segments import round_sql

FIRST_ORDERS_CTE = (
    RFM_SEGMENTS_CTE
    + """,
ranked_orders AS (
    SELECT customer_unique_id, order_id, order_purchase_timestamp,
           row_number() OVER (PARTITION BY customer_unique_id
                              ORDER BY order_purchase_timestamp, order_id) AS rn
    FROM d
),
fo AS (SELECT customer_unique_id, order_id, order_purchase_timestamp FROM ranked_orders WHERE rn = 1),
rv AS (SELECT DISTINCT * FROM reviews),
frs AS (
    SELECT fo.customer_unique_id,
           CAST((2 * SUM(rv.review_score) + COUNT(*)) // (2 * COUNT(*)) AS INTEGER) AS first_review_score
    FROM fo JOIN rv USING (order_id) GROUP BY 1
),
x AS (
    SELECT frs.first_review_score, rfm.is_repeat_customer
    FROM frs JOIN rfm USING (customer_unique_id)
),
ct AS (
    SELECT s.first_review_score, f.is_repeat_customer, CAST(COUNT(x.first_review_score) AS BIGINT) AS n
    FROM (SELECT DISTINCT first_review_score FROM x) s
    CROSS JOIN (SELECT DISTINCT is_repeat_customer FROM x) f
    LEFT JOIN x ON x.first_review_score = s.first_review_score
               AND x.is_repeat_customer = f.is_repeat_customer
    GROUP BY ALL
),
margins AS (
    SELECT ct.*, SUM(n) OVER (PARTITION BY first_review_score) AS rt,
           SUM(n) OVER (PARTITION BY is_repeat_customer) AS cl, SUM(n) OVER () AS nn,
           (SELECT COUNT(DISTINCT first_review_score) FROM ct) AS r,
           (SELECT COUNT(DISTINCT is_repeat_customer) FROM ct) AS c
    FROM ct
),
cells AS (
    SELECT *, (r - 1) * (c - 1) AS dof, rt::DOUBLE * cl::DOUBLE / nn::DOUBLE AS e FROM margins
),
chi AS (
    SELECT COALESCE(SUM(CASE WHEN dof > 0 THEN
               pow(abs(n - e) - CASE WHEN dof = 1 THEN LEAST(0.5, abs(n - e)) ELSE 0 END, 2) / e END), 0)
               AS chi2,
           COALESCE(MAX(dof), 0) AS dof, COALESCE(SUM(n), 0) AS n,
           COALESCE(MAX(r), 0) AS r, COALESCE(MAX(c), 0) AS c
    FROM cells
),
pv AS (
    SELECT chi.*, CASE
        WHEN dof <= 0 OR chi2 <= 0 THEN 1.0
        WHEN dof % 2 = 0 THEN exp(-chi2 / 2) *
            (SELECT SUM(pow(chi2 / 2, i) / gamma(i + 1)) FROM range(0, dof // 2) t(i))
        ELSE
            (1.0 / (1 + 0.3275911 * sqrt(chi2 / 2))) * (0.254829592 + (1.0 / (1 + 0.3275911 * sqrt(chi2 / 2)))
              * (-0.284496736 + (1.0 / (1 + 0.3275911 * sqrt(chi2 / 2))) * (1.421413741
              + (1.0 / (1 + 0.3275911 * sqrt(chi2 / 2))) * (-1.453152027
              + (1.0 / (1 + 0.3275911 * sqrt(chi2 / 2))) * 1.061405429)))) * exp(-chi2 / 2)
            + exp(-chi2 / 2) * COALESCE(
                (SELECT SUM(pow(chi2 / 2, i + 0.5) / gamma(i + 1.5)) FROM range(0, (dof - 1) // 2) t(i)), 0)
        END AS p_value
    FROM chi
)"""
)

FIRST_ORDERS_SQL = "WITH " + FIRST_ORDERS_CTE + "\nSELECT * FROM fo"

FIRST_REVIEW_SCORE_SQL = "WITH " + FIRST_ORDERS_CTE + "\nSELECT * FROM frs"

REPEAT_BY_FIRST_REVIEW_SQL = (
    "WITH "
    + FIRST_ORDERS_CTE
    + f""",
agg AS (
    SELECT first_review_score, COUNT(*) AS nb, COUNT(*) FILTER (WHERE is_repeat_customer) AS rep
    FROM x GROUP BY 1
)
SELECT first_review_score, CAST(nb AS BIGINT) AS nb_clients,
       CAST({round_sql('rep', 'nb', 2, 100)} AS DECIMAL(10,2)) AS pct_reachat
FROM agg"""
)

REVIEW_REPEAT_CONTINGENCY_SQL = "WITH " + FIRST_ORDERS_CTE + "\nSELECT * FROM ct"

FIRST_REVIEW_CHI_SQUARE_SQL = (
    "WITH "
    + FIRST_ORDERS_CTE
    + """
SELECT CASE WHEN dof > 0 THEN chi2 ELSE 0 END::DOUBLE AS chi2, CAST(dof AS INTEGER) AS dof,
       p_value::DOUBLE AS p_value, CAST(n AS BIGINT) AS n
FROM pv"""
)

FIRST_REVIEW_CRAMERS_V_SQL = (
    "WITH "
    + FIRST_ORDERS_CTE
    + """
SELECT CASE WHEN LEAST(r, c) <= 1 OR n = 0 THEN NULL
            ELSE sqrt((CASE WHEN dof > 0 THEN chi2 ELSE 0 END) / (n * (LEAST(r, c) - 1))) END::DOUBLE
       AS cramers_v
FROM chi"""
)

COHORT_REPEAT_RATE_SQL = (
    "WITH "
    + RFM_SEGMENTS_CTE
    + """,
pp AS (SELECT customer_unique_id, MIN(order_purchase_timestamp) AS f, COUNT(*) AS n FROM d GROUP BY 1),
co AS (
    SELECT date_trunc('quarter', f)::DATE AS cohort, COUNT(*) AS clients,
           COUNT(*) FILTER (WHERE n > 1) AS rep
    FROM pp GROUP BY 1
)
SELECT cohort, CAST(year(cohort) AS VARCHAR) || 'Q' || CAST(quarter(cohort) AS VARCHAR) AS cohort_label,
       CAST(clients AS BIGINT) AS clients, 100.0::DOUBLE * rep::DOUBLE / clients::DOUBLE AS taux_reachat
FROM co WHERE clients >= 100"""
)

REPEAT_WITHIN_90_DAYS_SQL = (
    "WITH "
    + FIRST_ORDERS_CTE
    + """,
elig AS (
    SELECT customer_unique_id, order_id AS fid, order_purchase_timestamp::DATE AS fd FROM fo
    WHERE (SELECT MAX(order_purchase_timestamp)::DATE FROM d) - order_purchase_timestamp::DATE >= 90
),
flag AS (
    SELECT e.fd, EXISTS (
        SELECT 1 FROM d WHERE d.customer_unique_id = e.customer_unique_id AND d.order_id <> e.fid
          AND d.order_purchase_timestamp::DATE - e.fd BETWEEN 0 AND 90) AS r
    FROM elig e
)
SELECT date_trunc('quarter', fd)::DATE AS cohort, CAST(COUNT(*) AS BIGINT) AS clients,
       CAST(COUNT(*) FILTER (WHERE r) AS BIGINT) AS repeaters,
       100.0::DOUBLE * (COUNT(*) FILTER (WHERE r))::DOUBLE / COUNT(*)::DOUBLE AS pct_repeat
FROM flag GROUP BY 1"""
)

def _add_months(day: datetime.date, months: int) -> datetime.date:
    """Calendar month shift, clamping the day to the target month's length."""
    year, month = divmod(day.month - 1 + months, 12)
    year += day.year
    month += 1
    return datetime.date(year, month, min(day.day, calendar.monthrange(year, month)[1]))


def _as_of_rfm_cte(months: int) -> str:
    """DuckDB: the RFM statement on delivered orders up to an as-of date, recency from it."""
    d_new = f"""d_all AS (
    SELECT o.order_id, c.customer_unique_id, c.customer_state, o.order_purchase_timestamp
    FROM order_headers o JOIN customers c ON c.customer_id = o.customer_id
    WHERE o.order_status = 'delivered'
),
as_of AS (SELECT (MAX(order_purchase_timestamp)::DATE - INTERVAL {months} MONTH)::DATE AS day FROM d_all),
d AS (SELECT * FROM d_all WHERE order_purchase_timestamp::DATE <= (SELECT day FROM as_of)),"""
    cte = RFM_SEGMENTS_CTE.replace(D_CTE_TEXT, d_new).replace(ANCHOR_TEXT, "(SELECT day FROM as_of)")
    assert "d_all" in cte and "FROM as_of)" in cte
    return cte


D_CTE_TEXT = """d AS (
    SELECT o.order_id, c.customer_unique_id, c.customer_state, o.order_purchase_timestamp
    FROM order_headers o JOIN customers c ON c.customer_id = o.customer_id
    WHERE o.order_status = 'delivered'
),"""
ANCHOR_TEXT = "(SELECT MAX(order_purchase_timestamp)::DATE FROM d)"

SIX_MONTH_RETENTION_SQL = (
    "WITH "
    + _as_of_rfm_cte(6)
    + """,
names AS (
    SELECT * FROM (VALUES (1, 'Champions'), (2, 'Potential Loyalists'), (3, 'At Risk'),
                          (4, 'Need Attention'), (5, 'New Customers'), (6, 'Lost')) t(segment_order, segment)
),
back AS (
    SELECT DISTINCT customer_unique_id FROM d_all
    WHERE order_purchase_timestamp::DATE > (SELECT day FROM as_of)
),
agg AS (
    SELECT rfm.segment, COUNT(*) AS customers, COUNT(back.customer_unique_id) AS retained
    FROM rfm LEFT JOIN back USING (customer_unique_id) GROUP BY rfm.segment
)
SELECT CAST(n.segment_order AS INTEGER) AS segment_order, n.segment, (SELECT day FROM as_of) AS as_of,
       CAST(COALESCE(a.customers, 0) AS BIGINT) AS customers, CAST(COALESCE(a.retained, 0) AS BIGINT) AS retained,
       CASE WHEN COALESCE(a.customers, 0) = 0 THEN NULL
            ELSE 100.0::DOUBLE * a.retained::DOUBLE / a.customers::DOUBLE END AS pct_retained
FROM names n LEFT JOIN agg a USING (segment)"""
)

CATEGORY_REPEAT_RATE_SQL = (
    "WITH "
    + FIRST_ORDERS_CTE
    + """,
lookup AS (
    SELECT 'unknown' AS name, 'unknown' AS english
    UNION ALL SELECT 'pc_gamer', 'pc_gamer'
    UNION ALL SELECT 'portateis_cozinha_e_preparadores_de_alimentos', 'portable_kitchen_food_processors'
    UNION ALL SELECT DISTINCT product_category_name, product_category_name_english
    FROM category_translation
    WHERE product_category_name IS NOT NULL AND product_category_name NOT IN
        ('unknown', 'pc_gamer', 'portateis_cozinha_e_preparadores_de_alimentos')
),
cp AS (
    SELECT p.product_id, l.english AS category
    FROM (SELECT DISTINCT * FROM products) p
    LEFT JOIN lookup l ON l.name = COALESCE(p.product_category_name, 'unknown')
),
counts AS (SELECT customer_unique_id, COUNT(*) AS n FROM d GROUP BY 1),
first_cats AS (
    SELECT DISTINCT fo.customer_unique_id, cp.category, counts.n > 1 AS rep
    FROM fo JOIN (SELECT DISTINCT * FROM order_items) i USING (order_id) JOIN cp USING (product_id)
    JOIN counts USING (customer_unique_id)
)
SELECT category, CAST(COUNT(*) AS BIGINT) AS customers, CAST(COUNT(*) FILTER (WHERE rep) AS BIGINT) AS repeaters,
       100.0::DOUBLE * (COUNT(*) FILTER (WHERE rep))::DOUBLE / COUNT(*)::DOUBLE AS pct_repeat
FROM first_cats GROUP BY category"""
)

REPURCHASE_CURVE_SQL = (
    "WITH "
    + RFM_SEGMENTS_CTE
    + """,
numbered AS (
    SELECT customer_unique_id, order_purchase_timestamp::DATE AS bought,
           row_number() OVER (PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp, order_id) AS rn
    FROM d
),
people AS (
    SELECT MAX(bought) FILTER (WHERE rn = 1) AS first, MAX(bought) FILTER (WHERE rn = 2) AS second
    FROM numbered WHERE rn <= 2 GROUP BY customer_unique_id
),
spans AS (
    SELECT COALESCE(second, (SELECT MAX(order_purchase_timestamp)::DATE FROM d)) - first AS day,
           second IS NOT NULL AS again
    FROM people
),
days AS (SELECT day, COUNT(*) AS second_orders FROM spans WHERE again GROUP BY 1),
risk AS (SELECT day, second_orders, (SELECT COUNT(*) FROM spans s WHERE s.day >= days.day) AS at_risk FROM days)
SELECT CAST(day AS INTEGER) AS day, CAST(at_risk AS BIGINT) AS at_risk, CAST(second_orders AS BIGINT) AS second_orders,
       1 - (SELECT PRODUCT(1 - e.second_orders::DOUBLE / e.at_risk::DOUBLE) FROM risk e WHERE e.day <= risk.day)
           AS repurchase_share
FROM risk"""
)

CRAMERS_V_SCHEMA = StructType([StructField("cramers_v", DoubleType(), True)])


def _first_scores(data: OrderData) -> DataFrame:
    reviews = data.rows("reviews", ["review_id", "order_id", "review_score"])
    return retention.first_review_score(orders.first_orders(data.delivered), reviews)


def _repeat_flags(data: OrderData) -> DataFrame:
    """Customers with a paid delivered order, and whether they have several."""
    return data.rfm_values.select("customer_unique_id", (F.col("frequency") >= 2).alias("is_repeat_customer"))


def _contingency(data: OrderData) -> DataFrame:
    joined = _first_scores(data).join(_repeat_flags(data), "customer_unique_id")
    return retention.contingency_table(joined, "first_review_score", "is_repeat_customer")


def first_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each person's first delivered order (paid or not)."""
    return orders.first_orders(OrderData(spark, data_dir).delivered)


def first_review_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounded mean review score of each person's first delivered order."""
    return _first_scores(OrderData(spark, data_dir))


def repeat_by_first_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat rate of scored customers by the review score of their first order."""
    data = OrderData(spark, data_dir)
    return retention.repeat_by_first_review(_first_scores(data), _repeat_flags(data))


def review_repeat_contingency(spark: SparkSession, data_dir: str) -> DataFrame:
    """First review score x repeat flag, empty cells included."""
    return _contingency(OrderData(spark, data_dir))


def first_review_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson chi-square test of first review score against repeat buying."""
    result, _ = stats.chi_square_test(
        _contingency(OrderData(spark, data_dir)), "first_review_score", "is_repeat_customer"
    )
    return result


def first_review_cramers_v(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cramér's V (no bias correction) of first review score against repeat buying."""
    _, stat = stats.chi_square_test(
        _contingency(OrderData(spark, data_dir)), "first_review_score", "is_repeat_customer"
    )
    return spark.createDataFrame([(stats.cramers_v(stat),)], CRAMERS_V_SCHEMA)


def cohort_repeat_rate(spark: SparkSession, data_dir: str, min_clients: int = 100) -> DataFrame:
    """Repeat rate by quarter of first delivered purchase, cohorts of 100+ customers."""
    return retention.cohort_repeat_rate(OrderData(spark, data_dir).delivered, min_clients)


def repeat_within_90_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of fully observed customers ordering again within 90 days, by cohort."""
    return retention.repeat_within_days(OrderData(spark, data_dir).delivered, 90)


def scored_as_of(data: OrderData, months: int):
    """RFM result on the orders up to the last delivered day minus ``months``."""
    end = data.delivered.agg(F.max(F.to_date("order_purchase_timestamp")).alias("a")).first()["a"]
    as_of = _add_months(end, -months) if end is not None else None
    day = F.to_date("order_purchase_timestamp")
    delivered_before = data.delivered.where(day <= F.lit(as_of))
    values = scoring.rfm_values(delivered_before, data.order_values, anchor=F.lit(as_of))
    return scoring.rfm_customer_segments(values), as_of


def six_month_retention(spark: SparkSession, data_dir: str, months: int = 6) -> DataFrame:
    """Share of each segment, scored six months before the data's end, that came back.

    Customers are scored on the orders up to the as-of date (the last
    delivered purchase date minus ``months``), with recency measured from
    that date; a customer is retained when they place a delivered order
    after it. The Champions row is the follow-up measure for protecting the
    most valuable customers; the other segments give the comparison.
    """
    data = OrderData(spark, data_dir)
    before, as_of = scored_as_of(data, months)
    delivered_after = data.delivered.where(F.to_date("order_purchase_timestamp") > F.lit(as_of))
    return retention.segment_retention(before, delivered_after, as_of)


def segment_transitions(spark: SparkSession, data_dir: str, months: int = 6) -> DataFrame:
    """How customers moved between segments from ``months`` before the data's end to its end."""
    data = OrderData(spark, data_dir)
    before, _ = scored_as_of(data, months)
    return retention.segment_transitions(before, data.rfm)


def category_repeat_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat-purchase rate by the category of each person's first delivered order."""
    data = OrderData(spark, data_dir)
    items = data.rows("order_items", ["order_id", "order_item_id", "product_id"])
    return retention.category_repeat_rate(data.delivered, items, data.clean_products)


def repurchase_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of customers who have reordered by each day, corrected for shorter observation."""
    return retention.repurchase_curve(OrderData(spark, data_dir).delivered)


INTERVALS_SCHEMA = "first_review_score int, nb_clients long, repeat_rate double, low double, high double"


def repeat_rate_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat rate by first review score with 95 % bootstrap confidence bounds."""
    data = OrderData(spark, data_dir)
    joined = _first_scores(data).join(_repeat_flags(data), "customer_unique_id")
    counts = joined.groupBy("first_review_score").agg(
        F.count_if("is_repeat_customer").alias("repeat"), F.count_if(~F.col("is_repeat_customer")).alias("once")
    )
    by_score = {row["first_review_score"]: (row["repeat"], row["once"]) for row in counts.collect()}  # a row per score
    bounds = stats.resampled_rates(by_score)
    rows = [(score, a + b, 100.0 * a / (a + b), *bounds[score]) for score, (a, b) in sorted(by_score.items())]
    return spark.createDataFrame(rows, INTERVALS_SCHEMA)
