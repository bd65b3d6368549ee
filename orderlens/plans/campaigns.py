"""Marketing jobs: whom to address, with which categories, and who stays out for comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import campaigns
from orderlens.plans.context import OrderData
from orderlens.plans.scoring import RFM_SEGMENTS_CTE
from orderlens.plans.segments import CLEAN_PRODUCTS_CTE
from orderlens.session import checkpointed

CAMPAIGN_TEST_GROUPS_SQL = (
    "WITH "
    + RFM_SEGMENTS_CTE
    + """,
levers AS (
    SELECT customer_unique_id, segment,
           CASE WHEN segment IN ('New Customers', 'Potential Loyalists') AND frequency = 1
                     AND recency BETWEEN 30 AND 60 THEN 'second_order'
                WHEN segment = 'At Risk' THEN 'reactivation'
                WHEN segment = 'Champions' THEN 'retention' END AS lever
    FROM rfm
)
SELECT customer_unique_id, lever, segment,
       CASE WHEN md5(customer_unique_id) < '8' THEN 'treatment' ELSE 'control' END AS test_group
FROM levers WHERE lever IS NOT NULL"""
)

CROSS_SELL_RECOMMENDATIONS_SQL = (
    "WITH "
    + RFM_SEGMENTS_CTE
    + ",\n"
    + CLEAN_PRODUCTS_CTE
    + """,
bought AS (
    SELECT DISTINCT d.customer_unique_id, cp.product_category_name_english AS category
    FROM d JOIN order_items i USING (order_id) JOIN cp USING (product_id)
    WHERE cp.product_category_name_english <> 'unknown'
),
n AS (SELECT category, COUNT(*) AS people FROM bought GROUP BY 1),
overlap AS (
    SELECT a.category, b.category AS other,
           COUNT(*)::DOUBLE / (ANY_VALUE(na.people) + ANY_VALUE(nb.people) - COUNT(*))::DOUBLE AS overlap
    FROM bought a JOIN bought b ON a.customer_unique_id = b.customer_unique_id AND a.category <> b.category
    JOIN n na ON na.category = a.category JOIN n nb ON nb.category = b.category
    GROUP BY 1, 2
),
candidates AS (
    SELECT b.customer_unique_id, o.other AS category, MAX(o.overlap) AS overlap
    FROM rfm JOIN bought b USING (customer_unique_id) JOIN overlap o ON o.category = b.category
    LEFT JOIN bought has ON has.customer_unique_id = b.customer_unique_id AND has.category = o.other
    WHERE rfm.segment = 'New Customers' AND has.category IS NULL
    GROUP BY 1, 2
),
best AS (
    SELECT *, row_number() OVER (PARTITION BY customer_unique_id ORDER BY overlap DESC, category) AS category_rank
    FROM candidates
)
SELECT customer_unique_id, CAST(category_rank AS INTEGER) AS category_rank, category, overlap
FROM best WHERE category_rank <= 3"""
)


def campaign_test_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers of the three marketing actions, split at random into treatment and control."""
    return campaigns.campaign_test_groups(OrderData(spark, data_dir).rfm)


def cross_sell_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to three categories for each New Customer, by what buyers of their categories also buy."""
    data = OrderData(spark, data_dir)
    people = checkpointed(campaigns.bought_categories(data.delivered, data.table("order_items"), data.clean_products))
    return campaigns.cross_sell(people, data.rfm.where(F.col("segment") == "New Customers"))
