"""Segment analytics jobs over the scored customers, with reference SQL.

The ``*_SQL`` constants restate each result in DuckDB SQL over the raw tables
(registered as views under their names); tests compare the jobs with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import segments
from orderlens.operators.orders import paid_delivered_orders
from orderlens.plans.context import OrderData
from orderlens.plans.scoring import RFM_SEGMENTS_CTE


def round_sql(a: str, b: str, scale: int, factor: int = 1) -> str:
    """DuckDB: round(factor * a / b, scale) half away from zero on exact integers."""
    num = f"CAST(({a}) * 100 AS HUGEINT)"
    den = f"CAST(({b}) * 100 AS HUGEINT)"
    return (
        f"(CASE WHEN ({b}) = 0 THEN NULL ELSE "
        f"((2 * {factor} * {10**scale} * {num} + {den}) // (2 * {den})) / {10**scale} END)"
    )


# Cleaned products with their English category (DuckDB).
CLEAN_PRODUCTS_CTE = """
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
    SELECT p.product_id, COALESCE(p.product_category_name, 'unknown') AS product_category_name,
           l.english AS product_category_name_english
    FROM (SELECT DISTINCT * FROM products) p
    LEFT JOIN lookup l ON l.name = COALESCE(p.product_category_name, 'unknown')
)"""

SEGMENT_ORDERS_CTE = (
    RFM_SEGMENTS_CTE
    + ",\n"
    + CLEAN_PRODUCTS_CTE
    + """,
so AS (SELECT d.order_id, d.customer_unique_id, r.segment FROM d JOIN rfm r USING (customer_unique_id)),
items AS (SELECT DISTINCT * FROM order_items),
seg_cat AS (
    SELECT so.segment, cp.product_category_name_english AS category,
           CAST(COUNT(DISTINCT i.order_id) AS BIGINT) AS nb_commandes,
           CAST(SUM(i.price) AS DECIMAL(20,2)) AS revenu_categorie
    FROM so JOIN items i USING (order_id) JOIN cp USING (product_id)
    GROUP BY ALL
),
geo AS (
    SELECT segment, customer_state, CAST(COUNT(*) AS BIGINT) AS nb_clients,
           CAST(SUM(monetary) AS DECIMAL(20,2)) AS revenu_total
    FROM rfm GROUP BY ALL
)"""
)

SEGMENT_CATEGORY_ANALYSIS_SQL = "WITH " + SEGMENT_ORDERS_CTE + "\nSELECT * FROM seg_cat"

SEGMENT_SATISFACTION_SQL = (
    "WITH "
    + SEGMENT_ORDERS_CTE
    + f""",
rv AS (SELECT DISTINCT * FROM reviews),
agg AS (
    SELECT so.segment, SUM(rv.review_score) AS s, COUNT(*) AS c,
           COUNT(*) FILTER (WHERE rv.review_score <= 2) AS neg
    FROM so JOIN rv USING (order_id) GROUP BY ALL
)
SELECT segment, CAST({round_sql('s', 'c', 2)} AS DECIMAL(10,2)) AS note_moyenne,
       CAST(c AS BIGINT) AS nb_avis,
       CAST({round_sql('neg', 'c', 1, 100)} AS DECIMAL(10,1)) AS pct_avis_negatifs
FROM agg"""
)

SEGMENT_GEOGRAPHY_SQL = "WITH " + SEGMENT_ORDERS_CTE + "\nSELECT * FROM geo"

SEGMENT_WEIGHTS_SQL = (
    "WITH "
    + RFM_SEGMENTS_CTE
    + f""",
agg AS (
    SELECT segment, COUNT(*) AS nb, SUM(monetary) AS rev,
           COUNT(*) FILTER (WHERE is_repeat_customer) AS rep
    FROM rfm GROUP BY segment
),
tot AS (SELECT *, SUM(nb) OVER () AS all_nb, SUM(rev) OVER () AS all_rev FROM agg)
SELECT segment, CAST(nb AS BIGINT) AS nb_clients,
       CAST({round_sql('nb', 'all_nb', 1, 100)} AS DECIMAL(10,1)) AS pct_clients,
       CAST({round_sql('rev', 'nb', 2)} AS DECIMAL(20,2)) AS montant_moyen,
       CAST(rev AS DECIMAL(20,2)) AS revenu_total_segment,
       CAST({round_sql('rev', 'all_rev', 1, 100)} AS DECIMAL(10,1)) AS pct_revenu,
       CAST({round_sql('rep', 'nb', 1, 100)} AS DECIMAL(10,1)) AS pct_clients_fideles,
       CAST(row_number() OVER (ORDER BY rev DESC, segment ASC) AS INTEGER) AS revenue_rank
FROM tot"""
)

SEGMENT_PROFILE_SQL = (
    "WITH "
    + RFM_SEGMENTS_CTE
    + """,
names AS (
    SELECT * FROM (VALUES (1, 'Champions'), (2, 'Potential Loyalists'), (3, 'At Risk'),
                          (4, 'Need Attention'), (5, 'New Customers'), (6, 'Lost')) t(segment_order, segment)
),
agg AS (
    SELECT segment, COUNT(*) AS nb, median(recency::DOUBLE) AS med_r,
           SUM(monetary) AS rev, median(monetary::DOUBLE) AS med_m,
           COUNT(*) FILTER (WHERE is_repeat_customer) AS rep
    FROM rfm GROUP BY segment
),
tot AS (SELECT *, SUM(nb) OVER () AS all_nb, SUM(rev) OVER () AS all_rev FROM agg)
SELECT n.segment_order, n.segment, CAST(t.nb AS BIGINT) AS nb_clients, t.med_r AS recence_mediane,
       t.rev::DOUBLE / t.nb::DOUBLE AS montant_moyen, t.med_m AS montant_median,
       100.0::DOUBLE * t.rep::DOUBLE / t.nb::DOUBLE AS taux_reachat,
       CAST(t.rev AS DECIMAL(20,2)) AS revenu,
       100.0::DOUBLE * t.nb::DOUBLE / t.all_nb::DOUBLE AS pct_clients,
       CASE WHEN t.all_rev = 0 THEN NULL
            ELSE 100.0::DOUBLE * t.rev::DOUBLE / t.all_rev::DOUBLE END AS pct_revenu
FROM names n LEFT JOIN tot t USING (segment)"""
)

RFM_GRID_SQL = (
    "WITH "
    + RFM_SEGMENTS_CTE
    + """,
agg AS (
    SELECT r_score, m_score, COUNT(*) AS clients, SUM(monetary) AS revenue, MIN(segment) AS segment
    FROM rfm GROUP BY ALL
)
SELECT r_score, m_score, CAST(clients AS BIGINT) AS clients, CAST(revenue AS DECIMAL(20,2)) AS revenue,
       segment,
       CASE WHEN SUM(revenue) OVER () = 0 THEN NULL
            ELSE 100.0::DOUBLE * revenue::DOUBLE / (SUM(revenue) OVER ())::DOUBLE END AS pct_revenue
FROM agg"""
)

SCORE_BALANCE_SQL = (
    "WITH "
    + RFM_SEGMENTS_CTE
    + """,
sc AS (SELECT r_score AS score FROM rfm UNION SELECT m_score FROM rfm),
n AS (SELECT COUNT(*) AS n FROM rfm)
SELECT CAST(sc.score AS INTEGER) AS score,
       CASE WHEN r.c IS NULL THEN NULL ELSE 100.0::DOUBLE * r.c::DOUBLE / n.n::DOUBLE END AS r_pct,
       CASE WHEN m.c IS NULL THEN NULL ELSE 100.0::DOUBLE * m.c::DOUBLE / n.n::DOUBLE END AS m_pct
FROM sc CROSS JOIN n
LEFT JOIN (SELECT r_score AS score, COUNT(*) AS c FROM rfm GROUP BY 1) r USING (score)
LEFT JOIN (SELECT m_score AS score, COUNT(*) AS c FROM rfm GROUP BY 1) m USING (score)"""
)

RFM_TOTALS_SQL = (
    "WITH "
    + RFM_SEGMENTS_CTE
    + "\nSELECT CAST(COUNT(*) AS BIGINT) AS nb_clients, CAST(SUM(monetary) AS DECIMAL(20,2)) AS revenue FROM rfm"
)

TOP_STATES_SQL = (
    "WITH "
    + SEGMENT_ORDERS_CTE
    + f""",
st AS (
    SELECT customer_state, SUM(nb_clients) AS nb, SUM(revenu_total) AS rev FROM geo GROUP BY customer_state
)
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY rev DESC, customer_state ASC NULLS LAST) AS INTEGER) AS state_rank,
           customer_state, CAST(nb AS BIGINT) AS nb_clients, CAST(rev AS DECIMAL(20,2)) AS revenu_total,
           CAST({round_sql('rev', 'nb', 2)} AS DECIMAL(20,2)) AS revenu_par_client
    FROM st)
WHERE state_rank <= 10"""
)

STATE_REVENUE_SHARE_SQL = (
    "WITH "
    + SEGMENT_ORDERS_CTE
    + """,
st AS (
    SELECT customer_state, SUM(nb_clients) AS nb, SUM(revenu_total) AS rev
    FROM geo WHERE customer_state IS NOT NULL GROUP BY customer_state
)
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY rev DESC, customer_state ASC) AS INTEGER) AS state_rank,
           customer_state, CAST(nb AS BIGINT) AS nb_clients, CAST(rev AS DECIMAL(20,2)) AS revenu_total,
           CASE WHEN SUM(rev) OVER () = 0 THEN NULL
                ELSE 100.0::DOUBLE * rev::DOUBLE / (SUM(rev) OVER ())::DOUBLE END AS pct_revenu,
           rev::DOUBLE / nb::DOUBLE AS revenu_par_client
    FROM st)
WHERE state_rank <= 10"""
)


def _mix_share(seg: str) -> str:
    rev = f"COALESCE(SUM(revenu_categorie) FILTER (WHERE segment = '{seg}'), 0)"
    total = f"(SELECT SUM(revenu_categorie) FROM seg_cat WHERE segment = '{seg}' AND category IS NOT NULL)"
    return (
        f"COALESCE(CASE WHEN {total} IS NULL OR {total} = 0 THEN NULL "
        f"ELSE 100.0::DOUBLE * ({rev})::DOUBLE / ({total})::DOUBLE END, 0.0)"
    )


CATEGORY_MIX_SQL = (
    "WITH "
    + SEGMENT_ORDERS_CTE
    + f""",
per_cat AS (
    SELECT category,
           100.0::DOUBLE * SUM(revenu_categorie)::DOUBLE
               / (SELECT SUM(revenu_categorie) FROM seg_cat)::DOUBLE AS total_pct,
           {_mix_share('Champions')} AS champions_pct,
           {_mix_share('At Risk')} AS at_risk_pct,
           {_mix_share('New Customers')} AS new_customers_pct,
           {_mix_share('Lost')} AS lost_pct
    FROM seg_cat WHERE category IS NOT NULL GROUP BY category
)
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY total_pct DESC, category ASC) AS INTEGER) AS category_rank,
           category, total_pct, champions_pct, at_risk_pct, new_customers_pct, lost_pct
    FROM per_cat)
WHERE category_rank <= 10"""
)

AT_RISK_CATEGORY_TARGETS_SQL = (
    "WITH "
    + SEGMENT_ORDERS_CTE
    + """
SELECT so.customer_unique_id, cp.product_category_name_english AS category,
       CAST(COUNT(*) AS BIGINT) AS items, CAST(SUM(i.price) AS DECIMAL(20,2)) AS revenue
FROM so JOIN items i USING (order_id) JOIN cp USING (product_id)
WHERE so.segment = 'At Risk'
GROUP BY ALL"""
)

SECOND_ORDER_CANDIDATES_SQL = (
    "WITH "
    + RFM_SEGMENTS_CTE
    + """
SELECT customer_unique_id, segment, recency, monetary, customer_state FROM rfm
WHERE segment IN ('New Customers', 'Potential Loyalists') AND frequency = 1
  AND recency BETWEEN 30 AND 60"""
)

FREQUENCY_DISTRIBUTION_SQL = (
    "WITH "
    + RFM_SEGMENTS_CTE
    + f""",
agg AS (SELECT frequency, COUNT(*) AS nb FROM rfm GROUP BY frequency),
tot AS (SELECT *, SUM(nb) OVER () AS all_nb FROM agg)
SELECT frequency, CAST(nb AS BIGINT) AS nb_clients,
       CAST({round_sql('nb', 'all_nb', 2, 100)} AS DECIMAL(10,2)) AS pct_clients
FROM tot"""
)


def _bucket_share_sql(source: str, column: str) -> str:
    return f"""
b AS (SELECT CAST(LEAST({column}, 4) AS INTEGER) AS bucket_order FROM {source}),
agg AS (SELECT bucket_order, COUNT(*) AS c FROM b GROUP BY bucket_order)
SELECT bucket_order, CASE WHEN bucket_order >= 4 THEN '4+' ELSE CAST(bucket_order AS VARCHAR) END AS bucket,
       CAST(c AS BIGINT) AS customers, 100.0::DOUBLE * c::DOUBLE / (SUM(c) OVER ())::DOUBLE AS pct
FROM agg"""


RFM_FREQUENCY_SHARE_SQL = "WITH " + RFM_SEGMENTS_CTE + "," + _bucket_share_sql("rfm", "frequency")

ORDERS_PER_CUSTOMER_SHARE_SQL = (
    "WITH "
    + RFM_SEGMENTS_CTE
    + """,
orders_per_person AS (SELECT customer_unique_id, COUNT(DISTINCT order_id) AS n FROM d GROUP BY 1),"""
    + _bucket_share_sql("orders_per_person", "n")
)

MONETARY_EDGES = segments.geometric_edges(9.0, 14000.0, 49)
ORDER_VALUE_EDGES = [10 * 1.12**i for i in range(65)]


def _edges_sql(edges: list[float]) -> str:
    return ", ".join(f"({i}, {repr(float(edges[i - 1]))}, {repr(float(edges[i]))})" for i in range(1, len(edges)))


def histogram_sql(values_cte: str, column: str, edges: list[float]) -> str:
    last = len(edges) - 1
    return f""",
bins AS (SELECT * FROM (VALUES {_edges_sql(edges)}) t(bin, lo, hi)),
vals AS (SELECT {column}::DOUBLE AS x FROM {values_cte}),
hits AS (
    SELECT b.bin, COUNT(*) AS n FROM vals JOIN bins b
      ON vals.x >= b.lo AND (vals.x < b.hi OR (b.bin = {last} AND vals.x = b.hi))
    GROUP BY b.bin
)
SELECT CAST(bins.bin AS INTEGER) AS bin, bins.lo, bins.hi, CAST(COALESCE(hits.n, 0) AS BIGINT) AS n
FROM bins LEFT JOIN hits USING (bin)"""


MONETARY_HISTOGRAM_SQL = "WITH " + RFM_SEGMENTS_CTE + histogram_sql("rfm", "monetary", MONETARY_EDGES)

RECENCY_HISTOGRAM_SQL = (
    "WITH "
    + RFM_SEGMENTS_CTE
    + """,
mm AS (SELECT MIN(recency) AS lo, MAX(recency) AS hi FROM rfm),
bins AS (
    SELECT i AS bin,
           CASE WHEN hi > lo THEN lo + (i - 1) * (hi - lo) / 40.0 ELSE lo - 0.5 + (i - 1) / 40.0 END AS lo,
           CASE WHEN hi > lo THEN lo + i * (hi - lo) / 40.0 ELSE lo - 0.5 + i / 40.0 END AS hi
    FROM mm, range(1, 41) t(i)
),
hits AS (
    SELECT CASE WHEN mm.hi > mm.lo THEN LEAST((40 * (recency - mm.lo)) // (mm.hi - mm.lo) + 1, 40)
                ELSE 21 END AS bin, COUNT(*) AS n
    FROM rfm, mm GROUP BY 1
)
SELECT CAST(bins.bin AS INTEGER) AS bin, bins.lo::DOUBLE AS lo, bins.hi::DOUBLE AS hi,
       CAST(COALESCE(hits.n, 0) AS BIGINT) AS n
FROM bins LEFT JOIN hits USING (bin)"""
)


GOODS_CTE = (
    SEGMENT_ORDERS_CTE
    + """,
goods AS (
    SELECT p.customer_unique_id, SUM(i.price) AS goods, SUM(i.freight_value) AS freight
    FROM p JOIN items i USING (order_id) GROUP BY 1
),
both_values AS (
    SELECT rfm.*, COALESCE(g.goods, 0) AS goods, COALESCE(g.freight, 0) AS freight FROM rfm LEFT JOIN goods g USING (customer_unique_id)
),
goods_scores AS (
    SELECT *, CAST((5 * COUNT(*) OVER (ORDER BY goods RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
                    + COUNT(*) OVER () - 1) // COUNT(*) OVER () AS INTEGER) AS g_score
    FROM both_values
)"""
)

FREIGHT_BIAS_BY_STATE_SQL = (
    "WITH "
    + GOODS_CTE
    + """
SELECT customer_state, CAST(COUNT(*) AS BIGINT) AS customers, SUM(monetary)::DOUBLE / COUNT(*) AS paid_per_customer,
       SUM(goods)::DOUBLE / COUNT(*) AS goods_per_customer,
       100 * SUM(freight)::DOUBLE / NULLIF(SUM(goods) + SUM(freight), 0)::DOUBLE AS pct_freight,
       CAST(COUNT(*) FILTER (WHERE segment <> CASE
             WHEN r_score >= 4 AND g_score >= 4 THEN 'Champions'
             WHEN r_score >= 3 AND g_score >= 3 THEN 'Potential Loyalists'
             WHEN r_score >= 4 AND g_score <= 2 THEN 'New Customers'
             WHEN r_score <= 2 AND g_score >= 4 THEN 'At Risk'
             WHEN r_score <= 2 AND g_score <= 2 THEN 'Lost'
             ELSE 'Need Attention' END) AS BIGINT) AS segment_changes
FROM goods_scores GROUP BY customer_state"""
)

DASHBOARD_TOTALS_SQL = (
    "WITH "
    + SEGMENT_ORDERS_CTE
    + """,
sold AS (
    SELECT r.segment, r.customer_state, cp.product_category_name_english AS category,
           date_trunc('month', d.order_purchase_timestamp)::DATE AS month, d.order_id, d.customer_unique_id, i.price
    FROM d JOIN rfm r USING (customer_unique_id) JOIN items i USING (order_id) JOIN cp USING (product_id)
),
reviewed AS (
    SELECT order_id, COUNT(*) AS reviews, COUNT(*) FILTER (WHERE review_score <= 2) AS negative
    FROM (SELECT DISTINCT * FROM reviews) GROUP BY 1
),
per_order AS (
    SELECT concat_ws(',', CASE WHEN GROUPING(segment) = 0 THEN 'segment' END,
                     CASE WHEN GROUPING(customer_state) = 0 THEN 'customer_state' END,
                     CASE WHEN GROUPING(category) = 0 THEN 'category' END,
                     CASE WHEN GROUPING(month) = 0 THEN 'month' END) AS breakdown,
           segment, customer_state, category, month, order_id, ANY_VALUE(customer_unique_id) AS person, SUM(price) AS price
    FROM sold GROUP BY CUBE (segment, customer_state, category, month), order_id
)
SELECT breakdown, segment, customer_state, category, month, CAST(COUNT(DISTINCT person) AS BIGINT) AS customers,
       CAST(COUNT(*) AS BIGINT) AS orders, CAST(SUM(price) AS DECIMAL(20,2)) AS revenue,
       CAST(COALESCE(SUM(s.reviews), 0) AS BIGINT) AS reviews, CAST(COALESCE(SUM(s.negative), 0) AS BIGINT) AS negative_reviews
FROM per_order LEFT JOIN reviewed s USING (order_id)
GROUP BY breakdown, segment, customer_state, category, month"""
)


def _data(spark: SparkSession, data_dir: str) -> OrderData:
    return OrderData(spark, data_dir)


def order_item_rows(data: OrderData) -> DataFrame:
    return data.rows("order_items", ["order_id", "order_item_id", "product_id", "price"])


def segment_category_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered orders and item revenue by segment and English category.

    Also registered as the temporary view ``segment_category_analysis``.
    """
    data = _data(spark, data_dir)
    out = segments.segment_category_analysis(data.rfm, data.delivered, order_item_rows(data), data.clean_products)
    out.createOrReplaceTempView("segment_category_analysis")
    return out


def segment_satisfaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review scores of delivered orders by segment (view ``segment_satisfaction``)."""
    data = _data(spark, data_dir)
    reviews = data.rows("reviews", ["review_id", "order_id", "review_score"])
    out = segments.segment_satisfaction(data.rfm, data.delivered, reviews)
    out.createOrReplaceTempView("segment_satisfaction")
    return out


def segment_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and revenue by segment and state (view ``segment_geography``)."""
    out = segments.segment_geography(_data(spark, data_dir).rfm)
    out.createOrReplaceTempView("segment_geography")
    return out


def segment_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, value, shares and repeat buyers of each segment."""
    return segments.segment_weights(_data(spark, data_dir).rfm)


def segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six segments in fixed order with exact medians and unrounded shares."""
    return segments.segment_profile(_data(spark, data_dir).rfm)


def rfm_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, revenue and segment for each recency-by-monetary score cell."""
    return segments.rfm_grid(_data(spark, data_dir).rfm)


def score_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of customers at each recency and monetary score."""
    return segments.score_balance(_data(spark, data_dir).rfm)


def rfm_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline number of scored customers and their total revenue."""
    return segments.rfm_totals(_data(spark, data_dir).rfm_values)


def top_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten states with the most customer revenue."""
    return segments.top_states(segments.segment_geography(_data(spark, data_dir).rfm))


def state_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-ten states with their unrounded share of all states' revenue."""
    return segments.state_revenue_share(segments.segment_geography(_data(spark, data_dir).rfm))


def category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten largest categories with their share of all revenue and of four segments."""
    data = _data(spark, data_dir)
    analysis = segments.segment_category_analysis(data.rfm, data.delivered, order_item_rows(data), data.clean_products)
    return segments.category_mix(analysis)


def at_risk_category_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories already bought by each At Risk customer."""
    data = _data(spark, data_dir)
    return segments.at_risk_category_targets(data.rfm, data.delivered, order_item_rows(data), data.clean_products)


def second_order_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-time recent New Customers and Potential Loyalists to prompt a second order."""
    return segments.second_order_candidates(_data(spark, data_dir).rfm)


def frequency_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored customers by exact number of paid delivered orders."""
    return segments.frequency_distribution(_data(spark, data_dir).rfm_values)


def rfm_frequency_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of scored customers with 1, 2, 3 and 4+ orders."""
    return segments.capped_count_share(_data(spark, data_dir).rfm_values, "frequency")


def orders_per_customer_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of people with 1, 2, 3 and 4+ distinct delivered orders, paid or not."""
    per_person = (
        _data(spark, data_dir)
        .delivered.groupBy("customer_unique_id")
        .agg(F.count_distinct("order_id").alias("n"))
    )
    return segments.capped_count_share(per_person, "n")


def monetary_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer monetary value on 49 geometric bins from 9 to 14,000."""
    return segments.histogram_on_edges(_data(spark, data_dir).rfm_values, "monetary", MONETARY_EDGES)


def recency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer recency in 40 equal-width bins from its minimum to its maximum."""
    values = _data(spark, data_dir).rfm_values
    return segments.histogram_linear(values.select("recency"), "recency", 40)


def freight_bias_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far freight inflates customer value per state, and who would change segment without it."""
    data = _data(spark, data_dir)
    items = data.rows("order_items", ["order_id", "order_item_id", "price", "freight_value"])
    return segments.freight_bias_by_state(data.rfm, paid_delivered_orders(data.delivered, data.order_values), items)


def dashboard_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, orders, revenue and reviews by segment, state, category and month, with all subtotals."""
    data = _data(spark, data_dir)
    items = data.rows("order_items", ["order_id", "order_item_id", "product_id", "price"])
    reviews = data.rows("reviews", ["review_id", "order_id", "review_score"])
    return segments.dashboard_totals(data.rfm, data.delivered, items, data.clean_products, reviews)
