"""End-to-end reports as long tables, and the k-means comparison.

A report is one DataFrame of (section, item, metric, value): every section
is a small aggregate computed by the operators above, unpivoted so that
sections with different columns stack into one table that a BI tool or a
notebook can filter. All sections of a report share one set of table reads
and one persisted set of customer scores.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import (
    clustering,
    delivery,
    orders,
    profiling,
    retention,
    segments,
    stats,
)
from orderlens.operators.quality import rfm_checks
from orderlens.plans.context import OrderData
from orderlens.plans.profiling import KEY_COLUMNS, stored_order_values
from orderlens.plans.quality import deduplicated_tables
from orderlens.plans.segments import MONETARY_EDGES, order_item_rows
from orderlens.schemas import RAW_TABLES


def as_long(df: DataFrame, section: str, items: Sequence[str], metrics: Sequence[str]) -> DataFrame:
    """Unpivot ``metrics`` of a small result into (section, item, metric, value double)."""
    item = F.concat_ws(" | ", *[F.coalesce(F.col(c).cast("string"), F.lit("NULL")) for c in items]) if items else F.lit("")
    cols = [F.col(m).cast("double").alias(m) for m in metrics]
    wide = df.select(item.alias("item"), *cols)
    return wide.unpivot(["item"], list(metrics), "metric", "value").select(
        F.lit(section).alias("section"), "item", "metric", "value"
    )


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def raw_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of the raw tables before cleaning.

    Sections: sizes and duplicates, missing values, missing delivery dates
    by status, key cardinality, monthly orders, status shares, delivered
    order values (summary and outliers), zero payments, and repeat buying.
    """
    data = OrderData(spark, data_dir)
    raw = {name: data.table(name) for name in RAW_TABLES}
    values = stored_order_values(data)
    per_person = data.delivered.groupBy("customer_unique_id").agg(F.count_distinct("order_id").alias("n"))
    keys = [(t, c, data.table(t)) for t, c in KEY_COLUMNS]
    parts = [
        as_long(profiling.table_overview(raw), "tables", ["table_name"], ["rows", "columns", "pct_missing_cells", "duplicate_rows"]),
        as_long(profiling.missing_values(raw), "missing_values", ["table_name", "column_name"], ["nb_manquants", "pct_manquants"]),
        as_long(
            profiling.missingness_by_group(data.table("order_headers"), "order_status", "order_delivered_customer_date"),
            "missing_delivery_by_status",
            ["order_status"],
            ["n_missing", "n_present"],
        ),
        as_long(profiling.key_cardinality(keys), "keys", ["table_name", "column_name"], ["n_distinct", "n_surplus"]),
        as_long(
            profiling.monthly_counts(data.table("order_headers"), "order_purchase_timestamp"),
            "monthly_orders",
            ["month"],
            ["n_orders"],
        ),
        as_long(profiling.value_share(data.table("order_headers"), "order_status"), "statuses", ["order_status"], ["n_orders", "pct"]),
        as_long(
            profiling.value_summary(values, "order_value"),
            "order_values",
            [],
            ["n", "mean", "std", "min", "p50", "p90", "p99", "max"],
        ),
        as_long(profiling.iqr_outliers(values, "order_value"), "order_value_outliers", [], ["q1", "q3", "upper_fence", "share_above"]),
        as_long(profiling.zero_count(data.table("payments"), "payment_value"), "zero_payments", [], ["zero_rows"]),
        as_long(segments.capped_count_share(per_person, "n"), "orders_per_customer", ["bucket"], ["customers", "pct"]),
    ]
    return _union(parts)


def rfm_analysis_report(spark: SparkSession, data_dir: str, min_cohort_clients: int = 100) -> DataFrame:
    """The scoring analysis end to end.

    Sections: score checks, score balance, frequency shares, recency and
    monetary histograms, segment weights and profile, the R x M grid, cohort repeat rates, the first-review test
    (chi-square, p-value, Cramér's V), reviews by delivery delay, the late
    share, top states and the category mix.
    """
    data = OrderData(spark, data_dir)
    rfm = data.rfm
    reviews = deduplicated_tables(data)["reviews"]
    first = retention.first_review_score(orders.first_orders(data.delivered), reviews)
    joined = first.join(rfm.select("customer_unique_id", "is_repeat_customer"), "customer_unique_id")
    table = retention.contingency_table(joined, "first_review_score", "is_repeat_customer")
    chi, stat = stats.chi_square_test(table, "first_review_score", "is_repeat_customer")
    chi = chi.withColumn("cramers_v", F.lit(stats.cramers_v(stat)).cast("double"))
    delays = delivery.delivery_delay(data.table("order_headers"), reviews)
    analysis = segments.segment_category_analysis(rfm, data.delivered, order_item_rows(data), data.clean_products)
    checks = rfm_checks(rfm, data.table("order_headers"), data.table("payments"))
    parts = [
        as_long(checks.withColumn("passed", F.col("passed").cast("int")), "checks", ["check"], ["value", "passed"]),
        as_long(segments.score_balance(rfm), "score_balance", ["score"], ["r_pct", "m_pct"]),
        as_long(segments.capped_count_share(rfm, "frequency"), "frequency", ["bucket"], ["customers", "pct"]),
        as_long(segments.histogram_linear(rfm.select("recency"), "recency", 40), "recency", ["bin"], ["lo", "hi", "n"]),
        as_long(segments.histogram_on_edges(rfm, "monetary", MONETARY_EDGES), "monetary", ["bin"], ["lo", "hi", "n"]),
        as_long(
            segments.segment_profile(rfm),
            "segment_profile",
            ["segment_order", "segment"],
            [
                "nb_clients",
                "recence_mediane",
                "montant_moyen",
                "montant_median",
                "taux_reachat",
                "revenu",
                "pct_clients",
                "pct_revenu",
            ],
        ),
        as_long(
            segments.segment_weights(rfm),
            "segments",
            ["segment"],
            ["nb_clients", "pct_clients", "montant_moyen", "revenu_total_segment", "pct_revenu", "pct_clients_fideles"],
        ),
        as_long(segments.rfm_grid(rfm), "grid", ["r_score", "m_score", "segment"], ["clients", "revenue", "pct_revenue"]),
        as_long(retention.cohort_repeat_rate(data.delivered, min_cohort_clients), "cohorts", ["cohort_label"], ["clients", "taux_reachat"]),
        as_long(chi, "first_review_test", [], ["chi2", "dof", "p_value", "n", "cramers_v"]),
        as_long(
            delivery.reviews_by_delivery(delays),
            "reviews_by_delivery",
            ["delivery_order", "delivery"],
            ["commandes", "note_moyenne", "pct_avis_negatifs"],
        ),
        as_long(delivery.late_delivery_share(delays), "late_delivery", [], ["rows", "late_rows", "pct_late"]),
        as_long(
            segments.state_revenue_share(segments.segment_geography(rfm)),
            "top_states",
            ["state_rank", "customer_state"],
            ["nb_clients", "revenu_total", "pct_revenu", "revenu_par_client"],
        ),
        as_long(
            segments.category_mix(analysis),
            "category_mix",
            ["category_rank", "category"],
            ["total_pct", "champions_pct", "at_risk_pct", "new_customers_pct", "lost_pct"],
        ),
    ]
    return _union(parts)


def customer_kmeans_clusters(spark: SparkSession, data_dir: str, k: int = 6) -> DataFrame:
    """k-means cluster of every scored customer next to their rule-based segment."""
    return clustering.kmeans_clusters(OrderData(spark, data_dir).rfm, k=k)


def cluster_segment_crosstab(spark: SparkSession, data_dir: str, k: int = 6) -> DataFrame:
    """Customers per (k-means cluster, rule-based segment) pair.

    Shows how far the data-driven grouping agrees with the segment rules:
    a cluster that maps onto one segment confirms the rule, a cluster spread
    over several segments shows where the rules cut through a natural group.
    """
    assigned = clustering.kmeans_clusters(OrderData(spark, data_dir).rfm, k=k)
    return clustering.cluster_segment_crosstab(assigned)
