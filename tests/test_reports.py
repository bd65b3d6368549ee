from pyspark.sql import functions as F

from orderlens.plans import reports, scoring


def test_raw_profile_report_has_every_section(spark, sf0001):
    sections = {r[0] for r in reports.raw_profile_report(spark, sf0001).select("section").distinct().collect()}
    assert sections == {
        "tables", "missing_values", "missing_delivery_by_status", "keys", "monthly_orders",
        "statuses", "order_values", "order_value_outliers", "zero_payments", "orders_per_customer",
    }


def test_rfm_analysis_report_has_every_section(spark, sf0001):
    report = reports.rfm_analysis_report(spark, sf0001, min_cohort_clients=1)
    sections = {r[0] for r in report.select("section").distinct().collect()}
    assert sections == {
        "checks", "score_balance", "frequency", "segments", "grid", "cohorts", "first_review_test",
        "reviews_by_delivery", "late_delivery", "top_states", "category_mix",
        "recency", "monetary", "segment_profile",
    }
    passed = report.where((F.col("section") == "checks") & (F.col("metric") == "passed")).collect()
    assert len(passed) == 3 and all(r["value"] == 1.0 for r in passed)


def test_kmeans_assigns_every_customer_once(spark, sf0001):
    clusters = reports.customer_kmeans_clusters(spark, sf0001, k=4)
    rows = clusters.collect()
    assert len(rows) == scoring.rfm_customer_segments(spark, sf0001).count()
    assert len({r["customer_unique_id"] for r in rows}) == len(rows)
    assert {r["cluster"] for r in rows} <= {0, 1, 2, 3}


def test_cluster_segment_crosstab_counts_every_customer(spark, sf0001):
    total = reports.cluster_segment_crosstab(spark, sf0001, k=4).agg(F.sum("customers")).first()[0]
    assert total == scoring.rfm_customer_segments(spark, sf0001).count()


def _section(report, name):
    return {(r["item"], r["metric"]): r["value"] for r in report.where(F.col("section") == name).collect()}


def test_report_sections_equal_the_standalone_jobs(spark, sf0001):
    from orderlens.plans import profiling, segments

    raw = reports.raw_profile_report(spark, sf0001)
    tables = _section(raw, "tables")
    for r in profiling.table_overview(spark, sf0001).collect():
        assert tables[(r["table_name"], "rows")] == r["rows"]
        assert tables[(r["table_name"], "duplicate_rows")] == r["duplicate_rows"]
    analysis = reports.rfm_analysis_report(spark, sf0001, min_cohort_clients=1)
    weights = _section(analysis, "segments")
    for r in segments.segment_weights(spark, sf0001).collect():
        assert weights[(r["segment"], "nb_clients")] == r["nb_clients"]
        assert weights[(r["segment"], "pct_revenu")] == float(r["pct_revenu"])
    for section, job in (("recency", segments.recency_histogram), ("monetary", segments.monetary_histogram)):
        counts = {(str(r["bin"]), "n"): r["n"] for r in job(spark, sf0001).collect()}
        assert counts.items() <= _section(analysis, section).items()
    profile = _section(analysis, "segment_profile")
    for r in segments.segment_profile(spark, sf0001).collect():
        assert profile[(f"{r['segment_order']} | {r['segment']}", "recence_mediane")] == r["recence_mediane"]
