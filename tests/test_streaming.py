"""Streams fed in several batches, with late and repeated rows, must end where the batch jobs end."""

from oracle import assert_same_rows
from orderlens.plans import delivery, profiling, scoring
from orderlens.sources.tables import read_table
from orderlens.streaming import monthly_orders, reviews_by_delivery, rfm_segments


def _split(spark, sf_dir, table, out_dir, parts=3, repeat_first=False):
    """Write a table as several files in arrival-order slices (the last slice repeats the first)."""
    df = read_table(spark, sf_dir, table)
    from pyspark.sql import functions as F

    keyed = df.withColumn("_slice", F.abs(F.hash(*df.columns)) % parts)
    for i in range(parts):
        keyed.where(F.col("_slice") == i).drop("_slice").coalesce(1).write.parquet(f"{out_dir}/{table}/part{i}")
    if repeat_first:
        keyed.where(F.col("_slice") == 0).drop("_slice").coalesce(1).write.parquet(f"{out_dir}/{table}/part9")
    return f"{out_dir}/{table}/*"


def test_monthly_orders_stream_matches_batch(spark, sf001, tmp_path):
    src = _split(spark, sf001, "order_headers", str(tmp_path / "src"))
    work = str(tmp_path / "work")
    q = monthly_orders.start_monthly_orders(spark, src, work, available_now=True, max_files_per_trigger=1)
    q.awaitTermination()
    got = [tuple(r) for r in monthly_orders.current_monthly_orders(spark, work).collect()]
    want = [tuple(r) for r in profiling.monthly_orders(spark, sf001).collect()]
    assert_same_rows(got, want)


def test_monthly_orders_stream_restarts_without_double_counting(spark, sf001, tmp_path):
    src = _split(spark, sf001, "order_headers", str(tmp_path / "src"))
    work = str(tmp_path / "work")
    first = monthly_orders.start_monthly_orders(spark, src, work, available_now=True, max_files_per_trigger=1)
    first.awaitTermination()
    again = monthly_orders.start_monthly_orders(spark, src, work, available_now=True, max_files_per_trigger=1)
    again.awaitTermination()
    got = [tuple(r) for r in monthly_orders.current_monthly_orders(spark, work).collect()]
    want = [tuple(r) for r in profiling.monthly_orders(spark, sf001).collect()]
    assert_same_rows(got, want)


def test_reviews_by_delivery_stream_matches_batch(spark, sf001, tmp_path):
    reviews = _split(spark, sf001, "reviews", str(tmp_path / "src"), repeat_first=True)
    orders = _split(spark, sf001, "order_headers", str(tmp_path / "src"))
    work = str(tmp_path / "work")
    q = reviews_by_delivery.start_reviews_by_delivery(spark, reviews, orders, work, available_now=True, max_files_per_trigger=1)
    q.awaitTermination()
    got = [tuple(r) for r in reviews_by_delivery.current_reviews_by_delivery(spark, work).collect()]
    want = [tuple(r) for r in delivery.reviews_by_delivery(spark, sf001).collect()]
    assert_same_rows(got, want)


def test_rfm_segments_stream_matches_batch(spark, sf001, tmp_path):
    src = str(tmp_path / "src")
    sources = {
        "order_headers": _split(spark, sf001, "order_headers", src),
        "customers": _split(spark, sf001, "customers", src, repeat_first=True),
        "payments": _split(spark, sf001, "payments", src, repeat_first=True),
    }
    work = str(tmp_path / "work")
    q = rfm_segments.start_rfm_segments(spark, sources, work, available_now=True, max_files_per_trigger=2)
    q.awaitTermination()
    got = [tuple(r) for r in rfm_segments.current_rfm_segments(spark, work).collect()]
    want = [tuple(r) for r in scoring.rfm_customer_segments(spark, sf001).collect()]
    assert_same_rows(got, want)
    assert spark.table("streaming_rfm_segments").count() == len(want)


def test_rfm_segments_stream_with_children_before_parents_and_restarts(spark, sf001, tmp_path):
    import os

    src = str(tmp_path / "src")
    for table in ("order_headers", "customers", "payments"):
        os.makedirs(f"{src}/{table}", exist_ok=True)
    sources = {t: f"{src}/{t}/*" for t in ("order_headers", "customers", "payments")}
    work = str(tmp_path / "work")

    def run():
        q = rfm_segments.start_rfm_segments(spark, sources, work, available_now=True, max_files_per_trigger=1)
        q.awaitTermination()

    # Payments arrive first, then the orders, then the customer rows (and a repeat of them).
    _split(spark, sf001, "payments", src, parts=2)
    run()
    _split(spark, sf001, "order_headers", src, parts=2)
    run()
    assert rfm_segments.current_rfm_segments(spark, work).count() == 0
    _split(spark, sf001, "customers", src, parts=2, repeat_first=True)
    run()
    got = [tuple(r) for r in rfm_segments.current_rfm_segments(spark, work).collect()]
    want = [tuple(r) for r in scoring.rfm_customer_segments(spark, sf001).collect()]
    assert_same_rows(got, want)


def test_rfm_segments_stream_only_filters_the_rows_received_before(spark, sf001, monkeypatch):
    plans = []
    original = rfm_segments.broadcast_if_small

    def recorded(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original(df)

    monkeypatch.setattr(rfm_segments, "broadcast_if_small", recorded)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # small tables would be broadcast anyway
    try:
        received = {t: read_table(spark, sf001, t) for t in rfm_segments.TABLES}
        new = {t: df.limit(2) for t, df in received.items()}
        touched = rfm_segments.touched_people(received, new)
        rows = rfm_segments.rows_of_people(received, touched)
        plans.append(rows["payments"]._jdf.queryExecution().executedPlan().toString())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert 0 < touched.count() <= 6
    joins = [plan for plan in plans if "Join" in plan]
    assert len(joins) == 5
    for plan in joins:
        assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan
        assert "HashAggregate" not in plan.split("BroadcastHashJoin", 1)[1]
