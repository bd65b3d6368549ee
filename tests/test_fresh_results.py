"""Jobs in one session see files that arrive between two calls, and leave no caches."""

import pytest
from pyspark.sql import functions as F
from orderlens.plans import delivery, publishing, retention, scoring, segments
from orderlens.schemas import RAW_SCHEMAS


@pytest.fixture
def half_then_all(spark, sf0001, tmp_path):
    """A folder with every second order; calling it adds the others."""
    orders = spark.read.parquet(f"{sf0001}/order_headers.parquet")
    second_half = F.crc32(F.col("order_id").cast("binary")) % 2 == 1
    for table in RAW_SCHEMAS:
        rows = spark.read.parquet(f"{sf0001}/{table}.parquet")
        (rows.where(~second_half) if table == "order_headers" else rows).write.parquet(f"{tmp_path}/{table}.parquet")
    return str(tmp_path), lambda: orders.where(second_half).write.mode("append").parquet(f"{tmp_path}/order_headers.parquet")


@pytest.mark.parametrize("job", [scoring.rfm_customer_segments, scoring.delivered_orders, segments.segment_weights])
def test_new_files_are_seen(spark, sf0001, half_then_all, job):
    folder, add_the_rest = half_then_all
    before = sorted(map(str, job(spark, folder).collect()))
    add_the_rest()
    after = sorted(map(str, job(spark, folder).collect()))
    assert after != before
    assert after == sorted(map(str, job(spark, sf0001).collect()))


def test_jobs_leave_no_cached_tables(spark, sf0001):
    context = spark.sparkContext._jsc
    spark.catalog.clearCache()
    before = set(context.getPersistentRDDs())
    for job in (
        scoring.rfm_customer_segments,
        segments.segment_category_analysis,
        retention.first_review_chi_square,
        delivery.reviews_by_delivery,
        publishing.export_clean_csv,
        publishing.export_views_csv,
    ):
        job(spark, sf0001).collect()
        assert set(context.getPersistentRDDs()) <= before, job.__name__
