"""Jobs on tables where one key or one group of copies holds a third of all rows.

The skewed tables are made up for the test from the smallest data folder.
"""

import pytest
from pyspark.sql import functions as F

from data_folders import data_root
from oracle import assert_matches_sql
from orderlens.plans import delivery, profiling, quality, scoring, segments
from orderlens.schemas import RAW_TABLES
from orderlens.sources.tables import read_table


@pytest.fixture(scope="module")
def skewed(spark, tmp_path_factory):
    src = f"{data_root()}/sf0.001"
    out = str(tmp_path_factory.mktemp("skewed"))
    tables = {name: read_table(spark, src, name) for name in RAW_TABLES}
    # One person behind a third of all per-order customer rows.
    tables["customers"] = tables["customers"].withColumn(
        "customer_unique_id",
        F.when(F.abs(F.hash("customer_id")) % 3 == 0, F.lit("hot-person")).otherwise(F.col("customer_unique_id")),
    )
    # One seller behind a third of all items.
    tables["order_items"] = tables["order_items"].withColumn(
        "seller_id",
        F.when(F.abs(F.hash("order_id", "order_item_id")) % 3 == 0, F.lit("hot-seller")).otherwise(F.col("seller_id")),
    )
    sellers = tables["sellers"]
    tables["sellers"] = sellers.unionByName(
        sellers.limit(1).withColumn("seller_id", F.lit("hot-seller"))
    )
    # One payment row copied until the copies are a third of the table.
    payments = tables["payments"]
    n = payments.count()
    copies = (
        payments.limit(1)
        .select("*", F.explode(F.array_repeat(F.lit(0), n // 2)).alias("_copy"))
        .drop("_copy")
    )
    tables["payments"] = payments.unionByName(copies)
    for name, df in tables.items():
        df.write.parquet(f"{out}/{name}.parquet")
    return out


CASES = [
    (scoring, "rfm_customer_segments", scoring.RFM_CUSTOMER_SEGMENTS_SQL),
    (scoring, "order_values", scoring.ORDER_VALUES_SQL),
    (segments, "segment_category_analysis", segments.SEGMENT_CATEGORY_ANALYSIS_SQL),
    (segments, "segment_profile", segments.SEGMENT_PROFILE_SQL),
    (delivery, "late_delivery_by_seller", delivery.LATE_DELIVERY_BY_SELLER_SQL),
    (delivery, "seller_scorecard", delivery.SELLER_SCORECARD_SQL),
    (profiling, "order_value_summary", profiling.ORDER_VALUE_SUMMARY_SQL),
    (quality, "check_primary_keys", quality.CHECK_PRIMARY_KEYS_SQL),
]


@pytest.mark.parametrize("module,name,sql", CASES, ids=[c[1] for c in CASES])
def test_hot_keys_match_reference_sql(spark, skewed, module, name, sql):
    assert_matches_sql(getattr(module, name)(spark, skewed), sql, skewed)
