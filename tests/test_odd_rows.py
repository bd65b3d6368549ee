"""The jobs on tables with NULLs, repeated rows and repeated keys still match their SQL."""

import pytest

from data_folders import data_root
from oracle import assert_matches_sql
from orderlens.plans import delivery, profiling, quality, retention, scoring, segments

CASES = [
    (scoring, "rfm_customer_segments", scoring.RFM_CUSTOMER_SEGMENTS_SQL),
    (scoring, "check_rfm", scoring.CHECK_RFM_SQL),
    (segments, "segment_category_analysis", segments.SEGMENT_CATEGORY_ANALYSIS_SQL),
    (segments, "segment_satisfaction", segments.SEGMENT_SATISFACTION_SQL),
    (segments, "segment_profile", segments.SEGMENT_PROFILE_SQL),
    (segments, "top_states", segments.TOP_STATES_SQL),
    (retention, "repeat_by_first_review", retention.REPEAT_BY_FIRST_REVIEW_SQL),
    (retention, "first_review_chi_square", retention.FIRST_REVIEW_CHI_SQUARE_SQL),
    (delivery, "delivery_delay", delivery.DELIVERY_DELAY_SQL),
    (delivery, "late_delivery_by_seller", delivery.LATE_DELIVERY_BY_SELLER_SQL),
    (profiling, "table_overview", profiling.TABLE_OVERVIEW_SQL),
    (profiling, "key_cardinality", profiling.KEY_CARDINALITY_SQL),
    (profiling, "order_value_summary", profiling.ORDER_VALUE_SUMMARY_SQL),
    (quality, "clean_products", quality.CLEAN_PRODUCTS_SQL),
    (quality, "check_primary_keys", quality.CHECK_PRIMARY_KEYS_SQL),
    (quality, "check_foreign_keys", quality.CHECK_FOREIGN_KEYS_SQL),
    (quality, "refresh_checks", quality.REFRESH_CLEAN_TABLES_SQL),
    (quality, "check_not_null", quality.CHECK_NOT_NULL_SQL),
    (quality, "check_domains", quality.CHECK_DOMAINS_SQL),
    (profiling, "missing_values", profiling.MISSING_VALUES_SQL),
    (retention, "repeat_within_90_days", retention.REPEAT_WITHIN_90_DAYS_SQL),
]


@pytest.mark.parametrize("module,name,sql", CASES, ids=[c[1] for c in CASES])
def test_odd_tables_match_reference_sql(spark, module, name, sql):
    odd = f"{data_root()}/odd"
    assert_matches_sql(getattr(module, name)(spark, odd), sql, odd)
