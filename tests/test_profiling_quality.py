import pytest

from oracle import assert_matches_sql
from orderlens.plans import profiling, quality

CASES = [
    (profiling, "table_overview", profiling.TABLE_OVERVIEW_SQL),
    (profiling, "missing_values", profiling.MISSING_VALUES_SQL),
    (profiling, "missing_delivery_by_status", profiling.MISSING_DELIVERY_BY_STATUS_SQL),
    (profiling, "key_cardinality", profiling.KEY_CARDINALITY_SQL),
    (profiling, "monthly_orders", profiling.MONTHLY_ORDERS_SQL),
    (profiling, "status_share", profiling.STATUS_SHARE_SQL),
    (profiling, "order_value_summary", profiling.ORDER_VALUE_SUMMARY_SQL),
    (profiling, "order_value_outliers", profiling.ORDER_VALUE_OUTLIERS_SQL),
    (profiling, "order_value_histogram", profiling.ORDER_VALUE_HISTOGRAM_SQL),
    (profiling, "zero_payments", profiling.ZERO_PAYMENTS_SQL),
    (quality, "category_lookup", quality.CATEGORY_LOOKUP_SQL),
    (quality, "clean_products", quality.CLEAN_PRODUCTS_SQL),
    (quality, "check_translation", quality.CHECK_TRANSLATION_SQL),
    (quality, "check_primary_keys", quality.CHECK_PRIMARY_KEYS_SQL),
    (quality, "check_foreign_keys", quality.CHECK_FOREIGN_KEYS_SQL),
    (quality, "check_not_null", quality.CHECK_NOT_NULL_SQL),
    (quality, "check_domains", quality.CHECK_DOMAINS_SQL),
    (quality, "refresh_checks", quality.REFRESH_CLEAN_TABLES_SQL),
    (quality, "validate_tables", quality.VALIDATE_TABLES_SQL),
]


@pytest.mark.parametrize("module,name,sql", CASES, ids=[c[1] for c in CASES])
def test_matches_reference_sql(spark, sf001, module, name, sql):
    df = getattr(module, name)(spark, sf001)
    assert_matches_sql(df, sql, sf001)
