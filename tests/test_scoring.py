import pytest

from oracle import assert_matches_sql
from orderlens.plans import scoring

CASES = [
    ("delivered_orders", scoring.DELIVERED_ORDERS_SQL),
    ("order_values", scoring.ORDER_VALUES_SQL),
    ("latest_state", scoring.LATEST_STATE_SQL),
    ("rfm_values", scoring.RFM_VALUES_SQL),
    ("rfm_quintile_scores", scoring.RFM_QUINTILE_SCORES_SQL),
    ("frequency_scores", scoring.FREQUENCY_SCORES_SQL),
    ("assign_segments", scoring.ASSIGN_SEGMENTS_SQL),
    ("rfm_customer_segments", scoring.RFM_CUSTOMER_SEGMENTS_SQL),
    ("check_rfm", scoring.CHECK_RFM_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, sql):
    df = getattr(scoring, name)(spark, sf001)
    assert_matches_sql(df, sql, sf001)
