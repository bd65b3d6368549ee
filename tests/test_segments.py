import pytest

from oracle import assert_matches_sql
from orderlens.plans import segments

CASES = [
    ("segment_category_analysis", segments.SEGMENT_CATEGORY_ANALYSIS_SQL),
    ("segment_satisfaction", segments.SEGMENT_SATISFACTION_SQL),
    ("segment_geography", segments.SEGMENT_GEOGRAPHY_SQL),
    ("segment_weights", segments.SEGMENT_WEIGHTS_SQL),
    ("segment_profile", segments.SEGMENT_PROFILE_SQL),
    ("rfm_grid", segments.RFM_GRID_SQL),
    ("score_balance", segments.SCORE_BALANCE_SQL),
    ("rfm_totals", segments.RFM_TOTALS_SQL),
    ("top_states", segments.TOP_STATES_SQL),
    ("state_revenue_share", segments.STATE_REVENUE_SHARE_SQL),
    ("category_mix", segments.CATEGORY_MIX_SQL),
    ("at_risk_category_targets", segments.AT_RISK_CATEGORY_TARGETS_SQL),
    ("second_order_candidates", segments.SECOND_ORDER_CANDIDATES_SQL),
    ("frequency_distribution", segments.FREQUENCY_DISTRIBUTION_SQL),
    ("rfm_frequency_share", segments.RFM_FREQUENCY_SHARE_SQL),
    ("orders_per_customer_share", segments.ORDERS_PER_CUSTOMER_SHARE_SQL),
    ("monetary_histogram", segments.MONETARY_HISTOGRAM_SQL),
    ("recency_histogram", segments.RECENCY_HISTOGRAM_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, sql):
    df = getattr(segments, name)(spark, sf001)
    assert_matches_sql(df, sql, sf001)
