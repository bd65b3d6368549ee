import pytest

from oracle import assert_matches_sql
from orderlens.operators import stats
from orderlens.plans import delivery, retention

CASES = [
    (retention, "first_orders", retention.FIRST_ORDERS_SQL),
    (retention, "first_review_score", retention.FIRST_REVIEW_SCORE_SQL),
    (retention, "repeat_by_first_review", retention.REPEAT_BY_FIRST_REVIEW_SQL),
    (retention, "review_repeat_contingency", retention.REVIEW_REPEAT_CONTINGENCY_SQL),
    (retention, "first_review_chi_square", retention.FIRST_REVIEW_CHI_SQUARE_SQL),
    (retention, "first_review_cramers_v", retention.FIRST_REVIEW_CRAMERS_V_SQL),
    (retention, "cohort_repeat_rate", retention.COHORT_REPEAT_RATE_SQL),
    (retention, "repeat_within_90_days", retention.REPEAT_WITHIN_90_DAYS_SQL),
    (delivery, "delivery_delay", delivery.DELIVERY_DELAY_SQL),
    (delivery, "reviews_by_delivery", delivery.REVIEWS_BY_DELIVERY_SQL),
    (delivery, "late_delivery_share", delivery.LATE_DELIVERY_SHARE_SQL),
    (delivery, "late_delivery_by_seller", delivery.LATE_DELIVERY_BY_SELLER_SQL),
    (delivery, "late_delivery_by_state", delivery.LATE_DELIVERY_BY_STATE_SQL),
]


@pytest.mark.parametrize("module,name,sql", CASES, ids=[c[1] for c in CASES])
def test_matches_reference_sql(spark, sf001, module, name, sql):
    df = getattr(module, name)(spark, sf001)
    assert_matches_sql(df, sql, sf001)


def _table(spark, cells):
    rows = [(r, c, n) for r, row in enumerate(cells) for c, n in enumerate(row)]
    return spark.createDataFrame(rows, "r int, c int, n long")


def test_chi_square_three_by_two(spark):
    result, stat = stats.chi_square_test(_table(spark, [[10, 10], [10, 20], [30, 20]]), "r", "c")
    row = result.first()
    assert row["dof"] == 2
    assert round(row["chi2"], 6) == 5.333333
    assert round(row["p_value"], 6) == 0.069483
    assert round(stats.cramers_v(stat), 6) == 0.230940


def test_chi_square_yates_on_two_by_two(spark):
    result, stat = stats.chi_square_test(_table(spark, [[10, 20], [30, 25]]), "r", "c")
    row = result.first()
    assert row["dof"] == 1
    assert round(row["chi2"], 6) == 2.706155
    assert round(row["p_value"], 6) == 0.099962
    assert round(stats.cramers_v(stat), 6) == 0.178430


def test_chi_square_survival_matches_series():
    # Without the continuity correction the same 2x2 table gives 3.505892.
    assert round(stats.chi_square_sf(3.505892, 1), 6) == 0.061151
    assert stats.chi_square_sf(0.0, 3) == 1.0
    assert round(stats.chi_square_sf(7.815, 3), 3) == 0.05


def test_six_month_retention_has_six_segments(spark, sf001):
    rows = retention.six_month_retention(spark, sf001).collect()
    assert [r["segment_order"] for r in rows] == [1, 2, 3, 4, 5, 6]
    assert all(r["retained"] <= r["customers"] for r in rows)


def test_six_month_retention_matches_reference_sql(spark, sf001):
    assert_matches_sql(retention.six_month_retention(spark, sf001), retention.SIX_MONTH_RETENTION_SQL, sf001)


def test_category_repeat_rate_matches_reference_sql(spark, sf001):
    assert_matches_sql(retention.category_repeat_rate(spark, sf001), retention.CATEGORY_REPEAT_RATE_SQL, sf001)


def test_seller_scorecard_matches_reference_sql(spark, sf001):
    assert_matches_sql(delivery.seller_scorecard(spark, sf001), delivery.SELLER_SCORECARD_SQL, sf001)


def test_segment_transitions_match_brute_force(spark, sf001):
    from collections import Counter

    from oracle import duckdb_rows
    from orderlens.plans.scoring import RFM_CUSTOMER_SEGMENTS_SQL

    as_of_sql = "WITH " + retention._as_of_rfm_cte(6) + "\nSELECT customer_unique_id, segment FROM rfm"
    _, before = duckdb_rows(as_of_sql, sf001)
    names, after = duckdb_rows(RFM_CUSTOMER_SEGMENTS_SQL, sf001)
    start = dict(before)
    end = {r[0]: r[names.index("segment")] for r in after}
    moves = Counter((start.get(p), end.get(p)) for p in set(start) | set(end))
    totals = Counter()
    for (f, _), n in moves.items():
        totals[f] += n
    got = {(r[0], r[1]): (r[2], r[3]) for r in retention.segment_transitions(spark, sf001).collect()}
    assert set(got) == set(moves)
    for key, n in moves.items():
        assert got[key][0] == n
        assert abs(got[key][1] - 100.0 * n / totals[key[0]]) < 1e-9
