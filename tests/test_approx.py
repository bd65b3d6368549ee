"""The approximate queries must stay within their stated error bounds."""

import math

from orderlens.plans import profiling, scoring
from orderlens.functions.columns import SEGMENTS


def test_approx_key_cardinality_within_five_percent(spark, sf001):
    exact = {(r[0], r[1]): r[2] for r in profiling.key_cardinality(spark, sf001).collect()}
    for table, column, estimate in profiling.approx_key_cardinality(spark, sf001).collect():
        assert abs(estimate - exact[(table, column)]) <= 0.05 * exact[(table, column)]


def test_approx_percentiles_within_rank_bound(spark, sf001):
    from orderlens.plans.context import OrderData
    from orderlens.operators import profiling as ops

    data = OrderData(spark, sf001)
    values = sorted(float(r[0]) for r in ops.delivered_order_values(data.table("order_headers"), data.order_values).select("order_value").collect())
    n = len(values)
    for q, v in profiling.approx_order_value_percentiles(spark, sf001).collect():
        assert v in values
        ranks = [i + 1 for i, x in enumerate(values) if x == v]
        target = math.ceil(q * n)
        assert min(abs(r - target) for r in ranks) <= 0.01 * n


def test_approx_rfm_scores_follow_valid_cut_points(spark, sf001):
    exact = {r[0]: r for r in scoring.rfm_customer_segments(spark, sf001).collect()}
    approx = scoring.approx_rfm_scores(spark, sf001).collect()
    n = len(exact)
    assert len(approx) == n
    monetary = sorted(float(r["monetary"]) for r in exact.values())
    recency_desc = sorted((r["recency"] for r in exact.values()), reverse=True)
    # Recover the cut points: the smallest monetary value reaching each score.
    for j in range(1, 5):
        reach = [float(exact[r["customer_unique_id"]]["monetary"]) for r in approx if r["m_score"] > j]
        if reach:
            cut = min(reach)
            ranks = [i + 1 for i, x in enumerate(monetary) if x == cut]
            assert min(abs(k - (j * n // 5 + 1)) for k in ranks) <= 0.01 * n
        reach = [exact[r["customer_unique_id"]]["recency"] for r in approx if r["r_score"] > j]
        if reach:
            cut = max(reach)
            ranks = [i + 1 for i, x in enumerate(recency_desc) if x == cut]
            assert min(abs(k - (j * n // 5 + 1)) for k in ranks) <= 0.01 * n
    # Scores are monotone in the values and the segment follows the rules.
    for r in approx:
        assert r["segment"] in SEGMENTS
    by_value = sorted(approx, key=lambda r: float(exact[r["customer_unique_id"]]["monetary"]))
    assert all(a["m_score"] <= b["m_score"] for a, b in zip(by_value, by_value[1:]))
