"""The physical plans keep the shapes the library relies on at scale."""

from orderlens.operators import orders
from orderlens.plans import delivery, scoring, segments
from orderlens.plans.context import OrderData


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scores_need_no_python_and_no_window_over_customers(spark, sf001):
    plan = physical(scoring.rfm_customer_segments(spark, sf001))
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "Window" not in plan


def test_scans_are_pruned_and_filtered(spark, sf001):
    plan = OrderData(spark, sf001).delivered._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(order_status,delivered)" in plan
    assert "order_approved_at" not in plan


def test_first_two_orders_limit_each_person_before_the_shuffle(spark, sf001):
    df = orders.first_two_orders(OrderData(spark, sf001).delivered)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_no_python_in_segment_and_delivery_jobs(spark, sf001):
    for df in (
        segments.segment_category_analysis(spark, sf001),
        segments.segment_weights(spark, sf001),
        delivery.late_delivery_by_seller(spark, sf001),
    ):
        plan = physical(df)
        assert "EvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_orders_per_category_need_no_distinct_count(spark, sf001):
    plan = physical(segments.segment_category_analysis(spark, sf001))
    assert "distinct" not in plan
