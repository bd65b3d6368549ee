import pytest
from pyspark.sql import functions as F

from data_folders import data_root
from oracle import assert_matches_sql
from orderlens.operators import reviews
from orderlens.plans import delivery, retention
from small_tables import buyer, day, frame, order, write_tables

CASES = [
    (delivery, "realistic_delivery_times", delivery.REALISTIC_DELIVERY_TIMES_SQL),
    (delivery, "negative_review_words", delivery.NEGATIVE_REVIEW_WORDS_SQL),
    (retention, "repurchase_curve", retention.REPURCHASE_CURVE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name,sql", CASES, ids=[c[1] for c in CASES])
def test_matches_reference_sql(spark, module, name, sql, folder):
    folder = f"{data_root()}/{folder}"
    assert_matches_sql(getattr(module, name)(spark, folder), sql, folder)


def delivered(order_id, bought, carrier, arrived, estimate):
    return order(
        order_id, bought, order_delivered_carrier_date=carrier and day(carrier),
        order_delivered_customer_date=arrived and day(arrived), order_estimated_delivery_date=estimate and day(estimate),
    )


def test_proposed_days_hold_for_nine_of_ten_past_orders(spark, tmp_path):
    past = [delivered(f"o{i}", "2022-01-01", "2022-01-02", f"2022-01-{i + 2:02}", "2022-01-20") for i in range(10)]
    later = [delivered("late", "2022-09-01", "2022-09-02", "2022-09-20", "2022-09-15")]
    orders = past + later + [delivered("undated", "2022-09-02", "2022-09-03", None, "2022-09-15")]
    folder = write_tables(
        spark, tmp_path / "t", order_headers=orders,
        customers=[buyer(o["order_id"], o["order_id"], None) for o in orders],
        order_items=[{"order_id": o["order_id"], "order_item_id": n, "seller_id": "s"} for o in orders for n in (1, 2)]
        + [{"order_id": "o1", "order_item_id": 3, "seller_id": "nobody"}],
        sellers=[{"seller_id": "s"}],
    )
    assert [tuple(r) for r in delivery.realistic_delivery_times(spark, folder).collect()] == [(None, None, 10, 9, 1, 14.0, 1, 1)]


def test_late_risk_beats_the_overall_share_and_uses_nothing_from_later(spark):
    folder = f"{data_root()}/sf0.1"
    risk = delivery.late_delivery_risk(spark, folder).cache()
    late = F.col("was_late").cast("int")
    known = risk.where(late.isNotNull()).agg(
        F.count("*").alias("n"), F.avg((F.col("late_probability") - late) ** 2).alias("loss"), F.avg(late).alias("share")
    ).first()
    assert known["n"] >= 1000
    # The best that one probability for everyone could reach, even knowing the outcome.
    assert known["loss"] < known["share"] * (1 - known["share"])
    assert risk.where(~F.coalesce(F.col("late_probability").between(0, 1), F.lit(False))).count() == 0
    assert risk.count() == risk.select("order_id").distinct().count()
    risk.unpersist()


def test_orders_under_way_have_a_risk_whatever_is_missing(spark, tmp_path):
    orders = [
        delivered("done", "2022-01-01", "2022-01-02", "2022-01-12", "2022-01-20"),
        delivered("last", "2022-09-01", "2022-09-02", "2022-09-20", "2022-09-15"),
        delivered("unseen", "2022-09-01", "2022-09-02", "2022-09-20", None),
        delivered("tight", "2022-09-01", "2022-09-10", None, "2022-09-12") | {"order_status": "shipped"},
        delivered("ample", "2022-09-01", "2022-09-02", None, "2022-09-30") | {"order_status": "shipped"},
        delivered("waiting", "2022-09-01", None, None, "2022-09-30") | {"order_status": "approved"},
    ]
    folder = write_tables(spark, tmp_path / "t", order_headers=orders)
    rows = {r["order_id"]: r for r in delivery.late_delivery_risk(spark, folder).collect()}
    assert {k: r["was_late"] for k, r in rows.items()} == {"last": True, "tight": None, "ample": None}
    assert rows["tight"]["late_probability"] > rows["ample"]["late_probability"]
    nothing_learned = write_tables(spark, tmp_path / "u", order_headers=orders[3:5])
    assert [r["late_probability"] for r in delivery.late_delivery_risk(spark, nothing_learned).collect()] == [0.5, 0.5]


def test_words_keep_accents_and_combining_marks(spark):
    rows = [("r1", "o1", 1, "NÃO, não; nao!"), ("r1", "o2", 1, "NÃO, não; nao!"), ("r2", "o3", 5, "na\u0303o x2y"), ("r3", "o4", 4, "123"), ("r4", "o5", 2, None)]
    table = frame(spark, "reviews", [
        {"review_id": r, "order_id": o, "review_score": s, "review_comment_message": m} for r, o, s, m in rows
    ])
    found = {r["word"]: tuple(r)[1:] for r in reviews.negative_review_words(table).collect()}
    assert found == {"não": (1, 0, None), "nao": (1, 0, None), "na\u0303o": (0, 1, 0.0), "x": (0, 1, 0.0), "y": (0, 1, 0.0)}
    assert reviews.negative_review_words(table.limit(0)).count() == 0


def test_repurchase_curve_counts_single_buyers_only_while_observed(spark, tmp_path):
    bought = [("a1", "a", "2022-01-01"), ("a2", "a", "2022-01-11"), ("a3", "a", "2022-01-12"), ("b1", "b", "2022-01-01"),
              ("c1", "c", "2022-01-15"), ("d1", "d", "2022-01-01"), ("d2", "d", "2022-01-21")]
    folder = write_tables(
        spark, tmp_path / "t", order_headers=[order(o, t) for o, _, t in bought], customers=[buyer(o, p) for o, p, _ in bought]
    )
    # c is observed for 6 days only; b for 20; after day 20 everyone left has reordered or is out.
    rows = [tuple(r) for r in retention.repurchase_curve(spark, folder).orderBy("day").collect()]
    assert rows == [(10, 3, 1, pytest.approx(1 / 3)), (20, 2, 1, pytest.approx(2 / 3))]
    assert retention.repurchase_curve(spark, write_tables(spark, tmp_path / "empty")).count() == 0
