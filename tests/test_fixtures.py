"""Small hand-built tables with answers worked out from the definitions.

All rows here are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderlens.operators import cleaning, delivery, orders, profiling, quality, ranking, retention, scoring, segments
from orderlens.schemas import RAW_SCHEMAS
from orderlens.sources.tables import distinct_rows


def frame(spark, table, rows):
    """Build a raw table from dicts; missing columns are NULL."""
    names = RAW_SCHEMAS[table].fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], RAW_SCHEMAS[table])


def ts(text):
    return dt.datetime.fromisoformat(text)


# order, person, state, status, purchase time, payments, review scores
ORDERS = [
    ("o01", "A", "SP", "delivered", "2018-08-29 10:00", ["300.00", "200.00"], [5]),
    ("o02", "A", "RJ", "delivered", "2017-01-10 09:00", ["100.00"], [2, 3]),
    ("o03", "B", "SP", "delivered", "2018-08-20 00:00", ["20.00", "0.00"], [4]),
    ("o04", "C", "MG", "delivered", "2018-03-01 23:59", ["150.00"], [1]),
    ("o05", "D", "RJ", "delivered", "2018-03-01 00:01", ["50.00"], []),
    ("o06", "E", "BA", "delivered", "2017-06-01 00:00", ["400.00"], [5]),
    ("o07", "F", "SP", "delivered", "2017-02-01 00:00", ["50.00"], [3]),
    ("o08", "G", "SP", "delivered", "2018-08-30 00:00", [], [4]),
    ("o09", "B", "SP", "canceled", "2018-09-15 00:00", ["999.00"], [1]),
    ("o10", "H", "RS", "delivered", "2016-10-05 00:00", ["10.00"], [2]),
    ("o11", "I", "SP", "delivered", "2018-07-01 00:00", ["80.00"], [5]),
]


@pytest.fixture(scope="module")
def shop(spark):
    customers = frame(spark, "customers", [
        {"customer_id": "c" + o, "customer_unique_id": p, "customer_state": s} for o, p, s, *_ in ORDERS
    ])
    headers = frame(spark, "order_headers", [
        {"order_id": o, "customer_id": "c" + o, "order_status": st, "order_purchase_timestamp": ts(t)}
        for o, _, _, st, t, _, _ in ORDERS
    ])
    payments = frame(spark, "payments", [
        {"order_id": o, "payment_sequential": i + 1, "payment_type": "credit_card",
         "payment_installments": 1, "payment_value": Decimal(v)}
        for o, *_, pays, _ in ORDERS for i, v in enumerate(pays)
    ])
    reviews = frame(spark, "reviews", [
        {"review_id": f"r{o}{i}", "order_id": o, "review_score": s}
        for o, *_, scores in ORDERS for i, s in enumerate(scores)
    ])
    delivered = orders.delivered_orders(headers, customers)
    rfm = scoring.rfm_customer_segments(scoring.rfm_values(delivered, orders.order_values(payments)))
    return {"delivered": delivered, "rfm": rfm, "reviews": reviews, "headers": headers, "payments": payments}


EXPECTED_RFM = {
    "A": ("SP", 1, 2, Decimal("600.00"), 5, 3, 5, 13, "535", "Champions", True),
    "B": ("SP", 10, 1, Decimal("20.00"), 5, 1, 2, 8, "512", "New Customers", False),
    "C": ("MG", 182, 1, Decimal("150.00"), 4, 1, 4, 9, "414", "Champions", False),
    "D": ("RJ", 182, 1, Decimal("50.00"), 4, 1, 3, 8, "413", "Potential Loyalists", False),
    "E": ("BA", 455, 1, Decimal("400.00"), 2, 1, 5, 8, "215", "At Risk", False),
    "F": ("SP", 575, 1, Decimal("50.00"), 2, 1, 3, 6, "213", "Need Attention", False),
    "H": ("RS", 694, 1, Decimal("10.00"), 1, 1, 1, 3, "111", "Lost", False),
    "I": ("SP", 60, 1, Decimal("80.00"), 4, 1, 4, 9, "414", "Champions", False),
}


def test_rfm_fixture(shop):
    got = {r[0]: tuple(r[1:]) for r in shop["rfm"].collect()}
    assert got == EXPECTED_RFM
    assert sum(v[3] for v in got.values()) == Decimal("1360.00")


def test_rfm_checks_pass_on_fixture(shop):
    rows = {r["check"]: r["passed"] for r in quality.rfm_checks(shop["rfm"], shop["headers"], shop["payments"]).collect()}
    assert rows == {"unique_customer": True, "scores_in_range": True, "revenue_conserved": True}


def test_repeat_by_first_review_fixture(shop):
    first = retention.first_review_score(orders.first_orders(shop["delivered"]), shop["reviews"])
    got = sorted(
        (r[0], r[1], float(r[2])) for r in retention.repeat_by_first_review(first, shop["rfm"]).collect()
    )
    assert got == [(1, 1, 0.0), (2, 1, 0.0), (3, 2, 50.0), (4, 1, 0.0), (5, 2, 0.0)]


def test_segment_satisfaction_fixture(shop):
    rows = {r[0]: tuple(r[1:]) for r in segments.segment_satisfaction(shop["rfm"], shop["delivered"], shop["reviews"]).collect()}
    assert rows["Champions"] == (Decimal("3.20"), 5, Decimal("40.0"))
    assert "Potential Loyalists" not in rows


def _values(spark, xs, dtype="int"):
    return spark.createDataFrame([(x,) for x in xs], f"x {dtype}")


def test_quantile_scores_share_ties(spark):
    got = sorted(r[0] for r in ranking.quantile_score(_values(spark, [1, 1, 1, 2, 3]), "x", "s").select("s").collect())
    assert got == [3, 3, 3, 4, 5]
    assert {r[0] for r in ranking.quantile_score(_values(spark, [7] * 9), "x", "s").select("s").collect()} == {5}


def test_quantile_scores_equal_cume_dist_on_tied_data(spark):
    import random

    rng = random.Random(7)
    xs = [rng.randint(0, 30) for _ in range(997)]
    df = _values(spark, xs)
    scored = ranking.quantile_score(df, "x", "asc").withColumn("desc", F.lit(0))
    scored = ranking.quantile_score(scored.drop("desc"), "x", "desc", descending=True)
    n = len(xs)
    for x, asc, desc in {(r[0], r[1], r[2]) for r in scored.collect()}:
        below = sum(1 for y in xs if y <= x)
        above = sum(1 for y in xs if y >= x)
        assert asc == -(-5 * below // n)
        assert desc == -(-5 * above // n)


def test_frequency_score_thresholds(spark):
    df = spark.createDataFrame([(f,) for f in [1, 2, 3, 4, 5, 9]], "frequency long")
    got = [r[0] for r in scoring.frequency_scores(df).orderBy("frequency").select("f_score").collect()]
    assert got == [1, 3, 4, 4, 5, 5]


def test_iqr_outliers(spark):
    row = profiling.iqr_outliers(_values(spark, [1, 2, 3, 4, 100]), "x").first()
    assert (row["q1"], row["q3"], row["upper_fence"], row["share_above"]) == (2.0, 4.0, 7.0, 0.2)


def test_linear_histogram_closes_last_bin(spark):
    rows = segments.histogram_linear(_values(spark, [0, 5, 10]), "x", 2).orderBy("bin").collect()
    assert [(r["bin"], r["lo"], r["hi"], r["n"]) for r in rows] == [(1, 0.0, 5.0, 1), (2, 5.0, 10.0, 2)]


def test_linear_histogram_when_all_values_tie(spark):
    rows = segments.histogram_linear(_values(spark, [4, 4]), "x", 40).where("n > 0").collect()
    assert [(r["bin"], r["n"]) for r in rows] == [(21, 2)]


def test_delivery_buckets_and_late_share(spark):
    delays = [-8, -7, -1, 0, 1, 7, 8, None]
    base = dt.datetime(2022, 3, 10)
    headers = frame(spark, "order_headers", [
        {"order_id": f"o{i}", "customer_id": "c", "order_status": "delivered",
         "order_purchase_timestamp": base,
         "order_delivered_customer_date": base + dt.timedelta(days=d or 0, hours=23),
         "order_estimated_delivery_date": None if d is None else base}
        for i, d in enumerate(delays)
    ])
    reviews = frame(spark, "reviews", [{"review_id": f"r{i}", "order_id": f"o{i}", "review_score": 3} for i in range(8)])
    rows = delivery.delivery_delay(headers, reviews).orderBy("order_id").collect()
    assert [r["delivery_order"] for r in rows] == [1, 2, 2, 3, 4, 4, 5, None]
    share = delivery.late_delivery_share(delivery.delivery_delay(headers, reviews)).first()
    assert (share["rows"], share["late_rows"], share["pct_late"]) == (8, 3, 37.5)


def test_cohorts_keep_only_large_ones(spark):
    rows = [(f"a{i}", "2022-01-15 10:00") for i in range(99)] + [(f"b{i}", "2022-04-15 10:00") for i in range(100)]
    delivered = spark.createDataFrame(
        [(f"o{p}", p, "SP", ts(t)) for p, t in rows],
        "order_id string, customer_unique_id string, customer_state string, order_purchase_timestamp timestamp_ntz",
    )
    got = [(str(r["cohort"]), r["cohort_label"], r["clients"]) for r in retention.cohort_repeat_rate(delivered).collect()]
    assert got == [("2022-04-01", "2022Q2", 100)]


def test_ties_on_timestamp_break_on_order_id(spark):
    delivered = spark.createDataFrame(
        [("o1", "P", "SP", ts("2022-01-01 10:00")), ("o2", "P", "RJ", ts("2022-01-01 10:00"))],
        "order_id string, customer_unique_id string, customer_state string, order_purchase_timestamp timestamp_ntz",
    )
    assert orders.first_orders(delivered).first()["order_id"] == "o1"
    values = spark.createDataFrame([("o1", Decimal("1.00")), ("o2", Decimal("2.00"))], "order_id string, order_value decimal(20,2)")
    assert scoring.rfm_values(delivered, values).first()["customer_state"] == "RJ"


def test_clean_products_measures_categories_and_translation(spark):
    products = frame(spark, "products", [
        {"product_id": "p1", "product_category_name": None, "product_weight_g": 225.0},
        {"product_id": "p2", "product_category_name": "pc_gamer", "product_weight_g": None},
        {"product_id": "p3", "product_category_name": "brand_new"},
        {"product_id": "p4", "product_category_name": "brand_new"},
        {"product_id": "p5", "product_category_name": "casa"},
    ])
    translation = frame(spark, "category_translation", [
        {"product_category_name": "casa", "product_category_name_english": "home"},
        {"product_category_name": "casa", "product_category_name_english": "home"},
        {"product_category_name": "pc_gamer", "product_category_name_english": "something else"},
    ])
    clean = {r["product_id"]: r for r in cleaning.clean_products(products, translation).collect()}
    assert clean["p1"]["product_category_name"] == "unknown"
    assert clean["p1"]["product_category_name_english"] == "unknown"
    assert clean["p1"]["product_weight_g"] == 225
    assert clean["p2"]["product_weight_g"] is None
    assert clean["p2"]["product_category_name_english"] == "pc_gamer"
    assert clean["p3"]["product_category_name_english"] is None
    assert clean["p5"]["product_category_name_english"] == "home"
    report = quality.translation_report(cleaning.clean_products(products, translation)).first()
    assert (report["untranslated_rows"], report["untranslated_names"]) == (2, 1)


def test_fractional_measure_fails(spark):
    products = frame(spark, "products", [{"product_id": "p1", "product_category_name": "casa", "product_weight_g": 225.5}])
    translation = frame(spark, "category_translation", [])
    with pytest.raises(Exception, match="fractional"):
        cleaning.clean_products(products, translation).collect()


def test_conflicting_translation_fails(spark):
    translation = frame(spark, "category_translation", [
        {"product_category_name": "casa", "product_category_name_english": "home"},
        {"product_category_name": "casa", "product_category_name_english": "house"},
    ])
    with pytest.raises(Exception, match="conflicting"):
        cleaning.category_lookup(translation).collect()


def test_integrity_checks_count_planted_faults(spark):
    customers = frame(spark, "customers", [
        {"customer_id": "c1", "customer_unique_id": "p", "customer_zip_code_prefix": "011510", "customer_state": "SP"},
        {"customer_id": "c1", "customer_unique_id": "p", "customer_zip_code_prefix": "01151", "customer_state": "SP"},
        {"customer_id": "c1", "customer_unique_id": "p", "customer_zip_code_prefix": None, "customer_state": "SP"},
    ])
    headers = frame(spark, "order_headers", [
        {"order_id": "o1", "customer_id": "c1", "order_status": None, "order_purchase_timestamp": ts("2022-01-01 00:00")},
        {"order_id": "o2", "customer_id": "zz", "order_status": "delivered", "order_purchase_timestamp": ts("2022-01-01 00:00")},
        {"order_id": "o3", "customer_id": None, "order_status": "delivered", "order_purchase_timestamp": ts("2022-01-01 00:00")},
    ])
    reviews = frame(spark, "reviews", [
        {"review_id": "r1", "order_id": "o1", "review_score": 0},
        {"review_id": "r1", "order_id": "o2", "review_score": 6},
    ])
    tables = {"customers": customers, "order_headers": headers, "reviews": reviews}
    keys = {r["table_name"]: r["surplus_rows"] for r in quality.primary_key_report(
        tables, {"customers": ("customer_id",), "reviews": ("review_id", "order_id")}).collect()}
    assert keys == {"customers": 2, "reviews": 0}
    orphans = quality.foreign_key_report(tables, [("order_headers", "customer_id", "customers", "customer_id")]).first()
    assert orphans["orphans"] == 2
    nulls = {r["column_name"]: r["null_rows"] for r in quality.not_null_report(tables, [("order_headers", "order_status")]).collect()}
    assert nulls == {"order_status": 1}
    rules = [("reviews", "review_score", "between_1_5"), ("customers", "customer_zip_code_prefix", "length_5")]
    domains = {r["rule"]: r["violations"] for r in quality.domain_report(tables, rules).collect()}
    assert domains == {"between_1_5": 2, "length_5": 1}


def test_distinct_rows_keeps_rows_that_differ(spark):
    payments = frame(spark, "payments", [
        {"order_id": "o1", "payment_sequential": 1, "payment_type": "voucher", "payment_installments": 1, "payment_value": Decimal("5.00")},
        {"order_id": "o1", "payment_sequential": 1, "payment_type": "voucher", "payment_installments": 1, "payment_value": Decimal("5.00")},
        {"order_id": "o1", "payment_sequential": 2, "payment_type": "voucher", "payment_installments": 1, "payment_value": Decimal("5.00")},
    ])
    assert distinct_rows(payments, "payments", ["order_id", "payment_value"]).count() == 2
    assert orders.order_values(payments).first()["order_value"] == Decimal("10.00")


def test_rfm_grid_matrix_lays_out_fixture(shop):
    rows = segments.rfm_grid_matrix(shop["rfm"]).collect()
    assert [r["r_score"] for r in rows] == [5, 4, 2, 1]
    by_r = {r["r_score"]: [r[f"m{m}"] for m in range(1, 6)] for r in rows}
    assert by_r[4] == [0, 0, 1, 2, 0]
    assert by_r[5] == [0, 1, 0, 0, 1]


def test_segment_rules_are_a_parameter(spark):
    from orderlens.functions.columns import segment_label

    df = spark.createDataFrame([(5, 5), (1, 1), (3, 2)], "r int, m int")
    rules = [("Best", 5, 5, 5, 5), ("Worst", 1, 1, 1, 1)]
    got = [r[0] for r in df.select(segment_label("r", "m", rules, "Other")).collect()]
    assert got == ["Best", "Worst", "Other"]
    default = [r[0] for r in df.select(segment_label("r", "m")).collect()]
    assert default == ["Champions", "Lost", "Need Attention"]


def test_cohorts_by_month(spark):
    delivered = spark.createDataFrame(
        [("o1", "a", "SP", ts("2022-01-15 10:00")), ("o2", "a", "SP", ts("2022-03-01 10:00")),
         ("o3", "b", "SP", ts("2022-01-20 10:00"))],
        "order_id string, customer_unique_id string, customer_state string, order_purchase_timestamp timestamp_ntz",
    )
    rows = retention.cohort_repeat_rate(delivered, min_clients=1, period="month").collect()
    assert [(r["cohort_label"], r["clients"], r["taux_reachat"]) for r in rows] == [("2022-01", 2, 50.0)]
