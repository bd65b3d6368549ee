import math
from collections import Counter
from decimal import Decimal

import pytest

from data_folders import data_root
from oracle import assert_matches_sql, duckdb_rows
from orderlens.operators import campaigns, changes, delivery, places, stats
from orderlens.plans import delivery as delivery_jobs
from orderlens.plans import profiling, retention, segments

CASES = [
    (delivery_jobs, "late_delivery_effect", delivery_jobs.LATE_DELIVERY_EFFECT_SQL),
    (segments, "freight_bias_by_state", segments.FREIGHT_BIAS_BY_STATE_SQL),
    (segments, "dashboard_totals", segments.DASHBOARD_TOTALS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name,sql", CASES, ids=[c[1] for c in CASES])
def test_matches_reference_sql(spark, module, name, sql, folder):
    folder = f"{data_root()}/{folder}"
    assert_matches_sql(getattr(module, name)(spark, folder), sql, folder)


SPANS_SQL = """
WITH o AS (
    SELECT DISTINCT date_trunc('month', order_purchase_timestamp)::DATE AS month, customer_unique_id AS person
    FROM order_headers JOIN customers USING (customer_id)
),
months AS (SELECT DISTINCT month FROM o)
SELECT a.month, b.month, COUNT(DISTINCT person) FROM months a JOIN months b ON a.month <= b.month
JOIN o ON o.month BETWEEN a.month AND b.month GROUP BY 1, 2
"""


def test_customers_of_any_span_are_estimated_within_five_per_cent(spark):
    folder = f"{data_root()}/sf0.1"
    found = {tuple(r)[:2]: r[2] for r in profiling.distinct_customers_by_period(spark, folder).collect()}
    exact = {(a, b): n for a, b, n in duckdb_rows(SPANS_SQL, folder)[1]}
    assert found.keys() == exact.keys()
    assert all(abs(found[span] - n) <= max(0.05 * n, 1) for span, n in exact.items())
    again = profiling.stored_customers_by_period(spark, folder).collect()
    assert {tuple(r)[:2]: r[2] for r in again} == found


def test_repeat_rates_lie_within_their_bounds(spark, sf001):
    rows = retention.repeat_rate_intervals(spark, sf001).collect()
    rates = {r["first_review_score"]: (r["nb_clients"], float(r["pct_reachat"])) for r in retention.repeat_by_first_review(spark, sf001).collect()}
    assert {r["first_review_score"]: (r["nb_clients"], pytest.approx(r["repeat_rate"], abs=0.006)) for r in rows} == rates
    assert all(0 <= r["low"] <= r["repeat_rate"] <= r["high"] <= 100 for r in rows)


def test_bootstrap_bounds_follow_the_normal_ones_in_large_groups():
    counts = {5: (400, 9600), 1: (300, 900), 2: (0, 50), 3: (7, 0)}
    bounds = stats.resampled_rates(counts)
    for score in (5, 1):
        hits, others = counts[score]
        rate, n = 100 * hits / (hits + others), hits + others
        error = (rate * (100 - rate) / n) ** 0.5
        assert abs(bounds[score][0] - (rate - 1.96 * error)) < 0.5 * error
        assert abs(bounds[score][1] - (rate + 1.96 * error)) < 0.5 * error
    assert bounds[2] == (0, 0) and bounds[3] == (100, 100)
    assert stats.resampled_rates(dict(reversed(counts.items()))) == bounds
    assert stats.resampled_rates({}) == {}


def test_late_effect_is_pooled_over_layers(spark):
    # In both layers the odds are doubled; the crude ratio is misled by their sizes.
    cells = {"x": (20, 10, 10, 10), "y": (2, 10, 10, 100)}
    delays, layers, order = [], [], 0
    for layer, counts in cells.items():
        for n, (days, negative) in zip(counts, [(1, True), (3, False), (0, True), (-2, False)], strict=True):
            for _ in range(n):
                order += 1
                delays.append((order, days, negative))
                layers.append((order, layer))
    delays += [(0, None, True), (-1, 0, False)]
    table = spark.createDataFrame(delays, "order_id int, days_vs_estimate int, negative boolean")
    row = delivery.late_delivery_effect(table, spark.createDataFrame(layers, "order_id int, layer string")).first()
    assert (row["reviews"], row["layers"]) == (173, 2)
    assert row["odds_ratio"] == pytest.approx(2) and row["crude_odds_ratio"] == pytest.approx(22 * 111 / (20 * 20))
    assert tuple(delivery.late_delivery_effect(table.limit(0), spark.createDataFrame(layers, "order_id int, layer string")).first()) == (0, 0, None, None)


def test_changes_turn_the_old_version_into_the_new_one(spark):
    schema = "a string, b int, text string, n int"
    old = [("k", 1, "same", 1), ("k", 1, "same", 1), ("k", 2, "before", 1), ("k", 3, None, 1), ("gone", 1, "x", 1)]
    new = [("k", 1, "same", 1), ("k", 2, "after", 2), ("k", 3, "now", 1), ("new", 1, None, None), ("new", 1, None, None)]
    before, after = spark.createDataFrame(old, schema), spark.createDataFrame(new, schema)
    found = changes.row_changes(before, after, ["a", "b"])
    assert {(r["a"], r["b"]): (r["change"], r["changed_columns"]) for r in found.collect()} == {
        ("k", 2): ("changed", ["n", "text"]), ("k", 3): ("changed", ["text"]), ("gone", 1): ("removed", None), ("new", 1): ("added", None),
    }
    assert Counter(map(tuple, changes.apply_changes(before, found, ["a", "b"]).collect())) == Counter(set(new))
    assert changes.row_changes(after, after, ["a", "b"]).count() == 0


def test_campaign_results_compare_the_two_groups(spark):
    people = [(f"t{i}", "retention", True) for i in range(20)] + [(f"c{i}", "retention", False) for i in range(10)] + [("x", "reactivation", True)]
    orders = [(f"t{i}", "retention", Decimal("5.50")) for i in range(10)] + [("t0", "retention", None), ("c1", "retention", None)]
    found = campaigns.campaign_results(
        spark.createDataFrame(people, "customer_unique_id string, lever string, treated boolean"),
        spark.createDataFrame(orders, "customer_unique_id string, lever string, order_value decimal(20,2)"),
    )
    rows = {r["lever"]: tuple(r)[1:] for r in found.collect()}
    assert rows["retention"][:7] == (20, 10, 10, 1, Decimal("55.00"), Decimal("0.00"), 40.0)
    assert rows["retention"][7] == pytest.approx(math.erfc(math.sqrt(65**2 * 30 / (20 * 10 * 11 * 19) / 2)))
    assert rows["reactivation"] == (1, 0, 0, 0, 0, 0, None, None)
    assert rows["second_order"] == (0, 0, 0, 0, 0, 0, None, None)


def test_places_keep_rows_and_share_one_spelling(spark):
    cities = [
        ("1", "151", "São  Paulo", "SP"), ("2", "01151", " SAO PAULO ", "SP"), ("3", "1x", "São Paulo", "SP"),
        ("4", None, "Sao Paulo", "RJ"), ("5", "", "Ubá", None), ("6", "123456", "uba", None), ("7", "7", None, "SP"),
        ("8", "١", "São Paulo", "SP"), ("8", "١", "São Paulo", "SP"),
    ]
    table = spark.createDataFrame(cities, "id string, zip_code_prefix string, city string, state string")
    assert sorted(tuple(r) for r in places.repair_places(table).where("city is not null").collect()) == [
        ("1", "00151", "São Paulo", "SP"), ("2", "01151", "São Paulo", "SP"), ("3", "1x", "São Paulo", "SP"),
        ("4", None, "Sao Paulo", "RJ"), ("5", "", "Ubá", None), ("6", "123456", "Ubá", None),
        ("8", "١", "São Paulo", "SP"), ("8", "١", "São Paulo", "SP"),
    ]
    assert [tuple(r) for r in places.repair_places(table).where("city is null").collect()] == [("7", "00007", None, "SP")]
