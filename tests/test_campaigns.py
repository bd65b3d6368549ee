import math

import pytest

from data_folders import data_root
from oracle import assert_matches_sql
from orderlens.operators import campaigns
from orderlens.plans import campaigns as jobs

CASES = [
    ("campaign_test_groups", jobs.CAMPAIGN_TEST_GROUPS_SQL),
    ("cross_sell_recommendations", jobs.CROSS_SELL_RECOMMENDATIONS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, name, sql, folder):
    folder = f"{data_root()}/{folder}"
    assert_matches_sql(getattr(jobs, name)(spark, folder), sql, folder)


def scored(spark, people):
    return spark.createDataFrame(people, "customer_unique_id string, segment string, frequency long, recency int")


def test_group_stays_when_customers_are_added_and_groups_are_even(spark):
    few = [(f"person{i}", "At Risk", 1, 400) for i in range(400)]
    more = [(f"other{i}", "Champions", 2, 5) for i in range(1600)]
    before = {r["customer_unique_id"]: r["test_group"] for r in campaigns.campaign_test_groups(scored(spark, few)).collect()}
    after = campaigns.campaign_test_groups(scored(spark, more + few[::-1])).collect()
    assert {r["customer_unique_id"]: r["test_group"] for r in after if r["lever"] == "reactivation"} == before
    for lever in ("reactivation", "retention"):
        groups = [r["test_group"] for r in after if r["lever"] == lever]
        assert abs(2 * groups.count("treatment") - len(groups)) <= 5 * math.sqrt(len(groups))


def test_only_recent_single_buyers_are_asked_for_a_second_order(spark):
    people = [("a", "New Customers", 1, 30), ("b", "New Customers", 1, 61), ("c", "Potential Loyalists", 2, 40), ("d", "Lost", 1, 40)]
    rows = campaigns.campaign_test_groups(scored(spark, people)).collect()
    assert [(r["customer_unique_id"], r["lever"]) for r in rows] == [("a", "second_order")]


def test_cross_sell_ties_owned_categories_and_people_without_partners(spark):
    people = spark.createDataFrame(
        [("p1", ["a", "b"]), ("p2", ["a", "c"]), ("p3", ["a", "d", "e"]), ("p4", ["a"]), ("p5", ["alone"]), ("p6", ["a", "b"])],
        "customer_unique_id string, categories array<string>",
    )
    targets = spark.createDataFrame([("p4",), ("p5",), ("p6",), ("unknown",)], "customer_unique_id string")
    rows = campaigns.cross_sell(people, targets).collect()
    # Of a's five buyers, two have b and one each has c, d and e.
    assert sorted((r["customer_unique_id"], r["category_rank"], r["category"], r["overlap"]) for r in rows) == [
        ("p4", 1, "b", 2 / 5), ("p4", 2, "c", 1 / 5), ("p4", 3, "d", 1 / 5),
        ("p6", 1, "c", 1 / 5), ("p6", 2, "d", 1 / 5), ("p6", 3, "e", 1 / 5),
    ]
    assert campaigns.cross_sell(people.limit(0), targets).count() == 0
