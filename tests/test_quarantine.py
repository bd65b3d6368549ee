"""Rows that can't be published are set aside with everything that refers to them."""

from decimal import Decimal

import pytest

from data_folders import data_root
from oracle import assert_matches_sql
from orderlens.operators import quality, quarantine
from orderlens.plans import publishing
from orderlens.plans.context import OrderData
from small_tables import buyer, order, write_tables

ONE = Decimal("1.00")


def item(order_id, number, product="p1", seller="s1", price=ONE):
    return {"order_id": order_id, "order_item_id": number, "product_id": product, "seller_id": seller, "price": price, "freight_value": ONE}


def review(review_id, order_id, score):
    return {"review_id": review_id, "order_id": order_id, "review_score": score}


def payment(order_id, number=1, value=ONE):
    return {"order_id": order_id, "payment_sequential": number, "payment_type": "voucher", "payment_installments": 1, "payment_value": value}


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    """Made-up tables: o2's customer has no person, o3 is stored with two dates."""
    return write_tables(
        spark,
        tmp_path_factory.mktemp("shop"),
        customers=[buyer("o1", "A"), buyer("o2", None), buyer("o3", "C")],
        order_headers=[order("o1", "2022-01-01"), order("o2", "2022-01-02"), order("o3", "2022-01-03"), order("o3", "2022-01-04")],
        order_items=[
            item("o1", 1), item("o1", 1), item("o1", 2, product="unlisted"), item("o1", 3, price=None),
            item("o1", 4), item("o1", 4, price=None), item("o2", 1), item("o3", 1),
        ],
        payments=[payment("o1"), payment("o2"), payment("o1", 2), payment("o1", 2, Decimal("2.00")), payment("nowhere")],
        reviews=[review("r1", "o1", 5), review("r2", "o1", 0), review("r2", "o1", 4), review("r3", "o3", 6), review("r4", "o3", 3)],
        products=[{"product_id": "p1"}, {"product_id": "p2", "product_category_name": "untranslated"}],
        sellers=[{"seller_id": "s1"}],
    )


def test_first_outcome_that_applies_and_losses_spread(spark, shop, tmp_path):
    report = publishing.publish_good_rows(spark, shop, str(tmp_path))
    assert {(r["table_name"], r["outcome"]): r["rows"] for r in report.collect()} == {
        ("customers", "published"): 2,
        ("customers", "missing_value"): 1,
        ("sellers", "published"): 1,
        ("products", "published"): 1,
        ("products", "missing_value"): 1,
        ("order_headers", "published"): 1,
        ("order_headers", "lost_reference"): 1,
        ("order_headers", "repeated_key"): 2,
        ("order_items", "published"): 2,  # the copy of item 1 counts once; item 4's faulty twin doesn't count against it
        ("order_items", "missing_value"): 2,
        ("order_items", "lost_reference"): 3,
        ("payments", "published"): 1,
        ("payments", "repeated_key"): 2,
        ("payments", "lost_reference"): 2,
        ("reviews", "published"): 2,
        ("reviews", "bad_score"): 2,
        ("reviews", "lost_reference"): 1,
    }
    kept = publishing.quarantined_rows(spark, str(tmp_path), "reviews").collect()
    assert sorted((r["review_id"], r["review_score"], r["outcome"]) for r in kept) == [
        ("r2", 0, "bad_score"), ("r3", 6, "bad_score"), ("r4", 3, "lost_reference"),
    ]


def test_whole_rows_are_not_shuffled_for_few_faults(spark, shop):
    data = OrderData(spark, shop)
    parents = {name: data.table(name) for name in ("order_headers", "products", "sellers")}
    judged = quarantine.row_outcomes("order_items", data.table("order_items"), parents)
    assert judged.count() == 7
    assert "Exchange hashpartitioning" not in judged._jdf.queryExecution().executedPlan().toString()


def test_many_faults_are_judged_alike(spark, shop, tmp_path, monkeypatch):
    few = publishing.publish_good_rows(spark, shop, str(tmp_path / "few")).collect()
    monkeypatch.setattr(quarantine, "broadcast_if_small", lambda df: df)
    assert sorted(publishing.publish_good_rows(spark, shop, str(tmp_path / "many")).collect()) == sorted(few)


def test_matches_reference_sql(spark, shop, sf0001):
    for folder in (sf0001, f"{data_root()}/odd"):
        assert_matches_sql(publishing.quarantine_and_publish(spark, folder), publishing.QUARANTINE_AND_PUBLISH_SQL, folder)


def test_published_tables_pass_every_refresh_check(spark, tmp_path):
    publishing.publish_good_rows(spark, f"{data_root()}/odd", str(tmp_path))
    tables = publishing.published_tables(spark, str(tmp_path))
    checks = quality.refresh_checks(tables, tables["products"]).collect()
    assert len(checks) == 14 and all(r["passed"] for r in checks)


def test_stopped_run_leaves_the_previous_version(spark, shop, tmp_path, monkeypatch):
    publishing.publish_good_rows(spark, shop, str(tmp_path))
    first = publishing.published_version(spark, str(tmp_path))
    monkeypatch.setattr(publishing, "commit_version", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
    with pytest.raises(RuntimeError, match="stopped"):
        publishing.publish_good_rows(spark, shop, str(tmp_path))
    assert publishing.published_version(spark, str(tmp_path)) == first


def test_empty_tables_publish_empty_tables(spark, tmp_path):
    source = write_tables(spark, tmp_path / "empty")
    assert publishing.publish_good_rows(spark, source, str(tmp_path / "out")).count() == 0
    assert all(t.count() == 0 for t in publishing.published_tables(spark, str(tmp_path / "out")).values())
