import datetime
import decimal

import pytest

from orderlens.operators.quality import IntegrityError
from orderlens.plans import publishing, quality
from orderlens.sources import csv
from orderlens.sources.tables import TableReadError, read_table


def test_read_raw_tables_counts_every_stored_row(spark, sf001):
    rows = {r["table_name"]: r["rows"] for r in publishing.read_raw_tables(spark, sf001).collect()}
    assert set(rows) == {
        "customers", "order_headers", "order_items", "payments",
        "reviews", "products", "sellers", "category_translation",
    }
    assert rows["category_translation"] == 43


def test_missing_table_is_an_error(spark, tmp_path):
    with pytest.raises(TableReadError):
        read_table(spark, str(tmp_path), "customers")


def test_type_mismatch_is_an_error(spark, tmp_path):
    # made-up table whose zip code is stored as a number
    spark.createDataFrame([("c1", "p1", 1151, "x", "SP")],
                          "customer_id string, customer_unique_id string, customer_zip_code_prefix int, "
                          "customer_city string, customer_state string").write.parquet(f"{tmp_path}/customers.parquet")
    with pytest.raises(TableReadError):
        read_table(spark, str(tmp_path), "customers")


def test_export_clean_csv_round_trips(spark, sf001, tmp_path):
    rows = publishing.export_clean_csv(spark, sf001, str(tmp_path / "csv")).collect()
    assert len(rows) == 7
    assert all(r["round_trip_equal"] for r in rows), rows


def test_cast_text_to_schema_has_no_bad_values(spark, sf001):
    rows = publishing.cast_text_to_schema(spark, sf001).collect()
    assert rows and all(r["bad_values"] == 0 for r in rows)


def test_cast_report_counts_planted_bad_values(spark):
    # made-up text rows: a fraction, three decimals, a score outside smallint, a bad date
    df = spark.createDataFrame(
        [("o1", "1.5", "p", "s", "2022-01-01 00:00:00", "10.001", "1.00"),
         ("o2", "2", "p", "s", "not a date", "99999999.99", "1.00"),
         ("o3", None, "p", "s", None, "123456789.00", None)],
        "order_id string, order_item_id string, product_id string, seller_id string, "
        "shipping_limit_date string, price string, freight_value string")
    rows = {r["column_name"]: r["bad_values"] for r in publishing.cast_report({"order_items": df}).collect()}
    assert rows == {"order_id": 0, "order_item_id": 1, "product_id": 0, "seller_id": 0,
                    "shipping_limit_date": 1, "price": 2, "freight_value": 0}


def test_refresh_publishes_all_or_nothing(spark, sf001, tmp_path):
    target = str(tmp_path / "published")
    with pytest.raises(publishing.RefreshError) as failure:
        publishing.refresh_clean_tables(spark, sf001, target)
    assert "foreign_key" in str(failure.value)
    assert publishing.published_version(spark, target) is None
    report = failure.value.report.collect()
    assert [r["check_order"] for r in report] == list(range(1, 15))


def test_refresh_of_clean_data_publishes_and_keeps_previous_on_failure(spark, sf001, tmp_path):
    # Build a consistent copy of the tables by dropping orphan payments.
    src = str(tmp_path / "src")
    for name in ["customers", "order_headers", "order_items", "reviews", "products", "sellers", "category_translation"]:
        read_table(spark, sf001, name).write.parquet(f"{src}/{name}.parquet")
    orders = read_table(spark, sf001, "order_headers").select("order_id")
    read_table(spark, sf001, "payments").join(orders, "order_id", "left_semi").write.parquet(f"{src}/payments.parquet")
    translation = read_table(spark, sf001, "category_translation")
    products = read_table(spark, sf001, "products")
    known = translation.select("product_category_name")
    target = str(tmp_path / "published")
    report = publishing.refresh_clean_tables(spark, src, target)
    failed = [r for r in report.collect() if not r["passed"]]
    assert not failed, failed
    first = publishing.published_version(spark, target)
    assert first is not None
    assert products.count() == publishing.published_tables(spark, target)["products"].count()
    # A second source with an orphan payment must fail and leave the first version current.
    bad = str(tmp_path / "bad")
    for name in ["customers", "order_headers", "order_items", "reviews", "products", "sellers", "category_translation"]:
        read_table(spark, src, name).write.parquet(f"{bad}/{name}.parquet")
    # made-up orphan payment row
    orphan = spark.createDataFrame([("no-such-order", 1, "voucher", 1, decimal.Decimal("5.00"))],
                                   read_table(spark, src, "payments").schema)
    read_table(spark, src, "payments").unionByName(orphan).write.parquet(f"{bad}/payments.parquet")
    with pytest.raises(publishing.RefreshError):
        publishing.refresh_clean_tables(spark, bad, target)
    assert publishing.published_version(spark, target) == first
    assert known.count() > 0


def test_export_views_csv_round_trips(spark, sf001, tmp_path):
    rows = publishing.export_views_csv(spark, sf001, str(tmp_path / "views")).collect()
    assert {r["view_name"] for r in rows} == set(publishing.VIEW_NAMES)
    assert all(r["round_trip_equal"] for r in rows), rows
    for name in set(publishing.VIEW_NAMES) - {"rfm_customer_segments"}:
        assert len(list((tmp_path / "views" / name).glob("part-*"))) == 1


def test_load_score_export_rows_match_views(spark, sf001, tmp_path):
    rows = {r["view_name"]: r["rows"] for r in publishing.load_score_export(spark, sf001, str(tmp_path / "load")).collect()}
    from orderlens.plans import scoring, segments
    assert rows["rfm_customer_segments"] == scoring.rfm_customer_segments(spark, sf001).count()
    assert rows["segment_geography"] == segments.segment_geography(spark, sf001).count()
    assert spark.table("segment_satisfaction").count() == rows["segment_satisfaction"]


def test_validate_tables_reports_first_failure(spark, sf001):
    row = quality.validate_tables(spark, sf001).first()
    assert row["passed"] is False
    assert row["first_rule"] == "foreign_key"
    with pytest.raises(IntegrityError, match="foreign_key"):
        quality.validate_tables(spark, sf001, strict=True)


def test_raw_tables_read_back_from_csv(spark, sf0001, tmp_path):
    from orderlens.schemas import RAW_TABLES

    for name in RAW_TABLES:
        csv.write_csv(read_table(spark, sf0001, name), f"{tmp_path}/{name}.csv")
    tables = csv.read_csv_tables(spark, str(tmp_path))
    for name in RAW_TABLES:
        original = read_table(spark, sf0001, name)
        assert tables[name].exceptAll(original).count() == 0
        assert original.exceptAll(tables[name]).count() == 0


def test_export_clean_csv_round_trips_odd_rows(spark, tmp_path):
    from data_folders import data_root

    rows = publishing.export_clean_csv(spark, f"{data_root()}/odd", str(tmp_path / "odd_csv")).collect()
    assert len(rows) == 7
    assert all(r["round_trip_equal"] for r in rows), rows
