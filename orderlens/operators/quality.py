"""Integrity checks on the order tables and on the customer scores.

Every check is a distributed aggregate that returns a small report
DataFrame of violation counts; nothing but those counts reaches the driver.
The gate (:func:`validate`) turns a report into a pass/fail decision.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.schemas import FOREIGN_KEYS, NOT_NULL_COLUMNS, PRIMARY_KEYS


class IntegrityError(ValueError):
    """An integrity check failed; the message names the first failure."""


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _count(df: DataFrame) -> Column:
    """Row count of a DataFrame as a scalar subquery."""
    return df.agg(F.count(F.lit(1))).scalar()


def row_digests(df: DataFrame, key: Sequence[str] = ()) -> DataFrame:
    """``key`` and 128 bits of hash over each whole row, NULLs told apart.

    Stands for the row when equal rows are counted, so that long texts aren't
    shuffled.
    """
    nulls = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in df.columns])
    return df.select(*key, F.xxhash64(nulls, *df.columns).alias("_digest"), F.xxhash64(*df.columns, nulls).alias("_second"))


def primary_key_report(
    tables: Mapping[str, DataFrame], keys: Mapping[str, Sequence[str]] = PRIMARY_KEYS
) -> DataFrame:
    """Surplus rows on each table's key and how many rows are exact repeats.

    Columns: table_name, key_columns, rows, surplus_rows, exact_repeats.
    NULL key values equal each other, as in a grouping.
    """
    parts = []
    for table, key in keys.items():
        df = tables[table]
        distinct_keys = _count(df.select(*key).distinct())
        distinct_whole = _count(row_digests(df, key).distinct())
        parts.append(
            df.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(table).alias("table_name"),
                F.lit(",".join(key)).alias("key_columns"),
                "rows",
                (F.col("rows") - distinct_keys).alias("surplus_rows"),
                (F.col("rows") - distinct_whole).alias("exact_repeats"),
            )
        )
    return _union(parts)


def orphan_count(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> Column:
    """Child rows whose reference is NULL or matches no parent key (scalar).

    Rows are counted per reference first, so a parent with very many children
    sends one row per task to the join.
    """
    parent_keys = parent.select(F.col(parent_column).alias("_parent_key"))
    references = child.groupBy(column).agg(F.count(F.lit(1)).alias("_rows"))
    orphans = references.join(parent_keys, F.col(column) == F.col("_parent_key"), "left_anti")
    return orphans.agg(F.coalesce(F.sum("_rows"), F.lit(0))).scalar()


def foreign_key_report(
    tables: Mapping[str, DataFrame],
    relationships: Sequence[tuple[str, str, str, str]] = FOREIGN_KEYS,
) -> DataFrame:
    """Orphan child rows per relationship.

    Columns: child_table, child_column, parent_table, orphans.
    """
    parts = []
    for child, column, parent, parent_column in relationships:
        orphans = orphan_count(tables[child], column, tables[parent], parent_column)
        parts.append(
            tables[child]
            .agg(F.count(F.lit(1)).alias("_rows"))
            .select(
                F.lit(child).alias("child_table"),
                F.lit(column).alias("child_column"),
                F.lit(parent).alias("parent_table"),
                orphans.alias("orphans"),
            )
        )
    return _union(parts)


def translation_report(clean_products: DataFrame) -> DataFrame:
    """Cleaned product rows without an English category, and their distinct names."""
    missing = F.col("product_category_name_english").isNull()
    return clean_products.agg(
        F.count_if(missing).alias("untranslated_rows"),
        F.count_distinct(F.when(missing, F.col("product_category_name"))).alias("untranslated_names"),
    )


def not_null_report(
    tables: Mapping[str, DataFrame], columns: Sequence[tuple[str, str]] = NOT_NULL_COLUMNS
) -> DataFrame:
    """NULL count of every column declared NOT NULL; one aggregate per table.

    Columns: table_name, column_name, null_rows.
    """
    by_table: dict[str, list[str]] = {}
    for table, column in columns:
        by_table.setdefault(table, []).append(column)
    parts = []
    for table, cols in by_table.items():
        counts = tables[table].agg(
            *[F.count_if(F.col(c).isNull()).alias(c) for c in cols]
        )
        parts.append(
            counts.unpivot([], cols, "column_name", "null_rows").select(
                F.lit(table).alias("table_name"), "column_name", "null_rows"
            )
        )
    return _union(parts)


def _numeric_10_2_violation(c: Column) -> Column:
    return (F.abs(c) >= F.lit(100000000)) | (c != F.round(c, 2))


# (table, column, rule name, violation test); NULL passes every rule.
DOMAIN_RULES: tuple[tuple[str, str, str], ...] = (
    ("reviews", "review_score", "between_1_5"),
    ("customers", "customer_zip_code_prefix", "length_5"),
    ("sellers", "seller_zip_code_prefix", "length_5"),
    ("customers", "customer_state", "length_2"),
    ("sellers", "seller_state", "length_2"),
    ("order_items", "price", "numeric_10_2"),
    ("order_items", "freight_value", "numeric_10_2"),
    ("payments", "payment_value", "numeric_10_2"),
)


def _violates(rule: str, c: Column) -> Column:
    if rule == "between_1_5":
        return ~c.between(1, 5)
    if rule == "length_5":
        return F.length(c) != 5
    if rule == "length_2":
        return F.length(c) != 2
    if rule == "numeric_10_2":
        return _numeric_10_2_violation(c.cast("decimal(38,10)"))
    raise ValueError(f"unknown rule {rule}")


def domain_report(tables: Mapping[str, DataFrame], rules=DOMAIN_RULES) -> DataFrame:
    """Values outside their declared domain, one row per rule.

    Columns: table_name, column_name, rule, violations.
    """
    by_table: dict[str, list[tuple[str, str]]] = {}
    for table, column, rule in rules:
        by_table.setdefault(table, []).append((column, rule))
    parts = []
    for table, checks in by_table.items():
        counts = tables[table].agg(
            *[
                F.count_if(F.coalesce(_violates(rule, F.col(column)), F.lit(False))).alias(
                    f"{column}|{rule}"
                )
                for column, rule in checks
            ]
        )
        long = counts.unpivot([], [f"`{c}|{r}`" for c, r in checks], "_check", "violations")
        parts.append(
            long.select(
                F.lit(table).alias("table_name"),
                F.split("_check", r"\|")[0].alias("column_name"),
                F.split("_check", r"\|")[1].alias("rule"),
                "violations",
            )
        )
    return _union(parts)


def refresh_checks(tables: Mapping[str, DataFrame], clean_products: DataFrame) -> DataFrame:
    """The 14 ordered checks that gate a refresh.

    ``tables`` hold the raw tables with exact repeats already removed;
    products are checked in their cleaned form. Rows 1-7 are primary keys,
    8-13 foreign keys, 14 the translation.

    Columns: check_order, table_name, rule, violations, passed.
    """
    checked = dict(tables)
    checked["products"] = clean_products
    parts = []
    order = 0
    for table, key in PRIMARY_KEYS.items():
        order += 1
        df = checked[table]
        distinct_keys = _count(df.select(*key).distinct())
        parts.append(
            df.agg(F.count(F.lit(1)).alias("_rows")).select(
                F.lit(order).alias("check_order"),
                F.lit(table).alias("table_name"),
                F.lit("primary_key").alias("rule"),
                (F.col("_rows") - distinct_keys).alias("violations"),
            )
        )
    for child, column, parent, parent_column in FOREIGN_KEYS:
        order += 1
        orphans = orphan_count(checked[child], column, checked[parent], parent_column)
        parts.append(
            checked[child]
            .agg(F.count(F.lit(1)).alias("_rows"))
            .select(
                F.lit(order).alias("check_order"),
                F.lit(child).alias("table_name"),
                F.lit("foreign_key").alias("rule"),
                orphans.alias("violations"),
            )
        )
    order += 1
    parts.append(
        clean_products.agg(
            F.count_if(F.col("product_category_name_english").isNull()).alias("violations")
        ).select(
            F.lit(order).alias("check_order"),
            F.lit("products").alias("table_name"),
            F.lit("translation").alias("rule"),
            "violations",
        )
    )
    report = _union(parts)
    return report.select(
        F.col("check_order").cast("int"),
        "table_name",
        "rule",
        F.col("violations").cast("long"),
        (F.col("violations") == 0).alias("passed"),
    )


def gate_summary(report: DataFrame) -> DataFrame:
    """One-row verdict over an ordered check report.

    Columns: passed, first_check, first_table, first_rule, first_violations,
    failed_checks.
    """
    failing = F.col("violations") > 0
    first = F.min(
        F.when(failing, F.struct("check_order", "table_name", "rule", "violations"))
    )
    summary = report.agg(first.alias("_first"), F.count_if(failing).alias("_failed"))
    return summary.select(
        (F.col("_failed") == 0).alias("passed"),
        F.col("_first.check_order").cast("int").alias("first_check"),
        F.col("_first.table_name").alias("first_table"),
        F.col("_first.rule").alias("first_rule"),
        F.coalesce(F.col("_first.violations"), F.lit(0)).cast("long").alias("first_violations"),
        F.col("_failed").cast("int").alias("failed_checks"),
    )


def validate(report: DataFrame) -> DataFrame:
    """The one-row verdict; raises :class:`IntegrityError` if a check failed."""
    summary = gate_summary(report)
    verdict = summary.first()
    if not verdict["passed"]:
        raise IntegrityError(
            f"check {verdict['first_check']} failed: {verdict['first_rule']} on "
            f"{verdict['first_table']} ({verdict['first_violations']} violations, "
            f"{verdict['failed_checks']} failing checks)"
        )
    return report.sparkSession.createDataFrame([verdict], summary.schema)


def rfm_checks(rfm: DataFrame, order_headers: DataFrame, payments: DataFrame) -> DataFrame:
    """Checks on the scored customers.

    ``unique_customer``: rows minus distinct customers; ``scores_in_range``:
    rows with a score outside 1 to 5; ``revenue_conserved``: total monetary
    minus the payments of delivered orders (exact decimals). Each passes at 0.

    Columns: check, value decimal(20,2), passed.
    """
    from orderlens.sources.tables import distinct_rows

    out_of_range = ~(
        F.col("r_score").between(1, 5) & F.col("f_score").between(1, 5) & F.col("m_score").between(1, 5)
    )
    stats = rfm.agg(
        (F.count(F.lit(1)) - F.count_distinct("customer_unique_id")).alias("unique_customer"),
        F.count_if(F.coalesce(out_of_range, F.lit(True))).alias("scores_in_range"),
        F.coalesce(F.sum("monetary"), F.lit(0)).cast("decimal(20,2)").alias("_revenue"),
    )
    delivered_ids = order_headers.where(F.col("order_status") == "delivered").select("order_id")
    paid = distinct_rows(payments, "payments", ["order_id", "payment_sequential", "payment_value"])
    delivered_payments = paid.join(delivered_ids, "order_id", "left_semi").agg(
        F.coalesce(F.sum("payment_value"), F.lit(0)).cast("decimal(20,2)")
    ).scalar()
    gap = (F.col("_revenue") - delivered_payments).cast("decimal(20,2)")
    long = stats.select(
        F.col("unique_customer").cast("decimal(20,2)").alias("unique_customer"),
        F.col("scores_in_range").cast("decimal(20,2)").alias("scores_in_range"),
        gap.alias("revenue_conserved"),
    ).unpivot([], ["unique_customer", "scores_in_range", "revenue_conserved"], "check", "value")
    return long.select("check", "value", (F.col("value") == 0).alias("passed"))
