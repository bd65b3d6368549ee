"""Cleaning and integrity-check jobs over the raw tables, with reference SQL."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import cleaning, places, quality
from orderlens.plans.context import OrderData
from orderlens.plans.segments import CLEAN_PRODUCTS_CTE
from orderlens.schemas import FOREIGN_KEYS, NOT_NULL_COLUMNS, PRIMARY_KEYS, PRODUCT_MEASURES, RAW_TABLES

FIXED_NAMES_SQL = "('unknown', 'pc_gamer', 'portateis_cozinha_e_preparadores_de_alimentos')"

CATEGORY_LOOKUP_SQL = f"""
SELECT 'unknown' AS product_category_name, 'unknown' AS product_category_name_english, 'fixed' AS source
UNION ALL SELECT 'pc_gamer', 'pc_gamer', 'override'
UNION ALL SELECT 'portateis_cozinha_e_preparadores_de_alimentos', 'portable_kitchen_food_processors', 'override'
UNION ALL SELECT DISTINCT product_category_name, product_category_name_english, 'table'
FROM category_translation
WHERE product_category_name IS NOT NULL AND product_category_name NOT IN {FIXED_NAMES_SQL}
"""

_MEASURES_SQL = ",\n       ".join(f"CAST(p.{raw} AS INTEGER) AS {clean}" for raw, clean in PRODUCT_MEASURES)

CLEAN_PRODUCTS_SQL = (
    "WITH "
    + CLEAN_PRODUCTS_CTE
    + f"""
SELECT p.product_id, COALESCE(p.product_category_name, 'unknown') AS product_category_name,
       {_MEASURES_SQL},
       l.english AS product_category_name_english
FROM (SELECT DISTINCT * FROM products) p
LEFT JOIN lookup l ON l.name = COALESCE(p.product_category_name, 'unknown')"""
)

CHECK_TRANSLATION_SQL = (
    "WITH "
    + CLEAN_PRODUCTS_CTE
    + """
SELECT CAST(COUNT(*) FILTER (WHERE product_category_name_english IS NULL) AS BIGINT) AS untranslated_rows,
       CAST(COUNT(DISTINCT product_category_name) FILTER (WHERE product_category_name_english IS NULL)
            AS BIGINT) AS untranslated_names
FROM cp"""
)

CHECK_PRIMARY_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{','.join(k)}' AS key_columns, CAST(COUNT(*) AS BIGINT) AS rows, "
    f"CAST(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT {', '.join(k)} FROM {t})) AS BIGINT) "
    f"AS surplus_rows, "
    f"CAST(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {t})) AS BIGINT) AS exact_repeats "
    f"FROM {t}"
    for t, k in PRIMARY_KEYS.items()
)


def _orphans_sql(child: str, column: str, parent: str, parent_column: str) -> str:
    return (
        f"(SELECT COUNT(*) FROM {child} c WHERE c.{column} IS NULL OR NOT EXISTS "
        f"(SELECT 1 FROM {parent} p WHERE p.{parent_column} = c.{column}))"
    )


CHECK_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS child_table, '{col}' AS child_column, '{p}' AS parent_table, "
    f"CAST({_orphans_sql(c, col, p, pc)} AS BIGINT) AS orphans"
    for c, col, p, pc in FOREIGN_KEYS
)

CHECK_NOT_NULL_SQL = (
    "WITH "
    + CLEAN_PRODUCTS_CTE
    + "\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
        f"CAST(COUNT(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_rows "
        f"FROM {'(SELECT * FROM cp)' if t == 'products' else t}"
        for t, c in NOT_NULL_COLUMNS
    )
)

_DOMAIN_TEST_SQL = {
    "between_1_5": "{c} NOT BETWEEN 1 AND 5",
    "length_5": "length({c}) <> 5",
    "length_2": "length({c}) <> 2",
    "numeric_10_2": "(abs({c}) >= 100000000 OR {c} <> round({c}, 2))",
}

CHECK_DOMAINS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, '{rule}' AS rule, "
    f"CAST(COUNT(*) FILTER (WHERE {_DOMAIN_TEST_SQL[rule].format(c=c)}) AS BIGINT) AS violations FROM {t}"
    for t, c, rule in quality.DOMAIN_RULES
)


def _refresh_checks_sql() -> str:
    deduped = {t: f"(SELECT DISTINCT * FROM {t})" for t in RAW_TABLES if t != "products"}
    deduped["products"] = "(SELECT * FROM cp)"
    parts = []
    order = 0
    for t, k in PRIMARY_KEYS.items():
        order += 1
        parts.append(
            f"SELECT {order} AS check_order, '{t}' AS table_name, 'primary_key' AS rule, "
            f"(SELECT COUNT(*) FROM {deduped[t]}) - "
            f"(SELECT COUNT(*) FROM (SELECT DISTINCT {', '.join(k)} FROM {deduped[t]})) AS violations"
        )
    for c, col, p, pc in FOREIGN_KEYS:
        order += 1
        parts.append(
            f"SELECT {order}, '{c}', 'foreign_key', (SELECT COUNT(*) FROM {deduped[c]} ch "
            f"WHERE ch.{col} IS NULL OR NOT EXISTS (SELECT 1 FROM {deduped[p]} pa WHERE pa.{pc} = ch.{col}))"
        )
    order += 1
    parts.append(
        f"SELECT {order}, 'products', 'translation', "
        f"(SELECT COUNT(*) FROM cp WHERE product_category_name_english IS NULL)"
    )
    return (
        "WITH "
        + CLEAN_PRODUCTS_CTE
        + ",\nchecks AS (\n"
        + "\nUNION ALL\n".join(parts)
        + "\n)"
    )


REFRESH_CHECKS_CTE = _refresh_checks_sql()

REFRESH_CLEAN_TABLES_SQL = (
    REFRESH_CHECKS_CTE
    + """
SELECT CAST(check_order AS INTEGER) AS check_order, table_name, rule, CAST(violations AS BIGINT) AS violations,
       violations = 0 AS passed
FROM checks"""
)

VALIDATE_TABLES_SQL = (
    REFRESH_CHECKS_CTE
    + """,
first_fail AS (SELECT * FROM checks WHERE violations > 0 ORDER BY check_order LIMIT 1)
SELECT (SELECT COUNT(*) FROM checks WHERE violations > 0) = 0 AS passed,
       CAST((SELECT check_order FROM first_fail) AS INTEGER) AS first_check,
       (SELECT table_name FROM first_fail) AS first_table,
       (SELECT rule FROM first_fail) AS first_rule,
       CAST(COALESCE((SELECT violations FROM first_fail), 0) AS BIGINT) AS first_violations,
       CAST((SELECT COUNT(*) FROM checks WHERE violations > 0) AS INTEGER) AS failed_checks"""
)


def _raw(data: OrderData) -> dict[str, DataFrame]:
    return {name: data.table(name) for name in RAW_TABLES}


def deduplicated_tables(data: OrderData) -> dict[str, DataFrame]:
    """The raw tables with exact repeated rows counted once."""
    return {name: data.rows(name) for name in RAW_TABLES}


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products with integer measures, labelled and translated categories."""
    return OrderData(spark, data_dir).clean_products


def category_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category translation lookup with fixed precedence."""
    return cleaning.category_lookup(OrderData(spark, data_dir).table("category_translation"))


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surplus rows on each raw table's key and exact repeats."""
    return quality.primary_key_report(_raw(OrderData(spark, data_dir)))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orphan child rows over the six relationships, every stored row counted."""
    return quality.foreign_key_report(_raw(OrderData(spark, data_dir)))


def check_translation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned product rows without an English category."""
    return quality.translation_report(OrderData(spark, data_dir).clean_products)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULLs in every column declared NOT NULL, products in cleaned form."""
    data = OrderData(spark, data_dir)
    tables = _raw(data)
    tables["products"] = data.clean_products
    return quality.not_null_report(tables)


def check_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values outside their declared domain, one row per rule."""
    return quality.domain_report(_raw(OrderData(spark, data_dir)))


def refresh_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 14 ordered checks that gate a refresh (exact repeats counted once)."""
    data = OrderData(spark, data_dir)
    return quality.refresh_checks(deduplicated_tables(data), data.clean_products)


def validate_tables(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """One-row verdict of the refresh checks.

    A failed check is logged as an error; with ``strict`` it is raised.
    """
    report = refresh_checks(spark, data_dir)
    if strict:
        return quality.validate(report)
    summary = quality.gate_summary(report)
    verdict = summary.first()
    if not verdict["passed"]:
        logging.getLogger(__name__).error(
            "check %s failed: %s on %s", verdict["first_check"], verdict["first_rule"], verdict["first_table"]
        )
    return spark.createDataFrame([verdict], summary.schema)


def repair_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and sellers with full postal codes and one spelling per city."""
    data = OrderData(spark, data_dir)
    rows = [
        data.table(table).distinct().select(
            F.lit(role).alias("role"),
            F.col(f"{role}_id").alias("id"),
            F.col(f"{role}_zip_code_prefix").alias("zip_code_prefix"),
            F.col(f"{role}_city").alias("city"),
            F.col(f"{role}_state").alias("state"),
        )
        for role, table in (("customer", "customers"), ("seller", "sellers"))
    ]
    return places.repair_places(rows[0].unionByName(rows[1]))
