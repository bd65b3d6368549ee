"""Reading, refreshing, typing, loading and exporting the order tables.

A refresh reads the eight raw tables with declared schemas, cleans
products, runs every integrity check before writing anything, writes the
seven cleaned tables to a new version folder and publishes that version by
writing its commit marker last. Readers only ever see versions with a
marker, so a failed or interrupted refresh leaves the previous tables in
place, and a rerun publishes the same tables again.
"""

from __future__ import annotations

import datetime
import hashlib
import logging
import uuid

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from orderlens.operators import changes, cleaning, orders, quality, quarantine, scoring, segments
from orderlens.plans.context import OrderData
from orderlens.plans import quality as quality_plans
from orderlens.plans.quality import deduplicated_tables
from orderlens.schemas import (
    CLEAN_TABLES,
    FOREIGN_KEYS,
    NOT_NULL_COLUMNS,
    PRIMARY_KEYS,
    RAW_TABLES,
    clean_schema,
    declared_type_name,
)
from orderlens.session import checkpointed, is_missing_path, new_run_dir, shared_work_root
from orderlens.sources import csv
from orderlens.sources.tables import read_table, table_row_counts


class RefreshError(quality.IntegrityError):
    """A refresh stopped on a failed check; nothing was published."""

    def __init__(self, message: str, report: DataFrame):
        super().__init__(message)
        self.report = report


class CastError(ValueError):
    """Some text values do not convert exactly to their declared types."""


def read_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the eight raw tables with declared schemas; rows per table, repeats included.

    A missing table or a stored column type that differs from the declared
    one raises before any row is read.
    """
    tables = {name: read_table(spark, data_dir, name) for name in RAW_TABLES}
    return table_row_counts(tables)


def clean_tables(data: OrderData) -> dict[str, DataFrame]:
    """The seven tables a refresh publishes: exact repeats once, products cleaned."""
    tables = deduplicated_tables(data)
    tables["products"] = data.clean_products
    return {name: tables[name].select(*clean_schema(name).fieldNames()) for name in CLEAN_TABLES}


def new_version() -> str:
    now = datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{now}-{uuid.uuid4().hex[:12]}"


def commit_version(spark: SparkSession, base: str, version: str) -> None:
    """Make a written version the one that readers see."""
    spark.createDataFrame([(version,)], "version string").write.mode("errorifexists").parquet(f"{base}/_commit")


def published_version(spark: SparkSession, target_root: str) -> str | None:
    """Latest committed version under ``target_root``, or None."""
    try:
        commits = spark.read.parquet(f"{target_root}/versions/*/_commit")
    except AnalysisException as error:
        if not is_missing_path(error):
            raise
        return None
    row = commits.agg(F.max("version")).first()
    return row[0] if row else None


def published_tables(spark: SparkSession, target_root: str) -> dict[str, DataFrame]:
    """The seven tables of the latest committed version."""
    version = published_version(spark, target_root)
    if version is None:
        raise FileNotFoundError(f"nothing published under {target_root}")
    return {
        name: spark.read.schema(clean_schema(name)).parquet(f"{target_root}/versions/{version}/{name}")
        for name in CLEAN_TABLES
    }


def refresh_clean_tables(spark: SparkSession, raw_dir: str, target_root: str) -> DataFrame:
    """Clean, check and publish the seven tables together, or raise and publish nothing.

    Returns the 14-row check report (check_order, table_name, rule,
    violations, passed). On a failed check raises :class:`RefreshError`
    naming the first failure; the previously published version stays
    current.
    """
    data = OrderData(spark, raw_dir)
    for name in RAW_TABLES:
        data.table(name)
    # Deduplicating is a full shuffle per table: keep the result for both the
    # checks and the writes (memory, spilling to executor disk).
    deduped = {name: df.persist(StorageLevel.MEMORY_AND_DISK) for name, df in deduplicated_tables(data).items()}
    products = cleaning.clean_products(deduped["products"], deduped["category_translation"]).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        checks = quality.refresh_checks(deduped, products)
        rows = checks.orderBy("check_order").collect()
        report = spark.createDataFrame(rows, checks.schema)
        failing = [r for r in rows if r["violations"] > 0]
        if failing:
            first = failing[0]
            raise RefreshError(
                f"refresh stopped: check {first['check_order']} ({first['rule']} on {first['table_name']}) "
                f"found {first['violations']} violations; {len(failing)} checks failed",
                report,
            )
        version = new_version()
        base = f"{target_root}/versions/{version}"
        for name in CLEAN_TABLES:
            table = products if name == "products" else deduped[name]
            table.select(*clean_schema(name).fieldNames()).write.mode("errorifexists").parquet(f"{base}/{name}")
        commit_version(spark, base, version)
        return report
    finally:
        products.unpersist()
        for df in deduped.values():
            df.unpersist()


def clean_tables_root(spark: SparkSession, data_dir: str) -> str:
    """Where refreshes of ``data_dir`` publish, for :func:`published_tables`."""
    name = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{shared_work_root(spark)}/orderlens/clean_tables/{name}"


def refresh_clean_tables_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a refresh into :func:`clean_tables_root`; return its check report.

    When a check fails, the error is logged, the previous version stays
    published and the report shows which checks failed.
    """
    try:
        return refresh_clean_tables(spark, data_dir, clean_tables_root(spark, data_dir))
    except RefreshError as failure:
        logging.getLogger(__name__).error("%s", failure)
        return failure.report


OUTCOME_SCHEMA = StructType(
    [
        StructField("table_name", StringType(), False),
        StructField("outcome", StringType(), False),
        StructField("rows", LongType(), False),
    ]
)


def publish_good_rows(spark: SparkSession, raw_dir: str, target_root: str) -> DataFrame:
    """Publish the seven tables without the rows that can't be part of them.

    Where :func:`refresh_clean_tables` stops at a fault, this sets the faulty rows
    aside, with whatever refers to them, and publishes the others together, as
    the version that readers see next. The rows set aside are kept beside it with
    their reason; read them with :func:`quarantined_rows`.

    Columns: table_name, outcome, rows. For the outcomes see
    :func:`orderlens.operators.quarantine.row_outcomes`.
    """
    data = OrderData(spark, raw_dir)
    tables = {name: data.table(name) for name in RAW_TABLES} | {"products": data.clean_products}
    version = new_version()
    base = f"{target_root}/versions/{version}"
    published, found = {}, []
    for name in CLEAN_TABLES:  # parents come first
        rows = tables[name].select(*clean_schema(name).fieldNames())
        judged = quarantine.row_outcomes(name, rows, published).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            good = F.col("outcome") == quarantine.PUBLISHED
            judged.where(good).drop("outcome").write.mode("errorifexists").parquet(f"{base}/{name}")
            judged.where(~good).write.mode("errorifexists").parquet(f"{base}/_quarantine/{name}")
            counts = judged.groupBy("outcome").agg(F.count(F.lit(1)).alias("rows")).collect()
        finally:
            judged.unpersist()
        found += [(name, row["outcome"], row["rows"]) for row in counts]
        published[name] = spark.read.schema(clean_schema(name)).parquet(f"{base}/{name}")
    commit_version(spark, base, version)
    return spark.createDataFrame(found, OUTCOME_SCHEMA)


def quarantined_rows(spark: SparkSession, target_root: str, table: str) -> DataFrame:
    """Rows of ``table`` that the current version leaves out, with their ``outcome``."""
    version = published_version(spark, target_root)
    schema = StructType([*clean_schema(table).fields, StructField("outcome", StringType())])
    return spark.read.schema(schema).parquet(f"{target_root}/versions/{version}/_quarantine/{table}")


def quarantine_and_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all consistent rows into :func:`clean_tables_root`; rows per table and outcome."""
    return publish_good_rows(spark, data_dir, clean_tables_root(spark, data_dir))


def write_changes(old: dict[str, DataFrame], new: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """What changed between two versions of tables, to bring copies up to date.

    The changes of each table, new rows included, are written to a folder of its
    name below ``out_dir``; :func:`orderlens.operators.changes.apply_changes`
    makes them. Columns: table_name, key_1, key_2, change, changed_columns.
    """
    parts = []
    for name, table in new.items():
        key = PRIMARY_KEYS[name]
        changes.row_changes(old[name], table, key).write.mode("errorifexists").parquet(f"{out_dir}/{name}")
        written = table.sparkSession.read.parquet(f"{out_dir}/{name}")
        keys = [F.col(c).cast("string") for c in key] + [F.lit(None).cast("string")]
        parts.append(
            written.select(F.lit(name).alias("table_name"), keys[0].alias("key_1"), keys[1].alias("key_2"), "change", "changed_columns")
        )
    return _union(parts)


def export_clean_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the seven cleaned tables as CSV data sets and verify each round trip.

    Columns: table_name, rows (data rows written), round_trip_equal.
    """
    out_dir = out_dir or new_run_dir(spark, "clean_csv")
    tables = {
        name: checkpointed(df) for name, df in clean_tables(OrderData(spark, data_dir)).items()
    }
    parts = []
    for name in CLEAN_TABLES:
        path = f"{out_dir}/{name}"
        csv.write_csv(tables[name], path)
        written = csv.read_csv(spark, path, clean_schema(name))
        parts.append(csv.round_trip_report("table_name", name, tables[name], written))
    return _union(parts)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def text_copies(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Every column turned to text (NULL stays NULL)."""
    return {name: df.select(*[F.col(c).cast("string").alias(c) for c in df.columns]) for name, df in tables.items()}


def _bad_value(text: F.Column, type_name: str) -> F.Column:
    present = text.isNotNull()
    if type_name == "text":
        return F.lit(False)
    if type_name.startswith("decimal"):
        wide = text.try_cast("decimal(38,18)")
        narrow = text.try_cast(type_name)
        return present & (wide.isNull() | narrow.isNull() | (wide != narrow))
    return present & text.try_cast(type_name).isNull()


CAST_REPORT_SCHEMA = StructType(
    [
        StructField("table_name", StringType(), False),
        StructField("column_name", StringType(), False),
        StructField("target_type", StringType(), False),
        StructField("bad_values", LongType(), False),
    ]
)


def cast_report(texts: dict[str, DataFrame]) -> DataFrame:
    """Per column, the non-NULL texts that do not convert exactly to the declared type."""
    parts = []
    for name, df in texts.items():
        cols = df.columns
        counts = df.agg(
            *[F.count_if(_bad_value(F.col(c), declared_type_name(name, c))).alias(c) for c in cols]
        )
        long = counts.unpivot([], cols, "column_name", "bad_values")
        types = F.create_map(*[x for c in cols for x in (F.lit(c), F.lit(declared_type_name(name, c)))])
        parts.append(
            long.select(
                F.lit(name).alias("table_name"),
                "column_name",
                types[F.col("column_name")].alias("target_type"),
                F.col("bad_values").cast("long"),
            )
        )
    return _union(parts)


def typed_tables(texts: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Cast text copies to their declared types; a bad value fails the job (ANSI casts)."""
    out = {}
    for name, df in texts.items():
        schema = clean_schema(name)
        out[name] = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    return out


def cast_text_to_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values of text copies of the cleaned tables that fail to cast; fail if any do."""
    texts = text_copies(clean_tables(OrderData(spark, data_dir)))
    rows = cast_report(texts).collect()
    bad = [r for r in rows if r["bad_values"] > 0]
    if bad:
        raise CastError(
            "values fail to cast: "
            + ", ".join(f"{r['table_name']}.{r['column_name']} ({r['bad_values']})" for r in bad)
        )
    return spark.createDataFrame(rows, CAST_REPORT_SCHEMA)


VIEW_NAMES = ("rfm_customer_segments", "segment_category_analysis", "segment_satisfaction", "segment_geography")


def analysis_views(tables: dict[str, DataFrame], products_cleaned: DataFrame) -> dict[str, DataFrame]:
    """The four analysis views over typed tables, all from one stored table of customers."""
    delivered = orders.delivered_orders(tables["order_headers"], tables["customers"])
    values = orders.order_values(tables["payments"])
    rfm = scoring.rfm_customer_segments(scoring.rfm_values(delivered, values))
    items = tables["order_items"].select("order_id", "order_item_id", "product_id", "price").distinct()
    reviews = tables["reviews"].select("review_id", "order_id", "review_score").distinct()
    views = {
        "rfm_customer_segments": rfm,
        "segment_category_analysis": segments.segment_category_analysis(rfm, delivered, items, products_cleaned),
        "segment_satisfaction": segments.segment_satisfaction(rfm, delivered, reviews),
        "segment_geography": segments.segment_geography(rfm),
    }
    for name, view in views.items():
        view.createOrReplaceTempView(name)
    return views


def export_views_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the four analysis views as CSV data sets with stable column names.

    The views with one row per segment and category or state are one file
    each; the one with a row per customer is written in parts.
    Columns: view_name, rows, round_trip_equal.
    """
    out_dir = out_dir or new_run_dir(spark, "views_csv")
    data = OrderData(spark, data_dir)
    tables = {name: data.table(name) for name in RAW_TABLES}
    views = analysis_views(tables, data.clean_products)
    parts = []
    for name in VIEW_NAMES:
        path = f"{out_dir}/{name}"
        csv.write_csv(views[name], path, one_file=name != "rfm_customer_segments")
        written = csv.read_csv(spark, path, views[name].schema)
        parts.append(csv.round_trip_report("view_name", name, views[name], written))
    return _union(parts)


def load_score_export(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Type the cleaned tables, load them as one unit, register and export the four views.

    The typed tables are staged and committed together (marker written
    last); the views are computed from the committed tables with the scores
    computed once, registered under their stable names and exported as CSV
    data sets. Columns: view_name, rows (data rows in the exported files).
    """
    work_dir = work_dir or new_run_dir(spark, "load")
    texts = text_copies(clean_tables(OrderData(spark, data_dir)))
    bad = [r for r in cast_report(texts).collect() if r["bad_values"] > 0]
    if bad:
        raise CastError(f"load aborted: {len(bad)} columns hold values that do not cast")
    typed = typed_tables(texts)
    version = new_version()
    base = f"{work_dir}/versions/{version}"
    for name in CLEAN_TABLES:
        typed[name].write.mode("errorifexists").parquet(f"{base}/{name}")
    commit_version(spark, base, version)
    loaded = published_tables(spark, work_dir)
    views = analysis_views(loaded, loaded["products"])
    parts = []
    for name in VIEW_NAMES:
        path = f"{work_dir}/export/{name}"
        csv.write_csv(views[name], path, one_file=name != "rfm_customer_segments")
        written = csv.read_csv(spark, path, views[name].schema)
        parts.append(written.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("view_name"), "rows"))
    return _union(parts)



# The refresh job's report is the ordered check list the quality plans state.
REFRESH_CLEAN_TABLES_SQL = quality_plans.REFRESH_CLEAN_TABLES_SQL



def _outcomes_sql(table: str) -> str:
    """CTEs judging one table's rows after its parents' (named <table>_rows, with outcome)."""
    key = PRIMARY_KEYS[table]
    missing = " OR ".join(f"{c} IS NULL" for t, c in NOT_NULL_COLUMNS if t == table)
    bad_score = "WHEN review_score NOT BETWEEN 1 AND 5 THEN 'bad_score'" if table == "reviews" else ""
    lost = [
        f"NOT EXISTS (SELECT 1 FROM {parent}_rows p WHERE p.outcome = 'published' AND p.{parent_column} = f.{column})"
        for child, column, parent, parent_column in FOREIGN_KEYS
        if child == table
    ]
    source = f"({quality_plans.CLEAN_PRODUCTS_SQL})" if table == "products" else f"(SELECT DISTINCT * FROM {table})"
    return f"""{table}_faults AS (
    SELECT *, CASE WHEN {missing} THEN 'missing_value' {bad_score} END AS fault FROM {source}
),
{table}_rows AS (
    SELECT *, CASE WHEN fault IS NOT NULL THEN fault
                   WHEN COUNT(*) FILTER (WHERE fault IS NULL) OVER (PARTITION BY {', '.join(key)}) > 1 THEN 'repeated_key'
                   WHEN {' OR '.join(lost) or 'FALSE'} THEN 'lost_reference' ELSE 'published' END AS outcome
    FROM {table}_faults f
)"""


QUARANTINE_AND_PUBLISH_SQL = (
    "WITH "
    + ",\n".join(_outcomes_sql(t) for t in CLEAN_TABLES)
    + "\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, outcome, CAST(COUNT(*) AS BIGINT) AS rows FROM {t}_rows GROUP BY outcome"
        for t in CLEAN_TABLES
    )
)

READ_RAW_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows FROM {t}" for t in RAW_TABLES
)

EXPORT_CLEAN_CSV_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows, TRUE AS round_trip_equal "
    f"FROM (SELECT DISTINCT * FROM {t})"
    for t in CLEAN_TABLES
)

CAST_TEXT_TO_SCHEMA_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, '{declared_type_name(t, c)}' AS target_type, "
    f"CAST(0 AS BIGINT) AS bad_values"
    for t in CLEAN_TABLES
    for c in clean_schema(t).fieldNames()
)
