"""Reading the raw order tables with their declared schemas.

Each table is one Parquet data set named ``<table>.parquet`` under a data
directory. The stored schema is checked against the declared one before any
row is read, so a drifted column type is an error and never a silent NULL.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from orderlens.schemas import RAW_SCHEMAS, REPEATABLE_TABLES


class TableReadError(ValueError):
    """A raw table is missing or its stored schema differs from the declared one."""


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def _check_stored_schema(stored, table: str) -> None:
    declared = RAW_SCHEMAS[table]
    stored_types = {f.name: f.dataType for f in stored.fields}
    for field in declared.fields:
        if field.name not in stored_types:
            raise TableReadError(f"table {table!r}: column {field.name!r} is missing")
        if stored_types[field.name] != field.dataType:
            raise TableReadError(
                f"table {table!r}: column {field.name!r} is stored as "
                f"{stored_types[field.name].simpleString()}, declared "
                f"{field.dataType.simpleString()}"
            )


def read_table(spark: SparkSession, data_dir: str, table: str, check: bool = True) -> DataFrame:
    """Read one raw table with its declared schema.

    The files are listed once: the stored Parquet schema (from a footer, no
    data scan) is compared with the declared one, and the declared columns
    are selected in their declared order. With ``check=False`` the declared
    schema is imposed on the read instead.
    """
    path = table_path(data_dir, table)
    declared = RAW_SCHEMAS[table]
    if not check:
        return spark.read.schema(declared).parquet(path)
    try:
        stored = spark.read.parquet(path)
    except AnalysisException as exc:
        raise TableReadError(f"table {table!r} not found at {path}") from exc
    _check_stored_schema(stored.schema, table)
    return stored.select(*declared.fieldNames())


def read_raw_tables(
    spark: SparkSession, data_dir: str, tables: Iterable[str] | None = None
) -> dict[str, DataFrame]:
    """Read the named raw tables (all eight by default) as lazy DataFrames."""
    names = tuple(tables) if tables is not None else tuple(RAW_SCHEMAS)
    return {name: read_table(spark, data_dir, name) for name in names}


def distinct_rows(df: DataFrame, table: str, columns: Iterable[str] | None = None) -> DataFrame:
    """Drop exact repeated rows of a table, keeping only ``columns``.

    Rows of a repeatable table that agree on its key are whole copies, so the
    key columns plus the wanted columns are enough to deduplicate: the
    projection happens before the shuffle and the aggregate stays hash based
    with a map-side pre-aggregation, which also collapses a huge group of
    copies before it leaves its task. Tables whose key is unique are returned
    as they are.
    """
    wanted = list(dict.fromkeys(columns)) if columns is not None else df.columns
    key = REPEATABLE_TABLES.get(table)
    if key is None:
        return df.select(*wanted)
    keep = list(dict.fromkeys([*key, *wanted]))
    deduped = df.select(*keep).distinct()
    return deduped.select(*wanted) if keep != wanted else deduped


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table with its stored row count, repeats included."""
    from pyspark.sql import functions as F

    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        for name, df in tables.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
