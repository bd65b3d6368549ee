"""CSV data sets that survive a round trip unchanged.

Free text (review comments) holds commas, quotes, CR LF line breaks, outer
spaces and accents, zip codes hold leading zeros, and NULL must stay
distinct from the empty string. Spark's defaults trim spaces, write ISO
``T`` timestamps and read a quoted empty string back as NULL, so every
option that matters is set explicitly here.

Written NULLs are empty unquoted fields; empty strings are written as
``""``. On reading, an unquoted empty field is NULL and a quoted one is the
empty string; the reader's ``nullValue`` is set to a NUL character so that
no non-empty text is mistaken for NULL (a text value consisting of exactly
one NUL character is the one value that does not survive).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

WRITE_OPTIONS: dict[str, str] = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
    "nullValue": "",
    "emptyValue": '""',
    "encoding": "UTF-8",
}

READ_OPTIONS: dict[str, str] = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "mode": "FAILFAST",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
    "nullValue": "\u0000",
    "emptyValue": "",
    "enforceSchema": "false",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str, one_file: bool = False) -> None:
    """Write a CSV data set (a folder of part files, each with a header).

    ``one_file`` is for results whose size has a bound: one task writes them.
    """
    if one_file:
        df = df.repartition(1)
    df.write.mode("errorifexists").options(**WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV data set with a declared schema; a malformed row is an error."""
    return spark.read.schema(schema).options(**READ_OPTIONS).csv(path)


def multiset_difference(a: DataFrame, b: DataFrame) -> Column:
    """Rows in one DataFrame but not the other, counting duplicates (a scalar subquery)."""
    diff = a.exceptAll(b).unionByName(b.exceptAll(a))
    return diff.agg(F.count(F.lit(1))).scalar()


def round_trip_report(name_column: str, name: str, original: DataFrame, written: DataFrame) -> DataFrame:
    """One row: the name, the rows read back, and whether the multisets are equal."""
    difference = multiset_difference(original, written)
    return written.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(name).alias(name_column), "rows", (difference == 0).alias("round_trip_equal")
    )


def read_csv_tables(spark: SparkSession, csv_dir: str, tables=None) -> dict[str, DataFrame]:
    """Read raw tables stored as CSV data sets ``<csv_dir>/<table>.csv`` with declared schemas.

    Nothing is inferred: zip codes stay text with their leading zeros, dates
    are read as timestamps without zone, and a malformed row or a missing
    table is an error. Free text may span lines, so the files are read in
    multi-line mode (each file is then one split); convert to Parquet once.
    """
    from orderlens.schemas import RAW_SCHEMAS

    names = tuple(tables) if tables is not None else tuple(RAW_SCHEMAS)
    return {name: read_csv(spark, f"{csv_dir.rstrip('/')}/{name}.csv", RAW_SCHEMAS[name]) for name in names}
