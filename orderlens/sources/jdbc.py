"""Loading the cleaned tables into an external relational database over JDBC.

Tables are appended parents first (customers, sellers, products, orders,
then their children) in batches of ``batch_size`` rows per round trip;
each partition commits on its own, so a JDBC load is not atomic across
tables. The target's keys and checks reject bad rows; a rejected row fails
the Spark job. After the load each target table is counted back.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, IntegerType, StructField, StructType

LOAD_ORDER: tuple[str, ...] = (
    "customers",
    "sellers",
    "products",
    "order_headers",
    "order_items",
    "payments",
    "reviews",
)

LOAD_REPORT_SCHEMA = StructType(
    [
        StructField("table_name", StringType(), False),
        StructField("load_order", IntegerType(), False),
        StructField("rows", LongType(), False),
    ]
)


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    batch_size: int = 10000,
    num_partitions: int | None = None,
) -> None:
    """Append a DataFrame to a database table in batches of ``batch_size`` rows."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table)
    writer = writer.option("batchsize", str(batch_size))
    if num_partitions:
        writer = writer.option("numPartitions", str(num_partitions))
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.mode("append").save()


def read_jdbc(
    spark: SparkSession,
    url: str,
    table_or_query: str,
    properties: Mapping[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read a table, a view or a query (``(SELECT ...) q``), optionally in parallel ranges."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table_or_query)
    if partition_column:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions or 8))
        )
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def load_into_database(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    url: str,
    properties: Mapping[str, str] | None = None,
    batch_size: int = 10000,
) -> DataFrame:
    """Append the cleaned tables parents first and report the rows each target holds.

    Columns: table_name, load_order, rows.
    """
    for table in LOAD_ORDER:
        write_jdbc(tables[table], url, table, properties, batch_size)
    counts = []
    for position, table in enumerate(LOAD_ORDER, start=1):
        n = read_jdbc(spark, url, f"(SELECT COUNT(*) AS n FROM {table}) c", properties).first()[0]
        counts.append((table, position, int(n)))
    return spark.createDataFrame(counts, LOAD_REPORT_SCHEMA)
