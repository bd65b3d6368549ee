"""Stream sources and an idempotent, versioned result sink for micro-batches.

A micro-batch's result is written to a fresh folder, then a one-row commit
marker (batch id, folder) is written; readers take the committed result of
the highest batch id. A batch that is replayed after a failure writes a new
folder with the same content, so a replay never double-counts and nothing is
ever overwritten or removed. Together with the query's checkpoint this gives
exactly-once results across restarts.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlens.schemas import RAW_SCHEMAS
from orderlens.session import is_missing_path

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep large streaming state (joins, deduplication) in RocksDB, off the JVM heap.

    Only applied when the session still uses the default in-memory store;
    the choice is recorded in a query's checkpoint on its first start.
    """
    current = spark.conf.get(STATE_STORE_CONF, None)
    if current is None or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(STATE_STORE_CONF, ROCKSDB_PROVIDER)


def stream_source_path(path: str) -> str:
    """A path the file stream source accepts: a folder, or a single file as an exact glob."""
    path = path.rstrip("/")
    head, _, last = path.rpartition("/")
    if last.endswith(".parquet") and not any(ch in last for ch in "*?[{"):
        return f"{head}/{{{last}}}"
    return path


def read_table_stream(
    spark: SparkSession, source: str, table: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A raw table as a stream of Parquet files, with its declared schema."""
    reader = spark.readStream.schema(RAW_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_source_path(source))


class VersionedResult:
    """Results published per micro-batch under ``root`` with commit markers."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def _commits(self) -> DataFrame | None:
        try:
            return self.spark.read.schema("batch_id long, path string").parquet(f"{self.root}/commits/*")
        except AnalysisException as error:
            if not is_missing_path(error):
                raise
            return None

    def latest_path(self, before_batch: int | None = None) -> str | None:
        commits = self._commits()
        if commits is None:
            return None
        if before_batch is not None:
            commits = commits.where(F.col("batch_id") < before_batch)
        row = commits.orderBy(F.desc("batch_id"), F.asc("path")).select("path").first()
        return row[0] if row else None

    def latest(self, before_batch: int | None = None) -> DataFrame:
        """The latest committed result (before ``before_batch``), or an empty frame."""
        path = self.latest_path(before_batch)
        if path is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(path)

    def publish(self, df: DataFrame, batch_id: int) -> str:
        """Write a batch's full result, then its commit marker."""
        tag = f"b{batch_id:012d}-{uuid.uuid4().hex[:12]}"
        path = f"{self.root}/data/{tag}"
        df.select(*self.schema.fieldNames()).write.mode("errorifexists").parquet(path)
        marker = self.spark.createDataFrame([(batch_id, path)], "batch_id long, path string")
        marker.write.mode("errorifexists").parquet(f"{self.root}/commits/{tag}")
        return path
