"""Helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_columns(spark: SparkSession, data_dir: str, table: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet").select(*columns)


def id_fold(column: Column, folds: int) -> Column:
    """Fold of a row by the CRC-32 of its id written as text."""
    return F.crc32(column.cast("string").cast("binary")) % folds


def utf8(batch: pa.RecordBatch, name: str) -> list[bytes]:
    """A string column as UTF-8 bytes, NULL as empty.

    On bytes, ``split()`` parts at exactly space, tab, line feed, vertical
    tab, form feed and carriage return, and ``lower()`` touches A to Z only.
    """
    return [text or b"" for text in batch.column(name).cast(pa.binary()).to_pylist()]


def bound_arrow_batches(spark: SparkSession, max_bytes: int = 4 << 20) -> None:
    """Have Spark hand rows to Python in batches of about ``max_bytes``.

    Its default is 10,000 rows, which long texts make too large for an
    executor. A limit that the session already has is left alone.
    """
    if spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None) is None:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(max_bytes))


@contextmanager
def released_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark remove the shuffle files of each job within once it has ended.

    Jobs in many rounds would otherwise keep those of all rounds on disk. The
    setting is put back afterwards, as frames used repeatedly do need their files.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def labelled_sample(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """Documents of at most ``max_rows`` rows of ``labels``, with their other columns.

    The rows are those with the smallest hashes of ``doc_id``, so every run
    draws the same ones. Only they are sent to the documents.
    """
    chosen = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    return docs.join(F.broadcast(chosen), "doc_id")


def slices(column: pa.Array, rows: int = 512) -> Iterator[list]:
    """The values of a column, few at a time, so that copies of texts stay small."""
    for start in range(0, len(column), rows):
        yield column.slice(start, rows).to_pylist()
