"""Orders per purchase month, kept current as order rows arrive.

A stateful streaming aggregation per calendar month with no watermark: a
row arriving months late still updates its own month. The state holds one
row per month, so it stays tiny. Each micro-batch emits the new counts of
the months it touched (update mode); the sink replaces those months in the
previous published result and publishes the next version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, StructField, StructType

from orderlens.plans.profiling import MONTHLY_ORDERS_SQL
from orderlens.session import new_run_dir
from orderlens.streaming.common import VersionedResult, read_table_stream

RESULT_SCHEMA = StructType(
    [StructField("month", DateType(), True), StructField("n_orders", LongType(), False)]
)


# Once every row has arrived the stream's result equals the batch job's.
STREAMING_MONTHLY_ORDERS_SQL = MONTHLY_ORDERS_SQL


def start_monthly_orders(
    spark: SparkSession,
    source: str,
    work_dir: str,
    available_now: bool = False,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the stream over order_headers files at ``source``.

    Progress lives in ``work_dir/checkpoint``, results in ``work_dir/result``.
    Restarting with the same ``work_dir`` resumes without losing or
    double-counting rows.
    """
    orders = read_table_stream(spark, source, "order_headers", max_files_per_trigger)
    counts = orders.groupBy(F.trunc(F.to_date("order_purchase_timestamp"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_orders")
    )
    result = VersionedResult(spark, f"{work_dir}/result", RESULT_SCHEMA)

    def merge(batch: DataFrame, batch_id: int) -> None:
        previous = result.latest(before_batch=batch_id)
        updated = previous.join(batch.select("month"), "month", "left_anti").unionByName(
            batch.select("month", F.col("n_orders").cast("long"))
        )
        result.publish(updated, batch_id)
        result.latest().createOrReplaceTempView("streaming_monthly_orders")

    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(merge)
        .option("checkpointLocation", f"{work_dir}/checkpoint")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def current_monthly_orders(spark: SparkSession, work_dir: str) -> DataFrame:
    """The latest published result."""
    return VersionedResult(spark, f"{work_dir}/result", RESULT_SCHEMA).latest()


def streaming_monthly_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the stream over the stored order headers until every row has arrived."""
    work_dir = new_run_dir(spark, "stream-monthly-orders")
    query = start_monthly_orders(spark, f"{data_dir.rstrip('/')}/order_headers.parquet", work_dir, available_now=True)
    query.awaitTermination()
    return current_monthly_orders(spark, work_dir)
