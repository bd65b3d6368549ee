"""Review counts, mean score and negative share per delivery-delay bucket, kept current.

Reviews and order headers arrive as two streams in any order: a review may
come before its order's row, or months after delivery. Exact repeated
review rows are dropped across batches by streaming deduplication on the
review key, and reviews meet their orders in a stream-stream inner join.
Neither operator has a watermark, because no row may be dropped for
lateness; their state lives in RocksDB (see ``use_rocksdb_state``). Each
micro-batch's joined rows are reduced to per-bucket sums and added to the
previous published totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from orderlens.functions.columns import delay_bucket_label, delay_bucket_order, pct, ratio
from orderlens.operators.delivery import days_vs_estimate
from orderlens.plans.delivery import REVIEWS_BY_DELIVERY_SQL
from orderlens.session import new_run_dir
from orderlens.streaming.common import VersionedResult, read_table_stream, use_rocksdb_state

TOTALS_SCHEMA = StructType(
    [
        StructField("delivery_order", IntegerType(), True),
        StructField("delivery", StringType(), True),
        StructField("commandes", LongType(), False),
        StructField("score_sum", LongType(), False),
        StructField("negatives", LongType(), False),
    ]
)


# Once every row has arrived the stream's result equals the batch job's.
STREAMING_REVIEWS_BY_DELIVERY_SQL = REVIEWS_BY_DELIVERY_SQL


def start_reviews_by_delivery(
    spark: SparkSession,
    reviews_source: str,
    orders_source: str,
    work_dir: str,
    available_now: bool = False,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the join of the review and order streams and the running bucket totals."""
    use_rocksdb_state(spark)
    reviews = (
        read_table_stream(spark, reviews_source, "reviews", max_files_per_trigger)
        .select("review_id", "order_id", "review_score")
        .dropDuplicates(["order_id", "review_id"])
    )
    orders = (
        read_table_stream(spark, orders_source, "order_headers", max_files_per_trigger)
        .where((F.col("order_status") == "delivered") & F.col("order_delivered_customer_date").isNotNull())
        .select("order_id", days_vs_estimate().alias("days"))
    )
    joined = reviews.join(orders, "order_id", "inner")
    totals = VersionedResult(spark, f"{work_dir}/result", TOTALS_SCHEMA)

    def merge(batch: DataFrame, batch_id: int) -> None:
        order = delay_bucket_order("days")
        delta = (
            batch.select(order.alias("delivery_order"), "review_score")
            .where(F.col("delivery_order").isNotNull())
            .groupBy("delivery_order")
            .agg(
                F.count(F.lit(1)).alias("commandes"),
                F.sum("review_score").cast("long").alias("score_sum"),
                F.count_if(F.col("review_score") <= 2).alias("negatives"),
            )
            .withColumn("delivery", delay_bucket_label("delivery_order"))
        )
        previous = totals.latest(before_batch=batch_id)
        merged = (
            previous.unionByName(delta.select(*TOTALS_SCHEMA.fieldNames()))
            .groupBy("delivery_order", "delivery")
            .agg(
                F.sum("commandes").cast("long").alias("commandes"),
                F.sum("score_sum").cast("long").alias("score_sum"),
                F.sum("negatives").cast("long").alias("negatives"),
            )
        )
        totals.publish(merged, batch_id)
        _present(totals.latest()).createOrReplaceTempView("streaming_reviews_by_delivery")

    writer = (
        joined.writeStream.outputMode("append")
        .foreachBatch(merge)
        .option("checkpointLocation", f"{work_dir}/checkpoint")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def _present(totals: DataFrame) -> DataFrame:
    return totals.select(
        "delivery_order",
        "delivery",
        "commandes",
        ratio("score_sum", "commandes").alias("note_moyenne"),
        pct("negatives", "commandes").alias("pct_avis_negatifs"),
    )


def current_reviews_by_delivery(spark: SparkSession, work_dir: str) -> DataFrame:
    """The latest published result."""
    return _present(VersionedResult(spark, f"{work_dir}/result", TOTALS_SCHEMA).latest())


def streaming_reviews_by_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streams over the stored reviews and order headers until every row has arrived."""
    work_dir = new_run_dir(spark, "stream-reviews-by-delivery")
    base = data_dir.rstrip("/")
    query = start_reviews_by_delivery(
        spark, f"{base}/reviews.parquet", f"{base}/order_headers.parquet", work_dir, available_now=True
    )
    query.awaitTermination()
    return current_reviews_by_delivery(spark, work_dir)
