"""Customer scores and segments kept current while orders, customers and payments stream in.

The three sources are merged into one stream so micro-batches are processed
in order, whatever order the rows arrive in (a payment before its order, an
order before its customer row, orders long after later-dated ones). Each
micro-batch:

1. appends its rows to per-table ingest folders (an append commits
   atomically; a replayed batch appends the same rows again, which is
   harmless because every read deduplicates exact repeats);
2. finds the people the batch touches: owners of new orders, of orders with
   new payments, and of customer rows that just arrived;
3. picks those people's rows out of all received so far, recomputes their
   aggregates, and publishes the per-person table with them replaced (a new
   committed version; untouched people are carried over);
4. rescores everyone from the per-person table: the recency anchor and the
   quintile cut points depend on all customers, so scores are recomputed,
   but from one row per person rather than from the raw tables;
5. publishes the scores as a new committed version, also under the stable
   view name ``streaming_rfm_segments``.

The rows received so far are scanned with the touched keys as a broadcast
filter; only rows that pass are deduplicated and joined. Shuffles so grow with
the rows of touched people plus one row per person. A batch with more keys
than a broadcast should hold, such as a first load, is joined by shuffle.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlens.operators import orders, scoring
from orderlens.schemas import RAW_SCHEMAS
from orderlens.plans.scoring import RFM_CUSTOMER_SEGMENTS_SQL
from orderlens.session import broadcast_if_small, is_missing_path, new_run_dir
from orderlens.streaming.common import VersionedResult, read_table_stream

TABLES = ("order_headers", "customers", "payments")


# Once every row has arrived the stream's result equals the batch job's.
STREAMING_RFM_SEGMENTS_SQL = RFM_CUSTOMER_SEGMENTS_SQL


def _envelope_columns() -> list[tuple[str, object]]:
    seen: dict[str, object] = {}
    for table in TABLES:
        for field in RAW_SCHEMAS[table].fields:
            seen.setdefault(field.name, field.dataType)
    return list(seen.items())


def _enveloped(df: DataFrame, table: str) -> DataFrame:
    own = set(RAW_SCHEMAS[table].fieldNames())
    return df.select(
        F.lit(table).alias("_table"),
        *[(F.col(c) if c in own else F.lit(None).cast(t)).alias(c) for c, t in _envelope_columns()],
    )


def _ingested(spark: SparkSession, work_dir: str, table: str) -> DataFrame:
    try:
        return spark.read.schema(RAW_SCHEMAS[table]).parquet(f"{work_dir}/ingest/{table}")
    except AnalysisException as error:
        if not is_missing_path(error):
            raise
        return spark.createDataFrame([], RAW_SCHEMAS[table])


def recompute(spark: SparkSession, work_dir: str) -> DataFrame:
    """RFM segments over everything ingested so far, from scratch; exact repeats count once."""
    tables = {t: _ingested(spark, work_dir, t).distinct() for t in TABLES}
    delivered = orders.delivered_orders(tables["order_headers"], tables["customers"])
    values = orders.order_values(tables["payments"])
    return scoring.rfm_customer_segments(scoring.rfm_values(delivered, values))


def touched_people(received: dict[str, DataFrame], new: dict[str, DataFrame]) -> DataFrame:
    """People whose aggregates a batch of new rows can change."""
    paid = broadcast_if_small(new["payments"].select("order_id").distinct())
    customer_ids = (
        received["order_headers"]
        .join(paid, "order_id", "left_semi")
        .select("customer_id")
        .unionByName(new["order_headers"].select("customer_id"))
        .unionByName(new["customers"].select("customer_id"))
        .distinct()
    )
    touched = received["customers"].join(broadcast_if_small(customer_ids), "customer_id", "left_semi")
    return broadcast_if_small(touched.select("customer_unique_id").distinct())


def rows_of_people(received: dict[str, DataFrame], people: DataFrame) -> dict[str, DataFrame]:
    """All rows that belong to ``people``, exact repeats counted once."""
    customers = broadcast_if_small(received["customers"].join(people, "customer_unique_id", "left_semi").distinct())
    headers = received["order_headers"].join(customers, "customer_id", "left_semi").distinct()
    headers = broadcast_if_small(headers)
    payments = received["payments"].join(headers, "order_id", "left_semi").distinct()
    return {"customers": customers, "order_headers": headers, "payments": payments}


def updated_people(previous: DataFrame, received: dict[str, DataFrame], touched: DataFrame) -> DataFrame:
    """The per-person table with the touched people recomputed from all their rows."""
    rows = rows_of_people(received, touched)
    delivered = orders.delivered_orders(rows["order_headers"], rows["customers"])
    fresh = scoring.person_aggregates(delivered, orders.order_values(rows["payments"]))
    kept = previous.join(touched, "customer_unique_id", "left_anti")
    return kept.unionByName(fresh.select(*scoring.PEOPLE_SCHEMA.fieldNames()))


def start_rfm_segments(
    spark: SparkSession,
    sources: dict[str, str],
    work_dir: str,
    available_now: bool = False,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the merged stream; ``sources`` maps each of the three tables to its files."""
    merged = None
    for table in TABLES:
        part = _enveloped(read_table_stream(spark, sources[table], table, max_files_per_trigger), table)
        merged = part if merged is None else merged.unionByName(part)
    people_store = VersionedResult(spark, f"{work_dir}/people", scoring.PEOPLE_SCHEMA)
    result = VersionedResult(spark, f"{work_dir}/result", scoring.RFM_SCHEMA)

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        new = {}
        for table in TABLES:
            new[table] = batch.where(F.col("_table") == table).select(*RAW_SCHEMAS[table].fieldNames())
            new[table].write.mode("append").parquet(f"{work_dir}/ingest/{table}")
        received = {t: _ingested(spark, work_dir, t) for t in TABLES}
        touched = touched_people(received, new)
        people = updated_people(people_store.latest(before_batch=batch_id), received, touched)
        people_store.publish(people, batch_id)
        batch.unpersist()
        stored = people_store.latest()
        values = scoring.values_from_people(stored, scoring.latest_day(stored))
        result.publish(scoring.rfm_customer_segments(values), batch_id)
        result.latest().createOrReplaceTempView("streaming_rfm_segments")

    writer = merged.writeStream.foreachBatch(process).option("checkpointLocation", f"{work_dir}/checkpoint")
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def current_rfm_segments(spark: SparkSession, work_dir: str) -> DataFrame:
    """The latest published scores."""
    return VersionedResult(spark, f"{work_dir}/result", scoring.RFM_SCHEMA).latest()


def streaming_rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streams over the stored tables until every row has arrived."""
    work_dir = new_run_dir(spark, "stream-rfm-segments")
    base = data_dir.rstrip("/")
    query = start_rfm_segments(
        spark, {t: f"{base}/{t}.parquet" for t in TABLES}, work_dir, available_now=True
    )
    query.awaitTermination()
    return current_rfm_segments(spark, work_dir)
