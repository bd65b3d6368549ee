"""Recency, frequency and monetary (RFM) scoring and segmentation.

Customers are people (``customer_unique_id``), scored over their delivered
orders that have a payment. Recency is measured from the data set's last
delivered purchase, never from today's date, so a rerun on the same data
gives the same answer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from orderlens.functions.columns import frequency_score, segment_label
from orderlens.operators.ranking import approximate_quantile_score, quantile_scores_by_key
from orderlens.session import checkpointed

RFM_SCHEMA = StructType(
    [
        StructField("customer_unique_id", StringType(), True),
        StructField("customer_state", StringType(), True),
        StructField("recency", IntegerType(), True),
        StructField("frequency", LongType(), True),
        StructField("monetary", DecimalType(20, 2), True),
        StructField("r_score", IntegerType(), True),
        StructField("f_score", IntegerType(), True),
        StructField("m_score", IntegerType(), True),
        StructField("rfm_total", IntegerType(), True),
        StructField("rfm_code", StringType(), True),
        StructField("segment", StringType(), True),
        StructField("is_repeat_customer", BooleanType(), True),
    ]
)


def recency_anchor(delivered: DataFrame) -> Column:
    """Calendar date of the latest delivered purchase, as a scalar subquery.

    It is taken over all delivered orders, before payments are considered.
    """
    return delivered.agg(F.max(F.to_date("order_purchase_timestamp"))).scalar()


def latest_state(paid: DataFrame) -> DataFrame:
    """State on each person's latest paid delivered order.

    The latest purchase timestamp wins, then the larger order id. A NULL
    state on that order stays NULL even if older orders carry one.
    """
    return paid.groupBy("customer_unique_id").agg(
        F.max_by("customer_state", F.struct("order_purchase_timestamp", "order_id")).alias(
            "customer_state"
        )
    )


PEOPLE_SCHEMA = StructType(
    [
        StructField("customer_unique_id", StringType(), True),
        StructField("customer_state", StringType(), True),
        StructField("last_delivered_day", DateType(), True),
        StructField("last_paid_day", DateType(), True),
        StructField("frequency", LongType(), False),
        StructField("monetary", DecimalType(20, 2), True),
    ]
)


def person_aggregates(delivered: DataFrame, values: DataFrame) -> DataFrame:
    """One row per person with a delivered order, paid or not.

    One left join and one aggregate: the state on the latest paid order
    (timestamp, then larger order id), the last delivered and last paid
    purchase days, the paid order count and the payment sum. The latest
    delivered day of all people is the recency anchor.

    Columns: customer_unique_id, customer_state, last_delivered_day,
    last_paid_day, frequency, monetary.
    """
    paid_values = values.select("order_id", "order_value", F.lit(True).alias("_paid"))
    joined = delivered.join(paid_values, "order_id", "left")
    paid = F.coalesce(F.col("_paid"), F.lit(False))
    day = F.to_date("order_purchase_timestamp")
    return joined.groupBy("customer_unique_id").agg(
        F.max_by("customer_state", F.when(paid, F.struct("order_purchase_timestamp", "order_id"))).alias(
            "customer_state"
        ),
        F.max(day).alias("last_delivered_day"),
        F.max(F.when(paid, day)).alias("last_paid_day"),
        F.count_if(paid).alias("frequency"),
        F.sum("order_value").cast("decimal(20,2)").alias("monetary"),
    )


def latest_day(people: DataFrame) -> Column:
    """The recency anchor: the latest delivered purchase day of all people."""
    return people.agg(F.max("last_delivered_day")).scalar()


def values_from_people(people: DataFrame, anchor: Column | None = None) -> DataFrame:
    """RFM values of the people with at least one paid delivered order.

    Without an explicit ``anchor`` (a date column) the anchor is the latest
    delivered day of all people, and ``people`` is stored in the checkpoint
    folder: the anchor, the cut points of the scores and the result read it.
    """
    if anchor is None:
        people = checkpointed(people)
        anchor = latest_day(people)
    return people.where(F.col("frequency") > 0).select(
        "customer_unique_id",
        "customer_state",
        F.datediff(anchor, F.col("last_paid_day")).alias("recency"),
        "frequency",
        "monetary",
    )


def rfm_values(delivered: DataFrame, values: DataFrame, anchor: Column | None = None) -> DataFrame:
    """Recency, frequency and monetary value per person over paid delivered orders.

    ``delivered`` comes from :func:`delivered_orders` and ``values`` from
    :func:`order_values`. Recency runs from the person's last paid delivered
    purchase day to the anchor, the latest delivered purchase day of the
    whole data set (paid or not), so the orders-customers join runs once.

    Columns: customer_unique_id, customer_state, recency int, frequency bigint,
    monetary decimal(20,2).
    """
    return values_from_people(person_aggregates(delivered, values), anchor)


def quintile_scores(values: DataFrame, approximate: bool = False) -> DataFrame:
    """Add r_score and m_score: exact cumulative-distribution quintiles.

    r_score counts rows with a recency >= the row's own (fewer days is
    better); m_score counts rows with a monetary value <= the row's own.
    Ties share a score. ``approximate`` swaps the exact cut points for one
    approximate-quantile pass.

    The cut points take a few small passes over ``values``; what
    :func:`rfm_values` returns is read from a stored table.
    """
    if approximate:
        scored = approximate_quantile_score(values, "recency", "r_score", descending=True)
        return approximate_quantile_score(scored, "monetary", "m_score", descending=False)
    return quantile_scores_by_key(
        values, {"r_score": ("recency", True), "m_score": ("monetary", False)}
    )


def frequency_scores(values: DataFrame) -> DataFrame:
    """Add f_score from the order count with fixed business thresholds."""
    return values.withColumn("f_score", frequency_score("frequency"))


def assign_segments(scored: DataFrame) -> DataFrame:
    """Add the behavioural segment from r_score and m_score."""
    return scored.withColumn("segment", segment_label("r_score", "m_score"))


def rfm_customer_segments(values: DataFrame, approximate: bool = False) -> DataFrame:
    """Full RFM result: values, three scores, total, code, segment, repeat flag.

    ``values`` comes from :func:`rfm_values`. The quintile scores need four
    cut points per score, found by two small distributed jobs over the
    distinct values (see :mod:`orderlens.operators.ranking`); the scores,
    total, code, segment and repeat flag are then plain column expressions
    over ``values``, so the result adds no shuffle and no window to the
    per-person aggregate.

    Columns: customer_unique_id, customer_state, recency, frequency,
    monetary, r_score, f_score, m_score, rfm_total, rfm_code, segment,
    is_repeat_customer.
    """
    scored = frequency_scores(quintile_scores(values, approximate=approximate))
    return scored.select(
        "customer_unique_id",
        "customer_state",
        "recency",
        "frequency",
        "monetary",
        "r_score",
        "f_score",
        "m_score",
        (F.col("r_score") + F.col("f_score") + F.col("m_score")).cast("int").alias("rfm_total"),
        F.concat(
            F.col("r_score").cast("string"),
            F.col("f_score").cast("string"),
            F.col("m_score").cast("string"),
        ).alias("rfm_code"),
        segment_label("r_score", "m_score").alias("segment"),
        (F.col("frequency") >= 2).alias("is_repeat_customer"),
    )
