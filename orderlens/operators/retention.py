"""Repurchase and retention: cohorts, first orders, first reviews, 90-day and six-month returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.columns import SEGMENTS, pct, quarter_label, round_half_up_ratio, segment_order
from orderlens.operators.orders import first_two_orders


def _whole() -> Window:
    return Window.partitionBy()


def cohort_repeat_rate(delivered: DataFrame, min_clients: int = 100, period: str = "quarter") -> DataFrame:
    """Repeat-purchase rate by period of each person's first delivered purchase.

    ``period`` is ``quarter`` (labels such as 2022Q3), ``month`` (2022-07)
    or ``year`` (2022). Orders are all delivered orders, paid or not.
    Cohorts smaller than ``min_clients`` are left out. No correction for
    the shorter observation of recent cohorts.

    Columns: cohort date, cohort_label, clients, taux_reachat double.
    """
    people = delivered.groupBy("customer_unique_id").agg(
        F.min("order_purchase_timestamp").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    labels = {
        "quarter": quarter_label("cohort"),
        "month": F.date_format("cohort", "yyyy-MM"),
        "year": F.year("cohort").cast("string"),
    }
    if period not in labels:
        raise ValueError(f"period must be one of {sorted(labels)}")
    cohorts = people.groupBy(F.trunc(F.to_date("_first"), period).alias("cohort")).agg(
        F.count(F.lit(1)).alias("clients"), F.count_if(F.col("_n") > 1).alias("_repeat")
    )
    return cohorts.where(F.col("clients") >= min_clients).select(
        "cohort",
        labels[period].alias("cohort_label"),
        "clients",
        pct("_repeat", "clients").alias("taux_reachat"),
    )


def first_review_score(first: DataFrame, reviews: DataFrame) -> DataFrame:
    """Rounded mean review score of each person's first delivered order.

    ``first`` is :func:`first_orders`; ``reviews`` counts exact repeats once.
    A person whose first order has no review is left out. The mean is
    rounded half away from zero (2 and 3 give 3) on exact integers.

    Columns: customer_unique_id, first_review_score int.
    """
    rows = first.select("customer_unique_id", "order_id").join(
        reviews.select("order_id", "review_score"), "order_id", "inner"
    )
    agg = rows.groupBy("customer_unique_id").agg(
        F.sum("review_score").alias("_sum"), F.count(F.lit(1)).alias("_n")
    )
    return agg.select(
        "customer_unique_id",
        round_half_up_ratio("_sum", "_n", 0).cast("int").alias("first_review_score"),
    )


def repeat_by_first_review(first_scores: DataFrame, rfm: DataFrame) -> DataFrame:
    """Repeat rate of scored customers by first review score, 2 decimals half up."""
    joined = first_scores.join(rfm.select("customer_unique_id", "is_repeat_customer"), "customer_unique_id")
    agg = joined.groupBy("first_review_score").agg(
        F.count(F.lit(1)).alias("nb_clients"), F.count_if("is_repeat_customer").alias("_repeat")
    )
    return agg.select(
        "first_review_score",
        "nb_clients",
        round_half_up_ratio("_repeat", "nb_clients", 2, factor=100).cast("decimal(10,2)").alias("pct_reachat"),
    )


def contingency_table(df: DataFrame, row: str, flag: str) -> DataFrame:
    """Full row-value x boolean-flag contingency table, empty cells included.

    Rows are every ``row`` value present; columns are the flag values
    present (true, false or both). Built from one aggregate per row value;
    the flag columns are unpivoted without any cross join.

    Columns: ``row``, ``flag``, n.
    """
    agg = df.groupBy(row).agg(
        F.count_if(F.col(flag)).alias("_true"), F.count_if(~F.col(flag)).alias("_false")
    )
    agg = agg.withColumns(
        {
            "_has_true": F.sum("_true").over(_whole()) > 0,
            "_has_false": F.sum("_false").over(_whole()) > 0,
        }
    )
    long = agg.select(
        row,
        F.explode(
            F.array(
                F.struct(F.lit(True).alias(flag), F.col("_true").alias("n"), F.col("_has_true").alias("_keep")),
                F.struct(F.lit(False).alias(flag), F.col("_false").alias("n"), F.col("_has_false").alias("_keep")),
            )
        ).alias("_cell"),
    )
    return long.where(F.col("_cell._keep")).select(
        row, F.col(f"_cell.{flag}").alias(flag), F.col("_cell.n").cast("long").alias("n")
    )


def repeat_within_days(delivered: DataFrame, days: int = 90) -> DataFrame:
    """Share of fully observed people who order again within ``days`` of their first order.

    Eligible people's first order (earliest timestamp, then smaller order
    id) lies at least ``days`` before the data set's last delivered purchase
    date; a repeater's second order falls within ``days`` calendar days of
    the first. Grouped by quarter of the first purchase.

    Columns: cohort, clients, repeaters, pct_repeat.
    """
    # Scalar subquery, evaluated once and referenced once.
    anchor = delivered.agg(F.max(F.to_date("order_purchase_timestamp"))).scalar()
    firsts = first_two_orders(delivered)
    first_day = F.to_date("first_purchase")
    eligible = firsts.where(F.datediff(anchor, first_day) >= days)
    repeat = F.datediff(F.to_date("second_purchase"), first_day).between(0, days)
    cohorts = eligible.groupBy(F.trunc(first_day, "quarter").alias("cohort")).agg(
        F.count(F.lit(1)).alias("clients"), F.count_if(F.coalesce(repeat, F.lit(False))).alias("repeaters")
    )
    return cohorts.select("cohort", "clients", "repeaters", pct("repeaters", "clients").alias("pct_repeat"))


def segment_retention(before: DataFrame, after: DataFrame, as_of) -> DataFrame:
    """Share of each segment (scored as of a date) that orders again afterwards.

    ``before`` is the RFM result computed from orders up to ``as_of``;
    ``after`` holds the delivered orders after it (up to the end of the
    window). Six rows in fixed segment order.

    Columns: segment_order, segment, as_of, customers, retained, pct_retained.
    """
    returning = after.select("customer_unique_id").distinct().withColumn("_back", F.lit(True))
    joined = before.select("customer_unique_id", "segment").join(returning, "customer_unique_id", "left")
    agg = joined.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"), F.count_if(F.col("_back")).alias("retained")
    )
    spark = before.sparkSession
    names = spark.createDataFrame([(name,) for name in SEGMENTS], "segment string")
    out = names.join(agg, "segment", "left")
    return out.select(
        segment_order("segment").alias("segment_order"),
        "segment",
        F.lit(as_of).cast("date").alias("as_of"),
        F.coalesce(F.col("customers"), F.lit(0)).cast("long").alias("customers"),
        F.coalesce(F.col("retained"), F.lit(0)).cast("long").alias("retained"),
        pct("retained", "customers").alias("pct_retained"),
    ).orderBy("segment_order")


def category_repeat_rate(delivered: DataFrame, order_items: DataFrame, clean_products: DataFrame) -> DataFrame:
    """Repeat-purchase rate by the category of each person's first delivered order.

    The first order is the earliest (then smaller order id) delivered order,
    paid or not; a person repeats with more than one delivered order. A
    first order spanning several categories counts the person once in each;
    a NULL category is a group of its own; items of unknown products drop
    out. ``order_items`` must count exact repeats once.

    Columns: category, customers, repeaters, pct_repeat.
    """
    people = delivered.groupBy("customer_unique_id").agg(
        F.min(F.struct("order_purchase_timestamp", "order_id")).alias("_first"),
        F.count(F.lit(1)).alias("_orders"),
    ).select("customer_unique_id", F.col("_first.order_id").alias("order_id"), (F.col("_orders") > 1).alias("_repeat"))
    categories = (
        order_items.select("order_id", "product_id")
        .join(clean_products.select("product_id", F.col("product_category_name_english").alias("category")), "product_id")
        .select("order_id", "category")
        .distinct()
    )
    per_person = people.join(categories, "order_id", "inner")
    agg = per_person.groupBy("category").agg(
        F.count(F.lit(1)).alias("customers"), F.count_if("_repeat").alias("repeaters")
    )
    return agg.select("category", "customers", "repeaters", pct("repeaters", "customers").alias("pct_repeat"))


def segment_transitions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Customers per (segment at the earlier date, segment at the later date).

    ``before`` and ``after`` are RFM results scored as of two dates. A
    customer first scored after the earlier date has a NULL from-segment.
    pct_of_from is the share of the from-segment's customers (NULL group
    included) that moved to each to-segment.

    Columns: from_segment, to_segment, customers, pct_of_from.
    """
    start = before.select("customer_unique_id", F.col("segment").alias("from_segment"))
    end = after.select("customer_unique_id", F.col("segment").alias("to_segment"))
    moves = start.join(end, "customer_unique_id", "full_outer").groupBy("from_segment", "to_segment").agg(
        F.count(F.lit(1)).alias("customers")
    )
    return moves.select(
        "from_segment",
        "to_segment",
        "customers",
        pct("customers", F.sum("customers").over(Window.partitionBy("from_segment"))).alias("pct_of_from"),
    )


def repurchase_curve(delivered: DataFrame) -> DataFrame:
    """Share of people who have ordered again by each day after their first order.

    A person with one order has been observed until the day of the latest
    purchase of all, and counts only up to then (the Kaplan-Meier estimate), so
    recent customers don't lower the curve. The running product goes over one
    row per day, however many people there are.

    Columns: day, at_risk, second_orders, repurchase_share.
    """
    end = delivered.agg(F.max(F.to_date("order_purchase_timestamp"))).scalar()
    again = F.col("second_purchase").isNotNull()
    days = F.datediff(F.to_date(F.coalesce(F.col("second_purchase"), end)), F.to_date("first_purchase"))
    per_day = first_two_orders(delivered).groupBy(days.alias("day")).agg(
        F.count(F.lit(1)).alias("people"), F.count_if(again).alias("second_orders")
    )
    later = Window.partitionBy().orderBy(F.col("day").desc())
    so_far = Window.partitionBy().orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at_risk = per_day.withColumn("at_risk", F.sum("people").over(later)).where(F.col("second_orders") > 0)
    stays = F.product(1 - F.col("second_orders") / F.col("at_risk")).over(so_far)
    return at_risk.select("day", "at_risk", "second_orders", (1 - stays).alias("repurchase_share"))
