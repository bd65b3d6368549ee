"""How long deliveries take per route: realistic promises and the risk of being late.

A route is the seller's and the customer's state, NULL being a state of its
own. Orders are first counted per route and number of days, so that what is
compared afterwards is bounded by routes and days, not by orders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.columns import ratio
from orderlens.operators.delivery import days_vs_estimate, delivered_with_dates

ROUTE = ("seller_state", "customer_state")


def _days(end: str, start: str) -> Column:
    return F.datediff(F.to_date(end), F.to_date(start))


def _null_safe_join(left: DataFrame, right: DataFrame, columns: tuple[str, ...], how: str = "left") -> DataFrame:
    """Join on ``columns``, NULL matching NULL; those of ``left`` stay."""
    renamed = right.withColumnsRenamed({c: f"_right_{c}" for c in columns})
    condition = [left[c].eqNullSafe(renamed[f"_right_{c}"]) for c in columns]
    return left.join(renamed, condition, how).drop(*[f"_right_{c}" for c in columns])


def routes_of_orders(order_items: DataFrame, sellers: DataFrame) -> DataFrame:
    """Columns order_id, seller_state: each state that an order is sent from, once."""
    sent = order_items.select("order_id", "seller_id").join(sellers.select("seller_id", "seller_state"), "seller_id")
    return sent.select("order_id", "seller_state").distinct()


def realistic_delivery_times(
    delivered: DataFrame, order_headers: DataFrame, routes: DataFrame, share: float = 0.9, months: int = 6
) -> DataFrame:
    """Days within which ``share`` of a route's past orders arrived, tried on later ones.

    Past orders had arrived ``months`` before the latest purchase; later orders
    were purchased after that day. Routes without past orders have no row.

    Columns: seller_state, customer_state, past_orders, proposed_days,
    later_orders, promised_days, late_promised, late_proposed.
    """
    dated = delivered_with_dates(order_headers).where(F.col("order_estimated_delivery_date").isNotNull())
    dated = dated.select(
        "order_id",
        F.to_date("order_delivered_customer_date").alias("arrived"),
        _days("order_delivered_customer_date", "order_purchase_timestamp").alias("days"),
        _days("order_estimated_delivery_date", "order_purchase_timestamp").alias("promised"),
        (days_vs_estimate() > 0).alias("late"),
    )
    orders = delivered.select("order_id", "customer_state", F.to_date("order_purchase_timestamp").alias("bought")).join(dated, "order_id")
    cut = orders.agg(F.add_months(F.max("bought"), -months)).scalar()
    sent = orders.withColumn("cut", cut).join(routes, "order_id")

    counts = sent.where(F.col("arrived") <= F.col("cut")).groupBy(*ROUTE, "days").agg(F.count(F.lit(1)).alias("n"))
    route = Window.partitionBy(*ROUTE)
    so_far = counts.select(*ROUTE, "days", F.sum("n").over(route).alias("past_orders"), F.sum("n").over(route.orderBy("days")).alias("within"))
    enough = F.col("within") >= F.ceil(F.col("past_orders") * F.lit(str(share)).cast("decimal(4,3)"))
    proposed = so_far.where(enough).groupBy(*ROUTE, "past_orders").agg(F.min("days").alias("proposed_days"))

    later = sent.where(F.col("bought") > F.col("cut")).groupBy(*ROUTE, "days").agg(
        F.count(F.lit(1)).alias("n"), F.sum("promised").alias("promised"), F.count_if("late").alias("late")
    )
    return (
        _null_safe_join(proposed, later, ROUTE)
        .groupBy(*ROUTE, "past_orders", "proposed_days")
        .agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("later_orders"),
            ratio(F.sum("promised"), F.sum("n")).alias("promised_days"),
            F.coalesce(F.sum("late"), F.lit(0)).alias("late_promised"),
            F.coalesce(F.sum(F.when(F.col("days") > F.col("proposed_days"), F.col("n"))), F.lit(0)).alias("late_proposed"),
        )
    )


def first_seller_states(order_items: DataFrame, sellers: DataFrame) -> DataFrame:
    """Columns order_id, seller_state: where an order's first item is sent from."""
    first = order_items.groupBy("order_id").agg(F.min(F.struct("order_item_id", "seller_id"))["seller_id"].alias("seller_id"))
    return first.join(sellers.select("seller_id", "seller_state"), "seller_id", "left").select("order_id", "seller_state")


def _transit_days(learned: DataFrame, level: tuple[str, ...]) -> DataFrame:
    """Per value of ``level``: how many orders took how many days, and how many there are."""
    counts = learned.groupBy(*level, "days").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy(*level).agg(F.collect_list(F.struct("days", "n")).alias("taken"), F.sum("n").alias("orders"))


def _share_slower(taken: Column, orders: Column, wider: Column, weight: int) -> Column:
    """Share of ``orders`` that took more days than are ``left``, drawn towards the share ``wider``."""
    slower = F.aggregate(taken, F.lit(0).cast("long"), lambda n, x: n + F.when(x["days"] > F.col("left"), x["n"]).otherwise(0))
    return (F.coalesce(slower, F.lit(0)) + weight * wider) / (F.coalesce(orders, F.lit(0)) + weight)


def late_delivery_risk(
    order_headers: DataFrame, customers: DataFrame, seller_states: DataFrame, held_back: int = 90, weight: int = 300
) -> DataFrame:
    """How likely an order is late, judged when the carrier takes over.

    An order is late if the carrier needs more days than are left until the
    estimated date. How often that happened is learned from orders delivered by
    the cut, ``held_back`` days before the latest purchase: on the same route,
    which counts as much as ``weight`` orders to the same state where it has that
    many, and those in turn as ``weight`` orders of all. So a rare or unknown
    route follows the wider average.

    Rows are the orders that are with the carrier and, to judge the estimate by,
    those purchased after the cut that have arrived. Nothing that happens after
    the carrier takes over is used for them.

    Columns: order_id, late_probability, was_late (NULL if still under way).
    """
    delivered = F.col("order_status") == "delivered"
    last = order_headers.where(delivered).agg(F.to_date(F.max("order_purchase_timestamp")).alias("last"))
    orders = (
        order_headers.where(F.col("order_delivered_carrier_date").isNotNull() & F.col("order_status").isin("delivered", "shipped"))
        .withColumn("cut", F.date_sub(last.scalar(), held_back))
        .join(customers.select("customer_id", "customer_state"), "customer_id", "left")
        .join(seller_states, "order_id", "left")
    )
    arrived = F.to_date("order_delivered_customer_date")
    learned = orders.where(delivered & (arrived <= F.col("cut"))).select(
        *ROUTE, _days("order_delivered_customer_date", "order_delivered_carrier_date").alias("days")
    )
    open_orders = orders.where(
        F.col("order_estimated_delivery_date").isNotNull()
        & (~delivered | (arrived.isNotNull() & (F.to_date("order_purchase_timestamp") > F.col("cut"))))
    ).select(
        "order_id",
        *ROUTE,
        _days("order_estimated_delivery_date", "order_delivered_carrier_date").alias("left"),
        F.when(delivered, days_vs_estimate() > 0).alias("was_late"),
    )
    everywhere = _transit_days(learned, ()).select(F.struct("taken", "orders")).scalar()
    judged = open_orders.withColumn("all", everywhere)
    judged = judged.withColumn("late_probability", _share_slower(F.col("all.taken"), F.col("all.orders"), F.lit(0.5), 1))
    for level in (("customer_state",), ROUTE):
        judged = _null_safe_join(judged, _transit_days(learned, level), level)
        share = _share_slower(F.col("taken"), F.col("orders"), F.col("late_probability"), weight)
        judged = judged.withColumn("late_probability", share).drop("taken", "orders")
    return judged.select("order_id", "late_probability", "was_late")
