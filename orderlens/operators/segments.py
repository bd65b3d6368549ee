"""Segment analytics over the scored customers.

All inputs are DataFrames: ``rfm`` is the result of
:func:`orderlens.operators.scoring.rfm_customer_segments`. Aggregates run
distributed with map-side pre-aggregation; whole-result shares use a window
over the handful of already-aggregated rows (segments, scores, states), so no
customer-sized data ever sits in one partition.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from orderlens.functions.columns import SEGMENTS, literal_bin, pct, ratio, round_half_up_ratio
from orderlens.operators.ranking import exact_long_key, exact_medians, value_scale
from orderlens.operators.scoring import rfm_customer_segments
from orderlens.session import checkpointed


def _whole() -> Window:
    """A window over the whole (already aggregated, small) result."""
    return Window.partitionBy()


def segment_orders(rfm: DataFrame, delivered: DataFrame) -> DataFrame:
    """Every delivered order (paid or not) of every scored person, with the segment."""
    return delivered.join(rfm.select("customer_unique_id", "segment"), "customer_unique_id", "inner")


def segment_category_analysis(
    rfm: DataFrame, delivered: DataFrame, order_items: DataFrame, clean_products: DataFrame
) -> DataFrame:
    """Delivered orders and item revenue (freight excluded) by segment and category.

    ``order_items`` must already count exact repeats once. Items of unknown
    products drop out; a NULL English category is a group of its own.
    nb_commandes counts distinct orders, so it does not add up across
    categories.

    Columns: segment, category, nb_commandes, revenu_categorie decimal(20,2).
    """
    products = clean_products.select(
        "product_id", F.col("product_category_name_english").alias("category")
    )
    # Both sides become unique per order, so orders are counted without a
    # distinct count. Dealing them out by order serves the sums and the join.
    items = (
        order_items.select("order_id", "product_id", "price")
        .join(products, "product_id", "inner")
        .repartition("order_id")
        .groupBy("order_id", "category")
        .agg(F.sum("price").alias("price"))
    )
    orders_ = (
        segment_orders(rfm, delivered)
        .repartition("order_id")
        .groupBy("order_id", "segment")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    return items.join(orders_, "order_id", "inner").groupBy("segment", "category").agg(
        F.count(F.lit(1)).alias("nb_commandes"),
        F.sum(F.col("price") * F.col("_rows")).cast("decimal(20,2)").alias("revenu_categorie"),
    )


def segment_satisfaction(rfm: DataFrame, delivered: DataFrame, reviews: DataFrame) -> DataFrame:
    """Review scores of delivered orders by segment.

    Every review row counts (an order with two reviews gives two rows).
    note_moyenne rounds the exact mean half away from zero to 2 decimals,
    pct_avis_negatifs the exact share of scores <= 2 to 1 decimal.

    Columns: segment, note_moyenne decimal(10,2), nb_avis, pct_avis_negatifs decimal(10,1).
    """
    orders_ = segment_orders(rfm, delivered).select("order_id", "segment")
    rows = reviews.select("order_id", "review_score").join(orders_, "order_id", "inner")
    agg = rows.groupBy("segment").agg(
        F.sum("review_score").alias("_sum"),
        F.count(F.lit(1)).alias("nb_avis"),
        F.count_if(F.col("review_score") <= 2).alias("_neg"),
    )
    return agg.select(
        "segment",
        round_half_up_ratio("_sum", "nb_avis", 2).cast("decimal(10,2)").alias("note_moyenne"),
        "nb_avis",
        round_half_up_ratio("_neg", "nb_avis", 1, factor=100).cast("decimal(10,1)").alias(
            "pct_avis_negatifs"
        ),
    )


def segment_geography(rfm: DataFrame) -> DataFrame:
    """Customers and revenue by segment and state (each customer once, latest state)."""
    return rfm.groupBy("segment", "customer_state").agg(
        F.count(F.lit(1)).alias("nb_clients"), F.sum("monetary").cast("decimal(20,2)").alias("revenu_total")
    )


def segment_weights(rfm: DataFrame) -> DataFrame:
    """Size and value of each segment, rounded half away from zero on exact ratios.

    Columns: segment, nb_clients, pct_clients decimal(10,1), montant_moyen
    decimal(20,2), revenu_total_segment decimal(20,2), pct_revenu decimal(10,1),
    pct_clients_fideles decimal(10,1), revenue_rank.
    """
    agg = rfm.groupBy("segment").agg(
        F.count(F.lit(1)).alias("nb_clients"),
        F.sum("monetary").cast("decimal(20,2)").alias("revenu_total_segment"),
        F.count_if("is_repeat_customer").alias("_repeat"),
    )
    by_revenue = Window.orderBy(F.desc("revenu_total_segment"), F.asc("segment"))
    with_totals = agg.withColumns(
        {
            "_all_clients": F.sum("nb_clients").over(_whole()),
            "_all_revenue": F.sum("revenu_total_segment").over(_whole()),
        }
    )
    return with_totals.select(
        "segment",
        "nb_clients",
        round_half_up_ratio("nb_clients", "_all_clients", 1, factor=100)
        .cast("decimal(10,1)")
        .alias("pct_clients"),
        round_half_up_ratio("revenu_total_segment", "nb_clients", 2).cast("decimal(20,2)").alias(
            "montant_moyen"
        ),
        "revenu_total_segment",
        round_half_up_ratio("revenu_total_segment", "_all_revenue", 1, factor=100)
        .cast("decimal(10,1)")
        .alias("pct_revenu"),
        round_half_up_ratio("_repeat", "nb_clients", 1, factor=100)
        .cast("decimal(10,1)")
        .alias("pct_clients_fideles"),
        F.row_number().over(by_revenue).cast("int").alias("revenue_rank"),
    )


PROFILE_SCHEMA = StructType(
    [
        StructField("segment_order", IntegerType(), False),
        StructField("segment", StringType(), False),
        StructField("recence_mediane", DoubleType(), True),
        StructField("montant_median", DoubleType(), True),
    ]
)


def segment_profile(rfm: DataFrame) -> DataFrame:
    """Six rows in fixed segment order, with exact medians and unrounded shares.

    The medians come from a distributed exact order-statistics search
    (no group is ever gathered into one task); an absent segment is a row
    of NULLs.

    Columns: segment_order, segment, nb_clients, recence_mediane,
    montant_moyen, montant_median, taux_reachat, revenu, pct_clients, pct_revenu.
    """
    spark = rfm.sparkSession
    money_scale = value_scale(rfm.schema["monetary"].dataType)
    long = rfm.select(
        F.explode(
            F.array(
                F.struct(
                    F.concat(F.col("segment"), F.lit("|recency")).alias("_dim"),
                    exact_long_key(F.col("recency"), 0).alias("_v"),
                ),
                F.struct(
                    F.concat(F.col("segment"), F.lit("|monetary")).alias("_dim"),
                    exact_long_key(F.col("monetary"), money_scale).alias("_v"),
                ),
            )
        ).alias("_kv")
    ).select("_kv._dim", "_kv._v")
    medians = exact_medians(long, {f"{name}|monetary": money_scale for name in SEGMENTS})
    rows = [
        (
            position,
            name,
            medians.get(f"{name}|recency", (None, 0))[0],
            medians.get(f"{name}|monetary", (None, 0))[0],
        )
        for position, name in enumerate(SEGMENTS, start=1)
    ]
    frame = spark.createDataFrame(rows, PROFILE_SCHEMA)
    agg = rfm.groupBy("segment").agg(
        F.count(F.lit(1)).alias("nb_clients"),
        F.sum("monetary").cast("decimal(20,2)").alias("revenu"),
        F.count_if("is_repeat_customer").alias("_repeat"),
    )
    agg = agg.withColumns(
        {
            "_all_clients": F.sum("nb_clients").over(_whole()),
            "_all_revenue": F.sum("revenu").over(_whole()),
        }
    )
    joined = frame.join(agg, "segment", "left")
    present = F.col("nb_clients").isNotNull()
    return joined.select(
        "segment_order",
        "segment",
        "nb_clients",
        F.when(present, F.col("recence_mediane")).alias("recence_mediane"),
        ratio("revenu", "nb_clients").alias("montant_moyen"),
        F.when(present, F.col("montant_median")).alias("montant_median"),
        pct("_repeat", "nb_clients").alias("taux_reachat"),
        "revenu",
        pct("nb_clients", "_all_clients").alias("pct_clients"),
        pct("revenu", "_all_revenue").alias("pct_revenu"),
    ).orderBy("segment_order")


def rfm_grid(rfm: DataFrame) -> DataFrame:
    """Customers, revenue, revenue share and segment per (r_score, m_score) cell."""
    agg = rfm.groupBy("r_score", "m_score").agg(
        F.count(F.lit(1)).alias("clients"),
        F.sum("monetary").cast("decimal(20,2)").alias("revenue"),
        F.min("segment").alias("segment"),
    )
    return agg.select(
        "r_score",
        "m_score",
        "clients",
        "revenue",
        "segment",
        pct("revenue", F.sum("revenue").over(_whole())).alias("pct_revenue"),
    )


def rfm_grid_matrix(rfm: DataFrame, value: str = "clients") -> DataFrame:
    """The R x M grid laid out 5 x 5: one row per r_score (5 first), one column per m_score.

    ``value`` is ``clients`` (customers per cell) or ``pct_revenue``. Columns
    are fixed (m1 .. m5) whatever cells are present; an empty cell is 0.
    """
    grid = rfm_grid(rfm)
    wide = grid.groupBy("r_score").pivot("m_score", [1, 2, 3, 4, 5]).agg(F.first(value))
    return wide.select(
        "r_score", *[F.coalesce(F.col(str(m)), F.lit(0)).alias(f"m{m}") for m in range(1, 6)]
    ).orderBy(F.desc("r_score"))


def score_balance(rfm: DataFrame) -> DataFrame:
    """Share of customers at each R and M score (NULL where no row has that score)."""
    long = rfm.select(
        F.explode(
            F.array(
                F.struct(F.lit("r").alias("_dim"), F.col("r_score").alias("score")),
                F.struct(F.lit("m").alias("_dim"), F.col("m_score").alias("score")),
            )
        ).alias("_kv")
    ).select("_kv._dim", "_kv.score")
    counts = long.groupBy("score").agg(
        F.count_if(F.col("_dim") == "r").alias("_r"), F.count_if(F.col("_dim") == "m").alias("_m")
    )
    n = F.sum("_r").over(_whole())
    return counts.select(
        F.col("score").cast("int").alias("score"),
        F.when(F.col("_r") > 0, pct("_r", n)).alias("r_pct"),
        F.when(F.col("_m") > 0, pct("_m", n)).alias("m_pct"),
    )


def rfm_totals(rfm: DataFrame) -> DataFrame:
    """Headline customer count and exact total revenue."""
    return rfm.agg(F.count(F.lit(1)).alias("nb_clients"), F.sum("monetary").cast("decimal(20,2)").alias("revenue"))


def _state_rollup(geography: DataFrame) -> DataFrame:
    return geography.groupBy("customer_state").agg(
        F.sum("nb_clients").alias("nb_clients"), F.sum("revenu_total").cast("decimal(20,2)").alias("revenu_total")
    )


def top_states(geography: DataFrame, k: int = 10) -> DataFrame:
    """The k states with the most revenue; a NULL state may rank (it sorts last on ties)."""
    order = [F.desc("revenu_total"), F.asc_nulls_last("customer_state")]
    top = _state_rollup(geography).orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("state_rank"),
        "customer_state",
        "nb_clients",
        "revenu_total",
        round_half_up_ratio("revenu_total", "nb_clients", 2).cast("decimal(20,2)").alias(
            "revenu_par_client"
        ),
    )


def state_revenue_share(geography: DataFrame, k: int = 10) -> DataFrame:
    """Top-k states by revenue with their share of all non-NULL states, unrounded."""
    states = _state_rollup(geography.where(F.col("customer_state").isNotNull()))
    shared = states.withColumn("pct_revenu", pct("revenu_total", F.sum("revenu_total").over(_whole())))
    order = [F.desc("revenu_total"), F.asc("customer_state")]
    top = shared.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("state_rank"),
        "customer_state",
        "nb_clients",
        "revenu_total",
        "pct_revenu",
        ratio("revenu_total", "nb_clients").alias("revenu_par_client"),
    )


MIX_SEGMENTS = (
    ("champions_pct", "Champions"),
    ("at_risk_pct", "At Risk"),
    ("new_customers_pct", "New Customers"),
    ("lost_pct", "Lost"),
)


def category_mix(category_analysis: DataFrame, k: int = 10) -> DataFrame:
    """Top-k categories by revenue with their share of all revenue and of four segments.

    total_pct divides by all revenue, NULL category included; a segment
    share divides by that segment's revenue over non-NULL categories and is
    0 where the category (or the segment) has none.
    """
    rev = F.col("revenu_categorie")
    per_category = category_analysis.groupBy("category").agg(
        F.sum(rev).alias("_total"),
        *[F.sum(F.when(F.col("segment") == seg, rev)).alias(f"_{col}") for col, seg in MIX_SEGMENTS],
    )
    known = F.col("category").isNotNull()
    with_totals = per_category.withColumns(
        {
            "_all": F.sum("_total").over(_whole()),
            **{
                f"_seg_{col}": F.sum(F.when(known, F.col(f"_{col}"))).over(_whole())
                for col, _ in MIX_SEGMENTS
            },
        }
    )
    shares = with_totals.where(known).select(
        "category",
        pct("_total", "_all").alias("total_pct"),
        *[
            F.coalesce(pct(F.coalesce(F.col(f"_{col}"), F.lit(0)), f"_seg_{col}"), F.lit(0.0)).alias(col)
            for col, _ in MIX_SEGMENTS
        ],
    )
    order = [F.desc("total_pct"), F.asc("category")]
    top = shares.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("category_rank"),
        "category",
        "total_pct",
        *[col for col, _ in MIX_SEGMENTS],
    )


def at_risk_category_targets(
    rfm: DataFrame, delivered: DataFrame, order_items: DataFrame, clean_products: DataFrame
) -> DataFrame:
    """Categories already bought by each At Risk customer, for a reactivation campaign.

    Columns: customer_unique_id, category, items, revenue decimal(20,2).
    """
    at_risk = rfm.where(F.col("segment") == "At Risk").select("customer_unique_id")
    orders_ = delivered.join(at_risk, "customer_unique_id", "inner").select("order_id", "customer_unique_id")
    items = order_items.select("order_id", "product_id", "price").join(orders_, "order_id", "inner")
    products = clean_products.select("product_id", F.col("product_category_name_english").alias("category"))
    return (
        items.join(products, "product_id", "inner")
        .groupBy("customer_unique_id", "category")
        .agg(F.count(F.lit(1)).alias("items"), F.sum("price").cast("decimal(20,2)").alias("revenue"))
    )


def second_order_due(low: int = 30, high: int = 60) -> Column:
    """Whether a customer bought once, ``low`` to ``high`` days ago, and could become loyal."""
    return (
        F.col("segment").isin("New Customers", "Potential Loyalists")
        & (F.col("frequency") == 1)
        & F.col("recency").between(low, high)
    )


def second_order_candidates(rfm: DataFrame, low: int = 30, high: int = 60) -> DataFrame:
    """One-time New Customers and Potential Loyalists who bought ``low``-``high`` days ago."""
    return rfm.where(second_order_due(low, high)).select(
        "customer_unique_id", "segment", "recency", "monetary", "customer_state"
    )


def frequency_distribution(rfm: DataFrame) -> DataFrame:
    """Customers per exact order count, share rounded half up to 2 decimals."""
    counts = rfm.groupBy("frequency").agg(F.count(F.lit(1)).alias("nb_clients"))
    return counts.select(
        "frequency",
        "nb_clients",
        round_half_up_ratio("nb_clients", F.sum("nb_clients").over(_whole()), 2, factor=100)
        .cast("decimal(10,2)")
        .alias("pct_clients"),
    )


def capped_count_share(counts: DataFrame, column: str, cap: int = 4) -> DataFrame:
    """Share of rows with 1, 2, ..., cap-1 and cap-or-more of ``column``.

    Columns: bucket_order, bucket ('1', ..., 'cap+'), customers, pct.
    """
    order = F.least(F.col(column), F.lit(cap)).cast("int")
    buckets = counts.groupBy(order.alias("bucket_order")).agg(F.count(F.lit(1)).alias("customers"))
    label = F.when(F.col("bucket_order") >= cap, F.lit(f"{cap}+")).otherwise(
        F.col("bucket_order").cast("string")
    )
    return buckets.select(
        "bucket_order",
        label.alias("bucket"),
        "customers",
        pct("customers", F.sum("customers").over(_whole())).alias("pct"),
    )


HISTOGRAM_SCHEMA = StructType(
    [
        StructField("bin", IntegerType(), False),
        StructField("lo", DoubleType(), False),
        StructField("hi", DoubleType(), False),
    ]
)


def _fill_bins(counts: DataFrame, edges: list[float]) -> DataFrame:
    spark = counts.sparkSession
    frame = spark.createDataFrame(
        [(i, float(edges[i - 1]), float(edges[i])) for i in range(1, len(edges))], HISTOGRAM_SCHEMA
    )
    return frame.join(counts, "bin", "left").select(
        "bin", "lo", "hi", F.coalesce(F.col("n"), F.lit(0)).cast(LongType()).alias("n")
    )


def geometric_edges(start: float, stop: float, bins: int) -> list[float]:
    """``bins + 1`` edges evenly spaced on a log scale; the ends are exact."""
    edges = [start * (stop / start) ** (i / bins) for i in range(bins + 1)]
    edges[0], edges[-1] = float(start), float(stop)
    return edges


def histogram_on_edges(values: DataFrame, column: str, edges: list[float]) -> DataFrame:
    """Counts on ascending edges; bins closed left, the last also right; outside dropped.

    Every bin appears, empty ones with n = 0. Columns: bin, lo, hi, n.
    """
    binned = values.select(literal_bin(F.col(column), edges).alias("bin")).where(F.col("bin").isNotNull())
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    return _fill_bins(counts, edges)


def histogram_linear(values: DataFrame, column: str, bins: int = 40) -> DataFrame:
    """Equal-width counts of an integer column from its minimum to its maximum.

    Bins are assigned with exact integer arithmetic; when all values are
    equal the range is widened by 0.5 on each side. Columns: bin, lo, hi, n.
    """
    bounds = values.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).first()
    lo, hi = bounds["lo"], bounds["hi"]
    if lo is None:
        return _fill_bins(
            values.sparkSession.createDataFrame([], "bin int, n long"), [float(i) for i in range(bins + 1)]
        )
    x = F.col(column).cast("long")
    if hi > lo:
        edges = [lo + i * (hi - lo) / bins for i in range(bins + 1)]
        # floor(bins * (x - lo) / (hi - lo)) + 1 on exact integers.
        bin_ = F.least(((x - lo) * bins - F.pmod((x - lo) * bins, F.lit(hi - lo))) / (hi - lo) + 1, F.lit(bins))
    else:
        edges = [lo - 0.5 + i / bins for i in range(bins + 1)]
        bin_ = F.lit(math.floor(0.5 * bins) + 1)
    counts = (
        values.where(F.col(column).isNotNull())
        .select(bin_.cast("int").alias("bin"))
        .groupBy("bin")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return _fill_bins(counts, edges)


def freight_bias_by_state(rfm: DataFrame, paid: DataFrame, order_items: DataFrame) -> DataFrame:
    """How far freight inflates customer value, per state.

    ``paid`` has the paid delivered orders behind ``rfm``; ``order_items`` counts
    exact repeats once. Customers are scored again with the price of their goods
    in place of what they paid.

    Columns: customer_state, customers, paid_per_customer, goods_per_customer,
    pct_freight, segment_changes.
    """
    per_order = order_items.groupBy("order_id").agg(F.sum("price").alias("goods"), F.sum("freight_value").alias("freight"))
    zero = F.lit(0).cast("decimal(20,2)")
    bought = (
        paid.select("order_id", "customer_unique_id")
        .join(per_order, "order_id")
        .groupBy("customer_unique_id")
        .agg(F.sum("goods").cast("decimal(20,2)").alias("goods"), F.sum("freight").cast("decimal(20,2)").alias("freight"))
    )
    people = rfm.select("customer_unique_id", "customer_state", "recency", "frequency", "monetary", "segment")
    people = checkpointed(people.join(bought, "customer_unique_id", "left").fillna(0, ["goods", "freight"]))
    by_goods = rfm_customer_segments(
        people.select("customer_unique_id", "customer_state", "recency", "frequency", F.coalesce("goods", zero).alias("monetary"))
    ).select("customer_unique_id", F.col("segment").alias("goods_segment"))
    return (
        people.join(by_goods, "customer_unique_id")
        .groupBy("customer_state")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            ratio(F.sum("monetary"), F.count(F.lit(1))).alias("paid_per_customer"),
            ratio(F.sum("goods"), F.count(F.lit(1))).alias("goods_per_customer"),
            pct(F.sum("freight"), F.sum("goods") + F.sum("freight")).alias("pct_freight"),
            F.count_if(F.col("segment") != F.col("goods_segment")).alias("segment_changes"),
        )
    )


FEATURES = ("segment", "customer_state", "category", "month")


def dashboard_totals(rfm: DataFrame, delivered: DataFrame, order_items: DataFrame, clean_products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Customers, orders, revenue and reviews for every combination of four features.

    ``order_items`` and ``reviews`` count exact repeats once. Items are summed per
    order first, and per category where that is a feature, so orders and their
    reviews count once in each row without a distinct count; only customers need one.

    Columns: breakdown (the features of the row, by commas), segment,
    customer_state, category, month, customers, orders, revenue, reviews,
    negative_reviews. Features outside the breakdown are NULL.
    """
    products = clean_products.select("product_id", F.col("product_category_name_english").alias("category"))
    people = rfm.select("customer_unique_id", "segment", "customer_state")
    orders = (
        delivered.select("order_id", "customer_unique_id", F.trunc(F.to_date("order_purchase_timestamp"), "month").alias("month"))
        .join(people, "customer_unique_id")
        .join(
            reviews.groupBy("order_id").agg(
                F.count(F.lit(1)).alias("reviews"), F.count_if(F.col("review_score") <= 2).alias("negative_reviews")
            ),
            "order_id",
            "left",
        )
        .fillna(0, ["reviews", "negative_reviews"])
    )
    sold = order_items.select("order_id", "product_id", "price").join(products, "product_id")
    sold = checkpointed(sold.groupBy("order_id", "category").agg(F.sum("price").alias("price")).join(orders, "order_id"))
    whole = sold.groupBy("order_id", "customer_unique_id", "segment", "customer_state", "month", "reviews", "negative_reviews").agg(
        F.sum("price").alias("price")
    )
    parts = []
    for rows, fixed in ((sold, ["category"]), (whole.withColumn("category", F.lit(None).cast("string")), [])):
        free = [f for f in FEATURES if f != "category"]
        sets = [[*fixed, *(f for i, f in enumerate(free) if chosen >> i & 1)] for chosen in range(1 << len(free))]
        kept = [*free, *fixed]
        named = F.array_compact(F.array(*[F.when(F.grouping(f) == 0, F.lit(f)) for f in FEATURES if f in kept]))
        parts.append(
            rows.groupingSets([[F.col(c) for c in s] for s in sets], *[F.col(c) for c in kept])
            .agg(
                F.array_join(named, ",").alias("breakdown"),
                F.count_distinct("customer_unique_id").alias("customers"),
                F.count("order_id").alias("orders"),
                F.sum("price").cast("decimal(20,2)").alias("revenue"),
                F.sum("reviews").alias("reviews"),
                F.sum("negative_reviews").alias("negative_reviews"),
            )
            .withColumns({} if fixed else {"category": F.lit(None).cast("string")})
        )
    columns = ["breakdown", *FEATURES, "customers", "orders", "revenue", "reviews", "negative_reviews"]
    return parts[0].select(columns).unionByName(parts[1].select(columns)).where(F.col("orders") > 0)
