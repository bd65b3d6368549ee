"""Whom to address in a marketing action, with what, and who stays out for comparison."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.columns import pct, ratio
from orderlens.operators.cleaning import UNKNOWN
from orderlens.operators.segments import second_order_due
from orderlens.operators.stats import chi_square_sf


def lever(low: int = 30, high: int = 60) -> Column:
    """The action that suits a scored customer, NULL if none does."""
    return (
        F.when(second_order_due(low, high), "second_order")
        .when(F.col("segment") == "At Risk", "reactivation")
        .when(F.col("segment") == "Champions", "retention")
    )


def drawn_group(customer: Column) -> Column:
    """``treatment`` or ``control`` with equal odds, by a hash of the id alone.

    A customer keeps their group however often the job runs and whatever rows
    are added.
    """
    return F.when(F.md5(customer.cast("binary")) < "8", "treatment").otherwise("control")


def campaign_test_groups(rfm: DataFrame) -> DataFrame:
    """Customers to address, by action, half of them held back as a control group.

    Columns: customer_unique_id, lever, segment, test_group.
    """
    return rfm.select(
        "customer_unique_id", lever().alias("lever"), "segment", drawn_group(F.col("customer_unique_id")).alias("test_group")
    ).where(F.col("lever").isNotNull())


def bought_categories(delivered: DataFrame, order_items: DataFrame, clean_products: DataFrame) -> DataFrame:
    """Per person with a delivered item of a known category, their sorted categories.

    Columns: customer_unique_id, categories (no more than there are categories).
    """
    category = F.col("product_category_name_english")
    products = clean_products.where(category.isNotNull() & (category != UNKNOWN)).select("product_id", category.alias("_category"))
    items = order_items.select("order_id", "product_id").join(products, "product_id")
    bought = items.join(delivered.select("order_id", "customer_unique_id"), "order_id")
    return bought.groupBy("customer_unique_id").agg(F.sort_array(F.collect_set("_category")).alias("categories"))


def category_overlap(baskets: DataFrame) -> DataFrame:
    """Buyers of both of two categories as a share of the buyers of at least one.

    ``baskets`` has ``categories`` and ``people``, the number of persons with
    just these. Pairs are made per different basket, not per person.
    Columns: category, other, overlap (above 0; both orders of each pair).
    """
    buyers = baskets.select(F.explode("categories").alias("category"), "people").groupBy("category").agg(F.sum("people").alias("n"))
    others = F.transform(
        "categories",
        lambda a: F.transform(F.filter("categories", lambda b: b != a), lambda b: F.struct(a.alias("category"), b.alias("other"))),
    )
    both = (
        baskets.where(F.size("categories") > 1)
        .select(F.explode(F.flatten(others)).alias("pair"), "people")
        .groupBy("pair.category", "pair.other")
        .agg(F.sum("people").alias("both"))
    )
    return (
        both.join(buyers, "category")
        .join(buyers.select(F.col("category").alias("other"), F.col("n").alias("m")), "other")
        .select("category", "other", ratio("both", F.col("n") + F.col("m") - F.col("both")).alias("overlap"))
    )


def cross_sell(people: DataFrame, targets: DataFrame, most: int = 3) -> DataFrame:
    """Up to ``most`` categories that each target hasn't bought, best overlap first.

    ``people`` is :func:`bought_categories` of everyone, ``targets`` has the
    ``customer_unique_id`` of those to advise. A category counts by its largest
    overlap with one that the target has bought; ties go to the smaller name.
    Targets with the same categories get the same advice, so it is worked out
    once per different set of categories.

    Columns: customer_unique_id, category_rank, category, overlap.
    """
    baskets = people.groupBy("categories").agg(F.count(F.lit(1)).alias("people"))
    candidates = (
        baskets.select("categories", F.explode("categories").alias("category"))
        .join(category_overlap(baskets), "category")
        .where(~F.array_contains("categories", F.col("other")))
        .groupBy("categories", "other")
        .agg(F.max("overlap").alias("overlap"))
    )
    best = Window.partitionBy("categories").orderBy(F.col("overlap").desc(), "other")
    advice = candidates.withColumn("category_rank", F.row_number().over(best)).where(F.col("category_rank") <= most)
    return (
        people.join(targets.select("customer_unique_id"), "customer_unique_id", "left_semi")
        .join(advice, "categories")
        .select("customer_unique_id", "category_rank", F.col("other").alias("category"), "overlap")
    )


LEVERS = ("second_order", "reactivation", "retention")


def campaign_results(targets: DataFrame, orders: DataFrame) -> DataFrame:
    """Did each action make customers buy again? Treatment against control group.

    ``targets`` has ``customer_unique_id``, ``lever`` and whether they were
    ``treated``; ``orders`` the orders that count, with ``customer_unique_id``,
    ``lever`` and ``order_value`` (NULL if unpaid). ``lift`` is the difference
    between the groups' shares of buyers in percentage points, ``p_value`` that of
    the chi-square test with continuity correction; NULL where a group, or one
    answer, is missing. Always one row per action.

    Columns: lever, treated, control, treated_buyers, control_buyers,
    treated_revenue, control_revenue, lift, p_value.
    """
    spent = orders.groupBy("customer_unique_id", "lever").agg(F.coalesce(F.sum("order_value"), F.lit(0)).alias("spent"))
    people = targets.select("customer_unique_id", "lever", "treated").join(spent, ["customer_unique_id", "lever"], "left")
    sums = {}
    for name, group in (("treated", F.col("treated")), ("control", ~F.col("treated"))):
        sums[name] = F.count_if(group)
        sums[f"{name}_buyers"] = F.count_if(group & F.col("spent").isNotNull())
        sums[f"{name}_revenue"] = F.coalesce(F.sum(F.when(group, F.col("spent"))), F.lit(0)).cast("decimal(20,2)")
    names = targets.sparkSession.createDataFrame([(name,) for name in LEVERS], "lever string")
    found = names.join(people.groupBy("lever").agg(*[s.alias(n) for n, s in sums.items()]), "lever", "left")
    found = found.fillna(0).withColumn("lift", pct("treated_buyers", "treated") - pct("control_buyers", "control"))

    # Pearson's statistic of a two by two table, each gap made smaller by a half.
    a, c = F.col("treated_buyers").cast("double"), F.col("control_buyers").cast("double")
    m, n = F.col("treated").cast("double"), F.col("control").cast("double")
    gap = F.abs(a * (n - c) - c * (m - a))
    gap = gap - F.least(gap, (m + n) / 2)
    found = found.withColumn("chi2", F.try_divide(gap * gap * (m + n), m * n * (a + c) * (m + n - a - c)))
    tail = F.udf(lambda chi2: None if chi2 is None else chi_square_sf(chi2, 1), "double")
    columns = ["lever", "treated", "control", "treated_buyers", "control_buyers", "treated_revenue", "control_revenue", "lift"]
    return found.select(*columns, tail("chi2").alias("p_value"))
