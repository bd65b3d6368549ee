"""Mix sources to target weights with Pareto order sampling.

Each source gets a target number of words. A document whose expected number
of copies is 1.4 is taken once for certain, and again with probability 0.4:
it draws a random number u and is ranked by the odds of u divided by the odds
of 0.4, and the lowest ranked documents are taken until the source's target
is reached, passing over those that no longer fit. The sample so has a fixed
size although inclusion is unequal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.session import broadcast_if_small, checkpointed

#: Documents ranked together in one group when a source's cut is sought.
RANKED_TOGETHER = 50_000

WORD_SEPARATORS = "[\\x20\\x09-\\x0D]+"


def word_count(text: Column) -> Column:
    """Words of a text, parted by ASCII white space; 0 for NULL."""
    words = F.split(text, WORD_SEPARATORS)
    return F.coalesce(F.size(F.filter(words, lambda word: word != "")), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = (3, 1, 2), total_share: float = 1.5, max_copies: int = 2
) -> DataFrame:
    """Target size of each source: ``source, source_size, target``.

    ``sizes`` has ``source`` and ``size`` per document. The sources, by code
    point with NULL last, take the ``weights`` in turn and share
    ``total_share`` times all sizes. None gets more than ``max_copies`` times
    its own size; what it can't take is shared among the others by weight.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())  # one row per source
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn.cast("int") + 1)
    cap = F.col("source_size") * float(max_copies)
    # Sources reach their cap in the order of cap / weight; the first that
    # doesn't, when all before it are at their cap, tells the level of the rest.
    by_level = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    up_to = by_level.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    onwards = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everywhere = Window.partitionBy()
    levels = (
        sources.withColumn("weight", weight)
        .withColumn("cap", cap)
        .withColumn("total", F.sum("source_size").over(everywhere) * total_share)
        .withColumn("capped_before", F.sum("cap").over(up_to) - F.col("cap"))
        .withColumn("level", (F.col("total") - F.col("capped_before")) / F.sum("weight").over(onwards))
        .withColumn("open", F.col("cap") > F.col("level") * F.col("weight"))
        .withColumn("shared", F.min(F.when(F.col("open"), F.struct(F.col("cap") / F.col("weight"), "level"))).over(everywhere)["level"])
    )
    target = F.least("cap", F.coalesce(F.col("shared") * F.col("weight"), F.col("cap")))
    return levels.select("source", "source_size", target.alias("target"))


def _draw(id_column: Column, seed: int) -> Column:
    """Uniform number in (0, 1) that depends on the id and the seed only."""
    return (F.pmod(F.xxhash64(F.lit(seed), id_column), F.lit(1 << 52)) + 0.5) / float(1 << 52)


def _expected(ratio: Column, weight: Column, max_copies: int) -> tuple[Column, Column]:
    """Certain whole copies, and the probability of one more."""
    expected = F.least(ratio * weight, F.lit(float(max_copies)))
    return F.floor(expected), expected - F.floor(expected)


def _rank(draw: Column, chance: Column) -> Column:
    """Odds of the draw divided by the odds of inclusion; infinite for chance 0."""
    return F.when(chance > 0, draw / (1 - draw) * (1 - chance) / chance).otherwise(F.lit(float("inf")))


def _fill(units: DataFrame) -> DataFrame:
    """The lowest ranked ``units`` (``key, rank, size, band, gap``) that together
    fit in their source's gap, with the words up to each: ``key, rank, words``."""
    per_band = units.groupBy("key", "band").agg(F.sum("size").alias("in_band"))
    lower = F.sum("in_band").over(Window.partitionBy("key").orderBy("band")) - F.col("in_band")
    within = F.sum("size").over(Window.partitionBy("key", "band").orderBy("rank"))
    summed = units.withColumn("within", within).join(per_band.select("key", "band", lower.alias("lower")), ["key", "band"])
    return summed.withColumn("words", F.col("lower") + F.col("within")).where(F.col("words") <= F.col("gap")).select("key", "rank", "words")


def plan_mix(docs: DataFrame, targets: DataFrame, max_copies: int = 2, seed: int = 0) -> DataFrame:
    """Per source, what decides on its documents.

    ``docs`` has ``id, source, size, weight`` (the weight scales a document's
    expected copies within its source). Returns ``source, source_size,
    target``, the expected copies per unit of weight ``ratio``, the rank
    ``cut`` up to which all documents are taken (NULL: none), and ``extras``,
    the ranks taken beyond it. Documents that don't fit are passed over until
    none is left that does; then one more is taken if that comes nearer to the
    target. The extras together are about as long as one document at most.
    """
    mean_weight = docs.groupBy("source").agg(
        F.try_divide(F.sum(F.col("size") * F.col("weight")), F.sum("size")).alias("mean_weight"), F.count("*").alias("n")
    )
    ratio = F.col("target") / F.col("source_size") / F.col("mean_weight")
    sources = broadcast_if_small(
        targets.withColumnRenamed("source", "s")
        .join(mean_weight, F.col("s").eqNullSafe(F.col("source")))
        .select("source", "source_size", "target", F.coalesce(F.when(F.col("source_size") > 0, ratio), F.lit(0.0)).alias("ratio"), "n")
        .withColumn("key", F.monotonically_increasing_id())
    )
    whole, chance = _expected(F.col("ratio"), F.col("weight"), max_copies)
    ranked = (
        docs.withColumnRenamed("source", "s")
        .join(sources, F.col("s").eqNullSafe(F.col("source")))
        .withColumn("whole", whole)
        .withColumn("rank", _rank(_draw(F.col("id"), seed), chance))
    )
    certain = ranked.groupBy("key").agg(F.sum(F.col("whole") * F.col("size")).alias("certain"))
    # Words up to each rank: within narrow bands of ranks, plus all lower bands.
    band = F.floor(F.col("rank") / (1 + F.col("rank")) * F.ceil(F.col("n") / RANKED_TOGETHER))
    # Equal ranks (repeated ids) are taken together or not at all.
    units = checkpointed(
        ranked.where((F.col("whole") < max_copies) & (F.col("size") > 0) & (F.col("rank") < float("inf")))
        .groupBy("key", "rank", band.alias("band"))
        .agg(F.sum("size").alias("size"))
    )
    gaps = broadcast_if_small(sources.join(certain, "key").select("key", (F.col("target") - F.col("certain")).alias("gap")))
    first = _fill(units.join(gaps, "key")).groupBy("key").agg(F.max("rank").alias("cut"), F.max("words").alias("words"))
    state = broadcast_if_small(
        gaps.join(first, "key", "left").select(
            "key", "cut", F.col("cut").alias("last"), (F.col("gap") - F.coalesce("words", F.lit(0))).alias("gap"), F.array().cast("array<double>").alias("extras")
        )
    )
    while True:
        after = F.col("rank") > F.coalesce("last", F.lit(-1.0))
        fitting = units.join(state, "key").where(after & (F.col("size") <= F.col("gap"))).select("key", "rank", "size", "band", "gap")
        more = checkpointed(_fill(fitting).groupBy("key").agg(F.collect_list("rank").alias("ranks"), F.max("words").alias("words")))
        if more.isEmpty():
            break
        state = broadcast_if_small(
            state.join(more, "key", "left").select(
                "key",
                "cut",
                F.coalesce(F.array_max("ranks"), "last").alias("last"),
                (F.col("gap") - F.coalesce("words", F.lit(0))).alias("gap"),
                F.concat("extras", F.coalesce("ranks", F.array().cast("array<double>"))).alias("extras"),
            )
        )
    miss = F.abs(F.col("gap") - F.col("size"))
    left = (F.col("rank") > F.coalesce("cut", F.lit(-1.0))) & (miss < F.col("gap")) & ~F.array_contains("extras", F.col("rank"))
    nearest = units.join(state, "key").where(left).groupBy("key").agg(F.min(F.struct(miss, "rank"))["rank"].alias("nearest"))
    extras = F.when(F.col("nearest").isNull(), F.col("extras")).otherwise(F.array_append("extras", F.col("nearest")))
    chosen = state.join(nearest, "key", "left").select("key", "cut", extras.alias("extras"))
    return sources.join(chosen, "key", "left").select("source", "source_size", "target", "ratio", "cut", "extras")


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (3, 1, 2),
    total_share: float = 1.5,
    max_copies: int = 2,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
    weight_col: str | None = None,
) -> DataFrame:
    """Decide how many copies of every document the mix takes.

    Returns ``docs`` with a struct column ``mix``: ``size`` (words),
    ``source_size``, ``target`` and ``copies`` (0 to ``max_copies``). Sources
    share ``total_share`` times all words as :func:`source_targets` says; a
    source misses its target by less than its best fitting document. With
    ``weight_col``, a document's expected copies follow that positive number.

    The draws depend on id and seed only, so reruns agree; rows that repeat an
    id are taken alike. NULL sources form a source of their own, NULL and
    empty texts have size 0 and are kept as often as is certain for their
    source. The texts are read twice but never shuffled while the table of
    sources is small enough to be broadcast.
    """
    weight = F.col(weight_col).cast("double") if weight_col else F.lit(1.0)
    size = word_count(F.col(text_col))
    slim = checkpointed(
        docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), size.alias("size"), weight.alias("weight"))
    )
    plan = broadcast_if_small(plan_mix(slim, source_targets(slim, weights, total_share, max_copies), max_copies, seed))
    sources = plan.select(F.struct(*plan.columns).alias("__plan"))
    whole, chance = _expected(F.col("__plan.ratio"), weight, max_copies)
    rank = _rank(_draw(F.col(id_col), seed), chance)
    more = (whole < max_copies) & ((rank <= F.col("__plan.cut")) | F.array_contains("__plan.extras", rank))
    return docs.join(sources, F.col(source_col).eqNullSafe(F.col("__plan.source"))).select(
        *[docs[name] for name in docs.columns],
        F.struct(
            size.alias("size"),
            F.col("__plan.source_size").alias("source_size"),
            F.col("__plan.target").alias("target"),
            (whole + F.coalesce(more, F.lit(False)).cast("int")).cast("int").alias("copies"),
        ).alias("mix"),
    )


def repeat_copies(mixed: DataFrame) -> DataFrame:
    """The mix itself: each document as many times as it is taken."""
    times = F.explode(F.array_repeat(F.lit(0), F.col("mix.copies")))
    return mixed.withColumn("__copy", times).drop("__copy", "mix")
