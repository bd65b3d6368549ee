"""What each text filter removes, in every order in which filters can be applied.

A document is known by the set of filters that it fails, so documents are first
counted per set. In the lexicographic list of all orders, those with the same
beginning stand together. A document that fails a filter right after a beginning
that it passes is removed at that step in one run of orders, so two entries per
run, a plus at its start and a minus after its end, stand for all of them, and
running sums turn the entries into counts for every order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations
from math import factorial, perm

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.common import bound_arrow_batches, utf8

CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SYMBOLS = b"#$%&*|"
CONTINUES = bytes(range(0x80, 0xC0))  # bytes that don't begin a character in UTF-8

#: Filters by letter; the bit of a filter in a set is its place here.
FILTERS = {
    "A": "fewer than 100 words",
    "B": "fewer than 80 % different words",
    "C": "more than 10 % capitals",
    "D": "holds a symbol",
    "E": "copy of another text",
}


def failed_by_itself(text: bytes) -> int:
    """The filters but the last that a text fails, as bits."""
    words = text.split()
    characters = len(text.translate(None, CONTINUES))
    failed = (
        len(words) < 100,
        100 * len(set(words)) < 80 * len(words),
        100 * (len(text) - len(text.translate(None, CAPITALS))) > 10 * characters,
        len(text) != len(text.translate(None, SYMBOLS)),
    )
    return sum(fails << bit for bit, fails in enumerate(failed))


def failed_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents per part and set of failed filters: ``part, failed, docs`` and the labels.

    ``docs`` has ``doc_id``, ``text`` and ``part``; ``labels`` has ``doc_id`` and
    numbers, which are summed (the largest of a repeated ``doc_id``, 0 if there is
    none). NULL texts are empty, a NULL part is the empty string. Of equal texts,
    one with the smallest ``doc_id`` is no copy, all others are, repeated rows and
    rows without an id included. Texts aren't shuffled, only a digest of each, and
    equal texts are counted before that.
    """
    bound_arrow_batches(docs.sparkSession)
    measures = [c for c in labels.columns if c != "doc_id"]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = utf8(batch, "text")
            failed = pa.array([failed_by_itself(t) for t in texts], pa.int32())
            digests = pa.array([hashlib.sha256(t).digest() for t in texts], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("part"), failed, digests], ["doc_id", "part", "failed", "digest"])

    source = docs.select("doc_id", F.coalesce("part", F.lit("")).alias("part"), "text")
    judged = source.mapInArrow(judge, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, part string, failed int, digest binary")
    known = labels.groupBy("doc_id").agg(*[F.max(m).cast("long").alias(m) for m in measures])
    judged = judged.join(known, "doc_id", "left").fillna(0, measures)

    alike = judged.groupBy("digest", "failed", "part", *measures).agg(F.count("*").alias("docs"), F.min("doc_id").alias("first"))
    of_text = Window.partitionBy("digest").orderBy(F.col("first").asc_nulls_last(), "part", *measures)
    alike = alike.withColumn("originals", (F.row_number().over(of_text) == 1).cast("long"))
    copy = 1 << (len(FILTERS) - 1)
    counts = F.array(
        F.struct(F.col("failed"), F.col("originals").alias("docs")),
        F.struct(F.col("failed").bitwiseOR(copy).alias("failed"), (F.col("docs") - F.col("originals")).alias("docs")),
    )
    return (
        alike.select("part", *measures, F.explode(counts).alias("c"))
        .groupBy("part", "c.failed")
        .agg(F.sum("c.docs").alias("docs"), *[F.sum(F.col("c.docs") * F.col(m)).alias(m) for m in measures])
        .where(F.col("docs") > 0)
    )


def removal_runs(failed: int, filters: int) -> Iterator[tuple[int, int, int]]:
    """Runs of orders, as (step, first, after the last), that remove a document at a step.

    Orders are numbered from 0 in lexicographic order. ``failed`` has the bits of
    the filters that the document fails.
    """

    def follow(first: int, unused: tuple[int, ...], step: int) -> Iterator[tuple[int, int, int]]:
        width = factorial(len(unused) - 1) if unused else 0
        for place, name in enumerate(unused):
            start = first + place * width
            if failed >> name & 1:
                yield step, start, start + width
            else:
                yield from follow(start, unused[:place] + unused[place + 1 :], step + 1)

    return follow(0, tuple(range(filters)), 1)


def audit(counts: DataFrame, filters: str = "".join(FILTERS)) -> DataFrame:
    """One row per part, order of the filters and step, from :func:`failed_filters`.

    Columns: ``part, filter_order, step``; ``kept`` after the step and
    ``removed`` at it; of the documents that fail the step's filter, those
    ``redundant`` (removed before) and those failing no other
    (``unique_fails``); ``*_lost`` for each label: its sum over the removed
    documents; ``shapley``: documents that the filter removes, summed
    over all orders. Parts are those of ``counts``; without any, there is no row.
    """
    spark, steps, orders = counts.sparkSession, len(filters), factorial(len(filters))
    measures = [c for c in counts.columns if c not in ("part", "failed", "docs")]
    sums = ["docs", *measures]
    ends = [
        (failed, step, at, sign)
        for failed in range(1, 1 << steps)
        for step, first, after in removal_runs(failed, steps)
        for at, sign in ((first, 1), (after, -1))
        if at < orders
    ]
    assert len(ends) <= 2 * (1 << steps) * sum(perm(steps, n) for n in range(1, steps + 1))  # so it is safe to broadcast
    runs = spark.createDataFrame(ends, "failed int, step int, at int, sign int")
    entries = counts.join(F.broadcast(runs), "failed").select("part", "step", "at", *[(F.col(c) * F.col("sign")).alias(c) for c in sums])
    blank = counts.select("part").distinct().select(
        "part", F.explode(F.sequence(F.lit(1), F.lit(steps))).alias("step"), F.sequence(F.lit(0), F.lit(orders - 1)).alias("all")
    )
    blank = blank.select("part", "step", F.explode("all").alias("at"), *[F.lit(0).cast("long").alias(c) for c in sums])
    differences = entries.unionByName(blank).groupBy("part", "step", "at").agg(*[F.sum(c).alias(c) for c in sums])

    so_far = Window.partitionBy("part", "step").orderBy("at")
    names = F.array(*[F.lit("".join(order)) for order in permutations(filters)])
    removed = differences.select("part", "step", "at", *[F.sum(c).over(so_far).alias(c) for c in sums]).withColumn("filter_order", names[F.col("at")])
    removed = removed.withColumn("filter", F.col("filter_order").substr(F.col("step"), F.lit(1)))

    bits = F.array(*[F.struct(F.lit(name).alias("filter"), F.lit(1 << bit).alias("bit")) for bit, name in enumerate(filters)])
    of_filter = counts.select("part", "failed", "docs", F.explode(bits).alias("f")).groupBy("part", "f.filter").agg(
        F.sum("docs").alias("all_docs"),
        F.sum(F.when(F.col("failed").bitwiseAND(F.col("f.bit")) > 0, F.col("docs")).otherwise(0)).alias("fails"),
        F.sum(F.when(F.col("failed") == F.col("f.bit"), F.col("docs")).otherwise(0)).alias("unique_fails"),
    )
    gone = F.sum("docs").over(Window.partitionBy("part", "at").orderBy("step"))
    return removed.join(of_filter, ["part", "filter"]).select(
        "part",
        "filter_order",
        "step",
        (F.col("all_docs") - gone).alias("kept"),
        F.col("docs").alias("removed"),
        (F.col("fails") - F.col("docs")).alias("redundant"),
        "unique_fails",
        *[F.col(m).alias(f"{m}_lost") for m in measures],
        F.sum("docs").over(Window.partitionBy("part", "filter")).alias("shapley"),
    )
