"""Tell the rows that a consistent set of tables can hold from those it can't.

The tables are gone through parents first, so that a row without its parent is
found whatever the reason for which the parent is missing.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.schemas import FOREIGN_KEYS, NOT_NULL_COLUMNS, PRIMARY_KEYS
from orderlens.session import broadcast_if_small, checkpointed

PUBLISHED = "published"


def _own_fault(table: str) -> Column:
    """What is wrong with a row by itself, else NULL."""
    required = [F.col(column).isNull() for name, column in NOT_NULL_COLUMNS if name == table]
    fault = F.when(reduce(or_, required, F.lit(False)), "missing_value")
    if table == "reviews":
        fault = fault.when(~F.col("review_score").between(1, 5), "bad_score")
    return fault


def _each_once(rows: DataFrame, key: list[str]) -> tuple[DataFrame, DataFrame]:
    """``rows`` in two parts: those alone with their key, and the others, exact repeats once.

    Rows without a whole key belong to the others.
    """
    whole = reduce(and_, [F.col(column).isNotNull() for column in key])
    shared = rows.where(whole).groupBy(key).agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1").select(key)
    marked = rows.join(broadcast_if_small(shared.withColumn("_shared", F.lit(True))), key, "left")
    alone = whole & F.col("_shared").isNull()
    return marked.where(alone).select(rows.columns), checkpointed(marked.where(~alone).select(rows.columns).distinct())


def row_outcomes(table: str, rows: DataFrame, published: Mapping[str, DataFrame]) -> DataFrame:
    """``rows`` of a cleaned table, exact repeats once, with a column ``outcome``.

    The first that applies: ``missing_value`` (NULL in a required column),
    ``bad_score`` (a review score outside 1 to 5), ``repeated_key`` (another row
    without these two faults has the same primary key), ``lost_reference`` (a
    foreign key names no row of ``published``), else ``published``.

    ``published`` has the published rows of the parent tables. Only keys are
    shuffled to find the repeated and the lost ones. Those are few in most tables,
    so that whole rows stay where they are read; if they are many, joins shuffle
    the rows too.
    """
    key = list(PRIMARY_KEYS[table])
    alone, others = _each_once(rows, key)
    repeated = others.where(_own_fault(table).isNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1")
    repeated = broadcast_if_small(repeated.select(*key, F.lit(True).alias("_repeated")))
    out = alone.withColumn("_repeated", F.lit(None).cast("boolean")).unionByName(others.join(repeated, key, "left"))
    lost = F.lit(False)
    for child, column, parent, parent_column in FOREIGN_KEYS:
        if child == table:
            known = published[parent].select(F.col(parent_column).alias(column))
            unknown = rows.select(column).distinct().join(known, column, "left_anti")
            out = out.join(broadcast_if_small(unknown.withColumn(f"_no_{column}", F.lit(True))), column, "left")
            lost = lost | F.col(f"_no_{column}").isNotNull()
    outcome = F.coalesce(
        _own_fault(table), F.when(F.col("_repeated"), "repeated_key").when(lost, "lost_reference").otherwise(PUBLISHED)
    )
    return out.select(*rows.columns, outcome.alias("outcome"))
