"""Differences between two versions of a table, to bring copies up to date."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators.quality import row_digests


def row_changes(old: DataFrame, new: DataFrame, key: Sequence[str]) -> DataFrame:
    """One row per key whose row isn't the same in both versions.

    Both versions have the same columns and hold a key once; repeated rows count
    once. Keys are compared by a digest of their row first, so that whole rows are
    only shuffled where something changed. NULL equals NULL.

    Columns: those of ``key``, ``change`` (``added``, ``changed`` or ``removed``),
    ``changed_columns`` (sorted; NULL unless ``changed``) and ``row``, the new row
    (NULL if removed).
    """
    key, columns = list(key), sorted(new.columns)
    before = row_digests(old, key).distinct().select(*key, F.struct("_digest", "_second").alias("_old"))
    after = row_digests(new, key).distinct().select(*key, F.struct("_digest", "_second").alias("_new"))
    change = F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed").otherwise("changed")
    keys = before.join(after, key, "full_outer").where(~F.col("_old").eqNullSafe(F.col("_new"))).select(*key, change.alias("change"))

    both = keys.join(new.distinct().select(*key, F.struct(*new.columns).alias("row")), key, "left").join(
        old.distinct().select(*key, F.struct(*new.columns).alias("_before")), key, "left"
    )
    differs = F.array_compact(F.array(*[F.when(~F.col(f"row.{c}").eqNullSafe(F.col(f"_before.{c}")), F.lit(c)) for c in columns]))
    return both.select(*key, "change", F.when(F.col("change") == "changed", differs).alias("changed_columns"), "row")


def apply_changes(old: DataFrame, changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """``old`` with the changes of :func:`row_changes` made."""
    kept = old.distinct().join(changes.select(*key), list(key), "left_anti")
    return kept.select(*old.columns).unionByName(changes.where(F.col("change") != "removed").select("row.*"))
