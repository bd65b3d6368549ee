"""Cleaning the raw products table.

Fixes the misspelt measure names, turns the measures (stored as floating
point) into whole integers, labels missing categories ``unknown`` and adds
the English category from a lookup with fixed precedence.

Failures (a fractional measure, a conflicting translation) are raised by the
job itself through ``raise_error`` in the expressions that need the value,
so the checks cost no extra pass over the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from orderlens.schemas import PRODUCT_MEASURES
from orderlens.sources.tables import distinct_rows

UNKNOWN = "unknown"

# Translations that take precedence over the lookup table: the label for
# products without a category, and the two categories the table lacks.
FIXED_TRANSLATIONS: tuple[tuple[str, str, str], ...] = (
    ("unknown", "unknown", "fixed"),
    ("pc_gamer", "pc_gamer", "override"),
    ("portateis_cozinha_e_preparadores_de_alimentos", "portable_kitchen_food_processors", "override"),
)

LOOKUP_SCHEMA = StructType(
    [
        StructField("product_category_name", StringType(), False),
        StructField("product_category_name_english", StringType(), True),
        StructField("source", StringType(), False),
    ]
)


def category_lookup(translation: DataFrame) -> DataFrame:
    """Category translation lookup, one row per raw category name.

    Precedence: ``unknown`` (source ``fixed``), then the two overrides
    (source ``override``), then the table (source ``table``). Names compare
    exactly. Identical repeated table rows act once; a name the table maps
    to two different English names fails the job when the lookup is read.
    """
    spark = translation.sparkSession
    fixed_names = [name for name, _, _ in FIXED_TRANSLATIONS]
    fixed = spark.createDataFrame(list(FIXED_TRANSLATIONS), LOOKUP_SCHEMA)
    name = F.col("product_category_name")
    table_rows = (
        distinct_rows(translation, "category_translation")
        .where(name.isNotNull() & ~name.isin(fixed_names))
    )
    from_table = table_rows.groupBy("product_category_name").agg(
        F.count(F.lit(1)).alias("_versions"),
        F.max("product_category_name_english").alias("_english"),
    )
    checked = from_table.select(
        "product_category_name",
        F.when(
            F.col("_versions") > 1,
            F.raise_error(
                F.concat(
                    F.lit("conflicting translations for category "), F.col("product_category_name")
                )
            ),
        )
        .otherwise(F.col("_english"))
        .cast("string")
        .alias("product_category_name_english"),
        F.lit("table").alias("source"),
    )
    return fixed.unionByName(checked)


def _whole_int(raw: str, clean: str) -> F.Column:
    x = F.col(raw)
    return (
        F.when(
            x != F.floor(x),
            F.raise_error(F.concat(F.lit(f"fractional value in {raw}: "), x.cast("string"))),
        )
        .otherwise(x.cast("int"))
        .cast("int")
        .alias(clean)
    )


def clean_products(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Cleaned products: renamed integer measures, labelled and translated categories.

    Rows never multiply: the lookup has one row per name. An unlisted
    category keeps a NULL English name (counted by the translation check).
    """
    lookup = category_lookup(translation).select(
        F.col("product_category_name").alias("_lookup_name"), "product_category_name_english"
    )
    base = distinct_rows(products, "products").select(
        "product_id",
        F.coalesce(F.col("product_category_name"), F.lit(UNKNOWN)).alias("product_category_name"),
        *[_whole_int(raw, clean) for raw, clean in PRODUCT_MEASURES],
    )
    joined = base.join(lookup, base["product_category_name"] == lookup["_lookup_name"], "left")
    return joined.select(
        "product_id",
        "product_category_name",
        *[clean for _, clean in PRODUCT_MEASURES],
        "product_category_name_english",
    )

