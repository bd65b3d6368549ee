"""Repair of postal codes and city names."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


SPELLING = StructType([StructField("tidy", StringType()), StructField("letters", StringType())])


@F.pandas_udf(SPELLING)
def _spelling(cities: pd.Series) -> pd.DataFrame:
    """A city name without needless white space, and without case and accents too."""
    tidy = [" ".join(city.split()) for city in cities]
    plain = ("".join(c for c in unicodedata.normalize("NFD", city) if unicodedata.category(c)[0] != "M") for city in tidy)
    return pd.DataFrame({"tidy": tidy, "letters": [city.casefold() for city in plain]})


def repair_places(places: DataFrame) -> DataFrame:
    """``places`` with full postal codes and one spelling per city.

    Codes of 1 to 4 digits get their lost leading zeros back. Names of a state
    that differ only in case, accents or white space are one city, which gets its
    most frequent spelling; of equally frequent ones the smallest. NULL is a state
    of its own; a NULL city stays NULL.

    ``places`` has zip_code_prefix, city and state; all columns are kept. Names
    are compared once per different spelling, however many rows have it.
    """
    code = F.col("zip_code_prefix")
    spelled = places.where(F.col("city").isNotNull()).groupBy("state", "city").agg(F.count(F.lit(1)).alias("n"))
    spelled = spelled.withColumn("s", _spelling("city")).select("state", "city", "n", "s.*")
    counts = spelled.groupBy("state", "letters", "tidy").agg(F.sum("n").alias("n"))
    best = counts.groupBy("state", "letters").agg(F.min(F.struct(-F.col("n"), "tidy"))["tidy"].alias("name"))
    one = Window.partitionBy("state", "letters")
    names = (
        spelled.select("state", "letters", "city", F.lit(None).cast("string").alias("name"))
        .unionByName(best.withColumn("city", F.lit(None).cast("string")))
        .withColumn("name", F.max("name").over(one))
        .where(F.col("city").isNotNull())
        .select(F.col("state").alias("_state"), F.col("city").alias("_city"), "name")
    )
    joined = places.join(names, F.col("state").eqNullSafe(F.col("_state")) & (F.col("city") == F.col("_city")), "left")
    full = F.when(code.rlike(r"\A[0-9]{1,4}\z"), F.lpad(code, 5, "0")).otherwise(code)
    return joined.withColumn("zip_code_prefix", full).withColumn("city", F.col("name")).select(*places.columns)
