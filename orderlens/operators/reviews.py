"""What customers write in their reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.columns import ratio
from orderlens.operators.delivery import NEGATIVE_MAX_SCORE

#: Letters and the marks that combine with them, in any script.
WORD = r"[\p{L}\p{M}]+"


def negative_review_words(reviews: DataFrame) -> DataFrame:
    """In how many negative and other reviews each word occurs.

    A review that covers several orders counts once, and so does a word that a
    review repeats. ``over_use`` is the word's share of negative reviews divided
    by its share of the others; NULL where a divisor is 0.

    Columns: word, negative_reviews, other_reviews, over_use.
    """
    texts = reviews.where(F.col("review_comment_message").isNotNull()).select("review_id", "review_score", "review_comment_message").distinct()
    negative = F.coalesce(F.col("review_score") <= NEGATIVE_MAX_SCORE, F.lit(False)).alias("negative")
    words = F.array_distinct(F.regexp_extract_all(F.lower("review_comment_message"), F.lit(WORD), F.lit(0)))
    totals = texts.select(negative).agg(
        F.struct(F.count_if("negative").alias("negative"), F.count_if(~F.col("negative")).alias("other"))
    )
    counts = (
        texts.select(negative, F.explode(words).alias("word"))
        .groupBy("word")
        .agg(F.count_if("negative").alias("negative_reviews"), F.count_if(~F.col("negative")).alias("other_reviews"))
    )
    over_use = F.try_divide(ratio("negative_reviews", "reviews.negative"), ratio("other_reviews", "reviews.other"))
    return counts.withColumn("reviews", totals.scalar()).select(
        "word", "negative_reviews", "other_reviews", over_use.alias("over_use")
    )
