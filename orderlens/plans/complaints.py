"""The words that mark negative reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions import columns as C
from orderlens.operators.relational import attach_scalars


def review_complaint_terms(reviews: DataFrame) -> DataFrame:
    """Per word: the reviews that hold it, the negative ones among them, and its lift.

    Words are runs of letters without case and marks.  A review counts once for
    each of its words.  The lift compares the negative share of the word's reviews
    with that of all reviews that have words.
    """
    words = F.array_distinct(F.concat(*(C.letter_runs(F.coalesce(F.col(c), F.lit(""))) for c in ("review_comment_title", "review_comment_message"))))
    rated = reviews.filter(F.col("review_score").isNotNull()).select((F.col("review_score") <= 2).cast("long").alias("negative"), words.alias("words"))
    rated = rated.filter(F.size("words") > 0)
    terms = (
        rated.select("negative", F.explode("words").alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("Review_Count"), F.sum("negative").alias("Negative_Count"))
    )
    terms = attach_scalars(terms, rated.agg(F.avg("negative").alias("usual")))
    lift = F.try_divide(F.col("Negative_Count") / F.col("Review_Count"), F.col("usual"))
    return terms.select("word", "Review_Count", "Negative_Count", lift.alias("negative_lift"))
