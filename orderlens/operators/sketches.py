"""Frequent values of very large inputs.

Spark's ``approx_top_k`` keeps a mergeable sketch of the most frequent values;
this module turns it into a report by share of all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def frequent_values(
    df: DataFrame,
    col: str,
    report_share: float = 0.01,
    exclude_share: float = 0.005,
    error_share: float = 0.001,
) -> DataFrame:
    """Values holding at least ``report_share`` of the non-null rows, none below ``exclude_share``.

    The sketch is sized so that the count error stays within ``error_share`` of
    all rows and below half the gap between the two shares; values are reported
    when their estimate clears the midpoint.  One aggregate over one scan.
    """
    bound = min(error_share, (report_share - exclude_share) / 2)
    cut = (report_share + exclude_share) / 2
    tracked = 1 << max(10, int(8 / bound).bit_length())
    value = F.col(col).cast("string")
    hits = df.where(value.isNotNull()).select(value.alias("value")).agg(
        F.count("*").alias("total"), F.expr(f"approx_top_k(value, {int(1 / cut) + 1}, {tracked})").alias("top")
    )
    return hits.select("total", F.explode("top").alias("t")).where(F.col("t.count") >= F.col("total") * cut).select(
        F.col("t.item").alias(col), F.col("t.count").cast("long").alias("est_rows")
    )
