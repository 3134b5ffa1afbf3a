"""Approximate answers for inputs too large for exact distinct counts or quantiles.

All run as ordinary grouped aggregations whose buffers are fixed-size
sketches (HyperLogLog++, Greenwald-Khanna, frequent items), merged across
tasks, so memory per task does not grow with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators import quality as Q
from orderlens.operators.quantiles import approx_percentiles
from orderlens.operators.sketches import frequent_values
from orderlens.plans.audit import NUMERIC_COLUMNS

CATEGORY = "product_category_name_english"

# Relative standard deviation of the distinct-buyer estimate.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketches: rank error about 1/accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_buyers_by_state(customers: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct buyers (``customer_unique_id``) per customer state."""
    return (
        customers.filter(F.col("customer_state").isNotNull())
        .groupBy("customer_state")
        .agg(F.approx_count_distinct("customer_unique_id", rsd).cast("long").alias("est_buyers"))
    )


def approx_revenue_quantiles_by_category(fact: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order revenue per category."""
    kept = fact.filter(F.col(CATEGORY).isNotNull() & F.col("Total_Revenue").isNotNull())
    q = approx_percentiles(kept, "Total_Revenue", [0.5, 0.9, 0.99], [CATEGORY], accuracy)
    return q.select(
        CATEGORY,
        F.col("n").cast("long").alias("n_orders"),
        F.col("q0_5").alias("p50"),
        F.col("q0_9").alias("p90"),
        F.col("q0_99").alias("p99"),
    )


def approx_numeric_summary(fact: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact min, max and mean with a sketch median, per key measure."""
    return Q.numeric_summary(fact, NUMERIC_COLUMNS, approx=True, accuracy=accuracy)


def approx_top_sellers(items: DataFrame) -> DataFrame:
    """Sellers holding at least 1% of item rows (none under 0.5%), with estimated rows."""
    return frequent_values(items, "seller_id", 0.01, 0.005, 0.001)
