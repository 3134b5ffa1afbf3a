"""Business insights over the order fact.

Each function takes the fact DataFrame and returns a small result table.
Rows with a null group key are left out.  Means that are published rounded
are computed from exact integer sums (cents for money, days, scores,
ten-thousandths for freight ratios) and rounded half to even, so results do
not depend on row order or partitioning.  Rankings break ties by the
smaller group key.  Every aggregation is a ``groupBy`` with map-side
partial aggregation, so a hot group (a giant state or category) costs no
more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import columns as C
from orderlens.operators.relational import complete_domain, extremes, top_k

CATEGORY = "product_category_name_english"


def _cents(col: str):
    return C.to_units(F.col(col))


def top_states_by_orders(fact: DataFrame, k: int = 5) -> DataFrame:
    """The k customer states with the most orders, with their mean review (2 dp)."""
    agg = (
        fact.filter(F.col("customer_state").isNotNull())
        .groupBy("customer_state")
        .agg(
            F.count(F.lit(1)).alias("Order_Volume"),
            F.sum("review_score").alias("score_sum"),
            F.count("review_score").alias("score_n"),
        )
        .select(
            "customer_state",
            "Order_Volume",
            F.when(F.col("score_n") > 0, C.mean_half_even(F.col("score_sum"), F.col("score_n"), 1, 2)).alias(
                "Avg_Review"
            ),
        )
    )
    return top_k(agg, [F.col("Order_Volume").desc(), F.col("customer_state").asc()], k, "state_rank")


def on_time_rate(fact: DataFrame) -> DataFrame:
    """Percent of orders with known lateness that arrived on time (one row)."""
    known = fact.filter(F.col("Is_Late").isNotNull())
    return known.agg(
        C.ratio_pct(F.count_if(F.col("Is_Late") == 0), F.count(F.lit(1))).alias("OnTime_Rate"),
        F.count(F.lit(1)).alias("known_count"),
    )


def on_time_rate_by_category(fact: DataFrame, k: int = 5) -> DataFrame:
    """The k categories with the highest on-time rate (unrounded, no minimum volume)."""
    agg = (
        fact.filter(F.col("Is_Late").isNotNull() & F.col(CATEGORY).isNotNull())
        .groupBy(CATEGORY)
        .agg(C.ratio_pct(F.count_if(F.col("Is_Late") == 0), F.count(F.lit(1))).alias("OnTime_Rate"))
    )
    return top_k(agg, [F.col("OnTime_Rate").desc(), F.col(CATEGORY).asc()], k, "category_rank")


def seller_state_ship_speed(fact: DataFrame, k: int = 10) -> DataFrame:
    """The k fastest and k slowest seller states by mean days to approval.

    Means are rounded to 2 dp before ranking; a state may be in both lists.
    """
    agg = (
        fact.filter(F.col("seller_state").isNotNull() & F.col("Days_To_Ship").isNotNull())
        .groupBy("seller_state")
        .agg(F.sum("Days_To_Ship").alias("s"), F.count(F.lit(1)).alias("n"))
        .select("seller_state", C.mean_half_even(F.col("s"), F.col("n"), 1, 2).alias("Avg_Days_To_Ship"))
    )
    out = extremes(agg, "Avg_Days_To_Ship", "seller_state", k)
    return out.select("list", "list_rank", "seller_state", "Avg_Days_To_Ship")


def category_revenue_cents(fact: DataFrame) -> DataFrame:
    """Exact revenue in cents per category (orders credited to their first item's category)."""
    return (
        fact.filter(F.col(CATEGORY).isNotNull())
        .groupBy(CATEGORY)
        .agg(F.coalesce(F.sum(_cents("Total_Revenue")), F.lit(0)).alias("revenue_c"))
    )


def revenue_by_category(fact: DataFrame, k: int = 10) -> DataFrame:
    """The k categories with the most revenue; each order credited to its first item's category."""
    agg = category_revenue_cents(fact)
    best = top_k(agg, [F.col("revenue_c").desc(), F.col(CATEGORY).asc()], k, "category_rank")
    return best.select("category_rank", CATEGORY, C.from_units(F.col("revenue_c")).alias("Total_Revenue"))


def late_rate_by_category(fact: DataFrame, k: int = 10) -> DataFrame:
    """The k categories with the highest late rate among known flags (rounded, then ranked)."""
    agg = (
        fact.filter(F.col("Is_Late").isNotNull() & F.col(CATEGORY).isNotNull())
        .groupBy(CATEGORY)
        .agg(F.count_if(F.col("Is_Late") == 1).alias("Late_Count"), F.count(F.lit(1)).alias("Total"))
        .withColumn(
            "Late_Rate_%",
            C.from_units(C.half_even_div(F.col("Late_Count") * 10_000, F.col("Total")), 100),
        )
    )
    best = top_k(agg, [F.col("Late_Rate_%").desc(), F.col(CATEGORY).asc()], k, "category_rank")
    return best.select(
        "category_rank", CATEGORY, F.col("Late_Count").cast("long"), F.col("Total").cast("long"), "Late_Rate_%"
    )


def review_late_correlation(fact: DataFrame) -> DataFrame:
    """Sample Pearson r of review score and lateness over complete pairs.

    Both columns are integers, so the moment sums are exact integers and the
    coefficient is computed without cancellation error.  Null for fewer
    than two pairs or a constant column.
    """
    pairs = fact.filter(F.col("review_score").isNotNull() & F.col("Is_Late").isNotNull())
    x, y = F.col("review_score").cast("long"), F.col("Is_Late").cast("long")
    m = pairs.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(x).alias("sx"),
        F.sum(y).alias("sy"),
        F.sum(x * x).alias("sxx"),
        F.sum(y * y).alias("syy"),
        F.sum(x * y).alias("sxy"),
    )
    n = F.col("n").cast("decimal(38,0)")
    sx, sy = F.col("sx").cast("decimal(38,0)"), F.col("sy").cast("decimal(38,0)")
    cov = n * F.col("sxy") - sx * sy
    vx = n * F.col("sxx") - sx * sx
    vy = n * F.col("syy") - sy * sy
    r = cov.cast("double") / F.sqrt(vx.cast("double") * vy.cast("double"))
    return m.select(
        F.when((F.col("n") >= 2) & (vx > 0) & (vy > 0), r).alias("pearson_r"),
        F.col("n").cast("long").alias("n_pairs"),
    )


def review_by_lateness(fact: DataFrame) -> DataFrame:
    """Mean review of late versus on-time orders (complete pairs only)."""
    pairs = fact.filter(F.col("review_score").isNotNull() & F.col("Is_Late").isNotNull())
    agg = pairs.groupBy("Is_Late").agg(
        F.avg("review_score").alias("Avg_Review_Score"), F.count(F.lit(1)).alias("Count")
    )
    return agg.select(
        F.col("Is_Late").cast("int"),
        "Avg_Review_Score",
        F.col("Count").cast("long"),
        C.late_label(F.col("Is_Late")).alias("Is_Late_Label"),
    )


def payment_type_breakdown(fact: DataFrame) -> DataFrame:
    """Orders and mean item revenue (2 dp) per dominant payment type, most used first."""
    agg = (
        fact.filter(F.col("payment_type").isNotNull())
        .groupBy("payment_type")
        .agg(
            F.count(F.lit(1)).alias("Order_Count"),
            F.sum(_cents("Total_Revenue")).alias("rev_c"),
            F.count("Total_Revenue").alias("rev_n"),
        )
    )
    ranked = agg.withColumn(
        "type_rank",
        F.row_number().over(Window.orderBy(F.col("Order_Count").desc(), F.col("payment_type").asc())).cast("int"),
    )
    return ranked.select(
        "type_rank",
        "payment_type",
        F.col("Order_Count").cast("long"),
        F.when(F.col("rev_n") > 0, C.mean_half_even(F.col("rev_c"), F.col("rev_n"), 100, 2)).alias("Avg_Revenue"),
    )


def monthly_order_counts(fact: DataFrame) -> DataFrame:
    """Orders per purchase month ('YYYY-MM'), in calendar order, empty months absent."""
    agg = (
        fact.filter(F.col("Purchase_Year").isNotNull() & F.col("Purchase_Month_Num").isNotNull())
        .groupBy("Purchase_Year", "Purchase_Month_Num")
        .agg(F.count(F.lit(1)).alias("Order_Count"))
    )
    return agg.select(
        C.period_label(F.col("Purchase_Year"), F.col("Purchase_Month_Num")).alias("Period"),
        F.col("Order_Count").cast("long"),
    ).orderBy("Period")


def peak_month(fact: DataFrame) -> DataFrame:
    """The month with the most orders; the earliest on a tie."""
    months = monthly_order_counts(fact)
    return months.orderBy(F.col("Order_Count").desc(), F.col("Period").asc()).limit(1)


def freight_share_by_category(fact: DataFrame, k: int = 10) -> DataFrame:
    """The k categories where freight takes the largest mean share of order revenue.

    Ranked by the exact mean of the (4 dp) order freight ratios, then shown
    as a percent at 2 dp.
    """
    agg = (
        fact.filter(F.col(CATEGORY).isNotNull() & F.col("Freight_Ratio").isNotNull())
        .groupBy(CATEGORY)
        .agg(F.sum(C.to_units(F.col("Freight_Ratio"), 10_000)).alias("s"), F.count(F.lit(1)).alias("n"))
    )
    ranked = top_k(
        agg,
        [(F.col("s").cast("double") / F.col("n")).desc(), F.col(CATEGORY).asc()],
        k,
        "category_rank",
    )
    return ranked.select(
        "category_rank", CATEGORY, C.from_units(C.half_even_div(F.col("s"), F.col("n")), 100).alias("Freight_Pct")
    )


def delivery_speed_distribution(fact: DataFrame) -> DataFrame:
    """Orders per delivery speed bucket in fixed order, zero-filled, with a 1 dp share."""
    counts = (
        fact.filter(F.col("Delivery_Speed_Bucket").isNotNull())
        .groupBy(F.col("Delivery_Speed_Bucket").alias("Bucket"))
        .agg(F.count(F.lit(1)).alias("Count"))
    )
    full = complete_domain(counts, "Bucket", list(C.SPEED_BUCKETS))
    # exactly four rows, so the total is a window over the whole (tiny) result
    total = full.withColumn("__total", F.sum("Count").over(Window.partitionBy()))
    return total.select(
        "bucket_order",
        "Bucket",
        "Count",
        F.when(F.col("__total") > 0, C.from_units(C.half_even_div(F.col("Count") * 1000, F.col("__total")), 10)).alias(
            "Pct"
        ),
    )


# Every insight of the report, by name, with its default parameters.
INSIGHTS = {
    "top_states_by_orders": top_states_by_orders,
    "on_time_rate": on_time_rate,
    "on_time_rate_by_category": on_time_rate_by_category,
    "seller_state_ship_speed": seller_state_ship_speed,
    "revenue_by_category": revenue_by_category,
    "late_rate_by_category": late_rate_by_category,
    "review_late_correlation": review_late_correlation,
    "review_by_lateness": review_by_lateness,
    "payment_type_breakdown": payment_type_breakdown,
    "monthly_order_counts": monthly_order_counts,
    "peak_month": peak_month,
    "freight_share_by_category": freight_share_by_category,
    "delivery_speed_distribution": delivery_speed_distribution,
}

# Columns each insight needs; an insight whose columns are absent is skipped.
INSIGHT_COLUMNS = {
    "top_states_by_orders": ["customer_state", "review_score"],
    "on_time_rate": ["Is_Late"],
    "on_time_rate_by_category": ["Is_Late", CATEGORY],
    "seller_state_ship_speed": ["seller_state", "Days_To_Ship"],
    "revenue_by_category": [CATEGORY, "Total_Revenue"],
    "late_rate_by_category": [CATEGORY, "Is_Late"],
    "review_late_correlation": ["review_score", "Is_Late"],
    "review_by_lateness": ["review_score", "Is_Late"],
    "payment_type_breakdown": ["payment_type", "Total_Revenue"],
    "monthly_order_counts": ["Purchase_Year", "Purchase_Month_Num"],
    "peak_month": ["Purchase_Year", "Purchase_Month_Num"],
    "freight_share_by_category": [CATEGORY, "Freight_Ratio"],
    "delivery_speed_distribution": ["Delivery_Speed_Bucket"],
}


def insights_report(fact: DataFrame) -> dict[str, DataFrame]:
    """All insights whose input columns exist in ``fact``, by name."""
    present = set(fact.columns)
    return {
        name: fn(fact)
        for name, fn in INSIGHTS.items()
        if all(c in present for c in INSIGHT_COLUMNS[name])
    }
