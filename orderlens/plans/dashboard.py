"""Dashboard values over the order fact: headline cards, trend, slicers, pivot.

Every card is a global aggregate (one row, combined map-side), and cards
from different aggregates are attached to each other as one-row tables, so
no step ever needs more than one task's worth of memory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions import columns as C
from orderlens.operators.relational import attach_scalars, pivot_summary, share_of_total, slice_rows
from orderlens.plans import insights as I

CATEGORY = I.CATEGORY

KPI_COLUMNS = ["Total_Orders", "Total_Revenue", "OnTime_Rate", "Avg_Review", "First_Period", "Last_Period", "Top_Category"]

# Purchase years shown as columns of the state-by-year revenue pivot.
PIVOT_YEARS = (2016, 2017, 2018)


def _period():
    return F.when(
        F.col("Purchase_Year").isNotNull() & F.col("Purchase_Month_Num").isNotNull(),
        C.period_label(F.col("Purchase_Year"), F.col("Purchase_Month_Num")),
    )


def kpi_summary_composed(fact: DataFrame) -> DataFrame:
    """The six headline values computed as separate aggregates (a cross-check of :func:`kpi_summary`)."""
    cards = fact.agg(
        F.count(F.lit(1)).cast("long").alias("Total_Orders"),
        C.from_units(F.sum(C.to_units(F.col("Total_Revenue")))).alias("Total_Revenue"),
        C.ratio_pct(F.count_if(F.col("Is_Late") == 0), F.count("Is_Late")).alias("OnTime_Rate"),
        F.when(
            F.count("review_score") > 0,
            C.mean_half_even(F.sum("review_score"), F.count("review_score"), 1, 2),
        ).alias("Avg_Review"),
        F.min(_period()).alias("First_Period"),
        F.max(_period()).alias("Last_Period"),
    )
    categories = I.category_revenue_cents(fact)
    top = categories.agg(
        F.min(F.struct((-F.col("revenue_c")).alias("neg"), F.col(CATEGORY).alias("cat"))).getField("cat").alias(
            "Top_Category"
        )
    )
    return attach_scalars(cards, top).select(*KPI_COLUMNS)


def sliced_kpi_summary(
    fact: DataFrame,
    years: Sequence[int] = (2018,),
    states: Sequence[str] = (),
    categories: Sequence[str] = (),
    payment_types: Sequence[str] = ("credit_card", "voucher"),
) -> DataFrame:
    """The headline values over the rows a slicer selection keeps.

    OR within a column, AND across columns; an empty selection keeps all.
    """
    kept = slice_rows(
        fact,
        {
            "Purchase_Year": years,
            "customer_state": states,
            CATEGORY: categories,
            "payment_type": payment_types,
        },
    )
    return kpi_summary(kept)


def monthly_revenue_trend(fact: DataFrame) -> DataFrame:
    """Revenue (2 dp) and orders per purchase month; empty months absent."""
    agg = (
        fact.filter(F.col("Purchase_Year").isNotNull() & F.col("Purchase_Month_Num").isNotNull())
        .groupBy("Purchase_Year", "Purchase_Month_Num")
        .agg(
            F.coalesce(F.sum(C.to_units(F.col("Total_Revenue"))), F.lit(0)).alias("rev_c"),
            F.count(F.lit(1)).alias("Order_Count"),
        )
    )
    return agg.select(
        C.period_label(F.col("Purchase_Year"), F.col("Purchase_Month_Num")).alias("Period"),
        C.from_units(F.col("rev_c")).alias("Total_Revenue"),
        F.col("Order_Count").cast("long"),
    ).orderBy("Period")


def orders_by_customer_state(fact: DataFrame) -> DataFrame:
    """Orders per customer state and the state's share of orders with a known state."""
    agg = (
        fact.filter(F.col("customer_state").isNotNull())
        .groupBy("customer_state")
        .agg(F.count(F.lit(1)).cast("long").alias("Order_Count"))
    )
    return share_of_total(agg, "Order_Count", "Share_Pct")


def state_year_revenue_pivot(fact: DataFrame, years: Sequence[int] = PIVOT_YEARS) -> DataFrame:
    """Revenue by customer state (rows) and purchase year (columns), 2 dp.

    A cell is 0 when the state has orders that year but no known revenue,
    and null when it has no orders that year.
    """
    base = fact.filter(F.col("customer_state").isNotNull())
    cents = F.coalesce(F.sum(C.to_units(F.col("Total_Revenue"))), F.lit(0))
    pivot = pivot_summary(base, ["customer_state"], "Purchase_Year", list(years), cents, "Revenue_{value}")
    return pivot.select(
        "customer_state", *[C.from_units(F.col(f"Revenue_{y}")).alias(f"Revenue_{y}") for y in years]
    )


def headline_findings_composed(fact: DataFrame) -> DataFrame:
    """The findings computed from the separate insight tables (a cross-check of :func:`headline_findings`).

    review_gap: mean review of on-time minus late orders.
    top_category_lead: revenue of the top category over the second.
    late_category_ratio: the riskiest category's late rate over the overall late rate.
    peak_growth: orders in the peak month over orders in the first month.
    credit_card_share: percent of orders whose dominant payment is a credit card.
    """
    gap = I.review_by_lateness(fact).agg(
        (
            F.max(F.when(F.col("Is_Late") == 0, F.col("Avg_Review_Score")))
            - F.max(F.when(F.col("Is_Late") == 1, F.col("Avg_Review_Score")))
        ).alias("review_gap")
    )
    lead = I.revenue_by_category(fact, k=2).agg(
        F.try_divide(
            F.max(F.when(F.col("category_rank") == 1, F.col("Total_Revenue"))),
            F.max(F.when(F.col("category_rank") == 2, F.col("Total_Revenue"))),
        ).alias("top_category_lead")
    )
    riskiest = I.late_rate_by_category(fact, k=1).agg(F.max("Late_Rate_%").alias("__top_late"))
    overall = I.on_time_rate(fact).select(F.col("OnTime_Rate").alias("__on_time"))
    months = I.monthly_order_counts(fact).agg(
        F.try_divide(
            F.max("Order_Count").cast("double"),
            F.min(F.struct(F.col("Period"), F.col("Order_Count"))).getField("Order_Count").cast("double"),
        ).alias("peak_growth")
    )
    cards = I.payment_type_breakdown(fact).agg(
        C.ratio_pct(
            F.sum(F.when(F.col("payment_type") == "credit_card", F.col("Order_Count"))),
            F.sum("Order_Count"),
        ).alias("credit_card_share")
    )
    one = attach_scalars(attach_scalars(attach_scalars(attach_scalars(attach_scalars(gap, lead), riskiest), overall), months), cards)
    return one.select(
        "review_gap",
        "top_category_lead",
        F.try_divide(F.col("__top_late"), F.lit(100.0) - F.col("__on_time")).alias("late_category_ratio"),
        "peak_growth",
        "credit_card_share",
    )


# --------------------------------------------------------------------------
# Single-pass versions: one scan of the fact, one shuffle
# --------------------------------------------------------------------------

_BY_CATEGORY, _BY_MONTH, _OVERALL = 1, 2, 3


def _one_pass(fact: DataFrame) -> DataFrame:
    """Per category, per month and overall measures in one grouping-sets aggregate.

    ``grouping_id`` tells the sets apart; rows whose key is null inside a
    keyed set are kept here and dropped by the readers below.
    """
    late, score = F.col("Is_Late"), F.col("review_score")
    pair = score.isNotNull() & late.isNotNull()
    agg = fact.groupingSets(
        [[CATEGORY], ["Purchase_Year", "Purchase_Month_Num"], []],
        CATEGORY,
        "Purchase_Year",
        "Purchase_Month_Num",
    ).agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(C.to_units(F.col("Total_Revenue"))), F.lit(0)).alias("rev_c"),
        F.sum(C.to_units(F.col("Total_Revenue"))).alias("rev_c_or_null"),
        F.count("Is_Late").alias("known"),
        F.count_if(late == 1).alias("late"),
        F.count_if(late == 0).alias("on_time"),
        F.sum(F.when(pair & (late == 0), score)).alias("score_on_time"),
        F.count_if(pair & (late == 0)).alias("n_on_time"),
        F.sum(F.when(pair & (late == 1), score)).alias("score_late"),
        F.count_if(pair & (late == 1)).alias("n_late"),
        F.sum(score).alias("score_sum"),
        F.count(score).alias("score_n"),
        F.count_if(F.col("payment_type") == "credit_card").alias("card"),
        F.count("payment_type").alias("typed"),
    )
    kind = (
        F.when(F.col("gid") == 3, _BY_CATEGORY)
        .when(F.col("gid") == 4, _BY_MONTH)
        .when(F.col("gid") == 7, _OVERALL)
    )
    return agg.withColumn("kind", kind)


def kpi_summary(fact: DataFrame) -> DataFrame:
    """The six headline values: orders, revenue, on-time %, mean review, period range, top category.

    One scan of the fact: overall cards, per-category revenue and the
    per-month keys come from a single grouping-sets aggregate.
    """
    g = _one_pass(fact)
    cat = (F.col("kind") == _BY_CATEGORY) & F.col(CATEGORY).isNotNull()
    month = (F.col("kind") == _BY_MONTH) & F.col("Purchase_Year").isNotNull() & F.col("Purchase_Month_Num").isNotNull()
    overall = F.col("kind") == _OVERALL
    period = C.period_label(F.col("Purchase_Year"), F.col("Purchase_Month_Num"))
    top_key = F.when(cat, F.struct((-F.col("rev_c")).alias("neg"), F.col(CATEGORY).alias("cat")))
    one = g.agg(
        F.max(F.when(overall, F.col("rows"))).alias("rows"),
        F.max(F.when(overall, F.col("rev_c_or_null"))).alias("rev_c"),
        F.max(F.when(overall, F.col("on_time"))).alias("on_time"),
        F.max(F.when(overall, F.col("known"))).alias("known"),
        F.max(F.when(overall, F.col("score_sum"))).alias("score_sum"),
        F.max(F.when(overall, F.col("score_n"))).alias("score_n"),
        F.min(F.when(month, period)).alias("First_Period"),
        F.max(F.when(month, period)).alias("Last_Period"),
        F.min(top_key).getField("cat").alias("Top_Category"),
    )
    return one.select(
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("Total_Orders"),
        C.from_units(F.col("rev_c")).alias("Total_Revenue"),
        C.ratio_pct(F.col("on_time"), F.col("known")).alias("OnTime_Rate"),
        F.when(F.col("score_n") > 0, C.mean_half_even(F.col("score_sum"), F.col("score_n"), 1, 2)).alias("Avg_Review"),
        "First_Period",
        "Last_Period",
        "Top_Category",
    )


def headline_findings(fact: DataFrame) -> DataFrame:
    """The ratios quoted as findings (one row, unrounded; null when undefined).

    review_gap: mean review of on-time minus late orders.
    top_category_lead: revenue of the top category over the second.
    late_category_ratio: the riskiest category's late rate (2 dp, as ranked
    in the late-rate report) over the overall late rate (100 - on-time %).
    peak_growth: orders in the peak month over orders in the first month.
    credit_card_share: percent of typed orders whose dominant payment is a card.

    One scan of the fact; the rankings run over the small grouped result.
    """
    g = _one_pass(fact)
    cat = (F.col("kind") == _BY_CATEGORY) & F.col(CATEGORY).isNotNull()
    month = (F.col("kind") == _BY_MONTH) & F.col("Purchase_Year").isNotNull() & F.col("Purchase_Month_Num").isNotNull()
    overall = F.col("kind") == _OVERALL
    late_rate = C.from_units(C.half_even_div(F.col("late") * 10_000, F.col("known")), 100)
    period = C.period_label(F.col("Purchase_Year"), F.col("Purchase_Month_Num"))
    rev_rank = F.when(cat, F.struct((-F.col("rev_c")).alias("neg"), F.col(CATEGORY).alias("cat"), F.col("rev_c").alias("v")))
    g2 = g.withColumn("rev_key", rev_rank)
    first_two = g2.filter(cat).orderBy(F.col("rev_c").desc(), F.col(CATEGORY).asc()).limit(2).agg(
        F.min("rev_key").alias("first"), F.max("rev_key").alias("second"), F.count(F.lit(1)).alias("n_cat")
    )
    one = g2.agg(
        F.max(F.when(overall, F.col("score_on_time"))).alias("s0"),
        F.max(F.when(overall, F.col("n_on_time"))).alias("n0"),
        F.max(F.when(overall, F.col("score_late"))).alias("s1"),
        F.max(F.when(overall, F.col("n_late"))).alias("n1"),
        F.max(F.when(cat & (F.col("known") > 0), late_rate)).alias("top_late"),
        F.max(F.when(overall, F.col("on_time"))).alias("on_time"),
        F.max(F.when(overall, F.col("known"))).alias("known"),
        F.max(F.when(month, F.col("rows"))).alias("peak"),
        F.min(F.when(month, F.struct(period.alias("p"), F.col("rows").alias("n")))).getField("n").alias("first_month"),
        F.max(F.when(overall, F.col("card"))).alias("card"),
        F.max(F.when(overall, F.col("typed"))).alias("typed"),
    )
    both = attach_scalars(one, first_two)
    mean = lambda s, n: F.try_divide(F.col(s).cast("double"), F.col(n).cast("double"))
    return both.select(
        (mean("s0", "n0") - mean("s1", "n1")).alias("review_gap"),
        F.when(
            F.col("n_cat") >= 2,
            F.try_divide(F.col("first.v").cast("double"), F.col("second.v").cast("double")),
        ).alias("top_category_lead"),
        F.try_divide(
            F.col("top_late"), F.lit(100.0) - C.ratio_pct(F.col("on_time"), F.col("known"))
        ).alias("late_category_ratio"),
        F.try_divide(F.col("peak").cast("double"), F.col("first_month").cast("double")).alias("peak_growth"),
        F.when(F.col("card") > 0, C.ratio_pct(F.col("card"), F.col("typed"))).alias("credit_card_share"),
    )
