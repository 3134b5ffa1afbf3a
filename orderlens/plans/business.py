"""Operational reports: sellers, lanes, categories, payments and places.

Per-group reports are single ``groupBy`` aggregations with map-side
partial aggregation, so the seller holding a tenth of all items, or the
zip prefix holding most coordinates, is just a larger counter rather than
a larger task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import columns as C
from orderlens.plans import fact as B

CATEGORY = "product_category_name_english"


def _late_rate():
    return C.ratio_pct(F.count_if(F.col("Is_Late") == 1), F.count("Is_Late"))


def seller_scorecard(fact: DataFrame) -> DataFrame:
    """Per seller (of an order's first item): orders, revenue, late rate, mean review, mean days to ship."""
    return (
        fact.filter(F.col("seller_id").isNotNull())
        .groupBy("seller_id")
        .agg(
            F.count(F.lit(1)).cast("long").alias("Order_Count"),
            C.from_units(F.coalesce(F.sum(C.to_units(F.col("Total_Revenue"))), F.lit(0))).alias("Total_Revenue"),
            _late_rate().alias("Late_Rate"),
            F.avg("review_score").alias("Avg_Review"),
            F.avg("Days_To_Ship").alias("Avg_Days_To_Ship"),
        )
    )


def category_monthly_revenue(fact: DataFrame) -> DataFrame:
    """Revenue (2 dp) and orders per category and purchase month present."""
    agg = (
        fact.filter(
            F.col(CATEGORY).isNotNull() & F.col("Purchase_Year").isNotNull() & F.col("Purchase_Month_Num").isNotNull()
        )
        .groupBy(CATEGORY, "Purchase_Year", "Purchase_Month_Num")
        .agg(
            F.coalesce(F.sum(C.to_units(F.col("Total_Revenue"))), F.lit(0)).alias("rev_c"),
            F.count(F.lit(1)).alias("Order_Count"),
        )
    )
    return agg.select(
        CATEGORY,
        C.period_label(F.col("Purchase_Year"), F.col("Purchase_Month_Num")).alias("Period"),
        C.from_units(F.col("rev_c")).alias("Total_Revenue"),
        F.col("Order_Count").cast("long"),
    )


def state_pair_delivery(fact: DataFrame) -> DataFrame:
    """Delivery days and late rate per seller-state to customer-state lane."""
    return (
        fact.filter(F.col("seller_state").isNotNull() & F.col("customer_state").isNotNull())
        .groupBy("seller_state", "customer_state")
        .agg(
            F.count(F.lit(1)).cast("long").alias("Order_Count"),
            F.avg("Total_Delivery_Days").alias("Avg_Total_Delivery_Days"),
            _late_rate().alias("Late_Rate"),
        )
    )


def category_review_scores(fact: DataFrame) -> DataFrame:
    """Mean review and negative-review share per category, over reviewed orders."""
    return (
        fact.filter(F.col(CATEGORY).isNotNull() & F.col("review_score").isNotNull())
        .groupBy(CATEGORY)
        .agg(
            F.count(F.lit(1)).cast("long").alias("Reviewed"),
            F.avg("review_score").alias("Avg_Review"),
            C.ratio_pct(F.count_if(F.col("Satisfaction_Label") == "Negative"), F.count(F.lit(1))).alias("Negative_Pct"),
        )
    )


def payment_item_reconciliation(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders whose payments differ from their item revenue by more than a cent.

    Both sides are order-grain aggregates in exact cents, so the join is
    1:1 and the comparison exact.
    """
    rollup = B.order_item_rollup(items).select("order_id", C.to_units(F.col("Total_Revenue")).alias("items_c"))
    paid = B.payment_summary(payments).select("order_id", C.to_units(F.col("payment_value")).alias("paid_c"))
    both = rollup.join(paid, on="order_id", how="inner")
    diff = F.col("paid_c") - F.col("items_c")
    return both.filter(F.abs(diff) > 1).select(
        "order_id",
        C.from_units(F.col("items_c")).alias("items_total"),
        C.from_units(F.col("paid_c")).alias("payments_total"),
        C.from_units(diff).alias("difference"),
    )


# Coordinates carry six decimals; sums are kept in exact micro-degrees.
COORD_SCALE = 1_000_000


def geolocation_zip_centroids(geolocation: DataFrame) -> DataFrame:
    """One mean coordinate per zip prefix over distinct raw points (no outlier removal).

    Exact repeats collapse with ``distinct`` (hashed on the whole row, so
    the heavily sampled metropolis does not skew it); the mean is then a
    partial aggregate in exact integer micro-degrees.
    """
    pts = geolocation.distinct().filter(F.col("geolocation_zip_code_prefix").isNotNull())
    has_point = F.col("geolocation_lat").isNotNull() & F.col("geolocation_lng").isNotNull()
    lat_u = F.when(has_point, C.to_units(F.col("geolocation_lat"), COORD_SCALE))
    lng_u = F.when(has_point, C.to_units(F.col("geolocation_lng"), COORD_SCALE))
    agg = pts.groupBy(F.col("geolocation_zip_code_prefix").alias("zip_code_prefix")).agg(
        F.count_if(has_point).alias("point_count"),
        F.sum(lat_u).alias("lat_u"),
        F.sum(lng_u).alias("lng_u"),
    )
    n = F.col("point_count").cast("double")
    return agg.select(
        F.col("zip_code_prefix").cast("int"),
        F.col("point_count").cast("long"),
        F.when(F.col("point_count") > 0, F.col("lat_u").cast("double") / n / COORD_SCALE).alias("lat"),
        F.when(F.col("point_count") > 0, F.col("lng_u").cast("double") / n / COORD_SCALE).alias("lng"),
    )


def _order_geography(
    headers: DataFrame,
    items: DataFrame,
    sellers: DataFrame,
    customers: DataFrame,
    geolocation: DataFrame,
) -> DataFrame:
    """Per retained order row: seller, both states, delivery outcome and the zip-centroid distance."""
    orders = B.order_timeline(headers).select("order_id", "customer_id", "Total_Delivery_Days", "Is_Late")
    cust = B.one_customer_per_id(customers).select(
        "customer_id", "customer_state", F.col("customer_zip_code_prefix").alias("c_zip")
    )
    first = B.first_item_per_order(items).select("order_id", "seller_id")
    sell = sellers.select("seller_id", "seller_state", F.col("seller_zip_code_prefix").alias("s_zip"))
    cent = geolocation_zip_centroids(geolocation).select("zip_code_prefix", "lat", "lng")
    c_cent = cent.select(F.col("zip_code_prefix").alias("c_zip"), F.col("lat").alias("c_lat"), F.col("lng").alias("c_lng"))
    s_cent = cent.select(F.col("zip_code_prefix").alias("s_zip"), F.col("lat").alias("s_lat"), F.col("lng").alias("s_lng"))
    df = (
        orders.join(first, "order_id", "left")
        .join(cust, "customer_id", "left")
        .join(sell, "seller_id", "left")
        .join(c_cent, "c_zip", "left")
        .join(s_cent, "s_zip", "left")
    )
    return df.select(
        "order_id",
        "seller_id",
        "seller_state",
        "customer_state",
        "Total_Delivery_Days",
        "Is_Late",
        C.haversine_km(F.col("c_lat"), F.col("c_lng"), F.col("s_lat"), F.col("s_lng")).alias("distance_km"),
    )


def seller_customer_distance(
    headers: DataFrame,
    items: DataFrame,
    sellers: DataFrame,
    customers: DataFrame,
    geolocation: DataFrame,
) -> DataFrame:
    """Great-circle km between each retained order's customer and first-item seller zip centroids."""
    geo = _order_geography(headers, items, sellers, customers, geolocation)
    return geo.select("order_id", "seller_id", "distance_km")


def lane_distance_delivery(
    headers: DataFrame,
    items: DataFrame,
    sellers: DataFrame,
    customers: DataFrame,
    geolocation: DataFrame,
) -> DataFrame:
    """Per seller-state to customer-state lane: orders, mean distance, mean delivery days, late rate.

    Puts the great-circle distance beside delivery time, to see whether
    distance explains slow lanes.  Orders count once per retained header
    row, with the customer row chosen as in the customer lookup.
    """
    geo = _order_geography(headers, items, sellers, customers, geolocation)
    return (
        geo.filter(F.col("seller_state").isNotNull() & F.col("customer_state").isNotNull())
        .groupBy("seller_state", "customer_state")
        .agg(
            F.count(F.lit(1)).cast("long").alias("Order_Count"),
            F.avg("distance_km").alias("Avg_Distance_Km"),
            F.avg("Total_Delivery_Days").alias("Avg_Total_Delivery_Days"),
            _late_rate().alias("Late_Rate"),
        )
    )


def repeat_buyer_cohorts(headers: DataFrame, customers: DataFrame) -> DataFrame:
    """Per first-purchase month: buyers, buyers with more than one order, and the repeat rate.

    A buyer is a ``customer_unique_id``; orders are distinct retained order
    ids with a valid purchase time.  Two grouped aggregates: per buyer
    (first month, distinct orders), then per cohort month.
    """
    orders = (
        B.order_timeline(headers, purchase_features=True)
        .filter(F.col("purchase_date").isNotNull())
        .select("order_id", "customer_id", "purchase_date")
    )
    buyers = B.one_customer_per_id(customers).select("customer_id", "customer_unique_id")
    per_buyer = (
        orders.join(buyers, "customer_id", "inner")
        .filter(F.col("customer_unique_id").isNotNull())
        .groupBy("customer_unique_id")
        .agg(F.min("purchase_date").alias("first"), F.count_distinct("order_id").alias("orders"))
    )
    cohorts = per_buyer.groupBy(F.date_format("first", "yyyy-MM").alias("Cohort")).agg(
        F.count(F.lit(1)).cast("long").alias("Buyers"),
        F.count_if(F.col("orders") > 1).cast("long").alias("Repeat_Buyers"),
    )
    return cohorts.withColumn("Repeat_Rate", C.ratio_pct(F.col("Repeat_Buyers"), F.col("Buyers")))


def city_spelling_variants(geolocation: DataFrame, customers: DataFrame, sellers: DataFrame) -> DataFrame:
    """Raw city spellings grouped by state and a case/accent/space-insensitive normal form."""
    pairs = (
        geolocation.select(F.col("geolocation_state").alias("state"), F.col("geolocation_city").alias("city"))
        .unionByName(customers.select(F.col("customer_state").alias("state"), F.col("customer_city").alias("city")))
        .unionByName(sellers.select(F.col("seller_state").alias("state"), F.col("seller_city").alias("city")))
        .filter(F.col("state").isNotNull() & F.col("city").isNotNull())
    )
    return (
        pairs.withColumn("city_normal", C.normalize_place(F.col("city")))
        .groupBy("state", "city_normal")
        .agg(
            F.count_distinct("city").cast("long").alias("spelling_count"),
            F.count(F.lit(1)).cast("long").alias("row_count"),
        )
    )


def category_cross_sell(
    headers: DataFrame, items: DataFrame, products: DataFrame, translation: DataFrame, customers: DataFrame
) -> DataFrame:
    """Per category of a repeat buyer's first order: how often later orders change category.

    Orders are distinct retained order ids with a valid purchase time and a
    known first-item category; a buyer is a ``customer_unique_id`` with two
    or more such orders.  The first order is the earliest (ties to the
    smaller order id), found with a ``min`` over an ordering struct per
    buyer, so even a buyer with a huge order history is combined map-side.
    """
    times = B.parsed_order_times(B.retained_orders(headers)).select("order_id", "customer_id", "purchased")
    orders = (
        times.filter(F.col("purchased").isNotNull())
        .groupBy("order_id")
        .agg(F.min("customer_id").alias("customer_id"), F.min("purchased").alias("purchased"))
    )
    category = B.first_item_per_order(items).join(B.product_dimension(products, translation), "product_id", "inner")
    buyers = B.one_customer_per_id(customers).select("customer_id", "customer_unique_id")
    per_order = (
        orders.join(category.select("order_id", F.col(CATEGORY).alias("cat")), "order_id", "inner")
        .join(buyers, "customer_id", "inner")
        .filter(F.col("cat").isNotNull() & F.col("customer_unique_id").isNotNull())
        .select("customer_unique_id", "order_id", "purchased", "cat")
    )
    first = (
        per_order.groupBy("customer_unique_id")
        .agg(
            F.min(F.struct("purchased", "order_id", "cat")).alias("f"),
            F.count(F.lit(1)).alias("n"),
        )
        .filter(F.col("n") >= 2)
        .select("customer_unique_id", F.col("f.order_id").alias("first_order"), F.col("f.cat").alias("first_cat"))
    )
    later = per_order.join(first, "customer_unique_id", "inner").filter(F.col("order_id") != F.col("first_order"))
    return later.groupBy(F.col("first_cat").alias(CATEGORY)).agg(
        F.count_distinct("customer_unique_id").cast("long").alias("Repeat_Buyers"),
        F.count(F.lit(1)).cast("long").alias("Later_Orders"),
        F.count_if(F.col("cat") != F.col("first_cat")).cast("long").alias("Cross_Category_Orders"),
        C.ratio_pct(F.count_if(F.col("cat") != F.col("first_cat")), F.count(F.lit(1))).alias("Cross_Share"),
    )


def seller_review_response(reviews: DataFrame, items: DataFrame) -> DataFrame:
    """Per seller of an order's first item: reviews, answered share, answer delay and mean score.

    Every review row counts (an order may have several).  A review is
    answered when both its creation date and its answer time parse; the
    delay is in hours (exact seconds / 3600) and may be negative in dirty
    rows.  Reviews and first items are both order-grain, so they meet in
    one join on ``order_id``; the seller aggregate combines map-side, so
    the seller with a tenth of all items is just a larger counter.
    """
    created = C.parse_timestamp("review_creation_date")
    answered = C.parse_timestamp("review_answer_timestamp")
    seconds = F.timestamp_diff("SECOND", created, answered)
    rows = reviews.filter(F.col("order_id").isNotNull()).select(
        "order_id", "review_score", seconds.alias("answer_seconds")
    )
    first = B.first_item_per_order(items).select("order_id", "seller_id").filter(F.col("seller_id").isNotNull())
    return (
        rows.join(first, "order_id", "inner")
        .groupBy("seller_id")
        .agg(
            F.count(F.lit(1)).cast("long").alias("Reviews"),
            F.count("answer_seconds").cast("long").alias("Answered"),
            C.ratio_pct(F.count("answer_seconds"), F.count(F.lit(1))).alias("Answered_Pct"),
            (F.avg("answer_seconds") / F.lit(3600.0)).alias("Avg_Answer_Hours"),
            F.avg("review_score").alias("Avg_Score"),
        )
    )


def seller_late_trend(fact: DataFrame) -> DataFrame:
    """Per seller and purchase quarter: orders, late rate, and its change from the seller's previous quarter.

    The fact is first reduced to one row per seller and quarter (map-side
    combined), so the ``lag`` window then runs over a handful of rows per
    seller, however many orders the seller has.  The change is null for a
    seller's first quarter or when either rate is undefined.
    """
    per_quarter = (
        fact.filter(F.col("seller_id").isNotNull() & F.col("Purchase_Year").isNotNull() & F.col("Purchase_Quarter").isNotNull())
        .groupBy("seller_id", "Purchase_Year", "Purchase_Quarter")
        .agg(F.count(F.lit(1)).cast("long").alias("Order_Count"), _late_rate().alias("Late_Rate"))
    )
    previous = F.lag("Late_Rate").over(Window.partitionBy("seller_id").orderBy("Purchase_Year", "Purchase_Quarter"))
    return per_quarter.select(
        "seller_id",
        F.format_string("%d-Q%d", F.col("Purchase_Year"), F.col("Purchase_Quarter")).alias("Quarter"),
        "Order_Count",
        "Late_Rate",
        (F.col("Late_Rate") - previous).alias("Late_Rate_Change"),
    )
