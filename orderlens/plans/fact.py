"""The order fact build: one analytic row per retained order.

Child tables are reduced to order grain before any join (aggregate before
join), and every per-order choice (first item, latest review, largest
payment) is a min/max over an ordering struct inside a ``groupBy``.  That
keeps the choice exact and deterministic, and lets Spark combine partial
results map-side, so even a very hot key never lands whole in one task.

Join layout at scale: customers join first, while the rows are narrow.  The three
order-grain children come out of their aggregations hash-partitioned by
``order_id``, so the headers are shuffled by it once and the three sort-merge
joins reuse that partitioning.  The dimension
joins (customer, product, seller) are plain equi-joins: Spark broadcasts a
side only when its measured size is under the broadcast threshold and
otherwise sort-merges, with adaptive execution splitting skewed keys (one
seller holds about a tenth of all items).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions import columns as C
from orderlens.operators.relational import left_join_spread_nulls, lookup_one, one_row_count, union_all
from orderlens.sources.readers import Sources
from orderlens.sources.schemas import FACT_COLUMNS

TIMELINE_COLUMNS = [
    "order_id",
    "customer_id",
    "order_status",
    "Purchase_Year",
    "Purchase_Month_Num",
    "Purchase_Month_Name",
    "Purchase_Quarter",
    "Purchase_Week",
    "Days_To_Ship",
    "Days_In_Transit",
    "Total_Delivery_Days",
    "Is_Late",
    "Days_Early_Or_Late",
    "Delivery_Speed_Bucket",
]

ROLLUP_COLUMNS = ["order_id", "Total_Revenue", "Total_Freight", "Total_Items", "Avg_Item_Price", "Freight_Ratio"]


# --------------------------------------------------------------------------
# Orders
# --------------------------------------------------------------------------


def parsed_order_times(headers: DataFrame) -> DataFrame:
    """Headers with the five timestamp columns parsed (bad text -> null)."""
    return headers.select(
        "order_id",
        "customer_id",
        "order_status",
        C.parse_timestamp("order_purchase_timestamp").alias("purchased"),
        C.parse_timestamp("order_approved_at").alias("approved"),
        C.parse_timestamp("order_delivered_carrier_date").alias("carrier"),
        C.parse_timestamp("order_delivered_customer_date").alias("delivered"),
        C.parse_timestamp("order_estimated_delivery_date").alias("estimated"),
    )


def retained_orders(headers: DataFrame) -> DataFrame:
    """Header rows that are not cancelled or unavailable (exact text; null kept)."""
    return headers.filter(C.keep_status(F.col("order_status")))


# Purchase-time columns a model may use, kept only when asked for.
PURCHASE_FEATURES = ["Purchase_Weekday", "Days_To_Estimate", "purchase_date"]


def order_timeline(headers: DataFrame, purchase_features: bool = False) -> DataFrame:
    """Retained orders with calendar fields, day spans, lateness and speed bucket.

    Repeated header rows stay repeated.  Pure per-row projection: no shuffle.
    With ``purchase_features`` the weekday (Monday = 0), whole days from
    purchase to the estimated date and the purchase date are kept too.
    """
    t = parsed_order_times(retained_orders(headers))
    total_days = C.elapsed_days(F.col("delivered"), F.col("purchased"))
    extras = []
    if purchase_features:
        extras = [
            F.weekday(F.col("purchased")).cast("int").alias("Purchase_Weekday"),
            C.elapsed_days(F.col("estimated"), F.col("purchased")).alias("Days_To_Estimate"),
            F.to_date(F.col("purchased")).alias("purchase_date"),
        ]
    return t.select(
        "order_id",
        "customer_id",
        "order_status",
        *C.purchase_calendar(F.col("purchased")),
        C.elapsed_days(F.col("approved"), F.col("purchased")).alias("Days_To_Ship"),
        C.elapsed_days(F.col("carrier"), F.col("approved")).alias("Days_In_Transit"),
        total_days.alias("Total_Delivery_Days"),
        C.is_late(F.col("delivered"), F.col("estimated")).alias("Is_Late"),
        C.elapsed_days(F.col("estimated"), F.col("delivered")).alias("Days_Early_Or_Late"),
        C.speed_bucket(total_days).alias("Delivery_Speed_Bucket"),
        *extras,
    )


# --------------------------------------------------------------------------
# Items
# --------------------------------------------------------------------------


def _first_by_line(value: str) -> Column:
    """Non-null ``value`` of the lowest line number (null lines last, then smallest value)."""
    line = F.col("order_item_id")
    key = F.struct(line.isNull().alias("no_line"), line.alias("line"), F.col(value).alias("v"))
    return F.min(F.when(F.col(value).isNotNull(), key)).getField("v")


def order_items_by_order(items: DataFrame) -> DataFrame:
    """One aggregation per order: totals, counts, means and the first item.

    Money is summed as integer cents and item freight ratios as integer
    ten-thousandths, so results are exact and independent of partitioning;
    means are rounded half to even from the exact sums.
    """
    price = C.to_units(F.col("price"))
    freight = C.to_units(F.col("freight_value"))
    revenue = price + freight
    ratio = F.when(revenue != 0, C.half_even_div(freight * 10_000, revenue))
    per_row = items.filter(F.col("order_id").isNotNull()).select(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        price.alias("price_c"),
        freight.alias("freight_c"),
        revenue.alias("revenue_c"),
        ratio.alias("ratio_e4"),
    )
    agg = per_row.groupBy("order_id").agg(
        F.coalesce(F.sum("revenue_c"), F.lit(0)).alias("revenue_c"),
        F.coalesce(F.sum("freight_c"), F.lit(0)).alias("freight_c"),
        F.count("order_item_id").alias("Total_Items"),
        F.sum("price_c").alias("price_sum_c"),
        F.count("price_c").alias("price_n"),
        F.sum("ratio_e4").alias("ratio_sum"),
        F.count("ratio_e4").alias("ratio_n"),
        _first_by_line("product_id").alias("product_id"),
        _first_by_line("seller_id").alias("seller_id"),
    )
    return agg.select(
        "order_id",
        C.from_units(F.col("revenue_c")).alias("Total_Revenue"),
        C.from_units(F.col("freight_c")).alias("Total_Freight"),
        F.col("Total_Items").cast("long"),
        F.when(F.col("price_n") > 0, C.mean_half_even(F.col("price_sum_c"), F.col("price_n"), 100, 2)).alias(
            "Avg_Item_Price"
        ),
        F.when(F.col("ratio_n") > 0, C.mean_half_even(F.col("ratio_sum"), F.col("ratio_n"), 10_000, 4)).alias(
            "Freight_Ratio"
        ),
        "product_id",
        "seller_id",
    )


def order_item_rollup(items: DataFrame) -> DataFrame:
    """Per order: revenue, freight, item count, mean item price, mean freight ratio."""
    return order_items_by_order(items).select(*ROLLUP_COLUMNS)


def first_item_per_order(items: DataFrame) -> DataFrame:
    """Per order: product and seller of its first item line, chosen independently."""
    return order_items_by_order(items).select("order_id", "product_id", "seller_id")


# --------------------------------------------------------------------------
# Reviews and payments
# --------------------------------------------------------------------------


def latest_review_per_order(reviews: DataFrame) -> DataFrame:
    """Per order: score of the newest review (null dates lose; ties to the higher score)."""
    created = C.parse_timestamp("review_creation_date")
    best = F.max(F.struct(created.alias("created"), F.col("review_score").alias("score")))
    agg = (
        reviews.filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(best.getField("score").cast("int").alias("review_score"))
    )
    return agg.select("order_id", "review_score", C.satisfaction_label(F.col("review_score")).alias("Satisfaction_Label"))


def payment_summary(payments: DataFrame) -> DataFrame:
    """Per order: type and installments of the largest payment row, and the total paid.

    Ties on value go to the smallest type, then the smallest installments,
    nulls last.  The total is summed in exact cents.
    """
    value = F.col("payment_value")
    ptype = F.col("payment_type")
    inst = F.col("payment_installments")
    key = F.struct(
        value.isNull().alias("no_value"),
        (-value).alias("neg_value"),
        ptype.isNull().alias("no_type"),
        ptype.alias("type"),
        inst.isNull().alias("no_inst"),
        inst.alias("inst"),
    )
    agg = (
        payments.filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.min(key).alias("best"), F.coalesce(F.sum(C.to_units(value)), F.lit(0)).alias("paid_c"))
    )
    return agg.select(
        "order_id",
        F.col("best.type").alias("payment_type"),
        F.col("best.inst").cast("int").alias("payment_installments"),
        C.from_units(F.col("paid_c")).alias("payment_value"),
    )


# --------------------------------------------------------------------------
# Dimensions
# --------------------------------------------------------------------------


def product_dimension(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Per product: English category (else original, else 'uncategorized'), weight, volume.

    The category lookup joins on exact text.  It is a small fixed table, so
    Spark broadcasts it from its measured size.
    """
    lookup = translation.select("product_category_name", "product_category_name_english")
    joined = products.join(lookup, on="product_category_name", how="left")
    return joined.select(
        "product_id",
        C.category_name(F.col("product_category_name_english"), F.col("product_category_name")).alias(
            "product_category_name_english"
        ),
        "product_weight_g",
        C.product_volume(F.col("product_length_cm"), F.col("product_height_cm"), F.col("product_width_cm")).alias(
            "product_volume_cm3"
        ),
    )


def one_customer_per_id(customers: DataFrame) -> DataFrame:
    """One customers row per id: smallest state, then smallest city, nulls last."""
    state, city = F.col("customer_state"), F.col("customer_city")
    key = F.struct(
        state.isNull().alias("no_state"),
        state.alias("state"),
        city.isNull().alias("no_city"),
        city.alias("city"),
        F.col("customer_zip_code_prefix").alias("zip"),
        F.col("customer_unique_id").alias("unique_id"),
    )
    return (
        customers.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.min(key).alias("c"))
        .select(
            "customer_id",
            F.col("c.state").alias("customer_state"),
            F.col("c.city").alias("customer_city"),
            F.col("c.zip").alias("customer_zip_code_prefix"),
            F.col("c.unique_id").alias("customer_unique_id"),
        )
    )


def order_customer_lookup(headers: DataFrame, customers: DataFrame) -> DataFrame:
    """Every retained order row with its customer's state and city, never multiplied."""
    timeline = order_timeline(headers).select("order_id", "customer_id")
    return lookup_one(timeline, customers, "customer_id", ["customer_state", "customer_city"]).select(
        "order_id", "customer_id", "customer_state", "customer_city"
    )


# --------------------------------------------------------------------------
# The fact
# --------------------------------------------------------------------------


# Stage names of the fact build, in the order the stages are reported.
STAGE_JOINS = [
    ("10_after_items_join", "items"),
    ("11_after_customers_join", "customers"),
    ("12_after_reviews_join", "reviews"),
    ("13_after_products_join", "products"),
    ("14_after_sellers_join", "sellers"),
    ("15_after_payments_join", "payments"),
]

# Execution order of the same left matches: customers while the rows are still
# narrow, then the three order-grain children, so the headers shuffle once by
# order_id, then the dimensions that items name.
EXECUTION_ORDER = ["customers", "items", "reviews", "payments", "products", "sellers"]


def _children(src: Sources) -> dict[str, tuple[str, DataFrame]]:
    """Each child of the fact with the key it attaches by."""
    return {
        "items": ("order_id", order_items_by_order(src.order_items)),
        "customers": ("customer_id", src.customers.select("customer_id", "customer_state", "customer_city")),
        "reviews": ("order_id", latest_review_per_order(src.order_reviews)),
        "products": ("product_id", product_dimension(src.products, src.category_translation)),
        "sellers": ("seller_id", src.sellers.select("seller_id", "seller_state", "seller_city")),
        "payments": ("order_id", payment_summary(src.order_payments)),
    }


def _attach(src: Sources, order: list[str], purchase_features: bool = False) -> list[DataFrame]:
    """The growing fact after each left match, in the given order."""
    children = _children(src)
    df = order_timeline(src.order_headers, purchase_features)
    out = []
    for name in order:
        key, child = children[name]
        if key == "order_id":
            df = df.join(child, on=key, how="left")
        else:
            df = left_join_spread_nulls(df, child, key, "order_id")
        out.append(df)
    return out


def order_fact(src: Sources) -> DataFrame:
    """The 31-column order fact, one row per retained order row.

    Each child attaches as a left match: k matching rows give k rows, no
    match keeps the order with nulls.  An order without items has null
    revenue columns and a null category.
    """
    return _attach(src, EXECUTION_ORDER)[-1].select(*FACT_COLUMNS)


def order_fact_with_purchase_features(src: Sources) -> DataFrame:
    """The fact plus purchase weekday, days to the estimated date and purchase date."""
    return _attach(src, EXECUTION_ORDER, purchase_features=True)[-1].select(*FACT_COLUMNS, *PURCHASE_FEATURES)


def fact_stage_counts(src: Sources) -> DataFrame:
    """Row counts at the sixteen named stages of the fact build.

    Used to spot filtering and join fan-out.  The counts after each join are
    computed from key multiplicities instead of the joined rows: the
    order-grain children have one row per order and never change a count,
    and a dimension key present k times multiplies each matching row by k
    (by 1 when absent).  So one narrow plan (order, customer, first product
    and seller ids plus three small per-key counts) gives every join count
    exactly, without building a single wide fact row.
    """
    timeline = order_timeline(src.order_headers).select("order_id", "customer_id")
    by_order = order_items_by_order(src.order_items)
    reviews = latest_review_per_order(src.order_reviews)
    payments = payment_summary(src.order_payments)

    def multiplicity(df: DataFrame, key: str, name: str) -> DataFrame:
        return df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(name))

    # rows are summed per product and seller before those joins, so one that is in
    # very many orders, or missing from them, is one row there
    customers = multiplicity(src.customers, "customer_id", "mc")
    by_product = (
        left_join_spread_nulls(timeline, customers, "customer_id", spread_by="order_id")
        .join(by_order.select("order_id", "product_id", "seller_id"), "order_id", "left")
        .groupBy("product_id", "seller_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum(F.coalesce("mc", F.lit(1))).alias("c"))
        .join(multiplicity(product_dimension(src.products, src.category_translation), "product_id", "mp"), "product_id", "left")
    )
    by_seller = (
        by_product.groupBy("seller_id")
        .agg(F.sum("n").alias("n"), F.sum("c").alias("c"), F.sum(F.col("c") * F.coalesce("mp", F.lit(1))).alias("cp"))
        .join(multiplicity(src.sellers, "seller_id", "ms"), "seller_id", "left")
        .withColumn("cps", F.col("cp") * F.coalesce("ms", F.lit(1)))
    )
    joins = by_seller.agg(
        *[
            F.coalesce(F.sum(column), F.lit(0)).alias(stage)
            for stage, column in [
                ("10_after_items_join", "n"),
                ("11_after_customers_join", "c"),
                ("12_after_reviews_join", "c"),
                ("13_after_products_join", "cp"),
                ("14_after_sellers_join", "cps"),
                ("15_after_payments_join", "cps"),
                ("16_tbl_analytics_final", "cps"),
            ]
        ]
    )
    stages = [
        ("01_orders_raw", src.order_headers),
        ("02_orders_filtered", timeline),
        ("03_items_raw", src.order_items),
        ("04_items_grouped", by_order),
        ("05_products_raw", src.products),
        ("06_reviews_raw", src.order_reviews),
        ("07_reviews_deduped", reviews),
        ("08_payments_raw", src.order_payments),
        ("09_payments_processed", payments),
    ]
    counts = [one_row_count(df.select(F.lit(1).alias("one")), name) for name, df in stages]
    join_counts = joins.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("stage"), F.col(f"`{c}`").cast("long").alias("row_count")) for c in joins.columns])
        ).alias("x")
    ).select("x.stage", "x.row_count")
    return union_all(counts + [join_counts])


def fact_stage_counts_by_joining(src: Sources) -> DataFrame:
    """The same stage counts from the joined rows themselves (a cross-check)."""
    stages = [
        ("01_orders_raw", src.order_headers),
        ("02_orders_filtered", order_timeline(src.order_headers)),
        ("03_items_raw", src.order_items),
        ("04_items_grouped", order_items_by_order(src.order_items)),
        ("05_products_raw", src.products),
        ("06_reviews_raw", src.order_reviews),
        ("07_reviews_deduped", latest_review_per_order(src.order_reviews)),
        ("08_payments_raw", src.order_payments),
        ("09_payments_processed", payment_summary(src.order_payments)),
    ]
    steps = _attach(src, [name for _, name in STAGE_JOINS])
    stages += [(label, df) for (label, _), df in zip(STAGE_JOINS, steps)]
    stages.append(("16_tbl_analytics_final", order_fact(src)))
    return union_all([one_row_count(df.select(F.lit(1).alias("one")), name) for name, df in stages])
