"""Job entry points: one function of ``(spark, data_dir)`` per published query.

``data_dir`` holds the raw exports as ``<table>.parquet``.  Each job reads
what it needs, builds its plan and returns the result DataFrame without
running it (except jobs whose purpose is to write: they write under the
shared folder named by ``spark.checkpoint.dir`` and return the stored
result read back).  A job replaces only the copies in its own job folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators.relational import union_all
from orderlens.plans import approx as Ax
from orderlens.plans import audit as A
from orderlens.plans import baskets as Bk
from orderlens.plans import build as W
from orderlens.plans import business as Bz
from orderlens.plans import complaints as Cp
from orderlens.plans import dashboard as D
from orderlens.plans import dates as Dt
from orderlens.plans import demand as Dm
from orderlens.plans import fact as B
from orderlens.plans import history as H
from orderlens.plans import insights as I
from orderlens.plans import items as It
from orderlens.plans import models as M
from orderlens.plans import quarantine as Qr
from orderlens.plans import settlement as Sm
from orderlens.operators import quality as Q
from orderlens.session import job_dir, state_dir
from orderlens.streaming import counters as St
from orderlens.sources.readers import MissingSourceError, load_sources
from orderlens.sources.sinks import write_report, write_table, read_table


def _fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.order_fact(load_sources(spark, data_dir))


# --------------------------------------------------------------------------
# Fact build and its parts
# --------------------------------------------------------------------------


def order_timeline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retained order rows with calendar fields, day spans, lateness and speed bucket."""
    return B.order_timeline(load_sources(spark, data_dir).order_headers)


def order_item_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items rolled up per order: revenue, freight, count, mean price, mean freight ratio."""
    return B.order_item_rollup(load_sources(spark, data_dir).order_items)


def first_item_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product and seller of each order's first item line."""
    return B.first_item_per_order(load_sources(spark, data_dir).order_items)


def latest_review_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order's most recent review score and its satisfaction label."""
    return B.latest_review_per_order(load_sources(spark, data_dir).order_reviews)


def payment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order: type and installments of the largest payment, and the total paid."""
    return B.payment_summary(load_sources(spark, data_dir).order_payments)


def product_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products with an English category name, weight and volume."""
    src = load_sources(spark, data_dir)
    return B.product_dimension(src.products, src.category_translation)


def order_customer_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer state and city for every retained order row, never multiplying orders."""
    src = load_sources(spark, data_dir)
    return B.order_customer_lookup(src.order_headers, src.customers)


def order_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 31-column order fact as a lazy plan (not written)."""
    return _fact(spark, data_dir)


def order_fact_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order fact, write it (replacing any earlier copy) and return it read back."""
    src = load_sources(spark, data_dir)
    return W.write_order_fact(src, job_dir(spark, data_dir, "order_fact"), replace=True).fact


def order_fact_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the source tables as headered CSV, build the fact from those files alone and write it."""
    base = job_dir(spark, data_dir, "order_fact_from_csv")
    src = load_sources(spark, data_dir)
    return W.order_fact_through_csv(src, f"{base}/exports", f"{base}/order_fact", replace=True)


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products in classes A, B and C by their place in cumulative revenue, to steer stock."""
    src = load_sources(spark, data_dir)
    return Bk.product_abc_classes(src.order_headers, src.order_items)


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products that orders share, with their lift, for bundles and recommendations."""
    src = load_sources(spark, data_dir)
    return Bk.products_bought_together(src.order_headers, src.order_items)


def order_backlog_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders placed, delivered, open and overdue by day and state, to see where logistics fell behind."""
    src = load_sources(spark, data_dir)
    return H.order_backlog_daily(src.order_headers, src.customers)


def customer_address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The periods in which each address of a buyer applied."""
    src = load_sources(spark, data_dir)
    return H.customer_address_history(src.order_headers, src.customers)


def order_fact_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts at the sixteen stages of the fact build."""
    return B.fact_stage_counts(load_sources(spark, data_dir))


def fact_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the fact as headered CSV and return the rows read back."""
    return W.export_fact_csv(_fact(spark, data_dir), job_dir(spark, data_dir, "order_fact_csv"), replace=True)


def timestamp_parse_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every unparseable raw timestamp value to its own table and return it."""
    bad = Qr.timestamp_quarantine(load_sources(spark, data_dir))
    path = job_dir(spark, data_dir, "timestamp_quarantine")
    write_table(bad, path, replace=True)
    return read_table(spark, path, bad.schema)


def date_dimension_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """The calendar dimension over every whole month with purchases."""
    return Dt.date_dimension_for_orders(load_sources(spark, data_dir).order_headers)


def daily_orders_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per calendar day, zero-filled over the calendar."""
    return Dt.daily_orders_calendar(load_sources(spark, data_dir).order_headers)


# --------------------------------------------------------------------------
# Insights
# --------------------------------------------------------------------------


def top_states_by_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five customer states with the most orders and their mean review."""
    return I.top_states_by_orders(_fact(spark, data_dir))


def on_time_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overall on-time rate among orders with known lateness."""
    return I.on_time_rate(_fact(spark, data_dir))


def on_time_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five categories with the highest on-time rate."""
    return I.on_time_rate_by_category(_fact(spark, data_dir))


def seller_state_ship_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten fastest and ten slowest seller states by mean days to approval."""
    return I.seller_state_ship_speed(_fact(spark, data_dir))


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten categories with the most revenue."""
    return I.revenue_by_category(_fact(spark, data_dir))


def late_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten categories with the highest late-delivery rate."""
    return I.late_rate_by_category(_fact(spark, data_dir))


def review_late_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of review score and lateness."""
    return I.review_late_correlation(_fact(spark, data_dir))


def review_by_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean review of late versus on-time orders."""
    return I.review_by_lateness(_fact(spark, data_dir))


def payment_type_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and mean revenue per dominant payment type."""
    return I.payment_type_breakdown(_fact(spark, data_dir))


def monthly_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per purchase month."""
    return I.monthly_order_counts(_fact(spark, data_dir))


def peak_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The purchase month with the most orders."""
    return I.peak_month(_fact(spark, data_dir))


def freight_share_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten categories where freight takes the largest share of revenue."""
    return I.freight_share_by_category(_fact(spark, data_dir))


def delivery_speed_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per delivery speed bucket, zero-filled."""
    return I.delivery_speed_distribution(_fact(spark, data_dir))


def _saved_fact(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    """Build and write the fact in this job's own folder and return the stored copy."""
    return W.write_order_fact(load_sources(spark, data_dir), job_dir(spark, data_dir, job, "order_fact"), replace=True).fact


def insights_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every insight over the saved fact, write them as one report, return it long-form."""
    report = I.insights_report(_saved_fact(spark, data_dir, "insights_report"))
    folder = job_dir(spark, data_dir, "insights_report", "report")
    write_report(report, folder, replace=True)
    return A.report_as_rows({name: read_table(spark, f"{folder}/{name}", df.schema) for name, df in report.items()})


# --------------------------------------------------------------------------
# Audit
# --------------------------------------------------------------------------


def table_shape_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts of every source table and of the fact."""
    src = load_sources(spark, data_dir)
    try:
        fact = B.order_fact(src)
    except MissingSourceError:  # no fact without its sources; the others are still reported
        fact = None
    return A.table_shape_audit(src, fact)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null share and severity of every fact column."""
    return Q.null_profile(_fact(spark, data_dir))


def value_counts_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value frequencies (nulls included) of the fact's status, bucket, label and payment type."""
    return Q.value_counts(_fact(spark, data_dir), A.VALUE_COUNT_COLUMNS)


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min, max, mean and exact median of the fact's key measures."""
    return Q.numeric_summary(_fact(spark, data_dir), A.NUMERIC_COLUMNS)


def revenue_percentile_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders above the 99th revenue percentile."""
    return Q.percentile_outliers(_fact(spark, data_dir), "Total_Revenue", 99.0)


def slow_shipping_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders taking more than thirty days from purchase to approval."""
    return Q.threshold_outliers(_fact(spark, data_dir), "Days_To_Ship", 30)


def negative_duration_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders approved before they were purchased."""
    return Q.negative_count(_fact(spark, data_dir), "Days_To_Ship")


def late_order_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late orders counted and as a share of all fact rows."""
    return Q.late_share(_fact(spark, data_dir), "Is_Late")


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated keys and repeated rows of every source table and the fact."""
    src = load_sources(spark, data_dir)
    return A.duplicate_key_audit(src, B.order_fact(src))


def quality_audit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole audit of the saved fact, write it as one report, return it long-form."""
    report = A.quality_report(_saved_fact(spark, data_dir, "quality_report"))
    folder = job_dir(spark, data_dir, "quality_report", "report")
    write_report(report, folder, replace=True)
    return A.report_as_rows({name: read_table(spark, f"{folder}/{name}", df.schema) for name, df in report.items()})


def orphan_reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Child rows whose reference finds no parent, per link between the sources."""
    return A.orphan_reference_audit(load_sources(spark, data_dir))


def untranslated_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category names without an English translation, with product counts."""
    src = load_sources(spark, data_dir)
    return A.untranslated_categories(src.products, src.category_translation)


# --------------------------------------------------------------------------
# Dashboard
# --------------------------------------------------------------------------


def dashboard_kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six headline dashboard values."""
    return D.kpi_summary(_fact(spark, data_dir))


def sliced_kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline values for purchases of 2018 paid by credit card or voucher."""
    return D.sliced_kpi_summary(_fact(spark, data_dir))


def monthly_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and orders per purchase month."""
    return D.monthly_revenue_trend(_fact(spark, data_dir))


def orders_by_customer_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and share per customer state."""
    return D.orders_by_customer_state(_fact(spark, data_dir))


def state_year_revenue_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue by customer state and purchase year."""
    return D.state_year_revenue_pivot(_fact(spark, data_dir))


def headline_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ratios quoted as headline findings."""
    return D.headline_findings(_fact(spark, data_dir))


# --------------------------------------------------------------------------
# Operational reports
# --------------------------------------------------------------------------


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per seller: orders, revenue, late rate, mean review, mean days to ship."""
    return Bz.seller_scorecard(_fact(spark, data_dir))


def category_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and orders per category and purchase month."""
    return Bz.category_monthly_revenue(_fact(spark, data_dir))


def state_pair_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery days and late rate per seller-to-customer state lane."""
    return Bz.state_pair_delivery(_fact(spark, data_dir))


def category_review_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean review and negative share per category."""
    return Bz.category_review_scores(_fact(spark, data_dir))


def payment_item_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose payments differ from item revenue by more than a cent."""
    src = load_sources(spark, data_dir)
    return Bz.payment_item_reconciliation(src.order_items, src.order_payments)


def geolocation_zip_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """One mean coordinate per zip prefix."""
    return Bz.geolocation_zip_centroids(load_sources(spark, data_dir).geolocation)


def seller_customer_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer-to-seller great-circle distance per retained order."""
    src = load_sources(spark, data_dir)
    return Bz.seller_customer_distance(
        src.order_headers, src.order_items, src.sellers, src.customers, src.geolocation
    )


def lane_distance_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance beside delivery days and late rate per seller-to-customer state lane."""
    src = load_sources(spark, data_dir)
    return Bz.lane_distance_delivery(
        src.order_headers, src.order_items, src.sellers, src.customers, src.geolocation
    )


def repeat_buyer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers and repeat buyers per first-purchase month."""
    src = load_sources(spark, data_dir)
    return Bz.repeat_buyer_cohorts(src.order_headers, src.customers)


def category_cross_sell(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often repeat buyers' later orders fall in another category than their first."""
    src = load_sources(spark, data_dir)
    return Bz.category_cross_sell(
        src.order_headers, src.order_items, src.products, src.category_translation, src.customers
    )


def seller_late_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per seller and quarter: late rate and its change from the previous quarter."""
    return Bz.seller_late_trend(_fact(spark, data_dir))


def seller_review_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per seller: reviews, answered share, mean answer delay and mean score."""
    src = load_sources(spark, data_dir)
    return Bz.seller_review_response(src.order_reviews, src.order_items)


def city_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """City spellings grouped by a case-, accent- and space-insensitive form per state."""
    src = load_sources(spark, data_dir)
    return Bz.city_spelling_variants(src.geolocation, src.customers, src.sellers)


def item_fact_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every item line with its own category, seller and order context, and the lines without an order."""
    return It.write_item_fact(load_sources(spark, data_dir), job_dir(spark, data_dir, "item_fact"))


def late_delivery_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late orders with the party, seller or carrier, that made them late."""
    src = load_sources(spark, data_dir)
    return Sm.late_delivery_causes(src.order_headers, src.order_items)


def seller_payment_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order's payments split among its sellers to the cent."""
    src = load_sources(spark, data_dir)
    return Sm.seller_payment_ledger(src.order_headers, src.order_items, src.order_payments)


def review_complaint_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of reviews with how much they point to a negative one."""
    return Cp.review_complaint_terms(load_sources(spark, data_dir).order_reviews)


# --------------------------------------------------------------------------
# Approximate answers for very large inputs
# --------------------------------------------------------------------------


def approx_distinct_buyers_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct buyers per customer state (HyperLogLog++)."""
    return Ax.approx_distinct_buyers_by_state(load_sources(spark, data_dir).customers)


def approx_revenue_quantiles_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate revenue percentiles per category."""
    return Ax.approx_revenue_quantiles_by_category(_fact(spark, data_dir))


def approx_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric summary of the fact with a sketch median."""
    return Ax.approx_numeric_summary(_fact(spark, data_dir))


def approx_top_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heavy-hitter sellers by item rows, found in one pass."""
    return Ax.approx_top_sellers(load_sources(spark, data_dir).order_items)


# --------------------------------------------------------------------------
# Streams over the export folder
# --------------------------------------------------------------------------


def _export(data_dir: str, table: str) -> str:
    """Path of a streamed table, be it one file or a folder of files; the braces make Spark take either."""
    return f"{data_dir}/{{{table}.parquet}}"


def streaming_daily_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream order header exports into a running per-day order and delivered count."""
    out = state_dir(spark, data_dir, "streaming_daily_orders", ["order_headers.parquet"])
    return St.stream_daily_orders(spark, _export(data_dir, "order_headers"), out)


def streaming_late_delivery_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream order header exports into one alert per late-delivered order."""
    out = state_dir(spark, data_dir, "streaming_late_delivery_alerts", ["order_headers.parquet"])
    return St.stream_late_delivery_alerts(spark, _export(data_dir, "order_headers"), out)


def streaming_review_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream review exports into daily review volume, mean score and negatives."""
    out = state_dir(spark, data_dir, "streaming_review_daily", ["order_reviews.parquet"])
    return St.stream_review_daily(spark, _export(data_dir, "order_reviews"), out)


def streaming_seller_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream item exports into revenue per seller and shipping-limit day."""
    out = state_dir(spark, data_dir, "streaming_seller_revenue", ["order_items.parquet"])
    return St.stream_seller_revenue(spark, _export(data_dir, "order_items"), out)


# --------------------------------------------------------------------------
# Models and segments
# --------------------------------------------------------------------------


def late_delivery_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order, the probability at purchase of arriving after the estimate."""
    return M.late_delivery_risk(load_sources(spark, data_dir))


def negative_review_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order, the probability of a negative review given the delivery outcome."""
    return M.negative_review_risk(load_sources(spark, data_dir))


def delivery_days_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order, forecast days from purchase to delivery."""
    return M.delivery_days_forecast(load_sources(spark, data_dir))


def state_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily orders per customer state: four weeks of backtest and the next four weeks."""
    src = load_sources(spark, data_dir)
    return Dm.state_demand_forecast(src.order_headers, src.customers)


def rfm_customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers clustered by recency, frequency and monetary value."""
    return M.rfm_segments(load_sources(spark, data_dir))


# --------------------------------------------------------------------------
# End to end
# --------------------------------------------------------------------------


def full_refresh_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the fact and the calendar, then audit and summarise the saved fact.

    Returns a manifest: one row per written artifact with its path and row count.
    """
    src = load_sources(spark, data_dir)
    base = job_dir(spark, data_dir, "full_refresh")
    built = W.write_order_fact(src, f"{base}/order_fact", replace=True)
    calendar_path = f"{base}/date_dimension"
    write_table(Dt.date_dimension_for_orders(src.order_headers), calendar_path, replace=True)
    saved = built.fact
    quality = A.quality_report(saved)
    write_report(quality, f"{base}/quality_report", replace=True)
    insight = I.insights_report(saved)
    write_report(insight, f"{base}/insights_report", replace=True)
    artifacts = [("order_fact", built.path), ("order_fact_stage_counts", f"{built.path}_stage_counts"), ("date_dimension", calendar_path)]
    artifacts += [(f"quality_report/{n}", f"{base}/quality_report/{n}") for n in quality]
    artifacts += [(f"insights_report/{n}", f"{base}/insights_report/{n}") for n in insight]
    frames = []
    for name, path in artifacts:
        df = spark.read.parquet(path)
        frames.append(
            df.groupBy().count().select(
                F.lit(name).alias("artifact"), F.lit(path).alias("path"), F.col("count").cast("long").alias("row_count")
            )
        )
    return union_all(frames)
