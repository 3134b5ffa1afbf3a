"""Who answers for an order: what each seller is owed, and who made a late order late."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import columns as C
from orderlens.plans import fact as B


def late_delivery_causes(headers: DataFrame, items: DataFrame) -> DataFrame:
    """Every late order with the seller's overrun at hand-over and the party that made it late.

    The seller is the cause when a hand-over in time would have meant a delivery in
    time, the carrier when the hand-over was in time, and both otherwise.
    """
    t = B.parsed_order_times(B.retained_orders(headers)).filter(F.col("delivered") > F.col("estimated"))
    late = t.groupBy("order_id").agg(F.min(F.struct("delivered", "estimated", "carrier")).alias("t"))
    deadlines = items.groupBy("order_id").agg(F.max(C.parse_timestamp("shipping_limit_date")).alias("deadline"))
    rows = late.join(deadlines, "order_id", "left").join(B.first_item_per_order(items).select("order_id", "seller_id"), "order_id", "left")
    overrun = F.timestamp_diff("SECOND", F.col("deadline"), F.col("t.carrier"))
    rows = rows.select(
        "order_id",
        "seller_id",
        F.timestamp_diff("SECOND", F.col("t.estimated"), F.col("t.delivered")).alias("late_seconds"),
        F.when(overrun > 0, overrun).when(overrun <= 0, 0).cast("long").alias("overrun_seconds"),
    )
    over = F.col("overrun_seconds")
    cause = F.when(over.isNull(), "Unknown").when(over == 0, "Carrier").when(over >= F.col("late_seconds"), "Seller").otherwise("Both")
    return rows.withColumn("cause", cause)


def seller_payment_ledger(headers: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """What each order was paid, split among its sellers in proportion to their sales.

    All amounts are whole cents.  Parts are rounded down, and the cents left over go
    one each to the parts that lost most, so an order's parts add up to what was paid.
    An order without lines of any value keeps its money in one row without a seller.
    """
    kept = B.retained_orders(headers).select("order_id")
    paid = (
        payments.groupBy("order_id", "payment_sequential")
        .agg(F.min("payment_value").alias("value"))
        .groupBy("order_id")
        .agg(F.coalesce(F.sum(C.to_units(F.col("value"))), F.lit(0)).alias("paid"))
        .join(kept, "order_id", "left_semi")
    )
    cents = F.coalesce(C.to_units(F.col("price")), F.lit(0)) + F.coalesce(C.to_units(F.col("freight_value")), F.lit(0))
    sales = items.distinct().groupBy("order_id", "seller_id").agg(F.sum(cents).alias("sales"))
    totals = sales.groupBy("order_id").agg(F.sum("sales").alias("total")).filter(F.col("total") != 0)
    rows = paid.join(sales.join(totals, "order_id"), "order_id", "left")
    whole = lambda c: F.col(c).cast("decimal(19,0)")
    share = whole("paid") * whole("sales") * F.signum("total").cast("int")
    total = F.abs(whole("total"))
    rows = rows.withColumn("lost", F.pmod(share, total)).withColumn("part", F.call_function("div", share - F.col("lost"), total))
    order = Window.partitionBy("order_id")
    place = F.row_number().over(order.orderBy(F.col("lost").desc(), F.col("seller_id").asc_nulls_last()))
    left_over = F.col("paid") - F.sum("part").over(order)
    part = F.when(F.col("total").isNull(), F.col("paid")).otherwise(F.col("part") + (place <= left_over).cast("int"))
    return rows.select(
        "order_id",
        "seller_id",
        C.from_units(F.coalesce("sales", F.lit(0))).alias("sales_value"),
        C.from_units(part).alias("paid_amount"),
    )
