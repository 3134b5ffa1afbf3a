"""How things stood at a time: the delivery backlog by day and buyers' addresses by period."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import columns as C
from orderlens.plans import fact as B


def order_backlog_daily(headers: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders placed, delivered, open and overdue by day and customer state.

    Each order adds one on the day it opens or falls overdue and takes one off on
    the day it is delivered.  Open and overdue counts are running sums of these, over a grid of
    days and states, so orders are never joined with the days they stay open.
    """
    times = B.parsed_order_times(B.retained_orders(headers))
    day = {c: F.to_date(c).alias(c) for c in ("purchased", "delivered", "estimated")}
    stuck = F.coalesce(F.col("order_status") == "delivered", F.lit(False)) & F.col("delivered").isNull()
    orders = times.filter(F.col("purchased").isNotNull() & ~stuck).select("order_id", "customer_id", *day.values()).dropDuplicates(["order_id"])
    states = B.one_customer_per_id(customers).select("customer_id", "customer_state").filter(F.col("customer_state").isNotNull())
    orders = orders.join(states, "customer_id").select("customer_state", *day)

    closed = F.greatest("delivered", "purchased")
    due = F.when(F.col("estimated").isNotNull(), F.greatest("estimated", "purchased"))
    overdue = due.isNotNull() & (closed.isNull() | F.col("delivered").isNull() | (due < closed))

    def event(date, placed=0, delivered=0, opened=0, late=0):
        return F.struct(date.alias("Date"), *(F.lit(v).alias(n) for n, v in (("placed", placed), ("delivered", delivered), ("opened", opened), ("late", late))))

    gone = F.when(F.col("delivered").isNotNull(), closed)
    events = F.array(
        event(F.col("purchased"), placed=1, opened=1),
        event(F.col("delivered"), delivered=1),
        event(gone, opened=-1),
        event(F.when(overdue, due), late=1),
        event(F.when(overdue, gone), late=-1),
    )
    changes = orders.select("customer_state", F.explode(events).alias("e")).select("customer_state", "e.*").filter(F.col("Date").isNotNull())
    names = ["placed", "delivered", "opened", "late"]
    changes = changes.groupBy("customer_state", "Date").agg(*(F.sum(n).alias(n) for n in names))
    span = orders.agg(F.min("purchased").alias("first"), F.max("purchased").alias("last")).filter(F.col("first").isNotNull())
    days = span.select(F.explode(F.sequence("first", "last")).alias("Date"))
    grid = orders.select("customer_state").distinct().join(F.broadcast(days))  # a row for each day of the calendar
    filled = grid.join(changes, ["customer_state", "Date"], "left").fillna(0, names)
    so_far = Window.partitionBy("customer_state").orderBy("Date").rowsBetween(Window.unboundedPreceding, 0)
    return filled.select(
        "Date",
        "customer_state",
        F.col("placed").alias("Placed_Count"),
        F.col("delivered").alias("Delivered_Count"),
        F.sum("opened").over(so_far).alias("Open_Count"),
        F.sum("late").over(so_far).alias("Overdue_Count"),
    )


def customer_address_history(headers: DataFrame, customers: DataFrame) -> DataFrame:
    """Each buyer's addresses and the period each one applied, from the orders that show them.

    Neighbouring orders with the same zip prefix form a period, which lasts until the next
    begins; returning to an earlier address opens a new one.
    """
    orders = headers.select("order_id", "customer_id", C.parse_timestamp("order_purchase_timestamp").alias("seen"))
    orders = orders.filter(F.col("seen").isNotNull()).dropDuplicates(["order_id"])
    seen = orders.join(B.one_customer_per_id(customers), "customer_id").filter(F.col("customer_unique_id").isNotNull())
    in_order = Window.partitionBy("customer_unique_id").orderBy("seen", "order_id")
    zip_code = F.col("customer_zip_code_prefix")
    moved = (F.row_number().over(in_order) == 1) | ~F.lag(zip_code).over(in_order).eqNullSafe(zip_code)
    numbered = seen.withColumn("moved", moved.cast("int")).withColumn("period_no", F.sum("moved").over(in_order).cast("int"))
    last = F.max(F.struct("seen", "order_id", "customer_zip_code_prefix", "customer_city", "customer_state")).alias("last")
    periods = numbered.groupBy("customer_unique_id", "period_no").agg(last, F.min("seen").alias("valid_from"), F.count("*").alias("Order_Count"))
    following = Window.partitionBy("customer_unique_id").orderBy("period_no")
    return periods.select(
        "customer_unique_id",
        "period_no",
        F.col("last.customer_zip_code_prefix").alias("zip_code_prefix"),
        "last.customer_city",
        "last.customer_state",
        "valid_from",
        F.lead("valid_from").over(following).alias("valid_to"),
        "Order_Count",
    )
