"""Daily orders per customer state, forecast four weeks ahead."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators.relational import attach_scalars, lookup_one
from orderlens.plans import fact as B
from orderlens.session import cut_lineage

#: Days that are forecast.
HORIZON = 28
#: Days that give the current level of orders; the level may break, so these are few.
LEVEL_DAYS = 14
#: Days that give each state's share and the pattern of the week, which change slowly.
PATTERN_DAYS = 84
#: Orders that are added to each weekday, so that few orders do not make a pattern.
EVEN_ORDERS = 30


def daily_orders(headers: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders per customer state and purchase day; copies of an order count once."""
    orders = B.order_timeline(headers, purchase_features=True).select("order_id", "customer_id", "purchase_date")
    orders = lookup_one(orders, customers, "customer_id", ["customer_state", "customer_city"])
    orders = orders.filter("purchase_date is not null and customer_state is not null")
    orders = orders.groupBy("order_id").agg(F.min(F.struct("purchase_date", "customer_state")).alias("o"))
    return orders.groupBy(F.col("o.customer_state").alias("customer_state"), F.col("o.purchase_date").alias("Date")).agg(F.count(F.lit(1)).alias("orders"))


def state_demand_forecast(headers: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders per state and day: the last four weeks forecast from what was known before them, and the next four.

    A forecast is the recent level of all orders, times the state's share, times
    the weekday's part of a week.  A single state has few orders a day, so its own last
    days say little; all states together give a steady level that follows breaks at once.
    """
    # a row per state and day, read several times below
    daily = cut_lineage(daily_orders(headers, customers))
    last = daily.agg(F.max("Date").alias("last"))
    phase = lambda name, back: F.struct(F.lit(name).alias("phase"), F.date_sub("last", back).alias("known"))
    phases = last.filter("last is not null").select(F.inline(F.array(phase("backtest", HORIZON), phase("future", 0))))

    age = F.date_diff("known", "Date")
    past = daily.join(F.broadcast(phases), F.col("Date").between(F.date_sub("known", PATTERN_DAYS - 1), F.col("known")))
    past = past.withColumn("weekday", F.weekday("Date"))
    level = past.groupBy("phase").agg(F.sum("orders").alias("all_orders"), (F.sum(F.when(age < LEVEL_DAYS, F.col("orders"))) / LEVEL_DAYS).alias("level"))
    shares = past.groupBy("phase", "customer_state").agg(F.sum("orders").alias("state_orders"))
    week = past.groupBy("phase", "weekday").agg(F.sum("orders").alias("weekday_orders"))

    days = phases.select("phase", F.explode(F.sequence(F.date_add("known", 1), F.date_add("known", HORIZON))).alias("Date"))
    days = days.withColumn("weekday", F.weekday("Date")).join(level, "phase", "left").join(week, ["phase", "weekday"], "left")
    # one row that lists the states, of which there are as many as a country has
    states = daily.agg(F.collect_set("customer_state").alias("states"))
    grid = attach_scalars(days, states).withColumn("customer_state", F.explode("states")).join(shares, ["phase", "customer_state"], "left")
    grid = grid.join(daily, ["customer_state", "Date"], "left")
    weekday = 7 * (F.coalesce("weekday_orders", F.lit(0)) + EVEN_ORDERS) / (F.col("all_orders") + 7 * EVEN_ORDERS)
    forecast = F.col("level") * F.col("state_orders") / F.col("all_orders") * weekday
    return grid.select(
        "phase",
        "customer_state",
        "Date",
        F.coalesce(forecast, F.lit(0.0)).alias("forecast_orders"),
        F.when(F.col("phase") == "backtest", F.coalesce("orders", F.lit(0))).alias("actual_orders"),
    )
