"""The calendar dimension and day-grain order counts.

The calendar is generated with ``spark.range`` over the day offsets, so the
rows are produced in parallel by the executors; nothing is built on the
driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions import columns as C

DEFAULT_START = "2016-09-01"
DEFAULT_END = "2018-10-31"


def date_spine(spark: SparkSession, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """One row per day from ``start`` to ``end``, both inclusive, column ``Date``."""
    first = dt.date.fromisoformat(start)
    days = (dt.date.fromisoformat(end) - first).days + 1
    return spark.range(0, max(days, 0)).select(F.date_add(F.lit(first), F.col("id").cast("int")).alias("Date"))


def date_dimension(spark: SparkSession, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """The 12-column calendar from ``start`` to ``end``."""
    return _calendar(date_spine(spark, start, end))


def _calendar(days: DataFrame) -> DataFrame:
    """Calendar attributes of a ``Date`` column: parts, names, ISO week, weekend and month-edge flags."""
    d = F.col("Date")
    return days.select(
        d,
        F.year(d).cast("int").alias("Year"),
        F.month(d).cast("int").alias("Month_Num"),
        F.date_format(d, "MMMM").alias("Month_Name"),
        F.quarter(d).cast("int").alias("Quarter"),
        C.quarter_label(d).alias("Quarter_Label"),
        F.weekofyear(d).cast("int").alias("Week_Num"),
        F.date_format(d, "EEEE").alias("Day_Name"),
        F.dayofmonth(d).cast("int").alias("Day_Num"),
        (F.weekday(d) >= 5).cast("int").alias("Is_Weekend"),
        (F.dayofmonth(d) == 1).cast("int").alias("Is_Month_Start"),
        (d == F.last_day(d)).cast("int").alias("Is_Month_End"),
    )


def purchase_month_range(headers: DataFrame) -> DataFrame:
    """One row: the first day of the earliest and the last day of the latest purchase month."""
    day = F.to_date(C.parse_timestamp(F.col("order_purchase_timestamp")))
    return headers.agg(
        F.trunc(F.min(day), "month").alias("start"),
        F.last_day(F.max(day)).alias("end"),
    )


def date_dimension_for_orders(headers: DataFrame) -> DataFrame:
    """The calendar covering every whole month with purchases in ``headers``.

    The bounds are a global aggregate; the days between them are generated
    with ``sequence`` (a calendar has a few hundred rows per year).
    """
    days = purchase_month_range(headers).select(
        F.explode(F.sequence(F.col("start"), F.col("end"))).alias("Date")
    )
    return _calendar(days)


def daily_orders_calendar(
    headers: DataFrame, start: str = DEFAULT_START, end: str = DEFAULT_END
) -> DataFrame:
    """Orders per calendar day joined to the calendar, zero-filled.

    Order rows are counted per day first (a map-side combined aggregate of
    at most one row per day), then matched to the calendar.
    """
    spark = headers.sparkSession
    purchased = C.parse_timestamp(headers.order_purchase_timestamp)
    retained = headers.filter(C.keep_status(F.col("order_status")))
    per_day = (
        retained.select(F.to_date(purchased).alias("Date"))
        .filter(F.col("Date").isNotNull())
        .groupBy("Date")
        .agg(F.count(F.lit(1)).alias("Order_Count"))
    )
    cal = date_dimension(spark, start, end).select("Date", "Day_Name", "Is_Weekend", "Is_Month_End")
    return cal.join(per_day, on="Date", how="left").select(
        "Date", "Day_Name", "Is_Weekend", "Is_Month_End",
        F.coalesce(F.col("Order_Count"), F.lit(0)).cast("long").alias("Order_Count"),
    )

