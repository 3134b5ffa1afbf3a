"""Slices along a global order stay even, and running totals cross their limits."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import functions as F

from orderlens.operators.ranges import range_slices, running_total


def test_one_extreme_value_does_not_fill_a_slice(spark):
    df = spark.range(4000).select(F.when(F.col("id") == 0, 1e15).otherwise(F.col("id").cast("double")).alias("v"))
    sizes = [r["count"] for r in range_slices(df, ["v"], slices=8).groupBy("slice").count().collect()]
    assert sum(sizes) == 4000 and len(sizes) == 8 and max(sizes) < 1000


def test_running_total_over_ties(spark):
    rows = sorted(((i * 7 % 5, i) for i in range(500)), key=lambda r: (-r[0], r[1]))
    df = spark.createDataFrame(rows, "amount long, id long").repartition(5)
    got = running_total(df, [F.col("amount").desc(), F.col("id")], "amount", "total", "place").orderBy("place").collect()
    assert [(r["amount"], r["id"]) for r in got] == rows
    assert [r["total"] for r in got] == list(accumulate(a for a, _ in rows))
    assert [r["place"] for r in got] == list(range(1, 501))
