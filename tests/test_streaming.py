"""Streams survive restarts: no row dropped, none counted twice, alerts raised once.

The test splits a sample table into several files that land in a watched
folder over three runs; old-day rows arrive last.  After every run the
stored table must equal the batch answer over the files landed so far, and
a run with nothing new must change nothing.
"""

from __future__ import annotations

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from orderlens.functions import columns as C
from orderlens.plans.fact import order_timeline
from orderlens.sources.schemas import ORDER_HEADERS
from orderlens.streaming import counters as St
from tests.compare import assert_same_rows


def _split(src_file: str, parts: int, folder: str) -> list[str]:
    table = pq.read_table(src_file)
    # newest purchases first, so the last files bring late rows for old days
    order = table.column("order_purchase_timestamp").to_pylist()
    idx = sorted(range(len(order)), key=lambda i: (order[i] is None, order[i] or ""), reverse=True)
    size = (len(idx) + parts - 1) // parts
    paths = []
    for p in range(parts):
        chunk = table.take(idx[p * size:(p + 1) * size])
        path = os.path.join(folder, f"part-{p}.parquet")
        pq.write_table(chunk, path)
        paths.append(path)
    return paths


def _expected_daily(spark, folder):
    headers = spark.read.schema(ORDER_HEADERS).parquet(folder)
    raw = headers.filter(C.keep_status(F.col("order_status")))
    day = F.to_date(C.parse_timestamp("order_purchase_timestamp"))
    return (
        raw.select(day.alias("purchase_date"), (F.col("order_status") == "delivered").alias("d"))
        .filter(F.col("purchase_date").isNotNull())
        .groupBy("purchase_date")
        .agg(F.count(F.lit(1)).alias("Order_Count"), F.count_if("d").alias("Delivered_Count"))
        .select("purchase_date", F.col("Order_Count").cast("long"), F.col("Delivered_Count").cast("long"))
    )


def test_daily_orders_restart(spark, odd_dir, scratch):
    staged = os.path.join(scratch, "staged")
    watched = os.path.join(scratch, "watched")
    os.makedirs(staged)
    os.makedirs(watched)
    parts = _split(os.path.join(odd_dir, "order_headers.parquet"), 4, staged)
    out = os.path.join(scratch, "out")
    for landed in (1, 3, 3, 4):
        for p in parts[:landed]:
            target = os.path.join(watched, os.path.basename(p))
            if not os.path.exists(target):
                os.link(p, target)
        got = St.stream_daily_orders(spark, watched, out, max_files_per_trigger=1).toPandas()
        expected = _expected_daily(spark, watched)
        assert_same_rows(got, expected.toPandas())


def test_late_alerts_once(spark, odd_dir, scratch):
    staged = os.path.join(scratch, "staged")
    watched = os.path.join(scratch, "watched")
    os.makedirs(staged)
    os.makedirs(watched)
    parts = _split(os.path.join(odd_dir, "order_headers.parquet"), 3, staged)
    out = os.path.join(scratch, "alerts")
    for landed in (2, 3, 3):
        for p in parts[:landed]:
            target = os.path.join(watched, os.path.basename(p))
            if not os.path.exists(target):
                os.link(p, target)
        got = St.stream_late_delivery_alerts(spark, watched, out).toPandas()
        headers = spark.read.schema(ORDER_HEADERS).parquet(watched)
        late = order_timeline(headers).filter(F.col("Is_Late") == 1).select("order_id").distinct().count()
        assert len(got) == late
        assert got["order_id"].is_unique
        raw = spark.read.parquet(os.path.join(out, "changes"))
        assert raw.groupBy("order_id").agg(F.countDistinct("batch_id").alias("n")).filter("n > 1").count() == 0


def _land(parts, upto, watched):
    for p in parts[:upto]:
        target = os.path.join(watched, os.path.basename(p))
        if not os.path.exists(target):
            os.link(p, target)


def _split_any(src_file: str, parts: int, folder: str) -> list[str]:
    table = pq.read_table(src_file)
    size = (table.num_rows + parts - 1) // parts
    paths = []
    for p in range(parts):
        path = os.path.join(folder, f"part-{p}.parquet")
        pq.write_table(table.slice(p * size, size), path)
        paths.append(path)
    return paths


def test_review_and_seller_counters_restart(spark, odd_dir, scratch):
    from orderlens.sources.schemas import ORDER_ITEMS, ORDER_REVIEWS

    for table, schema, run, check in [
        ("order_reviews", ORDER_REVIEWS, St.stream_review_daily, "review"),
        ("order_items", ORDER_ITEMS, St.stream_seller_revenue, "seller"),
    ]:
        staged = os.path.join(scratch, table, "staged")
        watched = os.path.join(scratch, table, "watched")
        os.makedirs(staged)
        os.makedirs(watched)
        parts = _split_any(os.path.join(odd_dir, f"{table}.parquet"), 3, staged)
        out = os.path.join(scratch, table, "out")
        for upto in (1, 3, 3):
            _land(parts, upto, watched)
            got = run(spark, watched, out).toPandas()
            rows = spark.read.schema(schema).parquet(watched)
            if check == "review":
                day = F.to_date(C.parse_timestamp("review_creation_date"))
                expected = (
                    rows.select(day.alias("review_date"), "review_score")
                    .filter(F.col("review_date").isNotNull())
                    .groupBy("review_date")
                    .agg(
                        F.count(F.lit(1)).alias("Review_Count"),
                        F.avg("review_score").alias("Avg_Score"),
                        F.count_if(F.col("review_score") <= 2).alias("Negative_Count"),
                    )
                )
            else:
                day = F.to_date(C.parse_timestamp("shipping_limit_date"))
                cents = F.round(F.col("price") * 100).cast("long") + F.round(F.col("freight_value") * 100).cast("long")
                expected = (
                    rows.select("seller_id", day.alias("ship_day"), cents.alias("c"))
                    .filter(F.col("seller_id").isNotNull() & F.col("ship_day").isNotNull())
                    .groupBy("seller_id", "ship_day")
                    .agg(F.count(F.lit(1)).alias("Item_Rows"), (F.coalesce(F.sum("c"), F.lit(0)) / 100.0).alias("Revenue"))
                )
            exp = expected.toPandas()
            for col in exp.columns:
                if col.endswith("Count") or col in ("Item_Rows",):
                    exp[col] = exp[col].astype("int64")
            assert_same_rows(got, exp[list(got.columns)])


def test_late_alert_keeps_the_latest_delivery(spark, scratch):
    """Made-up order: two late deliveries of it arrive in either order."""
    for n, days in enumerate((("12", "20"), ("20", "12"))):
        watched = os.path.join(scratch, f"late-{n}")
        for day in days:
            row = {f.name: None for f in ORDER_HEADERS} | {
                "order_id": "o1", "customer_id": "c1", "order_status": "delivered",
                "order_purchase_timestamp": "2018-01-01 10:00:00",
                "order_delivered_customer_date": f"2018-01-{day} 10:00:00",
                "order_estimated_delivery_date": "2018-01-10 00:00:00",
            }
            spark.createDataFrame([row], ORDER_HEADERS).coalesce(1).write.mode("append").parquet(watched)
            got = St.stream_late_delivery_alerts(spark, watched, os.path.join(scratch, f"late-out-{n}")).collect()
        assert [(r["order_id"], r["delivered_at"].day, r["days_late"]) for r in got] == [("o1", 20, 11)]
