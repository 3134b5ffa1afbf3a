"""Structured Streaming versions of the daily counters and the late-delivery alerts.

Each stream reads export files as they land in a folder and keeps its
running result in Spark's checkpointed state store:

* the counters are streaming aggregations in ``update`` mode; there is no
  watermark because late rows for old days must still count (the state
  holds one small row per day, or per seller and day);
* the alerts drop repeats of an order id with checkpointed state, so an
  order alerts once however often its rows arrive, also across restarts.

Results go to a stored table through ``foreachBatch``: each attempt of
micro-batch ``N`` writes its changed rows to its own folder
``<table>/batch_id=N/attempt=<id>``; nothing is ever deleted.  A batch
replayed after a failure writes the same rows again, and reading the table
takes one row per key from the latest batch, so replays collapse: with the
checkpoint this makes the result exactly-once.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions import columns as C
from orderlens.sources.schemas import ORDER_HEADERS, ORDER_ITEMS, ORDER_REVIEWS

STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_stream(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A file stream of Parquet exports landing in ``folder``."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _use_rocksdb_state(spark: SparkSession) -> None:
    """Keep large streaming state off the JVM heap unless a provider is configured."""
    if not spark.conf.get(STATE_STORE_CONF, None):
        spark.conf.set(STATE_STORE_CONF, ROCKSDB_PROVIDER)


def run_to_table(
    result: DataFrame,
    table: str,
    checkpoint: str,
    output_mode: str = "update",
) -> None:
    """Run ``result`` over everything available now, adding per-batch output to ``table``.

    Re-running resumes from ``checkpoint``: files already processed are not
    read again, and a batch interrupted mid-write is replayed as a new
    attempt of the same ``batch_id``.
    """
    spark = result.sparkSession
    # an empty attempt so the table exists (with its schema) before any data arrives
    spark.createDataFrame([], result.schema).write.parquet(f"{table}/batch_id=-1/attempt=a{uuid.uuid4().hex}")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("errorifexists").parquet(f"{table}/batch_id={batch_id}/attempt=a{uuid.uuid4().hex}")

    query = (
        result.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def latest_per_key(spark: SparkSession, table: str, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """The stored table: for each key, the values written by the latest batch."""
    changes = spark.read.parquet(table)
    latest = F.max_by(F.struct(*[F.col(v) for v in values]), F.struct("batch_id", "attempt"))
    return changes.groupBy(*keys).agg(latest.alias("__v")).select(*keys, *[F.col(f"__v.{v}").alias(v) for v in values])


# --------------------------------------------------------------------------
# The streams
# --------------------------------------------------------------------------


def daily_orders(stream: DataFrame) -> DataFrame:
    """Running retained orders and delivered orders per purchase day."""
    kept = stream.filter(C.keep_status(F.col("order_status")))
    day = F.to_date(C.parse_timestamp("order_purchase_timestamp"))
    return (
        kept.select(day.alias("purchase_date"), (F.col("order_status") == "delivered").alias("delivered"))
        .filter(F.col("purchase_date").isNotNull())
        .groupBy("purchase_date")
        .agg(F.count(F.lit(1)).alias("Order_Count"), F.count_if(F.col("delivered")).alias("Delivered_Count"))
    )


def review_daily(stream: DataFrame) -> DataFrame:
    """Running review count, score sum and count, and negatives per creation day."""
    day = F.to_date(C.parse_timestamp("review_creation_date"))
    score = F.col("review_score")
    return (
        stream.select(day.alias("review_date"), score)
        .filter(F.col("review_date").isNotNull())
        .groupBy("review_date")
        .agg(
            F.count(F.lit(1)).alias("Review_Count"),
            F.sum(score).alias("score_sum"),
            F.count(score).alias("score_n"),
            F.count_if(score <= 2).alias("Negative_Count"),
        )
    )


def seller_revenue(stream: DataFrame) -> DataFrame:
    """Running item rows and exact revenue (cents) per seller and shipping-limit day."""
    day = F.to_date(C.parse_timestamp("shipping_limit_date"))
    both = F.col("price").isNotNull() & F.col("freight_value").isNotNull()
    cents = F.when(both, C.to_units(F.col("price")) + C.to_units(F.col("freight_value")))
    return (
        stream.select("seller_id", day.alias("ship_day"), cents.alias("cents"))
        .filter(F.col("seller_id").isNotNull() & F.col("ship_day").isNotNull())
        .groupBy("seller_id", "ship_day")
        .agg(F.count(F.lit(1)).alias("Item_Rows"), F.coalesce(F.sum("cents"), F.lit(0)).alias("revenue_c"))
    )


def late_delivery_alerts(stream: DataFrame) -> DataFrame:
    """Orders delivered after their estimate; a repeat is dropped, another delivery time is a correction."""
    kept = stream.filter(C.keep_status(F.col("order_status")))
    delivered = C.parse_timestamp("order_delivered_customer_date")
    estimated = C.parse_timestamp("order_estimated_delivery_date")
    late = kept.select(
        "order_id",
        delivered.alias("delivered_at"),
        estimated.alias("estimated_at"),
        (-C.elapsed_days(estimated, delivered)).alias("days_late"),
    ).filter(C.is_late(F.col("delivered_at"), F.col("estimated_at")) == 1)
    return late.dropDuplicates(["order_id", "delivered_at"])


# --------------------------------------------------------------------------
# Runners: stream a folder into a stored table and read the table back
# --------------------------------------------------------------------------


def _run(
    spark: SparkSession,
    source: DataFrame,
    build: Callable[[DataFrame], DataFrame],
    out_dir: str,
    mode: str,
) -> str:
    _use_rocksdb_state(spark)
    table = f"{out_dir}/changes"
    run_to_table(build(source), table, f"{out_dir}/progress", mode)
    return table


def stream_daily_orders(spark: SparkSession, folder: str, out_dir: str, file_glob: str = "*.parquet",
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the daily order counter over ``folder`` and return the stored daily table."""
    src = read_stream(spark, folder, ORDER_HEADERS, file_glob, max_files_per_trigger)
    table = _run(spark, src, daily_orders, out_dir, "update")
    out = latest_per_key(spark, table, ["purchase_date"], ["Order_Count", "Delivered_Count"])
    return out.select("purchase_date", F.col("Order_Count").cast("long"), F.col("Delivered_Count").cast("long"))


def stream_review_daily(spark: SparkSession, folder: str, out_dir: str, file_glob: str = "*.parquet",
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the daily review counter over ``folder`` and return the stored daily table."""
    src = read_stream(spark, folder, ORDER_REVIEWS, file_glob, max_files_per_trigger)
    table = _run(spark, src, review_daily, out_dir, "update")
    out = latest_per_key(spark, table, ["review_date"], ["Review_Count", "score_sum", "score_n", "Negative_Count"])
    return out.select(
        "review_date",
        F.col("Review_Count").cast("long"),
        F.try_divide(F.col("score_sum").cast("double"), F.col("score_n").cast("double")).alias("Avg_Score"),
        F.col("Negative_Count").cast("long"),
    )


def stream_seller_revenue(spark: SparkSession, folder: str, out_dir: str, file_glob: str = "*.parquet",
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the seller revenue counter over ``folder`` and return the stored table."""
    src = read_stream(spark, folder, ORDER_ITEMS, file_glob, max_files_per_trigger)
    table = _run(spark, src, seller_revenue, out_dir, "update")
    out = latest_per_key(spark, table, ["seller_id", "ship_day"], ["Item_Rows", "revenue_c"])
    return out.select(
        "seller_id", "ship_day", F.col("Item_Rows").cast("long"), C.from_units(F.col("revenue_c")).alias("Revenue")
    )


def stream_late_delivery_alerts(spark: SparkSession, folder: str, out_dir: str, file_glob: str = "*.parquet",
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the late-delivery alert stream over ``folder`` and return one alert per order, with its latest delivery."""
    src = read_stream(spark, folder, ORDER_HEADERS, file_glob, max_files_per_trigger)
    table = _run(spark, src, late_delivery_alerts, out_dir, "append")
    latest = F.max(F.struct("delivered_at", "estimated_at", "days_late"))
    return spark.read.parquet(table).groupBy("order_id").agg(latest.alias("a")).select(
        "order_id", "a.delivered_at", "a.estimated_at", F.col("a.days_late").cast("long").alias("days_late")
    )

