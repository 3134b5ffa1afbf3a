"""Sums and ranks along one global order, without a task that sees all rows.

Rows are dealt into slices by their place in the order, with about as many in each
however the values are spread.  The slices are written down first: their limits come from
a sample, and a recomputed one could move a row from slice to slice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.session import shared_dir


def range_slices(df: DataFrame, order: list[Column | str], name: str = "slice", slices: int | None = None) -> DataFrame:
    """``df`` stored in slices along ``order``, numbered from the first by the column ``name``.

    Spark chooses how many unless ``slices`` says so.
    """
    path = f"{shared_dir(df.sparkSession)}/orderlens/slices-{uuid.uuid4().hex}"
    df.repartitionByRange(*([slices] if slices else []), *order).withColumn(name, F.spark_partition_id()).write.parquet(path)
    return df.sparkSession.read.schema(df.withColumn(name, F.lit(0)).schema).parquet(path)


def running_total(df: DataFrame, order: list[Column], amount: str, total: str, rank: str) -> DataFrame:
    """``df`` with each row's rank in ``order``, from 1, and the sum of ``amount`` up to and including it.

    ``order`` must tell all rows apart.
    """
    sliced = range_slices(df, order, "__slice")
    along = Window.partitionBy("__slice").orderBy(*order)
    local = sliced.withColumns({rank: F.row_number().over(along), total: F.sum(amount).over(along.rowsBetween(Window.unboundedPreceding, 0))})
    sums = sliced.groupBy("__slice").agg(F.count("*").alias("rows"), F.sum(amount).alias("amount"))
    earlier = Window.orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)  # one row for each slice
    before = sums.select("__slice", *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"__{c}") for c in ("rows", "amount")))
    placed = local.join(before, "__slice")
    return placed.withColumns({rank: F.col(rank) + F.col("__rows"), total: F.col(total) + F.col("__amount")}).drop("__slice", "__rows", "__amount")
