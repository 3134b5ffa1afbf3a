"""Tables that an operator writes between its steps.

A written table ends the lineage before it: when an executor is lost, Spark
recomputes from the table and not from the corpus.  It also fixes values that
a recomputation could change, such as generated ids.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.session import shared_dir

#: Bytes of keys that may be broadcast to every executor at once.
BROADCAST_BYTES = 32 << 20


class WorkTables:
    """Writes tables into a new folder below the cluster's shared folder.

    The folder is never reused.  The operator's result reads from it lazily,
    so it stays until the shared folder is emptied by its owner.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.path = f"{shared_dir(spark)}/orderlens/{name}-{uuid.uuid4().hex}"

    def save(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.path}/{name}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


def in_broadcast_blocks(table: DataFrame, key: str, limit: int = BROADCAST_BYTES) -> list[DataFrame]:
    """``table`` cut by ``key`` into blocks that are each small enough to broadcast.

    One measured block is the usual case; a larger table gives more blocks,
    each joined in a pass of its own, so no broadcast grows with the data.
    """
    size = table.agg(F.sum(F.octet_length(F.col(key).cast("string")) + 48)).first()[0] or 0
    blocks = -(-int(size) // limit) or 1
    if blocks == 1:
        return [F.broadcast(table)]
    return [F.broadcast(table.where(F.pmod(F.xxhash64(key), F.lit(blocks)) == b)) for b in range(blocks)]


def same(a: Column, b: Column) -> Column:
    """Equal, nulls included; still an equi-join key for Spark."""
    return a.eqNullSafe(b)
