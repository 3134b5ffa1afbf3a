"""Keep a stored order fact current as export batches arrive, without rebuilding it.

Layout under ``root`` (a folder in shared storage):

* ``received/<table>/batch=<id>/bucket=<n>``: every row received, per table,
  batch and hash of the table's key.  A batch is written with overwrite, so
  receiving it again changes nothing.
* ``groups_of/<key>/batch=<id>/bucket=<n>``: which groups of orders name a customer,
  product or seller, by a hash of that key.  A group is a fine share of a bucket
  (about a million groups in all, by the same hash of ``order_id``).
* ``fact``: the stored fact, partitioned by ``order_bucket`` (a fixed hash
  of ``order_id``), so a merge rewrites only the buckets it touches.
* ``staging/batch=<id>``: the new content of the touched buckets.
* ``applied/batch=<id>``: written last; marks a batch as fully merged.

Applying a batch:

1. store its rows under ``received``;
2. find the affected groups: those of orders with new header, item, review or
   payment rows, and of orders that name a customer, product, category or
   seller with new rows, looked up in ``groups_of``;
3. rebuild the fact for the orders of those groups from the rows received so
   far in their buckets, and in the buckets of their customers; products,
   sellers and categories are joined whole;
4. new bucket content = stored rows of the touched buckets minus the
   affected groups, plus the rebuilt rows; written to ``staging`` first;
5. copy the staged buckets over the stored ones (dynamic partition
   overwrite) and mark the batch applied.

Groups keep the set of affected orders small enough to send to every task, so
orders are picked out of their buckets where they are read, however many the
batch touches.  An order rebuilt only because its group is gets the same row again.

A batch already marked is skipped.  If a run stops after staging is
complete, the restart copies the staged content again instead of reading
buckets that may be half-replaced; if it stops earlier, the batch is simply
redone from the received rows.  Either way the stored fact equals the full
build over all rows received, and no batch is skipped or counted twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from orderlens.operators.relational import union_all
from orderlens.plans import fact as B
from orderlens.session import cores
from orderlens.sources.readers import FrameSources
from orderlens.sources.schemas import FACT_COLUMNS, ORDER_FACT, SOURCE_SCHEMAS

FACT_SOURCES = [
    "order_headers",
    "order_items",
    "order_reviews",
    "order_payments",
    "customers",
    "products",
    "sellers",
    "category_translation",
]
ORDER_GRAIN = ["order_headers", "order_items", "order_reviews", "order_payments"]
# The key that each received table is bucketed by, and the table that names the key beside an order.
BUCKET_KEYS = dict.fromkeys(ORDER_GRAIN, "order_id") | {
    "customers": "customer_id",
    "products": "product_id",
    "sellers": "seller_id",
    "category_translation": "product_category_name",
}
NAMED_BY = {"customer_id": "order_headers", "product_id": "order_items", "seller_id": "order_items"}
GROUPS = 1 << 20
NAMED_GROUPS = StructType([StructField("key_group", IntegerType()), StructField("order_group", IntegerType())])


def order_bucket(order_id, buckets: int):
    return F.pmod(F.xxhash64(order_id), F.lit(buckets)).cast("int")


def _write(df: DataFrame, path: str, by: str | None = None, replace: str = "static") -> None:
    """Write Parquet over an earlier copy, or with ``dynamic`` over the folders of ``by`` that ``df`` has.

    Most of a row is ids, which zstd stores in about half the space.
    """
    df.write.option("partitionOverwriteMode", replace).parquet(path, mode="overwrite", partitionBy=by, compression="zstd")


class IncrementalFact:
    """A stored order fact that absorbs batches of new source rows."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = 64):
        self.spark = spark
        self.root = root.rstrip("/")
        self.buckets = buckets
        self.groups = buckets * max(1, GROUPS // buckets)  # so that a group lies in one bucket

    def _group(self, key: str) -> Column:
        return order_bucket(F.col(key), self.groups).alias("order_group" if key == "order_id" else "key_group")

    # ---- storage -----------------------------------------------------------

    def _exists(self, path: str) -> bool:
        try:
            self.spark.read.schema("any string").parquet(path)
            return True
        except AnalysisException:
            return False

    def applied_batches(self) -> set[str]:
        """Ids of batches fully merged (read from the log)."""
        path = f"{self.root}/applied"
        if not self._exists(path):
            return set()
        return {r["batch_id"] for r in self.spark.read.parquet(path).select("batch_id").distinct().collect()}

    def _write_bucketed(self, df: DataFrame, bucket: Column, path: str) -> None:
        """Write a batch by bucket, without a shuffle: each of a bounded number of tasks writes a file per bucket."""
        rows = df.withColumn("bucket", bucket).coalesce(max(self.buckets, cores(self.spark)))
        _write(rows, path, by="bucket")

    def _read_bucketed(self, path: str, schema: StructType, buckets: list[int] | None) -> DataFrame:
        if not self._exists(path):
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(StructType([*schema.fields, StructField("bucket", IntegerType())])).parquet(path)
        return (rows if buckets is None else rows.filter(F.col("bucket").isin(buckets))).select(*schema.fieldNames())

    def _buckets_of(self, df: DataFrame, key: str) -> list[int]:
        """The buckets that hold the keys of ``df``: at most ``self.buckets`` numbers."""
        return [r[0] for r in df.select(order_bucket(F.col(key), self.buckets)).distinct().collect()]

    def received(self, name: str, batch: str | None = None, buckets: list[int] | None = None) -> DataFrame:
        """All rows of a source table received so far, or those of one batch or of some buckets."""
        path = f"{self.root}/received/{name}"
        return self._read_bucketed(path if batch is None else f"{path}/batch={batch}", SOURCE_SCHEMAS[name], buckets)

    def groups_naming(self, keys: DataFrame) -> DataFrame:
        """Groups of the orders that name one of ``keys``, a table whose one column is a customer, product or seller id.

        Keys are compared by their group as well, so some groups may come besides.
        """
        (key,) = keys.columns
        named = self._read_bucketed(f"{self.root}/groups_of/{key}", NAMED_GROUPS, self._buckets_of(keys, key))
        return named.join(F.broadcast(keys.dropna().select(self._group(key)).distinct()), "key_group", "left_semi").select("order_group")

    def stored_fact(self) -> DataFrame:
        """The stored fact (empty before the first batch)."""
        return self._stored_with_bucket().select(*FACT_COLUMNS)

    def _stored_with_bucket(self) -> DataFrame:
        """The stored fact with its ``order_bucket`` partition column.

        Filtering or semi-joining on that column prunes partitions, so a
        merge reads only the buckets it touches.
        """
        path = f"{self.root}/fact"
        if not self._exists(path):
            empty = self.spark.createDataFrame([], ORDER_FACT)
            return empty.withColumn("order_bucket", F.lit(None).cast("int"))
        return self.spark.read.schema(StructType([*ORDER_FACT.fields, StructField("order_bucket", IntegerType())])).parquet(path)

    # ---- merge ---------------------------------------------------------------

    def _receive(self, batch: str, rows: dict[str, DataFrame]) -> None:
        """Store the rows of a batch, and which orders name which customers, products and sellers."""
        for name, df in rows.items():
            bucket = order_bucket(F.col(BUCKET_KEYS[name]), self.buckets)
            self._write_bucketed(df.select(*SOURCE_SCHEMAS[name].fieldNames()), bucket, f"{self.root}/received/{name}/batch={batch}")
        for key, name in NAMED_BY.items():
            if name in rows:
                named = self.received(name, batch).select(key, "order_id").dropna().select(self._group(key), self._group("order_id"))
                self._write_bucketed(named, F.col("key_group") % self.buckets, f"{self.root}/groups_of/{key}/batch={batch}")

    def _affected_groups(self, batch: str) -> DataFrame:
        """Groups of the orders whose fact rows may change because of this batch."""
        groups = [self.received(t, batch).select("order_id").dropna().select(self._group("order_id")) for t in ORDER_GRAIN]
        categories = self.received("category_translation", batch).select("product_category_name")
        translated = self.received("products").join(categories, "product_category_name", "left_semi").select("product_id")
        groups.append(self.groups_naming(self.received("customers", batch).select("customer_id")))
        groups.append(self.groups_naming(self.received("products", batch).select("product_id").unionByName(translated)))
        groups.append(self.groups_naming(self.received("sellers", batch).select("seller_id")))
        return union_all(groups).distinct()

    def _of_groups(self, df: DataFrame, affected: DataFrame, how: str = "left_semi") -> DataFrame:
        """The rows whose order is in one of the affected groups, or with ``left_anti`` in none."""
        return df.join(F.broadcast(affected), self._group("order_id") == F.col("order_group"), how)

    def _rebuild(self, affected: DataFrame, touched: list[int]) -> DataFrame:
        """The fact rows of the affected groups, which lie in the ``touched`` buckets."""
        tables = {t: self._of_groups(self.received(t, buckets=touched).dropna(subset="order_id"), affected) for t in ORDER_GRAIN}
        tables["customers"] = self.received("customers", buckets=self._buckets_of(tables["order_headers"], "customer_id"))
        for t in ("products", "sellers", "category_translation"):
            tables[t] = self.received(t)
        return B.order_fact(FrameSources(self.spark, tables))

    def apply(self, batch: str, rows: dict[str, DataFrame]) -> bool:
        """Merge one batch of new source rows; returns False if it was already applied."""
        if batch in self.applied_batches():
            return False
        staging = f"{self.root}/staging/batch={batch}"
        if not self._exists(f"{staging}/_done"):
            self._receive(batch, rows)
            # written down, since several steps read it
            _write(self._affected_groups(batch), f"{staging}/affected")
            affected = self.spark.read.schema("order_group int").parquet(f"{staging}/affected")
            touched = [r[0] for r in affected.select(F.col("order_group") % self.buckets).distinct().collect()]
            kept = self._of_groups(self._stored_with_bucket().filter(F.col("order_bucket").isin(touched)), affected, "left_anti")
            rebuilt = self._rebuild(affected, touched).withColumn("order_bucket", order_bucket(F.col("order_id"), self.buckets))
            content = kept.select(*FACT_COLUMNS, "order_bucket").unionByName(rebuilt.select(*FACT_COLUMNS, "order_bucket"))
            _write(content, f"{staging}/rows")
            self.spark.createDataFrame([(batch,)], "batch_id string").write.mode("overwrite").parquet(f"{staging}/_done")
        self._replace_buckets(self.spark.read.parquet(f"{staging}/rows"))
        self.spark.createDataFrame([(batch,)], "batch_id string").write.mode("overwrite").parquet(
            f"{self.root}/applied/batch={batch}"
        )
        return True

    def _replace_buckets(self, staged: DataFrame) -> None:
        """Overwrite exactly the stored buckets present in ``staged``."""
        _write(staged.sortWithinPartitions("order_bucket"), f"{self.root}/fact", by="order_bucket", replace="dynamic")
