"""The item fact: every item line with its own category, seller and order context.

The order fact credits an order to its first item.  Reports on products and
sellers need each line credited to its own, so this fact keeps the item grain.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions import columns as C
from orderlens.operators.relational import left_join_spread_nulls, lookup_one
from orderlens.plans import fact as B
from orderlens.sources.readers import Sources
from orderlens.sources.sinks import write_table

ITEM_COLUMNS = [
    "order_id",
    "order_item_id",
    "purchase_date",
    "Is_Late",
    "product_id",
    "product_category_name_english",
    "seller_id",
    "seller_state",
    "customer_state",
    "price",
    "freight_value",
    "item_revenue",
]


def item_fact(src: Sources) -> DataFrame:
    """One row per item line of a retained order; repeated lines stay.

    Orders and customers are reduced to one row per id before they meet the
    lines, so copies of them never multiply lines.
    """
    orders = (
        B.order_timeline(src.order_headers, purchase_features=True)
        .filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.min(F.struct("purchase_date", "Is_Late", "customer_id")).alias("o"))
        .select("order_id", "o.*")
    )
    orders = lookup_one(orders, src.customers, "customer_id", ["customer_state", "customer_city"])
    lines = src.order_items.select("order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value").join(orders, "order_id")
    categories = B.product_dimension(src.products, src.category_translation).select("product_id", "product_category_name_english")
    lines = left_join_spread_nulls(lines, categories, "product_id", "order_id")
    lines = left_join_spread_nulls(lines, src.sellers.select("seller_id", "seller_state"), "seller_id", "order_id")
    cents = C.to_units(F.col("price")) + C.to_units(F.col("freight_value"))
    return lines.withColumn("item_revenue", C.from_units(cents)).select(*ITEM_COLUMNS)


def lines_without_order(src: Sources) -> DataFrame:
    """Item lines whose order is in no header row, as stored."""
    return src.order_items.join(src.order_headers.select("order_id"), "order_id", "left_anti")


def write_item_fact(src: Sources, folder: str) -> DataFrame:
    """Write the item fact and the lines without an order below ``folder``; returns the fact read back.

    Each run writes a version of its own and then names it in ``versions``.  The
    newest one named there is current, so both tables change together and a
    run that dies leaves the earlier ones in place.
    """
    version = uuid.uuid4().hex
    fact = item_fact(src)
    write_table(fact, f"{folder}/{version}/items")
    write_table(lines_without_order(src), f"{folder}/{version}/quarantine")
    named = src.spark.range(1).select(F.lit(version).alias("version"), F.current_timestamp().alias("written"))
    named.write.mode("append").parquet(f"{folder}/versions")
    return current_item_table(src, folder, "items")


def current_item_table(src: Sources, folder: str, name: str) -> DataFrame:
    """The newest ``items`` or ``quarantine`` table that :func:`write_item_fact` stored below ``folder``."""
    newest = src.spark.read.parquet(f"{folder}/versions").agg(F.max(F.struct("written", "version")).alias("v")).first()["v"]
    return src.spark.read.parquet(f"{folder}/{newest['version']}/{name}")
