"""What is sold: revenue classes of products and products that are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions import columns as C
from orderlens.operators.ranges import running_total
from orderlens.operators.relational import attach_scalars
from orderlens.plans import fact as B

#: Products of an order that are paired in one task; larger baskets are cut into blocks of this size.
BLOCK = 256


def _sold(headers: DataFrame, items: DataFrame) -> DataFrame:
    """Item rows with a product whose order is retained."""
    orders = B.retained_orders(headers).select("order_id")
    return items.filter(F.col("product_id").isNotNull()).join(orders, "order_id", "left_semi")


def product_abc_classes(headers: DataFrame, items: DataFrame) -> DataFrame:
    """Each sold product's revenue rank, cumulative share and class.

    The class looks at the share that better-ranked products reach: below 80% is A,
    below 95% B, the rest C.  Sums are whole cents, so the limits are exact.
    """
    cents = C.to_units(F.col("price")) + C.to_units(F.col("freight_value"))
    products = _sold(headers, items).groupBy("product_id").agg(F.coalesce(F.sum(cents), F.lit(0)).alias("cents"))
    ranked = running_total(products, [F.col("cents").desc(), F.col("product_id")], "cents", "reached", "revenue_rank")
    ranked = attach_scalars(ranked, products.agg(F.coalesce(F.sum("cents"), F.lit(0)).alias("all_cents")))
    before, everything = (F.col("reached") - F.col("cents")) * 100, F.col("all_cents")
    return ranked.select(
        "product_id",
        F.col("revenue_rank").cast("long"),
        C.from_units(F.col("cents")).alias("Revenue"),
        F.try_divide(F.col("reached") * 100.0, everything).alias("Cumulative_Pct"),
        F.when(everything == 0, "C").when(before < everything * 80, "A").when(before < everything * 95, "B").otherwise("C").alias("abc_class"),
    )


def products_bought_together(headers: DataFrame, items: DataFrame) -> DataFrame:
    """All pairs of products that share an order, how often, and how much more often than by chance.

    A basket of n products has n * n / 2 pairs.  Large ones are cut into blocks, and each pair of
    blocks is a join key of its own, so no task pairs a whole large basket.
    """
    lines = _sold(headers, items).select("order_id", "product_id").distinct()
    sizes = lines.groupBy("order_id").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    sized = lines.join(sizes, "order_id")
    block = F.pmod(F.xxhash64("product_id"), F.col("blocks")).cast("int")
    dealt = sized.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.select("order_id", "product_id", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    left = dealt.withColumnsRenamed({"product_id": "product_a", "block": "block_a"})
    right = dealt.withColumnsRenamed({"product_id": "product_b", "block": "block_b"})
    met = left.join(right, ["order_id", "low", "high"]).filter(F.col("product_a") < F.col("product_b"))
    # two products of one block meet only where that block is paired with itself
    pairs = met.filter((F.col("low") == F.col("high")) | (F.col("block_a") != F.col("block_b")))
    pairs = pairs.groupBy("product_a", "product_b").agg(F.count("*").alias("pair_orders"))
    orders = lines.groupBy("product_id").agg(F.count("*").alias("orders"))
    for side in ("a", "b"):
        pairs = pairs.join(orders.select(F.col("product_id").alias(f"product_{side}"), F.col("orders").alias(f"orders_{side}")), f"product_{side}")
    pairs = attach_scalars(pairs, sizes.agg(F.count("*").alias("baskets")))
    lift = F.col("pair_orders").cast("double") * F.col("baskets") / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.select("product_a", "product_b", "pair_orders", "orders_a", "orders_b", lift.alias("lift"))
