"""Connected components of a graph that may be larger than any machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.work import WorkTables


def connected_components(links: DataFrame, work: WorkTables) -> DataFrame:
    """``node, label`` for every node of ``links (a, b)``; the label is the smallest node it is connected with.

    Each round takes the smallest label among a node's neighbours and then that
    label's own label, so long chains shrink by half.  Minima are combined before
    the shuffle, so a node with very many links is no burden.
    """
    edges = work.save(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "edges")
    labels = work.save(edges.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("label")), "labels-0")
    step = 0
    while True:
        step += 1
        near = edges.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("label").alias("near"))
        lower = labels.join(near, F.col("node") == F.col("a")).select("node", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        lower = work.save(lower, f"lower-{step}")
        jump = lower.select(F.col("node").alias("via"), F.col("label").alias("further"))
        after = work.save(
            lower.join(jump, F.col("label") == F.col("via")).select("node", "old", F.least("label", "further").alias("label")), f"labels-{step}"
        )
        labels = after.select("node", "label")
        if after.where("label != old").isEmpty():
            return labels
