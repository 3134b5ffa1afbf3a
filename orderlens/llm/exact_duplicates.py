"""Exact duplicates by distributed most-significant-digit radix partitioning.

Documents are split into groups by their leading bytes, the groups of more
than one document by the bytes that follow, and so on until each group has one
document or its texts have ended.  Texts that end in the same group are equal
byte for byte; no digest decides that.

A digit is a run of bytes that grows from level to level, so the number of
levels is logarithmic in the longest repeated text.  Groups are counted with
partial aggregation, a group's rows are never gathered in one task, and only
rows of groups that are still open move on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.work import WorkTables, same

FIRST_DIGIT = 64
GROWTH = 8


def equal_text_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs`` with the group of equal texts it belongs to.

    Returns the id column, ``keep_id`` (largest id of the group), ``group_size``,
    ``kept`` and ``text_sha256``.  A null text counts as empty.  Null ids come
    last when choosing the row that stays; of rows that repeat the largest id,
    one stays.  An empty table gives an empty result; other columns are ignored.
    """
    work = WorkTables(docs.sparkSession, "equal-texts")
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("id"), F.sha2(text, 256).alias("sha"), F.lit(0).cast("long").alias("grp"), text.cast("binary").alias("rest")
    )
    level, width, levels = 0, FIRST_DIGIT, []
    while True:
        digits = rows.withColumn("digit", F.substring("rest", 1, width))
        groups = work.save(
            digits.groupBy("grp", "digit")
            .agg(F.count("*").alias("n"), F.max("id").alias("keep"))
            .where("n > 1")
            .withColumn("next", F.monotonically_increasing_id()),
            f"groups-{level}",
        )
        ended = F.col("n").isNull() | (F.length("digit") < width)
        split = work.save(
            digits.join(groups.hint("merge"), ["grp", "digit"], "left").select(
                F.lit(level).alias("level"),
                F.monotonically_increasing_id().alias("row"),
                "id",
                "sha",
                F.col("next").alias("grp"),
                F.when(F.col("n").isNull(), F.col("id")).otherwise(F.col("keep")).alias("keep"),
                F.coalesce("n", F.lit(1)).alias("n"),
                F.when(~ended, F.expr(f"substring(rest, {width + 1})")).alias("rest"),
            ),
            f"rows-{level}",
        )
        levels.append(split.where("rest is null").drop("rest"))
        rows = split.where("rest is not null").select("id", "sha", "grp", "rest")
        if rows.isEmpty():
            break
        level, width = level + 1, width * GROWTH

    done = levels[0]
    for part in levels[1:]:
        done = done.unionByName(part)
    # of rows that repeat the kept id, the first written one stays
    stays = (
        done.where((F.col("n") > 1) & same(F.col("id"), F.col("keep")))
        .groupBy("level", "grp")
        .agg(F.min("row").alias("row"))
        .select("level", "row", F.lit(True).alias("stays"))
    )
    return done.join(stays, ["level", "row"], "left").select(
        F.col("id").alias(id_col),
        F.col("keep").alias("keep_id"),
        F.col("n").alias("group_size"),
        ((F.col("n") == 1) | F.col("stays").isNotNull()).alias("kept"),
        F.col("sha").alias("text_sha256"),
    )


def drop_equal_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, one per distinct text, with all their columns."""
    kept = equal_text_groups(docs, id_col, text_col).where("kept").select(F.col(id_col).alias("__id"), F.col("text_sha256").alias("__kept"))
    hashed = docs.withColumn("__sha", F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256))
    return (
        hashed.join(kept, same(F.col(id_col), F.col("__id")) & (F.col("__sha") == F.col("__kept")))
        .dropDuplicates([id_col, "__sha"])
        .select(*docs.columns)
    )
