"""Benchmark decontamination as a prefix-filtered set join.

A benchmark item contaminates a document when a window of the item's words
occurs in it.  A window can only occur where its rarest word occurs, so that
one word is the window's necessary prefix under an order by corpus frequency.
Documents are joined with these few rare words instead of with all words of the
benchmark; each meeting fixes where the window would lie, the bounds of the
document are applied, and the words there are compared exactly.

All steps are DataFrame operations.  The words of the documents are never
shuffled: benchmark words are broadcast in blocks of a bounded size.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.work import WorkTables, in_broadcast_blocks, same

#: What separates words: ASCII other than letters and digits.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WINDOW = 10
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _split(text: Column) -> Column:
    """Words of a text in their own case; the first and last entry may be empty."""
    return F.split(F.coalesce(text, F.lit("")), SEPARATORS)


def _n_words(words: Column) -> Column:
    edge = lambda i: (F.element_at(words, i) == "").cast("long")
    return F.greatest(F.lit(0), F.size(words) - edge(1) - edge(-1)).cast("long")


def _windows(items: DataFrame, item_col: str, text_col: str, width: int) -> DataFrame:
    """Distinct (item, window); an item shorter than a window is one window."""
    words = F.filter(F.split(F.translate(F.coalesce(F.col(text_col), F.lit("")), UPPER, LOWER), SEPARATORS), lambda w: w != "")
    cut = items.select(F.coalesce(F.col(item_col).cast("string"), F.lit("")).alias("item"), words.alias("w")).where(F.size("w") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("w") - width + 1))
    return (
        cut.select("item", "w", F.explode(starts).alias("s"))
        .select("item", F.slice("w", F.col("s"), F.lit(width)).alias("words"))
        .select("item", "words", F.array_join("words", " ").alias("window"))
        .distinct()
    )


def benchmark_hits(docs: DataFrame, items: DataFrame, work: WorkTables, id_col: str, text_col: str, item_col: str, item_text_col: str, width: int) -> tuple[DataFrame, DataFrame]:
    """Occurrences (id, key, start, len, window) of item windows, and the (item, window) table."""
    windows = work.save(_windows(items, item_col, item_text_col, width), "windows")
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("key"), _split(F.col(text_col)).alias("words"))

    # rarity: how often each benchmark word occurs in the whole corpus
    vocabulary = work.save(windows.select(F.explode("words").alias("w")).select(F.lower("w").alias("token")).distinct(), "vocabulary")
    spoken = texts.select(F.explode("words").alias("w")).select(F.lower("w").alias("token"))
    counted = [spoken.join(block, "token").groupBy("token").agg(F.count("*").alias("n")) for block in in_broadcast_blocks(vocabulary, "token")]
    rarity = work.save(reduce(DataFrame.unionByName, counted), "rarity")

    # necessary prefix: the rarest word of each window; a window with a word that never occurs cannot occur
    placed = windows.select("window", "words").distinct().select("window", F.size("words").alias("len"), F.posexplode("words").alias("offset", "w"))
    prefixes = work.save(
        placed.withColumn("token", F.lower("w"))
        .join(rarity, "token", "left")
        .groupBy("window", "len")
        .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "token", "offset")).alias("rarest"))
        .where("rarest.n > 0")
        .select("window", "len", "rarest.token", "rarest.offset"),
        "prefixes",
    )
    rare = prefixes.groupBy("token").agg(F.collect_list(F.struct("window", "len", "offset")).alias("uses"))
    rare = work.save(rare, "rare-words")

    # a meeting fixes the window's place; bounds first, then the exact words
    found = []
    for block in in_broadcast_blocks(rare.withColumn("size", F.col("uses").cast("string")), "size"):
        met = (
            texts.select("id", "key", "words", F.posexplode("words").alias("at", "w"))
            .withColumn("token", F.lower("w"))
            .join(block.drop("size"), "token")
            .select("id", "key", "words", "at", F.explode("uses").alias("u"))
            .select("id", "key", "words", (F.col("at") - F.col("u.offset") + 1).alias("start"), "u.len", "u.window")
            .where((F.col("start") >= 1) & (F.col("start") + F.col("len") - 1 <= F.size("words")))
        )
        there = F.translate(F.array_join(F.slice("words", F.col("start"), F.col("len")), " "), UPPER, LOWER)
        found.append(met.where(there == F.col("window")).select("id", "key", "start", "len", "window"))
    return work.save(reduce(DataFrame.unionByName, found), "hits"), windows


def benchmark_overlap(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    width: int = WINDOW,
) -> DataFrame:
    """One row per document: words, words inside item windows, and the items found.

    Returns the id, ``n_words, n_hit, n_items, items_sha256`` (of the sorted item
    ids, comma-joined) and ``contaminated``.  Null and empty texts have no words
    and never match; a null item id reads as an empty one.  Repeated items count
    once.  Rows that repeat id and text get the same answer each.
    """
    work = WorkTables(docs.sparkSession, "decontamination")
    hits, windows = benchmark_hits(docs, items, work, id_col, text_col, item_col, item_text_col, width)
    covered = (
        hits.select("id", "key", F.explode(F.sequence(F.col("start"), F.col("start") + F.col("len") - 1)).alias("at"))
        .distinct()
        .groupBy("id", "key")
        .agg(F.count("*").alias("n_hit"))
    )
    named = (
        hits.select("id", "key", "window")
        .distinct()
        .join(windows.select("window", "item"), "window")
        .groupBy("id", "key")
        .agg(F.sort_array(F.collect_set("item")).alias("items"))
    )
    joined = lambda a, b: same(F.col(f"{a}.id"), F.col(f"{b}.id")) & (F.col(f"{a}.key") == F.col(f"{b}.key"))
    found = covered.alias("c").join(named.alias("i"), joined("c", "i")).select("c.id", "c.key", "n_hit", "items")
    sizes = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("key"), _split(F.col(text_col)).alias("w")).select("id", "key", _n_words(F.col("w")).alias("n_words"))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    items_found = F.coalesce("items", F.array().cast("array<string>"))
    return sizes.alias("d").join(found.alias("f"), joined("d", "f"), "left").select(
        F.col("d.id").alias(id_col),
        "n_words",
        n_hit.alias("n_hit"),
        F.size(items_found).cast("long").alias("n_items"),
        F.sha2(F.array_join(items_found, ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text", width: int = WINDOW) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark window."""
    work = WorkTables(docs.sparkSession, "decontamination")
    hits, _ = benchmark_hits(docs, items, work, id_col, text_col, item_col, item_text_col, width)
    bad = hits.select(F.col("id").alias("__id"), F.col("key").alias("__key")).distinct()
    return docs.join(bad, same(F.col(id_col), F.col("__id")) & (F.xxhash64(text_col) == F.col("__key")), "left_anti")
