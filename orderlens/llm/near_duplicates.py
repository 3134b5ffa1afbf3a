"""Near duplicates by order MinHash, verified by banded alignment.

A document is a sequence of five-word shingles, each labelled with its
occurrence number so that repeats differ.  A sketch takes the few shingles with
the smallest hashes and keeps them in text order; two texts agree in it with a
probability that follows their edit similarity, not just their common content.
Documents that agree in one of several sketches are candidates.

Within such a bucket every document is compared with the most central one,
the document that shares most sketches with others, and all are compared in small
buckets.  So a group of copies costs comparisons in proportion to its size.
Texts that only share a template or a long passage fill large buckets as well, and
need not resemble the central one.  Where the first comparisons leave a large
bucket in several classes, an exact join on rare shingles finds the
pairs between them that can still be similar.  Comparison aligns the two shingle sequences within the band that a similar pair
cannot leave.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.components import connected_components
from orderlens.llm.words import PRIME, Words, blocks, mix, utf8
from orderlens.llm.work import WorkTables, same

SHINGLE = 5
SIMILARITY = 0.8
SKETCHES = 16
MINIMA = 3
#: In buckets of up to so many texts, all pairs are compared at once.
SMALL_BUCKET = 6


def labelled_shingles(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the texts' shingles in order, repeats made distinct, and where each text's begin.

    A text of one to four words is one shingle.
    """
    h = words.hashes()[0]
    n_words = np.diff(words.first)
    counts = np.where(n_words >= SHINGLE, n_words - SHINGLE + 1, np.minimum(n_words, 1))
    first = np.append(0, np.cumsum(counts))
    text = np.repeat(np.arange(len(counts)), counts)
    at = np.arange(first[-1]) - first[text] + words.first[text]
    g = np.zeros(len(at), np.uint64)
    for k in range(SHINGLE):
        inside = at + k < words.first[text + 1]
        g = mix(g * PRIME + np.where(inside, h[np.minimum(at + k, max(len(h) - 1, 0))], np.uint64(0)))
    own = mix(g + mix(text.astype(np.uint64)))
    order = np.argsort(own, kind="stable")
    runs = own[order]
    place = np.arange(len(runs))
    begin = np.maximum.accumulate(np.where(np.append(True, runs[1:] != runs[:-1])[: len(runs)], place, 0)) if len(runs) else place
    occurrence = np.zeros(len(runs), np.uint64)
    occurrence[order] = (place - begin).astype(np.uint64)
    return mix(g + occurrence * np.uint64(0x9E3779B97F4A7C15)), first


def order_sketches(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each text ``SKETCHES`` hashes of its ``MINIMA`` smallest shingles in text order; texts must have shingles."""
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    out = np.empty((len(first) - 1, SKETCHES), np.uint64)
    none = np.uint64(0xFFFFFFFFFFFFFFFF)
    for r in range(SKETCHES):
        x = mix(shingles ^ mix(np.array([r + 1], np.uint64)))
        places, values = [], []
        for _ in range(MINIMA):
            low = np.minimum.reduceat(x, first[:-1])
            at = np.flatnonzero(x == low[text])
            at = at[np.append(True, text[at[1:]] != text[at[:-1]])]
            places.append(np.where(low == none, np.iinfo(np.int64).max, at))
            values.append(low)
            x[at] = none
        order = np.argsort(np.array(places), axis=0, kind="stable")
        ordered = np.take_along_axis(np.array(values), order, axis=0)
        h = np.full(len(first) - 1, r, np.uint64)
        for v in ordered:
            h = mix(h * PRIME + v)
        out[:, r] = h
    return out


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Shingles that align in order, as a share of all shingles of both texts.

    Alignment keeps to the band around the diagonal that a pair with a similarity of
    ``least`` cannot leave; below ``least`` the result is a lower bound.
    """
    if min(len(a), len(b)) < least * max(len(a), len(b)):
        return 0.0
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    order = np.argsort(i)
    i, j = i[order], j[order]
    band = int((1 - least) / (1 + least) * (len(a) + len(b))) + 1
    j = j[np.abs(i - j) <= band]
    if len(j) < least / (1 + least) * (len(a) + len(b)) - 1e-9:
        return len(j) / (len(a) + len(b) - len(j))
    if (np.diff(j) > 0).all():
        common = len(j)
    else:
        tails: list[int] = []  # longest increasing run of matches
        for p in j.tolist():
            k = bisect_left(tails, p)
            tails[k : k + 1] = [p]
        common = len(tails)
    return common / (len(a) + len(b) - common)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n = batch.num_rows
        print_a, print_b = np.zeros(n, np.int64), np.zeros(n, np.int64)
        keys: list = [None] * n
        for i, _, data, offsets in blocks(*utf8(batch.column(2))):
            words = Words(data, offsets)
            shingles, first = labelled_shingles(words)
            full = np.flatnonzero(np.diff(first))
            if not len(full):
                continue
            begins = np.append(first[full], first[-1])
            at = np.arange(len(shingles)) - np.repeat(begins[:-1], np.diff(begins))
            # equal shingle sequences have equal prints
            for out, salt in ((print_a, 1), (print_b, 2)):
                out[i + full] = np.add.reduceat(mix(shingles + mix(at.astype(np.uint64) + np.uint64(salt << 40))), begins[:-1]).view(np.int64)
            for t, k in zip(full, order_sketches(shingles, begins).view(np.int64)):
                keys[i + t] = k
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(print_a), pa.array(print_b), pa.array(keys, pa.list_(pa.int64()))], ["id", "key", "print_a", "print_b", "sketches"]
        )


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sides = []
        for c in (2, 3):
            parts = []
            for _, _, data, offsets in blocks(*utf8(batch.column(c))):
                shingles, first = labelled_shingles(Words(data, offsets))
                parts += np.split(shingles, first[1:-1])
            sides.append(parts)
        good = pa.array([aligned_similarity(a, b) >= SIMILARITY for a, b in zip(*sides)], pa.bool_())
        yield pa.RecordBatch.from_arrays([batch.column(0).filter(good), batch.column(1).filter(good)], ["a", "b"])


def _shingle_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = batch.column(0).to_numpy()
        for i, j, data, offsets in blocks(*utf8(batch.column(1))):
            shingles, first = labelled_shingles(Words(data, offsets))
            sizes = np.diff(first)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(rows[i:j], sizes)), pa.array(np.repeat(sizes, sizes)), pa.array(shingles.view(np.int64))], ["row", "size", "shingle"]
            )


def _candidates(sketched: DataFrame, work: WorkTables) -> tuple[DataFrame, DataFrame]:
    """Pairs of texts to compare first, from the buckets of equal sketches, and the members of large buckets."""
    member = sketched.select("row", F.explode("sketches").alias("bucket"))
    shared = work.save(member.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1"), "buckets")
    member = work.save(member.join(shared.hint("merge"), "bucket"), "members")
    central = work.save(member.groupBy("row").agg(F.sum("n").alias("weight")), "weights")
    member = work.save(member.join(central.hint("merge"), "row"), "weighted")
    leaders = work.save(member.groupBy("bucket").agg(F.max(F.struct("weight", "row")).alias("top")).select("bucket", F.col("top.row").alias("leader")), "leaders")
    star = member.join(leaders.hint("merge"), "bucket").where("row != leader").select(F.least("row", "leader").alias("a"), F.greatest("row", "leader").alias("b"))
    few = member.where(F.col("n").between(3, SMALL_BUCKET)).groupBy("bucket").agg(F.sort_array(F.collect_list("row")).alias("rows"))
    rest = few.select("rows", F.posexplode("rows").alias("i", "a")).select("a", F.explode(F.expr("slice(rows, i + 2, size(rows))")).alias("b"))
    return work.save(star.unionByName(rest).distinct(), "candidates"), member.where(F.col("n") > SMALL_BUCKET).select("bucket", "row")


def _unsettled(large: DataFrame, labels: DataFrame, work: WorkTables) -> DataFrame:
    """``row, class`` of the texts in large buckets that hold more than one class."""
    member = work.save(
        large.join(labels.hint("merge"), F.col("row") == F.col("node"), "left").select("bucket", "row", F.coalesce("label", "row").alias("class")), "large-buckets"
    )
    mixed = member.groupBy("bucket").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low < high").select("bucket")
    return work.save(member.join(mixed.hint("merge"), "bucket").select("row", "class").distinct(), "unsettled")


def _pairs_between_classes(unsettled: DataFrame, texts: DataFrame, work: WorkTables) -> DataFrame:
    """All pairs of texts in different classes that may be similar, by their rarest shingles.

    With the shingles of every text in one order, rarest first, let a similar pair's first common
    one be at ``at`` in each.  What follows must hold all the others they share, which
    bounds ``at`` for each text alone and again for the pair.
    """
    shingles = work.save(texts.join(unsettled.hint("merge"), "row", "left_semi").select("row", "text").mapInArrow(_shingle_rows, "row long, size long, shingle long"), "shingles")
    common = shingles.groupBy("shingle").agg(F.count("*").alias("texts")).where("texts > 1")
    size = F.col("size")
    first = size - F.ceil(size * SIMILARITY - 1e-9) + 1
    # shingles of one text only come first and match nothing
    ordered = shingles.join(common.hint("merge"), "shingle").groupBy("row", "size").agg(F.sort_array(F.collect_list(F.struct("texts", "shingle"))).alias("s"))
    ordered = ordered.withColumn("alone", size - F.size("s")).withColumn("s", F.slice("s", F.lit(1), F.greatest(F.lit(0), first - F.col("alone")).cast("int")))
    rare = ordered.select("row", "size", "alone", F.posexplode("s.shingle").alias("i", "shingle")).withColumn("at", F.col("alone") + F.col("i"))
    rare = work.save(rare.join(unsettled.hint("merge"), "row").select("shingle", "row", "size", "at", "class"), "rare-shingles")

    # texts of a shingle's largest class need no comparison with each other
    by_class = rare.groupBy("shingle", "class").agg(F.count("*").alias("n")).groupBy("shingle")
    main = by_class.agg(F.max(F.struct("n", "class"))["class"].alias("main"), F.count("*").alias("classes")).where("classes > 1").select("shingle", "main")
    rare = work.save(rare.join(main.hint("merge"), "shingle"), "shared-shingles")
    x, y = rare.where("class != main").alias("x"), rare.hint("merge").alias("y")
    least = (F.col("x.size") + F.col("y.size")) * (SIMILARITY / (1 + SIMILARITY)) - 1e-6
    may = (F.col("x.class") != F.col("y.class")) & (F.least(F.col("x.size") - F.col("x.at"), F.col("y.size") - F.col("y.at")) >= least)
    may &= F.least("x.size", "y.size") >= F.greatest("x.size", "y.size") * SIMILARITY - 1e-6
    pairs = x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & may)
    return work.save(pairs.select(F.least("x.row", "y.row").alias("a"), F.greatest("x.row", "y.row").alias("b")).distinct(), "pairs-between-classes")


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs`` with its class of near duplicates.

    Returns the id, ``class_id`` (the smallest id of the class), ``class_size``,
    ``n_links`` (similar texts it was linked with) and ``kept``, true for one row of
    each class, that with the largest id.  Texts are linked from a similarity of
    0.8 on and classes are the connected texts.  Texts without a word, null ones
    included, form no class: each stays.  Rows may repeat ids or whole rows.
    """
    work = WorkTables(docs.sparkSession, "near-duplicates")
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("key"), F.col(text_col).alias("text"))
    schema = f"id {texts.schema['id'].dataType.simpleString()}, key long, print_a long, print_b long, sketches array<long>"
    rows = work.save(texts.mapInArrow(_sketch, schema).withColumn("row", F.monotonically_increasing_id()), "sketched")

    # equal texts share one representative
    distinct = work.save(
        rows.where("sketches is not null").groupBy("print_a", "print_b").agg(F.min(F.struct("row", "id", "key")).alias("r"), F.first("sketches").alias("sketches")).select("r.*", "print_a", "print_b", "sketches"),
        "distinct",
    )
    pairs, large = _candidates(distinct, work)
    asked = work.save(
        pairs.select(F.explode(F.array("a", "b")).alias("row")).distinct().join(distinct.select("row", "id", "key").hint("merge"), "row"), "asked"
    )
    wanted = asked.select("row", F.col("id").alias("of"), F.col("key").alias("of_key"))
    found = work.save(
        texts.join(wanted.hint("merge"), (F.col("key") == F.col("of_key")) & same(F.col("id"), F.col("of"))).select("row", "text").dropDuplicates(["row"]), "texts"
    )
    side = lambda c: found.select(F.col("row").alias(c), F.col("text").alias(f"text_{c}")).hint("merge")
    similar = lambda pairs: pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "text_a", "text_b").mapInArrow(_verify, "a long, b long")
    links = work.save(similar(pairs), "links")
    labels = connected_components(links, work)
    unsettled = _unsettled(large, labels, work)
    if not unsettled.isEmpty():
        more = work.save(similar(_pairs_between_classes(unsettled, found, work)), "links-between-classes")
        if not more.isEmpty():
            links = links.unionByName(more).distinct()
            labels = connected_components(links, WorkTables(docs.sparkSession, "near-duplicates"))
    degree = links.select(F.explode(F.array("a", "b")).alias("linked")).groupBy("linked").agg(F.count("*").alias("n_links"))

    labelled = distinct.join(labels, F.col("row") == F.col("node"), "left").join(degree, F.col("row") == F.col("linked"), "left")
    labelled = labelled.select("print_a", "print_b", F.coalesce("label", "row").alias("class"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
    in_class = work.save(
        rows.select("row", "id", F.when(F.col("sketches").isNotNull(), F.col("print_a")).alias("print_a"), "print_b")
        .join(labelled, ["print_a", "print_b"], "left")
        .select("row", "id", F.coalesce("class", -1 - F.col("row")).alias("class"), F.coalesce("n_links", F.lit(0)).alias("n_links")),
        "classes",
    )
    classes = work.save(
        in_class.groupBy("class").agg(F.min("id").alias("class_id"), F.count("*").alias("class_size"), F.max(F.struct("id", "row"))["row"].alias("stays")), "class-sizes"
    )
    return in_class.join(classes, "class").select(F.col("id").alias(id_col), "class_id", "class_size", "n_links", (F.col("row") == F.col("stays")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, one of each class of near duplicates.

    Ids must be unique, or rows that share the id of a kept row stay with it.
    """
    kept = near_duplicate_classes(docs, id_col, text_col).where("kept").select(F.col(id_col).alias("__id")).distinct()
    return docs.join(kept, same(F.col(id_col), F.col("__id")), "left_semi")
