"""Mixing sources to target weights along a time-varying curriculum.

Each source has a weight that changes linearly over training time, from 0 to 1.
The integral of the weight sets how many words of the source the mix takes; its
running integral says how many of them are due at any time.  Inverting that
running demand gives every document its training position, and the result is
range-sorted by it.

Everything is DataFrame operations.  Cumulative sizes come from two levels:
totals of many slices per source, then a running sum inside each slice, so a
source that holds most rows is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from orderlens.llm.work import WorkTables, same

WORD = r"[^\x20\x09-\x0D]+"
#: Mean weights that sources get in turn, by code point of their names.
WEIGHTS = (1.0, 2.0, 3.0)
#: Change of a weight from its mean to the end of training, as a share of the mean.
TILTS = (-0.5, 0.0, 0.5)
#: A document is used at most so many times.
MAX_EPOCHS = 3
ROWS_PER_SLICE = 50_000
MIN_SLICES = 64


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def default_schedule(sources: DataFrame) -> DataFrame:
    """Mean weights 1, 2, 3 in turn, by name with null last; early, steady and late sources in turn."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    pick = lambda values, i: F.element_at(F.array(*map(F.lit, values)), (i % len(values) + 1).cast("int"))
    mean, tilt = pick(WEIGHTS, rank), pick(TILTS, F.floor(rank / len(WEIGHTS)))
    return sources.select("source", mean.alias("mean"), tilt.alias("tilt")).select(
        "source", (F.col("mean") * (1 - F.col("tilt"))).alias("start_weight"), (F.col("mean") * (1 + F.col("tilt"))).alias("end_weight")
    )


def source_targets(totals: DataFrame, schedule: DataFrame, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Words to take per source: shares of all words by integrated weight, none above ``max_epochs`` times the source.

    What a capped source cannot give is shared again by weight.  Sources are
    taken by the ratio of cap to weight; the first one that its share does not
    fill fixes the words per unit of weight for itself and all that follow.
    """
    t = totals.alias("t").join(schedule.alias("s"), same(F.col("t.source"), F.col("s.source")), "left").select(
        "t.source",
        "source_size",
        (F.coalesce((F.col("start_weight") + F.col("end_weight")) / 2, F.lit(0.0))).alias("weight"),
        F.coalesce((F.col("end_weight") - F.col("start_weight")) / (F.col("end_weight") + F.col("start_weight")), F.lit(0.0)).alias("tilt"),
        (F.col("source_size") * max_epochs).cast("double").alias("cap"),
    )
    every = Window.partitionBy()
    order = Window.orderBy(F.col("fill").asc_nulls_last(), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    t = t.withColumn("fill", F.when(F.col("weight") > 0, F.col("cap") / F.col("weight")))
    rest = F.sum("source_size").over(every) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    weights = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    t = t.withColumn("rate", F.when(weights > 0, rest / weights))
    # of sources with equal fill the first one has the largest rate; the others' count it as capped
    rate = -F.min(F.when(F.col("fill") > F.col("rate"), F.struct("fill", (-F.col("rate")).alias("less")))).over(every)["less"]
    share = F.coalesce(F.least(F.col("cap"), rate * F.col("weight")), F.when(F.col("weight") > 0, F.col("cap")).otherwise(F.lit(0.0)))
    return t.select("source", "source_size", "tilt", share.alias("target"))


def _due_at(share: Column, tilt: Column) -> Column:
    """Training time at which a source has given ``share`` of its words, its weight being ``1 + tilt * (2t - 1)``."""
    flat = F.abs(tilt) < 1e-9
    b = 1 - tilt
    t = (F.sqrt(b * b + 4 * tilt * share) - b) / (2 * F.when(flat, F.lit(1.0)).otherwise(tilt))
    return F.when(flat, share).otherwise(F.least(F.lit(1.0), F.greatest(F.lit(0.0), t)))


def mix_sources(
    docs: DataFrame,
    schedule: DataFrame | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    max_epochs: int = MAX_EPOCHS,
) -> DataFrame:
    """One row per document: how much of it the mix takes and when, in training order.

    ``schedule`` has ``source, start_weight, end_weight``; without it the default
    weights hold.  A source absent from it is not used.  Returns the id,
    ``source, size, source_size, target, taken`` and ``positions`` (the training
    times of each use; empty for unused documents).  The last use of a source's
    last document may be cut, so that each source gives exactly its rounded target.
    Documents of a source are taken in an order fixed by a hash of their id, so a
    rerun gives the same mix.

    Null texts and texts of white space have size 0 and are not used; a null
    source is a source of its own.  Rows that share an id are separate documents.
    """
    work = WorkTables(docs.sparkSession, "mix")
    sized = work.save(
        docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size")).withColumn(
            "h", F.xxhash64("id", "size")
        ),
        "sizes",
    )
    slices = max(MIN_SLICES, sized.count() // ROWS_PER_SLICE)
    sized = sized.withColumn("slice", F.pmod("h", F.lit(slices)))
    by_slice = work.save(sized.groupBy("source", "slice").agg(F.sum("size").alias("slice_size")), "slices")
    totals = by_slice.groupBy("source").agg(F.sum("slice_size").alias("source_size"))
    targets = source_targets(totals, schedule if schedule is not None else default_schedule(totals.select("source")), max_epochs)
    starts = by_slice.withColumn(
        "slice_start",
        F.coalesce(F.sum("slice_size").over(Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    )
    plan = work.save(
        starts.alias("b")
        .join(targets.alias("t"), same(F.col("b.source"), F.col("t.source")))
        .select(F.col("b.source").alias("of"), F.col("slice").alias("in_slice"), "slice_start", "source_size", "target", "tilt"),
        "plan",
    )
    inside = Window.partitionBy("source", "slice").orderBy("h", "id", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = (
        sized.withColumn("upto", F.sum("size").over(inside))
        .join(plan, same(F.col("source"), F.col("of")) & (F.col("slice") == F.col("in_slice")))
        .withColumn("start", F.col("slice_start") + F.col("upto") - F.col("size"))
        .withColumn("due", F.round("target").cast("long"))
    )
    # the source's words are read over and over until `due` are taken
    epochs = F.when(F.col("source_size") > 0, F.expr("due div source_size")).otherwise(F.lit(0))
    last = F.greatest(F.lit(0), F.least(F.col("size"), F.col("due") - epochs * F.col("source_size") - F.col("start")))
    uses = F.when(F.col("size") == 0, F.lit(0)).otherwise(epochs + (last > 0).cast("int"))
    share = lambda k: (k * F.col("source_size") + F.col("start")) / F.greatest(F.col("due"), F.lit(1))
    positions = F.transform(
        F.when(F.col("uses") > 0, F.sequence(F.lit(0), (F.col("uses") - 1).cast("int"))).otherwise(F.array().cast("array<int>")),
        lambda k: _due_at(share(k), F.col("tilt")),
    )
    return (
        placed.withColumn("taken", epochs * F.col("size") + last)
        .withColumn("uses", uses)
        .select(F.col("id").alias(id_col), "source", "size", "source_size", "target", F.col("taken").cast("long").alias("taken"), positions.alias("positions"))
        .orderBy(F.try_element_at("positions", F.lit(1)).asc_nulls_last(), F.col(id_col))
    )


def training_order(docs: DataFrame, schedule: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mixed corpus: a row of ``docs`` for each use of it, range-sorted by ``position``.

    ``use`` numbers the uses of a document from 0 and ``use_words`` says how many
    of its leading words that use takes (all but for a source's last one).  Columns of ``docs``
    with one of these names, in any case, stay under that name with ``doc_`` in front.
    """
    mix = mix_sources(docs, schedule, id_col, text_col, source_col).where("taken > 0")
    uses = mix.select(
        F.col(id_col).alias("__id"), F.col("source").alias("__source"), F.col("size").alias("__size"), "taken", F.posexplode("positions").alias("use", "position")
    ).withColumn("use_words", F.least(F.col("__size"), F.col("taken") - F.col("use") * F.col("__size"))).dropDuplicates(["__id", "__source", "__size", "use"])
    here = docs.withColumn("__words", word_count(F.col(text_col)))
    kept = {c: f"doc_{c}" if c.lower() in ("use", "position", "use_words") else c for c in docs.columns}
    joined = here.withColumnsRenamed(kept).join(
        uses, same(F.col(id_col), F.col("__id")) & same(F.col(source_col), F.col("__source")) & (F.col("__words") == F.col("__size"))
    )
    return joined.select(*kept.values(), "use", "use_words", "position").orderBy("position", id_col)
