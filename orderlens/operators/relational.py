"""Reusable relational operators: ranking, zero-filled domains, shares, slices.

Ranking reports keep ties deterministic: after the measure, rows are ordered
by their group key, so the same input always gives the same top-k.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


log = logging.getLogger(__name__)


def select_available(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Select ``cols`` in order, skipping (and logging) any that ``df`` lacks."""
    present = set(df.columns)
    missing = [c for c in cols if c not in present]
    if missing:
        log.warning("columns missing and skipped: %s", missing)
    return df.select(*[F.col(f"`{c}`") for c in cols if c in present])


_COMPARISONS = {
    ">": lambda c, v: c > v,
    "<": lambda c, v: c < v,
    "==": lambda c, v: c == v,
    ">=": lambda c, v: c >= v,
    "<=": lambda c, v: c <= v,
}


def filter_threshold(df: DataFrame, col: str, op: str, value) -> DataFrame:
    """Rows where ``col op value`` holds; a null value never matches."""
    return df.filter(_COMPARISONS[op](F.col(col), F.lit(value)))


def group_metrics(df: DataFrame, keys: Sequence[str], metrics: dict[str, tuple[str, str]]) -> DataFrame:
    """Named count / sum / mean per group, rows with a null key left out.

    ``metrics`` maps an output name to ``(kind, column)`` with kind one of
    ``rows`` (all rows), ``count`` (non-null values), ``sum`` (0 when all
    are null) or ``mean``.
    """
    kinds = {
        "rows": lambda c: F.count(F.lit(1)),
        "count": lambda c: F.count(c),
        "sum": lambda c: F.coalesce(F.sum(c), F.lit(0)),
        "mean": lambda c: F.avg(c),
    }
    aggs = [kinds[kind](F.col(column) if column else None).alias(name) for name, (kind, column) in metrics.items()]
    return drop_missing(df, keys).groupBy(*keys).agg(*aggs)


def rate(df: DataFrame, predicate: Column, known: Column, keys: Sequence[str] = (), name: str = "rate") -> DataFrame:
    """Percent of rows with ``known`` true that satisfy ``predicate``, overall or per group."""
    kept = drop_missing(df, keys).filter(known) if keys else df.filter(known)
    agg = F.try_divide(F.count_if(predicate).cast("double") * 100.0, F.count(F.lit(1)).cast("double")).alias(name)
    return kept.groupBy(*keys).agg(agg)


def arg_max(df: DataFrame, by: str, tie: Sequence[Column]) -> DataFrame:
    """The first row holding the largest ``by`` (ties by ``tie``); no row when empty."""
    return df.orderBy(F.col(by).desc_nulls_last(), *tie).limit(1)


def drop_missing(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows where every named column is present."""
    return df.dropna(how="any", subset=list(cols))


def top_k(
    df: DataFrame,
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``k`` rows by ``order``, numbered 1..k in ``rank_col``.

    Plans as ``TakeOrderedAndProject``: each partition keeps its own best k
    and only those reach the final merge, so no full sort or shuffle of the
    input happens.  The numbering window then runs over at most k rows.
    """
    best = df.orderBy(*order).limit(k)
    ranked = best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select(rank_col, *[c for c in best.columns])


def extremes(
    df: DataFrame,
    measure: str,
    key: str,
    k: int,
    labels: tuple[str, str] = ("fastest", "slowest"),
    list_col: str = "list",
    rank_col: str = "list_rank",
) -> DataFrame:
    """The k smallest and the k largest rows by ``measure``, stacked.

    Ties go to the smaller key in both lists; a row may appear in both.
    """
    low = top_k(df, [F.col(measure).asc(), F.col(key).asc()], k, rank_col)
    high = top_k(df, [F.col(measure).desc(), F.col(key).asc()], k, rank_col)
    return low.select(F.lit(labels[0]).alias(list_col), "*").unionByName(
        high.select(F.lit(labels[1]).alias(list_col), "*")
    )


def literal_table(spark, rows: Iterable[tuple], schema: str) -> DataFrame:
    """A small fixed table built from literals (a closed domain, a parameter list)."""
    return spark.createDataFrame(list(rows), schema)


def complete_domain(
    counts: DataFrame,
    key: str,
    values: Sequence[str],
    count_col: str = "Count",
    order_col: str = "bucket_order",
) -> DataFrame:
    """Reindex ``counts`` to a fixed ordered domain: absent -> 0, unknown dropped."""
    spark = counts.sparkSession
    domain = literal_table(
        spark,
        [(i + 1, v) for i, v in enumerate(values)],
        f"{order_col} int, {key} string",
    )
    joined = domain.join(counts, on=key, how="left")
    return joined.select(
        order_col, key, F.coalesce(F.col(count_col), F.lit(0)).cast("long").alias(count_col)
    )


def share_of_total(df: DataFrame, col: str, out: str, partition: Sequence[str] = ()) -> DataFrame:
    """Each value of ``col`` as a percent of its column total.

    Meant for aggregated results (a handful to a few thousand rows).  The
    total is computed as a one-row aggregate and attached with a join, so no
    unpartitioned window ever funnels rows into one task.
    """
    if partition:
        totals = df.groupBy(*partition).agg(F.sum(col).alias("__total"))
        joined = df.join(totals, on=list(partition), how="left")
    else:
        totals = df.agg(F.sum(col).alias("__total"))
        joined = attach_scalars(df, totals)
    return joined.withColumn(
        out, F.try_divide(F.col(col).cast("double") * 100.0, F.col("__total").cast("double"))
    ).drop("__total")


def attach_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Append the columns of a one-row table (a global aggregate) to every row.

    ``one_row`` must be a global aggregate (``groupBy().agg``), which always
    has exactly one row; it is broadcast, so ``df`` is not shuffled.
    """
    return df.crossJoin(F.broadcast(one_row))


def left_join_spread_nulls(left: DataFrame, right: DataFrame, key: str, spread_by: str) -> DataFrame:
    """``left`` LEFT JOIN ``right`` USING (``key``), with null keys spread out.

    In a shuffled join every null key hashes to the same partition, so a
    table where many rows lack the key would pile them into one task.  Here
    the join key is a struct ``(is_null, value)``: a null key becomes
    ``(true, spread_by)``, which spreads those rows by another column and can
    never equal a right-hand key ``(false, value)``.  Results are exactly
    those of the plain left join; null keys still never match.
    """
    marker = "__join_key"
    left_key = F.when(
        F.col(key).isNull(),
        F.struct(F.lit(True).alias("is_null"), F.col(spread_by).cast("string").alias("value")),
    ).otherwise(F.struct(F.lit(False).alias("is_null"), F.col(key).cast("string").alias("value")))
    right_key = F.struct(F.lit(False).alias("is_null"), F.col(key).cast("string").alias("value"))
    joined = left.withColumn(marker, left_key).join(
        right.filter(F.col(key).isNotNull()).withColumn(marker, right_key).drop(key), on=marker, how="left"
    )
    return joined.drop(marker)


def pivot_summary(
    df: DataFrame,
    rows: Sequence[str],
    column: str,
    values: Sequence,
    measure: Column,
    name: str = "{value}",
) -> DataFrame:
    """Cross-tab of ``measure`` with one output column per listed ``values``.

    The values are given, so Spark does not scan for them, and rows with a
    value outside the list count toward no column.  A cell is null when the
    row group has no rows with that value.
    """
    wide = df.groupBy(*rows).pivot(column, list(values)).agg(measure)
    return wide.select(*rows, *[F.col(f"`{v}`").alias(name.format(value=v)) for v in values])


def lookup_one(
    df: DataFrame,
    dim: DataFrame,
    key: str,
    cols: Sequence[str],
    prefer: Sequence[Column] | None = None,
) -> DataFrame:
    """Attach ``cols`` of ``dim`` by ``key`` without ever multiplying rows of ``df``.

    When ``dim`` repeats a key, the row that sorts first by ``prefer``
    (default: the attached columns themselves, nulls last) is used.  The
    choice is a ``min`` over an ordering struct in a ``groupBy``, so a
    heavily repeated key is combined map-side.
    """
    order = list(prefer) if prefer is not None else [F.col(c) for c in cols]
    fields = []
    for i, c in enumerate(order):
        fields += [c.isNull().alias(f"__n{i}"), c.alias(f"__o{i}")]
    fields += [F.col(c).alias(c) for c in cols]
    one = (
        dim.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.min(F.struct(*fields)).alias("__best"))
        .select(key, *[F.col(f"__best.{c}").alias(c) for c in cols])
    )
    return df.join(one, on=key, how="left")


def slice_rows(df: DataFrame, selections: dict[str, Sequence]) -> DataFrame:
    """Keep rows whose value is in every non-empty selection.

    OR within a column, AND across columns; an empty selection does not
    filter; null never matches.  This is the dashboard slicer.
    """
    cond = F.lit(True)
    for column, allowed in selections.items():
        allowed = list(allowed or [])
        if allowed:
            cond = cond & F.col(column).isin(*allowed) & F.col(column).isNotNull()
    return df.filter(cond)


def one_row_count(df: DataFrame, label: str, label_col: str = "stage", count_col: str = "row_count") -> DataFrame:
    """A one-row table holding ``label`` and the row count of ``df``."""
    return df.groupBy().agg(F.count(F.lit(1)).alias(count_col)).select(
        F.lit(label).alias(label_col), F.col(count_col).cast(T.LongType())
    )


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
