"""Exact and approximate percentiles that scale.

``exact_percentiles`` gives numpy-style linearly interpolated quantiles
(position ``(n-1)*q`` in the sorted values) without ever holding a whole
column or group in one task:

1. values are reduced to a histogram of distinct values (map-side combined);
2. the distinct values are written down in slices of about equal numbers, so neither
   a huge group nor an extreme value fills one task, and each slice is ranked by itself;
3. totals (one row per slice and group) give each slice its starting rank;
4. the rows holding the wanted ranks are picked out with a ``groupBy``.

``approx_percentiles`` is Spark's ``percentile_approx`` (Greenwald-Khanna
sketches merged across tasks) for inputs where even the distinct values
are too many.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.operators.ranges import range_slices
from orderlens.operators.relational import attach_scalars


def quantile_name(q: float) -> str:
    """Result column name of quantile ``q``: 0.5 -> 'q0_5'."""
    return f"q{str(q).replace('.', '_')}"


def exact_percentiles(
    df: DataFrame,
    value_col: str,
    qs: Sequence[float],
    group_cols: Sequence[str] = (),
    slices: int | None = None,
) -> DataFrame:
    """Exact interpolated percentiles of ``value_col`` per group.

    Returns one row per group with a non-null value: the group columns,
    ``n`` (non-null values) and one double column per quantile, named
    ``q0_5`` for 0.5 and so on.  Nulls are ignored.
    """
    g = list(group_cols)
    v = F.col(value_col).cast("double")
    hist = (
        df.select(*g, v.alias("v"))
        .filter(F.col("v").isNotNull())
        .groupBy(*g, "v")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )
    ranged = range_slices(hist, [*g, "v"], "pid", slices)
    slice_window = Window.partitionBy("pid", *g).orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.withColumn("local_end", F.sum("cnt").over(slice_window))

    slice_totals = ranged.groupBy("pid", *g).agg(F.sum("cnt").alias("slice_n"))
    before = Window.partitionBy(*g).orderBy("pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slice_totals.withColumn("offset", F.coalesce(F.sum("slice_n").over(before), F.lit(0)))
    sizes = slice_totals.groupBy(*g).agg(F.sum("slice_n").alias("n"))

    ranks = local.join(offsets.select("pid", *g, "offset"), on=["pid", *g])
    ranks = ranks.join(sizes, on=g) if g else attach_scalars(ranks, sizes)
    end = F.col("offset") + F.col("local_end")
    start = end - F.col("cnt")

    aggs = [F.max("n").alias("n")]
    finals = []
    for q in qs:
        pos = (F.col("n") - 1).cast("double") * F.lit(float(q))
        lo, hi = F.floor(pos), F.ceil(pos)
        name = quantile_name(q)
        aggs.append(F.max(F.when((start <= lo) & (lo < end), F.col("v"))).alias(f"{name}_lo"))
        aggs.append(F.max(F.when((start <= hi) & (hi < end), F.col("v"))).alias(f"{name}_hi"))
        frac = pos - F.floor(pos)
        finals.append(
            (F.col(f"{name}_lo") + (F.col(f"{name}_hi") - F.col(f"{name}_lo")) * frac).alias(name)
        )
    picked = ranks.groupBy(*g).agg(*aggs)
    return picked.select(*g, F.col("n").cast("long"), *finals)


def approx_percentiles(
    df: DataFrame,
    value_col: str,
    qs: Sequence[float],
    group_cols: Sequence[str] = (),
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate percentiles (rank error about 1/accuracy) per group.

    Each returned value is a value of the column.  Columns are named as in
    :func:`exact_percentiles`, with ``n`` the exact non-null count.
    """
    g = list(group_cols)
    v = F.col(value_col).cast("double")
    kept = df.filter(F.col(value_col).isNotNull())
    sketch = F.percentile_approx(v, [float(q) for q in qs], accuracy)
    agg = kept.groupBy(*g).agg(F.count(F.lit(1)).alias("n"), sketch.alias("__p"))
    return agg.select(*g, "n", *[F.col("__p")[i].alias(quantile_name(q)) for i, q in enumerate(qs)])
