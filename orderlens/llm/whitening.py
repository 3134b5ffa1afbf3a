"""Whitening of embeddings along their strongest components.

The leading eigenvectors of the covariance come from Chebyshev-filtered subspace
iteration.  The covariance is never formed: a pass over the vectors multiplies it
with a block of columns, as centred X transposed times centred X times the block, and
Spark adds up what the partitions give.  A Chebyshev polynomial of the covariance, whose
recurrence takes one pass a degree, keeps the unwanted part of the spectrum small
while the wanted part grows.  A QR factorisation and a Rayleigh-Ritz step then give the
components, until their residuals certify them.

Entries are rounded to whole numbers first, so means and deviations are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.work import WorkTables

#: An entry c counts as floor(SCALE * c) + SHIFT.
SCALE, SHIFT = 1024, 100_000
#: Columns that are iterated for each wanted component, and the polynomial's degree.
OVERSAMPLING, DEGREE = 4, 8
#: Most filter steps, and the angle to the true component that certifies one.
MOST_STEPS, ANGLE = 40, 1e-11
LONG_MAX = (1 << 63) - 1


def _matrix(batch: pa.RecordBatch, column: str, dims: int) -> np.ndarray:
    return batch.column(column).flatten().to_numpy().reshape(-1, dims)


@dataclass(frozen=True)
class Centre:
    """Column means, whole part and rest apart, so that centring loses nothing."""

    whole: np.ndarray
    rest: np.ndarray

    def __call__(self, x: np.ndarray) -> np.ndarray:
        return (x - self.whole) - self.rest


class CentredRows:
    """Vectors of whole numbers, seen as a matrix with column means of zero."""

    def __init__(self, rows: DataFrame, dims: int):
        self.rows, self.dims = rows, dims
        sums = rows.select(F.posexplode("x").alias("i", "x")).groupBy("i").agg(F.sum(F.col("x").cast("decimal(38,0)")).alias("s"), F.count("*").alias("n")).collect()
        self.n = sums[0]["n"]
        self.total = [int(r["s"]) for r in sorted(sums, key=lambda r: r["i"])]
        self.centre = Centre(np.array([s // self.n for s in self.total], np.int64), np.array([s % self.n / self.n for s in self.total]))

    def summed(self, part: Callable[[np.ndarray], np.ndarray], width: int) -> np.ndarray:
        """The sum over partitions of ``part(centred rows)``, a matrix of ``width`` columns."""
        dims, centred = self.dims, self.centre

        def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = None
            for batch in batches:
                for k in range(0, batch.num_rows, 4096):
                    found = part(centred(_matrix(batch.slice(k, 4096), "x", dims)))
                    total = found if total is None else total + found
            if total is not None:
                values = pa.FixedSizeListArray.from_arrays(pa.array(total.ravel()), width).cast(pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total)), pa.int32()), values], ["i", "v"])

        parts = self.rows.select("x").mapInArrow(partial, "i int, v array<double>")
        sums = parts.groupBy("i").agg(F.array(*(F.sum(F.col("v")[j]) for j in range(width))).alias("v"))
        return np.array([r["v"] for r in sums.orderBy("i").collect()])

    def covariance_times(self, block: np.ndarray) -> np.ndarray:
        return self.summed(lambda x: x.T @ (x @ block), block.shape[1]) / self.n


def leading_components(data: CentredRows, k: int) -> tuple[np.ndarray, np.ndarray, float]:
    """The ``k`` largest eigenvalues of the covariance, their unit vectors as columns, and the trace.

    Eigenvectors of eigenvalues that are equal to the last digits are any orthonormal basis of
    their space.
    """
    dims, width = data.dims, min(data.dims, OVERSAMPLING * k)
    trace = float(data.summed(lambda x: (x * x).sum(0)[:, None], 1).sum()) / data.n
    block = np.linalg.qr(np.random.default_rng(0).standard_normal((dims, width)))[0]
    low, before = np.inf, np.inf
    for _ in range(MOST_STEPS):
        image = data.covariance_times(block)
        values, turn = np.linalg.eigh(block.T @ image)
        values, turn = values[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        residual = np.linalg.norm(image - block * values, axis=0)[:k]
        gaps = np.abs(np.subtract.outer(values, values) + np.diag(np.full(width, np.inf))).min(1)[:k]
        floor = 1e-13 * max(values[0], np.finfo(float).tiny)
        worst = (residual / np.maximum(gaps, floor)).max()
        # certified, or as exact as sums of doubles get
        if width == dims or worst <= ANGLE or residual.max() <= floor or (residual.max() <= 100 * floor and worst > before / 2):
            break
        before = worst
        # the unwanted spectrum lies from the smallest value seen to the smallest of this block's upper half
        low = min(low, values[-1])
        high = values[min(width - 1, (k + width) // 2)]
        low_end = max(0.0, low - (high - low) / 4)
        centre, half = (high + low_end) / 2, max((high - low_end) / 2, floor)
        older, newer = block, (image - centre * block) / half
        for _ in range(DEGREE - 1):
            older, newer = newer, 2 * (data.covariance_times(newer) - centre * newer) / half - older
            size = np.linalg.norm(newer, axis=0)
            older, newer = older / size, newer / size
        block = np.linalg.qr(newer)[0]
    return values[:k], block[:, :k], trace


def whiten(vectors: DataFrame, k: int = 8, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per vector and component, up to ``k``: the vector's coordinate in units of that component's deviation.

    Also gives ``n`` vectors, each vector's exact ``deviation`` (the sum over dimensions of the
    squares of n times the entry less the column's sum; null beyond the range of long), the share
    of all variance that the component explains, and ``identity_error``, how far the whitened
    covariance is from the identity at most.

    Vectors that are null, empty, or hold null or non-finite entries are left out, and so are
    those whose length isn't the most common one.  Repeated rows count again.  A component without
    any variance has null coordinates and shares.  Without vectors the result is empty.
    """
    spark = vectors.sparkSession
    entry = F.col("v")
    usable = entry.isNotNull() & (F.size(entry) > 0) & F.forall(entry, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("v")).where(F.coalesce(usable, F.lit(False)))
    x = F.transform("v", lambda c: F.floor(c * SCALE).cast("long") + SHIFT)
    rows = WorkTables(spark, "whitening").save(rows.select("id", x.alias("x")), "rows")
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    common = rows.groupBy(F.size("x").alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    if common is None:
        return spark.createDataFrame([], schema).withColumnRenamed("id", id_col)
    dims = common["dims"]
    data = CentredRows(rows.where(F.size("x") == dims), dims)
    values, components, trace = leading_components(data, min(k, dims))
    real = values > 1e-12 * max(trace, 1e-300)
    scaled = components[:, real] / np.sqrt(values[real])
    error = None
    if real.any():
        covariance = data.summed(lambda c: (c @ scaled).T @ (c @ scaled), scaled.shape[1]) / data.n
        error = float(np.abs(covariance - np.eye(len(covariance))).max())
    explained = [float(v) / trace if r else None for v, r in zip(values, real)]
    n, total, centre = data.n, np.array(data.total, object), data.centre

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 4096):
                part = batch.slice(start, 4096)
                x = _matrix(part, "x", dims)
                centred = centre(x)
                if n * float(np.abs(centred).max()) * dims**0.5 < 2**31:
                    off = x * n - total.astype(np.int64)
                    deviation = (off * off).sum(1)
                else:  # longer than 64 bits on the way
                    deviation = [d if (d := int(s)) <= LONG_MAX else None for s in ((x.astype(object) * n - total) ** 2).sum(1)]
                whitened = np.full((len(x), len(values)), np.nan)
                whitened[:, real] = centred @ scaled
                rows, parts = np.repeat(np.arange(len(x)), len(values)), np.tile(np.arange(len(values)), len(x))
                columns = [part.column(0).take(pa.array(rows)), pa.array(parts + 1, pa.int32()), pa.array(np.full(len(rows), n))]
                columns += [pa.array(deviation, pa.int64()).take(pa.array(rows)), pa.array(whitened.ravel(), from_pandas=True)]
                columns += [pa.array(explained, pa.float64()).take(pa.array(parts)), pa.array([error] * len(rows), pa.float64())]
                yield pa.RecordBatch.from_arrays(columns, schema_names)

    schema_names = ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    return data.rows.mapInArrow(project, schema).withColumnRenamed("id", id_col)
