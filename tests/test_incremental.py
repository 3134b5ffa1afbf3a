"""The incremental merge keeps the stored fact equal to a full build.

Batches are cut from the small odd-row tables by a hash of each row, so
children often arrive before their parents.  A crash between staging and
replacing buckets is simulated; the restart must recover exactly.
"""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from orderlens.plans import fact as B
from orderlens.plans.incremental import FACT_SOURCES, IncrementalFact
from orderlens.sources.readers import FrameSources, load_sources
from tests.compare import assert_same_rows


def _cut(df, b, n):
    return df.filter(F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]), F.lit(n)) == b)


def _upto(df, b, n):
    return df.filter(F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]), F.lit(n)) <= b)


def test_batches_equal_full_build(spark, odd_dir, scratch, monkeypatch):
    src = load_sources(spark, odd_dir)
    merger = IncrementalFact(spark, os.path.join(scratch, "inc"), buckets=8)
    n = 3
    for b in range(n):
        rows = {t: _cut(src.table(t), b, n) for t in FACT_SOURCES}
        if b == 1:
            original = IncrementalFact._replace_buckets

            def crash(self, staged):
                raise RuntimeError("stopped while replacing buckets")

            monkeypatch.setattr(IncrementalFact, "_replace_buckets", crash)
            with pytest.raises(RuntimeError):
                merger.apply(f"b{b}", rows)
            monkeypatch.setattr(IncrementalFact, "_replace_buckets", original)
        assert merger.apply(f"b{b}", rows)
        received = FrameSources(spark, {t: _upto(src.table(t), b, n) for t in FACT_SOURCES})
        assert_same_rows(merger.stored_fact().toPandas(), B.order_fact(received).toPandas())
    before = merger.stored_fact().toPandas()
    assert not merger.apply("b1", {t: _cut(src.table(t), 1, n) for t in FACT_SOURCES})
    assert_same_rows(merger.stored_fact().toPandas(), before)
    assert_same_rows(before, B.order_fact(src).toPandas())


def test_small_batch_reads_only_the_buckets_it_touches(spark, odd_dir, scratch):
    src = load_sources(spark, odd_dir)
    merger = IncrementalFact(spark, os.path.join(scratch, "inc"), buckets=8)
    merger.apply("all", {t: src.table(t) for t in FACT_SOURCES})
    order_id = src.order_items.join(B.retained_orders(src.order_headers), "order_id").agg(F.min("order_id")).first()[0]
    payment = spark.createDataFrame([(order_id, 99, "voucher", 1, 1000.0)], src.order_payments.schema)
    expected = B.order_fact(FrameSources(spark, {t: src.table(t) for t in FACT_SOURCES} | {"order_payments": src.order_payments.unionByName(payment)})).toPandas()
    (touched,) = merger._buckets_of(payment, "order_id")
    # deliberately corrupted for the test: every bucket of items and reviews but the touched one
    broken = 0
    for table in ("order_items", "order_reviews"):
        for folder, _, files in os.walk(os.path.join(scratch, "inc", "received", table)):
            for name in files:
                if "bucket=" in folder and not folder.endswith(f"bucket={touched}") and not name.startswith("."):
                    with open(os.path.join(folder, name), "wb") as f:
                        f.write(b"unreadable")
                    broken += 1
    assert broken > 6
    spark.catalog.clearCache()
    assert merger.apply("late payment", {"order_payments": payment})
    assert_same_rows(merger.stored_fact().toPandas(), expected)


def test_batches_are_stored_and_picked_out_without_a_shuffle(spark, odd_dir, scratch, monkeypatch):
    src = load_sources(spark, odd_dir)
    merger = IncrementalFact(spark, os.path.join(scratch, "inc"), buckets=8)
    merger.apply("b0", {t: _cut(src.table(t), 0, 2) for t in FACT_SOURCES})
    plans, write = {}, DataFrameWriter.parquet

    def noted(self, path, *args, **kwargs):
        plans[path.removeprefix(merger.root + "/")] = self._df._jdf.queryExecution().executedPlan().toString()
        return write(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        merger.apply("b1", {t: _cut(src.table(t), 1, 2) for t in FACT_SOURCES})
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    received = [plan for path, plan in plans.items() if path.startswith("received/")]
    assert len(received) == len(FACT_SOURCES)
    assert not any("Exchange" in plan for plan in received)
    # headers, items, reviews and payments meet by order; finding the affected orders and keeping the others adds nothing
    assert len(re.findall(r"Exchange hashpartitioning\(order_id#\d+", plans["staging/batch=b1/rows"])) == 4
    assert_same_rows(merger.stored_fact().toPandas(), B.order_fact(src).toPandas())
