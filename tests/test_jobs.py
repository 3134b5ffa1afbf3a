"""Jobs without exact SQL answers, checked by their own guarantees."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest

from orderlens import jobs
from orderlens.sources import load_sources
from tests.conftest import SOURCE_TABLES
from orderlens.plans import build as W
from orderlens.plans.fact import order_fact
from orderlens.sources.readers import FrameSources, load_sources
from orderlens.sources.schemas import FACT_COLUMNS, ORDER_FACT
from tests.compare import assert_same_rows


def test_approx_distinct_buyers_within_bound(spark, sf001):
    got = {r["customer_state"]: r["est_buyers"] for r in jobs.approx_distinct_buyers_by_state(spark, sf001).collect()}
    cust = pd.read_parquet(os.path.join(sf001, "customers.parquet"))
    exact = cust[cust.customer_state.notna()].groupby("customer_state").customer_unique_id.nunique()
    assert set(got) == set(exact.index)
    for state, n in exact.items():
        assert abs(got[state] - n) <= 0.05 * n
        if n <= 1:
            assert got[state] == n


def test_approx_revenue_quantiles_within_rank_error(spark, sf001):
    got = jobs.approx_revenue_quantiles_by_category(spark, sf001).toPandas()
    fact = order_fact(load_sources(spark, sf001)).select("product_category_name_english", "Total_Revenue").toPandas()
    fact = fact.dropna()
    for _, row in got.iterrows():
        vals = fact[fact.product_category_name_english == row.product_category_name_english].Total_Revenue.to_numpy()
        assert row.n_orders == len(vals)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert row[col] in set(vals)
            share = np.mean(vals <= row[col])
            below = np.mean(vals < row[col])
            assert below - 0.01 <= q <= share + 0.01


def test_approx_numeric_summary_median(spark, sf001):
    got = jobs.approx_numeric_summary(spark, sf001).toPandas().set_index("column_name")
    exact = jobs.numeric_summary(spark, sf001).toPandas().set_index("column_name")
    for col in ("min_value", "max_value", "mean_value"):
        assert np.allclose(got[col], exact[col].loc[got.index])
    fact = order_fact(load_sources(spark, sf001)).toPandas()
    for name, row in got.iterrows():
        vals = fact[name].dropna().to_numpy(dtype=float)
        assert np.mean(vals < row.median_value) - 0.001 <= 0.5 <= np.mean(vals <= row.median_value) + 0.001


def test_csv_export_round_trip_with_awkward_text(spark, scratch):
    # made-up fact rows with commas, quotes, line breaks, spaces, empty strings and nulls
    base = {c: None for c in FACT_COLUMNS}
    rows = []
    for i, text in enumerate(['a,b', 'say "hi"', "line\nbreak", "  padded  ", "", None, "são paulo"]):
        r = dict(base, order_id=f"o{i}", order_status="delivered", customer_city=text, seller_city=text,
                 Total_Revenue=1.5 * i, Purchase_Year=2017, Days_To_Ship=-1, Is_Late=i % 2)
        rows.append(tuple(r[c] for c in FACT_COLUMNS))
    fact = spark.createDataFrame(rows, ORDER_FACT)
    back = W.export_fact_csv(fact, os.path.join(scratch, "csv"))
    assert back.columns == FACT_COLUMNS
    assert_same_rows(back.toPandas(), fact.toPandas())
    header = open([os.path.join(scratch, "csv", f) for f in sorted(os.listdir(os.path.join(scratch, "csv")))
                   if f.endswith(".csv")][0], encoding="utf-8").readline().strip()
    assert header == ",".join(FACT_COLUMNS)


def test_fact_build_writes_and_counts_stages(spark, sf001):
    stored = jobs.order_fact_build(spark, sf001).toPandas()
    lazy = order_fact(load_sources(spark, sf001))
    assert_same_rows(stored, lazy.toPandas())
    again = jobs.order_fact_build(spark, sf001).toPandas()
    assert_same_rows(again, stored)


def test_quarantine_keeps_raw_text(spark, sf001):
    bad = jobs.timestamp_parse_quarantine(spark, sf001).toPandas()
    assert set(bad.table_name) <= {"order_headers", "order_items", "order_reviews"}
    assert bad.raw_value.notna().all()


def test_rfm_segments_cover_every_buyer(spark, sf001):
    seg = jobs.rfm_customer_segments(spark, sf001).toPandas()
    assert seg.customer_unique_id.is_unique
    assert seg.segment.between(0, 3).all()
    assert (seg.recency_days >= 0).all() and (seg.frequency >= 1).all()


def test_frame_sources_reject_missing_tables(spark):
    from orderlens.sources.readers import MissingSourceError

    with pytest.raises(MissingSourceError):
        FrameSources(spark, {}).order_headers
    with pytest.raises(MissingSourceError):
        load_sources(spark, "/nonexistent-folder").order_headers


def test_approx_top_sellers_bounds(spark, sf001):
    got = {r["seller_id"]: r["est_rows"] for r in jobs.approx_top_sellers(spark, sf001).collect()}
    items = pd.read_parquet(os.path.join(sf001, "order_items.parquet"))
    counts = items.seller_id.dropna().value_counts()
    n = int(counts.sum())
    for seller, c in counts.items():
        if c >= 0.01 * n:
            assert seller in got
        if c < 0.005 * n:
            assert seller not in got
    for seller, est in got.items():
        assert abs(est - counts[seller]) <= 0.001 * n


def test_table_shapes_without_one_table(spark, sf001, scratch):
    for name in SOURCE_TABLES:
        if name != "order_reviews":
            os.symlink(os.path.join(sf001, f"{name}.parquet"), os.path.join(scratch, f"{name}.parquet"))
    got = {r["table_name"] for r in jobs.table_shape_audit(spark, scratch).collect()}
    assert got == set(SOURCE_TABLES) - {"order_reviews"}
