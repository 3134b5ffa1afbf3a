"""Operators checked against brute force: percentiles, heavy hitters, sketches, top-k."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlens.operators.quantiles import approx_percentiles, exact_percentiles
from orderlens.operators.relational import complete_domain, top_k
from orderlens.operators.sketches import frequent_values


def _values():
    rng = random.Random(3)
    rows = [("hot", float(rng.randint(0, 500))) for _ in range(3000)]          # a third and more in one group
    rows += [("a", float(rng.randint(0, 50))) for _ in range(400)]
    rows += [("b", v) for v in (1.0, 2.0, 3.0, 10.0)]
    rows += [("c", 5.0)]
    rows += [("d", None)]
    rows += [("e", float(v)) for v in range(1000)]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("partitions", [1, 3, 16])
def test_exact_percentiles_match_numpy(spark, partitions):
    rows = _values()
    df = spark.createDataFrame(rows, "g string, v double").repartition(7)
    qs = [0.0, 0.5, 0.9, 0.99, 1.0]
    got = {r["g"]: r for r in exact_percentiles(df, "v", qs, ["g"], slices=partitions).collect()}
    for g in {"hot", "a", "b", "c", "e"}:
        vals = np.array([v for k, v in rows if k == g and v is not None])
        for q in qs:
            name = "q" + str(q).replace(".", "_")
            assert got[g][name] == pytest.approx(float(np.percentile(vals, q * 100)), rel=1e-12), (g, q)
        assert got[g]["n"] == len(vals)
    assert "d" not in got
    assert got["b"]["q0_99"] == pytest.approx(9.79)


def test_exact_percentiles_without_groups_and_empty(spark):
    df = spark.createDataFrame([(float(v),) for v in range(11)], "v double")
    r = exact_percentiles(df, "v", [0.5, 0.25]).first()
    assert (r["q0_5"], r["q0_25"], r["n"]) == (5.0, 2.5, 11)
    empty = spark.createDataFrame([], "v double")
    assert exact_percentiles(empty, "v", [0.5]).first()["q0_5"] is None


def test_approx_percentiles_rank_error(spark):
    rows = _values()
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r for r in approx_percentiles(df, "v", [0.5, 0.9], ["g"]).collect()}
    vals = np.sort(np.array([v for k, v in rows if k == "e"]))
    for q in (0.5, 0.9):
        share = np.mean(vals <= got["e"]["q" + str(q).replace(".", "_")])
        assert abs(share - q) <= 0.01


def test_frequent_values_bounds(spark):
    rng = random.Random(11)
    rows = [("big",)] * 3000 + [("mid",)] * 200 + [("edge",)] * 40 + [(None,)] * 50
    rows += [(f"s{rng.randint(0, 3000)}",) for _ in range(6000)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "seller_id string").repartition(9)
    exact = {}
    for (v,) in rows:
        if v is not None:
            exact[v] = exact.get(v, 0) + 1
    n = sum(exact.values())
    got = {r["seller_id"]: r["est_rows"] for r in frequent_values(df, "seller_id").collect()}
    for v, c in exact.items():
        if c >= 0.01 * n:
            assert v in got
        if c < 0.005 * n:
            assert v not in got
    for v, est in got.items():
        assert abs(est - exact[v]) <= 0.001 * n


def test_top_k_breaks_ties_by_key(spark):
    df = spark.createDataFrame([("b", 5), ("a", 5), ("c", 7), ("d", 1)], "k string, v long")
    out = top_k(df, [F.col("v").desc(), F.col("k").asc()], 3, "rank").collect()
    assert [(r["rank"], r["k"]) for r in out] == [(1, "c"), (2, "a"), (3, "b")]


def test_complete_domain_zero_fills_and_drops_unknown(spark):
    counts = spark.createDataFrame([("Fast", 3), ("Other", 9)], "Bucket string, Count long")
    out = complete_domain(counts, "Bucket", ["Fast", "Normal"]).orderBy("bucket_order").collect()
    assert [(r["Bucket"], r["Count"]) for r in out] == [("Fast", 3), ("Normal", 0)]


def test_generic_table_operators(spark):
    from orderlens.functions.columns import iso_date
    from orderlens.operators.relational import arg_max, filter_threshold, group_metrics, rate, select_available

    df = spark.createDataFrame(
        [("a", 1, 10.0), ("a", 0, None), ("b", None, 5.0), (None, 1, 1.0)], "k string, late int, v double"
    )
    assert select_available(df, ["v", "missing", "k"]).columns == ["v", "k"]
    assert filter_threshold(df, "v", ">", 5.0).count() == 1
    assert filter_threshold(df, "late", "==", 1).count() == 2
    g = {r["k"]: r for r in group_metrics(df, ["k"], {"n": ("rows", ""), "known": ("count", "v"),
                                                      "total": ("sum", "v"), "avg": ("mean", "v")}).collect()}
    assert set(g) == {"a", "b"} and g["a"]["n"] == 2 and g["a"]["known"] == 1 and g["a"]["total"] == 10.0
    r = rate(df, F.col("late") == 0, F.col("late").isNotNull()).first()["rate"]
    assert r == pytest.approx(100 / 3)
    per = {x["k"]: x["rate"] for x in rate(df, F.col("late") == 0, F.col("late").isNotNull(), ["k"]).collect()}
    assert per == {"a": 50.0}
    assert arg_max(df, "v", [F.col("k")]).first()["v"] == 10.0
    assert spark.range(1).select(iso_date(F.lit("2016-09-01").cast("date")).alias("d")).first()["d"] == "2016-09-01"


def test_lookup_one_never_multiplies_rows(spark):
    from orderlens.operators.relational import lookup_one

    # made-up rows: key c1 repeated many times with different states, c3 absent from the dimension
    left = spark.createDataFrame([("o1", "c1"), ("o2", "c1"), ("o3", "c3"), ("o4", None)], "order_id string, cid string")
    dim_rows = [("c1", "SP", "b")] * 500 + [("c1", "AC", "z"), ("c1", None, "a"), ("c2", "RJ", "x")]
    dim = spark.createDataFrame(dim_rows, "cid string, state string, city string")
    out = {r["order_id"]: (r["state"], r["city"]) for r in lookup_one(left, dim, "cid", ["state", "city"]).collect()}
    assert out == {"o1": ("AC", "z"), "o2": ("AC", "z"), "o3": (None, None), "o4": (None, None)}


def test_pivot_summary_listed_values_only(spark):
    from orderlens.operators.relational import pivot_summary

    df = spark.createDataFrame(
        [("a", 2016, 1.0), ("a", 2017, 2.0), ("a", 2017, None), ("b", 2019, 5.0), ("b", 2016, None)],
        "k string, y int, v double",
    )
    out = {
        r["k"]: (r["Y_2016"], r["Y_2017"])
        for r in pivot_summary(df, ["k"], "y", [2016, 2017], F.coalesce(F.sum("v"), F.lit(0.0)), "Y_{value}").collect()
    }
    assert out == {"a": (1.0, 2.0), "b": (0.0, None)}


def test_percentiles_do_not_depend_on_exchange_reuse(spark):
    df = spark.range(200_000).select(F.pmod(F.xxhash64("id"), F.lit(10**9)).cast("double").alias("v"))
    expected = df.agg(F.percentile("v", F.lit(0.5))).first()[0]
    try:
        for reuse in ("true", "false"):
            spark.conf.set("spark.sql.exchange.reuse", reuse)
            assert exact_percentiles(df, "v", [0.5]).first()["q0_5"] == expected
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
