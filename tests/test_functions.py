"""Column functions: exact half-to-even rounding, floored day spans, parsing, text forms."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_EVEN, Decimal
from fractions import Fraction

from pyspark.sql import functions as F

from orderlens.functions import columns as C


def test_half_even_div_matches_exact_rounding(spark):
    rng = random.Random(7)
    pairs = [(rng.randint(-10**12, 10**12), rng.randint(1, 10**6)) for _ in range(2000)]
    pairs += [(5, 2), (7, 2), (-5, 2), (-7, 2), (25, 10), (35, 10), (0, 3), (1, 2), (3, 2)]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = df.select("n", "d", C.half_even_div(F.col("n"), F.col("d")).alias("q")).collect()
    for r in got:
        want = round(Fraction(r["n"], r["d"]))
        assert r["q"] == want, (r, want)


def test_half_even_div_by_zero_is_null(spark):
    assert spark.range(1).select(C.half_even_div(F.lit(5), F.lit(0)).alias("q")).first()["q"] is None


def test_mean_half_even_example(spark):
    row = spark.range(1).select(C.mean_half_even(F.lit(25), F.lit(2), 100, 2).alias("m")).first()
    assert row["m"] == 0.12


def test_floored_day_spans(spark):
    rows = [
        ("2017-03-01 12:00:00", "2017-03-01 10:00:00", -1),
        ("2017-01-01 10:00:00", "2017-01-09 09:00:00", 7),
        ("2017-01-01 00:00:00", "2017-01-01 00:00:00", 0),
        ("2017-01-01 00:00:01", "2017-01-01 00:00:00", -1),
        ("2016-02-28 00:00:00", "2016-03-01 00:00:00", 2),
    ]
    df = spark.createDataFrame(rows, "a string, b string, want long")
    out = df.select(C.elapsed_days(C.parse_timestamp("b"), C.parse_timestamp("a")).alias("d"), "want").collect()
    assert [r["d"] for r in out] == [r["want"] for r in out]


def test_parse_timestamp_rejects_everything_but_the_export_format(spark):
    # made-up raw values, including junk seen in exports
    values = ["2017-01-01 10:00:00", "2017-02-30 00:00:00", "0000-00-00 00:00:00", "2017-01-01", "", "N/A",
              "pending", " 2017-01-01 10:00:00", "2017-01-01T10:00:00", None]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    parsed = [r["t"] for r in df.select(C.parse_timestamp("s").alias("t")).collect()]
    assert parsed[0] is not None and all(p is None for p in parsed[1:])
    bad = [r["b"] for r in df.select(C.is_bad_timestamp(F.col("s")).alias("b")).collect()]
    assert bad == [False] + [True] * 8 + [False]


def test_speed_bucket_edges(spark):
    days = [-3, 7, 8, 14, 15, 21, 22, None]
    df = spark.createDataFrame([(d,) for d in days], "d long")
    got = [r["b"] for r in df.select(C.speed_bucket(F.col("d")).alias("b")).collect()]
    assert got == ["Fast", "Fast", "Normal", "Normal", "Slow", "Slow", "Very Slow", None]


def test_normalize_place(spark):
    values = ["SÃO  X", "são  x ", "sao  x", "  Ribeirão Preto", "CAFÉ", "café"]
    df = spark.createDataFrame([(v,) for v in values], "c string")
    got = [r["n"] for r in df.select(C.normalize_place("c").alias("n")).collect()]
    assert got == ["sao  x", "sao  x", "sao  x", "ribeirao preto", "cafe", "cafe"]


def test_round_half_even_on_written_decimal(spark):
    df = spark.createDataFrame([(2.675,), (0.125,), (0.135,), (None,)], "x double")
    got = [r["r"] for r in df.select(C.round_half_even(F.col("x"), 2).alias("r")).collect()]
    assert got == [2.68, 0.12, 0.14, None]
    assert Decimal("2.675").quantize(Decimal("0.01"), ROUND_HALF_EVEN) == Decimal("2.68")


def test_timestamp_with_a_final_line_break_is_bad(spark):
    df = spark.createDataFrame([("2017-01-01 10:00:00\n",), ("2017-01-01 10:00:00",)], "t string")
    assert [r[0] for r in df.select(C.is_bad_timestamp("t")).collect()] == [True, False]


def test_place_names_lose_all_white_space_at_the_ends_and_all_accents(spark):
    df = spark.createDataFrame([("\t\u00a0S\u00c3O  Paulo\n",), ("\u212bby",)], "t string")
    assert [r[0] for r in df.select(C.normalize_place("t")).collect()] == ["sao  paulo", "aby"]
