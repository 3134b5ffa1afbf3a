"""Single-pass dashboard values equal the ones built from the separate reports."""

from __future__ import annotations

import pytest

from orderlens.plans import dashboard as D
from orderlens.plans.fact import order_fact
from orderlens.sources.readers import load_sources
from tests.compare import assert_same_rows


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
@pytest.mark.parametrize(
    "fast, slow",
    [(D.headline_findings, D.headline_findings_composed), (D.kpi_summary, D.kpi_summary_composed)],
)
def test_single_pass_matches_composed(spark, request, which, fast, slow):
    fact = order_fact(load_sources(spark, request.getfixturevalue(which)))
    assert_same_rows(fast(fact).toPandas(), slow(fact).toPandas())


def test_sliced_kpis_filter_before_aggregating(spark, sf001):
    fact = order_fact(load_sources(spark, sf001))
    kept = fact.filter("Purchase_Year = 2018 AND payment_type IN ('credit_card', 'voucher')")
    assert_same_rows(D.sliced_kpi_summary(fact).toPandas(), D.kpi_summary_composed(kept).toPandas())


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_stage_counts_from_multiplicities_match_joins(spark, request, which):
    from orderlens.plans.fact import fact_stage_counts, fact_stage_counts_by_joining

    src = load_sources(spark, request.getfixturevalue(which))
    assert_same_rows(fact_stage_counts(src).toPandas(), fact_stage_counts_by_joining(src).toPandas())


def test_stage_counts_see_dimension_fan_out(spark):
    # made-up rows: customer c1 appears twice, product p1 three times through a repeated lookup key
    from orderlens.plans.fact import fact_stage_counts, fact_stage_counts_by_joining
    from orderlens.sources.readers import FrameSources
    from orderlens.sources import schemas as S

    tables = {
        "order_headers": spark.createDataFrame(
            [("o1", "c1", "delivered", "2017-01-01 00:00:00", None, None, None, "2017-01-09 00:00:00"),
             ("o2", "c2", "delivered", "2017-01-01 00:00:00", None, None, None, "2017-01-09 00:00:00")],
            S.ORDER_HEADERS),
        "order_items": spark.createDataFrame([("o1", 1, "p1", "s1", None, 1.0, 1.0)], S.ORDER_ITEMS),
        "products": spark.createDataFrame([("p1", "x", None, None, None, 1.0, 1.0, 1.0, 1.0)], S.PRODUCTS),
        "category_translation": spark.createDataFrame([("x", "a"), ("x", "b"), ("x", "c")], S.CATEGORY_TRANSLATION),
        "order_reviews": spark.createDataFrame([], S.ORDER_REVIEWS),
        "order_payments": spark.createDataFrame([], S.ORDER_PAYMENTS),
        "sellers": spark.createDataFrame([("s1", 1, "a", "SP"), ("s1", 1, "a", "SP")], S.SELLERS),
        "customers": spark.createDataFrame([("c1", "u", 1, "a", "SP"), ("c1", "u", 1, "a", "SP")], S.CUSTOMERS),
    }
    src = FrameSources(spark, tables)
    got = dict(fact_stage_counts(src).collect())
    assert got["11_after_customers_join"] == 3
    assert got["13_after_products_join"] == 7
    assert got["16_tbl_analytics_final"] == 13
    assert_same_rows(fact_stage_counts(src).toPandas(), fact_stage_counts_by_joining(src).toPandas())
