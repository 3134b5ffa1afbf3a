"""Plan properties that keep the jobs fast at scale, and results that ignore partitioning."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from orderlens import jobs
from orderlens.plans.fact import order_fact
from orderlens.sources.readers import FrameSources, load_sources
from orderlens.sources.schemas import SOURCE_SCHEMAS
from tests.compare import assert_same_rows

FACT_JOBS = [
    "order_fact",
    "revenue_by_category",
    "top_states_by_orders",
    "seller_scorecard",
    "headline_findings",
    "dashboard_kpi_summary",
    "null_profile",
    "numeric_summary",
    "order_fact_stage_counts",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", FACT_JOBS)
def test_no_python_evaluation(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan, (name, node)


def test_fact_plan_has_no_window_and_one_header_shuffle(spark, sf001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(order_fact(load_sources(spark, sf001)))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "Window" not in plan
    # the headers are exchanged by order_id once; the three order-grain children arrive partitioned
    order_id_exchanges = re.findall(r"Exchange hashpartitioning\(order_id#\d+", plan)
    assert len(order_id_exchanges) == 4


def test_scans_are_pruned(spark, sf001):
    plan = _plan(jobs.revenue_by_category(spark, sf001))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert "struct<order_id:string,customer_id:string,order_status:string" in " ".join(schemas)
    assert not any("review_comment_message" in s for s in schemas)
    assert not any("payment_value" in s for s in schemas)
    assert "PushedFilters: [Or(IsNull(order_status),Not(In(order_status, [canceled,unavailable])))" in plan


def test_results_do_not_depend_on_partitioning(spark, odd_dir):
    src = load_sources(spark, odd_dir)
    shuffled = FrameSources(
        spark,
        {
            name: src.table(name).repartition(7, F.rand(5)).sortWithinPartitions(F.rand(9))
            for name in SOURCE_SCHEMAS
        },
    )
    for fn in (order_fact,):
        assert_same_rows(fn(shuffled).toPandas(), fn(src).toPandas(), rel=0.0, abs_=0.0)
    from orderlens.plans import insights as I

    for report in (I.revenue_by_category, I.payment_type_breakdown, I.freight_share_by_category):
        assert_same_rows(report(order_fact(shuffled)).toPandas(), report(order_fact(src)).toPandas(), rel=0.0, abs_=0.0)
