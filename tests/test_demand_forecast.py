"""The demand forecast covers every state and day and beats repeating the last week."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from orderlens import jobs
from orderlens.plans.demand import daily_orders, state_demand_forecast
from orderlens.sources import schemas as S
from orderlens.sources.readers import load_sources


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_backtest_beats_last_week(spark, data_root, size):
    folder = os.path.join(data_root, size)
    got = jobs.state_demand_forecast(spark, folder).toPandas()
    src = load_sources(spark, folder)
    daily = daily_orders(src.order_headers, src.customers).toPandas()
    known = {(s, pd.Timestamp(d)): n for s, d, n in daily.itertuples(index=False)}
    last = max(d for _, d in known)
    got["Date"] = pd.to_datetime(got["Date"])
    test, future = got[got.phase == "backtest"], got[got.phase == "future"]
    states = {s for s, _ in known}
    for part, first in ((test, last - pd.Timedelta(days=27)), (future, last + pd.Timedelta(days=1))):
        assert set(zip(part.customer_state, part.Date)) == {(s, d) for s in states for d in pd.date_range(first, periods=28)}
        assert len(part) == 28 * len(states)
    assert (got.forecast_orders >= 0).all() and future.actual_orders.isna().all()
    assert all(n == known.get((s, d), 0) for s, d, n in zip(test.customer_state, test.Date, test.actual_orders))

    begin = last - pd.Timedelta(days=27)
    week_before = [known.get((s, begin - pd.Timedelta(days=7 - (d - begin).days % 7)), 0) for s, d in zip(test.customer_state, test.Date)]
    mean = test.groupby("customer_state").actual_orders.transform("mean").astype(float)
    used = mean > 0
    loss = lambda forecast: (((test.actual_orders.astype(float) - forecast) ** 2)[used] / mean[used]).sum()
    assert loss(test.forecast_orders) <= 0.8 * loss(pd.Series(week_before, index=test.index))


def test_no_orders_give_no_forecast(spark):
    assert state_demand_forecast(spark.createDataFrame([], S.ORDER_HEADERS), spark.createDataFrame([], S.CUSTOMERS)).count() == 0


def test_forecast_uses_nothing_from_the_days_it_covers(spark):
    # made-up orders: a quiet state until the last four weeks, in which a new one appears
    days = pd.date_range("2018-01-01", periods=60).strftime("%Y-%m-%d 10:00:00")
    rows = [(f"o{i}", "c1", "delivered", d, None, None, None, d) for i, d in enumerate(days)]
    rows += [(f"n{i}", "c2", "delivered", days[-1], None, None, None, days[-1]) for i in range(50)]
    customers = spark.createDataFrame([("c1", "u1", 1, "a", "SP"), ("c2", "u2", 2, "b", "RJ")], S.CUSTOMERS)
    got = state_demand_forecast(spark.createDataFrame(rows + rows[:5], S.ORDER_HEADERS), customers).toPandas()
    test = got[got.phase == "backtest"]
    assert (test[test.customer_state == "RJ"].forecast_orders == 0).all()
    assert test[test.customer_state == "SP"].forecast_orders.between(0.8, 1.2).all()
    assert test.actual_orders.sum() == 28 + 50
