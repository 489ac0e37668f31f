"""Forecast jobs against their reference SQL, and the worked examples of the methods."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sellscope.operators import forecast as fc
from sellscope.operators import series as se
from sellscope.plans import forecasting
from tests.conftest import assert_matches_sql

CASES = [
    ("moving_average", forecasting.MOVING_AVERAGE_SQL),
    ("ewma_history", forecasting.EWMA_HISTORY_SQL),
    ("future_months", forecasting.FUTURE_MONTHS_SQL),
    ("forecast_sma", forecasting.FORECAST_SMA_SQL),
    ("forecast_ewma", forecasting.FORECAST_EWMA_SQL),
    ("forecast_sma_by_sku", forecasting.FORECAST_SMA_BY_SKU_SQL),
    ("forecast_ewma_by_sku", forecasting.FORECAST_EWMA_BY_SKU_SQL),
    ("forecast_sma_extended", forecasting.FORECAST_SMA_EXTENDED_SQL),
    ("forecast_ewma_extended", forecasting.FORECAST_EWMA_EXTENDED_SQL),
    ("rate_plan_simulation", forecasting.RATE_PLAN_SIMULATION_SQL),
    ("rate_plan_by_sku", forecasting.RATE_PLAN_BY_SKU_SQL),
    ("sma_window_backtest", forecasting.SMA_WINDOW_BACKTEST_SQL),
    ("ewma_span_backtest", forecasting.EWMA_SPAN_BACKTEST_SQL),
    ("best_window_by_sku", forecasting.BEST_WINDOW_BY_SKU_SQL),
]
IDS = [c[0] for c in CASES]


@pytest.mark.parametrize("name,sql", CASES, ids=IDS)
def test_forecast_job_matches_sql(spark, small_dir, name, sql):
    assert_matches_sql(getattr(forecasting, name)(spark, small_dir), small_dir, sql)


@pytest.mark.parametrize("name,sql", [CASES[5], CASES[13]], ids=["forecast_sma_by_sku", "best_window_by_sku"])
def test_keyed_forecasts_on_odd_rows(spark, odd_dir, name, sql):
    assert_matches_sql(getattr(forecasting, name)(spark, odd_dir), odd_dir, sql)


def _monthly(spark, values, sku=None):
    rows = [(sku, dt.date(2024, i + 1, 1), float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "sku string, month date, x double")


def test_sma_forecast_examples(spark):
    got = [r.x for r in fc.forecast_sma(_monthly(spark, [10, 20, 30, 40]), {"x": "x"}, 3, 6).orderBy("step").collect()]
    assert got == pytest.approx([30, 33.3333333, 34.4444444, 32.5925926, 33.4567901, 33.4979424], rel=1e-7)
    short = [r.x for r in fc.forecast_sma(_monthly(spark, [10, 20]), {"x": "x"}, 3, 6).orderBy("step").collect()]
    assert short == pytest.approx([15, 15, 16.6666667, 15.5555556, 15.7407407, 15.9876543], rel=1e-7)


def test_ewma_examples(spark):
    hist = fc.ewma(_monthly(spark, [10, 20, 30, 40]), {"x": "y"}, 3).orderBy("month").collect()
    assert [r.y for r in hist] == [10, 15, 22.5, 31.25]
    flat = fc.forecast_ewma(_monthly(spark, [10, 20, 30, 40]), {"x": "x"}, 3, 6).collect()
    assert [r.x for r in flat] == [31.25] * 6


def test_moving_average_example(spark):
    got = se.moving_average(_monthly(spark, [10, 20, 30, 40]), {"x": "avg"}, 3).orderBy("month").collect()
    assert [r.avg for r in got] == [None, None, 20, 30]


def test_keyed_forecast_equals_separate_runs(spark):
    a = _monthly(spark, [10, 20, 30, 40], "a")
    b = _monthly(spark, [5, 7], None)
    keyed = fc.forecast_sma(a.unionByName(b), {"x": "x"}, 3, 6, ["sku"])
    for part, sku in ((a, "a"), (b, None)):
        alone = [r.x for r in fc.forecast_sma(part, {"x": "x"}, 3, 6).orderBy("step").collect()]
        cond = F.col("sku").eqNullSafe(F.lit(sku))
        assert [r.x for r in keyed.where(cond).orderBy("step").collect()] == alone


def test_rate_plan_example(spark):
    forecast = spark.createDataFrame([(s, 31.25) for s in range(1, 7)], "step int, sell_in_mi double")
    plans = spark.createDataFrame(
        [(1, "p", 1, 0, None), (1, "p", 2, 200, None), (1, "p", 2, 200, None), (1, "p", 4, None, None)],
        "plan_id bigint, plan_name string, step int, rate_pct int, saved_at timestamp",
    )
    out = {r.step: r.planned_sell_out_mi for r in forecasting.plan_simulation(forecast, plans).collect()}
    assert out == {1: 0.0, 2: 62.5, 3: 26.5625, 4: 26.5625, 5: 26.5625, 6: 26.5625}


def test_forecast_accuracy_by_month(spark, small_dir):
    got = forecasting.forecast_accuracy_by_month(spark, small_dir)
    assert_matches_sql(got, small_dir, forecasting.FORECAST_ACCURACY_BY_MONTH_SQL)
