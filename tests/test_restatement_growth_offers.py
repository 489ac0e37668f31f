"""Restated totals, growth drivers, offers and seasonal forecasts: by hand, and against reference SQL."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from sellscope.plans import growth, kpis, recommendations, restatement, seasonal
from tests.conftest import assert_matches_sql, data_dir

D = dt.date


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,name", [
    (restatement, "restatement_history"), (growth, "sell_in_growth_drivers"),
    (recommendations, "cross_sell_gaps"), (seasonal, "seasonal_forecast_by_sku"),
])
def test_jobs_match_sql(spark, folder, module, name):
    assert_matches_sql(getattr(module, name)(spark, data_dir(folder)), data_dir(folder), getattr(module, f"{name.upper()}_SQL"))


def test_totals_follow_late_and_corrected_extracts(spark):
    # Extract 1 brings 10 + 5 in January; extract 2 replaces it with 12 in March; extract 3 brings 4 at midnight of 1 April.
    lines = spark.createDataFrame(
        [("sell_in", 1, D(2024, 1, 1), Decimal(10), dt.datetime(2024, 1, 9)), ("sell_in", 1, D(2024, 1, 1), Decimal(5), dt.datetime(2024, 1, 9)),
         ("sell_in", 2, D(2024, 1, 1), Decimal(12), dt.datetime(2024, 3, 31, 23)), ("sell_in", 3, D(2024, 2, 1), Decimal(4), dt.datetime(2024, 4, 1)),
         ("sell_in", 3, None, Decimal(9), dt.datetime(2024, 4, 1))],
        "side string, extract_id long, month date, amount decimal(24,6), loaded_at timestamp",
    )
    files = spark.createDataFrame([(2, 1, dt.datetime(2024, 3, 31, 23)), (3, None, dt.datetime(2024, 4, 1))], "extract_id long, supersedes_id long, delivered_at timestamp")
    found = restatement.totals_over_time(lines, files, F.lit(D(2024, 5, 1))).orderBy("month", "as_of").collect()
    assert [(r.as_of.month, r.month.month, r.lines, r.amount, r.restated) for r in found] == [
        (2, 1, 2, 15, None), (3, 1, 2, 15, 0), (4, 1, 1, 12, -3), (5, 1, 1, 12, 0), (5, 2, 1, 4, None),
    ]


def test_growth_splits_into_volume_price_and_range(spark):
    rows = [("a", 1, 100, 10), ("a", 4, 240, 20), ("new", 6, 30, 3), ("gone", 2, 50, 5), (None, 3, 50, 0), (None, 5, 60, 6), ("old", 0, 7, 7)]
    month = lambda m: D(2023, 12, 1) if m == 0 else D(2024, m, 1)
    table = spark.createDataFrame([(s, month(m), Decimal(a), q) for s, m, a, q in rows], "sku string, month date, amount decimal(24,6), quantity long")
    found = {r.sku: tuple(r)[5:] for r in growth.growth_drivers(table).collect()}
    # Prior amounts add up to 200.
    assert found == {"a": (100, 40, 0, 70), "new": (0, 0, 30, 15), "gone": (0, 0, -50, -25), None: (0, 0, 10, 5)}
    assert growth.growth_drivers(table.where("month > '2024-01-01'")).count() == 0


def test_growth_points_add_up_to_the_headline(spark, small_dir):
    points = growth.sell_in_growth_drivers(spark, small_dir).agg(F.sum("growth_points")).first()[0]
    assert points == pytest.approx(kpis.kpi_summary(spark, small_dir).first().sell_in_growth_pct)


def test_offers_are_the_channels_favourites(spark):
    rows = [("x", "A", "1"), ("x", "A", "1"), ("x", "B", "1"), ("x", "B", "2"), ("x", "C", "3"), (None, "C", "2"), ("y", "C", "9"), ("x", None, "7"), ("x", "D", None), (None, "E", "8")]
    found = {(r.channel, r.customer, r["rank"]): (r.sku, r.buyers, r.reach) for r in recommendations.channel_gaps(spark.createDataFrame(rows, "channel string, customer string, sku string"), 2).collect()}
    # In x, 1 and 2 have two buyers; 3 and 9 have one, C, who buys 9 elsewhere.
    assert found == {
        ("x", "A", 1): ("2", 2, 2 / 3), ("x", "A", 2): ("3", 1, 1 / 3), ("x", "B", 1): ("3", 1, 1 / 3), ("x", "B", 2): ("9", 1, 1 / 3), ("x", "C", 1): ("1", 2, 2 / 3),
    }


def test_seasonal_forecast_continues_season_and_trend(spark):
    series = {
        "repeats": [(y, m, 10 * m) for y in (2022, 2023) for m in range(1, 13)],
        "grows": [(y, m, 100 * (m == 2) + 12 * (y - 2022) + m) for y in (2022, 2023) for m in (1, 2, 12)],
        "short": [(2023, m, 5) for m in (1, 2, 3)],
    }
    rows = [(s, D(y, m, 1), Decimal(v) * 1_000_000) for s, points in series.items() for y, m, v in points]
    found = {}
    for r in seasonal.seasonal_forecast(spark.createDataFrame(rows, "sku string, month date, amount decimal(24,6)"), ["sku"]).orderBy("step").collect():
        found.setdefault(r.sku, []).append(r.forecast_mi)
    assert found["repeats"] == [10, 20, 30, 40, 50, 60]
    assert found["grows"] == [pytest.approx(25), pytest.approx(126), None, None, None, None]
    assert found["short"] == [None] * 6
