"""Monthly series jobs against their reference SQL."""

from __future__ import annotations

import pytest

from sellscope.plans import monthly
from tests.conftest import assert_matches_sql

CASES = [
    ("monthly_totals", monthly.MONTHLY_TOTALS_SQL),
    ("monthly_totals_by_sku", monthly.MONTHLY_TOTALS_BY_SKU_SQL),
    ("align_inner", monthly.ALIGN_INNER_SQL),
    ("align_outer", monthly.ALIGN_OUTER_SQL),
    ("align_left", monthly.ALIGN_LEFT_SQL),
    ("unpivot_monthly", monthly.UNPIVOT_MONTHLY_SQL),
    ("mom_growth_sell_in", monthly.MOM_GROWTH_SELL_IN_SQL),
    ("mom_growth_by_sku", monthly.MOM_GROWTH_BY_SKU_SQL),
    ("channel_monthly_growth", monthly.CHANNEL_MONTHLY_GROWTH_SQL),
    ("period_growth", monthly.PERIOD_GROWTH_SQL),
    ("sell_through_trend", monthly.SELL_THROUGH_TREND_SQL),
    ("sell_through_trend_by_sku", monthly.SELL_THROUGH_TREND_BY_SKU_SQL),
    ("label_months", monthly.LABEL_MONTHS_SQL),
    ("monthly_metrics", monthly.MONTHLY_METRICS_SQL),
    ("sell_in_region_count", monthly.SELL_IN_REGION_COUNT_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_monthly_job_matches_sql(spark, small_dir, name, sql):
    assert_matches_sql(getattr(monthly, name)(spark, small_dir), small_dir, sql)


@pytest.mark.parametrize("name,sql", CASES[:4] + CASES[10:12], ids=[c[0] for c in CASES[:4] + CASES[10:12]])
def test_monthly_job_on_odd_rows(spark, odd_dir, name, sql):
    assert_matches_sql(getattr(monthly, name)(spark, odd_dir), odd_dir, sql)


@pytest.mark.parametrize("folder_fixture", ["small_dir", "odd_dir"])
def test_grammar_inventories(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    assert_matches_sql(monthly.parse_sell_in_months(spark, folder), folder, monthly.PARSE_SELL_IN_MONTHS_SQL)
    assert_matches_sql(monthly.parse_sell_out_dates_lenient(spark, folder), folder, monthly.PARSE_SELL_OUT_DATES_LENIENT_SQL)


def test_channel_stock_by_sku(spark, odd_dir):
    assert_matches_sql(monthly.channel_stock_by_sku(spark, odd_dir), odd_dir, monthly.CHANNEL_STOCK_BY_SKU_SQL)


def test_alignment_plans_aggregate_without_joins(spark, small_dir):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = monthly.sell_through_trend(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan
    assert "Python" not in plan
