"""The dashboard refresh writes every table, each equal to its standalone job."""

from __future__ import annotations

import glob
import gzip

from sellscope.plans import dashboard, forecasting, kpis, monthly, rankings
from sellscope.session import output_dir
from sellscope.sources.tables import CLEAN_SELL_IN_SCHEMA, CLEAN_SELL_OUT_SCHEMA
from tests.conftest import assert_matches_sql


def test_refresh_tables_equal_standalone_jobs(spark, small_dir, tmp_path):
    out = str(tmp_path)
    manifest = {r.table: r.rows for r in dashboard.dashboard_refresh(spark, small_dir, out).collect()}
    assert set(manifest) == {
        "kpi_cards", "sell_through_trend", "top5_type_share", "region_share",
        "forecast_sma_extended", "forecast_ewma_extended", "rate_plan_simulation",
    }
    expected = {
        "kpi_cards": kpis.KPI_CARDS_SQL,
        "sell_through_trend": monthly.SELL_THROUGH_TREND_SQL,
        "top5_type_share": rankings.TOP5_TYPE_SHARE_SQL,
        "region_share": rankings.REGION_SHARE_SQL,
        "forecast_sma_extended": forecasting.FORECAST_SMA_EXTENDED_SQL,
        "forecast_ewma_extended": forecasting.FORECAST_EWMA_EXTENDED_SQL,
        "rate_plan_simulation": forecasting.RATE_PLAN_SIMULATION_SQL,
    }
    for name, sql in expected.items():
        assert_matches_sql(spark.read.parquet(f"{out}/dashboard/{name}"), small_dir, sql)


def test_refresh_builds_on_its_own_clean_tables(spark, small_dir, odd_dir, tmp_path):
    """Without an output folder, a first refresh works, and clean tables of other jobs are not read."""
    folder = tmp_path / "tables"
    folder.symlink_to(small_dir)
    for name, lines in (("sell_in", "sellin_lines"), ("sell_out", "sellout_lines")):
        spark.read.parquet(f"{odd_dir}/{lines}.parquet").limit(5).write.parquet(output_dir(spark, str(folder), name))
    assert {r.table for r in dashboard.dashboard_refresh(spark, str(folder)).collect()} >= {"kpi_cards", "region_share"}
    written = output_dir(spark, str(folder), "dashboard_refresh", "dashboard", "kpi_cards")
    assert_matches_sql(spark.read.parquet(written), small_dir, kpis.KPI_CARDS_SQL)
