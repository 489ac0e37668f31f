"""KPI, ranking and share jobs against their reference SQL."""

from __future__ import annotations

import pytest

from sellscope.plans import kpis, rankings
from tests.conftest import assert_matches_sql

CASES = [
    (kpis, "kpi_summary", kpis.KPI_SUMMARY_SQL),
    (kpis, "kpi_by_sku", kpis.KPI_BY_SKU_SQL),
    (kpis, "kpi_by_region", kpis.KPI_BY_REGION_SQL),
    (kpis, "kpi_cards", kpis.KPI_CARDS_SQL),
    (rankings, "top_product_types", rankings.TOP_PRODUCT_TYPES_SQL),
    (rankings, "top5_type_share", rankings.TOP5_TYPE_SHARE_SQL),
    (rankings, "top_product_types_by_region", rankings.TOP_PRODUCT_TYPES_BY_REGION_SQL),
    (rankings, "top_customers", rankings.TOP_CUSTOMERS_SQL),
    (rankings, "salesperson_ranking", rankings.SALESPERSON_RANKING_SQL),
    (rankings, "region_share", rankings.REGION_SHARE_SQL),
    (rankings, "region_share_by_month", rankings.REGION_SHARE_BY_MONTH_SQL),
    (rankings, "distributor_share", rankings.DISTRIBUTOR_SHARE_SQL),
    (rankings, "segment_share_by_month", rankings.SEGMENT_SHARE_BY_MONTH_SQL),
]
IDS = [c[1] for c in CASES]


@pytest.mark.parametrize("module,name,sql", CASES, ids=IDS)
def test_job_matches_sql(spark, small_dir, module, name, sql):
    assert_matches_sql(getattr(module, name)(spark, small_dir), small_dir, sql)


@pytest.mark.parametrize("module,name,sql", CASES, ids=IDS)
def test_job_on_odd_rows(spark, odd_dir, module, name, sql):
    assert_matches_sql(getattr(module, name)(spark, odd_dir), odd_dir, sql)


@pytest.mark.parametrize("folder_fixture", ["small_dir", "odd_dir"])
def test_sku_sell_through_gap(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    assert_matches_sql(rankings.sku_sell_through_gap(spark, folder), folder, rankings.SKU_SELL_THROUGH_GAP_SQL)
