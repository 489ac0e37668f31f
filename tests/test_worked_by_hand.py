"""Jobs over a small made-up business whose answers were worked out by hand.

One SKU over January to June 2024: sell-in of 10, 20 ... 60 million, sell-out half of
it. Extract 2 replaces extract 1, repeats a line and holds one that can't be read.
"""

from __future__ import annotations

import datetime as dt

import pytest

from sellscope.plans import extracts, forecasting, kpis, monthly, rankings
from sellscope.sources.tables import SCHEMAS

M = 1_000_000


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root, when = str(tmp_path_factory.mktemp("business")), dt.datetime(2024, 7, 10)
    sale = lambda line, extract, month, amount: {
        "line_id": line, "extract_id": extract, "loaded_at": when, "month_text": f"{month}/2024", "operation": "Venda", "sku": "1",
        "region": "S" if month == 6 else "N", "customer": "B" if month == 6 else "A", "amount": str(amount * M), "quantity": "10",
    }
    unreadable = sale(7, 2, 1, 1) | {"month_text": "??", "amount": "x", "quantity": None, "sku": None}
    sold = lambda line, month, state, amount, units: {
        "line_id": line, "extract_id": 3, "loaded_at": when, "month_text": f"2024-0{month}-05", "outlet_state": state, "sku": "1",
        "amount": f"R$ {amount * M},00", "units": units, "boxes": "1,0",
    }
    delivered = lambda extract, feed, rows, replaced: {
        "extract_id": extract, "feed": feed, "file_name": "f", "delivered_at": when, "period_month": "2024-06", "declared_rows": rows, "supersedes_id": replaced,
    }
    tables = {
        "sellin_lines": [sale(m, 2, m, 10 * m) for m in (1, 1, 2, 3, 4, 5, 6)] + [unreadable, sale(1, 1, 1, 10), sale(2, 1, 2, 99), sale(90, 1, 3, 5)],
        "sellout_lines": [sold(m, m, "SP", 5 * m, "5") for m in range(1, 6)] + [sold(6, 6, "SP", 20, "5"), sold(7, 6, "RJ", 10, "0")],
        "extract_files": [delivered(1, "sell_in", 3, None), delivered(2, "sell_in", 9, 1), delivered(3, "sell_out", None, None)],
    }
    for name, rows in tables.items():
        data = [tuple(r.get(f.name) for f in SCHEMAS[name]) for r in rows]
        spark.createDataFrame(data, SCHEMAS[name]).write.parquet(f"{root}/{name}.parquet")
    return root


def rows(df, *order):
    return [tuple(r) for r in (df.orderBy(*order) if order else df).collect()]


def test_headline_kpis(spark, folder):
    assert rows(kpis.kpi_summary(spark, folder)) == [(210 * M, 60, 3.5 * M, 150.0, 105 * M, 30, 7, 3.5 * M, 150.0, 50.0, 0.5, 85.0, 2)]
    assert rows(kpis.kpi_by_region(spark, folder), "region") == [("N", 150 * M, 50, 3.0 * M, 0.0, 1), ("S", 60 * M, 10, 6.0 * M, 0.0, 1)]


def test_extract_health(spark, folder):
    assert rows(extracts.extract_reconciliation(spark, folder), "extract_id") == [
        (1, "sell_in", "2024-06", 3, 3, 3, 0, "ok", True), (2, "sell_in", "2024-06", 9, 8, 7, 1, "mismatch", False), (3, "sell_out", "2024-06", None, 7, 7, 0, "undeclared", False),
    ]
    # Rows, then bad months, missing amounts, unreadable amounts, unreadable counts and missing SKUs.
    assert rows(extracts.extract_quality_profile(spark, folder), "extract_id") == [
        (1, "sell_in", 3, 0, 0, 0, 0, 0), (2, "sell_in", 8, 1, 0, 1, 1, 1), (3, "sell_out", 7, 0, 0, 0, 0, 0),
    ]
    assert rows(extracts.superseded_changes(spark, folder)) == [(2, 1, "sell_in", 1, 1, 1, 5)]
    assert rows(extracts.quarantine_summary(spark, folder)) == [("sell_in", 2, "month", 1, "??")]


def test_lateness(spark, folder):
    # Days from the end of the month to 10 July.
    found = {r.month.month: tuple(r)[2:] for r in extracts.lateness_profile(spark, folder).where("feed = 'sell_in'").collect()}
    assert found == {1: (1, 0, 0, 1, 160), 2: (1, 0, 0, 1, 131), 3: (1, 0, 0, 1, 100), 4: (1, 0, 1, 0, 70), 5: (1, 0, 1, 0, 39), 6: (1, 1, 0, 0, 9)}


def test_backtests(spark, folder):
    assert rows(forecasting.sma_window_backtest(spark, folder, [2, 3]), "window") == [(2, 4, 15.0, 7.5), (3, 3, 20.0, 10.0)]
    # Smoothed: 10, 15, 22.5, 31.25, 40.625; errors: 10, 15, 17.5, 18.75, 19.375.
    assert rows(forecasting.ewma_span_backtest(spark, folder, [3])) == [(3, 5, 16.125, 8.0625)]
    assert rows(forecasting.best_window_by_sku(spark, folder, [2, 3], min_months=6)) == [("1", 6, 2, 15.0)]
    accuracy = [r[1:] for r in rows(forecasting.forecast_accuracy_by_month(spark, folder), "month")]
    assert accuracy[0] == (10, None, None, 5, None, None) and accuracy[3] == (40, 20, 22.5, 20, 10, 11.25)


def test_stock_shares_and_gaps(spark, folder):
    assert [r[-1] / M for r in rows(monthly.channel_stock_by_sku(spark, folder), "month")] == [5, 15, 30, 50, 75, 105]
    shares = [(r[0].month, *r[1:]) for r in rows(rankings.outlet_state_share(spark, folder), "month", "outlet_state")]
    assert shares[:5] == [(m, "SP", 5 * m * M, 1.0) for m in range(1, 6)]
    assert shares[5:] == [(6, "RJ", 10 * M, pytest.approx(1 / 3)), (6, "SP", 20 * M, pytest.approx(2 / 3))]
    assert rows(rankings.sku_sell_through_gap(spark, folder)) == [(1, "1", 3, 150 * M, 75 * M, 50.0, 52.5 * M)]
