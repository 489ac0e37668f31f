"""The feed ETLs against their reference SQL, plus hand-made edge rows."""

from __future__ import annotations

import datetime as dt

import pytest

from sellscope.plans import etl
from sellscope.sources import tables
from tests.conftest import assert_matches_sql


@pytest.mark.parametrize("folder_fixture", ["small_dir", "odd_dir"])
def test_clean_sell_in_matches_sql(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    assert_matches_sql(etl.sell_in_rows(spark, folder), folder, etl.CLEAN_SELL_IN_SQL)


@pytest.mark.parametrize("folder_fixture", ["small_dir", "odd_dir"])
def test_clean_sell_out_matches_sql(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    assert_matches_sql(etl.sell_out_rows(spark, folder), folder, etl.CLEAN_SELL_OUT_SQL)


@pytest.mark.parametrize("folder_fixture", ["small_dir", "odd_dir"])
def test_quarantines_match_sql(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    assert_matches_sql(etl.sell_in_quarantine(spark, folder), folder, etl.QUARANTINE_SELL_IN_SQL)
    assert_matches_sql(etl.sell_out_quarantine(spark, folder), folder, etl.QUARANTINE_SELL_OUT_SQL)


def test_quarantine_tables_are_written(spark, odd_dir, tmp_path):
    out = str(tmp_path)
    assert_matches_sql(etl.run_quarantine_sell_in(spark, odd_dir, out), odd_dir, etl.QUARANTINE_SELL_IN_SQL)
    assert_matches_sql(etl.run_quarantine_sell_out(spark, odd_dir, out), odd_dir, etl.QUARANTINE_SELL_OUT_SQL)
    assert spark.read.parquet(f"{out}/sell_in_quarantine").count() > 0


def test_table_shape(spark, small_dir):
    assert_matches_sql(etl.table_shape(spark, small_dir), small_dir, etl.TABLE_SHAPE_SQL)


@pytest.mark.parametrize("folder_fixture", ["small_dir", "odd_dir"])
def test_funnel_matches_sql(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    assert_matches_sql(etl.cleaning_funnel(spark, folder), folder, etl.CLEANING_FUNNEL_SQL)


def test_funnel_adds_up(spark, odd_dir):
    rows = {(r.feed, r.stage): r for r in etl.cleaning_funnel(spark, odd_dir).collect()}
    shape = {r.name: r.row_count for r in etl.table_shape(spark, odd_dir).collect()}
    raw_in = spark.read.parquet(f"{odd_dir}/sellin_lines.parquet").count()
    assert rows[("sell_in", "raw")].rows_out == raw_in
    assert rows[("sell_in", "null_amount")].rows_out == shape["sell_in"]
    assert rows[("sell_out", "not_positive")].rows_out == shape["sell_out"]
    for r in rows.values():
        assert r.rows_in - r.rows_removed == r.rows_out


def _sell_in_line(line_id, month_text, operation="Venda", production_line="BALAS", product_type="X",
                  amount="10.00", net_weight="1.5", quantity="3", extract_id=1):
    return (line_id, extract_id, dt.datetime(2024, 1, 5), month_text, operation, None, None, None, None, None,
            production_line, None, None, None, None, product_type, None, None, None, None, "1", amount,
            net_weight, quantity)


def test_sell_in_edge_rows(spark):
    files = spark.createDataFrame([], tables.EXTRACT_FILES_SCHEMA)
    rows = [
        _sell_in_line(1, " Março  2023 "),
        _sell_in_line(2, "03/2023", quantity="3.9"),
        _sell_in_line(3, "DEZ. 2024", quantity="-3.9"),
        _sell_in_line(4, "jan/ 2023", quantity="n/d"),
        _sell_in_line(5, "jan/2023"),
        _sell_in_line(6, "feb 2023"),
        _sell_in_line(7, None),
        _sell_in_line(8, "3/2023", operation="venda"),
        _sell_in_line(9, "3/2023", production_line="Itens Promocionais"),
        _sell_in_line(10, "3/2023", amount="-"),
        _sell_in_line(11, "3/2023", amount="1,5"),
        _sell_in_line(12, "3/2023", production_line="MARSHMALLOW", product_type=""),
        _sell_in_line(13, "3/2023", production_line="MARSHMALLOW", product_type=" "),
        _sell_in_line(14, "3/2023", production_line=None, amount="-5"),
        _sell_in_line(14, "3/2023", production_line=None, amount="-5"),
    ]
    lines = spark.createDataFrame(rows, tables.SELLIN_LINES_SCHEMA)
    clean = {r.line_id: r for r in etl.clean_sell_in(lines, files).collect()}
    assert sorted(clean) == [1, 2, 3, 4, 12, 13, 14]
    assert clean[1].month == dt.date(2023, 3, 1) and clean[1].month_key == "2023-03"
    assert clean[3].month == dt.date(2024, 12, 1)
    assert (clean[2].quantity, clean[3].quantity, clean[4].quantity) == (3, -3, 0)
    assert clean[12].product_type == "MARSH" and clean[13].product_type == " "
    quarantine = {r.line_id: (r.reason, r.raw_value) for r in etl.quarantine_sell_in(lines, files).collect()}
    assert quarantine == {5: ("month", "jan/2023"), 6: ("month", "feb 2023"), 7: ("month", None), 11: ("amount", "1,5")}


def test_sell_out_edge_rows(spark):
    files = spark.createDataFrame([(9, "sell_out", "f", dt.datetime(2024, 1, 1), "2023-12", None, 1)],
                                  tables.EXTRACT_FILES_SCHEMA)
    base = dict(units="12", boxes="1,5 cx")

    def line(i, date, amount, extract_id=2, **kw):
        v = {**base, **kw}
        return (i, extract_id, dt.datetime(2024, 1, 5), date, "D", "SP", "X", "S", "1", "P", amount, v["units"], v["boxes"])

    rows = [
        line(1, "2024-03-05", "R$ 12,50"),
        line(2, "2024-03-05 00:00:00", "(12,50)"),
        line(3, "2024-03", "R$ 1.234"),
        line(4, "2024/03", "1.234,56"),
        line(5, "2024-13-01", "5"),
        line(6, "31/02/2024", "5"),
        line(7, "#N/A", "5", units="12.0"),
        line(8, None, "5", units="n/d"),
        line(9, "2024-03-05", "-3,00"),
        line(10, "2024-03-05", "5", extract_id=1),
    ]
    lines = spark.createDataFrame(rows, tables.SELLOUT_LINES_SCHEMA)
    clean = {r.line_id: r for r in etl.clean_sell_out(lines, files).collect()}
    assert sorted(clean) == [1, 2, 3, 7, 8]
    assert float(clean[1].amount) == 12.5 and float(clean[2].amount) == 12.5 and float(clean[3].amount) == 1.234
    assert clean[3].sale_date == dt.date(2024, 3, 1) and clean[2].month == dt.date(2024, 3, 1)
    assert clean[7].sale_date is None and clean[7].month is None and clean[7].units == 12 and clean[8].units == 0
    assert float(clean[1].boxes) == 1.5
    quarantine = {r.line_id for r in etl.quarantine_sell_out(lines, files).collect()}
    assert quarantine == {5, 6}


def _physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_clean_plan_shape(spark, small_dir):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _physical(etl.sell_in_rows(spark, small_dir))
        narrow = _physical(etl.sell_in_rows(spark, small_dir, ["month", "amount"]))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # The only shuffle of the clean table is the de-duplication of line copies.
    assert plan.count("Exchange hashpartitioning") == 1
    # A narrowed read shuffles only the line key and the requested columns.
    exchange_line = [line for line in narrow.splitlines() if "Exchange hashpartitioning" in line][0]
    assert "month" in exchange_line and "amount" in exchange_line and "customer" not in exchange_line


def test_results_ignore_row_order_and_partitioning(spark, odd_dir):
    from pyspark.sql import functions as F

    from sellscope.operators import alignment as al

    files = tables.read_extract_files(spark, odd_dir)
    lines_in = tables.read_sellin_lines(spark, odd_dir)
    lines_out = tables.read_sellout_lines(spark, odd_dir)
    shuffled_in = lines_in.repartition(7).orderBy(F.rand(seed=3))
    shuffled_out = lines_out.repartition(5).orderBy(F.rand(seed=5))
    assert etl.clean_sell_in(shuffled_in, files).exceptAll(etl.clean_sell_in(lines_in, files)).count() == 0
    assert etl.clean_sell_in(shuffled_in, files).count() == etl.clean_sell_in(lines_in, files).count()
    a = al.combine_monthly(etl.clean_sell_in(lines_in, files), etl.clean_sell_out(lines_out, files))
    b = al.combine_monthly(etl.clean_sell_in(shuffled_in, files), etl.clean_sell_out(shuffled_out, files))
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
