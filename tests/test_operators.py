"""Generic operators on small hand-built rows with hand-derived answers, odd rows included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType, StringType, StructField, StructType

from sellscope.operators.lineage import split_copies
from sellscope.functions.months import parse_sell_in_month, parse_sell_out_date
from sellscope.operators import alignment as al
from sellscope.operators import cleaning as cl
from sellscope.operators import series as se
from sellscope.plans import kpis

D = dt.date


def _one(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_normalize_headers(spark):
    df = spark.createDataFrame([(1, 2)], ["a", "b"]).toDF(" Sell through\r\nvalor\t", "Cód  Produto")
    assert cl.normalize_headers(df).columns == ["Sell through valor", "Cód  Produto"]


def test_conform_columns_ignores_absent_and_passes_unknown(spark):
    df = spark.createDataFrame([("3/2023", "x", "9")], ["Calendario[Mês/Ano]", "extra", "[SumP_NF_Quantidade]"])
    out = cl.conform_columns(df, cl.SELL_IN_HEADER_MAP, drop=["[SumP_NF_Quantidade]", "missing"])
    assert out.columns == ["month_text", "extra"]


@pytest.mark.parametrize(
    "text,expected",
    [
        ("03/2023", D(2023, 3, 1)),
        ("3/2023", D(2023, 3, 1)),
        (" Março  2023 ", D(2023, 3, 1)),
        ("DEZ. 2024", D(2024, 12, 1)),
        ("jan/ 2023", D(2023, 1, 1)),
        (" mar 2023\t", D(2023, 3, 1)),
        ("jan/2023", None),
        ("13/2023", None),
        ("feb 2023", None),
        ("janeiro de 2023", None),
        ("2023-03", None),
        ("jan 23", None),
        ("", None),
        (None, None),
    ],
)
def test_sell_in_month_grammar(spark, text, expected):
    got = _one(spark, [text]).select(parse_sell_in_month(F.col("v")).alias("m")).first().m
    assert got == expected


def test_sell_out_dates_strict_and_lenient(spark):
    df = _one(spark, ["2023-03-05", "junk", None, "2024-02-30", "2023/07", "2023-07-09 00:00:00"])
    lenient = [r.sale_date for r in cl.parse_dates_lenient(df, "v").collect()]
    assert lenient == [D(2023, 3, 5), None, None, None, D(2023, 7, 1), D(2023, 7, 9)]
    ok = _one(spark, ["2023-03-05", None, "NA"])
    assert [r.sale_date for r in cl.parse_dates_strict(ok, "v").collect()] == [D(2023, 3, 5), None, None]
    with pytest.raises(PySparkException):
        cl.parse_dates_strict(_one(spark, ["junk"]), "v").collect()
    assert [r.v for r in _one(spark, ["2023-03-05"]).select(parse_sell_out_date(F.col("v")).alias("v")).collect()] == [D(2023, 3, 5)]


def test_cast_measures(spark):
    ok = cl.cast_measures(_one(spark, ["12.5", "-", "", "-3", None]), ["v"]).collect()
    assert [r.v for r in ok] == [Decimal("12.5"), None, None, Decimal("-3"), None]
    with pytest.raises(PySparkException):
        cl.cast_measures(_one(spark, ["1,5"]), ["v"]).collect()


def test_coerce_counts(spark):
    got = cl.coerce_counts(_one(spark, ["3.9", "-3.9", "1e3", "1,5", "n/d", None, "12.0"]), ["v"]).collect()
    assert [r.v for r in got] == [3, -3, 1000, 0, 0, 0, 12]


def test_clean_amounts(spark):
    got = cl.clean_amounts(_one(spark, ["R$ 12,50", "(12,50)", "R$ 1.234", "-3,00", "1.234,56", "1,234.56", "-", None]), ["v"]).collect()
    assert [r.v for r in got] == [Decimal("12.5"), Decimal("12.5"), Decimal("1.234"), Decimal("-3"), None, None, None, None]


def test_impute_and_filters(spark):
    rows = [("MARSHMALLOW", None), ("MARSHMALLOW", ""), ("MARSHMALLOW", " "), ("marshmallow", None), (None, None)]
    df = spark.createDataFrame(rows, "production_line string, product_type string")
    assert [r.product_type for r in cl.impute_category(df).collect()] == ["MARSH", "MARSH", " ", None, None]
    ops = _one(spark, ["Venda", "venda", None])
    assert [r.v for r in cl.keep_operation(ops, "v").collect()] == ["Venda"]
    promo = _one(spark, ["Itens Promocionais", "PROMOCIONAL", None])
    assert [r.v for r in cl.exclude_matching(promo, "v").collect()] == ["PROMOCIONAL", None]
    vals = _one(spark, [5, 0, -5, None], "int")
    assert [r.v for r in cl.require_value(vals, "v").collect()] == [5, 0, -5]
    assert [r.v for r in cl.keep_positive(vals, "v").collect()] == [5]


def test_totals_skip_null_months(spark):
    df = spark.createDataFrame([(D(2023, 1, 1), Decimal(10)), (None, Decimal(5))], "month date, amount decimal(24,6)")
    sides = df.withColumns({"region": F.lit("A"), "quantity": F.lit(1), "units": F.lit(1), "boxes": F.lit(1)})
    total = kpis.kpi_table(sides, sides).first()
    assert total.sell_in_amount == total.sell_out_amount == Decimal(15) and total.sell_through_pct == 100.0
    assert [(r.month, r.amount) for r in al.monthly_totals(df, ["amount"]).collect()] == [(D(2023, 1, 1), Decimal(10))]


def test_ticket_zero_volume(spark):
    df = spark.createDataFrame([(D(2023, 1, 1), Decimal(100), 0)], "month date, amount decimal(24,6), units long")
    sides = df.withColumns({"region": F.lit("A"), "quantity": F.col("units"), "boxes": F.col("units")})
    row = kpis.kpi_table(sides, sides).first()
    assert (row.sell_in_ticket, row.sell_out_ticket) == (0.0, 0.0)
    assert se.monthly_ticket(al.align_inner(al.combine_monthly(df, df))).first().ticket is None


def test_capped_rate_cases(spark):
    df = spark.createDataFrame(
        [(Decimal(100), Decimal(85)), (Decimal(0), Decimal(50)), (Decimal(0), Decimal(0)), (Decimal(-100), Decimal(50))],
        "sell_in_amount decimal(24,6), sell_out_amount decimal(24,6)",
    )
    assert [r.rate_pct for r in se.capped_rate(df).collect()] == [85.0, 150.0, None, 0.0]


@pytest.mark.parametrize(
    "values,expected",
    [([10, 20, 30, 40, 50, 60], 150.0), ([10, 20, 30, 40, 50], 0.0), ([0, 0, 0, 1, 1, 1], None)],
)
def test_period_growth_cases(spark, values, expected):
    rows = [(D(2023, i + 1, 1), Decimal(v)) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "month date, amount decimal(24,6)")
    assert se.period_growth(df, "amount").first().growth_pct == expected


def _both_sides(spark):
    """The five-month table that separates the three alignments and both growth placements."""
    si = spark.createDataFrame(
        [(D(2023, 1, 1), Decimal(100)), (D(2023, 2, 1), Decimal(200)), (D(2023, 3, 1), Decimal(150)), (D(2023, 5, 1), Decimal(300))],
        "month date, amount decimal(24,6)",
    )
    so = spark.createDataFrame(
        [(D(2023, 1, 1), Decimal(80), 8), (D(2023, 3, 1), Decimal(300), 20), (D(2023, 4, 1), Decimal(50), 5), (D(2023, 5, 1), Decimal(150), 0)],
        "month date, amount decimal(24,6), units long",
    )
    return si, so


def test_alignments_and_growth_placements(spark):
    si, so = _both_sides(spark)
    combined = al.combine_monthly(si, so)
    inner = {r.month.month: r for r in al.align_inner(combined).collect()}
    outer = {r.month.month: r for r in al.align_outer(combined).collect()}
    left = {r.month.month: r for r in al.align_left(combined).collect()}
    assert sorted(inner) == [1, 3, 5] and sorted(outer) == [1, 2, 3, 4, 5] and sorted(left) == [1, 2, 3, 5]
    assert left[2].sell_out_amount == 0 and outer[4].sell_in_amount == 0
    growth = {r.month.month: r.growth_pct for r in se.mom_growth(al.monthly_totals(si, ["amount"]), "amount").collect()}
    assert growth == {1: None, 2: 100.0, 3: -25.0, 5: 100.0}
    metrics = se.mom_growth(se.monthly_ticket(se.monthly_rate(al.align_inner(combined))), "sell_in_amount").collect()
    got = {r.month.month: (r.sell_through_rate, r.ticket, r.growth_pct) for r in metrics}
    assert got == {1: (0.8, 10.0, None), 3: (2.0, 15.0, 50.0), 5: (0.5, None, 100.0)}
    rates = {r.month.month: r.rate_pct for r in se.capped_rate(al.align_outer(combined)).collect()}
    assert rates == {1: 80.0, 2: 0.0, 3: 150.0, 4: 150.0, 5: 50.0}


def test_kpi_cards_null_growth(spark):
    kpi = spark.createDataFrame(
        [(Decimal(0), 0, 0.0, None, Decimal(0), 0, 0.0, 0.0, 0.0, 85.0, 0)],
        "sell_in_amount decimal(24,6), sell_in_boxes long, sell_in_ticket double, sell_in_growth_pct double, "
        "sell_out_amount decimal(24,6), sell_out_units long, sell_out_ticket double, sell_out_growth_pct double, "
        "sell_through_pct double, target_pct double, region_count long",
    )
    card = kpis.format_kpis(kpi).first()
    assert card.sell_in_growth_text is None and card.target_text == "85%" and card.sell_through_text == "0.0%"


_ROW = StructType(
    [StructField("sku", StringType()), StructField("month", StringType()), StructField("amount", DecimalType(24, 6)), StructField("units", LongType())]
)


def test_only_lines_with_copies_need_deduplication(spark):
    lines = spark.range(1000).selectExpr("id % 500 as line_id", "id div 500 as extract_id", "concat('text ', id) as month_text")
    copied = lines.where("line_id < 3 and extract_id = 1")
    once, repeated = split_copies(lines.union(copied).union(copied))
    assert once.count() == 997 and repeated.count() == 9
    assert sorted(once.union(repeated.distinct()).collect()) == sorted(lines.collect())
