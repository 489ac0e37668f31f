"""Monthly series jobs: totals, alignments, growth and the sell-through trend.

Every job reads the raw feeds of a data folder, cleans them lazily (see
:mod:`sellscope.plans.etl`) and aggregates to months before anything else, so
only monthly rows reach windows and joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellscope.functions.months import month_key, month_label
from sellscope.operators import alignment as al
from sellscope.operators import series as se
from sellscope.operators.aggregates import distinct_count
from sellscope.operators.cleaning import since_month
from sellscope.plans.etl import (
    CLEAN_SELL_IN_SQL,
    CLEAN_SELL_OUT_SQL,
    RAW_CHECKED_SELL_IN_SQL,
    RAW_CHECKED_SELL_OUT_SQL,
    sell_in_rows,
    sell_in_values,
    sell_out_rows,
    sell_out_values,
)

TREND_START = "2023-01-01"
TARGET_PCT = 85.0


def combined(spark: SparkSession, data_dir: str, by=(), start: str | None = None, units: bool = True) -> DataFrame:
    """Both feeds' monthly totals in one aggregate (see :func:`alignment.combine_monthly`).

    A cut-off ``start`` first drops earlier years by their digits, which is cheap
    before the shuffle; a January start needs no more, any other filters months too.
    Without ``units`` they are not read, and their totals are 0.
    """
    by = list(by)
    year = int(start[:4]) if start else None
    si = sell_in_rows(spark, data_dir, [*by, "month", "amount"], year)
    so = sell_out_rows(spark, data_dir, [*by, "month", "amount", *(["units"] if units else [])], year)
    if start is not None and start[5:] != "01-01":
        si, so = since_month(si, start), since_month(so, start)
    return al.combine_monthly(si, so if units else so.withColumn("units", F.lit(0).cast("bigint")), by)


def monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sell-in value, sell-out value and units per observed month, each side on its own."""
    return al.side_monthly_totals(
        sell_in_rows(spark, data_dir, ["month", "amount"]), sell_out_rows(spark, data_dir, ["month", "amount", "units"])
    )


def monthly_totals_by_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (sku, month) on either side: both values and sell-out units, 0 for a missing side."""
    return al.align_outer(combined(spark, data_dir, by=["sku"]), by=["sku"])


def align_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sell-in and sell-out for months both sides have."""
    return al.align_inner(combined(spark, data_dir))


def align_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sell-in and sell-out for months either side has, the missing side 0."""
    return al.align_outer(combined(spark, data_dir))


def align_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly values on sell-in's months only, the basis of every forecast."""
    return al.align_left(combined(spark, data_dir))


def unpivot_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shared-month series in long form: one row per month and measure."""
    return al.unpivot_series(align_inner(spark, data_dir), {"sell_in_amount": "sell_in", "sell_out_amount": "sell_out"})


def _sell_in_monthly(spark: SparkSession, data_dir: str, by=()) -> DataFrame:
    return al.monthly_totals(sell_in_rows(spark, data_dir, [*by, "month", "amount"]), ["amount"], by)


def mom_growth_sell_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month sell-in growth over all sell-in months."""
    return se.mom_growth(_sell_in_monthly(spark, data_dir), "amount")


def mom_growth_by_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month sell-in growth for every SKU in parallel."""
    return se.mom_growth(_sell_in_monthly(spark, data_dir, ["sku"]), "amount", ["sku"])


def channel_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sell-in value per sales channel with growth per channel."""
    return se.mom_growth(_sell_in_monthly(spark, data_dir, ["channel"]), "amount", ["channel"])


def period_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last three observed months against the three before, per side."""
    sides = monthly_totals(spark, data_dir)
    return se.period_growth(sides, "amount", 3, ["side"])


def trend_rows(combined_monthly: DataFrame, by=(), target: float = TARGET_PCT) -> DataFrame:
    """Trend columns over combined monthly totals (already cut off)."""
    by = list(by)
    rated = se.capped_rate(al.align_outer(combined_monthly, by), target=target)
    scaled = se.scale_measures(rated, {"sell_in_amount": "sell_in_mi", "sell_out_amount": "sell_out_mi"})
    return scaled.select(
        *by,
        "month",
        month_label(F.col("month")).alias("month_label"),
        "sell_in_amount",
        "sell_out_amount",
        "sell_in_mi",
        "sell_out_mi",
        "rate_pct",
        "target_pct",
    )


def sell_through_trend(spark: SparkSession, data_dir: str, start: str = TREND_START) -> DataFrame:
    """Monthly sell-in against sell-out since ``start``, capped rate beside the target.

    The cut-off prunes both feeds ahead of the shuffle.
    """
    return trend_rows(combined(spark, data_dir, start=start, units=False))


def sell_through_trend_by_sku(spark: SparkSession, data_dir: str, start: str = TREND_START) -> DataFrame:
    """The trend for every SKU in parallel."""
    rows = trend_rows(combined(spark, data_dir, by=["sku"], start=start, units=False), by=["sku"])
    return rows.select("sku", "month", "sell_in_amount", "sell_out_amount", "rate_pct")


def label_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display labels of every month either clean feed has."""
    months = (
        sell_in_values(spark, data_dir, ["month"])
        .unionByName(sell_out_values(spark, data_dir, ["month"]))
        .where(F.col("month").isNotNull())
        .distinct()
    )
    return months.select("month", month_key(F.col("month")).alias("month_key"), month_label(F.col("month")).alias("label"))


def monthly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shared month: both values, units, rate, ticket and sell-in growth over these rows."""
    inner = al.align_inner(combined(spark, data_dir))
    out = se.monthly_ticket(se.monthly_rate(inner))
    out = se.mom_growth(out, "sell_in_amount", out="sell_in_growth_pct")
    return out.select(
        "month",
        month_key(F.col("month")).alias("month_key"),
        "sell_in_amount",
        "sell_out_amount",
        "sell_out_units",
        "sell_through_rate",
        "ticket",
        "sell_in_growth_pct",
    )


def sell_in_region_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct regions per sell-in month, plus a row with null month for the whole table."""
    si = sell_in_values(spark, data_dir, ["month", "region"])
    return distinct_count(si, "region", by=["month"])


# --------------------------------------------------------------------------
# Reference SQL (DuckDB)
# --------------------------------------------------------------------------

_CLEAN = f"si AS ({CLEAN_SELL_IN_SQL}), so AS ({CLEAN_SELL_OUT_SQL})"

_MONTHLY = f"""WITH {_CLEAN},
mi AS (SELECT month, sum(amount) AS a FROM si WHERE month IS NOT NULL GROUP BY month),
mo AS (SELECT month, sum(amount) AS a, sum(units) AS u FROM so WHERE month IS NOT NULL GROUP BY month)"""

# Per side and month: value and units.
MONTHLY_TOTALS_SQL = f"""{_MONTHLY}
SELECT 'sell_in' AS side, month, CAST(a AS DECIMAL(24,6)) AS amount, CAST(NULL AS BIGINT) AS units FROM mi
UNION ALL
SELECT 'sell_out', month, CAST(a AS DECIMAL(24,6)), CAST(u AS BIGINT) FROM mo
"""

# Months both sides have.
ALIGN_INNER_SQL = f"""{_MONTHLY}
SELECT mi.month, CAST(mi.a AS DECIMAL(24,6)) AS sell_in_amount, CAST(mo.a AS DECIMAL(24,6)) AS sell_out_amount,
  CAST(mo.u AS BIGINT) AS sell_out_units
FROM mi JOIN mo ON mi.month = mo.month
"""

# Months either side has, missing side 0.
ALIGN_OUTER_SQL = f"""{_MONTHLY}
SELECT coalesce(mi.month, mo.month) AS month, CAST(coalesce(mi.a, 0) AS DECIMAL(24,6)) AS sell_in_amount,
  CAST(coalesce(mo.a, 0) AS DECIMAL(24,6)) AS sell_out_amount, CAST(coalesce(mo.u, 0) AS BIGINT) AS sell_out_units
FROM mi FULL JOIN mo ON mi.month = mo.month
"""

# Sell-in's months only, missing sell-out 0.
ALIGN_LEFT_SQL = f"""{_MONTHLY}
SELECT mi.month, CAST(mi.a AS DECIMAL(24,6)) AS sell_in_amount, CAST(coalesce(mo.a, 0) AS DECIMAL(24,6)) AS sell_out_amount,
  CAST(coalesce(mo.u, 0) AS BIGINT) AS sell_out_units
FROM mi LEFT JOIN mo ON mi.month = mo.month
"""

# Shared months in long form.
UNPIVOT_MONTHLY_SQL = f"""
SELECT month, 'sell_in' AS metric, sell_in_amount AS value FROM ({ALIGN_INNER_SQL}) a
UNION ALL
SELECT month, 'sell_out', sell_out_amount FROM ({ALIGN_INNER_SQL}) b
"""

# Per (sku, month) on either side.
MONTHLY_TOTALS_BY_SKU_SQL = f"""WITH {_CLEAN},
mi AS (SELECT sku, month, sum(amount) AS a FROM si GROUP BY sku, month),
mo AS (SELECT sku, month, sum(amount) AS a, sum(units) AS u FROM so WHERE month IS NOT NULL GROUP BY sku, month)
SELECT coalesce(mi.sku, mo.sku) AS sku, coalesce(mi.month, mo.month) AS month,
  CAST(coalesce(mi.a, 0) AS DECIMAL(24,6)) AS sell_in_amount, CAST(coalesce(mo.a, 0) AS DECIMAL(24,6)) AS sell_out_amount,
  CAST(coalesce(mo.u, 0) AS BIGINT) AS sell_out_units
FROM mi FULL JOIN mo ON mi.sku IS NOT DISTINCT FROM mo.sku AND mi.month = mo.month
"""


def _growth_sql(keys: str) -> str:
    part = f"PARTITION BY {keys} " if keys else ""
    sel = f"{keys}, " if keys else ""
    return f"""WITH {_CLEAN},
m AS (SELECT {sel}month, CAST(sum(amount) AS DECIMAL(24,6)) AS amount FROM si GROUP BY {sel}month)
SELECT {sel}month, amount,
  round_even((CAST(amount AS DOUBLE) / nullif(CAST(lag(amount) OVER ({part}ORDER BY month) AS DOUBLE), 0) - 1) * 100 * 100, 0) / 100 AS growth_pct
FROM m
"""


# Month-over-month growth of sell-in value.
MOM_GROWTH_SELL_IN_SQL = _growth_sql("")
# Month-over-month growth per SKU.
MOM_GROWTH_BY_SKU_SQL = _growth_sql("sku")
# Month-over-month growth per channel.
CHANNEL_MONTHLY_GROWTH_SQL = _growth_sql("channel")

# Last three months against the three before, per side.
PERIOD_GROWTH_SQL = f"""
WITH t AS ({MONTHLY_TOTALS_SQL}),
r AS (SELECT side, amount, row_number() OVER (PARTITION BY side ORDER BY month DESC) AS rn FROM t),
g AS (SELECT side, count(*) AS months, sum(CASE WHEN rn <= 3 THEN amount END) AS recent,
        sum(CASE WHEN rn BETWEEN 4 AND 6 THEN amount END) AS prior FROM r GROUP BY side)
SELECT side, CAST(months AS BIGINT) AS months,
  CAST(CASE WHEN months >= 6 THEN recent END AS DECIMAL(24,6)) AS recent,
  CAST(CASE WHEN months >= 6 THEN prior END AS DECIMAL(24,6)) AS prior,
  CASE WHEN months >= 6 THEN CAST(recent - prior AS DOUBLE) / nullif(CAST(prior AS DOUBLE), 0) * 100 ELSE 0 END AS growth_pct
FROM g
"""

_LABEL = "['Jan','Fev','Mar','Abr','Mai','Jun','Jul','Ago','Set','Out','Nov','Dez'][month(month)] || '/' || strftime(month, '%y')"

_RATE = """CASE WHEN i <> 0 THEN least(greatest(CAST(o AS DOUBLE) / CAST(i AS DOUBLE) * 100, 0), 150)
     WHEN o > 0 THEN 150.0 WHEN o < 0 THEN 0.0 END"""

# The flagship trend since January 2023.
SELL_THROUGH_TREND_SQL = f"""WITH {_CLEAN},
mi AS (SELECT month, sum(amount) AS a FROM si WHERE month >= DATE '2023-01-01' GROUP BY month),
mo AS (SELECT month, sum(amount) AS a FROM so WHERE month >= DATE '2023-01-01' GROUP BY month),
j AS (SELECT coalesce(mi.month, mo.month) AS month, CAST(coalesce(mi.a, 0) AS DECIMAL(24,6)) AS i,
        CAST(coalesce(mo.a, 0) AS DECIMAL(24,6)) AS o FROM mi FULL JOIN mo ON mi.month = mo.month)
SELECT month, {_LABEL} AS month_label, i AS sell_in_amount, o AS sell_out_amount,
  CAST(i AS DOUBLE) / 1e6 AS sell_in_mi, CAST(o AS DOUBLE) / 1e6 AS sell_out_mi,
  {_RATE} AS rate_pct, 85.0 AS target_pct
FROM j
"""

# The trend per SKU.
SELL_THROUGH_TREND_BY_SKU_SQL = f"""
WITH t AS ({MONTHLY_TOTALS_BY_SKU_SQL}), j AS (SELECT sku, month, sell_in_amount AS i, sell_out_amount AS o FROM t WHERE month >= DATE '2023-01-01')
SELECT sku, month, i AS sell_in_amount, o AS sell_out_amount, {_RATE} AS rate_pct FROM j
"""

# Labels of every month of either clean feed.
LABEL_MONTHS_SQL = f"""WITH {_CLEAN},
m AS (SELECT month FROM si UNION SELECT month FROM so)
SELECT month, strftime(month, '%Y-%m') AS month_key, {_LABEL} AS label FROM m WHERE month IS NOT NULL
"""

# Per shared month: values, units, rate, ticket and sell-in growth.
MONTHLY_METRICS_SQL = f"""
WITH j AS ({ALIGN_INNER_SQL})
SELECT month, strftime(month, '%Y-%m') AS month_key, sell_in_amount, sell_out_amount, sell_out_units,
  CAST(sell_out_amount AS DOUBLE) / nullif(CAST(sell_in_amount AS DOUBLE), 0) AS sell_through_rate,
  CAST(sell_out_amount AS DOUBLE) / nullif(CAST(sell_out_units AS DOUBLE), 0) AS ticket,
  round_even((CAST(sell_in_amount AS DOUBLE) / nullif(CAST(lag(sell_in_amount) OVER (ORDER BY month) AS DOUBLE), 0) - 1) * 100 * 100, 0) / 100 AS sell_in_growth_pct
FROM j
"""

# Distinct regions per month and overall.
SELL_IN_REGION_COUNT_SQL = f"""WITH {_CLEAN}
SELECT month, CAST(count(DISTINCT region) AS BIGINT) AS regions FROM si GROUP BY month
UNION ALL
SELECT NULL, CAST(count(DISTINCT region) AS BIGINT) FROM si
"""


def parse_sell_in_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct sell-in month label (null included), the month it names and its row count.

    Rows are counted per label first, so each distinct label is parsed once.
    """
    from sellscope.functions.months import parse_sell_in_month
    from sellscope.sources import tables

    labels = tables.read_sellin_lines(spark, data_dir).groupBy("month_text").agg(F.count(F.lit(1)).alias("rows"))
    return labels.select("month_text", parse_sell_in_month(F.col("month_text")).alias("month"), F.col("rows").cast("bigint"))


def parse_sell_out_dates_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct sell-out date text with its lenient reading: unreadable text gives null dates."""
    from sellscope.functions.months import month_start, parse_sell_out_date
    from sellscope.sources import tables

    texts = tables.read_sellout_lines(spark, data_dir).groupBy("month_text").agg(F.count(F.lit(1)).alias("rows"))
    d = parse_sell_out_date(F.col("month_text"))
    return texts.select(
        "month_text",
        d.alias("sale_date"),
        month_start(d).alias("month"),
        month_key(month_start(d)).alias("month_key"),
        F.col("rows").cast("bigint"),
    )

# Distinct sell-in month labels with the month each names.
PARSE_SELL_IN_MONTHS_SQL = f"""
SELECT month_text, any_value(month) AS month, count(*) AS rows FROM ({RAW_CHECKED_SELL_IN_SQL}) c GROUP BY month_text
"""

# Distinct sell-out date texts with their lenient reading.
PARSE_SELL_OUT_DATES_LENIENT_SQL = f"""
SELECT month_text, any_value(sale_date) AS sale_date, CAST(date_trunc('month', any_value(sale_date)) AS DATE) AS month,
  strftime(any_value(sale_date), '%Y-%m') AS month_key, count(*) AS rows
FROM ({RAW_CHECKED_SELL_OUT_SQL}) c GROUP BY month_text
"""


def channel_stock_by_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value building up in the channel per SKU: running sell-in minus sell-out, month by month.

    Over each SKU's observed months (either side), ``net_amount`` is the
    month's sell-in minus sell-out value and ``stock_amount`` its running sum
    up to and including the month, a proxy for stock accumulating at
    distributors. The window runs over monthly rows per SKU only.
    """
    from pyspark.sql import Window

    rows = al.align_outer(combined(spark, data_dir, by=["sku"]), by=["sku"])
    net = (F.col("sell_in_amount") - F.col("sell_out_amount")).cast("decimal(25,6)")
    w = Window.partitionBy("sku").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.select("sku", "month", "sell_in_amount", "sell_out_amount", net.alias("net_amount")).withColumn(
        "stock_amount", F.sum("net_amount").over(w).cast("decimal(30,6)")
    )


# Running channel stock per SKU.
CHANNEL_STOCK_BY_SKU_SQL = f"""
WITH t AS ({MONTHLY_TOTALS_BY_SKU_SQL})
SELECT sku, month, sell_in_amount, sell_out_amount, CAST(sell_in_amount - sell_out_amount AS DECIMAL(25,6)) AS net_amount,
  CAST(sum(sell_in_amount - sell_out_amount) OVER (PARTITION BY sku ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
       AS DECIMAL(30,6)) AS stock_amount
FROM t
"""
