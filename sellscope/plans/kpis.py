"""Headline KPIs: totals, volumes, tickets, period growth, sell-through, regions.

One plan serves the whole business (``by=()``) and every series key at once
(``by=['sku']``, ``by=['region']``). Each feed is aggregated once to
``(*by, month[, region])`` partial sums; the two are unioned, the last six
observed months are ranked with a window over those monthly rows, and one
final aggregate per ``by`` group produces every KPI. No join is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sellscope.functions import formatting as fmt
from sellscope.functions.numbers import AMOUNT_TYPE, safe_ratio
from sellscope.plans.etl import CLEAN_SELL_IN_SQL, CLEAN_SELL_OUT_SQL, sell_in_rows, sell_out_rows

TARGET_PCT = 85.0
GROWTH_MONTHS = 3
SELL_IN_KPI_COLUMNS = ["month", "region", "amount", "quantity"]
SELL_OUT_KPI_COLUMNS = ["month", "amount", "units", "boxes"]


def _growth(months: Column, recent: Column, prior: Column, n: int = GROWTH_MONTHS) -> Column:
    return F.when(months >= 2 * n, safe_ratio(recent - prior, prior) * F.lit(100.0)).otherwise(F.lit(0.0))


def kpi_table(sell_in: DataFrame, sell_out: DataFrame, by: Sequence[str] = (), n: int = GROWTH_MONTHS) -> DataFrame:
    """All headline KPIs per ``by`` group (one row overall when ``by`` is empty)."""
    by = list(by)
    si = sell_in.groupBy(*by, "month", "region").agg(
        F.sum("amount").alias("a"), F.sum("quantity").alias("v"), F.lit(None).cast(AMOUNT_TYPE).alias("b")
    )
    so = sell_out.groupBy(*by, "month").agg(
        F.sum("amount").alias("a"), F.sum("units").alias("v"), F.sum("boxes").alias("b")
    )
    u = si.withColumn("side", F.lit("in")).unionByName(
        so.withColumn("region", F.lit(None).cast("string")).withColumn("side", F.lit("out"))
    )
    w = Window.partitionBy(*by, "side").orderBy(F.col("month").desc())
    u = u.withColumn("mr", F.when(F.col("month").isNotNull(), F.dense_rank().over(w)))

    def on(side: str, value: Column, cond: Column | None = None) -> Column:
        c = F.col("side") == side
        if cond is not None:
            c = c & cond
        return F.when(c, value)

    recent = F.col("mr") <= n
    prior = (F.col("mr") > n) & (F.col("mr") <= 2 * n)
    aggs = [
        F.sum(on("in", F.col("a"))).alias("in_a"),
        F.sum(on("in", F.col("v"))).alias("in_v"),
        F.sum(on("out", F.col("a"))).alias("out_a"),
        F.sum(on("out", F.col("v"))).alias("out_v"),
        F.sum(on("out", F.col("b"))).alias("out_b"),
        F.max(on("in", F.col("mr"))).alias("in_m"),
        F.sum(on("in", F.col("a"), recent)).alias("in_rec"),
        F.sum(on("in", F.col("a"), prior)).alias("in_pri"),
        F.max(on("out", F.col("mr"))).alias("out_m"),
        F.sum(on("out", F.col("a"), recent)).alias("out_rec"),
        F.sum(on("out", F.col("a"), prior)).alias("out_pri"),
        F.count_distinct(on("in", F.col("region"))).alias("regions"),
    ]
    g = u.groupBy(*by).agg(*aggs) if by else u.agg(*aggs)
    zero = F.lit(0)
    in_a = F.coalesce(F.col("in_a"), zero).cast(AMOUNT_TYPE)
    in_v = F.coalesce(F.col("in_v"), zero).cast("bigint")
    out_a = F.coalesce(F.col("out_a"), zero).cast(AMOUNT_TYPE)
    out_v = F.coalesce(F.col("out_v"), zero).cast("bigint")
    out_b = F.coalesce(F.col("out_b"), zero).cast(AMOUNT_TYPE)
    fraction = safe_ratio(out_a, in_a)
    return g.select(
        *by,
        in_a.alias("sell_in_amount"),
        in_v.alias("sell_in_boxes"),
        safe_ratio(in_a, in_v, 0.0).alias("sell_in_ticket"),
        _growth(F.coalesce(F.col("in_m"), zero), F.col("in_rec"), F.col("in_pri"), n).alias("sell_in_growth_pct"),
        out_a.alias("sell_out_amount"),
        out_v.alias("sell_out_units"),
        out_b.alias("sell_out_boxes"),
        safe_ratio(out_a, out_v, 0.0).alias("sell_out_ticket"),
        _growth(F.coalesce(F.col("out_m"), zero), F.col("out_rec"), F.col("out_pri"), n).alias("sell_out_growth_pct"),
        F.coalesce(fraction * F.lit(100.0), F.lit(0.0)).alias("sell_through_pct"),
        fraction.alias("sell_through_fraction"),
        F.lit(TARGET_PCT).alias("target_pct"),
        F.col("regions").cast("bigint").alias("region_count"),
    )


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of headline KPIs for the whole business."""
    return kpi_table(sell_in_rows(spark, data_dir, SELL_IN_KPI_COLUMNS), sell_out_rows(spark, data_dir, SELL_OUT_KPI_COLUMNS))


def kpi_by_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """The headline KPIs for every SKU at once (null SKU is its own group)."""
    si = sell_in_rows(spark, data_dir, ["sku", *SELL_IN_KPI_COLUMNS])
    so = sell_out_rows(spark, data_dir, ["sku", *SELL_OUT_KPI_COLUMNS])
    t = kpi_table(si, so, by=["sku"])
    return t.select(
        "sku", "sell_in_amount", "sell_in_boxes", "sell_in_ticket", "sell_out_amount", "sell_out_units",
        "sell_out_ticket", "sell_through_pct", "sell_in_growth_pct", "sell_out_growth_pct",
    )


def kpi_by_region(spark: SparkSession, data_dir: str, n: int = GROWTH_MONTHS) -> DataFrame:
    """Sell-in KPIs per region: value, boxes, ticket, period growth and distinct customers.

    The growth window sees one row per (region, month), so a region carrying
    most of the lines still hands one task only its months. Distinct
    customers come from a separate two-phase distinct aggregate; the two
    per-region results are unioned and merged by one aggregate (null region
    is its own group), not joined.
    """
    si = sell_in_rows(spark, data_dir, ["region", "month", "customer", "amount", "quantity"])
    m = si.groupBy("region", "month").agg(F.sum("amount").alias("a"), F.sum("quantity").alias("v"))
    m = m.withColumn("mr", F.row_number().over(Window.partitionBy("region").orderBy(F.col("month").desc())))
    totals = m.groupBy("region").agg(
        F.sum("a").alias("a"),
        F.sum("v").alias("v"),
        F.count(F.lit(1)).alias("months"),
        F.sum(F.when(F.col("mr") <= n, F.col("a"))).alias("rec"),
        F.sum(F.when((F.col("mr") > n) & (F.col("mr") <= 2 * n), F.col("a"))).alias("pri"),
        F.lit(None).cast("bigint").alias("customers"),
    )
    customers = si.groupBy("region").agg(F.count_distinct("customer").alias("customers"))
    customers = customers.select(
        "region",
        *[F.lit(None).cast(totals.schema[c].dataType).alias(c) for c in ["a", "v", "months", "rec", "pri"]],
        "customers",
    )
    g = totals.unionByName(customers).groupBy("region").agg(*[F.max(c).alias(c) for c in ["a", "v", "months", "rec", "pri", "customers"]])
    a = F.col("a").cast(AMOUNT_TYPE)
    v = F.col("v").cast("bigint")
    return g.select(
        "region",
        a.alias("amount"),
        v.alias("boxes"),
        safe_ratio(a, v, 0.0).alias("ticket"),
        _growth(F.col("months"), F.col("rec"), F.col("pri"), n).alias("growth_pct"),
        F.coalesce(F.col("customers"), F.lit(0)).cast("bigint").alias("customers"),
    )


def format_kpis(kpis: DataFrame) -> DataFrame:
    """Brazilian-style display text of the KPI row (the dashboard's metric cards)."""
    return kpis.select(
        fmt.millions_text(F.col("sell_in_amount")).alias("sell_in_total_text"),
        fmt.br_volume(F.col("sell_in_boxes")).alias("sell_in_volume_text"),
        fmt.br_money(F.col("sell_in_ticket")).alias("sell_in_ticket_text"),
        fmt.br_percent(F.col("sell_in_growth_pct")).alias("sell_in_growth_text"),
        fmt.millions_text(F.col("sell_out_amount")).alias("sell_out_total_text"),
        fmt.br_volume(F.col("sell_out_units")).alias("sell_out_volume_text"),
        fmt.br_money(F.col("sell_out_ticket")).alias("sell_out_ticket_text"),
        fmt.br_percent(F.col("sell_out_growth_pct")).alias("sell_out_growth_text"),
        fmt.dot_percent(F.col("sell_through_pct"), 1).alias("sell_through_text"),
        F.concat(F.format_number(F.col("target_pct"), 0), F.lit("%")).alias("target_text"),
        F.col("region_count").cast("string").alias("region_count_text"),
    )


def kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's metric cards as display text."""
    return format_kpis(kpi_summary(spark, data_dir))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB)
# --------------------------------------------------------------------------

_CLEAN = f"si AS ({CLEAN_SELL_IN_SQL}), so AS ({CLEAN_SELL_OUT_SQL})"


def _kpi_sql(key: str) -> str:
    sel = f"{key}, " if key else ""
    grp = f"GROUP BY {key}" if key else ""
    part = f"PARTITION BY {key} " if key else ""

    def kc(a: str, b: str) -> str:
        return f"coalesce({a}.{key}, {b}.{key}) AS {key}, " if key else ""

    def on(a: str, b: str) -> str:
        return f"ON {a}.{key} IS NOT DISTINCT FROM {b}.{key}" if key else "ON TRUE"
    return f"""WITH {_CLEAN},
ti AS (SELECT {sel}sum(amount) AS a, sum(quantity) AS q, count(DISTINCT region) AS r FROM si {grp}),
tou AS (SELECT {sel}sum(amount) AS a, sum(units) AS u, sum(boxes) AS b FROM so {grp}),
mi AS (SELECT {sel}month, sum(amount) AS a FROM si GROUP BY {sel}month),
mo AS (SELECT {sel}month, sum(amount) AS a FROM so WHERE month IS NOT NULL GROUP BY {sel}month),
ri AS (SELECT *, row_number() OVER ({part}ORDER BY month DESC) AS rn FROM mi),
ro AS (SELECT *, row_number() OVER ({part}ORDER BY month DESC) AS rn FROM mo),
gi AS (SELECT {sel}count(*) AS n, sum(CASE WHEN rn <= 3 THEN a END) AS rec, sum(CASE WHEN rn BETWEEN 4 AND 6 THEN a END) AS pri FROM ri {grp}),
gou AS (SELECT {sel}count(*) AS n, sum(CASE WHEN rn <= 3 THEN a END) AS rec, sum(CASE WHEN rn BETWEEN 4 AND 6 THEN a END) AS pri FROM ro {grp}),
ki AS (SELECT {kc("ti", "gi")}ti.a, ti.q, ti.r, gi.n, gi.rec, gi.pri FROM ti FULL JOIN gi {on("ti", "gi")}),
ko AS (SELECT {kc("tou", "gou")}tou.a, tou.u, tou.b, gou.n, gou.rec, gou.pri FROM tou FULL JOIN gou {on("tou", "gou")}),
k AS (SELECT {"coalesce(ki." + key + ", ko." + key + ") AS " + key + ", " if key else ""}
        CAST(coalesce(ki.a, 0) AS DECIMAL(24,6)) AS ia, CAST(coalesce(ki.q, 0) AS BIGINT) AS iq, ki.r AS r,
        coalesce(ki.n, 0) AS i_n, ki.rec AS i_rec, ki.pri AS i_pri,
        CAST(coalesce(ko.a, 0) AS DECIMAL(24,6)) AS oa, CAST(coalesce(ko.u, 0) AS BIGINT) AS ou,
        CAST(coalesce(ko.b, 0) AS DECIMAL(24,6)) AS ob, coalesce(ko.n, 0) AS o_n, ko.rec AS o_rec, ko.pri AS o_pri
      FROM ki FULL JOIN ko {"ON ki." + key + " IS NOT DISTINCT FROM ko." + key if key else "ON TRUE"})
SELECT {sel}ia AS sell_in_amount, iq AS sell_in_boxes,
  coalesce(CAST(ia AS DOUBLE) / nullif(CAST(iq AS DOUBLE), 0), 0) AS sell_in_ticket,
  CASE WHEN i_n >= 6 THEN CAST(i_rec - i_pri AS DOUBLE) / nullif(CAST(i_pri AS DOUBLE), 0) * 100 ELSE 0 END AS sell_in_growth_pct,
  oa AS sell_out_amount, ou AS sell_out_units, ob AS sell_out_boxes,
  coalesce(CAST(oa AS DOUBLE) / nullif(CAST(ou AS DOUBLE), 0), 0) AS sell_out_ticket,
  CASE WHEN o_n >= 6 THEN CAST(o_rec - o_pri AS DOUBLE) / nullif(CAST(o_pri AS DOUBLE), 0) * 100 ELSE 0 END AS sell_out_growth_pct,
  coalesce(CAST(oa AS DOUBLE) / nullif(CAST(ia AS DOUBLE), 0) * 100, 0) AS sell_through_pct,
  CAST(oa AS DOUBLE) / nullif(CAST(ia AS DOUBLE), 0) AS sell_through_fraction,
  85.0 AS target_pct, CAST(coalesce(r, 0) AS BIGINT) AS region_count
FROM k
"""


# One row of headline KPIs.
KPI_SUMMARY_SQL = _kpi_sql("")

# Headline KPIs per SKU.
KPI_BY_SKU_SQL = f"""
SELECT sku, sell_in_amount, sell_in_boxes, sell_in_ticket, sell_out_amount, sell_out_units, sell_out_ticket,
  sell_through_pct, sell_in_growth_pct, sell_out_growth_pct
FROM ({_kpi_sql("sku")}) t
"""

# Sell-in KPIs per region.
KPI_BY_REGION_SQL = f"""WITH {_CLEAN},
t AS (SELECT region, sum(amount) AS a, sum(quantity) AS q, count(DISTINCT customer) AS c FROM si GROUP BY region),
m AS (SELECT region, month, sum(amount) AS a FROM si GROUP BY region, month),
r AS (SELECT *, row_number() OVER (PARTITION BY region ORDER BY month DESC) AS rn FROM m),
g AS (SELECT region, count(*) AS n, sum(CASE WHEN rn <= 3 THEN a END) AS rec, sum(CASE WHEN rn BETWEEN 4 AND 6 THEN a END) AS pri FROM r GROUP BY region)
SELECT t.region, CAST(t.a AS DECIMAL(24,6)) AS amount, CAST(t.q AS BIGINT) AS boxes,
  coalesce(CAST(t.a AS DOUBLE) / nullif(CAST(t.q AS DOUBLE), 0), 0) AS ticket,
  CASE WHEN g.n >= 6 THEN CAST(g.rec - g.pri AS DOUBLE) / nullif(CAST(g.pri AS DOUBLE), 0) * 100 ELSE 0 END AS growth_pct,
  CAST(t.c AS BIGINT) AS customers
FROM t JOIN g ON t.region IS NOT DISTINCT FROM g.region
"""

# The metric cards as display text.
KPI_CARDS_SQL = f"""
WITH k AS ({KPI_SUMMARY_SQL})
SELECT replace(format('{{:,.1f}}', CAST(sell_in_amount AS DOUBLE) / 1e6), ',', '') || ' Mi' AS sell_in_total_text,
  replace(format('{{:,.0f}}', CAST(sell_in_boxes AS DOUBLE)), ',', '.') AS sell_in_volume_text,
  'R$ ' || translate(format('{{:,.2f}}', sell_in_ticket), ',.', '.,') AS sell_in_ticket_text,
  translate(format('{{:,.1f}}', sell_in_growth_pct), ',.', '.,') || '%' AS sell_in_growth_text,
  replace(format('{{:,.1f}}', CAST(sell_out_amount AS DOUBLE) / 1e6), ',', '') || ' Mi' AS sell_out_total_text,
  replace(format('{{:,.0f}}', CAST(sell_out_units AS DOUBLE)), ',', '.') AS sell_out_volume_text,
  'R$ ' || translate(format('{{:,.2f}}', sell_out_ticket), ',.', '.,') AS sell_out_ticket_text,
  translate(format('{{:,.1f}}', sell_out_growth_pct), ',.', '.,') || '%' AS sell_out_growth_text,
  replace(format('{{:,.1f}}', sell_through_pct), ',', '') || '%' AS sell_through_text,
  '85%' AS target_text, CAST(region_count AS VARCHAR) AS region_count_text
FROM k
"""
