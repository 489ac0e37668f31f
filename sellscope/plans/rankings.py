"""Rankings and shares: product types, customers, salespeople, regions, distributors, segments.

Groups are exact texts (case, trailing spaces and accent encodings
distinguish). Ties break by the group text ascending, in binary order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sellscope.functions.numbers import AMOUNT_TYPE, safe_ratio
from sellscope.operators import aggregates as ag
from sellscope.plans.etl import CLEAN_SELL_IN_SQL, CLEAN_SELL_OUT_SQL, sell_in_rows, sell_out_rows


def top_product_types(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` product types with the most sell-in value, largest first."""
    return ag.top_k(sell_in_rows(spark, data_dir, ["product_type", "amount"]), "product_type", "amount", k)


def top5_type_share(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The five largest product types and each one's share of those five."""
    return ag.top_k_share(sell_in_rows(spark, data_dir, ["product_type", "amount"]), "product_type", "amount", k)


def top_product_types_by_region(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top product types within each region (null region is its own group)."""
    rows = sell_in_rows(spark, data_dir, ["region", "product_type", "amount"])
    return ag.top_k(rows, "product_type", "amount", k, by=["region"])


def top_customers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` customers buying the most sell-in value, with their boxes."""
    rows = sell_in_rows(spark, data_dir, ["customer", "amount", "quantity"])
    top = ag.top_k(rows, "customer", "amount", k, extra=["quantity"])
    return top.withColumnRenamed("quantity", "boxes")


def salesperson_ranking(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` salespeople with the most sell-in value under each regional manager."""
    rows = sell_in_rows(spark, data_dir, ["regional_manager", "salesperson", "amount"])
    return ag.top_k(rows, "salesperson", "amount", k, by=["regional_manager"])


def region_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sell-in value per region and its share of the total over regions."""
    return ag.share_by(sell_in_rows(spark, data_dir, ["region", "amount"]), "region", "amount")


def region_share_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regional split of sell-in value per month; each month's shares sum to one."""
    return ag.share_by(sell_in_rows(spark, data_dir, ["month", "region", "amount"]), "region", "amount", by=["month"])


def distributor_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distributor's sell-out value and units and its share of the total value."""
    so = sell_out_rows(spark, data_dir, ["distributor", "amount", "units"])
    g = so.where(F.col("distributor").isNotNull()).groupBy("distributor").agg(
        F.sum("amount").alias("amount"), F.sum("units").alias("units")
    )
    g = g.select("distributor", F.col("amount").cast(AMOUNT_TYPE).alias("amount"), F.col("units").cast("bigint").alias("units"))
    return g.withColumn("share", safe_ratio(F.col("amount"), g.agg(F.sum("amount")).scalar()))


def segment_share_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sell-out value per point-of-sale segment and month, with the month's shares."""
    so = sell_out_rows(spark, data_dir, ["month", "segment", "amount"]).where(F.col("month").isNotNull())
    return ag.share_by(so, "segment", "amount", by=["month"])


# --------------------------------------------------------------------------
# Reference SQL (DuckDB)
# --------------------------------------------------------------------------

_CLEAN = f"si AS ({CLEAN_SELL_IN_SQL}), so AS ({CLEAN_SELL_OUT_SQL})"


def _top_sql(dim: str, k: int, key: str = "", extra: str = "") -> str:
    part = f"PARTITION BY {key} " if key else ""
    sel = f"{key}, " if key else ""
    extra_sum = f", CAST(sum({extra}) AS BIGINT) AS {extra}" if extra else ""
    extra_out = f", {extra}" if extra else ""
    return f"""WITH {_CLEAN},
g AS (SELECT {sel}{dim}, CAST(sum(amount) AS DECIMAL(24,6)) AS amount{extra_sum} FROM si WHERE {dim} IS NOT NULL GROUP BY {sel}{dim}),
r AS (SELECT *, CAST(row_number() OVER ({part}ORDER BY amount DESC, {dim} ASC) AS INT) AS rank FROM g)
SELECT {sel}rank, {dim}, amount{extra_out} FROM r WHERE rank <= {k}
"""


# Top ten product types.
TOP_PRODUCT_TYPES_SQL = _top_sql("product_type", 10)
# Top ten product types per region.
TOP_PRODUCT_TYPES_BY_REGION_SQL = _top_sql("product_type", 10, "region")
# Top three salespeople per regional manager.
SALESPERSON_RANKING_SQL = _top_sql("salesperson", 3, "regional_manager")
# Top ten customers with boxes.
TOP_CUSTOMERS_SQL = _top_sql("customer", 10, extra="quantity").replace("amount, quantity FROM r", "amount, quantity AS boxes FROM r")

# Top five product types and their share of the five.
TOP5_TYPE_SHARE_SQL = f"""
WITH t AS ({_top_sql("product_type", 5)})
SELECT *, CAST(amount AS DOUBLE) / nullif(CAST(sum(amount) OVER () AS DOUBLE), 0) AS share FROM t
"""


def _share_sql(side: str, dim: str, key: str = "", where: str = "") -> str:
    part = f"PARTITION BY {key}" if key else ""
    sel = f"{key}, " if key else ""
    return f"""WITH {_CLEAN},
g AS (SELECT {sel}{dim}, CAST(sum(amount) AS DECIMAL(24,6)) AS amount FROM {side} WHERE {dim} IS NOT NULL {where} GROUP BY {sel}{dim})
SELECT {sel}{dim}, amount, CAST(amount AS DOUBLE) / nullif(CAST(sum(amount) OVER ({part}) AS DOUBLE), 0) AS share FROM g
"""


# Regional share of sell-in value.
REGION_SHARE_SQL = _share_sql("si", "region")
# Regional share per month.
REGION_SHARE_BY_MONTH_SQL = _share_sql("si", "region", "month")
# Segment share of sell-out per month.
SEGMENT_SHARE_BY_MONTH_SQL = _share_sql("so", "segment", "month", "AND month IS NOT NULL")

# Distributor share of sell-out value.
DISTRIBUTOR_SHARE_SQL = f"""WITH {_CLEAN},
g AS (SELECT distributor, CAST(sum(amount) AS DECIMAL(24,6)) AS amount, CAST(sum(units) AS BIGINT) AS units
      FROM so WHERE distributor IS NOT NULL GROUP BY distributor)
SELECT distributor, amount, units, CAST(amount AS DOUBLE) / nullif(CAST(sum(amount) OVER () AS DOUBLE), 0) AS share FROM g
"""


def outlet_state_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sell-out value per point-of-sale state and month, with each month's shares.

    Sell-in has no outlet geography; this is the geographic view sell-out
    gives. Rows with a null month or state count nowhere.
    """
    so = sell_out_rows(spark, data_dir, ["month", "outlet_state", "amount"]).where(F.col("month").isNotNull())
    return ag.share_by(so, "outlet_state", "amount", by=["month"])


# Sell-out share per outlet state and month.
OUTLET_STATE_SHARE_SQL = _share_sql("so", "outlet_state", "month", "AND month IS NOT NULL")


def sku_sell_through_gap(spark: SparkSession, data_dir: str, months: int = 3, target_pct: float = 85.0) -> DataFrame:
    """SKUs selling through below target over their last observed months, ranked by the value gap.

    Per SKU (exact text, null its own group) the last ``months`` months either
    feed observed are summed; ``rate_pct`` is sell-out over sell-in x 100
    (null when sell-in is 0) and ``gap_amount`` = target x sell-in - sell-out,
    the sell-out still missing to reach the target. SKUs with a positive gap
    are ranked by it, largest first, ties by SKU. Windows see one row per
    (SKU, month) only; the final ranking sees one row per lagging SKU.
    """
    from sellscope.operators import alignment as al
    from sellscope.operators.series import series_window

    si = sell_in_rows(spark, data_dir, ["sku", "month", "amount"])
    so = sell_out_rows(spark, data_dir, ["sku", "month", "amount", "units"])
    rows = al.align_outer(al.combine_monthly(si, so, ["sku"]), ["sku"])
    recent = rows.withColumn("_rn", F.row_number().over(series_window(["sku"], descending=True))).where(F.col("_rn") <= months)
    g = recent.groupBy("sku").agg(
        F.count(F.lit(1)).alias("months"),
        F.sum("sell_in_amount").cast(AMOUNT_TYPE).alias("sell_in_amount"),
        F.sum("sell_out_amount").cast(AMOUNT_TYPE).alias("sell_out_amount"),
    )
    gap = (F.col("sell_in_amount").cast("double") * F.lit(target_pct / 100.0) - F.col("sell_out_amount").cast("double"))
    lagging = g.withColumn("gap_amount", gap).where(F.col("gap_amount") > 0)
    ranked = lagging.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("gap_amount").desc(), F.col("sku").asc_nulls_first())).cast("int")
    )
    return ranked.select(
        "rank",
        "sku",
        F.col("months").cast("bigint"),
        "sell_in_amount",
        "sell_out_amount",
        (safe_ratio(F.col("sell_out_amount"), F.col("sell_in_amount")) * F.lit(100.0)).alias("rate_pct"),
        "gap_amount",
    )


# Lagging SKUs over their last three observed months.
SKU_SELL_THROUGH_GAP_SQL = f"""WITH {_CLEAN},
mi AS (SELECT sku, month, sum(amount) AS a FROM si GROUP BY sku, month),
mo AS (SELECT sku, month, sum(amount) AS a FROM so WHERE month IS NOT NULL GROUP BY sku, month),
m AS (SELECT coalesce(mi.sku, mo.sku) AS sku, coalesce(mi.month, mo.month) AS month,
        CAST(coalesce(mi.a, 0) AS DECIMAL(24,6)) AS i, CAST(coalesce(mo.a, 0) AS DECIMAL(24,6)) AS o
      FROM mi FULL JOIN mo ON mi.sku IS NOT DISTINCT FROM mo.sku AND mi.month = mo.month),
r AS (SELECT *, row_number() OVER (PARTITION BY sku ORDER BY month DESC) AS rn FROM m),
g AS (SELECT sku, count(*) AS months, CAST(sum(i) AS DECIMAL(24,6)) AS i, CAST(sum(o) AS DECIMAL(24,6)) AS o FROM r WHERE rn <= 3 GROUP BY sku),
l AS (SELECT *, CAST(i AS DOUBLE) * 0.85 - CAST(o AS DOUBLE) AS gap_amount FROM g)
SELECT CAST(row_number() OVER (ORDER BY gap_amount DESC, sku ASC NULLS FIRST) AS INT) AS rank, sku, CAST(months AS BIGINT) AS months,
  i AS sell_in_amount, o AS sell_out_amount, CAST(o AS DOUBLE) / nullif(CAST(i AS DOUBLE), 0) * 100 AS rate_pct, gap_amount
FROM l WHERE gap_amount > 0
"""
