"""How sell-out reacts to price, and sell-out value that goes missing because its text can't be read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sellscope.functions.numbers import AMOUNT_TYPE, grouped_decimal, safe_ratio, stripped_decimal
from sellscope.plans.etl import CHECKED_SELL_OUT_SQL, CLEAN_SELL_IN_SQL, CLEAN_SELL_OUT_SQL, SQL_STRIPPED, check_sell_out, live_rows, sell_in_rows, sell_out_rows
from sellscope.plans.stock import catalogue_sku
from sellscope.sources import tables


def elasticity(sell_out: DataFrame) -> DataFrame:
    """Fit ln(units) = level of the distributor + elasticity * ln(price) for every sku, over monthly totals.

    ``sell_out`` has sku, distributor, month, amount and units; amounts are above 0. Levels are
    removed by subtracting each distributor's means, so dear and cheap distributors compare only
    with themselves. ``elasticity`` is null where no distributor changed its price, ``std_error``
    also where too few months are left to tell. Residuals are summed after the slope is known,
    as a difference of large sums would lose a close fit.
    """
    sold = sell_out.where("sku is not null and distributor is not null and month is not null and units > 0")
    monthly = sold.groupBy("sku", "distributor", "month").agg(F.sum("amount").alias("amount"), F.sum("units").alias("units"))
    # Millionths are whole numbers, so equal prices stay equal as doubles.
    price = (F.col("amount") * 1_000_000).cast("double") / F.col("units")
    observed = monthly.repartition("sku").select("sku", "distributor", price.alias("price"), F.log(price).alias("x"), F.log("units").alias("y"))
    own, whole = Window.partitionBy("sku", "distributor"), Window.partitionBy("sku")
    moved = F.min("price").over(own) < F.max("price").over(own)
    within = observed.select("sku", "distributor", F.when(moved, F.col("x") - F.avg("x").over(own)).otherwise(0.0).alias("x"), (F.col("y") - F.avg("y").over(own)).alias("y"))
    slope = F.try_divide(F.sum(F.col("x") * F.col("y")).over(whole), F.sum(F.col("x") * F.col("x")).over(whole))
    left = F.col("y") - F.col("slope") * F.col("x")
    fitted = within.withColumn("slope", slope).groupBy("sku").agg(
        F.first("slope").alias("elasticity"),
        F.sum(left * left).alias("residual"),
        F.sum(F.col("x") * F.col("x")).alias("spread"),
        F.count(F.lit(1)).alias("observations"),
        F.count_distinct("distributor").alias("distributors"),
    )
    freedom = F.col("observations") - F.col("distributors") - 1
    error = F.when(freedom >= 1, F.sqrt(F.try_divide(F.col("residual") / freedom, F.col("spread"))))
    return fitted.select("sku", "elasticity", error.alias("std_error"), "observations")


def price_elasticity_by_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """How strongly each product's sell-out volume reacts to its price, to judge price rises and promotions."""
    rows = sell_out_rows(spark, data_dir, ["sku", "distributor", "month", "amount", "units"])
    return elasticity(rows.withColumn("sku", catalogue_sku(F.col("sku"))))


def sell_out_value_lost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sell-out value that cleaning drops per month because it can't read thousands separators.

    Beside it stands the sell-through rate as reported and with that value restored. Read and lost
    lines come from one scan and share one removal of repeats; months need sell-out lines of either kind.
    """
    read = stripped_decimal(F.col("amount"))
    checked = check_sell_out(tables.read_sellout_lines(spark, data_dir)).where("reason is null")
    valued = checked.select(
        "line_id", "extract_id", F.trunc("sale_date", "month").alias("month"),
        read.alias("read"), F.when(read.isNull(), grouped_decimal(F.col("amount"))).alias("lost"),
    ).where("month is not null and (read > 0 or lost > 0)")
    sold = live_rows(valued, tables.read_extract_files(spark, data_dir), ["month", "read", "lost"])
    bought = sell_in_rows(spark, data_dir, ["month", "amount"]).select("month", F.col("amount").alias("bought"))
    monthly = sold.unionByName(bought, allowMissingColumns=True).groupBy("month").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast(AMOUNT_TYPE).alias(out) for c, out in (("read", "read_amount"), ("lost", "lost_amount"), ("bought", "sell_in_amount"))],
        F.count("lost").alias("lost_lines"),
        F.count("read").alias("read_lines"),
    )
    return monthly.where("read_lines + lost_lines > 0").select(
        "month", "read_amount", "lost_lines", "lost_amount", "sell_in_amount",
        safe_ratio(F.col("read_amount"), F.col("sell_in_amount")).alias("rate"),
        safe_ratio(F.col("read_amount") + F.col("lost_amount"), F.col("sell_in_amount")).alias("restored_rate"),
    )


# The slope from regression aggregates for each distributor, the residuals line by line.
PRICE_ELASTICITY_BY_SKU_SQL = rf"""WITH
o AS (SELECT regexp_replace(sku, '\.0\z', '') AS sku, distributor, month, sum(units) AS u, sum(amount) AS a FROM ({CLEAN_SELL_OUT_SQL})
  WHERE sku IS NOT NULL AND distributor IS NOT NULL AND month IS NOT NULL AND units > 0 GROUP BY 1, 2, 3),
p AS (SELECT *, ln(CAST(a * 1000000 AS DOUBLE) / CAST(u AS DOUBLE)) AS x, ln(CAST(u AS DOUBLE)) AS y FROM o),
d AS (SELECT sku, distributor, avg(x) AS mx, avg(y) AS my, count(DISTINCT x) > 1 AS moved, regr_sxx(y, x) AS sxx, regr_sxy(y, x) AS sxy FROM p GROUP BY 1, 2),
s AS (SELECT sku, count(*) AS distributors, sum(sxx) FILTER (moved) AS sxx, sum(sxy) FILTER (moved) / sum(sxx) FILTER (moved) AS b FROM d GROUP BY 1)
SELECT p.sku, any_value(b) AS elasticity,
  CASE WHEN count(*) - any_value(distributors) >= 2
    THEN sqrt(sum(power(y - my - b * CASE WHEN moved THEN x - mx ELSE 0 END, 2)) / (count(*) - any_value(distributors) - 1) / any_value(s.sxx)) END AS std_error,
  count(*) AS observations
FROM p JOIN d ON p.sku = d.sku AND p.distributor = d.distributor JOIN s ON p.sku = s.sku GROUP BY p.sku
"""

SELL_OUT_VALUE_LOST_SQL = rf"""WITH
t AS (SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month, {SQL_STRIPPED.format(c="amount")} AS r, regexp_replace(amount, '[^0-9,.\-]', '', 'g') AS s
  FROM ({CHECKED_SELL_OUT_SQL}) WHERE reason IS NULL AND sale_date IS NOT NULL),
v AS (SELECT month, r, CASE WHEN r IS NULL AND regexp_full_match(s, '-?[0-9]{{1,3}}(\.[0-9]{{3}})+(,[0-9]+)?')
  THEN CAST(replace(replace(s, '.', ''), ',', '.') AS DECIMAL(24,6)) END AS l FROM t),
o AS (SELECT month, coalesce(sum(r), 0) AS r, count(l) AS n, coalesce(sum(l), 0) AS l FROM v WHERE r > 0 OR l > 0 GROUP BY 1),
i AS (SELECT month, sum(amount) AS a FROM ({CLEAN_SELL_IN_SQL}) GROUP BY 1)
SELECT month, CAST(r AS DECIMAL(24,6)) AS read_amount, n AS lost_lines, CAST(l AS DECIMAL(24,6)) AS lost_amount, CAST(coalesce(a, 0) AS DECIMAL(24,6)) AS sell_in_amount,
  CAST(r AS DOUBLE) / nullif(CAST(a AS DOUBLE), 0) AS rate, CAST(r + l AS DOUBLE) / nullif(CAST(a AS DOUBLE), 0) AS restored_rate
FROM o LEFT JOIN i USING (month)
"""
