"""Sell-in totals for every combination of the dashboard's filters."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellscope.functions.numbers import AMOUNT_TYPE
from sellscope.plans.etl import CLEAN_SELL_IN_SQL, sell_in_rows

DIMENSIONS = ("region", "channel", "product_type", "month")


def cube(rows: DataFrame, dimensions: tuple[str, ...] = DIMENSIONS) -> DataFrame:
    """Value, boxes and distinct customers for every subset of ``dimensions``.

    ``grouped_by`` names the subset, which tells a null value from a subtotal. Lines first
    collapse to one row for each customer and combination. The subsets then keep the customer,
    so that one more aggregate counts each once, whatever the months or regions it bought in.
    """
    bought = rows.groupBy(*dimensions, "customer").agg(F.sum("amount").alias("amount"), F.sum("quantity").alias("boxes"))
    subsets = [[*chosen, "customer"] for n in range(len(dimensions) + 1) for chosen in combinations(dimensions, n)]
    kept = bought.groupingSets([[F.col(c) for c in s] for s in subsets], *dimensions, "customer").agg(
        F.sum("amount").alias("amount"), F.sum("boxes").alias("boxes"), F.grouping_id().alias("absent")
    )
    named = [F.when(F.col("absent").bitwiseAND(1 << len(dimensions) - i) == 0, F.lit(d)) for i, d in enumerate(dimensions)]
    return kept.withColumn("grouped_by", F.concat_ws(",", *named)).groupBy("grouped_by", *dimensions).agg(
        F.sum("amount").cast(AMOUNT_TYPE).alias("amount"), F.sum("boxes").alias("boxes"), F.count("customer").alias("customers")
    )


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sell-in value, boxes and buying customers by region, channel, product type and month, with all subtotals."""
    return cube(sell_in_rows(spark, data_dir, [*DIMENSIONS, "customer", "amount", "quantity"]))


SALES_CUBE_SQL = f"""
SELECT concat_ws(',', CASE WHEN grouping(region) = 0 THEN 'region' END, CASE WHEN grouping(channel) = 0 THEN 'channel' END,
    CASE WHEN grouping(product_type) = 0 THEN 'product_type' END, CASE WHEN grouping(month) = 0 THEN 'month' END) AS grouped_by,
  region, channel, product_type, month, CAST(sum(amount) AS DECIMAL(24,6)) AS amount, CAST(sum(quantity) AS BIGINT) AS boxes, count(DISTINCT customer) AS customers
FROM ({CLEAN_SELL_IN_SQL}) GROUP BY CUBE (region, channel, product_type, month)
"""
