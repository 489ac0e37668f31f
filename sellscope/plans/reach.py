"""Distinct customers of every span of months, without counting each span on its own."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sellscope.plans.etl import CLEAN_SELL_IN_SQL, sell_in_values


def reach(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Exact number of customers who bought between any two months that have sales, per ``by`` group.

    ``rows`` has month, customer and the ``by`` columns; copies change nothing, and rows without
    a month or customer are left out. In a span a customer counts at its first purchase there:
    the one whose previous purchase lies before the span. So the lines shrink to counts by
    month and previous month, and every span is a sum over that small table.
    """
    by = list(by)
    bought = rows.where("month is not null and customer is not null").select(*by, "customer", "month").distinct()
    previous = F.lag("month").over(Window.partitionBy(*by, "customer").orderBy("month"))
    steps = bought.withColumn("previous", previous).groupBy(*by, "month", "previous").agg(F.count(F.lit(1)).alias("n"))
    # A purchase opens every span that starts after the previous one and no later than itself.
    months = F.sort_array(F.collect_set("month").over(Window.partitionBy(*by)))
    starts = F.filter("months", lambda m: (m <= F.col("month")) & (F.col("previous").isNull() | (m > F.col("previous"))))
    first = steps.withColumn("months", months).select(*by, "month", "months", "n", F.explode(starts).alias("from_month"))
    gained = first.groupBy(*by, "from_month", "month").agg(F.sum("n").alias("n"), F.first("months").alias("months"))
    spans = gained.groupBy(*by, "from_month").agg(F.map_from_entries(F.collect_list(F.struct("month", "n"))).alias("gained"), F.first("months").alias("months"))
    ends = spans.select(*by, "from_month", "gained", F.explode(F.filter("months", lambda m: m >= F.col("from_month"))).alias("to_month"))
    so_far = F.sum(F.coalesce(F.try_element_at("gained", F.col("to_month")), F.lit(0))).over(Window.partitionBy(*by, "from_month").orderBy("to_month"))
    return ends.select(*by, "from_month", "to_month", so_far.cast("bigint").alias("customers"))


def customer_reach_any_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buying customers of each region for every span of months, so that any date filter of the dashboard is a lookup."""
    return reach(sell_in_values(spark, data_dir, ["region", "month", "customer"]), by=["region"])


# Every span counted on its own.
CUSTOMER_REACH_ANY_PERIOD_SQL = f"""WITH b AS (SELECT DISTINCT region, month, customer FROM ({CLEAN_SELL_IN_SQL}) si WHERE month IS NOT NULL AND customer IS NOT NULL),
m AS (SELECT DISTINCT region, month FROM b)
SELECT f.region, f.month AS from_month, t.month AS to_month, count(DISTINCT b.customer) AS customers
FROM m f JOIN m t ON t.region IS NOT DISTINCT FROM f.region AND t.month >= f.month
JOIN b ON b.region IS NOT DISTINCT FROM f.region AND b.month BETWEEN f.month AND t.month
GROUP BY ALL
"""
