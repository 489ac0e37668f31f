"""What drives sell-in growth: volume, price, and products entering or leaving."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellscope.functions.numbers import AMOUNT_TYPE
from sellscope.plans.etl import CLEAN_SELL_IN_SQL, sell_in_rows
from sellscope.plans.kpis import GROWTH_MONTHS


def growth_drivers(rows: DataFrame, n: int = GROWTH_MONTHS) -> DataFrame:
    """Split each SKU's change between the last two periods of ``n`` months with rows into its causes.

    ``rows`` has sku, month, amount and quantity. A SKU with boxes in both periods changed
    by volume (at the old price) and price (on the new volume); any other by range, as it
    entered or left. The effects add up to the change. Too few months give no rows.
    """
    monthly = rows.groupBy("sku", "month").agg(F.sum("amount").alias("amount"), F.sum("quantity").alias("boxes"))
    months = monthly.select("month").distinct().orderBy(F.desc("month")).limit(2 * n)
    place = F.array_position(months.agg(F.sort_array(F.collect_list("month"), asc=False)).scalar(), F.col("month"))
    placed = monthly.withColumn("place", place).where((F.col("place") > 0) & (months.agg(F.count(F.lit(1))).scalar() == 2 * n))
    of = lambda period, value, kind: F.coalesce(F.sum(F.when(period, F.col(value))), F.lit(0)).cast(kind)
    recent, prior = F.col("place") <= n, F.col("place") > n
    sums = placed.groupBy("sku").agg(
        of(prior, "amount", AMOUNT_TYPE).alias("prior_amount"),
        of(recent, "amount", AMOUNT_TYPE).alias("recent_amount"),
        of(prior, "boxes", "bigint").alias("prior_boxes"),
        of(recent, "boxes", "bigint").alias("recent_boxes"),
    )
    total = sums.agg(F.sum("prior_amount")).scalar().cast("double")
    change = (F.col("recent_amount") - F.col("prior_amount")).cast("double")
    both = (F.col("prior_boxes") != 0) & (F.col("recent_boxes") != 0)
    old, new = (F.col(f"{p}_amount").cast("double") / F.col(f"{p}_boxes") for p in ("prior", "recent"))
    return sums.select(
        *sums.columns,
        F.when(both, (F.col("recent_boxes") - F.col("prior_boxes")) * old).otherwise(0.0).alias("volume_effect"),
        F.when(both, (new - old) * F.col("recent_boxes")).otherwise(0.0).alias("price_effect"),
        F.when(both, 0.0).otherwise(change).alias("range_effect"),
        (F.try_divide(change, total) * 100).alias("growth_points"),
    )


def sell_in_growth_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume, price and range effects behind the sell-in period growth, per SKU."""
    return growth_drivers(sell_in_rows(spark, data_dir, ["sku", "month", "amount", "quantity"]))


# Growth effects per SKU between the last three months with rows and the three before.
SELL_IN_GROWTH_DRIVERS_SQL = f"""WITH si AS ({CLEAN_SELL_IN_SQL}),
m AS (SELECT month, row_number() OVER (ORDER BY month DESC) AS i, count(*) OVER () AS months FROM (SELECT DISTINCT month FROM si)),
s AS (SELECT sku, CAST(coalesce(sum(amount) FILTER (i > 3), 0) AS DECIMAL(24,6)) AS pa, CAST(coalesce(sum(amount) FILTER (i <= 3), 0) AS DECIMAL(24,6)) AS ra,
    CAST(coalesce(sum(quantity) FILTER (i > 3), 0) AS BIGINT) AS pb, CAST(coalesce(sum(quantity) FILTER (i <= 3), 0) AS BIGINT) AS rb
  FROM si JOIN m USING (month) WHERE i <= 6 AND months >= 6 GROUP BY sku)
SELECT sku, pa AS prior_amount, ra AS recent_amount, pb AS prior_boxes, rb AS recent_boxes,
  CASE WHEN pb <> 0 AND rb <> 0 THEN (rb - pb) * (CAST(pa AS DOUBLE) / pb) ELSE 0 END AS volume_effect,
  CASE WHEN pb <> 0 AND rb <> 0 THEN (CAST(ra AS DOUBLE) / rb - CAST(pa AS DOUBLE) / pb) * rb ELSE 0 END AS price_effect,
  CASE WHEN pb <> 0 AND rb <> 0 THEN 0 ELSE CAST(ra - pa AS DOUBLE) END AS range_effect,
  CAST(ra - pa AS DOUBLE) / nullif(CAST((SELECT sum(pa) FROM s) AS DOUBLE), 0) * 100 AS growth_points
FROM s
"""
