"""Stock at distributors: how old it is, and what they earn on what they sell."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sellscope.functions.numbers import AMOUNT_TYPE
from sellscope.plans.etl import CLEAN_SELL_IN_SQL, CLEAN_SELL_OUT_SQL, sell_in_rows, sell_out_rows


def catalogue_sku(sku: Column) -> Column:
    """The product code as sell-in writes it: some sell-out files turn codes into numbers, with '.0' at the end."""
    return F.regexp_replace(sku, r"\.0\z", "")


def _month_number(month: Column) -> Column:
    return F.year(month) * 12 + F.month(month)


def match_oldest_first(bought: DataFrame, sold: DataFrame) -> DataFrame:
    """Match boxes sold to the oldest boxes bought, per sku.

    Both tables have sku, month and boxes (positive). Running totals lay the boxes of each side
    end to end; every total of either side cuts the line, so the boxes between two cuts share the
    next month of purchase and of sale to come. This takes one window over monthly rows where
    joining overlapping stretches would compare all months of a sku. Boxes unsold have no
    sold_month, and boxes sold beyond all purchases no bought_month.
    """
    upto = Window.partitionBy("sku").orderBy("month")
    sides = []
    for side, rows in (("bought_month", bought), ("sold_month", sold)):
        monthly = rows.where("sku is not null and month is not null and boxes > 0").groupBy("sku", "month").agg(F.sum("boxes").cast(AMOUNT_TYPE).alias("boxes"))
        months = {name: F.col("month") if name == side else F.lit(None).cast("date") for name in ("bought_month", "sold_month")}
        sides.append(monthly.select("sku", F.sum("boxes").over(upto).cast(AMOUNT_TYPE).alias("upto"), *[c.alias(n) for n, c in months.items()]))
    cuts = sides[0].union(sides[1]).groupBy("sku", "upto").agg(F.min("bought_month").alias("bought"), F.min("sold_month").alias("sold"))
    order = Window.partitionBy("sku").orderBy("upto")
    ahead = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return cuts.select(
        "sku",
        F.first("bought", ignorenulls=True).over(ahead).alias("bought_month"),
        F.first("sold", ignorenulls=True).over(ahead).alias("sold_month"),
        (F.col("upto") - F.lag("upto", 1, 0).over(order)).cast(AMOUNT_TYPE).alias("boxes"),
    )


def stock_ageing_by_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many months each product's boxes stay with distributors, and how old the unsold ones are.

    Boxes not sold yet are as old as the latest month of both feeds; where sales run ahead of
    purchases, months_held is negative.
    """
    bought = sell_in_rows(spark, data_dir, ["sku", "month", "quantity"]).select(catalogue_sku(F.col("sku")).alias("sku"), "month", F.col("quantity").cast(AMOUNT_TYPE).alias("boxes"))
    sold = sell_out_rows(spark, data_dir, ["sku", "month", "boxes"]).select(catalogue_sku(F.col("sku")).alias("sku"), "month", "boxes")
    matched = match_oldest_first(bought, sold)
    latest = matched.agg(F.max(F.greatest("bought_month", "sold_month"))).scalar()
    held = _month_number(F.coalesce("sold_month", latest)) - _month_number(F.col("bought_month"))
    return matched.select("sku", "bought_month", "sold_month", "boxes", held.cast("int").alias("months_held"))


def monthly_prices(sell_in: DataFrame) -> DataFrame:
    """Each sku's prices as one sorted array of (month, price): value over boxes of a month, where both are positive."""
    totals = sell_in.where("sku is not null and month is not null").groupBy("sku", "month").agg(F.sum("amount").cast("double").alias("amount"), F.sum("quantity").cast("double").alias("boxes"))
    price = F.struct(F.col("month").alias("month"), (F.col("amount") / F.when(F.col("boxes") > 0, F.col("boxes"))).alias("price"))
    return totals.where("amount > 0 and boxes > 0").groupBy("sku").agg(F.array_sort(F.collect_list(price)).alias("prices"))


def value_at_last_price(lines: DataFrame, prices: DataFrame) -> DataFrame:
    """Add to each line the latest price of its sku up to its month, what its boxes cost at it, and the markup.

    Prices arrive as one short array for each sku, so lines are joined on the sku alone and every
    line stays one row. A sku without an earlier price leaves the columns null.
    """
    known = lines.join(prices.withColumnRenamed("sku", "priced_sku"), F.col("sku") == F.col("priced_sku"), "left")
    last = F.try_element_at(F.filter("prices", lambda p: p.month <= F.col("month")), F.lit(-1))
    cost = F.col("last.price") * F.col("boxes").cast("double")
    return known.withColumn("last", last).select(
        *lines.columns,
        F.col("last.month").alias("price_month"),
        F.col("last.price").alias("price"),
        cost.alias("cost"),
        F.try_divide(F.col("amount").cast("double"), cost).alias("markup"),
    )


def sell_out_at_last_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """What distributors earn on each sale: every sell-out line beside the latest price the maker charged by then."""
    bought = sell_in_rows(spark, data_dir, ["sku", "month", "amount", "quantity"]).withColumn("sku", catalogue_sku(F.col("sku")))
    lines = sell_out_rows(spark, data_dir, ["distributor", "sku", "month", "amount", "boxes"]).withColumn("sku", catalogue_sku(F.col("sku")))
    return value_at_last_price(lines, monthly_prices(bought))


# Overlaps of the two running totals, found by joining all months of a sku.
STOCK_AGEING_BY_SKU_SQL = rf"""WITH
b AS (SELECT regexp_replace(sku, '\.0\z', '') AS sku, month, sum(CAST(quantity AS DECIMAL(24,6))) AS boxes FROM ({CLEAN_SELL_IN_SQL})
  WHERE quantity > 0 AND sku IS NOT NULL AND month IS NOT NULL GROUP BY 1, 2),
s AS (SELECT regexp_replace(sku, '\.0\z', '') AS sku, month, sum(boxes) AS boxes FROM ({CLEAN_SELL_OUT_SQL})
  WHERE boxes > 0 AND sku IS NOT NULL AND month IS NOT NULL GROUP BY 1, 2),
bt AS (SELECT *, sum(boxes) OVER (PARTITION BY sku ORDER BY month) AS e FROM b),
st AS (SELECT *, sum(boxes) OVER (PARTITION BY sku ORDER BY month) AS e FROM s),
bs AS (SELECT sku, month, e - boxes AS a, e FROM bt UNION ALL SELECT sku, NULL, coalesce((SELECT max(e) FROM bt WHERE bt.sku = st.sku), 0), 1e17 FROM st GROUP BY sku),
ss AS (SELECT sku, month, e - boxes AS a, e FROM st UNION ALL SELECT sku, NULL, coalesce((SELECT max(e) FROM st WHERE st.sku = bt.sku), 0), 1e17 FROM bt GROUP BY sku),
j AS (SELECT bs.sku, bs.month AS bought_month, ss.month AS sold_month, CAST(least(bs.e, ss.e) - greatest(bs.a, ss.a) AS DECIMAL(24,6)) AS boxes
  FROM bs JOIN ss ON bs.sku = ss.sku AND bs.a < ss.e AND ss.a < bs.e WHERE bs.month IS NOT NULL OR ss.month IS NOT NULL),
l AS (SELECT max(month) AS latest FROM (SELECT month FROM b UNION ALL SELECT month FROM s))
SELECT sku, bought_month, sold_month, boxes, CAST(date_diff('month', bought_month, coalesce(sold_month, latest)) AS INT) AS months_held FROM j, l
"""

SELL_OUT_AT_LAST_PRICE_SQL = rf"""WITH
p AS (SELECT regexp_replace(sku, '\.0\z', '') AS sku, month, CAST(sum(amount) AS DOUBLE) / CAST(sum(quantity) AS DOUBLE) AS price
  FROM ({CLEAN_SELL_IN_SQL}) WHERE sku IS NOT NULL AND month IS NOT NULL GROUP BY 1, 2 HAVING sum(amount) > 0 AND sum(quantity) > 0),
o AS (SELECT line_id, extract_id, distributor, regexp_replace(sku, '\.0\z', '') AS sku, month, amount, boxes FROM ({CLEAN_SELL_OUT_SQL})),
v AS (SELECT o.*, p.month AS price_month, p.price, p.price * CAST(o.boxes AS DOUBLE) AS cost FROM o ASOF LEFT JOIN p ON o.sku = p.sku AND o.month >= p.month)
SELECT *, CAST(amount AS DOUBLE) / nullif(cost, 0) AS markup FROM v
"""
