"""Who buys and who reports: customer churn and distributor coverage by month."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sellscope.plans.etl import CLEAN_SELL_IN_SQL, CLEAN_SELL_OUT_SQL, sell_in_values, sell_out_values

LAPSE = 3


def _months(df: DataFrame) -> list[dt.date]:
    """The calendar months that a table has rows in; a short list however large the table."""
    return sorted(r[0] for r in df.select("month").where(F.col("month").isNotNull()).distinct().collect())


def churn(rows: DataFrame, lapse: int = LAPSE) -> DataFrame:
    """Customers buying, gained and stopped per month and region.

    ``rows`` has month, region and customer; copies change nothing. Months are counted
    among those with rows. A customer is gained when it bought in none of the ``lapse``
    months before, and has stopped when it last bought ``lapse`` months ago.
    """
    months = _months(rows)
    if not months:
        return rows.select("month", "region", *[F.lit(0).cast("bigint").alias(c) for c in ("buyers", "gained", "stopped")]).limit(0)
    calendar = F.lit(months)
    place = F.array_position(calendar, F.col("month")).cast("int")
    bought = rows.where(F.col("customer").isNotNull() & F.col("month").isNotNull()).select("region", "customer", place.alias("place")).distinct()
    own = Window.partitionBy("region", "customer").orderBy("place")
    before, after = F.lag("place").over(own), F.lead("place").over(own)
    flagged = bought.select(
        "region",
        "place",
        F.coalesce(F.col("place") - before > lapse, F.lit(True)).cast("int").alias("gained"),
        F.coalesce(after - F.col("place") > lapse, F.lit(True)).cast("int").alias("stopped"),
    )
    zero = F.lit(0)
    now = flagged.select("place", "region", F.lit(1).alias("buyers"), "gained", zero.alias("stopped"))
    later = flagged.where((F.col("stopped") == 1) & (F.col("place") + lapse <= len(months)))
    later = later.select((F.col("place") + lapse).alias("place"), "region", zero.alias("buyers"), zero.alias("gained"), "stopped")
    every = rows.where(F.col("month").isNotNull()).select("region").distinct()
    every = every.select(F.explode(F.sequence(F.lit(1), F.lit(len(months)))).alias("place"), "region", zero.alias("buyers"), zero.alias("gained"), zero.alias("stopped"))
    total = now.union(later).union(every).groupBy("place", "region").agg(*[F.sum(c).alias(c) for c in ("buyers", "gained", "stopped")])
    return total.select(F.element_at(calendar, F.col("place")).alias("month"), "region", "buyers", "gained", "stopped")


def customer_churn_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers gained and lost per month and region of the clean sell-in."""
    return churn(sell_in_values(spark, data_dir, ["month", "region", "customer"]))


def _sku(column: str) -> Column:
    """A SKU without the ``.0`` that spreadsheets add."""
    return F.regexp_replace(column, r"\.0\z", "")


def distributor_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the sell-in SKU catalogue that each distributor reported, month by month from its first."""
    catalogue = sell_in_values(spark, data_dir, ["sku"]).select(_sku("sku").alias("known")).where("known is not null").distinct()
    size = catalogue.count()
    sold = sell_out_values(spark, data_dir, ["distributor", "month", "sku"]).where("month is not null")
    months = _months(sold)
    lines = sold.where("distributor is not null").select("distributor", "month", _sku("sku").alias("sku")).distinct()
    reported = lines.join(catalogue, lines.sku == catalogue.known).select("distributor", "month", F.lit(1).alias("skus"))
    first = lines.groupBy("distributor").agg(F.min("month").alias("first"))
    every = first.select("distributor", F.explode(F.filter(F.lit(months).cast("array<date>"), lambda m: m >= F.col("first"))).alias("month"), F.lit(0).alias("skus"))
    found = reported.union(every).groupBy("distributor", "month").agg(F.sum("skus").alias("skus_reported"))
    whole = F.lit(size).cast("bigint")
    return found.select("distributor", "month", "skus_reported", whole.alias("catalogue_skus"), F.try_divide(F.col("skus_reported").cast("double"), whole).alias("coverage"))


CUSTOMER_CHURN_MONTHLY_SQL = f"""WITH si AS ({CLEAN_SELL_IN_SQL}),
m AS (SELECT month, row_number() OVER (ORDER BY month) AS i FROM (SELECT DISTINCT month FROM si WHERE month IS NOT NULL)),
b AS (SELECT DISTINCT i, region, customer FROM si JOIN m USING (month) WHERE customer IS NOT NULL),
g AS (SELECT m.month, m.i, r.region FROM m CROSS JOIN (SELECT DISTINCT region FROM si) r)
SELECT g.month, g.region,
  (SELECT count(*) FROM b WHERE b.i = g.i AND b.region IS NOT DISTINCT FROM g.region) AS buyers,
  (SELECT count(*) FROM b WHERE b.i = g.i AND b.region IS NOT DISTINCT FROM g.region AND NOT EXISTS (SELECT 1 FROM b p
     WHERE p.customer = b.customer AND p.region IS NOT DISTINCT FROM b.region AND p.i BETWEEN b.i - 3 AND b.i - 1)) AS gained,
  (SELECT count(*) FROM b WHERE b.i = g.i - 3 AND b.region IS NOT DISTINCT FROM g.region AND NOT EXISTS (SELECT 1 FROM b p
     WHERE p.customer = b.customer AND p.region IS NOT DISTINCT FROM b.region AND p.i BETWEEN b.i + 1 AND b.i + 3)) AS stopped
FROM g
"""

DISTRIBUTOR_COVERAGE_SQL = f"""WITH si AS ({CLEAN_SELL_IN_SQL}), so AS ({CLEAN_SELL_OUT_SQL}),
c AS (SELECT DISTINCT regexp_replace(sku, '\\.0$', '') AS sku FROM si WHERE sku IS NOT NULL),
s AS (SELECT distributor, month, regexp_replace(sku, '\\.0$', '') AS sku FROM so WHERE month IS NOT NULL),
f AS (SELECT distributor, min(month) AS first FROM s WHERE distributor IS NOT NULL GROUP BY distributor)
SELECT f.distributor, m.month, count(DISTINCT c.sku) AS skus_reported, (SELECT count(*) FROM c) AS catalogue_skus,
  CAST(count(DISTINCT c.sku) AS DOUBLE) / nullif((SELECT count(*) FROM c), 0) AS coverage
FROM f JOIN (SELECT DISTINCT month FROM s) m ON m.month >= f.first
LEFT JOIN s ON s.distributor = f.distributor AND s.month = m.month LEFT JOIN c ON c.sku = s.sku
GROUP BY f.distributor, m.month
"""
