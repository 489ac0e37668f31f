"""Products to offer: what a customer's channel buys and the customer doesn't."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellscope.plans.etl import CLEAN_SELL_IN_SQL, sell_in_values

OFFERS = 5


def channel_gaps(rows: DataFrame, k: int = OFFERS) -> DataFrame:
    """The ``k`` SKUs most bought in a customer's channel that the customer doesn't buy.

    ``rows`` has channel, customer and sku; copies change nothing, and rows without a
    customer or SKU are left out. Each channel ranks its SKUs once, by customers who buy
    them, then by SKU. A customer takes the first ones that it lacks, so customers
    never meet each other and rows hold at most the SKU catalogue.
    """
    known = rows.where("customer is not null and sku is not null")
    bought = known.groupBy("customer").agg(F.collect_set("channel").alias("channels"), F.collect_set("sku").alias("own"))
    members = bought.select(F.explode("channels").alias("channel"), "customer", "own")
    buyers = members.select("channel", F.explode("own").alias("sku")).groupBy("channel", "sku").agg(F.count(F.lit(1)).alias("buyers"))
    ranking = buyers.groupBy("channel").agg(F.array_sort(F.collect_list(F.struct((-F.col("buyers")).alias("order"), "sku", "buyers"))).alias("ranking"))
    sizes = members.groupBy(F.col("channel").alias("of")).agg(F.count(F.lit(1)).alias("customers"))
    ranking = ranking.join(sizes, F.col("channel") == F.col("of")).select("of", "customers", "ranking")
    offers = members.join(ranking, F.col("channel") == F.col("of")).select(
        "channel", "customer", "customers", "ranking", F.posexplode(F.slice(F.array_except("ranking.sku", "own"), 1, k)).alias("place", "sku")
    )
    count = F.element_at("ranking.buyers", F.array_position("ranking.sku", F.col("sku")).cast("int"))
    offers = offers.select("channel", "customer", (F.col("place") + 1).alias("rank"), "sku", count.alias("buyers"), "customers")
    return offers.select("channel", "customer", "rank", "sku", "buyers", (F.col("buyers") / F.col("customers")).alias("reach"))


def cross_sell_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five products to offer to each customer in each of its channels."""
    return channel_gaps(sell_in_values(spark, data_dir, ["channel", "customer", "sku"]))


# Each customer against every SKU of its channels.
CROSS_SELL_GAPS_SQL = f"""WITH si AS (SELECT DISTINCT channel, customer, sku FROM ({CLEAN_SELL_IN_SQL}) c WHERE customer IS NOT NULL AND sku IS NOT NULL),
b AS (SELECT DISTINCT customer, sku FROM si),
m AS (SELECT DISTINCT channel, customer FROM si WHERE channel IS NOT NULL),
n AS (SELECT channel, sku, count(*) AS buyers FROM m JOIN b USING (customer) GROUP BY channel, sku),
g AS (SELECT m.channel, m.customer, n.sku, n.buyers, row_number() OVER (PARTITION BY m.channel, m.customer ORDER BY n.buyers DESC, n.sku) AS rank
  FROM m JOIN n USING (channel) WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.customer = m.customer AND b.sku = n.sku))
SELECT channel, customer, CAST(rank AS INT) AS rank, sku, buyers,
  CAST(buyers AS DOUBLE) / (SELECT count(*) FROM m WHERE m.channel = g.channel) AS reach
FROM g WHERE rank <= 5
"""
