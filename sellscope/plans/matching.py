"""Sell-out products whose codes the catalogue lacks, linked to it by their names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sellscope.functions.numbers import AMOUNT_TYPE
from sellscope.plans.etl import CLEAN_SELL_IN_SQL, CLEAN_SELL_OUT_SQL, sell_in_values, sell_out_rows

LEAST_PERCENT = 60


def name_words(name: Column) -> Column:
    """Distinct words of a product name: runs of letters and digits, in lower case."""
    return F.array_remove(F.array_distinct(F.split(F.lower(name), r"[^\p{L}\p{N}]+")), "")


def similar_names(left: DataFrame, right: DataFrame, least_percent: int = LEAST_PERCENT) -> DataFrame:
    """Pairs of names that share at least ``least_percent`` of all words either has.

    Both inputs have distinct names in ``name``. Returns left_name, right_name and similarity
    (0 to 1). Names so similar must share one of their few rarest words, so only names that
    meet in such a word are compared, and no pair is lost. Names without words match nothing.
    """
    both = left.select("name", F.lit(True).alias("is_left")).union(right.select("name", F.lit(False)))
    words = both.withColumn("words", name_words(F.col("name"))).select("*", F.explode("words").alias("word"))
    uses = words.groupBy("word").agg(F.count(F.lit(1)).alias("uses"))
    ordered = words.join(uses, "word").groupBy("is_left", "name").agg(F.sort_array(F.collect_list(F.struct("uses", "word"))).word.alias("words"))
    size = F.size("words")
    # Of n words a partner holds at least this share, so the two meet within the rest and one more.
    rarest = F.slice("words", 1, size - F.ceil(size * least_percent / 100).cast("int") + 1)
    keyed = ordered.select("is_left", "name", "words", F.explode(rarest).alias("word"))
    side = lambda is_left, name: keyed.where(F.col("is_left") == is_left).select("word", F.col("name").alias(f"{name}_name"), F.col("words").alias(f"{name}_words"))
    lengths = [F.size("left_words"), F.size("right_words")]
    near = F.least(*lengths) * 100 >= F.greatest(*lengths) * least_percent
    met = side(True, "left").join(side(False, "right"), "word").where(near).drop("word").distinct()
    shared = F.size(F.array_intersect("left_words", "right_words"))
    every = lengths[0] + lengths[1] - shared
    return met.where(shared * 100 >= every * least_percent).select("left_name", "right_name", (shared / every).alias("similarity"))


def match_products(sell_in: DataFrame, sell_out: DataFrame, least_percent: int = LEAST_PERCENT) -> DataFrame:
    """The most similar catalogue product of every sell-out name sold without a code of the catalogue.

    ``sell_in`` (sku, product_name) is the catalogue; ``sell_out`` has sku, product_name and amount.
    Of equally similar products the smaller sku, then name, wins. A name without a similar
    product stays, with nulls; lines without a name can't be matched and are left out.
    """
    catalogue = sell_in.where("sku is not null").select("sku", F.col("product_name").alias("catalogue_name")).distinct()
    unknown = sell_out.where("product_name is not null").join(catalogue.select("sku").distinct(), "sku", "left_anti")
    sold = unknown.groupBy("product_name").agg(F.count(F.lit(1)).alias("lines"), F.sum("amount").cast(AMOUNT_TYPE).alias("amount"))
    names = catalogue.where("catalogue_name is not null").select(F.col("catalogue_name").alias("name")).distinct()
    pairs = similar_names(sold.select(F.col("product_name").alias("name")), names, least_percent)
    found = pairs.join(catalogue, F.col("right_name") == F.col("catalogue_name"))
    place = F.row_number().over(Window.partitionBy("left_name").orderBy(F.desc("similarity"), "sku", "catalogue_name"))
    best = found.withColumn("place", place).where("place = 1")
    return sold.join(best, F.col("product_name") == F.col("left_name"), "left").select("product_name", "lines", "amount", "sku", "catalogue_name", "similarity")


def product_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sell-out names sold without a code of the sell-in catalogue, with the product they most likely are, to recover its series."""
    sell_in = sell_in_values(spark, data_dir, ["sku", "product_name"])
    return match_products(sell_in, sell_out_rows(spark, data_dir, ["sku", "product_name", "amount"]))


# Every unknown name against every catalogue name.
PRODUCT_NAME_MATCHES_SQL = rf"""WITH cat AS (SELECT DISTINCT sku, product_name AS catalogue_name FROM ({CLEAN_SELL_IN_SQL}) si WHERE sku IS NOT NULL),
sold AS (SELECT product_name, count(*) AS lines, CAST(sum(amount) AS DECIMAL(24,6)) AS amount FROM ({CLEAN_SELL_OUT_SQL}) so
  WHERE product_name IS NOT NULL AND NOT EXISTS (SELECT 1 FROM cat WHERE cat.sku = so.sku) GROUP BY product_name),
w AS (SELECT name, list_filter(list_distinct(regexp_split_to_array(lower(name), '[^\p{{L}}\p{{N}}]+')), lambda x: x <> '') AS words
  FROM (SELECT product_name AS name FROM sold UNION SELECT catalogue_name FROM cat) n WHERE name IS NOT NULL),
p AS (SELECT s.product_name, c.sku, c.catalogue_name, len(list_intersect(a.words, b.words)) AS k, len(a.words) + len(b.words) AS n
  FROM sold s JOIN w a ON a.name = s.product_name CROSS JOIN cat c JOIN w b ON b.name = c.catalogue_name),
best AS (SELECT *, k / (n - k) AS similarity FROM p WHERE k > 0 AND k * 100 >= (n - k) * {LEAST_PERCENT}
  QUALIFY row_number() OVER (PARTITION BY product_name ORDER BY k / (n - k) DESC, sku, catalogue_name) = 1)
SELECT s.product_name, s.lines, s.amount, b.sku, b.catalogue_name, b.similarity FROM sold s LEFT JOIN best b ON b.product_name = s.product_name
"""
