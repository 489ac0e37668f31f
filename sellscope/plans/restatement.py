"""How late and corrected extracts restated each month's totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sellscope.functions.numbers import AMOUNT_TYPE
from sellscope.operators.lineage import dedupe_lines
from sellscope.plans.etl import CLEAN_SELL_IN_SQL, CLEAN_SELL_OUT_SQL, LIVE_LINES_SQL, kept_sell_in, kept_sell_out
from sellscope.sources import tables


def first_after(moment: Column) -> Column:
    """First day of the calendar month after a moment's."""
    return F.add_months(F.trunc(moment, "month"), 1)


def totals_over_time(lines: DataFrame, files: DataFrame, last: Column) -> DataFrame:
    """Lines and amount of every month as known at each month end up to ``last``.

    ``lines`` has side, extract_id, month, amount and loaded_at, each clean line once,
    those of replaced extracts included. A line adds to its month when it is loaded and
    takes itself off when the extract that replaces its own is delivered. Only these
    changes, summed by month end, are carried forward over the calendar.
    """
    replaced = files.where("supersedes_id is not null").groupBy("supersedes_id").agg(first_after(F.min("delivered_at")).alias("gone"))
    arrived = lines.where("month is not null").groupBy("side", "extract_id", "month", first_after(F.col("loaded_at")).alias("as_of"))
    arrived = arrived.agg(F.count(F.lit(1)).alias("lines"), F.sum("amount").cast(AMOUNT_TYPE).alias("amount"))
    held = arrived.join(replaced, arrived.extract_id == replaced.supersedes_id, "left").where("gone is null or gone > as_of")
    change = lambda at, sign: F.struct(F.col(at).alias("as_of"), (sign * F.col("lines")).alias("lines"), (sign * F.col("amount")).cast(AMOUNT_TYPE).alias("amount"))
    changes = held.select("side", "month", F.inline(F.array(change("as_of", 1), change("gone", -1)))).where("as_of is not null")
    changes = changes.groupBy("side", "month", "as_of").agg(F.sum("lines").alias("lines"), F.sum("amount").alias("amount"))

    order = Window.partitionBy("side", "month").orderBy("as_of")
    known = changes.select(
        "side",
        "month",
        "as_of",
        F.coalesce(F.add_months(F.lead("as_of").over(order), -1), last).alias("until"),
        F.sum("lines").over(order).alias("lines"),
        F.sum("amount").over(order).cast(AMOUNT_TYPE).alias("amount"),
    ).where("lines > 0")
    every = known.select("side", F.explode(F.expr("sequence(as_of, until, interval 1 month)")).alias("as_of"), "month", "lines", "amount")
    follows = F.lag("as_of").over(order) == F.add_months("as_of", -1)
    return every.withColumn("restated", F.when(follows, F.col("amount") - F.lag("amount").over(order)).cast(AMOUNT_TYPE))


def restatement_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each month's sell-in and sell-out totals were known to be at every later month end."""
    raw = {"sell_in": tables.read_sellin_lines(spark, data_dir), "sell_out": tables.read_sellout_lines(spark, data_dir)}
    files = tables.read_extract_files(spark, data_dir)
    moments = raw["sell_in"].select("loaded_at").union(raw["sell_out"].select("loaded_at")).union(files.select("delivered_at"))
    last = moments.agg(first_after(F.max("loaded_at"))).scalar()
    columns = ["line_id", "extract_id", "month", "amount", "loaded_at"]
    kept = {"sell_in": kept_sell_in(raw["sell_in"]), "sell_out": kept_sell_out(raw["sell_out"])}
    sell_in, sell_out = (dedupe_lines(rows.select(F.lit(side).alias("side"), *columns)) for side, rows in kept.items())
    return totals_over_time(sell_in.union(sell_out), files, last)


def _known_sql(clean: str, table: str) -> str:
    """The clean rows of a feed with those of replaced extracts."""
    return clean.replace(LIVE_LINES_SQL.format(table=table), f"SELECT DISTINCT * FROM {table}")


# Totals as known at each month end, computed anew for every month end.
RESTATEMENT_HISTORY_SQL = f"""WITH l AS (
  SELECT 'sell_in' AS side, extract_id, month, amount, loaded_at FROM ({_known_sql(CLEAN_SELL_IN_SQL, "sellin_lines")}) a
  UNION ALL SELECT 'sell_out', extract_id, month, amount, loaded_at FROM ({_known_sql(CLEAN_SELL_OUT_SQL, "sellout_lines")}) b),
r AS (SELECT loaded_at AS t FROM sellin_lines UNION ALL SELECT loaded_at FROM sellout_lines),
e AS (SELECT min(t) AS a, greatest(max(t), (SELECT max(delivered_at) FROM extract_files)) AS b FROM r),
c AS (SELECT CAST(unnest(generate_series(date_trunc('month', a) + INTERVAL 1 MONTH, date_trunc('month', b) + INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS DATE) AS as_of FROM e),
k AS (SELECT side, as_of, month, count(*) AS lines, CAST(sum(amount) AS DECIMAL(24,6)) AS amount FROM c JOIN l ON l.loaded_at < c.as_of
  WHERE month IS NOT NULL AND NOT EXISTS (SELECT 1 FROM extract_files f WHERE f.supersedes_id = l.extract_id AND f.delivered_at < c.as_of)
  GROUP BY side, as_of, month)
SELECT k.side, k.as_of, k.month, k.lines, k.amount, k.amount - p.amount AS restated
FROM k LEFT JOIN k p ON p.side = k.side AND p.month = k.month AND p.as_of = k.as_of - INTERVAL 1 MONTH
"""
