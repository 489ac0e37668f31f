"""Extract-file health: reconciliation, quality profile, re-delivery diffs, lateness.

These jobs read raw lines (repeats included unless stated) and the extract
catalogue. Per-extract counts are hash aggregates with map-side partial
steps, so one extract carrying a large share of the lines is combined inside
each task before the shuffle. Joins only ever meet file-level aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sellscope.functions.months import parse_sell_in_month, parse_sell_out_date
from sellscope.functions.numbers import COUNT_TEXT, dot_decimal, is_blank_measure, stripped_decimal
from sellscope.operators.lineage import superseded_ids
from sellscope.plans.etl import (
    CLEAN_SELL_IN_SQL,
    CLEAN_SELL_OUT_SQL,
    QUARANTINE_SELL_IN_SQL,
    QUARANTINE_SELL_OUT_SQL,
    RAW_CHECKED_SELL_IN_SQL,
    RAW_CHECKED_SELL_OUT_SQL,
    SQL_COUNT,
    SQL_DOT_DECIMAL,
    SQL_STRIPPED,
    sell_in_rows,
    sell_out_rows,
)
from sellscope.sources import tables

# Raw columns compared when a re-delivered extract is diffed against the one it replaces.
SELL_IN_COMPARED = [
    "month_text", "operation", "business_line", "country", "region", "customer", "state", "production_line",
    "pack_weight", "pack_format", "product_name", "product_group", "product_type", "city", "channel",
    "regional_manager", "salesperson", "sku", "amount", "net_weight", "quantity",
]
SELL_OUT_COMPARED = [
    "month_text", "distributor", "outlet_state", "outlet_city", "segment", "sku", "product_name",
    "amount", "units", "boxes",
]


def _feeds(spark: SparkSession, data_dir: str, cols: list[str]) -> DataFrame:
    si = tables.read_sellin_lines(spark, data_dir).select(F.lit("sell_in").alias("feed"), *cols)
    so = tables.read_sellout_lines(spark, data_dir).select(F.lit("sell_out").alias("feed"), *cols)
    return si.unionByName(so)


def extract_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each delivered file against the rows found for it: counts, status, superseded flag."""
    files = tables.read_extract_files(spark, data_dir)
    lines = _feeds(spark, data_dir, ["extract_id", "line_id"])
    per_line = lines.groupBy("feed", "extract_id", "line_id").agg(F.count(F.lit(1)).alias("n"))
    found = per_line.groupBy("feed", "extract_id").agg(
        F.sum("n").alias("found_rows"), F.count(F.lit(1)).alias("distinct_lines")
    )
    flagged = superseded_ids(files).distinct().withColumn("superseded", F.lit(True))
    j = files.join(found, on=["feed", "extract_id"], how="left").join(flagged, on="extract_id", how="left")
    found_rows = F.coalesce(F.col("found_rows"), F.lit(0)).cast("bigint")
    distinct_lines = F.coalesce(F.col("distinct_lines"), F.lit(0)).cast("bigint")
    status = (
        F.when(F.col("declared_rows").isNull(), F.lit("undeclared"))
        .when(F.col("declared_rows") == found_rows, F.lit("ok"))
        .otherwise(F.lit("mismatch"))
    )
    return j.select(
        "extract_id",
        "feed",
        "period_month",
        "declared_rows",
        found_rows.alias("found_rows"),
        distinct_lines.alias("distinct_lines"),
        (found_rows - distinct_lines).alias("repeated_rows"),
        status.alias("status"),
        F.coalesce(F.col("superseded"), F.lit(False)).alias("superseded"),
    )


def _reads_no_number(c: Column) -> Column:
    parsed = F.when(c.rlike(COUNT_TEXT), c.try_cast("decimal(38,6)")).try_cast("bigint")
    return parsed.isNull()


def extract_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per extract found in the line tables: counts of unreadable or missing values."""

    def flags(feed: str, df: DataFrame) -> DataFrame:
        amount = F.col("amount")
        blank = is_blank_measure(amount)
        if feed == "sell_in":
            bad_month = parse_sell_in_month(F.col("month_text")).isNull()
            unreadable = ~blank & dot_decimal(amount).isNull()
            count_col = "quantity"
        else:
            bad_month = parse_sell_out_date(F.col("month_text")).isNull()
            unreadable = ~blank & stripped_decimal(amount).isNull()
            count_col = "units"
        return df.select(
            "extract_id",
            F.lit(feed).alias("feed"),
            bad_month.alias("bad_month"),
            blank.alias("null_amount"),
            unreadable.alias("unreadable_amount"),
            _reads_no_number(F.col(count_col)).alias("zero_count"),
            F.col("sku").isNull().alias("null_sku"),
        )

    rows = flags("sell_in", tables.read_sellin_lines(spark, data_dir)).unionByName(
        flags("sell_out", tables.read_sellout_lines(spark, data_dir))
    )
    names = ["bad_month", "null_amount", "unreadable_amount", "zero_count", "null_sku"]
    g = rows.groupBy("extract_id", "feed").agg(
        F.count(F.lit(1)).alias("rows"), *[F.count(F.when(F.col(n), 1)).alias(n) for n in names]
    )
    return g.select("extract_id", "feed", *[F.col(c).cast("bigint") for c in ["rows", *names]])


def superseded_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each re-delivered extract changed against the extract it replaces.

    Only lines of extracts in a (new, old) pair survive the join against the
    small pair list. Lines then meet on ``(pair, line_id)`` in one aggregate
    that keeps each side's compared columns as a struct (identical copies of
    a line collapse there, so no separate deduplication is needed); no
    pairwise comparison within a group is made.
    """
    files = tables.read_extract_files(spark, data_dir)
    pairs = files.where(F.col("supersedes_id").isNotNull()).select(
        F.col("extract_id").alias("new_id"), "supersedes_id", "feed"
    )

    def sides(feed: str, lines: DataFrame, compared: list[str]) -> DataFrame:
        lines = lines.select("line_id", "extract_id", *compared)
        content = F.struct(*[F.col(c) for c in compared])
        p = pairs.where(F.col("feed") == feed)
        new = lines.join(p, lines["extract_id"] == p["new_id"]).select(
            "new_id", "line_id", F.lit(None).cast("int").alias("is_old"), content.alias("c")
        )
        old = lines.join(p, lines["extract_id"] == p["supersedes_id"]).select(
            "new_id", "line_id", F.lit(1).alias("is_old"), content.alias("c")
        )
        both = new.unionByName(old)
        per_line = both.groupBy("new_id", "line_id").agg(
            F.max(F.when(F.col("is_old").isNull(), F.col("c"))).alias("c_new"),
            F.max(F.when(F.col("is_old") == 1, F.col("c"))).alias("c_old"),
            F.count(F.when(F.col("is_old").isNull(), 1)).alias("n_new"),
            F.count(F.col("is_old")).alias("n_old"),
        )
        return per_line.groupBy("new_id").agg(
            F.count(F.when((F.col("n_new") > 0) & (F.col("n_old") > 0) & F.col("c_new").eqNullSafe(F.col("c_old")), 1)).alias("same"),
            F.count(F.when((F.col("n_new") > 0) & (F.col("n_old") > 0) & ~F.col("c_new").eqNullSafe(F.col("c_old")), 1)).alias("changed"),
            F.count(F.when((F.col("n_new") == 0) & (F.col("n_old") > 0), 1)).alias("dropped"),
            F.count(F.when((F.col("n_new") > 0) & (F.col("n_old") == 0), 1)).alias("added"),
        )

    counts = sides("sell_in", tables.read_sellin_lines(spark, data_dir), SELL_IN_COMPARED).unionByName(
        sides("sell_out", tables.read_sellout_lines(spark, data_dir), SELL_OUT_COMPARED)
    )
    j = pairs.join(counts, on="new_id", how="left")
    return j.select(
        F.col("new_id").alias("extract_id"),
        "supersedes_id",
        "feed",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ["same", "changed", "dropped", "added"]],
    )


def delay_days(loaded_at: Column, month: Column) -> Column:
    """Whole days from the midnight starting the month after ``month`` to ``loaded_at``, rounded down."""
    start = F.add_months(month, 1).cast("timestamp")
    micros = F.unix_micros(loaded_at) - F.unix_micros(start)
    return F.floor(micros / F.lit(86_400_000_000)).cast("bigint")


def lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late lines arrive relative to their month, per feed and month."""
    rows = sell_in_rows(spark, data_dir, ["month", "loaded_at"]).select(F.lit("sell_in").alias("feed"), "month", "loaded_at").unionByName(
        sell_out_rows(spark, data_dir, ["month", "loaded_at"]).select(F.lit("sell_out").alias("feed"), "month", "loaded_at")
    )
    d = rows.where(F.col("month").isNotNull()).withColumn("d", delay_days(F.col("loaded_at"), F.col("month")))
    g = d.groupBy("feed", "month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("d") < 30, 1)).alias("on_time"),
        F.count(F.when((F.col("d") >= 30) & (F.col("d") < 90), 1)).alias("late"),
        F.count(F.when(F.col("d") >= 90, 1)).alias("very_late"),
        F.max("d").alias("max_delay_days"),
    )
    return g.select("feed", "month", *[F.col(c).cast("bigint") for c in ["rows", "on_time", "late", "very_late", "max_delay_days"]])


def daily_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw arrivals per feed and calendar day of ``loaded_at`` (batch form of the stream)."""
    lines = _feeds(spark, data_dir, ["extract_id", "line_id", "loaded_at", "amount"])
    per_line = lines.groupBy("feed", F.to_date("loaded_at").alias("day"), "extract_id", "line_id").agg(
        F.count(F.lit(1)).alias("n"), F.count("amount").alias("a")
    )
    g = per_line.groupBy("feed", "day").agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("lines"), F.sum("a").alias("amount_text_rows"))
    return g.select("feed", "day", *[F.col(c).cast("bigint") for c in ["rows", "lines", "amount_text_rows"]])


# --------------------------------------------------------------------------
# Reference SQL (DuckDB)
# --------------------------------------------------------------------------

_FEEDS = """lines AS (SELECT 'sell_in' AS feed, * FROM (SELECT extract_id, line_id, loaded_at, amount FROM sellin_lines)
  UNION ALL SELECT 'sell_out', * FROM (SELECT extract_id, line_id, loaded_at, amount FROM sellout_lines))"""

# File-level reconciliation.
EXTRACT_RECONCILIATION_SQL = f"""WITH {_FEEDS},
f AS (SELECT feed, extract_id, count(*) AS found_rows, count(DISTINCT line_id) AS distinct_lines FROM lines GROUP BY feed, extract_id),
s AS (SELECT DISTINCT supersedes_id AS extract_id FROM extract_files WHERE supersedes_id IS NOT NULL)
SELECT e.extract_id, e.feed, e.period_month, e.declared_rows, CAST(coalesce(f.found_rows, 0) AS BIGINT) AS found_rows,
  CAST(coalesce(f.distinct_lines, 0) AS BIGINT) AS distinct_lines,
  CAST(coalesce(f.found_rows, 0) - coalesce(f.distinct_lines, 0) AS BIGINT) AS repeated_rows,
  CASE WHEN e.declared_rows IS NULL THEN 'undeclared' WHEN e.declared_rows = coalesce(f.found_rows, 0) THEN 'ok' ELSE 'mismatch' END AS status,
  s.extract_id IS NOT NULL AS superseded
FROM extract_files e LEFT JOIN f ON f.extract_id = e.extract_id AND f.feed = e.feed LEFT JOIN s ON s.extract_id = e.extract_id
"""

# Lateness of clean lines per feed and month.
LATENESS_PROFILE_SQL = f"""WITH si AS ({CLEAN_SELL_IN_SQL}), so AS ({CLEAN_SELL_OUT_SQL}),
r AS (SELECT 'sell_in' AS feed, month, loaded_at FROM si UNION ALL SELECT 'sell_out', month, loaded_at FROM so),
d AS (SELECT feed, month, CAST(floor((epoch_us(loaded_at) - epoch_us(CAST(month + INTERVAL 1 MONTH AS TIMESTAMP))) / 86400000000) AS BIGINT) AS d
      FROM r WHERE month IS NOT NULL)
SELECT feed, month, count(*) AS rows, count(*) FILTER (WHERE d < 30) AS on_time, count(*) FILTER (WHERE d >= 30 AND d < 90) AS late,
  count(*) FILTER (WHERE d >= 90) AS very_late, max(d) AS max_delay_days
FROM d GROUP BY feed, month
"""

# Raw arrivals per feed and day.
DAILY_ARRIVALS_SQL = f"""WITH {_FEEDS}
SELECT feed, CAST(loaded_at AS DATE) AS day, count(*) AS rows, count(DISTINCT (line_id, extract_id)) AS lines,
  count(amount) AS amount_text_rows
FROM lines GROUP BY feed, CAST(loaded_at AS DATE)
"""

_BLANK = "(amount IS NULL OR amount IN ('-', ''))"

# Per-extract quality counts over raw rows, repeats included.
EXTRACT_QUALITY_PROFILE_SQL = f"""
SELECT extract_id, 'sell_in' AS feed, count(*) AS rows, count(*) FILTER (WHERE month IS NULL) AS bad_month,
  count(*) FILTER (WHERE {_BLANK}) AS null_amount,
  count(*) FILTER (WHERE NOT {_BLANK} AND {SQL_DOT_DECIMAL.format(c="amount")} IS NULL) AS unreadable_amount,
  count(*) FILTER (WHERE {SQL_COUNT.format(c="quantity").replace("coalesce(", "(", 1).removesuffix(", 0)") + ")"} IS NULL) AS zero_count,
  count(*) FILTER (WHERE sku IS NULL) AS null_sku
FROM ({RAW_CHECKED_SELL_IN_SQL}) ci GROUP BY extract_id
UNION ALL
SELECT extract_id, 'sell_out', count(*), count(*) FILTER (WHERE sale_date IS NULL),
  count(*) FILTER (WHERE {_BLANK}),
  count(*) FILTER (WHERE NOT {_BLANK} AND {SQL_STRIPPED.format(c="amount")} IS NULL),
  count(*) FILTER (WHERE {SQL_COUNT.format(c="units").replace("coalesce(", "(", 1).removesuffix(", 0)") + ")"} IS NULL),
  count(*) FILTER (WHERE sku IS NULL)
FROM ({RAW_CHECKED_SELL_OUT_SQL}) co GROUP BY extract_id
"""


def _changes_sql(feed: str, table: str, compared: list[str]) -> str:
    cols = ", ".join(compared)
    return f"""SELECT * FROM (
WITH p AS (SELECT extract_id, supersedes_id, feed FROM extract_files WHERE supersedes_id IS NOT NULL AND feed = '{feed}'),
l AS (SELECT DISTINCT extract_id, line_id, struct_pack({cols}) AS c FROM {table}),
n AS (SELECT p.extract_id AS pid, l.line_id, l.c FROM p JOIN l ON l.extract_id = p.extract_id),
o AS (SELECT p.extract_id AS pid, l.line_id, l.c FROM p JOIN l ON l.extract_id = p.supersedes_id),
x AS (SELECT coalesce(n.pid, o.pid) AS pid, n.line_id AS nl, o.line_id AS ol, n.c AS nc, o.c AS oc
      FROM n FULL JOIN o ON n.pid = o.pid AND n.line_id = o.line_id)
SELECT p.extract_id, p.supersedes_id, p.feed,
  count(*) FILTER (WHERE nl IS NOT NULL AND ol IS NOT NULL AND nc IS NOT DISTINCT FROM oc) AS same,
  count(*) FILTER (WHERE nl IS NOT NULL AND ol IS NOT NULL AND nc IS DISTINCT FROM oc) AS changed,
  count(*) FILTER (WHERE nl IS NULL AND ol IS NOT NULL) AS dropped,
  count(*) FILTER (WHERE nl IS NOT NULL AND ol IS NULL) AS added
FROM p LEFT JOIN x ON x.pid = p.extract_id
GROUP BY p.extract_id, p.supersedes_id, p.feed)"""


# Line-level changes of each re-delivered extract.
SUPERSEDED_CHANGES_SQL = (
    _changes_sql("sell_in", "sellin_lines", SELL_IN_COMPARED)
    + "\nUNION ALL\n"
    + _changes_sql("sell_out", "sellout_lines", SELL_OUT_COMPARED)
)


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined live lines per feed, extract and reason, with one example of the failing text.

    Lets an analyst send each bad file back to its sender with the problem
    named. ``sample_value`` is the smallest failing text (null when every
    failing text is null, as for missing month labels).
    """
    from sellscope.plans import etl

    si = etl.sell_in_quarantine(spark, data_dir).withColumn("feed", F.lit("sell_in"))
    so = etl.sell_out_quarantine(spark, data_dir).withColumn("feed", F.lit("sell_out"))
    g = si.unionByName(so).groupBy("feed", "extract_id", "reason").agg(
        F.count(F.lit(1)).alias("lines"), F.min("raw_value").alias("sample_value")
    )
    return g.select("feed", "extract_id", "reason", F.col("lines").cast("bigint"), "sample_value")


# Quarantined lines per feed, extract and reason.
QUARANTINE_SUMMARY_SQL = f"""
WITH q AS (SELECT 'sell_in' AS feed, * FROM ({QUARANTINE_SELL_IN_SQL}) a UNION ALL SELECT 'sell_out', * FROM ({QUARANTINE_SELL_OUT_SQL}) b)
SELECT feed, extract_id, reason, count(*) AS lines, min(raw_value) AS sample_value FROM q GROUP BY feed, extract_id, reason
"""
