"""Incremental loading of extract files as they are delivered.

The extract catalogue is read as a stream (one record per delivered file, in
delivery order). For each micro-batch of delivered files:

* their lines are read (the range of the batch's extract ids reaches the
  scan and skips files and row groups outside it),
  cleaned row-locally with the batch ETL's own checks, de-duplicated on line
  identity and written to the batch's folder of a line store. Replaying a batch
  after a failure rewrites its folder, and of a file that is delivered again the
  last batch counts. The number of files follows the data, however many extracts
  there are;
* unreadable lines go to a quarantine store, kept the same way;
* the files are recorded in an ingest log partitioned by batch id.

Lines whose extract the catalogue lacks are stored after the stream, in a folder of
their own that every run rewrites.

The stream's checkpoint records which catalogue files were processed, so a
restart neither skips nor repeats one. Superseded files are removed when the
clean tables are published: the store minus every extract a logged file
supersedes, partitioned by month. Only months whose lines changed are
written. The published tables equal the batch ETL's clean tables.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from sellscope.operators.lineage import LINE_KEY, dedupe_lines, split_copies
from sellscope.plans import etl
from sellscope.session import output_dir
from sellscope.sources import tables
from sellscope.sources.tables import CLEAN_SELL_IN_SCHEMA, CLEAN_SELL_OUT_SCHEMA, EXTRACT_FILES_SCHEMA, QUARANTINE_SCHEMA
from sellscope.streaming.sources import read_sink, run_available, stream_table

LOG_SCHEMA = StructType(EXTRACT_FILES_SCHEMA.fields + [StructField("batch_id", LongType(), True)])

# Comes before every batch of the stream.
UNCATALOGUED = -1

FEEDS = {
    "sell_in": ("sellin_lines", etl.kept_sell_in, etl.check_sell_in, CLEAN_SELL_IN_SCHEMA),
    "sell_out": ("sellout_lines", etl.kept_sell_out, etl.check_sell_out, CLEAN_SELL_OUT_SCHEMA),
}


def ingest_dir(spark: SparkSession, data_dir: str, out_dir: str | None) -> str:
    """Where an ingest keeps its stores, log, checkpoint and published tables."""
    return output_dir(spark, data_dir, "ingest_by_batch", base=out_dir)


def store_lines(root: str, feed: str, clean: DataFrame, lines: DataFrame, batch_id: int) -> None:
    """Store a feed's clean lines as those of one batch, and the unreadable ones among ``lines`` apart."""
    check = FEEDS[feed][2]
    clean.write.mode("overwrite").parquet(f"{root}/{feed}/store/batch_id={batch_id}")
    bad = check(lines).where(F.col("reason").isNotNull()).select(*LINE_KEY, "reason", "raw_value")
    dedupe_lines(bad).write.mode("overwrite").parquet(f"{root}/{feed}/quarantine_store/batch_id={batch_id}")


def stored_lines(spark: SparkSession, root: str, store: str, schema: StructType) -> DataFrame:
    """A store's lines without those of superseded extracts and of earlier deliveries of the same extract."""
    log = read_sink(spark, f"{root}/log", LOG_SCHEMA)
    dead = log.where(F.col("supersedes_id").isNotNull()).select(F.col("supersedes_id").alias("extract"), F.lit(None).cast("bigint").alias("last"))
    again = log.groupBy(F.col("extract_id").alias("extract")).agg(F.max("batch_id").alias("last"), F.min("batch_id").alias("first")).where("first < last")
    # Few files are replaced or come again.
    replaced = F.broadcast(dead.union(again.select("extract", "last")))
    stored = read_sink(spark, f"{root}/{store}", StructType([*schema.fields, StructField("batch_id", LongType(), True)]))
    gone = (F.col("extract_id") == F.col("extract")) & (F.col("last").isNull() | (F.col("batch_id") < F.col("last")))
    return stored.join(replaced, gone, "left_anti").select(*schema.names)


def uncatalogued_lines(lines: DataFrame, known: DataFrame) -> DataFrame:
    """Lines whose extract is not among the ``known`` ones.

    Most often there are none. So only the extract ids are read at first, and the range of those
    found reaches the scan. Without any, just lines that have no extract id are looked for.
    """
    unknown = lambda some: some.join(F.broadcast(known), on="extract_id", how="left_anti").select(*lines.columns)
    first, last = unknown(lines).agg(F.min("extract_id"), F.max("extract_id")).first()
    return unknown(lines.where(F.col("extract_id").between(first, last) | F.col("extract_id").isNull()))


def load_uncatalogued(spark: SparkSession, data_dir: str, root: str) -> None:
    """Store the lines of extracts that no catalogue entry names. Running it again replaces them."""
    known = read_sink(spark, f"{root}/log", LOG_SCHEMA).select("extract_id")
    for feed, (table, kept, *_) in FEEDS.items():
        stray = uncatalogued_lines(tables.read_table(spark, data_dir, table), known)
        # Few lines are left, so comparing them whole costs less than reading the table again to find copies.
        store_lines(root, feed, dedupe_lines(kept(stray)), stray, UNCATALOGUED)


def lines_of(extracts: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines of a micro-batch's extracts, which are few."""
    return lines.join(F.broadcast(extracts), on="extract_id", how="left_semi").select(*lines.columns)


def clean_delivered(kept: Callable[[DataFrame], DataFrame], lines: DataFrame, extracts: DataFrame) -> DataFrame:
    """Clean lines of the given extracts, each line once.

    A task that looks for copies among whole lines has to hold all that it reads. So only lines
    with copies are compared whole; the others can be written as they are read.
    """
    once, repeated = split_copies(lines)
    return kept(lines_of(extracts, once)).unionByName(dedupe_lines(kept(lines_of(extracts, repeated))))


def load_batch(spark: SparkSession, data_dir: str, root: str, files: DataFrame, batch_id: int) -> None:
    """Clean and store the lines of one micro-batch of delivered files, then log the files."""
    for feed, (table, kept, *_) in FEEDS.items():
        delivered = files.where(F.col("feed") == feed).select("extract_id")
        first, last = delivered.agg(F.min("extract_id"), F.max("extract_id")).first()
        if first is not None:
            lines = tables.read_table(spark, data_dir, table).where(F.col("extract_id").between(first, last))
            store_lines(root, feed, clean_delivered(kept, lines, delivered), lines_of(delivered, lines), batch_id)
    logged = files.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    logged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(f"{root}/log")


def published_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Clean tables of the store: every logged extract's lines minus superseded extracts."""
    return {feed: stored_lines(spark, root, f"{feed}/store", schema) for feed, (*_, schema) in FEEDS.items()}


def changed_months(table: DataFrame, published: DataFrame) -> dict[date | None, bool]:
    """Months in which two states of a clean table hold different lines, and whether ``table`` has any line there.

    Lines never change under their id, so the number of lines and a checksum of their ids tell an
    extract's part of a month. Only the ids and the month are read. At most a row a month is collected.
    """
    line = F.xxhash64("line_id").cast("decimal(20,0)")
    sides = [side.select("month", "extract_id", F.lit(sign).alias("lines"), (line * sign).alias("ids")) for side, sign in ((table, 1), (published, -1))]
    parts = sides[0].union(sides[1]).groupBy("month", "extract_id").agg(F.sum("lines").alias("lines"), F.sum("ids").alias("ids"), F.max("lines").alias("wanted"))
    months = parts.groupBy("month").agg(F.max(F.expr("lines <> 0 or ids <> 0")).alias("changed"), (F.max("wanted") > 0).alias("wanted"))
    return {r.month: r.wanted for r in months.where("changed").collect()}


def publish_months(table: DataFrame, path: str, schema: StructType) -> None:
    """Bring the published table at ``path`` up to date, leaving the files of unchanged months alone.

    A month that lost all its lines is overwritten with no rows, which replacing partitions can't do.
    """
    spark = table.sparkSession
    changed = changed_months(table, read_sink(spark, path, schema))
    filled = [month for month, wanted in changed.items() if wanted]
    if filled:
        inside = F.col("month").isin([m for m in filled if m]) | (F.col("month").isNull() if None in filled else F.lit(False))
        etl.write_clean_table(table.where(inside), path, keep_other_months=True)
    for month in changed.keys() - set(filled):
        folder = month.isoformat() if month else "__HIVE_DEFAULT_PARTITION__"
        table.drop("month").limit(0).write.mode("overwrite").parquet(f"{path}/month={folder}")


def publish(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Bring the published clean tables and their quarantines up to date; return the tables."""
    written = {}
    for feed, table in published_tables(spark, root).items():
        schema = FEEDS[feed][3]
        publish_months(table, f"{root}/{feed}/clean", schema)
        etl.write_quarantine(stored_lines(spark, root, f"{feed}/quarantine_store", QUARANTINE_SCHEMA), f"{root}/{feed}/quarantine")
        written[feed] = read_sink(spark, f"{root}/{feed}/clean", schema).select(*schema.names)
    return written


def ingest_log(spark: SparkSession, root: str, clean: dict[str, DataFrame]) -> DataFrame:
    """One row per logged file: liveness and its rows in the published clean table."""
    log = read_sink(spark, f"{root}/log", LOG_SCHEMA)
    dead = log.select(F.col("supersedes_id").alias("extract_id")).where(F.col("extract_id").isNotNull()).distinct()
    counts = None
    for feed, table in clean.items():
        c = table.groupBy("extract_id").agg(F.count(F.lit(1)).alias("clean_rows")).withColumn("feed", F.lit(feed))
        counts = c if counts is None else counts.unionByName(c)
    flagged = dead.withColumn("dead", F.lit(True))
    j = log.join(flagged, on="extract_id", how="left").join(counts, on=["extract_id", "feed"], how="left")
    live = ~F.coalesce(F.col("dead"), F.lit(False))
    return j.select(
        "extract_id",
        "feed",
        "delivered_at",
        live.alias("live"),
        F.when(live, F.coalesce(F.col("clean_rows"), F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("clean_rows"),
    )


def ingest_extracts_incremental(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    catalog_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Load every delivered file not yet loaded, publish the clean tables, return the ingest log.

    ``catalog_dir`` holds the extract catalogue stream (``extract_files``);
    it defaults to ``data_dir``. Line tables are read from ``data_dir``.
    """
    root = ingest_dir(spark, catalog_dir or data_dir, out_dir)
    catalogue = stream_table(spark, catalog_dir or data_dir, "extract_files", max_files_per_trigger)

    def process(files: DataFrame, batch_id: int) -> None:
        files.persist()
        try:
            load_batch(spark, data_dir, root, files, batch_id)
        finally:
            files.unpersist()

    run_available(catalogue.writeStream.foreachBatch(process), f"{root}/checkpoint")
    load_uncatalogued(spark, data_dir, root)
    clean = publish(spark, root)
    return ingest_log(spark, root, clean)


def ingested_clean_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None, catalog_dir: str | None = None) -> dict[str, DataFrame]:
    """The published clean tables of an ingest folder."""
    root = ingest_dir(spark, catalog_dir or data_dir, out_dir)
    return {feed: read_sink(spark, f"{root}/{feed}/clean", schema).select(*schema.names) for feed, (*_, schema) in FEEDS.items()}


# The ingest log after every delivered file is loaded.
INGEST_EXTRACTS_INCREMENTAL_SQL = f"""WITH si AS ({etl.CLEAN_SELL_IN_SQL}), so AS ({etl.CLEAN_SELL_OUT_SQL}),
c AS (SELECT extract_id, 'sell_in' AS feed, count(*) AS n FROM si GROUP BY extract_id
      UNION ALL SELECT extract_id, 'sell_out', count(*) FROM so GROUP BY extract_id),
dead AS (SELECT DISTINCT supersedes_id AS extract_id FROM extract_files WHERE supersedes_id IS NOT NULL)
SELECT e.extract_id, e.feed, CAST(e.delivered_at AS TIMESTAMP) AS delivered_at, d.extract_id IS NULL AS live,
  CAST(CASE WHEN d.extract_id IS NULL THEN coalesce(c.n, 0) ELSE 0 END AS BIGINT) AS clean_rows
FROM extract_files e LEFT JOIN dead d ON d.extract_id = e.extract_id LEFT JOIN c ON c.extract_id = e.extract_id AND c.feed = e.feed
"""
