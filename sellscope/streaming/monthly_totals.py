"""Monthly sell-in and sell-out totals kept current as extract lines stream in.

Both line tables are read as file streams. Each arriving line is cleaned
row-locally (the same checks and filters as the batch ETL) and stored, slim, with
its micro-batch. Each micro-batch adds running partial totals per ``(side,
extract_id, month)`` of the lines that no earlier one brought, so each line counts
once. A late line adds to its extract like any other, and the stream itself keeps
no state that grows. The number of files follows the data, however many extracts
there are.

Superseding is applied when totals are read: partials of extracts that a
delivered file replaces are left out, so a re-delivery retracts the old
extract's contribution even when it arrives after it. Partials are small
(extracts x months), so that final read is cheap. The checkpoint makes a
restart resume where it stopped without counting anything twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from sellscope.functions.numbers import AMOUNT_TYPE
from sellscope.operators.lineage import LINE_KEY, drop_superseded
from sellscope.plans.etl import kept_sell_in, kept_sell_out
from sellscope.session import output_dir
from sellscope.sources import tables
from sellscope.streaming.sources import read_sink, run_available, stream_table

PARTIALS_SCHEMA = StructType(
    [
        StructField("side", StringType(), True),
        StructField("extract_id", LongType(), True),
        StructField("month", DateType(), True),
        StructField("amount", AMOUNT_TYPE, True),
        StructField("units", LongType(), True),
    ]
)


def arriving_lines(sell_in: DataFrame, sell_out: DataFrame) -> DataFrame:
    """Clean, dated lines of both feeds in one shape: side, identity, month, amount, units."""
    si = kept_sell_in(sell_in).select(
        F.lit("sell_in").alias("side"), "extract_id", "line_id", "month", "amount", F.lit(None).cast("bigint").alias("units")
    )
    so = kept_sell_out(sell_out).select(F.lit("sell_out").alias("side"), "extract_id", "line_id", "month", "amount", "units")
    return si.unionByName(so).where(F.col("month").isNotNull())


def extract_partials(lines: DataFrame) -> DataFrame:
    """Per (side, extract, month): summed amount and units of lines that are there once."""
    return lines.groupBy("side", "extract_id", "month").agg(
        F.sum("amount").cast(AMOUNT_TYPE).alias("amount"), F.sum("units").cast("bigint").alias("units")
    )


def totals_sink(root: str):
    """A ``foreachBatch`` writer that adds the partial totals of lines not seen before.

    Lines and partials lie in a folder for each batch, which a replayed batch replaces, so
    nothing counts twice. Earlier lines are read only in the range of the batch's extract ids.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.distinct().write.mode("overwrite").parquet(f"{root}/lines/batch_id={batch_id}")
        stored = read_sink(batch.sparkSession, f"{root}/lines", batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).schema)
        new = stored.where(F.col("batch_id") == batch_id)
        first, last = new.agg(F.min("extract_id"), F.max("extract_id")).first()
        earlier = stored.where((F.col("batch_id") < batch_id) & F.col("extract_id").between(first, last))
        if not earlier.isEmpty():
            new = new.join(earlier, ["side", *LINE_KEY], "left_anti")
        extract_partials(new).write.mode("overwrite").parquet(f"{root}/partials/batch_id={batch_id}")

    return write


def totals_from_partials(partials: DataFrame, extract_files: DataFrame) -> DataFrame:
    """Current monthly totals: live extracts' partials summed per (side, month)."""
    live = drop_superseded(partials, extract_files)
    g = live.groupBy("side", "month").agg(F.sum("amount").alias("amount"), F.sum("units").alias("units"))
    return g.select(
        "side",
        "month",
        F.col("amount").cast(AMOUNT_TYPE).alias("amount"),
        F.when(F.col("side") == "sell_out", F.coalesce(F.col("units"), F.lit(0))).cast("bigint").alias("units"),
    )


def stream_monthly_totals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Run the stream over everything that has arrived, then return the current monthly totals."""
    root = output_dir(spark, data_dir, "streams", "monthly_totals_by_batch", base=out_dir)
    lines = arriving_lines(
        stream_table(spark, data_dir, "sellin_lines", max_files_per_trigger),
        stream_table(spark, data_dir, "sellout_lines", max_files_per_trigger),
    )
    run_available(lines.writeStream.foreachBatch(totals_sink(root)), f"{root}/checkpoint")
    partials = read_sink(spark, f"{root}/partials", PARTIALS_SCHEMA)
    return totals_from_partials(partials, tables.read_extract_files(spark, data_dir))
