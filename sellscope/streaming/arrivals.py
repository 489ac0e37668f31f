"""What each feed delivered per day of arrival.

Raw arrivals, before any cleaning or superseding. Each micro-batch stores slim
line keys by arrival day and recomputes the days it touches, so lines count
whenever and in whatever order the feeds arrive, and no state grows in the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from sellscope.session import output_dir
from sellscope.streaming.sources import read_sink, restating_sink, run_available, stream_table

_COLUMNS = ["feed", "day", "rows", "lines", "amount_text_rows"]
_SCHEMA = StructType(
    [StructField("feed", StringType(), True), StructField("day", DateType(), True)]
    + [StructField(c, LongType(), True) for c in _COLUMNS[2:]]
)


def raw_arrivals(sell_in: DataFrame, sell_out: DataFrame) -> DataFrame:
    """Arriving rows of both feeds with their arrival day in the session's time zone."""
    cols = ["extract_id", "line_id", F.to_date("loaded_at").alias("day"), F.col("amount").isNotNull().cast("int").alias("has_amount")]
    return sell_in.select(F.lit("sell_in").alias("feed"), *cols).unionByName(sell_out.select(F.lit("sell_out").alias("feed"), *cols))


def arrivals_by_day(arrivals: DataFrame) -> DataFrame:
    """Rows, distinct lines and non-null amount texts per feed and day."""
    per_line = arrivals.groupBy("feed", "day", "extract_id", "line_id").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("has_amount").alias("amount_text_rows")
    )
    return per_line.groupBy("feed", "day").agg(
        F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("lines"), F.sum("amount_text_rows").alias("amount_text_rows")
    )


def daily_arrivals(spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Take in everything that has arrived; return one row per (feed, day)."""
    root = output_dir(spark, data_dir, "streams", "daily_arrivals", base=out_dir)
    arrivals = raw_arrivals(
        stream_table(spark, data_dir, "sellin_lines", max_files_per_trigger),
        stream_table(spark, data_dir, "sellout_lines", max_files_per_trigger),
    )
    run_available(arrivals.writeStream.foreachBatch(restating_sink(root, "day", arrivals_by_day)), f"{root}/checkpoint")
    return read_sink(spark, f"{root}/current", _SCHEMA).select(*_COLUMNS)
