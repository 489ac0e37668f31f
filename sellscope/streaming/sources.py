"""Streaming reads of the raw tables and durable sinks for micro-batch outputs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sellscope.sources.tables import SCHEMAS


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A raw table as a file stream: new files under the table's path are new data.

    The path is given as a glob naming exactly the table (``name.[p]arquet``),
    which works whether the table is one file or a folder of files.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.[p]arquet")


def read_sink(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a micro-batch sink; an empty table if nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def restating_sink(root: str, unit: str, summarise: Callable[[DataFrame], DataFrame]):
    """A ``foreachBatch`` writer that keeps a summary current without streaming state.

    Arriving rows are stored by ``unit`` (a column such as the day or the extract) and
    batch; then the summary of every unit the batch touches is computed anew from all
    its stored rows. ``summarise`` must keep ``unit``. Late rows change their unit like
    any other. A replayed batch replaces its own files, so nothing counts twice.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        put = lambda df, path, *by: df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(path)
        put(rows.hint("rebalance", F.col(unit)), f"{root}/rows", unit, "batch_id")
        stored = read_sink(spark, f"{root}/rows", rows.schema)
        touched = [r[0] for r in stored.where(F.col("batch_id") == batch_id).select(unit).distinct().collect()]
        if touched:
            put(summarise(stored.where(F.col(unit).isin(touched))).hint("rebalance", F.col(unit)), f"{root}/current", unit)

    return write


def run_available(query_builder, checkpoint: str) -> None:
    """Process everything available now, then stop; resume point kept in ``checkpoint``."""
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
