"""Helpers shared by the training-data operators."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sellscope.session import shared_dir, ship_package
from sellscope.sources.tables import table_path

RANK_BUCKETS = 4096


def read_documents(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    """A whole table of the data folder."""
    return spark.read.parquet(table_path(data_dir, name))


class Scratch:
    """Intermediate tables of one run, written to the cluster's shared folder.

    A written table cuts lineage: when an executor is lost, later steps read
    the table again instead of computing everything before it anew. Only
    tables that this object wrote can be dropped.
    """

    def __init__(self, spark: SparkSession):
        ship_package(spark)
        self.spark = spark
        try:
            base = shared_dir(spark)
        except RuntimeError:
            if not spark.sparkContext.master.startswith("local"):
                raise
            base = tempfile.mkdtemp(prefix="sellscope-checkpoints-")
            spark.sparkContext.setCheckpointDir(base)
        self.folder = f"{base}/sellscope/run-{uuid.uuid4().hex}"
        self.tables = 0
        self.written: dict[str, str] = {}

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as a table of this run and return it as read back."""
        self.tables += 1
        path = f"{self.folder}/{self.tables}-{name}"
        df.write.parquet(path)
        self.written[name] = path
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str) -> None:
        """Delete a table that this run wrote and no later step reads."""
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.written.pop(name))
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def rank_in_group(df: DataFrame, group: list[str], seed: int, tie: list[Column], name: str) -> DataFrame:
    """Add ``name``: each row's place (from 0) in a seeded shuffle of its group.

    ``tie`` are the columns that tell a group's rows apart. Each group is dealt
    over hash buckets; buckets are counted first, so a row's place is the rows in
    earlier buckets plus its place in its own. A group that holds a third of all
    rows is therefore ranked by many tasks. Rows equal in all of ``tie`` take
    neighbouring places in any order.
    """
    order = F.xxhash64(F.lit(seed), *tie)
    dealt = df.withColumn("_order", order).withColumn("_bucket", F.pmod("_order", F.lit(RANK_BUCKETS)).cast("int"))
    counted = dealt.groupBy(*group, "_bucket").agg(F.count(F.lit(1)).alias("_rows"))
    before = F.sum("_rows").over(Window.partitionBy(*group).orderBy("_bucket")) - F.col("_rows")
    starts = counted.select(*[F.col(g).alias(f"_g{i}") for i, g in enumerate(group)], F.col("_bucket").alias("_b"), before.alias("_before"))
    same = [F.col(g).eqNullSafe(F.col(f"_g{i}")) for i, g in enumerate(group)]
    joined = dealt.join(starts, [*same, F.col("_bucket") == F.col("_b")])
    own = F.row_number().over(Window.partitionBy(*group, "_bucket").orderBy("_order", *tie)) - 1
    return joined.withColumn(name, (F.col("_before") + own).cast("long")).select(*df.columns, name)


def connected_components(scratch: Scratch, edges: DataFrame) -> DataFrame:
    """Label the nodes of an undirected graph with the smallest node they reach.

    ``edges`` has long columns ``a`` and ``b``. Returns ``node`` and
    ``component`` for every node with an edge to another; loops are ignored.
    Each pass points a node's larger neighbours, then its smaller ones, at the
    smallest it knows of; the number of passes grows with the logarithm of the
    longest path. Nothing but a count and a checksum reaches the Spark driver.
    """
    high, low = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    links = scratch.keep(edges.where("a <> b").select(high, low).distinct(), "links")
    before = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.min("b").alias("least"))
        nearest = scratch.keep(nearest.select(F.col("a").alias("hub"), F.least("a", "least").alias("least")), "nearest")
        upward = links.join(nearest, links.b == nearest.hub).select("a", F.col("least").alias("b"))
        large = scratch.keep(upward.distinct(), "large")
        parents = scratch.keep(large.groupBy(F.col("a").alias("hub")).agg(F.min("b").alias("least")), "parents")
        sideways = large.join(parents, large.a == parents.hub).select(F.col("b").alias("a"), F.col("least").alias("b"))
        own = parents.select(F.col("hub").alias("a"), F.col("least").alias("b"))
        links = scratch.keep(sideways.union(own).where("a <> b").distinct(), "links")
        now = tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
