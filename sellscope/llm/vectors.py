"""Blocks of vectors, so that a set of queries meets all rows of its zone in matrix products."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

QUERIES_IN_BLOCK = 512
ROWS_IN_BLOCK = 4096


def usable(vector: str) -> Column:
    """Whether a vector exists, has components, and all of them are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.col(vector).isNotNull() & (F.size(vector) > 0) & finite


def one_for_each_key(rows: DataFrame) -> DataFrame:
    """Of rows (id, asks, vector) that share an id, the one with the largest vector, compared component by component."""
    return rows.groupBy("id").agg(F.max("asks").alias("asks"), F.max("vector").alias("vector"))


def _pack(rows: pd.DataFrame) -> pd.DataFrame:
    matrix = np.stack(rows["vector"].to_numpy()).astype(np.float64)
    return pd.DataFrame({"zone": rows["zone"].iloc[:1], "block": rows["block"].iloc[:1], "ids": [rows["id"].to_numpy()], "vectors": [matrix.tobytes()]})


Blocks = tuple[DataFrame, dict[int, int]]


def _blocks(df: DataFrame, most: int) -> Blocks:
    """Rows (zone, id, vector) packed into blocks of about ``most``, and the number of blocks of every zone."""
    counts = {r[0]: -(-r[1] // most) for r in df.groupBy("zone").count().collect()}
    if not counts:
        return df.select("zone", F.lit(0).alias("block"), F.array("id").alias("ids"), F.lit(b"").alias("vectors")), counts
    number = F.element_at(F.create_map(*[F.lit(x) for pair in counts.items() for x in pair]), F.col("zone"))
    dealt = df.withColumn("block", F.pmod(F.xxhash64("id"), number).cast("int"))
    return dealt.groupBy("zone", "block").applyInPandas(_pack, "zone int, block int, ids array<long>, vectors binary"), counts


def query_blocks(queries: DataFrame) -> Blocks:
    """Queries (zone, id, vector) in blocks."""
    return _blocks(queries, QUERIES_IN_BLOCK)


def row_blocks(rows: DataFrame) -> Blocks:
    """Rows (zone, id, vector) in blocks, larger than those of queries."""
    return _blocks(rows, ROWS_IN_BLOCK)


def meetings(queries: DataFrame, rows: DataFrame) -> DataFrame:
    """Every query beside all rows of its zone, in blocks; both inputs have columns zone, id and vector."""
    return meet(query_blocks(queries), row_blocks(rows))


def meet(queries: Blocks, rows: Blocks) -> DataFrame:
    """Every block of queries beside every block of rows of the same zone.

    The number of zones is bounded by the caller. Returns query_ids, query_vectors, ids
    and vectors, the vectors as bytes of doubles. Each meeting is a row of bounded size
    with its own key, so the work spreads over all tasks however full a zone is. Both
    sides are shuffled: repeated for every partner, neither is small enough to broadcast.
    """
    (asking, asking_blocks), (held, held_blocks) = queries, rows

    def spread(df: DataFrame, counts: dict[int, int], own: str, other: str) -> DataFrame:
        known = {z: n for z, n in counts.items() if n}
        number = F.element_at(F.create_map(*[F.lit(x) for pair in known.items() for x in pair]), F.col("zone")) if known else F.lit(0)
        partners = F.when(number > 0, F.sequence(F.lit(0), number - 1))
        return df.withColumnRenamed("block", own).withColumn(other, F.explode(partners))

    left = spread(asking, held_blocks, "q", "r").withColumnsRenamed({"ids": "query_ids", "vectors": "query_vectors"})
    return left.hint("merge").join(spread(held, asking_blocks, "r", "q"), ["zone", "q", "r"]).select("query_ids", "query_vectors", "ids", "vectors")


def read_meetings(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Query ids, query matrix, row ids and row matrix of each meeting."""
    for i in range(batch.num_rows):
        query_ids, ids = (batch.column(c)[i].values.to_numpy() for c in ("query_ids", "ids"))
        queries, rows = (np.frombuffer(batch.column(c)[i].as_py()) for c in ("query_vectors", "vectors"))
        yield query_ids, queries.reshape(len(query_ids), -1), ids, rows.reshape(len(ids), -1)
