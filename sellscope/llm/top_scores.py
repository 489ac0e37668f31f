"""Exact top-k search by selection on histograms of all scores.

Scores are integers. All are counted by their leading bits; the count tells in
which bin each query's k-th best score lies, and the next pass counts only that
bin, by the bits that follow. When all bits are known, so is the k-th score. A last
pass keeps what reaches it. Scores are computed anew in every pass, never stored;
the rows are packed into blocks once. A block's own k-th best score is never above
that of all rows, so its bins below that score are not counted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sellscope.llm.common import Scratch, read_documents
from sellscope.llm.vectors import QUERIES_IN_BLOCK, meet, one_for_each_key, read_meetings, row_blocks, usable

SCALE = 1024
DIGIT = 10


def _products(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Integer inner products; in doubles where those are exact."""
    if np.abs(queries).max() * np.abs(rows).max() * queries.shape[1] < 2**53:
        return (queries @ rows.T).astype(np.int64)
    return queries.astype(np.int64) @ rows.T.astype(np.int64)


def _meetings(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Query ids, their vectors, their leading digits chosen so far (the last component), row ids and rows; few queries at a time."""
    for query_ids, queries, ids, rows in read_meetings(batch):
        for at in range(0, len(query_ids), QUERIES_IN_BLOCK):
            some = queries[at : at + QUERIES_IN_BLOCK]
            yield query_ids[at : at + QUERIES_IN_BLOCK], some[:, :-1], some[:, -1].astype(np.int64), ids, rows


def _histogram(offset: int, shift: int, k: int) -> Callable:
    """Count scores by their digit at ``shift``, where the digits before it are the chosen ones, down to the block's ``k``-th best."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for query_ids, vectors, chosen, ids, rows in _meetings(batch):
                scores = _products(vectors, rows) + offset
                counted = (scores >> (shift + DIGIT) == chosen[:, None]) & (query_ids[:, None] != ids[None, :])
                digits = (scores >> shift & ((1 << DIGIT) - 1)) + (np.arange(len(query_ids)) << DIGIT)[:, None]
                counts = np.bincount(digits[counted], minlength=len(query_ids) << DIGIT).reshape(len(query_ids), -1)
                above = counts[:, ::-1].cumsum(axis=1)[:, ::-1] - counts
                asks, bins = np.nonzero((counts > 0) & (above < k))
                yield pa.RecordBatch.from_arrays([pa.array(query_ids[asks]), pa.array(bins), pa.array(counts[asks, bins])], names=["id", "digit", "count"])

    return run


def _reaching(offset: int, k: int) -> Callable:
    """Rows whose score reaches the k-th; of a block's equal scores no more than ``k``, with the smallest ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for query_ids, vectors, least, ids, rows in _meetings(batch):
                scores = _products(vectors, rows)
                asks, found = np.nonzero((scores + offset >= least[:, None]) & (query_ids[:, None] != ids[None, :]))
                values = scores[asks, found]
                order = np.lexsort((ids[found], -values, asks))
                kept = order[np.arange(len(order)) - np.searchsorted(asks[order], asks[order]) < k]
                yield pa.RecordBatch.from_arrays([pa.array(query_ids[asks[kept]]), pa.array(ids[found[kept]]), pa.array(values[kept])], names=["query_id", "id", "score"])

    return run


def top_scores(table: DataFrame, is_query: Column, k: int, vector: str = "embedding", key: str = "vec_id", scale: int = SCALE) -> DataFrame:
    """Each query's ``k`` highest integer scores over all other rows, ties to the smaller key.

    Components become floor(scale * x); a score is the inner product of two such
    vectors. Queries are the rows where ``is_query`` holds. Returns query_id, rank (from
    1), id and score; all rows, if there are fewer than ``k``. Null keys, and vectors
    that are null, empty, of another length than most, or with null or non-finite
    components take no part. Of rows that share a key, the one with the largest vector
    (component by component) counts.
    """
    scratch = Scratch(table.sparkSession)
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    rows = table.where(usable(vector) & F.col(key).isNotNull()).select(F.col(key).cast("long").alias("id"), F.coalesce(is_query, F.lit(False)).alias("asks"), whole.alias("vector"))
    rows = scratch.keep(one_for_each_key(rows).withColumn("zone", F.lit(0)), "whole numbers")
    squares = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)
    sizes = rows.groupBy(F.size("vector").alias("size")).agg(F.count(F.lit(1)).alias("rows"), F.max(squares).alias("most"))
    usual = sizes.orderBy(F.desc("rows"), "size").first()
    size, count, most = usual or (0, 0, 0.0)
    rows = rows.where(F.size("vector") == size)
    offset = int(most) + 1
    passes = -(-(2 * offset).bit_length() // DIGIT)

    wanted = max(1, min(k, count - 1))
    state = rows.where("asks").select("zone", "id", "vector", F.lit(0).cast("long").alias("chosen"), F.lit(wanted).cast("long").alias("left"))
    packed, numbers = row_blocks(rows.select("zone", "id", "vector"))
    held = scratch.keep(packed, "row blocks"), numbers
    asking = lambda: state.select("zone", "id", F.concat("vector", F.array(F.col("chosen").cast("double"))).alias("vector"))
    # Queries in blocks as large as those of rows: the rows then travel to fewer of them.
    joined = lambda: meet(row_blocks(asking()), held)
    for shift in range((passes - 1) * DIGIT, -1, -DIGIT):
        counts = joined().mapInArrow(_histogram(offset, shift, k), "id long, digit long, count long").groupBy("id", "digit").agg(F.sum("count").alias("count"))
        above = F.sum("count").over(Window.partitionBy("id").orderBy(F.desc("digit"))) - F.col("count")
        counts = counts.select(F.col("id").alias("i"), "digit", "count", above.alias("above"))
        at = (state.id == counts.i) & (counts.above < state.left) & (counts.above + counts["count"] >= state.left)
        chosen = (F.col("chosen") * (1 << DIGIT) + F.col("digit")).alias("chosen")
        state = scratch.keep(state.join(counts, at).select("zone", "id", "vector", chosen, (F.col("left") - F.col("above")).alias("left")), "thresholds")
    found = joined().mapInArrow(_reaching(offset, k), "query_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def top_embedding_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest integer scores of every hundredth embedding."""
    return top_scores(read_documents(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0, 10).withColumnRenamed("id", "vec_id")
