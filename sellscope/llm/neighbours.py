"""Approximate nearest neighbours along shifted space-filling curves.

Each curve projects the vectors at random to a few dimensions, shifts them, and
orders them by their place on a Hilbert curve. The order is cut into key ranges of
equal size. A query is compared with the rows in its own and the neighbouring
ranges of every curve; the candidates merge, and exact scores rank them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sellscope.llm.common import Scratch, read_documents
from sellscope.llm.vectors import meetings, one_for_each_key, read_meetings, usable

CURVES = 12
DIMENSIONS = 4
BITS = 12
RANGES = 20
LEAST_IN_RANGE = 256
SEED = 5


def hilbert(points: np.ndarray, bits: int) -> np.ndarray:
    """Place of integer points of ``bits`` bits a coordinate on the Hilbert curve through their space.

    Level by level from the coarsest, each coordinate's bit mirrors or swaps the
    finer bits, so that consecutive places are always neighbouring points.
    """
    x = points.astype(np.int64).copy()
    count = x.shape[1]
    for level in range(bits - 1, 0, -1):
        finer = (1 << level) - 1
        for i in range(count):
            mirror = (x[:, i] >> level & 1).astype(bool)
            swap = np.where(mirror, 0, (x[:, 0] ^ x[:, i]) & finer)
            x[:, 0] ^= np.where(mirror, finer, swap)
            x[:, i] ^= swap
    for i in range(1, count):
        x[:, i] ^= x[:, i - 1]
    flips = np.zeros(len(x), np.int64)
    for level in range(bits - 1, 0, -1):
        flips ^= np.where(x[:, -1] >> level & 1, (1 << level) - 1, 0)
    x ^= flips[:, None]
    place = np.zeros(len(x), np.int64)
    for level in range(bits - 1, -1, -1):
        for i in range(count):
            place = place << 1 | (x[:, i] >> level & 1)
    return place


def _keys(size: int, longest: float, spread: float) -> Callable:
    """Curve keys of rows and queries. Rows get one more coordinate that makes all equally long, so that near means a large product."""
    rng = np.random.default_rng(SEED)
    curves = [(np.linalg.qr(rng.normal(size=(size + 1, min(DIMENSIONS, size))))[0], rng.uniform(-1, 1, min(DIMENSIONS, size))) for _ in range(CURVES)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            matrix = batch.column("vector").flatten().to_numpy().reshape(-1, size).astype(np.float64)
            length = np.linalg.norm(matrix, axis=1)
            asking = batch.column("asks").to_numpy(zero_copy_only=False)
            scaled = np.where(asking, longest / length, 1.0)
            last = np.where(asking, 0.0, np.sqrt(np.maximum(0, longest**2 - length**2)))
            whole = np.column_stack([matrix * scaled[:, None], last])
            keys = [hilbert(np.clip((whole @ axes / spread + shift + 6) / 12 * 2**BITS, 0, 2**BITS - 1), BITS) for axes, shift in curves]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("asks"), batch.column("vector"), *map(pa.array, keys)], names=["id", "asks", "vector", *[f"k{i}" for i in range(CURVES)]])

    return run


def _nearest(k: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for query_ids, queries, ids, rows in read_meetings(batch):
                scores = queries @ rows.T
                scores[query_ids[:, None] == ids[None, :]] = -np.inf
                most = min(k, len(ids))
                least = -np.partition(-scores, most - 1, axis=1)[:, most - 1]
                slack = 1e-9 * np.abs(scores, where=np.isfinite(scores), out=np.zeros_like(scores)).max(axis=1)
                asks, found = np.nonzero((scores >= (least - slack)[:, None]) & np.isfinite(scores))
                exact = np.concatenate([(queries[asks[i : i + 65536]] * rows[found[i : i + 65536]]).sum(axis=1) for i in range(0, len(asks), 65536)] or [np.zeros(0)])
                order = np.lexsort((ids[found], -exact, asks))
                place = np.arange(len(order)) - np.searchsorted(asks[order], asks[order])
                kept = order[place < k]
                yield pa.RecordBatch.from_arrays([pa.array(query_ids[asks[kept]]), pa.array(ids[found[kept]]), pa.array(exact[kept])], names=["query_id", "id", "score"])

    return run


def nearest(table: DataFrame, is_query: Column, k: int, vector: str = "embedding", key: str = "vec_id") -> DataFrame:
    """The ``k`` rows with the largest inner product found for each query, best first, ties to the smaller key.

    Queries are the rows where ``is_query`` holds; a query isn't its own neighbour. Of
    rows that share a key, the one with the largest vector (component by component)
    counts. Returns query_id, rank (from 1), id and score.
    Null keys, and vectors that are null, empty, zero, of another length than most or
    with null or non-finite components take no part. Every row is on every curve; a
    table too small for several key ranges is searched whole.
    """
    scratch = Scratch(table.sparkSession)
    rows = table.where(usable(vector) & F.col(key).isNotNull() & F.exists(vector, lambda x: x != 0))
    rows = rows.select(F.col(key).cast("long").alias("id"), F.coalesce(is_query, F.lit(False)).alias("asks"), F.col(vector).alias("vector"))
    squares = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x)
    sizes = rows.groupBy(F.size("vector").alias("size")).agg(F.count(F.lit(1)).alias("rows"), F.max(squares).alias("most"), F.avg(squares).alias("mean"))
    usual = sizes.orderBy(F.desc("rows"), "size").first()
    size, count, most, mean = usual or (1, 0, 1.0, 1.0)
    rows = one_for_each_key(rows.where(F.size("vector") == size))
    both = rows.withColumn("asks", F.explode(F.when(F.col("asks"), F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.lit(False)))))
    shape = f"id long, asks boolean, vector {rows.schema['vector'].dataType.simpleString()}, " + ", ".join(f"k{i} long" for i in range(CURVES))
    placed = scratch.keep(both.mapInArrow(_keys(size, most**0.5, (mean / size) ** 0.5), shape), "curve keys")

    ranges = max(1, min(RANGES, count // LEAST_IN_RANGE))
    names = [f"k{i}" for i in range(CURVES)] if ranges > 1 else ["k0"]
    cuts = placed.where("not asks").approxQuantile(names, [i / ranges for i in range(1, ranges)], 0.002) if ranges > 1 else [[]]
    # A vector with many copies is cut at more than once; empty ranges would part it from its neighbours.
    cuts = [sorted({int(c) for c in own}) for own in cuts]
    below = lambda name, own: F.size(F.filter(F.lit(own).cast("array<long>"), lambda cut: cut < F.col(name)))
    at = [below(n, own) + i * (ranges + 2) + 1 for i, (n, own) in enumerate(zip(names, cuts))]
    zone = lambda zones: F.explode(F.array(*zones).cast("array<int>")).alias("zone")
    held = placed.where("not asks").select("id", "vector", zone(at))
    asking = placed.where("asks").select("id", "vector", zone([z + step for z in at for step in ((-1, 0, 1) if ranges > 1 else (0,))]))
    found = meetings(asking, held).mapInArrow(_nearest(k), "query_id long, id long, score double")
    merged = found.groupBy("query_id", "id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return merged.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest(read_documents(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, 20).withColumnRenamed("id", "vec_id")
