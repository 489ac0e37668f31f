"""Near-duplicate documents by SimHash fingerprints, matched with BK-trees."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sellscope.llm.common import Scratch, connected_components, read_documents

SEED = 42
MOST_IN_TREE = 4096
SHARD_SIZE = 64
_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def fingerprint(text: bytes, words: int = 3) -> int:
    """SimHash of a text: each bit is the majority over the hashes of its word shingles.

    Words are what ASCII white space separates; A-Z count as a-z. A text of fewer
    words is one shingle; one without words has fingerprint zero.
    """
    found = text.translate(_LOWER).split()
    if not found:
        return 0
    count = max(1, len(found) - words + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, count, 1 << 16):
        part = found[start : start + (1 << 16) + words - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(words)))) if len(found) >= words else iter([b" ".join(found)])
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view(np.uint64)[0])


class BKTree:
    """Fingerprints in a tree whose children hang on their Hamming distance to the parent."""

    def __init__(self, values: np.ndarray):
        self.values, self.children = values, [{} for _ in values]
        numbers = [int(v) for v in values]
        for i, value in enumerate(numbers[1:], 1):
            at = 0
            while True:
                distance = (value ^ numbers[at]).bit_count()
                if distance not in self.children[at]:
                    self.children[at][distance] = i
                    break
                at = self.children[at][distance]

    def matches(self, queries: np.ndarray, radius: int) -> Iterator[tuple[int, np.ndarray]]:
        """For each node, the queries within ``radius`` of it. All queries descend together, along edges within the radius."""
        stack = [(0, np.arange(len(queries)))] if len(self.values) else []
        while stack:
            node, asking = stack.pop()
            distance = np.bitwise_count(queries[asking] ^ self.values[node]).astype(np.int64)
            yield node, asking[distance <= radius]
            for edge, child in self.children[node].items():
                near = asking[np.abs(distance - edge) <= radius]
                if len(near):
                    stack.append((child, near))


def linked(values: np.ndarray, radius: int) -> np.ndarray:
    """For distinct fingerprints, the position of one member of each one's linked set."""
    label = np.arange(len(values))
    for node, near in BKTree(values).matches(values, radius):
        touched = np.unique(label[near])
        if len(touched) > 1:
            label[np.isin(label, touched)] = touched[0]
    return label


def _fingerprints(words: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = np.array([fingerprint(t.as_py() or b"", words) for t in batch.column("data")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(marks.view(np.int64))], names=["key", "mark"])

    return run


def _links(radius: int) -> Callable:
    """Links of shards that come sorted: each fingerprint to one member of its set, never all pairs."""

    def joined(values: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        shard = np.unique(np.concatenate(values)).view(np.uint64)
        if len(shard) > 1:
            label = linked(shard, radius)
            moved = label != np.arange(len(shard))
            yield shard[moved].view(np.int64), shard[label[moved]].view(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, values = None, []
        for batch in batches:
            shards, marks, out = batch.column("shard").to_numpy(), batch.column("mark").to_numpy(), []
            bounds = [0, *(np.flatnonzero(shards[1:] != shards[:-1]) + 1).tolist(), len(shards)]
            for a, b in zip(bounds, bounds[1:]):
                if a == b:
                    continue
                if shards[a] != current and values:
                    out += joined(values)
                    values = []
                current = shards[a]
                values.append(marks[a:b])
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out)], names=["a", "b"])
        for a, b in joined(values) if values else ():
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    return run


def near_links(scratch: Scratch, marks: DataFrame, radius: int, most_in_tree: int = MOST_IN_TREE) -> DataFrame:
    """Enough links between distinct fingerprints (column ``mark``) to connect all within ``radius`` bits.

    Fingerprints are cut into more blocks than ``radius``: two that differ in at
    most ``radius`` bits agree on all blocks but ``radius``. Each choice of agreeing
    blocks deals the fingerprints into shards, and a BK-tree searches every shard.
    More fingerprints mean more blocks, so shards stay small. A shard above
    ``most_in_tree`` is dealt over several trees, and every two of them meet.
    """
    count, blocks = marks.count(), radius + 1
    while count / 2 ** (64 * (blocks - radius) / blocks) > SHARD_SIZE and blocks < 2 * radius:
        blocks += 1
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [sum(((1 << edges[i + 1]) - (1 << edges[i])) for i in chosen) for chosen in combinations(range(blocks), blocks - radius)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*[F.xxhash64(F.lit(i), F.col("mark").bitwiseAND(F.lit(m).cast("long"))) for i, m in enumerate(signed)])
    dealt = scratch.keep(marks.select("mark", F.explode(keys).alias("shard")), "shards")
    large = dealt.groupBy(F.col("shard").alias("s")).agg(F.ceil(F.count(F.lit(1)) / most_in_tree).alias("trees")).where("trees > 1")
    large = scratch.keep(large, "large shards")
    own = F.pmod(F.xxhash64("mark"), F.col("trees"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("trees") - 1))
    split = dealt.join(large, dealt.shard == large.s).select("mark", "shard", own.alias("own"), other.alias("other"))
    split = split.select("mark", F.xxhash64("shard", F.least("own", "other"), F.greatest("own", "other")).alias("shard"))
    small = dealt.join(large, dealt.shard == large.s, "left_anti")
    together = small.select("mark", "shard").union(split).repartition("shard").sortWithinPartitions("shard")
    return together.mapInArrow(_links(radius), "a long, b long")


def near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", words: int = 3, radius: int = 3, most_in_tree: int = MOST_IN_TREE) -> DataFrame:
    """Group texts whose fingerprints link, directly or through others, at ``radius`` or fewer differing bits.

    Returns for each row of ``docs``: ``key``; ``mark``, the fingerprint as a signed
    long; ``component``, the smallest key reachable (null only if all are null). A
    null text counts as empty, and all texts without words share fingerprint zero.
    Links are sought between distinct fingerprints, so copies cost one comparison.
    """
    scratch = Scratch(docs.sparkSession)
    data = docs.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("data"))
    marked = scratch.keep(data.mapInArrow(_fingerprints(words), T.StructType([data.schema["key"], T.StructField("mark", T.LongType())])), "fingerprints")
    distinct = scratch.keep(marked.groupBy("mark").agg(F.min("key").alias("first")), "distinct")
    sets = connected_components(scratch, near_links(scratch, distinct.select("mark"), radius, most_in_tree))
    placed = distinct.join(sets, distinct.mark == sets.node, "left").select("mark", "first", F.coalesce("component", "mark").alias("set"))
    placed = scratch.keep(placed, "sets")
    least = placed.groupBy(F.col("set").alias("s")).agg(F.min("first").alias("component"))
    named = scratch.keep(placed.join(least, placed.set == least.s).select(F.col("mark").alias("m"), "component"), "components")
    return marked.join(named, marked.mark == named.m).select("key", "mark", "component")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    mark = F.lower(F.lpad(F.hex("mark"), 16, "0"))
    found = near_duplicates(read_documents(spark, data_dir))
    return found.select(F.col("key").alias("doc_id"), mark.alias("fingerprint"), F.col("component").alias("component_id"))
