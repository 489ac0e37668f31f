"""Near-duplicate documents by the overlap of their word shingles, found with tensored MinHash tables.

1. A document's set of shingles is sketched twice: two collections of a few hashes, each made of
   some minima. A table's key is a pair, one hash of each collection, so a dozen hashes a side
   fill 144 tables. Two sets at the least overlap share a key with a chance above 0.999.
2. Only documents that share a hash with another in both collections enter the tables. Documents
   that tables connect form a group of candidates.
3. Each group is joined on its full sets. Two sets that overlap enough share one of their rarest
   shingles, and distances obey the triangle inequality, so few pairs of a group are compared
   even where all its documents resemble each other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sellscope.llm.common import Scratch, connected_components, read_documents
from sellscope.llm.words import parts, split_words

HASHES = 12
MINIMA = 4
PART_BYTES = 4 << 20
MOST_SHINGLES = 16 << 20
SPREAD = 64
_ODD = np.random.default_rng(7).integers(0, 1 << 63, 2 * HASHES * MINIMA, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    x = (x ^ np.uint64(0x9E3779B97F4A7C15 * (seed + 1) % 2**64)) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingles(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text as 64-bit hashes, and the text of each, in order.

    A-Z count as a-z. A text of fewer words is one shingle; one without words has none.
    """
    flat, counts = split_words(pc.ascii_lower(texts))
    coded = pc.dictionary_encode(flat)
    names = np.fromiter((xxhash.xxh64_intdigest(w) for w in coded.dictionary.to_pylist()), np.uint64, len(coded.dictionary))
    word = names[coded.indices.to_numpy(zero_copy_only=False)] if len(flat) else np.zeros(0, np.uint64)
    ends = np.cumsum(counts)
    owner = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(word)) - (ends - counts)[owner]
    starts = np.flatnonzero((place == 0) | (place + words <= counts[owner]))
    value = np.zeros(len(starts), np.uint64)
    for i in range(words):
        inside = place[starts] + i < counts[owner[starts]]
        value[inside] = _mix(value[inside] + word[starts[inside] + i], i)
    owner = owner[starts]
    order = np.lexsort((value, owner))
    value, owner = value[order], owner[order]
    fresh = np.ones(len(value), bool)
    fresh[1:] = (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])
    return value[fresh], owner[fresh]


def _sketch(words: int) -> Callable:
    """Size, checksums and table hashes of every text's set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch, "text", PART_BYTES):
                value, owner = shingles(part.column("text"), words)
                size = np.bincount(owner, minlength=len(part))
                some = np.flatnonzero(size)
                starts = (np.cumsum(size) - size)[some]
                sums, hashes = np.zeros((2, len(part)), np.uint64), np.zeros((len(part), 2 * HASHES), np.uint64)
                if len(some):
                    for i in range(2):
                        sums[i, some] = np.add.reduceat(_mix(value, 100 + i), starts)
                    for i, odd in enumerate(_ODD):
                        least = np.minimum.reduceat((value ^ (odd >> np.uint64(7))) * odd, starts)
                        hashes[some, i // MINIMA] = _mix(hashes[some, i // MINIMA] + least, i)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(part) + 1) * 2 * HASHES, pa.int32()), pa.array(hashes.view(np.int64).ravel()))
                columns = [part.column("key"), pa.array(size), pa.array(sums[0].view(np.int64)), pa.array(sums[1].view(np.int64)), lists, part.column("text")]
                yield pa.RecordBatch.from_arrays(columns, names=["key", "size", "one", "two", "hashes", "text"])

    return run


class _Sets:
    """Sets of several groups, and which of them are linked so far."""

    def __init__(self, value: np.ndarray, owner: np.ndarray, group: np.ndarray, percent: int):
        self.percent, self.size = percent, np.bincount(owner, minlength=len(group))
        _, code, count = np.unique(value ^ _mix(group.astype(np.uint64))[owner], return_inverse=True, return_counts=True)
        order = np.lexsort((code, count[code], owner))
        self.code, self.owner, self.count = code[order], owner[order], count
        self.start = np.cumsum(self.size) - self.size
        self.common = np.bincount(owner, count[code], len(group)) / np.maximum(self.size, 1)
        self.label, self.marked = np.arange(len(group)), np.zeros(len(count), bool)

    def near(self, one: int, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``others`` overlap enough with ``one``, and which may overlap enough with those that do."""
        own, sizes = self.code[self.start[one] : self.start[one] + self.size[one]], self.size[others]
        self.marked[own] = True
        ends = np.cumsum(sizes)
        shared = np.add.reduceat(self.marked[self.code[np.arange(ends[-1]) + np.repeat(self.start[others] - ends + sizes, sizes)]].astype(np.int64), ends - sizes)
        self.marked[own] = False
        whole = len(own) + sizes - shared
        near = 100 * shared >= self.percent * whole
        return near, ~near & (100 * shared >= (2 * self.percent - 100) * whole)

    def join(self, members: np.ndarray) -> None:
        labels = np.unique(self.label[members])
        if len(labels) > 1:
            self.label[np.isin(self.label, labels)] = labels[0]

    def settle(self, rest: np.ndarray) -> None:
        """Find all links among sets, as far as they join anything.

        What is near the most typical set is linked to it. Only sets not much farther away can be
        linked to one of those, so the near ones are done once these are compared with them.
        """
        while len(rest) > 1 and (self.label[rest] != self.label[rest[0]]).any():
            centre = rest[np.argmax(self.common[rest])]
            near, shell = self.near(centre, rest)
            self.join(rest[near])
            for other in rest[shell]:
                if self.label[other] != self.label[centre]:
                    self.join(np.append(rest[near][self.near(other, rest[near])[0]], other))
            rest = rest[~near]

    def link(self) -> np.ndarray:
        """For each set, one member of its linked sets: sets that share one of their rarest shingles are settled together."""
        prefix = self.size - (self.percent * self.size + 99) // 100 + 1
        first = (np.arange(len(self.code)) - self.start[self.owner] < prefix[self.owner]) & (self.count[self.code] > 1)
        code, owner = self.code[first], self.owner[first]
        order = np.argsort(code, kind="stable")
        code, owner, seen = code[order], owner[order], set()
        bounds = np.concatenate([[0], np.flatnonzero(code[1:] != code[:-1]) + 1, [len(code)]])
        for a, b in zip(bounds[:-1], bounds[1:]):
            if b - a > 1 and (members := owner[a:b].tobytes()) not in seen:
                seen.add(members)
                self.settle(owner[a:b])
        return self.label


def _links(words: int, percent: int) -> Callable:
    """Links of groups that come sorted: each set to one member of its linked sets, never all pairs."""

    def found(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(batches).combine_chunks()
        row, group = table["row"].to_numpy(), np.unique(table["group"].to_numpy(), return_inverse=True)[1]
        label = _Sets(*shingles(table["text"].combine_chunks(), words), group, percent).link()
        moved = label != np.arange(len(label))
        return pa.RecordBatch.from_arrays([pa.array(row[moved]), pa.array(row[label[moved]])], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for part in parts(batch, "text", PART_BYTES):
                if size > PART_BYTES:
                    groups = part.column("group").to_numpy()
                    other = np.flatnonzero(groups != held[-1].column("group")[-1].as_py())
                    if len(other):
                        yield found([*held, part.slice(0, other[0])])
                        part, held, size = part.slice(other[0]), [], 0
                held.append(part)
                size += part.column("text").nbytes
        if held:
            yield found(held)

    return run


def _candidates(scratch: Scratch, sets: DataFrame) -> DataFrame:
    """Groups of sets that tables connect: ``node`` and ``component``. Hot hashes and keys are spread over tasks."""
    spread = F.pmod(F.xxhash64("row"), F.lit(SPREAD)).alias("part")
    hashes = scratch.keep(sets.select("row", spread, F.posexplode("hashes").alias("place", "hash")), "hashes")
    counted = hashes.groupBy("hash", "part").agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy("hash"))
    shared = counted.select(F.col("hash").alias("h"), F.col("part").alias("p"), total.alias("total")).where("total > 1")
    kept = hashes.join(shared, (hashes.hash == shared.h) & (hashes.part == shared.p), "left_semi")
    side = lambda test: F.collect_list(F.when(test, F.col("hash")))
    both = kept.groupBy("row", "part").agg(side(F.col("place") < HASHES).alias("left"), side(F.col("place") >= HASHES).alias("right"))
    tables = both.select("row", "part", F.explode("left").alias("left"), "right").select("row", "part", "left", F.explode("right").alias("right"))
    keyed = tables.select("row", "part", F.xxhash64("left", "right").alias("table"))
    hubs = keyed.select("row", "table", F.min("row").over(Window.partitionBy("table", "part")).alias("hub"))
    hubs = scratch.keep(hubs.groupBy("row", "hub", "table").count().select("row", "hub", "table"), "tables")
    tops = hubs.where("row = hub").select("hub", F.min("hub").over(Window.partitionBy("table")).alias("top"))
    found = connected_components(scratch, hubs.select(F.col("row").alias("a"), F.col("hub").alias("b")).union(tops))
    return found.union(found.select("component", "component").distinct())


def near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", words: int = 5, percent: int = 80, most: int = MOST_SHINGLES) -> DataFrame:
    """Group texts whose sets of word shingles overlap, directly or through others, by ``percent`` of their union or more.

    Returns for each row of ``docs``: ``key``; ``size``, the number of distinct shingles;
    ``component``, the smallest key reachable (null only if all are null). Texts without words,
    null ones included, are linked with nothing. Equal sets are compared once. A group with more
    than ``most`` shingles is dealt over several tasks, and every two parts of it meet.
    """
    scratch = Scratch(docs.sparkSession)
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    shape = T.StructType([rows.schema["key"], *T.StructType.fromDDL("size long, one long, two long, hashes array<long>, text string")])
    sketched = scratch.keep(rows.mapInArrow(_sketch(words), shape).withColumn("row", F.monotonically_increasing_id()), "sketches")
    same = ["size", "one", "two"]
    sets = sketched.where("size > 0").groupBy(*same).agg(F.min("row").alias("row"), F.min("key").alias("first"), F.first("hashes").alias("hashes"))
    sets = scratch.keep(sets, "sets")

    groups = _candidates(scratch, sets).select(F.col("node").alias("row"), F.col("component").alias("group"))
    groups = scratch.keep(groups.join(sets.select("row", "size"), "row"), "groups")
    tasks = groups.groupBy("group").agg(F.ceil(F.sum("size") / most).alias("tasks"))
    own, other = F.pmod(F.xxhash64("row"), F.col("tasks")), F.explode(F.sequence(F.lit(0).cast("long"), F.col("tasks") - 1))
    dealt = groups.join(tasks, "group").select("row", "group", own.alias("own"), other.alias("other"))
    dealt = dealt.select("row", F.xxhash64("group", F.least("own", "other"), F.greatest("own", "other")).alias("group"))
    full = dealt.join(sketched.select("row", "text"), "row").repartition("group").sortWithinPartitions("group")
    joined = connected_components(scratch, full.mapInArrow(_links(words, percent), "a long, b long"))

    placed = sets.join(joined, sets.row == joined.node, "left").select(*same, "first", F.coalesce("component", "row").alias("set"))
    placed = scratch.keep(placed, "placed")
    least = placed.groupBy("set").agg(F.min("first").alias("component"))
    named = scratch.keep(placed.join(least, "set").select(*[F.col(c).alias(f"_{c}") for c in same], "component"), "components")
    equal = [sketched[c] == named[f"_{c}"] for c in same]
    return sketched.join(named, equal, "left").select("key", "size", F.when(F.col("size") == 0, F.col("key")).otherwise(F.col("component")).alias("component"))


def overlapping_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate component of every document, at 85 % of common three-word shingles, and whether it stands for its component."""
    found = near_duplicates(read_documents(spark, data_dir), words=3, percent=85)
    return found.select(F.col("key").alias("doc_id"), F.col("size").alias("n_shingles"), F.col("component").alias("component_id"), (F.col("key") == F.col("component")).alias("kept"))
