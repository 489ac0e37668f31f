"""Removal of passages that occur more than once in a corpus.

A byte goes when a string of ``length`` bytes that covers it also starts
anywhere else, in the same text or another. Matches never cross texts.

1. Every window of ``length`` bytes is named after its smallest-hashed substring
   of ``ANCHOR`` bytes. Neighbouring windows with one anchor form a run, and
   equal windows always meet under one anchor.
2. Runs are counted by anchor. An anchor seen once cannot repeat; runs whose
   whole content repeats are settled by count, whatever the number of copies.
3. Where contents differ around one anchor, suffix arrays
   (:mod:`sellscope.llm.suffixes`) find how far each place repeats. The contents
   are cut wherever two of them part, so a suffix array orders a few pieces for
   each content instead of its bytes, and stays exact to the byte.
4. An anchor with more contents than a task should hold is named anew by whole
   windows, which counting settles.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sellscope.llm.common import Scratch, read_documents
from sellscope.llm.suffixes import neighbour_matches, suffix_array

ANCHOR = 128
BUFFER = 1 << 20
MOST_CONTENTS = 20_000
BATCH_SYMBOLS = 200_000

_BASE = 0x9E3779B97F4A7C15
_CODES = np.random.default_rng(42).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n + 1, base, dtype=np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


def _mix(x: np.ndarray) -> np.ndarray:
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours: two running minima within blocks of that width."""
    count = len(x) - width + 1
    blocks = np.full(-(-len(x) // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    blocks[: len(x)] = x
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(blocks, axis=1).ravel()
    return np.minimum(ahead[:count], behind[width - 1 : width - 1 + count])


def anchor_runs(data: np.ndarray, bounds: np.ndarray, length: int, anchor: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of windows that share an anchor, for texts joined in one buffer.

    ``bounds`` are the texts' offsets in ``data``. Yields arrays: text, start of
    the first window in the text, number of windows, anchor's offset from that
    start, anchor hash and content hash. The buffer is taken in parts of
    ``BUFFER`` bytes, so memory doesn't grow with it.
    """
    lengths = np.diff(bounds)
    size = min(BUFFER, len(data)) + length
    powers, inverses = _powers(_BASE, size), _powers(pow(_BASE, -1, 1 << 64), size)
    low = np.uint64((1 << 22) - 1)
    for begin in range(0, len(data) - length + 1, BUFFER):
        part = data[begin : begin + BUFFER + length - 1]
        text = np.searchsorted(bounds, np.arange(begin, begin + len(part) - length + 1), side="right") - 1
        whole = np.arange(begin, begin + len(text)) + length <= bounds[text] + lengths[text]
        if not whole.any():
            continue
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_CODES[part] * powers[: len(part)], dtype=np.uint64)])
        hashes = _mix((sums[anchor:] - sums[:-anchor]) * inverses[: len(part) - anchor + 1])
        keyed = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)
        at = (_sliding_min(keyed, length - anchor + 1) & low).astype(np.int64)
        change = (at[1:] != at[:-1]) | (text[1:] != text[:-1]) | (whole[1:] != whole[:-1])
        first = np.concatenate([[0], np.flatnonzero(change) + 1])
        last = np.concatenate([first[1:], [len(at)]]) - 1
        first, last = first[whole[first]], last[whole[first]]
        count, offset = last - first + 1, at[first] - first
        content = (sums[last + length] - sums[first]) * inverses[first]
        shape = count.astype(np.uint64) * np.uint64(1 << 32) + offset.astype(np.uint64)
        yield text[first], first + begin - bounds[text[first]], count, offset, hashes[at[first]], _mix(_mix(content) ^ _mix(shape + np.uint64(1)))


def _buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a binary column without nulls."""
    kind = np.int64 if pa.types.is_large_binary(column.type) else np.int32
    offsets = np.frombuffer(column.buffers()[1], kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    if not len(offsets) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def _cut(length: int, anchor: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = _buffer(batch.column("data"))
            for text, start, count, offset, name, content in anchor_runs(data, bounds, length, anchor):
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("row").take(pa.array(text)),
                        pa.array(start + batch.column("base").to_numpy()[text]),
                        pa.array(count.astype(np.int32)),
                        pa.array(offset.astype(np.int32)),
                        pa.array(name.view(np.int64)),
                        pa.array(content.view(np.int64)),
                    ],
                    names=["row", "start", "windows", "at", "anchor", "content"],
                )

    return run


def _common(a: bytes, b: bytes) -> int:
    """Length of the longest common prefix."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def _reach(sides: list[bytes]) -> tuple[list[int], set[int]]:
    """How far each string agrees with any other, and every length at which two of them part."""
    order = sorted(range(len(sides)), key=sides.__getitem__)
    best, parts = [0] * len(sides), set()
    for i, j in zip(order, order[1:]):
        n = _common(sides[i], sides[j])
        parts.add(n)
        best[i], best[j] = max(best[i], n), max(best[j], n)
    return best, parts


class _Pieces:
    """Contents of several anchors as sequences of pieces, for one suffix array."""

    def __init__(self, length: int):
        self.length, self.names, self.symbols, self.sequences = length, {}, [], []

    def add(self, anchor: int, group: list[dict]) -> None:
        """Cut an anchor's contents wherever two of them part. Contents that cannot hold a repeated window are left out."""
        right, right_cuts = _reach([m["bytes"][m["at"] :] for m in group])
        left, left_cuts = _reach([m["bytes"][: m["at"]][::-1] for m in group])
        cuts = sorted({0, *right_cuts, *(-n for n in left_cuts)})
        for member, before, after in zip(group, left, right):
            if before + after >= self.length:
                own = [c for c in cuts if -before <= c <= after]
                self.sequences.append((len(self.symbols), own, member))
                for a, b in zip(own, own[1:]):
                    piece = (anchor, a, member["bytes"][member["at"] + a : member["at"] + b])
                    self.symbols.append(self.names.setdefault(piece, len(self.names) + 2))
                self.symbols.append(1)

    def spans(self) -> Iterator[tuple[dict, int, int]]:
        """Repeated spans of every content that occurs only once, as offsets in its text."""
        symbols = [*self.symbols, 0]
        matches = neighbour_matches(symbols, suffix_array(symbols))
        for first, cuts, member in self.sequences:
            if member["single"]:
                open_at = stop = None
                for k in range(len(cuts) - 1):
                    end = cuts[min(len(cuts) - 1, k + matches[first + k])]
                    if end - cuts[k] >= self.length:
                        if stop is None or cuts[k] > stop:
                            if stop is not None:
                                yield member, open_at, stop
                            open_at = cuts[k]
                        stop = end
                if stop is not None:
                    yield member, open_at, stop


def _match(length: int) -> Callable:
    """Repeated spans of contents that come sorted by anchor."""

    def found(pieces: _Pieces, kind: pa.DataType) -> pa.RecordBatch:
        spans = [(m["row"], m["start"] + m["at"] + a, m["start"] + m["at"] + b) for m, a, b in pieces.spans()]
        rows, starts, stops = zip(*spans) if spans else ((), (), ())
        return pa.RecordBatch.from_arrays([pa.array(rows, kind), pa.array(starts, pa.int64()), pa.array(stops, pa.int64())], names=["row", "start", "stop"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, group, current, kind = _Pieces(length), [], None, None
        for batch in batches:
            kind = batch.schema.field("row").type
            for member in batch.to_pylist():
                if member["anchor"] != current:
                    pieces.add(current, group)
                    group, current = [], member["anchor"]
                    if len(pieces.symbols) >= BATCH_SYMBOLS:
                        yield found(pieces, kind)
                        pieces = _Pieces(length)
                group.append(member)
        if kind is not None:
            pieces.add(current, group)
            yield found(pieces, kind)

    return run


def repeated_spans(scratch: Scratch, texts: DataFrame, length: int, most_contents: int = MOST_CONTENTS) -> DataFrame:
    """Spans of repeated bytes: columns row, start and stop; spans of a row may overlap.

    ``texts`` has ``row``, a key of any type that names one text, and ``data``,
    the text's bytes, never null.
    """
    row = T.StructType([texts.schema["row"]])
    shape = T.StructType([*row, *T.StructType.fromDDL("start long, windows int, at int, anchor long, content long")])
    anchor = min(ANCHOR, max(1, length // 3))
    runs = scratch.keep(texts.select("row", F.lit(0).cast("long").alias("base"), "data").mapInArrow(_cut(length, anchor), shape), "runs")
    seen = runs.groupBy("anchor").agg(F.count(F.lit(1)).alias("seen"), (F.min("content") != F.max("content")).alias("differ"))
    seen = scratch.keep(seen.where("seen > 1").select(F.col("anchor").alias("name"), "differ"), "anchors")
    repeated = scratch.keep(runs.join(seen, runs.anchor == seen.name).drop("name"), "repeated")
    scratch.drop("runs")
    end = (F.col("start") + F.col("windows") + (length - 1)).alias("stop")
    alike = repeated.where("not differ").select("row", "start", end)

    mixed = repeated.where("differ")
    contents = mixed.groupBy("anchor", "content").agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("row", "start", "windows", "at")).alias("first"))
    contents = scratch.keep(contents, "contents")
    copied = scratch.keep(contents.where("copies > 1").select(F.col("anchor").alias("a"), F.col("content").alias("c")), "copied contents")
    copies = mixed.join(copied, (mixed.anchor == copied.a) & (mixed.content == copied.c)).select("row", "start", end)

    sizes = contents.groupBy(F.col("anchor").alias("a")).agg(F.count(F.lit(1)).alias("contents"))
    members = contents.join(sizes, contents.anchor == sizes.a).select("first.*", "anchor", (F.col("copies") == 1).alias("single"), (F.col("contents") > most_contents).alias("many"))
    wanted = members.groupBy(F.col("row").alias("r")).agg(F.collect_list(F.struct("anchor", "start", "windows", "at", "single", "many")).alias("places"))
    found = texts.join(wanted, texts.row == wanted.r).select("row", "data", F.explode("places").alias("p"))
    part = F.substring("data", (F.col("p.start") + 1).cast("int"), F.col("p.windows") + (length - 1))
    parts = scratch.keep(found.select("row", "p.*", part.alias("bytes")), "contents in full")

    few = parts.where("not many").repartition("anchor").sortWithinPartitions("anchor")
    matched = few.select("row", "start", "at", "anchor", "single", "bytes").mapInArrow(_match(length), T.StructType([*row, *T.StructType.fromDDL("start long, stop long")]))

    windows = parts.where("many").select("row", F.col("start").alias("base"), F.col("bytes").alias("data")).mapInArrow(_cut(length, length), shape)
    again = windows.groupBy("anchor").agg(F.count(F.lit(1)).alias("seen")).where("seen > 1").select(F.col("anchor").alias("a"))
    counted = windows.join(again, windows.anchor == again.a).select("row", "start", end)
    return alike.union(copies).union(matched).union(counted)


def _remove(spans: list[dict] | None, data: bytes, least_words: int = 0) -> tuple[bytes, int]:
    """The bytes outside all spans, and how many separate runs were taken out. Runs of fewer words stay."""
    runs: list[list[int]] = []
    for start, stop in sorted((s["start"], s["stop"]) for s in spans or []):
        if runs and start <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], stop)
        else:
            runs.append([start, stop])
    runs = [r for r in runs if not least_words or len(data[r[0] : r[1]].split()) >= least_words]
    ends = [0, *(stop for _, stop in runs)]
    return b"".join(data[a:b] for a, b in zip(ends, [*(start for start, _ in runs), len(data)])), len(runs)


def _strip(least_words: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [_remove(s, d.as_py(), least_words) for s, d in zip(batch.column("spans").to_pylist(), batch.column("data"))]
            size = pc.cast(pc.binary_length(batch.column("data")), pa.int64())
            kept, count = pa.array([r[0] for r in results], pa.binary()), pa.array([r[1] for r in results], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc"), size, kept, count], names=["doc", "size", "kept", "spans"])

    return run


def remove_repeats(docs: DataFrame, text: str = "text", key: str = "doc_id", length: int = 400, most_contents: int = MOST_CONTENTS, least_words: int = 0) -> DataFrame:
    """Take every repeated passage out of every text, all its occurrences included.

    A passage has ``length`` bytes or more; a run of repeated bytes with fewer than
    ``least_words`` words stays.
    Returns one row for each row of ``docs``: ``doc``, a struct of all columns but
    the text; ``size``, the text's bytes; ``kept``, the bytes left; ``spans``, the
    number of separate runs removed. A null text counts as empty. Null keys and
    rows that share a key are told apart by their texts; rows equal in both repeat
    each other. An empty table gives an empty table.
    """
    data = F.coalesce(F.col(text).cast("binary"), F.lit(b"")).alias("data")
    row = F.struct(F.col(key).alias("key"), F.crc32(data).alias("check")).alias("row")
    rest = F.struct(*[F.col(c) for c in docs.columns if c != text]).alias("doc")
    spans = repeated_spans(Scratch(docs.sparkSession), docs.select(row, data), length, most_contents)
    by_row = spans.groupBy(F.col("row").alias("r")).agg(F.collect_set(F.struct("start", "stop")).alias("spans"))
    whole = docs.select(row, rest, data)
    joined = whole.join(by_row, whole.row == by_row.r, "left").select("doc", "data", "spans")
    shape = T.StructType([joined.schema["doc"], T.StructField("size", T.LongType()), T.StructField("kept", T.BinaryType()), T.StructField("spans", T.LongType())])
    return joined.mapInArrow(_strip(least_words), shape)


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages of 400 bytes that repeat, as sizes and a digest."""
    kept = F.length("kept").cast("long")
    return remove_repeats(read_documents(spark, data_dir)).select(
        "doc.doc_id",
        F.col("size").alias("n_bytes"),
        (F.col("size") - kept).alias("n_removed"),
        F.col("spans").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
