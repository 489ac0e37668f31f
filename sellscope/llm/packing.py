"""Packing of tokenised documents into sequences of a fixed length, planned on a histogram of lengths."""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sellscope.llm.common import Scratch, rank_in_group, read_documents

CAPACITY = 2048
END_ID = 0
SEED = 11
# How byte-level BPE splits a text before it merges bytes; part of the tokenizer's definition.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a ``.tiktoken`` vocabulary file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def plan(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, tuple[int, ...]]]:
    """Fill sequences with lengths, given how many pieces have each length.

    Best fit, longest first: a length goes where the least room is left that
    still holds it. Equal sequences are one entry (count, lengths), so time and
    memory follow the number of different lengths, not of documents.
    """
    open_at: dict[int, list[tuple[int, tuple[int, ...]]]] = {}
    for length in sorted((n for n in counts if counts[n]), reverse=True):
        left = counts[length]
        for room in sorted(r for r in open_at if r >= length):
            waiting = open_at.pop(room)
            while waiting and left:
                number, held = waiting.pop()
                fits = room // length
                full = min(number, left // fits)
                if full:
                    open_at.setdefault(room - fits * length, []).append((full, held + (length,) * fits))
                    left -= full * fits
                    number -= full
                if number and 0 < left < fits:
                    open_at.setdefault(room - left * length, []).append((1, held + (length,) * left))
                    number, left = number - 1, 0
                if number:
                    waiting.append((number, held))
            if waiting:
                open_at.setdefault(room, []).extend(waiting)
            if not left:
                break
        each = capacity // length
        if left >= each:
            open_at.setdefault(capacity - each * length, []).append((left // each, (length,) * each))
        if left % each:
            open_at.setdefault(capacity - left % each * length, []).append((1, (length,) * (left % each)))
    return [sequences for waiting in open_at.values() for sequences in waiting]


def slots(sequences: list[tuple[int, tuple[int, ...]]]) -> dict[int, np.ndarray]:
    """For each length, rows (first rank, first sequence, offset): equal slots of neighbouring sequences."""
    rows: dict[int, list[tuple[int, int, int]]] = {}
    taken: dict[int, int] = {}
    number = 0
    for count, lengths in sequences:
        offset = 0
        for length in lengths:
            rows.setdefault(length, []).append((taken.get(length, 0), number, offset))
            taken[length] = taken.get(length, 0) + count
            offset += length
        number += count
    return {length: np.array(r, np.int64) for length, r in rows.items()}


def _tokenise(ranks: dict[bytes, int], capacity: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding("bytes", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        for batch in batches:
            owner, rows = [], []
            for i, text in enumerate(batch.column("text")):
                ids = np.append(np.array(encoding.encode_ordinary(text.as_py() or ""), "<u4"), np.uint32(END_ID))
                cuts = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
                for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    owner.append(i)
                    rows.append((piece, a, b - a, zlib.crc32(ids[a:b].astype("<u4").tobytes())))
            columns = zip(*rows) if rows else [()] * 4
            arrays = [pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int64(), pa.int64(), pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column("key").take(pa.array(owner, pa.int64())), *arrays], names=["key", "piece", "start", "length", "ids_crc32"])

    return run


def _place(table: dict[int, np.ndarray]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, ranks = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            sequence, offset = np.zeros(len(ranks), np.int64), np.zeros(len(ranks), np.int64)
            for length in np.unique(lengths):
                rows = np.flatnonzero(lengths == length)
                slot = table[int(length)]
                at = slot[np.searchsorted(slot[:, 0], ranks[rows], side="right") - 1]
                sequence[rows], offset[rows] = at[:, 1] + ranks[rows] - at[:, 0], at[:, 2]
            kept = [batch.column(n) for n in ("key", "piece", "start", "length", "ids_crc32")]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(sequence), pa.array(offset)], names=["key", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    return run


def pack(docs: DataFrame, text: str = "text", key: str = "doc_id", capacity: int = CAPACITY, vocabulary_file: str | None = None) -> DataFrame:
    """Pack whole tokenised texts into as few sequences of ``capacity`` tokens as best fit finds.

    A text's ids end with id 0. Texts above the capacity are cut, the remainder
    first. Returns one row for each piece: ``key``, ``piece``, ``start``, ``length``,
    ``ids_crc32`` (of the ids as little-endian 32-bit numbers), ``sequence_id`` and
    ``offset``. A null text is empty and takes one token; repeated rows and null keys
    are packed like any other.

    Only the number of pieces of each length, at most ``capacity`` numbers, reaches
    the Spark driver. Pieces of one length are interchangeable: each takes the slot
    that the plan has for its rank.
    """
    scratch = Scratch(docs.sparkSession)
    ranks = read_ranks(vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    shape = T.StructType([rows.schema["key"], *T.StructType.fromDDL("piece int, start long, length long, ids_crc32 long")])
    pieces = scratch.keep(rows.mapInArrow(_tokenise(ranks, capacity), shape), "pieces")
    counts = {r[0]: r[1] for r in pieces.groupBy("length").count().collect()}
    ranked = rank_in_group(pieces, ["length"], SEED, [F.col("key"), F.col("piece"), F.col("ids_crc32")], "rank")
    placed = T.StructType([*shape, *T.StructType.fromDDL("sequence_id long, offset long")])
    return ranked.mapInArrow(_place(slots(plan(counts, capacity))), placed)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces and their places in sequences of 2048 tokens."""
    return pack(read_documents(spark, data_dir)).withColumnRenamed("key", "doc_id")
