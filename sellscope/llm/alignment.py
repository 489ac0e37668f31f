"""Alignment of two tokenizers' tokens of the same texts.

A byte-level BPE (A) and a sentence-piece BPE (B) cut a text at different bytes. Where tokens of
both end, the text falls into groups of A tokens and B tokens that spell the same bytes. The last
tokens of a group are a link; how often two ids are linked over the whole corpus says how well
one stands for the other, for moving embeddings or logits between vocabularies.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sellscope.llm.common import Scratch, read_documents
from sellscope.llm.packing import WORDS, read_ranks
from sellscope.llm.words import parts

PART_BYTES = 1 << 19
_STORED = "a binary, b binary, a_last binary, b_last binary"


def common_ends(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which of the ascending ends ``a`` are also in ``b``, by divide and conquer.

    In every open interval the end nearest to the middle that both share is located by
    bisection, and both halves beside it are searched in turn. An interval without one is done.
    All intervals of a depth take each step together.
    """
    shared = np.zeros(len(a), bool)
    low, high = np.zeros(min(1, len(a)), np.int64), np.full(min(1, len(a)), len(a))
    left = right = (low + high) // 2
    while len(low):
        ahead = (right < high) & ((left == low) | (right - (low + high) // 2 <= (low + high) // 2 - left))
        at = np.where(ahead, right, left - 1)
        left, right = np.where(ahead, left, at), np.where(ahead, at + 1, right)
        hit = b[np.minimum(np.searchsorted(b, a[at]), len(b) - 1)] == a[at]
        shared[at[hit]] = True
        open_low, open_high = np.concatenate([low[hit], right[hit]]), np.concatenate([left[hit], high[hit]])
        middle, miss = (open_low + open_high) // 2, ~hit
        low, high = np.concatenate([low[miss], open_low]), np.concatenate([high[miss], open_high])
        left, right = np.concatenate([left[miss], middle]), np.concatenate([right[miss], middle])
        more = (left > low) | (right < high)
        low, high, left, right = low[more], high[more], left[more], right[more]
    return shared


def piece_bytes(piece: str) -> bytes:
    """The bytes that a sentence piece spells: ``<0xHH>`` is one byte and U+2581 a space."""
    return bytes([int(piece[3:5], 16)]) if len(piece) == 6 and piece.startswith("<0x") else piece.replace("▁", " ").encode()


def _tokens(ids: list[np.ndarray], lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts' ids, where each token ends in all texts joined, and how many tokens each text has."""
    joined = np.concatenate(ids) if ids else np.zeros(0, np.int64)
    return joined, np.cumsum(lengths[joined], dtype=np.int32), np.array([len(i) for i in ids], np.int64)


def _binary(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Each text's share of ``values`` as plain bytes, a fraction of what a list of numbers takes."""
    offsets = np.concatenate([[0], np.cumsum(counts)]) * values.itemsize
    return pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(values)])


def _flags(last: np.ndarray, counts: np.ndarray) -> pa.Array:
    """One bit for each token: whether it ends a group. Every text starts a new byte."""
    sizes = -(-counts // 8)
    bits = np.zeros(8 * sizes.sum(), np.uint8)
    bits[np.flatnonzero(last) + np.repeat(8 * (np.cumsum(sizes) - sizes) - np.cumsum(counts) + counts, counts)[last]] = 1
    return _binary(np.packbits(bits), sizes)


def _read(batch: pa.RecordBatch, side: str, kind: type) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts' ids of one side, the places of those that end a group, and how many ids each text has."""
    ids, flags = (np.frombuffer(b"".join(batch.column(n).to_pylist()), t) for n, t in ((side, kind), (f"{side}_last", np.uint8)))
    counts = pc.binary_length(batch.column(side)).to_numpy().astype(np.int64) // ids.itemsize
    sizes = -(-counts // 8)
    at = np.arange(len(ids)) + np.repeat(8 * (np.cumsum(sizes) - sizes) - np.cumsum(counts) + counts, counts)
    return ids, np.flatnonzero(np.unpackbits(flags)[at]), counts


def _align(ranks: dict[bytes, int], model: bytes, kind: type) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = tiktoken.Encoding("bytes", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        second = sentencepiece.SentencePieceProcessor(model_proto=model)
        spelt = [piece_bytes(second.id_to_piece(i)) for i in range(second.get_piece_size())]
        lengths = np.zeros(max(ranks.values()) + 1, np.int64), np.array([len(s) for s in spelt])
        lengths[0][list(ranks.values())] = [len(t) for t in ranks]
        for batch in batches:
            for part in parts(batch, "data", PART_BYTES):
                ids = [], []
                for data in part.column("data").to_pylist():
                    text = (data or b"").decode("utf-8", "replace")
                    a, b = (first.encode_ordinary(" " + text), second.encode(text)) if text else ([], [])
                    if b"".join(map(spelt.__getitem__, b)) != b" " + (data or b""):
                        a = b = []
                    ids[0].append(np.array(a, np.int64))
                    ids[1].append(np.array(b, np.int64))
                (a, a_ends, a_counts), (b, b_ends, b_counts) = (_tokens(i, n) for i, n in zip(ids, lengths))
                a_last = common_ends(a_ends, b_ends)
                b_last = np.zeros(len(b), bool)
                b_last[np.searchsorted(b_ends, a_ends[a_last])] = True
                stored = [_binary(a.astype(kind), a_counts), _binary(b.astype(kind), b_counts), _flags(a_last, a_counts), _flags(b_last, b_counts)]
                yield pa.RecordBatch.from_arrays([part.column("key"), *stored], names=["key", "a", "b", "a_last", "b_last"])

    return run


def _pairs(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Linked ids as one number: A's id times 2^32 plus B's id."""
    return (a.astype(np.int64) << 32) + b


def _count(kind: type) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch, "a", PART_BYTES):
                (a, a_last, _), (b, b_last, _) = _read(part, "a", kind), _read(part, "b", kind)
                pair, count = np.unique(_pairs(a[a_last], b[b_last]), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(count)], names=["pair", "links"])

    return run


def _joined(items: pa.Array, last: np.ndarray, separator: str) -> pa.Array:
    """Strings joined up to each of the places ``last``."""
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(np.append(0, last + 1), pa.int32()), items), separator)


def _weigh(table: tuple[np.ndarray, np.ndarray, np.ndarray], kind: type) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, links, best = table
        for batch in batches:
            for part in parts(batch, "a", PART_BYTES):
                (a, a_last, a_counts), (b, b_last, b_counts) = _read(part, "a", kind), _read(part, "b", kind)
                row, at = np.repeat(np.arange(len(part)), a_counts)[a_last], np.searchsorted(pairs, _pairs(a[a_last], b[b_last]))
                groups, sums = np.bincount(row, minlength=len(part)), np.zeros((2, len(part)), np.int64)
                np.add.at(sums[0], row, best[at])
                np.add.at(sums[1], row, links[at])
                sides = [_joined(pa.array(ids).cast(pa.string()), last, ",") for ids, last in ((a, a_last), (b, b_last))]
                text = _joined(pc.binary_join_element_wise(*sides, "|"), np.cumsum(groups) - 1, ";")
                columns = [part.column("key"), *map(pa.array, (a_counts, b_counts, groups, *sums)), text]
                yield pa.RecordBatch.from_arrays(columns, names=["key", "a", "b", "groups", "best", "weight", "alignment"])

    return run


def align_tokens(docs: DataFrame, text: str = "text", key: str = "doc_id", bytes_file: str | None = None, pieces_file: str | None = None) -> DataFrame:
    """Align the tokens of a byte-level BPE (A) and a sentence-piece model (B) on every whole text.

    Returns for each row of ``docs``: ``key``; ``a``, ``b`` and ``groups``, the numbers of its
    tokens and groups; ``best``, the links whose ids are linked more often than any other of that
    B id; ``weight``, the sum over links of how often their ids are linked in all texts; and
    ``alignment``, its groups as text, such as ``12,7|30;5|6,8``: ids joined by commas, A before
    B, groups by semicolons. Both tokenizers read the text behind a space, and special tokens'
    names are plain text. A text that is null or empty, or that B doesn't spell byte for byte,
    has no tokens.

    Linked tokens end alike, so one is the other's tail: there are fewer pairs than the
    vocabularies have bytes, and their counts fit every task whatever the size of the corpus.
    """
    scratch, folder = Scratch(docs.sparkSession), os.environ.get("TOKENIZER_DIR", "")
    ranks = read_ranks(bytes_file or os.path.join(folder, "byte_bpe_50k.tiktoken"))
    with open(pieces_file or os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    size = max(len(ranks), sentencepiece.SentencePieceProcessor(model_proto=model).get_piece_size())
    kind = np.uint16 if size <= 1 << 16 else np.uint32
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("data"))
    aligned = scratch.keep(rows.mapInArrow(_align(ranks, model, kind), T.StructType([rows.schema["key"], *T.StructType.fromDDL(_STORED)])), "aligned")
    counted = aligned.drop("key").mapInArrow(_count(kind), "pair long, links long").groupBy("pair").agg(F.sum("links").alias("links"))
    table = counted.toArrow().sort_by("pair")
    pairs, links = table["pair"].to_numpy(), table["links"].to_numpy()
    most = np.zeros(int((pairs & 0xFFFFFFFF).max(initial=0)) + 1, np.int64)
    np.maximum.at(most, pairs & 0xFFFFFFFF, links)
    best = (links == most[pairs & 0xFFFFFFFF]).astype(np.int64)
    shape = T.StructType.fromDDL("a long, b long, groups long, best long, weight long, alignment string")
    return aligned.mapInArrow(_weigh((pairs, links, best), kind), T.StructType([rows.schema["key"], *shape]))


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbers of tokens, groups and links of every document, with a digest of its groups."""
    return align_tokens(read_documents(spark, data_dir)).select(
        F.col("key").alias("doc_id"),
        F.col("a").alias("n_a"),
        F.col("b").alias("n_b"),
        F.col("groups").alias("n_groups"),
        F.col("groups").alias("n_links"),
        F.col("best").alias("n_best"),
        F.col("weight").alias("count_sum"),
        F.when(F.col("a") == 0, F.lit("")).otherwise(F.sha2(F.col("alignment").cast("binary"), 256)).alias("groups_sha256"),
    )
