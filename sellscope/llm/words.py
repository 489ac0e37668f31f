"""Distinct words of a batch of texts, so that costly work is done once for each."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PART_BYTES = 16 << 20


def parts(batch: pa.RecordBatch, column: str, size: int = PART_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about ``size`` bytes of text each; a longer text stays whole."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    part = np.cumsum(sizes) // size
    bounds = [0, *(np.flatnonzero(part[1:] != part[:-1]) + 1).tolist(), len(part)]
    for a, b in zip(bounds, bounds[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Words of all texts, split at ASCII white space, and how many each text has. A null text has none."""
    split = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.fill_null(texts, "")))
    flat, counts = split.flatten(), pc.list_value_length(split).to_numpy(zero_copy_only=False).astype(np.int64)
    blank = pc.equal(flat, "")
    if pc.any(blank).as_py():
        counts = np.where(pc.list_element(split, 0).to_numpy(zero_copy_only=False) == "", 0, counts)
        flat = flat.filter(pc.invert(blank))
    return flat, counts


def distinct_words(texts: pa.Array, separator: str = " ") -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts (no nulls) at a separator: distinct words, each word's place among them, and each text's first word."""
    split = pc.split_pattern(texts, separator)
    coded = pc.dictionary_encode(split.flatten())
    starts = np.concatenate([[0], np.cumsum(pc.list_value_length(split).to_numpy(zero_copy_only=False))]).astype(np.int64)
    return coded.dictionary, coded.indices.to_numpy(zero_copy_only=False), starts


def sums_by_text(values: np.ndarray, places: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum of the words' values in each text; ``values`` has a row for each distinct word."""
    texts = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    columns = values.reshape(len(values), -1).T
    return np.stack([np.bincount(texts, weights=c[places], minlength=len(starts) - 1) for c in columns], axis=1)
