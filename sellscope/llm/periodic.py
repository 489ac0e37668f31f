"""Periodic runs of words: stretches that repeat themselves back to back, such as looping generated text.

The dictionary of basic factors names every stretch of 1, 2, 4, ... words, so that equal
stretches share a name. A run of period q holds a stretch of the largest such length up to q,
and again q words later. Occurrences of a stretch within twice its length form at most two
arithmetic progressions, so each occurrence proposes the distance to the one before it and to
the last one before its progression. Proposals are extended in both directions with the
dictionary and count once for each run.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sellscope.llm.words import parts, split_words
from sellscope.session import ship_package

SHORTEST = 12
PART_BYTES = 4 << 20
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _proposals(at: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and periods proposed by stretches of ``size`` words.

    ``at`` holds the places of repeated stretches, equal ones together and ascending;
    ``first`` marks the first of each kind.
    """
    index = np.arange(len(at))
    gap = np.where(first, 0, at - at[index - 1])
    turn = ~first & (first[index - 1] | (gap != gap[index - 1]))
    start = np.maximum.accumulate(np.where(turn, index, 0))
    before = np.where(first | first[start - 1], 0, at - at[start - 2])
    place, period = np.concatenate([at - gap, at - before]), np.concatenate([gap, before])
    fits = (period >= size) & (period < 2 * size)
    place, period = place[fits], period[fits]
    order = np.lexsort((place, period))
    place, period = place[order], period[order]
    fresh = np.ones(len(place), bool)
    fresh[1:] = (period[1:] != period[:-1]) | (place[1:] - place[:-1] > size)
    return place[fresh], period[fresh]


def _extend(names: list[np.ndarray], place: np.ndarray, period: np.ndarray, ahead: bool) -> np.ndarray:
    """First place after (or last before) which the words ``period`` apart differ, from the longest stretches to single words."""
    place = place.copy()
    for level in reversed(range(len(names))):
        size, name = 1 << level, names[level]
        going = np.arange(len(place))
        while len(going):
            at = place[going] - (0 if ahead else size)
            again = np.minimum(at + period[going], len(name) - 1)
            same = (at >= 0) & (at + period[going] < len(name)) & (name[at] >= 0) & (name[at] == name[again])
            going = going[same]
            place[going] += size if ahead else -size
    return place


def find_runs(words: np.ndarray, text: np.ndarray, shortest: int = SHORTEST) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All runs in texts joined in one array: first word, length and smallest period, by first word, then period.

    ``words`` numbers the words, ``text`` the texts they stand in; runs never cross texts.
    """
    names, proposed, size = [], [], 1
    place, keys = np.arange(len(words)), text.astype(np.int64) * (int(words.max(initial=0)) + 1) + words
    while len(place):
        order = np.argsort(keys, kind="stable")
        at, keys = place[order], keys[order]
        first = np.concatenate([[True], keys[1:] != keys[:-1]])
        repeated = ~first | ~np.append(first[1:], True)
        name = np.full(len(words), -1, np.int32)
        name[at[repeated]] = (np.cumsum(first) - 1)[repeated]
        if not repeated.any():
            break
        names.append(name)
        proposed.append(_proposals(at[repeated], first[repeated], size))
        place = np.flatnonzero(name[: max(0, len(name) - size)] >= 0)
        place = place[name[place + size] >= 0]
        keys = name[place].astype(np.int64) * len(words) + name[place + size]
        size *= 2
    if not names:
        return (np.zeros(0, np.int64),) * 3
    place, period = (np.concatenate(x) for x in zip(*proposed))
    start, stop = _extend(names, place, period, False), _extend(names, place, period, True)
    length = stop - start + period
    found = (length >= 2 * period) & (length >= shortest)
    start, length, period = start[found], length[found], period[found]
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    fresh = np.ones(len(start), bool)
    fresh[1:] = (start[1:] != start[:-1]) | (length[1:] != length[:-1])
    start, length, period = start[fresh], length[fresh], period[fresh]
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def _collapse(shortest: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch, "text", PART_BYTES):
                flat, counts = split_words(part.column("text"))
                ends = np.cumsum(counts)
                owner = np.repeat(np.arange(len(counts)), counts)
                start, length, period = find_runs(pc.dictionary_encode(flat).indices.to_numpy(zero_copy_only=False), owner, shortest)
                change = np.bincount(start + period, minlength=len(flat) + 1) - np.bincount(start + length, minlength=len(flat) + 1)
                kept = np.cumsum(change[: len(flat)]) == 0
                left = np.concatenate([[0], np.cumsum(np.bincount(owner[kept], minlength=len(counts)))])
                text = pc.binary_join(pa.ListArray.from_arrays(pa.array(left, pa.int32()), flat.filter(pa.array(kept))), " ")
                of = np.searchsorted(ends, start, side="right")
                offsets = np.concatenate([[0], np.cumsum(np.bincount(of, minlength=len(counts)))])
                columns = [pa.array(start - (ends - counts)[of]), pa.array(length.astype(np.int64)), pa.array(period.astype(np.int64))]
                runs = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(columns, fields=list(_RUN)))
                yield pa.RecordBatch.from_arrays([part.column("key"), pa.array(counts), runs, text], names=["key", "words", "runs", "collapsed"])

    return run


def collapse_runs(docs: DataFrame, text: str = "text", key: str = "doc_id", shortest: int = SHORTEST) -> DataFrame:
    """Find every periodic run of words, and keep only the first period of each.

    A run is a stretch of at least ``shortest`` words, and of two periods, in which words one
    period apart are equal, and which no neighbouring word extends. Words are what ASCII white
    space separates. Returns one row for each row of ``docs``: ``key``; ``words``, their number;
    ``runs``, an array of (start, length, period) in words; ``collapsed``, the words left, joined
    by single spaces. A null text counts as empty and has no runs; repeated rows and null keys
    are treated like any other. Texts are searched one by one, so nothing is shuffled.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(_collapse(shortest), T.StructType([rows.schema["key"], *T.StructType.fromDDL("words long, runs array<struct<start long, length long, period long>>, collapsed string")]))


def longest(runs: Column) -> Column:
    """The longest run; of equals the first, then the one of the shortest period."""
    best = F.array_max(F.transform(runs, lambda r: F.struct(r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period"))))
    return F.when(best.isNotNull(), F.struct((-best.start).alias("start"), best.length.alias("length"), (-best.period).alias("period")))


def run_digests(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Number of runs, the longest one, and digests of all runs and of the collapsed text, for each row of ``docs``."""
    line = lambda r: F.concat_ws(",", r.start, r.length, r.period)
    listed = F.concat_ws("", F.transform("runs", lambda r: F.concat(line(r), F.lit("\n"))))
    found = collapse_runs(docs, text, key).withColumn("best", longest(F.col("runs")))
    return found.select(
        "key",
        F.size("runs").cast("long").alias("n_runs"),
        "best.*",
        F.floor(1000 * F.col("best.length") / F.col("best.period")).cast("long").alias("exponent_milli"),
        F.sha2(listed.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
