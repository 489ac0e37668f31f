"""Mixing of sources to target weights, by counts of documents of each exact length."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellscope.llm.common import Scratch, rank_in_group, read_documents

WEIGHTS = (1, 2, 3)
MOST_PASSES = 3
SEED = 23
KNAPSACK_WORDS = 1 << 15
MOST_TABLE_BITS = 1 << 31
MOST_REMAINDERS = 1 << 22


def shares(sizes: dict, weights: dict, total: float, most: float = MOST_PASSES) -> dict:
    """Split ``total`` by weight; what a source's ``most`` times its size can't take is shared anew among the rest."""
    targets, rest = {}, {s for s in sizes if sizes[s]}
    while rest:
        left, weight = total - sum(targets.values()), sum(weights[s] for s in rest)
        over = {s for s in rest if left * weights[s] / weight > most * sizes[s]}
        if not over:
            return dict.fromkeys(sizes, 0.0) | targets | {s: left * weights[s] / weight for s in rest}
        targets |= {s: float(most * sizes[s]) for s in over}
        rest -= over
    return dict.fromkeys(sizes, 0.0) | targets


def _fill(spare: dict[int, int], room: int) -> dict[int, int]:
    """Documents of the lengths in ``spare`` whose sum is the largest that ``room`` holds.

    Bit s of a table says that the lengths so far can sum to s. The table before each
    length that added sums is kept, to walk back from the largest sum.
    """
    reached, tables, mask = 1, [], (1 << room + 1) - 1
    for n in sorted(n for n in spare if n <= room):
        if reached >> room & 1:
            break
        if not (reached << n & mask) & ~reached:
            continue
        tables.append((n, reached.to_bytes(room // 8 + 1, "little")))
        left, step = min(spare[n], room // n), 1
        while left:
            step = min(step, left)
            reached |= reached << n * step & mask
            left, step = left - step, 2 * step
    at, chosen = reached.bit_length() - 1, {}
    for n, before in reversed(tables):
        while not before[at >> 3] >> (at & 7) & 1:
            chosen[n] = chosen.get(n, 0) + 1
            at -= n
    return chosen


def _fill_by_remainder(counts: dict[int, int], goal: int, main: int) -> dict[int, int]:
    """Documents whose lengths sum to the most that ``goal`` holds, given that those of length ``main`` could fill it alone.

    Only the remainder by that length matters: whatever sum other lengths reach, the smallest sum
    of the same remainder does as well, with more documents of the one length. So the table has
    one entry for each remainder, however large the goal is.
    """
    least, taken = np.full(main, goal + 1, np.int64), []
    least[0] = 0
    for n in sorted(counts):
        left, step = 0 if n == main else min(counts[n], goal // n), 1
        while left:
            step = min(step, left)
            with_more = np.roll(least, n * step % main) + n * step
            better = with_more < least
            if better.any():
                least = np.where(better, with_more, least)
                taken.append((n, step, np.packbits(better)))
            left, step = left - step, 2 * step
    most = goal - (goal - np.arange(main)) % main
    reached = np.where(least <= goal, most, -1)
    at = int(reached.argmax())
    chosen = {main: int(reached[at] - least[at]) // main}
    for n, step, better in reversed(taken):
        if better[at >> 3] >> (7 - (at & 7)) & 1:
            chosen[n] = chosen.get(n, 0) + step
            at = (at - n * step) % main
    return chosen


def fit_budget(counts: dict[int, int], budget: int) -> dict[int, int]:
    """How many documents of each length to take so that their lengths sum to ``budget``, or to the largest sum below it.

    Every length first gives its proportional share, then the longest that fit are
    added until little is missing, and a bounded knapsack fills that remainder. If
    the budget is not met, it is filled anew by remainders where one length could fill it
    alone, such as chunks of one size. Else more and more of it is left to the knapsack, at last
    all, so that no early choice stands in the way of the best sum. Only a table above
    ``MOST_TABLE_BITS`` ends this early.
    """
    total = sum(n * c for n, c in counts.items())
    if budget >= total:
        return dict(counts)
    unit = math.gcd(*[n for n in counts if n <= budget]) or 1
    goal, free = budget // unit * unit, 0
    while True:
        taken = {n: c * max(0, goal - free) // total for n, c in counts.items()}
        missing = goal - sum(n * k for n, k in taken.items())
        for n in sorted(counts, reverse=True):
            more = min(counts[n] - taken[n], max(0, missing - max(free, KNAPSACK_WORDS)) // n)
            taken[n] += more
            missing -= more * n
        chosen = _fill({n // unit: c - taken[n] for n, c in counts.items() if taken[n] < c and n <= missing}, missing // unit)
        taken = {n: k + (chosen.get(n // unit, 0) if n <= missing else 0) for n, k in taken.items()}
        if free >= goal or sum(n * k for n, k in taken.items()) == goal:
            return taken
        main = min((n for n, c in counts.items() if n * c >= goal >= n), default=MOST_REMAINDERS)
        if main < MOST_REMAINDERS:
            return dict.fromkeys(counts, 0) | _fill_by_remainder(counts, goal, main)
        free = max(2 * KNAPSACK_WORDS, 16 * free)
        if min(free, goal) // unit * len(counts) > MOST_TABLE_BITS:
            return taken


def _plan(targets: dict) -> Callable:
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        source = rows["source"].iloc[0]
        counts = {int(n): int(c) for n, c in zip(rows["size"], rows["count"]) if n}
        total = sum(n * c for n, c in counts.items())
        target = targets[None if pd.isna(source) else source]
        passes = int(target // total) if total else 0
        extra = fit_budget(counts, round(target - passes * total)) if total else {}
        return rows[["source", "size"]].assign(passes=passes, extra=[extra.get(int(n), 0) for n in rows["size"]])

    return run


def mix(docs: DataFrame, text: str = "text", source: str = "source", key: str = "doc_id", weights: tuple[float, ...] = WEIGHTS, most: int = MOST_PASSES) -> DataFrame:
    """Choose how often each text is taken, so that sources reach their share of all words.

    Sources by code point, null last, get ``weights`` in turn. Returns for each row of
    ``docs``: ``key``, ``source``, ``size`` (words), ``source_size``, ``target`` (words
    wanted of the source) and ``copies``. A source is taken whole as often as its target
    allows; the rest goes to seeded documents, so reruns agree. Texts without words, or
    null, have size 0 and are never taken. One row for each source reaches the driver.
    """
    scratch = Scratch(docs.sparkSession)
    words = F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sized = scratch.keep(docs.select(F.col(key).alias("key"), F.col(source).alias("source"), words.alias("size")), "sizes")
    counts = scratch.keep(sized.groupBy("source", "size").count(), "lengths")
    sizes = {r[0]: r[1] for r in counts.groupBy("source").agg(F.sum(F.col("size") * F.col("count"))).collect()}
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    targets = shares(sizes, {s: weights[i % len(weights)] for i, s in enumerate(order)}, float(sum(sizes.values())), most)

    kind = counts.schema["source"].dataType.simpleString()
    plan = counts.groupBy("source").applyInPandas(_plan(targets), f"source {kind}, size long, passes long, extra long")
    plan = scratch.keep(plan.select(F.col("source").alias("s"), F.col("size").alias("n"), "passes", "extra"), "plan")
    ranked = rank_in_group(sized, ["source", "size"], SEED, [F.col("key")], "rank")
    joined = ranked.join(plan, ranked.source.eqNullSafe(plan.s) & (ranked["size"] == plan.n))
    copies = F.when(F.col("size") > 0, F.col("passes") + (F.col("rank") < F.col("extra")).cast("long")).otherwise(0)
    of_source = lambda values: F.element_at(F.create_map(*[F.lit(x) for k, v in values.items() if k is not None for x in (k, v)]), F.col("source")) if set(values) - {None} else F.lit(None)
    known = lambda values: F.when(F.col("source").isNull(), F.lit(values.get(None))).otherwise(of_source(values))
    return joined.select("key", "source", "size", known(sizes).cast("long").alias("source_size"), known(targets).cast("double").alias("target"), copies.alias("copies"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes of every document, with its source's size and target."""
    chosen = mix(read_documents(spark, data_dir))
    return chosen.select(F.col("key").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
