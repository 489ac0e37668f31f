"""Mixing: shares, the knapsack and the copies taken of each document."""

import random
import tracemalloc
from itertools import product

import pytest

from sellscope.llm import mixture


def test_shares_stop_at_three_times_the_size():
    assert mixture.shares({"a": 10, "b": 90}, {"a": 1, "b": 1}, 100.0) == {"a": 30.0, "b": 70.0}
    assert mixture.shares({"a": 50, "b": 50, None: 0}, {"a": 1, "b": 3, None: 2}, 100.0) == {"a": 25.0, "b": 75.0, None: 0.0}
    found = mixture.shares({"a": 1, "b": 10, "c": 500}, {"a": 3, "b": 3, "c": 1}, 511.0)
    assert found == {"a": 3.0, "b": 30.0, "c": 478.0}
    assert mixture.shares({}, {}, 0.0) == {}


def test_budget_is_met_as_brute_force_meets_it():
    rng = random.Random(2)
    for _ in range(300):
        counts = {n: rng.randint(1, 3) for n in rng.sample(range(1, 30), rng.randint(1, 5))}
        total = sum(n * c for n, c in counts.items())
        budget = rng.randint(0, total)
        taken = mixture.fit_budget(counts, budget)
        assert all(0 <= taken[n] <= counts[n] for n in counts)
        sums = {sum(n * k for n, k in zip(counts, ks)) for ks in product(*[range(c + 1) for c in counts.values()])}
        assert sum(n * k for n, k in taken.items()) == max(s for s in sums if s <= budget)


@pytest.mark.parametrize(("counts", "budget", "best"), [
    ({1_000_000: 1, 500: 100}, 1_020_000, 1_020_000),
    ({1000: 1, 5: 10}, 1020, 1020),
    ({1_000_000: 1, 600_000: 2, 7: 3}, 1_200_010, 1_200_007),
    ({3_000_001: 2, 2_000_000: 40, 10: 500}, 50_000_003, 50_000_002),
])
def test_long_documents_are_taken_where_the_budget_needs_them(counts, budget, best):
    taken = mixture.fit_budget(counts, budget)
    assert all(0 <= taken[n] <= counts[n] for n in counts)
    assert sum(n * k for n, k in taken.items()) == best


def test_large_budget_is_met_exactly():
    counts = {n: 1000 for n in range(5, 3000, 7)}
    taken = mixture.fit_budget(counts, 123_456_789)
    assert sum(n * k for n, k in taken.items()) == 123_456_789


def test_chunks_of_one_length_need_little_memory():
    counts = {1000: 10_000_000, 999: 2, 640: 3, 77: 1}
    tracemalloc.start()
    taken = mixture.fit_budget(counts, 6_000_000_123)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    rests = {(999 * a + 640 * b + 77 * c) % 1000 for a in range(3) for b in range(4) for c in range(2)}
    assert all(0 <= taken[n] <= counts[n] for n in counts) and peak < 1 << 28
    assert sum(n * k for n, k in taken.items()) == 6_000_000_000 + max(r for r in rests if r <= 123)


def test_sources_reach_their_targets(spark):
    rng = random.Random(6)
    rows = [(i, " ".join(["w"] * rng.randint(0, 30)) + rng.choice(["", "\n \t", " é"]), rng.choice(["a", "b", "b", "b", "b", None, "z"]), 1) for i in range(900)]
    rows += [(900 + i, "same text here", "b", 1) for i in range(400)] + [(2000, None, "a", 1), (2001, "x", "tiny", 1), (2002, None, "void", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    found = {r["key"]: r for r in mixture.mix(docs).collect()}
    assert len(found) == len(rows)
    sizes = {i: len((t or "").split()) for i, t, _, _ in rows}
    total = sum(sizes.values())
    of_source, taken = {}, {}
    for i, _, s, _ in rows:
        r = found[i]
        assert r["size"] == sizes[i] and 0 <= r["copies"] <= 3
        of_source[s] = of_source.get(s, 0) + sizes[i]
        taken[s] = taken.get(s, 0) + r["copies"] * r["size"]
    order = ["a", "b", "tiny", "void", "z", None]
    expected = mixture.shares(of_source, {s: (1, 2, 3)[i % 3] for i, s in enumerate(order)}, float(total))
    for i, _, s, _ in rows:
        assert found[i]["source_size"] == of_source[s] and found[i]["target"] == pytest.approx(expected[s])
    assert all(abs(taken[s] - expected[s]) <= 1 for s in order)
    again = {r["key"]: r["copies"] for r in mixture.mix(docs.repartition(7)).collect()}
    assert again == {k: r["copies"] for k, r in found.items()}
    assert mixture.mix(docs.limit(0)).count() == 0
