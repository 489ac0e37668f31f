"""Periodic runs against brute force."""

import random

import numpy as np

from sellscope.llm import periodic


def plain_runs(words, shortest):
    """Every run as (start, length, period), by comparing all words that are some period apart."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            length = at - start + period
            if length >= max(shortest, 2 * period):
                found.setdefault((start, length), period)
            at += 1
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def some_words(rng):
    words = [rng.randrange(rng.choice([1, 2, 3, 30])) for _ in range(rng.choice([0, 1, 11, 12, 40, 90]))]
    if words and rng.random() < 0.6:
        start, period = rng.randrange(len(words)), rng.randint(1, len(words) // 3 + 1)
        words = [w if i < start else words[start + (i - start) % period] for i, w in enumerate(words)]
    return words * rng.choice([1, 1, 2]) + words[:5]


def test_runs_of_joined_texts_equal_brute_force():
    rng = random.Random(3)
    for shortest in (1, 4, 12):
        texts = [some_words(rng) for _ in range(300)] + [[1, 2] * 9 + [1] + [1, 2] * 12]
        starts = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
        found = periodic.find_runs(np.array([w for t in texts for w in t]), np.repeat(np.arange(len(texts)), np.diff(starts)), shortest)
        assert list(zip(*(x.tolist() for x in found))) == [(s + int(b), n, q) for t, b in zip(texts, starts) for s, n, q in plain_runs(t, shortest)]


def test_collapsed_texts_and_odd_rows(spark):
    loop = "one two  three\tfour\n" * 5
    long = " ".join(f"w{i}" for i in range(150_000))
    rows = [(1, f"so {loop}five\x1cx", 7), (2, None, 7), (None, " \n ", 7), (None, loop, None), (5, "", 7), (5, "", 7), (6, long + " " + long, 7), (7, "a b " * 5, 7), (8, "Ä\u00a0b " * 12, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key int").repartition(2)
    found = sorted((str(r.key), r.words, [tuple(x) for x in r.runs], r.collapsed) for r in periodic.collapse_runs(docs).collect())
    assert found == [
        ("1", 22, [(1, 20, 4)], "so one two three four five\x1cx"),
        ("2", 0, [], ""),
        ("5", 0, [], ""),
        ("5", 0, [], ""),
        ("6", 300_000, [(0, 300_000, 150_000)], long),
        ("7", 10, [], "a b a b a b a b a b"),
        ("8", 12, [(0, 12, 1)], "Ä\u00a0b"),
        ("None", 0, [], ""),
        ("None", 20, [(0, 20, 4)], "one two three four"),
    ]
    assert periodic.collapse_runs(docs.limit(0)).count() == 0


def test_longest_run_breaks_ties(spark):
    a, b = " ".join("abcdef") + " ", " ".join("ghijkl") + " "
    docs = spark.createDataFrame([(1, a * 3 + b * 3), (2, "x")], "doc_id long, text string")
    found = {r.key: (r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in periodic.run_digests(docs).collect()}
    assert found == {1: (2, 0, 18, 6, 3000), 2: (0, None, None, None, None)}
