"""Repeated passages: suffix arrays and removal against brute force."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from sellscope.llm import passages
from sellscope.llm.suffixes import neighbour_matches, suffix_array


def test_suffix_array_orders_all_suffixes():
    rng = random.Random(7)
    for _ in range(3000):
        symbols = [rng.randint(1, rng.choice([1, 2, 4, 9])) for _ in range(rng.randint(0, 16))] + [0]
        order = suffix_array(symbols)
        assert order == sorted(range(len(symbols)), key=lambda i: symbols[i:])
        best = neighbour_matches(symbols, order)
        for i in range(len(symbols)):
            shared = [next((k for k in range(99) if symbols[i + k : i + k + 1] != symbols[j + k : j + k + 1]), 99) for j in range(len(symbols)) if j != i]
            assert best[i] == max(shared, default=0)


def brute_force(texts: list[bytes], length: int) -> list[tuple[int, int, int, str]]:
    places: dict[bytes, int] = {}
    for t in texts:
        for i in range(len(t) - length + 1):
            places[t[i : i + length]] = places.get(t[i : i + length], 0) + 1
    rows = []
    for t in texts:
        gone = [False] * len(t)
        for i in range(len(t) - length + 1):
            if places[t[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        kept = bytes(b for b, g in zip(t, gone) if not g)
        rows.append((len(t), sum(gone), sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone)), hashlib.sha256(kept).hexdigest()))
    return rows


def made_up_texts(rng: random.Random) -> list[str]:
    """Made-up texts with shared passages, near copies, repeated characters and letters of two bytes."""
    word = lambda: "".join(rng.choice("abcdefgé ") for _ in range(rng.randint(1, 9)))
    prose = lambda n: " ".join(word() for _ in range(n))
    shared = [prose(n) for n in (9, 12, 20, 60)]
    texts = ["", "a", "x" * 300, "x" * 130 + "y", "ab" * 90, "ab" * 70 + "c"]
    for _ in range(60):
        texts.append("".join(rng.choice([prose(5), shared[rng.randrange(4)], shared[3][rng.randrange(80) :]]) for _ in range(rng.randint(1, 6))))
    original = prose(120)
    for _ in range(25):
        at = rng.randrange(len(original))
        texts.append(original[:at] + word() + original[at + 2 :])
    return texts + texts[8:12]


@pytest.mark.parametrize("most_contents", [20_000, 2])
@pytest.mark.parametrize("length,anchor", [(40, 12), (40, 128)])
def test_removal_equals_brute_force(spark, monkeypatch, length, anchor, most_contents):
    monkeypatch.setattr(passages, "ANCHOR", anchor)
    texts = made_up_texts(random.Random(length + anchor))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, data string").repartition(5)
    rows = passages.remove_repeats(docs, length=length, most_contents=most_contents)
    found = rows.select("doc.doc_id", "size", F.col("size") - F.length("kept"), "spans", F.sha2("kept", 256)).collect()
    expected = brute_force([t.encode() for t in texts], length)
    assert [tuple(r)[1:] for r in sorted(found)] == expected
    assert sum(e[1] for e in expected) > 1000


def test_anchor_runs_do_not_depend_on_the_buffer(monkeypatch):
    import numpy as np

    data = np.random.default_rng(3).integers(97, 101, 5000).astype(np.uint8)
    bounds = np.array([0, 0, 10, 1200, 1300, 5000])
    windows = lambda: sorted((int(t), int(s) + k, int(h)) for r in passages.anchor_runs(data, bounds, 50, 16) for t, s, n, _, h, _ in zip(*r) for k in range(n))
    whole = windows()
    monkeypatch.setattr(passages, "BUFFER", 137)
    assert windows() == whole
    assert len(whole) == sum(max(0, n - 49) for n in np.diff(bounds))


def test_nulls_repeated_rows_and_empty_tables(spark):
    long = "word " * 100 + "end of this text"
    rows = [(1, None), (None, long), (None, "short"), (2, ""), (3, long), (3, long), (3, "other")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {(r[0], r[1], r[2]) for r in passages.remove_repeats(docs).select("doc.doc_id", "size", F.length("kept")).collect()}
    assert found == {(1, 0, 0), (None, 516, 0), (None, 5, 5), (2, 0, 0), (3, 516, 0), (3, 5, 5)}
    assert passages.remove_repeats(docs.limit(0)).count() == 0
