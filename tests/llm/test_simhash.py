"""SimHash near-duplicates against brute force."""

import random
import re

import numpy as np
import pytest
import xxhash

from sellscope.llm import simhash
from sellscope.llm.common import Scratch, connected_components


def plain_fingerprint(text: str) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(marks: dict[int, int], radius: int = 3) -> dict[int, int]:
    """Smallest id reachable from every id, by comparing all."""
    label = {i: i for i in marks}
    changed = True
    while changed:
        changed = False
        for i in marks:
            best = min(label[j] for j in marks if (marks[i] ^ marks[j]).bit_count() <= radius)
            changed |= best < label[i]
            label[i] = min(best, label[i])
    return label


@pytest.mark.parametrize("most_in_tree", [4096, 3])
def test_components_equal_brute_force(spark, most_in_tree):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeÉF") for _ in range(rng.randint(2, 6)))
    texts = [" \t".join(word() for _ in range(rng.choice([0, 1, 2, 3, 40, 400]))) for _ in range(40)]
    for base in [t for t in texts if len(t) > 1500][:4]:
        for _ in range(12):
            words = base.split()
            words[rng.randrange(len(words))] = word()
            texts.append(" ".join(words))
            base = texts[-1]
    texts += [None, "", " \n ", texts[50], texts[51].upper().replace("É", "É")]
    docs = spark.createDataFrame([(i * 7 % 101, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, mark int").repartition(4)
    marks = {i * 7 % 101: plain_fingerprint(t or "") for i, t in enumerate(texts)}
    found = simhash.near_duplicates(docs, most_in_tree=most_in_tree).collect()
    assert {r[0]: r[1] % 2**64 for r in found} == marks
    expected = components(marks)
    assert {r[0]: r[2] for r in found} == expected
    assert len(found) == len(texts) and len(set(expected.values())) < len(texts) - 20


@pytest.mark.parametrize("count", [65535, 65536, 65537, 65538, 65539, 140000])
def test_fingerprints_of_very_long_texts(count):
    text = " ".join(random.Random(count).choices("One two three FOUR five".split(), k=count))
    assert simhash.fingerprint(text.encode()) == plain_fingerprint(text)


def test_tree_finds_all_within_the_radius():
    rng = np.random.default_rng(1)
    values = np.unique(rng.integers(0, 2**63, 20, dtype=np.uint64)[:, None] ^ (np.uint64(1) << rng.integers(0, 63, (20, 12)).astype(np.uint64)))
    found = {(n, int(q)) for n, near in simhash.BKTree(values).matches(values, 3) for q in near}
    assert found == {(i, j) for i in range(len(values)) for j in range(len(values)) if int(values[i] ^ values[j]).bit_count() <= 3}


def test_components_of_a_long_chain(spark):
    order = random.Random(3).sample(range(200), 200)
    rows = [(a, b) for a, b in zip(order, order[1:]) if b != order[100]] + [(5, 5), (order[1], order[0])]
    found = {r[0]: r[1] for r in connected_components(Scratch(spark), spark.createDataFrame(rows, "a long, b long")).collect()}
    expected = {n: min(part) for part in (order[:100], order[100:]) for n in part}
    assert {n: found.get(n, n) for n in order} == expected


def test_nulls_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "one two"), (None, None), (4, "ONE  two"), (4, "ONE  two"), (9, "")], "doc_id long, text string")
    found = sorted((str(r[0]), r[1] == 0, str(r[2])) for r in simhash.near_duplicates(docs).collect())
    assert found == [("4", False, "4"), ("4", False, "4"), ("9", True, "9"), ("None", False, "4"), ("None", True, "9")]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
