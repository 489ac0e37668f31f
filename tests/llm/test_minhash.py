"""MinHash near-duplicates against brute force."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from sellscope.llm import minhash


def plain_set(text, words):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()


def plain_components(sets, percent):
    """Smallest id reachable from every id, by comparing all pairs."""
    links = {i: [j for j in sets if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])] for i in sets}
    label, changed = {i: i for i in sets}, True
    while changed:
        changed = False
        for i in sets:
            best = min([label[i], *(label[j] for j in links[i])])
            changed |= best < label[i]
            label[i] = best
    return label


def edited(rng, text, word, edits):
    words = text.split()
    for _ in range(edits):
        words[rng.randrange(len(words))] = word()
    return " ".join(words)


def some_texts(rng):
    word = lambda: "".join(rng.choice("abcdeÉF") for _ in range(rng.randint(2, 6)))
    texts = ["\t".join(word() for _ in range(n)) for n in [0, 1, 2, 3, 5, 30, 120, 400] * 3]
    for base in texts[6:8] + texts[-2:]:
        texts += [edited(rng, base, word, rng.randint(1, 12)) for _ in range(20)]
        for _ in range(8):
            texts.append(edited(rng, texts[-1], word, 3))
    passage = " ".join(word() for _ in range(60))
    return texts + [f"{' '.join(word() for _ in range(30))} {passage}" for _ in range(20)]


@pytest.mark.parametrize("words, percent, most", [(3, 85, minhash.MOST_SHINGLES), (5, 80, 2000)])
def test_components_equal_brute_force(spark, words, percent, most):
    texts = some_texts(random.Random(words))
    texts += [None, "", " \n ", texts[6], texts[7].upper().replace("É", "É"), texts[1], "one two", "ONE  two"]
    ids = [i * 7 % 1009 for i in range(len(texts))]
    docs = spark.createDataFrame(list(zip(ids, texts, ids)), "doc_id long, text string, row long").repartition(4)
    found = minhash.near_duplicates(docs, words=words, percent=percent, most=most).collect()
    sets = {i: plain_set(t, words) for i, t in zip(ids, texts)}
    assert {r["key"]: r["size"] for r in found} == {i: len(s) for i, s in sets.items()}
    expected = plain_components(sets, percent)
    assert {r["key"]: r["component"] for r in found} == expected
    assert len(found) == len(texts) and len(set(expected.values())) < len(texts) - 40


def test_groups_are_joined_exactly():
    rng = random.Random(11)
    for percent in (60, 80, 85):
        texts, group = [], []
        for g in range(6):
            base = " ".join(str(rng.randrange(60)) for _ in range(60))
            for _ in range(30):
                base = texts[-1] if texts and rng.random() < 0.3 else base
                texts.append(edited(rng, base, lambda: str(rng.randrange(60)), rng.randint(1, 6)))
                group.append(g)
        label = minhash._Sets(*minhash.shingles(pa.array(texts), 3), np.array(group), percent).link()
        for g in range(6):
            inside = [i for i in range(len(texts)) if group[i] == g]
            expected = plain_components({i: plain_set(texts[i], 3) for i in inside}, percent)
            assert len({(label[i], expected[i]) for i in inside}) == len(set(expected.values())) == len({label[i] for i in inside})


def test_nulls_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "one two"), (None, None), (4, "ONE  two"), (4, "ONE  two"), (9, ""), (8, "\t")], "doc_id long, text string")
    found = sorted((str(r[0]), r[1], str(r[2])) for r in minhash.near_duplicates(docs).collect())
    assert found == [("4", 1, "4"), ("4", 1, "4"), ("8", 0, "8"), ("9", 0, "9"), ("None", 0, "None"), ("None", 1, "4")]
    assert minhash.near_duplicates(docs.limit(0)).count() == 0
