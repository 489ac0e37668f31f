"""Language identification: the forward pass by enumeration, and held-out accuracy."""

import math
import os
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from sellscope.llm import language
from sellscope.llm.common import read_documents


def test_forward_sums_all_segmentations():
    pieces = ["a", "b", "ab", "ba", "aba", "abababab"]
    segmenter = language.Segmenter(pieces)
    chances = np.vstack([np.linspace(0.05, 0.3, 12).reshape(6, 2), [[1e-3, 1e-3], [0, 0]]])

    @cache
    def total(word: str, column: int) -> float:
        if not word:
            return 1.0
        known = sum(chances[i, column] * total(word[len(p) :], column) for i, p in enumerate(pieces) if word.startswith(p))
        return known + (0 if word[0] in "ab" else 1e-3 * total(word[1:], column))

    words = ["ababbba", "a", "xaé", "bbbbbbb", "abaaba", "babababababb", "ab" * 8, "abx" * 16, "abab" * 70 + "b"]
    for rows, stretches in segmenter.by_length(pa.array(words)):
        value, scale = list(language.forward(stretches, chances, segmenter.longest, len(rows)))[-1]
        for r, values in zip(rows, np.log(value) + scale):
            assert all(math.isclose(v, math.log(total(words[r], c))) for c, v in enumerate(values))


def test_fit_shares_counts_among_segmentations(monkeypatch):
    monkeypatch.setattr(language, "ROUNDS", 1)
    pieces = ["a", "b", "ab", "ba"]

    def cuts(word: str) -> list[list[str]]:
        return [[p, *rest] for p in pieces if word.startswith(p) for rest in cuts(word[len(p) :])] if word else [[]]

    words, counts = ["abab", "b", "ab" * 9], [3.0, 2.0, 1.0]
    expected = dict.fromkeys(pieces, 0.01)
    for word, count in zip(words, counts):
        chances = [0.25 ** len(c) for c in cuts(word)]
        for cut, chance in zip(cuts(word), chances):
            for p in cut:
                expected[p] += count * chance / sum(chances)
    found = language.fit(language.Segmenter(pieces), pa.array(words), np.array(counts))
    assert np.allclose(found, np.array(list(expected.values())) / sum(expected.values()))


def test_long_texts_without_spaces(spark):
    # Made-up letters: the languages differ in their pairs of letters, not in the letters.
    rng = np.random.default_rng(1)
    rows = [(i, "".join(rng.choice([("ab", "cd"), ("ba", "dc")][i % 2], 40_000 if i > 3 else 500)), "xy"[i % 2] if i < 4 else None) for i in range(6)]
    found = language.identify(spark.createDataFrame(rows, "doc_id long, text string, lang string"), F.lit(True)).select("doc.doc_id", "language", "score").collect()
    assert {r[0]: r[1] for r in found} == {i: "xy"[i % 2] for i in range(6)}
    assert all(r[2] > 0.99 for r in found)


def test_held_out_accuracy(spark, mid_dir):
    found = language.document_languages(spark, mid_dir).join(read_documents(spark, mid_dir).select("doc_id", "lang"), "doc_id")
    right, rows = found.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double")), F.count("*")).first()
    assert rows > 200 and right > 0.97
    assert found.where("score < 0 or score > 1").count() == 0


def test_odd_texts(spark):
    rows = [(i, t, l, "x") for i, (t, l) in enumerate([("the thing and the other thing", "en"), ("der die das und nicht", "de"), (None, "en"), ("", None), ("12 !?", "de"), ("THE thing", None), ("und das" * 4000, None), ("the thing and the other thing", "en")])]
    docs = spark.createDataFrame([*rows, (None, "das und die", None, "y")], "doc_id long, text string, lang string, score string")
    found = {r[0]: (r[1], r[2]) for r in language.identify(docs, F.lit(True)).select("doc.doc_id", "language", "doc.score").collect()}
    assert found == {0: ("en", "x"), 1: ("de", "x"), 2: ("und", "x"), 3: ("und", "x"), 4: ("und", "x"), 5: ("en", "x"), 6: ("de", "x"), 7: ("en", "x"), None: ("de", "y")}
    assert language.identify(docs.limit(0), F.lit(True)).count() == 0
    assert {r[0] for r in language.identify(docs, F.lit(False)).select("language").collect()} == {"und"}


def test_vocabulary_holds_letter_pieces_of_every_length():
    pieces = language.vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    assert len(pieces) > 10_000 and all(p.isalpha() for p in pieces)
    assert max(map(len, pieces)) == 16
