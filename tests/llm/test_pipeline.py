"""The corpus pipeline: every stage on odd rows, and the whole run."""

import random

import pytest

import corpus_pipeline as pipeline
from sellscope.llm import mixture

# Extra columns carry names that the stages and operators use themselves.
EXTRA = ["key", "copies", "size", "component", "doc", "count", "col", "language", "kept", "_key", "_copies", "_order", "_bucket"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, " + ", ".join(f"{name} int" for name in EXTRA)
ENGLISH = "the of and to in that is was he for it with as his on be at by had not are but from or have an they which one you".split()
GERMAN = "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er hat dass sie nach".split()


def table(spark, rows):
    return spark.createDataFrame([(i, t, lang, source, None if t is None else len(t), *range(len(EXTRA))) for i, t, lang, source in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def prose():
    rng = random.Random(4)
    return lambda words, n=60: " ".join(rng.choice(words) for _ in range(n))


def texts(df):
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=str)


def test_language_stage_drops_texts_without_language(spark, prose):
    good = [(i, prose((ENGLISH, GERMAN)[i % 2]), ("en", "de")[i % 2], None) for i in range(12)] + [(None, prose(ENGLISH), None, "a")]
    docs = table(spark, good + [(20, None, "en", None), (21, "", None, None), (22, "12 !?", "de", "a"), (None, None, None, None)])
    kept = pipeline.identify_languages(spark, docs, "")
    assert kept.columns == docs.columns and texts(kept) == sorted([r[:2] for r in good], key=str)
    assert {r.lang for r in kept.where("doc_id is null").collect()} == {"en"}


def test_near_duplicate_stage_keeps_one_of_each_group(spark, prose):
    first, other, third = prose(ENGLISH, 900), prose(ENGLISH), prose(GERMAN)
    near = first.rsplit(" ", 1)[0]
    docs = table(spark, [(3, first, None, "a"), (5, near, "en", None), (7, first.upper(), None, "b"), (8, other, None, None), (8, other, None, None), (9, None, None, None), (10, " ", None, None), (None, third, None, None)])
    kept = pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns and texts(kept) == sorted([(3, first), (8, other), (9, None), (None, third)], key=str)


def test_passage_stage_cuts_repeats_and_nothing_else(spark, prose):
    shared = prose(GERMAN, 150)
    docs = table(spark, [(1, "é" + shared + " one", None, None), (2, "two è" + shared, None, None), (3, "a \ufffd stays", None, None), (4, None, None, None), (None, "short", None, None)])
    cut = pipeline.remove_repeated_passages(spark, docs, "")
    assert cut.columns == docs.columns and texts(cut) == sorted([(1, "é one"), (2, "two è"), (3, "a \ufffd stays"), (4, ""), (None, "short")], key=str)
    assert all(r.n_chars == len(r.text) for r in cut.collect())


def test_passages_count_from_fifty_words(spark, prose):
    passage, phrase = prose(GERMAN, 52), prose(GERMAN, 45)
    docs = table(spark, [(i, f"{prose(ENGLISH)} {p} {prose(ENGLISH)}", None, None) for i, p in enumerate([passage, phrase] * 3)])
    assert len(passage) < 300
    assert [passage in t or phrase in t for _, t in texts(pipeline.remove_repeated_passages(spark, docs, ""))] == [False, True] * 3


def test_mixing_stage_reaches_the_targets(spark, prose):
    rows = [(i, prose(ENGLISH, 1 + i % 9), None, ("a", "b", None)[i % 3]) for i in range(300)] + [(900, None, None, "a"), (None, "null id", None, "b")]
    docs = table(spark, rows)
    taken = pipeline.mix_sources(spark, docs, "")
    sizes, found = dict.fromkeys(("a", "b", None), 0), dict.fromkeys(("a", "b", None), 0)
    for _, text, _, source in rows:
        sizes[source] += len((text or "").split())
    for r in taken.collect():
        found[r.source] += len(r.text.split())
    targets = mixture.shares(sizes, {"a": 1, "b": 2, None: 3}, float(sum(sizes.values())))
    assert taken.columns == docs.columns and all(abs(found[s] - targets[s]) <= 1 for s in sizes)


def test_whole_run_and_empty_tables(spark, prose, tmp_path):
    rows = [(i, prose((ENGLISH, GERMAN)[i % 2], 40 + i), ("en", "de")[i % 2], ("a", "b")[i % 2]) for i in range(40)]
    table(spark, rows + rows[:3] + [(99, None, None, None)]).write.parquet(str(tmp_path / "some" / "documents.parquet"))
    table(spark, rows).limit(0).write.parquet(str(tmp_path / "none" / "documents.parquet"))
    packed = pipeline.run(spark, str(tmp_path / "some"))
    assert {"doc_id", "piece", "sequence_id", "offset", "length"} <= set(packed.columns)
    assert {r.doc_id for r in packed.collect()} <= set(range(40)) and packed.count() > 20
    assert pipeline.run(spark, str(tmp_path / "none")).count() == 0
