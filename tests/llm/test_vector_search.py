"""Nearest neighbours and exact top scores against brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from sellscope.llm import neighbours, top_scores, vectors


def best(queries, ids, scores, k):
    """Each query's best ids by score, ties to the smaller id; a query isn't its own answer."""
    return {int(q): [int(i) for i in ids[np.lexsort((ids, -s))] if i != q][:k] for q, s in zip(queries, scores)}


@pytest.fixture(scope="module")
def odd_vectors(spark):
    rng = np.random.default_rng(2)
    rows = [(i, [float(np.float32(x)) for x in rng.normal(size=6)]) for i in range(900)]
    rows += [(i, rows[40][1]) for i in range(900, 1300)]
    bad = [(2000, None), (2001, []), (2002, [1.0, None] * 3), (2003, [float("nan")] * 6), (2004, [float("-inf")] + [0.0] * 5), (2005, [1.0]), (None, rows[3][1])]
    return rows, spark.createDataFrame(rows + bad + [(1400, [0.0] * 6)], "vec_id long, embedding array<float>").withColumn("score", F.lit("x")).repartition(5)


def test_hilbert_steps_are_neighbours():
    points = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    place = neighbours.hilbert(points, 3)
    assert sorted(place) == list(range(512))
    assert (np.abs(np.diff(points[np.argsort(place)], axis=0)).sum(axis=1) == 1).all()


def test_top_scores_equal_brute_force(odd_vectors, monkeypatch):
    rows, table = odd_vectors
    monkeypatch.setattr(vectors, "ROWS_IN_BLOCK", 100)
    ids, matrix = np.array([r[0] for r in rows] + [1400]), np.floor(1024 * np.array([r[1] for r in rows] + [[0.0] * 6])).astype(np.int64)
    asks = ids % 100 == 0
    expected = best(ids[asks], ids, matrix[asks] @ matrix.T, 10)
    found = top_scores.top_scores(table, F.col("vec_id") % 100 == 0, 10).orderBy("query_id", "rank").collect()
    assert {q: [r["id"] for r in found if r["query_id"] == q] for q in expected} == expected
    assert len(found) == 10 * len(expected) and [r["rank"] for r in found[:10]] == list(range(1, 11))
    of = {int(i): v for i, v in zip(ids, matrix)}
    assert all(r["score"] == int(of[r["query_id"]] @ of[r["id"]]) for r in found)


def test_nearest_of_a_small_table_are_exact(odd_vectors, monkeypatch):
    rows, table = odd_vectors
    monkeypatch.setattr(neighbours, "LEAST_IN_RANGE", 10_000)
    ids, matrix = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    asks = ids % 100 == 0
    scores = np.array([[(a * b).sum() for b in matrix] for a in matrix[asks]])
    found = neighbours.nearest(table, F.col("vec_id") % 100 == 0, 20).orderBy("query_id", "rank").collect()
    expected = best(ids[asks], ids, scores, 20)
    assert {q: [r["id"] for r in found if r["query_id"] == q] for q in expected} == expected and len(found) == 20 * len(expected)


def test_recall_of_embeddings(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LEAST_IN_RANGE", 100)
    rng = np.random.default_rng(3)
    matrix = rng.normal(size=(4000, 32)).astype(np.float32) * rng.uniform(0.5, 1.5, (4000, 1)).astype(np.float32)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(matrix)], "vec_id long, embedding array<float>")
    ids, exact = np.arange(4000), matrix.astype(float)
    expected = best(ids[::40], ids, exact[::40] @ exact.T, 20)
    found = neighbours.nearest(table, F.col("vec_id") % 40 == 0, 20).collect()
    hits = sum(r["id"] in expected[r["query_id"]] for r in found)
    assert len(found) == 2000 and hits / 2000 > 0.93


def test_few_and_no_rows(spark):
    table = spark.createDataFrame([(0, [1.0, 2.0]), (1, [1.0, 2.0]), (2, [3.0, 0.5])], "vec_id long, embedding array<double>")
    for search in (neighbours.nearest, top_scores.top_scores):
        assert [(r["query_id"], r["id"]) for r in search(table, F.col("vec_id") == 0, 5).orderBy("rank").collect()] == [(0, 1), (0, 2)]
        assert search(table.limit(0), F.lit(True), 5).count() == 0
        assert search(table.limit(1), F.lit(True), 5).count() == 0
        assert search(table, F.lit(False), 5).count() == 0


def test_rows_that_share_a_key_count_once(spark):
    rng = np.random.default_rng(6)
    matrix = rng.normal(size=(60, 4)).round(3)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(matrix)], "vec_id long, embedding array<double>")
    less = spark.createDataFrame([(i, [-99.0] * 4) for i in (0, 7, 30)], table.schema)
    for search in (neighbours.nearest, top_scores.top_scores):
        answers = [sorted(map(tuple, search(t, F.col("vec_id") % 30 == 0, 5).collect())) for t in (table, table.union(table).union(table).union(less))]
        assert answers[0] == answers[1] and len(answers[0]) == 10


def test_queries_beside_a_large_group_of_equal_vectors_meet_it(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LEAST_IN_RANGE", 100)
    monkeypatch.setattr(neighbours, "CURVES", 2)
    rng = np.random.default_rng(8)
    group = np.array([0.5, -0.5, 0.5, 0.5])
    matrix = np.concatenate([np.tile(group, (1200, 1)), rng.normal(size=(720, 4)), group + rng.normal(size=(80, 4)) * 0.02])
    matrix /= np.linalg.norm(matrix, axis=1)[:, None]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(matrix)], "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, F.col("vec_id") >= 1920, 100).where("id < 1200").select("query_id").distinct().count()
    assert found == 80


def test_repeated_blocks_are_not_broadcast(spark):
    table = spark.range(200).select(F.lit(0).alias("zone"), "id", F.array(F.rand(1), F.rand(2)).alias("vector"))
    plan = vectors.meetings(table.where("id < 9"), table)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
