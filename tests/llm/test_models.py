"""Recall of the vector search and held-out accuracy of the classifier."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinegrain.llm import nearest_vectors, quality_classifier


def brute_force(rows, queries, k=20):
    ids = np.array([i for i, _ in rows])
    matrix = np.array([v for _, v in rows], dtype=np.float64)
    for q in queries:
        scores = matrix @ matrix[np.flatnonzero(ids == q)[0]]
        yield q, sorted((-round(s, 9), i) for s, i in zip(scores, ids) if i != q)[:k]


@pytest.mark.parametrize("copies", [0, 400])
def test_recall_and_order(spark, monkeypatch, copies):
    monkeypatch.setattr(nearest_vectors, "BLOCK", 16)
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(2500, 24)) * rng.uniform(0.5, 2, size=(2500, 1))
    vectors[100:100 + copies] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(9001, None), (9002, [0.0] * 24), (9003, [None] + [1.0] * 23), (9004, [float("nan")] * 24),
           (9005, [1.0]), (None, [1.0] * 24), (9006, [float("inf")] * 24), rows[3]]
    frame = spark.createDataFrame([(i, v, 1) for i, v in rows + odd], "vec_id long, embedding array<double>, leaf int")
    found = {}
    for r in nearest_vectors.nearest(frame, F.col("vec_id") % 50 == 0).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    hits = 0
    for q, want in brute_force(rows, range(0, 2500, 50)):
        own = sorted(found[q])
        assert [r for r, _, _ in own] == list(range(1, 21)) and len({i for _, i, _ in own}) == 20
        assert [(-round(s, 9), i) for _, i, s in own] == sorted((-round(s, 9), i) for _, i, s in own)
        hits += len({i for _, i, _ in own} & {i for _, i in want})
    assert hits >= 0.9 * 50 * 20


@pytest.mark.parametrize("n", [2, 21])
def test_small_tables_give_all_candidates(spark, n):
    rows = [(i, [float(i == j) for j in range(n)]) for i in range(n)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = nearest_vectors.nearest(frame, F.lit(True)).groupBy("query_id").count().collect()
    assert {r.query_id: r["count"] for r in found} == {i: n - 1 for i in range(n)}


def search_figures(vectors, forest, k=20, queries=100):
    """Recall, and the share of all vectors that a query is compared with."""
    leaves, own = forest.leaves(vectors), np.arange(0, len(vectors), len(vectors) // queries)
    scores = vectors[own] @ vectors.T
    scores[np.arange(len(own)), own] = -np.inf
    nearest, hits, compared = np.argsort(-scores, axis=1)[:, :k], 0, 0
    for near, visited in zip(nearest, forest.search(vectors[own])):
        held = np.isin(leaves, visited)
        hits += held[near].any(axis=1).sum()
        compared += held.sum()
    return hits / nearest.size, compared / len(own) / len(vectors)


def test_searches_grow_slower_than_the_table():
    rng = np.random.default_rng(3)
    shape = rng.normal(size=(6, 32))
    found = []
    for n in (5_000, 150_000):
        vectors = rng.normal(size=(n, 6)) @ shape
        vectors /= np.linalg.norm(vectors, axis=1)[:, None]
        forest = nearest_vectors.fitted_forest(vectors[:nearest_vectors.SAMPLE], 1.0, n, 20)
        found.append(search_figures(vectors, forest))
    assert all(recall >= 0.9 for recall, _ in found)
    assert found[1][1] < 0.7 * found[0][1]


def test_copies_do_not_fill_the_trees():
    vectors = np.random.default_rng(4).normal(size=(2000, 16))
    sample = np.vstack([vectors, np.repeat(vectors[:1], 18_000, axis=0)])
    forest = nearest_vectors.fitted_forest(sample, np.linalg.norm(vectors, axis=1).max(), len(sample), 20)
    assert min(forest.sizes) > 0 and max(forest.sizes) < 100


def test_embeddings_query(spark, odd_dir):
    assert nearest_vectors.nearest_embeddings(spark, odd_dir).count() > 0
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert nearest_vectors.nearest(empty, F.lit(True)).count() == 0


def test_held_out_accuracy(spark, sf_small):
    scored = quality_classifier.document_quality(spark, sf_small)
    assert scored.count() == spark.read.parquet(f"{sf_small}/documents.parquet").count()
    labels = spark.read.parquet(f"{sf_small}/labels.parquet").select("doc_id", "quality")
    rows = scored.where("held_out").join(labels, "doc_id").collect()
    for label in (0, 1):
        own = [r for r in rows if r.quality == label]
        assert sum(r.predicted == label for r in own) >= 0.9 * len(own)


def test_classifier_takes_odd_rows(spark, odd_dir):
    scores = [r.score for r in quality_classifier.document_quality(spark, odd_dir).collect()]
    assert all(0 <= s <= 1 for s in scores)
