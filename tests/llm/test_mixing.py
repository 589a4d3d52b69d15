"""Targets against a plain loop, and the documents taken against the targets."""

import pytest
from pyspark.sql import functions as F

from cinegrain.llm import mixing


def plain_targets(sizes, total, epochs=2.0):
    """Names in order, shared by weights 5, 2, 1 until no target is above its cap."""
    names = sorted(sizes, key=lambda n: (n is None, n or ""))
    weight = {n: (5, 2, 1)[i % 3] for i, n in enumerate(names)}
    fixed = {}
    while True:
        free = [n for n in names if n not in fixed]
        rest = total - sum(fixed.values())
        share = {n: rest * weight[n] / sum(weight[m] for m in free) for n in free}
        over = {n: epochs * sizes[n] for n in free if share[n] > epochs * sizes[n]}
        if not over:
            return fixed | share
        fixed |= over


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_mix_meets_targets(spark, folder, request):
    root = request.getfixturevalue(folder)
    rows = mixing.document_mix(spark, root).collect()
    again = mixing.document_mix(spark, root).collect()
    key = lambda r: tuple(map(str, r))
    assert sorted(rows, key=key) == sorted(again, key=key)
    docs = spark.read.parquet(f"{root}/documents.parquet")
    sized = docs.groupBy("source").agg(F.sum(mixing.word_count(F.col("text"))).alias("n")).collect()
    sizes = {r.source: r.n for r in sized}
    want = plain_targets(sizes, 1.5 * sum(sizes.values()))
    assert len(rows) == docs.count()
    taken = {}
    for r in rows:
        assert r.taken in (0, r.size, 2 * r.size)
        taken[r.source_size, r.target] = taken.get((r.source_size, r.target), 0) + r.taken
    assert sorted(t for _, t in taken) == pytest.approx(sorted(want.values()))
    for (size, target), words in taken.items():
        assert abs(words - target) <= 0.05 * size


def test_mixed_documents_repeat_rows(spark):
    rows = [(i, f"word {i} x y z", s, 0) for i, s in enumerate(["a"] * 30 + ["b"] * 300 + [None] * 5)]
    docs = spark.createDataFrame(rows + [(None, None, "b", 1), (7, "", "a", 2)],
                                 "doc_id long, text string, source string, target int")
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    counts = {r.doc_id: r["count"] for r in mixed.where("source = 'a'").groupBy("doc_id").count().collect()}
    assert max(counts.values()) <= 4
    assert mixing.mixed_documents(docs.limit(0)).count() == 0
