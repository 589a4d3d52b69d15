"""Ranked search against scoring every document for every query."""

import math
import os
import random
import re
from collections import Counter

import numpy as np

from cinegrain.llm import ranked_search

TERM = re.compile(ranked_search.TERM)


def terms_of(text):
    return TERM.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def plain_search(docs, queries, k):
    """Every score by its definition; ``docs`` and ``queries`` are pairs of id and text."""
    texts = [(i, Counter(terms_of(t))) for i, t in docs if i is not None]
    lengths = [sum(c.values()) for _, c in texts]
    n_docs, n_terms = sum(n > 0 for n in lengths), sum(lengths)
    df = Counter(t for _, c in texts for t in c)
    found = set()
    for item, text in queries:
        scored = []
        for (doc, counts), n in zip(texts, lengths):
            score = 0
            for term in set(terms_of(text)) & set(counts):
                w = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[term] + 1)))
                m = 50 + (50 * n * n_docs) // n_terms
                score += w * ((1000000000 * counts[term]) // (1000 * counts[term] + 20 * m))
            if score > 0:
                scored.append((-score, doc))
        found |= {(item, rank + 1, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:k])}
    return found


def rows(df):
    return {(r.item_id, r.rank, r.doc_id, r.score) for r in df.collect()}


def test_equals_scoring_all_documents(spark, monkeypatch):
    # Made-up words of very different frequency, copies and odd rows.
    rng = random.Random(4)
    vocabulary = [f"w{int(rng.paretovariate(0.7))}" for _ in range(3000)] + ["É", "é", "日本", "a-b", "İ"]
    docs = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(0, 60)))) for i in range(900)]
    docs += [(i, docs[5][1].upper()) for i in range(900, 1000)] + [(1000, None), (1001, ""), (None, docs[5][1]), (1002, "-")]
    queries = [(i, docs[i][1]) for i in range(0, 60, 3)] + [(100, None), (101, "..."), (102, "nowhere"), (None, "w1")]
    monkeypatch.setattr(ranked_search, "SHARD_DOCUMENTS", 300)
    monkeypatch.setattr(ranked_search, "BLOCK_QUERIES", 9)
    found = ranked_search.search(spark.createDataFrame(docs, "doc_id long, text string"),
                                 spark.createDataFrame([(i, t, 1) for i, t in queries], "item_id long, text string, rank int"), k=20)
    assert rows(found) == plain_search(docs, [q for q in queries if q[0] is not None], 20)


def test_stops_before_the_ends_of_the_lists():
    # One document leads both lists by far.
    impacts = np.array([10_000, *range(500, 0, -1)])
    lists = [ranked_search.ImpactList(np.arange(501), impacts), ranked_search.ImpactList(np.arange(501), impacts)]
    top, scores, looked_up = ranked_search.best_documents(lists, np.arange(501), 1)
    assert (top.tolist(), scores.tolist()) == ([0], [20_000]) and looked_up <= ranked_search.FIRST_STEP


def test_benchmark_items(spark, odd_dir):
    read = lambda name, key: [(r[key], r.text) for r in spark.read.parquet(os.path.join(odd_dir, name)).select(key, "text").collect()]
    docs, queries = read("documents.parquet", "doc_id"), read("benchmark.parquet", "item_id")
    assert rows(ranked_search.benchmark_sources(spark, odd_dir)) == plain_search(docs, queries, 50)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_search.search(docs.where("doc_id > 5"), items).count() == 0
    assert ranked_search.search(docs, items.where("item_id > 5")).count() == 0
