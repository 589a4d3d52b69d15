"""The similarity join against all pairs compared in plain Python."""

import random
import re

import pyarrow as pa

from cinegrain.llm import ngram_join

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(rows):
    """Smallest id reachable for each row, by comparing all pairs."""
    sets = [shingles(t) for _, t in rows]
    parent = list(range(len(rows)))
    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i
    for i, a in enumerate(sets):
        for j in range(i):
            common = len(a & sets[j])
            if common and 100 * common >= 75 * (len(a) + len(sets[j]) - common):
                parent[root(i)] = root(j)
    ids = {}
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            ids[root(i)] = min(ids.get(root(i), doc_id), doc_id)
    return sorted(((d, len(sets[i]), ids.get(root(i))) for i, (d, _) in enumerate(rows)), key=str)


def invented_rows():
    """Near copies around the threshold, copies, quotes of one passage, odd rows."""
    rng = random.Random(11)
    word = lambda: "".join(rng.choices("abcdefgh", k=4))
    texts = [None, "", " \n", "one", "ONE", "one two three four", "one two three four", "É é", "é é"]
    for _ in range(25):
        base = [word() for _ in range(rng.randint(5, 120))]
        for _ in range(rng.randint(1, 6)):
            copy = list(base)
            for _ in range(rng.randint(0, 1 + len(base) // 25)):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    passage = " ".join(word() for _ in range(40))
    texts += [f"{passage} {' '.join(word() for _ in range(rng.randint(5, 40)))}" for _ in range(40)]
    rng.shuffle(texts)
    rows = [(1000 - i, t) for i, t in enumerate(texts)]
    return rows + rows[:3] + [(None, rows[5][1]), (None, "a text without an id at all"), (rows[7][0], rows[9][1])]


def test_equals_all_pairs(spark, monkeypatch):
    rows = invented_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    key = lambda r: str(tuple(r))
    for block in (1024, 3):
        monkeypatch.setattr(ngram_join, "BLOCK_DOCUMENTS", block)
        found = ngram_join.similar_components(docs).select("doc_id", "n_shingles", "component_id").collect()
        assert sorted(map(tuple, found), key=key) == expected(rows)


def test_corpus_and_kept_documents(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    rows = [tuple(r) for r in docs.select("doc_id", "text").collect()]
    want = expected(rows)
    assert sorted(map(tuple, ngram_join.document_components(spark, odd_dir).collect()), key=str) == want
    kept = ngram_join.one_of_each_component(docs)
    assert kept.columns == docs.columns
    left = [tuple(r) for r in kept.select("doc_id", "text").collect()]
    with_words = [r for r in left if shingles(r[1])]
    again = expected(with_words)
    assert len(with_words) == len({c for d, _, c in want if c is not None and _ > 0}) + sum(
        c is None for _, _, c in again)
    assert sum(not shingles(t) for _, t in left) == sum(not shingles(t) for _, t in rows)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, node int")
    assert ngram_join.similar_components(docs).count() == 0
    assert ngram_join.one_of_each_component(docs).columns == docs.columns


def test_block_with_documents_that_have_no_candidate():
    """Only some of a block's documents are verified; the last ones drop out first."""
    same = list(range(20))
    sets = [same, same[:-1] + [99], list(range(100, 120)), [0, *range(200, 219)]]
    rows = pa.table({"node": [5, 6, 7, 8], "n_shingles": [20] * 4, "block": [0] * 4, "shingles": sets,
                     "asked": [2] * 4, "offered": [7] * 4})
    assert ngram_join._link_block(rows).to_pylist() == [{"node": 6, "root": 5}]
