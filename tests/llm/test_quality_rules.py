"""Quality rules against plain Python over odd and invented texts."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from cinegrain.llm import quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def expected(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(covered))


def test_counts_match_plain_python(spark, odd_dir):
    rng = random.Random(3)
    made = ["", None, " \n\t ", "a", "a b c d", "a b c d e", "a " * 40, "é# x |\n \né# x |",
            *("".join(rng.choices(["a", "b", "c ", " ", "\n", "#", "日"], k=rng.randint(0, 300)))
              for _ in range(200))]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(made)], "doc_id long, text string, n_words int")
    for frame in (docs, spark.read.parquet(f"{odd_dir}/documents.parquet")):
        for row in quality_rules.with_base_rules(frame).collect():
            want = expected(row.text)
            assert tuple(row[c] for c in COUNTS) == want, row.text
            assert row.base_failed == (want[0] < 10 or 100 * want[4] > 20 * want[0])


def test_bad_host_loses_its_documents_and_a_small_one_does_not(spark):
    rows = [("bad", i < 90) for i in range(100)] + [("good", i < 5) for i in range(1000)]
    rows += [(None, i < 3) for i in range(50)] + [("one page", True)]
    rated = spark.createDataFrame(rows, "host string, base_failed boolean")
    rejected = quality_rules.rejected_hosts(rated, "host")
    assert "bad" in {r[0] for r in rejected.collect()}
    kept = quality_rules.with_verdict(rated, "host", rejected).groupBy("host").agg(
        F.sum(F.col("kept").cast("int"))).collect()
    assert {r[0]: r[1] for r in kept} == {"bad": 0, "good": 995, None: 47, "one page": 0}


def test_query_and_empty_table(spark, odd_dir):
    out = quality_rules.document_quality_rules(spark, odd_dir)
    assert out.columns == ["doc_id", *COUNTS, "base_failed", "kept"]
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    assert out.count() == docs.count()
    assert out.where("kept and base_failed").count() == 0
    good = quality_rules.keep_good_documents(docs)
    assert good.columns == docs.columns and good.count() == out.where("kept").count()
    assert quality_rules.keep_good_documents(docs.limit(0)).count() == 0
