"""The versioned table behind the incremental merges, on made-up rows."""

import os

from pyspark.sql import functions as F

from cinegrain.operators import upsert as U


def newest(rows):
    return U.first_by(["k"], F.col(U.VERSION).desc())(rows)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_merges_keep_newest_row_per_key(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(U, "MOST_CHANGES", 2)
    target, expected = os.path.join(scratch_dir, "table"), {}
    for n in range(8):
        batch = [(n % 3, f"value {n}"), (None, f"null {n}"), (100 + n, "once")]
        expected.update(batch)
        merged = U.upsert(target, spark.createDataFrame(batch, "k long, v string"), newest)
        assert _rows(merged) == sorted(expected.items(), key=str)
    kinds = [name.split("-")[1] for name in sorted(os.listdir(target))]
    assert kinds[0] == "full" and "changes" in kinds and "full" in kinds[1:]


def test_stopped_merge_changes_nothing(spark, scratch_dir):
    target = os.path.join(scratch_dir, "table")
    first = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    later = spark.createDataFrame([(2, "c")], "k long, v string")
    U.upsert(target, first, newest)
    # A merge that was stopped leaves part files but no mark of success.
    later.write.parquet(os.path.join(target, "00000002-full"))
    os.remove(os.path.join(target, "00000002-full", "_SUCCESS"))
    assert _rows(U.read_merged(spark, target, newest)) == [(1, "a"), (2, "b")]
    assert _rows(U.upsert(target, later, newest)) == [(1, "a"), (2, "c")]
    assert _rows(U.upsert(target, later, newest)) == [(1, "a"), (2, "c")]
