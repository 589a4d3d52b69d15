"""Streaming rating jobs: a feed folder that grows between runs must end in
the same tables as the batch jobs over the whole folder."""

import os

from pyspark.sql import functions as F

from cinegrain.plans.ratings import silver_ratings_frame
from cinegrain.streaming import ratings as S

# Made-up rating rows: repeats, a newer invalid rating hiding an older valid
# one, equal timestamps, null keys, NaN and out-of-range timestamps.
PART_1 = [
    (1, 10, 4.0, 100), (1, 10, 4.0, 100), (1, 11, 3.5, 200), (2, 10, 5.0, 50),
    (None, 10, 3.0, 10), (3, None, 3.0, 10), (4, 12, float("nan"), 30),
]
PART_2 = [
    (1, 10, 2.5, 300), (2, 10, 9.0, 60), (1, 11, 1.0, 200), (4, 12, float("nan"), 30),
    (5, 13, 3.0, None), (5, 14, 4.0, 300_000_000_000),
]
PART_3 = [
    (2, 10, 3.0, 55), (1, 11, 0.5, 150), (6, 15, -0.0, 86_400), (6, 15, 0.0, 86_400),
    (7, 16, 4.5, 86_399), (7, 16, 4.5, 86_401),
]
SCHEMA = "userId long, movieId long, rating double, timestamp long"


def _add_part(spark, feed, rows, n):
    # Each part lands as its own file, named in arrival order.
    part = os.path.join(feed, f"part-{n:05d}.parquet")
    tmp = feed + f"-stage-{n}"
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(tmp)
    name = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
    os.rename(os.path.join(tmp, name), part)


def _root(spark, scratch_dir):
    root = os.path.join(scratch_dir, "feeds")
    os.makedirs(os.path.join(root, "ratings.parquet"))
    return root


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_latest_resumes_across_runs(spark, scratch_dir):
    root = _root(spark, scratch_dir)
    feed = os.path.join(root, "ratings.parquet")
    folder = os.path.join(scratch_dir, "latest")
    _add_part(spark, feed, PART_1, 1)
    _add_part(spark, feed, PART_2, 2)
    first = S.rating_stream_latest(spark, root, folder=folder, max_files_per_trigger=1)
    assert _same(first, silver_ratings_frame(spark, root))
    _add_part(spark, feed, PART_3, 3)
    final = S.rating_stream_latest(spark, root, folder=folder, max_files_per_trigger=1)
    expected = silver_ratings_frame(spark, root)
    assert _same(final, expected)
    # (1, 10): newest 2.5 at 300; (2, 10): newest 9.0 is invalid and hides 5.0.
    rows = {(r.userId, r.movieId): r.rating for r in final.collect()}
    assert rows[(1, 10)] == 2.5
    assert (2, 10) not in rows
    # A rerun with nothing new changes nothing.
    assert _same(S.rating_stream_latest(spark, root, folder=folder), expected)


def test_daily_counts_match_batch_count(spark, scratch_dir):
    root = _root(spark, scratch_dir)
    feed = os.path.join(root, "ratings.parquet")
    folder = os.path.join(scratch_dir, "daily")
    _add_part(spark, feed, PART_1, 1)
    S.rating_stream_daily_counts(spark, root, folder=folder)
    _add_part(spark, feed, PART_2, 2)
    _add_part(spark, feed, PART_3, 3)
    result = S.rating_stream_daily_counts(spark, root, folder=folder, max_files_per_trigger=1)
    raw = spark.read.parquet(feed)
    expected = (raw.where(F.col("movieId").isNotNull() & F.col("timestamp").between(-62135596800, 253402300799))
                .groupBy("movieId", F.to_date(F.timestamp_seconds("timestamp")).alias("day"))
                .agg(F.count(F.lit(1)).alias("ratings")))
    assert _same(result, expected)
    by_key = {(r.movieId, str(r.day)): r.ratings for r in result.collect()}
    assert by_key[(10, "1970-01-01")] == 7
    assert by_key[(16, "1970-01-01")] == 1 and by_key[(16, "1970-01-02")] == 1


def test_dedupe_forwards_each_event_once(spark, scratch_dir):
    root = _root(spark, scratch_dir)
    feed = os.path.join(root, "ratings.parquet")
    folder = os.path.join(scratch_dir, "dedupe")
    _add_part(spark, feed, PART_1, 1)
    S.rating_stream_dedupe(spark, root, folder=folder)
    _add_part(spark, feed, PART_2, 2)
    _add_part(spark, feed, PART_3, 3)
    result = S.rating_stream_dedupe(spark, root, folder=folder)
    expected = spark.read.parquet(feed).distinct()
    assert result.count() == expected.count() == len(set(
        (u, m, "nan" if r != r else r + 0.0, t) for u, m, r, t in PART_1 + PART_2 + PART_3))
    assert result.where(F.isnan("rating")).count() == 1


def test_far_future_row_does_not_close_windows(spark, scratch_dir):
    root = _root(spark, scratch_dir)
    feed = os.path.join(root, "ratings.parquet")
    _add_part(spark, feed, [(1, 1, 3.0, 60), (2, 1, 3.0, 200_000_000_000)], 1)
    _add_part(spark, feed, [(3, 1, 3.0, 120)], 2)
    _add_part(spark, feed, [(4, 1, 3.0, 80_000)], 3)
    result = S.rating_stream_watermarked_counts(spark, root, folder=os.path.join(scratch_dir, "hourly"),
                                                max_files_per_trigger=1)
    assert [(r.movieId, r.ratings) for r in result.collect()] == [(1, 2)]


def test_watermark_emits_closed_windows_once(spark, scratch_dir):
    root = _root(spark, scratch_dir)
    feed = os.path.join(root, "ratings.parquet")
    folder = os.path.join(scratch_dir, "hourly")
    # Hour 0, then hour 10, then hour 22. A row is dropped once it is older
    # than the watermark of the batch before its own, so the hour-0 row in
    # the fourth file is too late; the hour-22 window is still open.
    _add_part(spark, feed, [(1, 1, 3.0, 60), (2, 1, 3.0, 120)], 1)
    _add_part(spark, feed, [(3, 1, 3.0, 36_000)], 2)
    _add_part(spark, feed, [(5, 1, 3.0, 36_100), (6, 1, 3.0, 80_000)], 3)
    _add_part(spark, feed, [(4, 1, 3.0, 180)], 4)
    result = S.rating_stream_watermarked_counts(spark, root, folder=folder, max_files_per_trigger=1)
    rows = {(r.movieId, r.window_start.hour if r.window_start.day == 1 else 24 + r.window_start.hour): r.ratings
            for r in result.collect()}
    assert rows[(1, 0)] == 2
    assert rows[(1, 10)] == 2
    assert sum(rows.values()) == 4
