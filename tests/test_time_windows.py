"""Jobs that look at what else happened around a moment, against SQL that
joins everything with everything and against plain loops."""

import os

import pytest
from pyspark.sql import functions as F

from cinegrain.operators.ordered import sums_within
from cinegrain.plans import concurrency, features, rivals
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_training_features_match_sql(spark, data_dir, sf):
    root = os.path.join(data_dir, sf)
    assert_same_rows(features.rating_training_features(spark, root), root, features.RATING_TRAINING_FEATURES_SQL)


def test_later_rows_change_no_feature(spark, sf_tiny):
    history = spark.read.parquet(f"{sf_tiny}/ratings.parquet").where("rating between 1 and 5 and userId is not null").groupBy(
        "userId", "movieId", "timestamp").agg(F.max("rating").alias("rating")).withColumnRenamed("timestamp", "valid_from").where(
        "valid_from between 0 and 1800000000")
    history = history.withColumn("valid_to", F.expr(
        "lead(valid_from) over (partition by userId, movieId order by valid_from)"))
    moment = history.agg(F.percentile_approx("valid_from", 0.6)).first()[0]
    earlier = history.where(F.col("valid_from") <= moment)
    known = earlier.withColumn("valid_to", F.when(F.col("valid_to") <= moment, F.col("valid_to")))
    then = features.features_of(known)
    now = features.features_of(history).where(F.col("valid_from") <= moment)
    assert then.count() > 0 and then.exceptAll(now).count() == 0 and now.exceptAll(then).count() == 0


def test_windows_reach_over_slices_of_a_hot_key(spark):
    rows = [(1, t, 1) for t in range(0, 4000, 2)] + [(2, 5, 1), (2, 9, 1)]
    found = sums_within(spark.createDataFrame(rows, "key int, at long, n long"), "key", "at", ["n"], 1500, slices=16)
    assert {(r.key, r.at): r.within_n for r in found.collect()} == {
        (key, at): sum(k == key and at - 1500 <= t < at for k, t, _ in rows) for key, at, _ in rows}


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_concurrency_matches_sql(spark, data_dir, sf):
    root = os.path.join(data_dir, sf)
    assert_same_rows(concurrency.session_concurrency(spark, root), root, concurrency.SESSION_CONCURRENCY_SQL)


def test_crowded_moments(spark):
    # Made-up sessions: many touch, some last one moment, one spans all.
    spans = [(i, 10 * (i % 7), 10 * (i % 7) + 10 * (i % 3)) for i in range(60)] + [(99, 0, 1000), (100, 2000, 2000)]
    rows = spark.createDataFrame(spans, "userId long, s long, e long").select(
        "userId", F.timestamp_seconds("s").alias("session_start"), F.timestamp_seconds("e").alias("session_end"))
    found = {r.userId: (r.overlapping, r.peak) for r in concurrency.concurrency_of(rows).collect()}
    want = {u: (sum(a <= e and b >= s for _, a, b in spans) - 1,
                max(sum(a <= t <= b for _, a, b in spans) for t in range(s, e + 1))) for u, s, e in spans}
    assert found == want


def plain_rivalry(movies):
    out = {}
    for m in movies:
        others = [o for o in movies if o.id != m.id and set(o.genres) & set(m.genres)
                  and abs((o.release_date - m.release_date).days) <= 14]
        top = min(others, key=lambda o: (-o.popularity, o.id), default=None)
        out[m.id] = (len(others), top and top.id, 1 + sum(o.popularity > m.popularity for o in others))
    return out


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_rivals_equal_comparing_all_movies(spark, data_dir, sf):
    movies = rivals.released_movies(spark, os.path.join(data_dir, sf)).checkpoint()
    found = {r.id: (r.rivals, r.top_rival, r.place) for r in rivals.rivalry(movies).collect()}
    assert found == plain_rivalry(movies.collect())


def test_moments_are_carried_once(spark):
    """Rows and openings are shuffled, so they hold no column that follows from others."""
    rows = spark.range(20).select((F.col("id") % 2).alias("k"), "id", F.lit(1).alias("n"))
    found = sums_within(rows, "k", "id", ["n"], 4)
    assert {(r.k, r.id): r.within_n for r in found.collect()} == {(i % 2, i): min(i // 2, 2) for i in range(20)}
    assert "_of#" not in found._jdf.queryExecution().optimizedPlan().toString()
