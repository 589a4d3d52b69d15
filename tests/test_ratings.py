"""Rating jobs against DuckDB reference SQL over the same feeds."""

import os

import pytest
from pyspark.sql import functions as F

from cinegrain.plans import links as L
from cinegrain.plans import ratings as R
from tests.oracle import assert_same_rows

CASES = [
    ("silver_ratings_frame", R.SILVER_RATINGS_SQL),
    ("rating_history", R.RATING_HISTORY_SQL),
    ("rating_summary", R.RATING_SUMMARY_SQL),
    ("movie_rating_histogram", R.MOVIE_RATING_HISTOGRAM_SQL),
    ("rating_star_pivot", R.RATING_STAR_PIVOT_SQL),
    ("user_rating_profile", R.USER_RATING_PROFILE_SQL),
    ("monthly_rating_rollup", R.MONTHLY_RATING_ROLLUP_SQL),
    ("top_movies_per_year", R.TOP_MOVIES_PER_YEAR_SQL),
    ("user_mean_centered_ratings", R.USER_MEAN_CENTERED_RATINGS_SQL),
    ("user_rating_gaps", R.USER_RATING_GAPS_SQL),
    ("user_rating_sessions", R.USER_RATING_SESSIONS_SQL),
    ("movie_rating_running_mean", R.MOVIE_RATING_RUNNING_MEAN_SQL),
    ("rating_leaderboard", R.RATING_LEADERBOARD_SQL),
    ("high_ratings", R.HIGH_RATINGS_SQL),
    ("orphan_ratings", R.ORPHAN_RATINGS_SQL),
    ("item_cosine_neighbours", R.ITEM_COSINE_NEIGHBOURS_SQL),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_rating_query_matches_sql(spark, root, name, sql):
    assert_same_rows(getattr(R, name)(spark, root), root, sql)


def test_links_match_sql(spark, root):
    assert_same_rows(L.silver_links(spark, root), root, L.SILVER_LINKS_SQL)
    assert_same_rows(L.link_fanout_report(spark, root), root, L.LINK_FANOUT_REPORT_SQL)


def test_distinct_raters_are_exact_for_small_counts(spark, sf_small):
    ratings = spark.read.parquet(f"{sf_small}/ratings.parquet").where("userId is not null and movieId is not null")
    exact = {r["movieId"]: r["n"] for r in
             ratings.groupBy("movieId").agg(F.count_distinct("userId").alias("n")).collect()}
    found = {r["movieId"]: r["raters"] for r in R.approx_distinct_raters(spark, sf_small).collect()}
    assert set(found) == set(exact)
    assert all(found[m] == n if n <= 100 else abs(found[m] - n) <= 0.05 * n for m, n in exact.items())


def test_small_medians_are_exact(spark, sf_small):
    ratings = {}
    for r in R.silver_ratings_frame(spark, sf_small).select("movieId", "rating").collect():
        ratings.setdefault(r.movieId, []).append(r.rating)
    found = {r.movieId: (r.median_rating, r.ratings) for r in R.approx_rating_median(spark, sf_small).collect()}
    assert found == {m: (sorted(own)[(len(own) - 1) // 2], len(own)) for m, own in ratings.items()}
