"""Every raw row has one outcome, on made-up feeds and on whole tables."""

import os

import pytest

from cinegrain.plans import reconciliation as R
from cinegrain.plans.ratings import silver_ratings_frame
from cinegrain.sources.feeds import CREDIT_HEADER, KEYWORD_HEADER, MOVIE_HEADER


def _movie(movie_id: str, title: str) -> str:
    return ",".join([""] * 5 + [movie_id] + [""] * 14 + [title, "", "", ""])


def test_each_outcome_of_made_up_rows(spark, scratch_dir):
    lines = {
        "movie_lines": [MOVIE_HEADER, "1,2,3", _movie("2020-01-01", "T"), _movie("7", " "), _movie("8", ""),
                        _movie("8", "Eight"), MOVIE_HEADER],
        "credit_lines": [CREDIT_HEADER, "[],[],x", "[],[],1", "[{'name': 'Ann'}],[],2", "[],[{'name': 'Bo'}],3"],
        "keyword_lines": [KEYWORD_HEADER, "x,[{'id': 1}]", "1,[]", "2,", "3", "4,[{'id': 1}]", "4,[{'id': 1}]",
                          "4,[{'id': 2}]"],
    }
    for feed, rows in lines.items():
        spark.createDataFrame(list(enumerate(rows)), "line_no long, line string").write.parquet(
            f"{scratch_dir}/{feed}.parquet")
    spark.createDataFrame([(1, "2", 3), (2, None, None)], "movieId long, imdbId string, tmdbId long").write.parquet(
        f"{scratch_dir}/movie_links.parquet")
    spark.createDataFrame([(None, 1, 4.0, 5), (1, None, 4.0, 5), (1, 1, 4.0, 5), (1, 1, 9.0, 6), (1, 2, 4.0, 5)],
                          "userId long, movieId long, rating double, timestamp long").write.parquet(
        f"{scratch_dir}/ratings.parquet")
    found = {(r.feed, r.outcome): r.rows for r in R.feed_reconciliation(spark, scratch_dir).collect()}
    assert found == {
        ("movie_lines", "header"): 2, ("movie_lines", "short"): 1, ("movie_lines", "bad_id"): 1,
        ("movie_lines", "no_title"): 1, ("movie_lines", "kept"): 2,
        ("credit_lines", "header"): 1, ("credit_lines", "rejected"): 1, ("credit_lines", "empty"): 1,
        ("credit_lines", "kept"): 2,
        ("keyword_lines", "header"): 1, ("keyword_lines", "bad_id"): 1, ("keyword_lines", "no_keywords"): 3,
        ("keyword_lines", "repeated"): 1, ("keyword_lines", "kept"): 2,
        ("movie_links", "kept"): 2,
        ("ratings", "no_key"): 2, ("ratings", "superseded"): 1, ("ratings", "invalid"): 1, ("ratings", "kept"): 1,
    }


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_counts_add_up_to_the_feeds(spark, data_dir, sf):
    root = os.path.join(data_dir, sf)
    found = R.feed_reconciliation(spark, root).collect()
    assert {(r.feed, r.outcome) for r in found} == {(f, o) for f, names in R.OUTCOMES.items() for o in names}
    for feed in R.OUTCOMES:
        assert sum(r.rows for r in found if r.feed == feed) == spark.read.parquet(f"{root}/{feed}.parquet").count()
    kept = next(r.rows for r in found if (r.feed, r.outcome) == ("ratings", "kept"))
    assert kept == silver_ratings_frame(spark, root).count()
