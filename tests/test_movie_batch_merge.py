"""Folding a later batch of decoded movie lines into the merged table."""

import datetime as dt
import os

from cinegrain.plans.movies import merge_movie_batch

SCHEMA = ("line_no long, id long, title string, tagline string, overview string, release_date date, "
          "belongs_to_collection string, adult boolean, genres array<string>, "
          "spoken_languages array<string>, production_companies array<string>")

# Made-up decoded lines: id 1 repeats across batches, id 2 gets its title
# only in the later batch, id 3 appears only later.
EARLY = [
    (1, 1, "Alpha", None, "first overview", dt.date(2001, 1, 1), None, False, ["Drama"], ["en"], None),
    (2, 1, None, "early tagline", None, None, "Alpha Saga", None, ["Drama", "Crime"], [], ["Acme"]),
    (3, 2, None, "untitled yet", None, None, None, None, ["Comedy"], None, None),
]
LATE = [
    (10, 1, "Alpha Redux", "late tagline", "second overview", dt.date(2002, 2, 2), "Other", True,
     ["Thriller"], ["fr"], ["Beta"]),
    (11, 2, "Beta", None, None, None, None, None, None, None, None),
    (12, 3, "Gamma", None, None, None, None, None, [], [], []),
]


def test_later_lines_fill_but_never_replace(spark, scratch_dir):
    target = os.path.join(scratch_dir, "movies")
    first = {r.id: r for r in merge_movie_batch(spark.createDataFrame(EARLY, SCHEMA), target).collect()}
    assert set(first) == {1}
    late = spark.createDataFrame(LATE, SCHEMA)
    merged = {r.id: r for r in merge_movie_batch(late, target).collect()}
    assert set(merged) == {1, 2, 3}
    one = merged[1]
    assert (one.title, one.tagline, one.overview) == ("Alpha", "early tagline", "first overview")
    assert one.release_date == dt.date(2001, 1, 1) and one.belongs_to_collection == "Alpha Saga"
    assert one.adult is False
    assert one.genres == ["Crime", "Drama", "Thriller"]
    assert one.spoken_languages == ["en", "fr"] and one.production_companies == ["Acme", "Beta"]
    assert merged[2].title == "Beta" and merged[2].tagline == "untitled yet"
    assert merged[3].genres == []
    again = {r.id: r for r in merge_movie_batch(late, target).collect()}
    assert again == merged
