"""Movie jobs over lines written for the test, with the results they must give."""

import datetime as dt

import pytest

from cinegrain.plans import movies as M
from cinegrain.sources.feeds import MOVIE_HEADER

AS_OF = dt.date(2026, 12, 31)
NAMES = MOVIE_HEADER.split(",")


def movie_line(**cells):
    """A CSV line with the given cells; all others are empty."""
    return ",".join('"' + cells.get(n, "").replace('"', '""') + '"' for n in NAMES)


@pytest.fixture()
def feed(spark, scratch_dir):
    def write(*lines):
        rows = [(i, line) for i, line in enumerate((MOVIE_HEADER, *lines))]
        spark.createDataFrame(rows, "line_no long, line string").write.mode("overwrite").parquet(
            f"{scratch_dir}/movie_lines.parquet")
        return scratch_dir
    return write


def per_line(spark, feed, query, column, cell, cases, **options):
    root = feed(*(movie_line(id="7", **{cell: text}) for text in cases))
    found = {r["line_no"]: r[column] for r in query(spark, root, **options).collect()}
    assert [found[i + 1] for i in range(len(cases))] == list(cases.values())


def test_amounts(spark, feed):
    per_line(spark, feed, M.movie_amounts, "budget", "budget", {
        "$3,400,000": 3400000.0, "€3.400.000": 3400000.0, "3400,00": 3400.0, "3400,0": 3400.0, "n/a": 0.0,
        "-80": 80.0, "": 0.0, "1,234.5": 1234.5, "12.75": 12.0, "1.200.000,50": None})


def test_release_dates(spark, feed):
    per_line(spark, feed, M.movie_release_dates, "release_date", "release_date", {
        "1999-03-31": dt.date(1999, 3, 31), "3/4/2001": dt.date(2001, 3, 4), "25.12.1980": dt.date(1980, 12, 25),
        "july 4, 1976": dt.date(1976, 7, 4), "Jan 2, 2003": dt.date(2003, 1, 2), "2010-05-06 12:30:00": dt.date(2010, 5, 6),
        "2027-01-01": None, "2001-02-30": None, "TBA": None, "": None}, as_of=AS_OF)


def test_a_later_as_of_keeps_later_dates(spark, feed):
    per_line(spark, feed, M.movie_release_dates, "release_date", "release_date",
             {"2027-06-01": dt.date(2027, 6, 1)}, as_of=dt.date(2028, 1, 1))


def test_collections(spark, feed):
    per_line(spark, feed, M.movie_collections, "collection", "belongs_to_collection", {
        "{'id': 1, 'name': 'A', 'poster_path': None}": "A", "{'name': \"It's\"}": "It's", "": None,
        "{'id': 1, 'na": None, "{'id': 1}": None, "{'name': 'A'} junk": None, "{'name': 'A'}, {'name': 'B'}": None,
        r"{'name': 'a\d\\x41\x41'}": r"a\d\x41A", "{'name': 'a\tb'}": "a\tb",
        "{'name': 5}": None, "{'name': null}": None, "{'name': 'A', 'id': null}": None, "{'id': None, 'title': 'name', 'name': 'null'}": "null"})


def test_companies_and_languages(spark, feed):
    per_line(spark, feed, M.movie_companies, "companies", "production_companies", {
        "[{'name': 'A', 'id': 3}, {'name': 'B', 'id': 4}]": ["A", "B"], "[]": [], "": None,
        "[{'name': 'A'}] junk": None, "[{'name': 'A'}, {'id': 4}]": None, "[{'name': 'A'}": None})
    per_line(spark, feed, M.movie_languages, "languages", "spoken_languages", {
        "[{'iso_639_1': 'en', 'name': 'English'}]": ["en"], "[{'name': 'English'}]": None})


def test_flags_and_text(spark, feed):
    per_line(spark, feed, M.movie_adult_flags, "adult", "adult",
             {"True": True, "TRUE": True, " True": False, "yes": False, "": False})
    per_line(spark, feed, M.movie_adult_flags, "adult_strict", "adult",
             {" True": True, "FALSE": False, "yes": None, "": None})
    per_line(spark, feed, M.movie_text_repair, "overview", "overview",
             {" plain ": "plain", "cafÃ©": "café", "café": "café", " \t": None})


def test_quarantine_and_report(spark, feed):
    lines = ["a,b", movie_line(id="1997-08-20"), movie_line(id=" 5 "), movie_line(id="5"), movie_line(id="9" * 25)]
    root = feed(*lines)
    verdicts = M.movie_line_verdicts(M.movie_lines(spark, root))
    assert {tuple(r) for r in M.build_quarantine(verdicts).collect()} == {
        (1, "short", lines[0]), (2, "bad_id", lines[1]), (5, "bad_id", lines[4])}
    assert M.movie_ingest_report(spark, root).first().asDict() == {
        "raw_lines": 5, "accepted": 2, "short_lines": 1, "bad_id_lines": 2, "repeated_id_rows": 2, "distinct_ids": 1}


def test_merge_and_profile(spark, feed):
    genres = "[{'id': 1, 'name': 'Drama'}, {'id': 2, 'name': 'Acti"
    root = feed(
        movie_line(id="1", title=" ", genres=genres, adult="True", overview="x"),
        movie_line(id="1", title="One", genres="[{'name': 'Comedy'}]", tagline="first", adult="False"),
        movie_line(id="1", title="Uno", tagline="second", production_companies="[{'name': 'B'}, {'name': 'A'}]"),
        movie_line(id="2", title="", genres=genres))
    assert [r.asDict() for r in M.movie_merged_fields(spark, root).collect()] == [{
        "id": 1, "title": "One", "tagline": "first", "overview": "x", "release_date": None,
        "belongs_to_collection": None, "adult": True, "genres": ["Comedy", "Drama"], "spoken_languages": [],
        "production_companies": ["A", "B"]}]
    assert {r.id: r.genres for r in M.movie_genres(spark, root).collect()} == {1: ["Comedy", "Drama"], 2: ["Drama"]}
    profile = {r["column"]: (r.rows, r.nulls, r.empties) for r in M.silver_movies_profile(spark, root).collect()}
    assert profile["release_date"] == (1, 1, 0) and profile["spoken_languages"] == (1, 0, 1)


def test_very_many_quotes(spark, feed):
    root = feed(movie_line(id="3", title='"' * 50000, belongs_to_collection="{'name': '" + r"\'" * 50000 + "'}"))
    assert M.movie_collections(spark, root).first()["collection"] == "'" * 50000
    assert M.movie_merged_fields(spark, root).first()["title"] == '"' * 50000
