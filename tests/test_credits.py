"""Credit jobs over lines written for the test. People and ids are made up."""

from collections import Counter

import pytest

from cinegrain.plans import credits as C
from cinegrain.sources.feeds import CREDIT_HEADER


def credit_line(cast, crew, movie):
    return ",".join('"' + cell.replace('"', '""') + '"' for cell in (cast, crew, movie))


LINES = [
    credit_line("[{'cast_id': 1, 'character': 'X', 'credit_id': 'a', 'gender': 2.0, 'id': '7', 'name': 'Al', 'order': 0},"
                " {'credit_id': 'b', 'id': 8, 'name': \"O'Neil\", 'order': 99999999999}, {'credit_id': 'c', 'na",
                "[{'credit_id': 'd', 'department': 'Directing', 'id': 9, 'job': 'Director', 'name': 'Cy',},]", " 1"),
    credit_line("[{'character': 'Xavier', 'credit_id': 'a', 'gender': 1, 'id': 70, 'name': 'Bo', 'profile_path': None}]",
                "[]", "1"),
    credit_line("[]", "[]", "2"), credit_line("[]", "[{broken}]", "x3"), "only one field",
]


@pytest.fixture()
def root(spark, scratch_dir):
    rows = [(i, line) for i, line in enumerate([CREDIT_HEADER, *LINES])]
    spark.createDataFrame(rows, "line_no long, line string").write.parquet(f"{scratch_dir}/credit_lines.parquet")
    return scratch_dir


def test_report(spark, root):
    assert C.credits_ingest_report(spark, root).first().asDict() == {
        "raw_lines": 5, "parsed_rows": 3, "no_cast": 1, "no_crew": 2, "no_cast_no_crew": 1, "total_repeated_ids": 2}


def test_members(spark, root):
    cast = {r.credit_id: r.asDict() for r in C.credit_cast_members(spark, root).collect()}
    assert cast == {
        "a": {"id": 1, "credit_id": "a", "cast_id": 1, "character": "Xavier", "name": "Al", "profile_path": None,
              "gender": 2, "person_id": 7, "order": 0},
        "b": {"id": 1, "credit_id": "b", "cast_id": None, "character": None, "name": "O'Neil", "profile_path": None,
              "gender": None, "person_id": 8, "order": None}}
    crew = [r.asDict() for r in C.credit_crew_members(spark, root).collect()]
    assert crew == [{"id": 1, "credit_id": "d", "department": "Directing", "job": "Director", "name": "Cy",
                     "profile_path": None, "gender": None, "person_id": 9}]


def test_silver_credits_and_filmography(spark, root):
    rows = C.silver_credits_frame(spark, root).collect()
    assert [(r["id"], len(r["cast"]), len(r["crew"])) for r in rows] == [(1, 2, 1)]
    people = {r.person_id: (r.name, r.cast_movies, r.crew_movies, r.credits)
              for r in C.person_filmography(spark, root).collect()}
    assert people == {7: ("Al", [1], [], 1), 8: ("O'Neil", [1], [], 1), 9: ("Cy", [], [1], 1)}


def test_departments_sum_to_crew_members(spark, odd_dir):
    crew = Counter((r.id, r.department, r.job) for r in C.credit_crew_members(spark, odd_dir).collect())
    found = C.credits_by_department(spark, odd_dir).collect()
    assert {(r.id, r.department, r.job): r.members for r in found} == crew and len(found) == len(crew)


def test_lines_are_parsed_once(spark, root):
    """Parsing takes most of the time, and filters on parsed lists would repeat it."""
    accepted = C.accepted_credits(spark, root)
    for members in C.cast_members(accepted), C.crew_members(accepted):
        plan = members._jdf.queryExecution().optimizedPlan().toString()
        assert not [step for step in plan.splitlines() if "Filter" in step and "regexp_extract_all" in step]
