"""People graph jobs against plain-Python versions of the same graphs, built
from the merged members (whose recovery is tested in test_credits)."""

import os
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from cinegrain.operators import graph
from cinegrain.plans import credits as C
from cinegrain.plans import people as P


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def _movies_by_person(spark, root, cast_only):
    accepted = C.accepted_credits(spark, root)
    people = (C.cast_members(accepted).select("id", "person_id") if cast_only
              else C.credited_people(accepted).select("id", "person_id"))
    persons = set()
    members = defaultdict(set)
    for movie, person in people.collect():
        if person is not None:
            persons.add(person)
            members[movie].add(person)
    return persons, members


def _shared_counts(members):
    counts = defaultdict(int)
    for people in members.values():
        for a, b in combinations(sorted(people), 2):
            counts[(a, b)] += 1
    return counts


def test_costar_pairs(spark, root):
    _, members = _movies_by_person(spark, root, cast_only=True)
    expected = {pair: n for pair, n in _shared_counts(members).items() if n >= 2}
    got = {(r.person_a, r.person_b): r.movies for r in P.costar_pairs(spark, root).collect()}
    assert got == expected


def test_collaboration_components(spark, root):
    persons, members = _movies_by_person(spark, root, cast_only=False)
    parent = {p: p for p in persons}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for people in members.values():
        people = sorted(people)
        for other in people[1:]:
            ra, rb = find(people[0]), find(other)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    smallest = {}
    for p in persons:
        smallest[find(p)] = min(smallest.get(find(p), p), p)
    expected = {p: smallest[find(p)] for p in persons}
    got = {r.person_id: r.component for r in P.collaboration_components(spark, root).collect()}
    assert got == expected


def test_person_pagerank(spark, root):
    persons, members = _movies_by_person(spark, root, cast_only=False)
    order = sorted(persons)
    index = {p: i for i, p in enumerate(order)}
    n = len(order)
    weights = np.zeros((n, n))
    for (a, b), w in _shared_counts(members).items():
        weights[index[a], index[b]] = weights[index[b], index[a]] = w
    out = weights.sum(axis=1)
    rank = np.full(n, 1.0 / n)
    for _ in range(10_000):
        spread = np.where(out > 0, rank / np.where(out > 0, out, 1), 0.0) @ weights
        new = (1 - 0.85) / n + 0.85 * (spread + rank[out == 0].sum() / n)
        done = np.abs(new - rank).max() <= 1e-13
        rank = new
        if done:
            break
    got = {r.person_id: r.rank for r in P.person_pagerank(spark, root).collect()}
    assert set(got) == persons
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for p in persons:
        assert abs(got[p] - rank[index[p]]) < 1e-9


def test_memberships_stay_in_place(spark, monkeypatch):
    """A step of the ranking joins memberships where they lie, on both sides."""
    plans, cut = [], graph._cut

    def noted(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return cut(df)

    monkeypatch.setattr(graph, "_cut", noted)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = spark.createDataFrame([(p, m) for m in range(9) for p in range(m, m + 4)], "person long, movie long")
        assert graph.shared_group_pagerank(rows, "person", "movie", tolerance=0.01).count() == 12
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    above = [part.rpartition("Join")[2] for part in plans[-1].split("InMemoryTableScan")[:-1]]
    assert len(above) >= 2 and not any("Exchange" in part for part in above[:2])


def test_components_read_credit_lines_once(spark, data_dir):
    """Parsing them takes longer than finding the components."""
    found = P.collaboration_components(spark, os.path.join(data_dir, "sf0.001"))
    assert "regexp_extract_all" not in found._jdf.queryExecution().optimizedPlan().toString()
