"""Stored tables, differences between versions, and movie vectors."""

import numpy as np

from cinegrain.plans import catalog_tables, credits, embeddings, movies


def test_diff_names_the_changed_columns(spark):
    schema = "id long, title string, tags array<string>"
    old = spark.createDataFrame([(1, "a", ["x", "y"]), (2, None, None), (3, "c", []), (4, "d", ["x"])], schema)
    new = spark.createDataFrame([(1, "a", ["y", "x"]), (2, None, None), (3, "C", None), (5, "e", [])], schema)
    diff = lambda a, b: {r.id: (r.change, r.columns) for r in catalog_tables.table_diff(a, b).collect()}
    assert diff(old, new) == {1: ("changed", ["tags"]), 3: ("changed", ["tags", "title"]), 4: ("removed", []), 5: ("added", [])}
    assert diff(new, old) == {1: ("changed", ["tags"]), 3: ("changed", ["tags", "title"]), 4: ("added", []), 5: ("removed", [])}
    assert diff(old, old) == {}


def test_movies_without_words_get_a_vector(spark):
    rows = embeddings.embed_words(spark.createDataFrame([(1, []), (2, ["a"]), (3, ["a"])], "id long, words array<string>")).collect()
    found = {r.id: r.vector for r in rows}
    assert set(found[1]) == {0.0} and found[2] == found[3] and any(found[2])
