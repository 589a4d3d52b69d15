"""Python-literal text rewritten for the JSON reader."""

from cinegrain.functions.literals import literal_to_json


def test_only_words_outside_strings_are_rewritten(spark):
    # Made-up cells.
    cells = {
        "{'id': 1, 'name': 'a'}": "{'id': 1, 'name': 'a'}",
        "{'a': None, 'b': 'None, it is', 'c': None}": "{'a': null, 'b': 'None, it is', 'c': null}",
        """{"a": "it's None", 'b': None}""": """{"a": "it's None", 'b': null}""",
        "[None,None]": "[null,null]",
        "[Nonesuch, xNone, N, None]": "[Nonesuch, xNone, N, null]",
        "{'cut: None, 'b': None": "{'cut: None, 'b': null",
        "{'a': True, 'b': None, 'c': 'True',}": "{'a': true, 'b': null, 'c': 'True'}",
        "'" + "None " * 20000 + "' None": "'" + "None " * 20000 + "' null",
        "N" * 50000 + " None": "N" * 50000 + " null",
    }
    rows = spark.createDataFrame([(cell,) for cell in cells], "cell string")
    assert {r.cell: r.json for r in rows.select("cell", literal_to_json(rows.cell).alias("json")).collect()} == cells
    plan = rows.select(literal_to_json(rows.cell))._jdf.queryExecution().optimizedPlan().toString()
    assert "CASE WHEN" in plan.split("regexp_extract_all")[0]  # usual text isn't cut into tokens
