"""Licence texts in other spellings, and notices within documents."""

from importlib.resources import files

from pyspark.sql import functions as F

from cinegrain.llm import licences


def test_whole_texts_and_notices(spark):
    mit = next(t for n, t in licences.KNOWN if n == "MIT")
    varied = "Copyright (c) 2020 Someone\n(C) Another\n" + mit.upper().replace(",", " ;").replace("LICENSE", "LICENCE")
    rows = [(1, varied), (2, mit + " More."), (3, "Text.\n* licensed under the APACHE licence, version 2.0 *\nEnd"),
            (3, "other text"), (None, "Licensed under CC BY-NC 4.0."), (5, None), (6, ""), (7, "Copyright 2020 X")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, licence string")
    found = licences.find_licences(docs, licences.known_licences(spark)).collect()
    assert sorted(map(str, ((r.doc_id, r.licence, r.notices) for r in found))) == sorted(map(str, [
        (1, "MIT", []), (2, None, []), (3, None, ["Apache-2.0"]), (3, None, []),
        (None, "CC-BY-NC-4.0", ["CC-BY-NC-4.0"]), (5, None, []), (6, None, []), (7, None, [])]))


def test_licences_from_files(spark, scratch_dir):
    with open(f"{scratch_dir}/House-1.0.txt", "w") as file:
        file.write("House licence\n\nCopyright (c) 2001 Us\n\nUse it at home.\n")  # made up for this test
    known = licences.known_licences(spark).unionByName(licences.licences_in_files(spark, scratch_dir))
    bsd = "\n".join(t for n, t in licences.KNOWN if n == "BSD-3-Clause" and not t.startswith("BSD"))
    docs = spark.createDataFrame([(1, "HOUSE LICENSE: use it, at home"), (2, "Copyright 1999, A. Person.\n" + bsd.replace("HOLDER ", "\nOWNER "))],
                                 "doc_id long, text string")
    assert {(r.doc_id, r.licence) for r in licences.find_licences(docs, known).collect()} == {
        (1, "House-1.0"), (2, "BSD-3-Clause")}


def test_full_texts_and_usual_titles(spark, scratch_dir):
    texts = {f.name.removesuffix(".txt"): f.read_text() for f in files("cinegrain.llm").joinpath("licence_texts").iterdir()}
    assert {"GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "CC0-1.0", "Apache-2.0"} <= set(texts)
    mit = next(t for n, t in licences.KNOWN if n == "MIT")
    rows = [*texts.items(), ("MIT", "The MIT License (MIT)\n\nCopyright (c) 2015 Someone\n\n" + mit),
            ("Apache-2.0", texts["Apache-2.0"].split("APPENDIX")[0])]
    spark.createDataFrame(rows, "doc_id string, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    found = licences.document_licences(spark, scratch_dir).collect()
    assert len(found) == len(rows) and all(r.licence == r.doc_id for r in found)


def test_query(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    found = licences.document_licences(spark, odd_dir)
    apache = docs.where(F.col("text").contains("\nLicensed under the Apache License, Version 2.0.")).count()
    assert found.where(F.array_contains("notices", "Apache-2.0")).count() >= apache
    assert licences.find_licences(docs.limit(0), licences.known_licences(spark)).count() == 0
