"""Vectors of movies over made-up words."""

from cinegrain.plans.embeddings import embed_words


def test_vectors_of_equal_texts(spark):
    texts = {1: ["a", "b", "c"], 2: ["c", "a", "b"], 3: ["a", "d"], 4: [], 5: ["e"]}
    found = embed_words(spark.createDataFrame(list(texts.items()), "id long, words array<string>"), 64)
    vectors = {r.id: r.vector for r in found.collect()}
    assert vectors[1] == vectors[2] and not any(vectors[4])
    assert all(len(v) == 64 and abs(sum(x * x for x in v) - bool(texts[i])) < 1e-6 for i, v in vectors.items())
    # Words are spread to be counted and to be weighted, but not once more for each component.
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Generate explode") == 2
