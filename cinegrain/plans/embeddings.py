"""A vector for every movie, made from its combined text.

Each content word points in a few directions of its own, chosen by hashing, so
no vocabulary has to be fitted, kept or sent to the executors. A movie's vector
is the sum of its words' directions, rarer words weighing more, scaled to
length 1. The cosine of two vectors then comes close to the share of (weighted)
words that the movies have in common.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinegrain.plans.text_models import movie_words
from cinegrain.session import ensure_checkpoint_dir
from cinegrain.sources.sinks import layer_root, write_parquet

DIMENSIONS = 512
#: Components that a word adds to; more make chance meetings of words matter less.
PER_WORD = 4


def embed_words(words: DataFrame, dimensions: int = DIMENSIONS) -> DataFrame:
    """``id`` and ``vector`` of each row of ``words`` (id, words: distinct).
    A movie without words gets the zero vector."""
    ensure_checkpoint_dir(words.sparkSession)
    words = words.select("id", "words").checkpoint()
    held = words.select("id", F.explode("words").alias("word"))
    n = words.count()
    weights = held.groupBy("word").agg(F.log((F.lit(n) + 1.0) / F.count(F.lit(1))).alias("weight"))
    # In the order of the words, so that equal texts add up to equal vectors.
    parts = held.join(weights, "word").groupBy("id").agg(F.array_sort(F.collect_list(F.struct("word", "weight"))).alias("parts"))
    hashes = F.flatten(F.transform("parts", lambda part: F.array(*[F.xxhash64(part["word"], F.lit(k)) for k in range(PER_WORD)])))
    vector = F.arrow_udf(_added_up(dimensions), "array<float>")
    return words.select("id").join(parts, "id", "left").select("id", vector(hashes, F.col("parts.weight")).alias("vector"))


def _added_up(dimensions: int):
    def add_up(hashes: pa.Array, weights: pa.Array) -> pa.Array:
        """Vectors of length 1 from ``PER_WORD`` hashes and one weight for each word."""
        row = np.repeat(np.arange(len(weights)), weights.value_lengths().fill_null(0).to_numpy())
        found, weight = hashes.flatten().to_numpy().reshape(-1, PER_WORD), weights.flatten().to_numpy()
        value = np.where((found >> 40) % 2 == 0, weight[:, None], -weight[:, None])
        sums = np.bincount((row[:, None] * dimensions + found % dimensions).ravel(), value.ravel(), len(weights) * dimensions)
        sums = sums.reshape(-1, dimensions)
        lengths = np.sqrt((sums * sums).sum(axis=1, keepdims=True))
        vectors = (sums / np.where(lengths > 0, lengths, 1)).astype(np.float32)
        return pa.ListArray.from_arrays(np.arange(len(weights) + 1, dtype=np.int32) * dimensions, vectors.ravel())
    return add_up


def movie_embeddings(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the vectors of all movies as a table and return it."""
    out = out or os.path.join(layer_root(spark, root), "gold", "embeddings")
    return write_parquet(embed_words(movie_words(spark, root)), out)
