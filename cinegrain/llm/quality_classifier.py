"""Text quality classifier: naive Bayes features in a linear support vector
machine.

A text is described by which runs of four bytes it holds, and which of its
words repeat the word before. Each such feature is scaled by the logarithm of
how much more often good texts hold it than bad ones, counted over all
training texts. A linear model with hinge loss is then fitted by dual
coordinate descent on a bounded sample of them, and scores whole texts.

An empty or null text has no features and gets the score of the model's
constant. A document with conflicting labels counts as bad.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from cinegrain.llm.shingles import words
from cinegrain.llm.tables import cut, small, table

FEATURES = 1 << 17
#: Labelled texts that the linear model is fitted on, at most about.
SAMPLE_TEXTS = 4000
EPOCHS = 20
PENALTY = 1.0
SMOOTHING = 1.0


def features(text: bytes) -> np.ndarray:
    """The numbers of the features that the text holds."""
    data = np.frombuffer(text, dtype=np.uint8).astype(np.uint32)
    held = np.zeros(FEATURES + 8, dtype=bool)
    if len(data) > 3:
        run = data[:-3] | data[1:-2] << np.uint32(8) | data[2:-1] << np.uint32(16) | data[3:] << np.uint32(24)
        held[(run * np.uint32(2654435761)) >> np.uint32(15)] = True
    hashes, _, _ = words(text)
    if len(hashes) > 1:
        # How often a word repeats the one before, in eighths of all words.
        share = (hashes[1:] == hashes[:-1]).mean()
        held[FEATURES:FEATURES + int(np.ceil(share * 8))] = True
    return np.flatnonzero(held)


def fit_hinge(rows: list[np.ndarray], labels: np.ndarray, ratios: np.ndarray, seed: int = 0) -> np.ndarray:
    """Weights (the last is the constant) by dual coordinate descent. Both
    classes weigh the same."""
    weights = np.zeros(len(ratios) + 1)
    scaled = [_scaled(row, ratios) for row in rows]
    sign = np.where(labels == 1, 1.0, -1.0)
    most = PENALTY * len(rows) / (2 * np.where(labels == 1, max((labels == 1).sum(), 1), max((labels != 1).sum(), 1)))
    dual = np.zeros(len(rows))
    rng = np.random.default_rng(seed)
    for _ in range(EPOCHS):
        for i in rng.permutation(len(rows)):
            gradient = sign[i] * (weights[rows[i]] @ scaled[i] + weights[-1]) - 1
            new = min(max(dual[i] - gradient / 2, 0.0), most[i])  # a row and its constant have length 1 each
            if new != dual[i]:
                step = (new - dual[i]) * sign[i]
                weights[rows[i]] += step * scaled[i]
                weights[-1] += step
                dual[i] = new
    return weights


def _scaled(row: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    values = ratios[row]
    return values / (np.linalg.norm(values) or 1.0)


def _class_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, FEATURES + 8), dtype=np.int64)
    for batch in batches:
        for text, label in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("label").to_pylist()):
            counts[label, features(text or b"")] += 1
    held = np.flatnonzero(counts.any(axis=0))
    yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts[0, held]), pa.array(counts[1, held])],
                                     names=["feature", "bad", "good"])


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        held = [features(t or b"").astype("<u4").tobytes() for t in batch.column("text").cast(pa.binary()).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(held, pa.binary())],
                                         names=["label", "features"])


def fit(labelled: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Log-count ratios and weights from rows of ``doc_id``, ``text`` and
    ``label`` (0 or 1)."""
    counted = cut(labelled.mapInArrow(_class_counts, "feature long, bad long, good long")
                  .groupBy("feature").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")))
    counts = np.full((2, FEATURES + 8), SMOOTHING)
    for feature, bad, good in counted.collect():  # at most one row for each feature
        counts[:, feature] += bad, good
    shares = counts / counts.sum(axis=1, keepdims=True)
    ratios = np.log(shares[1] / shares[0])
    part = F.lit(1_000_000 * SAMPLE_TEXTS / max(labelled.select("label").count(), 1))
    sample = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < part)
    rows = sample.mapInArrow(_feature_rows, "label int, features binary").collect()
    rows.sort(key=lambda r: (r["label"], bytes(r["features"])))
    return ratios, fit_hinge([np.frombuffer(r["features"], "<u4") for r in rows],
                             np.array([r["label"] for r in rows]), ratios)


def with_scores(docs: DataFrame, ratios: np.ndarray, weights: np.ndarray, score: str = "score") -> DataFrame:
    """The columns of ``docs`` but ``text``, and a score from 0 to 1."""
    kept = docs.drop(score)
    others = [f for f in kept.schema.fields if f.name != "text"]

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [features(t or b"") for t in batch.column("text").cast(pa.binary()).to_pylist()]
            margins = np.array([weights[r] @ _scaled(r, ratios) + weights[-1] for r in rows], dtype=np.float64)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(f.name) for f in others), pa.array(1 / (1 + np.exp(-2 * margins)))],
                names=[*(f.name for f in others), score])

    return kept.mapInArrow(rate, StructType([*others, StructField(score, DoubleType())]))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality score, from a model that has seen no label of
    the documents marked ``held_out``."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    docs = table(spark, root, "documents").select("doc_id", "text")
    labels = cut(table(spark, root, "labels").where("quality in (0, 1) and doc_id is not null").where(~held_out)
                 .groupBy("doc_id").agg(F.min("quality").cast("int").alias("label")))
    model = fit(docs.join(small(labels), "doc_id"))
    scored = with_scores(docs.withColumn("held_out", held_out), *model)
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
