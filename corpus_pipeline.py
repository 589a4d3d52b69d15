"""Prepare a training corpus: five stages from raw documents to token ids.

Each stage is a function ``(spark, docs, root)`` whose result is written as
Parquet and read again as the next stage's documents. All but the last return
the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from cinegrain.llm.bpe import encode_and_decode
from cinegrain.llm.mixing import mixed_documents
from cinegrain.llm.ngram_join import one_of_each_component
from cinegrain.llm.quality_rules import keep_good_documents
from cinegrain.llm.sentence_dedup import remove_repeats
from cinegrain.llm.tables import table, tokenizer_file
from cinegrain.session import shared_dir


def reject_bad_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return keep_good_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return one_of_each_component(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return remove_repeats(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return mixed_documents(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return encode_and_decode(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", reject_bad_documents),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("source mix", mix_sources),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The corpus after all stages. Each run writes to a folder of its own
    below the cluster's shared folder."""
    docs = table(spark, root, "documents")
    folder = shared_dir(spark, f"corpus-{uuid.uuid4().hex}")
    for name, stage in STAGES:
        path = f"{folder}/{name.replace(' ', '_')}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
