"""Shared helpers of the corpus operators: table access, lineage cuts and
joins that broadcast only what a count has shown to be small."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinegrain.session import ensure_checkpoint_dir, shared_dir

#: Rows of a narrow table (a few numbers each) that may be broadcast.
BROADCAST_ROWS = 1_000_000


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def cut(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read from there."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet to a new folder in the shared checkpoint
    folder and read from there: for wide tables, which take several times the
    room in a checkpoint."""
    path = shared_dir(df.sparkSession, f"stored-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def by_size(sizes: list[int], limit: int) -> Iterator[tuple[int, int]]:
    """Start and length of runs of rows whose sizes add up to about ``limit``;
    a larger row is a run of its own."""
    start = total = 0
    for i, n in enumerate(sizes):
        if total and total + n > limit:
            yield start, i - start
            start, total = i, 0
        total += n
    if start < len(sizes):
        yield start, len(sizes) - start


def small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """A materialised narrow table, marked for broadcast if its row count
    allows it; a larger one is left to an ordinary shuffle join."""
    return F.broadcast(df) if df.count() <= rows else df


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder`` (default: ``TOKENIZER_DIR``)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
