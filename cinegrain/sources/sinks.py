"""Writers for the silver and gold layers.

Each table is written as a whole with ``overwrite`` and then read back, so
the returned DataFrame starts from the written files (the lineage is cut
and later actions do not recompute the job).
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from cinegrain.session import shared_dir


FEED_NAMES = ["movie_lines", "credit_lines", "keyword_lines", "movie_links", "ratings"]


def files_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A digest of the sizes and modification times of files or folders
    (file-system metadata only, no data is read)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = []
    for name in paths:
        path = jvm.org.apache.hadoop.fs.Path(name)
        fs = path.getFileSystem(conf)
        if not fs.exists(path):
            parts.append(f"{path.getName()}:missing")
            continue
        summary = fs.getContentSummary(path)
        status = fs.getFileStatus(path)
        parts.append(f"{path.getName()}:{summary.getLength()}:{summary.getFileCount()}:{status.getModificationTime()}")
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:12]


def source_fingerprint(spark: SparkSession, source_root: str) -> str:
    """The version of the feeds below ``source_root``."""
    return files_fingerprint(spark, [os.path.join(source_root, f"{name}.parquet") for name in FEED_NAMES])


def _made_from_marker(spark: SparkSession, path: str, source: str) -> tuple:
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path, f"_made_from_{source}")
    return marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), marker


def mark_made_from(spark: SparkSession, path: str, source: str) -> None:
    """Note inside the finished table at ``path`` which version of its source
    it holds. Overwriting the table removes the note first."""
    fs, marker = _made_from_marker(spark, path, source)
    fs.createNewFile(marker)


def is_made_from(spark: SparkSession, path: str, source: str) -> bool:
    fs, marker = _made_from_marker(spark, path, source)
    return fs.exists(marker)


def layer_root(spark: SparkSession, source_root: str) -> str:
    """Default output folder for tables built from ``source_root``: a folder
    per input location and input version under the shared checkpoint
    directory, so a rerun on unchanged feeds finds its earlier tables."""
    where = hashlib.sha1(os.path.abspath(source_root).encode()).hexdigest()[:12]
    return shared_dir(spark, "cinegrain-tables", where, source_fingerprint(spark, source_root))


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_json(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").json(path)


def write_parquet_and_json(df: DataFrame, path: str) -> DataFrame:
    """Write ``path/parquet`` and a JSON-lines copy ``path/json`` derived from
    the written Parquet (the job itself runs once)."""
    written = write_parquet(df, os.path.join(path, "parquet"))
    write_json(written, os.path.join(path, "json"))
    return written
