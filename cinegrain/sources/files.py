"""Readers for feeds kept as the original text and CSV files.

A feed is a file or a folder of part files. Line feeds are plain text, one
record per line; links and ratings are CSV with a header line, where an empty
or unreadable cell is null. Large files are read in splits, so a row's place
is its file, the split's offset and the row's order within the split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LINKS_SCHEMA = "movieId bigint, imdbId string, tmdbId bigint"
RATINGS_SCHEMA = "userId bigint, movieId bigint, rating double, timestamp bigint"


def file_position() -> Column:
    """Sorts rows as they stand in the files."""
    return F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"),
                    F.monotonically_increasing_id().alias("row"))


def read_text_lines(spark: SparkSession, path: str, header: str) -> DataFrame:
    """``line_no`` (a sortable place, not a number) and ``line`` of every line
    but the header lines."""
    lines = spark.read.text(path).select(file_position().alias("line_no"), F.col("value").alias("line"))
    return lines.where(F.col("line") != header)


def read_links_csv(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.csv(path, schema=LINKS_SCHEMA, header=True)


def read_ratings_csv(spark: SparkSession, path: str) -> DataFrame:
    rows = spark.read.csv(path, schema=RATINGS_SCHEMA, header=True)
    return rows.select("*", file_position().alias("src_pos"))
