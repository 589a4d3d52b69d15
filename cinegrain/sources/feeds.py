"""Readers for the five raw catalogue feeds.

Every feed lives under one root folder as ``<name>.parquet`` (a file or a
folder of part files):

* ``movie_lines``, ``credit_lines``, ``keyword_lines`` - raw CSV kept as text,
  one row per physical line: ``line_no`` (file order) and ``line``;
* ``movie_links`` - the id crosswalk (movieId, imdbId, tmdbId);
* ``ratings`` - user ratings (userId, movieId, rating, timestamp), in
  arrival order.

Row order matters for ratings (ties go to the earliest arrival), so the
ratings reader adds ``src_pos``: the file and row index of each row, which
Spark reads from Parquet metadata without any extra pass.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MOVIE_LINES = "movie_lines"
CREDIT_LINES = "credit_lines"
KEYWORD_LINES = "keyword_lines"
MOVIE_LINKS = "movie_links"
RATINGS = "ratings"

# Header lines of the three text feeds, exactly as the files write them.
MOVIE_HEADER = (
    "adult,belongs_to_collection,budget,genres,homepage,id,imdb_id,original_language,"
    "original_title,overview,popularity,poster_path,production_companies,"
    "production_countries,release_date,revenue,runtime,spoken_languages,status,tagline,"
    "title,video,vote_average,vote_count"
)
CREDIT_HEADER = "cast,crew,id"
KEYWORD_HEADER = "id,keywords"


def feed_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_feed(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(feed_path(root, name))


def read_lines(spark: SparkSession, root: str, name: str, header: str) -> DataFrame:
    """Raw lines of a text feed without its header lines (which may repeat
    anywhere in the file)."""
    lines = read_feed(spark, root, name).select("line_no", "line")
    return lines.where(F.col("line") != F.lit(header))


def source_position() -> F.Column:
    """Arrival position of a Parquet row: (file, row index within the file)."""
    return F.struct(F.col("_metadata.file_path").alias("file"),
                    F.col("_metadata.row_index").alias("row"))


def read_ratings(spark: SparkSession, root: str, with_position: bool = True) -> DataFrame:
    ratings = read_feed(spark, root, RATINGS)
    cols = ["userId", "movieId", "rating", "timestamp"]
    if with_position:
        return ratings.select(*cols, source_position().alias("src_pos"))
    return ratings.select(*cols)


def read_links(spark: SparkSession, root: str) -> DataFrame:
    return read_feed(spark, root, MOVIE_LINKS).select("movieId", "imdbId", "tmdbId")
