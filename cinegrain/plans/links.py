"""Links: the crosswalk between rating-side movie ids, external (imdb) ids and
catalogue (tmdb) ids.

Silver links keep every input row unchanged apart from the external id,
which gets its ``tt`` prefix (no padding, null stays null). Repeated
catalogue ids are kept on purpose: they are real fan-out, reported by
``link_fanout_report``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinegrain.sources.feeds import read_links
from cinegrain.sources.sinks import layer_root, write_parquet_and_json

IMDB_PREFIX = "tt"


def build_silver_links(links: DataFrame) -> DataFrame:
    return links.select(
        "movieId", F.concat(F.lit(IMDB_PREFIX), F.col("imdbId")).alias("imdbId"), "tmdbId")


def silver_links_frame(spark: SparkSession, root: str) -> DataFrame:
    return build_silver_links(read_links(spark, root))


def silver_links(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build silver links, write them as Parquet and JSON lines and return
    the written table."""
    out = out or os.path.join(layer_root(spark, root), "silver", "links")
    return write_parquet_and_json(silver_links_frame(spark, root), out)


def link_fanout_report(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue ids that two or more rating-side ids link to, with those ids."""
    links = read_links(spark, root).where(F.col("tmdbId").isNotNull())
    grouped = links.groupBy("tmdbId").agg(
        F.count(F.lit(1)).alias("link_count"),
        F.array_sort(F.collect_list("movieId")).alias("movie_ids"))
    return grouped.where(F.col("link_count") >= 2)


SILVER_LINKS_SQL = """
SELECT movieId, 'tt' || imdbId AS imdbId, tmdbId FROM movie_links"""

LINK_FANOUT_REPORT_SQL = """
SELECT tmdbId, count(*) AS link_count, list_sort(list(movieId)) AS movie_ids
FROM movie_links WHERE tmdbId IS NOT NULL
GROUP BY tmdbId HAVING count(*) >= 2"""
