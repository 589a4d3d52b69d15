"""Build the joined movie table straight from the original text and CSV files.

For users who have the feeds as files and want one table: each titled movie
with the size of its cast and crew, its keyword names, and the rating summary
of every rating-side movie linked to it. Movies without credits, keywords,
links or ratings stay, with nulls; a movie with several keyword lists or links
gives a row for each combination.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinegrain.plans import credits, keywords, movies, ratings
from cinegrain.sources.feeds import (CREDIT_HEADER, CREDIT_LINES, KEYWORD_HEADER, KEYWORD_LINES, MOVIE_HEADER,
                                     MOVIE_LINES, MOVIE_LINKS, RATINGS)
from cinegrain.sources.files import read_links_csv, read_ratings_csv, read_text_lines
from cinegrain.sources.sinks import write_parquet


def member_counts(accepted: DataFrame) -> DataFrame:
    """Merged cast and crew members of each movie that has any."""
    cast = credits.cast_members(accepted).select("id", F.lit(1).alias("cast"), F.lit(0).alias("crew"))
    crew = credits.crew_members(accepted).select("id", F.lit(0).alias("cast"), F.lit(1).alias("crew"))
    return cast.unionByName(crew).groupBy("id").agg(
        F.sum("cast").alias("cast_members"), F.sum("crew").alias("crew_members"))


def catalog_from_files(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """The joined table of the feeds in ``folder``, written to ``out``.

    Reads ``movie_lines.txt``, ``credit_lines.txt``, ``keyword_lines.txt``,
    ``movie_links.csv`` and ``ratings.csv``, each a file or a folder of parts.
    """
    def lines(feed: str, header: str) -> DataFrame:
        return read_text_lines(spark, os.path.join(folder, f"{feed}.txt"), header)

    verdicts = movies.movie_line_verdicts(lines(MOVIE_LINES, MOVIE_HEADER))
    titled = movies.merge_movie_fields(movies.decoded_fields(movies.keep_accepted(verdicts))).select("id", "title")
    members = member_counts(credits.keep_accepted(credits.parse_credit_lines(lines(CREDIT_LINES, CREDIT_HEADER))))
    names = keywords.build_keyword_names(keywords.build_silver_keywords(lines(KEYWORD_LINES, KEYWORD_HEADER)))
    links = read_links_csv(spark, os.path.join(folder, f"{MOVIE_LINKS}.csv")).where("tmdbId is not null")
    silver = ratings.build_silver_ratings(read_ratings_csv(spark, os.path.join(folder, f"{RATINGS}.csv")))
    catalog = (titled.join(members, "id", "left").join(names, "id", "left")
               .join(links.select(F.col("tmdbId").alias("id"), "movieId"), "id", "left")
               .join(ratings.summarize_by_movie(silver), "movieId", "left"))
    return write_parquet(catalog.select("id", "title", "cast_members", "crew_members", "keywords", "movieId",
                                        "avg_rating", "rating_count"), out)
