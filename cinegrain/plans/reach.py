"""How many different users each part of the catalogue reaches.

Distinct counts can't be added up: a user who rated comedies and dramas counts
once in their total. So each movie and year keeps a sketch of its users, made
in one pass over the ratings, and every row of the report merges the sketches
it covers. The ratings themselves never meet the genres and languages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinegrain.plans.enrichment import catalogue_links
from cinegrain.plans.movies import merged_movies_frame
from cinegrain.plans.ratings import silver_ratings_frame
from cinegrain.session import ensure_checkpoint_dir
from cinegrain.sources.feeds import read_links

#: Users a sketch holds, as a power of two: exact up to 8192, within about 2%
#: beyond in 19 of 20 cases.
LOG_ENTRIES = 13


def yearly_sketches(spark: SparkSession, root: str) -> DataFrame:
    """``id``, ``year`` and a sketch of the ``users`` who rated the movie then."""
    rated = silver_ratings_frame(spark, root).join(catalogue_links(read_links(spark, root)), "movieId")
    return rated.groupBy("id", F.year("rating_time").alias("year")).agg(
        F.theta_sketch_agg("userId", LOG_ENTRIES).alias("users"))


def rater_reach_cube(spark: SparkSession, root: str) -> DataFrame:
    """Estimated users per genre, language and year, with all subtotals (null
    stands for all values)."""
    def each_and_all(values: Column) -> Column:
        return F.explode(F.concat(F.array(F.lit(None)), values))

    ensure_checkpoint_dir(spark)
    sketches = yearly_sketches(spark, root).checkpoint()
    movies = merged_movies_frame(spark, root).select(
        "id", F.array_distinct(F.coalesce("genres", F.array())).alias("genres"),
        F.array_distinct(F.coalesce("spoken_languages", F.array())).alias("languages"))
    covered = (sketches.join(movies, "id")
               .select("users", "languages", "year", each_and_all(F.col("genres")).alias("genre"))
               .select("users", "year", "genre", each_and_all(F.col("languages")).alias("language"))
               .select("users", "genre", "language", each_and_all(F.array("year")).alias("year")))
    return covered.groupBy("genre", "language", "year").agg(
        F.theta_sketch_estimate(F.theta_union_agg("users", LOG_ENTRIES)).cast("bigint").alias("raters"))
