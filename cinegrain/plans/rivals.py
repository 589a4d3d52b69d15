"""Movies that met each other at the box office.

Two movies are rivals when they share a genre and were released within two
weeks. Dates are laid on a grid of cells one day wider than that. A movie
belongs to its own cell and the next, so two rivals always share a cell, and
they are paired in the later one's own cell and in the first genre they share,
hence once. Crowded cells are paired in blocks (``operators.pairs``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinegrain.operators.pairs import pairs_in_groups
from cinegrain.plans.enrichment import rating_totals, totals_per_movie
from cinegrain.plans.movies import merged_movies_frame
from cinegrain.plans.ratings import silver_ratings_frame
from cinegrain.session import ensure_checkpoint_dir
from cinegrain.sources.feeds import read_links

RIVAL_DAYS = 14


def rival_pairs(movies: DataFrame, days: int = RIVAL_DAYS) -> DataFrame:
    """``a < b`` with ``popularity_a`` and ``popularity_b`` for each pair of
    rivals among ``movies`` (id, release_date, genres, popularity)."""
    day = F.unix_date("release_date")
    placed = movies.select("id", "genres", "popularity", day.alias("day"), F.floor(day / (days + 1)).alias("cell"))
    members = placed.select("*", F.explode("genres").alias("genre")).select(
        "*", F.explode(F.array(F.col("cell"), F.col("cell") + 1)).alias("in_cell")).select(
        F.struct("genre", "in_cell").alias("place"), "id", "genres", "popularity", "day", "cell")
    pairs = pairs_in_groups(members, "place", "id", carry=["genres", "popularity", "day", "cell"])
    return pairs.where(
        (F.abs(F.col("day_a") - F.col("day_b")) <= days)
        & (F.col("place.in_cell") == F.greatest("cell_a", "cell_b"))
        & (F.col("place.genre") == F.array_min(F.array_intersect("genres_a", "genres_b")))
    ).select("a", "b", "popularity_a", "popularity_b")


def rivalry(movies: DataFrame, days: int = RIVAL_DAYS) -> DataFrame:
    """Per movie: its ``rivals``, the most popular of them (``top_rival``)
    and its own ``place`` among them."""
    pairs = rival_pairs(movies, days)
    sides = F.array(
        F.struct(F.col("a").alias("id"), F.col("b").alias("rival"), F.col("popularity_a").alias("own"), F.col("popularity_b").alias("other")),
        F.struct(F.col("b").alias("id"), F.col("a").alias("rival"), F.col("popularity_b").alias("own"), F.col("popularity_a").alias("other")))
    met = pairs.select(F.inline(sides)).groupBy("id").agg(
        F.count(F.lit(1)).alias("rivals"),
        F.min_by("rival", F.struct(-F.col("other"), "rival")).alias("top_rival"),
        F.count_if(F.col("other") > F.col("own")).alias("ahead"))
    return movies.select("id").join(met, "id", "left").select(
        "id", F.coalesce("rivals", F.lit(0)).cast("bigint").alias("rivals"), "top_rival",
        (F.coalesce("ahead", F.lit(0)) + 1).cast("bigint").alias("place"))


def released_movies(spark: SparkSession, root: str) -> DataFrame:
    """Merged movies with a date and a genre, and how many ratings reach them."""
    movies = merged_movies_frame(spark, root).where(F.col("release_date").isNotNull() & (F.size("genres") > 0))
    totals = totals_per_movie(read_links(spark, root), rating_totals(silver_ratings_frame(spark, root)))
    return movies.join(totals, "id", "left").select(
        "id", "release_date", "genres", F.coalesce("n_ratings", F.lit(0)).cast("bigint").alias("popularity"))


def release_rivals(spark: SparkSession, root: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return rivalry(released_movies(spark, root).checkpoint())
