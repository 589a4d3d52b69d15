"""People graph jobs over the merged cast and crew.

* ``costar_pairs`` - pairs of people sharing the cast of two or more movies;
* ``collaboration_components`` - groups of people connected by working on
  the same movie (cast or crew);
* ``person_pagerank`` - PageRank on the co-credit graph weighted by the
  number of shared movies.

Co-star pairs are produced per movie through ``operators.pairs`` (a movie with
a huge credit list is split into blocks that spread over many tasks) and
counted with a partial aggregate; the other two never build pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinegrain.operators.graph import connected_components, shared_group_pagerank
from cinegrain.operators.pairs import pairs_in_groups
from cinegrain.plans.credits import accepted_credits, cast_members, credited_people
from cinegrain.session import ensure_checkpoint_dir


def costar_pairs(spark: SparkSession, root: str, min_movies: int = 2) -> DataFrame:
    """``person_a < person_b`` and ``movies``, the number of distinct movies
    with both in the cast."""
    cast = cast_members(accepted_credits(spark, root)).where(F.col("person_id").isNotNull())
    ensure_checkpoint_dir(spark)
    # Written once, since the steps below would each parse the credit lines again.
    members = cast.select(F.col("id").alias("movie"), "person_id").distinct().checkpoint()
    # Most people have one credit and can't share more with anyone.
    busy = members.groupBy("person_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_movies)
    pairs = pairs_in_groups(members.join(busy, "person_id", "left_semi"), "movie", "person_id")
    return (pairs.groupBy(F.col("a").alias("person_a"), F.col("b").alias("person_b"))
            .agg(F.count(F.lit(1)).alias("movies")).where(F.col("movies") >= min_movies))


def collaboration_components(spark: SparkSession, root: str) -> DataFrame:
    people = credited_people(accepted_credits(spark, root))
    ensure_checkpoint_dir(spark)
    # Written once, since every use of the memberships would parse the credit lines again.
    members = people.select("person_id", "id").distinct().checkpoint()
    return connected_components(members, "person_id", "id")


def person_pagerank(spark: SparkSession, root: str, damping: float = 0.85,
                    tolerance: float = 1e-10) -> DataFrame:
    people = credited_people(accepted_credits(spark, root)).select("person_id", "id")
    return shared_group_pagerank(people, "person_id", "id", damping, tolerance)
