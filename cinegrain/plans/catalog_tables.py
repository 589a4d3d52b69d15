"""The catalogue as named tables, and what changed between two versions of it.

``stored_catalog`` saves five tables in buckets of the movie id. Rows of one
movie lie in the same bucket of every table, so joins and totals per movie read
the tables where they lie and move no row, however often they run.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinegrain.plans import credits, keywords, links, movies
from cinegrain.session import shared_dir

#: Table names and the column that each is laid out by.
CATALOG_TABLES = {"catalog_movies": "id", "catalog_cast": "id", "catalog_crew": "id",
                  "catalog_keywords": "id", "catalog_links": "tmdbId"}


def save_bucketed(df: DataFrame, name: str, key: str, folder: str, buckets: int) -> None:
    """Replace table ``name`` by ``df``, one file for each bucket of ``key``."""
    (df.repartition(buckets, key).write.mode("overwrite").option("path", os.path.join(folder, name))
     .bucketBy(buckets, key).sortBy(key).saveAsTable(name))


def store_catalog(spark: SparkSession, root: str, folder: str | None = None, buckets: int | None = None) -> None:
    """Build the five tables from the feeds below ``root`` and save them."""
    folder = folder or shared_dir(spark, "cinegrain-catalog")
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    accepted = credits.accepted_credits(spark, root)
    built = [movies.merged_movies_frame(spark, root), credits.cast_members(accepted), credits.crew_members(accepted),
             keywords.silver_keywords_frame(spark, root), links.silver_links_frame(spark, root)]
    for (name, key), df in zip(CATALOG_TABLES.items(), built):
        save_bucketed(df, name, key, folder, buckets)


def catalog_report(spark: SparkSession) -> DataFrame:
    """Per stored movie: its rows in each of the other tables."""
    report = spark.table("catalog_movies").select("id")
    counts = {"cast_members": "catalog_cast", "crew_members": "catalog_crew",
              "keyword_lists": "catalog_keywords", "links": "catalog_links"}
    for column, name in counts.items():
        key = CATALOG_TABLES[name]
        rows = spark.table(name).groupBy(key).agg(F.count(F.lit(1)).alias(column)).withColumnRenamed(key, "id")
        report = report.join(rows, "id", "left")
    return report.select("id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts])


def stored_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Store the catalogue's tables and report what each movie has."""
    store_catalog(spark, root)
    return catalog_report(spark)


def table_diff(old: DataFrame, new: DataFrame, key: str = "id") -> DataFrame:
    """Rows that differ between two versions of a table with one row per key:
    the key, the ``change`` (added, removed or changed) and the names of the
    changed ``columns``. Null equals null; lists are equal element by element."""
    values = sorted(c for c in old.columns if c != key)
    sides = [df.select(F.col(key).alias(f"{side}_key"), F.struct(*values).alias(side))
             for side, df in (("old", old), ("new", new))]
    both = sides[0].join(sides[1], F.col("old_key") == F.col("new_key"), "full")
    differing = F.array_compact(F.array(*[
        F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in values]))
    change = (F.when(F.col("old_key").isNull(), "added").when(F.col("new_key").isNull(), "removed")
              .when(F.size(differing) > 0, "changed"))
    return both.select(
        F.coalesce("old_key", "new_key").alias(key), change.alias("change"),
        F.when(change == "changed", differing).otherwise(F.array().cast("array<string>")).alias("columns")
    ).where(F.col("change").isNotNull())
