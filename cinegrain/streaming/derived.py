"""Tables that follow from the current ratings, kept current by streams.

A rating can arrive late, replace an older one or take it out, and so change a
session or a mean in the middle of the past. Each micro-batch is therefore
merged into a table of the latest ratings first. Then whatever it touches (the
sessions of its users, the figures of its movies) is worked out anew from that
table and replaces the old rows. The result depends only on the rows that have
arrived, not on how they were cut into batches; a batch that is replayed after a
stop changes nothing.

* ``rating_stream_sessions`` keeps each user's rating sessions.
* ``stream_movie_ratings`` keeps the rating figures of each catalogue movie
  from two streams, ratings and links, in one query. A batch holds whatever has
  arrived on either, and links are kept for good, so one may come
  any time after its ratings.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cinegrain.operators.upsert import VERSION, first_by, read_merged, upsert
from cinegrain.plans.enrichment import rating_totals, totals_per_movie
from cinegrain.plans.ratings import RAW_COLUMNS, merge_ratings, sessions_of
from cinegrain.session import ensure_checkpoint_dir
from cinegrain.sources.feeds import MOVIE_LINKS, RATINGS, feed_path
from cinegrain.streaming.ratings import read_feed_stream, read_rating_stream, run_available, stream_folder

LINK_SCHEMA = T.StructType([
    T.StructField("movieId", T.LongType()),
    T.StructField("imdbId", T.StringType()),
    T.StructField("tmdbId", T.LongType()),
])


# --------------------------------------------------------------------------
# Sessions
# --------------------------------------------------------------------------

def newest_of_user(rows: DataFrame) -> DataFrame:
    """Merge rule of the sessions: the newest version of a user's sessions
    replaces all earlier ones."""
    newest = rows.groupBy("userId").agg(F.max(VERSION).alias(VERSION))
    return rows.join(newest, ["userId", VERSION])


def merge_sessions(batch: DataFrame, folder: str) -> None:
    """Merge raw rating rows and replace the sessions of their users."""
    silver = merge_ratings(batch, os.path.join(folder, "latest"))
    users = batch.where("userId IS NOT NULL").select("userId").distinct()
    sessions = sessions_of(silver.join(users, "userId", "left_semi"))
    # A row without a session stands for each user, who may have none left.
    touched = users.select("userId", *[F.lit(None).cast(f.dataType).alias(f.name) for f in sessions.schema.fields[1:]])
    upsert(os.path.join(folder, "sessions"), sessions.unionByName(touched), newest_of_user)


def start_rating_stream_sessions(spark: SparkSession, source: str, folder: str, available_now: bool = True,
                                 max_files_per_trigger: int | None = None) -> StreamingQuery:
    ensure_checkpoint_dir(spark)
    writer = (read_rating_stream(spark, source, max_files_per_trigger).writeStream
              .queryName("rating_stream_sessions")
              .foreachBatch(lambda batch, _: merge_sessions(batch, folder))
              .option("checkpointLocation", os.path.join(folder, "checkpoint")))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def rating_stream_sessions(spark: SparkSession, root: str, folder: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Each user's rating sessions, maintained from the stream of ratings."""
    source = feed_path(root, RATINGS)
    folder = folder or stream_folder(spark, source, "sessions")
    run_available(start_rating_stream_sessions(spark, source, folder, max_files_per_trigger=max_files_per_trigger))
    return read_merged(spark, os.path.join(folder, "sessions"), newest_of_user).where("session_start IS NOT NULL").select(
        "userId", "session_start", "session_end", "ratings", "avg_rating")


# --------------------------------------------------------------------------
# Figures per catalogue movie
# --------------------------------------------------------------------------

def newest_figures(rows: DataFrame) -> DataFrame:
    return first_by(["id"], F.col(VERSION).desc())(rows)


def any_link(rows: DataFrame) -> DataFrame:
    return rows.dropDuplicates(["movieId", "tmdbId"])


def merge_movie_figures(batch: DataFrame, folder: str) -> None:
    """Merge rows of both feeds and replace the figures of the movies that
    they touch."""
    silver = merge_ratings(batch.where("NOT is_link"), os.path.join(folder, "latest"))
    new_links = batch.where("is_link AND movieId IS NOT NULL AND tmdbId IS NOT NULL").select("movieId", "tmdbId")
    links = upsert(os.path.join(folder, "links"), new_links, any_link).select("movieId", "tmdbId")

    rated = batch.where("NOT is_link").select("movieId").distinct()
    ids = links.join(rated, "movieId", "left_semi").select("tmdbId").union(new_links.select("tmdbId")).distinct()
    touched = links.join(ids, "tmdbId", "left_semi")
    totals = totals_per_movie(touched, rating_totals(silver.join(touched, "movieId", "left_semi")))
    figures = ids.select(F.col("tmdbId").alias("id")).join(totals, "id", "left").select(
        "id", (F.col("sum_rating") / F.col("n_ratings")).alias("avg_rating"),
        F.coalesce("n_ratings", F.lit(0)).cast("bigint").alias("rating_count"))
    upsert(os.path.join(folder, "figures"), figures, newest_figures)


def start_stream_movie_ratings(spark: SparkSession, ratings: str, links: str, folder: str, available_now: bool = True,
                               max_files_per_trigger: int | None = None) -> StreamingQuery:
    rated = read_rating_stream(spark, ratings, max_files_per_trigger).select(
        *RAW_COLUMNS, F.lit(None).cast("long").alias("tmdbId"), F.lit(False).alias("is_link"))
    linked = read_feed_stream(spark, links, LINK_SCHEMA, max_files_per_trigger).select(
        F.lit(None).cast("long").alias("userId"), "movieId", F.lit(None).cast("double").alias("rating"),
        F.lit(None).cast("long").alias("timestamp"), "src_pos", "tmdbId", F.lit(True).alias("is_link"))
    writer = (rated.unionByName(linked).writeStream.queryName("stream_movie_ratings")
              .foreachBatch(lambda batch, _: merge_movie_figures(batch, folder))
              .option("checkpointLocation", os.path.join(folder, "checkpoint")))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def stream_movie_ratings(spark: SparkSession, root: str, folder: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Mean and number of ratings per linked catalogue id, maintained from the
    streams of ratings and links."""
    source = feed_path(root, RATINGS)
    folder = folder or stream_folder(spark, source, "movie_figures")
    run_available(start_stream_movie_ratings(spark, source, feed_path(root, MOVIE_LINKS), folder,
                                             max_files_per_trigger=max_files_per_trigger))
    return read_merged(spark, os.path.join(folder, "figures"), newest_figures).where("rating_count > 0").select(
        "id", "avg_rating", "rating_count")
