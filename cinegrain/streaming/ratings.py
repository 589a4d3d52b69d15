"""Structured Streaming jobs over the ratings feed.

The feed folder (or single Parquet file) is read as a file stream; new part
files are picked up as they land. Every job keeps its progress in a
checkpoint folder under the shared checkpoint directory, so a stopped job
resumes from the last committed micro-batch, and every sink is idempotent
for a replayed batch:

* ``rating_stream_latest``  - silver ratings maintained by merging each
  micro-batch into a latest-row table (a stop never loses rows; replaying a
  batch changes nothing);
* ``rating_stream_daily_counts`` - per movie and UTC day counts as a
  stateful aggregate in update mode, upserted into a result table;
* ``rating_stream_watermarked_counts`` - hourly counts per movie with a
  watermark; windows are emitted once, when they close, to a Parquet sink;
* ``rating_stream_dedupe`` - each distinct rating event forwarded once to a
  Parquet sink.

The functions run the stream with ``availableNow`` (process what is there,
then stop) and return the maintained table; ``start_*`` variants return the
running query for a long-lived deployment. Stateful jobs fix their number of
state partitions on the first run from ``spark.sql.shuffle.partitions``, so
set it for the target scale before the first start.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cinegrain.functions.ratings import epoch_to_timestamp, in_timestamp_range
from cinegrain.operators.upsert import VERSION, first_by, read_merged, upsert
from cinegrain.plans.ratings import RATING_KEYS, merge_ratings, read_merged_ratings
from cinegrain.sources.feeds import RATINGS, feed_path, source_position
from cinegrain.session import shared_dir

RATING_SCHEMA = T.StructType([
    T.StructField("userId", T.LongType()),
    T.StructField("movieId", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("timestamp", T.LongType()),
])

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def read_rating_stream(spark: SparkSession, source: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """The ratings at ``source`` as a stream, with the position of each row."""
    return read_feed_stream(spark, source, RATING_SCHEMA, max_files_per_trigger)


def read_feed_stream(spark: SparkSession, source: str, schema: T.StructType,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed at ``source`` (a folder of Parquet files, or one file) as a
    stream with ``src_pos``, the arrival position of each row."""
    # Files count however old they are; by default a file a week older than
    # the newest one seen would be skipped.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(spark, source):
        # A file stream watches a folder; a single file is watched through
        # its folder with a name filter.
        reader = reader.option("pathGlobFilter", os.path.basename(source))
        source = os.path.dirname(source)
    stream = reader.parquet(source)
    return stream.select(*schema.names, source_position().alias("src_pos"))


def stream_folder(spark: SparkSession, source: str, job: str) -> str:
    """Checkpoint and output folder of ``job`` over ``source``: fixed per
    source location, so reruns over a growing feed resume instead of
    starting over."""
    tag = hashlib.sha1(os.path.abspath(source).encode()).hexdigest()[:12]
    return shared_dir(spark, "cinegrain-streams", tag, job)


def _use_rocksdb_state(spark: SparkSession) -> None:
    # State of a large stream lives on local disk (RocksDB) rather than in
    # executor memory; only set when the session has not chosen a provider.
    if not spark.conf.get("spark.sql.streaming.stateStore.providerClass", None):
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


def run_available(query: StreamingQuery) -> None:
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream {query.name} failed: {error}")


# --------------------------------------------------------------------------
# Latest rating per user and movie (silver ratings, continuously)
# --------------------------------------------------------------------------

def start_rating_stream_latest(spark: SparkSession, source: str, folder: str,
                               available_now: bool = True,
                               max_files_per_trigger: int | None = None) -> StreamingQuery:
    table = os.path.join(folder, "latest")

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        merge_ratings(batch, table)

    writer = (read_rating_stream(spark, source, max_files_per_trigger).writeStream
              .queryName("rating_stream_latest")
              .foreachBatch(merge_batch)
              .option("checkpointLocation", os.path.join(folder, "checkpoint")))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def rating_stream_latest(spark: SparkSession, root: str, folder: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Silver ratings maintained from the ratings feed read as a stream."""
    source = feed_path(root, RATINGS)
    folder = folder or stream_folder(spark, source, "latest")
    run_available(start_rating_stream_latest(
        spark, source, folder, max_files_per_trigger=max_files_per_trigger))
    return read_merged_ratings(spark, os.path.join(folder, "latest"))


# --------------------------------------------------------------------------
# Ratings per movie and UTC day (update mode, late rows welcome)
# --------------------------------------------------------------------------

def _dated(stream: DataFrame) -> DataFrame:
    return stream.where(
        F.col("movieId").isNotNull()
        & F.coalesce(in_timestamp_range(F.col("timestamp")), F.lit(False)))


def newest_count(rows: DataFrame) -> DataFrame:
    """Merge rule of the daily counts: update mode emits the full new count of
    every changed key, so the newest one replaces the others."""
    return first_by(["movieId", "day"], F.col(VERSION).desc())(rows)


def start_rating_stream_daily_counts(spark: SparkSession, source: str, folder: str,
                                     available_now: bool = True,
                                     max_files_per_trigger: int | None = None) -> StreamingQuery:
    _use_rocksdb_state(spark)
    table = os.path.join(folder, "counts")
    counts = (_dated(read_rating_stream(spark, source, max_files_per_trigger))
              .select("movieId", F.to_date(epoch_to_timestamp(F.col("timestamp"))).alias("day"))
              .groupBy("movieId", "day").agg(F.count(F.lit(1)).alias("ratings")))

    def replace_counts(batch: DataFrame, batch_id: int) -> None:
        upsert(table, batch, newest_count)

    writer = (counts.writeStream.queryName("rating_stream_daily_counts")
              .outputMode("update").foreachBatch(replace_counts)
              .option("checkpointLocation", os.path.join(folder, "checkpoint")))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def rating_stream_daily_counts(spark: SparkSession, root: str, folder: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Ratings per movie per UTC day, maintained from the stream."""
    source = feed_path(root, RATINGS)
    folder = folder or stream_folder(spark, source, "daily_counts")
    run_available(start_rating_stream_daily_counts(
        spark, source, folder, max_files_per_trigger=max_files_per_trigger))
    return read_merged(spark, os.path.join(folder, "counts"), newest_count).select("movieId", "day", "ratings")


# --------------------------------------------------------------------------
# Hourly counts with a watermark (append mode, closed windows only)
# --------------------------------------------------------------------------

def start_rating_stream_watermarked_counts(spark: SparkSession, source: str, folder: str,
                                           delay: str = "2 hours", window: str = "1 hour",
                                           ahead: str = "1 day",
                                           available_now: bool = True,
                                           max_files_per_trigger: int | None = None) -> StreamingQuery:
    _use_rocksdb_state(spark)
    events = (_dated(read_rating_stream(spark, source, max_files_per_trigger))
              .select("movieId", epoch_to_timestamp(F.col("timestamp")).alias("event_time")))
    # A time far in the future would move the watermark past all later rows.
    events = events.where(F.col("event_time") <= F.current_timestamp() + F.expr(f"interval {ahead}"))
    counts = (events.withWatermark("event_time", delay)
              .groupBy(F.window("event_time", window).alias("w"), "movieId")
              .agg(F.count(F.lit(1)).alias("ratings"))
              .select("movieId", F.col("w.start").alias("window_start"),
                      F.col("w.end").alias("window_end"), "ratings"))
    writer = (counts.writeStream.queryName("rating_stream_watermarked_counts")
              .outputMode("append").format("parquet")
              .option("path", os.path.join(folder, "counts"))
              .option("checkpointLocation", os.path.join(folder, "checkpoint")))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def rating_stream_watermarked_counts(spark: SparkSession, root: str, folder: str | None = None,
                                     delay: str = "2 hours",
                                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Hourly ratings per movie; a row later than ``delay`` behind the
    newest event seen is dropped, and a window is written once, after the
    watermark passes its end (windows still open stay in the state). Rows
    dated more than a day after they are read are ignored."""
    source = feed_path(root, RATINGS)
    folder = folder or stream_folder(spark, source, "watermarked_counts")
    run_available(start_rating_stream_watermarked_counts(
        spark, source, folder, delay=delay, max_files_per_trigger=max_files_per_trigger))
    return spark.read.parquet(os.path.join(folder, "counts"))


# --------------------------------------------------------------------------
# Distinct rating events
# --------------------------------------------------------------------------

def canonical_double(value: F.Column) -> F.Column:
    """One bit pattern per value: every NaN becomes the same NaN and -0.0
    becomes 0.0, so equal values de-duplicate as equal."""
    return (F.when(F.isnan(value), F.lit(float("nan")))
            .when(value == 0.0, F.lit(0.0))
            .otherwise(value))


def start_rating_stream_dedupe(spark: SparkSession, source: str, folder: str,
                               available_now: bool = True,
                               max_files_per_trigger: int | None = None) -> StreamingQuery:
    _use_rocksdb_state(spark)
    events = read_rating_stream(spark, source, max_files_per_trigger).select(
        "userId", "movieId", canonical_double(F.col("rating")).alias("rating"), "timestamp")
    writer = (events.dropDuplicates(["userId", "movieId", "rating", "timestamp"]).writeStream
              .queryName("rating_stream_dedupe")
              .outputMode("append").format("parquet")
              .option("path", os.path.join(folder, "events"))
              .option("checkpointLocation", os.path.join(folder, "checkpoint")))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def rating_stream_dedupe(spark: SparkSession, root: str, folder: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Every distinct (userId, movieId, rating, timestamp) event, once."""
    source = feed_path(root, RATINGS)
    folder = folder or stream_folder(spark, source, "dedupe")
    run_available(start_rating_stream_dedupe(
        spark, source, folder, max_files_per_trigger=max_files_per_trigger))
    return spark.read.parquet(os.path.join(folder, "events"))


__all__ = [
    "RATING_KEYS", "read_rating_stream", "rating_stream_latest", "rating_stream_daily_counts",
    "rating_stream_watermarked_counts", "rating_stream_dedupe",
]
