"""Stored rating tables from which users can be erased.

Silver ratings and rating history are laid out in folders by a hash of the
user, so an erasure rewrites only the folders that hold one of its users. The
rows that stay are first written to a table of their own beside the stored
one, then put in place of the old folders. An erasure that was stopped is
finished by the next one from that table, which is emptied at the end. No file
with an erased row remains, and a repeated erasure finds nothing to do.

The movie summary holds no users. It is made anew from the silver table.
One job at a time may write these tables.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinegrain.plans.ratings import rating_history, silver_ratings_frame, summarize_by_movie
from cinegrain.sources.sinks import write_parquet

PART = "user_part"
#: Folders that the users of a table are dealt over.
USER_PARTS = 64
USER_TABLES = ("silver_ratings", "rating_history")
SUMMARY = "rating_summary"


def _part(user: Column) -> Column:
    return F.pmod(F.xxhash64(user), F.lit(USER_PARTS)).cast("int")


def _write_parts(rows: DataFrame, path: str) -> None:
    """Replace the folders that ``rows`` belong to and leave all others."""
    (rows.hint("rebalance", PART).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(PART).parquet(path))


def _is_finished(spark: SparkSession, path: str) -> bool:
    mark = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
    return mark.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(mark)


def store_rating_tables(spark: SparkSession, root: str, folder: str) -> None:
    """Build silver ratings, rating history and the movie summary from the
    feed and store them in ``folder``, which must not hold them yet."""
    for name, rows in zip(USER_TABLES, (silver_ratings_frame(spark, root), rating_history(spark, root))):
        _write_parts(rows.withColumn(PART, _part(F.col("userId"))), os.path.join(folder, name))
    _store_summary(spark, folder)


def read_rating_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, name)).drop(PART)


def _store_summary(spark: SparkSession, folder: str) -> DataFrame:
    silver = read_rating_table(spark, folder, "silver_ratings")
    return write_parquet(summarize_by_movie(silver), os.path.join(folder, SUMMARY))


def _put_in_place(spark: SparkSession, path: str, staying: str) -> None:
    """Move the rows written to ``staying`` into the table, then empty it."""
    rows = spark.read.parquet(staying)
    if not rows.isEmpty():
        _write_parts(rows, path)
        spark.createDataFrame([], rows.schema).write.mode("overwrite").parquet(staying)


def erase_from_table(users: DataFrame, path: str) -> None:
    """Erase the rows of ``users`` (``userId``) from the table at ``path``."""
    spark, staying = users.sparkSession, f"{path}_staying"
    if _is_finished(spark, staying):
        _put_in_place(spark, path, staying)
    table = spark.read.parquet(path)
    hit = [r[0] for r in table.select("userId", PART).join(users, "userId", "left_semi").select(PART).distinct().collect()]
    if not hit:
        return
    rows = table.where(F.col(PART).isin(hit)).join(users, "userId", "left_anti").select(*table.columns)
    rows.write.mode("overwrite").parquet(staying)
    left = {r[0] for r in spark.read.parquet(staying).select(PART).distinct().collect()}
    _put_in_place(spark, path, staying)
    # A folder that keeps no row isn't among those replaced.
    nothing = spark.createDataFrame([], table.drop(PART).schema)
    for part in set(hit) - left:
        nothing.write.mode("overwrite").parquet(os.path.join(path, f"{PART}={part}"))


def erase_users(users: DataFrame, folder: str) -> DataFrame:
    """Erase ``users`` (``userId``) from the tables that ``store_rating_tables``
    made in ``folder`` and return the updated movie summary."""
    asked = users.select("userId").where(F.col("userId").isNotNull()).distinct()
    for name in USER_TABLES:
        erase_from_table(asked, os.path.join(folder, name))
    return _store_summary(users.sparkSession, folder)
