"""Keyed upsert into a Parquet table kept as versions.

Every merge adds one folder, ``<number>-full`` or ``<number>-changes``, below
the table's path and never touches an earlier one. A version counts once Spark has marked
it finished, so a merge that is stopped at any point leaves the table as it
was, and running it again gives the same result as one run.

Most versions hold only the changes of their batch, so a small batch costs its
own size. The table is the newest full version with the changes since, merged
when it is read. Once those changes outgrow the full version, or are many, the
next merge writes a new full version. Versions older than the newest full one
are no longer read and may be removed while no job reads them.

Rows of one key are merged either by picking the first in an ordering or by a
``combine`` function; both may use the column ``version`` (larger is newer).
Applying the same batch twice gives the same table as long as the rule absorbs
repeats, as first values, newest values and unions do.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

VERSION = "version"
#: Versions with changes that a read merges at most.
MOST_CHANGES = 50

Rule = Callable[[DataFrame], DataFrame]


def first_by(keys: Sequence[str], *order: Column) -> Rule:
    """A rule that keeps the first row of each key; null keys are equal."""
    def pick(rows: DataFrame) -> DataFrame:
        place = Window.partitionBy(*keys).orderBy(*order)
        return rows.withColumn("_rank", F.row_number().over(place)).where(F.col("_rank") == 1).drop("_rank")
    return pick


def _versions(spark: SparkSession, target: str) -> tuple[int, list[tuple[int, bool, str, int]]]:
    """The number for the next version, and number, fullness, path and bytes
    of the finished versions that make up the table, oldest first."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    folder = hadoop.Path(target)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    last, found = 0, []
    for status in fs.listStatus(folder) if fs.exists(folder) else []:
        path = status.getPath()
        number, kind = path.getName().split("-")
        last = max(last, int(number))
        if fs.exists(hadoop.Path(path, "_SUCCESS")):
            found.append((int(number), kind == "full", path.toString(), fs.getContentSummary(path).getLength()))
    found.sort()
    start = max((i for i, version in enumerate(found) if version[1]), default=0)
    return last + 1, found[start:]


def _rows(spark: SparkSession, versions: list[tuple[int, bool, str, int]]) -> DataFrame:
    parts = [spark.read.parquet(path).withColumn(VERSION, F.lit(number)) for number, _, path, _ in versions]
    return reduce(DataFrame.unionByName, parts)


def read_merged(spark: SparkSession, target: str, rule: Rule) -> DataFrame:
    """The table at ``target``, one row per key."""
    _, versions = _versions(spark, target)
    rows = _rows(spark, versions)
    return (rule(rows) if len(versions) > 1 else rows).drop(VERSION)


def upsert(target: str, updates: DataFrame, rule: Rule) -> DataFrame:
    """Merge ``updates`` into the table at ``target`` and return the table.

    ``updates`` has the table's columns. One job at a time may write a table.
    """
    spark = updates.sparkSession
    number, versions = _versions(spark, target)
    rows = updates.withColumn(VERSION, F.lit(number))
    changed = sum(size for _, full, _, size in versions if not full)
    full = not versions or len(versions) > MOST_CHANGES or changed > versions[0][3]
    if full and versions:
        rows = _rows(spark, versions).unionByName(rows)
    rule(rows).select(*updates.columns).write.parquet(f"{target}/{number:08d}-{'full' if full else 'changes'}")
    return read_merged(spark, target, rule)
