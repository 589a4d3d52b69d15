"""Newest row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], time: str, order: str) -> DataFrame:
    """Keep, per key, the row with the greatest ``time`` (null times rank
    last); on equal times the row with the smallest ``order`` wins.

    Written as ``row_number() == 1`` so Spark plans a partial top-1 before
    the shuffle (``WindowGroupLimit``) and only one row per key and task
    crosses the network.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(time).desc_nulls_last(), F.col(order).asc())
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")
