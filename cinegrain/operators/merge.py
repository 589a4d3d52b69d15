"""Merge rules for entities spread over several conflicting rows.

All rules are aggregate expressions with a fixed order column, so the
result does not depend on how rows are partitioned, and all of them combine
partially on the map side (no per-key lists are collected):

* ``first_value``  - first non-null value in order (columns may come from
  different rows);
* ``longest_value`` - longest non-null string, the first in order on ties;
* ``set_union`` - sorted distinct union of array elements across rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_value(value: str | Column, order: str | Column) -> Column:
    value = F.col(value) if isinstance(value, str) else value
    order = F.col(order) if isinstance(order, str) else order
    return F.min_by(value, F.when(value.isNotNull(), order))


def longest_value(value: str | Column, order: str | Column) -> Column:
    value = F.col(value) if isinstance(value, str) else value
    order = F.col(order) if isinstance(order, str) else order
    return F.min_by(value, F.when(value.isNotNull(), F.struct(-F.length(value), order)))


def set_union(df: DataFrame, key: str | Sequence[str], arrays: Sequence[str]) -> DataFrame:
    """One row per key with the sorted distinct union of each array column
    over the key's rows (nulls skipped, empty when there is nothing).

    Elements are exploded and de-duplicated by a partial aggregate, so a key
    spread over very many rows never builds a list of all its arrays.
    """
    def tag(name: str):
        return lambda x: F.struct(F.lit(name).alias("kind"), x.alias("value"))

    keys = [key] if isinstance(key, str) else list(key)
    tagged = [F.transform(F.coalesce(F.col(a), F.array().cast(df.schema[a].dataType)), tag(a))
              for a in arrays]
    items = df.select(*keys, F.explode_outer(F.concat(*tagged)).alias("item"))
    return items.groupBy(*keys).agg(*[
        F.array_sort(F.collect_set(F.when(F.col("item.kind") == a, F.col("item.value")))).alias(a)
        for a in arrays
    ])
