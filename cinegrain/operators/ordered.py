"""Ordered scans per key that stay balanced when one key is huge.

A plain ``Window.partitionBy(key)`` puts every row of a key into one task, so
a user or movie holding a third of all rows would run in a single task. These
operators instead range-partition on ``(key, *order)``: Spark samples the
data and cuts it into evenly sized, globally sorted slices, so a hot key is
spread over several slices. Each slice is scanned with window functions over
``(slice, key)`` and the few values that must cross a slice boundary (the
last row of each slice) are gathered into a table with one row per slice.
That table is bounded by the slice count, so it is broadcast safely and
joined back to fix the first rows of each slice.

Range boundaries come from sampling, so two reads of the same range
shuffle can disagree on them. The sliced rows are therefore materialised
once with a reliable ``checkpoint()`` (under the cluster's checkpoint
directory) and every later step reads the same slices, including after an
executor is lost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinegrain.session import ensure_checkpoint_dir

SLICE = "_slice"
_FIRST = "_first_in_slice"
_CARRY = "_carry"

# A boundary table holds one row per slice; broadcasting it is safe up to
# this many slices.
MAX_BROADCAST_SLICES = 1_000_000


def _slice_count(df: DataFrame, slices: int | None) -> int:
    if slices is None:
        slices = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if slices > MAX_BROADCAST_SLICES:
        raise ValueError(f"at most {MAX_BROADCAST_SLICES} slices are supported")
    return slices


def range_slices(df: DataFrame, key: str, order: Sequence[str], slices: int | None = None) -> DataFrame:
    """Sort rows into balanced slices by (key, order), tag each row with its
    slice and materialise the result so every consumer sees the same slices."""
    n = _slice_count(df, slices)
    ensure_checkpoint_dir(df.sparkSession)
    ranged = df.repartitionByRange(n, F.col(key), *[F.col(c) for c in order])
    return ranged.withColumn(SLICE, F.spark_partition_id()).checkpoint(eager=True)


def _window(key: str, order: Sequence[str]) -> Window:
    return Window.partitionBy(SLICE, key).orderBy(*[F.col(c) for c in order])


def _previous_slice_tail(sliced: DataFrame, key: str, order: Sequence[str],
                         values: dict[str, Column]) -> DataFrame:
    """For each non-empty slice, the last row (key and ``values``) of the
    nearest earlier non-empty slice."""
    row = F.struct(F.col(key).alias("key"), *[v.alias(n) for n, v in values.items()])
    tails = sliced.groupBy(SLICE).agg(
        F.max_by(row, F.struct(*[F.col(c) for c in [key, *order]])).alias("tail"))
    return tails.select(SLICE, F.lag("tail").over(Window.orderBy(SLICE)).alias(_CARRY))


def previous_in_order(df: DataFrame, key: str, order: Sequence[str], columns: Sequence[str],
                      prefix: str = "prev_", slices: int | None = None,
                      keep_slice: bool = False) -> DataFrame:
    """Add ``prev_<c>`` for each column: its value on the previous row of the
    same key in ``order`` (null on the key's first row). ``keep_slice`` keeps
    the slice tag so a following scan can reuse the same partitioning."""
    sliced = range_slices(df, key, order, slices)
    w = _window(key, order)
    local = sliced.select(
        "*",
        *[F.lag(c).over(w).alias(prefix + c) for c in columns],
        (F.row_number().over(w) == 1).alias(_FIRST),
    )
    carry = _previous_slice_tail(sliced, key, order, {c: F.col(c) for c in columns})
    joined = local.join(F.broadcast(carry), SLICE, "left")
    continues = F.col(_FIRST) & (F.col(f"{_CARRY}.key") == F.col(key))
    fixed = [F.when(continues, F.col(f"{_CARRY}.{c}")).otherwise(F.col(prefix + c)).alias(prefix + c)
             for c in columns]
    keep = list(df.columns) + ([SLICE] if keep_slice else [])
    return joined.select(*keep, *fixed)


def running_totals(df: DataFrame, key: str, order: Sequence[str], value: str,
                   slices: int | None = None) -> DataFrame:
    """Add ``running_count`` and ``running_sum``: the count and sum of
    non-null ``value`` over the key's rows up to and including each row."""
    sliced = range_slices(df, key, order, slices)
    w = _window(key, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = sliced.select("*", F.count(value).over(w).alias("_cnt"), F.sum(value).over(w).alias("_sum"))

    # Totals of each slice's last key inside that slice, accumulated over
    # the consecutive slices the key spans.
    per_key = sliced.groupBy(SLICE, key).agg(F.count(value).alias("cnt"), F.sum(value).alias("total"))
    tails = per_key.groupBy(SLICE).agg(
        F.max_by(F.struct(F.col(key).alias("key"), "cnt", "total"), F.col(key)).alias("t"))
    across = Window.partitionBy("t.key").orderBy(SLICE).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cumulative = tails.select(
        SLICE,
        F.struct(F.col("t.key").alias("key"),
                 F.sum("t.cnt").over(across).alias("cnt"),
                 F.sum("t.total").over(across).alias("total")).alias("cum"))
    carry = cumulative.select(SLICE, F.lag("cum").over(Window.orderBy(SLICE)).alias(_CARRY))

    joined = local.join(F.broadcast(carry), SLICE, "left")
    continues = F.coalesce(F.col(f"{_CARRY}.key") == F.col(key), F.lit(False))
    count = F.col("_cnt") + F.when(continues, F.col(f"{_CARRY}.cnt")).otherwise(F.lit(0))
    total = F.col("_sum") + F.when(continues, F.col(f"{_CARRY}.total")).otherwise(F.lit(0.0))
    return joined.select(*df.columns, count.alias("running_count"), total.alias("running_sum"))


def earlier_sums(df: DataFrame, key: str, order: Sequence[str], values: Sequence[str],
                 slices: int | None = None) -> DataFrame:
    """Add ``before_<v>`` for each value: its sum over the key's earlier rows,
    0 on the first. No two rows of a key may be equal in ``order``."""
    sliced = range_slices(df, key, order, slices)
    earlier = _window(key, order).rowsBetween(Window.unboundedPreceding, -1)
    local = sliced.select("*", *[F.coalesce(F.sum(v).over(earlier), F.lit(0)).alias(f"_before_{v}") for v in values])

    # What the last key of each slice has added up to by the slice's end.
    per_key = sliced.groupBy(SLICE, key).agg(*[F.sum(v).alias(v) for v in values])
    tails = per_key.groupBy(SLICE).agg(F.max_by(F.struct(F.col(key).alias("key"), *values), F.col(key)).alias("t"))
    across = Window.partitionBy("t.key").orderBy(SLICE).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reached = tails.select(SLICE, F.struct("t.key", *[F.sum(f"t.{v}").over(across).alias(v) for v in values]).alias("r"))
    carry = reached.select(SLICE, F.lag("r").over(Window.orderBy(SLICE)).alias(_CARRY))

    joined = local.join(F.broadcast(carry), SLICE, "left")
    continues = F.coalesce(F.col(f"{_CARRY}.key") == F.col(key), F.lit(False))
    return joined.select(*df.columns, *[
        (F.col(f"_before_{v}") + F.when(continues, F.col(f"{_CARRY}.{v}")).otherwise(F.lit(0))).alias(f"before_{v}")
        for v in values])


def sums_within(df: DataFrame, key: str, time: str, values: Sequence[str], width: int,
                slices: int | None = None) -> DataFrame:
    """Per ``key`` and ``time`` (one row each): ``within_<v>``, the sum of
    each value over the key's rows less than or just ``width`` before it.

    The sum is what lies before the row less what lay before the window
    opened. The openings are sorted in among the rows, so both are read off
    one ordered scan and a window may reach over any number of slices."""
    rows = df.select(key, F.col(time).alias("_at"), F.lit(1).alias("_sign"), *values)
    opens = df.select(key, (F.col(time) - width).alias("_at"), F.lit(-1).alias("_sign"),
                      *[(F.col(v) * 0).alias(v) for v in values])
    sums = earlier_sums(rows.unionByName(opens), key, ["_at", "_sign"], values, slices)
    of = F.when(F.col("_sign") > 0, F.col("_at")).otherwise(F.col("_at") + width)
    return sums.groupBy(key, of.alias(time)).agg(
        *[F.sum(F.col("_sign") * F.col(f"before_{v}")).alias(f"within_{v}") for v in values])


def sessionize(df: DataFrame, key: str, time: str, order: Sequence[str], max_gap: int,
               slices: int | None = None) -> DataFrame:
    """Add ``session_start``: the ``time`` value of the first row of the
    session each row belongs to. A key's first row opens a session, and so
    does every row more than ``max_gap`` after the key's previous row."""
    with_prev = previous_in_order(df, key, order, [time], prefix="_prev_", slices=slices,
                                  keep_slice=True)
    gap = F.col(time) - F.col("_prev_" + time)
    sliced = with_prev.withColumn(
        "_start", F.when(F.col("_prev_" + time).isNull() | (gap > max_gap), F.col(time)))

    w = _window(key, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = sliced.withColumn("_local_start", F.last("_start", ignorenulls=True).over(w))

    # The session in force at the end of each slice; a slice without any
    # start is a continuation of its predecessor's last key.
    tails = local.groupBy(SLICE).agg(
        F.max_by(F.struct(F.col(key).alias("key"), F.col("_local_start").alias("start")),
                 F.struct(*[F.col(c) for c in [key, *order]])).alias("t"))
    in_force = Window.orderBy(SLICE).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    effective = tails.select(
        SLICE,
        F.struct(F.col("t.key").alias("key"),
                 F.last("t.start", ignorenulls=True).over(in_force).alias("start")).alias("eff"))
    carry = effective.select(SLICE, F.lag("eff").over(Window.orderBy(SLICE)).alias(_CARRY))

    joined = local.join(F.broadcast(carry), SLICE, "left")
    session_start = F.coalesce(
        F.col("_local_start"),
        F.when(F.col(f"{_CARRY}.key") == F.col(key), F.col(f"{_CARRY}.start")))
    return joined.select(*df.columns, session_start.alias("session_start"))
