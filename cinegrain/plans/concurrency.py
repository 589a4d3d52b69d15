"""How busy the service was during each rating session.

Two sessions overlap when they share a moment. Pairs are never built:

* A session overlaps all sessions that began by its end, less those that had
  ended before it began. Both numbers come from one running count over the
  moments at which any session begins or ends.
* The most sessions open at once are open at a moment at which one begins.
  These moments are numbered in order, and the greatest count of each run of
  1, 2, 4, ... of them is kept. A session's moments are a few such runs end to
  end, so its peak is the greatest of a few numbers however long it lasts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinegrain.operators.ordered import earlier_sums
from cinegrain.plans.ratings import USER_RATING_SESSIONS_SQL, user_rating_sessions
from cinegrain.session import ensure_checkpoint_dir


def moments(sessions: DataFrame) -> DataFrame:
    """Per moment ``at`` (epoch seconds) at which sessions start or end:
    ``begun`` until then, ``over`` before then, and the moments with a start
    before (``first``) and until then (``last``)."""
    starts = sessions.select(F.col("start").alias("at"), F.lit(1).alias("starts"), F.lit(0).alias("ends"))
    ends = sessions.select(F.col("end").alias("at"), F.lit(0).alias("starts"), F.lit(1).alias("ends"))
    changes = starts.unionByName(ends).groupBy("at").agg(F.sum("starts").alias("starts"), F.sum("ends").alias("ends"))
    changes = changes.select(F.lit(0).alias("all"), "at", "starts", "ends", (F.col("starts") > 0).cast("long").alias("points"))
    sums = earlier_sums(changes, "all", ["at"], ["starts", "ends", "points"])
    return sums.select("at", (F.col("before_starts") + F.col("starts")).alias("begun"), F.col("before_ends").alias("over"),
                       F.col("before_points").alias("first"), (F.col("before_points") + F.col("points")).alias("last"))


def greatest_in_ranges(points: DataFrame, ranges: DataFrame, n: int) -> DataFrame:
    """The greatest ``value`` among points ``low`` to ``high - 1`` for each
    ``range`` of ``ranges``. Points are numbered by ``point`` from 0 to n - 1."""
    levels = F.explode(F.sequence(F.lit(0), F.lit(n.bit_length()))).alias("level")
    runs = points.select(levels, "point", "value").groupBy(
        "level", F.expr("shiftright(point, level)").alias("run")).agg(F.max("value").alias("value"))
    # On each level, a run that no larger run inside the range holds can only
    # be the first or the last one.
    halved = ranges.select("range", levels, "low", "high").select(
        "range", "level", F.expr("shiftright(low + shiftleft(1L, level) - 1, level)").alias("low"),
        F.expr("shiftright(high, level)").alias("high")).where("low < high")
    edges = halved.select("range", "level", F.explode(F.array_compact(F.array(
        F.when(F.col("low") % 2 == 1, F.col("low")), F.when(F.col("high") % 2 == 1, F.col("high") - 1)))).alias("run"))
    return edges.join(runs, ["level", "run"]).groupBy("range").agg(F.max("value").alias("greatest"))


def concurrency_of(sessions: DataFrame) -> DataFrame:
    """``sessions`` (userId, session_start, session_end) with ``overlapping``
    and ``peak``."""
    ensure_checkpoint_dir(sessions.sparkSession)
    rows = sessions.select("userId", "session_start", "session_end", F.unix_seconds("session_start").alias("start"),
                           F.unix_seconds("session_end").alias("end")).checkpoint()
    at = moments(rows).checkpoint()
    begins = at.select(F.col("at").alias("start"), F.col("over"), F.col("first").alias("low"))
    ends = at.select(F.col("at").alias("end"), F.col("begun"), F.col("last").alias("high"))
    placed = rows.join(begins, "start").join(ends, "end")
    points = at.where("last > first").select(F.col("first").alias("point"), (F.col("begun") - F.col("over")).alias("value"))
    spans = placed.select("low", "high").distinct().select(F.struct("low", "high").alias("range"), "low", "high")
    peaks = greatest_in_ranges(points, spans, points.count()).select("range.low", "range.high", F.col("greatest").alias("peak"))
    return placed.join(peaks, ["low", "high"]).select(
        "userId", "session_start", "session_end", (F.col("begun") - F.col("over") - 1).alias("overlapping"), "peak")


def session_concurrency(spark: SparkSession, root: str) -> DataFrame:
    """Each rating session with the other sessions that overlap it and the
    most that were open at one moment of it."""
    return concurrency_of(user_rating_sessions(spark, root))


# Reference SQL (DuckDB, over the raw ratings): joins every session with all
# that overlap it.
SESSION_CONCURRENCY_SQL = f"""
WITH sessions AS ({USER_RATING_SESSIONS_SQL}), met AS (
    SELECT s.userId, s.session_start, count(*) - 1 AS overlapping
    FROM sessions s JOIN sessions o ON o.session_start <= s.session_end AND o.session_end >= s.session_start
    GROUP BY ALL
), open AS (
    SELECT p.at, count(*) AS n
    FROM (SELECT DISTINCT session_start AS at FROM sessions) p
    JOIN sessions o ON o.session_start <= p.at AND o.session_end >= p.at GROUP BY ALL
), peaks AS (
    SELECT s.userId, s.session_start, max(n) AS peak
    FROM sessions s JOIN open ON open.at >= s.session_start AND open.at <= s.session_end GROUP BY ALL
)
SELECT s.userId, s.session_start, s.session_end, overlapping, peak
FROM sessions s JOIN met USING (userId, session_start) JOIN peaks USING (userId, session_start)"""
