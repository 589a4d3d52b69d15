"""A training table for rating models that knows nothing of the future.

Every valid version of a rating gets figures from before its own moment only:
what its user had given and its movie had received by then. They come from
ordered scans over balanced slices (``operators.ordered``), so neither a very
active user nor a very popular movie is one task's work.

The movie's mean at the end of the previous month needs no look-back either:
a version adds to its movie in the month it began and takes away in the month
it was replaced, so the ratings in force at a month's end are the sum of all
changes up to it. A rating's own month always has a row to read it from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinegrain.functions.ratings import in_timestamp_range
from cinegrain.operators.ordered import earlier_sums, sums_within
from cinegrain.plans.ratings import RATING_HISTORY_SQL, rating_history
from cinegrain.session import ensure_checkpoint_dir

RECENT_SECONDS = 30 * 24 * 3600


def month_number(epoch: Column) -> Column:
    """Months since year 0 of a UTC moment."""
    moment = F.timestamp_seconds(epoch)
    return F.year(moment) * 12 + F.month(moment)


def means_before_month(history: DataFrame) -> DataFrame:
    """Per movie and month with changes: the mean of the ratings that were in
    force when the month began."""
    began = history.select("movieId", month_number(F.col("valid_from")).alias("month"), F.lit(1).alias("n"), "rating")
    ended = history.where(in_timestamp_range(F.col("valid_to"))).select(
        "movieId", month_number(F.col("valid_to")).alias("month"), F.lit(-1).alias("n"), (-F.col("rating")).alias("rating"))
    changes = began.unionByName(ended).groupBy("movieId", "month").agg(F.sum("n").alias("n"), F.sum("rating").alias("total"))
    earlier = Window.partitionBy("movieId").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    held = F.sum("n").over(earlier)
    return changes.select("movieId", "month", F.when(held > 0, F.sum("total").over(earlier) / held).alias("month_mean"))


def features_of(history: DataFrame, recent: int = RECENT_SECONDS) -> DataFrame:
    """The rows of a rating history with what was known just before each."""
    def at_each_moment(key: str) -> DataFrame:
        return history.groupBy(key, "valid_from").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total"))

    def mean(total: str, n: str) -> Column:
        return F.when(F.col(n) > 0, F.col(total) / F.col(n))

    users = earlier_sums(at_each_moment("userId"), "userId", ["valid_from"], ["n", "total"]).select(
        "userId", "valid_from", F.col("before_n").alias("user_ratings"), mean("before_total", "before_n").alias("user_mean"))
    movies = sums_within(at_each_moment("movieId"), "movieId", "valid_from", ["n", "total"], recent).select(
        "movieId", "valid_from", F.col("within_n").alias("movie_ratings_30d"),
        mean("within_total", "within_n").alias("movie_mean_30d"))
    # Each join moves all rows. The one that adds least comes first, while they are narrow.
    rows = history.select("userId", "movieId", "valid_from", "rating", month_number(F.col("valid_from")).alias("month"))
    rows = rows.join(means_before_month(history), ["movieId", "month"]).drop("month")
    return (rows.join(users, ["userId", "valid_from"]).join(movies, ["movieId", "valid_from"])
            .select("userId", "movieId", "valid_from", "rating", "user_ratings", "user_mean",
                    "movie_ratings_30d", "movie_mean_30d", "month_mean"))


def rating_training_features(spark: SparkSession, root: str) -> DataFrame:
    """Each version of a rating with figures of its user and movie from just before it."""
    ensure_checkpoint_dir(spark)
    return features_of(rating_history(spark, root).checkpoint())


# Reference SQL (DuckDB, over the raw ratings).
RATING_TRAINING_FEATURES_SQL = f"""
WITH history AS ({RATING_HISTORY_SQL}), dated AS (
    SELECT *, CAST(epoch(date_trunc('month', make_timestamp(valid_from * 1000000))) AS BIGINT) - 1 AS month_end
    FROM history
), ends AS (
    SELECT DISTINCT movieId, month_end FROM dated
), months AS (
    SELECT e.movieId, e.month_end, avg(h.rating) AS month_mean
    FROM ends e JOIN history h ON h.movieId = e.movieId AND h.valid_from <= e.month_end
                              AND (h.valid_to IS NULL OR h.valid_to > e.month_end)
    GROUP BY ALL
)
SELECT d.userId, d.movieId, d.valid_from, d.rating,
       count(*) OVER by_user AS user_ratings, avg(d.rating) OVER by_user AS user_mean,
       count(*) OVER recent AS movie_ratings_30d, avg(d.rating) OVER recent AS movie_mean_30d, m.month_mean
FROM dated d LEFT JOIN months m ON m.movieId = d.movieId AND m.month_end = d.month_end
WINDOW by_user AS (PARTITION BY d.userId ORDER BY d.valid_from RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       recent AS (PARTITION BY d.movieId ORDER BY d.valid_from RANGE BETWEEN 2592000 PRECEDING AND 1 PRECEDING)"""
