"""Ratings: the silver ratings table and the analytics built on it.

Silver ratings keep, for every (userId, movieId), the newest rating row
(ties go to the earliest arrival) and only then validate it, so a bad newest
rating hides an older good one. Everything else in this module reads the
silver table (or, where stated, the raw feed).

Scale notes: one movie can hold a large share of all ratings and user
activity is heavily skewed. Aggregates here are algebraic (count, sum, avg,
stddev, min/max, sketches) and combine on the map side; per-key ordered
scans use the balanced range slices of ``operators.ordered`` instead of one
window partition per key.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinegrain.functions.ratings import epoch_to_timestamp, in_timestamp_range, is_valid_rating
from cinegrain.operators.latest import latest_per_key
from cinegrain.operators.upsert import VERSION, first_by, read_merged, upsert
from cinegrain.operators.ordered import previous_in_order, running_totals, sessionize
from cinegrain.operators.products import best_cosines
from cinegrain.session import ensure_checkpoint_dir
from cinegrain.sources.feeds import read_links, read_ratings
from cinegrain.sources.sinks import layer_root, write_json, write_parquet

SILVER_COLUMNS = ["userId", "movieId", "rating", "timestamp", "rating_time"]
SESSION_GAP_SECONDS = 1800


# --------------------------------------------------------------------------
# Silver ratings
# --------------------------------------------------------------------------

RATING_KEYS = ["userId", "movieId"]
RAW_COLUMNS = ["userId", "movieId", "rating", "timestamp", "src_pos"]


def latest_rating(rows: DataFrame) -> DataFrame:
    """Merge rule of the latest-row table: the newest timestamp of each
    (userId, movieId) wins (null last); on equal timestamps the row that was
    merged first, then the earliest arrival."""
    order = [F.col("timestamp").desc_nulls_last(), F.col(VERSION).asc(), F.col("src_pos").asc()]
    return first_by(RATING_KEYS, *order)(rows)


def keyed_ratings(ratings: DataFrame) -> DataFrame:
    return ratings.where(F.col("userId").isNotNull() & F.col("movieId").isNotNull())


def is_valid_row() -> Column:
    return (is_valid_rating(F.col("rating"))
            & F.coalesce(in_timestamp_range(F.col("timestamp")), F.lit(False)))


def valid_silver_rows(latest: DataFrame) -> DataFrame:
    """Silver rows from the latest raw row per key: invalid latest rows are
    dropped (they hide older valid rows) and ``rating_time`` is added."""
    return latest.where(is_valid_row()).select(
        "userId", "movieId", "rating", "timestamp",
        epoch_to_timestamp(F.col("timestamp")).alias("rating_time"))


def build_silver_ratings(ratings: DataFrame) -> DataFrame:
    """Latest row per (userId, movieId), then validated, with ``rating_time``.

    ``ratings`` needs userId, movieId, rating, timestamp and ``src_pos`` (the
    arrival order used to break timestamp ties).
    """
    latest = latest_per_key(keyed_ratings(ratings), RATING_KEYS, "timestamp", "src_pos")
    return valid_silver_rows(latest)


def merge_ratings(batch: DataFrame, target: str) -> DataFrame:
    """Upsert raw rating rows into the latest-row table at ``target`` and
    return the silver view of the merged table.

    The table keeps the latest raw row of every (userId, movieId), invalid
    ones included: an invalid newer row must keep hiding older valid rows
    when later batches arrive, so it cannot simply be deleted. ``batch``
    needs the raw columns plus ``src_pos``. Merging a batch twice leaves the
    table unchanged.
    """
    rows = keyed_ratings(batch).select(*RAW_COLUMNS)
    return valid_silver_rows(upsert(target, rows, latest_rating))


def read_merged_ratings(spark: SparkSession, target: str) -> DataFrame:
    """The silver view of a table kept by ``merge_ratings``."""
    return valid_silver_rows(read_merged(spark, target, latest_rating))


def item_cosine_neighbours(spark: SparkSession, root: str, top: int = 5, min_common: int = 5) -> DataFrame:
    """For each movie, the ``top`` movies most similar by cosine over the
    users' silver ratings (a missing rating counts as 0), among movies
    sharing at least ``min_common`` raters; ties go to the smaller movieId.

    Co-rated pairs are far more than ratings, so they are added up tile by tile
    (``operators.products``) and never written. A movie whose ratings are all 0
    has no direction, so it has no similarities.
    """
    ensure_checkpoint_dir(spark)
    silver = silver_ratings_frame(spark, root).select("userId", "movieId", "rating").checkpoint()
    # A movie with fewer raters can't share enough of them with any other.
    known = silver.groupBy("movieId").agg(F.count(F.lit(1)).alias("raters"), F.max("rating").alias("most")).where(
        (F.col("raters") >= min_common) & (F.col("most") > 0))
    rated = silver.join(known, "movieId", "left_semi").select(
        F.col("userId").alias("user"), F.col("movieId").alias("item"), "rating")
    return best_cosines(rated, top, min_common).withColumnRenamed("item", "movieId")


def silver_ratings_frame(spark: SparkSession, root: str) -> DataFrame:
    """Silver ratings computed from the raw feed (not written)."""
    return build_silver_ratings(read_ratings(spark, root))


def silver_ratings(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build silver ratings, write them as Parquet with a JSON-lines copy and
    return the written table."""
    out = out or os.path.join(layer_root(spark, root), "silver", "ratings")
    written = write_parquet(silver_ratings_frame(spark, root), os.path.join(out, "parquet"))
    write_json(written, os.path.join(out, "json"))
    return written


def rating_history(spark: SparkSession, root: str) -> DataFrame:
    """Every valid version of a user's rating of a movie with the period it
    was in force: from its timestamp up to that of the next version (null for
    the last). An invalid version isn't returned but ends the one before it;
    of rows with equal timestamps the earliest arrival counts."""
    dated = keyed_ratings(read_ratings(spark, root)).where(F.col("timestamp").isNotNull())
    versions = dated.groupBy(*RATING_KEYS, "timestamp").agg(F.min_by("rating", "src_pos").alias("rating"))
    following = F.lead("timestamp").over(Window.partitionBy(*RATING_KEYS).orderBy("timestamp"))
    return (versions.withColumn("valid_to", following)
            .where(is_valid_rating(F.col("rating")) & in_timestamp_range(F.col("timestamp")))
            .select(*RATING_KEYS, "rating", F.col("timestamp").alias("valid_from"), "valid_to"))


# --------------------------------------------------------------------------
# Summaries over silver ratings
# --------------------------------------------------------------------------

def summarize_by_movie(silver: DataFrame) -> DataFrame:
    """Mean rating and rating count per movie."""
    return silver.groupBy("movieId").agg(
        F.avg("rating").alias("avg_rating"), F.count("rating").alias("rating_count"))


def rating_summary(spark: SparkSession, root: str) -> DataFrame:
    return summarize_by_movie(silver_ratings_frame(spark, root))


def movie_rating_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Number of silver ratings at each star value per movie."""
    silver = silver_ratings_frame(spark, root)
    return silver.groupBy("movieId", "rating").agg(F.count(F.lit(1)).alias("count"))


def rating_star_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Whole-star buckets (floor of the rating) as columns stars_0..stars_5.

    The buckets are fixed, so the pivot is a single conditional aggregate
    with no extra pass to discover pivot values.
    """
    silver = silver_ratings_frame(spark, root)
    bucket = F.floor("rating")
    return silver.groupBy("movieId").agg(
        *[F.count_if(bucket == k).alias(f"stars_{k}") for k in range(6)],
        F.count(F.lit(1)).alias("total"))


def user_rating_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per user: number of ratings and movies, mean and sample deviation,
    first and last rating time. Silver holds one row per user and movie, so
    the movie count equals the rating count without a distinct aggregate."""
    silver = silver_ratings_frame(spark, root)
    return silver.groupBy("userId").agg(
        F.count(F.lit(1)).alias("ratings"),
        F.count("movieId").alias("movies"),
        F.avg("rating").alias("avg_rating"),
        F.stddev_samp("rating").alias("stddev_rating"),
        F.min("rating_time").alias("first_time"),
        F.max("rating_time").alias("last_time"))


def monthly_rating_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Counts and means by UTC year and month, with year subtotals (month
    null) and a grand total (both null)."""
    silver = silver_ratings_frame(spark, root)
    dated = silver.select(
        F.year("rating_time").alias("year"), F.month("rating_time").alias("month"), "rating")
    return dated.rollup("year", "month").agg(
        F.count(F.lit(1)).alias("ratings"), F.avg("rating").alias("avg_rating"))


def top_movies_per_year(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    """The most-rated movies of each UTC year; rank = 1 + movies with more
    ratings, kept up to ``top`` so ties can add rows."""
    silver = silver_ratings_frame(spark, root)
    per_year = silver.groupBy(F.year("rating_time").alias("year"), "movieId").agg(
        F.count(F.lit(1)).alias("ratings"), F.avg("rating").alias("avg_rating"))
    w = Window.partitionBy("year").orderBy(F.col("ratings").desc())
    ranked = per_year.withColumn("rank", F.rank().over(w))
    return ranked.where(F.col("rank") <= top).select(
        "year", "movieId", "ratings", "avg_rating", F.col("rank").cast("int").alias("rank"))


def user_mean_centered_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Each rating minus the user's mean, and that divided by the user's
    population standard deviation (null when it is 0).

    The per-user statistics are a partial aggregate; joining them back is a
    shuffle join on userId whose hot users adaptive execution splits.
    """
    silver = silver_ratings_frame(spark, root)
    stats = silver.groupBy("userId").agg(
        F.avg("rating").alias("_mean"), F.stddev_pop("rating").alias("_std"))
    joined = silver.join(stats, "userId")
    centered = F.col("rating") - F.col("_mean")
    return joined.select(
        "userId", "movieId", centered.alias("centered"),
        F.when(F.col("_std") != 0, centered / F.col("_std")).alias("zscore"))


def user_rating_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Seconds since the same user's previous rating (ordered by timestamp,
    then movieId) and that rating's movie."""
    silver = silver_ratings_frame(spark, root).select("userId", "movieId", "timestamp")
    with_prev = previous_in_order(silver, "userId", ["timestamp", "movieId"], ["timestamp", "movieId"])
    return with_prev.select(
        "userId", "movieId", "timestamp", "prev_movieId",
        (F.col("timestamp") - F.col("prev_timestamp")).alias("gap_seconds"))


def user_rating_sessions(spark: SparkSession, root: str,
                         max_gap: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessions of each user's ratings: a new session starts at the first
    rating and after every gap longer than ``max_gap`` seconds."""
    return sessions_of(silver_ratings_frame(spark, root), max_gap)


def sessions_of(silver: DataFrame, max_gap: int = SESSION_GAP_SECONDS) -> DataFrame:
    silver = silver.select("userId", "movieId", "timestamp", "rating", "rating_time")
    tagged = sessionize(silver, "userId", "timestamp", ["timestamp", "movieId"], max_gap)
    return tagged.groupBy("userId", "session_start").agg(
        F.min("rating_time").alias("session_start_time"),
        F.max("rating_time").alias("session_end"),
        F.count(F.lit(1)).alias("ratings"),
        F.avg("rating").alias("avg_rating"),
    ).select("userId", F.col("session_start_time").alias("session_start"), "session_end",
             "ratings", "avg_rating")


def movie_rating_running_mean(spark: SparkSession, root: str) -> DataFrame:
    """Each rating with its movie's running count and mean up to and
    including it (ordered by timestamp, then userId)."""
    silver = silver_ratings_frame(spark, root).select("userId", "movieId", "timestamp", "rating",
                                                      "rating_time")
    totals = running_totals(silver, "movieId", ["timestamp", "userId"], "rating")
    return totals.select(
        "userId", "movieId", "rating_time", "running_count",
        (F.col("running_sum") / F.col("running_count")).alias("running_mean"))


def approx_rating_median(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate lower median per movie from a quantile sketch (rank error
    about 1/accuracy of the count), with the exact count."""
    silver = silver_ratings_frame(spark, root)
    return silver.groupBy("movieId").agg(
        F.percentile_approx("rating", 0.5, accuracy).alias("median_rating"),
        F.count(F.lit(1)).alias("ratings"))


def approx_distinct_raters(spark: SparkSession, root: str, log_entries: int = 13) -> DataFrame:
    """Distinct raters per movie over the raw feed, from one sketch per movie:
    exact up to its ``2**log_entries`` entries, within about 1% beyond."""
    ratings = read_ratings(spark, root, with_position=False).where(
        F.col("userId").isNotNull() & F.col("movieId").isNotNull())
    return ratings.groupBy("movieId").agg(
        F.theta_sketch_estimate(F.theta_sketch_agg("userId", log_entries)).cast("bigint").alias("raters"))


# --------------------------------------------------------------------------
# Queries over the raw feed
# --------------------------------------------------------------------------

def rating_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Mean of usable ratings and number of rows per movie over the raw feed,
    best mean first (no validation, no de-duplication, no row limit)."""
    ratings = read_ratings(spark, root, with_position=False).where(F.col("movieId").isNotNull())
    usable = F.when(~F.isnan("rating"), F.col("rating"))
    board = ratings.groupBy("movieId").agg(
        F.avg(usable).alias("avg_rating"), F.count(F.lit(1)).alias("num_ratings"))
    return board.orderBy(F.col("avg_rating").desc_nulls_last(), F.col("movieId").asc())


def high_ratings(spark: SparkSession, root: str, threshold: float = 4.0) -> DataFrame:
    """Raw rating rows with a rating of at least ``threshold`` (NaN excluded)."""
    ratings = read_ratings(spark, root, with_position=False)
    return ratings.where((F.col("rating") >= threshold) & ~F.isnan("rating"))


def orphan_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Silver ratings whose movieId has no link row."""
    links = read_links(spark, root).select("movieId")
    return silver_ratings_frame(spark, root).join(links, "movieId", "left_anti").select(*SILVER_COLUMNS)


# --------------------------------------------------------------------------
# Reference SQL (DuckDB, over the raw tables registered as views), used to
# check the jobs above on sample data.
# --------------------------------------------------------------------------

SILVER_RATINGS_CTE = """
WITH arrived AS (
    SELECT userId, movieId, rating, "timestamp", row_number() OVER () AS pos FROM ratings
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY userId, movieId
                                 ORDER BY "timestamp" DESC NULLS LAST, pos) AS rn
    FROM arrived WHERE userId IS NOT NULL AND movieId IS NOT NULL
), silver AS (
    SELECT userId, movieId, rating, "timestamp",
           make_timestamp(CAST("timestamp" AS BIGINT) * 1000000) AS rating_time
    FROM ranked
    WHERE rn = 1 AND rating IS NOT NULL AND NOT isnan(rating)
      AND rating BETWEEN 0 AND 5 AND rating * 2 = floor(rating * 2)
      AND "timestamp" BETWEEN -62135596800 AND 253402300799
)
"""

SILVER_RATINGS_SQL = SILVER_RATINGS_CTE + "SELECT * FROM silver"

RATING_HISTORY_SQL = """
WITH arrived AS (
    SELECT *, row_number() OVER () AS pos FROM ratings
), versions AS (
    SELECT userId, movieId, "timestamp", arg_min(struct_pack(r := rating), pos).r AS rating
    FROM arrived WHERE userId IS NOT NULL AND movieId IS NOT NULL AND "timestamp" IS NOT NULL
    GROUP BY userId, movieId, "timestamp"
), periods AS (
    SELECT userId, movieId, rating, "timestamp" AS valid_from,
           lead("timestamp") OVER (PARTITION BY userId, movieId ORDER BY "timestamp") AS valid_to
    FROM versions
)
SELECT * FROM periods
WHERE NOT isnan(rating) AND rating BETWEEN 0 AND 5 AND rating * 2 = floor(rating * 2)
  AND valid_from BETWEEN -62135596800 AND 253402300799"""

RATING_SUMMARY_SQL = SILVER_RATINGS_CTE + """
SELECT movieId, avg(rating) AS avg_rating, count(rating) AS rating_count
FROM silver GROUP BY movieId"""

MOVIE_RATING_HISTOGRAM_SQL = SILVER_RATINGS_CTE + """
SELECT movieId, rating, count(*) AS "count" FROM silver GROUP BY movieId, rating"""

RATING_STAR_PIVOT_SQL = SILVER_RATINGS_CTE + """
SELECT movieId,
       count(*) FILTER (WHERE floor(rating) = 0) AS stars_0,
       count(*) FILTER (WHERE floor(rating) = 1) AS stars_1,
       count(*) FILTER (WHERE floor(rating) = 2) AS stars_2,
       count(*) FILTER (WHERE floor(rating) = 3) AS stars_3,
       count(*) FILTER (WHERE floor(rating) = 4) AS stars_4,
       count(*) FILTER (WHERE floor(rating) = 5) AS stars_5,
       count(*) AS total
FROM silver GROUP BY movieId"""

USER_RATING_PROFILE_SQL = SILVER_RATINGS_CTE + """
SELECT userId, count(*) AS ratings, count(DISTINCT movieId) AS movies,
       avg(rating) AS avg_rating, stddev_samp(rating) AS stddev_rating,
       min(rating_time) AS first_time, max(rating_time) AS last_time
FROM silver GROUP BY userId"""

MONTHLY_RATING_ROLLUP_SQL = SILVER_RATINGS_CTE + """
SELECT CAST(year(rating_time) AS INTEGER) AS "year", CAST(month(rating_time) AS INTEGER) AS "month",
       count(*) AS ratings, avg(rating) AS avg_rating
FROM silver GROUP BY ROLLUP (year(rating_time), month(rating_time))"""

TOP_MOVIES_PER_YEAR_SQL = SILVER_RATINGS_CTE + """
, per_year AS (
    SELECT CAST(year(rating_time) AS INTEGER) AS "year", movieId,
           count(*) AS ratings, avg(rating) AS avg_rating
    FROM silver GROUP BY 1, 2
), ranked_years AS (
    SELECT *, CAST(rank() OVER (PARTITION BY "year" ORDER BY ratings DESC) AS INTEGER) AS "rank"
    FROM per_year
)
SELECT * FROM ranked_years WHERE "rank" <= 10"""

USER_MEAN_CENTERED_RATINGS_SQL = SILVER_RATINGS_CTE + """
, stats AS (
    SELECT userId, avg(rating) AS mean, stddev_pop(rating) AS sd FROM silver GROUP BY userId
)
SELECT s.userId, s.movieId, s.rating - t.mean AS centered,
       CASE WHEN t.sd <> 0 THEN (s.rating - t.mean) / t.sd END AS zscore
FROM silver s JOIN stats t USING (userId)"""

USER_RATING_GAPS_SQL = SILVER_RATINGS_CTE + """
SELECT userId, movieId, "timestamp",
       lag(movieId) OVER w AS prev_movieId,
       "timestamp" - lag("timestamp") OVER w AS gap_seconds
FROM silver
WINDOW w AS (PARTITION BY userId ORDER BY "timestamp", movieId)"""

USER_RATING_SESSIONS_SQL = SILVER_RATINGS_CTE + """
, flagged AS (
    SELECT *, CASE WHEN lag("timestamp") OVER w IS NULL
                     OR "timestamp" - lag("timestamp") OVER w > 1800 THEN 1 ELSE 0 END AS opens
    FROM silver WINDOW w AS (PARTITION BY userId ORDER BY "timestamp", movieId)
), numbered AS (
    SELECT *, sum(opens) OVER (PARTITION BY userId ORDER BY "timestamp", movieId
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
    FROM flagged
)
SELECT userId, min(rating_time) AS session_start, max(rating_time) AS session_end,
       count(*) AS ratings, avg(rating) AS avg_rating
FROM numbered GROUP BY userId, session_no"""

MOVIE_RATING_RUNNING_MEAN_SQL = SILVER_RATINGS_CTE + """
SELECT userId, movieId, rating_time,
       count(*) OVER w AS running_count, avg(rating) OVER w AS running_mean
FROM silver
WINDOW w AS (PARTITION BY movieId ORDER BY "timestamp", userId
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

RATING_LEADERBOARD_SQL = """
SELECT movieId, avg(CASE WHEN NOT isnan(rating) THEN rating END) AS avg_rating,
       count(*) AS num_ratings
FROM ratings WHERE movieId IS NOT NULL
GROUP BY movieId ORDER BY avg_rating DESC NULLS LAST, movieId"""

HIGH_RATINGS_SQL = """
SELECT userId, movieId, rating, "timestamp" FROM ratings
WHERE rating >= 4.0 AND NOT isnan(rating)"""

ORPHAN_RATINGS_SQL = SILVER_RATINGS_CTE + """
SELECT * FROM silver s
WHERE NOT EXISTS (SELECT 1 FROM movie_links l WHERE l.movieId = s.movieId)"""

ITEM_COSINE_NEIGHBOURS_SQL = SILVER_RATINGS_CTE + """
, norms AS (
    SELECT movieId, sqrt(sum(rating * rating)) AS norm FROM silver GROUP BY movieId
), dots AS (
    SELECT x.movieId AS a, y.movieId AS b, sum(x.rating * y.rating) AS dot, count(*) AS common_users
    FROM silver x JOIN silver y ON x.userId = y.userId AND x.movieId < y.movieId
    GROUP BY 1, 2 HAVING count(*) >= 5
), scored AS (
    SELECT a, b, dot / (na.norm * nb.norm) AS similarity, common_users
    FROM dots JOIN norms na ON na.movieId = a JOIN norms nb ON nb.movieId = b
    WHERE na.norm > 0 AND nb.norm > 0
), both_ways AS (
    SELECT a AS movieId, b AS neighbour, similarity, common_users FROM scored
    UNION ALL
    SELECT b AS movieId, a AS neighbour, similarity, common_users FROM scored
)
SELECT movieId, neighbour, similarity, common_users FROM (
    SELECT *, row_number() OVER (PARTITION BY movieId ORDER BY similarity DESC, neighbour) AS rn
    FROM both_ways) WHERE rn <= 5"""
