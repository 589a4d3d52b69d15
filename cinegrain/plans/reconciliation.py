"""Account for every raw row of the five feeds.

Each row gets one outcome, the first that fits in the order of ``OUTCOMES``,
so the counts of a feed add up to its rows and a loss can be traced to its
cause. All counts come from aggregates that combine before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinegrain.functions.csv_fields import field
from cinegrain.functions.text import blank_to_null
from cinegrain.operators.latest import latest_per_key
from cinegrain.plans import credits, keywords, movies, ratings
from cinegrain.sources.feeds import (CREDIT_HEADER, CREDIT_LINES, KEYWORD_HEADER, KEYWORD_LINES, MOVIE_HEADER,
                                     MOVIE_LINES, MOVIE_LINKS, RATINGS, read_feed, read_lines, read_ratings)

HEADER, KEPT = "header", "kept"
OUTCOMES = {
    MOVIE_LINES: [HEADER, movies.SHORT, movies.BAD_ID, "no_title", KEPT],
    CREDIT_LINES: [HEADER, "rejected", "empty", KEPT],
    KEYWORD_LINES: [HEADER, "bad_id", "no_keywords", "repeated", KEPT],
    MOVIE_LINKS: [KEPT],
    RATINGS: ["no_key", "superseded", "invalid", KEPT],
}


def _count(rows: DataFrame, outcome: Column) -> DataFrame:
    return rows.groupBy(outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("rows"))


def movie_line_outcomes(lines: DataFrame) -> DataFrame:
    """Outcomes of non-header movie lines. A movie is lost when none of its
    lines has a title."""
    verdicts = movies.movie_line_verdicts(lines).select(
        "reason", F.when(F.col("reason").isNull(), F.col("id")).alias("id"),
        blank_to_null(field(F.col("tokens"), movies.TITLE)).alias("title"))
    per_id = verdicts.groupBy("reason", "id").agg(F.count(F.lit(1)).alias("n"), F.count("title").alias("titles"))
    outcome = F.coalesce("reason", F.when(F.col("titles") == 0, "no_title").otherwise(KEPT))
    return per_id.groupBy(outcome.alias("outcome")).agg(F.sum("n").alias("rows"))


def credit_line_outcomes(lines: DataFrame) -> DataFrame:
    members = F.size("cast") + F.size("crew")
    return _count(credits.parse_credit_lines(lines),
                  F.when(~F.col("accepted"), "rejected").when(members == 0, "empty").otherwise(KEPT))


def keyword_line_outcomes(lines: DataFrame) -> DataFrame:
    """Outcomes of non-header keyword lines. Of lines with the same id and
    list, one is kept and the others are repeats."""
    reason = (F.when(F.col("id").isNull(), "bad_id")
              .when(F.coalesce(F.size("parsed"), F.lit(0)) <= 0, "no_keywords"))
    parsed = keywords.parse_keyword_lines(lines).select(reason.alias("reason"), "id", "parsed")
    kept = F.col("reason").isNull()
    groups = parsed.groupBy("reason", F.when(kept, F.col("id")).alias("id"),
                            F.when(kept, F.col("parsed")).alias("parsed")).agg(F.count(F.lit(1)).alias("n"))
    return groups.groupBy("reason").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("groups")).select(
        F.inline(F.when(kept, F.array(
            F.struct(F.lit(KEPT).alias("outcome"), F.col("groups").alias("rows")),
            F.struct(F.lit("repeated").alias("outcome"), (F.col("n") - F.col("groups")).alias("rows"))))
            .otherwise(F.array(F.struct(F.col("reason").alias("outcome"), F.col("n").alias("rows"))))))


def rating_outcomes(rows: DataFrame) -> DataFrame:
    """Outcomes of rating rows, to be added up: the newest row of each user
    and movie is picked, and kept if it is valid."""
    def counted(source: DataFrame, **parts: str) -> DataFrame:
        totals = source.agg(F.count(F.lit(1)).alias("n"), F.count_if("good").alias("good"))
        return totals.select(F.inline(F.array(*[
            F.struct(F.lit(name).alias("outcome"), F.expr(part).alias("rows")) for name, part in parts.items()])))

    has_key = F.col("userId").isNotNull() & F.col("movieId").isNotNull()
    picked = latest_per_key(ratings.keyed_ratings(rows), ratings.RATING_KEYS, "timestamp", "src_pos")
    return counted(rows.select(has_key.alias("good")), no_key="n - good", superseded="good").unionByName(
        counted(picked.select(ratings.is_valid_row().alias("good")), superseded="-n", invalid="n - good", kept="good"))


def feed_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Rows of each feed by outcome, those without rows included."""
    line_feeds = [(MOVIE_LINES, MOVIE_HEADER, movie_line_outcomes), (CREDIT_LINES, CREDIT_HEADER, credit_line_outcomes),
                  (KEYWORD_LINES, KEYWORD_HEADER, keyword_line_outcomes)]
    found = [(MOVIE_LINKS, _count(read_feed(spark, root, MOVIE_LINKS), F.lit(KEPT))),
             (RATINGS, rating_outcomes(read_ratings(spark, root)))]
    for feed, header, outcomes in line_feeds:
        found.append((feed, outcomes(read_lines(spark, root, feed, header))))
        found.append((feed, _count(read_feed(spark, root, feed).where(F.col("line") == header), F.lit(HEADER))))
    expected = [F.struct(F.lit(feed).alias("feed"), F.lit(outcome).alias("outcome"), F.lit(0).cast("bigint").alias("rows"))
                for feed, outcomes in OUTCOMES.items() for outcome in outcomes]
    counts = spark.range(1).select(F.inline(F.array(*expected)))
    for feed, rows in found:
        counts = counts.unionByName(rows.select(F.lit(feed).alias("feed"), "outcome", "rows"))
    return counts.groupBy("feed", "outcome").agg(F.sum("rows").alias("rows"))
