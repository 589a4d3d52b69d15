"""Credits: cast and crew members recovered from raw credit lines.

A credit line is ``cast,crew,id``: two Python-literal lists of member dicts
and the movie id. Lines need at least three fields and an integer id. Each
innermost ``{...}`` of a list that reads as a dict is one member, so a cut
or broken member loses only itself. String fields are trimmed and repaired
like movie text.

Members repeat when a movie appears on several lines (the later copy often
has shortened names and missing values). They are merged per
(movie id, credit_id), walking lines in order and members in list order:
text fields take the longest value, the rest the first non-null value.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinegrain.functions.csv_fields import field, integer_value, is_integer_text, split_fields
from cinegrain.functions.literals import recover_members
from cinegrain.functions.text import repair_text
from cinegrain.operators.merge import first_value, longest_value
from cinegrain.sources.feeds import CREDIT_HEADER, CREDIT_LINES, read_lines
from cinegrain.sources.sinks import layer_root, write_parquet_and_json

CAST_MEMBER = T.StructType([
    T.StructField("cast_id", T.LongType()), T.StructField("character", T.StringType()),
    T.StructField("credit_id", T.StringType()), T.StructField("gender", T.IntegerType()),
    T.StructField("id", T.LongType()), T.StructField("name", T.StringType()),
    T.StructField("order", T.IntegerType()), T.StructField("profile_path", T.StringType()),
])
CREW_MEMBER = T.StructType([
    T.StructField("credit_id", T.StringType()), T.StructField("department", T.StringType()),
    T.StructField("gender", T.IntegerType()), T.StructField("id", T.LongType()),
    T.StructField("job", T.StringType()), T.StructField("name", T.StringType()),
    T.StructField("profile_path", T.StringType()),
])

# Merge rules per member kind: (longest-text fields, first-value fields).
CAST_RULES = (["character", "name", "profile_path"], ["cast_id", "gender", "person_id", "order"])
CREW_RULES = (["department", "job", "name", "profile_path"], ["gender", "person_id"])

CAST_COLUMNS = ["id", "credit_id", "cast_id", "character", "name", "profile_path", "gender",
                "person_id", "order"]
CREW_COLUMNS = ["id", "credit_id", "department", "job", "name", "profile_path", "gender",
                "person_id"]


def parse_credit_lines(lines: DataFrame) -> DataFrame:
    """Every non-header credit line: whether it is accepted, its movie id and
    the recovered cast and crew members (text not yet repaired; repair runs
    on the exploded members, where Spark compiles it)."""
    tokens = split_fields(F.col("line"))
    id_text = field(tokens, 3)
    accepted = (F.size(tokens) >= 3) & is_integer_text(id_text)
    return lines.select(
        "line_no", accepted.alias("accepted"), integer_value(id_text).alias("id"),
        recover_members(field(tokens, 1), CAST_MEMBER).alias("cast"),
        recover_members(field(tokens, 2), CREW_MEMBER).alias("crew"))


def credit_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_lines(spark, root, CREDIT_LINES, CREDIT_HEADER)


def keep_accepted(parsed: DataFrame) -> DataFrame:
    """Members of accepted lines; rejected lines keep null member lists.

    Member lists are only ever exploded, so rejected lines (and lines with
    no members) drop out there. A ``where`` on the parsed columns would be
    pushed below the parsing projection by the optimizer and parse every
    line twice.
    """
    return parsed.select(
        "line_no", "id",
        F.when(F.col("accepted"), F.col("cast")).alias("cast"),
        F.when(F.col("accepted"), F.col("crew")).alias("crew"))


def accepted_credits(spark: SparkSession, root: str) -> DataFrame:
    return keep_accepted(parse_credit_lines(credit_lines(spark, root)))


def build_credits_report(parsed: DataFrame) -> DataFrame:
    """One row of parse counts; ``total_repeated_ids`` counts every accepted
    line whose id repeats (null when none does)."""
    accepted = F.col("accepted")
    no_cast, no_crew = F.size("cast") == 0, F.size("crew") == 0
    per_id = parsed.groupBy(F.when(accepted, F.col("id")).alias("key")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(accepted).alias("n_accepted"),
        F.count_if(accepted & no_cast).alias("n_no_cast"),
        F.count_if(accepted & no_crew).alias("n_no_crew"),
        F.count_if(accepted & no_cast & no_crew).alias("n_neither"))
    repeated = F.when(F.col("key").isNotNull() & (F.col("n_accepted") > 1), F.col("n_accepted"))
    return per_id.agg(
        F.coalesce(F.sum("n_lines"), F.lit(0)).cast("bigint").alias("raw_lines"),
        F.coalesce(F.sum("n_accepted"), F.lit(0)).cast("bigint").alias("parsed_rows"),
        F.coalesce(F.sum("n_no_cast"), F.lit(0)).cast("bigint").alias("no_cast"),
        F.coalesce(F.sum("n_no_crew"), F.lit(0)).cast("bigint").alias("no_crew"),
        F.coalesce(F.sum("n_neither"), F.lit(0)).cast("bigint").alias("no_cast_no_crew"),
        F.sum(repeated).cast("bigint").alias("total_repeated_ids"))


def credits_ingest_report(spark: SparkSession, root: str) -> DataFrame:
    return build_credits_report(parse_credit_lines(credit_lines(spark, root)))


def _merge_members(accepted: DataFrame, column: str, rules, columns) -> DataFrame:
    """Merge one member kind per (movie id, credit_id) in (line, position)
    order; a null credit_id is one group of its own.

    Lists are exploded with ``posexplode_outer``: for a plain explode the
    optimizer first filters out empty lists, which parses every line again."""
    longest, first = rules
    exploded = accepted.select(F.col("id").alias("movie"), "line_no",
                               F.posexplode_outer(column).alias("pos", "m")).where(F.col("pos").isNotNull())
    def value(f: T.StructField) -> Column:
        raw = F.col("m")[f.name]
        return repair_text(raw) if isinstance(f.dataType, T.StringType) else raw

    flat = exploded.select(
        "movie", F.struct("line_no", "pos").alias("_order"),
        *[value(f).alias("person_id" if f.name == "id" else f.name)
          for f in exploded.schema["m"].dataType.fields])
    merged = flat.groupBy("movie", "credit_id").agg(
        *[longest_value(c, "_order").alias(c) for c in longest],
        *[first_value(c, "_order").alias(c) for c in first])
    return merged.select(F.col("movie").alias("id"), *columns[1:])


def cast_members(accepted: DataFrame) -> DataFrame:
    return _merge_members(accepted, "cast", CAST_RULES, CAST_COLUMNS)


def crew_members(accepted: DataFrame) -> DataFrame:
    return _merge_members(accepted, "crew", CREW_RULES, CREW_COLUMNS)


def credit_cast_members(spark: SparkSession, root: str) -> DataFrame:
    return cast_members(accepted_credits(spark, root))


def credit_crew_members(spark: SparkSession, root: str) -> DataFrame:
    return crew_members(accepted_credits(spark, root))


def credits_by_department(spark: SparkSession, root: str) -> DataFrame:
    """Crew credits per movie, department and job; nulls are values of their own."""
    crew = credit_crew_members(spark, root)
    return crew.groupBy("id", "department", "job").agg(F.count(F.lit(1)).alias("members"))


def build_silver_credits(accepted: DataFrame) -> DataFrame:
    """One row per movie: merged cast sorted by billing order then credit id,
    merged crew sorted by credit id; a missing side is an empty array."""
    cast_fields = ["order", "credit_id"] + [c for c in CAST_COLUMNS[2:] if c != "order"]
    cast = cast_members(accepted).groupBy("id").agg(
        F.array_sort(F.collect_list(F.struct(*cast_fields))).alias("cast"))
    crew = crew_members(accepted).groupBy("id").agg(
        F.array_sort(F.collect_list(F.struct(*CREW_COLUMNS[1:]))).alias("crew"))
    joined = cast.join(crew, "id", "full")
    empty_cast = F.array().cast(joined.schema["cast"].dataType)
    empty_crew = F.array().cast(joined.schema["crew"].dataType)
    return joined.select("id", F.coalesce("cast", empty_cast).alias("cast"),
                         F.coalesce("crew", empty_crew).alias("crew"))


def silver_credits_frame(spark: SparkSession, root: str) -> DataFrame:
    return build_silver_credits(accepted_credits(spark, root))


def silver_credits(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or os.path.join(layer_root(spark, root), "silver", "credits")
    return write_parquet_and_json(silver_credits_frame(spark, root), out)


def credited_people(accepted: DataFrame) -> DataFrame:
    """(movie id, person_id, name, kind) for every merged member with a person id."""
    cast = cast_members(accepted).select("id", "person_id", "name", F.lit("cast").alias("kind"))
    crew = crew_members(accepted).select("id", "person_id", "name", F.lit("crew").alias("kind"))
    return cast.unionByName(crew).where(F.col("person_id").isNotNull())


def person_filmography(spark: SparkSession, root: str) -> DataFrame:
    """Per person: distinct cast and crew movie ids, member rows and the
    longest name (ties to the smallest)."""
    people = credited_people(accepted_credits(spark, root))
    name_key = F.when(F.col("name").isNotNull(), F.struct(-F.length("name"), F.col("name")))
    return people.groupBy("person_id").agg(
        F.min_by("name", name_key).alias("name"),
        F.array_sort(F.collect_set(F.when(F.col("kind") == "cast", F.col("id")))).alias("cast_movies"),
        F.array_sort(F.collect_set(F.when(F.col("kind") == "crew", F.col("id")))).alias("crew_movies"),
        F.count(F.lit(1)).alias("credits"))
