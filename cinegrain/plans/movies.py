"""Movies: raw metadata lines to one cleaned, merged row per movie id.

Steps, in order:

1. **Verdicts** - each non-header line is split as CSV. Lines with fewer than
   24 fields are ``short``; lines whose 6th field (the id), trimmed, is not
   an integer are ``bad_id``; the rest are accepted. Rejected lines go to a
   quarantine table instead of being lost.
2. **Fields** - each accepted line's fields are decoded: the adult flag,
   collection name, money amounts, genre names (tolerant), companies and
   spoken languages (all or nothing), release date, repaired text, title.
3. **Merge** - per id, scalars take their first non-null value in line order
   (they may come from different lines), list fields take the sorted
   distinct union; ids without a title are dropped.

The feed's CSV fields are 1-based below, as in the header:
adult(1) belongs_to_collection(2) budget(3) genres(4) id(6) overview(10)
production_companies(13) release_date(15) revenue(16) spoken_languages(18)
tagline(20) title(21).
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinegrain.functions.amounts import parse_amount
from cinegrain.functions.csv_fields import field, integer_value, is_integer_text, split_fields
from cinegrain.functions.dates import standardize_date
from cinegrain.functions.flags import loose_flag, strict_flag
from cinegrain.functions.literals import decode_literal, has_bare_value, recover_members
from cinegrain.functions.text import blank_to_null, repair_text, strip_space
from cinegrain.operators.merge import first_value, set_union
from cinegrain.operators.upsert import VERSION, upsert
from cinegrain.sources.feeds import MOVIE_HEADER, MOVIE_LINES, read_lines
from cinegrain.sources.sinks import layer_root, write_parquet, write_parquet_and_json

MOVIE_FIELDS = 24
ADULT, COLLECTION, BUDGET, GENRES, ID = 1, 2, 3, 4, 6
OVERVIEW, COMPANIES, RELEASE_DATE, REVENUE, LANGUAGES, TAGLINE, TITLE = 10, 13, 15, 16, 18, 20, 21

SHORT = "short"
BAD_ID = "bad_id"

_NAMED = T.StructType([T.StructField("name", T.StringType())])
_LANGUAGE = T.StructType([T.StructField("iso_639_1", T.StringType())])

#: The last day the feeds describe. A later release date is not believed, on
#: whatever day a job runs; None stands for today.
FEED_DATE = dt.date(2026, 12, 31)
MERGED_COLUMNS = ["id", "title", "tagline", "overview", "release_date", "belongs_to_collection",
                  "adult", "genres", "spoken_languages", "production_companies"]


# --------------------------------------------------------------------------
# Line verdicts
# --------------------------------------------------------------------------

def movie_line_verdicts(lines: DataFrame) -> DataFrame:
    """line_no, line, the split tokens, the integer id and the rejection
    reason (null for accepted lines) of every non-header line."""
    tokens = split_fields(F.col("line"))
    id_text = field(tokens, ID)
    reason = (F.when(F.size(tokens) < MOVIE_FIELDS, F.lit(SHORT))
              .when(~is_integer_text(id_text), F.lit(BAD_ID)))
    return lines.select("line_no", "line", tokens.alias("tokens"),
                        integer_value(id_text).alias("id"), reason.alias("reason"))


def movie_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_lines(spark, root, MOVIE_LINES, MOVIE_HEADER)


def keep_accepted(verdicts: DataFrame) -> DataFrame:
    """line_no, id and tokens of accepted lines.

    Rows are kept by exploding a one-element array for accepted lines (and
    nothing for rejected ones) rather than with ``where``: a filter on the
    verdict would be pushed below the splitting projection by the optimizer
    and split every line twice.
    """
    row = F.struct("line_no", "id", "tokens")
    kept = verdicts.select(F.explode(F.when(F.col("reason").isNull(), F.array(row))).alias("r"))
    return kept.select("r.line_no", "r.id", "r.tokens")


def accepted_movie_lines(spark: SparkSession, root: str) -> DataFrame:
    return keep_accepted(movie_line_verdicts(movie_lines(spark, root)))


def build_quarantine(verdicts: DataFrame) -> DataFrame:
    return verdicts.where(F.col("reason").isNotNull()).select("line_no", "reason", "line")


def movie_line_quarantine(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every rejected movie line with its reason, written to a quarantine
    table (returned as written)."""
    out = out or os.path.join(layer_root(spark, root), "quarantine", "movie_lines")
    rejected = build_quarantine(movie_line_verdicts(movie_lines(spark, root)))
    return write_parquet(rejected, out)


def build_ingest_report(verdicts: DataFrame) -> DataFrame:
    """One row of line counts by verdict plus repeated-id statistics, in two
    algebraic aggregates (per accepted id, then overall)."""
    accepted = F.col("reason").isNull()
    per_id = verdicts.groupBy(F.when(accepted, F.col("id")).alias("key")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(accepted).alias("n_accepted"),
        F.count_if(F.col("reason") == SHORT).alias("n_short"),
        F.count_if(F.col("reason") == BAD_ID).alias("n_bad"))
    repeated = F.when(F.col("key").isNotNull() & (F.col("n_accepted") > 1), F.col("n_accepted"))
    return per_id.agg(
        F.coalesce(F.sum("n_lines"), F.lit(0)).cast("bigint").alias("raw_lines"),
        F.coalesce(F.sum("n_accepted"), F.lit(0)).cast("bigint").alias("accepted"),
        F.coalesce(F.sum("n_short"), F.lit(0)).cast("bigint").alias("short_lines"),
        F.coalesce(F.sum("n_bad"), F.lit(0)).cast("bigint").alias("bad_id_lines"),
        F.coalesce(F.sum(repeated), F.lit(0)).cast("bigint").alias("repeated_id_rows"),
        F.count("key").alias("distinct_ids"))


def movie_ingest_report(spark: SparkSession, root: str) -> DataFrame:
    return build_ingest_report(movie_line_verdicts(movie_lines(spark, root)))


# --------------------------------------------------------------------------
# Field decoders (one column expression each, over the split tokens)
# --------------------------------------------------------------------------

def collection_name(cell: Column) -> Column:
    """Name of a single collection dict; null for empty, truncated or
    unreadable text or a name that is missing or no string."""
    is_dict = strip_space(cell).startswith("{") & ~has_bare_value(cell, "name")
    return F.when(is_dict, decode_literal(cell, _NAMED)["name"])


def strict_list(cell: Column, member: T.StructType, key: str) -> Column:
    """``key`` of every member of a Python-literal list, in order; null unless
    the whole text is a list whose members all have a non-null ``key``."""
    decoded = decode_literal(cell, T.ArrayType(member))
    complete = F.forall(decoded, lambda m: m.isNotNull() & m[key].isNotNull())
    is_list = strip_space(cell).startswith("[")
    return F.when(is_list & complete, F.transform(decoded, lambda m: m[key]))


def genre_names(cell: Column) -> Column:
    """Repaired names of every readable genre dict in the text (broken pieces
    and missing names skipped)."""
    names = F.transform(recover_members(cell, _NAMED), lambda m: repair_text(m["name"]))
    return F.filter(names, lambda n: n.isNotNull())


def decoded_fields(accepted: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """All decoded fields of each accepted line (one pass over the tokens)."""
    t = F.col("tokens")
    return accepted.select(
        "line_no", "id",
        blank_to_null(field(t, TITLE)).alias("title"),
        repair_text(field(t, TAGLINE)).alias("tagline"),
        repair_text(field(t, OVERVIEW)).alias("overview"),
        standardize_date(field(t, RELEASE_DATE), as_of).alias("release_date"),
        collection_name(field(t, COLLECTION)).alias("belongs_to_collection"),
        loose_flag(field(t, ADULT)).alias("adult"),
        genre_names(field(t, GENRES)).alias("genres"),
        strict_list(field(t, LANGUAGES), _LANGUAGE, "iso_639_1").alias("spoken_languages"),
        strict_list(field(t, COMPANIES), _NAMED, "name").alias("production_companies"))


def movie_adult_flags(spark: SparkSession, root: str) -> DataFrame:
    t = F.col("tokens")
    return accepted_movie_lines(spark, root).select(
        "line_no", "id", loose_flag(field(t, ADULT)).alias("adult"),
        strict_flag(field(t, ADULT)).alias("adult_strict"))


def movie_amounts(spark: SparkSession, root: str) -> DataFrame:
    t = F.col("tokens")
    return accepted_movie_lines(spark, root).select(
        "line_no", "id", parse_amount(field(t, BUDGET)).alias("budget"),
        parse_amount(field(t, REVENUE)).alias("revenue"))


def movie_collections(spark: SparkSession, root: str) -> DataFrame:
    return accepted_movie_lines(spark, root).select(
        "line_no", "id", collection_name(field(F.col("tokens"), COLLECTION)).alias("collection"))


def movie_companies(spark: SparkSession, root: str) -> DataFrame:
    return accepted_movie_lines(spark, root).select(
        "line_no", "id",
        strict_list(field(F.col("tokens"), COMPANIES), _NAMED, "name").alias("companies"))


def movie_languages(spark: SparkSession, root: str) -> DataFrame:
    return accepted_movie_lines(spark, root).select(
        "line_no", "id",
        strict_list(field(F.col("tokens"), LANGUAGES), _LANGUAGE, "iso_639_1").alias("languages"))


def movie_release_dates(spark: SparkSession, root: str, as_of: dt.date | None = FEED_DATE) -> DataFrame:
    return accepted_movie_lines(spark, root).select(
        "line_no", "id",
        standardize_date(field(F.col("tokens"), RELEASE_DATE), as_of).alias("release_date"))


def movie_text_repair(spark: SparkSession, root: str) -> DataFrame:
    t = F.col("tokens")
    return accepted_movie_lines(spark, root).select(
        "line_no", "id", repair_text(field(t, OVERVIEW)).alias("overview"),
        repair_text(field(t, TAGLINE)).alias("tagline"))


def movie_genres(spark: SparkSession, root: str) -> DataFrame:
    """Sorted distinct genre names of each accepted id over all its lines."""
    per_line = accepted_movie_lines(spark, root).select(
        "id", genre_names(field(F.col("tokens"), GENRES)).alias("genres"))
    return set_union(per_line, "id", ["genres"])


# --------------------------------------------------------------------------
# Merge
# --------------------------------------------------------------------------

SCALAR_FIELDS = ["title", "tagline", "overview", "release_date", "belongs_to_collection", "adult"]
LIST_FIELDS = ["genres", "spoken_languages", "production_companies"]


def combine_movie_rows(rows: DataFrame, keys, order: str | Column) -> DataFrame:
    """One row per key: first non-null scalars by ``order``, sorted distinct
    unions of the list fields, titles not yet required.

    One aggregate reads the rows once, and fields that a query doesn't use
    are pruned from it before they are decoded.
    """
    def union(name: str) -> Column:
        return F.array_sort(F.array_compact(F.array_distinct(F.flatten(F.collect_set(name)))))

    return rows.groupBy(*keys).agg(*[first_value(c, order).alias(c) for c in SCALAR_FIELDS],
                                   *[union(c).alias(c) for c in LIST_FIELDS])


def merge_movie_fields(fields: DataFrame) -> DataFrame:
    """One row per id: first non-null scalars in line order, sorted distinct
    unions of the list fields; ids without a title are dropped."""
    merged = combine_movie_rows(fields, ["id"], "line_no")
    return merged.where(F.col("title").isNotNull()).select(*MERGED_COLUMNS)


def merge_movie_batch(fields: DataFrame, target: str) -> DataFrame:
    """Merge decoded fields of a later batch of movie lines into the merge
    table at ``target`` and return the silver movies view of it.

    The table keeps every id, titled or not, so a title arriving later still
    counts. Lines of the batch come after every line already merged, so a
    stored non-null scalar never changes (it is the first in line order);
    the batch only fills stored nulls and adds list elements. The result
    equals merging all lines at once, and merging a batch twice changes
    nothing.
    """
    batch = combine_movie_rows(fields, ["id"], "line_no").select(*MERGED_COLUMNS)
    table = upsert(target, batch, lambda rows: combine_movie_rows(rows, ["id"], VERSION))
    return table.where(F.col("title").isNotNull()).select(*MERGED_COLUMNS)


def merged_movies_frame(spark: SparkSession, root: str, as_of: dt.date | None = FEED_DATE) -> DataFrame:
    return merge_movie_fields(decoded_fields(accepted_movie_lines(spark, root), as_of))


def movie_merged_fields(spark: SparkSession, root: str) -> DataFrame:
    return merged_movies_frame(spark, root)


def silver_movies(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The merged movie table written as Parquet and JSON lines."""
    out = out or os.path.join(layer_root(spark, root), "silver", "movies")
    return write_parquet_and_json(merged_movies_frame(spark, root), out)


def build_profile(table: DataFrame, key: str = "id") -> DataFrame:
    """Null and empty-array counts of every column but ``key``, from one
    aggregate unpivoted into one row per column."""
    columns = [c for c in table.columns if c != key]
    arrays = {f.name for f in table.schema.fields if isinstance(f.dataType, T.ArrayType)}
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in columns:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"n_{c}"))
        empties = F.count_if(F.size(c) == 0) if c in arrays else F.lit(0).cast("bigint")
        aggs.append(empties.alias(f"e_{c}"))
    totals = table.agg(*aggs)
    entries = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"n_{c}").alias("nulls"),
                                 F.col(f"e_{c}").alias("empties")) for c in columns])
    return totals.select(F.inline(entries), "rows")


def silver_movies_profile(spark: SparkSession, root: str) -> DataFrame:
    return build_profile(merged_movies_frame(spark, root))
