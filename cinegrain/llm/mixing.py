"""Mix sources to target weights by capped water-filling.

The mix has a total size, shared among the sources by weight. No source gives
more than ``max_epochs`` times its own size: what a capped source can't take
is shared again among the others, by weight, until no target is above its
cap. A target of 1.4 times a source's size takes every document once and a
seeded 40 percent of them twice.

That choice is a seeded draw for each document. A few long documents could
carry a draw far off the target, so shards of about a thousand documents of
one source are drawn with several seeds, and each keeps the seed whose words
come nearest to its share. The sums behind this are combined before any
shuffle, and texts are never shuffled at all. Reruns agree.

Null sources form one source. Empty documents have size 0 and change
nothing. Repeated rows are drawn alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinegrain.llm.tables import cut, small, table

SHARD_DOCUMENTS = 1024
DRAWS = 32
WEIGHTS = (5, 2, 1)
SHARE_OF_CORPUS = 1.5
MAX_EPOCHS = 2.0


def word_count(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("bigint")


def with_targets(sources: DataFrame, total: float, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """``sources`` (``source_size``, ``weight``) with the ``target`` of each.

    The table holds one row per source and is aggregated once per round of
    sharing; a round fixes at least one source at its cap.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    level = 0.0
    while True:
        full = cap <= F.col("weight") * F.lit(level)
        left = sources.agg(F.sum(F.when(full, cap).otherwise(0.0)).alias("fixed"),
                           F.sum(F.when(full, 0.0).otherwise(F.col("weight"))).alias("weight")).first()
        if not left["weight"]:
            return sources.withColumn("target", cap)
        share = max(0.0, total - left["fixed"]) / left["weight"]
        if share <= level * (1 + 1e-12):
            return sources.withColumn("target", F.least(cap, F.col("weight") * F.lit(share)))
        level = share


def _drawn(draw: Column | int, document: Column, part: Column) -> Column:
    """True for a seeded choice of ``part`` of all documents."""
    return F.pmod(F.xxhash64(F.lit(draw) if isinstance(draw, int) else draw, document),
                  F.lit(1_000_000)) < part * 1_000_000


def with_copies(docs: DataFrame, sources: DataFrame, size: str, source: str, key: str,
                seed: int = 0) -> DataFrame:
    """``docs`` with ``source_size``, ``target`` and ``copies``, the number of
    times that the mix takes the document.

    ``sources`` holds ``_source``, ``source_id``, ``documents``,
    ``source_size`` and ``target`` for each source.
    """
    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = small(sources.select(
        "_source", "source_id", "source_size", "target", F.floor(epochs).cast("int").alias("_whole"),
        (epochs - F.floor(epochs)).alias("_part"), F.ceil(F.col("documents") / SHARD_DOCUMENTS).alias("_shards")))
    own = [c for c in docs.columns if c not in ("source_size", "target", "copies")]
    planned = (docs.select(*own).join(plan, F.col(source).eqNullSafe(F.col("_source")))
               .withColumn("_document", F.xxhash64(F.lit(seed), key, size))
               .withColumn("_shard", F.pmod(F.xxhash64("_document"), F.col("_shards"))))
    words = [F.sum(F.when(_drawn(i, F.col("_document"), F.col("_part")), F.col(size)).otherwise(0))
             for i in range(DRAWS)]
    wanted = F.sum(F.col(size) * F.col("_part"))
    misses = F.array(*[F.struct(F.abs(w - wanted).alias("miss"), F.lit(i).alias("draw"))
                       for i, w in enumerate(words)])
    draws = small(cut(planned.groupBy("source_id", "_shard").agg(F.array_min(misses)["draw"].alias("_draw"))))
    again = _drawn(F.col("_draw"), F.col("_document"), F.col("_part")).cast("int")
    return planned.join(draws, ["source_id", "_shard"]).select(
        *own, "source_size", "target", (F.col("_whole") + again).alias("copies"))


def weighted_sources(docs: DataFrame, size: str, source: str) -> DataFrame:
    """One row per source with its number, documents, size, weight and target.

    Weights go round ``WEIGHTS`` in the order of the sources' names, null
    last. The table has a row for each source only, so one task can rank it.
    """
    sources = docs.groupBy(F.col(source).alias("_source")).agg(
        F.count(F.lit(1)).alias("documents"), F.sum(size).alias("source_size"))
    rank = F.row_number().over(Window.orderBy(F.col("_source").asc_nulls_last())) - 1
    weights = F.array(*[F.lit(float(w)) for w in WEIGHTS])
    sources = cut(sources.withColumn("source_id", rank)
                  .withColumn("weight", F.get(weights, F.col("source_id") % len(WEIGHTS))))
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    return with_targets(sources, SHARE_OF_CORPUS * total)


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its size in words, its source's size and target, and the
    words that the mix takes from it, repeats counted."""
    docs = cut(table(spark, root, "documents").select(
        "doc_id", "source", word_count(F.col("text")).alias("size")))
    mixed = with_copies(docs, weighted_sources(docs, "size", "source"), "size", "source", "doc_id")
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("size") * F.col("copies")).alias("taken"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents of the mix, each as often as it is taken."""
    sized = docs.withColumn("_size", word_count(F.col("text")))
    sized = sized.select(F.struct(*docs.columns).alias("_row"), "_size", "source", "doc_id")
    mixed = with_copies(sized, weighted_sources(sized, "_size", "source"), "_size", "source", "doc_id")
    copies = mixed.select("_row", F.explode(F.array_repeat(F.lit(0), F.col("copies"))))
    return copies.select("_row.*")
