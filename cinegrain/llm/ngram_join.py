"""Jaccard join of documents on word shingles with adaptive multi-match prefixes.

Documents are linked when their shingle sets are similar enough, and each
document gets the component that its links lead to. The join is exact.

With similarity ``t``, two linked sets share at least ``need = ceil(t * n)``
shingles of either set. Ordered alike, they then share at least ``k`` of
their first ``n - need + k`` shingles, for any ``k``. So:

1. Every document offers a short prefix in hash order and must share a few of
   its shingles with other documents. Most documents drop out here.
2. The rest count their whole sets against each other. Those without ``need``
   shared shingles drop out, as documents that merely quote a passage do. The
   others order their shared shingles from rare to frequent.
3. The counts tell how many candidates a document's shortest prefix (``k`` = 1)
   would meet. The more there are, the longer a prefix it gets, and the more
   shared prefix shingles it asks of a partner.
4. Documents meet in groups, one for each hub: the first document, in a random
   order, of each shingle's list in the shortest prefixes. A group is compared
   in blocks. Two documents that share as many prefix shingles as the less
   demanding one asks for are verified on their whole sets. A block returns
   one row per linked document, not its pairs.

Copies (equal sets) are represented by one document from step 2 on. A
document without words is linked with nothing. A null id counts as an id of
its own text, and never becomes a component's id while there is another.
Repeated rows are copies of each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinegrain.llm.shingles import shingle_set
from cinegrain.llm.tables import cut, small, table
from cinegrain.operators.graph import connected_components

SIMILAR_PERCENT = 75
#: Share of its shingles, in percent, that a document must find shared in the
#: short prefix; the prefix is longer by as much.
FIRST_MATCHES_PERCENT = 8
#: Share of the shingles that a partner must have in common, in percent, by which
#: a prefix is lengthened each time its estimated candidates double.
MATCHES_PERCENT = 2
#: Documents of a group that are compared with each other at once.
BLOCK_DOCUMENTS = 1024
#: Shingles that the documents of a block hold together, on average.
BLOCK_ENTRIES = 2_000_000
#: Shingles of a block that are compared at once.
BLOCK_SHINGLES = 4096
#: Rows sent from Python at once.
ROWS = 200_000


def _part(n, percent: int):
    """``ceil(n * percent / 100)``, for numbers and columns."""
    if isinstance(n, Column):
        return F.floor((n * percent + 99) / 100).cast("int")
    return (n * percent + 99) // 100


def _texts(batch: pa.RecordBatch) -> Iterator[bytes]:
    return (t or b"" for t in batch.column("text").cast(pa.binary()).to_pylist())


def _digest(shingles: np.ndarray) -> int:
    import xxhash

    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - 2**63


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [(len(s), _digest(s)) for s in map(shingle_set, _texts(batch))]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("row_id"), batch.column("text_hash"),
             pa.array([n for n, _ in sets], pa.int64()), pa.array([d for _, d in sets], pa.int64())],
            names=["doc_id", "row_id", "text_hash", "n_shingles", "set_hash"])


def _rows(found: Iterator[tuple[int, np.ndarray]], name: str) -> Iterator[pa.RecordBatch]:
    """A row for each owner and shingle."""
    owners, parts, held = [], [], 0
    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.array(owners, dtype=np.int64), [len(p) for p in parts])),
             pa.array(np.concatenate(parts).view(np.int64))], names=[name, "shingle"])
    for owner, shingles in found:
        owners.append(owner)
        parts.append(shingles)
        held += len(shingles)
        if held >= ROWS:
            yield batch()
            owners, parts, held = [], [], 0
    if held:
        yield batch()


def _short_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def prefix(shingles: np.ndarray) -> np.ndarray:
        n = len(shingles)
        return shingles[:n - _part(n, SIMILAR_PERCENT) + _part(n, FIRST_MATCHES_PERCENT)]

    for batch in batches:
        yield from _rows(zip(batch.column("row_id").to_pylist(),
                             (prefix(shingle_set(t)) for t in _texts(batch))), "row_id")


def _whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        wanted = zip(batch.column("node").to_pylist(), batch.column("set_hash").to_pylist(),
                     map(shingle_set, _texts(batch)))
        # Rows that share an id but not a text meet each other's digest here.
        yield from _rows(((node, s) for node, digest, s in wanted if _digest(s) == digest), "node")


def _overlaps(owner: np.ndarray, shingle: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Shared shingles of each left and right document. ``owner`` and
    ``shingle`` are the documents and shingles of all entries."""
    total = np.zeros((len(left), len(right)), dtype=np.float32)
    _, number, holders = np.unique(shingle, return_inverse=True, return_counts=True)
    often = holders[number] > 1
    owner, number = owner[often], (np.cumsum(holders > 1) - 1)[number[often]]
    order = np.argsort(number, kind="stable")
    owner, number = owner[order], number[order]
    documents = max(left.max(), right.max()) + 1
    last = int(number[-1]) + 1 if len(number) else 0
    for start in range(0, last, BLOCK_SHINGLES):
        width = min(BLOCK_SHINGLES, last - start)
        low, high = np.searchsorted(number, [start, start + width])
        held = np.zeros((documents, width), dtype=np.float32)
        held[owner[low:high], number[low:high] - start] = 1
        total += held[left] @ held[right].T
    return total.astype(np.int64)


def _candidates(rows: pa.Table, owner: np.ndarray, shingle: np.ndarray, left: np.ndarray,
                right: np.ndarray) -> np.ndarray:
    """Which left and right documents share as many shingles of their
    prefixes as the less demanding of the two asks for."""
    sizes = np.bincount(owner, minlength=len(rows))
    place = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    asked = rows["asked"].to_numpy()
    offered = place < rows["offered"].to_numpy()[owner]
    shared = _overlaps(owner[offered], shingle[offered], left, right)
    return (shared >= np.minimum(asked[left][:, None], asked[right][None, :])) & (left[:, None] != right[None, :])


def _link_block(rows: pa.Table) -> pa.Table:
    """Each linked document of a block with the smallest one it leads to."""
    node, size = rows["node"].to_numpy(), rows["n_shingles"].to_numpy()
    block = rows["block"].to_numpy()
    left, right = np.flatnonzero(block == block.min()), np.flatnonzero(block == block.max())
    sets = rows["shingles"].combine_chunks()
    owner, shingle = np.repeat(np.arange(len(node)), sets.value_lengths().to_numpy()), sets.flatten().to_numpy()
    close = _candidates(rows, owner, shingle, left, right)
    if not close.any():
        return pa.table({"node": node[:0], "root": node[:0]})
    some_left, some_right = close.any(axis=1), close.any(axis=0)
    left, right, close = left[some_left], right[some_right], close[some_left][:, some_right]
    verified = np.isin(owner, np.union1d(left, right))
    shared = _overlaps(owner[verified], shingle[verified], left, right)
    linked = close & (100 * shared >= SIMILAR_PERCENT * (size[left][:, None] + size[right][None, :] - shared))
    root = node.copy()
    while True:
        before = root.copy()
        np.minimum.at(root, left, np.where(linked, root[right][None, :], np.iinfo(np.int64).max).min(axis=1))
        np.minimum.at(root, right, np.where(linked, root[left][:, None], np.iinfo(np.int64).max).min(axis=0))
        if (root == before).all():
            break
    own = root < node
    return pa.table({"node": node[own], "root": root[own]})


def _asked_matches() -> Column:
    """How many shared prefix shingles a document asks for, from the number of
    candidates that its shortest prefix would meet: those that hold each of
    its shingles, summed."""
    met = F.aggregate(F.slice("entries", F.lit(1), F.col("spare") + 1), F.lit(1).cast("long"),
                      lambda total, entry: total + entry["n"] - 1)
    more = F.floor(F.col("need") * F.log2(met) * MATCHES_PERCENT / 100).cast("int")
    return F.least(F.col("need"), 1 + more)


def _links(sets: DataFrame) -> DataFrame:
    """Linked ``node`` and ``root`` among ``sets`` (node, n_shingles, its
    shared shingles from rare to frequent, and the length of its prefix with
    the matches it asks for)."""
    prefix = F.slice("shingles", F.lit(1),
                     F.size("shingles") - _part(F.col("n_shingles"), SIMILAR_PERCENT) + 1)
    offers = sets.select("node", F.size("shingles").alias("held"), F.explode(prefix).alias("shingle"))
    hubs = offers.groupBy("shingle").agg(
        F.min_by("node", F.xxhash64("node")).alias("hub"), F.count(F.lit(1)).alias("n")).where("n > 1")
    members = cut(offers.join(hubs, "shingle").select("hub", "node", "held").distinct())
    blocks = members.groupBy("hub").agg(F.greatest(
        F.ceil(F.count(F.lit(1)) / BLOCK_DOCUMENTS), F.ceil(F.sum("held") / BLOCK_ENTRIES)).alias("blocks"))
    placed = (members.join(blocks, "hub")
              .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("hub", "node", "block", F.least("block", "other").alias("low"),
                      F.greatest("block", "other").alias("high")))
    return (placed.join(sets, "node").groupBy("hub", "low", "high")
            .applyInArrow(_link_block, "node long, root long"))


def similar_components(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``text_hash``,
    ``n_shingles``, ``set_hash`` and ``component_id``, the smallest id that
    links lead to."""
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    texts = texts.withColumn("row_id", F.coalesce("doc_id", "text_hash"))
    profiles = cut(texts.mapInArrow(
        _profiles, "doc_id long, row_id long, text_hash long, n_shingles long, set_hash long"))

    offers = texts.select("row_id", "text").mapInArrow(_short_prefixes, "row_id long, shingle long")
    shared = offers.groupBy("shingle").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("shingle")
    matches = offers.join(shared, "shingle").groupBy("row_id").agg(F.count(F.lit(1)).alias("matches"))
    least_partner = _part(F.col("n_shingles"), SIMILAR_PERCENT)
    costly = (profiles.join(matches, "row_id")
              .where(F.col("matches") >= _part(least_partner, FIRST_MATCHES_PERCENT))
              .groupBy("set_hash", "n_shingles").agg(F.min("row_id").alias("row_id")))
    costly = cut(costly.withColumn("node", F.monotonically_increasing_id()))

    whole = (texts.select("row_id", "text").join(small(costly.drop("n_shingles")), "row_id")
             .select("node", "set_hash", "text").mapInArrow(_whole_sets, "node long, shingle long"))
    held = whole.groupBy("shingle").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    entries = F.array_sort(F.collect_set(F.struct("n", "shingle")))
    sets = (whole.join(held, "shingle").groupBy("node").agg(entries.alias("entries"))
            .join(costly.select("node", "n_shingles"), "node")
            .withColumn("need", _part(F.col("n_shingles"), SIMILAR_PERCENT))
            .withColumn("spare", F.size("entries") - F.col("need")).where("spare >= 0")
            .withColumn("asked", _asked_matches())
            .select("node", "n_shingles", F.col("entries.shingle").alias("shingles"), "asked",
                    (F.col("spare") + F.col("asked")).alias("offered")))
    links = cut(_links(cut(sets)))

    both = links.unionByName(links.select(F.col("root").alias("node"), "root"))
    grouped = cut(connected_components(both, "node", "root").join(costly, "node")
                  .select("set_hash", "n_shingles", F.col("component").alias("_linked")))
    rows = profiles.join(small(grouped), ["set_hash", "n_shingles"], "left")
    rows = rows.withColumn("_own", F.when(F.col("_linked").isNull(), F.struct("set_hash", "n_shingles")))
    ids = (rows.where("n_shingles > 0").groupBy("_linked", "_own").agg(F.min("doc_id").alias("component_id"))
           .withColumnsRenamed({"_linked": "_l", "_own": "_o"}))
    joined = rows.join(ids, F.col("_linked").eqNullSafe(F.col("_l")) & F.col("_own").eqNullSafe(F.col("_o")), "left")
    return joined.select("doc_id", "text_hash", "n_shingles", "set_hash",
                         F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
                         .alias("component_id"))


def document_components(spark: SparkSession, root: str) -> DataFrame:
    """Per document: the size of its shingle set and its component of similar
    documents."""
    return similar_components(table(spark, root, "documents")).select("doc_id", "n_shingles", "component_id")


def one_of_each_component(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each component: the one with the smallest
    id. Documents without words all stay."""
    found = cut(similar_components(docs).where("n_shingles > 0"))
    first = F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")
    kept = found.groupBy(F.coalesce("component_id", "set_hash").alias("component"),
                         F.col("component_id").isNull()).agg(F.min(first).alias("first"))
    copies = found.groupBy("doc_id", "text_hash").agg(F.count(F.lit(1)).alias("copies"))
    kept = cut(kept.select(F.col("first.doc_id").alias("_id"), F.col("first.text_hash").alias("_hash"))
               .join(copies, F.col("_id").eqNullSafe(F.col("doc_id")) & (F.col("_hash") == F.col("text_hash")))
               .select("_id", "_hash", (F.col("copies") > 1).alias("_repeated")))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash"))
    chosen = docs.join(small(kept), same)
    blank = docs.where(~F.coalesce(F.col("text"), F.lit("")).rlike(r"[^\x20\x09-\x0D]"))
    return (chosen.where(~F.col("_repeated")).select(*docs.columns)
            .unionByName(chosen.where("_repeated").dropDuplicates(["_id", "_hash"]).select(*docs.columns))
            .unionByName(blank))
