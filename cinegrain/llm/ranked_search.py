"""Ranked lexical search with the Best Position Algorithm.

The impact of a term on a document is a whole number: the term's weight times
a share that grows with its occurrences and shrinks with the text's length. A
document's score for a query is the sum of the impacts of the query's terms.

Documents are dealt over shards of about ``SHARD_DOCUMENTS``. In each shard a
term has a list of its documents by falling impact, and each query reads the
lists of its terms side by side. A document that turns up in one list is
looked up in all others at once, which gives its score and marks its place in
each list as seen. The best position of a list is where its seen places, from
the first on, end. No unseen document can score more than the impacts at the
next places of all lists add up to, so a query stops when that sum is strictly
below its k-th score (an equal one could still win by its id). The best of all
shards are merged.

Terms are runs of digits, letters and characters beyond U+007F, with A-Z in
lower case. Rows without an id take no part; rows that share one are documents
of their own. Null and blank texts have no terms and no score; a query without
terms has no result.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinegrain.llm.tables import cut, small, stored, table

#: Documents that one task searches at once.
SHARD_DOCUMENTS = 16_384
#: Queries whose lists are held together.
BLOCK_QUERIES = 4_096
#: Places of each list that are read at first; later steps double.
FIRST_STEP = 16
#: Rows sent from Python at once.
ROWS = 200_000

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _term_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's terms with their occurrences and the text's length."""
    find = re.compile(TERM).findall
    ids: list[tuple[int, int]] = []
    sizes: list[tuple[int, int]] = []
    terms: list[str] = []
    times: list[int] = []

    def batch() -> pa.RecordBatch:
        each = [n for _, n in sizes]
        wide = [np.repeat(np.array(c, dtype=np.int64), each)
                for c in ([i for i, _ in ids], [r for _, r in ids], [n for n, _ in sizes])]
        return pa.RecordBatch.from_arrays([*map(pa.array, wide), pa.array(terms, pa.string()), pa.array(times, pa.int64())],
                                          names=["doc_id", "row", "n", "term", "tf"])

    for rows in batches:
        for doc_id, row, text in zip(*(rows.column(c).to_pylist() for c in ("doc_id", "row", "text"))):
            found = find((text or "").encode().lower().decode())  # bytes have only A-Z in upper case
            counts = Counter(found)
            counts[""] = 1  # stands for the text itself
            ids.append((doc_id, row))
            sizes.append((len(found), len(counts)))
            terms += counts.keys()
            times += counts.values()
            if len(terms) >= ROWS:
                yield batch()
                ids, sizes, terms, times = [], [], [], []
    if ids:
        yield batch()


def query_terms(queries: DataFrame, item: str, text: str) -> DataFrame:
    """The distinct terms of each query, as ``item`` and ``term``."""
    lower = F.translate(F.coalesce(F.col(text), F.lit("")), ascii_uppercase, ascii_lowercase)
    return queries.where(F.col(item).isNotNull()).select(
        F.col(item).alias("item"), F.explode(F.regexp_extract_all(lower, F.lit(TERM), F.lit(0))).alias("term")).distinct()


def impacts(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """``doc_id``, ``row``, ``term_no`` and ``impact`` of each document and
    each of the given terms (``term``, ``term_no``) with an impact above 0."""
    rows = docs.where("doc_id IS NOT NULL").select("doc_id", F.monotonically_increasing_id().alias("row"), "text")
    own = terms.unionByName(docs.sparkSession.range(1).select(F.lit("").alias("term"), F.lit(-1).alias("term_no")))
    postings = stored(rows.mapInArrow(_term_rows, "doc_id long, row long, n long, term string, tf long")
                      .join(small(cut(own)), "term").drop("term"))
    texts = postings.where("term_no = -1 AND n > 0").agg(F.count(F.lit(1)).alias("docs"), F.sum("n").alias("terms")).first()
    df = postings.where("term_no >= 0").groupBy("term_no").agg(F.count(F.lit(1)).alias("df"))
    weight = F.floor(1000 * F.log((2.0 * F.lit(texts["docs"]) + 2) / (2.0 * F.col("df") + 1)))
    weights = cut(df.select("term_no", weight.cast("long").alias("w")).where("w > 0"))
    length = f"(50 + (50 * n * {texts['docs']}L) div {texts['terms'] or 1}L)"
    return (postings.join(small(weights), "term_no")
            .withColumn("impact", F.expr(f"w * ((1000000000L * tf) div (1000 * tf + 20 * {length}))"))
            .where("impact > 0").select("doc_id", "row", "term_no", "impact"))


class ImpactList:
    """The documents of one term by falling impact, and by number for lookups."""

    def __init__(self, docs: np.ndarray, impacts: np.ndarray):
        order = np.argsort(-impacts, kind="stable")
        self.docs, self.impacts = docs[order], np.append(impacts[order], 0)
        self.place_of = np.argsort(self.docs, kind="stable")
        self.sorted_docs = self.docs[self.place_of]

    def places(self, docs: np.ndarray) -> np.ndarray:
        """The place of each document; one past the end for those it lacks."""
        at = np.minimum(np.searchsorted(self.sorted_docs, docs), len(self.docs) - 1)
        return np.where(self.sorted_docs[at] == docs, self.place_of[at], len(self.docs))


def best_documents(lists: list[ImpactList], ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, int]:
    """The ``k`` documents of highest summed impact, ties to the smaller id,
    with their scores, and how many documents were looked up.

    Documents are numbers from 0 on; ``ids`` holds their ids."""
    known = np.zeros(len(ids), dtype=bool)
    seen = [np.zeros(len(own.docs) + 1, dtype=bool) for own in lists]
    best = [0] * len(lists)
    top, scores = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
    start, step, looked_up = 0, FIRST_STEP, 0
    while True:
        read = np.unique(np.concatenate([own.docs[start:start + step] for own in lists]))
        new = read[~known[read]]
        known[new] = True
        looked_up += len(new)
        total = np.zeros(len(new), dtype=np.int64)
        for own, places in zip(lists, seen):
            at = own.places(new)
            places[at] = True
            total += own.impacts[at]
        top, scores = np.append(top, new), np.append(scores, total)
        order = np.lexsort((ids[top], -scores))[:k]
        top, scores = top[order], scores[order]
        bound = 0
        for i, (own, places) in enumerate(zip(lists, seen)):
            places[-1] = False  # where the search for an unseen place ends
            best[i] += int(np.argmin(places[best[i]:]))
            bound += int(own.impacts[best[i]])
        if bound == 0 or (len(top) == k and bound < scores[-1]):
            return top, scores, looked_up
        start, step = start + step, step * 2


def _searcher(k: int):
    def search(queries: pa.Table, postings: pa.Table) -> pa.Table:
        out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if queries.num_rows and postings.num_rows:
            rows, first, doc = np.unique(postings["row"].to_numpy(), return_index=True, return_inverse=True)
            ids = postings["doc_id"].to_numpy()[first]
            term, impact = postings["term_no"].to_numpy(), postings["impact"].to_numpy()
            order = np.argsort(term, kind="stable")
            own, starts = np.unique(term[order], return_index=True)
            lists = {int(t): ImpactList(doc[part], impact[part])
                     for t, part in zip(own, np.split(order, starts[1:]))}
            asked = queries.sort_by("item")
            items, at = np.unique(asked["item"].to_numpy(), return_index=True)
            for item, terms in zip(items, np.split(asked["term_no"].to_numpy(), at[1:])):
                held = [lists[int(t)] for t in terms if int(t) in lists]
                if held:
                    top, scores, _ = best_documents(held, ids, k)
                    out.append((np.full(len(top), item), ids[top], scores))
        columns = map(np.concatenate, zip(*out)) if out else [np.empty(0, dtype=np.int64)] * 3
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=["item", "doc_id", "score"])

    return search


def search(docs: DataFrame, queries: DataFrame, k: int = 50, item: str = "item_id", text: str = "text") -> DataFrame:
    """For each query the ``k`` documents of highest score above 0: the item,
    ``rank`` (from 1), ``doc_id`` and ``score``."""
    asked = cut(query_terms(queries, item, text))
    terms = cut(asked.select("term").distinct().withColumn("term_no", F.monotonically_increasing_id()))
    found = impacts(docs, terms)

    shards = max(1, -(-docs.count() // SHARD_DOCUMENTS))
    blocks = max(1, -(-asked.select("item").distinct().count() // BLOCK_QUERIES))
    asked = cut(asked.join(terms, "term").select(
        "item", "term_no", F.pmod(F.xxhash64("item"), F.lit(blocks)).alias("block")))
    wanted = small(cut(asked.select("term_no", F.col("block").alias("asked_in")).distinct()))
    sharded = found.join(wanted, "term_no").withColumn("shard", F.pmod(F.xxhash64("row"), F.lit(shards)))
    everywhere = asked.withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))))
    best = (everywhere.groupBy("shard", "block").cogroup(sharded.groupBy("shard", "asked_in"))
            .applyInArrow(_searcher(k), "item long, doc_id long, score long"))
    order = Window.partitionBy("item").orderBy(F.col("score").desc(), "doc_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select(F.col("item").alias(item), F.col("rank").cast("int"), "doc_id", "score"))


def benchmark_sources(spark: SparkSession, root: str) -> DataFrame:
    """The 50 documents that best match each benchmark item."""
    return search(table(spark, root, "documents").select("doc_id", "text"), table(spark, root, "benchmark"))
