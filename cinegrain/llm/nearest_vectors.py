"""Approximate nearest neighbours by inner product with a forest of
random-projection trees.

The trees are fitted on a bounded sample. Each node splits its sample at the
median of a projection on the line between two of its vectors. All vectors
are then put into one leaf of every tree. A query searches all trees through
one priority queue, nearest split first, until it has visited enough leaves,
and the vectors in them are ranked by their exact inner product.

How many leaves are enough is measured: as many as find ``RECALL`` of the true
neighbours within the sample. The whole table is denser, so its neighbours lie
nearer and are found no less often. Vectors with structure need few leaves, and
large tables get deeper trees where that makes a search cheaper. Empty leaves do
not count, and the search goes on until the leaves hold several times as many
vectors as are asked for, or none are left.

Vectors get one more coordinate that brings them to equal length, so that
nearness in the trees means a large inner product whatever their lengths.

Vectors that are null, zero, of another length than most, or hold a null or
non-finite component take no part. Equal vectors are indexed once, with as
many of their smallest ids as a result can hold, so a vector with very many
copies fills no leaf. Repeated rows (same id and vector) count once.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinegrain.llm.tables import cut, table

TREES = 4
#: Depths that trees may have.
DEPTHS = (6, 8, 10)
#: Share of the sample's true neighbours that the visited leaves hold.
RECALL = 0.94
#: Vectors of the sample whose true neighbours are looked up to measure that.
TRIALS = 200
#: Comparisons that cost as much as sending a query to one more leaf.
SENDING = 1000
#: Distinct vectors that the visited leaves hold at least, for each neighbour asked for.
HELD = 5
SAMPLE = 20_000
#: Vectors or queries of a leaf that are compared at once.
BLOCK = 8192


class Forest:
    """``TREES`` complete binary trees of distinct vectors; the children of
    node i are 2i+1 and 2i+2."""

    def __init__(self, distinct: np.ndarray, longest: float, k: int = 20, depth: int = DEPTHS[0], seed: int = 0):
        self.longest, self.depth = longest, depth
        self.enough = HELD * (k + 1)
        sample = self.lifted(distinct)
        rng = np.random.default_rng(seed)
        self.inner = 2 ** depth - 1
        self.normals = np.zeros((TREES, self.inner, sample.shape[1]))
        self.offsets = np.zeros((TREES, self.inner))
        for tree in range(TREES):
            rows = {0: np.arange(len(sample))}
            for node in range(self.inner):
                own = rows.pop(node)
                if len(own) > 1:
                    a, b = sample[rng.choice(own, 2, replace=False)]
                    self.normals[tree, node] = a - b
                    self.offsets[tree, node] = np.median(sample[own] @ (a - b))
                left = sample[own] @ self.normals[tree, node] <= self.offsets[tree, node]
                rows[2 * node + 1], rows[2 * node + 2] = own[left], own[~left]
        lengths = np.linalg.norm(self.normals, axis=2)
        self.lengths = np.where(lengths > 0, lengths, 1.0)
        leaves = self.leaves(distinct)
        #: Distinct vectors of the sample in each leaf: all vectors hold as many at least.
        self.sizes = np.bincount(leaves.ravel(), minlength=TREES * (self.inner + 1)).tolist()
        self.visits = self._visits_needed(distinct, leaves, rng.permutation(len(distinct))[:TRIALS], k)

    def _visits_needed(self, vectors: np.ndarray, leaves: np.ndarray, trials: np.ndarray, k: int) -> int:
        """Leaves to visit for ``RECALL`` of the ``k`` nearest of the trials."""
        k = min(k, len(vectors) - 1)
        if k < 1:
            return 1
        scores = vectors[trials] @ vectors.T
        scores[np.arange(len(trials)), trials] = -np.inf
        nearest = np.argpartition(-scores, k - 1, axis=1)[:, :k]
        far = self._distances(self._margins(vectors[trials]))
        filled = np.sort(far[:, np.array(self.sizes) > 0], axis=1)
        needed = [np.searchsorted(own, row[leaves[near]].min(axis=1), side="right")
                  for own, row, near in zip(filled, far, nearest)]
        return int(np.quantile(np.concatenate(needed), RECALL, method="higher"))

    def _distances(self, margins: np.ndarray) -> np.ndarray:
        """How far each query is from each leaf: the farthest split between them."""
        far = np.zeros((len(margins), TREES, 1))
        for level in range(self.depth):
            own = margins[:, :, 2 ** level - 1:2 ** (level + 1) - 1]
            far = np.stack([np.maximum(far, own), np.maximum(far, -own)], axis=3).reshape(len(margins), TREES, -1)
        return far.reshape(len(margins), -1)

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.maximum(self.longest ** 2 - (vectors ** 2).sum(axis=1), 0)
        return np.hstack([vectors, np.sqrt(rest)[:, None]])

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree."""
        vectors, found = self.lifted(vectors), []
        for tree in range(TREES):
            node = np.zeros(len(vectors), dtype=np.int64)
            for _ in range(self.depth):
                side = np.einsum("ij,ij->i", vectors, self.normals[tree, node]) > self.offsets[tree, node]
                node = 2 * node + 1 + side
            found.append(node - self.inner + tree * (self.inner + 1))
        return np.stack(found, axis=1)

    def _margins(self, queries: np.ndarray) -> np.ndarray:
        """On which side of each split the queries are, and how far from it."""
        queries = queries * (self.longest / np.linalg.norm(queries, axis=1))[:, None]
        queries = np.hstack([queries, np.zeros((len(queries), 1))])
        return (np.einsum("qd,tnd->qtn", queries, self.normals, optimize=True) - self.offsets) / self.lengths

    def search(self, queries: np.ndarray) -> list[list[int]]:
        """The leaves that each query visits."""
        return [self._visit(m) for m in self._margins(queries)]

    def _visit(self, margins: np.ndarray) -> list[int]:
        waiting = [(0.0, tree, 0) for tree in range(TREES)]
        found: list[int] = []
        visits, held = 0, [0] * TREES
        while waiting and (visits < self.visits or max(held) < self.enough):
            far, tree, node = heapq.heappop(waiting)
            if node >= self.inner:
                leaf = node - self.inner + tree * (self.inner + 1)
                found.append(leaf)
                visits += self.sizes[leaf] > 0
                held[tree] += self.sizes[leaf]
                continue
            margin = margins[tree, node]
            near = 2 * node + 1 + int(margin > 0)
            heapq.heappush(waiting, (far, tree, near))
            heapq.heappush(waiting, (max(far, abs(margin)), tree, 4 * node + 3 - near))
        return found


def fitted_forest(sample: np.ndarray, longest: float, rows: int, k: int) -> Forest:
    """The forest whose depth makes a search of ``rows`` vectors cheapest."""
    distinct = np.unique(sample, axis=0)
    forests = [Forest(distinct, longest, k)]
    for before, depth in zip(DEPTHS, DEPTHS[1:]):
        if rows / 2 ** before > SENDING and len(distinct) >= 8 * 2 ** depth:
            forests.append(Forest(distinct, longest, k, depth))
    return min(forests, key=lambda f: f.visits * (rows / 2 ** f.depth + SENDING))


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def usable(vector: Column) -> Column:
    """True for vectors of finite components that aren't all zero."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _rank_leaf(k: int):
    def rank(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if len(vectors) and len(queries):
            ids = vectors["ids"].to_pylist()
            scores = _matrix(queries["vector"]) @ _matrix(vectors["vector"]).T
            for query, row in zip(queries["query_id"].to_pylist(), scores):
                least = np.partition(row, -k - 1)[-k - 1] if len(row) > k + 1 else -np.inf
                best = sorted((-row[i], own) for i in np.flatnonzero(row >= least) for own in ids[i] if own != query)
                found += [(query, own, -score) for score, own in best[:k]]
        query_ids, vec_ids, best_scores = zip(*found) if found else ((), (), ())
        return pa.table({"query_id": pa.array(query_ids, pa.int64()), "vec_id": pa.array(vec_ids, pa.int64()),
                         "score": pa.array(best_scores, pa.float64())})
    return rank


def nearest(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` nearest found for each query among the rows of ``vectors``
    (``vec_id``, ``embedding``), nearest first, ties to the smaller id."""
    good = vectors.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).select(
        "vec_id", F.col("embedding").alias("vector")).distinct()
    width = good.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if width is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    good = cut(good.where(F.size("vector") == width["n"]))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")))
    rows, longest = good.agg(F.count(F.lit(1)), F.max(length)).first()
    part = F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < F.lit(1_000_000 * SAMPLE / rows)
    sample = np.array([r[0] for r in good.where(part).select("vector").collect()], dtype=np.float64)
    forest = fitted_forest(sample.reshape(-1, width["n"]), longest, rows, k)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tree in forest.leaves(_matrix(batch.column("vector"))).T:
                yield pa.RecordBatch.from_arrays([pa.array(tree), *batch.columns], names=["leaf", "ids", "vector"])

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                leaves = forest.search(_matrix(part.column("vector")))
                again = part.take(pa.array(np.repeat(np.arange(len(part)), [len(x) for x in leaves])))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(leaves)), *again.columns],
                                                 names=["leaf", "query_id", "vector"])

    copies = Window.partitionBy("vector").orderBy("vec_id")
    distinct = (good.withColumn("n", F.row_number().over(copies)).where(F.col("n") <= k + 1)
                .groupBy("vector").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")).select("ids", "vector"))
    kind = good.schema["vector"].dataType.simpleString()
    # A leaf is compared in blocks: each of its vectors' against each of its queries'.
    blocks = int(np.ceil(rows / 2 ** forest.depth / BLOCK))
    every = F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(blocks - 1).cast("bigint")))
    placed = (distinct.mapInArrow(index, f"leaf long, ids array<bigint>, vector {kind}")
              .withColumn("a", F.pmod(F.xxhash64("vector"), F.lit(blocks))).withColumn("b", every))
    asked = (good.where(is_query).select(F.col("vec_id").alias("query_id"), "vector")
             .mapInArrow(route, f"leaf long, query_id long, vector {kind}")
             .withColumn("b", F.pmod(F.xxhash64("query_id"), F.lit(blocks))).withColumn("a", every))
    scored = (placed.groupBy("leaf", "a", "b").cogroup(asked.groupBy("leaf", "a", "b"))
              .applyInArrow(_rank_leaf(k), "query_id long, vec_id long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (scored.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest of every twentieth vector among all others."""
    return nearest(table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)
