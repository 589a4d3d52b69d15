"""Iterative graph algorithms as DataFrame loops.

Each loop step is a join plus an aggregate; the loop state is small (one
row per node) and every step's state is written with a reliable
``checkpoint()`` under the session's checkpoint directory. A step reads the
previous state twice, so without the cut the plan would double with every
step; with it a long run keeps a constant plan and a lost executor only
costs the current step.

* ``connected_components`` links the members of a group to its smallest
  member, so groups are never expanded into pairs, and then contracts the
  graph by alternating large-star and small-star steps until only stars
  remain. The number of steps grows with the logarithm of the longest chain.
  Aggregates are partial (min), so a huge group costs no single task.
* ``shared_group_pagerank`` runs power iteration until no rank moves by more
  than the tolerance, at a cost linear in the memberships.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinegrain.session import ensure_checkpoint_dir


def _cut(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)


def connected_components(memberships: DataFrame, node: str, group: str) -> DataFrame:
    """``node`` and ``component``: the smallest node reachable through
    shared groups (itself when it shares none)."""
    ensure_checkpoint_dir(memberships.sparkSession)
    hubs = memberships.where(F.col(group).isNotNull()).groupBy(group).agg(F.min(node).alias("v"))
    edges = _cut(memberships.join(hubs, group).where(F.col(node) > F.col("v"))
                 .select(F.col(node).alias("u"), "v").distinct())
    before = None
    while (now := _fingerprint(edges)) != before:
        edges, before = _cut(_small_star(_large_star(edges))), now
    roots = edges.select(F.col("u").alias(node), F.col("v").alias("component"))
    return (memberships.select(node).where(F.col(node).isNotNull()).distinct().join(roots, node, "left")
            .select(node, F.coalesce("component", node).alias("component")))


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to its smallest neighbour."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return (both.join(least, "u").where(F.col("v") > F.col("u"))
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    others = edges.join(least, "u").where(F.col("v") > F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return least.select("u", F.col("m").alias("v")).unionByName(others).distinct()


def shared_group_pagerank(memberships: DataFrame, node: str, group: str, damping: float = 0.85,
                          tolerance: float = 1e-10, max_steps: int = 1000) -> DataFrame:
    """PageRank of every node of a graph in which two nodes are linked with
    the number of groups they share as weight. Ranks sum to 1.

    The links are never built. A node's weights sum to the number of other
    members over all its groups; with ``x`` its rank divided by that sum, a
    member receives from each group the sum of ``x`` over the other members.
    A node without links spreads its rank evenly over all nodes. Rows with a
    null node or group are ignored.

    Memberships are kept twice, laid out by node and by group, so that a step
    moves only what groups and nodes receive and never the memberships.
    """
    spark = memberships.sparkSession
    ensure_checkpoint_dir(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    members = _cut(memberships.select(F.col(node).alias("node"), F.col(group).alias("group")).dropna().distinct())
    by_node, by_group = (members.repartition(parts, side).persist(StorageLevel.DISK_ONLY) for side in ("node", "group"))
    others = by_group.groupBy("group").agg((F.count(F.lit(1)) - 1).alias("others"))
    weights = by_group.join(others, "group").groupBy("node").agg(
        F.sum("others").alias("weight"), F.count(F.lit(1)).alias("groups"))
    ranks = _cut(weights)
    n = ranks.count()
    ranks = ranks.withColumn("rank", F.lit(1.0 / max(n, 1)))
    unlinked = ranks.where("weight = 0").count() / max(n, 1)
    share = F.when(F.col("weight") > 0, F.col("rank") / F.col("weight")).otherwise(0.0)
    try:
        for _ in range(max_steps):
            totals = by_node.join(ranks.select("node", share.alias("x")), "node").groupBy("group").agg(F.sum("x").alias("total"))
            sums = by_group.join(totals, "group").groupBy("node").agg(F.sum("total").alias("total"))
            base = (1.0 - damping + damping * unlinked) / max(n, 1)
            # A group's total holds the node's own share too. Without links nothing is received.
            received = F.when(F.col("weight") > 0, F.col("total") - F.col("groups") * share).otherwise(0.0)
            new = _cut(ranks.join(sums, "node").select(
                "node", "weight", "groups", (F.lit(base) + damping * received).alias("rank"),
                F.abs(F.lit(base) + damping * received - F.col("rank")).alias("change")))
            change, unlinked = new.agg(F.max("change"), F.sum(F.when(F.col("weight") == 0, F.col("rank")))).first()
            ranks, unlinked = new.drop("change"), unlinked or 0.0
            if (change or 0.0) <= tolerance:
                return ranks.select(F.col("node").alias(node), "rank")
    finally:
        by_node.unpersist()
        by_group.unpersist()
    raise RuntimeError(f"ranks did not converge in {max_steps} steps")
