"""Connected components of a graph that is spread over the cluster.

The alternating star method: every round first hangs each node's larger
neighbours on its smallest neighbour, then does the same with the smaller
ones.  Distances at least halve, so the number of rounds grows with the
logarithm of the longest chain.  Links stay in a DataFrame throughout; each
round ends in a reliable checkpoint, so a lost executor costs one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..workspace import checkpoint_root


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node of ``links``; component is its smallest reachable node.

    Links may repeat, point either way or join a node with itself.  Links with
    a null end are ignored.  An empty table gives an empty result.
    """
    checkpoint_root(links.sparkSession)
    nodes = links.where(F.col(a).isNotNull() & F.col(b).isNotNull())
    alone = nodes.where(F.col(a) == F.col(b)).select(F.col(a).alias("node"))
    stars = _distinct(nodes.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")))
    stars, state = _settle(stars)
    while True:
        stars, after = _settle(_small_star(_large_star(stars)))
        if after == state:
            break
        state = after
    members = stars.select(F.col("high").alias("node"), F.col("low").alias("component"))
    centres = stars.select(F.col("low").alias("node")).union(alone).distinct()
    centres = centres.join(members, "node", "left_anti")
    return members.union(centres.select("node", F.col("node").alias("component")))


def _distinct(links: DataFrame) -> DataFrame:
    return links.where("high != low").distinct()


def _settle(links: DataFrame) -> tuple[DataFrame, tuple]:
    """Cut the lineage; also return a summary that changes when any link does."""
    kept = links.checkpoint()
    state = kept.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low")), F.sum(F.hash("high", "low").cast("bigint"))).first()
    return kept, tuple(state)


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of the node and its neighbours."""
    ends = links.select(F.col("high").alias("node"), F.col("low").alias("other")).union(
        links.select(F.col("low").alias("node"), F.col("high").alias("other")))
    least = ends.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least"))
    # Kept apart from the join, so that Spark can split the many links of a large group's centre.
    least = least.checkpoint()
    larger = ends.where("other > node").join(least, "node")
    return _distinct(larger.select(F.col("other").alias("high"), F.col("least").alias("low")))


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = links.join(least, "high").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return _distinct(moved.union(least.select("high", F.col("least").alias("low"))))
