"""Connected components of a graph given as pairs of ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerotally.llm.common import stored


def _roots(parents: DataFrame) -> DataFrame:
    """``a`` and ``parent`` with every parent replaced by the end of its chain of parents.

    Each pass doubles the distance that a node looks ahead, so a chain of a million
    nodes takes about twenty passes.
    """
    while True:
        ahead = parents.select(F.col("a").alias("p"), F.col("parent").alias("next"))
        jumped = stored(parents.join(ahead, F.col("parent") == F.col("p")).select(
            "a", F.col("next").alias("parent"), (F.col("next") != F.col("parent")).alias("moved")), "components")
        parents = jumped.drop("moved")
        if not jumped.where("moved").take(1):
            return parents


def connected_components(pairs: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest id reachable) for all nodes of ``a``, ``b`` pairs.

    In every step each node points to its smallest neighbour and is merged into the node
    where these pointers end. That at least halves the nodes of each component, and the
    pairs shrink to those between merged nodes, until none is left. Labels and pairs stay
    in tables; the driver only sees whether anything is left to do.
    """
    def one_way(df: DataFrame) -> DataFrame:
        return df.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()

    left = stored(one_way(pairs), "components")
    labels = None
    while left.take(1):
        both = left.union(left.select("b", "a"))
        # Tables rather than plans are joined, so that Spark can split a node with very many neighbours.
        parents = _roots(stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("parent")), "components"))
        if labels is None:
            labels = parents.select(F.col("a").alias("node"), F.col("parent").alias("component"))
        else:
            labels = stored(
                labels.join(parents, F.col("component") == F.col("a"), "left").select(
                    "node", F.coalesce("parent", "component").alias("component")), "components")
        low = parents.select(F.col("a").alias("k"), F.col("parent").alias("low"))
        high = parents.select(F.col("a").alias("m"), F.col("parent").alias("high"))
        left = stored(one_way(
            left.join(low, F.col("a") == F.col("k")).join(high, F.col("b") == F.col("m")).select(
                F.col("low").alias("a"), F.col("high").alias("b"))), "components")
    return labels if labels is not None else pairs.select(
        F.col("a").alias("node"), F.col("b").alias("component")).limit(0)
