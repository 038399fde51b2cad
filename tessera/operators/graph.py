"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.storage import stored


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``(node, component)`` for every node of a link; ``component`` is its smallest node.

    Links join any two values of one orderable type, in either direction; links with a null end
    and links of a node to itself are ignored, and repeated links count once.

    Each pass lets every node join the neighbour that comes first in an order hashed anew for
    the pass, then replaces the links between nodes by the links between the nodes they joined.
    The random order shrinks long chains and large stars alike by a constant factor, so the
    number of passes grows with the logarithm of the largest component. A node's choice is a
    partial aggregate, so a hub with very many links sends one row per task. Links and choices
    stay in tables in the shared folder; the driver only learns whether links are left.
    """
    ends = links.select(F.col(left).alias("a"), F.col(right).alias("b")).where("a <> b")
    ends = stored(ends.union(ends.select(F.col("b"), F.col("a"))).distinct(), "links")
    joined: list[DataFrame] = []
    while not ends.isEmpty():
        order = len(joined)
        rank = lambda c: F.struct(F.xxhash64(F.col(c), F.lit(order)).alias("rank"), F.col(c).alias("node"))
        choice = stored(
            ends.groupBy("a")
            .agg(F.min(rank("b")).alias("first"))
            .select(F.col("a").alias("node"), F.least("first", rank("a"))["node"].alias("into")),
            "choices",
        )
        joined.append(choice)
        ends = (
            ends.join(choice.select(F.col("node").alias("a"), F.col("into").alias("new_a")), "a")
            .join(choice.select(F.col("node").alias("b"), F.col("into").alias("new_b")), "b")
            .where("new_a <> new_b")
            .select(F.col("new_a").alias("a"), F.col("new_b").alias("b"))
            .distinct()
        )
        ends = stored(ends, "links")
    if not joined:
        return ends.select(F.col("a").alias("node"), F.col("b").alias("component"))
    # From the last pass back to the first: where did the node that a node joined end up?
    roots = joined[-1].select("node", F.col("into").alias("root"))
    for choice in reversed(joined[:-1]):
        later = roots.select(F.col("node").alias("into"), "root")
        roots = choice.join(later, "into", "left").select("node", F.coalesce("root", "into").alias("root"))
    roots = stored(roots, "roots")
    smallest = roots.groupBy("root").agg(F.min("node").alias("component"))
    return roots.join(smallest, "root").select("node", "component")
