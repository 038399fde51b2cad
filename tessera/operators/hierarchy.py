"""Walks up a hierarchy held as a table of nodes and their parents."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.storage import stored


def climb(nodes: DataFrame, node: str, parent: str, label: str | None = None, separator: str = " > ") -> DataFrame:
    """``(node, top, beyond, depth, path)``: where the way up from each node ends.

    ``top`` is the last node reached, ``beyond`` its parent, which is null or no node of the table, and
    ``depth`` the number of nodes visited, the first included. ``path`` joins their ``label`` from the top
    down; it is null without a ``label``. From a node in a cycle, or below one, the way never ends: its
    ``top``, ``beyond``, ``depth`` and ``path`` are null. ``node`` must be unique and not null.

    Each pass doubles the part of the way that a node knows, by adding what the node at its end
    knows. The number of passes therefore grows with the logarithm of the longest way. Nodes that
    have arrived drop out, and a pass in which none arrives leaves only cycles.
    """
    path = F.col(label).cast("string") if label else F.lit(None).cast("string")
    ways = nodes.select(
        F.col(node).alias("node"), F.col(node).alias("top"), F.col(parent).alias("beyond"), F.lit(1).alias("depth"), path.alias("path")
    )
    going, arrived = stored(ways, "ways"), []
    left = going.count()
    while left:
        known = reduce(DataFrame.unionByName, arrived, going)
        ends = known.select(*(F.col(c).alias(f"end_{c}") for c in known.columns))
        joined = going.join(ends, F.col("beyond") == F.col("end_node"), "left")
        on = F.col("end_node").isNotNull()
        further = {
            "top": F.col("end_top"), "beyond": F.col("end_beyond"), "depth": F.col("depth") + F.col("end_depth"),
            "path": F.concat("end_path", F.lit(separator), "path"),
        }
        step = joined.select("node", *(F.when(on, way).otherwise(F.col(c)).alias(c) for c, way in further.items()), on.alias("going"))
        step = stored(step, "ways")
        arrived.append(step.where("not going").drop("going"))
        going, before = step.where("going").drop("going"), left
        left = going.count()
        if left == before:
            nothing = [F.lit(None).cast(going.schema[c].dataType).alias(c) for c in further]
            arrived.append(going.select("node", *nothing))
            break
    return reduce(DataFrame.unionByName, arrived) if arrived else going
