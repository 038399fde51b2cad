"""Near-duplicate embeddings: all pairs above a cosine similarity, found through subspaces.

For unit vectors a cosine of at least t means a squared distance of at most 2 (1 - t). The vectors
are rotated at random, which spreads distance evenly over the coordinates, and cut into blocks of
16. The squared distance of a pair is the sum over its blocks, so in some block it is at most
its equal share of the limit. Each block is joined by range on its own: space is cut into cells at
zero along its first coordinates, and a vector is compared with the vectors of every cell that
its ball of that radius reaches. Pairs close enough in a block are verified with all
coordinates in double precision, and count in the first block that finds them.

Copies and dense clusters have very many pairs. A task counts the links of its vectors and passes
on a spanning forest of them, so the pairs themselves never leave it, and a crowded cell is cut
into slices that are compared slice by slice.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from tessera.operators.graph import connected_components
from tessera.sources.readers import read_table
from tessera.storage import stored

SIMILARITY = 0.95
BLOCK = 16  # coordinates
CELL = 4096  # vectors that live in a cell, about
MOST_CUTS = 12
OWN_SLICE, OTHER_SLICE = 4096, 32768  # vectors of a crowded cell, and of those compared with them, in one task
TILE = 512  # vectors compared at once with as many


@cache
def rotation(size: int) -> np.ndarray:
    """A random orthogonal matrix, the same in every task."""
    q, r = np.linalg.qr(np.random.default_rng(size).normal(size=(size, size)))
    return q * np.sign(np.diag(r))


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt(np.einsum("nd,nd->n", vectors, vectors, dtype=np.float64))[:, None]


def cells(block: np.ndarray, cuts: int, radius2: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row number and cell of each cell that a vector's ball reaches, and whether it lives there."""
    first = block[:, :cuts]
    home = (first > 0) @ (1 << np.arange(cuts))
    flips = np.arange(1 << cuts)
    reached = first**2 @ (flips[None, :] >> np.arange(cuts)[:, None] & 1) <= radius2
    row, flip = np.nonzero(reached)
    return row, home[row] ^ flip, flip == 0


def roots(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` nodes, the smallest one that links ``a``-``b`` connect it to."""
    root = np.arange(n)
    while True:
        low, last = np.minimum(root[a], root[b]), root.copy()
        np.minimum.at(root, last[a], low)
        np.minimum.at(root, last[b], low)
        while not np.array_equal(root, root[root]):
            root = root[root]
        if np.array_equal(root, last):
            return root


def links_between(own: np.ndarray, other: np.ndarray, block: int, similarity: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of ``own`` and ``other`` at least that similar, as far as ``block`` is the first to show it."""
    turn = rotation(own.shape[1])
    count = math.ceil(len(turn) / BLOCK)
    limit = (2 * (1 - similarity) + 1e-9) / count
    narrow = [unit(v).astype(np.float32) @ turn[:, block * BLOCK : (block + 1) * BLOCK].astype(np.float32) for v in (own, other)]
    half = [(x**2).sum(1, keepdims=True) / 2 for x in narrow]
    # With these two further coordinates a dot product is half of the negative squared distance.
    left = np.hstack([narrow[0], -half[0], np.ones_like(half[0])])
    right = np.hstack([narrow[1], np.ones_like(half[1]), -half[1]]).T
    for i in range(0, len(own), TILE):
        for j in range(0, len(other), TILE):
            near = left[i : i + TILE] @ right[:, j : j + TILE] >= np.float32(-(limit + 1e-5) / 2)
            if not near.any():
                continue
            a, b = np.divmod(np.flatnonzero(near), near.shape[1])
            for at in range(0, len(a), 1 << 16):
                x, y = a[at : at + (1 << 16)] + i, b[at : at + (1 << 16)] + j
                one, two = unit(own[x].astype(np.float64)), unit(other[y].astype(np.float64))
                apart = ((one - two) @ turn) ** 2
                shares = np.add.reduceat(apart, range(0, len(turn), BLOCK), axis=1) <= limit
                found = shares[:, block] & ~shares[:, :block].any(1) & (np.einsum("nd,nd->n", one, two) >= similarity)
                yield x[found], y[found]


def near_duplicate_vectors(
    vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", similarity: float = SIMILARITY
) -> DataFrame:
    """``(id, n_links, component_id, kept)`` of every row of ``vectors``, other columns aside.

    ``n_links`` counts the other rows with a cosine of at least ``similarity``, which must be above
    0; ``component_id`` is the smallest id that links reach from a row, itself included, and one
    row of each group is ``kept``: that with this id. Vectors that are null, empty or zero, or
    hold a null or non-finite number, link with nothing, and so do vectors of different lengths.
    Rows that repeat an id are rows of their own. An empty table gives an empty result.
    """
    # The number of a row is stored with it, so it stays the same however often a task is repeated.
    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector"), F.monotonically_increasing_id().alias("row"))
    if rows.schema["vector"].dataType.elementType != FloatType():
        rows = rows.withColumn("vector", F.col("vector").cast("array<double>"))
    number_type = np.float32 if rows.schema["vector"].dataType.elementType == FloatType() else np.float64
    rows = stored(rows, "vectors")
    usable = rows.where(
        (F.size("vector") > 0)
        & F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
        & F.exists("vector", lambda x: x != 0)
    ).select("row", "vector", F.size("vector").alias("size"))
    cuts = min(MOST_CUTS, max(0, math.ceil(math.log2(max(1, usable.count()) / CELL))))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column(2).to_numpy()
            for size in np.unique(sizes):
                own = batch.filter(pa.array(sizes == size))
                vector = own.column(1).flatten().to_numpy().reshape(-1, size)
                packed = pa.array([v.tobytes() for v in vector], pa.binary())
                turned = unit(vector) @ rotation(size)
                count = math.ceil(size / BLOCK)
                for k in range(count):
                    part = turned[:, k * BLOCK : (k + 1) * BLOCK]
                    row, cell, home = cells(part, min(cuts, part.shape[1]), (2 * (1 - similarity) + 1e-9) / count)
                    kept = [c.take(pa.array(row)) for c in (own.column(0), packed, own.column(2))]
                    places = [pa.array(np.full(len(row), k, np.int32)), pa.array(cell.astype(np.int32)), pa.array(home)]
                    yield pa.RecordBatch.from_arrays([*kept, *places], names)

    names = ["row", "vector", "size", "block", "cell", "home"]
    cell = ["size", "block", "cell"]
    reached = usable.mapInArrow(placed, "row bigint, vector binary, size int, block int, cell int, home boolean")
    crowds = stored(reached.groupBy(cell).agg(F.count_if("home").alias("own"), F.count("home").alias("all")), "cell-sizes")
    slices = {"own": F.ceil(F.col("own") / OWN_SLICE).cast("int"), "all": F.ceil(F.col("all") / OTHER_SLICE).cast("int")}
    crowds = crowds.where("own > 0").withColumns(slices)
    pick = lambda n: F.pmod(F.xxhash64("row"), F.col(n)).cast("int")
    every = lambda n: F.sequence(F.lit(0), F.col(n) - 1)
    dealt = reached.join(crowds, cell)
    # A vector that lives in the cell is compared as one of its own, and is there for the others too.
    own = dealt.where("home").select(*names[:5], F.lit(True).alias("home"), pick("own").alias("slice"), F.explode(every("all")).alias("part"))
    other = dealt.select(*names[:5], F.lit(False).alias("home"), F.explode(every("own")).alias("slice"), pick("all").alias("part"))

    def linked(key: tuple, table: pa.Table) -> pa.Table:
        size, block = key[0].as_py(), key[1].as_py()
        home = table.column("home").to_numpy()
        number = table.column("row").to_numpy()
        vector = np.frombuffer(b"".join(table.column("vector").to_pylist()), number_type).reshape(-1, size)
        (mine,), (others,) = np.nonzero(home), np.nonzero(~home)
        distinct, node = np.unique(number, return_inverse=True)
        counts, forest = np.zeros(len(distinct), np.int64), np.arange(len(distinct))
        for x, y in links_between(vector[mine], vector[others], block, similarity):
            a, b = node[mine[x]], node[others[y]]
            a, b = a[a != b], b[a != b]
            if len(a):
                counts += np.bincount(a, minlength=len(counts))
                nodes = np.arange(len(forest))
                forest = roots(np.r_[a, nodes], np.r_[b, forest], len(forest))
        told = np.flatnonzero((counts > 0) | (forest != np.arange(len(forest))))
        return pa.table({"row": distinct[told], "root": distinct[forest[told]], "n": counts[told]})

    found = own.unionByName(other).groupBy(*cell, "slice", "part").applyInArrow(linked, "row bigint, root bigint, n bigint")
    found = stored(found, "vector-links")
    groups = connected_components(found, "row", "root").withColumnRenamed("node", "row")
    counts = found.groupBy("row").agg(F.sum("n").alias("n_links"))
    joined = rows.select("id", "row").join(counts, "row", "left").join(groups, "row", "left")
    joined = joined.select("id", "row", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "row").alias("component"))
    firsts = joined.groupBy("component").agg(F.min("id").alias("component_id"))
    return joined.join(firsts, "component").select(
        F.col("id").alias(id_column), "n_links", "component_id", (F.col("id").eqNullSafe(F.col("component_id"))).alias("kept")
    )


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return near_duplicate_vectors(read_table(spark, folder, "embeddings"))
