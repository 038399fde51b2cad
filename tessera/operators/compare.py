"""Differences between two copies of a keyed table, found through digests of key ranges.

Both copies are laid out in the same key ranges (a ``region`` column that the scan can prune). Each range is
cut into parts by a hash of the row key, and each part has a digest of its cells. Digests of parts add up to
those of ranges: ranges that agree are done with, and cells are read only where parts differ.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.cells import CELL_KEY
from tessera.storage import stored

PARTS = 256  # of each key range


def with_part(cells: DataFrame) -> DataFrame:
    return cells.withColumn("part", F.pmod(F.xxhash64("row_key"), F.lit(PARTS)).cast("int"))


def digests(cells: DataFrame) -> DataFrame:
    """``(region, part, cells, digest)``: a sum of cell hashes, which no order of the cells changes."""
    hashed = F.xxhash64(*CELL_KEY, "value").cast("decimal(38,0)")
    return with_part(cells).groupBy("region", "part").agg(F.count("row_key").alias("cells"), F.sum(hashed).alias("digest"))


def differing_parts(one: DataFrame, two: DataFrame) -> DataFrame:
    """``(region, part)`` where the ``digests`` of two copies differ; whole ranges are compared first."""
    ranges = lambda d: d.groupBy("region").agg(F.sum("cells").alias("cells"), F.sum("digest").alias("digest"))

    def unequal(a: DataFrame, b: DataFrame, keys: list[str]) -> DataFrame:
        both = a.withColumn("of", F.lit(1)).unionByName(b.withColumn("of", F.lit(-1)))
        sums = both.groupBy(*keys).agg(F.sum(F.col("cells") * F.col("of")).alias("cells"), F.sum(F.col("digest") * F.col("of")).alias("digest"))
        return sums.where("cells <> 0 or digest <> 0").select(*keys)

    apart = [r["region"] for r in unequal(ranges(one), ranges(two), ["region"]).collect()]
    inside = F.col("region").isin(apart)
    return unequal(one.where(inside), two.where(inside), ["region", "part"])


def cell_differences(original: DataFrame, copy: DataFrame, parts: DataFrame) -> DataFrame:
    """``(row_key, family, qualifier, original_value, copy_value)`` of the cells in ``parts`` that are not the same.

    A value is null where that table lacks the cell. Only the regions of ``parts`` are read.
    """
    regions = F.col("region").isin([r["region"] for r in parts.select("region").distinct().collect()])

    def own(cells: DataFrame, name: str) -> DataFrame:
        return with_part(cells.where(regions)).join(parts, ["region", "part"], "left_semi").select(*CELL_KEY, F.col("value").alias(name))

    both = own(original, "original_value").join(own(copy, "copy_value"), list(CELL_KEY), "full")
    return both.where("not (original_value <=> copy_value)")


def compare_tables(original: DataFrame, copy: DataFrame, summary: DataFrame | None = None) -> tuple[DataFrame, list[int]]:
    """The stored cell differences of two copies, and the regions that have some.

    ``summary`` are the stored ``digests`` of the original, for an original that is compared several times.
    """
    summary = stored(digests(original), "digests") if summary is None else summary
    parts = stored(differing_parts(summary, stored(digests(copy), "digests")), "differing-parts")
    found = stored(cell_differences(original, copy, parts), "cell-differences")
    return found, sorted(r["region"] for r in parts.select("region").distinct().collect())
