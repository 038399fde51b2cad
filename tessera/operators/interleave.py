"""One file layout that serves filters on several columns.

Sorting by one column scatters the values of all others over every file. Here each column's values
are cut into ranges of equally many distinct values, and rows are sorted by the bits of their range
numbers taken in turns. A file then holds a short span of every column, so the least and greatest
values that Parquet keeps let a filter on any of them skip most files.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.layout import bounds_up_to
from tessera.operators.selection import keys_at_ranks
from tessera.storage import stored

RANGE_BITS = 8  # each column is cut into at most 2^8 ranges


def range_bounds(df: DataFrame, columns: Sequence[str], bits: int = RANGE_BITS) -> dict[str, list[str]]:
    """For each text column, the values that cut its distinct values into at most ``2**bits`` even ranges."""
    values = df.select(F.explode(F.array(*(F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in columns))).alias("v"))
    values = stored(values.select("v.*").where("value IS NOT NULL").distinct(), "column-values")
    sizes = {r["column"]: r["count"] for r in values.groupBy("column").count().collect()}
    ranks = {c: sorted({max(1, n * k >> bits) for k in range(1, 1 << bits)}) for c, n in sizes.items()}
    return {c: [] for c in columns} | keys_at_ranks(values, "column", "value", ranks)


def interleaved(places: Sequence[str], bits: int = RANGE_BITS) -> Column:
    """The bits of the numbers in the columns ``places``, taken in turns from the highest down."""
    turns = [(bit, k) for bit in range(bits) for k in range(len(places))]
    taken = (F.shiftleft(F.shiftright(F.col(places[k]), bit).bitwiseAND(1), to) for to, (bit, k) in enumerate(turns))
    return reduce(Column.bitwiseOR, taken)


def write_interleaved(df: DataFrame, path: str, columns: Sequence[str], key: str, files: int | None = None) -> DataFrame:
    """Write the rows of ``df``, one for each ``key``, so that filters on any of ``columns`` skip files.

    Rows that share a key must be copies; one of them is stored. Copies fall into the same range of
    the sort, so they are dropped there without a shuffle of their own. A value that very many rows
    have fills several files. ``files`` defaults to the number of shuffle partitions. Returns the
    stored rows.
    """
    bounds = range_bounds(df, columns)
    places = {f"_place{k}": bounds_up_to(c, bounds[c]) for k, c in enumerate(columns)}
    placed = df.withColumns(places).withColumn("_place", interleaved(list(places))).drop(*places)
    files = files or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = placed.repartitionByRange(files, "_place", key).dropDuplicates(["_place", key])
    ranged.sortWithinPartitions("_place", key).drop("_place").write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
