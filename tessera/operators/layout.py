"""Key-range layout: split keys, region assignment and salt routing.

A keyed table is laid out as contiguous, non-overlapping key ranges ("regions"). A range
starts at its split key (inclusive) and ends before the next one; a key equal to a split
starts the upper range. Split lists are small by construction (one entry per region), so
the driver holds them, and each row finds its range by binary search in an array constant.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from tessera.functions.hashing import salt_number
from tessera.operators.ranking import exact_rank
from tessera.storage import shared_root

# Range tables up to this size become a constant of the plan; larger ones are joined by a sort.
INLINE_RANGES = 16384


class TooFewKeysError(ValueError):
    """Raised when a table has fewer distinct keys than the regions asked for."""


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bounds_up_to(key: Column | str, bounds: Sequence[str]) -> Column:
    """How many of the sorted ``bounds`` are <= the key; 0 for a null key."""
    if not bounds:
        return F.lit(0)
    array, n = F.lit(list(bounds)), len(bounds)
    steps = F.lit([1 << k for k in reversed(range(n.bit_length()))])
    return F.aggregate(
        steps, F.lit(0), lambda at, step: F.when((at + step <= n) & (F.get(array, at + step - 1) <= _col(key)), at + step).otherwise(at)
    )


def region_of(key: Column | str, splits: Sequence[str]) -> Column:
    """Region number of a key: how many split keys are <= the key (0 with no splits)."""
    splits = list(splits)
    if sorted(splits) != splits:
        raise ValueError("split keys must be sorted in binary order")
    return bounds_up_to(key, splits).cast("int")


def region_id_of(key: Column | str, starts: Sequence[tuple[str, int]]) -> Column:
    """``region_id`` of the range with the greatest start key <= key; null below the first start.

    ``starts`` is the list of (start_key, region_id) of a region table (see ``load_regions``).
    """
    starts = sorted(starts)
    if not starts:
        return F.lit(None).cast("int")
    return F.get(F.lit([region for _, region in starts]), bounds_up_to(key, [start for start, _ in starts]) - 1).cast("int")


def load_regions(regions: DataFrame) -> list[tuple[str, int]]:
    """(start_key, region_id) pairs of a region table, in key order: one per range of a table."""
    return sorted((r["start_key"], r["region_id"]) for r in regions.select("start_key", "region_id").collect())


def assign_region_ids(
    df: DataFrame, regions: DataFrame, key: str, name: str = "region_id", max_inline: int = INLINE_RANGES
) -> DataFrame:
    """Tag each row with the ``region_id`` of the range holding its key (greatest start <= key).

    ``regions`` has ``region_id`` and ``start_key``. A region table of at most ``max_inline``
    rows is compiled into the plan (``region_id_of``). A larger one is never brought to the
    driver: the distinct keys and the range starts are sorted together across the cluster
    (``region_ids_by_sort``) and the result is joined back on the key.
    """
    if regions.limit(max_inline + 1).count() <= max_inline:
        return df.withColumn(name, region_id_of(key, load_regions(regions)))
    keys = df.select(F.col(key).alias("_key")).distinct()
    tagged = region_ids_by_sort(keys, regions, "_key", name)
    return df.join(tagged.withColumnRenamed("_key", key), key, "left")


def region_ids_by_sort(keys: DataFrame, regions: DataFrame, key: str, name: str = "region_id") -> DataFrame:
    """Range lookup of distinct keys against any number of ranges, without a broadcast.

    Keys and range starts are range-partitioned and sorted together (a start sorts before an
    equal key), pinned with a checkpoint, and each key takes the last start before it: first
    inside its own partition (a window per partition, bounded by the partition size), else the
    last start of the partitions before it (one row per partition reaches the driver).
    """
    spark = keys.sparkSession
    shared_root(spark)
    starts = regions.select(
        F.col("start_key").alias(key), F.lit(0).alias("_is_key"), F.col("region_id").cast("int").alias("_rid")
    )
    probe = keys.select(F.col(key), F.lit(1).alias("_is_key"), F.lit(None).cast("int").alias("_rid"))
    pinned = (
        starts.unionByName(probe)
        .repartitionByRange(key, "_is_key")
        .sortWithinPartitions(key, "_is_key")
        .checkpoint(eager=True)
        .withColumn("_part", F.spark_partition_id())
    )
    last_starts = {
        r["_part"]: r["_rid"]
        for r in pinned.filter(F.col("_is_key") == 0).groupBy("_part").agg(F.max_by("_rid", F.col(key)).alias("_rid")).collect()
    }
    parts = sorted({r["_part"] for r in pinned.select("_part").distinct().collect()})
    carry, rows = None, []
    for p in parts:
        rows.append((p, carry))
        if p in last_starts:
            carry = last_starts[p]
    schema = StructType([StructField("_part", IntegerType(), False), StructField("_carry", IntegerType(), True)])
    carries = spark.createDataFrame(rows, schema)
    upto = Window.partitionBy("_part").orderBy(key, "_is_key").rowsBetween(Window.unboundedPreceding, 0)
    filled = pinned.withColumn("_last", F.last("_rid", ignorenulls=True).over(upto))
    # One row per partition: bounded by the partition count, so broadcasting it is safe.
    return (
        filled.filter(F.col("_is_key") == 1)
        .join(F.broadcast(carries), "_part")
        .select(F.col(key), F.coalesce("_last", "_carry").alias(name))
    )


def assign_regions(df: DataFrame, splits: Sequence[str], key: str = "row_key", name: str = "region") -> DataFrame:
    """Tag each row with the number of its key range under ``splits``."""
    return df.withColumn(name, region_of(key, splits))


def split_key_ranks(n_keys: int, regions: int) -> list[int]:
    """1-based ranks of the equal-depth split keys: ``step * i`` with ``step = n // regions``."""
    if regions < 1:
        raise ValueError("regions must be at least 1")
    if n_keys < regions:
        raise TooFewKeysError(f"{n_keys} distinct keys cannot fill {regions} regions")
    step = n_keys // regions
    return [step * i for i in range(1, regions)]


def split_keys(df: DataFrame, key: str, regions: int, already_distinct: bool = False) -> DataFrame:
    """Exact equal-depth split keys over the distinct values of ``key``.

    Sorts the N distinct keys in binary order and returns ``(split_no, split_key)`` for the keys
    of rank ``(N // regions) * i``, i = 1 .. regions-1. Fails with ``TooFewKeysError`` when N is
    less than ``regions``. Ranks come from ``exact_rank``, never from a single-task window.
    ``already_distinct`` skips the de-duplication shuffle for keys known to be unique.
    """
    keys = df.select(F.col(key).alias("_k"))
    if not already_distinct:
        keys = keys.distinct()
    ranked = exact_rank(keys, ["_k"], name="_rank")
    n = ranked.count()
    ranks = split_key_ranks(n, regions)
    spark = df.sparkSession
    if not ranks:
        return spark.createDataFrame([], "split_no int, split_key string")
    wanted = spark.createDataFrame([(i + 1, r) for i, r in enumerate(ranks)], "split_no int, _rank long")
    return (
        ranked.join(F.broadcast(wanted), "_rank")
        .select(F.col("split_no").cast("int"), F.col("_k").alias("split_key"))
    )


def collect_splits(splits: DataFrame) -> list[str]:
    """The split keys of a ``split_keys`` result, in order (one per region, so small)."""
    return [r["split_key"] for r in splits.orderBy("split_no").collect()]


def hex_splits(start: int, end: int, regions: int, width: int = 16) -> list[str]:
    """Equal-width boundaries ``start + i * ((end - start) // regions)``, i = 1 .. regions-1,
    printed as zero-padded lower-case hex of ``width`` digits."""
    if regions < 1:
        raise ValueError("regions must be at least 1")
    step = (end - start) // regions
    return [format(start + i * step, f"0{width}x") for i in range(1, regions)]


def partition_by_salt(df: DataFrame, key: str, modulus: int, name: str = "partition_id") -> DataFrame:
    """Route each row to the partition numbered by its key's salt bucket (0 .. modulus-1).

    Uses the bucket itself as the partition id, so partition i holds exactly the rows of salt i
    (a hash of the bucket number would mix buckets).
    """
    tagged = df.withColumn(name, salt_number(key, modulus))
    return tagged.repartitionById(modulus, F.col(name))
