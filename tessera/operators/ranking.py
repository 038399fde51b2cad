"""Exact global ranks without a single-task window.

A window with an ORDER BY and no PARTITION BY moves every row into one task. These helpers
rank rows across the whole cluster instead:

* ``exact_rank`` range-partitions the rows, pins the partitioning with a reliable checkpoint
  (so every later pass sees the same partition bounds), counts each partition, and adds the
  running count of the partitions before it to each row's position in its sorted partition.
  Only one count per partition reaches the driver.
* ``rank_within`` ranks rows inside each group by a numeric column the same way, with the
  chunk counts summed per group, so a hot group is cut into bounded chunks.
* ``rank_by_offset`` ranks lines of text files in (file, byte offset) order. Offsets give a
  natural, deterministic chunking (one chunk per ``chunk_bytes`` of a file), so each chunk is
  counted and ranked on its own and no checkpoint is needed. A chunk holds at most
  ``chunk_bytes`` of text, which bounds the size of every ranking task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tessera.storage import shared_root

_POSITION_BITS = 33
DEFAULT_CHUNK_BYTES = 1 << 26


def exact_rank(df: DataFrame, order: Sequence[str], name: str = "rank", partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based rank of each row in ``order`` (ascending, binary order for
    strings). Give a total order (unique ``order`` values) for ranks that do not depend on
    partitioning."""
    spark = df.sparkSession
    shared_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    pinned = df.repartitionByRange(n, *order).sortWithinPartitions(*order).checkpoint(eager=True)
    tagged = (
        pinned.withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_mid", _POSITION_BITS))
        .withColumn("_pos", F.col("_mid").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1)))
    )
    sizes = sorted(
        (r["_part"], r["_n"]) for r in tagged.groupBy("_part").agg((F.max("_pos") + 1).alias("_n")).collect()
    )
    offsets, running = [], 0
    for part, size in sizes:
        offsets.append((part, running))
        running += size
    schema = StructType([StructField("_part", LongType(), False), StructField("_offset", LongType(), False)])
    offset_df = spark.createDataFrame(offsets, schema)
    # One row per partition: bounded by the partition count, so broadcasting it is safe.
    return (
        tagged.join(F.broadcast(offset_df), "_part")
        .withColumn(name, F.col("_offset") + F.col("_pos") + F.lit(1))
        .drop("_mid", "_part", "_pos", "_offset")
    )


def rank_by_offset(
    df: DataFrame,
    file_col: str = "source_file",
    offset_col: str = "byte_offset",
    name: str = "id",
    chunk_bytes: int = DEFAULT_CHUNK_BYTES,
) -> DataFrame:
    """Add ``name``: the 1-based rank of each row in (file, offset) order, over all files.

    (file, offset) must be unique. Work: one partial aggregate of counts per chunk; running
    sums of the chunk counts inside each file (a window per file over its chunks) and of the
    file totals (one row per file, the only step that sees every file); and one shuffle that
    co-locates each chunk's rows for the join and the in-chunk row number.
    """
    chunked = df.withColumn("_chunk", F.floor(F.col(offset_col) / F.lit(chunk_bytes)).cast("bigint"))
    counts = chunked.groupBy(file_col, "_chunk").agg(F.count(F.lit(1)).alias("_n"))
    in_file = Window.partitionBy(file_col).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunk_starts = counts.select(file_col, "_chunk", F.coalesce(F.sum("_n").over(in_file), F.lit(0)).alias("_cs"))
    totals = counts.groupBy(file_col).agg(F.sum("_n").alias("_total"))
    files_before = Window.orderBy(file_col).rowsBetween(Window.unboundedPreceding, -1)
    file_starts = totals.select(file_col, F.coalesce(F.sum("_total").over(files_before), F.lit(0)).alias("_fs"))
    starts = chunk_starts.join(file_starts, file_col).select(
        file_col, "_chunk", (F.col("_fs") + F.col("_cs")).alias("_start")
    )
    in_chunk = Window.partitionBy(file_col, "_chunk").orderBy(offset_col)
    return (
        chunked.join(starts, [file_col, "_chunk"])
        .withColumn(name, (F.col("_start") + F.row_number().over(in_chunk)).cast("bigint"))
        .drop("_chunk", "_start")
    )


DEFAULT_CHUNK_IDS = 1 << 20


def rank_within(
    df: DataFrame,
    group: str,
    order: str | Sequence[str],
    name: str = "rank",
    chunk: int = DEFAULT_CHUNK_IDS,
    total: str | None = None,
) -> DataFrame:
    """Add ``name``: the 1-based rank of each row inside its ``group`` in ``order``.

    ``order`` is one column or several; the last must be numeric. (group, order) must be unique.
    A window partitioned by the group alone would put a hot group in one task. Here each group
    is cut into chunks: the leading order columns plus ``chunk`` consecutive values of the last
    one. Chunk counts are summed per group (one row per chunk), and rows are numbered inside
    their chunk, so no task holds more than one chunk of one group. With ``total``, each row
    also gets its group's row count.
    """
    cols = [order] if isinstance(order, str) else list(order)
    lead, last = cols[:-1], cols[-1]
    chunked = df.withColumn("_chunk", F.floor(F.col(last) / F.lit(chunk)).cast("bigint"))
    keys = [group, *lead, "_chunk"]
    counts = chunked.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(group).orderBy(*lead, "_chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(*keys, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    if total:
        starts = starts.join(counts.groupBy(group).agg(F.sum("_n").cast("bigint").alias(total)), group)
    in_chunk = Window.partitionBy(*keys).orderBy(last)
    return (
        chunked.join(starts, keys)
        .withColumn(name, (F.col("_start") + F.row_number().over(in_chunk)).cast("bigint"))
        .drop("_chunk", "_start")
    )
