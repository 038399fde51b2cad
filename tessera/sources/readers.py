"""Readers for the loaders' inputs.

* ``read_table``: one named Parquet table in a folder of tables.
* ``read_records``: typed records (ORC or Parquet), including ``key=value`` folder layouts such
  as ``year=2025/month=01``, read by column name with partition discovery.
* ``read_lines``: text files as lines, each with its file and byte offset, so loaders can order
  records by their place in the input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LINE_COLUMNS = ("source_file", "byte_offset", "line")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_records(
    spark: SparkSession,
    path: str | Sequence[str],
    fmt: str = "orc",
    columns: Sequence[str] | None = None,
    base_path: str | None = None,
) -> DataFrame:
    """Typed records from ORC or Parquet files under ``path``; partition folders become columns."""
    reader = spark.read.format(fmt)
    if base_path:
        reader = reader.option("basePath", base_path)
    df = reader.load(path if isinstance(path, str) else list(path))
    return df.select(*columns) if columns else df


def read_lines(spark: SparkSession, path: str | Sequence[str], line_end_bytes: int = 1) -> DataFrame:
    """Lines of text files: ``source_file``, ``byte_offset`` and ``line`` (no line end).

    Offsets are the byte position of each line in its file. They are exact for files read in one
    split (files up to ``spark.sql.files.maxPartitionBytes``). In a later split of a larger file
    the reader cannot see the bytes of the line that straddles the split start, so offsets
    there are shifted by a constant: order within and across splits is still exact, which is
    what loaders rely on. The running sum works per split, so no task holds more than one split.
    Lines end at "\n"; a "\r" before it (CRLF files) is counted in the offsets and removed from
    the text.
    """
    paths = [path] if isinstance(path, str) else list(path)
    return lines_with_offsets(text_with_splits(spark.read.option("lineSep", "\n").text(paths)), line_end_bytes)


def text_with_splits(text: DataFrame) -> DataFrame:
    """The rows of a text source with the file and split each line came from."""
    return text.select(
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.col("value").alias("line"),
    )


def lines_with_offsets(lines: DataFrame, line_end_bytes: int = 1) -> DataFrame:
    """Give rows of ``text_with_splits`` their byte offsets (see ``read_lines``).

    Works on a batch DataFrame, including a micro-batch of a text file stream: the rows of one
    split arrive together and in file order, which is what the running sum relies on.
    """
    raw = lines.withColumn("_pos", F.monotonically_increasing_id())
    size = F.octet_length(F.col("line")) + F.lit(line_end_bytes)
    before = Window.partitionBy("source_file", "_split").orderBy("_pos").rowsBetween(Window.unboundedPreceding, -1)
    return raw.select(
        "source_file",
        (F.col("_split") + F.coalesce(F.sum(size).over(before), F.lit(0))).cast("bigint").alias("byte_offset"),
        # Lines are cut at "\n" only, so a CRLF line still holds its "\r" when its bytes are
        # counted above; it is dropped from the text here.
        F.regexp_replace(F.col("line"), "\r$", "").alias("line"),
    )
