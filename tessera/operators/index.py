"""Secondary indexes: value -> row key tables built from resolved cells.

An index table ``<table>-<field>`` has one row per indexed value; its key is the cell value and
its single cell ``INDEX:ROW`` holds the source row key. One pass over the cells feeds every
index, and the index name travels as a column so all indexes are written in one partitioned
write.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INDEX_FAMILY = "INDEX"
INDEX_QUALIFIER = "ROW"
INDEX_COLUMNS = ("index_table", "row_key", "family", "qualifier", "value")


def index_entries(cells: DataFrame, table: str, family: str, fields: Sequence[str]) -> DataFrame:
    """Invert every resolved cell of ``family`` whose qualifier is in ``fields``.

    Empty values are skipped (an index row needs a non-empty key); values are indexed as exact
    bytes, nothing trimmed or case-folded.
    """
    picked = cells.filter(
        (F.col("family") == F.lit(family)) & F.col("qualifier").isin(list(fields)) & (F.col("value") != F.lit(""))
    )
    return picked.select(
        F.concat(F.lit(f"{table}-"), F.col("qualifier")).alias("index_table"),
        F.col("value").alias("row_key"),
        F.lit(INDEX_FAMILY).alias("family"),
        F.lit(INDEX_QUALIFIER).alias("qualifier"),
        F.col("row_key").alias("value"),
    )


def index_cells(cells: DataFrame, table: str, family: str, fields: Sequence[str], unique: bool = True) -> DataFrame:
    """Index tables for ``fields`` of ``family``.

    ``unique=True`` keeps one entry per (index table, value): the greatest source row key in
    binary order, chosen by a partial-then-final aggregate, so a value shared by millions of
    rows never gathers in one task. ``unique=False`` keeps every distinct (value, source) pair.
    """
    entries = index_entries(cells, table, family, fields)
    if not unique:
        return entries.distinct()
    return entries.groupBy("index_table", "row_key").agg(
        F.lit(INDEX_FAMILY).alias("family"), F.lit(INDEX_QUALIFIER).alias("qualifier"), F.max("value").alias("value")
    )


def stale_entries(old_index: DataFrame, current_cells: DataFrame, family: str) -> DataFrame:
    """Entries of a non-unique index whose source row no longer holds the indexed value.

    ``current_cells`` are the resolved cells after the latest writes. An entry is stale when the
    source row's current cell (same family, qualifier = the index's field) differs from the
    indexed value; ``current_value`` is that cell's value, "" when it is empty or gone.
    """
    entries = old_index.select(
        "index_table",
        F.col("row_key").alias("indexed_value"),
        F.col("value").alias("source_key"),
        F.expr("substring(index_table, instr(index_table, '-') + 1)").alias("_field"),
    )
    current = current_cells.filter(F.col("family") == F.lit(family)).select(
        F.col("row_key").alias("source_key"), F.col("qualifier").alias("_field"), F.col("value").alias("_now")
    )
    joined = entries.join(current, ["source_key", "_field"], "left")
    return joined.filter(F.col("_now").isNull() | (F.col("_now") != F.col("indexed_value"))).select(
        "index_table", "indexed_value", "source_key", F.coalesce(F.col("_now"), F.lit("")).alias("current_value")
    )
