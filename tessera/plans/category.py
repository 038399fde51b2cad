"""Category TSV bulk import (``category_lines``): seven tab-separated fields per category.

A line is cut at tabs into at most seven fields, the seventh keeping any further tabs; only
lines giving exactly seven are kept (empty fields allowed). The key is the id text. Of several
lines with one id, the one with the greatest ``utime`` (text order) wins, ties going to the
later (source_file, byte_offset). The winner's seven fields become family ``f`` cells, written
as key-sorted files in non-overlapping key ranges.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tessera.operators.cells import latest_records, to_cells
from tessera.operators.hierarchy import climb
from tessera.operators.layout import collect_splits, split_keys
from tessera.operators.records import name_fields, with_bounded_fields
from tessera.plans.lines import quarantine
from tessera.sinks.keyed_table import range_partitioned, read_latest, write_load
from tessera.plans.sql import compose
from tessera.sources.readers import read_table
from tessera.storage import run_folder, stored

log = logging.getLogger(__name__)

# Fields of a category line, in file order.
CATEGORY_FIELDS = ("id", "name", "level", "pid", "ctime", "utime", "remark")
FAMILY = "f"
N_FIELDS = 7
REGIONS = 8
CELL_COLUMNS = ("row_key", "family", "qualifier", "value")
VERSION = ("utime", "source_file", "byte_offset")


def read_categories(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "category_lines")


def split_categories(lines: DataFrame) -> DataFrame:
    return with_bounded_fields(lines, N_FIELDS, sep="\t")


def category_records(split: DataFrame) -> DataFrame:
    kept = split.filter(F.col("n_fields") == N_FIELDS)
    return name_fields(kept, CATEGORY_FIELDS, keep=("source_file", "byte_offset")).withColumn("row_key", F.col("id"))


def category_cells(split: DataFrame) -> DataFrame:
    """Winning line per id as seven family-f cells, versioned by (utime, file, offset)."""
    winners = latest_records(category_records(split), "row_key", VERSION, CATEGORY_FIELDS)
    with_version = winners.withColumn("version", F.struct(*VERSION))
    return to_cells(with_version, {FAMILY: {c: c for c in CATEGORY_FIELDS}}, keep=("version",))


def import_categories(lines: DataFrame, table: str, load_id: str, regions: int = REGIONS) -> dict:
    """Bulk import category lines into ``table`` in up to ``regions`` equal-depth key ranges.

    Returns the lines read and kept. Replaying ``load_id`` replaces that load's folder only.
    """
    obs = Observation(f"category_import_{load_id}")
    split = split_categories(lines).observe(
        obs, F.count(F.lit(1)).alias("lines_read"), F.count_if(F.col("n_fields") == N_FIELDS).alias("lines_kept")
    )
    winners = stored(latest_records(category_records(split), "row_key", VERSION, CATEGORY_FIELDS), "category_records")
    counts = obs.get
    regions = min(regions, winners.count())  # no more ranges than keys
    splits = collect_splits(split_keys(winners, "row_key", regions, already_distinct=True)) if regions else []
    parted = range_partitioned(winners, splits).withColumn("version", F.struct(*VERSION))
    cells = to_cells(parted, {FAMILY: {c: c for c in CATEGORY_FIELDS}}, keep=("version", "region"))
    write_load(cells, table, load_id, splits, counts=counts, resolved=True, prepartitioned=True)
    log.info("category import %s: %s", load_id, counts)
    return counts


def read_category_table(spark: SparkSession, table: str) -> DataFrame:
    return read_latest(spark, table).select(*CELL_COLUMNS)


def import_category_tsv(spark: SparkSession, folder: str) -> DataFrame:
    """Bulk import of every category line, read back as resolved cells."""
    table = run_folder(spark, "categories")
    import_categories(read_categories(spark, folder), table, "full")
    return read_category_table(spark, table)


def category_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Where each category stands in the tree: its top ancestor, depth and path of names.

    ``status`` is ``rooted``, ``orphan`` if the top names a parent that does not exist, or ``cycle``, also
    below one; a cycle has no top, depth or path.
    """
    winners = latest_records(category_records(split_categories(read_categories(spark, folder))), "row_key", VERSION, CATEGORY_FIELDS)
    nodes = stored(winners.select("id", "name", F.when(F.col("pid") != "0", F.col("pid")).alias("pid")), "category_nodes")
    ways = climb(nodes, "id", "pid", "name")
    status = F.when(F.col("top").isNull(), "cycle").when(F.col("beyond").isNull(), "rooted").otherwise("orphan")
    return ways.select(F.col("node").alias("id"), status.alias("status"), F.col("top").alias("top_id"), "depth", "path")


def category_load_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per category file: lines read, kept and dropped by the seven-field rule, distinct kept ids."""
    split = split_categories(read_categories(spark, folder))
    kept = F.col("n_fields") == N_FIELDS
    return split.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines_read"),
        F.count_if(kept).alias("lines_kept"),
        F.count_if(~kept).alias("lines_dropped"),
        F.count_distinct(F.when(kept, F.get(F.col("fields"), 0))).alias("distinct_ids"),
    )


def category_rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines giving fewer than seven fields, unchanged, with their field count."""
    rejected = split_categories(read_categories(spark, folder)).filter(F.col("n_fields") < N_FIELDS).select(
        "source_file", "byte_offset", "line", F.col("n_fields").cast("int").alias("fields")
    )
    return quarantine(spark, rejected, "category_rejected")


# ---------------------------------------------------------------- expected-result SQL (DuckDB)

CATEGORY_CELLS_SQL = compose("category_split", "category_cells")
CATEGORY_PATHS_SQL = compose("category_paths")
CATEGORY_FILE_COUNTS_SQL = compose("category_split", "category_file_counts")
CATEGORY_REJECTED_SQL = compose("category_split", "category_rejected")
