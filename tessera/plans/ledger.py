"""Merchant ledger CSV loads (``ledger_lines``): 13-field lines under hashed row keys.

A line is split at every comma after its trailing commas are dropped (no quoting) and is
accepted only with exactly 13 fields. Accepted lines are numbered 1, 2, ... in
(source_file, byte_offset) order; the number and a fixed load time give each line a 16-byte
spread key, so consecutive lines land in different key ranges. A configured column mapping
says which field feeds which (family, qualifier).
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tessera.functions.hashing import hashed_id_key
from tessera.functions.text import field, plain_amount
from tessera.operators.cells import select_cells
from tessera.operators.layout import collect_splits, split_keys
from tessera.operators.ranking import rank_by_offset
from tessera.operators.records import with_fields
from tessera.plans.lines import Mapping, load_mapping, mapped_cells, per_file_counts, quarantine
from tessera.sinks.keyed_table import lookup_rows, range_partitioned, read_cells, write_load, write_partitioned
from tessera.plans.sql import compose
from tessera.sources.readers import read_table
from tessera.storage import run_folder, stored

log = logging.getLogger(__name__)

TARGET_TABLE = "dmbout"
LEDGER_FIELDS = 13
# Load time stamped into every hashed key of a ledger load (2026-01-01 00:00:00 UTC, in ms).
LOAD_TIME_MS = 1767225600000
SPLIT_REGIONS = 10
# Members to look up: ordinary ones, one with very many rows, and one that differs by a space.
MEMBERS = ("30000000001", "30000001002", "100000000001", "30000000001 ")
LOOKUP_KEYS = 1000
CELL_COLUMNS = ("row_key_hex", "family", "qualifier", "value")


def read_ledger(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ledger_lines")


def read_mapping(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "column_mapping")


def split_ledger(lines: DataFrame) -> DataFrame:
    """Lines with ``fields`` and ``n_fields`` (trailing commas dropped, no quoting)."""
    return with_fields(lines, sep=",")


def keyed_lines(lines: DataFrame, load_time_ms: int = LOAD_TIME_MS) -> DataFrame:
    """Accepted lines numbered in (source_file, byte_offset) order, with their hashed key.

    ``lines`` may already carry ``fields`` (from ``split_ledger``); otherwise they are split here.
    """
    split = lines if "n_fields" in lines.columns else split_ledger(lines)
    accepted = split.filter(F.col("n_fields") == LEDGER_FIELDS).select(
        "source_file", "byte_offset", "fields"
    )
    numbered = rank_by_offset(accepted, name="id")
    return numbered.withColumn("row_key", hashed_id_key("id", F.lit(load_time_ms)))


def ledger_cells(keyed: DataFrame, mapping: Mapping, keep=()) -> DataFrame:
    """One cell per accepted line and mapping entry, carrying the line number as its version."""
    return mapped_cells(keyed.withColumn("version", F.struct("id")), mapping, keep=("version", *keep))


def load_ledger(spark: SparkSession, lines: DataFrame, mapping_df: DataFrame, table: str, load_id: str, key_filters: bool = False) -> dict:
    """Load ledger lines into the keyed cell table at ``table``; returns lines read and accepted."""
    mapping = load_mapping(mapping_df, TARGET_TABLE, LEDGER_FIELDS)
    obs = Observation(f"ledger_load_{load_id}")
    observed = split_ledger(lines).observe(
        obs, F.count(F.lit(1)).alias("lines_read"), F.count_if(F.col("n_fields") == LEDGER_FIELDS).alias("lines_accepted")
    )
    cells = ledger_cells(range_partitioned(keyed_lines(observed)), mapping, keep=("region",))
    write_load(cells, table, load_id, (), counts=lambda: obs.get, resolved=True, prepartitioned=True, key_filters=key_filters)
    counts = obs.get
    log.info("ledger load %s: %s", load_id, counts)
    return counts


def read_ledger_table(spark: SparkSession, table: str) -> DataFrame:
    return read_cells(spark, table).select(F.hex("row_key").alias("row_key_hex"), "family", "qualifier", "value")


def load_ledger_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Every ledger line into a keyed cell table with hashed keys and the configured mapping."""
    table = run_folder(spark, "ledger")
    load_ledger(spark, read_ledger(spark, folder), read_mapping(spark, folder), table, "full")
    return read_ledger_table(spark, table)


def load_ledger_month(spark: SparkSession, folder: str, year: int = 2025, month: int = 1) -> DataFrame:
    """The documented run: only one month's folder is loaded; its lines are numbered from 1."""
    part = f"/year={year:04d}/month={month:02d}/"
    lines = read_ledger(spark, folder).filter(F.col("source_file").contains(part))
    table = run_folder(spark, "ledger_month")
    load_ledger(spark, lines, read_mapping(spark, folder), table, f"{year:04d}{month:02d}")
    return read_ledger_table(spark, table)


def ledger_load_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per ledger file: lines read, accepted and rejected by the 13-field rule."""
    lines = split_ledger(read_ledger(spark, folder))
    return per_file_counts(
        lines, F.col("n_fields") == LEDGER_FIELDS, ("lines_read", "lines_accepted", "lines_rejected")
    )


def ledger_member_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per month folder and member, ledger lines read, accepted and rejected by the 13-field rule.

    The month is read from the file's ``year=YYYY/month=MM`` folder and the member from the
    line's third field ("" when the line is shorter), so members whose exports break the rule
    stand out. One partial-then-final aggregate: a member with a large share of the lines costs
    one row per task before the shuffle.
    """
    lines = split_ledger(read_ledger(spark, folder))
    ok = F.col("n_fields") == LEDGER_FIELDS
    keyed = lines.select(
        F.regexp_extract("source_file", r"year=(\d{4})", 1).cast("int").alias("year"),
        F.regexp_extract("source_file", r"month=(\d{2})", 1).cast("int").alias("month"),
        field("fields", 2).alias("member_id"),
        ok.alias("_ok"),
    )
    return keyed.groupBy("year", "month", "member_id").agg(
        F.count(F.lit(1)).alias("lines_read"),
        F.count_if(F.col("_ok")).alias("lines_accepted"),
        F.count_if(~F.col("_ok")).alias("lines_rejected"),
    )


def monthly_statement(lines: DataFrame) -> DataFrame:
    """Money in, money out and closing balance per member and month, from lines of ledger files.

    ``lines`` needs a ``line`` column. Lines equal in all fields, such as a file sent twice, count
    once. An amount that is no plain number, such as ``--``, is 0. The closing balance is that of
    the latest record of the month.
    """
    fields = split_ledger(lines.select("line")).filter(F.col("n_fields") == LEDGER_FIELDS).select("fields").distinct()
    at = lambda k: F.get(F.col("fields"), k)
    return fields.groupBy(at(2).alias("member_id"), at(0).alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(plain_amount(at(7))).cast("decimal(38,2)").alias("total_in"),
        F.sum(plain_amount(at(8))).cast("decimal(38,2)").alias("total_out"),
        F.max(F.struct(at(4).alias("time"), at(6).alias("balance")))["balance"].alias("closing_balance"),
    )


def ledger_rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines the 13-field rule rejects, unchanged, with their field count, in a quarantine folder."""
    rejected = split_ledger(read_ledger(spark, folder)).filter(F.col("n_fields") != LEDGER_FIELDS).select(
        "source_file", "byte_offset", "line", F.col("n_fields").cast("int").alias("fields")
    )
    return quarantine(spark, rejected, "ledger_rejected")


def index_ledger_members(spark: SparkSession, folder: str) -> DataFrame:
    """Load the ledger table, then index its f:member_id cells, keeping every row key per member."""
    table = run_folder(spark, "ledger_for_index")
    load_ledger(spark, read_ledger(spark, folder), read_mapping(spark, folder), table, "full")
    return member_index(spark, table).select("index_table", "member_id", F.hex("row_key").alias("row_key_hex"))


def member_index(spark: SparkSession, table: str) -> DataFrame:
    """Write the member index of the ledger table at ``table``: every row key per member, sorted by both."""
    name = f"{TARGET_TABLE}-member_id"
    members = select_cells(read_cells(spark, table), "f", ["member_id"]).filter(F.col("value") != "")
    entries = members.select(F.lit(name).alias("index_table"), F.col("value").alias("member_id"), "row_key")
    return write_partitioned(entries, run_folder(spark, "ledger_index"), "index_table", ("member_id", "row_key"), [name])


def rows_of_members(spark: SparkSession, table: str, index: DataFrame, members: Sequence[str]) -> DataFrame:
    """The cells of all ledger rows of ``members``, found through the member index of ``table``.

    The row keys of members with few rows go to the scan, which skips every file whose Bloom filter has none
    of them. Rows of a member with more than ``LOOKUP_KEYS`` lie in nearly all files, so they are joined.
    """
    entries = index.filter(F.col("member_id").isin(list(members))).select("member_id", "row_key")
    sizes = {r["member_id"]: r["count"] for r in entries.groupBy("member_id").count().collect()}
    rare = [m for m, n in sizes.items() if n <= LOOKUP_KEYS]
    keys = [bytes(r["row_key"]) for r in entries.filter(F.col("member_id").isin(rare)).select("row_key").collect()]
    columns = ["member_id", "row_key", "family", "qualifier", "value"]
    is_rare = F.col("member_id").isin(rare)
    found = read_cells(spark, table).join(entries.filter(~is_rare), "row_key").select(*columns)
    if keys:
        found = found.union(lookup_rows(spark, table, keys).join(entries.filter(is_rare), "row_key").select(*columns))
    return found


def find_ledger_rows_by_member(spark: SparkSession, folder: str, members: Sequence[str] = MEMBERS) -> DataFrame:
    """Every stored ledger row of a few members, from a table whose hashed keys are spread over all files."""
    table = run_folder(spark, "ledger_lookup")
    load_ledger(spark, read_ledger(spark, folder), read_mapping(spark, folder), table, "full", key_filters=True)
    found = rows_of_members(spark, table, member_index(spark, table), members)
    return found.select("member_id", F.hex("row_key").alias("row_key_hex"), "family", "qualifier", "value")


def hashed_bulk_load(spark: SparkSession, folder: str, regions: int = SPLIT_REGIONS) -> DataFrame:
    """Ledger cells under hashed keys, bulk written in ``regions`` equal-depth key ranges.

    Split keys are exact ranks over the distinct keys (fails when keys are fewer than regions);
    each range is one folder and each file is sorted by (key, family, qualifier).
    """
    mapping = load_mapping(read_mapping(spark, folder), TARGET_TABLE, LEDGER_FIELDS)
    keyed = stored(keyed_lines(read_ledger(spark, folder)), "ledger_keyed")
    # The keys are exactly hashed(id, load time) for id = 1 .. N, one per accepted line, so the
    # split keys are computed over that id range instead of ranking the lines a second time.
    ids = spark.range(1, keyed.count() + 1).select(hashed_id_key("id", F.lit(LOAD_TIME_MS)).alias("row_key"))
    splits = [bytes(s) for s in collect_splits(split_keys(ids, "row_key", regions, already_distinct=True))]
    parted = range_partitioned(keyed, splits)
    cells = mapped_cells(parted, mapping, keep=("region",)).sortWithinPartitions(
        "region", "row_key", "family", "qualifier"
    )
    path = run_folder(spark, "ledger_bulk")
    cells.write.mode("overwrite").partitionBy("region").parquet(path)
    return spark.read.parquet(path).select("region", F.hex("row_key").alias("row_key_hex"), "family", "qualifier", "value")


# ---------------------------------------------------------------- expected-result SQL (DuckDB)

_ALL_LINES = {"lines": "ledger_lines"}
_MONTH_LINES = {"lines": "(SELECT * FROM ledger_lines WHERE contains(source_file, '/year=2025/month=01/'))"}

MONTHLY_STATEMENT_SQL = compose("ledger_monthly_statement")
LEDGER_CELLS_SQL = compose("ledger_keyed_lines", "ledger_cells", **_ALL_LINES)
LEDGER_MONTH_CELLS_SQL = compose("ledger_keyed_lines", "ledger_cells", **_MONTH_LINES)
LEDGER_RANGE_CELLS_SQL = compose("ledger_keyed_lines", "ledger_bulk_cells", **_ALL_LINES)
MEMBER_ROWS_SQL = compose("ledger_keyed_lines", "ledger_member_rows", members=", ".join(map(repr, MEMBERS)), **_ALL_LINES)
LEDGER_MEMBER_INDEX_SQL = compose("ledger_keyed_lines", "ledger_member_index", **_ALL_LINES)
LEDGER_FILE_COUNTS_SQL = compose("ledger_file_counts")
LEDGER_REJECTED_SQL = compose("ledger_rejected")
LEDGER_MEMBER_COUNTS_SQL = compose("ledger_member_counts")
