"""Basic payment CSV loads (``daily_lines``): one row per source, day and member.

A line is split at every comma after its trailing commas are dropped. It needs at least 11 of
the 12 basic fields (a missing ``trade_type`` reads as ""; fields past the 12th are ignored),
non-empty member, time and source, and a time of at least a day (10 characters). The key is
``<source_id>_<day>_<member_id>``; of several lines with one key, the latest in
(source_file, byte_offset) order wins. Rejected lines go to a quarantine folder with the first
rule they break.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tessera.operators.cells import latest_records, to_cells, with_winner
from tessera.operators.keys import day_key
from tessera.operators.records import first_broken_rule, name_fields, with_fields
from tessera.plans.lines import quarantine
from tessera.plans.paybill import BASIC_FIELDS
from tessera.sinks.keyed_table import range_partitioned, read_latest, write_load
from tessera.plans.sql import compose
from tessera.sources.readers import read_table
from tessera.storage import run_folder

log = logging.getLogger(__name__)

MIN_FIELDS = 11
CELL_COLUMNS = ("row_key", "family", "qualifier", "value")
VERSION = ("source_file", "byte_offset")


def read_daily(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "daily_lines")


def _field_no(n: int) -> Column:
    # Fields are numbered from 1 in the load rules.
    return F.coalesce(F.get(F.col("fields"), n - 1), F.lit(""))


def rejection_rules() -> dict[str, Column]:
    """The load's rules in order; a line is dropped for the first one it breaks."""
    member, time, source = _field_no(2), _field_no(3), _field_no(8)
    return {
        "too_few_fields": F.col("n_fields") < F.lit(MIN_FIELDS),
        "empty_member": member == F.lit(""),
        "empty_time": time == F.lit(""),
        "empty_source": source == F.lit(""),
        "short_time": F.length(time) < F.lit(10),
    }


def classified(lines: DataFrame) -> DataFrame:
    """Lines with ``fields``, ``n_fields`` and ``reason`` (null for an accepted line)."""
    return with_fields(lines, sep=",").withColumn("reason", first_broken_rule(rejection_rules()))


def daily_records(split: DataFrame) -> DataFrame:
    """Accepted lines (of ``classified`` output) as named basic fields with their day key and
    line position."""
    ok = split.filter(F.col("reason").isNull())
    named = name_fields(ok, BASIC_FIELDS, keep=VERSION)
    return named.withColumn("row_key", day_key("source_id", "detail_create_date", "member_id"))


def daily_winners(split: DataFrame) -> DataFrame:
    """Per key, the accepted line latest in (source_file, byte_offset) order, with its version."""
    winners = latest_records(daily_records(split), "row_key", VERSION, BASIC_FIELDS)
    return winners.withColumn("version", F.struct(*VERSION))


def daily_cells(lines: DataFrame) -> DataFrame:
    """Winning record per key as 12 family-b cells, versioned by the line position."""
    return to_cells(daily_winners(classified(lines)), {"b": {c: c for c in BASIC_FIELDS}}, keep=("version",))


def load_daily(lines: DataFrame, table: str, load_id: str) -> dict:
    """Load daily lines into the keyed table at ``table``; returns lines read, accepted, dropped."""
    obs = Observation(f"daily_load_{load_id}")
    split = classified(lines).observe(
        obs,
        F.count(F.lit(1)).alias("lines_read"),
        F.count_if(F.col("reason").isNull()).alias("lines_accepted"),
        F.count_if(F.col("reason").isNotNull()).alias("lines_dropped"),
    )
    winners = range_partitioned(daily_winners(split))
    cells = to_cells(winners, {"b": {c: c for c in BASIC_FIELDS}}, keep=("version", "region"))
    write_load(cells, table, load_id, (), counts=lambda: obs.get, resolved=True, prepartitioned=True)
    counts = obs.get
    log.info("daily load %s: %s", load_id, counts)
    return counts


def read_daily_table(spark: SparkSession, table: str) -> DataFrame:
    return read_latest(spark, table).select(*CELL_COLUMNS)


def load_daily_text(spark: SparkSession, folder: str) -> DataFrame:
    """All basic payment lines into family b, keyed by source, day and member, read back."""
    table = run_folder(spark, "daily")
    load_daily(read_daily(spark, folder), table, "full")
    return read_daily_table(spark, table)


def daily_key_overwrites(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted daily lines lost to a later line of the same (source, day, member) key.

    One row per losing line with its key and the position of the winning line.
    """
    records = with_winner(daily_records(classified(read_daily(spark, folder))).select("row_key", *VERSION), "row_key", VERSION, "_w")
    records = records.withColumns({"winner_file": F.col("_w.source_file"), "winner_offset": F.col("_w.byte_offset")})
    lost = (F.col("source_file") != F.col("winner_file")) | (F.col("byte_offset") != F.col("winner_offset"))
    return records.filter(lost).select("source_file", "byte_offset", "row_key", "winner_file", "winner_offset")


def daily_load_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per daily file: lines read, accepted and dropped, and lines dropped for each rule."""
    c = classified(read_daily(spark, folder))
    per_rule = [F.count_if(F.col("reason") == F.lit(rule)).alias(rule) for rule in rejection_rules()]
    return c.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines_read"),
        F.count_if(F.col("reason").isNull()).alias("lines_accepted"),
        F.count_if(F.col("reason").isNotNull()).alias("lines_dropped"),
        *per_rule,
    )


def daily_rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines the daily load drops, unchanged, with the first rule each breaks."""
    rejected = classified(read_daily(spark, folder)).filter(F.col("reason").isNotNull()).select(
        "source_file", "byte_offset", "line", "reason"
    )
    return quarantine(spark, rejected, "daily_rejected")


# ---------------------------------------------------------------- expected-result SQL (DuckDB)

DAILY_CELLS_SQL = compose("daily_classified", "daily_cells")
DAILY_REJECTED_SQL = compose("daily_classified", "daily_rejected")
DAILY_FILE_COUNTS_SQL = compose("daily_classified", "daily_file_counts")
DAILY_OVERWRITES_SQL = compose("daily_classified", "daily_overwrites")
