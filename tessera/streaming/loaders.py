"""Continuous loads with Structured Streaming.

Every loader reads a folder of arriving files as a file stream and applies each micro-batch to a
keyed table with ``foreachBatch``:

* A micro-batch becomes one load named by its stream and batch id. When a query restarts from its
  checkpoint, Structured Streaming replays an unfinished batch with the same id and the same
  files, so the replay replaces its own load: no loss, no doubles. Streams of different names can
  feed one table.
* Cells carry the version the batch load uses (a record's (year, month, id), a line's
  (file, offset), a put's (batch, seq)), and readers resolve the newest version per cell. The
  final table is therefore the same whatever order the files arrive in and however they are cut
  into micro-batches.
* Rejected records are counted into the load's commit record, never fatal.

``trigger(availableNow=True)`` processes everything present and stops; pass ``trigger=None``
with ``wait=False`` to keep a query running and get its handle.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tessera.functions.hashing import hashed_id_key
from tessera.operators.cells import CONTACT_VERSION, latest
from tessera.operators.index import index_entries
from tessera.operators.layout import collect_splits, split_keys
from tessera.operators.ranking import rank_by_offset
from tessera.plans import category, daily, ledger, paybill
from tessera.plans.lines import load_mapping
from tessera.sinks.keyed_table import cells_of_keys, committed_loads, read_cells, read_latest, records_in_order, write_load
from tessera.sources.readers import lines_with_offsets, text_with_splits

log = logging.getLogger(__name__)

BatchFn = Callable[[DataFrame, int], None]


def file_stream(spark: SparkSession, source: str, schema: StructType | None, fmt: str = "parquet", files_per_batch: int | None = None) -> DataFrame:
    """A stream of the rows of files arriving in ``source``.

    ``fmt='text'`` reads raw text files: each row is a line with the file and split it came
    from; ``as_lines`` turns a micro-batch of it into (source_file, byte_offset, line).
    """
    reader = spark.readStream.format(fmt)
    if fmt == "text":
        reader = reader.option("lineSep", "\n")
    else:
        reader = reader.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.load(source)
    return text_with_splits(stream) if fmt == "text" else stream


def as_lines(fmt: str, apply: BatchFn) -> BatchFn:
    """Wrap a micro-batch function over lines so it also takes micro-batches of raw text."""
    if fmt != "text":
        return apply
    return lambda batch, batch_id: apply(lines_with_offsets(batch), batch_id)


def run_stream(stream: DataFrame, apply: BatchFn, checkpoint: str, wait: bool = True, trigger: dict | None = None) -> StreamingQuery:
    """Run ``apply`` on every micro-batch, with progress kept in ``checkpoint``."""
    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    query = writer.start()
    if wait:
        query.awaitTermination()
        if query.exception():
            raise RuntimeError(f"stream failed: {query.exception()}")
    return query


def _load_id(stream: str, batch_id: int) -> str:
    return f"{stream}-mb{batch_id:010d}"


def apply_cells(
    table: str,
    stream: str,
    make_cells: Callable[[DataFrame], DataFrame],
    counts: Callable[[DataFrame], dict] | None = None,
    observation: Callable[[str], tuple[Observation, list[Column]]] | None = None,
    **options,
) -> BatchFn:
    """A micro-batch function writing ``make_cells(batch)`` as the batch's own load of ``table``.

    ``observation`` makes the load's counts from its id; they are taken while the batch is written, in
    the same pass. ``counts`` counts the batch on its own, which keeps the batch in memory or on disk
    meanwhile. ``options`` go to ``write_load``.
    """

    def apply_observed(batch: DataFrame, batch_id: int) -> None:
        load_id = _load_id(stream, batch_id)
        seen, metrics = observation(load_id)
        write_load(make_cells(batch.observe(seen, *metrics)), table, load_id, counts=lambda: seen.get, **options)
        log.info("micro-batch %s of %s: %s", batch_id, table, seen.get)

    def apply(batch: DataFrame, batch_id: int) -> None:
        # Counted and written: persist the micro-batch so its files are read once.
        batch.persist()
        try:
            tally = counts(batch) if counts else None
            write_load(make_cells(batch), table, _load_id(stream, batch_id), counts=tally, **options)
        finally:
            batch.unpersist()
        if tally:
            log.info("micro-batch %s of %s: %s", batch_id, table, tally)

    return apply_observed if observation else apply


def resolved_table(spark: SparkSession, table: str, version: tuple[str, ...] = ("version",)) -> DataFrame:
    """Resolved cells of a streamed table."""
    return read_latest(spark, table, version)


# ---------------------------------------------------------------- payment records


def stream_paybill(spark: SparkSession, source: str, table: str, schema: StructType, files_per_batch: int = 1) -> DataFrame:
    """Continuous wide payment load: record files arriving in ``source`` into ``table``."""
    cells = lambda batch: paybill.versioned_cells(records_in_order(paybill.winning_records(batch)), keep=("region",))
    apply = apply_cells(table, "paybill", cells, observation=paybill.load_observation, splits=(), resolved=True, in_order=True)
    run_stream(file_stream(spark, source, schema, files_per_batch=files_per_batch), apply, f"{table}/_stream")
    return resolved_table(spark, table).select(*paybill.CELL_COLUMNS)


# ---------------------------------------------------------------- text lines


def stream_daily(
    spark: SparkSession, source: str, table: str, schema: StructType | None, files_per_batch: int = 1, fmt: str = "parquet"
) -> DataFrame:
    """Continuous basic payment CSV load: files of lines arriving in ``source`` into ``table``.

    ``fmt='text'`` reads the raw CSV files; otherwise files of (source_file, byte_offset, line).
    """
    def counts(batch: DataFrame) -> dict:
        c = daily.classified(batch)
        row = c.agg(F.count(F.lit(1)).alias("lines_read"), F.count_if(F.col("reason").isNotNull()).alias("lines_dropped")).first()
        return row.asDict()

    apply = as_lines(fmt, apply_cells(table, "daily", daily.daily_cells, counts))
    run_stream(file_stream(spark, source, schema, fmt, files_per_batch), apply, f"{table}/_stream")
    return resolved_table(spark, table).select(*daily.CELL_COLUMNS)


def stream_categories(
    spark: SparkSession, source: str, table: str, schema: StructType | None, files_per_batch: int = 1, fmt: str = "parquet"
) -> DataFrame:
    """Continuous category TSV import: files of lines arriving in ``source`` into ``table``.

    ``fmt='text'`` reads the raw TSV files; otherwise files of (source_file, byte_offset, line).
    """
    def counts(batch: DataFrame) -> dict:
        split = category.split_categories(batch)
        row = split.agg(
            F.count(F.lit(1)).alias("lines_read"), F.count_if(F.col("n_fields") == category.N_FIELDS).alias("lines_kept")
        ).first()
        return row.asDict()

    apply = as_lines(fmt, apply_cells(table, "categories", lambda b: category.category_cells(category.split_categories(b)), counts))
    run_stream(file_stream(spark, source, schema, fmt, files_per_batch), apply, f"{table}/_stream")
    return resolved_table(spark, table).select(*category.CELL_COLUMNS)


def stream_ledger(
    spark: SparkSession,
    source: str,
    table: str,
    schema: StructType | None,
    mapping: DataFrame,
    files_per_batch: int = 1,
    fmt: str = "parquet",
) -> DataFrame:
    """Continuous ledger CSV load: lines of newly arriving files get the next line numbers.

    Numbers continue from the accepted lines of the committed micro-batches, in
    (source_file, byte_offset) order within a micro-batch; a replayed micro-batch that already
    committed is skipped, so numbers are never reused.
    """
    mapping_spec = load_mapping(mapping, ledger.TARGET_TABLE, ledger.LEDGER_FIELDS)

    def apply(batch: DataFrame, batch_id: int) -> None:
        done = committed_loads(spark, table)
        if _load_id("ledger", batch_id) in done:
            return
        before = sum(int(r.get("lines_accepted", 0)) for r in done.values())
        split = ledger.split_ledger(batch).persist()
        try:
            accepted = split.filter(F.col("n_fields") == ledger.LEDGER_FIELDS).select("source_file", "byte_offset", "fields")
            numbered = rank_by_offset(accepted, name="_local").withColumn("id", F.col("_local") + F.lit(before))
            keyed = numbered.withColumn("row_key", hashed_id_key("id", F.lit(ledger.LOAD_TIME_MS)))
            cells = ledger.ledger_cells(keyed, mapping_spec)
            row = split.agg(
                F.count(F.lit(1)).alias("lines_read"),
                F.count_if(F.col("n_fields") == ledger.LEDGER_FIELDS).alias("lines_accepted"),
            ).first()
            write_load(cells, table, _load_id("ledger", batch_id), counts=row.asDict())
        finally:
            split.unpersist()

    run_stream(file_stream(spark, source, schema, fmt, files_per_batch), as_lines(fmt, apply), f"{table}/_stream")
    return read_cells(spark, table).select(F.hex("row_key").alias("row_key_hex"), "family", "qualifier", "value")


# ---------------------------------------------------------------- people mutations


def _people_cells(df: DataFrame) -> DataFrame:
    return df.select("row_key", "family", "qualifier", "value", "batch", "seq")


def write_in_ranges(stored: DataFrame, table: str, ranges: int = 16) -> None:
    """Start a people table with ``stored``, laid out in key ranges so that reads by key can skip most."""
    keys = stored.select("row_key").distinct()
    ranges = min(ranges, keys.count())
    splits = collect_splits(split_keys(keys, "row_key", ranges, already_distinct=True)) if ranges else []
    write_load(_people_cells(stored), table, "stored", splits)


def stream_contact_upserts(spark: SparkSession, stored: DataFrame, source: str, table: str, schema: StructType, files_per_batch: int = 1) -> DataFrame:
    """Apply streamed people puts to a table that starts as ``stored``; returns the resolved table."""
    if "stored" not in committed_loads(spark, table):
        write_in_ranges(stored, table)
    apply = apply_cells(table, "upserts", _people_cells)
    run_stream(file_stream(spark, source, schema, files_per_batch=files_per_batch), apply, f"{table}/_stream")
    return latest(read_cells(spark, table), CONTACT_VERSION).select("row_key", "family", "qualifier", "value", *CONTACT_VERSION)


def stream_index_maintenance(
    spark: SparkSession,
    stored: DataFrame,
    source: str,
    table: str,
    index: str,
    schema: StructType,
    name: str,
    family: str,
    fields: tuple[str, ...],
    files_per_batch: int = 1,
) -> DataFrame:
    """Keep a non-unique index current while people puts stream into ``table``.

    The index is stored as per-row snapshots: each micro-batch writes, for every row key it
    touches, that row's complete current entry set (plus a marker row, so a row left with no
    entries still overrides its older snapshot). Reading the index keeps, per source row, the
    newest snapshot only, so entries whose source no longer holds the value disappear. A row's
    snapshot holds one entry per indexed field, so that per-row step never gathers a large group.
    """
    if "stored" not in committed_loads(spark, table):
        write_in_ranges(stored, table)
    if "stored" not in committed_loads(spark, index):
        base = latest(read_cells(spark, table), CONTACT_VERSION)
        _write_snapshot(index_entries(base, name, family, fields), base.select("row_key").distinct(), index, "stored", -1)

    def apply(batch: DataFrame, batch_id: int) -> None:
        load_id = _load_id("indexed", batch_id)
        write_load(_people_cells(batch), table, load_id)
        touched = batch.select("row_key").distinct()
        current = latest(cells_of_keys(spark, table, touched), CONTACT_VERSION)
        _write_snapshot(index_entries(current, name, family, fields), touched, index, load_id, batch_id)

    run_stream(file_stream(spark, source, schema, files_per_batch=files_per_batch), apply, f"{table}/_index_stream")
    return read_index_snapshots(spark, index)


def _write_snapshot(entries: DataFrame, touched: DataFrame, index: str, load_id: str, version: int) -> None:
    rows = entries.select(F.col("value").alias("source_key"), "index_table", "row_key", "family", "qualifier")
    markers = touched.select(
        F.col("row_key").alias("source_key"),
        F.lit(None).cast("string").alias("index_table"),
        F.lit(None).cast("string").alias("row_key"),
        F.lit(None).cast("string").alias("family"),
        F.lit(None).cast("string").alias("qualifier"),
    )
    snapshot = rows.unionByName(markers).withColumn("snapshot", F.lit(version).cast("bigint"))
    write_load(snapshot, index, load_id)


def read_index_snapshots(spark: SparkSession, index: str) -> DataFrame:
    """Current index entries: per source row, the entries of its newest snapshot."""
    snaps = read_cells(spark, index)
    newest = snaps.groupBy("source_key").agg(F.max("snapshot").alias("snapshot"))
    current = snaps.join(newest, ["source_key", "snapshot"]).filter(F.col("index_table").isNotNull())
    return current.select(
        "index_table", "row_key", "family", "qualifier", F.col("source_key").alias("value")
    ).distinct()
