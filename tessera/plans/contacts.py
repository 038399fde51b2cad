"""Jobs over a stored keyed table of people (``contact_cells``) and incoming puts (``contact_puts``).

Both inputs are cells with an explicit version: ``batch`` (load number) and ``seq`` (record
order in the load). The greatest (batch, seq) of a cell wins; identical repeats are harmless.
Reads resolve first, then project, look up, scan or index. Indexes are rebuilt whole from
resolved cells and stored without versions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.cells import (
    CONTACT_VERSION,
    first_value,
    flat_rows,
    get_rows,
    latest,
    scan_rows,
    select_cells,
)
from tessera.operators.graph import connected_components
from tessera.operators.history import row_history
from tessera.operators.ranking import exact_rank
from tessera.operators.index import INDEX_COLUMNS, index_cells, index_entries, stale_entries
from tessera.operators.text_search import search, write_search_index
from tessera.sinks.keyed_table import committed_loads, compact, read_latest, write_load, write_partitioned
from tessera.plans.sql import compose
from tessera.sources.readers import read_table
from tessera.storage import run_folder, stored

TABLE = "people"
FAMILY = "attribute"
INDEXED_FIELDS = ("email", "phone")
HISTORY_FIELDS = ("email", "phone", "name", "city", "note", "nickname")
SEARCH_TERMS = ("ana.1", "FAMILY", "@post.example", "555-0", "van dijk", "müller", "明轩", "王")
FLAT_FIELDS = ("email", "phone", "name", "city")
CELL_COLUMNS = ("row_key", "family", "qualifier", "value")
PROBE_SLICES = 16
VERSIONED_COLUMNS = CELL_COLUMNS + CONTACT_VERSION


def read_stored(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "contact_cells")


def read_puts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "contact_puts")


def resolved(cells: DataFrame) -> DataFrame:
    """Newest version of every cell: (row_key, family, qualifier, value, batch, seq)."""
    return latest(cells.select(*VERSIONED_COLUMNS), CONTACT_VERSION).select(*VERSIONED_COLUMNS)


def merged(stored: DataFrame, puts: DataFrame) -> DataFrame:
    """Resolved union of stored cells and incoming puts (named cells replaced, others kept)."""
    return resolved(stored.select(*VERSIONED_COLUMNS).unionByName(puts.select(*VERSIONED_COLUMNS)))


def write_people(cells: DataFrame, table: str, load_id: str, resolved: bool = False) -> None:
    """Append cells to the people table as one load (replaying the same load id replaces it)."""
    write_load(cells.select(*VERSIONED_COLUMNS), table, load_id, resolved=resolved)


def read_people(spark: SparkSession, table: str) -> DataFrame:
    """Resolved cells of a stored people table."""
    return read_latest(spark, table, CONTACT_VERSION).select(*VERSIONED_COLUMNS)


# ---------------------------------------------------------------- writes


def latest_contact_cells(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Compaction: the stored table rewritten in place with only the newest version of each cell.

    The stored cells are the table's first load; the compaction writes one resolved load that
    replaces it, and the table is read back from that load alone.
    """
    table = table or run_folder(spark, "people_compacted")
    write_people(read_stored(spark, folder), table, "stored")
    compact(spark, table, "compacted", version=CONTACT_VERSION)
    return read_people(spark, table)


def content_id(cells: DataFrame) -> str:
    """A name made from the content of a batch of cells, whatever their order."""
    row = cells.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*VERSIONED_COLUMNS).cast("decimal(38,0)"))).first()
    return f"{row[0]}-{int(row[1] or 0) % (1 << 64):016x}"


def upsert_contact_puts(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Append the incoming puts to the people table at ``table`` and read it resolved.

    A new table starts with the stored cells. Each batch of puts is a load named by its content:
    another batch is added, while applying the same one again changes nothing.
    """
    table = table or run_folder(spark, "people_upsert")
    if "stored" not in committed_loads(spark, table):
        write_people(read_stored(spark, folder), table, "stored")
    puts = read_puts(spark, folder)
    write_people(puts, table, f"puts-{content_id(puts)}")
    return read_people(spark, table)


def reindex_after_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the puts, write the merged table, then rebuild the unique email and phone indexes."""
    table = run_folder(spark, "people_merged")
    write_people(merged(read_stored(spark, folder), read_puts(spark, folder)), table, "merged", resolved=True)
    index = index_cells(read_people(spark, table), TABLE, FAMILY, INDEXED_FIELDS, unique=True)
    return _write_indexes(spark, index)


# ---------------------------------------------------------------- reads


def scan_contact_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Full scan: one row per key with its family-attribute cells as a map."""
    return scan_rows(resolved(read_stored(spark, folder)), [FAMILY])


def contact_rows_flat(spark: SparkSession, folder: str) -> DataFrame:
    """Full scan with email, phone, name and city as columns (null when the row has no cell)."""
    return flat_rows(resolved(read_stored(spark, folder)), FAMILY, FLAT_FIELDS)


def get_touched_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """Stored cells of every key the incoming batch touches, before the batch is applied."""
    keys = read_puts(spark, folder).select("row_key")
    return resolved(get_rows(read_stored(spark, folder), keys)).select(*CELL_COLUMNS)


def first_cell_value(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored person, the value of the first visible cell in (family, qualifier) order."""
    return first_value(resolved(read_stored(spark, folder)))


def select_contact_cells(spark: SparkSession, folder: str) -> DataFrame:
    """The visible email and phone cells."""
    return select_cells(resolved(read_stored(spark, folder)), FAMILY, INDEXED_FIELDS).select(*CELL_COLUMNS)


def contacts_as_of_batch(spark: SparkSession, folder: str, batch: int = 3) -> DataFrame:
    """The table as it stood after load ``batch``: later batches are filtered at the scan."""
    cells = read_stored(spark, folder).filter(F.col("batch") <= F.lit(batch))
    return resolved(cells).select(*CELL_COLUMNS)


def export_contacts_sorted(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Every stored cell version, numbered in one total order: by cell key, then newest first.

    The rows are written to ``path`` in that order: reading its files by name gives it back.
    """
    rows = read_stored(spark, folder).select(*VERSIONED_COLUMNS).distinct()
    newest = rows.withColumns({"_batch": -F.col("batch"), "_seq": -F.col("seq")})
    ranked = exact_rank(newest, ["row_key", "family", "qualifier", "_batch", "_seq"], name="position")
    out = ranked.select("position", "row_key", "family", "qualifier", "batch", "seq", "value")
    path = path or run_folder(spark, "people_export")
    out.repartitionByRange("position").sortWithinPartitions("position").write.parquet(path)
    return spark.read.schema(out.schema).parquet(path)


def shared_phone_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Phone numbers held by two or more people, with the count and least and greatest holder."""
    phones = select_cells(resolved(read_stored(spark, folder)), FAMILY, ["phone"]).filter(F.col("value") != "")
    return (
        phones.groupBy(F.col("value").alias("phone"))
        .agg(
            F.count_distinct("row_key").alias("holders"),
            F.min("row_key").alias("first_key"),
            F.max("row_key").alias("last_key"),
        )
        .filter(F.col("holders") >= 2)
    )


def contact_identity_groups(spark: SparkSession, folder: str, most_holders: int = 10) -> DataFrame:
    """Groups of people linked, directly or through others, by a shared email or phone.

    A value held by more than ``most_holders`` people, such as a hotline, links nobody. The holders
    of a value are linked to the first of them, not to one another.
    """
    people = stored(resolved(read_stored(spark, folder)), "people_resolved")
    values = select_cells(people, FAMILY, INDEXED_FIELDS).filter(F.col("value") != "").select("qualifier", "value", "row_key")
    shared = values.groupBy("qualifier", "value").agg(F.count(F.lit(1)).alias("holders"), F.min("row_key").alias("first"))
    links = values.join(shared.filter(F.col("holders").between(2, most_holders)), ["qualifier", "value"])
    groups = connected_components(links, "row_key", "first").select(F.col("node").alias("row_key"), "component")
    everyone = people.select("row_key").distinct().join(groups, "row_key", "left")
    everyone = everyone.select("row_key", F.coalesce("component", "row_key").alias("group_id"))
    sizes = everyone.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return everyone.join(sizes, "group_id").select("row_key", "group_id", "group_size")


def find_contacts_by_email(spark: SparkSession, folder: str) -> DataFrame:
    """Stored people whose resolved email equals an email of the incoming batch, with their name.

    The people are found through the stored non-unique email index, then only their names are
    resolved. The entries of one email are spread over ``PROBE_SLICES`` tasks, as very many people
    may share it.
    """
    probes = (
        read_puts(spark, folder)
        .filter((F.col("qualifier") == "email") & (F.col("value") != ""))
        .select(F.col("value").alias("email"))
        .distinct()
    )
    index = build_contact_indexes_all(spark, folder).filter(F.col("index_table") == f"{TABLE}-email")
    entries = index.select(F.col("row_key").alias("email"), F.col("value").alias("row_key"))
    entries = entries.withColumn("_slice", F.pmod(F.xxhash64("row_key"), F.lit(PROBE_SLICES)).cast("int"))
    sliced = probes.withColumn("_slice", F.explode(F.sequence(F.lit(0), F.lit(PROBE_SLICES - 1))))
    found = stored(entries.join(sliced, ["email", "_slice"]).select("email", "row_key"), "people_found")
    names = resolved(get_rows(select_cells(read_stored(spark, folder), FAMILY, ["name"]), found))
    return found.join(names.select("row_key", F.col("value").alias("name")), "row_key", "left").select("email", "row_key", "name")


def search_contacts(spark: SparkSession, folder: str, terms: Sequence[str] = SEARCH_TERMS) -> DataFrame:
    """The people's cells that contain one of ``terms`` anywhere, found through a stored index of pieces."""
    people = stored(resolved(read_stored(spark, folder)).filter(F.col("family") == FAMILY), "people_resolved")
    index = run_folder(spark, "people_search")
    write_search_index(people, index)
    return search(spark, index, people, terms)


def contact_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every person's six values over time, from the stored cells and the incoming puts alike."""
    cells = read_stored(spark, folder).select(*VERSIONED_COLUMNS).unionByName(read_puts(spark, folder).select(*VERSIONED_COLUMNS))
    return row_history(cells, FAMILY, HISTORY_FIELDS)


def contact_put_effects(spark: SparkSession, folder: str) -> DataFrame:
    """What each distinct incoming put does to the stored table: added, ignored, replaced or same."""
    puts = read_puts(spark, folder).select(*VERSIONED_COLUMNS).distinct()
    stored = resolved(read_stored(spark, folder)).select(
        "row_key", "family", "qualifier",
        F.col("value").alias("old_value"), F.col("batch").alias("_ob"), F.col("seq").alias("_os"),
    )
    j = puts.join(stored, ["row_key", "family", "qualifier"], "left")
    newer_or_same_stored = (F.col("_ob") > F.col("batch")) | ((F.col("_ob") == F.col("batch")) & (F.col("_os") >= F.col("seq")))
    outcome = (
        F.when(F.col("_ob").isNull(), F.lit("added"))
        .when(newer_or_same_stored, F.lit("ignored"))
        .when(F.col("old_value") != F.col("value"), F.lit("replaced"))
        .otherwise(F.lit("same"))
    )
    return j.select(*VERSIONED_COLUMNS, outcome.alias("outcome"), "old_value")


# ---------------------------------------------------------------- indexes


def _write_indexes(spark: SparkSession, index: DataFrame, root: str | None = None) -> DataFrame:
    root = root or run_folder(spark, "people_indexes")
    names = [f"{TABLE}-{field}" for field in INDEXED_FIELDS]
    return write_partitioned(index.select(*INDEX_COLUMNS), root, "index_table", ("row_key", "value"), names)


def build_contact_indexes(spark: SparkSession, folder: str) -> DataFrame:
    """Unique email and phone indexes (greatest source key per value), written one folder each."""
    index = index_cells(resolved(read_stored(spark, folder)), TABLE, FAMILY, INDEXED_FIELDS, unique=True)
    return _write_indexes(spark, index)


def build_contact_indexes_all(spark: SparkSession, folder: str) -> DataFrame:
    """Non-unique email and phone indexes keeping every row that holds each value."""
    index = index_cells(resolved(read_stored(spark, folder)), TABLE, FAMILY, INDEXED_FIELDS, unique=False)
    return _write_indexes(spark, index)


def stale_index_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Entries of the non-unique index over the stored table that the incoming batch made stale."""
    stored = read_stored(spark, folder)
    old_index = index_entries(resolved(stored), TABLE, FAMILY, INDEXED_FIELDS).distinct()
    current = merged(stored, read_puts(spark, folder))
    return stale_entries(old_index, current, FAMILY)


# ---------------------------------------------------------------- expected-result SQL (DuckDB)

_STORED = {"cells": "contact_cells"}
_MERGED = {"cells": "(SELECT * FROM contact_cells UNION ALL SELECT * FROM contact_puts)"}
_UP_TO_BATCH_3 = {"cells": "(SELECT * FROM contact_cells WHERE batch <= 3)"}

IDENTITY_GROUPS_SQL = compose("people_resolved", "people_identity_groups", **_STORED)
HISTORY_SQL = compose("people_history")
SEARCH_SQL = compose("people_resolved", "people_search", terms=", ".join(f"('{t}')" for t in SEARCH_TERMS), **_STORED)
SORTED_VERSIONS_SQL = compose("people_sorted_versions", **_STORED)
RESOLVED_CELLS_SQL = compose("people_resolved", "people_cells", **_STORED)
MERGED_CELLS_SQL = compose("people_resolved", "people_cells", **_MERGED)
ROWS_AS_MAPS_SQL = compose("people_resolved", "people_rows_map", **_STORED)
ROWS_AS_COLUMNS_SQL = compose("people_resolved", "people_rows_flat", **_STORED)
TOUCHED_CELLS_SQL = compose("people_resolved", "people_touched_cells", **_STORED)
FIRST_VALUES_SQL = compose("people_resolved", "people_first_value", **_STORED)
EMAIL_PHONE_CELLS_SQL = compose("people_resolved", "people_email_phone_cells", **_STORED)
CELLS_AS_OF_BATCH_3_SQL = compose("people_resolved", "people_plain_cells", **_UP_TO_BATCH_3)
SHARED_PHONES_SQL = compose("people_resolved", "people_shared_phones", **_STORED)
UNIQUE_INDEX_SQL = compose("people_resolved", "people_unique_index", **_STORED)
ALL_INDEX_SQL = compose("people_resolved", "people_all_index", **_STORED)
MERGED_UNIQUE_INDEX_SQL = compose("people_resolved", "people_unique_index", **_MERGED)
MERGED_ALL_INDEX_SQL = compose("people_resolved", "people_all_index", **_MERGED)
EMAILS_FOUND_SQL = compose("people_resolved", "people_emails_found", **_STORED)
PUT_EFFECTS_SQL = compose("people_resolved", "people_put_effects", **_STORED)
STALE_ENTRIES_SQL = compose("people_resolved", "people_stale_entries", **_STORED)
