"""The keyed table on disk: Parquet cell files in load folders and key-range folders.

Layout of a table at ``path``::

    path/load=<load id>/write=<write id>/region=<n>/part-*.parquet   cells of one write of a load
    path/_loads/write=<write id>/part-*.txt                          its commit record (JSON)

* Every write has its own id and folder, and never touches the files of another. Writing a load
  again replaces that load's earlier write, so replaying a load never doubles it. Folders
  starting with ``_`` are invisible to readers of ``path``.
* Inside a load, rows are sorted by (region, row_key, family, qualifier) before writing, so every
  file is key-sorted and the key ranges of different region folders never overlap. With split
  keys the rows are also range-partitioned on these columns, so each region folder gets few
  files; a load without split keys is one region and keeps the partitioning it has.
* Readers see committed writes only (one stopped half way has no commit record) and apply
  last-write-wins (``tessera.operators.cells.latest``) over them, using the version columns the
  cells carry. A table that is a single load written already resolved is read without that
  aggregate. A compaction or an overwrite names the writes it replaces, all of them older than
  itself; their files stay but readers skip them.
* The commit record also holds the schema of the cells, so that a load without any can be read,
  the split keys it was laid out with, for key lookups, and the load's counts.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager, nullcontext
from functools import reduce
from itertools import batched

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from tessera.operators.cells import latest
from tessera.operators.layout import assign_regions

CELL_ORDER = ("row_key", "family", "qualifier")
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"
MOST_OPEN = 256  # files of a task; a table of more regions has its cells sorted


def sorted_for_write(df: DataFrame, region: str, order: Sequence[str] = CELL_ORDER, partitions: int | None = None) -> DataFrame:
    """Range-partition on (region, *order) and sort each partition by the same columns.

    Without ``partitions`` the shuffle uses the session's partition count and adaptive execution
    may merge small ranges. A hot region, or a value that very many index entries share, is
    spread over several ranges because all of ``order`` is part of the range bound.
    """
    by = [F.col(region), *map(F.col, order)]
    parted = df.repartitionByRange(partitions, *by) if partitions else df.repartitionByRange(*by)
    return parted.sortWithinPartitions(region, *order)


def range_partitioned(records: DataFrame, splits: Sequence[str] = (), region: str = "region", key: str = "row_key") -> DataFrame:
    """Tag records with their region and, when there are several regions, range-partition them
    on (region, key).

    Partitioning whole records before they are unpivoted into cells moves one row per record
    through the shuffle (and through the range sampling) instead of one per cell. A load with no
    split keys is one region: its records keep the partitioning they already have (usually the
    winner aggregate's hash partitioning on the key), which saves a shuffle; each file is still
    sorted. Pass the result to ``write_load(..., prepartitioned=True)`` after unpivoting.
    """
    if region in records.columns:
        return records.repartitionByRange(F.col(region), F.col(key))
    if not splits:
        return records.withColumn(region, F.lit(0))
    return assign_regions(records, splits, key=key, name=region).repartitionByRange(F.col(region), F.col(key))


def records_in_order(records: DataFrame, splits: Sequence[str] = (), region: str = "region", key: str = "row_key") -> DataFrame:
    """``range_partitioned`` records, sorted within their partitions.

    Their cells are then sorted too. A task sorts one row per record instead of one per cell, which
    for records with many columns takes a small part of the memory.
    """
    return range_partitioned(records, splits, region, key).sortWithinPartitions(region, key)


@contextmanager
def open_files(spark: SparkSession, most: int) -> Iterator[None]:
    """Let a task keep the files of ``most`` regions open, so that Spark does not sort its rows by region."""
    before = spark.conf.get(OPEN_FILES)
    spark.conf.set(OPEN_FILES, str(most))
    try:
        yield
    finally:
        spark.conf.set(OPEN_FILES, before)


def write_load(
    cells: DataFrame,
    path: str,
    load_id: str,
    splits: Sequence[str] | None = None,
    region: str = "region",
    counts: Mapping[str, int] | Callable[[], Mapping[str, int]] | None = None,
    partitions: int | None = None,
    resolved: bool = False,
    replaces: Sequence[str] = (),
    prepartitioned: bool = False,
    mode: str = "append",
    key_filters: bool = False,
    in_order: bool = False,
) -> str:
    """Write one load of cells below ``path/load=<load_id>`` and record it as committed.

    Cells without a ``region`` column are tagged from ``splits`` (none: everything in region 0);
    cells with one have been tagged already, from the same ``splits`` if they are given.
    ``prepartitioned`` cells come from records already range-partitioned by
    ``range_partitioned``; they are only sorted within their partitions, or not at all if they are
    ``in_order``: unpivoted from records that ``records_in_order`` has sorted. ``resolved`` declares
    that the load holds at most one version of each cell, which lets a table made of that
    single load be read without resolving. ``counts`` are stored in the commit record; a function
    is called once the cells are written, when observed counts are known. ``mode='overwrite'``
    makes this load replace every write that the table has now (``replaces`` names writes one by
    one). ``key_filters`` stores a Bloom filter of the row keys in every file, for lookups in tables whose
    keys are spread over all files. Returns the folder of the write.
    """
    if mode not in ("append", "overwrite"):
        raise ValueError(f"unknown write mode {mode}")
    spark = cells.sparkSession
    if mode == "overwrite":
        replaces = sorted(set(replaces) | {r["write"] for r in live_loads(committed_loads(spark, path)).values()})
    single_region = False
    if region in cells.columns:
        df = cells
    elif splits:
        df = assign_regions(cells, splits, name=region)
    else:
        df, single_region, splits = cells.withColumn(region, F.lit(0)), True, ()
    prepartitioned, in_order = prepartitioned or in_order, in_order and len(splits or ()) < MOST_OPEN
    if in_order:
        out = df
    elif prepartitioned or (single_region and partitions is None):
        # One region (or records already range-partitioned): keep the partitioning the cells
        # have and sort each file; a range shuffle would only make files of one folder disjoint.
        out = df.sortWithinPartitions(region, *CELL_ORDER)
    else:
        out = sorted_for_write(df, region, partitions=partitions)
    write_id = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    folder = f"{path}/load={load_id}/write={write_id}"
    with open_files(spark, MOST_OPEN) if in_order else nullcontext():
        out.write.option("parquet.bloom.filter.enabled#row_key", key_filters).partitionBy(region).parquet(folder)
    textual = splits is not None and all(isinstance(s, str) for s in splits)
    record = {
        "load_id": str(load_id),
        "write": write_id,
        "resolved": bool(resolved),
        "replaces": [str(r) for r in replaces],
        "splits": sorted(splits) if textual else None,
        "schema": df.drop(region).schema.json(),
        **{k: int(v) for k, v in ((counts() if callable(counts) else counts) or {}).items()},
    }
    spark.createDataFrame([(json.dumps(record),)], "record string").coalesce(1).write.text(f"{path}/_loads/write={write_id}")
    return folder


def committed_loads(spark: SparkSession, path: str) -> dict[str, dict]:
    """Commit record of the last write of each load of the table at ``path``, by load id.

    ``live`` tells whether readers see it: a compaction or an overwrite may have replaced it. A new
    table has no loads.
    """
    try:
        rows = spark.read.text(f"{path}/_loads").collect()
    except AnalysisException:
        return {}
    records = sorted((json.loads(r["value"]) for r in rows), key=lambda r: r["write"])
    replaced = {write for r in records for write in r["replaces"]}
    return {r["load_id"]: r | {"live": r["write"] not in replaced} for r in records}


def live_loads(loads: Mapping[str, dict]) -> dict[str, dict]:
    """Committed loads not replaced by a later compaction or overwrite."""
    return {load_id: record for load_id, record in loads.items() if record["live"]}


def read_cells(spark: SparkSession, path: str, loads: Mapping[str, dict] | None = None) -> DataFrame:
    """All stored cells of the live loads of a keyed table, every version, with ``region``.

    A folder without a commit record (a write that stopped half way) is not read, nor is a load
    that a compaction or overwrite has replaced. ``loads`` are the loads to read if not all.
    """
    loads = live_loads(committed_loads(spark, path)) if loads is None else loads
    if not loads:
        raise ValueError(f"no committed load in {path}")
    fields: dict[str, StructField] = {}
    for record in loads.values():
        for field in StructType.fromJson(json.loads(record["schema"])):
            # A column that loads wrote as int and as bigint is read as bigint.
            if field.name not in fields or field.dataType == LongType():
                fields[field.name] = field
    schema = StructType([*fields.values(), StructField("region", IntegerType())])
    folders = [f"{path}/load={load_id}/write={record['write']}" for load_id, record in sorted(loads.items())]
    return spark.read.schema(schema).option("basePath", path).parquet(*folders).select(*schema.names)


def resolved_cells(cells: DataFrame, loads: Mapping[str, dict], version: Sequence[str]) -> DataFrame:
    """The newest version of every cell read from ``loads``; a single resolved load has no other."""
    if len(loads) == 1 and next(iter(loads.values()))["resolved"]:
        return cells.select(*CELL_ORDER, "value", *version)
    if all(record["resolved"] for record in loads.values()):
        # A cell has one version in each load: nothing to merge before the shuffle, and without that a
        # task sorts a share of the shuffled cells instead of all cells of a large file.
        cells = cells.repartition(*CELL_ORDER)
    return latest(cells, version=version)


def read_latest(spark: SparkSession, path: str, version: Sequence[str] = ("version",)) -> DataFrame:
    """Resolved cells of a keyed table: the newest version of every cell.

    A table that is one live load written already resolved (a bulk load or a compaction) is
    read as it is; otherwise the versions of all loads are resolved with one aggregate on the
    cell key.
    """
    loads = live_loads(committed_loads(spark, path))
    return resolved_cells(read_cells(spark, path, loads), loads, version)


def has_key(keys: Sequence[str | bytes]) -> Column:
    """Whether ``row_key`` is one of ``keys``, as a filter that Parquet can check against its Bloom filters.

    Spark hands over long lists only as a range, which matches every file of a table with spread keys.
    """
    return reduce(Column.__or__, (F.col("row_key").isin(list(few)) for few in batched(keys, 10)))


def lookup_rows(spark: SparkSession, path: str, keys: Sequence[str], version: Sequence[str] = ("version",)) -> DataFrame:
    """Resolved cells of the given row keys, reading only the key ranges that can hold them.

    Each load's commit record has the split keys it was laid out with. The ranges of the keys are
    found on the driver (keys are a short list here), so the scan prunes every other range folder
    and pushes the key filter to the Parquet reader before any versions are resolved. Loads
    laid out alike are read together.
    """
    keys = sorted(set(keys))
    if not keys:
        raise ValueError("lookup_rows needs at least one key")
    loads = live_loads(committed_loads(spark, path))
    found = None
    for splits, alike in loads_by_layout(loads):
        cells = read_cells(spark, path, alike).filter(has_key(keys))
        if splits is not None:
            cells = cells.filter(F.col("region").isin(sorted({sum(s <= k for s in splits) for k in keys})))
        found = cells if found is None else found.unionByName(cells)
    return resolved_cells(found, loads, version)


def cells_of_keys(spark: SparkSession, path: str, keys: DataFrame) -> DataFrame:
    """All stored versions of the cells of the row keys in ``keys``, which may be many.

    Of each load only the key ranges that some key falls in are read; their numbers are all that
    the driver sees.
    """
    found = None
    for splits, alike in loads_by_layout(live_loads(committed_loads(spark, path))):
        cells = read_cells(spark, path, alike)
        if splits:
            regions = assign_regions(keys, splits).select("region").distinct().collect()
            cells = cells.filter(F.col("region").isin([r["region"] for r in regions]))
        cells = cells.join(keys.select("row_key"), "row_key", "left_semi")
        found = cells if found is None else found.unionByName(cells)
    return found


def loads_by_layout(loads: Mapping[str, dict]) -> list[tuple[tuple[str, ...] | None, dict[str, dict]]]:
    """The loads grouped by the split keys they were laid out with (None: not known)."""
    if not loads:
        raise ValueError("no committed load in the table")
    layouts: dict[tuple[str, ...] | None, dict[str, dict]] = {}
    for load_id, record in loads.items():
        layouts.setdefault(None if record["splits"] is None else tuple(record["splits"]), {})[load_id] = record
    return list(layouts.items())


def compact(spark: SparkSession, path: str, load_id: str, version: Sequence[str] = ("version",), splits: Sequence[str] = ()) -> str:
    """Rewrite a keyed table in place as one resolved load that replaces all live loads.

    The newest version of every cell is written as load ``load_id``; its commit record names
    the writes it replaces, so readers see only the compacted load (and read it without
    resolving). Loads committed after the compaction started are not replaced.
    """
    loads = live_loads(committed_loads(spark, path))
    cells = resolved_cells(read_cells(spark, path, loads), loads, version).select(*CELL_ORDER, "value", *version)
    replaced = sorted(r["write"] for r in loads.values())
    return write_load(cells, path, load_id, splits=splits, resolved=True, replaces=replaced)


def write_partitioned(
    df: DataFrame, path: str, by: str, order: Sequence[str] = CELL_ORDER, names: Sequence[str] = (), in_order: bool = False
) -> DataFrame:
    """Write ``df`` with one folder per value of ``by``, each file sorted by ``order``; read it back.

    A rewrite replaces the ``by`` values it contains and those in ``names``, even if no row is left
    of them, and leaves all others. That is how a rebuilt index replaces its old version wholly
    while other indexes stay. Rows that are ``in_order``, such as the cells of ``records_in_order``, are
    written as they are; a task keeps the files of its few ranges open.
    """
    counted = Observation()
    rows = df.observe(counted, F.count(F.lit(1)).alias("all"), *(F.count_if(F.col(by) == n).alias(f"n{k}") for k, n in enumerate(names)))
    rows = rows if in_order else sorted_for_write(rows, by, order)
    with open_files(df.sparkSession, MOST_OPEN) if in_order else nullcontext():
        rows.write.partitionBy(by).mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)
    found = counted.get
    for k, name in enumerate(names):
        if not found[f"n{k}"]:
            df.sparkSession.createDataFrame([], df.drop(by).schema).write.mode("overwrite").parquet(f"{path}/{by}={name}")
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_quarantine(rejected: DataFrame, path: str) -> str:
    """Write rejected input rows, unchanged plus their reason, to a quarantine folder."""
    rejected.write.mode("overwrite").parquet(path)
    return path
