"""Writers: keyed cell tables in load and key-range folders, partitioned index tables, tables in
buckets of their key, and quarantine folders."""

from tessera.sinks.buckets import write_buckets
from tessera.sinks.keyed_table import (
    cells_of_keys,
    compact,
    committed_loads,
    live_loads,
    lookup_rows,
    range_partitioned,
    read_cells,
    read_latest,
    sorted_for_write,
    write_load,
    write_partitioned,
    write_quarantine,
)

__all__ = [
    "cells_of_keys",
    "compact",
    "live_loads",
    "lookup_rows",
    "range_partitioned",
    "read_latest",
    "committed_loads",
    "read_cells",
    "sorted_for_write",
    "write_buckets",
    "write_load",
    "write_partitioned",
    "write_quarantine",
]
