"""Continuous loads: file streams applied to keyed tables micro-batch by micro-batch."""

from tessera.streaming.loaders import (
    file_stream,
    read_index_snapshots,
    run_stream,
    stream_categories,
    stream_contact_upserts,
    stream_daily,
    stream_index_maintenance,
    stream_ledger,
    stream_paybill,
)
from tessera.streaming.totals import daily_totals

__all__ = [
    "daily_totals",
    "file_stream",
    "read_index_snapshots",
    "run_stream",
    "stream_categories",
    "stream_contact_upserts",
    "stream_daily",
    "stream_index_maintenance",
    "stream_ledger",
    "stream_paybill",
]
