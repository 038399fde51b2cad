"""Readers for typed records, named Parquet tables and text lines with their file offsets."""

from tessera.sources.readers import (
    LINE_COLUMNS,
    lines_with_offsets,
    read_lines,
    read_records,
    read_table,
    text_with_splits,
)

__all__ = ["LINE_COLUMNS", "lines_with_offsets", "read_lines", "read_records", "read_table", "text_with_splits"]
