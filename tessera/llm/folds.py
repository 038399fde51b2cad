"""Splitting rows into folds by a hash of their id."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fold_of(id_column: str, folds: int) -> Column:
    """The fold, 0 to ``folds`` - 1, of a row: crc32 of its id as text. A null id is in fold 0."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % folds, F.lit(0)).cast("int")
