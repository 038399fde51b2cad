"""Values over time: rows of a keyed table with the loads between which they held."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.cells import select_cells


def row_history(cells: DataFrame, family: str, qualifiers: Sequence[str]) -> DataFrame:
    """``(row_key, valid_from, valid_to, <qualifiers>)``: each row for each run of loads that didn't change it.

    After load b a cell has the value of its greatest (batch, seq) among batches up to b, so a late
    replay of an old batch changes the past, and the present only if nothing newer exists. A run lasts from load
    ``valid_from`` to before ``valid_to``, which is null for the last. Cells not written yet are null.

    Versions of a load are resolved before anything is gathered: a key has one row for each load.
    """
    latest = [F.max(F.when(F.col("qualifier") == q, F.struct("seq", "value")))["value"].alias(q) for q in qualifiers]
    loads = select_cells(cells, family, qualifiers).groupBy("row_key", "batch").agg(*latest)
    key = Window.partitionBy("row_key").orderBy("batch")
    filled = loads.select("row_key", "batch", *(F.last(q, ignorenulls=True).over(key).alias(q) for q in qualifiers))
    now = F.struct(*qualifiers)
    changed = filled.withColumn("_before", F.lag(now).over(key)).where(F.col("_before").isNull() | ~now.eqNullSafe(F.col("_before")))
    return changed.select("row_key", F.col("batch").alias("valid_from"), F.lead("batch").over(key).alias("valid_to"), *qualifiers)


def rows_as_of(history: DataFrame, asked: DataFrame) -> DataFrame:
    """``asked`` rows ``(row_key, batch)`` with what the row held after that load; rows that did not exist yet are left out."""
    held = (F.col("valid_from") <= F.col("batch")) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("batch")))
    return asked.join(history, "row_key").where(held).drop("valid_from", "valid_to")
