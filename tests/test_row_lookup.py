"""Lookups in tables with a row per key."""

from __future__ import annotations

from tessera.operators.cells import get_rows


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_a_table_with_a_row_per_key_is_looked_up_without_slices(spark):
    rows = spark.createDataFrame([("a", 1), ("b", 2)], "row_key string, n int")
    found = get_rows(rows, spark.createDataFrame([("b",), ("b",), ("c",)], "row_key string"), spread=())
    assert "explode" not in plan(found)
    assert [tuple(r) for r in found.collect()] == [("b", 2)]
