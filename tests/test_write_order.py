"""Loads whose tasks sort records, not cells."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.operators.cells import to_cells
from tessera.sinks import keyed_table
from tessera.sinks.keyed_table import CELL_ORDER, read_latest, records_in_order, write_load


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def cells_of(spark, keys, splits=(), version=1):
    records = spark.createDataFrame([(k, f"{k}1", f"{k}2") for k in keys], "row_key string, y string, x string")
    ordered = records_in_order(records.withColumn("version", F.lit(version)), splits)
    return to_cells(ordered, {"d": {"y": "y", "x": "x"}, "b": {"x": "x"}}, keep=("version", "region"))


@pytest.mark.parametrize("splits", [(), ("c", "e")])
def test_sorted_records_give_sorted_files(spark, tmp_path, splits):
    folder = write_load(cells_of(spark, "fbdace", splits), str(tmp_path), "one", splits, resolved=True, in_order=True)
    files = {}
    for row in spark.read.parquet(folder).withColumn("file", F.input_file_name()).collect():
        files.setdefault(row["file"], []).append((row["region"], *(row[c] for c in CELL_ORDER)))
    assert sum(map(len, files.values())) == 18
    for rows in files.values():
        assert rows == sorted(rows)
        assert all(region == sum(s <= key for s in splits) for region, key, *_ in rows)


def test_resolved_loads_are_sorted_after_the_shuffle_only(spark, tmp_path):
    for version in (1, 2):
        write_load(cells_of(spark, "ab", version=version), str(tmp_path), str(version), (), resolved=True, in_order=True)
    latest = read_latest(spark, str(tmp_path))
    assert "Aggregate" not in plan(latest).rpartition("Exchange")[2]
    assert {r["version"] for r in latest.collect()} == {2} and latest.count() == 6


@pytest.mark.parametrize("splits", [(), ("c", "e")])
def test_cells_of_sorted_records_are_partitioned_without_another_shuffle(spark, tmp_path, monkeypatch, splits):
    def shuffled(*_, **__):
        raise AssertionError("cells were shuffled")

    cells = cells_of(spark, "fbdace", splits)
    monkeypatch.setattr(keyed_table, "sorted_for_write", shuffled)
    stored = keyed_table.write_partitioned(cells, str(tmp_path / "t"), "region", in_order=True)
    files = {}
    for row in stored.withColumn("file", F.input_file_name()).collect():
        files.setdefault(row["file"], []).append((row["region"], *(row[c] for c in CELL_ORDER)))
    assert sum(map(len, files.values())) == 18
    for rows in files.values():
        assert rows == sorted(rows) and len({region for region, *_ in rows}) == 1
        assert all(region == sum(s <= key for s in splits) for region, key, *_ in rows)
