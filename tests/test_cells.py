"""Cells, last-write-wins, row views, secondary indexes and the keyed-table sink on tiny tables."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessera.operators.cells import first_value, flat_rows, get_rows, latest, scan_rows, select_cells, to_cells
from tessera.operators.index import index_cells, index_entries, stale_entries
from tessera.sinks.keyed_table import committed_loads, read_cells, write_load, write_partitioned
from tessera.storage import run_folder

CELLS = "row_key string, family string, qualifier string, value string, batch bigint, seq bigint"


def people(spark):
    # Made-up people rows for the index examples.
    rows = [
        ("1", "attribute", "email", "a@example.com", 1, 1),
        ("1", "attribute", "phone", "555-0100", 1, 1),
        ("2", "attribute", "email", "b@example.com", 1, 2),
        ("2", "attribute", "phone", "555-0100", 1, 2),
        ("3", "attribute", "phone", "", 1, 3),
        ("3", "attribute", "phone", "", 1, 3),
    ]
    return spark.createDataFrame(rows, CELLS)


def test_latest_prefers_greater_version_then_value(spark):
    rows = [
        ("k", "f", "q", "old", 1, 5),
        ("k", "f", "q", "new", 2, 1),
        ("k", "f", "q", "new", 2, 1),
        ("k", "f", "r", "x", 1, 1),
        ("k", "f", "r", "y", 1, 1),
    ]
    got = {(r["qualifier"]): r["value"] for r in latest(spark.createDataFrame(rows, CELLS)).collect()}
    assert got == {"q": "new", "r": "y"}


def test_upsert_keeps_unnamed_cells(spark):
    stored = people(spark)
    puts = spark.createDataFrame([("1", "attribute", "phone", "555-0199", 2, 1)], CELLS)
    merged = latest(stored.unionByName(puts))
    got = {(r["row_key"], r["qualifier"]): r["value"] for r in merged.collect()}
    assert got[("1", "phone")] == "555-0199"
    assert got[("1", "email")] == "a@example.com"


def test_replay_changes_nothing(spark):
    stored = people(spark)
    once = sorted(latest(stored).collect())
    twice = sorted(latest(stored.unionByName(stored)).collect())
    assert once == twice


def test_unique_and_all_indexes(spark):
    resolved = latest(people(spark))
    unique = {(r["index_table"], r["row_key"]): r["value"] for r in index_cells(resolved, "people", "attribute", ["email", "phone"]).collect()}
    assert unique == {
        ("people-email", "a@example.com"): "1",
        ("people-email", "b@example.com"): "2",
        ("people-phone", "555-0100"): "2",
    }
    every = {
        (r["index_table"], r["row_key"], r["value"])
        for r in index_cells(resolved, "people", "attribute", ["email", "phone"], unique=False).collect()
    }
    assert ("people-phone", "555-0100", "1") in every and len(every) == 4


def test_stale_entries_after_update(spark):
    stored = latest(people(spark))
    old = index_entries(stored, "people", "attribute", ["email", "phone"]).distinct()
    puts = spark.createDataFrame([("1", "attribute", "email", "", 2, 1)], CELLS)
    current = latest(people(spark).unionByName(puts))
    stale = [tuple(r) for r in stale_entries(old, current, "attribute").collect()]
    assert stale == [("people-email", "a@example.com", "1", "")]


def test_row_views_round_trip(spark):
    df = spark.createDataFrame([("r1", "x", None), ("r2", "y", "z")], "id string, a string, b string")
    cells = to_cells(df.withColumn("b", F.coalesce("b", F.lit(""))), {"f": {"a": "a", "b": "b"}}, key="id")
    rows = {r["row_key"]: dict(r["f"]) for r in scan_rows(cells, ["f"]).collect()}
    assert rows == {"r1": {"a": "x", "b": ""}, "r2": {"a": "y", "b": "z"}}
    flat = {r["row_key"]: (r["a"], r["b"]) for r in flat_rows(cells, "f", ["a", "b"]).collect()}
    assert flat == {"r1": ("x", ""), "r2": ("y", "z")}


def test_reads_by_key(spark):
    resolved = latest(people(spark))
    assert {r["row_key"] for r in get_rows(resolved, ["1", "9"]).collect()} == {"1"}
    keys = spark.createDataFrame([("2",), ("2",)], "row_key string")
    assert get_rows(resolved, keys).count() == 2
    firsts = {r["row_key"]: r["value"] for r in first_value(resolved).collect()}
    assert firsts["1"] == "a@example.com"
    assert select_cells(resolved, "attribute", ["phone"]).count() == 3


def test_loads_are_replay_safe_and_sorted(spark):
    table = run_folder(spark, "test_table")
    cells = people(spark).withColumn("version", F.struct("batch", "seq")).drop("batch", "seq")
    write_load(cells, table, "b1", splits=["2"])
    write_load(cells, table, "b1", splits=["2"])
    stored = read_cells(spark, table)
    assert stored.count() == 6
    assert set(committed_loads(spark, table)) == {"b1"}
    by_region = {r["region"]: r["keys"] for r in stored.groupBy("region").agg(F.collect_set("row_key").alias("keys")).collect()}
    assert sorted(by_region[0]) == ["1"] and sorted(by_region[1]) == ["2", "3"]
    for path in [r[0] for r in stored.select(F.col("_metadata.file_path")).distinct().collect()]:
        rows = [(r["row_key"], r["family"], r["qualifier"]) for r in spark.read.parquet(path).collect()]
        assert rows == sorted(rows)


def test_partitioned_rewrite_replaces_only_its_partitions(spark):
    root = run_folder(spark, "test_index")
    a = spark.createDataFrame([("t-a", "v1", "k1"), ("t-b", "v2", "k2")], "index_table string, row_key string, value string")
    write_partitioned(a, root, "index_table", order=("row_key",))
    b = spark.createDataFrame([("t-a", "v3", "k3")], "index_table string, row_key string, value string")
    write_partitioned(b, root, "index_table", order=("row_key",))
    got = sorted((r["index_table"], r["row_key"]) for r in spark.read.parquet(root).collect())
    assert got == [("t-a", "v3"), ("t-b", "v2")]


def test_compaction_replaces_loads_in_place(spark):
    from tessera.sinks.keyed_table import compact, live_loads, read_latest

    table = run_folder(spark, "test_compact")
    first = people(spark)
    second = spark.createDataFrame([("1", "attribute", "phone", "555-0199", 2, 1)], CELLS)
    write_load(first, table, "a")
    write_load(second, table, "b")
    before = sorted(read_latest(spark, table, ("batch", "seq")).collect())
    compact(spark, table, "c", version=("batch", "seq"))
    loads = committed_loads(spark, table)
    assert set(live_loads(loads)) == {"c"} and loads["c"]["resolved"]
    assert sorted(read_latest(spark, table, ("batch", "seq")).collect()) == before
    assert read_cells(spark, table).count() == len(before)


def test_upsert_sort_and_overwrite(spark):
    from tessera.operators.cells import sort_cells, upsert
    from tessera.sinks.keyed_table import live_loads, read_latest

    stored = people(spark)
    puts = spark.createDataFrame(
        [("1", "attribute", "phone", "555-0199", 2, 1), ("2", "attribute", "email", "late", 0, 9)], CELLS
    )
    got = {(r["row_key"], r["qualifier"]): r["value"] for r in upsert(stored, puts).collect()}
    assert got[("1", "phone")] == "555-0199" and got[("2", "email")] == "b@example.com"
    order = [(r["row_key"], r["qualifier"]) for r in sort_cells(latest(stored)).collect()]
    assert order == sorted(order)
    table = run_folder(spark, "test_overwrite")
    write_load(stored, table, "a")
    write_load(puts, table, "b", mode="overwrite")
    assert set(live_loads(committed_loads(spark, table))) == {"b"}
    assert read_latest(spark, table, ("batch", "seq")).count() == 2


def test_build_indexes_over_a_keyed_table(spark):
    from tessera.plans.indexes import build_indexes

    table, target = run_folder(spark, "test_people_table"), run_folder(spark, "test_people_index")
    write_load(people(spark), table, "a")
    built = build_indexes(spark, table, "people", "attribute", ["email"], target, version=("batch", "seq"))
    assert sorted((r["row_key"], r["value"]) for r in built.collect()) == [("a@example.com", "1"), ("b@example.com", "2")]
    again = build_indexes(spark, table, "people", "attribute", ["phone"], target, unique=False, version=("batch", "seq"))
    tables = {r["index_table"] for r in again.collect()}
    assert tables == {"people-email", "people-phone"}


def test_to_cells_keeps_odd_names_exact(spark):
    df = spark.createDataFrame([("k", "v1", "v2", None)], "id string, `a b` string, b string, c bigint")
    families = {"fa'm": {"q\\x": "a b", "it's": "b"}, "n": {"c": F.col("c")}}
    got = sorted(tuple(r) for r in to_cells(df, families, key="id").collect())
    assert got == [("k", "fa'm", "it's", "v2"), ("k", "fa'm", "q\\x", "v1"), ("k", "n", "c", None)]


_cells = st.tuples(
    st.sampled_from(["r1", "r2", "r3"]),
    st.sampled_from(["f", "g"]),
    st.sampled_from(["q1", "q2"]),
    st.text(alphabet="ab ", max_size=3),
    st.integers(0, 3),
    st.integers(0, 3),
)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(_cells, min_size=1, max_size=120))
def test_latest_matches_brute_force(spark, rows):
    want: dict = {}
    for k, f, q, v, b, s in rows:
        best = want.get((k, f, q))
        if best is None or (b, s, v) > (best[1], best[2], best[0]):
            want[(k, f, q)] = (v, b, s)
    got = {(r["row_key"], r["family"], r["qualifier"]): (r["value"], r["batch"], r["seq"])
           for r in latest(spark.createDataFrame(rows, CELLS)).collect()}
    assert got == want


def test_compaction_keeps_the_range_layout(spark):
    from tessera.sinks.keyed_table import compact, read_latest

    table = run_folder(spark, "test_compact_ranges")
    rows = [(f"{c}{i}", "f", "q", f"v{i}", 1, i) for c in "bkx" for i in range(4)]
    cells = spark.createDataFrame(rows, CELLS)
    write_load(cells, table, "a", splits=["h", "p"])
    write_load(cells.filter("row_key LIKE 'k%'").withColumn("batch", F.lit(2)), table, "b", splits=["h", "p"])
    before = sorted(read_latest(spark, table, ("batch", "seq")).collect())
    compact(spark, table, "c", version=("batch", "seq"), splits=["h", "p"])
    assert sorted(read_latest(spark, table, ("batch", "seq")).collect()) == before
    stored = spark.read.parquet(f"{table}/load=c")
    regions = {r["row_key"][0]: r["region"] for r in stored.select("row_key", "region").distinct().collect()}
    assert regions == {"b": 0, "k": 1, "x": 2}
