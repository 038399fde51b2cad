"""The stored table over sequences of writes: nothing committed is lost, doubled or hidden."""

import pytest
from pyspark.sql import functions as F

from tessera.operators.cells import with_winner
from tessera.plans import category, contacts, daily, ledger, paybill
from tessera.plans.indexes import build_indexes
from tessera.sinks import cells_of_keys, committed_loads, compact, live_loads, lookup_rows, read_latest, write_load, write_partitioned
from tessera.storage import run_folder
from tessera.streaming.loaders import stream_contact_upserts, stream_index_maintenance

VERSION = ("batch", "seq")


def cells(spark, batch, **values):
    rows = [(key, "f", "q", value, batch, 0) for key, value in values.items()]
    return spark.createDataFrame(rows, "row_key string, family string, qualifier string, value string, batch bigint, seq bigint")


def content(spark, table):
    return {r["row_key"]: r["value"] for r in read_latest(spark, table, VERSION).collect()}


def test_overwriting_back_and_forth(spark):
    table = run_folder(spark, "t")
    write_load(cells(spark, 1, a="1"), table, "A")
    write_load(cells(spark, 2, b="2"), table, "B", mode="overwrite")
    write_load(cells(spark, 3, c="3"), table, "A", mode="overwrite")
    assert content(spark, table) == {"c": "3"}


def test_earlier_load_id_after_compaction(spark):
    table = run_folder(spark, "t")
    write_load(cells(spark, 1, a="1"), table, "A")
    for k in range(2):
        write_load(cells(spark, 2 + k, **{f"b{k}": "2"}), table, "B")
        compact(spark, table, "compacted", VERSION)
    write_load(cells(spark, 5, a="new", c="3"), table, "A")
    assert content(spark, table) == {"a": "new", "b0": "2", "b1": "2", "c": "3"}


def test_lookup_before_and_after_compaction(spark):
    table = run_folder(spark, "t")
    write_load(cells(spark, 1, a="1", h="2", z="3"), table, "A", splits=["f", "m"])
    write_load(cells(spark, 2, z="4"), table, "B")
    keys = spark.createDataFrame([("a",), ("z",), ("none",)], "row_key string")
    for splits in (None, (), ["m"]):
        if splits is not None:
            compact(spark, table, "compacted", VERSION, splits)
        assert {r["row_key"]: r["value"] for r in lookup_rows(spark, table, ["a", "z", "none"], VERSION).collect()} == {"a": "1", "z": "4"}
        assert {r["row_key"] for r in cells_of_keys(spark, table, keys).collect()} == {"a", "z"}


def test_load_without_cells(spark):
    table = run_folder(spark, "t")
    write_load(cells(spark, 1, a="1").where("false"), table, "A", counts={"read": 0})
    assert content(spark, table) == {} and committed_loads(spark, table)["A"]["read"] == 0
    with pytest.raises(ValueError):
        lookup_rows(spark, run_folder(spark, "none"), ["a"])


def test_more_ranges_than_fit_in_one_expression(spark):
    table = run_folder(spark, "t")
    rows = spark.range(400).select(
        F.format_string("%06d", F.col("id") * 50).alias("row_key"), F.lit("f").alias("family"), F.lit("q").alias("qualifier"),
        F.col("id").cast("string").alias("value"), F.lit(1).alias("batch"), F.lit(0).alias("seq"),
    )
    write_load(rows, table, "A", splits=[f"{k:06d}" for k in range(0, 20000)])
    assert [r["value"] for r in lookup_rows(spark, table, ["000050", "019950"], VERSION).orderBy("row_key").collect()] == ["1", "399"]


def test_two_put_batches(spark, small_dir, tmp_path, monkeypatch):
    table = run_folder(spark, "people")
    first = contacts.upsert_contact_puts(spark, small_dir, table).count()
    # A made-up second batch with one new person.
    second = cells(spark, 10**6, someone="x").withColumn("family", F.lit(contacts.FAMILY))
    monkeypatch.setattr(contacts, "read_puts", lambda *_: second)
    for _ in range(2):
        assert contacts.upsert_contact_puts(spark, small_dir, table).count() == first + 1
    assert len(live_loads(committed_loads(spark, table))) == 3


def test_two_streams_on_one_table(spark, tmp_path):
    table, source, other = run_folder(spark, "people"), str(tmp_path / "in"), str(tmp_path / "other")
    stored = cells(spark, 1, a="1", b="1")
    cells(spark, 2, c="2").write.parquet(source)
    cells(spark, 3, d="3").write.parquet(other)
    stream_contact_upserts(spark, stored, source, table, stored.schema)
    stream_index_maintenance(spark, stored, other, table, run_folder(spark, "index"), stored.schema, "people", "f", ("q",))
    assert content(spark, table) == {"a": "1", "b": "1", "c": "2", "d": "3"}


def test_rebuilt_index_keeps_no_old_entries(spark):
    table, index = run_folder(spark, "t"), run_folder(spark, "index")
    rows = cells(spark, 1, a="1", b="2")
    write_load(rows.union(rows.withColumn("qualifier", F.lit("p-q"))), table, "A")
    build = lambda: {(r["index_table"], r["row_key"]) for r in build_indexes(spark, table, "t", "f", ["q", "p-q"], index, version=VERSION).collect()}
    assert build() == {("t-q", "1"), ("t-q", "2"), ("t-p-q", "1"), ("t-p-q", "2")}
    write_load(rows, table, "B", mode="overwrite")
    assert build() == {("t-q", "1"), ("t-q", "2")}


def test_batch_loads_store_their_counts(spark, small_dir):
    loads = {
        "records_read": (paybill.read_paybill(spark, small_dir), lambda df, t: paybill.load_wide(df, t, "x")),
        "lines_read": (daily.read_daily(spark, small_dir), lambda df, t: daily.load_daily(df, t, "x")),
    }
    for name, (rows, load) in loads.items():
        table = run_folder(spark, "counted")
        load(rows, table)
        assert committed_loads(spark, table)["x"][name] == rows.count()
    table = run_folder(spark, "counted")
    lines = ledger.read_ledger(spark, small_dir)
    ledger.load_ledger(spark, lines, ledger.read_mapping(spark, small_dir), table, "x")
    assert committed_loads(spark, table)["x"]["lines_accepted"] == ledger.split_ledger(lines).where("n_fields = 13").count()
    table = run_folder(spark, "counted")
    category.import_categories(category.read_categories(spark, small_dir), table, "x")
    assert committed_loads(spark, table)["x"]["lines_read"] == category.read_categories(spark, small_dir).count()


def test_hot_key_is_cut_into_slices(spark):
    df = spark.range(20000).select(F.when(F.col("id") % 2 == 0, "hot").otherwise(F.col("id").cast("string")).alias("key"), "id")
    df = df.repartition(8)
    found = with_winner(df, "key", ["id"], "best")
    assert found.where("key = 'hot' and best.id <> 19998 or key <> 'hot' and best.id <> id").count() == 0
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        sizes = [r["count"] for r in with_winner(df, "key", ["id"], "best").groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert max(sizes) < 2 * 20000 / len(sizes)


def test_hot_index_value_is_written_by_several_tasks(spark):
    entries = spark.range(20000).select(
        F.lit("t").alias("index_table"), F.when(F.col("id") % 2 == 0, "hot").otherwise(F.col("id").cast("string")).alias("value"),
        F.col("id").cast("string").alias("row_key"),
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        written = write_partitioned(entries, run_folder(spark, "index"), "index_table", ("value", "row_key"), ["t"])
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert written.where("value = 'hot'").select(F.input_file_name()).distinct().count() >= 3
