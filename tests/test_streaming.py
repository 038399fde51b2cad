"""Continuous loads: arrival order, micro-batch cuts and restarts do not change the final table."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import assert_same_rows, duck
from tessera import streaming
from tessera.plans import contacts, daily, paybill
from tessera.sinks.keyed_table import committed_loads, write_load
from tessera.sources.readers import read_table
from tessera.storage import run_folder
from tessera.streaming import loaders
from tessera.streaming.totals import DAILY_TOTALS_SQL, daily_totals


def _arrive(df, folder, n):
    df.repartition(n).write.mode("append").parquet(folder)


def test_paybill_stream_restart_equals_batch(spark, small_dir):
    records = read_table(spark, small_dir, "paybill_details")
    source, table = run_folder(spark, "test_arrivals"), run_folder(spark, "test_stream")
    late = records.filter(F.col("year") == 2025)
    early = records.filter(F.col("year") != 2025)
    # Newer months arrive first; the older files come after a restart.
    _arrive(early, source, 3)
    streaming.stream_paybill(spark, source, table, records.schema, files_per_batch=1)
    _arrive(late, source, 4)
    final = streaming.stream_paybill(spark, source, table, records.schema, files_per_batch=2)
    assert_same_rows(final, duck(small_dir), paybill.WIDE_CELLS_SQL)
    again = streaming.stream_paybill(spark, source, table, records.schema)
    assert again.count() == final.count()


def test_paybill_stream_counts_records_while_it_writes_them(spark, small_dir, monkeypatch):
    records = read_table(spark, small_dir, "paybill_details").limit(40)
    source, table = run_folder(spark, "test_counted_arrivals"), run_folder(spark, "test_counted_stream")
    _arrive(records.withColumn("source_id", F.lit("")), source, 1)
    _arrive(records.withColumn("source_id", F.lit("a")).withColumn("member_id", F.lit("b")), source, 1)
    plans = []

    def write(cells, *args, **options):
        plans.append(cells._jdf.queryExecution().withCachedData().toString())
        return write_load(cells, *args, **options)

    monkeypatch.setattr(loaders, "write_load", write)
    assert streaming.stream_paybill(spark, source, table, records.schema).count() == 48
    # Each batch is read where its files are, not from a copy kept for the counts.
    assert len(plans) == 2 and not any("InMemoryRelation" in plan for plan in plans)
    counts = [tuple(r[f"records_{kind}"] for kind in ("read", "accepted", "rejected")) for r in committed_loads(spark, table).values()]
    assert sorted(counts) == [(40, 0, 40), (40, 40, 0)]


def test_daily_stream_equals_batch(spark, small_dir):
    lines = read_table(spark, small_dir, "daily_lines")
    source, table = run_folder(spark, "test_daily_arrivals"), run_folder(spark, "test_daily_stream")
    _arrive(lines, source, 5)
    final = streaming.stream_daily(spark, source, table, lines.schema, files_per_batch=2)
    assert_same_rows(final, duck(small_dir), daily.DAILY_CELLS_SQL)


def test_people_streams_equal_one_merge(spark, small_dir):
    stored = read_table(spark, small_dir, "contact_cells")
    puts = read_table(spark, small_dir, "contact_puts")
    source = run_folder(spark, "test_put_arrivals")
    _arrive(puts.filter(F.col("batch") > 3), source, 2)
    table = run_folder(spark, "test_people_stream")
    streaming.stream_contact_upserts(spark, stored, source, table, puts.schema)
    _arrive(puts.filter(F.col("batch") <= 3), source, 2)
    final = streaming.stream_contact_upserts(spark, stored, source, table, puts.schema)
    assert_same_rows(final, duck(small_dir), contacts.MERGED_CELLS_SQL)


def test_index_maintenance_removes_stale_entries(spark, small_dir):
    stored = read_table(spark, small_dir, "contact_cells")
    puts = read_table(spark, small_dir, "contact_puts")
    source = run_folder(spark, "test_index_arrivals")
    _arrive(puts, source, 3)
    final = streaming.stream_index_maintenance(
        spark, stored, source, run_folder(spark, "test_index_table"), run_folder(spark, "test_index"),
        puts.schema, "people", "attribute", ("email", "phone"),
    )
    assert_same_rows(final, duck(small_dir), contacts.MERGED_ALL_INDEX_SQL)


def test_ledger_stream_numbers_continue_across_restarts(spark, small_dir):
    lines = read_table(spark, small_dir, "ledger_lines")
    mapping = read_table(spark, small_dir, "column_mapping")
    source, table = run_folder(spark, "test_ledger_arrivals"), run_folder(spark, "test_ledger_stream")
    first = lines.filter(F.col("source_file") < "dmbout/year=2026")
    _arrive(first, source, 2)
    streaming.stream_ledger(spark, source, table, lines.schema, mapping)
    _arrive(lines.filter(F.col("source_file") >= "dmbout/year=2026"), source, 2)
    final = streaming.stream_ledger(spark, source, table, lines.schema, mapping)
    accepted = duck(small_dir).sql(
        "SELECT count(*) FROM ledger_lines WHERE len(string_split(regexp_replace(line, ',+$', ''), ',')) = 13"
    ).fetchall()[0][0]
    keys = final.select("row_key_hex").distinct()
    assert keys.count() == accepted
    ids = sorted(int(r["row_key_hex"][16:], 16) for r in keys.collect())
    assert ids == list(range(1, accepted + 1))


def _write_text_files(table, root, only=None):
    by_file: dict[str, list] = {}
    for r in table.collect():
        if only is None or only(r["source_file"]):
            by_file.setdefault(r["source_file"], []).append((r["byte_offset"], r["line"]))
    for name, rows in by_file.items():
        target = root / name
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_bytes(b"".join(line.encode("utf-8") + b"\n" for _, line in sorted(rows)))


def test_daily_stream_over_raw_text_files(spark, small_dir, tmp_path):
    lines = read_table(spark, small_dir, "daily_lines")
    arrivals = tmp_path / "arrivals"
    # Later months arrive first; the older files come after a restart.
    _write_text_files(lines, arrivals, only=lambda f: f >= "paybill/year=2026")
    table = run_folder(spark, "test_daily_text_stream")
    streaming.stream_daily(spark, str(arrivals / "paybill" / "*" / "*"), table, None, files_per_batch=3, fmt="text")
    _write_text_files(lines, arrivals, only=lambda f: f < "paybill/year=2026")
    final = streaming.stream_daily(spark, str(arrivals / "paybill" / "*" / "*"), table, None, files_per_batch=3, fmt="text")
    assert_same_rows(final, duck(small_dir), daily.DAILY_CELLS_SQL)


def test_category_stream_over_raw_text_files(spark, small_dir, tmp_path):
    from tessera.plans import category

    lines = read_table(spark, small_dir, "category_lines")
    arrivals = tmp_path / "arrivals"
    _write_text_files(lines, arrivals)
    table = run_folder(spark, "test_category_text_stream")
    final = streaming.stream_categories(spark, str(arrivals / "category" / "*" / "*"), table, None, files_per_batch=2, fmt="text")
    assert_same_rows(final, duck(small_dir), category.CATEGORY_CELLS_SQL)


def _sent(spark, source, month, *lines):
    """One made-up file of payment lines ``(member, time, kind, amount)`` in the folder of ``month``."""
    path = f"paybill/year={month[:4]}/month={month[5:]}/f"
    rows = [(path, k, f"id,{member},{time},{kind},{amount},t,u,shop,a,b,c") for k, (member, time, kind, amount) in enumerate(lines)]
    spark.createDataFrame(rows, "source_file string, byte_offset bigint, line string").coalesce(1).write.mode("append").parquet(source)


def test_lines_sent_again_count_once(spark):
    source, table, quarantine = (run_folder(spark, f"test_totals_{k}") for k in ("in", "out", "bad"))
    schema = "source_file string, byte_offset bigint, line string"
    run = lambda: {
        r["day"]: (r["lines"], float(r["amount_in"]), float(r["amount_out"]))
        for r in daily_totals(streaming.file_stream(spark, source, schema, files_per_batch=1), table, quarantine).collect()
    }
    first, ahead = ("m", "2025-01-05 10:00", "IN", "1.50"), ("m", "2031-01-01 10:00", "out", "2")
    _sent(spark, source, "2025-01", first, first, ahead, ("", "2025-01-05", "IN", "9"), ("m", "2025-13-05", "IN", "9"))
    _sent(spark, source, "2025-02", first, ("m", "2025-01-05 11:00", "OUT", "x"))
    assert run() == {"2025-01-05": (2, 1.5, 0), "2031-01-01": (1, 0, 2)}
    # After a restart: again within its time, then too late; a line dated far ahead is never forgotten.
    _sent(spark, source, "2025-04", first, ahead, ("n", "2025-01-05 10:00", "in", "4"))
    _sent(spark, source, "2025-05", first, ("m", "2025-02-01 10:00", "IN", "8"))
    _sent(spark, source, "2025-12", ahead, ("m", "2025-12-01 10:00", "IN", "3"))
    wanted = {"2025-01-05": (3, 5.5, 0), "2031-01-01": (1, 0, 2), "2025-02-01": (1, 8, 0), "2025-12-01": (1, 3, 0)}
    assert run() == wanted
    assert run() == wanted  # nothing new
    reasons = [r["reason"] for r in spark.read.parquet(quarantine).collect()]
    assert sorted(reasons) == ["empty_member", "late", "no_day"]


def test_closed_lines_are_forgotten(spark):
    source, table, quarantine = (run_folder(spark, f"test_state_{k}") for k in ("in", "out", "bad"))
    for month in ("2025-01", "2025-02", "2025-09", "2025-10"):
        _sent(spark, source, month, ("m", f"{month}-05 10:00", "IN", "1"), ("n", f"{month}-05 10:00", "IN", "1"))
    stream = streaming.file_stream(spark, source, "source_file string, byte_offset bigint, line string", files_per_batch=1)
    assert daily_totals(stream, table, quarantine).count() == 4
    kept = spark.read.format("statestore").load(f"{table}/_stream")
    assert kept.count() == 4  # the lines of September and October


def test_remembered_lines_keep_to_few_partitions(spark):
    source, table, quarantine = (run_folder(spark, f"test_parts_{k}") for k in ("in", "out", "bad"))
    _sent(spark, source, "2025-01", ("m", "2025-01-05 10:00", "IN", "1"), ("n", "2025-01-05 10:00", "IN", "1"))
    stream = streaming.file_stream(spark, source, "source_file string, byte_offset bigint, line string")
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.set(name, "50")
    try:
        assert [r["lines"] for r in daily_totals(stream, table, quarantine).collect()] == [2]
        assert spark.conf.get(name) == "50"
    finally:
        spark.conf.set(name, before)
    assert [r["numPartitions"] for r in spark.read.format("state-metadata").load(f"{table}/_stream").collect()] == [32]


def test_daily_totals_equal_batch(spark, small_dir):
    lines = read_table(spark, small_dir, "daily_lines")
    source, table = run_folder(spark, "test_totals_arrivals"), run_folder(spark, "test_totals_table")
    for (file,) in sorted(lines.select("source_file").distinct().collect()):
        lines.where(F.col("source_file") == file).coalesce(1).write.mode("append").parquet(source)
    stream = streaming.file_stream(spark, source, lines.schema, files_per_batch=5)
    assert_same_rows(daily_totals(stream, table, run_folder(spark, "test_totals_bad")), duck(small_dir), DAILY_TOTALS_SQL)
