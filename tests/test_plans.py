"""Physical plans: filters reach the scan, no Python UDFs, partial aggregation before shuffles."""

from __future__ import annotations

from tessera.plans import contacts, paybill


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_month_filter_reaches_parquet_scan(spark, small_dir):
    plan = plan_of(paybill.paybill_as_of_month(spark, small_dir))
    assert "PushedFilters: [" in plan and "LessThanOrEqual(month,12)" in plan


def test_batch_filter_reaches_scan(spark, small_dir):
    plan = plan_of(contacts.contacts_as_of_batch(spark, small_dir))
    assert "LessThanOrEqual(batch,3)" in plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = plan_of(paybill.key_paybill_digest(spark, small_dir))
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "remark" not in read_schema and "source_id" in read_schema


def test_winner_selection_aggregates_before_the_shuffle(spark, small_dir):
    plan = plan_of(paybill.winning_records(paybill.read_paybill(spark, small_dir)))
    assert "partial_max" in plan
    exchange_at = plan.find("Exchange hashpartitioning(row_key")
    assert exchange_at >= 0 and plan.find("partial_max") > exchange_at


def test_rows_are_rebuilt_without_a_shuffle(spark, small_dir):
    view = paybill.paybill_flat_view(spark, small_dir)
    assert "Exchange" not in plan_of(view)
    assert len(view.inputFiles()) <= int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_no_python_evaluation_in_jobs(spark, small_dir):
    for df in (
        paybill.paybill_flat_view(spark, small_dir),
        paybill.key_paybill_salted(spark, small_dir),
        paybill.key_paybill_hashed(spark, small_dir),
        contacts.scan_contact_rows(spark, small_dir),
    ):
        plan = plan_of(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_command_line_runs_a_job(spark, small_dir, capsys):
    from tessera.__main__ import main
    from tessera.storage import run_folder

    assert main(["--list"]) == 0
    assert "load_paybill_wide" in capsys.readouterr().out.split()
    out = run_folder(spark, "test_cli")
    assert main(["key_paybill_digest", small_dir, "--output", out]) == 0
    assert spark.read.parquet(out).count() == paybill.key_paybill_digest(spark, small_dir).count()


def test_key_lookup_reaches_the_scan_through_resolution(spark, small_dir):
    from tessera.operators.cells import get_rows

    cells = contacts.resolved(contacts.read_stored(spark, small_dir))
    plan = plan_of(get_rows(cells, ["u0000000001", "u0000000002"]))
    scan = [line for line in plan.splitlines() if "FileScan" in line][0]
    assert "PushedFilters: [" in scan and "row_key" in scan.split("PushedFilters: [")[1].split("]")[0]


def test_sorts_and_ranks_use_no_single_partition(spark, small_dir):
    from tessera.operators.cells import sort_cells
    from tessera.operators.ranking import rank_within

    cells = contacts.resolved(contacts.read_stored(spark, small_dir))
    recs = paybill.accepted_records(paybill.read_paybill(spark, small_dir)).select("row_key", "account_detail_id").distinct()
    for df in (sort_cells(cells), rank_within(recs, "row_key", "account_detail_id")):
        assert "SinglePartition" not in plan_of(df)


def test_lookup_prunes_ranges_and_pushes_keys(spark):
    from tessera.sinks.keyed_table import lookup_rows, write_load
    from tessera.storage import run_folder

    # Made-up cells spread over three key ranges.
    rows = [(f"{c}{i}", "f", "q", f"v{c}{i}", 1, i) for c in "aku" for i in range(5)]
    cells = spark.createDataFrame(rows, "row_key string, family string, qualifier string, value string, batch bigint, seq bigint")
    table = run_folder(spark, "test_lookup")
    write_load(cells, table, "one", splits=["h", "p"])
    write_load(cells.filter("row_key = 'k1'").selectExpr("row_key", "family", "qualifier", "'new' AS value", "2 AS batch", "0 AS seq"), table, "two", splits=["h", "p"])
    found = lookup_rows(spark, table, ["k1", "k3"], version=("batch", "seq"))
    assert sorted((r["row_key"], r["value"]) for r in found.collect()) == [("k1", "new"), ("k3", "vk3")]
    plan = plan_of(found)
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert scans and all("PartitionFilters: [" in s and "region" in s.split("PartitionFilters: [")[1].split("]")[0] for s in scans)
    assert all("row_key" in s.split("PushedFilters: [")[1].split("]")[0] for s in scans)


def test_every_job_is_documented():
    from tessera.plans import jobs

    catalog = jobs()
    assert len(catalog) >= 60
    undocumented = [name for name, fn in catalog.items() if not (fn.__doc__ or "").strip()]
    assert undocumented == []
