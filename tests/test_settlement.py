"""Reconciling, netting and searching payment records."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from tessera.operators.interleave import write_interleaved
from tessera.plans import settlement
from tessera.storage import run_folder

RECORD = "account_detail_id bigint, balance_type string, detail_amount decimal(18,2), out_trade_no string, original_out_trade_no string"


def rows_read(df) -> int:
    """Rows that the scan of ``df`` hands on after Parquet has skipped what cannot match."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    return plan.collectLeaves().head().metrics().apply("numOutputRows").value()


def test_chains_of_numbers_are_one_group(spark):
    # Made-up payments: a chain of 300, a number shared by many, empty and missing numbers, a copy.
    chain = [(k, "in", 1, f"n{k}", f"n{k - 1}") for k in range(300)]
    hot = [(k, "OUT", 2, None if k % 2 else "hot", "hot") for k in range(1000, 1200)]
    lone = [(2000, "IN", 5, "", None), (2001, None, 5, None, ""), (2002, "OUT", None, " ", ""), (2002, "OUT", None, " ", "")]
    frame = spark.createDataFrame([(i, b, None if a is None else Decimal(a), o, e) for i, b, a, o, e in chain + hot + lone], RECORD)
    got = sorted((r["group_id"], r["records"], int(r["amount_in"]), int(r["amount_out"]), int(r["net"])) for r in settlement.netted(frame).collect())
    assert got == [(0, 300, 300, 0, 300), (1000, 200, 0, 400, -400), (2000, 1, 5, 0, 5), (2001, 1, 0, 0, 0), (2002, 1, 0, 0, 0)]


def test_filters_on_either_column_skip_files(spark):
    n = 40_000
    # A third of all rows share one member; every tenth row is there twice.
    rows = spark.range(n).selectExpr(
        "id", "if(id % 3 = 0, 'busy', format_string('m%05d', hash(id, 1) & 1023)) AS member", "format_string('d%03d', hash(id, 2) & 255) AS day"
    )
    path = run_folder(spark, "test_interleaved")
    stored = write_interleaved(rows.union(rows.where("id % 10 = 0")), path, ["member", "day"], "id", files=64)
    assert sorted(stored.collect()) == sorted(rows.collect())
    assert len(stored.inputFiles()) == 64
    for wanted, share in (("member = 'm00007'", 4), ("day = 'd100'", 3), ("member = 'busy' AND day BETWEEN 'd010' AND 'd015'", 10)):
        found = stored.where(wanted)
        assert 0 < found.count() == rows.where(wanted).count()
        assert rows_read(found) < n / share


def test_rows_are_stored_with_one_shuffle(spark):
    rows = spark.range(1000).selectExpr("id", "cast(id % 7 AS string) AS a")
    ranged = rows.repartitionByRange(8, "a", "id").dropDuplicates(["a", "id"]).sortWithinPartitions("a", "id")
    assert ranged._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1


def test_null_and_cut_off_times_have_no_day(spark):
    schema = "account_detail_id bigint, member_id string, detail_create_date string"
    times = [None, "2025-01", "2026-03-1", "2026/03/15 10:00:00", ""]  # made up
    frame = spark.createDataFrame([(k, None if k == 2 else "m", t) for k, t in enumerate(times)], schema)
    stored = settlement.write_searchable(frame, run_folder(spark, "test_days"), files=2)
    assert {r["account_detail_id"]: r["day"] for r in stored.collect()} == {0: None, 1: None, 2: None, 3: "2026-03-15", 4: None}
    assert stored.where(F.col("member_id") == "m").count() == 4
    assert settlement.write_searchable(frame.limit(0), run_folder(spark, "test_none"), files=2).count() == 0
