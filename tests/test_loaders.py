"""Line and record loaders on small made-up inputs with the edge cases each rule must handle."""

from __future__ import annotations

from pyspark.sql import functions as F

from tessera.plans import category, daily, ledger
from tessera.sources.readers import read_lines
from tessera.storage import run_folder

LINES = "source_file string, byte_offset bigint, line string"


def test_daily_example(spark):
    # Made-up basic payment lines: a replaced record, an 11-field winner, an extra field, an
    # empty member and a month-only time.
    lines = [
        "1,M1,2024-01-31 07:00:00.000001,OUT,250.0,O1,T1,S1,结算,转账,R1,A",
        "2,M1,2024-01-31 08:00:00.000001,IN,5.0,O2,T2,S1,结算,转账,R2",
        "3,M1,2024-02-01 08:00:00.000001,IN,6.0,O3,T3,S1,结算,转账,R3,A,extra",
        "4,,2024-02-01 09:00:00.000001,IN,7.0,O4,T4,S1,结算,转账,R4,A",
        "5,M2,2024-02,IN,8.0,O5,T5,S1,结算,转账,R5,A",
    ]
    df = spark.createDataFrame([("p/year=2024/month=01/0", i * 100, l) for i, l in enumerate(lines)], LINES)
    table = run_folder(spark, "test_daily")
    counts = daily.load_daily(df, table, "t")
    assert (counts["lines_read"], counts["lines_accepted"], counts["lines_dropped"]) == (5, 3, 2)
    cells = {(r["row_key"], r["qualifier"]): r["value"] for r in daily.read_daily_table(spark, table).collect()}
    assert len(cells) == 24
    assert cells[("S1_2024-01-31_M1", "account_detail_id")] == "2"
    assert cells[("S1_2024-01-31_M1", "trade_type")] == ""
    assert cells[("S1_2024-02-01_M1", "trade_type")] == "A"
    reasons = {r["byte_offset"]: r["reason"] for r in daily.classified(df).collect()}
    assert reasons == {0: None, 100: None, 200: None, 300: "empty_member", 400: "short_time"}


def test_ledger_field_rule(spark):
    base = ",".join(["2024-01", "1001", "1001001", "示例商户甲", "2024-01-01 09:00:00.000001", "T0001",
                     "2000.25", "300.5", "--", "退款", "\\N", "\\N", "\\N"])
    cases = {
        "ok": base,
        "inner_empty": base.replace(",1001,", ",,", 1),
        "trailing_commas": base + ",,",
        "empty_13th": base.rsplit(",", 1)[0] + ",",
        "twelve": base.rsplit(",", 1)[0],
        "fourteen": base + ",x",
        "quoted": base.replace("示例商户甲", '"d,x"'),
        "blank": "",
    }
    df = spark.createDataFrame([("d/0", i, l) for i, l in enumerate(cases.values())], LINES)
    names = list(cases)
    got = {names[r["byte_offset"]]: r["n_fields"] for r in ledger.split_ledger(df).collect()}
    accepted = {n for n, c in got.items() if c == 13}
    assert accepted == {"ok", "inner_empty", "trailing_commas"}
    assert got["blank"] == 1 and got["fourteen"] == 14 and got["quoted"] == 14


def test_ledger_mapping_restarts_each_family(spark):
    df = spark.createDataFrame([("d/0", 0, ",".join(str(i) for i in range(1, 14)))], LINES)
    mapping = spark.createDataFrame(
        [("dmbout", "b", 0, "x"), ("dmbout", "b", 1, "y"), ("dmbout", "d", 0, "z"), ("other", "b", 0, "w")],
        "target_table string, family string, position int, qualifier string",
    )
    table = run_folder(spark, "test_ledger")
    counts = ledger.load_ledger(spark, df, mapping, table, "t")
    assert counts == {"lines_read": 1, "lines_accepted": 1}
    got = {(r["family"], r["qualifier"]): r["value"] for r in ledger.read_ledger_table(spark, table).collect()}
    assert got == {("b", "x"): "1", ("b", "y"): "2", ("d", "z"): "1"}
    key = ledger.read_ledger_table(spark, table).first()["row_key_hex"]
    assert key.endswith("0000000000000001") and len(key) == 32


def test_category_rules_and_order(spark):
    # Made-up category lines: seven fields, an empty remark, a tab inside the remark, six fields,
    # and a newer version of id 2.
    lines = [
        "2\told\t1\t0\t2025-01-01 00:00:00\t2025-01-01 00:00:00\tr",
        "10\tten\t1\t0\t2025-01-01 00:00:00\t2025-01-02 00:00:00\t",
        "1\tone\t1\t0\t2025-01-01 00:00:00\t2025-01-02 00:00:00\ta\tb",
        "3\tshort\t1\t0\t2025-01-01 00:00:00\t2025-01-02 00:00:00",
        "2\t new \t1\t0\t2025-01-01 00:00:00\t2025-03-01 00:00:00\tr2",
    ]
    df = spark.createDataFrame([("c/0.tsv", i * 10, l) for i, l in enumerate(lines)], LINES)
    table = run_folder(spark, "test_category")
    counts = category.import_categories(df, table, "t", regions=2)
    assert counts == {"lines_read": 5, "lines_kept": 4}
    cells = {(r["row_key"], r["qualifier"]): r["value"] for r in category.read_category_table(spark, table).collect()}
    assert len(cells) == 21
    assert cells[("2", "name")] == " new "
    assert cells[("1", "remark")] == "a\tb"
    assert cells[("10", "remark")] == ""
    stored = spark.read.parquet(f"{table}/load=t")
    regions = {r["row_key"]: r["region"] for r in stored.select("row_key", "region").distinct().collect()}
    assert regions["1"] <= regions["10"] <= regions["2"]


def test_read_lines_offsets(spark, tmp_path):
    text = "first,line\nsecond\n\n转账,x\n"
    path = tmp_path / "part-0.csv"
    path.write_bytes(text.encode("utf-8"))
    got = [(r["byte_offset"], r["line"]) for r in read_lines(spark, str(path)).orderBy("byte_offset").collect()]
    expected, offset = [], 0
    for line in text.split("\n")[:-1]:
        expected.append((offset, line))
        offset += len(line.encode("utf-8")) + 1
    assert got == expected


def test_quarantine_round_trip(spark):
    df = spark.createDataFrame([("d/0", 0, "a,b"), ("d/0", 5, ",".join("x" * 13))], LINES)
    rejected = ledger.split_ledger(df).filter(F.col("n_fields") != 13).select("source_file", "byte_offset", "line")
    from tessera.plans.lines import quarantine

    back = quarantine(spark, rejected, "test_quarantine").collect()
    assert [(r["byte_offset"], r["line"]) for r in back] == [(0, "a,b")]


def test_map_positions_and_counts(spark):
    from tessera.operators.records import load_counts, map_positions, parse_exact

    df = spark.createDataFrame([("d/0", 0, "1,2,3"), ("d/0", 4, "x")], LINES)
    parsed = parse_exact(df, 3).withColumn("row_key", F.lit("k"))
    cells = {(r["family"], r["qualifier"]): r["value"] for r in map_positions(parsed, {"b": ["x", "y"], "d": ["z"]}).collect()}
    assert cells == {("b", "x"): "1", ("b", "y"): "2", ("d", "z"): "1"}
    counts = load_counts(ledger.split_ledger(df), F.col("n_fields") == 3).first()
    assert (counts["read"], counts["accepted"], counts["rejected"]) == (2, 1, 1)


def test_orc_records_by_partition_folder(spark):
    from tessera.sources.readers import read_records

    root = run_folder(spark, "test_orc")
    df = spark.createDataFrame([(1, "m1", 2025, 1), (2, "m2", 2025, 2)], "id bigint, member_id string, year int, month int")
    df.write.partitionBy("year", "month").orc(root)
    got = read_records(spark, root, "orc", columns=["id", "member_id", "year", "month"])
    assert sorted(tuple(r) for r in got.collect()) == [(1, "m1", 2025, 1), (2, "m2", 2025, 2)]
    one = read_records(spark, f"{root}/year=2025/month=2", "orc", base_path=root)
    assert [r["id"] for r in one.collect()] == [2]


def test_key_operators(spark):
    from tessera.operators.keys import key_by, key_by_day, key_by_digest, key_by_hash_ordinal, key_by_salt

    # Made-up records, including an empty and a space-only key part.
    df = spark.createDataFrame(
        [("S1", "M1", "2024-01-31 07:00:00"), ("", "M2", "2024-01-31"), (" ", "M3", "2024-02"), ("S2", "M4", "2024-02-01 x")],
        "source_id string, member_id string, t string",
    )
    assert sorted(r["row_key"] for r in key_by(df, ["source_id", "member_id"]).collect()) == [" _M3", "S1_M1", "S2_M4"]
    assert sorted(r["row_key"] for r in key_by_day(df, "source_id", "t", "member_id").collect()) == [
        "S1_2024-01-31_M1", "S2_2024-02-01_M4"
    ]
    salted = key_by_salt(df.filter(F.col("source_id") == "S1"), "member_id", 45).first()
    assert salted["row_key"] == f"{salted['salt']}:M1" and len(salted["salt"]) == 2
    digest = key_by_digest(df.filter(F.col("source_id") == "S1"), "member_id").first()["row_key"]
    assert digest.endswith("|M1") and len(digest) == 35
    ordinal = df.filter(F.col("source_id") == "S1").withColumn("id", F.lit(1)).withColumn("o", F.lit(10))
    key = key_by_hash_ordinal(ordinal, "member_id", "o", "id", F.lit(0)).first()["row_key"]
    assert bytes(key).hex().endswith("4d31" + "0000000a") and len(bytes(key)) == 16 + 2 + 4


def test_read_lines_across_splits(spark, tmp_path):
    lines = [f"{i},{'x' * (i % 37)},转账" for i in range(3000)]
    path = tmp_path / "big.csv"
    path.write_bytes(("\n".join(lines) + "\n").encode("utf-8"))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        assert spark.read.text(str(path)).rdd.getNumPartitions() > 4
        df = read_lines(spark, str(path))
        got = sorted((r["byte_offset"], r["line"]) for r in df.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [line for _, line in got] == lines
    offsets = [o for o, _ in got]
    assert offsets == sorted(set(offsets))
    exact, pos = [], 0
    for line in lines:
        exact.append(pos)
        pos += len(line.encode("utf-8")) + 1
    first_split = [o for o in exact if o < 8192]
    assert offsets[: len(first_split) - 1] == first_split[:-1]


def test_text_files_round_trip_through_the_ledger_load(spark, small_dir, tmp_path):
    import os

    from conftest import assert_same_rows, duck
    from tessera.sources.readers import read_table

    table = read_table(spark, small_dir, "ledger_lines")
    by_file: dict[str, list] = {}
    for r in table.collect():
        by_file.setdefault(r["source_file"], []).append((r["byte_offset"], r["line"]))
    for name, rows in by_file.items():
        target = tmp_path / name
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_bytes(b"".join(line.encode("utf-8") + b"\n" for _, line in sorted(rows)))
    root = str(tmp_path)
    lines = read_lines(spark, os.path.join(root, "dmbout", "*", "*", "*"))
    relative = lines.withColumn("source_file", F.regexp_replace("source_file", f"^file:{root}/", ""))
    assert sorted(tuple(r) for r in relative.collect()) == sorted(tuple(r) for r in table.collect())
    out = run_folder(spark, "test_ledger_files")
    ledger.load_ledger(spark, relative, read_table(spark, small_dir, "column_mapping"), out, "files")
    assert_same_rows(ledger.read_ledger_table(spark, out), duck(small_dir), ledger.LEDGER_CELLS_SQL)


def test_orc_month_folders_through_the_wide_load(spark, small_dir):
    from conftest import assert_same_rows, duck
    from tessera.plans import paybill
    from tessera.sources.readers import read_records, read_table

    root = run_folder(spark, "test_paybill_orc")
    read_table(spark, small_dir, "paybill_details").write.partitionBy("year", "month").orc(root)
    records = read_records(spark, root, "orc")
    table = run_folder(spark, "test_paybill_orc_table")
    counts = paybill.load_wide(records, table, "orc")
    assert counts["records_read"] == counts["records_accepted"] + counts["records_rejected"]
    assert_same_rows(paybill.read_resolved(spark, table), duck(small_dir), paybill.WIDE_CELLS_SQL)


def test_record_operators(spark):
    from decimal import Decimal

    from tessera.operators.records import name_fields, parse_bounded, parse_ragged, require_non_empty, stringify

    df = spark.createDataFrame(
        [("f", 0, "a,b,c"), ("f", 1, "a,b"), ("f", 2, "a,b,c,d,e"), ("f", 3, "a")], LINES
    )
    ragged = parse_ragged(df, 2).orderBy("byte_offset")
    named = [tuple(r) for r in name_fields(ragged, ["x", "y", "z"]).collect()]
    assert named == [("a", "b", "c"), ("a", "b", ""), ("a", "b", "c")]
    tabs = spark.createDataFrame([("t", 0, "1\t2\t3\t4"), ("t", 1, "1\t2")], LINES)
    assert [list(r["fields"]) for r in parse_bounded(tabs, 3).collect()] == [["1", "2", "3\t4"]]
    typed = spark.createDataFrame(
        [(1, Decimal("5.00"), None), (2, None, "x")], "id bigint, amount decimal(18,2), note string"
    )
    text = sorted(tuple(r) for r in stringify(typed, ["id", "amount", "note"]).collect())
    assert text == [("1", "5.00", ""), ("2", "", "x")]
    keys = spark.createDataFrame([(" ",), ("",), (None,), ("k",)], "k string")
    assert sorted(r["k"] for r in require_non_empty(keys, ["k"]).collect()) == [" ", "k"]


def test_read_lines_crlf_offsets(spark, tmp_path):
    lines = ["first,line", "", "转账,x", "last"]
    path = tmp_path / "crlf.csv"
    path.write_bytes(b"".join(line.encode("utf-8") + b"\r\n" for line in lines))
    got = [(r["byte_offset"], r["line"]) for r in read_lines(spark, str(path)).orderBy("byte_offset").collect()]
    expected, pos = [], 0
    for line in lines:
        expected.append((pos, line))
        pos += len(line.encode("utf-8")) + 2
    assert got == expected
