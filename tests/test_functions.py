"""Byte-exact key encodings and field splitting, checked against independent Python versions."""

from __future__ import annotations

import hashlib
import struct

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessera.functions import (
    epoch_millis,
    field,
    hashed_id_key,
    java_string_hash,
    md5_hex,
    salt_prefix,
    salt_width,
    split_bounded,
    split_trimmed,
)


def py_hashed_key(i: int, t: int) -> bytes:
    digest = hashlib.md5(struct.pack(">I", i & 0xFFFFFFFF) + struct.pack(">I", t & 0xFFFFFFFF)).hexdigest()
    return digest[:8].encode("ascii") + struct.pack(">q", i)


def py_java_hash(s: str) -> int:
    h = 0
    for unit in struct.unpack(f">{len(s.encode('utf-16-be')) // 2}H", s.encode("utf-16-be")):
        h = (31 * h + unit) & 0xFFFFFFFF
    return h - (1 << 32) if h >= (1 << 31) else h


def test_hashed_key_vectors(spark):
    cases = [(1, 0), (1, 1577232000000), (2, 1577232000123), (4294967297, 1577232000000), (7, -5)]
    df = spark.createDataFrame(cases, "id bigint, t bigint")
    got = {(r["id"], r["t"]): bytes(r["k"]) for r in df.select("id", "t", hashed_id_key("id", "t").alias("k")).collect()}
    for i, t in cases:
        assert got[(i, t)] == py_hashed_key(i, t)
    assert got[(1, 0)].hex().upper() == "32303032653133610000000000000001"
    assert got[(4294967297, 1577232000000)].hex().upper() == "33616566623061630000000100000001"


def test_java_string_hash_and_salt(spark):
    keys = ["species:797:1:1:1", "a", "", "转账", "a\U0001F600", "polygenelubricants", "settle_100000000001"]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    rows = df.select("k", java_string_hash("k").alias("h"), salt_prefix("k", 45).alias("s")).collect()
    for r in rows:
        assert r["h"] == py_java_hash(r["k"])
        assert r["s"] == f"{abs(py_java_hash(r['k'])) % 45:02d}"
    by_key = {r["k"]: r for r in rows}
    assert by_key["polygenelubricants"]["h"] == -2147483648
    assert by_key["polygenelubricants"]["s"] == "38"
    assert by_key["species:797:1:1:1"]["s"] == "04"
    assert by_key[""]["s"] == "00"


def test_salt_width():
    assert [salt_width(m) for m in (1, 2, 10, 11, 100, 101, 1000)] == [1, 1, 1, 2, 2, 3, 3]


def test_md5_hex_matches_hashlib(spark):
    keys = ["a", "转账_1", " "]
    got = spark.createDataFrame([(k,) for k in keys], "k string").select("k", md5_hex("k").alias("m")).collect()
    for r in got:
        assert r["m"] == hashlib.md5(r["k"].encode("utf-8")).hexdigest()


def test_epoch_millis_truncates_and_defaults(spark):
    df = spark.sql(
        "SELECT * FROM VALUES (TIMESTAMP_NTZ'2019-12-25 00:00:00.123999'), (CAST(NULL AS TIMESTAMP_NTZ)) AS t(ts)"
    )
    got = [r["ms"] for r in df.select(epoch_millis("ts").alias("ms")).collect()]
    assert sorted(got) == [0, 1577232000123]


def test_split_trimmed_edge_cases(spark):
    # Made-up ledger-like lines covering the splitting rules.
    lines = {
        "thirteen": ",".join(str(i) for i in range(13)),
        "inner_empty": "a,,c",
        "trailing": "a,b,,",
        "blank": "",
        "only_commas": ",,,",
        "quoted": 'a,"d,x",c',
    }
    df = spark.createDataFrame(list(lines.items()), "name string, line string")
    got = {r["name"]: list(r["f"]) for r in df.select("name", split_trimmed("line").alias("f")).collect()}
    assert len(got["thirteen"]) == 13
    assert got["inner_empty"] == ["a", "", "c"]
    assert got["trailing"] == ["a", "b"]
    assert got["blank"] == [""]
    assert got["only_commas"] == [""]
    assert got["quoted"] == ["a", '"d', 'x"', "c"]


def test_split_bounded_keeps_rest_in_last_field(spark):
    df = spark.createDataFrame([("1\tn\t2\t0\tc\tu\tr\tmore",), ("1\tn\t2\t0\tc\tu\t",), ("1\tn\t2\t0\tc\tu",)], "line string")
    got = [list(r["f"]) for r in df.select(split_bounded("line", "\t", 7).alias("f")).collect()]
    assert got[0][6] == "r\tmore" and len(got[0]) == 7
    assert got[1][6] == "" and len(got[1]) == 7
    assert len(got[2]) == 6


def test_field_defaults_when_short(spark):
    df = spark.createDataFrame([(["a", "b"],)], "f array<string>")
    r = df.select(field("f", 1).alias("x"), field("f", 5).alias("y"), field("f", 5, None).alias("z")).first()
    assert (r["x"], r["y"], r["z"]) == ("b", "", None)


def test_no_python_udf_in_key_plans(spark):
    df = spark.createDataFrame([(1, 2, "k")], "id bigint, t bigint, k string")
    plan = df.select(hashed_id_key("id", "t"), salt_prefix("k", 45), F.col("k"))._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(max_size=30), min_size=1, max_size=200))
def test_string_hash_matches_the_jvm_rule_on_random_text(spark, keys):
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    for r in df.select("k", java_string_hash("k").alias("h"), salt_prefix("k", 45).alias("s")).collect():
        assert r["h"] == py_java_hash(r["k"])
        assert r["s"] == f"{abs(py_java_hash(r['k'])) % 45:02d}"


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(-(2**63), 2**63 - 1), st.integers(-(2**63), 2**63 - 1)), min_size=1, max_size=200))
def test_hashed_key_matches_python_on_random_ids(spark, pairs):
    df = spark.createDataFrame(pairs, "id bigint, t bigint")
    for r in df.select("id", "t", hashed_id_key("id", "t").alias("k")).collect():
        assert bytes(r["k"]) == py_hashed_key(r["id"], r["t"])


def py_split_trimmed(line: str) -> list[str]:
    return line.rstrip(",").split(",")


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(alphabet=",a 转\\t\\\\", max_size=25), min_size=1, max_size=200))
def test_split_trimmed_matches_the_rule_on_random_lines(spark, lines):
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string")
    got = {r["i"]: list(r["f"]) for r in df.select("i", split_trimmed("line").alias("f")).collect()}
    assert got == {i: py_split_trimmed(line) for i, line in enumerate(lines)}


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(alphabet="\ta b", max_size=30), min_size=1, max_size=200))
def test_split_bounded_matches_python_on_random_lines(spark, lines):
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string")
    got = {r["i"]: list(r["f"]) for r in df.select("i", split_bounded("line", "\t", 7).alias("f")).collect()}
    assert got == {i: line.split("\t", 6) for i, line in enumerate(lines)}
