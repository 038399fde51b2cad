"""Exact ranks, split keys, region assignment and salt routing against brute-force versions."""

from __future__ import annotations

import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessera.operators.layout import (
    TooFewKeysError,
    assign_region_ids,
    collect_splits,
    hex_splits,
    partition_by_salt,
    region_id_of,
    region_of,
    split_keys,
)
from tessera.operators.ranking import exact_rank, rank_by_offset, rank_within


def test_exact_rank_matches_sorted_order(spark):
    rng = random.Random(5)
    keys = [f"k{rng.randrange(10**6):07d}" for _ in range(3000)]
    keys = sorted(set(keys))
    shuffled = keys[:]
    rng.shuffle(shuffled)
    df = spark.createDataFrame([(k,) for k in shuffled], "k string")
    got = {r["k"]: r["rank"] for r in exact_rank(df, ["k"], partitions=7).collect()}
    assert got == {k: i + 1 for i, k in enumerate(keys)}


def test_exact_rank_binary_order_of_strings(spark):
    keys = ["b", "a", "é", "Z", "10", "2", ""]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = [r["k"] for r in exact_rank(df, ["k"], partitions=3).orderBy("rank").collect()]
    assert got == sorted(keys, key=lambda s: s.encode("utf-8"))


def test_rank_by_offset_small_chunks(spark):
    rows = [(f"f{f}", off) for f in (2, 1, 3) for off in range(0, 500, 7)]
    random.Random(3).shuffle(rows)
    df = spark.createDataFrame(rows, "source_file string, byte_offset bigint")
    got = {(r["source_file"], r["byte_offset"]): r["id"] for r in rank_by_offset(df, chunk_bytes=64).collect()}
    expected = {k: i + 1 for i, k in enumerate(sorted(set(rows)))}
    assert got == expected


def test_split_keys_examples(spark):
    letters = spark.createDataFrame([(c,) for c in "jihgfedcba"], "k string")
    assert collect_splits(split_keys(letters, "k", 3)) == ["c", "f"]
    assert collect_splits(split_keys(letters, "k", 1)) == []
    two = spark.createDataFrame([("a",), ("b",)], "k string")
    with pytest.raises(TooFewKeysError):
        split_keys(two, "k", 3)


def test_split_keys_ten_thousand(spark):
    df = spark.range(10000).select(F.format_string("%05d", "id").alias("k"))
    splits = collect_splits(split_keys(df, "k", 10))
    assert splits == [f"{r - 1:05d}" for r in range(1000, 10000, 1000)]
    sizes = sorted(
        (r["region"], r["count"]) for r in df.select(region_of("k", splits).alias("region")).groupBy("region").count().collect()
    )
    assert [n for _, n in sizes] == [999] + [1000] * 8 + [1001]


def test_region_of_and_region_ids(spark):
    df = spark.createDataFrame([("",), ("a",), ("c",), ("cz",), ("f",), ("zz",)], "k string")
    got = [r["r"] for r in df.select(region_of("k", ["c", "f"]).alias("r")).orderBy("k").collect()]
    assert got == [0, 0, 1, 1, 2, 2]
    starts = [("", 10), ("c", 11), ("f", 12)]
    got_ids = [r["r"] for r in df.select(region_id_of("k", starts).alias("r")).orderBy("k").collect()]
    assert got_ids == [10, 10, 11, 11, 12, 12]
    assert [r["r"] for r in df.select(region_of("k", []).alias("r")).collect()] == [0] * 6


def test_hex_splits():
    assert hex_splits(0, 2**64 - 1, 4) == ["3fffffffffffffff", "7ffffffffffffffe", "bffffffffffffffd"]


def test_partition_by_salt_one_salt_per_partition(spark):
    df = spark.range(500).select(F.concat(F.lit("key_"), F.col("id").cast("string")).alias("k"))
    routed = partition_by_salt(df, "k", 45)
    assert routed.rdd.getNumPartitions() == 45
    per_part = routed.withColumn("_p", F.spark_partition_id()).groupBy("_p").agg(
        F.countDistinct("partition_id").alias("n"), F.min("partition_id").alias("salt")
    ).collect()
    assert all(r["n"] == 1 and r["salt"] == r["_p"] for r in per_part)


def test_region_ids_by_sort_matches_inline(spark):
    rng = random.Random(11)
    keys = sorted({f"{rng.choice('abcdefgh')}{rng.randrange(1000):03d}" for _ in range(2000)})
    starts = sorted({k[:2] for k in keys} | {"", "c", "c5"})
    regions = spark.createDataFrame([(i + 100, s) for i, s in enumerate(starts)], "region_id int, start_key string")
    df = spark.createDataFrame([(k,) for k in keys] + [(keys[0],)], "k string")
    inline = {r["k"]: r["region_id"] for r in assign_region_ids(df, regions, "k").collect()}
    by_sort_rows = assign_region_ids(df, regions, "k", max_inline=2).collect()
    assert len(by_sort_rows) == len(keys) + 1
    assert {r["k"]: r["region_id"] for r in by_sort_rows} == inline
    assert inline[keys[0]] == 100 + max(i for i, st in enumerate(starts) if st <= keys[0])


def test_region_ids_by_sort_key_below_first_start(spark):
    regions = spark.createDataFrame([(1, "m"), (2, "t")], "region_id int, start_key string")
    df = spark.createDataFrame([("a",), ("m",), ("s",), ("z",)], "k string")
    got = {r["k"]: r["region_id"] for r in assign_region_ids(df, regions, "k", max_inline=0).collect()}
    assert got == {"a": None, "m": 1, "s": 1, "z": 2}


def test_rank_within_groups_with_small_chunks(spark):
    rng = random.Random(9)
    rows = [("hot", i * 3) for i in range(700)] + [(f"k{g}", rng.randrange(10**9)) for g in range(50) for _ in range(3)]
    rows = list(set(rows))
    df = spark.createDataFrame(rows, "g string, o bigint")
    got = {(r["g"], r["o"]): r["rank"] for r in rank_within(df, "g", "o", chunk=100).collect()}
    expected = {}
    for g in {g for g, _ in rows}:
        for i, o in enumerate(sorted(o for gg, o in rows if gg == g)):
            expected[(g, o)] = i + 1
    assert got == expected


def test_rank_within_composite_order_and_totals(spark):
    rng = random.Random(4)
    rows = list({("hot", rng.choice([2025, 2026]), rng.randrange(1, 13), rng.randrange(10**6)) for _ in range(800)})
    rows += [("cold", 2025, 1, 5), ("cold", 2024, 12, 9)]
    df = spark.createDataFrame(rows, "g string, y int, m int, id bigint")
    got = {(r["g"], r["id"]): (r["rank"], r["n"]) for r in rank_within(df, "g", ["y", "m", "id"], chunk=1000, total="n").collect()}
    for g in ("hot", "cold"):
        ordered = sorted((y, m, i) for gg, y, m, i in rows if gg == g)
        for pos, (_, _, i) in enumerate(ordered):
            assert got[(g, i)] == (pos + 1, len(ordered))


def test_range_lookup_by_sort_on_payment_keys(spark, mid_dir):
    from conftest import assert_same_rows, duck
    from tessera.plans import paybill

    keys = paybill.natural_keys(paybill.read_paybill(spark, mid_dir))
    by_sort = assign_region_ids(keys, paybill.region_table(spark, mid_dir), "natural_key", max_inline=0)
    assert_same_rows(by_sort.select("natural_key", "region_id"), duck(mid_dir), paybill.KEY_REGIONS_SQL)


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.sets(st.tuples(st.sampled_from(["a", "b", "hot"]), st.integers(-(10**12), 10**12)), min_size=1, max_size=300),
    st.sampled_from([1, 7, 1000, 1 << 20]),
)
def test_rank_within_matches_sorting_on_random_ids(spark, rows, chunk):
    df = spark.createDataFrame(sorted(rows), "g string, o bigint")
    got = {(r["g"], r["o"]): r["rank"] for r in rank_within(df, "g", "o", chunk=chunk).collect()}
    want = {}
    for g in {g for g, _ in rows}:
        for i, o in enumerate(sorted(o for gg, o in rows if gg == g)):
            want[(g, o)] = i + 1
    assert got == want
