"""Values over time, counts that add up, lookups that skip files, appends, and large or skewed inputs."""

import duckdb
import pytest

from tessera.operators.cells import LOOKUP_SLICES, get_rows
from tessera.operators.hierarchy import climb
from tessera.operators.history import row_history, rows_as_of
from tessera.plans import ledger, lines, paybill
from tessera.sinks.keyed_table import lookup_rows, read_latest, write_load
from tessera.storage import run_folder


def test_values_of_many_rows_at_many_loads(spark, small_dir):
    columns = ("row_key", "family", "qualifier", "value", "batch", "seq")
    cells = spark.read.parquet(f"{small_dir}/contact_cells.parquet").select(*columns)
    cells = cells.unionByName(spark.read.parquet(f"{small_dir}/contact_puts.parquet").select(*columns))
    rows = [tuple(r) for r in cells.collect()]
    asked = {(r[0], b) for r in rows[::7] for b in range(0, 9)}
    history = row_history(cells, "attribute", ["email", "city"])
    got = rows_as_of(history, spark.createDataFrame(sorted(asked), "row_key string, batch bigint")).collect()
    wanted = set()
    for key, load in asked:
        own = {q: max(((b, s, v) for k, _, p, v, b, s in rows if k == key and p == q and b <= load), default=None) for q in ("email", "city")}
        if any(own.values()):
            wanted.add((key, load, *(v and v[2] for v in own.values())))
    assert len(got) == len(wanted) and {(r["row_key"], r["batch"], r["email"], r["city"]) for r in got} == wanted


def test_distinct_members_of_any_period(spark, mid_dir):
    exact = duckdb.sql(f"""
        WITH r AS (SELECT year * 100 + month AS m, CASE WHEN source_id <> '' AND member_id <> '' THEN member_id END AS member
                   FROM '{mid_dir}/paybill_details.parquet')
        SELECT a.m, b.m, count(DISTINCT member) FROM (SELECT DISTINCT m FROM r) a JOIN (SELECT DISTINCT m FROM r) b ON a.m <= b.m
        JOIN r ON r.m BETWEEN a.m AND b.m GROUP BY ALL""").fetchall()
    got = {(r[0], r[1]): r[2] for r in paybill.distinct_members_by_period(spark, mid_dir).collect()}
    assert got.keys() == {(a, b) for a, b, _ in exact}
    assert all(got[a, b] == pytest.approx(n, rel=0.05) for a, b, n in exact)


def test_summary_of_a_month_is_replaced(spark):
    # Made-up members of two months; the second is corrected, and one month has none that count.
    months = lambda rows: spark.createDataFrame(rows, "source_id string, member_id string, year int, month int")
    path = run_folder(spark, "test_sketches")
    paybill.summarize_members(months([("s", "a", 2025, 1), ("s", "b", 2025, 1), ("s", "x", 2025, 2), ("", "y", 2025, 3)]), path)
    paybill.summarize_members(months([("s", "a", 2025, 2)]), path)
    got = {tuple(r) for r in paybill.members_by_period(spark, path).collect()}
    assert got == {(202501, 202501, 2), (202501, 202502, 2), (202501, 202503, 2), (202502, 202502, 1), (202502, 202503, 1), (202503, 202503, 0)}


@pytest.mark.parametrize("key_filters", [False, True])
def test_lookup_skips_files_without_the_keys(spark, key_filters):
    rows = spark.range(40_000).selectExpr("encode(md5(cast(id AS string)), 'UTF-8') AS row_key", "'f' AS family", "'q' AS qualifier", "cast(id AS string) AS value", "0 AS version")
    table = run_folder(spark, "test_filters")
    write_load(rows.repartition(20), table, "one", splits=(), resolved=True, key_filters=key_filters)
    wanted = [bytes(r[0]) for r in rows.limit(15).select("row_key").collect()][::5]
    found = lookup_rows(spark, table, wanted)
    plan = found._jdf.queryExecution().executedPlan()
    assert len(found.collect()) == 3
    scan = plan.collectLeaves().head()
    read = scan.metrics().apply("numOutputRows").value()
    assert (read <= 3 * 2000) if key_filters else (read == 40_000)


def test_appended_records_are_added(spark, small_dir):
    records = paybill.read_paybill(spark, small_dir)
    first, second = run_folder(spark, "first"), run_folder(spark, "second")
    for folder, own in ((first, records.where("month % 2 = 0")), (second, records.where("month % 2 = 1"))):
        own.write.parquet(f"{folder}/paybill_details.parquet")
        spark.read.parquet(f"{small_dir}/paybill_regions.parquet").write.parquet(f"{folder}/paybill_regions.parquet")
    table = run_folder(spark, "test_append")
    rows = lambda df: sorted(tuple(r) for r in df.collect())
    paybill.bulk_load_paybill(spark, first, table)
    both = rows(paybill.bulk_load_paybill(spark, second, table))
    assert both == rows(paybill.bulk_load_paybill(spark, small_dir))
    assert rows(paybill.bulk_load_paybill(spark, first, table)) == both
    assert len(rows(paybill.bulk_load_paybill(spark, first, table, mode="overwrite"))) < len(both)


def test_mapping_of_20000_rows(spark):
    # Made-up ledger lines and a mapping that stores each field very often.
    text = spark.createDataFrame([("f", k, ",".join(f"{k}-{i}" for i in range(13))) for k in range(3)], "source_file string, byte_offset bigint, line string")
    mapping = spark.range(20_000).selectExpr("'dmbout' AS target_table", "'f' AS family", "concat('q', id) AS qualifier", "cast(id % 13 AS int) AS position")
    table = run_folder(spark, "test_mapping")
    ledger.load_ledger(spark, text, mapping, table, "x")
    cells = read_latest(spark, table)
    assert cells.count() == 60_000 and cells.select("row_key", "qualifier").distinct().count() == 60_000
    assert cells.where("cast(substring(qualifier, 2) AS int) % 13 <> cast(split(value, '-')[1] AS int)").isEmpty()
    with pytest.raises(ValueError):
        lines.load_mapping(mapping, "dmbout", 12)


def test_rows_of_a_hot_key_meet_in_many_tasks(spark):
    rows = spark.range(4000).selectExpr("if(id % 2 = 0, 'hot', cast(id AS string)) AS row_key", "id")
    asked = spark.createDataFrame([("hot",), ("hot",), ("7",), ("none",)], "row_key string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        found = get_rows(rows, asked, ["id"])
        tasks = found.where("row_key = 'hot'").selectExpr("spark_partition_id() AS task").distinct().count()
        assert found.count() == 2001 and tasks >= min(LOOKUP_SLICES, 8) / 2
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.enabled")


def test_chain_of_10000(spark):
    chain = spark.range(1, 10_001).selectExpr("id", "if(id = 1, null, id - 1) AS pid")
    got = climb(chain, "id", "pid").agg({"depth": "sum", "top": "max"}).first()
    assert got["sum(depth)"] == 10_000 * 10_001 // 2 and got["max(top)"] == 1
