"""Properties every job must keep: partition-count independence and index consistency."""

from __future__ import annotations

import pytest

from tessera.plans import category, contacts, ledger, paybill

JOBS = [
    paybill.load_paybill_wide,
    paybill.key_paybill_hash_ordinal,
    paybill.split_keys_paybill,
    ledger.load_ledger_csv,
    ledger.hashed_bulk_load,
    category.import_category_tsv,
    contacts.upsert_contact_puts,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_result_does_not_depend_on_partition_count(spark, small_dir, job):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = sorted(job(spark, small_dir).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = sorted(job(spark, small_dir).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few == many


def test_every_index_entry_points_at_a_row_with_that_value(spark, small_dir):
    index = contacts.build_contact_indexes_all(spark, small_dir)
    cells = contacts.resolved(contacts.read_stored(spark, small_dir))
    entries = index.selectExpr("substring_index(index_table, '-', -1) AS qualifier", "row_key AS v", "value AS source")
    matched = entries.join(
        cells.selectExpr("row_key AS source", "qualifier", "value AS v"), ["source", "qualifier", "v"], "left_anti"
    )
    assert index.count() > 0 and matched.count() == 0


def test_cells_scan_back_to_the_records(spark, small_dir):
    records = paybill.rendered(paybill.winning_records(paybill.read_paybill(spark, small_dir)))
    direct = {r["row_key"]: tuple({c: r[c] for c in fields} for fields in (paybill.BASIC_FIELDS, paybill.DETAIL_FIELDS)) for r in records.collect()}
    scanned = {r["row_key"]: (dict(r["b"]), dict(r["d"])) for r in paybill.paybill_row_view(spark, small_dir).collect()}
    assert scanned == direct and len(direct) > 0
