"""Whole jobs over the test tables, compared with their expected-result SQL run by DuckDB.

Runs at the smallest scale and on the dirty copy of the tables (nulls, repeated rows and keys).
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, data_root, duck
from tessera.operators import compare
from tessera.plans import category, contacts, daily, ledger, paybill, settlement
from tessera.sinks.keyed_table import read_cells
from tessera.storage import run_folder

JOBS = [
    (paybill.load_paybill_wide, paybill.WIDE_CELLS_SQL),
    (paybill.paybill_as_of_month, paybill.WIDE_CELLS_AS_OF_2025_12_SQL),
    (paybill.get_keys_touched_by_month, paybill.TOUCHED_CELLS_SQL),
    (paybill.load_daily_records, paybill.DAILY_RECORD_CELLS_SQL),
    (paybill.paybill_flat_view, paybill.FLAT_ROWS_SQL),
    (paybill.paybill_row_view, paybill.ROW_MAPS_SQL),
    (paybill.paybill_load_counts, paybill.MONTH_COUNTS_SQL),
    (paybill.overwritten_paybill_records, paybill.OVERWRITTEN_SQL),
    (paybill.paybill_key_history, paybill.KEY_HISTORY_SQL),
    (paybill.index_paybill_members, paybill.MEMBER_INDEX_SQL),
    (daily.daily_key_overwrites, daily.DAILY_OVERWRITES_SQL),
    (paybill.lookup_paybill_keys, paybill.LOOKUP_CELLS_SQL),
    (paybill.paybill_changed_cells, paybill.CHANGED_CELLS_SQL),
    (paybill.paybill_month_close, paybill.MONTH_CLOSE_SQL),
    (lambda s, d: paybill.recreate_paybill(s, paybill.read_paybill(s, d), run_folder(s, "new")), paybill.RECREATED_CELLS_SQL),
    (lambda s, d: ledger.monthly_statement(ledger.read_ledger(s, d)), ledger.MONTHLY_STATEMENT_SQL),
    (contacts.contact_identity_groups, contacts.IDENTITY_GROUPS_SQL),
    (contacts.export_contacts_sorted, contacts.SORTED_VERSIONS_SQL),
    (paybill.key_paybill_hashed, paybill.HASHED_KEYS_SQL),
    (paybill.key_paybill_hash_prefix, paybill.HASH_PREFIX_KEYS_SQL),
    (paybill.key_paybill_hash_ordinal, paybill.HASH_ORDINAL_KEYS_SQL),
    (paybill.key_paybill_salted, paybill.SALTED_KEYS_SQL),
    (paybill.key_paybill_digest, paybill.DIGEST_KEYS_SQL),
    (paybill.salt_bucket_counts, paybill.SALT_BUCKETS_SQL),
    (paybill.split_keys_paybill, paybill.SPLIT_KEYS_SQL),
    (paybill.hex_region_ranges, paybill.HEX_RANGES_SQL),
    (paybill.assign_paybill_regions, paybill.KEY_REGIONS_SQL),
    (paybill.region_row_counts, paybill.REGION_COUNTS_SQL),
    (paybill.bulk_load_paybill, paybill.REGION_CELLS_SQL),
    (paybill.salted_bulk_load, paybill.SALTED_CELLS_SQL),
    (paybill.partition_by_salt, paybill.SALT_PARTITIONS_SQL),
    (ledger.load_ledger_csv, ledger.LEDGER_CELLS_SQL),
    (ledger.load_ledger_month, ledger.LEDGER_MONTH_CELLS_SQL),
    (ledger.ledger_load_counts, ledger.LEDGER_FILE_COUNTS_SQL),
    (ledger.ledger_rejected_lines, ledger.LEDGER_REJECTED_SQL),
    (ledger.ledger_member_counts, ledger.LEDGER_MEMBER_COUNTS_SQL),
    (ledger.index_ledger_members, ledger.LEDGER_MEMBER_INDEX_SQL),
    (ledger.hashed_bulk_load, ledger.LEDGER_RANGE_CELLS_SQL),
    (daily.load_daily_text, daily.DAILY_CELLS_SQL),
    (daily.daily_rejected_lines, daily.DAILY_REJECTED_SQL),
    (daily.daily_load_counts, daily.DAILY_FILE_COUNTS_SQL),
    (paybill.compact_paybill_loads, paybill.WIDE_CELLS_SQL),
    (category.import_category_tsv, category.CATEGORY_CELLS_SQL),
    (category.category_paths, category.CATEGORY_PATHS_SQL),
    (paybill.compare_key_designs, paybill.KEY_DESIGNS_SQL),
    (contacts.contact_history, contacts.HISTORY_SQL),
    (ledger.find_ledger_rows_by_member, ledger.MEMBER_ROWS_SQL),
    (contacts.search_contacts, contacts.SEARCH_SQL),
    (paybill.repair_paybill_copy, paybill.COPY_DIFFERENCES_SQL),
    (settlement.reconcile_ledger_payments, settlement.RECONCILED_SQL),
    (settlement.net_linked_payments, settlement.NETTED_SQL),
    (settlement.find_payments_by_member_or_day, settlement.FOUND_SQL),
    (category.category_load_counts, category.CATEGORY_FILE_COUNTS_SQL),
    (category.category_rejected_lines, category.CATEGORY_REJECTED_SQL),
    (contacts.latest_contact_cells, contacts.RESOLVED_CELLS_SQL),
    (contacts.upsert_contact_puts, contacts.MERGED_CELLS_SQL),
    (contacts.reindex_after_upsert, contacts.MERGED_UNIQUE_INDEX_SQL),
    (contacts.scan_contact_rows, contacts.ROWS_AS_MAPS_SQL),
    (contacts.contact_rows_flat, contacts.ROWS_AS_COLUMNS_SQL),
    (contacts.get_touched_contacts, contacts.TOUCHED_CELLS_SQL),
    (contacts.first_cell_value, contacts.FIRST_VALUES_SQL),
    (contacts.select_contact_cells, contacts.EMAIL_PHONE_CELLS_SQL),
    (contacts.contacts_as_of_batch, contacts.CELLS_AS_OF_BATCH_3_SQL),
    (contacts.shared_phone_numbers, contacts.SHARED_PHONES_SQL),
    (contacts.build_contact_indexes, contacts.UNIQUE_INDEX_SQL),
    (contacts.build_contact_indexes_all, contacts.ALL_INDEX_SQL),
    (contacts.stale_index_entries, contacts.STALE_ENTRIES_SQL),
    (contacts.find_contacts_by_email, contacts.EMAILS_FOUND_SQL),
    (contacts.contact_put_effects, contacts.PUT_EFFECTS_SQL),
]


def folders():
    out = [os.path.join(data_root(), "sf0.001")]
    odd = os.path.join(os.path.dirname(data_root().rstrip("/")), "odd")
    for candidate in (os.path.join(data_root(), "odd"), odd):
        if os.path.isdir(candidate):
            out.append(candidate)
            break
    return out


@pytest.mark.parametrize("folder", folders(), ids=lambda p: os.path.basename(p))
@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_job_matches_expected_sql(spark, folder, job, sql):
    assert_same_rows(job(spark, folder), duck(folder), sql)


def test_resume_after_stop(spark, small_dir):
    from tessera.storage import run_folder

    table = run_folder(spark, "test_resume")
    paybill.resume_paybill_load(spark, small_dir, table=table, stop_after=5)
    from tessera.sinks.keyed_table import committed_loads

    assert len(committed_loads(spark, table)) == 5
    final = paybill.resume_paybill_load(spark, small_dir, table=table)
    again = paybill.resume_paybill_load(spark, small_dir, table=table)
    assert_same_rows(final, duck(small_dir), paybill.WIDE_CELLS_SQL)
    assert sorted(final.collect()) == sorted(again.collect())


def test_copy_repair_summarizes_the_original_once(spark, small_dir, monkeypatch):
    summarized = []

    def digests(cells):
        summarized.append(cells.inputFiles()[0].partition("/region=")[0])
        return summarize(cells)

    summarize = compare.digests
    for module in (compare, paybill):
        monkeypatch.setattr(module, "digests", digests)
    assert paybill.repair_paybill_copy(spark, small_dir).count()
    # The copy has a summary before its repair and one after it.
    assert sorted(summarized.count(path) for path in set(summarized)) == [1, 2]


def test_copy_repair_of_records_without_keys(spark, small_dir, tmp_path):
    records = paybill.read_paybill(spark, small_dir)
    records.withColumn("member_id", F.lit(None).cast("string")).write.parquet(str(tmp_path / "paybill_details.parquet"))
    assert paybill.repair_paybill_copy(spark, str(tmp_path)).count() == 0


def _files(df):
    return [r[0] for r in df.select("_metadata.file_path").distinct().collect()]


def test_bulk_layout_files_sorted_and_ranges_disjoint(spark, small_dir):
    table = run_folder(spark, "bulk")
    paybill.bulk_load_paybill(spark, small_dir, table)
    spans = {}
    for path in _files(read_cells(spark, table)):
        rows = [(r["row_key"], r["family"], r["qualifier"]) for r in spark.read.parquet(path).collect()]
        assert rows == sorted(rows, key=lambda t: tuple(x.encode("utf-8") for x in t))
        region = int(path.split("region=")[1].split("/")[0])
        lo, hi = rows[0][0], rows[-1][0]
        old = spans.get(region, (lo, hi))
        spans[region] = (min(old[0], lo, key=str.encode), max(old[1], hi, key=str.encode))
    ordered = sorted(spans.items())
    for (_, (_, hi)), (_, (lo, _)) in zip(ordered, ordered[1:]):
        assert hi.encode("utf-8") < lo.encode("utf-8")


def test_salted_files_are_sorted(spark, small_dir):
    path = paybill.write_salted(spark, small_dir, run_folder(spark, "salted"))
    files = _files(spark.read.parquet(path))
    assert len(files) >= 40
    for file in files:
        rows = [(r["row_key"], r["family"], r["qualifier"]) for r in spark.read.parquet(file).collect()]
        assert rows == sorted(rows, key=lambda t: tuple(x.encode() for x in t))
        assert {r[0][:2] for r in rows} == {file.split("salt=")[1][:2]}


def test_salt_folders_hold_one_salt(spark, small_dir):
    from tessera.functions import salt_number

    out = paybill.partition_by_salt(spark, small_dir)
    for path in _files(out):
        folder_salt = int(path.split("partition_id=")[1].split("/")[0])
        stored = spark.read.parquet(path).select(salt_number("natural_key", 45).alias("salt"))
        assert {r["salt"] for r in stored.distinct().collect()} == {folder_salt}


def test_region_layout_audit_matches_the_cells(spark, small_dir):
    audit = {r["region_id"]: r for r in paybill.region_layout_audit(spark, small_dir).collect()}
    want = duck(small_dir).sql(
        "SELECT region_id, count(*), min(row_key), max(row_key) FROM (" + paybill.REGION_CELLS_SQL + ") GROUP BY 1"
    ).fetchall()
    assert {rid for rid, *_ in want} == set(audit)
    for rid, cells, first, last in want:
        row = audit[rid]
        assert (row["cells"], row["first_key"], row["last_key"]) == (cells, first, last) and row["files"] >= 1
    ordered = [audit[r] for r in sorted(audit)]
    for a, b in zip(ordered, ordered[1:]):
        assert a["last_key"].encode("utf-8") < b["first_key"].encode("utf-8")
