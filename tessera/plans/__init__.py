"""End-to-end jobs over the loaders' inputs, one module per input table family.

Every public job takes ``(spark, folder)``, where ``folder`` holds the input tables as
``<name>.parquet``, and returns a DataFrame; jobs that write read their output back.
"""

from __future__ import annotations

from collections.abc import Callable


def jobs() -> dict[str, Callable]:
    """Every batch job of the plans modules, by name."""
    from tessera.plans import category, contacts, daily, ledger, paybill, settlement

    names = {
        paybill: (
            "load_paybill_wide", "paybill_as_of_month", "get_keys_touched_by_month", "load_daily_records",
            "resume_paybill_load", "compact_paybill_loads", "paybill_flat_view", "paybill_row_view",
            "preview_paybill", "paybill_load_counts", "overwritten_paybill_records", "paybill_key_history", "index_paybill_members", "key_paybill_hashed",
            "key_paybill_hash_prefix", "key_paybill_hash_ordinal", "key_paybill_salted", "key_paybill_digest",
            "salt_bucket_counts", "split_keys_paybill", "hex_region_ranges", "assign_paybill_regions",
            "region_row_counts", "split_oversized_regions", "bulk_load_paybill", "region_layout_audit", "salted_bulk_load",
            "partition_by_salt", "approx_split_keys", "approx_distinct_members", "approx_hot_keys",
            "approx_region_counts", "approx_daily_key_count", "compare_key_designs", "repair_paybill_copy", "distinct_members_by_period",
            "lookup_paybill_keys", "paybill_changed_cells", "paybill_month_close",
        ),
        ledger: (
            "load_ledger_csv", "load_ledger_month", "ledger_load_counts", "ledger_rejected_lines", "ledger_member_counts",
            "index_ledger_members", "find_ledger_rows_by_member", "hashed_bulk_load",
        ),
        settlement: ("reconcile_ledger_payments", "net_linked_payments", "find_payments_by_member_or_day"),
        daily: ("load_daily_text", "daily_rejected_lines", "daily_load_counts", "daily_key_overwrites"),
        category: ("import_category_tsv", "category_paths", "category_load_counts", "category_rejected_lines"),
        contacts: (
            "latest_contact_cells", "upsert_contact_puts", "reindex_after_upsert", "scan_contact_rows",
            "contact_rows_flat", "get_touched_contacts", "first_cell_value", "select_contact_cells",
            "contacts_as_of_batch", "shared_phone_numbers", "build_contact_indexes", "build_contact_indexes_all",
            "stale_index_entries", "export_contacts_sorted", "contact_identity_groups", "contact_history", "search_contacts",
            "find_contacts_by_email", "contact_put_effects",
        ),
    }
    return {name: getattr(module, name) for module, group in names.items() for name in group}
