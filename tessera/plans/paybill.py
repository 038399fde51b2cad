"""Jobs over typed payment detail records (``paybill_details``).

Each record has 48 business fields plus the ``year``/``month`` of the monthly folder it came
from. The packaged load keys records by ``<source_id>_<member_id>``, keeps per key the record
with the greatest (year, month, account_detail_id), and stores its 48 fields as text cells:
12 basic fields in family ``b`` and 36 detail fields in family ``d``.

Shape of the work at scale: the winner per key is picked by a partial-then-final aggregate on
the record key *before* unpivoting, so the 48x cell expansion happens only for winners, and a
hot key (a settlement account can own a tenth of all records) is collapsed inside each map task.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tessera.functions.hashing import epoch_millis, hashed_id_key, md5_hex, salt_number, salt_prefix
from tessera.functions.text import non_empty, render_sql, render_text
from tessera.operators.cells import get_rows, latest_records, scan_rows, to_cells, with_winner
from tessera.operators.compare import compare_tables, digests
from tessera.operators.keys import (
    accepted,
    day_key,
    key_by_digest,
    key_by_hash_ordinal,
    key_by_hash_prefix,
    key_by_hashed_id,
    key_by_salt,
    natural_key,
)
from tessera.operators.layout import (
    TooFewKeysError,
    assign_region_ids,
    bounds_up_to,
    hex_splits,
    load_regions,
    region_id_of,
    region_of,
    collect_splits,
    split_key_ranks,
    split_keys,
)
from tessera.operators.selection import keys_at_ranks
from tessera.operators.ranking import exact_rank, rank_within
from tessera.operators.views import preview
from tessera.sinks.buckets import write_buckets
from tessera.sinks.keyed_table import (
    compact,
    committed_loads,
    lookup_rows,
    range_partitioned,
    read_cells,
    read_latest,
    records_in_order,
    write_load,
    write_partitioned,
)
from tessera.plans.indexes import build_indexes
from tessera.plans.sql import compose
from tessera.sources.readers import read_table
from tessera.storage import run_folder, stored

log = logging.getLogger(__name__)

# Field names of a payment record, as the loaders store them.
# Family b: the 12 basic fields.
BASIC_FIELDS = (
    "account_detail_id", "member_id", "detail_create_date", "balance_type", "detail_amount", "out_trade_no",
    "trade_no", "source_id", "trade_desc", "detail_desc", "accountreqcode", "trade_type",
)
# Family d: the 36 detail fields.
DETAIL_FIELDS = (
    "customer_id", "new_account_no", "account_no", "account_name", "account_balance", "detail_modify_date",
    "currency", "biz_trade_no", "original_trade_no", "trade_sub_type", "pay_type", "trade_date",
    "account_merchan_no", "merchant_no", "system_source", "created_date", "modified_date", "trade_code",
    "trade_code_name", "evidence_no", "remark", "batch_no", "category_code", "relation_account_no",
    "exes_type", "bussiness_type", "original_out_trade_no", "card_holder_name", "card_no", "ext_encrypt",
    "evidence_ext", "bill_date", "ext_min", "ext_mid", "ext_max", "order_seq_no",
)
ALL_FIELDS = BASIC_FIELDS + DETAIL_FIELDS
KEY_PARTS = ("source_id", "member_id")
VERSION = ("year", "month", "account_detail_id")
SALT_MODULUS = 45
COPY_REGIONS = 64
SKETCH_BITS = 14  # the standard error of a sketch is about 0.8 %
# Keys to look up: busy accounts of several sources, and two that differ from others in case or spaces.
LOOKUP_KEYS = (
    "settle_100000000001", "pay_gw_30000000001", "wallet_30000000001", "mall_30000000001", "bank_link_30000000001",
    "pay_gw_ ", "SETTLE_100000000001",
)
SPLIT_REGIONS = 10
CELL_COLUMNS = ("row_key", "family", "qualifier", "value")


# ---------------------------------------------------------------- building blocks


def read_paybill(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "paybill_details")


def is_accepted() -> Column:
    """A record is accepted when both key parts are non-null and non-empty (no trimming)."""
    return accepted(KEY_PARTS)


def accepted_records(records: DataFrame) -> DataFrame:
    """Accepted records with their natural key ``row_key`` = ``<source_id>_<member_id>``."""
    return records.filter(is_accepted()).withColumn("row_key", natural_key(KEY_PARTS))


def winning_records(records: DataFrame) -> DataFrame:
    """Per natural key, the accepted record with the greatest (year, month, account_detail_id)."""
    return latest_records(accepted_records(records), "row_key", VERSION, ALL_FIELDS)


def rendered(records: DataFrame, fields=ALL_FIELDS, keep=("row_key",)) -> DataFrame:
    """Fields as cell text: null as "", two-decimal amounts, six-digit fraction timestamps."""
    types = {f.name: f.dataType for f in records.schema.fields}
    return records.selectExpr(*[f"`{k}`" for k in keep], *[f"{render_sql(c, types[c])} AS `{c}`" for c in fields])


def wide_families() -> dict[str, dict[str, str]]:
    return {"b": {c: c for c in BASIC_FIELDS}, "d": {c: c for c in DETAIL_FIELDS}}


def wide_cells(winners: DataFrame, keep=()) -> DataFrame:
    """48 cells per winning record: family b for the basic fields, d for the detail fields."""
    return to_cells(rendered(winners, keep=("row_key", *keep)), wide_families(), keep=keep)


def versioned_cells(winners: DataFrame, keep=()) -> DataFrame:
    """Wide cells carrying the record's version, ready to store in a keyed table."""
    with_version = winners.withColumn("version", F.struct(*[F.col(c) for c in VERSION]))
    return wide_cells(with_version, keep=("version", *keep))


def load_observation(name: str) -> tuple[Observation, list[Column]]:
    obs = Observation(name)
    metrics = [
        F.count(F.lit(1)).alias("records_read"),
        F.count_if(is_accepted()).alias("records_accepted"),
        F.count_if(~is_accepted()).alias("records_rejected"),
    ]
    return obs, metrics


def load_wide(records: DataFrame, table: str, load_id: str, splits=(), mode: str = "append") -> dict:
    """Write the resolved wide cells of ``records`` as one load of the keyed table at ``table``.

    Returns the load's counts (records read, accepted, rejected), observed during the write and
    stored in its commit record.
    """
    obs, metrics = load_observation(f"paybill_load_{load_id}")
    observed = records.observe(obs, *metrics)
    winners = records_in_order(winning_records(observed), splits)
    cells = versioned_cells(winners, keep=("region",))
    write_load(cells, table, load_id, splits, counts=lambda: obs.get, resolved=True, in_order=True, mode=mode)
    counts = obs.get
    log.info("payment load %s: %s", load_id, counts)
    return counts


def read_resolved(spark: SparkSession, table: str) -> DataFrame:
    """Resolved cells of a keyed payment table: the newest version of every cell."""
    return read_latest(spark, table).select(*CELL_COLUMNS)


def year_month_at_most(year: int, month: int) -> Column:
    """(year, month) <= the given month; a plain predicate that reaches the Parquet scan."""
    return (F.col("year") < F.lit(year)) | ((F.col("year") == F.lit(year)) & (F.col("month") <= F.lit(month)))


def year_month_before(year: int, month: int) -> Column:
    return (F.col("year") < F.lit(year)) | ((F.col("year") == F.lit(year)) & (F.col("month") < F.lit(month)))


def record_keys(records: DataFrame) -> DataFrame:
    """Distinct (account_detail_id, natural key) of accepted records (repeats collapse)."""
    return accepted_records(records).select("account_detail_id", F.col("row_key").alias("natural_key")).distinct()


def records_per_key(records: DataFrame) -> DataFrame:
    """Per natural key, the number of distinct accepted records: (natural_key, records)."""
    return record_keys(records).groupBy("natural_key").agg(F.count(F.lit(1)).alias("records"))


def natural_keys(records: DataFrame) -> DataFrame:
    return accepted_records(records).select(F.col("row_key").alias("natural_key")).distinct()


# ---------------------------------------------------------------- loads


def load_paybill_wide(spark: SparkSession, folder: str) -> DataFrame:
    """The packaged load: every month of payment records into the keyed table, read back."""
    table = run_folder(spark, "paybill_wide")
    load_wide(read_paybill(spark, folder), table, "full")
    return read_resolved(spark, table)


def paybill_as_of_month(spark: SparkSession, folder: str, year: int = 2025, month: int = 12) -> DataFrame:
    """The keyed table as it stood after the load of (year, month): later files are ignored."""
    records = read_paybill(spark, folder).filter(year_month_at_most(year, month))
    return wide_cells(winning_records(records)).select(*CELL_COLUMNS)


def get_keys_touched_by_month(spark: SparkSession, folder: str, year: int = 2026, month: int = 6) -> DataFrame:
    """Stored cells (loads before (year, month)) of every key the (year, month) files will write."""
    records = read_paybill(spark, folder)
    incoming = accepted_records(records.filter((F.col("year") == year) & (F.col("month") == month)))
    # Of all records of a key only the winner is shuffled and looked up.
    earlier = winning_records(records.filter(year_month_before(year, month)))
    return wide_cells(get_rows(earlier, incoming, spread=())).select(*CELL_COLUMNS)


def paybill_changed_cells(spark: SparkSession, folder: str, year: int = 2025, month: int = 12) -> DataFrame:
    """Cells added or changed by the files after (year, month), with their value before.

    Writing them over the table as it stood then gives the table of today. Old and new records meet
    once per key, not once per cell, and only for keys that later files write.
    """
    records = read_paybill(spark, folder)
    early = year_month_at_most(year, month)
    now = get_rows(winning_records(records), accepted_records(records.filter(~early)), spread=())
    old = rendered(winning_records(records.filter(early))).select("row_key", F.struct(*ALL_FIELDS).alias("old"))
    both = rendered(now).join(old, "row_key", "left")
    cells = F.array(*(
        F.struct(F.lit(family).alias("family"), F.lit(c).alias("qualifier"), F.col(f"old.{c}").alias("old_value"), F.col(c).alias("value"))
        for family, fields in wide_families().items() for c in fields
    ))
    changed = both.select("row_key", F.explode(cells).alias("cell")).select("row_key", "cell.*")
    return changed.filter(~F.col("value").eqNullSafe(F.col("old_value")))


def load_daily_records(spark: SparkSession, folder: str) -> DataFrame:
    """The 12 basic fields of typed records into family b, keyed by source, day and member."""
    records = read_paybill(spark, folder)
    types = {f.name: f.dataType for f in records.schema.fields}
    obs = Observation("daily_records_load")
    text = records.select(*VERSION[:2], F.col("account_detail_id").alias("_id"),
                          *[render_text(c, types[c]).alias(c) for c in BASIC_FIELDS])
    ok = non_empty("member_id") & non_empty("detail_create_date") & non_empty("source_id") & (
        F.length("detail_create_date") >= 10
    )
    observed = text.observe(obs, F.count(F.lit(1)).alias("records_read"), F.count_if(~ok).alias("records_dropped"))
    keyed = observed.filter(ok).withColumn("row_key", day_key("source_id", "detail_create_date", "member_id"))
    winners = records_in_order(latest_records(keyed, "row_key", ("year", "month", "_id"), BASIC_FIELDS))
    cells = to_cells(
        winners.withColumn("version", F.struct("year", "month", "_id")),
        {"b": {c: c for c in BASIC_FIELDS}},
        keep=("version", "region"),
    )
    table = run_folder(spark, "paybill_daily")
    write_load(cells, table, "full", (), counts=lambda: obs.get, resolved=True, in_order=True)
    log.info("daily record load: %s", obs.get)
    return read_resolved(spark, table)


def resume_paybill_load(
    spark: SparkSession, folder: str, table: str | None = None, stop_after: int | None = None
) -> DataFrame:
    """Load month by month, committing each month; a rerun skips committed months.

    Every (year, month) group is one load with its own folder and commit record. A month is
    re-applied only if it was not committed, and re-applying rewrites that month's folder, so
    nothing is lost or doubled. ``stop_after`` ends the run after that many new months (to
    simulate a stop). Returns the resolved table.
    """
    table = table or run_folder(spark, "paybill_resume")
    records = read_paybill(spark, folder)
    months = sorted((r["year"], r["month"]) for r in records.select("year", "month").distinct().collect())
    done = committed_loads(spark, table)
    applied = 0
    for y, m in months:
        load_id = f"{y:04d}{m:02d}"
        if load_id in done:
            continue
        if stop_after is not None and applied >= stop_after:
            break
        load_wide(records.filter((F.col("year") == y) & (F.col("month") == m)), table, load_id)
        applied += 1
    return read_resolved(spark, table)


def compact_paybill_loads(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Load the records as two yearly loads, then compact the table in place into one load.

    Before compaction a read resolves the versions of both loads; afterwards the table is one
    resolved load that replaces them, read without any aggregate. Either way the content equals
    one full load.
    """
    table = table or run_folder(spark, "paybill_compacted")
    records = read_paybill(spark, folder)
    years = sorted(r["year"] for r in records.select("year").distinct().collect())
    for y in years:
        load_wide(records.filter(F.col("year") == y), table, f"{y:04d}")
    compact(spark, table, "compacted")
    return read_resolved(spark, table)


# ---------------------------------------------------------------- read-back views


def paybill_row_view(spark: SparkSession, folder: str) -> DataFrame:
    """One row per key of the loaded table, with family b and family d as maps from field to text.

    The table is stored in buckets of keys, so its rows are rebuilt without a shuffle.
    """
    cells = wide_cells(winning_records(read_paybill(spark, folder)))
    return scan_rows(write_buckets(cells, run_folder(spark, "paybill_rows")), ["b", "d"])


def paybill_flat_view(spark: SparkSession, folder: str) -> DataFrame:
    """One flat row per key of the loaded table: row_key and the 48 fields as text (no nulls)."""
    rows = paybill_row_view(spark, folder)
    return rows.select("row_key", *(F.col(family)[c].alias(c) for family, fields in wide_families().items() for c in fields))


def preview_paybill(spark: SparkSession, folder: str, rows: int = 10, view: str = "paybill_details") -> DataFrame:
    """SQL preview: register the records as a temporary view and select ``rows`` rows, any order."""
    return preview(read_paybill(spark, folder), view, rows)


# ---------------------------------------------------------------- load audits


def paybill_load_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per monthly file group: records read, accepted, rejected and distinct accepted keys."""
    records = read_paybill(spark, folder)
    ok = is_accepted()
    return records.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("records_read"),
        F.count_if(ok).alias("records_accepted"),
        F.count_if(~ok).alias("records_rejected"),
        F.count_distinct(F.when(ok, natural_key(KEY_PARTS))).alias("distinct_keys"),
    )


def paybill_month_close(spark: SparkSession, folder: str) -> DataFrame:
    """Money in and out per source and month of creation, and what arrived in later months' files.

    A record whose creation time names no month is counted under month "" and is never late.
    """
    kept = ("account_detail_id", "source_id", "detail_create_date", "balance_type", "detail_amount", "year", "month")
    records = read_paybill(spark, folder).select(*kept).distinct()
    start = F.substring(F.coalesce("detail_create_date", F.lit("")), 1, 7)
    created = F.when(start.rlike(r"^[0-9]{4}[-/](0[1-9]|1[0-2])\z"), F.translate(start, "/", "-")).otherwise("")
    late = (created != "") & (F.format_string("%04d-%02d", "year", "month") > created)
    amount = lambda kind: F.when(F.upper("balance_type") == kind, F.coalesce("detail_amount", F.lit(0))).otherwise(0)
    total = lambda value: F.sum(value.cast("decimal(18,2)")).cast("decimal(38,2)")
    return records.groupBy(F.coalesce("source_id", F.lit("")).alias("source_id"), created.alias("created_month")).agg(
        F.count(F.lit(1)).alias("records"),
        total(amount("IN")).alias("amount_in"),
        total(amount("OUT")).alias("amount_out"),
        F.count_if(late).alias("late_records"),
        total(F.when(late, amount("IN")).otherwise(0)).alias("late_in"),
        total(F.when(late, amount("OUT")).otherwise(0)).alias("late_out"),
    )


def overwritten_paybill_records(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted records lost because a later record of the same natural key won."""
    records = accepted_records(read_paybill(spark, folder)).select("row_key", *VERSION).distinct()
    return (
        with_winner(records, "row_key", VERSION, "_w")
        .select("account_detail_id", "row_key", F.col("_w.account_detail_id").alias("winner_id"))
        .filter(F.col("account_detail_id") != F.col("winner_id"))
        .distinct()
    )


def paybill_key_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every accepted record version of each natural key, numbered in load order, winner marked.

    ``version_no`` is the 1-based position of the record in (year, month, account_detail_id)
    order within its key and ``versions`` the key's record count; the winner is the last.
    Versions are numbered by ``rank_within`` in bounded (year, month, id-range) chunks of each
    key, so a hot key is never gathered in one task.
    """
    recs = accepted_records(read_paybill(spark, folder)).select(
        F.col("row_key").alias("natural_key"), *VERSION
    ).distinct()
    ranked = rank_within(recs, "natural_key", list(VERSION), name="_rank", total="versions")
    numbered = ranked.withColumn("version_no", F.col("_rank").cast("int"))
    return numbered.select(
        "natural_key", "account_detail_id", "year", "month", "version_no", "versions",
        (F.col("version_no") == F.col("versions")).alias("is_winner"),
    )


def index_paybill_members(spark: SparkSession, folder: str) -> DataFrame:
    """Load the wide payment table, then index it by its ``b:member_id`` cell, keeping every
    row key per member (index table ``paybill-member_id``)."""
    table = run_folder(spark, "paybill_for_index")
    load_wide(read_paybill(spark, folder), table, "full")
    return build_indexes(spark, table, "paybill", "b", ["member_id"], run_folder(spark, "paybill_index"), unique=False)


# ---------------------------------------------------------------- row keys


def _hashed(records: DataFrame) -> DataFrame:
    return records.select("account_detail_id", epoch_millis("detail_modify_date").alias("_t"))


def key_paybill_hashed(spark: SparkSession, folder: str) -> DataFrame:
    """16-byte spread key per record from its id and modify time, as 32 upper-case hex digits."""
    ids = _hashed(read_paybill(spark, folder)).distinct()
    return key_by_hashed_id(ids, "account_detail_id", "_t").select("account_detail_id", F.hex("row_key").alias("row_key_hex"))


def key_paybill_hash_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """The spread key followed by the record's natural key, per accepted record."""
    recs = accepted_records(read_paybill(spark, folder)).select(
        "account_detail_id", epoch_millis("detail_modify_date").alias("_t"), "row_key"
    ).distinct()
    keyed = key_by_hash_prefix(recs, "row_key", "account_detail_id", "_t")
    return keyed.select("account_detail_id", F.hex("row_key").alias("row_key_hex"))


def key_paybill_hash_ordinal(spark: SparkSession, folder: str) -> DataFrame:
    """Spread key, natural key, then the record's ordinal among its key's ids (1-based).

    The ordinal is a rank inside each natural key. A window partitioned by key would put a hot
    key's records in one task, so ``rank_within`` ranks them in bounded chunks of ids.
    """
    recs = accepted_records(read_paybill(spark, folder)).select(
        "row_key", "account_detail_id", epoch_millis("detail_modify_date").alias("_t")
    ).distinct()
    with_ordinal = rank_within(recs, "row_key", "account_detail_id", name="_rank").withColumn(
        "ordinal", F.col("_rank").cast("int")
    )
    keyed = key_by_hash_ordinal(with_ordinal, "row_key", "ordinal", "account_detail_id", "_t")
    return keyed.select("account_detail_id", "ordinal", F.hex("row_key").alias("row_key_hex"))


def key_paybill_salted(spark: SparkSession, folder: str, modulus: int = SALT_MODULUS) -> DataFrame:
    """Per natural key: its salt bucket prefix and the salted key ``<salt>:<key>``."""
    keys = natural_keys(read_paybill(spark, folder))
    return key_by_salt(keys, "natural_key", modulus).select("natural_key", "salt", "row_key")


def key_paybill_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Per natural key: ``<md5 hex>|<key>``."""
    keys = natural_keys(read_paybill(spark, folder))
    return key_by_digest(keys, "natural_key").select("natural_key", "row_key")


def salt_bucket_counts(spark: SparkSession, folder: str, modulus: int = SALT_MODULUS) -> DataFrame:
    """Records and keys per salt bucket, empty buckets included.

    Records are first counted per key (a partial aggregate), so the string hash runs once per
    key rather than once per record.
    """
    per_key = records_per_key(read_paybill(spark, folder)).withColumn("salt", salt_prefix("natural_key", modulus))
    counts = per_key.groupBy("salt").agg(F.sum("records").alias("records"), F.count(F.lit(1)).alias("keys"))
    width = len(str(modulus - 1))
    buckets = spark.range(modulus).select(
        F.lpad(F.col("id").cast("string"), width, "0").alias("salt")
    )
    return buckets.join(counts, "salt", "left").select(
        "salt",
        F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
        F.coalesce("keys", F.lit(0)).cast("bigint").alias("keys"),
    )


# ---------------------------------------------------------------- key ranges


def split_keys_paybill(spark: SparkSession, folder: str, regions: int = SPLIT_REGIONS) -> DataFrame:
    """Exact equal-depth split keys over the distinct natural keys; fails when too few keys."""
    return split_keys(natural_keys(read_paybill(spark, folder)), "natural_key", regions)


def hex_region_ranges(spark: SparkSession, folder: str, regions: int = 4) -> DataFrame:
    """Distinct keys per equal-width range of the 64-bit digest-prefix space."""
    bounds = hex_splits(0, 2**64 - 1, regions)
    keys = natural_keys(read_paybill(spark, folder)).select(
        region_of(F.substring(md5_hex("natural_key"), 1, 16), bounds).alias("region")
    )
    counts = keys.groupBy("region").agg(F.count(F.lit(1)).alias("keys"))
    starts = [("0" * 16)] + bounds
    all_regions = spark.createDataFrame(list(enumerate(starts)), "region int, start_hex string")
    return all_regions.join(counts, "region", "left").select(
        "region", "start_hex", F.coalesce("keys", F.lit(0)).cast("bigint").alias("keys")
    )


def read_regions(spark: SparkSession, folder: str) -> list[tuple[str, int]]:
    """Start key and id of every existing key range, in key order."""
    return load_regions(region_table(spark, folder))


def region_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "paybill_regions")


def assign_paybill_regions(spark: SparkSession, folder: str) -> DataFrame:
    """The existing key range of every natural key."""
    keys = natural_keys(read_paybill(spark, folder))
    return assign_region_ids(keys, region_table(spark, folder), "natural_key").select("natural_key", "region_id")


def region_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Records, keys and share of all records per existing key range, empty ranges included."""
    per_key = assign_region_ids(records_per_key(read_paybill(spark, folder)), region_table(spark, folder), "natural_key")
    counts = per_key.groupBy("region_id").agg(F.sum("records").alias("records"), F.count(F.lit(1)).alias("keys"))
    regions = region_table(spark, folder).select("region_id")
    joined = regions.join(counts, "region_id", "left").select(
        "region_id",
        F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
        F.coalesce("keys", F.lit(0)).cast("bigint").alias("keys"),
    )
    # Keys below the first range are in none, but their records count in the total.
    total = counts.agg(F.sum("records").alias("_total"))
    share = F.when(F.col("_total") > 0, F.col("records") / F.col("_total")).otherwise(0.0)
    return joined.join(F.broadcast(total)).withColumn("share", share.cast("double")).drop("_total")


def split_oversized_regions(spark: SparkSession, folder: str, fraction: float = 0.1) -> DataFrame:
    """Halve every key range holding more than ``fraction`` of the records until none does.

    The distinct keys are ranked once, globally (``exact_rank``), with their record counts; a
    range is then a contiguous interval of ranks, and the key of local rank ceil(m/2)+1 is a
    lookup by global rank. Each round is one aggregate over the key table plus one lookup; only
    the range boundaries (one row per range) reach the driver.
    """
    starts = read_regions(spark, folder)
    per_key = records_per_key(read_paybill(spark, folder))
    ranked = exact_rank(per_key, ["natural_key"], name="_rank").cache()
    total = ranked.agg(F.sum("records")).first()[0] or 0
    limit = math.ceil(total * fraction)
    bounds = [s for s, _ in starts]
    while True:
        stats = _range_stats(ranked, bounds)
        targets = {
            r["_start_rank"] + math.ceil(r["keys"] / 2): i
            for i, r in stats.items()
            if r["records"] > limit and r["keys"] >= 2
        }
        if not targets:
            break
        new_bounds = [
            row["natural_key"] for row in ranked.filter(F.col("_rank").isin(list(targets))).select("natural_key").collect()
        ]
        bounds = sorted(set(bounds) | set(new_bounds))
    final = _range_stats(ranked, bounds)
    rows = [
        (b, bounds[i + 1] if i + 1 < len(bounds) else None, final.get(i, {}).get("records", 0), final.get(i, {}).get("keys", 0))
        for i, b in enumerate(bounds)
    ]
    ranked.unpersist()
    return spark.createDataFrame(rows, "start_key string, end_key string, records long, keys long")


def _range_stats(ranked: DataFrame, bounds: list[str]) -> dict[int, dict]:
    # Range index = number of bounds <= key, minus one (bounds[0] opens the first range).
    idx = region_of("natural_key", bounds) - F.lit(1)
    rows = (
        ranked.groupBy(idx.alias("_r"))
        .agg(F.sum("records").alias("records"), F.count(F.lit(1)).alias("keys"), F.min("_rank").alias("_start_rank"))
        .collect()
    )
    return {r["_r"]: r.asDict() for r in rows if r["_r"] >= 0}


def compare_key_designs(spark: SparkSession, folder: str, regions: int = SPLIT_REGIONS) -> DataFrame:
    """Keys and records in each of ``regions`` equal-depth ranges, for four ways to key the records.

    Natural, digest and salted keys put all records of a member of a source into one row; hashed keys
    give each record its own. The ranges hold equally many keys, so a design with uneven records would
    have hot ranges. Fails if a design has fewer keys than ranges.
    """
    records = accepted_records(read_paybill(spark, folder)).select(
        "account_detail_id", "row_key", epoch_millis("detail_modify_date").alias("_t")
    ).distinct()
    records = stored(records, "keyed_records")
    natural = records.groupBy("row_key").agg(F.count(F.lit(1)).alias("records"))
    own = {
        "natural": F.col("row_key"),
        "digest": F.concat(md5_hex("row_key"), F.lit("|"), F.col("row_key")),
        "salted": F.concat(salt_prefix("row_key", SALT_MODULUS), F.lit(":"), F.col("row_key")),
    }
    designs = F.explode(F.array(*(F.struct(F.lit(name).alias("design"), key.cast("binary").alias("key")) for name, key in own.items())))
    hashed = records.select(F.lit("hashed").alias("design"), hashed_id_key("account_detail_id", "_t").alias("key"), F.lit(1).cast("bigint").alias("records"))
    keys = stored(natural.select(designs.alias("_d"), "records").select("_d.*", "records").unionByName(hashed), "key_designs")
    sizes = {name: 0 for name in (*own, "hashed")} | {r["design"]: r["count"] for r in keys.groupBy("design").count().collect()}
    splits = keys_at_ranks(keys, "design", "key", {name: split_key_ranks(n, regions) for name, n in sizes.items()})
    region = F.coalesce(*(F.when(F.col("design") == name, bounds_up_to("key", [bytes(k) for k in found])) for name, found in splits.items()))
    counts = keys.groupBy("design", region.cast("int").alias("region")).agg(F.count(F.lit(1)).alias("keys"), F.sum("records").alias("records"))
    every = spark.createDataFrame([(name, k) for name in sizes for k in range(regions)], "design string, region int")
    return every.join(counts, ["design", "region"], "left").na.fill(0, ["keys", "records"])


# ---------------------------------------------------------------- bulk layouts


def records_id(records: DataFrame) -> str:
    """A name made from the records that a load holds, whatever their order and repeats."""
    versions = records.select(*VERSION).distinct()
    row = versions.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*VERSION).cast("decimal(38,0)"))).first()
    return f"records-{row[0]}-{int(row[1] or 0) % (1 << 64):016x}"


def load_paybill_ranges(spark: SparkSession, folder: str, table: str, load_id: str = "full", mode: str = "append") -> list[int]:
    """Load the wide cells as key-sorted files, one folder per existing key range.

    Returns the range ids in the order of the folders' region numbers.
    """
    starts = read_regions(spark, folder)
    load_wide(read_paybill(spark, folder), table, load_id, splits=[start for start, _ in starts[1:]], mode=mode)
    return [region for _, region in starts]


def bulk_load_paybill(spark: SparkSession, folder: str, table: str | None = None, mode: str = "append") -> DataFrame:
    """Resolved wide cells written as key-sorted files, one folder per existing key range.

    Other records are added to a ``table`` that has some, and the newest of each key counts; the same
    records again change nothing. ``mode='overwrite'`` replaces all that the table holds.
    """
    load_id = "full" if table is None else records_id(read_paybill(spark, folder))
    table = table or run_folder(spark, "paybill_bulk")
    load_paybill_ranges(spark, folder, table, load_id, mode)
    cells = read_resolved(spark, table)
    return cells.select(region_id_of("row_key", read_regions(spark, folder)).alias("region_id"), *CELL_COLUMNS)


def lookup_paybill_keys(spark: SparkSession, folder: str, keys=LOOKUP_KEYS) -> DataFrame:
    """The stored cells of a short list of natural keys, read from the key ranges that hold them."""
    table = run_folder(spark, "paybill_lookup")
    load_paybill_ranges(spark, folder, table)
    return lookup_rows(spark, table, keys).select(*CELL_COLUMNS)


def write_copy(records: DataFrame, path: str, splits: Sequence[str]) -> DataFrame:
    """The resolved wide cells of ``records``, stored with one folder for each key range."""
    winners = records_in_order(winning_records(records), splits)
    return write_partitioned(wide_cells(winners, keep=("region",)), path, "region", in_order=True)


def repair_paybill_copy(spark: SparkSession, folder: str, regions: int = COPY_REGIONS) -> DataFrame:
    """The cells in which a copy of the payment table differs from the original, which the copy then equals.

    The original lacks the records of source fx of 2026, and the copy those of source loan. Digests of key
    ranges tell where the tables differ; there the copy's ranges are replaced by the original's.
    """
    records = read_paybill(spark, folder)
    without = lambda source: records.filter(~F.coalesce((F.col("source_id") == source) & (F.col("year") == 2026), F.lit(False)))
    keys = stored(natural_keys(records), "copy_keys")
    regions = min(regions, keys.count())
    splits = collect_splits(split_keys(keys, "natural_key", regions, already_distinct=True)) if regions else []
    original = write_copy(without("fx"), run_folder(spark, "paybill_original"), splits)
    path = run_folder(spark, "paybill_copy")
    copy, summary = write_copy(without("loan"), path, splits), stored(digests(original), "digests")
    found, apart = compare_tables(original, copy, summary)
    if apart:
        repaired = write_partitioned(original.filter(F.col("region").isin(apart)), path, "region", ("row_key", "family", "qualifier"), apart)
        left, _ = compare_tables(original, repaired, summary)
        if not left.isEmpty():
            raise RuntimeError(f"the copy at {path} still differs from the original")
    return found


def recreate_paybill(spark: SparkSession, records: DataFrame, table: str, regions: int = SPLIT_REGIONS) -> DataFrame:
    """Replace all that the table at ``table`` holds by ``records``, laid out in ``regions`` ranges of its own keys.

    Fails, before anything is written, if there are fewer distinct keys than ranges.
    """
    splits = collect_splits(split_keys(natural_keys(records), "natural_key", regions, already_distinct=True))
    load_wide(records, table, "recreated", splits, mode="overwrite")
    return read_cells(spark, table).select("region", *CELL_COLUMNS)


def region_layout_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Bulk write the payment table in its key ranges, then audit the written layout.

    One row per range folder: files written, cells, and the first and last row key found in
    it. Ranges must not overlap (each last key sorts before the next first key) and their cell
    counts show which ranges to split next.
    """
    table = run_folder(spark, "paybill_layout")
    ids = load_paybill_ranges(spark, folder, table)
    written = spark.read.parquet(f"{table}/load=full/write={committed_loads(spark, table)['full']['write']}")
    return written.groupBy(F.get(F.lit(ids), F.col("region")).alias("region_id")).agg(
        F.count_distinct(F.col("_metadata.file_path")).alias("files"),
        F.count(F.lit(1)).alias("cells"),
        F.min("row_key").alias("first_key"),
        F.max("row_key").alias("last_key"),
    )


def write_salted(spark: SparkSession, folder: str, path: str, modulus: int = SALT_MODULUS) -> str:
    """Write the wide cells under salted keys, one folder per salt, files sorted by cell key.

    Records are range-partitioned on (salt, key), so a folder can be written by many tasks.
    """
    winners = winning_records(read_paybill(spark, folder)).withColumn("salt", salt_prefix("row_key", modulus))
    winners = winners.withColumn("row_key", F.concat(F.col("salt"), F.lit(":"), F.col("row_key")))
    cells = wide_cells(range_partitioned(winners, region="salt"), keep=("salt",))
    cells.sortWithinPartitions("salt", "row_key", "family", "qualifier").write.partitionBy("salt").parquet(path)
    return path


def salted_bulk_load(spark: SparkSession, folder: str, modulus: int = SALT_MODULUS) -> DataFrame:
    """Resolved wide cells under salted keys, each salt bucket in a folder of its own."""
    path = write_salted(spark, folder, run_folder(spark, "paybill_salted"), modulus)
    schema = ", ".join(f"{c} string" for c in (*CELL_COLUMNS, "salt"))
    return spark.read.schema(schema).parquet(path).select("salt", *CELL_COLUMNS)


def partition_by_salt(spark: SparkSession, folder: str, modulus: int = SALT_MODULUS) -> DataFrame:
    """Every accepted record routed to the partition numbered by its key's salt, written as one
    folder per salt (``partition_id=i`` holds only salt i) and read back.

    Records, not keys, are routed here, so the salt of a hot key can hold a large share of the
    table. The write range-partitions on (salt, key, id): a hot salt is cut into several
    tasks and files, all inside its own folder, instead of landing in one task as a
    one-partition-per-salt shuffle (``tessera.operators.layout.partition_by_salt``) would.
    """
    recs = record_keys(read_paybill(spark, folder)).withColumn("partition_id", salt_number("natural_key", modulus).cast("int"))
    path = run_folder(spark, "paybill_salt_partitions")
    # Naming all salts gives a folder to those without records too.
    return write_partitioned(recs, path, "partition_id", ("natural_key", "account_detail_id"), names=range(modulus))


# ---------------------------------------------------------------- estimates


def approx_distinct_members(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct members per source (HyperLogLog++, relative error ~``rsd``)."""
    recs = read_paybill(spark, folder).filter(is_accepted())
    return recs.groupBy("source_id").agg(F.approx_count_distinct("member_id", rsd).cast("double").alias("members"))


def summarize_members(records: DataFrame, path: str) -> None:
    """Store a sketch of each month's distinct members below ``path``; a month written again is replaced.

    A sketch has at most 16 KB, however many members it has seen, and sketches add up.
    """
    member = F.when(is_accepted(), F.col("member_id"))
    months = records.groupBy((F.col("year") * 100 + F.col("month")).cast("int").alias("period"))
    sketches = months.agg(F.hll_sketch_agg(member, F.lit(SKETCH_BITS)).alias("members"))
    sketches.write.partitionBy("period").mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)


def members_by_period(spark: SparkSession, path: str) -> DataFrame:
    """Estimated distinct members of every range of months, from the sketches below ``path`` alone."""
    sketches = spark.read.schema("members binary, period int").parquet(path)
    starts, ends = sketches.select(F.col("period").alias("from_month")), sketches.select(F.col("period").alias("to_month"))
    periods = starts.join(ends, F.col("from_month") <= F.col("to_month"))
    inside = periods.join(sketches, F.col("period").between(F.col("from_month"), F.col("to_month")))
    merged = inside.groupBy("from_month", "to_month").agg(F.hll_union_agg("members").alias("members"))
    return merged.select("from_month", "to_month", F.hll_sketch_estimate("members").cast("double").alias("members"))


def distinct_members_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct paying members of every range of months, from one stored summary per month."""
    path = run_folder(spark, "member_sketches")
    summarize_members(read_paybill(spark, folder), path)
    return members_by_period(spark, path)


def approx_daily_key_count(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct (source, day, member) keys per monthly file group, before loading."""
    recs = read_paybill(spark, folder).filter(
        accepted(("member_id", "source_id", "detail_create_date")) & (F.length("detail_create_date") >= 10)
    )
    key = day_key("source_id", "detail_create_date", "member_id")
    return recs.groupBy("year", "month").agg(F.approx_count_distinct(key, rsd).cast("double").alias("est_keys"))


def approx_hot_keys(spark: SparkSession, folder: str, share: float = 0.01) -> DataFrame:
    """Natural keys holding at least ``share`` of the records, with their record counts.

    Counting is a partial-then-final aggregate (one row per key per task before the shuffle),
    cheap enough to be exact.
    """
    per_key = record_keys(read_paybill(spark, folder)).groupBy("natural_key").agg(F.count(F.lit(1)).alias("est_records"))
    total = per_key.agg(F.sum("est_records")).first()[0] or 0
    return per_key.filter(F.col("est_records") >= F.lit(share * total))


def approx_region_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Records per existing key range (counted exactly per key, then summed per range)."""
    return region_row_counts(spark, folder).select("region_id", F.col("records").alias("est_records"))


def approx_split_keys(
    spark: SparkSession, folder: str, regions: int = SPLIT_REGIONS, sample_keys: int = 200_000
) -> DataFrame:
    """Equal-depth split keys from a sample of the distinct keys.

    A Bernoulli sample of about ``sample_keys`` keys is ranked exactly; its rank quantiles land
    within about 1/sqrt(sample_keys) of the true ones. A table with fewer keys is taken whole.
    """
    keys = natural_keys(read_paybill(spark, folder))
    n = keys.count()
    if n < regions:
        raise TooFewKeysError(f"{n} distinct keys cannot fill {regions} regions")
    ranked = exact_rank(keys.sample(fraction=min(1.0, sample_keys / n), seed=23), ["natural_key"], name="_rank")
    m = ranked.count()
    wanted = [(i, max(1, round(i * m / regions))) for i in range(1, regions)]
    targets = spark.createDataFrame(wanted, "split_no int, _rank long")
    return ranked.join(F.broadcast(targets), "_rank").select("split_no", F.col("natural_key").alias("split_key"))


# ---------------------------------------------------------------- expected-result SQL (DuckDB)

_ALL = {"records": "paybill_details"}
_UP_TO_2025_12 = {"records": "(SELECT * FROM paybill_details WHERE (year, month) <= (2025, 12))"}
_BEFORE_2026_06 = {"records": "(SELECT * FROM paybill_details WHERE (year, month) < (2026, 6))"}

WIDE_CELLS_SQL = compose("paybill_winners", "paybill_wide_cells", **_ALL)
WIDE_CELLS_AS_OF_2025_12_SQL = compose("paybill_winners", "paybill_wide_cells", **_UP_TO_2025_12)
TOUCHED_CELLS_SQL = compose("paybill_winners", "paybill_touched_cells", **_BEFORE_2026_06)
FLAT_ROWS_SQL = compose("paybill_winners", "paybill_flat_rows", **_ALL)
ROW_MAPS_SQL = compose("paybill_winners", "paybill_row_maps", **_ALL)
REGION_CELLS_SQL = compose("paybill_winners", "paybill_region_cells", **_ALL)
LOOKUP_CELLS_SQL = f"SELECT * FROM ({WIDE_CELLS_SQL}) WHERE row_key IN ({', '.join(map(repr, LOOKUP_KEYS))})"
RECREATED_CELLS_SQL = compose("paybill_recreated_cells", wide_cells=WIDE_CELLS_SQL)
CHANGED_CELLS_SQL = compose("paybill_changed_cells", now=WIDE_CELLS_SQL, before=WIDE_CELLS_AS_OF_2025_12_SQL)
_WITHOUT = "(SELECT * FROM paybill_details WHERE NOT coalesce(source_id = '{}' AND year = 2026, false))"
COPY_DIFFERENCES_SQL = compose(
    "paybill_copy_differences",
    original=compose("paybill_winners", "paybill_wide_cells", records=_WITHOUT.format("fx")),
    copy=compose("paybill_winners", "paybill_wide_cells", records=_WITHOUT.format("loan")),
)
MONTH_CLOSE_SQL = compose("paybill_month_close")
SALTED_CELLS_SQL = compose("paybill_winners", "paybill_salted_cells", **_ALL)
DAILY_RECORD_CELLS_SQL = compose("paybill_daily_cells")
MONTH_COUNTS_SQL = compose("paybill_month_counts")
OVERWRITTEN_SQL = compose("paybill_overwritten")
KEY_HISTORY_SQL = compose("paybill_key_history")
KEY_DESIGNS_SQL = compose("paybill_accepted_keys", "paybill_key_designs")
MEMBER_INDEX_SQL = compose("paybill_winners", "paybill_member_index", **_ALL)
HASHED_KEYS_SQL = compose("paybill_hashed_keys")
HASH_PREFIX_KEYS_SQL = compose("paybill_accepted_keys", "paybill_hash_prefix_keys")
HASH_ORDINAL_KEYS_SQL = compose("paybill_accepted_keys", "paybill_hash_ordinal_keys")
SALTED_KEYS_SQL = compose("paybill_accepted_keys", "paybill_salted_keys")
DIGEST_KEYS_SQL = compose("paybill_accepted_keys", "paybill_digest_keys")
SALT_BUCKETS_SQL = compose("paybill_accepted_keys", "paybill_salt_buckets")
SPLIT_KEYS_SQL = compose("paybill_accepted_keys", "paybill_split_keys")
HEX_RANGES_SQL = compose("paybill_accepted_keys", "paybill_hex_ranges")
KEY_REGIONS_SQL = compose("paybill_accepted_keys", "paybill_key_regions")
REGION_COUNTS_SQL = compose("paybill_accepted_keys", "paybill_region_counts")
SALT_PARTITIONS_SQL = compose("paybill_accepted_keys", "paybill_salt_partitions")
