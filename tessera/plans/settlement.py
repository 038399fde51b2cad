"""Settlement work on payment records: reconcile, net and search them.

Copies of a record, which share its ``account_detail_id``, count once everywhere.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import plain_amount
from tessera.operators.graph import connected_components
from tessera.operators.interleave import write_interleaved
from tessera.plans.ledger import LEDGER_FIELDS, read_ledger, split_ledger
from tessera.plans.paybill import read_paybill
from tessera.plans.sql import compose
from tessera.storage import run_folder, stored

# Conditions on ``member_id`` and ``day``: an ordinary day, a member, and a busy member's month.
SEARCHES = {
    "member": "member_id = '30000000001'",
    "day": "day = '2025-11-11'",
    "both": "member_id = '100000000001' AND day BETWEEN '2026-03-01' AND '2026-03-31'",
}
FOUND_COLUMNS = ("account_detail_id", "member_id", "detail_create_date", "source_id", "balance_type", "detail_amount")


def amount_of(kind: str) -> Column:
    """A payment record's amount if its balance type is ``kind``, in any case; else 0."""
    return F.when(F.upper("balance_type") == kind, F.coalesce("detail_amount", F.lit(0))).otherwise(0).cast("decimal(20,2)")


def total(amount: Column | str) -> Column:
    return F.sum(amount).cast("decimal(38,2)")


def reconciled(lines: DataFrame, records: DataFrame) -> DataFrame:
    """Money in and out per member and month in ledger ``lines`` and payment ``records``, and the difference.

    Both sides become entries of one form that are summed together, so no join is needed and a busy
    member costs each task one row.
    """
    entries = split_ledger(lines.select("line")).filter(F.col("n_fields") == LEDGER_FIELDS).select("fields").distinct()
    at = lambda k: F.get("fields", k)
    ledger = entries.select(
        at(2).alias("member_id"), at(0).alias("month"), F.lit(True).alias("in_ledger"),
        plain_amount(at(7)).alias("amount_in"), plain_amount(at(8)).alias("amount_out"),
    )
    kept = ("account_detail_id", "member_id", "detail_create_date", "balance_type", "detail_amount")
    text = lambda c: F.coalesce(c, F.lit(""))
    payments = records.select(*kept).distinct().select(
        text("member_id").alias("member_id"), F.translate(F.substring(text("detail_create_date"), 1, 7), "/", "-").alias("month"),
        F.lit(False).alias("in_ledger"), amount_of("IN").alias("amount_in"), amount_of("OUT").alias("amount_out"),
    )
    ours, theirs = F.col("in_ledger"), ~F.col("in_ledger")
    of = lambda side, amount: total(F.when(side, F.col(amount)).otherwise(0))
    sums = ledger.union(payments).groupBy("member_id", "month").agg(
        F.count_if(ours).alias("ledger_entries"),
        F.count_if(theirs).alias("payment_records"),
        of(ours, "amount_in").alias("ledger_in"),
        of(ours, "amount_out").alias("ledger_out"),
        of(theirs, "amount_in").alias("payment_in"),
        of(theirs, "amount_out").alias("payment_out"),
    )
    difference = F.expr("(ledger_in - ledger_out) - (payment_in - payment_out)").cast("decimal(38,2)")
    return sums.withColumn("difference", difference)


def reconcile_ledger_payments(spark: SparkSession, folder: str) -> DataFrame:
    """The merchant ledger against the payment records, per member and month; balanced months appear too."""
    return reconciled(read_ledger(spark, folder), read_paybill(spark, folder))


def netted(records: DataFrame) -> DataFrame:
    """Net amount of each group of payment records linked, directly or through others, by trade numbers.

    A record has a trade number of its own and may name that of an earlier record. Only records with
    both link two numbers, so the graph is one of numbers and much smaller than the table. Amounts
    are summed per number before they meet the groups: a number that very many records share is one row.
    """
    number = lambda c: F.when(F.col(c) != "", F.col(c))
    kept = ("account_detail_id", "balance_type", "detail_amount", "out_trade_no", "original_out_trade_no")
    once = records.select(*kept).distinct().select(
        "account_detail_id", amount_of("IN").alias("amount_in"), amount_of("OUT").alias("amount_out"),
        number("out_trade_no").alias("own"), number("original_out_trade_no").alias("earlier"),
    )
    once = stored(once, "numbered-payments")
    groups = connected_components(once.select("own", "earlier"), "own", "earlier")
    # A record without any number is a group of its own.
    shared = F.coalesce("own", "earlier")
    alone = F.when(shared.isNull(), F.col("account_detail_id"))
    per_number = once.groupBy(shared.alias("node"), alone.alias("alone")).agg(
        F.min("account_detail_id").alias("group_id"), F.count(F.lit(1)).alias("records"),
        total("amount_in").alias("amount_in"), total("amount_out").alias("amount_out"),
    )
    per_group = per_number.join(groups, "node", "left").groupBy(F.coalesce("component", "node"), "alone").agg(
        F.min("group_id").alias("group_id"), F.sum("records").alias("records"),
        total("amount_in").alias("amount_in"), total("amount_out").alias("amount_out"),
    )
    net = (F.col("amount_in") - F.col("amount_out")).cast("decimal(38,2)")
    return per_group.select("group_id", "records", "amount_in", "amount_out", net.alias("net"))


def net_linked_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Payments netted against the refunds and corrections that refer to them by trade number."""
    return netted(read_paybill(spark, folder))


def write_searchable(records: DataFrame, path: str, files: int | None = None) -> DataFrame:
    """Store whole payment records once, with their ``day``, for searches by member, by day or by both.

    A record whose time is missing or cut off within the day has no day.
    """
    day = F.when(F.length("detail_create_date") >= 10, F.translate(F.substring("detail_create_date", 1, 10), "/", "-"))
    return write_interleaved(records.withColumn("day", day), path, ["member_id", "day"], "account_detail_id", files)


def find_payments_by_member_or_day(spark: SparkSession, folder: str, searches: Mapping[str, str] = SEARCHES) -> DataFrame:
    """Payment records matching each of some searches, from one layout in which every search skips files."""
    payments = write_searchable(read_paybill(spark, folder), run_folder(spark, "payment-search"))
    found = [payments.where(wanted).select(F.lit(name).alias("search"), *FOUND_COLUMNS) for name, wanted in searches.items()]
    result = found[0]
    for more in found[1:]:
        result = result.union(more)
    return result


# ---------------------------------------------------------------- expected-result SQL (DuckDB)

RECONCILED_SQL = compose("ledger_payments_reconciled")
NETTED_SQL = compose("paybill_netted")
FOUND_SQL = compose("paybill_found", **{f"{name}_search": wanted for name, wanted in SEARCHES.items()})
