"""Running totals per payment source and day, kept while files of payment lines stream in.

Files are often sent again, whole or in part, so every line must count once. The stream remembers a
digest of each line until the line could only come too late to count: ``MONTHS_OPEN`` months after
its own month. Spark then forgets it, so the state holds a few months of lines however long the
stream runs. For very long months, set ``spark.sql.streaming.stateStore.providerClass`` to the
RocksDB provider, which keeps state on disk.

Each micro-batch stores the sums of its new lines as one load named by the batch. A restart replays
an unfinished batch under the same name and with the same remembered lines, so nothing is lost or
counted twice. Lines that break a rule or come too late go to a quarantine folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import field, plain_amount
from tessera.operators.records import first_broken_rule, with_fields
from tessera.plans.sql import compose
from tessera.sinks.keyed_table import committed_loads, read_cells, write_load
from tessera.streaming.loaders import run_stream

MIN_FIELDS = 11
MONTHS_OPEN = 3  # a line counts in files of its own month and of so many later ones
DISORDER = "31 days"  # files may come this much out of order
ONE_STATE = "spark.sql.streaming.statefulOperator.allowMultiple"  # a query with two watermarks needs "false"
PARTITIONS = "spark.sql.shuffle.partitions"
TOTALS = "source_id string, day string, lines bigint, amount_in decimal(38,2), amount_out decimal(38,2)"


def month_number(year: Column, month: Column) -> Column:
    """Months since January 1970; null where either is no number."""
    return (year.try_cast("int") - 1970) * 12 + month.try_cast("int") - 1


def month_start(number: Column) -> Column:
    return F.add_months(F.lit("1970-01-01").cast("date"), number).cast("timestamp")


def checked_lines(lines: DataFrame) -> DataFrame:
    """``lines`` with ``fields``, ``line_month``, ``file_month`` and the first rule broken as ``reason``."""
    time, file_part = field("fields", 2), lambda name: F.regexp_extract("source_file", f"{name}=([0-9]+)", 1)
    months = with_fields(lines).withColumns({
        "line_month": month_number(F.substring(time, 1, 4), F.substring(time, 6, 2)),
        "file_month": month_number(file_part("year"), file_part("month")),
    })
    return months.withColumn("reason", first_broken_rule({
        "too_few_fields": F.col("n_fields") < MIN_FIELDS,
        "empty_member": field("fields", 1) == "",
        "no_day": ~time.rlike("^[0-9]{4}-(0[1-9]|1[0-2])-[0-9]{2}"),
        "empty_source": field("fields", 7) == "",
        "late": F.col("file_month") - F.col("line_month") > MONTHS_OPEN,
    }))


def new_lines(checked: DataFrame) -> DataFrame:
    """The accepted lines of a stream that have not come before, with what the totals need.

    Two watermarks work together. The months of the files tell how far the stream is, and a line is
    forgotten once that passes ``closes``. The stream's time is the lower of the two, so a line
    dated far ahead does not move it.
    """
    amount = lambda kind: F.when(F.upper(field("fields", 3)) == kind, plain_amount(field("fields", 4))).otherwise(0)
    accepted = checked.where("reason IS NULL").select(
        month_start(F.col("file_month")).alias("reached"),
        month_start(F.col("line_month") + MONTHS_OPEN + 1).alias("closes"),
        F.unhex(F.sha2("line", 256)).alias("digest"),
        field("fields", 7).alias("source_id"),
        F.substring(field("fields", 2), 1, 10).alias("day"),
        amount("IN").cast("decimal(20,2)").alias("amount_in"),
        amount("OUT").cast("decimal(20,2)").alias("amount_out"),
    )
    return accepted.withWatermark("reached", DISORDER).withWatermark("closes", "0 seconds").dropDuplicates(["digest", "closes"])


def daily_totals(lines: DataFrame, table: str, quarantine: str, state_partitions: int = 32) -> DataFrame:
    """Take in what the stream ``lines`` has now; returns the totals per source and day so far.

    ``lines`` has ``source_file``, whose path names a month as ``year=YYYY/month=MM``, and ``line``.
    Files must come in the order of their months, give or take ``DISORDER``. Progress is kept below
    ``table``. Quarantined lines keep their columns and get a ``reason``.

    The remembered lines are spread over as many partitions as the session shuffles to, but at most
    ``state_partitions``: each task reports on all of them to the driver, so twice as many send four
    times as much. A stream keeps the number that it first started with.
    """
    spark = lines.sparkSession
    checked = checked_lines(lines)

    def add(batch: DataFrame, batch_id: int) -> None:
        sums = batch.groupBy("source_id", "day").agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("amount_in").cast("decimal(38,2)").alias("amount_in"),
            F.sum("amount_out").cast("decimal(38,2)").alias("amount_out"),
        )
        key = {"row_key": F.concat_ws("_", "source_id", "day"), "family": F.lit("totals"), "qualifier": F.lit("day")}
        write_load(sums.withColumns(key), table, f"totals-mb{batch_id:010d}")

    before = {name: spark.conf.get(name) for name in (ONE_STATE, PARTITIONS)}
    spark.conf.set(ONE_STATE, "false")  # a query keeps the settings that it was started with
    spark.conf.set(PARTITIONS, str(min(int(before[PARTITIONS]), state_partitions)))
    try:
        query = run_stream(new_lines(checked), add, f"{table}/_stream", wait=False)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    query.awaitTermination()
    rejected = checked.where("reason IS NOT NULL").select(*lines.columns, "reason")
    writer = rejected.writeStream.format("parquet").option("path", quarantine).option("checkpointLocation", f"{table}/_rejected")
    writer.trigger(availableNow=True).start().awaitTermination()
    if not committed_loads(spark, table):
        return spark.createDataFrame([], TOTALS)
    return read_cells(spark, table).groupBy("source_id", "day").agg(
        F.sum("lines").alias("lines"),
        F.sum("amount_in").cast("decimal(38,2)").alias("amount_in"),
        F.sum("amount_out").cast("decimal(38,2)").alias("amount_out"),
    )


# Expected-result SQL (DuckDB) over the table ``daily_lines``.
DAILY_TOTALS_SQL = compose("daily_totals")
