"""Shared steps of the text-line loaders: field rules, load counts, quarantine and column mappings.

Every text input is a DataFrame of lines with ``source_file``, ``byte_offset`` and ``line``
(``tessera.sources.read_lines`` makes one from files). (source_file, byte_offset) identifies a
line and orders the input: it decides which of two records of a key is later, and it numbers
records when a loader needs ids.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import field
from tessera.operators.cells import to_cells
from tessera.sinks.keyed_table import write_quarantine
from tessera.storage import run_folder

LINE_KEY = ("source_file", "byte_offset")
# Column mappings up to this size are compiled into the plan, larger ones are joined.
INLINE_MAPPING_ROWS = 1_000


def quarantine(spark: SparkSession, rejected: DataFrame, name: str) -> DataFrame:
    """Write rejected lines to a fresh quarantine folder and read them back."""
    path = run_folder(spark, name)
    write_quarantine(rejected, path)
    return spark.read.parquet(path)


def per_file_counts(lines: DataFrame, kept: Column, names: Sequence[str] = ("lines_read", "lines_kept", "lines_dropped")) -> DataFrame:
    """Per source file: all lines, lines the rule keeps and lines it drops."""
    read, ok, bad = names
    return lines.groupBy("source_file").agg(
        F.count(F.lit(1)).alias(read), F.count_if(kept).alias(ok), F.count_if(~kept).alias(bad)
    )


Mapping = dict[str, dict[str, int]] | DataFrame


def load_mapping(mapping: DataFrame, target_table: str, max_fields: int | None = None) -> Mapping:
    """The column mapping of one target table, checked: ``{family: {qualifier: field position}}``.

    A mapping of more than ``INLINE_MAPPING_ROWS`` rows stays a table of ``family``, ``qualifier`` and
    ``position``; ``mapped_cells`` takes either. A position past ``max_fields`` is an error: that column
    could never be filled.
    """
    rows = mapping.filter(F.col("target_table") == F.lit(target_table)).select("family", "qualifier", "position").distinct()
    few = rows.limit(INLINE_MAPPING_ROWS + 1).collect()
    if not few:
        raise ValueError(f"no column mapping for target table {target_table}")
    many = len(few) > INLINE_MAPPING_ROWS
    if max_fields is not None:
        wrong = rows.filter(F.col("position") >= max_fields).limit(1).collect() if many else [r for r in few if r["position"] >= max_fields]
        for r in wrong:
            raise ValueError(f"mapping {r['family']}:{r['qualifier']} reads field {r['position']} of {max_fields}")
    if many:
        return rows
    out: dict[str, dict[str, int]] = {}
    for r in sorted(few, key=lambda r: (r["family"], r["position"], r["qualifier"])):
        out.setdefault(r["family"], {})[r["qualifier"]] = int(r["position"])
    return out


def mapped_cells(keyed: DataFrame, mapping: Mapping, keep: Sequence[str] = (), fields: str = "fields") -> DataFrame:
    """One cell for each keyed record and mapping entry; each family numbers its fields from 0.

    A mapping that is a table is joined. Its rows are repeated for each of some groups of records, so
    the cells are made in many tasks.
    """
    if isinstance(mapping, dict):
        columns = {fam: {q: field(fields, pos, default=None) for q, pos in cols.items()} for fam, cols in mapping.items()}
        return to_cells(keyed, columns, keep=keep)
    groups = int(keyed.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 4
    entries = mapping.withColumn("_group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    records = keyed.withColumn("_group", F.pmod(F.xxhash64("row_key"), F.lit(groups)).cast("int"))
    return records.join(entries, "_group").select(
        "row_key", *keep, "family", "qualifier", F.get(F.col(fields), F.col("position")).alias("value")
    )
