"""Secondary index builds over any keyed table written by ``tessera.sinks``.

One scan of the table's resolved cells feeds every requested index; all indexes are written in
one partitioned write, one folder per index table, and a rebuild replaces exactly the indexes
it builds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tessera.operators.index import INDEX_COLUMNS, index_cells
from tessera.sinks.keyed_table import read_latest, write_partitioned


def build_indexes(
    spark: SparkSession,
    table: str,
    name: str,
    family: str,
    fields: Sequence[str],
    target: str,
    unique: bool = True,
    version: Sequence[str] = ("version",),
) -> DataFrame:
    """Index ``fields`` of ``family`` in the keyed table at ``table`` into ``target``.

    Index tables are named ``<name>-<field>``. Returns the written indexes, read back.
    """
    index = index_cells(read_latest(spark, table, version), name, family, fields, unique=unique)
    names = [f"{name}-{field}" for field in fields]
    return write_partitioned(index.select(*INDEX_COLUMNS), target, "index_table", ("row_key", "value"), names)
