"""Cells: the (row_key, family, qualifier, value) form of a keyed wide-column table.

A record becomes one cell per column; a later write of the same cell supersedes an earlier one.
Which write is later is decided by explicit version columns (a load number and a record order,
or a record's own ordering fields) rather than a wall clock, so retries and replays resolve to
the same winner.

Resolution is a partial-then-final aggregate on the cell key: every map task collapses its own
versions of a cell before the shuffle, so a hot key costs one row per task on the network.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CELL_KEY = ("row_key", "family", "qualifier")
CONTACT_VERSION = ("batch", "seq")

# A family's columns: qualifier name -> column (expression or input column name).
FamilyColumns = Mapping[str, Mapping[str, Column | str]]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_cells(
    df: DataFrame,
    families: FamilyColumns,
    key: Column | str = "row_key",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot each keyed record into one cell per (family, qualifier).

    ``families`` maps a family to its qualifiers and the column (name or expression) that feeds
    each. Columns in ``keep`` (such as version columns) are carried onto every cell. One narrow
    ``stack`` generator: no shuffle, and the cell count is the record count times the number of
    qualifiers. Values are cast to text. The cells of a record come in the order of family and
    qualifier, so records sorted by key give sorted cells.
    """
    entries = sorted(((fam, q, c) for fam, cols in families.items() for q, c in cols.items()), key=lambda e: e[:2])
    if not entries:
        raise ValueError("to_cells needs at least one qualifier")
    values = [
        F.expr(f"CAST({_quote(c)} AS STRING)").alias(f"_cell{i}") if isinstance(c, str) else c.cast("string").alias(f"_cell{i}")
        for i, (_, _, c) in enumerate(entries)
    ]
    projected = df.select(_col(key).alias("row_key"), *[F.col(_quote(k)) for k in keep], *values)
    triples = ", ".join(f"{_literal(fam)}, {_literal(q)}, _cell{i}" for i, (fam, q, _) in enumerate(entries))
    generator = f"stack({len(entries)}, {triples}) AS (family, qualifier, value)"
    return projected.selectExpr("row_key", *[_quote(k) for k in keep], generator)


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def latest(
    cells: DataFrame,
    version: Sequence[str] = CONTACT_VERSION,
    key: Sequence[str] = CELL_KEY,
) -> DataFrame:
    """Last write wins: per cell key keep the value with the greatest version.

    Ties on the version go to the greater value, which makes replays of identical cells
    harmless. Output: the key columns, ``value`` and the winning version columns.
    """
    order = F.struct(*[F.col(v) for v in version], F.col("value"))
    return cells.groupBy(*key).agg(F.max(order).alias("_w")).select(
        *key, F.col("_w.value").alias("value"), *[F.col(f"_w.{v}").alias(v) for v in version]
    )


def upsert(
    cells: DataFrame,
    new_cells: DataFrame,
    version: Sequence[str] = CONTACT_VERSION,
    key: Sequence[str] = CELL_KEY,
) -> DataFrame:
    """Apply ``new_cells`` to ``cells``: named cells are replaced when newer, the rest are kept.

    Both sides carry version columns, so a late replay with an older version loses to the
    stored cell, and applying the same cells twice changes nothing.
    """
    cols = [*key, "value", *version]
    return latest(cells.select(*cols).unionByName(new_cells.select(*cols)), version, key)


def sort_cells(cells: DataFrame) -> DataFrame:
    """Total order by (row_key, family, qualifier): a range-partitioned global sort."""
    return cells.orderBy(*CELL_KEY)


def latest_records(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    payload: Sequence[str],
) -> DataFrame:
    """Per key, the whole record with the greatest ``order``.

    Records with equal ``order`` must be identical (repeats of one record). Choosing the winning
    record before unpivoting resolves a table whose records always write the same columns with
    one aggregate on the record key instead of one per cell. ``max_by`` compares only the
    ordering columns and carries the rest of the record along, so wide records with long text
    cost one small comparison per row; each map task keeps one record per key before the
    shuffle (partial aggregation), which is what keeps a hot key cheap.
    """
    order_cols = list(order)
    rest = [c for c in payload if c not in order_cols and c != key]
    ordering = "struct(" + ", ".join(_quote(c) for c in order_cols) + ")"
    carried = "struct(" + ", ".join(_quote(c) for c in rest) + ")"
    # Built as SQL text: one call to the planner however wide the record is.
    winners = df.groupBy(key).agg(F.expr(f"max_by({carried}, {ordering})").alias("_p"), F.expr(f"max({ordering})").alias("_o"))
    return winners.selectExpr(
        _quote(key),
        *[f"_o.{_quote(c)} AS {_quote(c)}" for c in order_cols],
        *[f"_p.{_quote(c)} AS {_quote(c)}" for c in rest],
    )


WINNER_SLICES = 4096


def with_winner(df: DataFrame, key: str, order: Sequence[str], name: str) -> DataFrame:
    """Add to each row ``name``: the greatest ``order`` struct among the rows of its ``key``.

    Joining the winners back on the key alone would put all rows of a hot key in one task. The
    rows of a key are cut into up to ``WINNER_SLICES`` slices instead, each joined on its own; only
    one row per slice meets in a window to find the key's winner.
    """
    sliced = df.withColumn("_slice", F.pmod(F.xxhash64(*order), F.lit(WINNER_SLICES)))
    best = sliced.groupBy(key, "_slice").agg(F.max(F.struct(*order)).alias("_best"))
    winners = best.select(key, "_slice", F.max("_best").over(Window.partitionBy(key)).alias(name))
    return sliced.join(winners, [key, "_slice"]).drop("_slice")


def select_cells(cells: DataFrame, family: str, qualifiers: Sequence[str]) -> DataFrame:
    """Cells of one family whose qualifier is one of ``qualifiers`` (exact, case-sensitive)."""
    return cells.filter((F.col("family") == F.lit(family)) & F.col("qualifier").isin(list(qualifiers)))


LOOKUP_SLICES = 32


def get_rows(cells: DataFrame, keys: DataFrame | Sequence[str], spread: Sequence[str] = ("family", "qualifier")) -> DataFrame:
    """Cells of the given row keys: a list of keys or a DataFrame with a ``row_key`` column.

    A list becomes an ``IN`` filter that reaches the Parquet scan; a DataFrame of keys is a left
    semi join, so each stored cell appears at most once however often its key is asked for. The rows
    of a key are cut into slices by the columns ``spread``, each joined on its own, so that a key
    with very many rows does not end up in one task. Without such columns each key is joined as a whole,
    which suits tables with a row per key.
    """
    if isinstance(keys, DataFrame) and not spread:
        return cells.join(keys.select("row_key").distinct(), "row_key", "left_semi")
    if isinstance(keys, DataFrame):
        slices = F.explode(F.sequence(F.lit(0), F.lit(LOOKUP_SLICES - 1)))
        asked = keys.select("row_key").distinct().withColumn("_slice", slices)
        sliced = cells.withColumn("_slice", F.pmod(F.xxhash64(*spread), F.lit(LOOKUP_SLICES)).cast("int"))
        return sliced.join(asked, ["row_key", "_slice"], "left_semi").drop("_slice")
    return cells.filter(F.col("row_key").isin(list(keys)))


def first_value(cells: DataFrame) -> DataFrame:
    """Per row key, the value of its cell with the least (family, qualifier) in binary order."""
    first = F.min(F.struct("family", "qualifier", "value")).alias("_f")
    return cells.groupBy("row_key").agg(first).select("row_key", F.col("_f.value").alias("value"))


def scan_rows(cells: DataFrame, families: Sequence[str]) -> DataFrame:
    """One row per row key with a ``map<qualifier, value>`` column per family.

    Expects resolved cells (one per cell key), so a row's map has one entry per qualifier and
    its size is bounded by the table's column count, not by the data. A row that has no cell in
    a family gets an empty map for it.
    """
    aggs = [
        F.map_from_entries(
            F.coalesce(
                F.sort_array(
                    F.collect_list(
                        F.when(F.col("family") == F.lit(fam), F.struct("qualifier", "value"))
                    )
                ),
                F.array(),
            )
        ).alias(fam)
        for fam in families
    ]
    return cells.groupBy("row_key").agg(*aggs)


def flat_rows(cells: DataFrame, family: str, qualifiers: Sequence[str]) -> DataFrame:
    """One row per row key with one column per qualifier of ``family`` (null when absent).

    A row holding only other cells still appears, with all columns null. Expects resolved cells.
    """
    aggs = [
        F.max(F.when((F.col("family") == F.lit(family)) & (F.col("qualifier") == F.lit(q)), F.col("value"))).alias(q)
        for q in qualifiers
    ]
    return cells.groupBy("row_key").agg(*aggs)
