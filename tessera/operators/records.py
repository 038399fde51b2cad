"""Records: turning raw text lines or typed rows into validated, named, text-valued fields.

Text inputs arrive as a DataFrame of lines with ``source_file``, ``byte_offset`` and ``line``
(see ``tessera.sources``). Each parser adds a ``fields`` array and the rule it applies; the
filters keep or reject whole records. All of it is narrow: no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.functions.text import field, non_empty, render_text, split_bounded, split_trimmed
from tessera.operators.cells import to_cells


def parse_exact(lines: DataFrame, n_fields: int, sep: str = ",", line: str = "line") -> DataFrame:
    """Split lines without quoting (trailing separators dropped) and keep those with exactly
    ``n_fields`` fields. Adds ``fields`` (array) and ``n_fields`` (int)."""
    parsed = with_fields(lines, sep=sep, line=line)
    return parsed.filter(F.col("n_fields") == F.lit(n_fields))


def with_fields(lines: DataFrame, sep: str = ",", line: str = "line") -> DataFrame:
    """Add ``fields`` (trailing separators dropped, no quoting) and its size ``n_fields``."""
    return lines.withColumn("fields", split_trimmed(line, sep)).withColumn("n_fields", F.size("fields"))


def with_bounded_fields(lines: DataFrame, max_fields: int, sep: str = "\t", line: str = "line") -> DataFrame:
    """Add ``fields`` cut into at most ``max_fields`` pieces (the last keeps further
    separators, trailing empty fields stay) and its size ``n_fields``."""
    return lines.withColumn("fields", split_bounded(line, sep, max_fields)).withColumn("n_fields", F.size("fields"))


def parse_bounded(lines: DataFrame, n_fields: int, sep: str = "\t", line: str = "line") -> DataFrame:
    """Keep lines that give exactly ``n_fields`` fields when cut into at most that many."""
    return with_bounded_fields(lines, n_fields, sep, line).filter(F.col("n_fields") == F.lit(n_fields))


def parse_ragged(lines: DataFrame, min_fields: int, sep: str = ",", line: str = "line") -> DataFrame:
    """Keep lines with at least ``min_fields`` fields; missing trailing fields read as ""."""
    return with_fields(lines, sep, line).filter(F.col("n_fields") >= F.lit(min_fields))


def name_fields(df: DataFrame, columns: Sequence[str], fields: str = "fields", keep: Sequence[str] = ()) -> DataFrame:
    """Name the first ``len(columns)`` fields; absent trailing fields become ""; extras are ignored."""
    return df.select(*keep, *[field(fields, i).alias(name) for i, name in enumerate(columns)])


def require_non_empty(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop records where any of ``columns`` is null or "" (no trimming: a space is a value)."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & non_empty(c)
    return df.filter(cond)


def stringify(
    df: DataFrame,
    columns: Sequence[str],
    keep: Sequence[str] = (),
    schema: StructType | None = None,
) -> DataFrame:
    """Render ``columns`` as cell text by their declared types (null becomes "")."""
    types = {f.name: f.dataType for f in (schema or df.schema).fields}
    return df.select(*keep, *[render_text(c, types[c]).alias(c) for c in columns])


def first_broken_rule(rules: Mapping[str, Column]) -> Column:
    """The name of the first rule (in mapping order) whose condition is true, else null."""
    expr = None
    for name, cond in reversed(list(rules.items())):
        expr = F.when(cond, F.lit(name)) if expr is None else F.when(cond, F.lit(name)).otherwise(expr)
    return expr if expr is not None else F.lit(None).cast("string")


def map_positions(
    df: DataFrame,
    mapping: Mapping[str, Sequence[str]] | Mapping[str, Mapping[str, int]],
    key: str = "row_key",
    fields: str = "fields",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Configured unpivot by position: one cell per mapped field of each record.

    ``mapping`` is ``{family: [qualifier, ...]}`` (the i-th name takes field i, and each family
    numbers its fields from 0 again) or ``{family: {qualifier: position}}``. Unmapped fields are
    dropped; a position past the end of a record gives a null value.
    """
    columns: dict[str, dict[str, Column]] = {}
    for fam, spec in mapping.items():
        positions = spec.items() if isinstance(spec, Mapping) else ((q, i) for i, q in enumerate(spec))
        columns[fam] = {q: field(fields, int(pos), default=None) for q, pos in positions}
    return to_cells(df, columns, key=key, keep=keep)


def load_counts(df: DataFrame, accepted: Column, by: Sequence[str] = (), names: Sequence[str] = ("read", "accepted", "rejected")) -> DataFrame:
    """Records read, accepted and rejected, overall or per ``by`` group, in one aggregate."""
    read, ok, bad = names
    metrics = [F.count(F.lit(1)).alias(read), F.count_if(accepted).alias(ok), F.count_if(~accepted).alias(bad)]
    return df.groupBy(*by).agg(*metrics) if by else df.agg(*metrics)
