"""Column expressions that cut delimited text lines into fields and render values as text.

Every function returns a ``pyspark.sql.Column`` built from built-in SQL functions, so the
work stays inside whole-stage code generation on the executors.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, TimestampNTZType, TimestampType

# Text form of a timestamp cell: date, time and six fraction digits.
TIMESTAMP_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _sql_string(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def split_trimmed(line: Column | str, sep: str = ",") -> Column:
    """Split on every ``sep`` after dropping all trailing separators; no quoting.

    This is the delimited-text rule where trailing empty fields vanish but inner empty fields
    stay as "". A blank line (or one made only of separators) gives one empty field.
    """
    pattern = re.escape(sep)
    trimmed = F.regexp_replace(_col(line), rf"(?:{pattern})+\z", "")
    return F.split(trimmed, pattern)


def split_bounded(line: Column | str, sep: str, max_fields: int) -> Column:
    """Split into at most ``max_fields`` fields; the last one keeps any further separators."""
    return F.split(_col(line), re.escape(sep), max_fields)


def field(fields: Column | str, index: int, default: str | None = "") -> Column:
    """The 0-based ``index``-th field of an array, or ``default`` when the array is shorter."""
    value = F.get(_col(fields), index)
    return value if default is None else F.coalesce(value, F.lit(default))


def render_text(c: Column | str, data_type: DataType) -> Column:
    """Render a typed value as cell text: null becomes "", timestamps use six fraction digits,
    decimals keep their declared scale and integers print plain digits."""
    col = _col(c)
    if isinstance(data_type, (TimestampType, TimestampNTZType)):
        text = F.date_format(col, TIMESTAMP_TEXT_FORMAT)
    elif isinstance(data_type, DecimalType):
        text = col.cast(data_type).cast("string")
    else:
        text = col.cast("string")
    return F.coalesce(text, F.lit(""))


def render_sql(name: str, data_type: DataType) -> str:
    """``render_text`` of column ``name`` as a SQL expression string (for ``selectExpr``).

    Building many renderings as one ``selectExpr`` keeps the driver-side plan construction of
    wide records to a single call.
    """
    col = "`" + name.replace("`", "``") + "`"
    if isinstance(data_type, (TimestampType, TimestampNTZType)):
        text = f"date_format({col}, '{TIMESTAMP_TEXT_FORMAT}')"
    elif isinstance(data_type, DecimalType):
        text = f"CAST(CAST({col} AS DECIMAL({data_type.precision}, {data_type.scale})) AS STRING)"
    else:
        text = f"CAST({col} AS STRING)"
    return f"coalesce({text}, '')"


def non_empty(c: Column | str) -> Column:
    """True when the value is neither null nor the empty string (a space counts as a value)."""
    col = _col(c)
    return col.isNotNull() & (col != F.lit(""))


def plain_amount(c: Column | str) -> Column:
    """The amount that a text states as 1 to 18 digits with at most two decimals; 0 for other text."""
    col = _col(c)
    return F.when(col.rlike(r"^[0-9]{1,18}(\.[0-9]{1,2})?\z"), col).otherwise("0").cast("decimal(20,2)")
