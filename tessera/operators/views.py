"""SQL access to DataFrames: register a temporary view and query it."""

from __future__ import annotations

from pyspark.sql import DataFrame


def preview(df: DataFrame, view: str, rows: int = 10) -> DataFrame:
    """Register ``df`` as the temporary view ``view`` and select ``rows`` rows in no set order."""
    if not view.isidentifier():
        raise ValueError(f"view name {view!r} is not a plain identifier")
    df.createOrReplaceTempView(view)
    return df.sparkSession.sql(f"SELECT * FROM {view} LIMIT {int(rows)}")
