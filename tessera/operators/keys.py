"""Row-key builders: natural, dated, hashed, salted and digest keys over whole DataFrames.

Natural keys keep related records together; hashed and salted keys spread sequential or
clustered keys across key ranges so no single range takes all the writes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.hashing import be32, hashed_id_key, md5_hex, salt_prefix
from tessera.functions.text import non_empty
from tessera.operators.records import require_non_empty


def natural_key(columns: Sequence[str], sep: str = "_") -> Column:
    """``<c1><sep><c2>...``, unescaped. Apply only after the parts are checked non-empty."""
    return F.concat_ws(sep, *[F.col(c) for c in columns])


def accepted(columns: Sequence[str]) -> Column:
    """True when every key part is non-null and non-empty."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & non_empty(c)
    return cond


def key_by(df: DataFrame, columns: Sequence[str], sep: str = "_", name: str = "row_key") -> DataFrame:
    """Drop records with an empty key part, then add the composite key ``name``."""
    return require_non_empty(df, columns).withColumn(name, natural_key(columns, sep))


def day_key(source: str, time: str, member: str) -> Column:
    """``<source>_<first 10 characters of time>_<member>``: one key per source, day and member."""
    return F.concat_ws("_", F.col(source), F.substring(F.col(time), 1, 10), F.col(member))


def key_by_day(df: DataFrame, source: str, time: str, member: str, name: str = "row_key") -> DataFrame:
    """Drop records with an empty part or a time shorter than a day, then add the dated key."""
    kept = require_non_empty(df, [source, time, member]).filter(F.length(F.col(time)) >= 10)
    return kept.withColumn(name, day_key(source, time, member))


def key_by_hashed_id(df: DataFrame, id_col: str, time_ms: Column | str, name: str = "row_key") -> DataFrame:
    """Add the 16-byte spread key of (id, time in ms) as binary."""
    return df.withColumn(name, hashed_id_key(id_col, time_ms))


def key_by_hash_prefix(
    df: DataFrame, key: Column | str, id_col: str, time_ms: Column | str, name: str = "row_key"
) -> DataFrame:
    """The 16-byte spread key followed by the UTF-8 bytes of a natural key."""
    k = F.col(key) if isinstance(key, str) else key
    return df.withColumn(name, F.concat(hashed_id_key(id_col, time_ms), F.encode(k, "UTF-8")))


def key_by_hash_ordinal(
    df: DataFrame,
    key: Column | str,
    ordinal: Column | str,
    id_col: str,
    time_ms: Column | str,
    name: str = "row_key",
) -> DataFrame:
    """The hash-prefixed key followed by the big-endian 4-byte ordinal, so one natural key can
    own many rows."""
    k = F.col(key) if isinstance(key, str) else key
    o = F.col(ordinal) if isinstance(ordinal, str) else ordinal
    return df.withColumn(name, F.concat(hashed_id_key(id_col, time_ms), F.encode(k, "UTF-8"), be32(o)))


def key_by_salt(df: DataFrame, key: str, modulus: int, name: str = "row_key") -> DataFrame:
    """``<salt>:<key>`` where the salt is the key's string hash bucket, zero-padded."""
    return df.withColumn("salt", salt_prefix(key, modulus)).withColumn(
        name, F.concat(F.col("salt"), F.lit(":"), F.col(key))
    )


def key_by_digest(df: DataFrame, key: str, name: str = "row_key") -> DataFrame:
    """``<md5 hex of key>|<key>``: a uniformly spread prefix that still reads back the key."""
    return df.withColumn(name, F.concat(md5_hex(key), F.lit("|"), F.col(key)))
