"""Byte-exact row-key encodings as Spark SQL expressions.

Keys built here must be identical to the ones the JVM loaders produce, byte for byte, so the
integer encodings, the string hash and the digest forms are spelled out with built-in functions
(no Python UDFs): they run vectorised inside the executors on any amount of data.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_LOW_32_BITS = 4294967295
_TWO_TO_32 = 4294967296
_TWO_TO_31 = 2147483648


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def be64(x: Column | str) -> Column:
    """Big-endian 8-byte encoding of a bigint (two's complement for negatives)."""
    return F.unhex(F.lpad(F.hex(_col(x).cast("bigint")), 16, "0"))


def be32(x: Column | str) -> Column:
    """Big-endian 4-byte encoding of the low 32 bits of a bigint."""
    low = _col(x).cast("bigint").bitwiseAND(F.lit(_LOW_32_BITS))
    return F.unhex(F.lpad(F.hex(low), 8, "0"))


def epoch_millis(ts: Column | str, zero_when_null: bool = True) -> Column:
    """Milliseconds since 1970-01-01 00:00 UTC, floored, of a timestamp without zone read as UTC.

    ``timestampdiff`` against a zone-less epoch makes the result independent of the session
    time zone. A null time gives 0 unless ``zero_when_null`` is false.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    micros = F.timestamp_diff("MICROSECOND", epoch, _col(ts))
    millis = F.floor(micros / F.lit(1000)).cast("bigint")
    return F.coalesce(millis, F.lit(0).cast("bigint")) if zero_when_null else millis


def hashed_id_key(id_col: Column | str, time_ms: Column | str) -> Column:
    """16-byte spread key: the first 8 lower-case hex characters of MD5(be32(id) || be32(time))
    as ASCII bytes, then be64(id). Sequential ids land far apart in key order."""
    digest = F.md5(F.concat(be32(id_col), be32(time_ms)))
    return F.concat(F.encode(F.substring(digest, 1, 8), "UTF-8"), be64(id_col))


def java_string_hash(s: Column | str) -> Column:
    """The JVM ``String.hashCode`` of a string, as a signed 32-bit value in a bigint.

    Folds ``h = 31 * h + u`` over the UTF-16 code units (surrogate pairs count as two units),
    reducing modulo 2^32 at each step, then reads the result as a signed 32-bit integer.
    """
    units = F.regexp_extract_all(F.hex(F.encode(_col(s), "UTF-16BE")), F.lit(".{4}"), 0)
    return F.aggregate(
        units,
        F.lit(0).cast("bigint"),
        lambda h, u: F.pmod(h * 31 + F.conv(u, 16, 10).cast("bigint"), F.lit(_TWO_TO_32)),
        lambda h: F.when(h >= _TWO_TO_31, h - _TWO_TO_32).otherwise(h),
    )


def salt_width(modulus: int) -> int:
    """Digits of the largest salt, ``modulus - 1`` (at least one)."""
    if modulus < 1:
        raise ValueError(f"salt modulus must be positive, got {modulus}")
    return len(str(modulus - 1))


def salt_number(s: Column | str, modulus: int) -> Column:
    """Salt bucket 0 .. modulus-1: abs of the string hash, taken in 64 bits, modulo ``modulus``."""
    return (F.abs(java_string_hash(s)) % F.lit(modulus)).cast("int")


def salt_prefix(s: Column | str, modulus: int) -> Column:
    """The salt bucket printed with the digits of ``modulus - 1``, zero-padded."""
    return F.lpad(salt_number(s, modulus).cast("string"), salt_width(modulus), "0")


def md5_hex(s: Column | str) -> Column:
    """32 lower-case hex digits of the MD5 of the UTF-8 bytes of a string."""
    return F.md5(F.encode(_col(s), "UTF-8"))
