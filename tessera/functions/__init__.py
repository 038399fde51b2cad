"""Scalar column expressions: field splitting, text rendering and byte-exact key encodings."""

from tessera.functions.hashing import (
    be32,
    be64,
    epoch_millis,
    hashed_id_key,
    java_string_hash,
    md5_hex,
    salt_number,
    salt_prefix,
    salt_width,
)
from tessera.functions.text import (
    TIMESTAMP_TEXT_FORMAT,
    field,
    non_empty,
    plain_amount,
    render_sql,
    render_text,
    split_bounded,
    split_trimmed,
)

__all__ = [
    "TIMESTAMP_TEXT_FORMAT",
    "be32",
    "be64",
    "epoch_millis",
    "field",
    "hashed_id_key",
    "java_string_hash",
    "md5_hex",
    "non_empty",
    "plain_amount",
    "render_sql",
    "render_text",
    "salt_number",
    "salt_prefix",
    "salt_width",
    "split_bounded",
    "split_trimmed",
]
