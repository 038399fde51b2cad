"""Near-duplicate documents by SimHash fingerprints, matched through Golay-code keys.

A fingerprint has 64 bits: bit i is set if bit i is set in more than half of the hashes of the
document's word shingles. Documents whose fingerprints differ in at most two bits are linked, and
groups are the connected components of the links.

Finding the links needs no comparison of all pairs. A fingerprint is cut into three segments. If
two fingerprints differ in at most two bits, some segment is the same in both and the one after
it (in a circle) differs in at most one bit. The second is found by error correction: the binary
Golay code has a codeword within three bits of every 23-bit word, and two words that differ in
one bit share a codeword within four bits. So each fingerprint gets a key for each segment and
each codeword near the next one (about 16 in all), equal keys make candidates, and a count of the
differing bits decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.graph import connected_components
from tessera.sources.readers import read_table
from tessera.storage import stored

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and width
CODE_BITS = 23
GENERATOR = 0b110001110101  # generator polynomial of the binary Golay code of length 23
DENSE_KEY = 200  # fingerprints of one key from which neighbours are enumerated instead of pairs
BLOCK = 1 << 16  # shingles hashed at once


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a UTF-8 text as an unsigned integer; 0 without words.

    A-Z are lower-cased, words are separated by ASCII white space, and a text of fewer words than
    a shingle is one shingle.
    """
    import xxhash

    words = (text or b"").lower().split()
    if not words:
        return 0
    count = max(1, len(words) - shingle_words + 1)
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for start in range(0, count, BLOCK):
        end = min(count, start + BLOCK)
        parts = [words[start + k : end + k] for k in range(min(shingle_words, len(words)))]
        hashes = np.fromiter((digest(s, HASH_SEED) for s in map(b" ".join, zip(*parts))), "<u8", end - start)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > count, bitorder="little").tobytes(), "little")


@cache
def nearest_codeword() -> np.ndarray:
    """For every 23-bit word, the number of the one codeword that differs in at most three bits."""
    messages = np.arange(1 << 12, dtype=np.uint32)
    codewords = np.zeros_like(messages)
    for bit in range(12):
        codewords ^= np.where(messages >> bit & 1, np.uint32(GENERATOR << bit), np.uint32(0)).astype(np.uint32)
    flips = np.r_[0, 1 << np.arange(CODE_BITS)].astype(np.uint32)
    errors = np.unique((flips[:, None, None] ^ flips[None, :, None] ^ flips[None, None, :]).ravel())
    table = np.zeros(1 << CODE_BITS, np.uint16)
    for error in errors:
        table[codewords ^ error] = messages
    return table


def segment_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and keys: one key for each segment and each codeword near the segment after it."""
    rows, keys = [], []
    flips = np.r_[0, 1 << np.arange(CODE_BITS)].astype(np.uint32)
    parts = [(fingerprints >> np.uint64(at) & np.uint64((1 << width) - 1)).astype(np.uint32) for at, width in SEGMENTS]
    for k, same in enumerate(parts):
        near = np.sort(nearest_codeword()[parts[(k + 1) % len(parts)][:, None] ^ flips], axis=1)
        new = np.c_[np.ones(len(near), bool), near[:, 1:] != near[:, :-1]]
        row, column = np.nonzero(new)
        rows.append(row)
        keys.append((k << 34) + (same[row].astype(np.int64) << 12) + near[row, column])
    return np.concatenate(rows), np.concatenate(keys)


def with_fingerprints(docs: DataFrame, id_column: str, text_column: str, shingle_words: int) -> DataFrame:
    """``(id, fingerprint)`` of every row, the fingerprint's 64 bits as a bigint."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["id", "fingerprint"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text"))
    return rows.mapInArrow(hashed, f"id {rows.schema['id'].dataType.simpleString()}, fingerprint bigint")


def fingerprint_links(fingerprints: DataFrame) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct ``fingerprint`` values at most two bits apart.

    Every link is between values at most two bits apart, and any two such values are connected by
    one link or by two links over a third value. A key with very many fingerprints (a large
    family of near copies) is not paired: two values are at most two bits apart exactly if they
    have a common neighbour at one bit or less, so each of its members names its neighbours and
    those who name the same one are linked to the smallest of them. The work of a key thus grows
    with its members, not with their pairs.
    """

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False)
            rows, keys = segment_keys(values.view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(values[rows])], ["key", "a"])

    keys = stored(fingerprints.mapInArrow(keyed, "key bigint, a bigint"), "fingerprint-keys")
    sizes = keys.groupBy("key").count()
    dense = stored(sizes.where(F.col("count") > DENSE_KEY).select("key"), "dense-keys")
    paired = keys.join(dense, "key", "left_anti")
    pairs = paired.join(paired.withColumnRenamed("a", "b"), "key").where(
        (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_BITS)
    )
    flips = F.array(F.lit(0).cast("bigint"), *(F.lit((1 << 63) - (1 << 64) if k == 63 else 1 << k) for k in range(64)))
    named = keys.join(dense, "key", "left_semi").select("a").distinct()
    named = named.select("a", F.explode(flips).alias("flip")).select("a", F.col("a").bitwiseXOR(F.col("flip")).alias("near"))
    smallest = named.groupBy("near").agg(F.min("a").alias("b"), F.max("a").alias("last")).where("b < last")
    stars = named.join(smallest.select("near", "b"), "near").where("a <> b")
    return pairs.select("a", "b").union(stars.select("a", "b")).distinct()


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """``(id, fingerprint, component_id)`` of every row of ``docs``, other columns aside.

    ``component_id`` is the smallest id of the group that links of at most two differing bits
    connect. Texts that are null or without words have fingerprint 0 and are linked like any
    other. Rows that repeat an id are kept, each with its own fingerprint; a null id is never
    the smallest unless its group has no other. An empty table gives an empty result.

    Copies share a fingerprint and are one node of the graph, whatever their number.
    """
    marked = stored(with_fingerprints(docs, id_column, text_column, shingle_words), "fingerprints")
    values = stored(marked.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "fingerprint-values")
    groups = connected_components(fingerprint_links(values.select("fingerprint")), "a", "b")
    grouped = values.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    firsts = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(firsts, "component").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select(F.col("id").alias(id_column), "fingerprint", "component_id")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document, its fingerprint as 16 hex digits."""
    found = near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
