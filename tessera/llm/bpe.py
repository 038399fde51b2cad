"""Byte-level BPE encoding that encodes text shared between documents once.

Texts are cut where a rolling hash of the last 32 bytes says so. The same passage is therefore
cut at the same places in every document that holds it, whatever stands before it. Chunks that
occur more than once are encoded once, and their tokens are joined to all their places.

A chunk encoded alone can differ from the same text inside a document near its ends. The
encodings are sure to agree at a boundary that the tokenizer makes in any context: before a space
that follows a visible ASCII character. So a shared chunk stands for the text between its first
and last such boundary, and whatever lies between two shared chunks is encoded again from
boundary to boundary, across further cuts where a chunk has no boundary of its own.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.bitmaps import with_mark
from tessera.sources.readers import read_table
from tessera.storage import stored

WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"  # how byte-level BPE splits text
WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
LONG_WHITE = re.compile(f"(?<![{WHITE}])[{WHITE}]{{100000,}}")  # more than the split pattern can take back
CHUNK_BITS = 11  # a chunk has 2^11 bytes on average
MIXED = np.random.default_rng(7).integers(0, 1 << 32, 256, np.uint32)  # a random number for each byte
ROWS = 256  # texts whose tokens a task holds at once


@cache
def encoding(tokenizer_json: str, words: str = WORDS):
    """The encoder of a byte-level BPE tokenizer, from the text of its JSON file.

    Pairs are merged within the pieces that the pattern ``words`` makes.
    """
    import tiktoken

    spec = json.loads(tokenizer_json)
    # The file writes each byte as one printable character: itself if printable, else 256 and up.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(rest)}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    vocabulary = spec["model"]["vocab"]
    ranks = {bytes(byte_of[c] for c in token): n for token, n in vocabulary.items() if token not in special}
    merged = [vocabulary["".join(m if isinstance(m, list) else m.split(" "))] for m in spec["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError("the tokenizer's ids do not follow the order of its merges")
    return tiktoken.Encoding("bpe", pat_str=words, mergeable_ranks=ranks, special_tokens=special)


def shared_spans(data: bytes, chunk_bits: int = CHUNK_BITS) -> list[tuple[int, int]]:
    """The chunks of a UTF-8 text, each from its first to its last context-free boundary."""
    b = np.frombuffer(data, np.uint8)
    if not len(b):
        return []
    rolling = MIXED[b]
    for width in (1, 2, 4, 8, 16):
        rolling[width:] += rolling[:-width] << np.uint32(width)
    cuts = np.flatnonzero(rolling >> np.uint32(32 - chunk_bits) == 0) + 1
    sure = np.flatnonzero((b[1:] == 32) & (b[:-1] > 32) & (b[:-1] < 127)) + 1
    sure = np.r_[0, sure, len(b)]
    starts = np.r_[0, sure[np.searchsorted(sure, cuts)]]
    ends = np.r_[sure[np.searchsorted(sure, cuts, "right") - 1], len(b)]
    return [(int(s), int(e)) for s, e in zip(starts, ends) if s < e]


def token_ids(tokenizer_json: str, text: str) -> list[int]:
    """Token ids of a text, with any amount of white space in a row.

    White space is one piece, but for its last character if text follows: that may belong to the
    word after it.
    """
    encoder, ids, at = encoding(tokenizer_json), [], 0
    for run in LONG_WHITE.finditer(text):
        ends = run.end() == len(text) or text.startswith(tuple(encoder.special_tokens_set), run.end())
        end = run.end() if ends else run.end() - 1
        ids += encoder.encode(text[at : run.start()], allowed_special="all")
        ids += encoding(tokenizer_json, r"[\s\S]+").encode(text[run.start() : end], disallowed_special=())
        at = end
    return ids + encoder.encode(text[at:], allowed_special="all")


def encode_text(tokenizer_json: str, data: bytes, known: list[dict] | None = None) -> np.ndarray:
    """Token ids of a UTF-8 text; ``known`` holds spans of it that are encoded already."""
    parts, at = [], 0
    encode = lambda piece: np.array(token_ids(tokenizer_json, piece.decode()), np.int32)
    for span in sorted(known or (), key=lambda k: k["start"]):
        if span["start"] < at:  # the same span again, from a repeated row
            continue
        if at < span["start"]:
            parts.append(encode(data[at : span["start"]]))
        parts.append(np.frombuffer(span["ids"], np.int32))
        at = span["end"]
    if at < len(data) or not parts:
        parts.append(encode(data[at:]))
    return np.concatenate(parts)


def tokenizer_text(spark: SparkSession, path: str) -> Broadcast:
    """The tokenizer's file, read where the job is started and sent to the executors."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


def encode(
    docs: DataFrame, tokenizer: Broadcast, id_column: str = "doc_id", text_column: str = "text", chunk_bits: int = CHUNK_BITS,
    decoded: bool = False,
) -> DataFrame:
    """``(id, ids)``: the token ids of every whole text of ``docs``, other columns aside.

    With ``decoded`` there is also ``text``, what ``decode`` makes of the ids, from the same Python workers.

    The ids are those of encoding each text as one piece. A null or empty text has none. Strings
    of special tokens inside a text become those tokens. Every row gives one row, also repeated
    rows and rows with a null id; an empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit("")).cast("binary")
    # Documents are found again by id and content, so rows that repeat an id stay apart.
    rows = docs.select(F.col(id_column).alias("id"), text.alias("text"))
    rows = rows.select("id", "text", F.xxhash64("id").alias("row"), F.xxhash64("text").alias("content"))

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash

        for batch in batches:
            at, start, end, key = [], [], [], []
            for k, data in enumerate(batch.column(0)):
                data = data.as_py()
                for s, e in shared_spans(data, chunk_bits):
                    at.append(k), start.append(s), end.append(e), key.append(xxhash.xxh3_128_digest(data[s:e]))
            place = [batch.column(c).take(pa.array(at, pa.int32())) for c in (1, 2)]
            columns = [*place, pa.array(start, pa.int32()), pa.array(end, pa.int32()), pa.array(key, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["row", "content", "start", "end", "key"])

    found = rows.select("text", "row", "content").mapInArrow(chunks, "row bigint, content bigint, start int, end int, key binary")
    found = stored(found, "chunks")
    place = F.struct("row", "content", "start", "end")
    shared = found.groupBy("key").agg(F.min(place).alias("first"), F.count("key").alias("n")).where("n > 1")
    shared = stored(shared.select("key", "first"), "shared-chunks")
    members = stored(found.join(shared.select("key"), "key"), "shared-places")
    wanted = shared.groupBy("first.row", "first.content").agg(F.collect_list(F.struct("first.start", "first.end", "key")).alias("spans"))
    rows = with_mark(rows, members, "content", "shares")
    sharing = rows.where("shares").select("id", "text", "row", "content")

    def encode_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key, ids = [], []
            for data, spans in zip(batch.column(0), batch.column(1)):
                for span in spans.as_py() or ():
                    key.append(span["key"])
                    ids.append(encode_text(tokenizer.value, data.as_py()[span["start"] : span["end"]]).tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(key, pa.binary()), pa.array(ids, pa.binary())], ["key", "ids"])

    columns = ["id", "ids", "text"][: 2 + decoded]

    def encode_rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), ROWS):  # a few at a time: tokens take more room than text
                few = batch.slice(start, ROWS)
                ids = [encode_text(tokenizer.value, d.as_py(), k.as_py()) for d, k in zip(few.column(1), few.column(2))]
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                texts = [pa.array([text_of(tokenizer.value, i) for i in ids], pa.string())] if decoded else []
                yield pa.RecordBatch.from_arrays([few.column(0), pa.ListArray.from_arrays(ends, np.concatenate(ids)), *texts], columns)

    # Both joins deal out the same columns of the same documents, so Spark shuffles them once.
    once = sharing.join(wanted, ["row", "content"], "left").select("text", "spans", "id")
    once = once.mapInArrow(encode_shared, "key binary, ids binary")
    places = members.join(once, "key").groupBy("row", "content").agg(F.collect_set(F.struct("start", "end", "ids")).alias("known"))
    known = sharing.join(places, ["row", "content"], "left").select("id", "text", "known")
    alone = rows.where("not shares").select("id", "text", F.lit(None).cast(places.schema["known"].dataType).alias("known"))
    result = f"id {rows.schema['id'].dataType.simpleString()}, ids array<int>" + ", text string" * decoded
    return known.mapInArrow(encode_rest, result).union(alone.mapInArrow(encode_rest, result)).withColumnRenamed("id", id_column)


def text_of(tokenizer_json: str, ids: np.ndarray) -> str:
    """The text of token ids, special tokens included; bytes that make no character become U+FFFD."""
    return encoding(tokenizer_json).decode_bytes(ids.tolist()).decode("utf-8", "replace")


def decode(tokens: DataFrame, tokenizer: Broadcast, ids_column: str = "ids", text_column: str = "text") -> DataFrame:
    """``tokens`` with the text that its ids stand for, special tokens included. Null ids: null."""

    @F.pandas_udf("string")
    def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for ids in batches:
            yield ids.map(lambda x: None if x is None else text_of(tokenizer.value, x))

    return tokens.withColumn(text_column, texts(ids_column))


def document_tokens(spark: SparkSession, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them.

    The tokenizer is ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names, if not given.
    """
    import os

    tokenizer = tokenizer_text(spark, tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokens = encode(read_table(spark, folder, "documents"), tokenizer, decoded=True)
    return tokens.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
