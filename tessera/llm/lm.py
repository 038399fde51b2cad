"""Log-probabilities of texts under a backoff automaton, and under plain word frequencies.

The model predicts a text byte by byte from up to six bytes before. Its n-grams are counted over
all training texts and smoothed by absolute discounting. Every context of the training texts is a
state and every n-gram an arc, however rare. A byte that a state has not seen is found along failure
arcs to ever shorter contexts, each at its weight. A state is the last bytes read, so the arc of
each byte is known from the text, and failure arcs are resolved once for each distinct arc.

The arcs that texts take most go to the tasks. All others, also those that only failure arcs lead
to, are resolved in a table and joined by a shuffle. What is sent does not change the scores.

The word frequencies are exact for all words. The few that make up at least one ``COMMON``-th of
all tokens go to the tasks; the others are joined by the same shuffle, which cannot be skewed since
no rare word has many rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.folds import fold_of
from tessera.sources.readers import read_table
from tessera.storage import stored

CONTEXT = 6  # bytes; with the byte they predict they must fit in a bigint
NEAR = 2  # bytes of context whose arcs fit in memory for any corpus: there are at most 2^24
COMMON_ARCS = 1 << 21  # arcs sent to the tasks, at most
COMMON = 1 << 19  # common words, at most
DISCOUNT = 0.75
BUFFERED = 1 << 21  # counts held by a task before they are merged
ROWS = 128  # texts that a task scores at once; their arcs take many times the room of the text
FOLDS, HELD_OUT = 7, 2
END = b"\n"  # ends a text; white space cannot be part of a word
START = END * CONTEXT
WORD, BYTES = 0, 1


def words_of(text: bytes | None) -> list[bytes]:
    """Words between ASCII white space, A-Z lower-cased."""
    return (text or b"").lower().split()


def word_keys(words: list[bytes]) -> np.ndarray:
    """64-bit hashes of the words and, last, of the end of the text, which no word shares."""
    import xxhash

    return np.fromiter(map(xxhash.xxh64_intdigest, [*words, b""]), np.uint64, len(words) + 1)


def windows(buffer: np.ndarray) -> np.ndarray:
    """For every byte after the first ``CONTEXT``, the number made of those before it and itself."""
    found = np.zeros(len(buffer) - CONTEXT, np.int64)
    for k in range(CONTEXT + 1):
        found = found << 8 | buffer[k : len(buffer) - CONTEXT + k]
    return found


class Counter:
    """Counts of 64-bit keys, merged whenever enough keys have come in."""

    def __init__(self, buffered: int):
        self.buffered, self.waiting, self.size = buffered, [], 0
        self.keys, self.counts = np.empty(0, np.int64), np.empty(0, np.int64)

    def add(self, keys: np.ndarray) -> None:
        self.waiting.append(keys)
        self.size += len(keys)
        if self.size > self.buffered:
            self.merge()

    def merge(self) -> None:
        if self.size:
            keys, counts = np.unique(np.concatenate(self.waiting), return_counts=True)
            self.waiting, self.size = [], 0
            self.keys, place = np.unique(np.concatenate([self.keys, keys]), return_inverse=True)
            self.counts = np.bincount(place, np.concatenate([self.counts, counts]), len(self.keys)).astype(np.int64)

    def take(self) -> tuple[np.ndarray, np.ndarray]:
        self.merge()
        found = self.keys, self.counts
        self.keys, self.counts = self.keys[:0], self.counts[:0]
        return found


def counted(docs: DataFrame, text_column: str, buffered: int = BUFFERED) -> DataFrame:
    """``(kind, key, n)``: how often each word and each byte with its context occur in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = {WORD: Counter(buffered), BYTES: Counter(buffered)}

        def release(kind: int) -> pa.RecordBatch:
            keys, counts = counters[kind].take()
            columns = [pa.array(np.full(len(keys), kind, np.int32)), pa.array(keys), pa.array(counts)]
            return pa.RecordBatch.from_arrays(columns, ["kind", "key", "n"])

        for batch in batches:
            for text in batch.column(0):
                words = words_of(text.as_py())
                counters[WORD].add(word_keys(words).view(np.int64))
                counters[BYTES].add(windows(np.frombuffer(START + b" ".join(words) + END, np.uint8)))
                for kind, counter in counters.items():
                    if len(counter.keys) > buffered // 2:
                        yield release(kind)
        yield from map(release, counters)

    texts = docs.select(F.col(text_column).cast("binary").alias("text"))
    return texts.mapInArrow(count, "kind int, key bigint, n bigint").groupBy("kind", "key").agg(F.sum("n").alias("n"))


def chances(gram: np.ndarray, n: np.ndarray, sizes: range, shorter: np.ndarray | float) -> np.ndarray:
    """Probability of the last byte of each n-gram after the bytes before it.

    ``n`` counts the n-grams in the training texts, 0 for one that is only asked for. ``shorter`` is
    the probability after contexts shorter than ``sizes``. All n-grams that share a context of the
    least of ``sizes`` must be given together.
    """
    chance = np.broadcast_to(np.float64(shorter), gram.shape)
    for size in sizes:
        arcs, arc = np.unique(gram & (1 << 8 * (size + 1)) - 1, return_inverse=True)
        count = np.bincount(arc, n, len(arcs))
        state = np.unique(arcs >> 8, return_inverse=True)[1]
        total, seen = np.bincount(state, count)[state], np.bincount(state, count > 0)[state]
        known = total > 0  # other states are left by their failure arc at no cost
        total = np.where(known, total, 1)
        weight = np.where(known, DISCOUNT * seen / total, 1)
        chance = (np.maximum(count - DISCOUNT, 0) / total)[arc] + weight[arc] * chance
    return chance


def resolved(arcs: DataFrame) -> DataFrame:
    """``(key, value)``: the log10 probability of each arc of ``(key, n, asked)`` that is asked for."""
    near = arcs.groupBy(F.col("key").bitwiseAND((1 << 8 * (NEAR + 1)) - 1).alias("key")).agg(F.sum("n").alias("n")).toArrow().sort_by("key")
    keys = near.column("key").to_numpy()
    shared = arcs.sparkSession.sparkContext.broadcast((keys, chances(keys, near.column("n").to_numpy(), range(NEAR + 1), 1 / 256)))

    def resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if len(b)]
        if batches:
            gram, n, asked = (c.to_numpy() for c in pa.Table.from_batches(batches).columns)
            keys, near = shared.value
            shorter = near[np.searchsorted(keys, gram & (1 << 8 * (NEAR + 1)) - 1)]
            value = np.log10(chances(gram, n, range(NEAR + 1, CONTEXT + 1), shorter)[asked]).astype(np.float32)
            yield pa.RecordBatch.from_arrays([pa.array(gram[asked]), pa.array(value)], ["key", "value"])

    # Distinct arcs are dealt out, so a passage that is repeated often weighs no more than others.
    together = F.shiftright("key", 8).bitwiseAND((1 << 8 * (NEAR + 1)) - 1)
    return arcs.select("key", "n", "asked").repartition(together).mapInArrow(resolve, "key bigint, value float")


def common_arcs(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent arcs of ``(key, n)``, at most ``COMMON_ARCS``, and their log10 probabilities."""
    level = F.floor(F.log2("n") * 8)
    least, room = None, COMMON_ARCS
    for found, arcs in sorted(counts.groupBy(level).count().collect(), reverse=True):
        room -= arcs
        if room < 0:
            break
        least = found
    asked = F.lit(False) if least is None else level >= least
    arcs = resolved(counts.select("key", "n", asked.alias("asked"))).toArrow()
    return arcs.column("key").to_numpy(), arcs.column("value").to_numpy()


@dataclass
class Arcs:
    """Arcs and their log10 probabilities, looked up by hash."""

    keys: np.ndarray
    values: np.ndarray

    @cached_property
    def tables(self) -> list[tuple[np.uint64, np.ndarray, np.ndarray]]:
        """Tables with one arc a slot; each takes those that found their slot in the one before taken."""
        keys, values, tables = self.keys, self.values, []
        while len(keys):
            bits = np.uint64(64 - (2 * len(keys)).bit_length())
            slot, own = np.unique(self.slots(keys, bits, len(tables)), return_index=True)
            held = np.full(1 << 64 - int(bits), -1, np.int64)
            value = np.zeros(len(held), np.float32)
            held[slot], value[slot] = keys[own], values[own]
            tables.append((bits, held, value))
            keys, values = np.delete(keys, own), np.delete(values, own)
        return tables

    @staticmethod
    def slots(keys: np.ndarray, bits: np.uint64, turn: int) -> np.ndarray:
        mixed = keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15 + 2 * 0x5851F42D4C957F2D * turn & (1 << 64) - 1)
        return (mixed >> bits).view(np.int64)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The values of ``keys``, 0 for those not held, and the places of these."""
        found, left = np.zeros(len(keys), np.float32), np.arange(len(keys))
        for turn, (bits, held, value) in enumerate(self.tables):
            asked = keys[left]
            slot = self.slots(asked, bits, turn)
            hit = held[slot] == asked
            found[left[hit]] = value[slot[hit]]
            left = left[~hit]
        return found, left


def arcs_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The arcs that texts take up to their ends, one a byte, and the number of the text of each."""
    sizes = np.array([len(t) + 1 for t in texts], np.int64)
    owner = np.repeat(np.arange(len(texts)), sizes)
    every = windows(np.frombuffer(b"".join(START + t + END for t in texts), np.uint8))
    return every[np.arange(len(owner)) + owner * CONTEXT], owner


def score_texts(docs: DataFrame, training: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, n_tokens, n_known, train_tokens, base_score, score)`` of every row of ``docs``.

    The model learns from the texts of ``training``. Tokens are the words of a text and its end.
    ``score`` is the automaton's log10 probability of the text, ``base_score`` that of its tokens
    by frequency, each count raised by one, with one more for unknown words; ``n_known`` tokens
    occur in ``training``. A null text is an empty one. Every row gives one row, also repeated
    rows and null ids; without training texts all words and bytes are equally likely.
    """
    spark = docs.sparkSession
    counts = stored(counted(training, text_column), "lm-counts")
    words = counts.where(F.col("kind") == WORD).select(F.col("key").alias("word"), F.col("n").alias("seen"))
    tokens, distinct = words.agg(F.coalesce(F.sum("seen"), F.lit(0)), F.count("seen")).first()
    common = words.where(F.col("seen") * COMMON >= tokens).orderBy("word").toArrow()  # at most COMMON rows
    grams = counts.where(F.col("kind") == BYTES).select("key", "n")
    model = spark.sparkContext.broadcast((
        Arcs(*common_arcs(grams)),
        common.column("word").to_numpy(),
        np.log10(common.column("seen").to_numpy() + 1.0),
    ))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arcs, known, logs = model.value
        for batch in batches:
            for start in range(0, len(batch), ROWS):
                few = batch.slice(start, ROWS)
                texts, keys = [], []
                for text in few.column(1):
                    words = words_of(text.as_py())
                    texts.append(b" ".join(words))
                    keys.append(word_keys(words).view(np.int64))
                owner = np.repeat(np.arange(len(keys)), list(map(len, keys)))
                every = np.concatenate(keys)
                place = np.minimum(np.searchsorted(known, every), max(len(known) - 1, 0))
                hit = known[place] == every if len(known) else np.zeros(len(every), bool)
                taken, taker = arcs_of(texts)
                chance, missed = arcs.find(taken)
                per_text = lambda of, weights=None: np.bincount(of, weights, len(keys))
                lists = lambda of, values: pa.ListArray.from_arrays(np.r_[0, np.cumsum(per_text(of))].astype(np.int32), values)
                columns = [
                    few.column(0), pa.array(list(map(len, keys)), pa.int64()), pa.array(per_text(owner[hit]), pa.int64()),
                    pa.array(per_text(owner[hit], logs[place[hit]]), pa.float64()), pa.array(per_text(taker, chance), pa.float64()),
                    lists(owner[~hit], every[~hit]), lists(taker[missed], taken[missed]),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["id", "n_tokens", "n_common", "common_log", "common_score", "words", "arcs"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    scored = rows.mapInArrow(
        score,
        f"id {id_type}, n_tokens bigint, n_common bigint, common_log double, common_score double, words array<bigint>, arcs array<bigint>",
    )
    # The number of a row is stored with it, so it stays the same however often a task is repeated.
    scored = stored(scored.withColumn("row", F.monotonically_increasing_id()), "lm-scores")
    asked = [scored.select("row", F.lit(kind).alias("kind"), F.explode(c).alias("key")) for kind, c in ((WORD, "words"), (BYTES, "arcs"))]
    wanted = asked[1].select("key", F.lit(0).cast("bigint").alias("n"), F.lit(True).alias("asked")).distinct()
    values = [
        words.where(F.col("seen") * COMMON < tokens).select(F.lit(WORD).alias("kind"), F.col("word").alias("key"), F.log10(F.col("seen") + 1).alias("value")),
        resolved(grams.withColumn("asked", F.lit(False)).union(wanted)).select(F.lit(BYTES).alias("kind"), "key", F.col("value").cast("double")),
    ]
    is_word = F.col("kind") == WORD
    rare = asked[0].union(asked[1]).join(values[0].union(values[1]), ["kind", "key"]).groupBy("row").agg(
        F.count_if(is_word).alias("n_rare"),
        F.sum(F.when(is_word, F.col("value"))).alias("rare_log"),
        F.sum(F.when(~is_word, F.col("value"))).alias("rare_score"),
    )
    return scored.join(rare, "row", "left").select(
        F.col("id").alias(id_column),
        "n_tokens",
        (F.col("n_common") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("bigint").alias("train_tokens"),
        (F.col("common_log") + F.coalesce("rare_log", F.lit(0.0)) - F.col("n_tokens") * F.log10(F.lit(float(tokens + distinct + 1)))).alias("base_score"),
        (F.col("common_score") + F.coalesce("rare_score", F.lit(0.0))).alias("score"),
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score of every document, learned from those outside the held-out fold."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = fold_of("doc_id", FOLDS) == HELD_OUT
    scored = score_texts(docs, docs.where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
