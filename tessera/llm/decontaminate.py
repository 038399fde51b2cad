"""Benchmark passages in training text: find them, and cut them out.

Benchmark items are cut into windows of ten words (an item of fewer is one window). Their hashes
are the small side of a join with the hashes of all word windows of the documents, and a match
counts only if the words themselves are equal. Words are runs of digits, letters and anything
beyond ASCII, with A-Z lower-cased.

All of it is built-in column functions. Only the places of matches are shuffled, one row with the
number of words of each document, and the texts from which passages or documents are removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.bitmaps import with_mark
from tessera.sources.readers import read_table
from tessera.storage import stored

WINDOW_WORDS = 10
BROADCAST_ROWS = 1_000_000  # windows of 12 bytes each; more are joined by a shuffle
NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # between words of lower-cased text
BETWEEN, IN_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]", r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"  # in text as written
SAME_ROW = "id <=> hit_id and content = hit_content"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    """The words of a text as an array; null has none."""
    lowered = F.translate(F.coalesce(text.cast("string"), F.lit("")), UPPER, LOWER)
    return F.filter(F.split(lowered, NO_WORD), lambda w: w != "")


def benchmark_windows(items: DataFrame, item_column: str = "item_id", text_column: str = "text") -> DataFrame:
    """``(hash, n, words, items)``: each distinct window and the sorted ids, as text, of its items."""
    rows = items.select(F.col(item_column).cast("string").alias("item"), words_of(F.col(text_column)).alias("all")).where(F.size("all") > 0)
    n = F.least(F.size("all"), F.lit(WINDOW_WORDS))
    starts = F.explode(F.sequence(F.lit(1), F.size("all") - n + 1))
    windows = rows.select("item", "all", n.alias("n"), starts.alias("at")).select("item", "n", F.slice("all", F.col("at"), F.col("n")).alias("words"))
    return windows.groupBy("n", "words").agg(F.sort_array(F.collect_set("item")).alias("items")).withColumn("hash", F.xxhash64("words"))


def window_hits(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, content, hits, items)`` of the rows of ``docs`` in which windows occur; see ``benchmark_hits``.

    If the windows are too many to send to every task, the hashes and places of the word windows
    that may match are shuffled instead, and a second hash stands for the words.
    """
    windows = stored(benchmark_windows(items).withColumn("check", F.xxhash64(F.lit(1), "words")), "benchmark-windows")
    lengths = [r["n"] for r in windows.select("n").distinct().orderBy("n").collect()]  # at most WINDOW_WORDS
    place = ["id", "content", "at", "n"]
    rows = row_keys(docs, id_column, text_column).withColumn("all", words_of(F.col("text"))).where(F.size("all") >= min(lengths, default=1))
    # Each text is split once; every word starts a window of each length.
    rows = rows.select("id", "content", "all", F.explode(F.sequence(F.lit(1), F.size("all"))).alias("at"))
    rows = rows.select("*", F.explode(F.lit(lengths).cast("array<int>")).alias("n")).where(F.col("at") + F.col("n") <= F.size("all") + 1)
    found = rows.select(*place, F.slice("all", F.col("at"), F.col("n")).alias("found")).withColumn("hash", F.xxhash64("found"))
    if windows.count() <= BROADCAST_ROWS:
        found = found.join(F.broadcast(windows.select("hash").distinct()), "hash")
        hits = found.join(windows.select("hash", "words", "items"), "hash").where(F.col("found") == F.col("words"))
    else:
        found = found.select(*place, "hash", F.xxhash64(F.lit(1), "found").alias("check"))
        found = with_mark(found, windows, "hash", "likely").where("likely").drop("likely")
        hits = found.join(windows.select("hash", "check", "items"), ["hash", "check"])
    return hits.groupBy("id", "content").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_set(F.sequence(F.col("at"), F.col("at") + F.col("n") - 1))))).alias("hits"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
    )


def row_keys(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``(id, content, text)``: a row is found again by its id and a hash of its text."""
    text = F.col(text_column).cast("string")
    return docs.select(F.col(id_column).alias("id"), F.xxhash64(text).alias("content"), text.alias("text"))


def benchmark_hits(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, content, n_words, hits, items)`` of every row of ``docs``.

    ``hits`` are the positions, from 1, of the words inside any occurrence of a window, in order,
    and ``items`` the ids of the items with such windows, sorted as text. ``content`` is a hash of
    the text: rows that repeat an id are told apart by it, and equal rows give one row each.
    Null texts have no words. Without documents the result is empty; without items nothing is hit.
    """
    counts = row_keys(docs, id_column, text_column).select("id", "content", F.size(words_of(F.col("text"))).cast("bigint").alias("n_words"))
    hits = window_hits(docs, items, id_column, text_column)
    same = F.col("c.id").eqNullSafe(F.col("h.id")) & (F.col("c.content") == F.col("h.content"))
    return counts.alias("c").join(hits.alias("h"), same, "left").select(
        "c.id", "c.content", "n_words",
        F.coalesce("hits", F.array().cast("array<int>")).alias("hits"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def split_by_hits(docs: DataFrame, items: DataFrame, id_column: str, text_column: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``docs`` as rows ``(doc, id, content)`` without and with likely hits, and ``(hit_id, hit_content, hits)``.

    Only the likely rows, which are few, need to be joined with the hits, so the texts of all others
    stay where they are.
    """
    found = window_hits(docs, items, id_column, text_column)
    hits = stored(found.select(F.col("id").alias("hit_id"), F.col("content").alias("hit_content"), "hits"), "benchmark-hits")
    whole = F.struct(*(docs[c] for c in docs.columns)).alias("doc")
    rows = docs.select(whole, docs[id_column].alias("id"), F.xxhash64(docs[text_column].cast("string")).alias("content"))
    rows = with_mark(rows, hits.select(F.col("hit_content").alias("content")), "content", "likely")
    return rows.where("not likely").drop("likely"), rows.where("likely").drop("likely"), hits


def without_contaminated(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` in which no benchmark window occurs, with all their columns."""
    clean, likely, hits = split_by_hits(docs, items, id_column, text_column)
    return clean.select("doc.*").union(likely.join(hits, F.expr(SAME_ROW), "left_anti").select("doc.*"))


def without_passages(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with the words inside benchmark windows, and what follows each of them, cut from the texts."""
    clean, likely, hits = split_by_hits(docs, items, id_column, text_column)
    text = F.col("doc")[text_column].cast("string")
    pieces = F.regexp_extract_all(text, F.lit(f"{IN_WORD}+{BETWEEN}*"), F.lit(0))
    kept = F.filter(pieces, lambda piece, k: ~F.array_contains("hits", k + 1))
    rest = F.concat(F.regexp_extract(text, f"^{BETWEEN}*", 0), F.array_join(kept, ""))
    cut = F.when(F.col("hits").isNull(), text).otherwise(rest).alias(text_column)
    joined = likely.join(hits, F.expr(SAME_ROW), "left").select(*(cut if c == text_column else F.col("doc")[c].alias(c) for c in docs.columns))
    return clean.select("doc.*").union(joined)


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document lie inside benchmark windows, and of which items."""
    hits = benchmark_hits(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return hits.select(
        F.col("id").alias("doc_id"),
        "n_words",
        F.size("hits").cast("bigint").alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )
