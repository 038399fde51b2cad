"""Rare spellings grouped under the frequent word that they differ from by one letter.

Words that are one inserted, deleted or replaced character apart share the first or the last half of
their characters. So words are dealt out by both halves, and only those that share one meet. There
they are compared as blocks: the characters of two blocks of words form padded matrices, read from the
front and from the back. Two words are one edit apart if what they have in common at the front and at
the back, taken together, reaches the length of the longer one less one.

Halves that very many words share are dealt to several tasks, each with its own pair of slices. Tasks
give back one row for each of their words, not the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.hierarchy import climb
from tessera.storage import stored

LEAST_LETTERS, LEAST_COUNT, RATIO = 6, 5, 5
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LETTER = r"[A-Za-z\x{C0}-\x{FF}]"
BUCKET_ROWS = 4096  # words that a task compares at once, about
TILE, TILE_CELLS = 256, 1 << 22


def word_counts(docs: DataFrame, text_column: str = "text", least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """``(word, n)``: how often each run of letters occurs in all texts, A-Z as lower case.

    Words of fewer than ``least_letters`` letters or ``least_count`` occurrences are left out.
    """
    text = F.translate(F.col(text_column).cast("string"), UPPER, LOWER)
    words = docs.select(F.explode(F.regexp_extract_all(text, F.lit(f"{LETTER}{{{least_letters},}}"), F.lit(0))).alias("word"))
    return words.groupBy("word").agg(F.count("word").alias("n")).where(F.col("n") >= least_count)


def codes(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The code points of each word as a row of two matrices: from the front, and from the back. The rest is 0."""
    points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    points = points.astype(np.uint8) if points.max(initial=0) < 256 else points
    size = np.fromiter(map(len, words), np.int64, len(words))
    row, ends = np.repeat(np.arange(len(words)), size), np.cumsum(size)
    front, back = np.zeros((2, len(words), size.max(initial=0)), points.dtype)
    at = np.arange(len(points))
    front[row, at - (ends - size)[row]] = points
    back[row, ends[row] - 1 - at] = points
    return front, back


def in_common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many first columns each row of ``a`` has in common with each row of ``b``."""
    alike, total = np.ones((len(a), len(b)), bool), np.zeros((len(a), len(b)), np.uint8 if a.shape[1] < 255 else np.int32)
    for x, y in zip(np.ascontiguousarray(a.T), np.ascontiguousarray(b.T)):
        alike &= x[:, None] == y
        if not alike.any():
            break
        total += alike
    return total


def tiles_of(rows: np.ndarray, size: np.ndarray) -> list[np.ndarray]:
    """``rows`` cut into tiles of at most ``TILE``, fewer if the words are very long."""
    tiles, at = [], 0
    while at < len(rows):
        most = max(1, min(TILE, TILE_CELLS // max(1, int(size[rows[at : at + TILE]].max()))))
        tiles.append(rows[at : at + most])
        at += most
    return tiles


def near_pairs(words: list[str], longest: np.ndarray, backwards: np.ndarray, left: np.ndarray, right: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of a ``left`` and a ``right`` word that are one edit apart, as rows of ``words``.

    Rows are sorted by ``longest``, ``backwards`` and the half that they are dealt by. They pair up only if
    these are equal, ``longest`` is the length of the longer word, and no other half shows the pair first.
    """
    size = np.fromiter(map(len, words), np.int64, len(words))
    key = [(n, back, word[len(word) - n // 2 :] if back else word[: n // 2]) for word, n, back in zip(words, longest.tolist(), backwards.tolist())]
    group = longest * 2 + backwards
    others = [(b, codes([words[k] for k in b])) for b in tiles_of(right, size)]
    begin = 0
    for a in tiles_of(left, size):
        front_a, back_a = codes([words[k] for k in a])
        while begin < len(others) and key[others[begin][0][-1]] < key[a[0]]:
            begin += 1
        for b, (front_b, back_b) in others[begin:]:
            if key[b[0]] > key[a[-1]]:
                break
            front, back = in_common(front_a, front_b), in_common(back_a, back_b)
            longer = np.maximum(size[a][:, None], size[b])
            near = (front.astype(np.int32) + back >= longer - 1) & (group[a][:, None] == group[b])
            x, y = np.nonzero(near)
            longer, front, x, y = longer[x, y], front[x, y], a[x], b[y]
            equal = (size[x] == size[y]) & (front >= longer)
            shown = (front >= longer // 2) != backwards[x]
            kept = (longest[x] == longer) & shown & ~equal
            yield x[kept], y[kept]


def near_words(counts: DataFrame) -> DataFrame:
    """``(word, n_near, near, near_n)`` of the words of ``(word, n)`` with others one edit away.

    ``near`` is the most frequent of these, of equal ones the first in the order of code points, and
    ``near_n`` its count. Words must be distinct and have at least two characters.
    """
    longest = F.explode(F.array(F.length("word"), F.length("word") + 1)).alias("longest")
    rows = counts.select("word", "n", longest).select("*", F.explode(F.array(F.lit(False), F.lit(True))).alias("backwards"))
    half = F.expr("if(backwards, right(word, longest div 2), left(word, longest div 2))")
    n_buckets = max(1, counts.count() * 4 // BUCKET_ROWS)
    rows = rows.withColumn("half", half).withColumn("bucket", F.pmod(F.xxhash64("longest", "backwards", "half"), F.lit(n_buckets)))
    rows = stored(rows, "word-halves")
    slices = rows.groupBy("bucket").agg(F.ceil(F.count("word") / (2 * BUCKET_ROWS)).cast("int").alias("slices"))
    rows = rows.join(slices, "bucket").withColumn("slice", F.pmod(F.xxhash64("word"), F.col("slices")).cast("int"))
    # Every two slices of a bucket meet once; a slice also meets itself.
    other = F.explode(F.sequence(F.lit(0), F.col("slices") - 1))
    rows = rows.withColumn("other", other).withColumns({"one": F.least("slice", "other"), "two": F.greatest("slice", "other")})

    def compared(key: tuple, table: pa.Table) -> pa.Table:
        table = table.take(pc.sort_indices(table, [(c, "ascending") for c in ("longest", "backwards", "half", "word")]))
        words, n = table.column("word").to_pylist(), table.column("n").to_numpy()
        part = table.column("slice").to_numpy()
        left, right = np.flatnonzero(part == key[1].as_py()), np.flatnonzero(part == key[2].as_py())
        pairs = list(near_pairs(words, table.column("longest").to_numpy(), table.column("backwards").to_numpy(), left, right))
        x, y = (np.concatenate([p[k] for p in pairs]) if pairs else np.zeros(0, np.int64) for k in (0, 1))
        if key[1] != key[2]:
            x, y = np.r_[x, y], np.r_[y, x]
        # Rows of equal counts stay in the order of words within a half, but not across: rank the words.
        rank = np.argsort(np.argsort(np.array([w.encode() for w in words], object), kind="stable"))
        order = np.lexsort((rank[y], -n[y], x))
        x, y = x[order], y[order]
        told, at, near = np.unique(x, return_index=True, return_counts=True)
        best = y[at]
        columns = [pa.array([words[k] for k in told], pa.string()), pa.array(near, pa.int64()), pa.array([words[k] for k in best], pa.string()), pa.array(n[best])]
        return pa.table(columns, ["word", "n_near", "near", "near_n"])

    columns = ["word", "n", "longest", "backwards", "half", "slice"]
    # The words are small, but comparing them takes time: without a number, few tasks would get them all.
    tasks = max(n_buckets // 8, int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    found = rows.select("bucket", "one", "two", *columns).repartition(tasks, "bucket", "one", "two").groupBy("bucket", "one", "two")
    found = found.applyInArrow(compared, "word string, n_near bigint, near string, near_n bigint")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select(
        "word", "n_near", F.col("best.near").alias("near"), (-F.col("best.less")).alias("near_n")
    )


def spelling_groups(counts: DataFrame, ratio: float = RATIO) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` of every word of ``(word, n)``.

    ``form`` is the most frequent word one edit away, if it is at least ``ratio`` (over 1) times as frequent,
    and ``root`` what following the forms leads to: the word itself if it has none.
    """
    counts = stored(counts.select("word", "n"), "word-counts")
    near = near_words(counts)
    is_form = F.col("near_n") >= F.lit(ratio) * F.col("n")
    words = counts.join(near, "word", "left").select(
        "word", F.when(is_form, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("near_n")).alias("form_n"),
    )
    words = stored(words, "word-forms")
    roots = climb(words.where("form is not null"), "word", "form").select(F.col("node").alias("word"), F.col("beyond").alias("root"))
    return words.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``spelling_groups`` of the words of all texts. Null texts have no words; repeated rows count again."""
    return spelling_groups(word_counts(docs, text_column))
