"""A training mix of several sources at given weights.

The documents of a source, in shuffled order, are a stream of words cut into blocks of equal size. A
schedule of slots deals out the blocks: the slots' golden-ratio points, which fill the interval from
0 to 1 evenly however many there are, fall into shares as wide as the sources' targets, and the k-th
slot of a source takes its k-th block. Every stretch of the mix thus holds the sources at their
weights. A stream starts again when its source is used up.

The driver holds one row for each source. A source's documents are put in order bucket by bucket, so
one that holds most of the documents is spread over many tasks.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.layout import bounds_up_to
from tessera.operators.ranking import rank_within
from tessera.sources.readers import read_table
from tessera.storage import stored

BLOCK_WORDS = 8192
MOST_REPEATS = 3
GOLDEN = 2654435769  # 2^32 divided by the golden ratio
WHITE = " \t\n\x0b\x0c\r"


def word_count(text: Column) -> Column:
    """How many words, between white space, a text has; null has none."""
    inner = F.btrim(F.coalesce(text.cast("string"), F.lit("")), F.lit(WHITE))
    return F.when(inner == "", 0).otherwise(F.size(F.split(inner, r"[\x20\x09-\x0D]+"))).cast("bigint")


def targets(sizes: list[int], weights: list[float], most_repeats: int = MOST_REPEATS) -> list[float]:
    """How much to take of each source: all sizes together, shared out by weight.

    No source gives more than ``most_repeats`` times its size; what is over goes to the others, again by
    weight.
    """
    found, rest = [0.0] * len(sizes), float(sum(sizes))
    open_ = [k for k, weight in enumerate(weights) if weight > 0]
    while open_:
        share = rest / sum(weights[k] for k in open_)
        full = [k for k in open_ if weights[k] * share > most_repeats * sizes[k]]
        for k in full or open_:
            found[k] = float(most_repeats * sizes[k]) if full else weights[k] * share
        rest -= sum(found[k] for k in full)
        open_ = [k for k in open_ if k not in full] if full else []
    return found


def mixed(
    docs: DataFrame,
    weights: Mapping[str | None, float],
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    block_words: int = BLOCK_WORDS,
    most_repeats: int = MOST_REPEATS,
    seed: int = 1,
) -> DataFrame:
    """The spans of documents that the mix takes, and every document that it leaves out.

    ``(row, id, source, size, source_size, target, slot, first_word, words)``: ``slot`` orders the mix, and
    the span is ``words`` words of document ``id`` from ``first_word``, counted from 0. A document may
    have several spans. One without any has a null ``slot`` and 0 ``words``; so have those of a source that
    ``weights`` doesn't name. ``row`` numbers the rows of ``docs``: repeated rows are rows of their own. Null
    texts have no words; null is a source like any other. The same documents and ``seed`` give the
    same mix.
    """
    spark = docs.sparkSession
    order = F.xxhash64(F.lit(seed), id_column, text_column)
    rows = docs.select(
        F.col(id_column).alias("id"), F.col(source_column).cast("string").alias("source"), word_count(F.col(text_column)).alias("size"),
        order.alias("order"), F.monotonically_increasing_id().alias("row"),
    )
    rows = stored(rows, "document-sizes")
    sources = rows.groupBy("source").agg(F.sum("size").alias("size"), F.count("row").alias("rows")).collect()
    sources = sorted(sources, key=lambda r: (r["source"] is None, (r["source"] or "").encode()))
    take = targets([r["size"] for r in sources], [weights.get(r["source"], 0) for r in sources], most_repeats)
    plan = [(k, r["source"], r["size"], t, min(round(t), most_repeats * r["size"])) for k, (r, t) in enumerate(zip(sources, take))]
    plan_table = spark.createDataFrame(plan, "stream int, name string, source_size bigint, target double, taken bigint")
    buckets = math.isqrt(sum(r["rows"] for r in sources)) + 1

    # Where each document starts in the stream of its source: sums over whole buckets, then inside one.
    rows = rows.join(F.broadcast(plan_table), F.col("source").eqNullSafe(F.col("name"))).drop("name")
    rows = rows.withColumn("bucket", F.pmod("order", F.lit(buckets)))
    sums = rows.groupBy("stream", "bucket").agg(F.sum("size").alias("all"))
    earlier = Window.partitionBy("stream").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select("stream", "bucket", F.coalesce(F.sum("all").over(earlier), F.lit(0)).alias("before"))
    inside = Window.partitionBy("stream", "bucket").orderBy("order", "row").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("before") + F.coalesce(F.sum("size").over(inside), F.lit(0))
    rows = rows.join(sums, ["stream", "bucket"]).withColumn("start", start)

    # Each time round the stream, as far as it is taken, and each block that a document reaches into.
    rounds = F.when((F.col("size") > 0) & (F.col("start") < F.col("taken")), F.expr("sequence(0, (taken - 1 - start) div source_size)"))
    rows = rows.withColumn("round", F.explode_outer(rounds))
    rows = rows.withColumns({"from": F.expr("round * source_size + start"), "to": F.expr("least(round * source_size + start + size, taken)")})
    blocks = F.when(F.col("round").isNotNull(), F.expr(f"sequence(from div {block_words}, (to - 1) div {block_words})"))
    rows = rows.withColumn("part", F.explode_outer(blocks))
    first = F.greatest("from", F.col("part") * block_words)
    spans = rows.select(
        "stream", "row", "id", "source", "size", "source_size", "target",
        F.coalesce("part", -1 - F.col("row")).alias("block"),  # no slot has such a number, and no two rows share it
        (first - F.col("from")).alias("first_word"),
        F.coalesce(F.least("to", (F.col("part") + 1) * block_words) - first, F.lit(0)).alias("words"),
    )

    slots = schedule(spark, [taken for *_, taken in plan], block_words)
    total = sum(math.ceil(taken / block_words) for *_, taken in plan)
    # The points of a source may be a few less than its blocks; the last blocks then end the mix.
    slot = F.when(F.col("block") >= 0, F.coalesce("slot", F.lit(total) + F.col("block")))
    return spans.join(slots, ["stream", "block"], "left").select(
        "row", F.col("id").alias(id_column), "source", "size", "source_size", "target", slot.alias("slot"), "first_word", "words"
    )


def schedule(spark: SparkSession, taken: list[int], block_words: int) -> DataFrame:
    """``(stream, block, slot)``: the slots of a mix, and the block of a stream that each one takes."""
    blocks = [math.ceil(words / block_words) for words in taken]
    bounds = [sum(blocks[:k]) for k in range(1, len(blocks))]
    # Only 2^31 slots have points of their own; after that the points come again.
    point = F.expr(f"(id % 2147483648) * {GOLDEN} % 4294967296") / F.lit(2.0**32) * sum(blocks)
    slots = spark.range(sum(blocks)).select(F.col("id").alias("slot"), bounds_up_to(point, [float(b) for b in bounds]).alias("stream"))
    return rank_within(slots, "stream", "slot", name="turn").select("stream", (F.col("turn") - 1).alias("block"), "slot")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix takes whose sources, in order of name, weigh 1, 2, 3, 1, 2, 3 ..."""
    docs = read_table(spark, folder, "documents")
    names = [r["source"] for r in docs.select("source").distinct().collect()]
    names.sort(key=lambda name: (name is None, (name or "").encode()))
    spans = mixed(docs, {name: 1 + k % 3 for k, name in enumerate(names)})
    taken = spans.groupBy("row", "doc_id", "size", "source_size", "target").agg(F.sum("words").alias("taken"))
    return taken.select("doc_id", "size", "source_size", "target", "taken")
