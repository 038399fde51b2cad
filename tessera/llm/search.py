"""The best documents for each of many queries, found in trees of documents that share terms.

A first pass counts, in every document, the terms that some query asks for. A task then puts a few
thousand of these short vectors at a time into a tree: ordered by how common their terms are, documents
with the same common terms share a path. Every node knows the largest count of each term below it
and the least length factor, so no document below can score more than these would. Each query
descends depth first into the most promising node and leaves out those that cannot beat the best
documents found so far, also in earlier trees of the task.

Queries are taken in blocks, so their terms are a bounded part of what tasks hold. A task gives
back the best documents of each query, never the scores of all.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from tessera.sources.readers import read_table
from tessera.storage import stored

BEST = 10
QUERY_BLOCK = 500
TREES_OF_A_TASK = 8
TREE_DOCUMENTS, TIP_DOCUMENTS = 8192, 16
TREE_CELLS = 1 << 22  # counts that the nodes of a tree may hold
PIECE = 1 << 20  # bytes of a text that are cut into terms at once
# Digits, letters as lower case and everything beyond ASCII make terms; the rest separates them.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def term_counts(text: bytes | None) -> Counter:
    """How often each term occurs in a UTF-8 text."""
    counts, at, spaced = Counter(), 0, (text or b"").translate(TERM_BYTES)
    while at < len(spaced):
        end = spaced.find(b" ", at + PIECE)
        end = len(spaced) if end < 0 else end
        counts.update(spaced[at:end].split())
        at = end
    return counts


def part_of_score(count: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """What a term adds to a score, before its weight: grows with its count and falls with the length factor."""
    return 1_000_000_000 * count // np.maximum(1000 * count + 8 * factor, 1)


@dataclass
class Tree:
    """Documents in the order of their paths, and the nodes above them.

    ``starts`` has each document's place in ``terms`` and ``parts``, what each term adds to a score. A node
    covers documents ``low`` to ``high`` and has its children at ``first`` to ``last``; a tip has none. For
    every node and term, ``most`` is more than the term adds in any document below, or equal.
    """

    starts: np.ndarray
    terms: np.ndarray
    parts: np.ndarray
    low: list[int]
    high: list[int]
    first: list[int]
    last: list[int]
    most: np.ndarray


def grow(vectors: list[tuple[np.ndarray, np.ndarray]], factor: np.ndarray, n_terms: int) -> tuple[Tree, np.ndarray]:
    """A tree of term vectors, each with the numbers of its terms, common ones first, and their counts.

    Also returns the order in which the tree holds the vectors.
    """
    paths = [terms.astype(">u4").tobytes() for terms, _ in vectors]
    order = np.array(sorted(range(len(paths)), key=paths.__getitem__), np.int64)
    paths = [paths[k] for k in order]
    terms, counts = (np.concatenate([vectors[k][part] for k in order]).astype(np.int64) for part in (0, 1))
    starts = np.cumsum([0, *(len(vectors[k][0]) for k in order)])
    tip = max(TIP_DOCUMENTS, math.ceil(len(paths) * n_terms / TREE_CELLS))
    low, high, first, last, depth = [0], [len(paths)], [0], [0], [0]
    at = 0
    while at < len(low):
        a, b, d = low[at], high[at], depth[at]
        first[at] = last[at] = len(low)
        if b - a > tip:
            while d < len(paths[a]) and paths[a][d : d + 4] == paths[b - 1][d : d + 4]:
                d += 4
            cuts = [a, *(k for k in range(a + 1, b) if paths[k][d : d + 4] != paths[k - 1][d : d + 4]), b]
            if len(cuts) == 2:  # the same terms in all
                cuts = [*range(a, b, tip), b]
            begin = a
            for here, following in zip(cuts[1:], [*cuts[2:], None]):
                # Small neighbours share a node.
                if following is None or following - begin > tip:
                    low.append(begin), high.append(here), first.append(0), last.append(0), depth.append(d)
                    begin = here
            last[at] = len(low)
        at += 1
    most = np.zeros((len(low), n_terms), np.int32)
    least = np.zeros(len(low), np.int64)
    for k in reversed(range(len(low))):
        if first[k] == last[k]:
            own = slice(starts[low[k]], starts[high[k]])
            np.maximum.at(most[k], terms[own], np.minimum(counts[own], np.iinfo(np.int32).max))
            least[k] = factor[order[low[k] : high[k]]].min()
        else:
            most[k] = most[first[k] : last[k]].max(0)
            least[k] = least[first[k] : last[k]].min()
    parts = part_of_score(counts, np.repeat(factor[order], np.diff(starts)))
    for row, factor_below in zip(most, least):
        row[:] = part_of_score(row.astype(np.int64), factor_below)
    return Tree(starts, terms, parts, low, high, first, last, most), order


def search(tree: Tree, order: np.ndarray, terms: np.ndarray, weights: np.ndarray, beat: int, best: int) -> list[tuple[int, int]]:
    """The ``best`` documents of a tree that score at least ``beat``, as ``(-score, number)`` in that order.

    ``order`` has the number of each document in the tree.
    """
    bound = tree.most[:, terms].astype(np.int64) @ weights
    weight_of = np.zeros(tree.most.shape[1], np.int64)
    weight_of[terms] = weights
    found: list[tuple[int, int]] = []
    open_ = [0]
    while open_:
        node = open_.pop()
        if bound[node] < beat:
            continue
        if tree.first[node] != tree.last[node]:
            below = np.arange(tree.first[node], tree.last[node])
            open_ += below[np.argsort(bound[below], kind="stable")].tolist()
            continue
        a, b = tree.low[node], tree.high[node]
        own = slice(tree.starts[a], tree.starts[b])
        scores = np.add.reduceat(weight_of[tree.terms[own]] * tree.parts[own], tree.starts[a:b] - tree.starts[a])
        good = (scores >= beat).nonzero()[0]
        if len(good):
            found = sorted(found + list(zip((-scores[good]).tolist(), order[good + a].tolist())))[:best]
            beat = -found[-1][0] if len(found) == best else beat
    return found


def best_documents(
    docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id",
    item_text: str = "text", best: int = BEST,
) -> DataFrame:
    """``(item, rank, id, score)``: for each row of ``items``, the ``best`` documents that score above 0.

    Equal scores are ranked by id, null ids last. Rare terms count more, repeats of a term less and less, and
    long documents need more of them. Null texts have no terms. Rows that repeat an id are documents, or
    queries, of their own. Without documents or items the result is empty.
    """
    spark, item_type, id_type = docs.sparkSession, items.schema[item_column].dataType, docs.schema[id_column].dataType
    schema = StructType([StructField(item_column, item_type), StructField("rank", IntegerType()), StructField(id_column, id_type), StructField("score", LongType())])
    found = [spark.createDataFrame([], schema)]
    rows = items.select(F.col(item_column).alias("item"), F.col(item_text).cast("binary").alias("text"))
    for block in batched(rows.toLocalIterator(), QUERY_BLOCK):
        names = spark.createDataFrame([(k, r["item"]) for k, r in enumerate(block)], StructType([StructField("query", IntegerType()), StructField("item", item_type)]))
        ranked = search_block(docs, [term_counts(r["text"]) for r in block], id_column, text_column, best)
        found.append(ranked.join(F.broadcast(names), "query").select("item", "rank", "id", "score"))  # at most QUERY_BLOCK names
    return reduce(DataFrame.union, found)


def search_block(docs: DataFrame, items: list[Counter], id_column: str, text_column: str, best: int) -> DataFrame:
    """``(query, rank, id, score)`` of a few queries, given by their terms and numbered from 0."""
    spark = docs.sparkSession
    names = sorted(set().union(*items))
    number = spark.sparkContext.broadcast({term: k for k, term in enumerate(names)})
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()

    def asked_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = number.value
        for batch in batches:
            size, terms, counts = [], [], []
            for text in batch.column(1):
                found = term_counts(text.as_py())
                own = [(known[t], n) for t, n in found.items() if t in known]
                size.append(found.total()), terms.append([t for t, _ in own]), counts.append([n for _, n in own])
            columns = [pa.array(size, pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["id", "size", "terms", "counts"])

    vectors = stored(rows.mapInArrow(asked_terms, f"id {id_type}, size bigint, terms array<int>, counts array<bigint>"), "term-counts")
    n_docs, n_terms = vectors.where("size > 0").agg(F.count("size"), F.coalesce(F.sum("size"), F.lit(0))).first()
    holders = dict(vectors.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator())
    common_first = sorted(range(len(names)), key=lambda k: -holders.get(k, 0))
    place = np.empty(len(names), np.int64)
    place[common_first] = np.arange(len(names))
    queries = []
    for terms in items:
        own = [(place[known], known, n) for known, n in ((number.value[t], n) for t, n in terms.items()) if known in holders]
        weights = [n * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[k] + 1))) for _, k, n in own]
        queries.append((np.array([p for p, *_ in own], np.int64), np.array(weights, np.int64)))
    sent = spark.sparkContext.broadcast((place, queries))

    def search_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, queries = sent.value
        leaders: list[list[tuple]] = [[] for _ in queries]  # (-score, whether the id is null, id)
        kind = pa.null()
        for batch in trees_of(batches):
            batch = batch.take(pc.sort_indices(batch.column(0), null_placement="at_end"))  # equal scores are ranked by id
            kind, vectors = batch.schema.field(0).type, []
            for terms, counts in zip(batch.column(2), batch.column(3)):
                own = place[terms.values.to_numpy()]
                order = np.argsort(own)
                vectors.append((own[order], counts.values.to_numpy()[order]))
            factor = np.array([25 + 75 * size * n_docs // n_terms for size in batch.column(1).to_pylist()], np.int64)
            tree, order = grow(vectors, factor, len(place))
            for k, (terms, weights) in enumerate(queries):
                beat = -leaders[k][-1][0] if len(leaders[k]) == best else 1
                new = search(tree, order, terms, weights, beat, best)
                ids = [batch.column(0)[n].as_py() for _, n in new]
                leaders[k] = sorted(leaders[k] + [(score, i is None, i) for (score, _), i in zip(new, ids)])[:best]
        told = [(k, -score, i) for k, own in enumerate(leaders) for score, _, i in own]
        types = (pa.int32(), pa.int64(), kind)
        if told:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*told), types)], ["query", "score", "id"])

    # The vectors are small, but searching them takes time, so they are dealt to more tasks than they would fill.
    trees = math.ceil(n_docs / TREE_DOCUMENTS)
    tasks = max(1, min(trees, spark.sparkContext.defaultParallelism), trees // TREES_OF_A_TASK)
    found = vectors.where(F.size("terms") > 0).repartition(tasks).mapInArrow(search_trees, f"query int, score bigint, id {id_type}")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id")))
    return found.withColumn("rank", rank).where(F.col("rank") <= best)


def trees_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of a task, as many at a time as a tree takes."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        for at in range(0, len(batch), TREE_DOCUMENTS):
            waiting.append(batch.slice(at, TREE_DOCUMENTS))
            if sum(map(len, waiting)) >= TREE_DOCUMENTS:
                yield pa.Table.from_batches(waiting).combine_chunks().to_batches()[0]
                waiting = []
    if sum(map(len, waiting)):
        yield pa.Table.from_batches(waiting).combine_chunks().to_batches()[0]


def document_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents for the text of each benchmark item."""
    return best_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
