"""An index that finds cells by any part of their value."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PIECE = 3  # characters
CELL = ("row_key", "qualifier")


def folded(text: Column) -> Column:
    """``text`` with A-Z as lower case; all other characters stay."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def pieces_of(text: Column, least: int = 1) -> Column:
    """The distinct pieces of ``least`` to ``PIECE`` characters of a text."""
    of_length = lambda n: F.when(
        F.length(text) >= n, F.transform(F.sequence(F.lit(1), F.length(text) - n + 1), lambda at: F.substring(text, at, F.lit(n)))
    ).otherwise(F.array().cast("array<string>"))
    return F.array_distinct(F.concat(*(of_length(n) for n in range(least, PIECE + 1))))


def index_entries(cells: DataFrame) -> DataFrame:
    """``(piece, row_key, qualifier)``: each distinct piece of each cell's value."""
    texts = cells.select(folded(F.col("value")).alias("text"), *CELL)  # folded once, not again for each piece
    return texts.select(F.explode(pieces_of(F.col("text"))).alias("piece"), *CELL)


def write_search_index(cells: DataFrame, path: str) -> None:
    """Store which cells of ``(row_key, qualifier, value)`` hold each piece of up to three characters.

    Entries are sorted by piece, so a search reads only the files that can hold its own; those of a frequent
    piece are spread over several files.
    """
    entries = index_entries(cells)
    entries.repartitionByRange("piece", *CELL).sortWithinPartitions("piece", *CELL).write.parquet(path)


def search(spark: SparkSession, path: str, cells: DataFrame, terms: Sequence[str]) -> DataFrame:
    """``(term, row_key, qualifier, value)``: the cells whose value contains a term, A-Z and a-z alike.

    A cell that holds all pieces of a term is looked at; only those cells are compared. Terms may be
    shorter than a piece, but not empty.
    """
    if not terms or "" in terms:
        raise ValueError("search needs terms, none of them empty")
    asked = spark.createDataFrame([(t,) for t in dict.fromkeys(terms)], "term string")
    text = folded(F.col("term"))
    own = F.when(F.length("term") < PIECE, F.array(text)).otherwise(pieces_of(text, least=PIECE))
    asked = asked.select("term", F.size(own).alias("all"), F.explode(own).alias("piece"))
    wanted = sorted({r["piece"] for r in asked.select("piece").collect()})
    entries = spark.read.parquet(path).where(F.col("piece").isin(wanted))
    held = entries.join(F.broadcast(asked), "piece").groupBy("term", "all", *CELL).agg(F.count("piece").alias("n"))
    likely = held.where(F.col("n") == F.col("all")).select("term", *CELL)
    return likely.join(cells.select(*CELL, "value"), list(CELL)).where(F.contains(folded(F.col("value")), folded(F.col("term")))).select("term", *CELL, "value")
