"""From raw documents to training tokens, stage by stage.

Each stage takes the session, the documents that the stage before it kept, and the folder of input
tables. All but the last return documents with their columns unchanged. A null text is an empty
one: no language can be told from it, so it does not get past the second stage. Stages accept
tables without rows, repeated rows and further columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import bpe, decontaminate, language, quality, simhash
from tessera.sources.readers import read_table
from tessera.storage import stored


def whole_rows(docs: DataFrame) -> DataFrame:
    """``docs`` as ``(doc, text)``: results added to it cannot clash with columns of the documents."""
    return docs.select(F.struct("*").alias("doc"), "text")


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier, fitted to the labels, scores as good."""
    model = quality.learn_quality(docs, read_table(spark, folder, "labels"))
    return quality.score_quality(whole_rows(docs), model).where(F.col("score") >= quality.GOOD_FROM).select("doc.*")


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language is predicted with enough confidence."""
    return language.predict_language(whole_rows(docs), language.learn_languages(docs)).where("accepted").select("doc.*")


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row, of a document with the smallest id, of each group of near-duplicates.

    Rows are told apart by a stored number, so repeated and null ids do not keep further rows.
    """
    rows = stored(whole_rows(docs).withColumn("doc_id", F.monotonically_increasing_id()), "numbered-documents")
    groups = simhash.near_duplicates(rows).select("doc_id", "component_id")
    order = F.struct(F.col("doc.doc_id").isNull().alias("unnamed"), F.col("doc.doc_id").alias("id"), F.col("doc_id").alias("row"))
    first = rows.join(groups, "doc_id").groupBy("component_id").agg(F.min(order).alias("first"))
    return rows.join(first.select(F.col("first.row").alias("doc_id")), "doc_id", "left_semi").select("doc.*")


def no_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return decontaminate.without_contaminated(docs, read_table(spark, folder, "benchmark"))


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, and the text decoded from them."""
    tokenizer = bpe.tokenizer_text(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return bpe.encode(docs, tokenizer, decoded=True)


STAGES = [
    ("quality classifier", good_quality),
    ("language ID", known_language),
    ("SimHash near-dedup", one_of_each),
    ("benchmark decontamination", no_benchmarks),
    ("BPE encoding and decoding", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``, each stored before the next begins."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.lower().replace(" ", "-"))
    return docs
