"""The stages together, over a small table and over none."""

import pytest

from tessera.storage import stored

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_stages(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").withColumnRenamed("n_chars", "score")
    ids = {r["doc_id"] for r in docs.select("doc_id").collect()}
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stored(stage(spark, docs, small_dir), "stage")
        assert kept.columns == docs.columns
        left = {r["doc_id"] for r in kept.select("doc_id").collect()}
        assert left <= ids and len(left) > len(ids) * 0.6
        docs, ids = kept, left
    last = corpus_pipeline.run(spark, small_dir)
    assert {"doc_id", "ids", "text"} == set(last.columns)


def test_one_row_of_each_group(spark):
    # Made-up texts without common words; ids are repeated with the same and with other texts, or null.
    a, b, c = (" ".join(f"{x}{k}" for k in range(60)) for x in ("ant", "bee", "cow"))
    rows = [(1, a), (1, a), (1, b), (2, b), (0, b), (None, a), (None, c), (None, c)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = [tuple(r) for r in corpus_pipeline.one_of_each(spark, docs, "").collect()]
    assert sorted(got, key=lambda r: r[1]) == [(1, a), (0, b), (None, c)]


def test_no_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").where("false")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, small_dir).count() == 0
