"""The entries of the search index."""

from __future__ import annotations

from tessera.operators.text_search import index_entries


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_a_value_is_folded_once_for_all_its_pieces(spark):
    cells = spark.createDataFrame([("a", "name", "ABa")], "row_key string, qualifier string, value string")
    entries = index_entries(cells.where("value <> ''"))
    assert plan(entries).count("translate(") == 1
    assert sorted(r["piece"] for r in entries.collect()) == ["a", "ab", "aba", "b", "ba"]
