"""Mixes of sources: totals, repeats, order and odd rows."""

from collections import defaultdict

import pytest

from tessera.llm import mixing

SCHEMA = "doc_id bigint, text string, source string, row int, slot string, stream string"


@pytest.mark.parametrize("sizes,weights,wanted", [
    ([100, 100], [1, 3], [50, 150]),
    ([10, 100, 100], [1, 1, 1], [30, 90, 90]),
    ([1, 10, 100], [3, 2, 1], [3, 30, 78]),
    ([0, 50], [5, 1], [0, 50]),
    ([40, 10], [1, 0], [50, 0]),
    ([], [], []),
])
def test_targets(sizes, weights, wanted):
    assert mixing.targets(sizes, weights) == pytest.approx(wanted)


def test_counts_words(spark):
    texts = [None, "", " \t\n", "a", " a\x0bb\x0c\r\nc ", "a b  ", "x " * 100_000]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(mixing.word_count(df["t"])).collect()] == [0, 0, 0, 1, 3, 2, 100_000]


def test_mix(spark):
    # Made-up texts: source a is large, b small, null tiny, c has no words, and some rows are repeated.
    rows = [(k, "w " * (k % 40), "a", 1, "x", "y") for k in range(600)] + [(k, "v " * 25, "b", 1, "x", "y") for k in range(40)]
    rows += [(None, "u u u", None, 1, "x", "y")] * 2 + [(7, None, "c", 1, "x", "y"), (8, "z " * 900, "unnamed", 1, "x", "y")]
    docs = spark.createDataFrame(rows, SCHEMA)
    weights = {"a": 1, "b": 1, None: 1, "c": 1}
    got = mixing.mixed(docs, weights, block_words=50).collect()
    again = mixing.mixed(docs.repartition(3), weights, block_words=50).drop("row")
    assert sorted((tuple(r)[1:] for r in got), key=repr) == sorted(map(tuple, again.collect()), key=repr)

    taken, spans = defaultdict(int), defaultdict(list)
    for r in got:
        taken[r["source"]] += r["words"]
        spans[r["row"]].append(r)
        assert (r["slot"] is None) == (r["words"] == 0)
    assert len(spans) == len(rows)
    assert taken == {"a": round(spans_target(got, "a")), "b": 3000, None: 18, "c": 0, "unnamed": 0}
    for own in spans.values():
        size, covered = own[0]["size"], defaultdict(int)
        for r in own:
            for word in range(r["first_word"] or 0, (r["first_word"] or 0) + r["words"]):
                covered[word] += 1
        assert all(0 <= word < size and n <= 3 for word, n in covered.items())
        assert max(covered.values(), default=0) - min((covered[w] for w in range(size)), default=0) <= 1
    # A quarter of the mix holds about a quarter of each large source.
    slots = sorted({r["slot"] for r in got if r["slot"] is not None})
    early = set(slots[: len(slots) // 4])
    for source in ("a", "b"):
        part = sum(r["words"] for r in got if r["source"] == source and r["slot"] in early)
        assert part == pytest.approx(taken[source] / 4, rel=0.15)


def spans_target(rows, source):
    return next(r["target"] for r in rows if r["source"] == source)


def test_no_documents(spark):
    assert mixing.mixed(spark.createDataFrame([], SCHEMA), {"a": 1}).count() == 0


def test_job_takes_what_it_aims_for(spark, small_dir):
    rows = mixing.document_mix(spark, small_dir).collect()
    by = defaultdict(list)
    for r in rows:
        by[r["source_size"], r["target"]].append(r)
        assert 0 <= r["taken"] <= 3 * r["size"]
    assert len(rows) == spark.read.parquet(f"{small_dir}/documents.parquet").count()
    for (_, target), own in by.items():
        assert sum(r["taken"] for r in own) == pytest.approx(target, abs=1)
