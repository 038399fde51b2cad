"""SimHash groups against a comparison of all pairs."""

import random

import numpy as np
import pytest

from tessera.llm import simhash
from tessera.operators.graph import connected_components


def components(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in linked:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


@pytest.mark.parametrize("links", [
    [],
    [(i, i + 1) for i in range(60)],
    [(500, i) for i in range(40)] + [(700, 701), (701, 700), (9, 9)],
    [(i, (i * 7) % 90) for i in range(90)],
])
def test_components(spark, links):
    df = spark.createDataFrame(links + [(None, 3)], "x bigint, y bigint")
    got = {r["node"]: r["component"] for r in connected_components(df, "x", "y").collect()}
    links = [(a, b) for a, b in links if a != b]
    assert got == components({n for link in links for n in link}, links)


def test_code_covers_every_word():
    table = simhash.nearest_codeword()
    assert np.array_equal(np.bincount(table), np.full(4096, 2048))


@pytest.mark.parametrize("dense", [1, 200])
def test_links_find_every_close_pair(spark, monkeypatch, dense):
    monkeypatch.setattr(simhash, "DENSE_KEY", dense)
    rng = random.Random(5)
    values = {0, (1 << 64) - 1, 1 << 63}
    for _ in range(40):
        base = rng.getrandbits(64)
        values |= {base, *(base ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64) ^ rng.choice((0, 1 << 63)) for _ in range(6))}
    signed = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    df = spark.createDataFrame([(v,) for v in signed], "fingerprint bigint")
    found = [(r["a"], r["b"]) for r in simhash.fingerprint_links(df).collect()]
    differ = lambda a, b: bin((a ^ b) & (1 << 64) - 1).count("1")
    assert all(0 < differ(a, b) <= 2 for a, b in found)
    wanted = [(a, b) for a in signed for b in signed if a < b and differ(a, b) <= 2]
    assert wanted and components(signed, found) == components(signed, wanted)


def test_odd_documents(spark):
    # Made-up rows: nulls, texts without words, repeats, a very long text and clashing columns.
    long = "one two three four " * 30000
    rows = [(4, None, 1), (9, "", 1), (7, " \n", 1), (3, "a b", 1), (5, "A  B", 1), (6, long, 1), (8, long, 1), (8, long, 1), (None, "z", 1)]
    got = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string, fingerprint int")).collect()
    groups = sorted((r["doc_id"], r["component_id"]) for r in got if r["doc_id"] is not None)
    assert groups == [(3, 3), (4, 4), (5, 3), (6, 6), (7, 4), (8, 6), (8, 6), (9, 4)]
    assert len(got) == len(rows)
    empty = simhash.near_duplicates(spark.createDataFrame([], "doc_id bigint, text string"))
    assert empty.count() == 0
