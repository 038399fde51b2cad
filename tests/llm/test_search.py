"""Ranked documents against scoring every document for every query."""

import math
import random
import re
from collections import Counter

import pytest

from tessera.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(docs, items, best):
    counts = [(d, Counter(terms_of(t))) for d, t in docs]
    n_docs, n_terms = sum(1 for _, c in counts if c), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in items:
        scored = []
        for d, c in counts:
            m = 100 - 75 + 75 * c.total() * n_docs // n_terms if c else 0
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                for t in terms_of(text) if c[t]
            )
            if score > 0:
                scored.append((-score, d is None, d))
        out += [(item, k + 1, d, -s) for k, (s, _, d) in enumerate(sorted(scored)[:best])]
    return sorted(out, key=repr)


def test_terms_of_long_texts(monkeypatch):
    monkeypatch.setattr(search, "PIECE", 7)
    for text in ("", "a", "Été 12x, ÉTÉ_b\x00 " * 9, "x" * 50, " " * 30 + "ab cd" * 10):
        assert search.term_counts(text.encode()) == Counter(t.encode() for t in terms_of(text))


@pytest.mark.parametrize("tree,block", [(8192, 500), (64, 3)])
def test_ranks(spark, monkeypatch, tree, block):
    monkeypatch.setattr(search, "TREE_DOCUMENTS", tree)
    monkeypatch.setattr(search, "QUERY_BLOCK", block)
    # Made-up texts of frequent and rare words, with copies, odd rows and one long text.
    rng = random.Random(4)
    words = [f"w{k}" for k in range(300)]
    text = lambda n: " ".join(words[min(299, int(rng.paretovariate(0.5)) - 1)] for _ in range(n))
    docs = [(k, text(rng.randrange(1, 60))) for k in range(900)] + [(2000 - k, "w1 w2 w250 copy") for k in range(300)]
    docs += [(None, "w250 copy"), (None, "w250 copy"), (5, "w250 copy"), (6, None), (7, ""), (8, "?!"), (9, text(30_000))]
    items = [(k, text(12)) for k in range(6)] + [(3, "COPY w250 w250"), (None, "Copy"), (8, None), (9, "unknown"), (10, "")]
    df = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id bigint, text string, score int, query string").repartition(3)
    asked = spark.createDataFrame([(*i, 1) for i in items], "item_id int, text string, rank int")
    got = search.best_documents(df, asked)
    assert sorted(map(tuple, got.collect()), key=repr) == plain(docs, items, 10)


def test_no_rows(spark):
    docs, items = spark.createDataFrame([(1, "a")], "doc_id bigint, text string"), spark.createDataFrame([("i", "a")], "item_id string, text string")
    assert search.best_documents(docs.where("false"), items).count() == 0
    assert search.best_documents(docs, items.where("false")).count() == 0
    assert [tuple(r) for r in search.best_documents(docs, items).collect()] == plain([(1, "a")], [("i", "a")], 10)
