"""Benchmark windows in documents against a plain search."""

import re

import pytest

from tessera.llm import decontaminate

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ITEM = "Alpha beta, gamma delta; epsilon zeta eta theta iota kappa lambda mu."
# Made-up texts around the item's words.
DOCS = [
    (1, ITEM), (2, "x " + ITEM.upper() + " y " + ITEM), (3, "alpha beta gamma delta epsilon zeta eta theta iota"), (4, None), (5, ""),
    (6, "so: Été déjà vu!"), (6, "other text"), (7, "beta gamma delta epsilon zeta eta theta iota kappa lambda"), (None, "été déjà vu"),
    (8, "w " * 30000 + ITEM), (8, "w " * 30000 + ITEM),
]
ITEMS = [(10, ITEM), (9, "été déjà vu"), (11, None), (12, "..."), (2, ITEM), (13, "Été déjà vu")]


def plain(text, items):
    lower = lambda t: WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    words, hit, ids = lower(text), set(), set()
    for item, passage in items:
        own = lower(passage)
        for k in range(max(1, len(own) - 9) if own else 0):
            window = own[k : k + 10]
            for at in range(len(words) - len(window) + 1):
                if words[at : at + len(window)] == window:
                    hit |= set(range(at + 1, at + 1 + len(window)))
                    ids.add(str(item))
    return len(words), sorted(hit), sorted(ids)


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
@pytest.mark.parametrize("items", [ITEMS, []])
def test_hits(spark, monkeypatch, broadcast_rows, items):
    monkeypatch.setattr(decontaminate, "BROADCAST_ROWS", broadcast_rows)
    docs = spark.createDataFrame([(*d, 1, "n") for d in DOCS], "doc_id bigint, text string, hits int, words string")
    got = decontaminate.benchmark_hits(docs, spark.createDataFrame(items, "item_id bigint, text string")).collect()
    found = [(r["id"], r["n_words"], r["hits"], r["items"]) for r in got]
    assert sorted(found, key=repr) == sorted(((d, *plain(t, items)) for d, t in DOCS), key=repr)


def test_many_windows_are_joined_by_hash(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "BROADCAST_ROWS", 0)
    docs = spark.createDataFrame(DOCS, "doc_id bigint, text string")
    plan = decontaminate.window_hits(docs, spark.createDataFrame(ITEMS, "item_id bigint, text string"))
    text = plan._jdf.queryExecution().optimizedPlan().toString()
    join = next(line for line in text.splitlines() if "Join Inner" in line and "check" in line)
    below = text.split(join)[1]
    assert "found" not in below.splitlines()[1] and "all#" not in below.splitlines()[1]


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_removal(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(decontaminate, "BROADCAST_ROWS", broadcast_rows)
    docs = spark.createDataFrame([(*d, 1, "n") for d in DOCS], "doc_id bigint, text string, hits int, id string")
    items = spark.createDataFrame(ITEMS, "item_id bigint, text string")
    clean = [(d, t) for d, t in DOCS if not plain(t, ITEMS)[1]]
    kept = decontaminate.without_contaminated(docs, items)
    assert kept.columns == docs.columns
    assert sorted(((r["doc_id"], r["text"]) for r in kept.collect()), key=repr) == sorted(clean, key=repr)
    cut = decontaminate.without_passages(docs, items)
    assert cut.columns == docs.columns
    texts = sorted(((r["doc_id"], r["text"]) for r in cut.collect()), key=repr)
    rest = {1: "", 2: "x y ", 6: "so: ", 7: "", None: "", 8: "w " * 30000}
    assert texts == sorted(((d, t if (d, t) in clean else rest[d]) for d, t in DOCS), key=repr)
