"""Groups of spellings against comparing all pairs of words."""

import random

import pytest

from tessera.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def plain(counts):
    out = {}
    for word, n in counts.items():
        near = [(-m, w.encode(), w) for w, m in counts.items() if one_edit(word, w)]
        best = min(near, default=None)
        form = best[2] if best and -best[0] >= 5 * n else None
        out[word] = (form, n, len(near), counts[form] if form else None)
    result = {}
    for word, row in out.items():
        root = word
        while out[root][0]:
            root = out[root][0]
        result[word] = (row[0], root, *row[1:])
    return result


def vocabulary():
    rng = random.Random(8)
    words = {"".join(rng.choice("abé") for _ in range(rng.randrange(6, 10))) for _ in range(500)}
    words |= {"prefix" + a + b for a in "abcdefghij" for b in "klmnop"} | {"x" * 3000, "x" * 3001, "y" + "x" * 2999, "😀aaaaa", "ﬁaaaaa"}
    return {w: 5 ** rng.randrange(1, 6) + rng.randrange(2) for w in words}


@pytest.mark.parametrize("bucket_rows,tile", [(4096, 256), (16, 5)])
def test_groups(spark, monkeypatch, bucket_rows, tile):
    monkeypatch.setattr(spelling, "BUCKET_ROWS", bucket_rows)
    monkeypatch.setattr(spelling, "TILE", tile)
    counts = vocabulary()
    got = spelling.spelling_groups(spark.createDataFrame(list(counts.items()), "word string, n bigint")).collect()
    assert len(got) == len(counts)
    assert {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in got} == plain(counts)


def test_counts_words_of_texts(spark):
    # Made-up texts with capitals, marks beside words, and short and rare words.
    texts = ["Größer größer, GRößER! x" * 2, "naïveté×naïveté größer_größer", None, "", "short words " * 9, "GRÖSSER", "日本größer"]
    docs = spark.createDataFrame([(t, 1, "x") for t in texts], "text string, n int, word string")
    got = {r["word"]: r["n"] for r in spelling.word_counts(docs).collect()}
    assert got == {"größer": 8}


def test_no_documents(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).count() == 0
