"""Quality and language classifiers: held-out accuracy on generated text, and odd rows."""

import random

from tessera.llm import language, quality

# Made-up texts in three invented languages; bad ones have marks after their words or repeat them.
SYLLABLES = {"aa": "ka lo mi tu ra", "bb": "sch ung ver lich ein", "cc": "eau ois ent que ré"}


def texts(rng, n):
    for k in range(n):
        lang = rng.choice(sorted(SYLLABLES))
        words = ["".join(rng.choices(SYLLABLES[lang].split(), k=rng.randint(1, 4))) for _ in range(rng.randint(5, 80))]
        good = rng.random() < 0.7
        if not good:
            words = [w + "###" for w in words] if rng.random() < 0.5 else [w for w in words[:5] for _ in range(20)]
        yield k, " ".join(words), lang, int(good)


def test_held_out_accuracy(spark):
    rows = list(texts(random.Random(2), 600))
    train = spark.createDataFrame(rows[:400], "doc_id bigint, text string, lang string, quality int")
    unseen = spark.createDataFrame(rows[400:], "doc_id bigint, text string, lang string, quality int")
    model = quality.learn_quality(train.drop("quality"), train.select("doc_id", "quality"))
    scored = quality.score_quality(unseen, model).collect()
    assert sum((r["score"] >= quality.GOOD_FROM) == (r["quality"] == 1) for r in scored) >= 195
    found = language.predict_language(unseen, language.learn_languages(train)).collect()
    assert sum(r["lang_pred"] == r["lang"] for r in found) >= 198
    assert sum(r["accepted"] for r in found) >= 190


def test_odd_rows(spark):
    # Made-up rows: nulls, no letters, a very long text, a repeated id and columns named like results.
    rows = [(1, None, "aa", 1, 0.5), (2, "", None, 1, 0.5), (2, "12 .", "aa", None, None), (None, "kalo " * 50000, "aa", 0, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, quality int, score double")
    model = quality.learn_quality(docs.drop("quality"), docs.select("doc_id", "quality"))
    scored = quality.score_quality(docs, model).collect()
    assert len(scored) == 4 and all(0 <= r["score"] <= 1 for r in scored)
    found = language.predict_language(docs, language.learn_languages(docs)).collect()
    assert sorted(r["lang_pred"] for r in found) == ["aa", "und", "und", "und"]
    nobody = language.predict_language(docs, language.learn_languages(docs.where("false"))).collect()
    assert {r["lang_pred"] for r in nobody} == {"und"}
    empty = quality.score_quality(docs.where("false"), quality.learn_quality(docs.where("false"), docs.where("false")))
    assert empty.count() == 0


def test_examples_are_bounded(spark, monkeypatch):
    # Made-up rows: one id and text very often, many null ids, and texts with very many n-grams.
    rng = random.Random(4)
    long = " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=9)) for _ in range(20000))
    rows = [(1, "kalo mi tu", "aa", 1)] * 3000 + [(None, f"schung {k}", "bb", 0) for k in range(3000)] + [(5, long, "aa", 0), (1, long, "aa", 1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, quality int").repartition(4)
    seen = {}
    for module in (language, quality):
        monkeypatch.setattr(module, "EXAMPLES", 50)
        monkeypatch.setattr(module, "fit", lambda examples, labels, *rest: seen.setdefault(len(seen), examples))
    language.learn_languages(docs)
    quality.learn_quality(docs.drop("quality"), docs.select("doc_id", "quality"))
    assert 20 <= len(seen[0]) <= 100 and max(len(buckets) for buckets, _ in seen[0]) <= language.SUBWORDS
    assert len(seen[1]) == 2 and max(map(len, seen[1])) <= quality.NGRAMS


def test_columns_of_any_name_stay(spark):
    docs = spark.createDataFrame([(1, "kalo", "x", "y", "z")], "doc_id int, text string, _found string, lang_ string, `a.b` string")
    found = language.predict_language(docs, None)
    assert found.columns == [*docs.columns, "lang_pred", "score", "accepted"]
    assert found.first()["_found"] == "x"
