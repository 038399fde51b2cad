"""Text scores against direct computation from the same counts."""

import math
from collections import Counter

import pytest

from tessera.llm import lm

SCHEMA = "doc_id bigint, text string, score string"
# Made-up texts: repeats, nulls, odd white space, a long one that is walked in pieces.
TRAINING = ["the cat sat on the mat", "The\tcat\n\nran", None, "", "été là", "the dog " * 400, "the cat sat on the mat"]
ASKED = [*TRAINING, "a new cat été zzz", "cat the " * 500 + "x"]


def plain(training, asked):
    tokens = Counter(w for t in training for w in [*lm.words_of((t or "").encode()), b""])
    n, v = sum(tokens.values()), len(tokens)
    counts = [Counter() for _ in range(lm.CONTEXT + 1)]
    padded = lambda t: lm.START + b" ".join(lm.words_of((t or "").encode())) + lm.END
    for t in training:
        b = padded(t)
        for i in range(lm.CONTEXT, len(b)):
            for size in range(lm.CONTEXT + 1):
                counts[size][b[i - size : i], b[i]] += 1
    following = [{} for _ in counts]
    for size, found in enumerate(counts):
        for (context, byte), k in found.items():
            following[size].setdefault(context, {})[byte] = k

    def chance(context, byte):
        seen = following[len(context)].get(context)
        shorter = chance(context[1:], byte) if context else 1 / 256
        if not seen:
            return shorter
        total = sum(seen.values())
        return max(seen.get(byte, 0) - lm.DISCOUNT, 0) / total + lm.DISCOUNT * len(seen) / total * shorter

    for t in asked:
        own, b = [*lm.words_of((t or "").encode()), b""], padded(t)
        base = sum(math.log10((tokens[w] + 1) / (n + v + 1)) for w in own)
        score = sum(math.log10(chance(b[i - lm.CONTEXT : i], b[i])) for i in range(lm.CONTEXT, len(b)))
        yield len(own), sum(tokens[w] > 0 for w in own), n, base, score


def test_counts_do_not_depend_on_buffers(spark):
    texts = spark.createDataFrame([(1, t, "x") for t in TRAINING], SCHEMA)
    small, large = (sorted(lm.counted(texts, "text", size).collect()) for size in (10, 1 << 22))
    assert small == large


@pytest.mark.parametrize("common, arcs", [(1, 0), (1, 20), (1 << 19, 1 << 21)])
def test_scores(spark, monkeypatch, common, arcs):
    monkeypatch.setattr(lm, "COMMON", common)
    monkeypatch.setattr(lm, "COMMON_ARCS", arcs)
    frame = lambda texts: spark.createDataFrame([(k // 2 or None, t, "x") for k, t in enumerate(texts)], SCHEMA)
    got = lm.score_texts(frame(ASKED), frame(TRAINING)).collect()
    columns = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
    got = sorted(tuple(r[c] for c in columns) for r in got)
    for found, wanted in zip(got, sorted(plain(TRAINING, ASKED)), strict=True):
        assert found == pytest.approx(wanted, rel=1e-5)


def test_rare_contexts_count_in_a_large_corpus(spark):
    training = ["the dog " * 60000, "a zebra quietly hums"]  # made up: one source outweighs the other
    frame = lambda texts: spark.createDataFrame([(1, t, "x") for t in texts], SCHEMA)
    got = lm.score_texts(frame(training[1:]), frame(training)).first()["score"]
    assert got == pytest.approx(next(plain(training, training[1:]))[-1], rel=1e-5)


def test_six_bytes_before_tell_what_follows(spark):
    frame = lambda *texts: spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], SCHEMA)
    scores = {r["doc_id"]: r["score"] for r in lm.score_texts(frame("1abcdey", "1abcdez"), frame("1abcdey", "2abcdez")).collect()}
    assert scores[0] > scores[1] + 0.1


def test_without_training(spark):
    none, some = (spark.createDataFrame(rows, SCHEMA) for rows in ([], [(1, "ab", "x")]))
    assert lm.score_texts(some, none).first()["score"] == pytest.approx(3 * math.log10(1 / 256), rel=1e-5)
    assert lm.score_texts(none, some).count() == 0
