"""Chunked encoding against encoding each text as one piece."""

import os
import random

import pytest
from tokenizers import Tokenizer

from tessera.llm import bpe

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SCHEMA = "doc_id bigint, text string, ids int, row string"


def odd_texts() -> list:
    rng = random.Random(3)
    words = ["the", "été", "don't", "  ", "\n\n", " ", "　", "<|endoftext|>", "123", "漢字", "|", "x" * 50, "🙂", "\t", "'s", "a\r\n"]
    passage = " ".join(rng.choice(words) for _ in range(3000))
    texts = ["".join(rng.choice(words) + rng.choice((" ", "")) for _ in range(n)) for n in (1, 5, 300, 4000)]
    texts += [a + passage + b for a, b in (("", ""), ("start", " end"), ("x ", "y"))]
    return [None, "", " ", "漢" * 5000, " " * 5000, passage * 5, passage, *texts]


def test_ids_and_text_are_those_of_whole_texts(spark):
    texts = odd_texts()
    rows = [(k // 2, t, 1, "x") for k, t in enumerate(texts)] + [(None, "no id", 1, "x")]
    vocabulary = bpe.tokenizer_text(spark, PATH)
    tokens = bpe.encode(spark.createDataFrame(rows, SCHEMA), vocabulary, chunk_bits=6, decoded=True)
    assert {r["text"] == r["again"] for r in bpe.decode(tokens, vocabulary, text_column="again").collect()} == {True}
    got = tokens.collect()
    whole = Tokenizer.from_file(PATH)
    wanted = [(r[0], whole.encode(r[1] or "", add_special_tokens=False).ids, r[1] or "") for r in rows]
    assert sorted(((r["doc_id"], r["ids"], r["text"]) for r in got), key=repr) == sorted(wanted, key=repr)


@pytest.mark.parametrize("text", [" " * 2_000_000, "a" + "\n" * 2_000_000 + "b", "x" + " " * 300_000 + "y" + "\t " * 90_000 + "<|endoftext|>"], ids=["spaces", "line ends", "mixed"])
def test_very_long_white_space(text):
    with open(PATH, encoding="utf-8") as file:
        assert bpe.token_ids(file.read(), text) == Tokenizer.from_file(PATH).encode(text, add_special_tokens=False).ids


def test_shared_passage_is_cut_alike():
    passage = " ".join(random.Random(1).choices(["one", "three", "of", "seven"], k=5000)).encode()
    alone = {passage[s:e] for s, e in bpe.shared_spans(passage)}
    other = b"Something else first. " + passage
    assert len(alone & {other[s:e] for s, e in bpe.shared_spans(other)}) >= len(alone) - 2 > 5


def test_no_documents(spark):
    assert bpe.encode(spark.createDataFrame([], SCHEMA), bpe.tokenizer_text(spark, PATH)).count() == 0


@pytest.mark.parametrize("ids", [None, []])
def test_decode_without_ids(spark, ids):
    df = spark.createDataFrame([(ids,)], "ids array<int>")
    assert bpe.decode(df, bpe.tokenizer_text(spark, PATH)).first()["text"] == (None if ids is None else "")
