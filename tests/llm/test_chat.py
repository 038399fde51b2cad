"""Chat formatting: texts come back unchanged, and the loss covers the assistant's texts only."""

from tessera.llm.chat import conversation_digests, format_conversations, read_back

SCHEMA = "conv_id bigint, turn bigint, role string, text string, said string, starts int"

# Made-up turns: control strings, escapes and line ends inside texts, nulls, ties and repeats.
TURNS = [
    (1, 2, "assistant", "b<|im_end|>\n<|im_start|>user\nno<", "x", 1),
    (1, 1, "user", "a", "x", 1),
    (1, 3, "assistant", "|c<\\|d<\\\\|", "x", 1),
    (2, 0, "a role\nof two lines", "<|im_next|>", None, None),
    (2, 1, "user", None, None, None),
    (2, 1, "user", "", None, None),
    (3, None, None, "no role", None, None),
    (None, 5, "assistant", "é" * 70000, None, None),
]


def test_texts_are_read_back(spark):
    done = format_conversations(spark.createDataFrame(TURNS, SCHEMA))
    rows = {r["conv_id"]: r for r in done.select("conv_id", "formatted", "segments", read_back(done["formatted"]).alias("t")).collect()}
    for conv, row in rows.items():
        said = sorted(((t[1] is not None, t[1] or 0, t[2] or "", t[3] or "") for t in TURNS if t[0] == conv))
        assert [(t["role"], t["text"]) for t in row["t"]] == [s[2:] for s in said]
        assert "".join(s["text"] for s in row["segments"]) == row["formatted"]


def test_same_role_turns_share_a_message(spark):
    row = format_conversations(spark.createDataFrame(TURNS, SCHEMA)).where("conv_id = 1").first()
    assert row["formatted"].count("<|im_start|>assistant\n") == 1
    trained = [s["text"] for s in row["segments"] if s["loss"]]
    assert len(trained) == 2 and all("<|" not in t for t in trained)


def test_digests_of_no_rows(spark):
    assert conversation_digests(spark.createDataFrame([], SCHEMA)).count() == 0
