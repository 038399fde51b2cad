"""Chat transcripts as training text: one formatted string per conversation.

A message is ``<|im_start|>role``, a line end, the text and ``<|im_end|>`` with a line end.
Adjacent turns of one role become one message whose texts are kept apart by ``<|im_next|>``, so
the turns can be read back. Control strings inside texts are escaped: every ``<|`` gets a
backslash after its ``<``, and one that has backslashes already gets one more. Roles are
percent-encoded, which leaves plain names as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END, NEXT = "<|im_start|>", "<|im_end|>\n", "<|im_next|>"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_conversations(
    turns: DataFrame,
    conversation: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    trained_role: str = "assistant",
) -> DataFrame:
    """``(conversation, formatted, segments)``, one row per conversation.

    ``segments`` cuts ``formatted`` into pieces ``(text, loss)``; ``loss`` marks those a model is
    trained on, which are exactly the texts of ``trained_role``. Turns are put in the order of
    ``turn``, then role, then text, nulls first. Null roles and texts are empty; repeated rows are
    turns of their own; rows with a null conversation form one conversation. Other columns are
    ignored. An empty table gives an empty result.

    A conversation becomes one string, so one task must hold it whole; its turns are merged in a
    single pass over the sorted array.
    """
    rows = turns.select(
        F.col(conversation).alias("conversation"),
        F.struct(
            F.col(turn).alias("turn"),
            F.coalesce(F.col(role).cast("string"), F.lit("")).alias("role"),
            F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"),
        ).alias("said"),
    )
    sorted_turns = rows.groupBy("conversation").agg(F.sort_array(F.collect_list("said")).alias("said"))
    role_at = lambda i: F.get("said", i)["role"]
    # Positions at which the role changes, and the end: message k lies between two of them.
    with_starts = sorted_turns.withColumn(
        "starts",
        F.concat(
            F.filter(F.sequence(F.lit(0), F.size("said") - 1), lambda i: (i == 0) | (role_at(i) != role_at(i - 1))),
            F.array(F.size("said")),
        ),
    )

    def piece(text_: Column, loss: Column) -> Column:
        return F.struct(text_.alias("text"), loss.alias("loss"))

    def message(start: Column, k: Column) -> Column:
        own = F.slice("said", start + 1, F.get("starts", k + 1) - start)
        name = role_at(start)
        texts = F.transform(
            own,
            lambda t, i: F.array(
                piece(F.when(i == 0, "").otherwise(NEXT), F.lit(False)), piece(escaped(t["text"]), name == trained_role)
            ),
        )
        head = piece(F.concat(F.lit(START), F.url_encode(name), F.lit("\n")), F.lit(False))
        return F.concat(F.array(head), F.flatten(texts), F.array(piece(F.lit(END), F.lit(False))))

    messages = F.transform(F.slice("starts", 1, F.size("starts") - 1), message)
    segments = F.filter(F.flatten(messages), lambda s: s["text"] != "")
    return with_starts.select("conversation", segments.alias("segments")).select(
        F.col("conversation").alias(conversation),
        F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"),
        "segments",
    )


def read_back(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of ``(role, text)``."""
    messages = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda m: m != "")

    def turns(message: Column) -> Column:
        head = F.substring_index(message, "\n", 1)
        body = F.substring(message, F.length(head) + 2, F.length(message))
        name = F.url_decode(F.substring(head, F.lit(len(START) + 1), F.length(head)))
        return F.transform(
            F.split(body, r"<\|im_next\|>"), lambda t: F.struct(name.alias("role"), unescaped(t).alias("text"))
        )

    return F.flatten(F.transform(messages, turns))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Digests of each formatted conversation, taken from what reading it back gives.

    ``turns_sha256`` covers role and text of every turn, each followed by a line end, and
    ``loss_sha256`` the unescaped text that a model is trained on, with nothing between texts.
    """
    done = format_conversations(turns)
    trained = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescaped(s["text"]))
    read = done.select("conv_id", "formatted", read_back(F.col("formatted")).alias("turns"), F.array_join(trained, "").alias("loss"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss").cast("bigint").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
