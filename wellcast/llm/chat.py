"""Chat conversations as training examples, one per assistant turn.

Each example holds the conversation up to and including one assistant turn;
only that reply is trainable.  Control strings inside turns are escaped, so the
marks of the template always delimit turns, and the text can be read back.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: Strings that tokenizers or templates treat as marks; the template's own come first.
CONTROL = (
    TURN, TEXT, END, "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>",
    "<|im_start|>", "<|im_end|>", "<|endoftext|>", "<|eot_id|>",
)


def escape(text: Column) -> Column:
    """Double every backslash and put one after the first character of each control string."""
    marks = "|".join(re.escape(c) for c in CONTROL)
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), f"(?=(?:{marks}))(.)", r"$1\\")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"\\(\\?)", "$1")


def format_chats(
    turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
    trained: str = "assistant",
) -> DataFrame:
    """Expand conversations (one row per turn) into training examples.

    Returns ``conv_id``, ``turns`` (how many the example holds), ``example`` (the
    text), ``loss_start`` and ``loss_length`` (the trainable characters: the last
    turn's escaped text).  Turns after the last reply, or a conversation without
    one, form an example with nothing to train on, so no turn is lost.  Turns
    are ordered by number, equal ones by role and text, null numbers first;
    null roles and texts count as empty.  An empty table gives no examples.
    """
    spoken = turns.select(
        F.col(conversation).alias("conv_id"), F.col(turn).alias("turn"),
        F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"),
    ).select("conv_id", "turn", "role", "text", escape(F.col("role")).alias("name"), escape(F.col("text")).alias("body"))
    marked = F.concat(F.lit(TURN), "name", F.lit(TEXT), "body", F.lit(END))
    whole = (
        spoken.select("conv_id", F.struct("turn", "role", "text", marked.alias("marked"), F.length("body").alias("length")).alias("turn"))
        .groupBy("conv_id")
        .agg(F.array_sort(F.collect_list("turn")).alias("spoken"))
        .select(
            "conv_id",
            F.transform("spoken", lambda t: t["marked"]).alias("marked"),
            F.transform("spoken", lambda t: F.when(t["role"] == trained, t["length"])).alias("lengths"),
        )
    )
    count = F.size("marked")
    ends = F.filter(F.sequence(F.lit(1), count), lambda i: F.element_at("lengths", i).isNotNull() | (i == count))
    examples = whole.select("conv_id", "marked", "lengths", F.explode(ends).alias("turns")).select(
        "conv_id", "turns", F.array_join(F.slice("marked", 1, F.col("turns")), "").alias("example"),
        F.coalesce(F.element_at("lengths", F.col("turns")), F.lit(0)).alias("loss_length"),
    )
    return examples.select(
        "conv_id", "turns", "example",
        (F.length("example") - len(END) - F.col("loss_length")).alias("loss_start"), "loss_length",
    )


def read_turns(example: Column) -> Column:
    """The turns of an example as an array of (role, text)."""
    parts = F.filter(F.split(example, re.escape(END)), lambda x: x != "")
    return F.transform(
        parts,
        lambda x: F.struct(
            unescape(F.regexp_replace(F.substring_index(x, TEXT, 1), "^" + re.escape(TURN), "")).alias("role"),
            unescape(F.substring_index(x, TEXT, -1)).alias("text"),
        ),
    )


def read_loss(example: Column, start: Column, length: Column) -> Column:
    """The trainable text of an example."""
    return unescape(F.substring(example, start + 1, length))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Per conversation, what its formatted examples hold, read back from them."""
    examples = format_chats(turns)
    read = examples.select(
        "conv_id", "turns", "example", F.length("example").alias("chars"),
        read_loss(F.col("example"), F.col("loss_start"), F.col("loss_length")).alias("loss"),
    )
    whole = read.groupBy("conv_id").agg(
        F.max(F.struct("turns", "example")).alias("longest"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("turns", "loss"))), lambda x: x["loss"]), "").alias("loss"),
        F.sum("chars").cast("long").alias("formatted_chars"),
    ).withColumn("spoken", read_turns(F.col("longest.example")))
    lines = F.transform("spoken", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return whole.select(
        "conv_id", F.size("spoken").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars",
    )
