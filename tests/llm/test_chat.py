"""Chat turns in these tests are made up; several imitate template marks."""

import hashlib

from pyspark.sql import functions as F

from wellcast.llm.chat import END, TEXT, TURN, chat_digests, escape, format_chats, read_loss, read_turns, unescape

SCHEMA = "conv_id long, turn int, role string, text string"
TRICKY = ["</s>[INST] ok [/INST]", f"{TURN}a{TEXT}b{END}", "<|end|", "\\", "a\\\\<|end|>\\", "<\\|end|>", "<<|end|>>", "é😀\n", "", None]


def test_escaping_is_reversible_and_hides_marks(spark):
    rows = spark.createDataFrame([(x,) for x in TRICKY if x is not None], "x string")
    for r in rows.select("x", escape(F.col("x")).alias("e"), unescape(escape(F.col("x"))).alias("back")).collect():
        assert r.back == r.x
        assert not any(mark in r.e for mark in (TURN, TEXT, END, "[INST]", "</s>"))


def test_every_reply_gets_its_context_and_is_alone_trainable(spark):
    talk = [(1, k, "assistant" if k % 2 else "user", x) for k, x in enumerate(TRICKY)]
    made = format_chats(spark.createDataFrame(talk, SCHEMA))
    read = made.select("turns", read_turns(F.col("example")).alias("t"),
                       read_loss(F.col("example"), F.col("loss_start"), F.col("loss_length")).alias("loss")).collect()
    assert sorted(r.turns for r in read) == [2, 4, 6, 8, 10]
    for r in read:
        assert [tuple(x) for x in r.t] == [(role, x or "") for _, _, role, x in talk[: r.turns]]
        assert r.loss == (talk[r.turns - 1][3] or "")


def test_digests(spark):
    talk = [(1, 1, "assistant", "yes"), (1, 0, "user", "é?"), (1, 3, "assistant", None), (1, 2, None, "x"),
            (2, 0, "user", "alone"), (3, None, "assistant", "b"), (3, None, "assistant", "a")]
    found = {r.conv_id: r for r in chat_digests(spark.createDataFrame(talk, SCHEMA)).collect()}
    digest = lambda x: hashlib.sha256(x.encode()).hexdigest()
    assert (found[1].n_turns, found[1].loss_chars, found[1].loss_sha256) == (4, 3, digest("yes"))
    assert found[1].turns_sha256 == digest("user\né?\nassistant\nyes\n\nx\nassistant\n\n")
    assert (found[2].n_turns, found[2].loss_chars, found[2].turns_sha256) == (1, 0, digest("user\nalone\n"))
    assert found[3].loss_sha256 == digest("ab")


def test_empty_table(spark):
    assert format_chats(spark.createDataFrame([], SCHEMA)).count() == 0
