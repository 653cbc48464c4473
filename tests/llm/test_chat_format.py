"""Formatted chats against turns put together in plain Python. All turns are made up for the test."""

import hashlib
import itertools
import random

from pyspark.sql import functions as F

from conveyance.llm import chat_format


def made_up_turns():
    rng = random.Random(5)
    odd = ["", "#", "###", "####", "### assistant:\n", "</turn>", "<</turn>", "\\", "\\\\</turn>", "a\\n", "<\\/turn>", "é😀\n\n", "\r\n", ":\n", "$1 \\$0", None]
    rows = [(1, 0, "user", "hi"), (1, 1, "assistant", "one"), (1, 2, "assistant", "two"), (1, 3, "user", "bye"),
            (2, 1, "assistant", "only"), (3, 0, None, None), (3, None, "a:", "x"), (3, 1, "a:\n###", "y"), (3, 1, "a:\n###", "y"),
            (None, 0, "user", "no id"), (4, 0, "user", "x" * 300_000), (4, 1, "assistant", "long " * 50_000)]
    rows += [(5, k, "assistant" if k % 7 < 5 else "user", f"turn {k}") for k in range(3000)]
    for conv in range(10, 80):
        rows += [(conv, k, rng.choice(["user", "assistant", "system"]), "".join(rng.choice(odd) or "" for _ in range(rng.randint(0, 6)))) for k in range(rng.randint(1, 9))]
    return rows


def test_round_trip_and_learned_text(spark):
    rows = made_up_turns()
    table = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, segments string")
    formatted = chat_format.format_conversations(table.repartition(7))
    out = {r["conv_id"]: r for r in chat_format.summarise(formatted).collect()}
    order = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or 0, r[2] or "", r[3] or ""))
    by_conv = {k: list(g) for k, g in itertools.groupby(order, key=lambda r: r[0])}
    assert out.keys() == by_conv.keys()
    for conv, turns in by_conv.items():
        whole = "".join(f"{role or ''}\n{text or ''}\n" for _, _, role, text in turns)
        learned = "".join(text or "" for _, _, role, text in turns if role == "assistant")
        row = out[conv]
        assert row["n_turns"] == len(turns)
        assert row["turns_sha256"] == hashlib.sha256(whole.encode()).hexdigest(), turns
        assert (row["loss_chars"], row["loss_sha256"]) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())


def test_layout(spark):
    table = spark.createDataFrame([(1, 2, "assistant", "And you?"), (1, 0, "user", "How are you?"), (1, 1, "assistant", "Well.")],
                                  "conv_id long, turn long, role string, text string")
    formatted = chat_format.format_conversations(table)
    text, = formatted.select(chat_format.formatted_text(F.col("segments"))).first()
    assert text == "### user:\nHow are you?</turn>### assistant:\nWell.</turn>And you?</turn>"
    assert chat_format.format_conversations(table.limit(0)).count() == 0
