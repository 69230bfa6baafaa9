"""Formatted conversations read back as the turns they were made from."""

from __future__ import annotations

import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chartwise.llm import chat

COLUMNS = "conv_id long, turn long, role string, text string"


def _digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _expected(rows):
    """Turns by conversation, sorted as the operator says."""
    found = {}
    for conv, turn, role, text in rows:
        found.setdefault(conv, []).append(((turn is not None, turn or 0), role or "", text or ""))
    return {conv: [(role, text) for _, role, text in sorted(turns)] for conv, turns in found.items()}


def _check(spark, rows):
    turns = spark.createDataFrame(rows, COLUMNS).repartition(3)
    expected = _expected(rows)
    found = {r["conv_id"]: r for r in chat.conversation_digests(turns).collect()}
    assert found.keys() == expected.keys()
    for conv, said in expected.items():
        row, learned = found[conv], "".join(text for role, text in said if role == "assistant")
        assert row["n_turns"] == len(said)
        assert row["turns_sha256"] == _digest("".join(f"{role}\n{text}\n" for role, text in said))
        assert (row["loss_chars"], row["loss_sha256"]) == (len(learned), _digest(learned))


def test_the_format(spark):
    # Made-up turns.
    rows = [(1, 2, "assistant", "yes"), (1, 0, "system", "be kind"), (1, 1, "user", "really?"), (1, 3, "assistant", "<s>"), (1, 4, "tool", "7")]
    segments = chat.format_conversations(spark.createDataFrame(rows, COLUMNS)).withColumn("formatted", chat.joined_text(F.col("segments"))).first()
    assert segments["formatted"] == "[SYS]be kind[/SYS][INST]really?[/INST]<s>yes[AND]<\\s></s>[TURN]tool[BY]7[/TURN]"
    assert [s["text"] for s in segments["segments"] if s["loss"]] == ["yes", "<\\s>"]


def test_odd_rows(spark):
    # Made-up turns: marks inside texts and roles, nulls, ties, repeated rows, one long text.
    rows = [
        (1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", "[\\INST][\\\\/INST]<\\"), (1, 1, "assistant", "[AND]"),
        (1, 2, "assistant", ""), (1, 3, "to[BY]ol", "[TURN]x[BY]"), (1, 4, "to[BY]ol", "[/TURN]\n"),
        (2, None, None, None), (2, 0, "user", None), (2, 0, "user", None), (None, 5, "assistant", "a"), (None, 1, "", "\\"),
        (3, 0, "assistant", "é🙂 <s>" * 50_000), (4, 0, "user", "["), (4, 1, "user", "INST]"), (4, 2, "assistant", "<"),
    ]
    _check(spark, rows)


def test_long_conversations_other_columns_and_empty_tables(spark):
    _check(spark, [(1, i, "user" if i % 3 else "assistant", f"turn {i}") for i in range(5000)])
    turns = spark.createDataFrame([(1, 0, "user", "a", "x")], COLUMNS + ", segments string")
    assert chat.conversation_digests(turns).first()["n_turns"] == 1
    assert chat.conversation_digests(turns.limit(0)).count() == 0


PARTS = st.sampled_from(["[", "<", "\\", "/", "INST]", "[INST]", "[/INST]", "<s>", "</s>", "s>", "[AND]", "[BY]", "[TURN]", "[/TURN]", "a", "\n", "$1"])


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 9), st.sampled_from(["user", "assistant", "system", "tool", "[BY]"]), st.lists(PARTS, max_size=8).map("".join)), min_size=60, max_size=120))
def test_any_text_comes_back(spark, said):
    _check(spark, [(conv, i, role, text) for i, (conv, role, text) in enumerate(said)])
