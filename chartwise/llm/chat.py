"""Conversations as training texts, built and read back with Spark expressions only.

A conversation is a list of segments.  Those marked `loss` are what the assistant says and
are learned from; the others hold marks and what everyone else says.  The joined segments
are the formatted text:

    [INST]question[/INST]<s>answer</s>[SYS]rules[/SYS][TURN]tool[BY]result[/TURN]

Neighbouring turns of one role share its marks and are parted by [AND].  A text that holds
a mark gets a backslash into it ([\\INST]); reading takes one backslash out again, so every
text comes back as it was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Opening and closing marks by role; other roles are named between [TURN] and [BY].
MARKS = {"user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>"), "system": ("[SYS]", "[/SYS]")}
OTHER, NAMED, CLOSE, NEXT = "[TURN]", "[BY]", "[/TURN]", "[AND]"
# A mark with any number of backslashes behind its bracket.
_ANY_MARK = r"([\[<])(\\*)((?:/?(?:INST|SYS|TURN)|BY|AND)\]|/?s>)"
_AFTER_CLOSE = r"(?<=\[/INST\]|\[/SYS\]|\[/TURN\]|</s>)"


def escape(text: Column) -> Column:
    """The text with one more backslash in every mark it holds."""
    return F.regexp_replace(text, _ANY_MARK, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """The text with one backslash less in every mark it holds."""
    return F.regexp_replace(text, _ANY_MARK.replace(r"(\\*)", r"\\(\\*)"), "$1$2$3")


def _opening(role: Column) -> Column:
    mark = F.concat(F.lit(OTHER), escape(role), F.lit(NAMED))
    for name, (start, _) in MARKS.items():
        mark = F.when(role == name, start).otherwise(mark)
    return mark


def _closing(role: Column) -> Column:
    mark = F.lit(CLOSE)
    for name, (_, end) in MARKS.items():
        mark = F.when(role == name, end).otherwise(mark)
    return mark


def _segment(text: Column, loss: Column) -> Column:
    return F.struct(text.alias("text"), loss.alias("loss"))


def format_conversations(turns: DataFrame, id_col: str = "conv_id", order_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> DataFrame:
    """One row per conversation: (id_col, segments), segments being (text, loss) in order.

    Turns are sorted by order_col, those without one first, and ties by role and text.  A
    null role or text counts as empty; repeated rows are turns of their own; rows without an
    identifier form one conversation.  Other columns are left out.  A conversation becomes
    one value, so its text must fit into one."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    said = turns.select(F.col(id_col), F.struct(F.col(order_col).alias("at"), role.alias("role"), text.alias("text")).alias("said"))
    sorted_turns = said.groupBy(id_col).agg(F.array_sort(F.collect_list("said")).alias("said"))
    # Where a new role starts to speak; a block is what it says until the next one does.
    starts = F.filter(F.sequence(F.lit(1), F.size("said")), lambda i: (i == 1) | (F.get("said", i - 1)["role"] != F.get("said", i - 2)["role"]))
    blocks = F.transform("starts", lambda start, i: F.slice("said", start, F.coalesce(F.get("starts", i + 1), F.size("said") + 1) - start))

    def written(block: Column) -> Column:
        role = F.get(block, F.lit(0))["role"]
        texts = F.transform(block, lambda turn, i: F.array(
            _segment(F.when(i == 0, _opening(role)).otherwise(NEXT), F.lit(False)),
            _segment(escape(turn["text"]), role == "assistant"),
        ))
        return F.concat(F.flatten(texts), F.array(_segment(_closing(role), F.lit(False))))

    return sorted_turns.withColumn("starts", starts).select(id_col, F.flatten(F.transform(blocks, written)).alias("segments"))


def joined_text(segments: Column) -> Column:
    """The formatted text of a conversation."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learned_text(segments: Column) -> Column:
    """What the assistant says, as it was before formatting, nothing between its turns."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) that a formatted text was made from."""

    def turns(block: Column) -> Column:
        role = unescape(F.substring_index(F.substr(block, F.lit(len(OTHER) + 1)), NAMED, 1))
        opened = F.length(F.substring_index(block, NAMED, 1)) + len(NAMED)
        for name, (start, _) in MARKS.items():
            role = F.when(block.startswith(start), name).otherwise(role)
            opened = F.when(block.startswith(start), len(start)).otherwise(opened)
        closed = F.length(_closing(role))
        body = F.substr(block, opened + 1, F.length(block) - opened - closed)
        return F.transform(F.split(body, r"\[AND\]", -1), lambda text: F.struct(role.alias("role"), unescape(text).alias("text")))

    blocks = F.filter(F.split(formatted, _AFTER_CLOSE, -1), lambda block: block != "")
    return F.flatten(F.transform(blocks, turns))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations and fingerprint what is read back from them, to prove that
    no turn was lost and that only the assistant's words are learned: (conv_id, n_turns,
    turns_sha256, loss_chars, loss_sha256, formatted_chars)."""
    texts = format_conversations(turns).select("conv_id", joined_text(F.col("segments")).alias("formatted"), learned_text(F.col("segments")).alias("learned"))
    back = texts.select("conv_id", "formatted", "learned", read_turns(F.col("formatted")).alias("turns"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
