"""Conversations as training text, with Spark expressions only.

The turns of a conversation are collected as structs and sorted, neighbouring
turns of one role become one block, and the blocks are joined:

    <|im_start|>user\\nfirst text<|im_sep|>second text<|im_end|>\\n

Inside roles and texts, ``\\`` is written ``\\0``, ``<|`` is written ``\\1`` and, in
roles, a line feed is written ``\\2``. So no text can imitate a mark, and
``read_turns`` gives back every turn exactly.

The text comes in ``segments``, each flagged whether a model is to learn it.
Joined, they are the whole text; only the texts of assistants are flagged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pinlake.llm.columns import named

START, BETWEEN, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>\n"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    text = F.replace(text, F.lit("\\"), F.lit("\\0"))
    return F.replace(text, F.lit("<|"), F.lit("\\1"))


def unescape(text: Column) -> Column:
    text = F.replace(text, F.lit("\\1"), F.lit("<|"))
    return F.replace(text, F.lit("\\0"), F.lit("\\"))


def format_conversations(
    turns: DataFrame, conversation: str = "conv_id", order: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """One row per conversation: its number, ``segments`` and ``formatted``.

    A null role or text counts as empty. Turns with equal order are sorted by
    role and text, repeated rows stay; a null order comes first. Other columns
    are dropped.
    """
    turn = F.struct(
        named(turns, order).alias("at"),
        F.coalesce(named(turns, role).cast("string"), F.lit("")).alias("role"),
        F.coalesce(named(turns, text).cast("string"), F.lit("")).alias("text"),
    )
    collected = turns.groupBy(named(turns, conversation).alias(conversation)).agg(
        F.sort_array(F.collect_list(turn)).alias("turns"))
    opening = F.filter(
        F.transform("turns", lambda t, i: F.when((i == 0) | (t.role != F.get("turns", i - 1).role), i)),
        lambda i: i.isNotNull())
    with_openings = collected.withColumn("opening", opening)
    blocks = with_openings.select(conversation, F.transform("opening", lambda i, k: F.struct(
        F.get("turns", i).role.alias("role"),
        F.slice("turns", i + 1, F.coalesce(F.get("opening", k + 1), F.size("turns")) - i).text.alias("texts"),
    )).alias("blocks"))

    def segment(text: Column, learn: Column) -> Column:
        return F.struct(text.alias("text"), learn.alias("learn"))

    def parts(block: Column) -> Column:
        head = F.concat(F.lit(START), F.replace(escape(block.role), F.lit("\n"), F.lit("\\2")), F.lit("\n"))
        texts = F.flatten(F.transform(block.texts, lambda t, i: F.array(
            segment(F.when(i == 0, head).otherwise(F.lit(BETWEEN)), F.lit(False)),
            segment(escape(t), block.role == LEARNED_ROLE))))
        return F.concat(texts, F.array(segment(F.lit(END), F.lit(False))))

    cut = blocks.select(conversation, F.flatten(F.transform("blocks", parts)).alias("segments"))
    return cut.withColumn("formatted", F.array_join("segments.text", ""))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation, in order."""
    blocks = F.split(formatted, r"<\|im_end\|>\n", -1)

    def turns(block: Column) -> Column:
        head = F.substring_index(block, "\n", 1)
        role = F.replace(F.substr(head, F.lit(len(START) + 1)), F.lit("\\2"), F.lit("\n"))
        texts = F.split(F.substr(block, F.length(head) + 2), r"<\|im_sep\|>", -1)
        return F.transform(texts, lambda t: F.struct(unescape(role).alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(F.slice(blocks, 1, F.size(blocks) - 1), turns))


def learned_text(segments: Column) -> Column:
    """All text that a model is to learn, as it was before formatting."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s.learn), lambda s: unescape(s.text)), "")


def conversation_report(turns: DataFrame) -> DataFrame:
    """Format every conversation, read it back, and give counts and digests of what was read."""
    back = format_conversations(turns).select(
        "conv_id", read_turns(F.col("formatted")).alias("turns"),
        learned_text(F.col("segments")).alias("learned"), F.length("formatted").cast("long").alias("formatted_chars"))
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(whole, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars")
