"""Render dialogues for training from every participant's point of view.

For each speaker of a conversation the dialogue is written once with that speaker as the assistant
and everyone else as a named user.  The ranges of text that the assistant speaks are the ones to learn.
Instructions to the assistant (the role SYSTEM) are turns that nobody learns to write.

Texts can't forge a turn: ``<|`` in a text is written ``<||``, and in a name ``%``, ``|`` and line ends are
written as ``%`` with their hexadecimal code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.tables import read_table

# Turns in one rendered part; longer dialogues continue in further parts.
PART_TURNS = 1024
# The name of a speaker whose role isn't known.
UNKNOWN = "unknown"
# The role of instructions, which isn't a participant.
SYSTEM = "system"


def _name(speaker: Column) -> Column:
    for sign, code in (("%", "%25"), ("|", "%7C"), ("\n", "%0A"), ("\r", "%0D")):
        speaker = F.replace(speaker, F.lit(sign), F.lit(code))
    return speaker


def _message(turn: Column) -> Column:
    """The start of a turn as its speaker's mark, its text and its end mark."""
    own = turn.speaker == F.col("perspective")
    user = F.concat(F.lit("<|user name="), _name(turn.speaker), F.lit("|>\n"))
    head = F.when(own, F.lit("<|assistant|>\n")).when(turn.speaker == SYSTEM, F.lit("<|system|>\n")).otherwise(user)
    text = F.replace(turn.text, F.lit("<|"), F.lit("<||"))
    return F.struct(own.alias("own"), head.alias("head"), F.concat(text, F.lit("<|end|>\n")).alias("body"))


def _learned(messages: str) -> Column:
    """Character ranges (begin, end) of the assistant's texts and end marks in the joined messages."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<begin:int,end:int>>").alias("ranges"))

    def add(state: Column, message: Column) -> Column:
        begin = state["at"] + F.length(message["head"])
        end = begin + F.length(message["body"])
        here = F.array(F.struct(begin.alias("begin"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(message["own"], F.concat(state["ranges"], here)).otherwise(state["ranges"]).alias("ranges"))

    return F.aggregate(messages, start, add, lambda state: state["ranges"])


def rotate_perspectives(conversations: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """One row for each conversation, participant and part of up to ``part_turns`` turns.

    ``conversations`` has conv_id, turn, role (the speaker) and text.  Columns: conv_id, perspective,
    part, n_turns, text and learned, an array of (begin, end) character ranges.  Parts are cut by
    turn number.  A null role is the speaker UNKNOWN, a null text is empty, rows without a turn come
    first, and rows without a conv_id form one conversation.  Rows that are equal in all four columns
    count once; different rows of one turn are ordered by speaker and text.  Other columns are ignored.
    A conversation in which only SYSTEM speaks has no participant and no row.
    """
    turns = conversations.select(
        "conv_id", "turn", F.coalesce("role", F.lit(UNKNOWN)).alias("speaker"), F.coalesce("text", F.lit("")).alias("text")
    ).distinct()
    speakers = turns.filter(F.col("speaker") != SYSTEM).select(F.col("conv_id").alias("own"), F.col("speaker").alias("perspective")).distinct()
    parts = turns.groupBy("conv_id", F.coalesce(F.floor(F.col("turn") / part_turns), F.lit(0)).alias("part")).agg(
        F.array_sort(F.collect_list(F.struct(F.coalesce("turn", F.lit(-1)).alias("turn"), "speaker", "text"))).alias("turns")
    )
    return (
        parts.join(speakers, F.expr("conv_id <=> own"))
        .withColumn("messages", F.transform("turns", _message))
        .select(
            "conv_id",
            "perspective",
            "part",
            F.size("turns").alias("n_turns"),
            F.array_join(F.transform("messages", lambda m: F.concat(m.head, m.body)), "").alias("text"),
            _learned("messages").alias("learned"),
        )
    )


def conversation_perspectives(spark: SparkSession, tables: str) -> DataFrame:
    """Every conversation from every participant's point of view."""
    return rotate_perspectives(read_table(spark, tables, "conversations"))
