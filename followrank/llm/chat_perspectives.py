"""Multi-party dialogues as chat training texts, once from every participant's side.

For each participant the dialogue is rendered with that speaker as the
assistant and all others as users under their names. Only what the assistant
says is to be learned, so the spans of those turns come with the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from followrank.llm.tables import read_table, text_or_empty

#: Turn numbers that one training text covers. A longer dialogue continues in further parts.
PART_TURNS = 64

#: How every mark of a turn begins, and what it becomes within a text or a name, so that nobody can write a turn for others.
MARK, ESCAPED_MARK = "<|im_", "<\\|im_"

#: Characters that would end the line with a speaker's name.
LINE_BREAKS = r"[\x0A-\x0D\x85\u2028\u2029]+"

#: Speakers that set the scene and are nobody's side to take.
NARRATORS = ("system",)


def _escaped(text: Column) -> Column:
    return F.replace(text, F.lit(MARK), F.lit(ESCAPED_MARK))


def _rendered(turn: Column, assistant: Column) -> Column:
    """Header and text of a turn; the text of an assistant's turn is its end without the closing mark."""
    spoken = F.when(turn["speaker"] == assistant, "assistant").when(turn["speaker"].isin(*NARRATORS), turn["speaker"]).otherwise(
        F.concat(F.lit("user name="), turn["speaker"])
    )
    return F.concat(F.lit("<|im_start|>"), spoken, F.lit("\n"), turn["text"], F.lit("<|im_end|>\n"))


def perspectives(turns: DataFrame, part_turns: int = PART_TURNS, speaker_col: str = "role") -> DataFrame:
    """``conv_id, part, assistant, text, learned``: each part of each dialogue, for everyone who speaks in the dialogue.

    ``turns`` has ``conv_id, turn, text`` and the speaker. ``learned`` lists the
    spans ``(start, end)`` of the assistant's words in ``text``, in code points,
    end exclusive. Turns come by number; equal numbers by speaker, then text;
    exact repeats count once. A null speaker is "unknown", a null text is empty.
    A turn without a number has no place in a dialogue and makes a part of its
    own, as its text says, numbered below zero. Turn numbers bound the size of a
    part, however long a dialogue is; later parts open with the first turn of a
    narrator again, which sets the scene. Marks within texts and names are
    escaped, and a name has no line breaks. Each participant's parts together hold the
    whole dialogue; where they are silent, there is nothing to learn. A dialogue
    of narrators alone has no sides.
    """
    name = F.regexp_replace(F.coalesce(F.col(speaker_col), F.lit("unknown")), LINE_BREAKS, " ")
    rows = turns.select(
        "conv_id",
        F.coalesce(
            F.floor(F.col("turn") / part_turns), -1 - F.pmod(F.xxhash64("text", speaker_col), F.lit(1 << 40))
        ).alias("part"),
        F.struct(
            F.col("turn"), _escaped(name).alias("speaker"), _escaped(text_or_empty("text")).alias("text")
        ).alias("turn"),
    )
    parts = rows.groupBy("conv_id", "part").agg(F.array_sort(F.collect_set("turn")).alias("turns"))
    speakers = rows.select(F.col("conv_id").alias("spoken_in"), F.col("turn.speaker").alias("assistant")).distinct()
    scenes = (
        rows.filter(F.col("turn.speaker").isin(*NARRATORS) & F.col("turn.turn").isNotNull())
        .groupBy(F.col("conv_id").alias("set_in"))
        .agg(F.min("turn").alias("scene"))
    )
    participants = speakers.filter(~F.col("assistant").isin(*NARRATORS))
    later = F.col("part") > F.floor(F.col("scene.turn") / part_turns)
    opened = parts.join(scenes, F.col("conv_id").eqNullSafe(F.col("set_in")), "left").withColumn(
        "turns", F.when(later, F.concat(F.array("scene"), "turns")).otherwise(F.col("turns"))
    )
    sides = opened.join(participants, F.col("conv_id").eqNullSafe(F.col("spoken_in")))
    pieces = sides.withColumn("pieces", F.transform("turns", lambda t: _rendered(t, F.col("assistant"))))
    # The end of every turn, as a running sum of lengths.
    ends = F.transform(
        F.sequence(F.lit(1), F.size("pieces")),
        lambda i: F.aggregate(F.slice("pieces", 1, i), F.lit(0), lambda total, p: total + F.length(p)),
    )
    closing = len("<|im_end|>\n")
    spans = F.transform(
        F.filter(F.arrays_zip("turns", "ends"), lambda p: p["turns"]["speaker"] == F.col("assistant")),
        lambda p: F.struct(
            (p["ends"] - closing - F.length(p["turns"]["text"])).alias("start"), (p["ends"] - closing).alias("end")
        ),
    )
    return pieces.withColumn("ends", ends).select(
        "conv_id", "part", "assistant", F.array_join("pieces", "").alias("text"), spans.alias("learned")
    )


def conversation_perspectives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation from every side."""
    return perspectives(read_table(spark, tables_dir, "conversations"))
