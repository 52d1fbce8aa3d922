"""Render conversations once for every participant, with that speaker as the assistant."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Turns that are rendered as one text; longer conversations continue in further parts.
TURNS_PER_PART = 256


def _unmarked(text: Column) -> Column:
    return F.regexp_replace(text, r"<\|(?=im_(?:start|end)\|>)", "<| ")


def rotate_perspectives(conversations: DataFrame, turns_per_part: int = TURNS_PER_PART, system: str = "system") -> DataFrame:
    """One row per conversation part and participant: conv_id, part, speaker, n_turns, n_trained, text, trained.

    In ``text`` the speaker's turns are the assistant's and all others come from
    users with their names; ``system`` turns stay as they are and have no
    perspective of their own.  ``trained`` lists the spans (start, end exclusive,
    in characters) of the speaker's own turns with their end marks, which a loss
    should cover.  Turns follow their number, then role and text, so repeated
    rows stay and are put in a fixed order.  A null role is the speaker
    "unknown", a null text is empty, and a null number comes first.  Marks of turns
    inside a message or a name are broken up by a blank, so no message can pass for
    another speaker's turn.

    A part holds the turns of one range of numbers, which keeps long conversations
    in pieces.  Later parts open with the ``system`` turns of the first one, which
    ``n_turns`` does not count again; participants who are silent in a part still
    get their view of it.
    """
    rows = conversations.select(
        "conv_id", F.coalesce(F.floor(F.col("turn") / turns_per_part), F.lit(0)).alias("part"),
        F.struct(F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("unknown")).alias("role"), _unmarked(F.coalesce("text", F.lit(""))).alias("text")).alias("t"))
    parts = rows.groupBy("conv_id", "part").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    rules = F.struct(F.col("part").alias("of"), F.filter("turns", lambda t: t["role"] == system).alias("turns"))
    opening = parts.groupBy(F.col("conv_id").alias("opened")).agg(F.min(rules).alias("opening"))
    speakers = rows.where(F.col("t.role") != system).select(F.col("conv_id").alias("id"), F.col("t.role").alias("speaker")).distinct()
    views = parts.join(speakers, F.col("conv_id").eqNullSafe(F.col("id"))).join(opening, F.col("conv_id").eqNullSafe(F.col("opened")))
    shown = F.when(F.col("part") > F.col("opening.of"), F.concat("opening.turns", "turns")).otherwise(F.col("turns"))

    def piece(turn: Column) -> Column:
        mine = turn["role"] == F.col("speaker")
        head = F.when(mine, "<|im_start|>assistant\n").when(turn["role"] == system, "<|im_start|>system\n").otherwise(
            F.concat(F.lit("<|im_start|>user name="), F.translate(_unmarked(turn["role"]), "\r\n", "  "), F.lit("\n")))
        return F.struct(head.alias("head"), F.concat(turn["text"], F.lit("<|im_end|>")).alias("body"), mine.alias("mine"))

    def step(state: Column, x: Column) -> Column:
        start = state["at"] + F.length(x["head"])
        end = start + F.length(x["body"])
        span = F.struct(start.alias("start"), end.alias("end"))
        return F.struct((end + 1).alias("at"), F.when(x["mine"], F.array_append(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    views = views.withColumn("pieces", F.transform(shown, piece))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start: int, end: int>>").alias("spans"))
    return views.select(
        "conv_id", "part", "speaker", F.size("turns").alias("n_turns"),
        F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"], F.lit("\n"))), "").alias("text"),
        F.aggregate("pieces", start, step, lambda s: s["spans"]).alias("trained")).withColumn("n_trained", F.size("trained"))
