"""Logged chats as training texts: snapshots of a growing conversation collapse into the longest one.

A service that logs a conversation after each turn logs it again and again, each time a little longer. Running
hashes over the turns identify every beginning of every conversation. One that equals a beginning of a longer one
is a snapshot of it and goes, and of equal conversations the smallest id stays; what is left is rendered.

Conversations are worked on in ranges of turns, so one of any length is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolake.llm.common import running_totals, saved

#: Turns that a task orders at once, and that make up one row of rendered text.
TURNS = 512
_PREFIX = ["position", "sum_a", "sum_b"]


def _numbered(turns: DataFrame) -> DataFrame:
    """Distinct turns with their `position` in the conversation, from 1; nulls and ties are ordered by content."""
    ranged = turns.select("conv_id", "turn", "role", "text").distinct() \
        .withColumn("range", F.floor(F.coalesce("turn", F.lit(-1)) / TURNS))
    inside = Window.partitionBy("conv_id", "range").orderBy("turn", "role", "text")
    sizes = ranged.groupBy("conv_id", "range").agg(F.count("*").alias("turns"))
    earlier = Window.partitionBy("conv_id").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(F.col("conv_id").alias("_conv"), F.col("range").alias("_range"),
                          F.coalesce(F.sum("turns").over(earlier), F.lit(0)).alias("start"))
    return (ranged.withColumn("at", F.row_number().over(inside))
            .join(starts, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("range") == F.col("_range")))
            .select("conv_id", "role", "text", (F.col("start") + F.col("at")).alias("position")))


def _prefixes(turns: DataFrame) -> DataFrame:
    """For each turn, two sums of hashes that identify the conversation up to and with it."""
    def mark(salt: int):
        return F.xxhash64(F.lit(salt), "position", F.coalesce("role", F.lit("\0")), F.coalesce("text", F.lit("\0"))).cast("decimal(20,0)")

    hashed = turns.select("conv_id", "position", mark(1).alias("a"), mark(2).alias("b"))
    sums = running_totals(hashed, ["conv_id"], "position", ["a", "b"], TURNS)
    return sums.select("conv_id", "position", (F.col("a") + F.col("before_a")).alias("sum_a"),
                       (F.col("b") + F.col("before_b")).alias("sum_b"))


def maximal(turns: DataFrame) -> DataFrame:
    """Numbered turns of those conversations that are no beginning of another one, and no copy with a larger id."""
    numbered = saved(_numbered(turns), "chat-turns")
    prefixes = saved(_prefixes(numbered), "chat-prefixes")
    ends = prefixes.groupBy("conv_id").agg(F.max(F.struct(*_PREFIX)).alias("end")).select("conv_id", "end.*")
    last = ends.select(F.col("conv_id").alias("_conv"), F.col("position").alias("_last"))
    longer = prefixes.join(last, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("position") == F.col("_last")), "left_anti")
    whole = ends.groupBy(*_PREFIX).agg(F.min("conv_id").alias("_conv"))
    kept = whole.join(longer.select(*_PREFIX).distinct(), _PREFIX, "left_anti").select("_conv", F.col("position").alias("n_turns"))
    return numbered.join(kept, F.col("conv_id").eqNullSafe(F.col("_conv"))).drop("_conv")


def render(turns: DataFrame) -> DataFrame:
    """`(conv_id, n_turns, part, text)`: conversations in ChatML, each in parts of at most 512 turns.

    The parts of a conversation, joined in order, are its text. Roles and texts cannot close or open a turn: a
    `<|` in them becomes `< |`. Turns without a role are the user's, and a null text is empty. Turns that are
    equal in all of id, turn, role and text count once. Turns without a conversation id make up one of their own.
    """
    def plain(column: str, default: str):
        return F.replace(F.coalesce(column, F.lit(default)), F.lit("<|"), F.lit("< |"))

    said = F.concat(F.lit("<|im_start|>"), plain("role", "user"), F.lit("\n"), plain("text", ""), F.lit("<|im_end|>\n"))
    parts = maximal(turns).withColumn("part", F.floor((F.col("position") - 1) / TURNS)).groupBy("conv_id", "n_turns", "part")
    rows = parts.agg(F.sort_array(F.collect_list(F.struct("position", said.alias("said")))).alias("turns"))
    return rows.select("conv_id", "n_turns", "part", F.array_join("turns.said", "").alias("text"))
