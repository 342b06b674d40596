"""Preference pairs for training: a chosen and a rejected continuation of one conversation.

The turns that both conversations share from the start are rendered once, as the prompt.  What
follows in each is its completion, with the character ranges that count for the loss: the texts of
the assistant's turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, MIDDLE, END = "<|", "|>\n", "<|end|>\n"
LEARNED_ROLE = "assistant"


def _conversations(turns: DataFrame, key: str, name: str) -> DataFrame:
    """One row for each conversation with its turns in order; repeated rows are kept, null turns come first."""
    turn = F.struct(F.col("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    listed = turns.groupBy(F.col(key).alias("key")).agg(F.array_sort(F.collect_list(turn)).alias(name))
    return listed.withColumn(name, F.transform(name, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))))


def _rendered(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(F.lit(START), t["role"], F.lit(MIDDLE), t["text"], F.lit(END))), "")


def _learned(turns: Column) -> Column:
    """Start and end (exclusive) of the assistant's texts, end marks included, in the rendered turns."""
    fixed = len(START) + len(MIDDLE)

    def step(state: Column, t: Column) -> Column:
        start = state["at"] + fixed + F.length(t["role"])
        end = start + F.length(t["text"]) + len(END)
        own = F.when(t["role"] == LEARNED_ROLE, F.array(F.struct(start.alias("start"), end.alias("end")))).otherwise(F.array())
        return F.struct(end.alias("at"), F.concat(state["mask"], own).alias("mask"))

    empty = F.array().cast("array<struct<start:int,end:int>>")
    return F.aggregate(turns, F.struct(F.lit(0).alias("at"), empty.alias("mask")), step, lambda s: s["mask"])


def format_preferences(chosen: DataFrame, rejected: DataFrame, key: str = "conv_id") -> DataFrame:
    """Pair conversations by ``key`` and return ``prompt``, both completions and their masks.

    Both tables have ``key``, ``turn``, ``role`` and ``text``; null roles and texts count as empty.
    ``n_shared`` is the number of turns in the prompt.  Two equal conversations have empty
    completions.  Conversations that only one table holds, or without a key, make no pair.
    """
    both = _conversations(chosen, key, "good").join(_conversations(rejected, key, "bad"), "key")
    differs = F.array_position(F.transform(F.arrays_zip("good", "bad"), lambda t: ~t["good"].eqNullSafe(t["bad"])), True).cast("int")
    shared = F.when(differs > 0, differs - 1).otherwise(F.size("good"))
    after = lambda c: F.slice(c, F.col("n_shared") + 1, F.greatest(F.size(c) - F.col("n_shared"), F.lit(0)))
    cut = both.withColumn("n_shared", shared).select("key", "n_shared", F.slice("good", 1, F.col("n_shared")).alias("prompt"), after("good").alias("good"), after("bad").alias("bad"))
    return cut.select(
        F.col("key").alias(key), "n_shared", _rendered(F.col("prompt")).alias("prompt"),
        _rendered(F.col("good")).alias("chosen"), _learned(F.col("good")).alias("chosen_mask"),
        _rendered(F.col("bad")).alias("rejected"), _learned(F.col("bad")).alias("rejected_mask"),
    )
