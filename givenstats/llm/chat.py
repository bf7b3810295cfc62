"""Chat logs as training texts, without the snapshots that longer conversations contain.

Chat services often log a conversation again after every turn. Such a snapshot is a
prefix of a later one, which a rolling hash over the turns shows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"


def _turn_key() -> Column:
    """Two hashes of a turn's role and text; nulls differ from empty strings."""
    parts = ["role", "text", F.isnull("role"), F.isnull("text")]
    return F.struct(F.xxhash64(*parts).alias("a"), F.xxhash64(F.lit(1), *parts).alias("b"))


def longest_conversations(conversations: DataFrame) -> DataFrame:
    """``conv_id`` of the conversations that are no prefix of another one.

    Turns follow their number, then a hash of what they say; a turn that is logged
    twice under one number counts once. Of conversations with the same turns, the one
    with the smallest ``conv_id`` stays. Rows without a ``conv_id`` belong to none.
    """
    turns = conversations.filter("conv_id IS NOT NULL").select("conv_id", "turn", _turn_key().alias("key")).distinct()
    order = Window.partitionBy("conv_id").orderBy("turn", "key")
    turns = turns.select("conv_id", "key", F.row_number().over(order).alias("n"), F.lead(F.lit(True)).over(order).alias("goes_on"), "turn")
    # The hash of a prefix joins the hashes of its numbered turns, one more with each row.
    rolling = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prefixes = turns.select(
        "conv_id",
        "n",
        "goes_on",
        *(F.bit_xor(F.xxhash64("n", f"key.{part}")).over(rolling).alias(part) for part in ("a", "b")),
    )
    whole = prefixes.filter("goes_on IS NULL").groupBy("n", "a", "b").agg(F.min("conv_id").alias("conv_id"))
    continued = prefixes.filter("goes_on").select("n", "a", "b").distinct()
    return whole.join(continued, ["n", "a", "b"], "left_anti").select("conv_id")


def _render(turn: Column) -> Column:
    # A marker inside a text must not end the turn.
    role, text = (F.replace(F.coalesce(turn[name], F.lit(other)), F.lit("<|"), F.lit("< |")) for name, other in (("role", "unknown"), ("text", "")))
    return F.concat(F.lit(START), role, F.lit("\n"), text, F.lit(END + "\n"))


def chat_texts(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``n_turns`` and ``text`` of every conversation that no longer one contains.

    A null role is written as "unknown" and a null text as an empty one.
    """
    turns = conversations.select("conv_id", F.struct("turn", _turn_key().alias("key"), "role", "text").alias("turn"))
    kept = turns.join(longest_conversations(conversations), "conv_id", "left_semi")
    said = kept.groupBy("conv_id").agg(F.array_sort(F.collect_set("turn")).alias("turns"))
    return said.select("conv_id", F.size("turns").alias("n_turns"), F.array_join(F.transform("turns", _render), "").alias("text"))
