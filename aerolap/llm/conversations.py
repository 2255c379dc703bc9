"""Chat formatting: keep each logged conversation once, at its longest, and render it.

Chat logs often store a conversation anew after every turn, so that one snapshot
begins another.  Only snapshots that no longer one continues are rendered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TEMPLATE = "<|im_start|>{role}\n{text}<|im_end|>\n"


def _prefix_hashes(turns: DataFrame) -> DataFrame:
    """Each turn with its position in its conversation and two hashes of all turns up to it."""
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    until = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = turns.withColumn("position", F.row_number().over(order))
    # Hashing the position with the turn makes their combination depend on the order.
    def turn_hash(salt: int) -> Column:
        return F.xxhash64(F.lit(salt), "position", F.coalesce("role", F.lit("")), F.coalesce("text", F.lit("")))

    return (placed.withColumn("first_hash", F.bit_xor(turn_hash(1)).over(until))
            .withColumn("second_hash", F.bit_xor(turn_hash(2)).over(until)))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """Ids of the conversations that are neither a copy nor the beginning of another one.

    ``turns`` has conv_id, turn, role and text.  Of equal conversations the
    smallest conv_id stays.  Returns ``conv_id`` and ``turns``, the number of its
    turns.  Turns are in order of ``turn`` (ties by role and text), their numbers
    needn't match; rows that repeat count once, NULL texts and roles are empty,
    and rows without a conv_id are no conversation.
    """
    distinct = turns.where("conv_id is not null").select("conv_id", "turn", "role", "text").distinct()
    hashed = _prefix_hashes(distinct).select("conv_id", "position", "first_hash", "second_hash")
    last = hashed.groupBy("conv_id").agg(F.max(F.struct("position", "first_hash", "second_hash")).alias("end"))
    whole = last.groupBy("end").agg(F.min("conv_id").alias("conv_id")).select("conv_id", "end.*")
    # A beginning is any hash that has a turn after it; frequent first turns shrink to one row before the shuffle.
    following = Window.partitionBy("conv_id").orderBy("position")
    begun = (hashed.withColumn("more", F.lead("position").over(following).isNotNull()).where("more")
             .select("position", "first_hash", "second_hash").distinct())
    return (whole.join(begun, ["position", "first_hash", "second_hash"], "left_anti")
            .select("conv_id", F.col("position").alias("turns")))


def render_conversations(turns: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """One training text per maximal conversation: ``conv_id``, ``turns`` and ``text``.

    ``template`` is filled with each turn's role and text, in order.
    """
    before, rest = template.split("{role}")
    between, after = rest.split("{text}")
    kept = maximal_conversations(turns)
    lines = turns.select("conv_id", "turn", "role", "text").distinct().join(kept, "conv_id")
    ordered = F.array_sort(F.collect_list(F.struct(
        F.col("turn").isNull().alias("late"), "turn", F.struct("role", "text").alias("said"))))
    rendered = F.transform(ordered, lambda t: F.concat(
        F.lit(before), F.coalesce(t["said"]["role"], F.lit("")), F.lit(between),
        F.coalesce(t["said"]["text"], F.lit("")), F.lit(after)))
    return lines.groupBy("conv_id", "turns").agg(F.array_join(rendered, "").alias("text"))
