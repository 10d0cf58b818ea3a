"""Rendering logged conversations as training text, without their shorter snapshots.

Chat services log a conversation again after every reply, so a log holds many
conversations that only begin a longer one. Every turn gets a hash of all turns up to
it; a conversation whose last such hash occurs inside a longer conversation is a
snapshot and is left out. Of equal conversations the smallest id stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import corpus_table, stored

TURN_COLUMNS = ["conv_id", "turn", "role", "text"]


def _turns(conversations: DataFrame) -> DataFrame:
    # A null is told from an empty value by the number that follows it in the hash.
    return conversations.where(F.col("conv_id").isNotNull()).select(
        *TURN_COLUMNS,
        F.xxhash64(F.lit(1), "role", F.lit(2), "text", F.lit(3)).alias("_h1"),
        F.xxhash64(F.lit(4), "role", F.lit(5), "text", F.lit(6)).alias("_h2"),
    )


def maximal_conversations(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``n_turns`` and ``n_logs`` of the conversations that begin no longer one.

    ``n_logs`` counts the equal conversations that this one stands for. Turns are put in
    order by number, then role, then content; a turn logged twice counts once. Rows
    without a ``conv_id`` belong to no conversation.
    """
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "_h1", "_h2")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    turns = _turns(conversations).select("conv_id", "turn", "role", "_h1", "_h2").distinct()
    prefixes = stored(
        turns.withColumn("_place", F.row_number().over(in_order))
        .withColumn("_last", F.lead("_place").over(in_order).isNull())
        .select(
            "conv_id",
            "_place",
            "_last",
            F.bit_xor(F.xxhash64("_place", "_h1")).over(so_far).alias("_p1"),
            F.bit_xor(F.xxhash64("_place", "_h2")).over(so_far).alias("_p2"),
        ),
        "turn-prefixes",
    )
    continued = prefixes.where(~F.col("_last")).select("_p1", "_p2").distinct()
    whole = (
        prefixes.where("_last")
        .groupBy("_p1", "_p2")
        .agg(F.min("conv_id").alias("conv_id"), F.max("_place").alias("n_turns"), F.count("*").alias("n_logs"))
    )
    return whole.join(continued, ["_p1", "_p2"], "left_anti").select("conv_id", "n_turns", "n_logs")


def rendered_turn(role: Column, text: Column) -> Column:
    """One turn between markers. Markers inside the role or the text are broken up, so that they can't start or end a turn."""

    def plain(value: Column, missing: str) -> Column:
        return F.replace(F.coalesce(value, F.lit(missing)), F.lit("<|"), F.lit("< |"))

    name = F.replace(plain(role, "unknown"), F.lit("|>"), F.lit("| >"))
    return F.concat(F.lit("<|"), name, F.lit("|>\n"), plain(text, ""), F.lit("\n<|end|>\n"))


def render_conversations(conversations: DataFrame) -> DataFrame:
    """The maximal conversations, each with its rendered ``text``."""
    kept = maximal_conversations(conversations)
    turns = _turns(conversations).join(kept, "conv_id")
    ordered = F.sort_array(F.collect_set(F.struct("turn", "role", "_h1", "_h2", "text")))
    return turns.groupBy("conv_id", "n_turns", "n_logs").agg(
        F.array_join(F.transform(ordered, lambda t: rendered_turn(t["role"], t["text"])), "").alias("text")
    )


def format_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation of the table that is no snapshot of a longer one, as training text."""
    return render_conversations(corpus_table(spark, tables_dir, "conversations"))
