"""Drops logged conversations that a longer one contains, and renders the rest.

A chat service that logs the whole conversation after every answer stores each conversation
many times, every snapshot a prefix of the next. Hashes of all turns up to each turn identify
these prefixes, so one anti-join keeps the longest versions only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 1024
TEMPLATE = "<|im_start|>%s\n%s<|im_end|>\n"
MARKER = r"<\|(?=im_(?:start|end)\|>)"


def longest_conversations(turns: DataFrame) -> DataFrame:
    """Rendered turns of every conversation that is no prefix of another.

    ``turns`` has conv_id, turn, role and text; other columns are left out. Repeated rows count
    once. Rows without a turn number come first; a null role or text counts as empty. Of equal
    conversations the one with the smallest conv_id stays. Returns one row per turn, so that a
    conversation of any length is no task's burden: conv_id, turn, role, rendered. In order of
    turn, role and text the rendered turns make up the conversation. Turn markers inside a role or text
    get a space after their first character, so that no text can open or close a turn.

    Hashes of turns are combined by exclusive or and include the turn's number. Running values
    inside blocks of turns and totals of whole blocks give those of all prefixes.
    """
    rows = turns.select("conv_id", F.coalesce("turn", F.lit(-1)).cast("long").alias("turn"),
                        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).distinct()
    hashed = rows.select("conv_id", "turn", F.floor(F.col("turn") / BLOCK).alias("block"),
                         F.xxhash64("turn", "role", "text").alias("a"),
                         F.xxhash64("text", "turn", "role", F.lit(1)).alias("b"))
    summed = [F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"), F.count("*").alias("n")]
    by_turn = hashed.groupBy("conv_id", "block", "turn").agg(*summed)
    blocks = hashed.groupBy("conv_id", "block").agg(*summed)
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = blocks.select("conv_id", "block", F.coalesce(F.bit_xor("a").over(earlier), F.lit(0)).alias("a0"),
                           F.coalesce(F.bit_xor("b").over(earlier), F.lit(0)).alias("b0"),
                           F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n0"))
    so_far = Window.partitionBy("conv_id", "block").orderBy("turn").rowsBetween(Window.unboundedPreceding, 0)
    prefixes = by_turn.select("conv_id", "block", F.bit_xor("a").over(so_far).alias("a1"),
                              F.bit_xor("b").over(so_far).alias("b1"), F.sum("n").over(so_far).alias("n1")) \
        .join(before, ["conv_id", "block"]) \
        .select("conv_id", F.col("a0").bitwiseXOR(F.col("a1")).alias("a"), F.col("b0").bitwiseXOR(F.col("b1")).alias("b"),
                (F.col("n0") + F.col("n1")).alias("n"))
    whole = hashed.groupBy("conv_id").agg(*summed)
    inner = prefixes.join(whole.select("conv_id", F.col("n").alias("all")), "conv_id").where("n < all") \
        .select("a", "b", "n").distinct()
    kept = whole.groupBy("a", "b", "n").agg(F.min("conv_id").alias("conv_id")).join(inner, ["a", "b", "n"], "left_anti")
    return rows.join(kept.select("conv_id"), "conv_id", "left_semi") \
        .select("conv_id", "turn", "role",
                F.format_string(TEMPLATE, *[F.regexp_replace(c, MARKER, "< |") for c in ("role", "text")]).alias("rendered"))


def rendered_conversations(spark, root: str) -> DataFrame:
    """The longest version of every logged conversation, rendered for training."""
    return longest_conversations(spark.read.parquet(f"{root}/conversations.parquet"))
