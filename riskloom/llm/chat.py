"""Chat logs as training text, without conversations that others continue.

Chat clients often log the whole conversation again after each turn. Such a
snapshot is the start of a longer conversation and adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.session import ensure_checkpoint_dir

#: Turn numbers that are hashed together; the result doesn't depend on it.
PART_TURNS = 256


def prefix_hashes(turns: DataFrame) -> DataFrame:
    """Columns (conv_id, part, place, prefix): a hash of each conversation's turns up to each turn.

    The hash is the exclusive or of the turns' own hashes, which include their
    numbers. It can be summed up part by part, so no task needs a whole
    conversation.
    """
    own = turns.withColumn("hash", F.xxhash64("turn", "role", "text"))
    before = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ahead = own.groupBy("conv_id", "part").agg(F.bit_xor("hash").alias("hash"), F.count("*").alias("n"))
    ahead = ahead.select("conv_id", "part", F.coalesce(F.bit_xor("hash").over(before), F.lit(0)).alias("hash_ahead"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("n_ahead"))
    within = Window.partitionBy("conv_id", "part").orderBy("turn", "role", "text")
    placed = own.select("conv_id", "part", F.bit_xor("hash").over(within.rowsBetween(Window.unboundedPreceding, 0)).alias("hash"), F.row_number().over(within).alias("n"))
    return placed.join(ahead, ["conv_id", "part"]).select(
        "conv_id", "part", (F.col("n") + F.col("n_ahead")).alias("place"), F.col("hash").bitwiseXOR(F.col("hash_ahead")).alias("prefix")
    )


def maximal(turns: DataFrame) -> DataFrame:
    """The conv_ids of conversations that no other continues; of equal ones, the smallest."""
    prefixes = prefix_hashes(turns).checkpoint()
    ends = prefixes.groupBy("conv_id").agg(F.max("place").alias("place"), F.max_by("prefix", "place").alias("prefix"))
    ends = ends.groupBy("place", "prefix").agg(F.count("*").alias("ending"), F.min("conv_id").alias("conv_id"))
    reached = prefixes.groupBy("place", "prefix").agg(F.count("*").alias("reaching"))
    continued = ends.join(reached, ["place", "prefix"]).where("reaching > ending")
    return ends.join(continued, ["place", "prefix"], "left_anti").select("conv_id")


def render(turns: DataFrame, most_turns: int | None = None) -> DataFrame:
    """Rows (conv_id, part, n_turns, text): the longest version of each conversation, ready for training.

    Turns are put in order of their number and marked with their role; marks
    within a text are broken up. Null roles read "unknown" and null texts are
    empty. Repeated rows count once; different rows with the same number all
    stay, in order of role and text. Rows with a null conv_id belong to no
    conversation and are left out. ``part`` is 0, unless ``most_turns`` is given:
    then a new part begins wherever the turn number reaches a multiple of it.
    """
    ensure_checkpoint_dir(turns.sparkSession)
    part = F.coalesce(F.floor(F.col("turn") / PART_TURNS), F.lit(-1)).alias("part")
    turns = turns.where("conv_id is not null").select("conv_id", part, "turn", F.coalesce("role", F.lit("unknown")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).distinct()
    safe = lambda name: F.replace(F.col(name), F.lit("<|"), F.lit("< |"))
    line = F.concat(F.lit("<|im_start|>"), safe("role"), F.lit("\n"), safe("text"), F.lit("<|im_end|>\n"))
    kept = turns.join(maximal(turns), "conv_id", "left_semi")
    ordered = F.sort_array(F.collect_list(F.struct("turn", "role", "text", line.alias("line"))))
    shown = F.coalesce(F.floor(F.col("turn") / most_turns), F.lit(0)) if most_turns else F.lit(0)
    return kept.withColumn("part", shown.cast("long")).groupBy("conv_id", "part").agg(ordered.alias("turns")).select("conv_id", "part", F.size("turns").alias("n_turns"), F.array_join("turns.line", "").alias("text"))
