"""Chat logs as training texts, without the snapshots of conversations that went on.

Chat services log a conversation again whenever it grows, so a log holds prefixes of longer
conversations. Each turn's hash, bound to its position, is folded into a rolling hash of the
conversation so far; a conversation whose last rolling hash occurs inside another one is a
snapshot of it. Only hashes are compared, and texts move once, for the conversations kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiezmarkt.session import stored


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``n_turns`` and ``n_copies`` of the conversations that no other one continues.

    Of equal conversations the smallest id stays and ``n_copies`` counts them all.
    """
    text = F.coalesce("text", F.lit(""))  # as they are rendered: a null text is empty, a null role unknown
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("unknown")).alias("role"), F.xxhash64(text).alias("body"),
                        F.length(text).alias("size")).filter("conv_id is not null").distinct()
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "body", "size")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("place", F.row_number().over(order))
    code = lambda salt: F.bit_xor(F.xxhash64(F.lit(salt), "place", "role", "body", "size")).over(so_far)
    prefixes = stored(rows.select("conv_id", "place", code(1).alias("a"), code(2).alias("b"),
                                  F.lead("place").over(order).isNull().alias("last")), "prefixes")
    whole = prefixes.filter("last").groupBy("place", "a", "b").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies"))
    inner = prefixes.filter("not last").select("place", "a", "b").distinct()
    return whole.join(inner, on=["place", "a", "b"], how="left_anti").select(
        "conv_id", F.col("place").cast("long").alias("n_turns"), "n_copies")


def format_conversations(turns: DataFrame) -> DataFrame:
    """Render every maximal conversation as one text.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Returns ``conv_id``, ``n_turns``,
    ``n_copies`` and ``text``, in which each turn is ``<|role|>``, a line break, the turn's text
    and a closing ``<|end|>`` line. ``<|`` inside a turn is written ``< |``, so no text can pose as a
    turn. Turns are ordered by number, those without one last, then by role and text. A null text
    is empty, a null role is ``unknown``, exactly repeated rows count once, and rows without a
    conversation id are left out. Other columns are ignored; an empty table gives no rows.
    """
    turns = turns.select("conv_id", "turn", "role", "text")
    kept = maximal_conversations(turns)
    missing = F.col("turn").isNull().alias("missing")
    turn = F.struct(missing, "turn", F.coalesce("role", F.lit("unknown")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    shown = lambda t: F.concat(F.lit("<|"), F.replace(t["role"], F.lit("<|"), F.lit("< |")), F.lit("|>\n"),
                               F.replace(t["text"], F.lit("<|"), F.lit("< |")), F.lit("\n<|end|>\n"))
    return (turns.join(kept, on="conv_id").groupBy("conv_id", "n_turns", "n_copies")
            .agg(F.sort_array(F.collect_set(turn)).alias("turns"))
            .select("conv_id", "n_turns", "n_copies", F.array_join(F.transform("turns", shown), "").alias("text")))


def formatted_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Every maximal conversation of the log as one training text."""
    return format_conversations(spark.read.parquet(f"{folder}/conversations.parquet"))
