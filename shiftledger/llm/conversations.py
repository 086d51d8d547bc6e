"""Chat formatting of logged conversations, without the snapshots they grew through.

Chat logs often store a conversation again after every turn. A snapshot is a prefix of
the longer ones. Each turn gets a hash of itself and its position, and the XOR of the
hashes up to a turn stands for that prefix. A conversation whose last such hash occurs
inside a longer one, or ends another one with a smaller id, is dropped by anti-joins.
What is left is rendered, in parts of bounded length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shiftledger.llm.storage import save
from shiftledger.sources.tables import read_table

PART_TURNS = 256


def _positions(turns: DataFrame) -> DataFrame:
    """Turns with ``position`` (from 1) and the prefix hash up to each, however long a conversation is.

    Running values are computed per stretch of turn numbers; the stretches' totals,
    a small table, are carried over from one to the next.
    """
    stretch = F.coalesce(F.floor(F.col("turn") / PART_TURNS), F.lit(-1))
    inner = Window.partitionBy("conv_id", "stretch").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    turns = turns.withColumn("stretch", stretch).withColumn("inner", F.row_number().over(inner))
    earlier = Window.partitionBy("conv_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    counts = turns.groupBy("conv_id", "stretch").agg(F.count("*").alias("n"))
    counts = counts.select("conv_id", "stretch", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    placed = turns.join(counts, ["conv_id", "stretch"]).withColumn("position", F.col("inner") + F.col("before"))

    content = [F.col("position"), F.coalesce("role", F.lit("")), F.col("role").isNull(), F.coalesce("text", F.lit("")), F.col("text").isNull()]
    placed = placed.withColumn("one", F.xxhash64(*content)).withColumn("two", F.xxhash64(F.lit("second"), *content))
    totals = placed.groupBy("conv_id", "stretch").agg(F.bit_xor("one").alias("one"), F.bit_xor("two").alias("two"))
    carried = totals.select(
        "conv_id", "stretch", *(F.coalesce(F.bit_xor(c).over(earlier), F.lit(0)).alias(f"carried_{c}") for c in ("one", "two"))
    )
    running = Window.partitionBy("conv_id", "stretch").orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    return placed.join(carried, ["conv_id", "stretch"]).select(
        "conv_id", "turn", "role", "text", "position",
        *(F.bit_xor(c).over(running).bitwiseXOR(F.col(f"carried_{c}")).alias(c) for c in ("one", "two")),
    )


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """The turns (conv_id, turn, role, text) of conversations that begin no other one.

    Turns are read in order of ``turn``, null first, then of role and text. A row that
    repeats another one exactly counts once. Of equal conversations, that with the
    smallest conv_id stays. Rows without a conv_id are left out.
    """
    turns = turns.select("conv_id", "turn", "role", "text").where("conv_id IS NOT NULL").distinct()
    placed = save(_positions(turns), "turns")
    lengths = placed.groupBy("conv_id").agg(F.max("position").alias("position"))
    last = placed.join(lengths, ["conv_id", "position"]).select("conv_id", "position", "one", "two")
    first_of_equals = last.groupBy("position", "one", "two").agg(F.min("conv_id").alias("conv_id"))
    inside = placed.join(lengths.withColumnRenamed("position", "turns"), "conv_id").where("position < turns")
    inside = inside.select("position", "one", "two").distinct()
    kept = first_of_equals.join(inside, ["position", "one", "two"], "left_anti").select("conv_id")
    return placed.join(kept, "conv_id", "left_semi").select("conv_id", "position", "role", "text")


def render(turns: DataFrame) -> DataFrame:
    """Chat text of the turns (conv_id, position, role, text), 256 turns to a part.

    A null role is ``unknown``, a null text is empty. Parts count from 0; the text of a
    conversation is that of its parts, one after another.

    A message can't open or close a turn: ``<|`` within a text is written as ``<||``, and
    a role's signs and spaces as ``_``.
    """
    role = F.regexp_replace(F.coalesce("role", F.lit("unknown")), r"[|<>\s]", "_")
    text = F.replace(F.coalesce("text", F.lit("")), F.lit("<|"), F.lit("<||"))
    line = F.concat(F.lit("<|"), role, F.lit("|>\n"), text, F.lit("\n<|end|>\n"))
    part = F.floor((F.col("position") - 1) / PART_TURNS).cast("int")
    return (
        turns.groupBy("conv_id", part.alias("part"))
        .agg(F.count("*").alias("n_turns"), F.array_sort(F.collect_list(F.struct("position", line.alias("line")))).alias("lines"))
        .select("conv_id", "part", "n_turns", F.array_join("lines.line", "").alias("text"))
    )


def chat_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation that isn't the beginning of another, as chat text."""
    return render(maximal_conversations(read_table(spark, tables_dir, "conversations")))
