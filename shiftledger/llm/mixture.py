"""Mixing sources to target weights, in DataFrame operations only.

A source's share of all tokens is raised to an exponent between 0 and 1: 1 keeps the
natural shares, 0 gives every source the same weight. The exponent is found by
bisection, so that the mix is as natural as a target allows: a least entropy of the
weights, or a limit on how often a source repeats.

The weights are realised as blocks. Each block of a source is a permutation of its
documents by a hash, of its own for every block. A source's budget buys whole blocks,
and then the beginning of one more.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shiftledger.llm.storage import save
from shiftledger.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
PLACES = 1 << 40  # the permutations order documents by hashes below this
BUCKET_ROWS = 10_000
MAX_REPEATS = 2.0


def count_words(text: str = "text") -> Column:
    """Words of a text column; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def _place(key: list[str], block: Column) -> Column:
    return F.pmod(F.xxhash64(block, *key), F.lit(PLACES))


def _exponent(shares: DataFrame, max_repeats: float, min_entropy: float | None, budget: float | None) -> tuple[float, float]:
    """The exponent that meets the target, and the budget in tokens.

    Each pass over the sources measures fifteen exponents, which halves the interval
    four times. Entropy and repeats both fall as the exponent grows.
    """
    total, largest, least = shares.agg(F.sum("tokens"), F.max("tokens"), F.min("tokens")).first()
    if not total:
        return 1.0, 0.0
    share = F.col("tokens") / F.lit(float(total))

    def tokens(exponent: float, powers: float) -> float:
        """By default, what it takes to use the largest source once."""
        return float(budget) if budget is not None else largest * powers / (largest / total) ** exponent

    def too_flat(exponent: float, powers: float, logs: float) -> bool:
        if min_entropy is not None:
            return math.log(powers) - exponent * logs / powers >= min_entropy
        return tokens(exponent, powers) * (least / total) ** exponent / powers / least > max_repeats

    low, high = 0.0, 1.0
    for _ in range(6):
        grid = [low + (high - low) * k / 16 for k in range(17)]
        sums = [x for a in grid for x in (F.sum(F.pow(share, F.lit(a))), F.sum(F.pow(share, F.lit(a)) * F.log(share)))]
        found = shares.agg(*sums).first()
        flat = [too_flat(a, found[2 * k], found[2 * k + 1]) for k, a in enumerate(grid)]
        if not flat[0]:  # even the flattest mix of this interval is natural enough
            return grid[0], tokens(grid[0], found[0])
        last = max(k for k in range(17) if flat[k])
        if last == 16:
            return grid[16], tokens(grid[16], found[32])
        low, high = grid[last], grid[last + 1]
    side = 0 if min_entropy is not None else 1  # the end of the interval that keeps the target
    return grid[last + side], tokens(grid[last + side], found[2 * (last + side)])


def mix(
    docs: DataFrame, key: list[str], source: str = "source", text: str = "text",
    max_repeats: float = MAX_REPEATS, min_entropy: float | None = None, budget: float | None = None,
) -> DataFrame:
    """The documents drawn for the mix, with ``mix_block`` and ``mix_place``; a drawn document may repeat.

    The weights are as equal as they can be while no source is repeated more than
    ``max_repeats`` times; or, with ``min_entropy`` (in nats), as natural as they can be
    while their entropy reaches it. ``budget`` is the number of words to draw; by
    default it is the least that holds every source as a whole, so nothing is left out.
    ``mix_place`` (0 to 1) spreads each source evenly over the mix: order by it to read.

    Null sources are one source. A source without any words comes once. Documents with
    an equal ``key`` share their place, and are drawn together.
    """
    docs = docs.drop("mix_block", "mix_place")
    sized = save(docs.select(F.col(source).alias("__source"), *key, count_words(text).alias("__tokens")), "document-sizes")
    totals = save(sized.groupBy("__source").agg(F.sum("__tokens").alias("tokens"), F.count("*").alias("rows")), "source-sizes")
    shares = totals.where("tokens > 0")
    exponent, tokens = _exponent(shares, max_repeats, min_entropy, budget)
    total = shares.agg(F.sum("tokens")).first()[0] or 1
    power = F.pow(F.col("tokens") / F.lit(float(total)), F.lit(exponent))
    powers = shares.agg(F.sum(power)).first()[0] or 1.0

    repeats = F.when(F.col("tokens") > 0, power / F.lit(powers) * F.lit(tokens) / F.col("tokens")).otherwise(1.0)
    blocks = F.floor(repeats + F.lit(1e-9)).cast("int")
    plan = totals.select(
        "__source", repeats.alias("repeats"), blocks.alias("blocks"),
        F.greatest(F.lit(0.0), (repeats - blocks) * F.col("tokens")).alias("left_over"),
        F.ceil(F.col("rows") / BUCKET_ROWS).alias("buckets"),
    )
    # The last, partial block ends at a place of its permutation. Sums per stretch of
    # places lead to the stretch that holds the end; only its documents are put in order.
    placed = sized.join(plan, sized["__source"].eqNullSafe(plan["__source"])).select(
        plan["__source"], "__tokens", "left_over", _place(key, F.col("blocks")).alias("place"),
        F.floor(_place(key, F.col("blocks")) * F.col("buckets") / PLACES).alias("bucket"),
    )
    sums = placed.groupBy("__source", "bucket").agg(F.sum("__tokens").alias("here"), F.first("left_over").alias("left_over"))
    upto = Window.partitionBy("__source").orderBy("bucket")
    ends = (
        sums.withColumn("before", F.sum("here").over(upto) - F.col("here"))
        .where("before <= left_over AND before + here > left_over")
        .select(F.col("__source").alias("s"), F.col("bucket").alias("b"), "before")
    )
    inside = placed.join(ends, F.col("__source").eqNullSafe(F.col("s")) & (F.col("bucket") == F.col("b")))
    running = F.sum("__tokens").over(Window.partitionBy("__source").orderBy("place").rangeBetween(Window.unboundedPreceding, 0))
    cuts = (
        inside.withColumn("reached", F.col("before") + running).where("reached > left_over")
        .groupBy(F.col("__source").alias("s")).agg(F.min("place").alias("cut"))
    )
    plan = save(
        plan.join(cuts, plan["__source"].eqNullSafe(cuts["s"]), "left")
        .select(F.col("__source"), "repeats", "blocks", F.coalesce("cut", F.lit(0)).alias("cut")), "mix-plan",
    )
    drawn = docs.join(plan, docs[source].eqNullSafe(plan["__source"])).withColumn(
        "__drawn", F.col("blocks") + (_place(key, F.col("blocks")) < F.col("cut")).cast("int")
    )
    copies = drawn.where("__drawn > 0").withColumn("mix_block", F.explode(F.sequence(F.lit(0), F.col("__drawn") - 1)))
    place = (F.col("mix_block") + _place(key, F.col("mix_block")) / PLACES) / F.greatest("repeats", F.lit(1e-9))
    return copies.select(*(docs[c] for c in docs.columns), "mix_block", F.least(place, F.lit(1.0)).alias("mix_place"))


def document_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents of a mix in which small sources weigh more, each up to twice."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return mix(docs, ["doc_id"]).select("doc_id", "source", "mix_block", "mix_place")
