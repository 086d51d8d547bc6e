"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftledger.llm.storage import save


def connected_components(edges: DataFrame, purpose: str = "components") -> DataFrame:
    """Per node of ``edges`` (a, b): ``component``, the smallest node it is linked to.

    Alternates large-star and small-star steps until nothing changes, which takes a
    number of rounds that grows with the logarithm of the graph. Each node's smallest
    neighbour is found by a partial aggregate, so hubs don't gather in one task.
    Loops, repeated edges and edges with a null end are ignored.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    edges, seen = save(edges, purpose), None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.bit_xor(F.xxhash64("v", "u"))).first()
        if state == seen or state[0] == 0:
            break
        seen = state
        both = edges.union(edges.select("v", "u"))
        smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(smallest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        smallest = large.groupBy("u").agg(F.min("v").alias("m"))
        moved = large.join(smallest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = save(moved.union(smallest).distinct(), purpose)
    leaves = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return leaves.union(edges.select("v", "v").distinct())
