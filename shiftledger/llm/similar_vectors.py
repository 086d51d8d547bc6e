"""Groups of vectors with a cosine of 0.98 or more, by a subspace pigeonhole join.

Unit vectors of that cosine are at a squared distance of at most 0.04. A rotation
spreads the distance over all components; then they are split into blocks of eight.
If every block's squared distance were above its proportional part of 0.04, so would
be the whole: similar vectors are near each other in at least one block. So each block
is a range join of its own, on a grid over its first two components, and the pairs
found in any block are checked in full.

Equal vectors are one vector in all this, whose copies are counted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftledger.llm.arrow import edges_of, whole_groups
from shiftledger.llm.components import connected_components
from shiftledger.llm.storage import save
from shiftledger.llm.vector_search import matrix, usable
from shiftledger.sources.tables import read_table

COSINE = 0.98
BLOCK = 8
CELL = 3.0  # width of a grid cell, in search radii
PART_ROWS = 2_000  # fuller cells are split, and their parts joined pairwise


def _unit(column: pa.Array, size: int) -> np.ndarray:
    vectors = matrix(column)[:, :size]
    largest = np.abs(vectors).max(axis=1, keepdims=True)  # keeps squares of extreme values finite
    vectors = vectors / largest
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _rotation(size: int) -> np.ndarray:
    return np.linalg.qr(np.random.RandomState(0).normal(size=(size, size)))[0]


def _emit_cells(cosine: float):
    """Each vector's blocks in the grid cells that their search radius touches."""

    def cells(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        ids, labels = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        sizes = np.diff(batch.column(2).offsets.to_numpy())
        for size in np.unique(sizes):
            chosen = np.flatnonzero(sizes == size)
            turned = _unit(batch.column(2).take(pa.array(chosen)), size) @ _rotation(int(size))
            for number, start in enumerate(range(0, size, BLOCK)):
                block = turned[:, start : start + BLOCK]
                budget = 2 * (1 - cosine) * block.shape[1] / size + 1e-9
                radius = np.sqrt(budget)
                width = CELL * radius
                first = block[:, :2]
                home = np.floor(first / width).astype(np.int64)
                side = np.where(first - home * width < radius, -1, np.where((home + 1) * width - first <= radius, 1, 0))
                padded = np.zeros((len(block), BLOCK))
                padded[:, : block.shape[1]] = block
                for step in np.ndindex(*(2,) * first.shape[1]):
                    there = np.flatnonzero(((side != 0) | (np.array(step) == 0)).all(axis=1))
                    cell = home[there] + side[there] * np.array(step)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids[chosen[there]]), pa.array(labels[chosen[there]]), pa.array(np.full(len(there), int(size) * 1000 + number, np.int64)),
                         pa.array(cell[:, 0]), pa.array(cell[:, -1]), pa.array(np.full(len(there), not any(step))),
                         pa.array(np.full(len(there), budget)), pa.array(list(padded[there]), pa.list_(pa.float64()))],
                        names=["rep", "label", "block", "x", "y", "home", "budget", "point"],
                    )

    return lambda batches: (out for batch in batches if len(batch) for out in cells(batch))


def _near(table: pa.Table) -> pa.RecordBatch:
    """Pairs of a cell that are near in this block; one of them is at home there."""
    ids, home, budgets = (table[c].to_numpy() for c in ("rep", "home", "budget"))
    points, left, right = matrix(table["point"]), [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    squares = (points**2).sum(axis=1)
    edges = edges_of(table.column(0).to_numpy())
    for a, b in zip(edges[:-1], edges[1:], strict=True):
        at = np.flatnonzero(home[a:b]) + a
        distances = squares[at][:, None] + squares[a:b] - 2 * points[at] @ points[a:b].T
        i, j = np.nonzero(distances <= budgets[a] + 1e-12)
        one, other = ids[at[i]], ids[a:b][j]
        left.append(np.minimum(one, other)[one != other])
        right.append(np.maximum(one, other)[one != other])
    pairs = np.unique(np.stack([np.concatenate(left), np.concatenate(right)]), axis=1)
    return pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], names=["a", "b"])


def _verify(cosine: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                a, b = matrix(batch.column(2)), matrix(batch.column(3))
                a, b = (x / np.abs(x).max(axis=1, keepdims=True) for x in (a, b))
                similar = (a * b).sum(axis=1) / np.sqrt((a * a).sum(axis=1) * (b * b).sum(axis=1)) >= cosine
                yield pa.RecordBatch.from_arrays([batch.column(i).filter(pa.array(similar)) for i in (0, 1)], names=["a", "b"])

    return run


def similar_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Per vec_id of ``vectors`` (vec_id, embedding, label): ``n_links`` and ``component_id``.

    Only vectors of equal, non-null labels and equal length are linked. Vectors that are
    null, empty, all zeros or hold a null or non-finite component have no links. Rows
    without a vec_id are left out; of rows that repeat one, one counts.
    """
    vectors = vectors.select("vec_id", "embedding", F.col("label").cast("long").alias("label")).where("vec_id IS NOT NULL")
    vectors = save(vectors.dropDuplicates(["vec_id"]), "vectors")
    valid = vectors.where(usable("embedding") & F.exists("embedding", lambda x: x != 0) & F.col("label").isNotNull())
    valid = valid.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding"))
    distinct = save(
        valid.groupBy("label", "embedding").agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies")), "distinct-vectors"
    )
    copies = valid.join(distinct, ["label", "embedding"]).select("vec_id", "rep", "copies")

    cells = save(
        distinct.select("rep", "label", "embedding").mapInArrow(
            _emit_cells(cosine), "rep bigint, label bigint, block bigint, x bigint, y bigint, home boolean, budget double, point array<double>"
        ), "vector-cells",
    )
    key = ["label", "block", "x", "y"]
    full = cells.groupBy(*key).count().where(F.col("count") > PART_ROWS)
    full = full.select(*key, F.ceil(F.col("count") * 2 / PART_ROWS).cast("int").alias("parts"))
    n = F.coalesce("parts", F.lit(1))
    own = F.pmod(F.xxhash64("rep"), n)
    other = F.explode(F.when(n == 1, F.array(F.lit(0))).otherwise(F.filter(F.sequence(F.lit(0), n - 1), lambda x: x != own)))
    dealt = cells.join(full, key, "left").select("*", own.alias("own"), other.alias("other")).select(
        F.xxhash64(*key, F.least("own", "other"), F.greatest("own", "other")).alias("part"), "rep", "home", "budget", "point"
    )
    near = (
        dealt.repartition("part").sortWithinPartitions("part")
        .mapInArrow(lambda batches: map(_near, whole_groups(batches)), "a bigint, b bigint").distinct()
    )
    a, b = (distinct.select(F.col("rep").alias(c), F.col("embedding").alias(f"vector_{c}")) for c in "ab")
    links = save(
        near.join(a, "a").join(b, "b").select("a", "b", "vector_a", "vector_b").mapInArrow(_verify(cosine), "a bigint, b bigint"), "vector-links"
    )
    sizes = distinct.select(F.col("rep").alias("b"), "copies")
    both = links.union(links.select("b", "a"))
    linked = both.join(sizes, "b").groupBy(F.col("a").alias("rep")).agg(F.sum("copies").alias("others"))
    components = connected_components(links).withColumnRenamed("node", "rep")
    found = copies.join(linked, "rep", "left").join(components, "rep", "left").select(
        "vec_id", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("links"), F.coalesce("component", "rep").alias("component")
    )
    return vectors.select("vec_id").join(found, "vec_id", "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "vec_id").alias("component_id")
    )


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-equal embeddings each vector belongs to; the first of each group is kept."""
    return similar_vectors(read_table(spark, tables_dir, "embeddings")).withColumn("kept", F.expr("vec_id = component_id"))
