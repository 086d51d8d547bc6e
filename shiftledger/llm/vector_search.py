"""Exact top-k inner products with MaxScore.

Components are terms and a vector's components are their impacts. For a query, each
term's contribution lies between two bounds taken from the shard. The terms with the
widest bounds are essential: their postings are traversed for every vector. That gives
each vector a score it surely reaches, and the k-th best of these is the score to beat.
The other terms are probed only for vectors that can still beat it. Results of the
shards are merged. Vectors and queries are dealt into a grid of shards and query
blocks of bounded size, so that all vectors meet all queries without a join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shiftledger.llm.arrow import edges_of, whole_groups
from shiftledger.sources.tables import read_table

SHARD_ROWS = 8192
QUERY_ROWS = 1024
STEP = 16  # terms that are looked up at once


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Lists of numbers as rows, filled up with zeros on the right."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), lengths.max(initial=0)))
    out[np.arange(out.shape[1]) < lengths[:, None]] = column.flatten().to_numpy()
    return out


def best_of_shard(query: np.ndarray, vectors: np.ndarray, low: np.ndarray, high: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows that may be among the k best for ``query``, with their full scores.

    ``low`` and ``high`` bound each component over the shard.
    """
    least, most = np.minimum(query * low, query * high), np.maximum(query * low, query * high)
    terms = np.argsort(least - most, kind="stable")
    spread = np.append(np.cumsum((most - least)[terms][::-1])[::-1], 0.0)  # what terms from here on can add
    rows, sure = np.arange(len(vectors)), np.full(len(vectors), least.sum())
    for at in range(0, len(terms), STEP):
        probed = terms[at : at + STEP]
        sure = sure + vectors[np.ix_(rows, probed)] @ query[probed] - least[probed].sum()
        if len(rows) > k:
            to_beat = np.partition(sure, len(sure) - k)[len(sure) - k]
            competitive = sure + spread[min(at + STEP, len(terms))] >= to_beat
            rows, sure = rows[competitive], sure[competitive]
    return rows, sure


def _search(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches):
            edges = edges_of(table.column(0).to_numpy())
            for a, b in zip(edges[:-1], edges[1:], strict=True):
                cell = table.slice(a, b - a)
                ids, asks, values = cell["vec_id"].to_numpy(), cell["asks"].to_numpy(), matrix(cell["vector"])
                vectors, names = np.asfortranarray(values[~asks]), ids[~asks]
                found = [[], [], []]
                if len(vectors):
                    low, high = vectors.min(axis=0), vectors.max(axis=0)
                    for name, query in zip(ids[asks], values[asks], strict=True):
                        rows, scores = best_of_shard(query, vectors, low, high, k + 1)  # one may be the query itself
                        rows, scores = rows[names[rows] != name], scores[names[rows] != name]
                        best = np.lexsort((names[rows], -scores))[:k]
                        for column, value in zip(found, (np.full(len(best), name), names[rows[best]], scores[best]), strict=True):
                            column.append(value)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([np.zeros(0), *x]).astype(np.int64)) if i == 2 else pa.array(np.concatenate([np.zeros(0, np.int64), *x]))
                     for i, x in enumerate(found)], names=["query_id", "vec_id", "score"],
                )

    return run


def top_k(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` best inner products of each query among all other rows of ``vectors`` (vec_id, vector).

    ``vector`` holds whole numbers, as doubles. Equal scores rank by the smaller vec_id.
    Rows that are null in either column take no part; missing components count as zero.
    """
    vectors = vectors.where("vec_id IS NOT NULL AND vector IS NOT NULL").dropDuplicates(["vec_id"])
    asking = vectors.where(is_query)
    n, queries = vectors.count(), asking.count()
    shards, parts = max(1, -(-n // SHARD_ROWS)), max(1, -(-queries // QUERY_ROWS))
    spread = F.xxhash64("vec_id")

    def dealt(rows: DataFrame, asks: bool) -> DataFrame:
        own, others = F.pmod(spread, F.lit(parts if asks else shards)), F.explode(F.sequence(F.lit(0), F.lit((shards if asks else parts) - 1)))
        rows = rows.select("vec_id", "vector", own.alias("own"), others.alias("other"))
        shard, part = ("other", "own") if asks else ("own", "other")
        return rows.select((F.col(shard) * parts + F.col(part)).cast("long").alias("cell"), F.lit(asks).alias("asks"), "vec_id", "vector")

    found = (
        dealt(vectors, False).union(dealt(asking, True)).repartition("cell").sortWithinPartitions("cell", "vec_id")
        .mapInArrow(_search(k), "query_id bigint, vec_id bigint, score bigint")
    )
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def usable(vector: str) -> Column:
    """Whether a vector has components, all of them finite numbers."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce((F.size(vector) > 0) & ~bad, F.lit(False))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five closest vectors to every fiftieth embedding, by inner product in steps of 1/256."""
    rows = read_table(spark, tables_dir, "embeddings").where(usable("embedding"))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    return top_k(rows.select("vec_id", whole.alias("vector")), F.col("vec_id") % 50 == 0)
