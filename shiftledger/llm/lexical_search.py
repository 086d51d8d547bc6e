"""Rank documents for queries by the words they share, exactly, without scoring every document.

The index has a row per document: hashes of its terms and how often each occurs. A search
deals with shards of it. In a shard, the posting list of each term is clustered by how
similar its documents are, and each cluster (a block) keeps the highest impact of every
term among its documents. A query's score of that summary is a bound on its score of
each document in the block. A block is skipped only if even this bound is below the
score to beat. Lists whose terms together can't reach that score aren't read at all.

The score to beat begins as the k-th best of a small sample of the index, and rises from
shard to shard. Queries are sent to the index, which is never moved.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shiftledger.llm.arrow import map_batches
from shiftledger.llm.benchmark_overlap import member_of, words_of
from shiftledger.llm.storage import save
from shiftledger.llm.texts import blocks
from shiftledger.sources.tables import read_table

SHARD_ROWS = 4096
SHARD_TERMS = 2_000_000  # distinct terms of documents, for shards of long texts
BLOCK_ROWS = 32
SAMPLE_ROWS = 20_000  # documents that give the first scores to beat
PART_TERMS = 100_000  # terms of the queries that are sent to the index at once
GROUP_TERMS, GROUP_QUERIES = 4096, 256  # that a worker compares with a shard at once
SHARD_CELLS = 1 << 24  # of the table of a shard's documents and a group's terms
FOUND = "query bigint, doc_id bigint, score bigint"


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The different terms of each text, sorted by hash, and how often each occurs."""
    for batch in batches:
        for block in blocks(batch.column(1)):
            hashes, begins = words_of(block)
            owner = np.repeat(np.arange(len(begins) - 1), np.diff(begins))
            order = np.lexsort((hashes, owner))
            hashes, owner = hashes[order], owner[order]
            new = np.flatnonzero(np.append(True, (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])) if len(hashes) else [])
            edges = pa.array(np.searchsorted(owner[new], np.arange(len(begins))).astype(np.int32))
            counts = np.diff(np.append(new, len(hashes))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(block.first, block.last - block.first), pa.array(np.diff(begins)),
                 pa.ListArray.from_arrays(edges, pa.array(hashes[new].view(np.int64))), pa.ListArray.from_arrays(edges, pa.array(counts))],
                names=["doc_id", "n_terms", "terms", "counts"],
            )


def build_index(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """A row (doc_id, n_terms, terms, counts) for each document that has terms, written to the shared storage.

    Terms are runs of letters, digits and characters beyond ASCII; upper and lower case
    ASCII letters are the same. Rows without an id are left out, as are null and empty texts.
    """
    rows = docs.where(docs[doc_id].isNotNull()).select(docs[doc_id].cast("long"), docs[text].cast("string"))
    found = map_batches(rows, _terms, "doc_id bigint, n_terms bigint, terms array<bigint>, counts array<int>")
    return save(found.where("n_terms > 0"), "terms")


@dataclass(frozen=True)
class QueryGroup:
    """Queries of bounded vocabulary: how often each has each term, times the term's weight."""

    names: np.ndarray  # numbers of the queries
    terms: np.ndarray  # sorted hashes
    weights: np.ndarray  # terms x queries, whole numbers
    directions: np.ndarray  # random ones, in which documents are compared


@dataclass(frozen=True)
class Corpus:
    documents: int
    terms: int


def _weight(documents: int, holding: int) -> int:
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def _impacts(counts: np.ndarray, n_terms: np.ndarray, corpus: Corpus) -> np.ndarray:
    """What a term adds to a document's score for each unit of its weight; less for each repeat and in long texts."""
    length = 75 + 25 * n_terms * corpus.documents // corpus.terms
    return 1_000_000_000 * counts // (1000 * counts + 12 * length)


class _Best:
    """The k best documents of each query of a group so far."""

    def __init__(self, queries: int, k: int, to_beat: np.ndarray) -> None:
        self.k, self.to_beat = k, to_beat.copy()
        self.found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in range(queries)]

    def add(self, query: int, ids: np.ndarray, scores: np.ndarray) -> None:
        good = scores >= self.to_beat[query]
        ids, scores = (np.concatenate(x) for x in zip(self.found[query], (ids[good], scores[good]), strict=True))
        best = np.lexsort((ids, -scores))[: self.k]
        self.found[query] = ids[best], scores[best]
        if len(best) == self.k:
            self.to_beat[query] = max(self.to_beat[query], scores[best[-1]])


def _blocks(members: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cluster the documents of a posting list around some of them; documents by block, and where blocks begin."""
    centres = places[members[::BLOCK_ROWS]]
    nearest = (places[members] @ centres.T).argmax(axis=1)
    order = np.argsort(nearest, kind="stable")
    return members[order], np.flatnonzero(np.append(True, np.diff(nearest[order]) > 0))


def _search_shard(group: QueryGroup, best: _Best, ids: np.ndarray, rows: np.ndarray, terms: np.ndarray, impacts: np.ndarray) -> None:
    """Update ``best`` with a shard, given by the impact of each term (a place in the group's) in each row."""
    table = np.zeros((len(ids), len(group.terms)), dtype=np.float32)
    table[rows, terms] = impacts  # below 2**24, so exact
    weights = group.weights.astype(np.float32)
    places = (table * weights.max(axis=1, initial=0)) @ group.directions
    places /= np.maximum(np.linalg.norm(places, axis=1, keepdims=True), 1e-9)

    # The lists that a query must read: without them, no document reaches the score to beat.
    highest = table.max(axis=0, initial=0)[:, None] * group.weights
    order = np.argsort(highest, axis=0, kind="stable")
    reach = np.cumsum(np.take_along_axis(highest, order, axis=0), axis=0)
    needed = np.zeros(highest.shape, dtype=bool)
    np.put_along_axis(needed, order, reach * (1 + 1e-9) >= np.maximum(best.to_beat, 1), axis=0)
    needed &= highest > 0

    competing = np.zeros((len(ids), len(group.names)), dtype=bool)
    by_term = np.argsort(terms, kind="stable")
    edges = np.searchsorted(terms[by_term], np.arange(len(group.terms) + 1))
    for term in np.flatnonzero(needed.any(axis=1)):
        asking = np.flatnonzero(needed[term])
        members, begins = _blocks(rows[by_term[edges[term] : edges[term + 1]]], places)
        summaries = np.maximum.reduceat(table[members], begins, axis=0)
        bounds = summaries @ weights[:, asking] * (1 + 1e-6 * (len(table[0]) + 10))  # more than rounding can take away
        alive = np.repeat(bounds >= best.to_beat[asking], np.diff(np.append(begins, len(members))), axis=0)
        competing[np.ix_(members, asking)] |= alive
    for query in np.flatnonzero(competing.any(axis=0)):
        rows = np.flatnonzero(competing[:, query])
        used = np.flatnonzero(group.weights[:, query])
        scores = table[np.ix_(rows, used)].astype(np.int64) @ group.weights[used, query]
        best.add(query, ids[rows[scores > 0]], scores[scores > 0])


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    held: list[pa.RecordBatch] = []
    for batch in batches:
        for start in range(0, len(batch), 256):
            held.append(batch.slice(start, 256))
            if sum(map(len, held)) >= SHARD_ROWS or sum(len(b.column(2).flatten()) for b in held) > SHARD_TERMS:
                yield pa.Table.from_batches(held)
                held = []
    if held:
        yield pa.Table.from_batches(held)


def _search(shared, corpus: Corpus, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = [(group, _Best(len(group.names), k, to_beat)) for group, to_beat in shared.value]
        for shard in _shards(batches):
            ids, n_terms = (shard[c].to_numpy() for c in ("doc_id", "n_terms"))
            terms, counts = (shard[c].combine_chunks() for c in ("terms", "counts"))
            rows = np.repeat(np.arange(len(ids)), terms.value_lengths().to_numpy())
            terms, counts = terms.flatten().to_numpy().view(np.uint64), counts.flatten().to_numpy().astype(np.int64)
            for group, best in groups:
                used, at = member_of(terms, group.terms)
                of, impacts = rows[used], _impacts(counts[used], n_terms[rows[used]], corpus)
                step = max(BLOCK_ROWS, SHARD_CELLS // max(1, len(group.terms)))
                for start in range(0, len(ids), step):
                    part = slice(*np.searchsorted(of, [start, start + step]))
                    _search_shard(group, best, ids[start : start + step], of[part] - start, at[part], impacts[part])
        for group, best in groups:
            for query, (ids, scores) in zip(group.names, best.found, strict=True):
                if len(ids):
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), query)), pa.array(ids), pa.array(scores)], names=["query", "doc_id", "score"])

    return run


def _count_holding(shared):
    """How many documents of a task hold each of the shared terms (sorted)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(shared.value), dtype=np.int64)
        for batch in batches:
            _, at = member_of(batch.column(0).flatten().to_numpy().view(np.uint64), shared.value)
            counts += np.bincount(at, minlength=len(counts))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(shared.value[used].view(np.int64)), pa.array(counts[used])], names=["term", "n"])

    return run


def _groups(queries: pa.Table, holding: dict[int, int], corpus: Corpus) -> Iterator[QueryGroup]:
    """Deal the queries (query, terms, counts) to groups of at most GROUP_TERMS different terms that documents hold."""
    names, held, seen = [], [], set()

    def group() -> QueryGroup:
        terms = np.array(sorted(seen), dtype=np.uint64)
        weights = np.zeros((len(terms), len(names)), dtype=np.int64)
        for column, counts in enumerate(held):
            for term, n in counts.items():
                weights[np.searchsorted(terms, np.uint64(term)), column] = n * _weight(corpus.documents, holding[term])
        return QueryGroup(np.array(names), terms, weights, np.random.RandomState(0).normal(size=(len(terms), 16)).astype(np.float32))

    for name, terms, counts in zip(*(queries[c].to_pylist() for c in ("query", "terms", "counts")), strict=True):
        known = {t % 2**64: n for t, n in zip(terms, counts, strict=True) if t % 2**64 in holding}
        if names and (len(names) == GROUP_QUERIES or len(seen | known.keys()) > GROUP_TERMS):
            yield group()
            names, held, seen = [], [], set()
        names.append(name)
        held.append(known)
        seen |= known.keys()
    if names:
        yield group()


def _ranked(found: DataFrame, k: int) -> DataFrame:
    best_first = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)


def search(index: DataFrame, queries: DataFrame, k: int = 20, item_id: str = "item_id", text: str = "text", part_terms: int = PART_TERMS) -> DataFrame:
    """The ``k`` documents of ``index`` that score highest for each row of ``queries``: (item_id, rank, doc_id, score).

    A query's terms count as often as it repeats them. Rare terms weigh more, and a document
    gains less from each repeat and from a term in a long text. Only scores above 0 are
    returned; equal ones rank by doc_id. A query that is null or has no terms finds nothing,
    and rows that share an id are queries of their own.
    """
    spark = index.sparkSession
    n, terms = index.agg(F.count("*"), F.sum("n_terms")).first()
    corpus = Corpus(n, terms or 0)
    asked = save(queries.select(F.monotonically_increasing_id().alias("query"), F.col(item_id).alias("item_id"), F.col(text).cast("string").alias("text")), "queries")
    wanted = build_index(asked, doc_id="query").select(F.col("doc_id").alias("query"), "terms", "counts")
    parts = max(1, -(-(wanted.agg(F.sum(F.size("terms"))).first()[0] or 0) // part_terms))
    found = []
    for i in range(parts):
        part = wanted.where(F.pmod(F.xxhash64("query"), F.lit(parts)) == i).toArrow()
        known = spark.sparkContext.broadcast(np.unique(part["terms"].combine_chunks().flatten().to_numpy().view(np.uint64)))
        holding = map_batches(index.select("terms"), _count_holding(known), "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n"))
        groups = list(_groups(part, {t % 2**64: n for t, n in holding.collect()}, corpus))

        to_beat = [np.zeros(len(group.names), dtype=np.int64) for group in groups]
        sample = index.sample(min(1.0, SAMPLE_ROWS / max(1, n)), seed=0)
        first = map_batches(sample, _search(spark.sparkContext.broadcast(list(zip(groups, to_beat, strict=True))), corpus, k), FOUND)
        reached = {query: score for query, score in _ranked(first, k).where(F.col("rank") == k).select("query", "score").collect()}
        to_beat = [np.array([reached.get(query, 0) for query in group.names.tolist()], dtype=np.int64) for group in groups]
        found.append(map_batches(index, _search(spark.sparkContext.broadcast(list(zip(groups, to_beat, strict=True))), corpus, k), FOUND))
    together = found[0]
    for more in found[1:]:
        together = together.union(more)
    return _ranked(together, k).join(asked.select("query", "item_id"), "query").select("item_id", "rank", "doc_id", "score")


def rank_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty documents that have most in common with each benchmark item."""
    index = build_index(read_table(spark, tables_dir, "documents"))
    return search(index, read_table(spark, tables_dir, "benchmark"))
