"""Groups of texts with similar word n-grams, found exactly through a count-vector tree.

A text is the set of its distinct five-word shingles; two texts are linked when the
shared part is at least 80 % of the union. Comparing all pairs is out of the question,
so the work goes in steps that each lose no link:

1. *Blocks.* The shingles of a set are dealt into groups by hash. Linked sets differ
   in so few shingles that some group is equal in both, so only texts with an equal
   group are compared. Sets of nearly the same size use the same number of groups,
   chosen so that the chance to miss a link at the threshold is below 1e-6.
   Short texts use their smallest hashes instead, of which linked ones share one.
2. *Stars.* Each block's texts are compared with its hub, the smallest document id. This
   joins a large group of near copies with as many comparisons as it has members.
3. *Tree.* Where the texts around one hub are still in different groups, their counts of
   shingles per hash group are points in a packed R-tree. The overlap of two sets is at most the
   sum of the coordinate-wise minima of their counts; a tree node has the largest counts
   of its points, so whole subtrees are ruled out by the same sum.
4. *Check.* Pairs that survive are compared on their real shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftledger.llm.arrow import edges_of, map_batches, whole_groups
from shiftledger.llm.components import connected_components
from shiftledger.llm.storage import broadcast_if_small, save
from shiftledger.llm.texts import Block, blocks, combine, mix, word_hashes
from shiftledger.sources.tables import read_table

WORDS = 5
PERCENT = 80  # similarity from which two texts are linked
SMALL = 64  # sets up to this size are blocked by their smallest hashes
BAND = 1.5  # ratio of the largest to the smallest size of one band
DIMENSIONS = 128
FANOUT = 16
STAR_ROWS = 2000  # larger stars are split, and their parts compared pairwise


def shingle_sets(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text in ascending order, and where each text's begin."""
    words, rows = word_hashes(block)
    n = block.last - block.first
    hashes, at = combine(words, rows, tuple(range(WORDS)))
    begins = np.searchsorted(rows, np.arange(n + 1))
    short = np.flatnonzero((np.diff(begins) > 0) & (np.diff(begins) < WORDS))
    if len(short):  # texts with fewer words are one shingle
        whole = np.zeros(len(short), dtype=np.uint64)
        for k, row in enumerate(short):
            whole[k] = combine(words[begins[row] : begins[row + 1]], rows[begins[row] : begins[row + 1]],
                               tuple(range(begins[row + 1] - begins[row])))[0][0]
        hashes, at = np.concatenate([hashes, whole]), np.concatenate([at, short])
        order = np.argsort(at, kind="stable")
        hashes, at = hashes[order], at[order]
    begins = np.searchsorted(at, np.arange(n + 1))
    for a, b in zip(begins[:-1], begins[1:], strict=True):
        hashes[a:b].sort()
    first = np.ones(len(hashes), dtype=bool)
    first[1:] = (hashes[1:] != hashes[:-1]) | (at[1:] != at[:-1])
    return hashes[first], np.concatenate([[0], np.cumsum(first)])[begins]


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per text: the size of its set, a hash of the set and the counts per hash group."""
    for batch in batches:
        sizes, sets, counts = [], [], []
        for block in blocks(batch.column(1)):
            hashes, begins = shingle_sets(block)
            n = block.last - block.first
            rows = np.repeat(np.arange(n), np.diff(begins))
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes))])
            groups = rows * DIMENSIONS + (hashes >> np.uint64(57)).astype(np.int64)
            sizes.append(np.diff(begins))
            sets.append(mix(sums[begins[1:]] - sums[begins[:-1]]).view(np.int64))
            counts.append(np.bincount(groups, minlength=n * DIMENSIONS).astype(np.int32))
        points = pa.FixedSizeBinaryArray.from_buffers(
            pa.binary(4 * DIMENSIONS), len(batch), [None, pa.py_buffer(np.concatenate(counts))]
        ).cast(pa.binary()) if len(batch) else pa.array([], pa.binary())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(np.concatenate([[0], *sizes])[1:], pa.int64()),
             pa.array(np.concatenate([np.zeros(1, np.int64), *sets])[1:]), points],
            names=["doc_id", "n_shingles", "set_hash", "counts"],
        )


@lru_cache(maxsize=256)
def _groups_of(band: int, percent: int) -> int:
    """How many groups the sets of a band are dealt into: some 16 stay equal at the threshold."""
    differing = 2 * SMALL * BAND**band * (100 - percent) / (100 + percent)
    groups = 2
    while groups * np.exp(-differing / groups) < 16:
        groups += max(1, groups // 16)
    return groups


def _block_keys(hashes: np.ndarray, begins: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The keys of the blocks that each set belongs to, with the set's index."""
    sizes = np.diff(begins)
    rows = np.repeat(np.arange(len(sizes)), sizes)
    n = sizes[rows]
    place = np.arange(len(hashes)) - begins[:-1][rows]
    small = (n * percent <= SMALL * 100) & (place <= n - -(-n * percent // 100))
    found, owners = [mix(hashes[small])], [rows[small]]
    band = np.ceil(np.log(np.maximum(sizes, 1) / SMALL) / np.log(BAND) - 1e-9).astype(np.int64)
    reaches_next = sizes * 100 > percent * SMALL * BAND ** np.maximum(band, 0)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes))])
    for level, member in ((band, band >= 1), (band + 1, (band >= 1) & reaches_next)):
        counts = np.array([_groups_of(int(k), percent) if ok else 0 for k, ok in zip(level, member, strict=True)], np.uint64)
        taken = np.flatnonzero(member[rows])
        if not len(taken):
            continue
        owner = rows[taken]
        group = ((hashes[taken] >> np.uint64(32)) * counts[owner]) >> np.uint64(32)
        first = np.ones(len(taken), dtype=bool)
        first[1:] = (group[1:] != group[:-1]) | (owner[1:] != owner[:-1])
        at = np.flatnonzero(first)
        ends = np.append(at[1:], len(taken)) - 1
        total = sums[taken[ends] + 1] - sums[taken[at]]
        found.append(mix(total + mix(level[owner[at]].astype(np.uint64) << np.uint64(32) | group[at])))
        owners.append(owner[at])
    return np.concatenate(found), np.concatenate(owners)


def _emit_blocks(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for block in blocks(batch.column(1)):
                keys, owners = _block_keys(*shingle_sets(block), percent)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.view(np.int64)), pa.array(ids[block.first : block.last][owners])], names=["block", "doc_id"]
                )

    return run


def _shared_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by (block, doc_id): each document that isn't its block's first, with that first one.

    Only one row is carried from batch to batch, however long a block is.
    """
    last_block = last_id = last_hub = None
    for batch in batches:
        keys, ids = (batch.column(i).to_numpy() for i in (0, 1))
        if not len(keys):
            continue
        starts = np.append(keys[0] != last_block, keys[1:] != keys[:-1])
        fresh = np.append(ids[0] != last_id, ids[1:] != ids[:-1])
        begin = np.maximum.accumulate(np.where(starts, np.arange(len(keys)), -1))
        hubs = ids[begin]
        if last_hub is not None:
            hubs = np.where(begin < 0, last_hub, hubs)
        member = ~starts & fresh & (ids != hubs)
        last_block, last_id, last_hub = keys[-1], ids[-1], hubs[-1]
        yield pa.RecordBatch.from_arrays([pa.array(hubs[member]), pa.array(ids[member])], names=["hub", "doc_id"])


class CountTree:
    """A packed R-tree over count vectors, searched by an upper bound of the overlap."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray, percent: int) -> None:
        self.percent = percent
        # Points of like size and like first coordinates lie together.
        self.order = np.lexsort((points[:, 1], points[:, 0], sizes * 8 // max(1, int(sizes.max(initial=1)))))
        self.levels = [(points[self.order], sizes[self.order])]
        while len(self.levels[-1][0]) > 1:
            corners, smallest = self.levels[-1]
            at = np.arange(0, len(corners), FANOUT)
            self.levels.append((np.maximum.reduceat(corners, at), np.minimum.reduceat(smallest, at)))

    def search(self, points: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, point) whose sets may be similar enough; none that are is left out."""
        query, node = np.arange(len(points)), np.zeros(len(points), dtype=np.int64)
        for level in range(len(self.levels) - 1, -1, -1):
            corners, smallest = self.levels[level]
            kept = np.zeros(len(query), dtype=bool)
            for a in range(0, len(query), 65536):  # bounds the memory
                q, p = query[a : a + 65536], node[a : a + 65536]
                kept[a : a + 65536] = may_be_similar(points[q], sizes[q], corners[p], smallest[p], self.percent)
            query, node = query[kept], node[kept]
            if level:
                query = np.repeat(query, FANOUT)
                node = (node[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                inside = node < len(self.levels[level - 1][0])
                query, node = query[inside], node[inside]
        return query, self.order[node]


def may_be_similar(a: np.ndarray, size_a: np.ndarray, b: np.ndarray, size_b: np.ndarray, percent: int) -> np.ndarray:
    """Whether the summed minima of the counts allow a large enough overlap."""
    bound = np.minimum(a, b).sum(axis=1, dtype=np.int64)
    return (100 + percent) * bound >= percent * (size_a + size_b)


def _points(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.int32).reshape(-1, DIMENSIONS)


def _tree_pairs(percent: int):
    """Candidate pairs of different components, from rows sorted by block part."""

    def pairs(table: pa.Table) -> pa.RecordBatch:
        keys = table["part"].to_numpy()
        edges = edges_of(keys)
        ids, groups, sizes = (table[c].to_numpy() for c in ("rep", "component", "n_shingles"))
        points = _points(table["counts"].combine_chunks())
        left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            if b - a > 1:
                tree = CountTree(points[a:b], sizes[a:b], percent)
                q, p = tree.search(points[a:b], sizes[a:b])
                apart = (groups[a:b][q] != groups[a:b][p]) & (ids[a:b][q] < ids[a:b][p])
                left.append(ids[a:b][q[apart]])
                right.append(ids[a:b][p[apart]])
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(left)), pa.array(np.concatenate(right))], names=["a", "b"])

    return lambda batches: map(pairs, whole_groups(batches))


def _verify(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar = np.zeros(len(batch), dtype=bool)
            for k in range(len(batch)):
                a, b = (shingle_sets(next(blocks(batch.column(c).slice(k, 1))))[0] for c in (2, 3))
                shared = len(np.intersect1d(a, b, assume_unique=True))
                similar[k] = 100 * shared >= percent * (len(a) + len(b) - shared)
            yield pa.RecordBatch.from_arrays([batch.column(i).filter(pa.array(similar)) for i in (0, 1)], names=["a", "b"])

    return run


def similar_groups(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Per doc_id of ``docs`` (doc_id, text): ``n_shingles``, ``component_id`` and ``n_rows``.

    ``component_id`` is the smallest doc_id reachable through links. Texts that are
    null, empty or without words have no shingles and no links. Rows that repeat a
    doc_id count as one document, linked through each of its texts; ``n_rows`` tells
    how many there are. Rows without a doc_id are left out.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL")
    described = save(
        docs.transform(map_batches, _describe, "doc_id bigint, n_shingles bigint, set_hash bigint, counts binary"), "shingle-sets"
    )
    equal = described.where("n_shingles > 0").groupBy("set_hash", "n_shingles").agg(
        F.min("doc_id").alias("rep"), F.first("counts").alias("counts")
    )
    sets = save(equal, "distinct-sets")
    same = save(
        described.join(sets.select("set_hash", "n_shingles", "rep"), ["set_hash", "n_shingles"]).select("doc_id", "rep"),
        "equal-sets",
    )
    shared = save(
        docs.transform(map_batches, _emit_blocks(percent), "block bigint, doc_id bigint")
        .repartition("block")
        .sortWithinPartitions("block", "doc_id")
        .transform(map_batches, _shared_blocks, "hub bigint, doc_id bigint")
        .distinct(),
        "shared-blocks",
    )
    hubs = same.select(F.col("doc_id").alias("hub"), F.col("rep").alias("hub_rep"))
    spokes = save(
        shared.join(hubs, "hub").join(same, "doc_id").where("hub_rep <> rep").select(F.col("hub_rep").alias("hub"), "rep").distinct(),
        "stars",
    )
    stars = spokes.select(F.least("hub", "rep").alias("a"), F.greatest("hub", "rep").alias("b")).distinct()
    members = spokes.union(spokes.select("hub", "hub").distinct())
    involved = save(members.select(F.col("rep").alias("doc_id")).distinct(), "candidates")
    texts = save(docs.join(broadcast_if_small(involved), "doc_id"), "candidate-texts")

    def verified(pairs: DataFrame) -> DataFrame:
        a, b = (texts.select(F.col("doc_id").alias(c), F.col("text").alias(f"text_{c}")) for c in "ab")
        return save(
            pairs.join(a, "a").join(b, "b").select("a", "b", "text_a", "text_b").transform(map_batches, _verify(percent), "a bigint, b bigint"),
            "links",
        )

    copies = same.where("doc_id <> rep").select(F.col("doc_id").alias("a"), F.col("rep").alias("b"))
    links = verified(stars).union(copies)
    first = save(connected_components(links), "star-components")

    named = members.join(first.withColumnRenamed("node", "rep"), "rep", "left")
    named = named.select("hub", "rep", F.coalesce("component", "rep").alias("component"))
    mixed = (
        named.groupBy("hub").agg(F.count("*").alias("n"), F.min("component").alias("low"), F.max("component").alias("high"))
        .where("low < high").select("hub", F.ceil(F.col("n") / STAR_ROWS).cast("int").alias("parts"))
    )
    own, other = F.pmod(F.xxhash64("rep"), F.col("parts")), F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    parts = (
        named.join(mixed, "hub").select("hub", "rep", "component", own.alias("own"), other.alias("other"))
        .select(F.xxhash64("hub", F.least("own", "other"), F.greatest("own", "other")).alias("part"), "rep", "component")
        .join(sets.select("rep", "n_shingles", "counts"), "rep")
        .select("part", "rep", "component", "n_shingles", "counts")
    )
    rest = (
        parts.repartition("part").sortWithinPartitions("part")
        .transform(map_batches, _tree_pairs(percent), "a bigint, b bigint").distinct().join(stars, ["a", "b"], "left_anti")
    )
    # The first components stand for all links found so far.
    stars_found = first.select(F.col("node").alias("a"), F.col("component").alias("b"))
    components = connected_components(stars_found.union(verified(rest)))
    result = described.groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles"), F.count("*").alias("n_rows"))
    return result.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"), "n_rows"
    )


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return similar_groups(read_table(spark, tables_dir, "documents")).select("doc_id", "n_shingles", "component_id")
