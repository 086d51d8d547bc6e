"""Find the passages of benchmark items that occur in documents, word for word.

Every ten consecutive words of an item are a window; an item of fewer words is one window.
A document that holds a window holds all of its shingles (three consecutive words), so it
is enough to look for one of them: the one that is rarest in the documents. Where it
occurs, its place in the window says where the whole window would have to begin. If it
fits into the text there, all its words are compared at once, by their common hash.

The windows are sent to where the documents are, which are never moved. A benchmark of
more windows than a worker should hold is looked up in parts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftledger.llm.arrow import edges_of, map_batches, with_text_columns
from shiftledger.llm.storage import broadcast_if_small, save
from shiftledger.llm.texts import Block, blocks, mix, powers, word_hashes
from shiftledger.sources.tables import read_table

WINDOW = 10
SHINGLE = 3
PART_WINDOWS = 1_000_000  # distinct windows that a worker holds, at some 50 bytes each

# Letters, digits and all characters beyond ASCII make up words; anything else is a gap.
WORD_BYTES = np.full(256, 32, dtype=np.uint8)
for _first, _last in ((48, 57), (65, 90), (97, 122), (128, 255)):
    WORD_BYTES[_first : _last + 1] = np.arange(_first, _last + 1)

HITS = "n_words bigint, hits array<struct<begin:int,end:int>>, items array<string>"


def words_of(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word, and where the words of each text begin."""
    hashes, rows = word_hashes(block._replace(data=WORD_BYTES[block.data]))
    return hashes, np.searchsorted(rows, np.arange(block.last - block.first + 1))


class Spans:
    """Hashes of any run of consecutive words, each found in a single step."""

    def __init__(self, hashes: np.ndarray) -> None:
        up, self.down = powers(len(hashes) + 1)
        self.sums = np.append(np.zeros(1, np.uint64), np.cumsum(hashes * up[:-1]))

    def at(self, begins: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
        return mix((self.sums[begins + sizes] - self.sums[begins]) * self.down[begins] + np.asarray(sizes).astype(np.uint64))


def member_of(values: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``values`` are in ``known`` (sorted), and where the first such entry is."""
    if not len(known):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    bits = np.uint64(64 - max(16, len(known).bit_length() + 3))
    likely = np.zeros(1 << int(64 - bits), dtype=bool)  # spares most values the search
    likely[known >> bits] = True
    places = np.flatnonzero(likely[values >> bits])
    at = np.minimum(np.searchsorted(known, values[places]), len(known) - 1)
    same = known[at] == values[places]
    return places[same], at[same]


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every window of every item, with the hashes of its shingles in order."""
    for batch in batches:
        for block in blocks(batch.column(1)):
            hashes, begins = words_of(block)
            sizes = np.minimum(np.diff(begins), WINDOW)
            counts = np.where(sizes > 0, np.diff(begins) - sizes + 1, 0)
            owner = np.repeat(np.arange(len(sizes)), counts)
            start = begins[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
            size, spans = sizes[owner], Spans(hashes)
            shingle = np.minimum(size, SHINGLE)
            n = size - shingle + 1
            edges = np.append(0, np.cumsum(n))
            inner = np.arange(edges[-1]) - np.repeat(edges[:-1], n)
            shingles = spans.at(np.repeat(start, n) + inner, np.repeat(shingle, n))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(owner + block.first)), pa.array(spans.at(start, size).view(np.int64)), pa.array(size.astype(np.int32)),
                 pa.ListArray.from_arrays(pa.array(edges.astype(np.int32)), pa.array(shingles.view(np.int64)))],
                names=["item", "window", "size", "shingles"],
            )


def _count_shingles(shared):
    """How often each of the shared shingles (sorted) occurs in the texts of a task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        counts = np.zeros(len(known), dtype=np.int64)
        for batch in batches:
            for block in blocks(batch.column(0)):
                hashes, begins = words_of(block)
                spans = Spans(hashes)
                for size in range(1, SHINGLE + 1):
                    places, at = member_of(spans.at(np.arange(max(0, len(hashes) - size + 1)), size), known)
                    inside = np.searchsorted(begins, places, side="right") == np.searchsorted(begins, places + size - 1, side="right")
                    counts += np.bincount(at[inside], minlength=len(known))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(known[used].view(np.int64)), pa.array(counts[used])], names=["shingle", "n"])

    return run


@dataclass(frozen=True)
class WindowIndex:
    """Distinct windows, sorted by their rarest shingle, and the items that each is from."""

    shingles: np.ndarray
    places: np.ndarray  # of the shingle in its window
    sizes: np.ndarray
    windows: np.ndarray
    item_edges: np.ndarray  # where the items of each window begin in item_of
    item_of: np.ndarray
    items: pa.Array


def _index(docs: DataFrame, windows: DataFrame) -> WindowIndex:
    """Choose the shingle of each window by which documents are searched for it."""
    spark = docs.sparkSession
    single = windows.dropDuplicates(["window"]).select("window", "size", F.posexplode("shingles").alias("place", "shingle"))
    known = single.select("shingle").distinct().toArrow()["shingle"].to_numpy().view(np.uint64)
    counts = map_batches(docs, _count_shingles(spark.sparkContext.broadcast(np.sort(known))), "shingle bigint, n bigint")
    counts = counts.groupBy("shingle").agg(F.sum("n").alias("n"))
    rarest = F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "place", "shingle")).alias("rarest")
    chosen = single.join(counts, "shingle", "left").groupBy("window", "size").agg(rarest)
    found = chosen.select("window", "size", "rarest.place", "rarest.shingle").toArrow()
    window, size, place, shingle = (c.to_numpy() for c in found.columns)
    order = np.argsort(shingle.view(np.uint64), kind="stable")

    owners = windows.where("item IS NOT NULL").select("window", "item").distinct().toArrow()
    items = owners["item"].combine_chunks().dictionary_encode()
    by_window = np.argsort(window)
    of = by_window[np.searchsorted(window, owners["window"].to_numpy(), sorter=by_window)] if len(window) else np.zeros(0, np.int64)
    rank = np.empty(len(order), dtype=np.int64)
    rank[order] = np.arange(len(order))
    by_rank = np.argsort(rank[of], kind="stable")
    return WindowIndex(
        shingle.view(np.uint64)[order], place[order], size[order], window.view(np.uint64)[order],
        np.searchsorted(rank[of][by_rank], np.arange(len(order) + 1)), items.indices.to_numpy()[by_rank], items.dictionary,
    )


def _occurrences(index: WindowIndex, hashes: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where windows begin among the words, and which windows."""
    spans, text_of = Spans(hashes), np.repeat(np.arange(len(begins) - 1), np.diff(begins))
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for size in np.unique(np.minimum(index.sizes, SHINGLE)):
        places, at = member_of(spans.at(np.arange(max(0, len(hashes) - size + 1)), size), index.shingles)
        while len(places):
            start = places - index.places[at]
            text = text_of[places]
            fits = (start >= begins[text]) & (start + index.sizes[at] <= begins[text + 1])
            start, window = start[fits], at[fits]
            same = spans.at(start, index.sizes[window]) == index.windows[window]
            found.append((start[same], window[same]))
            more = (at + 1 < len(index.shingles)) & (index.shingles[np.minimum(at + 1, len(index.shingles) - 1)] == index.shingles[at])
            places, at = places[more], at[more] + 1
    starts, windows = (np.concatenate(x) for x in zip(*found, strict=True))
    return starts, windows


def _pairs(left: np.ndarray, right: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs, sorted; ``right`` is below ``width``."""
    return np.divmod(np.unique(left * max(width, 1) + right), max(width, 1))


def _look_up(docs: DataFrame, index: WindowIndex, text: str) -> DataFrame:
    """``docs`` with the columns of HITS, for the windows of one index."""
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def compute(column: pa.Array) -> list[pa.Array]:
        index = shared.value
        n_words, n_runs, n_items, runs, items = ([np.zeros(0, np.int64)] for _ in range(5))
        runs = [np.zeros((0, 2), np.int64)]
        for block in blocks(column):
            hashes, begins = words_of(block)
            starts, windows = _occurrences(index, hashes, begins)
            size, texts = len(hashes) + 1, len(begins) - 1
            covers = np.bincount(starts, minlength=size) - np.bincount(starts + index.sizes[windows], minlength=size)
            hit = np.append(np.cumsum(covers)[:-1] > 0, False)
            edge = np.zeros(size, dtype=bool)  # a run never goes on into the next text
            edge[begins] = True
            first = np.flatnonzero(hit & (edge | ~np.append(False, hit[:-1])))
            last = np.flatnonzero(hit[:-1] & (edge[1:] | ~hit[1:])) + 1
            owner = np.searchsorted(begins, first, side="right") - 1
            of_text, window = _pairs(np.searchsorted(begins, starts, side="right") - 1, windows, len(index.windows))
            count = np.diff(index.item_edges)[window]
            place = np.repeat(index.item_edges[window] - np.cumsum(count) + count, count) + np.arange(count.sum())
            item_text, item = _pairs(np.repeat(of_text, count), index.item_of[place], len(index.items))
            n_words.append(np.diff(begins))
            n_runs.append(np.bincount(owner, minlength=texts))
            n_items.append(np.bincount(item_text, minlength=texts))
            runs.append(np.stack([first - begins[owner], last - begins[owner]], axis=1))
            items.append(item)
        begin, end = np.concatenate(runs).astype(np.int32).T
        offsets = [pa.array(np.append(0, np.cumsum(np.concatenate(n))).astype(np.int32)) for n in (n_runs, n_items)]
        return [
            pa.array(np.concatenate(n_words)),
            pa.ListArray.from_arrays(offsets[0], pa.StructArray.from_arrays([pa.array(begin), pa.array(end)], names=["begin", "end"])),
            pa.ListArray.from_arrays(offsets[1], index.items.take(pa.array(np.concatenate(items)))),
        ]

    return with_text_columns(docs, text, HITS, compute)


def _joined(runs: Column) -> Column:
    """Runs of words in order, those that touch or overlap as one."""
    return F.aggregate(
        F.array_sort(runs), F.slice(runs, 1, 0),
        lambda done, run: F.when(
            F.coalesce(F.try_element_at(done, F.lit(-1))["end"] >= run["begin"], F.lit(False)),
            F.concat(F.slice(done, F.lit(1), F.size(done) - 1), F.array(F.struct(
                F.element_at(done, -1)["begin"].alias("begin"), F.greatest(F.element_at(done, -1)["end"], run["end"]).alias("end")))),
        ).otherwise(F.concat(done, F.array(run))),
    )


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, text: str = "text", part_windows: int = PART_WINDOWS) -> DataFrame:
    """``docs`` with ``n_words``, ``hits`` and ``items``, for the windows of ``benchmark`` (item_id, text).

    ``hits`` are the runs of words (begin, end; from 0, end exclusive) that windows cover,
    ``items`` the distinct ids, as strings, of the items they are from. Upper and lower case
    ASCII letters are the same. Null and empty texts have no words: such documents are hit
    by nothing, such items hit nothing. Items that share an id count as one, and an item
    without an id marks words but is not listed. Columns of ``docs`` named like the three
    new ones are replaced.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), F.col("text").cast("string"))
    windows = save(map_batches(items, _windows, "item string, window bigint, size int, shingles array<bigint>"), "windows")
    texts = docs.select(F.col(text).cast("string").alias("text"))
    parts = max(1, -(-windows.count() // part_windows))
    if parts == 1:
        return _look_up(docs, _index(texts, windows), text)

    # The first part is looked up for the rows themselves, the others for their texts.
    part, key = F.pmod("window", F.lit(parts)), [F.sha2(F.coalesce(docs[text].cast("string"), F.lit("")), 256).alias("__key")]
    first = _look_up(docs.select("*", *key), _index(texts, windows.where(part == 0)), text)
    others = [
        save(_look_up(docs.select(docs[text].alias("text"), *key), _index(texts, windows.where(part == i)), "text")
             .where("size(hits) > 0").select("__key", "hits", "items").dropDuplicates(["__key"]), "hits")
        for i in range(1, parts)
    ]
    more = others[0]
    for other in others[1:]:
        more = more.union(other)
    more = save(more.groupBy("__key").agg(*(F.flatten(F.collect_list(c)).alias(f"__{c}") for c in ("hits", "items"))), "hits")
    found = first.join(broadcast_if_small(more, 100_000), "__key", "left").withColumns({
        "hits": F.when(F.col("__hits").isNull(), F.col("hits")).otherwise(_joined(F.concat("hits", "__hits"))),
        "items": F.when(F.col("__items").isNull(), F.col("items")).otherwise(F.array_distinct(F.concat("items", "__items"))),
    })
    return found.drop("__key", "__hits", "__items")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document are passages of benchmark items, and of which ones."""
    found = benchmark_hits(read_table(spark, tables_dir, "documents").select("doc_id", "text"), read_table(spark, tables_dir, "benchmark"))
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, run: n + run["end"] - run["begin"])
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"), "hits", "items",
    )
