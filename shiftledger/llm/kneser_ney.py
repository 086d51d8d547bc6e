"""Perplexity of texts under an interpolated modified Kneser-Ney trigram model.

Counting starts with the trigrams. Each distinct one adds to its context (its first two
words) and counts once for the pair of its last two, as pairs do for single words; only
the pair that begins a text keeps its count. Equal
keys are summed before every shuffle, so a frequent word or pair sends at most one entry
from each task.

Each shard of the counts is written once, as arrays sorted by hash, to the storage that
the cluster shares. Workers map these files into memory, so a lookup reads only the pages
it needs and workers of one machine share them. Lookups are sorted first, and thus walk
through the arrays in order. Keys are 64-bit hashes of all words of an n-gram, which deal
them evenly to the shards.

Most n-grams of a large corpus are distinct, and shuffled at once they would take several
times the room of the texts. So they are counted in parts, by the middle word of a
trigram, and the shuffled rows of a part are removed before the next one begins. Both
pairs of a trigram hold its middle word, so a part has all that counts for its pairs.
Trigrams are dealt to the shard of their last two words. It has all that counts for
these pairs too, which therefore need no shuffle of their own.
"""

from __future__ import annotations

import mmap
import os
import resource
import sys
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftledger.llm.arrow import edges_of, map_batches, whole_groups, with_text_columns
from shiftledger.llm.storage import save, shuffles_removed_early
from shiftledger.llm.texts import Block, blocks, mix, word_hashes
from shiftledger.session import new_run_folder
from shiftledger.sources.tables import read_table

BEGIN, END = mix(np.array([1001, 1002], dtype=np.uint64))
SHARD_BYTES = 8 << 20  # of text for each shard of the counts
SEEN_ONCE = np.array([1, 1, 0, 0])  # figures of a context that one word follows, once
PART_BITS = 2  # the logarithm of the number of parts that a large corpus is counted in
PART_SHARD_BITS = 2  # a part has so many shards at least, as a logarithm
SCORED_BYTES = 4 << 20  # of text whose n-grams are looked up at once
HELD_ROWS = 1_000_000  # distinct n-grams that a counting task gathers before it passes them on
PACKING = pa.Codec("zstd", compression_level=3)  # finds equal words further apart than Spark's own compression
ORDER = 3
WORDS, CONTEXTS = 0, ORDER  # tables: words, n-grams by their length, and CONTEXTS + length
# Newer Python versions can map a file without keeping it open. Either way a worker stays below the usual system limits.
CLOSED_FILES = {"trackfd": False} if sys.version_info >= (3, 13) else {}
MAPPED_FILES = 30_000 if CLOSED_FILES else resource.getrlimit(resource.RLIMIT_NOFILE)[0] // 2
ROWS = "shard bigint, words binary, counts binary, figures array<bigint>"


@dataclass(frozen=True)
class TrigramModel:
    """Where the sorted arrays are, and the figures that hold for all of them."""

    folder: str
    shard_bits: int
    part_bits: int
    tokens: int
    vocabulary: int
    discounts: tuple[tuple[float, float, float], ...]  # for n-grams of 1, 2 and 3 words
    places: tuple[int, int, int, int]  # distinct pairs, and words that follow one, two, and more different words


def _tokens(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens, every text closed by an end token, and where each text's begin."""
    words, rows = word_hashes(block)
    n = block.last - block.first
    begins = np.searchsorted(rows, np.arange(n + 1)) + np.arange(n + 1)
    tokens = np.full(begins[-1], END, dtype=np.uint64)
    tokens[np.arange(len(words)) + rows] = words
    return tokens, begins


def _grams(tokens: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Each token in the last column, after the two before it; BEGIN stands before a text."""
    grams = np.full((len(tokens), ORDER), BEGIN, dtype=np.uint64)
    place = np.arange(len(tokens)) - np.repeat(begins[:-1], np.diff(begins))
    for back in range(ORDER):
        inside = np.flatnonzero(place >= back)
        grams[inside, ORDER - 1 - back] = tokens[inside - back]
    return grams


def _keys(grams: np.ndarray, part_bits: int, last: int | None = None) -> np.ndarray:
    """Hashes of n-grams, or of their words before ``last``, that begin with the part of the n-gram's middle word."""
    used = grams[:, :last]
    keys = np.full(len(grams), used.shape[1], dtype=np.uint64)
    for words in used.T:
        keys = mix(keys ^ words)
    if part_bits:
        keys = keys >> np.uint64(part_bits) | _parts(grams, part_bits) << np.uint64(64 - part_bits)
    return keys


def _trigram_keys(grams: np.ndarray, shard_bits: int, part_bits: int) -> np.ndarray:
    """Hashes of trigrams that begin with the shard of the pair of their last two words."""
    rest = np.uint64(64 - shard_bits)
    return _keys(grams[:, 1:], part_bits) >> rest << rest | _keys(grams, 0) >> np.uint64(shard_bits)


def _parts(grams: np.ndarray, part_bits: int) -> np.ndarray:
    return _middle(grams) >> np.uint64(64 - part_bits) if part_bits else np.zeros(len(grams), np.uint64)


def _middle(grams: np.ndarray) -> np.ndarray:
    """The middle word of trigrams, which is the first of the pairs that end them."""
    return grams[:, (grams.shape[1] - 1) // 2]


def _merge(keys: np.ndarray, words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort by key and sum the counts of equal keys."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    at = edges_of(keys)[:-1]
    return keys[at], words[order[at]], np.add.reduceat(counts[order], at)


def _dealt(table: int, shard_bits: int, keys: np.ndarray, words: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """Merged entries of a table, as one row for each shard."""
    keys, words, counts = _merge(keys, words, counts)
    shards = (keys >> np.uint64(64 - shard_bits)).astype(np.int64)
    edges = edges_of(shards)
    columns: list[list[bytes]] = [[], []]
    for a, b in zip(edges[:-1], edges[1:], strict=True):
        part, weights = words[a:b], counts[a:b]
        if part.ndim > 1 and part.shape[1] > 1:  # equal words side by side compress well
            order = np.lexsort((part[:, -1], _middle(part)))
            part, weights = part[order], weights[order]
        for column, values in zip(columns, (part, weights), strict=True):
            column.append(PACKING.compress(values.T.tobytes(), asbytes=True))
    return pa.RecordBatch.from_arrays(
        [pa.array(shards[edges[:-1]] + (table << shard_bits)), *(pa.array(c, pa.binary()) for c in columns),
         pa.nulls(len(edges) - 1, pa.list_(pa.int64()))],
        names=["shard", "words", "counts", "figures"],
    )


def _gathered(column: pa.ChunkedArray, kind: type, width: int) -> np.ndarray:
    """The rows of several arrays that were stored column by column."""
    packed = (pa.CompressedInputStream(pa.BufferReader(x.as_buffer()), PACKING.name) for x in column)
    return np.concatenate([np.frombuffer(x.read(), kind).reshape(width, -1).T for x in packed])


def _count(shard_bits: int, part_bits: int, part: int):
    """Count the trigrams with a middle word of one part, and the words of that part."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[tuple[np.ndarray, np.ndarray, np.ndarray]]] = {WORDS: [], ORDER: []}

        def told(table: int) -> Iterator[pa.RecordBatch]:
            if held[table]:
                entries = [np.concatenate(x) for x in zip(*held[table], strict=True)]
                held[table] = []
                yield _dealt(table, shard_bits, *entries)

        for batch in batches:
            for block in blocks(batch.column(0)):
                grams = _grams(*_tokens(block))
                for table, words in ((WORDS, grams[:, -1:]), (ORDER, grams)):
                    words = words[_parts(words, part_bits) == part]
                    if len(words):
                        keys = _keys(words, part_bits) if table == WORDS else _trigram_keys(words, shard_bits, part_bits)
                        held[table].append(_merge(keys, words, np.ones(len(words), np.int64)))
                    if sum(len(k) for k, _, _ in held[table]) > HELD_ROWS:
                        yield from told(table)
        yield from told(WORDS)
        yield from told(ORDER)

    return run


class StoredCounts:
    """Rows of counts. Few of them differ, so each different row is stored once, and its number for every key."""

    def __init__(self, numbers: np.ndarray, rows: np.ndarray):
        self.numbers, self.rows = numbers, rows

    def __getitem__(self, at):
        keys, *columns = at if isinstance(at, tuple) else (at,)
        return self.rows[(self.numbers[keys], *columns)]


def _store(folder: str, name: str, keys: np.ndarray, counts: np.ndarray) -> None:
    """Write sorted keys and their counts as one file, under its final name only when it is complete: tasks may be repeated."""
    os.makedirs(folder, exist_ok=True)
    counts = counts.reshape(len(keys), -1).astype(np.int64)
    _, first, numbers = np.unique(_keys(counts.view(np.uint64), 0), return_index=True, return_inverse=True)
    numbers = numbers.astype(np.min_scalar_type(len(first) - 1))
    part = f"{folder}/{name}.{uuid.uuid4().hex}.part"
    with open(part, "wb") as file:
        for array in (np.array([len(keys), len(first), counts.shape[1], numbers.itemsize]), keys, counts[first], numbers):
            array.tofile(file)
    os.replace(part, f"{folder}/{name}")


@lru_cache(maxsize=MAPPED_FILES)
def stored_counts(folder: str, name: str) -> tuple[np.ndarray, StoredCounts] | None:
    """The sorted keys and the counts of one shard of a table, mapped into memory; None if it has no entries."""
    try:
        with open(f"{folder}/{name}", "rb") as file:
            data = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ, **CLOSED_FILES)
    except FileNotFoundError:
        return None
    n, different, columns, width = (int(x) for x in np.frombuffer(data, np.int64, 4))
    rows_at = 32 + 8 * n
    rows = np.frombuffer(data, np.int64, different * columns, rows_at).reshape(different, columns)
    numbers = np.frombuffer(data, f"u{width}", n, rows_at + rows.nbytes)
    return np.frombuffer(data, np.uint64, n, 32), StoredCounts(numbers, rows)


def _spectrum(counts: np.ndarray) -> list[int]:
    """How many counts there are, their sum, and how many are 1, 2, 3 and 4."""
    return [len(counts), int(counts.sum()), *(int((counts == k).sum()) for k in (1, 2, 3, 4))]


def _kinds(counts: np.ndarray) -> np.ndarray:
    """What an n-gram adds to its context: its count, and whether that is 1, 2, or more."""
    return np.stack([counts, counts == 1, counts == 2, counts > 2], axis=1).astype(np.int64)


def _write_shards(folder: str, shard_bits: int, part_bits: int, unfinished: int | None = None):
    """Write each shard, from rows sorted by shard; pass on its figures, its contexts and the next shorter n-grams.

    Shards of the table ``unfinished`` are summed and passed on, since other parts add to them.
    """

    def shard(number: int, rows: pa.Table) -> Iterator[pa.RecordBatch]:
        table, place = number >> shard_bits, number & ((1 << shard_bits) - 1)
        if table > CONTEXTS:
            words = _gathered(rows["words"], np.uint64, 1)[:, 0]
            keys, _, counts = _merge(words, words, _gathered(rows["counts"], np.int64, 4))
            if table == CONTEXTS + ORDER:  # most are seen once, which the pairs tell as well
                told = (counts != SEEN_ONCE).any(axis=1)
                keys, counts = keys[told], counts[told]
            if len(keys):
                _store(folder, f"{table}-{place}", keys, counts)
            return
        words, counts = _gathered(rows["words"], np.uint64, max(table, 1)), _gathered(rows["counts"], np.int64, 1)[:, 0]
        if table == unfinished:
            yield _dealt(table, shard_bits, _keys(words, part_bits), words, counts)
        else:
            yield from counted(table, place, words, counts)

    def counted(table: int, place: int, words: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        keys = _trigram_keys(words, shard_bits, part_bits) if table == ORDER else _keys(words, part_bits)
        keys, words, counts = _merge(keys, words, counts)
        if len(keys):
            _store(folder, f"{table}-{place}", keys, counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array([(table << shard_bits) + place]), pa.nulls(1, pa.binary()), pa.nulls(1, pa.binary()),
             pa.array([[table, *_spectrum(counts)]], pa.list_(pa.int64()))],
            names=["shard", "words", "counts", "figures"],
        )
        if table > 1:
            contexts = _keys(words, part_bits, -1)
            yield _dealt(CONTEXTS + table, shard_bits, contexts, contexts, _kinds(counts))
            # Nothing stands before a text's first word, so its pair with BEGIN keeps its own count.
            shorter, counts = words[:, 1:], np.where(words[:, 1] == BEGIN, counts, 1)
            if table == ORDER:
                yield from counted(table - 1, place, shorter, counts)
            else:
                yield _dealt(table - 1, shard_bits, _keys(shorter, part_bits), shorter, counts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches):
            numbers = rows["shard"].to_numpy()
            edges = edges_of(numbers)
            for a, b in zip(edges[:-1], edges[1:], strict=True):
                group = rows.slice(a, b - a)
                if group["figures"].null_count:
                    yield from shard(int(numbers[a]), group)
                else:  # of a table that is written already
                    yield from group.to_batches()

    return run


def _discounts(ones: int, twos: int, threes: int, fours: int) -> tuple[float, float, float]:
    """What is taken off counts of 1, 2, and 3 or more; usual values where there are too few to tell."""
    if not (ones and twos and threes):
        return 0.5, 1.0, 1.5
    y = ones / (ones + 2 * twos)
    found = 1 - 2 * y * twos / ones, 2 - 3 * y * threes / twos, 3 - 4 * y * fours / threes
    return tuple(float(np.clip(d, 0.05, k + 0.95)) for k, d in enumerate(found))


def train(docs: DataFrame, text: str = "text") -> TrigramModel:
    """Count all texts of ``docs``; null texts count as empty, and an empty text is one end token.

    The shared storage must be a folder that workers can open as files.
    """
    spark = docs.sparkSession
    root = urlparse(new_run_folder(spark, "ngrams"))
    if root.scheme not in ("", "file"):
        raise ValueError(f"workers can't map files of {root.geturl()} into memory")
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    bits = max(1, int(size // SHARD_BYTES).bit_length())
    part_bits = min(PART_BITS, max(0, bits - PART_SHARD_BITS))

    def write(rows: DataFrame, unfinished: int | None = None) -> DataFrame:
        rows = rows.repartition(1 << (bits - part_bits), "shard").sortWithinPartitions("shard")
        return map_batches(rows, _write_shards(root.path, bits, part_bits, unfinished), ROWS)

    summed = []
    with shuffles_removed_early(spark):
        for part in range(1 << part_bits):
            rows = map_batches(docs.select(F.col(text).cast("string")), _count(bits, part_bits, part), ROWS)
            for _ in ("n-grams", "their contexts"):
                rows = write(rows, unfinished=1)
            summed.append(save(rows, "ngram-sums"))
    # Single words follow pairs of all parts, so they are written last.
    rows = write(reduce(DataFrame.union, summed))
    told = rows.select([F.col("figures")[i].alias(str(i)) for i in range(7)])
    figures = {k: [0] * 6 for k in range(ORDER + 1)}
    for table, *sums in told.groupBy("0").agg(*(F.sum(str(i)) for i in range(1, 7))).collect():
        figures[table] = sums
    words, places, ones, twos, *_ = figures[1]
    return TrigramModel(
        root.path, bits, part_bits, figures[WORDS][1], figures[WORDS][0], tuple(_discounts(*figures[k][2:]) for k in range(1, ORDER + 1)),
        (places, ones, twos, words - ones - twos),
    )


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, and the place of each key among them."""
    return np.unique(keys, return_inverse=True)


def _look_up(model: TrigramModel, table: int, distinct: tuple[np.ndarray, np.ndarray], width: int = 1) -> np.ndarray:
    """Counts of each key; 0 for those that the model lacks."""
    keys, key_of = distinct
    out = np.zeros((len(keys), width), dtype=np.int64)
    shards = (keys >> np.uint64(64 - model.shard_bits)).astype(np.int64)
    edges = edges_of(shards) if len(keys) else [0]
    for a, b in zip(edges[:-1], edges[1:], strict=True):
        stored = stored_counts(model.folder, f"{table}-{shards[a]}")
        if stored is not None:
            known, counts = stored
            at = np.minimum(np.searchsorted(known, keys[a:b]), len(known) - 1)
            found = np.flatnonzero(known[at] == keys[a:b])
            out[a + found] = counts[at[found]]
    return out[key_of]


def _discount(counts: np.ndarray, discounts: tuple[float, float, float]) -> np.ndarray:
    return np.maximum(counts - np.array([0.0, *discounts])[np.minimum(counts, 3)], 0)


def score(docs: DataFrame, model: TrigramModel, text: str = "text") -> DataFrame:
    """``docs`` with the log10 probability of each whole text under the model and under add-one word counts.

    Adds ``n_tokens`` (words and the end), ``n_known`` (tokens seen in training),
    ``log10_probability``, ``log10_unigram`` and ``perplexity``. A null text is empty.
    """

    begin = _distinct(_keys(np.array([[BEGIN]]), model.part_bits))

    def seen_before(n: int, grams: np.ndarray, begins: np.ndarray, words: tuple[np.ndarray, np.ndarray], shorter: np.ndarray) -> np.ndarray:
        """Figures of the contexts of n-grams; ``shorter`` has the counts of the next shorter ones that end with each token."""
        if n == 1:
            return np.array([model.places])
        if n == 2:  # the context is the word before
            seen = np.roll(_look_up(model, CONTEXTS + n, words, 4), 1, axis=0)
            seen[begins[:-1]] = _look_up(model, CONTEXTS + n, begin, 4)
            return seen
        seen = _look_up(model, CONTEXTS + n, _distinct(_keys(grams, model.part_bits, -1)), 4)
        known = np.roll(shorter, 1) > 0
        known[begins[:-1]] = model.tokens > 0
        seen[known & (seen[:, 0] == 0)] = SEEN_ONCE
        return seen

    def judge(tokens: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        grams = _grams(tokens, begins)
        words = _distinct(_keys(grams[:, -1:], model.part_bits))
        counts = _look_up(model, WORDS, words)[:, 0]
        unigram = np.log10((counts + 1) / (model.tokens + model.vocabulary + 1))
        chance = np.full(len(tokens), 1 / (model.vocabulary + 1))
        keys = {
            1: lambda: words,
            2: lambda: _distinct(_keys(grams[:, 1:], model.part_bits)),
            ORDER: lambda: _distinct(_trigram_keys(grams, model.shard_bits, model.part_bits)),
        }
        found = counts
        for n, discounts in enumerate(model.discounts, 1):
            seen = seen_before(n, grams, begins, words, found)
            found = _look_up(model, n, keys[n]())[:, 0]
            total = np.maximum(seen[:, 0], 1)
            backoff = np.where(seen[:, 0] > 0, seen[:, 1:] @ np.array(discounts) / total, 1.0)
            chance = _discount(found, discounts) / total + backoff * chance
        return counts > 0, unigram, np.log10(chance)

    def compute(column: pa.Array) -> list[pa.Array]:
        columns: list[list[np.ndarray]] = [[np.zeros(0)] for _ in range(4)]
        for block in blocks(column, SCORED_BYTES):
            tokens, begins = _tokens(block)
            columns[0].append(np.diff(begins))
            for out, values in zip(columns[1:], judge(tokens, begins), strict=True):
                out.append(np.add.reduceat(values.astype(np.float64), begins[:-1]))
        n, known, unigram, trigram = map(np.concatenate, columns)
        return [pa.array(n.astype(np.int64)), pa.array(known.astype(np.int64)), pa.array(trigram), pa.array(unigram),
                pa.array(10 ** np.minimum(-trigram / np.maximum(n, 1), 300))]

    return with_text_columns(
        docs, text, "n_tokens bigint, n_known bigint, log10_probability double, log10_unigram double, perplexity double", compute
    )


def document_perplexity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document, under a model that never sees a seventh of the documents."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    model = train(docs.where(~held_out))
    return score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        F.col("log10_unigram").alias("base_score"), F.col("log10_probability").alias("score"), "perplexity",
    )
