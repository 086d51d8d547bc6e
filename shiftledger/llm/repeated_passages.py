"""Removal of passages that occur more than once, to the byte, within or across texts.

A byte goes when a string of 200 bytes that covers it starts anywhere else too.
Finding those strings takes two steps:

1. *Anchors.* Of every 200-byte string, the position of its smallest 100-byte hash is
   kept. Equal strings have equal anchors at equal places, so only texts around an
   anchor that occurs twice can hold a repeated string. The surroundings of most such
   anchors are equal as a whole, which a hash of them tells. The others go on.
2. *Column-wise suffix order.* The surroundings that are left are documents of equal
   length, aligned on their anchor. They are sorted from their last column to the
   first. Each round puts one more symbol in front of every document's suffix, which
   updates the order of the suffixes (by a stable sort on the new symbol, as in a
   Burrows-Wheeler transform) and the lengths of their common prefixes. A suffix that
   shares 200 bytes with a neighbour starts a repeated string.

Aligned documents never need the suffixes of other columns, so a round costs as much
as there are documents, where a transform of the whole collection would grow with each
round. The rounds run over sorted Spark partitions, in batches of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shiftledger.llm.arrow import map_batches, whole_groups
from shiftledger.llm.storage import save
from shiftledger.llm.texts import Block, blocks, mix, powers, prefix_hashes
from shiftledger.sources.tables import read_table

LENGTH = 200
SEED = 100  # bytes that an anchor's hash covers
REACH = LENGTH - SEED  # how far before its anchor a string may start
SEARCH_ROWS = 20_000  # surroundings that are sorted at once
PART_ROWS = 2_000  # more surroundings of one anchor are split


def _anchors(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions of the anchors in a block, their hashes, and each one's text index."""
    data = block.data
    n = len(data) - SEED + 1
    nothing = np.zeros(0, np.int64)
    if len(data) < LENGTH:
        return nothing, nothing.astype(np.uint64), nothing
    sums = prefix_hashes(data)
    seeds = mix((sums[SEED:] - sums[:-SEED]) * powers(n)[1])
    # Smallest seed, and the first place of it, of the REACH + 1 seeds from each start.
    ranked = (seeds & ~np.uint64(0xFFFFF)) | (np.arange(n, dtype=np.uint64) & np.uint64(0xFFFFF))
    if n > 0xFFFFF:  # a single very long text: places no longer fit in the low bits
        return _anchors_of_long_text(block, seeds)
    low, width = ranked, 1
    while width * 2 <= REACH + 1:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    rest = REACH + 1 - width
    low = np.minimum(low[: len(low) - rest], low[rest:])
    starts = np.arange(len(low))
    rows = np.searchsorted(block.starts, starts, side="right") - 1
    whole = starts + LENGTH <= block.starts[rows + 1]  # strings never run on into the next text
    places = (low[whole] & np.uint64(0xFFFFF)).astype(np.int64)
    if not len(places):
        return nothing, nothing.astype(np.uint64), nothing
    first = np.append(True, places[1:] != places[:-1])
    return places[first], seeds[places[first]], rows[whole][first]


def _anchors_of_long_text(block: Block, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The same for a text beyond a million bytes, in overlapping pieces."""
    step = 1 << 19
    places, at = [], 0
    while at + LENGTH <= len(block.data):
        piece = block.data[at : at + step + LENGTH - 1]
        places.append(_anchors(Block(0, 1, piece, np.array([0, len(piece)])))[0] + at)
        at += step
    found = np.unique(np.concatenate(places))
    return found, seeds[found], np.zeros(len(found), np.int64)


def _emit_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(0).to_numpy()
        for block in blocks(batch.column(1)):
            places, seeds, rows = _anchors(block)
            if not len(places):
                continue
            begin, end = block.starts[rows], block.starts[rows + 1]
            left, right = np.maximum(places - REACH, begin), np.minimum(places + LENGTH, end)
            sums, down = prefix_hashes(block.data), powers(len(block.data) + 1)[1]
            around = mix((sums[right] - sums[left]) * down[left] + (places - left).astype(np.uint64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(seeds.view(np.int64)), pa.array(around.view(np.int64)), pa.array(ids[block.first + rows]),
                 pa.array((places - begin).astype(np.int32))],
                names=["anchor", "around", "row_id", "place"],
            )


def _repeated_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by (anchor, around): what there is to do about each repeated anchor.

    ``equal``: another anchor has the same surroundings, so all of them are repeated.
    ``search``: the anchor has other surroundings too; one row of each kind is searched.
    A row is judged by its neighbours and the first row of its anchor, so no more than
    two rows wait for the next batch.
    """
    before, head, held = (None, None), None, None  # head: first row of the anchor, while not yet searched

    def judge(columns: list[np.ndarray], n: int) -> pa.RecordBatch:
        nonlocal before, head
        anchor, around, ids, places = columns
        first = np.append(anchor[:1] != before[0], anchor[1:] != anchor[:-1])
        fresh = first | np.append(around[:1] != before[1], around[1:] != around[:-1])
        equal = (~fresh | np.append(~fresh[1:], False))[:n]
        first, fresh = first[:n], fresh[:n]
        search = fresh & ~first
        begin = np.maximum.accumulate(np.where(first, np.arange(n), -1))
        heads = np.unique(begin[search])
        late = []  # an anchor's first row is searched once a second kind appears
        if len(heads) and heads[0] < 0:
            late, heads = [head] if head else [], heads[1:]
        search[heads] = True
        at = begin[-1]
        if at >= 0:
            head = None if search[at] else (ids[at], places[at])
        elif late:
            head = None
        before = (anchor[n - 1], around[n - 1])
        told, more = np.flatnonzero(equal | search), np.zeros(len(late), dtype=bool)
        late_ids, late_places = (np.array([x[i] for x in late], dtype=np.int64) for i in (0, 1))
        return pa.RecordBatch.from_arrays(
            [pa.array(np.append(ids[told], late_ids)), pa.array(np.append(places[told], late_places).astype(np.int32)),
             pa.array(np.append(equal[told], more)), pa.array(np.append(search[told], ~more))],
            names=["row_id", "place", "equal", "search"],
        )

    for batch in batches:
        if len(batch):
            columns = [batch.column(i).to_numpy() for i in range(4)]
            columns = columns if held is None else [np.append(a, b) for a, b in zip(held, columns, strict=True)]
            held = [c[-1:] for c in columns]
            if len(columns[0]) > 1:
                yield judge(columns, len(columns[0]) - 1)
    if held is not None:
        yield judge(held, 1)


def repeated_starts(segments: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """Which columns of which rows start a string of ``length`` bytes that another row has there too.

    ``segments`` holds one aligned document per row, as 16-bit symbols; symbols from
    256 on stand for the space outside a text and equal nothing.
    """
    rows, columns = segments.shape
    found = np.zeros((rows, columns - length + 1), dtype=bool)
    order = np.arange(rows)
    common = np.zeros(rows, dtype=np.int32)  # of each suffix with the one before it in the order
    for column in range(columns - 1, -1, -1):
        symbols = segments[order, column]
        moved = np.argsort(symbols, kind="stable")
        # Two suffixes that meet now share what all suffixes that lay between them shared.
        lowest = _minimum_between(common, moved)
        symbols, order = symbols[moved], order[moved]
        equal = np.append(False, (symbols[1:] == symbols[:-1]) & (symbols[1:] < 256))
        common = np.where(equal, lowest + 1, 0).astype(np.int32)
        if column < found.shape[1]:
            long = common >= length
            found[order[long | np.append(long[1:], False)], column] = True
    return found


def _minimum_between(common: np.ndarray, moved: np.ndarray) -> np.ndarray:
    """For each place of the new order: the least of ``common`` after the former suffix up to this one."""
    lowest = np.zeros(len(moved), dtype=np.int32)
    if len(moved) < 2:
        return lowest
    a, b = moved[:-1] + 1, moved[1:] + 1
    near = (b - a) == 1
    lowest[1:][near] = common[moved[1:][near]]
    far = np.flatnonzero(b > a + 1)
    if len(far):
        bounds = np.stack([a[far], b[far]], axis=1).ravel()
        lowest[1:][far] = np.minimum.reduceat(np.append(common, 0), bounds)[::2]
    return lowest


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The surroundings of the anchors listed with each text, aligned on the anchor."""
    frame = np.arange(-REACH, LENGTH)
    for batch in batches:
        ids, lists = batch.column(0), batch.column(2)
        for block in blocks(batch.column(1)):
            listed = lists.slice(block.first, block.last - block.first)
            rows = np.repeat(np.arange(len(listed)), np.diff(listed.offsets.to_numpy()))
            places = listed.flatten().to_numpy().astype(np.int64)
            sums, down = prefix_hashes(block.data), powers(len(block.data) + 1)[1]
            padded = np.concatenate([np.zeros(REACH, np.uint8), block.data, np.zeros(LENGTH, np.uint8)])
            for a in range(0, len(places), 10_000):
                row, place = rows[a : a + 10_000], places[a : a + 10_000]
                start = block.starts[row] + place
                seeds = mix((sums[start + SEED] - sums[start]) * down[start])
                segments = pa.py_buffer(padded[(start + REACH)[:, None] + frame])
                lead = np.maximum(REACH - place, 0)
                tail = np.minimum(block.starts[row + 1] - start + REACH, len(frame))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(seeds.view(np.int64)), ids.take(pa.array(block.first + row)), pa.array(place),
                     pa.array(lead), pa.array(tail),
                     pa.FixedSizeBinaryArray.from_buffers(pa.binary(len(frame)), len(row), [None, segments]).cast(pa.binary())],
                    names=["anchor", "row_id", "place", "lead", "tail", "segment"],
                )


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated strings among aligned surroundings, from rows sorted by part.

    Equal strings have one anchor, so parts can be searched together or apart. Parts of one
    anchor share surroundings; each is searched once, since a second copy would equal it.
    """

    def spans(table: pa.Table) -> pa.RecordBatch:
        table = table.take(np.unique(np.stack([table["row_id"], table["place"]]), axis=1, return_index=True)[1])
        ids, places, lead, tail = (table[c].to_numpy() for c in ("row_id", "place", "lead", "tail"))
        segments = np.frombuffer(b"".join(table["segment"].to_pylist()), np.uint8).reshape(-1, REACH + LENGTH)
        frame = np.arange(REACH + LENGTH)
        outside = (frame < lead[:, None]) | (frame >= tail[:, None])
        row, column = np.nonzero(repeated_starts(np.where(outside, np.uint16(256), segments)))
        first = np.append(True, (row[1:] != row[:-1]) | (column[1:] != column[:-1] + 1))[: len(row)]
        last = np.append(first[1:], True)[: len(row)]
        begin = places[row[first]] - REACH + column[first]
        end = places[row[last]] - REACH + column[last] + LENGTH
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (ids[row[first]], begin, end)], names=["row_id", "begin", "end"])

    return map(spans, whole_groups(batches, SEARCH_ROWS))


def _keep(column: pa.Array, spans: pa.Array) -> list[pa.Array]:
    """The bytes outside of the spans, how many went, and in how many runs."""
    kept, removed, runs = [], [], []
    ends = spans.to_pylist()
    for text, pairs in zip(column.cast(pa.large_binary()), ends, strict=True):
        raw, parts, at, n = text.as_py() or b"", [], 0, 0
        reached = -1
        for begin, end in sorted((max(0, p["begin"]), min(len(raw), p["end"])) for p in pairs or []):
            if begin > reached:
                parts.append(raw[at:begin])
                n += 1
            reached = at = max(reached, end)
        parts.append(raw[at:])
        kept.append(b"".join(parts))
        removed.append(len(raw) - len(kept[-1]))
        runs.append(n)
    return [pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64())]


def cut_repeats(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``kept`` (the bytes left), ``n_removed`` and ``n_spans``.

    Strings are judged on the texts as given, so every occurrence of a repeated string
    goes, not all but one. Null texts count as empty; texts under 200 bytes keep all.
    Rows may repeat: a row that occurs twice repeats all its strings.
    A cut may leave an incomplete UTF-8 character at its edge, hence bytes.
    """
    added = ["kept", "n_removed", "n_spans"]
    docs = docs.drop(*added)
    row_id = F.xxhash64(*[docs[c] for c in docs.columns if c != text and not c.startswith("__")], docs[text])
    texts = docs.select(row_id.alias("row_id"), docs[text].cast("string").alias("text"))
    anchors = (
        texts.transform(map_batches, _emit_anchors, "anchor bigint, around bigint, row_id bigint, place int")
        .repartition("anchor").sortWithinPartitions("anchor", "around")
    )
    marks = save(anchors.transform(map_batches, _repeated_anchors, "row_id bigint, place int, equal boolean, search boolean"), "anchors")

    searched = marks.where("search").groupBy("row_id").agg(F.collect_set("place").alias("places"))
    segments = save(
        texts.where(F.octet_length("text") >= LENGTH).join(searched, "row_id").select("row_id", "text", "places")
        .transform(map_batches, _segments, "anchor bigint, row_id bigint, place bigint, lead bigint, tail bigint, segment binary"),
        "segments",
    )
    # An anchor with very many kinds of surroundings is searched in pairs of parts.
    parts = segments.groupBy("anchor").count().where(F.col("count") > PART_ROWS).select(
        "anchor", F.ceil(F.col("count") * 2 / PART_ROWS).cast("int").alias("parts")
    )
    n = F.coalesce("parts", F.lit(1))
    own = F.pmod(F.xxhash64("row_id", "place"), n)
    other = F.explode(F.when(n == 1, F.array(F.lit(0))).otherwise(F.filter(F.sequence(F.lit(0), n - 1), lambda x: x != own)))
    dealt = segments.join(parts, "anchor", "left").select("*", own.alias("own"), other.alias("other")).select(
        F.xxhash64("anchor", F.least("own", "other"), F.greatest("own", "other")).alias("part"),
        "row_id", "place", "lead", "tail", "segment",
    )
    found = dealt.repartition("part").sortWithinPartitions("part").transform(map_batches, _search, "row_id bigint, begin bigint, end bigint")

    equal = marks.where("equal").select("row_id", (F.col("place").cast("long") - REACH).alias("begin"), (F.col("place").cast("long") + LENGTH).alias("end"))
    spans = equal.union(found).groupBy("row_id").agg(F.collect_set(F.struct("begin", "end")).alias("__spans"))
    return _apply(docs, row_id, text, spans)


def _apply(docs: DataFrame, row_id, text: str, spans: DataFrame) -> DataFrame:
    names = [*docs.columns, "kept", "n_removed", "n_spans"]
    joined = docs.withColumn("__row", row_id).join(spans.withColumnRenamed("row_id", "__row"), "__row", "left").drop("__row")
    at = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *_keep(batch.column(at), batch.column(len(names) - 3))], names=names)

    schema = StructType([*docs.schema.fields, *StructType.fromDDL("kept binary, n_removed bigint, n_spans bigint").fields])
    return joined.transform(map_batches, run, schema)


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document is repeated text, and a digest of what is left."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return cut_repeats(docs).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_removed",
        "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
    )
