"""Align the tokens that two tokenizers make of the same texts.

Both token sequences spell the same bytes. Where a token of either ends at the same byte,
the texts are cut into groups: the smallest stretches that both tokenizers encode on
their own. Every token of a group is linked with every token of the other side. How many
documents link two ids tells which tokens of the vocabularies stand for each other.

Within a task this works on flat arrays of all tokens: running sums turn their lengths into
ends, which ascend, so a search in one side's ends finds the common ones. Joins and groupings
of Arrow tables make and count the links of larger groups. Spark adds up the partial counts of
the tasks.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shiftledger.llm.arrow import map_batches, with_text_columns
from shiftledger.llm.byte_bpe import SPLIT, Codec
from shiftledger.llm.storage import save
from shiftledger.sources.tables import read_table

RANKS_FILE = "byte_bpe_50k.tiktoken"
PIECES_FILE = "piece_bpe_32k.model"
HELD_PAIRS = 2_000_000  # pairs that a task gathers before it counts them
PART_PAIRS = 4_000_000  # different pairs whose counts a worker holds, at 17 bytes each
SPACE = "\u2581"  # how pieces write a space
LONG_SPACE = re.compile(r"\s{50000}")
ALIGNED = "n_a bigint, n_b bigint, n_groups bigint, groups string, links array<struct<a:int,b:int,n:bigint>>"


class Codecs(NamedTuple):
    """Both tokenizers, and the bytes of each of their tokens by id."""

    a: tiktoken.Encoding
    a_spaces: Codec  # the same, for texts with very long runs of white space, where the other one fails
    b: sentencepiece.SentencePieceProcessor
    a_bytes: pa.Array
    b_bytes: pa.Array


@lru_cache(maxsize=1)
def _codecs(ranks: bytes, pieces: bytes) -> Codecs:
    """One pair of codecs for each worker process, from the contents of the two files."""
    tokens = {base64.b64decode(token): int(i) for token, i in (line.split() for line in ranks.splitlines() if line)}
    a_bytes = [b""] * (max(tokens.values()) + 1)
    for token, i in tokens.items():
        a_bytes[i] = token
    b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
    names = [b.id_to_piece(i) for i in range(b.get_piece_size())]
    b_bytes = [bytes([int(x[3:5], 16)]) if b.is_byte(i) else x.replace(SPACE, " ").encode() for i, x in enumerate(names)]
    return Codecs(
        tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=tokens, special_tokens={}), Codec(tokens), b,
        pa.array(a_bytes, pa.large_binary()), pa.array(b_bytes, pa.large_binary()),
    )


def _lists(offsets: np.ndarray, values: pa.Array) -> pa.Array:
    return pa.LargeListArray.from_arrays(pa.array(offsets, pa.int64()), values)


def _edges(counts: np.ndarray) -> np.ndarray:
    return np.append(0, np.cumsum(counts, dtype=np.int64))


def _token_lists(found: list[list[int]]) -> pa.Array:
    ids = array("i")
    for tokens in found:
        ids.fromlist(tokens)
    return _lists(_edges([len(tokens) for tokens in found]), pa.array(np.array(ids, np.int32)))


def _joined(tokens: pa.Array, token_bytes: pa.Array) -> pa.Array:
    """The bytes that each list of tokens spells. Taken one after another, they are joined already."""
    if not len(tokens.values):
        return pa.array([b""] * len(tokens), pa.large_binary())
    _, ends, data = token_bytes.take(tokens.values).buffers()
    ends = np.frombuffer(ends, np.int64)[tokens.offsets.to_numpy()]
    return pa.Array.from_buffers(pa.large_binary(), len(tokens), [None, pa.py_buffer(ends), data])


def _ends(ids: pa.Array, token_bytes: pa.Array) -> np.ndarray:
    """Where each token ends in the bytes of all tokens."""
    return np.cumsum(pc.binary_length(token_bytes).to_numpy()[ids.to_numpy()])


def _kinds(ids: pa.Array, group: np.ndarray, name: str) -> pa.Table:
    """The different ids of each group, and how often each one is there."""
    rows = pa.table({"group": group, name: ids}).group_by(["group", name], use_threads=False)
    return rows.aggregate([([], "count_all")]).rename_columns(["group", name, f"n_{name}"])


def _links(a: pa.Array, b: pa.Array, n_a: np.ndarray, n_b: np.ndarray, document: np.ndarray) -> pa.Table:
    """Linked ids of each document, sorted by document; ``n_a`` and ``n_b`` are the tokens of each group."""
    groups, single = np.arange(len(n_a)), (n_a == 1) & (n_b == 1)
    alone_a, alone_b = np.repeat(single, n_a), np.repeat(single, n_b)
    pairs = pa.table({"group": groups[single], "a": a.filter(pa.array(alone_a)), "b": b.filter(pa.array(alone_b)), "n": np.ones(single.sum(), np.int64)})
    left = _kinds(a.filter(pa.array(~alone_a)), np.repeat(groups, n_a)[~alone_a], "a")
    right = _kinds(b.filter(pa.array(~alone_b)), np.repeat(groups, n_b)[~alone_b], "b")
    both = left.join(right, "group", join_type="inner", use_threads=False)
    both = pa.table({"group": both["group"], "a": both["a"], "b": both["b"], "n": pc.multiply(both["n_a"], both["n_b"])})
    pairs = pa.concat_tables([pairs, both])
    pairs = pairs.set_column(0, "document", pa.array(document[pairs["group"].to_numpy()]))
    summed = pairs.group_by(["document", "a", "b"], use_threads=False).aggregate([("n", "sum")])
    return summed.take(np.argsort(summed["document"].to_numpy(), kind="stable"))


def _encode(codecs: Codecs, text: str) -> list[int]:
    if len(text) > 50_000 and LONG_SPACE.search(text):
        return codecs.a_spaces.encode(text).tolist()
    return codecs.a.encode_ordinary(text)


def _align(column: pa.Array, codecs: Codecs) -> list[pa.Array]:
    texts = column.cast(pa.large_binary()).fill_null(b"")
    strings = [t.as_py().decode("utf-8", "replace") for t in texts]
    a = _token_lists([_encode(codecs, " " + t) if t else [] for t in strings])
    b = _token_lists(codecs.b.encode(strings, num_threads=1))
    spelt = pc.binary_join_element_wise(pa.scalar(b"", pa.large_binary()), texts, pa.scalar(b" ", pa.large_binary()))
    same = pc.greater(pc.binary_length(texts), 0)
    for tokens, token_bytes in ((a, codecs.a_bytes), (b, codecs.b_bytes)):
        same = pc.and_(same, pc.equal(_joined(tokens, token_bytes), spelt))
    kept = np.flatnonzero(same.to_numpy(zero_copy_only=False))
    a, b = a.take(pa.array(kept)), b.take(pa.array(kept))

    a_ids, b_ids = pc.list_flatten(a), pc.list_flatten(b)
    # Both sides spell the same bytes, document after document, so equal ends are in the same document.
    a_ends, b_ends = _ends(a_ids, codecs.a_bytes), _ends(b_ids, codecs.b_bytes)
    at = np.searchsorted(b_ends, a_ends)
    places = np.flatnonzero(b_ends[at] == a_ends)
    n_a, n_b = np.diff(places, prepend=-1), np.diff(at[places], prepend=-1)
    document = kept[pc.list_parent_indices(a).to_numpy()[places]]
    sides = [pc.binary_join(_lists(_edges(n), ids.cast(pa.large_string())), pa.scalar(",", pa.large_string())) for n, ids in ((n_a, a_ids), (n_b, b_ids))]
    n_groups = np.bincount(document, minlength=len(column))
    groups = pc.binary_join(_lists(_edges(n_groups), pc.binary_join_element_wise(*sides, pa.scalar("|", pa.large_string()))), pa.scalar(";", pa.large_string()))

    links = _links(a_ids, b_ids, n_a, n_b, document)
    fields = pa.StructArray.from_arrays([links[c].combine_chunks() for c in ("a", "b", "n_sum")], names=["a", "b", "n"])
    edges = np.searchsorted(links["document"].to_numpy(), np.arange(len(column) + 1)).astype(np.int32)
    counts = [np.bincount(document, weights=n, minlength=len(column)).astype(np.int64) for n in (n_a, n_b)]
    return [pa.array(counts[0]), pa.array(counts[1]), pa.array(n_groups), groups.cast(pa.string()), pa.ListArray.from_arrays(pa.array(edges), fields)]


def align(docs: DataFrame, text: str = "text", folder: str | None = None) -> DataFrame:
    """``docs`` with the aligned tokens of tokenizers A (byte-level BPE) and B (pieces with byte fallback).

    Both encode the text after a space. Adds the number of tokens ``n_a`` and ``n_b``, and

    * ``n_groups`` and ``groups``: the ids of each group, as ``a1,a2|b1;a3|b2,b3``;
    * ``links``: linked ids with the number of their links.

    Texts that are null or empty have no tokens, and neither have those that a tokenizer
    doesn't spell byte for byte. Columns with one of the new names are replaced.
    ``folder`` holds the files of the tokenizers; it defaults to TOKENIZER_DIR.
    """
    folder = folder or os.environ["TOKENIZER_DIR"]
    contents = []
    for name in (RANKS_FILE, PIECES_FILE):
        with open(os.path.join(folder, name), "rb") as file:
            contents.append(file.read())
    shared = docs.sparkSession.sparkContext.broadcast(contents)
    return with_text_columns(docs, text, ALIGNED, lambda column: _align(column, _codecs(*shared.value)))


def _pair(links: pa.Array) -> pa.Array:
    """Both ids of each link in one number."""
    ids = [links.field(c).cast(pa.int64()) for c in ("a", "b")]
    return pc.bit_wise_or(pc.shift_left(ids[0], pa.scalar(32, pa.int64())), ids[1])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many documents of a task each pair is linked."""

    def told(held: list[pa.Array]) -> Iterator[pa.RecordBatch]:
        rows = pa.table({"pair": pa.chunked_array(held, pa.int64())}).group_by("pair", use_threads=False)
        yield from rows.aggregate([([], "count_all")]).rename_columns(["pair", "n"]).to_batches()

    held: list[pa.Array] = []
    for batch in batches:
        held.append(_pair(batch.column(0).flatten()))
        if sum(map(len, held)) > HELD_PAIRS:
            yield from told(held)
            held = []
    yield from told(held)


def count_links(aligned: DataFrame) -> DataFrame:
    """Per linked pair of ids: in how many documents it is, and whether no id of B is in more with this id of A."""
    counts = map_batches(aligned.select("links"), _count, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n"))
    a = F.shiftright("pair", 32)
    return counts.withColumn("best", F.col("n") == F.max("n").over(Window.partitionBy(a)))


def with_link_counts(aligned: DataFrame, part_pairs: int = PART_PAIRS) -> DataFrame:
    """``aligned`` with ``n_links``, ``n_best`` and ``count_sum``, by the counts over all its rows.

    ``n_best`` are the links to the token of B that is linked with their token of A in most
    documents, and ``count_sum`` adds up the number of documents over all links. The counts are sent to
    the documents; if there are more than ``part_pairs``, in several parts, one after another.
    """
    counts = save(count_links(aligned), "link-counts")
    parts = max(1, -(-counts.count() // part_pairs))
    n_links = F.aggregate("links", F.lit(0).cast("long"), lambda n, link: n + link["n"])
    out = aligned.withColumns({"n_links": n_links, "n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")})
    for i in range(parts):
        part = counts.where(F.pmod(F.xxhash64("pair"), F.lit(parts)) == i).toArrow().sort_by("pair")
        shared = out.sparkSession.sparkContext.broadcast([part[c].to_numpy() for c in ("pair", "n", "best")])

        def compute(column: pa.Array, shared=shared) -> list[pa.Array]:
            pairs, n, best = shared.value
            links = column.flatten()
            wanted, times = _pair(links).to_numpy(), links.field("n").to_numpy()
            at = np.minimum(np.searchsorted(pairs, wanted), max(len(pairs) - 1, 0))
            times = times * (pairs[at] == wanted) if len(pairs) else times * 0
            edges = column.offsets.to_numpy() - column.offsets[0].as_py()
            sums = [_edges(times * x[at])[edges] if len(pairs) else np.zeros(len(edges), np.int64) for x in (best, n)]
            return [pa.array(np.diff(x).astype(np.int64)) for x in sums]

        out = with_text_columns(out, "links", "__best bigint, __sum bigint", compute, of=None).withColumns(
            {"n_best": F.col("n_best") + F.col("__best"), "count_sum": F.col("count_sum") + F.col("__sum")}
        ).drop("__best", "__sum")
        out = save(out, "rated-links") if i + 1 < parts else out
    return out


def document_alignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document, and how usual that is in all documents."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = save(align(docs).select("doc_id", "n_a", "n_b", "n_groups", digest.alias("groups_sha256"), "links"), "aligned-tokens")
    return with_link_counts(aligned).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
