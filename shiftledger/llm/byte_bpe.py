"""Byte-level BPE as a lazily built finite-state transducer, and streaming decoding.

The transducer reads a piece of text byte by byte. Its state is the string of bytes
read but not yet told as tokens. A token is told as soon as no continuation can change
it: a later token can only start where the bytes read so far end, or where the rest of
them begins some token of the vocabulary; once the encodings up to all these places
begin with the same token, it is final. The lookahead is thus bounded by the longest
token. States and their transitions are made when they are first met and then kept.

This rests on a property of BPE: every part of an encoding is the encoding of its own
bytes, so what follows a final token is encoded as if the token weren't there.
"""

from __future__ import annotations

import base64
import codecs
import os
from collections.abc import Iterable, Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftledger.llm.arrow import with_text_columns
from shiftledger.sources.tables import read_table

# Pieces of text that are encoded on their own: contractions, words, numbers, signs, spaces.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
KEPT_PIECES = 200_000  # encodings of pieces that a worker remembers
KEPT_STATES = 120_000


class _Memo(dict):
    """A dictionary that computes what it lacks, and forgets what went unused for longest.

    When it is full, its entries become the old ones; those used again come back.
    """

    def __init__(self, compute, size: int) -> None:
        super().__init__()
        self.compute, self.size, self.old = compute, size, {}

    def __missing__(self, key):
        value = self.old.pop(key, None)
        if value is None:
            value = self.compute(key)
        if len(self) >= self.size:
            self.old = dict(self)
            self.clear()
        self[key] = value
        return value


class Transducer:
    """Encodes pieces by the ranks of a vocabulary (token bytes to id)."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.coded = {token: np.int32(i).tobytes() for token, i in ranks.items()}
        self.begins = {token[:n] for token in ranks for n in range(1, len(token))}
        self.steps = _Memo(self._step, KEPT_STATES)
        self.firsts = _Memo(lambda text: len(self.merge(text)[0]), KEPT_STATES)
        self.rests = _Memo(self._rest, KEPT_STATES)

    def merge(self, piece: bytes) -> list[bytes]:
        """The encoding by definition: merge the neighbours of the lowest rank until none is left."""
        rank, never = self.ranks.get, 1 << 40
        parts = [piece[i : i + 1] for i in range(len(piece))]
        pairs = [rank(piece[i : i + 2], never) for i in range(len(piece) - 1)]
        while pairs and (lowest := min(pairs)) < never:
            at = pairs.index(lowest)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del pairs[at]
            if at:
                pairs[at - 1] = rank(parts[at - 1] + parts[at], never)
            if at < len(pairs):
                pairs[at] = rank(parts[at] + parts[at + 1], never)
        return parts

    def _step(self, key: tuple[bytes, int]) -> tuple[bytes, bytes]:
        """The next state, and the ids told on the way as 32-bit integers."""
        pending, told = key[0] + bytes([key[1]]), b""
        while pending and pending not in self.begins:
            live = [i for i in range(1, len(pending)) if pending[i:] in self.begins]
            sizes = {self.firsts[pending[:i]] for i in (*live, len(pending))}
            if len(sizes) > 1:
                break
            size = sizes.pop()
            told += self.coded[pending[:size]]
            pending = pending[size:]
        return pending, told

    def _rest(self, pending: bytes) -> bytes:
        """The ids of what is pending when the piece ends."""
        return b"".join(map(self.coded.__getitem__, self.merge(pending))) if pending else b""

    def encode(self, piece: bytes) -> bytes:
        """The ids of one piece, as 32-bit integers."""
        if piece in self.coded:
            return self.coded[piece]
        pending, out, steps = b"", [], self.steps
        for byte in piece:
            pending, told = steps[pending, byte]
            if told:
                out.append(told)
        return b"".join([*out, self.rests[pending]])


class Codec:
    """Encodes whole texts and decodes ids."""

    def __init__(self, ranks: dict[bytes, int], split: str = SPLIT) -> None:
        self.ranks = ranks
        self.pieces = regex.compile(split)
        self.known = _Memo(lambda piece: self.transducer.encode(piece.encode()), KEPT_PIECES)
        self.tokens = {i: token for token, i in ranks.items()}

    @cached_property
    def transducer(self) -> Transducer:
        return Transducer(self.ranks)

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.known.__getitem__, self.pieces.findall(text))), np.int32)

    def decode(self, ids: Iterable[int], step: int = 4096) -> Iterator[str]:
        """The text of a stream of ids, told as soon as its characters are complete.

        The bytes of a character may lie in several tokens. Bytes that belong to none
        become U+FFFD.
        """
        decoder, waiting = codecs.getincrementaldecoder("utf-8")("replace"), []
        for token in map(self.tokens.__getitem__, ids):
            waiting.append(token)
            if len(waiting) == step:
                yield decoder.decode(b"".join(waiting))
                waiting = []
        yield decoder.decode(b"".join(waiting), final=True)


@lru_cache(maxsize=1)
def _codec(ranks: bytes) -> Codec:
    """One codec for each worker process, from the contents of a rank file."""
    lines = (line.split() for line in ranks.splitlines() if line)
    return Codec({base64.b64decode(token): int(rank) for token, rank in lines})


def read_ranks(spark: SparkSession, path: str | None = None):
    """Broadcast a rank file: some 50,000 tokens, whatever the data."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def encode(docs: DataFrame, ranks, text: str = "text", ids: str = "input_ids", decoded: str | None = None) -> DataFrame:
    """``docs`` with the token ids of each whole text, without special tokens.

    With ``decoded``, a column of that name holds what the ids decode to, as a check.
    Null and empty texts have no tokens. Bytes that aren't UTF-8 are read as U+FFFD.
    """

    def compute(column: pa.Array) -> list[pa.Array]:
        codec = _codec(ranks.value)
        found = [codec.encode(t.as_py().decode("utf-8", "replace")) if t.is_valid else np.zeros(0, np.int32) for t in column.cast(pa.binary())]
        offsets = np.cumsum([0, *map(len, found)]).astype(np.int32)
        out = [pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, np.int32), *found])))]
        return [*out, pa.array(["".join(codec.decode(x.tolist())) for x in found], pa.string())] if decoded else out

    return with_text_columns(docs, text, f"`{ids}` array<int>" + (f", `{decoded}` string" if decoded else ""), compute)


def decode(docs: DataFrame, ranks, ids: str = "input_ids", text: str = "decoded") -> DataFrame:
    """``docs`` with the text that each list of token ids stands for; null for null."""

    def compute(column: pa.Array) -> list[pa.Array]:
        codec = _codec(ranks.value)
        return [pa.array(["".join(codec.decode(x.values.to_numpy().tolist())) if x.is_valid else None for x in column], pa.string())]

    return with_text_columns(docs, ids, f"`{text}` string", compute, of=None)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and digest of each document's tokens, and the digest of what they decode to."""
    ranks = read_ranks(spark)
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return encode(docs, ranks, decoded="decoded").select(
        "doc_id",
        F.size("input_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("input_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
