"""Vectorised text hashing over Arrow columns, for use inside tasks.

Texts are handled as UTF-8 bytes in blocks of about a megabyte, so that a
task's memory depends on neither the number nor (much) the length of its texts.
Null texts count as empty. Words are runs of bytes other than ASCII white space,
with ``A-Z`` lowered.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 5  # odd, so that powers have inverses modulo 2**64

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[32, 9, 10, 11, 12, 13]] = True


class Block(NamedTuple):
    """Whole texts of rows ``first`` to ``last`` (exclusive), one after another."""

    first: int
    last: int
    data: np.ndarray
    starts: np.ndarray  # of each text in data, and the end of the last


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every other (splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


@lru_cache(maxsize=2)
def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(_BASE, -1, 1 << 64)
    tables = []
    for base in (_BASE, inverse):
        table = np.full(size, base, dtype=np.uint64)
        table[0] = 1
        tables.append(np.multiply.accumulate(table))
    return tables[0], tables[1]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse, modulo 2**64."""
    up, down = _power_tables(1 << max(BLOCK_BYTES.bit_length(), int(n).bit_length()))
    return up[:n], down[:n]


def blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string column into blocks of whole texts; a longer text is a block of its own."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    n = len(column)
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, side="right")) - 1
        last = min(n, max(last, first + 1))
        yield Block(first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Entry i is the polynomial hash of the first i bytes."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(BYTE_VALUES[data] * powers(len(data))[0], out=sums[1:])
    return sums


def word_hashes(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word, and the index of its text within the block."""
    data, starts = _LOWER[block.data], block.starts
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    inside = ~_IS_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    edges = starts[:-1][np.diff(starts) > 0]  # a word never runs on into the next text
    begins[edges] = inside[edges]
    edges = edges[edges > 0]
    ends[edges - 1] = inside[edges - 1]
    begin, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    sums = prefix_hashes(data)
    hashes = mix((sums[end] - sums[begin]) * powers(len(data))[1][begin])
    return hashes, np.searchsorted(starts, begin, side="right") - 1


def combine(hashes: np.ndarray, rows: np.ndarray, offsets: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of word tuples taken at ``offsets`` (0 first) from every start within one text."""
    reach = offsets[-1]
    n = max(0, len(hashes) - reach)
    same = rows[:n] == rows[reach : reach + n]
    total = np.full(n, len(offsets) * 1000 + reach, dtype=np.uint64)
    for k in offsets:
        total = total * np.uint64(_BASE) + hashes[k : k + n]
    return mix(total[same]), rows[:n][same]
