"""Words of many texts at once, as numpy arrays over their UTF-8 bytes.

A batch of texts is one byte buffer; words are runs of bytes that a 256-entry table keeps.
Each word gets a 64-bit hash that depends on its folded bytes only, so equal words hash
equal in every task. Work goes in slices of about ``SLICE_BYTES``, which bounds memory; one
longer text is a slice of its own and is processed whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def word_table() -> np.ndarray:
    """Digits, letters (A-Z folded to a-z) and every byte of a non-ASCII character form words."""
    table = np.zeros(256, np.uint8)
    for low, high in ((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF)):
        table[low : high + 1] = np.arange(low, high + 1)
    table[0x41:0x5B] = np.arange(0x61, 0x7B)
    return table


WORDS = word_table()


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all their bits depend on all input bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _power(base: int, n: int) -> np.ndarray:
    """base ** (0 .. n-1) modulo 2 ** 64."""
    known = _powers[base]
    while len(known) < n:
        known = np.concatenate([known, known * np.uint64(pow(base, len(known), 1 << 64))])
    if len(known) <= 4 * SLICE_BYTES:
        _powers[base] = known
    return known[:n]


@dataclass
class Words:
    """Words of a slice: byte ranges, hashes, and ``first[i]``, the index of text i's first one."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of(self) -> np.ndarray:
        """For each word the index of its text."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())

    def joined(self, i: int, j: int) -> bytes:
        """Words i to j-1, folded, with single spaces."""
        return b" ".join(self.data[a:b].tobytes() for a, b in zip(self.start[i:j], self.end[i:j], strict=True))


def slices(column: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first text, text after the last, bytes, offsets) of each slice; null texts are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    i = 0
    while i < len(column):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + SLICE_BYTES, "right")) - 1)
        yield i, j, data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]
        i = j


def find_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of non-zero bytes; none crosses an offset."""
    inside = np.zeros(len(data) + 2, bool)
    np.not_equal(data, 0, out=inside[1:-1])
    edge = inside[1:] != inside[:-1]
    cut = offsets[(offsets > 0) & (offsets < len(data))]
    cut = np.unique(cut[inside[cut] & inside[cut + 1]])  # two texts meet inside a run
    at = np.flatnonzero(edge)
    if len(cut):
        at = np.sort(np.concatenate([at, cut, cut]), kind="stable")
    return at[0::2], at[1::2]


def hash_ranges(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each byte range."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * _power(_BASE, len(data)), out=sums[1:])
    return mix((sums[end] - sums[start]) * _power(_INVERSE, len(data) + 1)[start] + (end - start).astype(np.uint64))


def words(data: np.ndarray, offsets: np.ndarray, table: np.ndarray = WORDS) -> Words:
    """The words of a slice."""
    folded = table[data]
    start, end = find_runs(folded, offsets)
    return Words(folded, start, end, hash_ranges(folded, start, end), np.searchsorted(start, offsets))


def windows(h: np.ndarray, n: int) -> np.ndarray:
    """Hash of every n consecutive values, by doubling; entry i covers values i to i+n-1."""
    out, have, size = None, 0, 1
    block = h
    while n:
        if n & size:
            out = block if out is None else mix(out[: len(block) - have] * np.uint64(3) + block[have:]) if len(block) > have else block[:0]
            have += size
            n -= size
        if n:
            block = mix(block[: max(0, len(block) - size)] * np.uint64(5) + block[size:])
            size *= 2
    return out
