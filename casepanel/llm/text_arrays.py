"""Words of whole text columns as numpy arrays, for functions that run on Arrow batches.

A batch is cut into pieces of a few megabytes (a longer text stays whole), and each piece is
handled by array operations over its bytes, without a Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 20
_P, _M = 0x9E3779B97F4A7C13, 0xD6E8FEB86659FD93
_CODES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def byte_set(text: bytes) -> np.ndarray:
    """A table that is true at the given bytes."""
    table = np.zeros(256, bool)
    table[list(text)] = True
    return table


#: Words are runs of other bytes than these.
NOT_SPACE = ~byte_set(b" \t\n\x0b\x0c\r")
#: Words are runs of ASCII letters and digits and of bytes of other characters.
LETTERS = byte_set(bytes(c for c in range(256) if chr(c).isalnum() and c < 128 or c > 127))
#: To lower-case A-Z.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def pieces(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The batches cut so that ``column`` holds about ``PIECE_BYTES`` in each; NULL becomes empty."""
    for batch in batches:
        at = batch.schema.get_field_index(column)
        text = batch.column(at).cast(pa.large_string()).fill_null("")
        batch = batch.set_column(at, column, text)
        ends = np.frombuffer(text.buffers()[1], np.int64, len(text) + 1 + text.offset)[text.offset:]
        start = 0
        while start < len(text):
            stop = max(start + 1, int(np.searchsorted(ends, ends[start] + PIECE_BYTES, "right")) - 1)
            yield batch.slice(start, stop - start)
            start = stop


def text_bytes(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a large_string column without NULLs, and where each row starts (and the last ends)."""
    offsets = np.frombuffer(text.buffers()[1], np.int64, len(text) + 1 + text.offset)[text.offset:]
    data = text.buffers()[2]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[offsets[0]:offsets[-1]], offsets - offsets[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that any of them can serve as a random number."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(size - 1, base, np.uint64)]))


def powers(base: int, size: int) -> np.ndarray:
    return _powers(base, 1 << max(10, (size - 1).bit_length()))[:size]


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int = _M) -> np.ndarray:
    """A 64-bit hash of each ``values[start:end]`` that depends on the values and their order only."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(base, len(values)), out=sums[1:])
    back = powers(pow(base, -1, 1 << 64), len(values) + 1)
    return mix((sums[ends] - sums[starts]) * back[starts] + (ends - starts).astype(np.uint64))


class Words:
    """Words of a text column: byte positions, the row of each, where each row's words start, hashes."""

    def __init__(self, text: pa.Array, word_bytes: np.ndarray = NOT_SPACE, lower: bool = False):
        data, self.offsets = text_bytes(text)
        self.data = LOWER[data] if lower else data
        inside = word_bytes[self.data]
        n = len(inside)
        edges = np.zeros(n + 1, bool)  # where one text ends and another starts
        edges[self.offsets] = True
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1] | edges[1:n]
        last[:-1] &= ~inside[1:] | edges[1:n]
        self.starts, self.ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        self.rows = len(text)
        self.row_starts = np.searchsorted(self.starts, self.offsets)
        self.row = np.repeat(np.arange(self.rows), np.diff(self.row_starts))

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self) -> np.ndarray:
        return span_hashes(_CODES[self.data], self.starts, self.ends, _P)

    def shingles(self, size: int, hashes: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of each ``size`` consecutive words of one text, and the index of their first word."""
        hashes = self.hashes() if hashes is None else hashes
        n = len(hashes) - size + 1
        if n <= 0:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        at = np.flatnonzero(self.row[:n] == self.row[size - 1:])
        out = np.zeros(n, np.uint64)
        for j in range(size):
            out = out * np.uint64(_M) + hashes[j:j + n]
        return mix(out)[at], at


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values."""
    reach = 1
    while reach * 2 <= width:
        values, reach = np.minimum(values[:-reach], values[reach:]), reach * 2
    return np.minimum(values[:len(values) - (width - reach)], values[width - reach:]) if width > reach else values


def joined_words(words: Words, keep: np.ndarray) -> pa.Array:
    """The kept words of each row, joined by one space."""
    # a kept word takes the byte after it along as its blank, but for the last one of its text
    starts, ends, of = words.starts[keep], words.ends[keep], words.row[keep]
    blank = np.append(of[1:] == of[:-1], False) if len(of) else np.zeros(0, bool)
    marks = np.zeros(len(words.data) + 1, np.int8)
    data = words.data.copy()
    data[ends[blank]] = 32
    np.add.at(marks, starts, 1)
    np.add.at(marks, ends + blank, -1)
    kept = np.cumsum(marks, dtype=np.int8)[:-1] == 1
    offsets = np.append(0, np.cumsum(kept))[words.offsets]
    return pa.LargeStringArray.from_buffers(
        words.rows, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[kept])).cast(pa.string())
