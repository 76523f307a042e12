"""Vectorized hashing of byte and word ranges of text held in Arrow columns.

A range hash is a polynomial in an odd base modulo 2**64, taken from prefix
sums, so any range of a text is hashed in constant time without building
strings. A document is always held whole by one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text whose arrays one task holds at a time; a longer text is alone.
SLICE_BYTES = 2_000_000

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit values (a bijection for each seed)."""
    x = x + np.uint64((0x632BE59BD9B4E019 * (seed + 1)) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix(np.arange(256, dtype=np.uint64))


def _power(base: int, n: int) -> np.ndarray:
    if len(_powers[base]) < n:
        table = np.full(max(n, 2 * SLICE_BYTES), base, np.uint64)
        table[0] = 1
        _powers[base] = np.multiply.accumulate(table)
    return _powers[base][:n]


class RangeHash:
    """Hashes of any range of ``codes`` (64-bit values)."""

    def __init__(self, codes: np.ndarray):
        self._sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * _power(_BASE, len(codes)), out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray, seed: int = 0) -> np.ndarray:
        shift = _power(_INVERSE, len(self._sums))
        return mix((self._sums[ends] - self._sums[starts]) * shift[starts], seed)


def byte_codes(data: np.ndarray) -> np.ndarray:
    return _BYTE_CODES[data]


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and its n + 1 offsets; nulls are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut batches into runs of rows with about SLICE_BYTES of text, each with its bytes and offsets."""
    for batch in batches:
        data, offsets = utf8(batch.column(column))
        start = 0
        while start < batch.num_rows:
            end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES, side="right")) - 1)
            end = min(end, batch.num_rows)
            yield batch.slice(start, end - start), data[offsets[start] : offsets[end]], offsets[start : end + 1] - offsets[start]
            start = end


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """A-Z as a-z; every other byte unchanged."""
    return np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)


class Words:
    """Words (runs of bytes other than ASCII white space) of a run of texts.

    ``start`` and ``end`` are byte positions, ``row`` the text each word
    belongs to, ``first`` the index of each text's first word (n + 1 values).
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        gap = _SPACE[data]
        before = np.empty(len(data), bool)
        before[1:] = gap[:-1]
        before[offsets[:-1][offsets[:-1] < len(data)]] = True
        after = np.empty(len(data), bool)
        after[:-1] = gap[1:]
        after[offsets[1:][offsets[1:] > 0] - 1] = True
        self.start = np.flatnonzero(~gap & before)
        self.end = np.flatnonzero(~gap & after) + 1
        self.first = np.searchsorted(self.start, offsets)
        self.row = np.repeat(np.arange(len(offsets) - 1), np.diff(self.first))
        self._data = data

    def hashes(self) -> np.ndarray:
        return RangeHash(byte_codes(self._data)).of(self.start, self.end)

    def windows(self, size: int) -> np.ndarray:
        """Indexes of the words that start ``size`` consecutive words of one text."""
        n = len(self.row) - size + 1
        return np.flatnonzero(self.row[:n] == self.row[size - 1 :]) if n > 0 else np.zeros(0, np.int64)


def packed(values: list[np.ndarray] | np.ndarray) -> pa.Array:
    """Arrays as one binary column."""
    return pa.array([v.tobytes() for v in values], pa.binary())


def ragged(column: pa.Array, dtype: type = np.uint64) -> tuple[np.ndarray, np.ndarray]:
    """Values of a binary column made by ``packed``, end to end, and the n + 1 offsets."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks() if column.num_chunks != 1 else column.chunk(0)
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    joined = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return np.frombuffer(joined.tobytes(), dtype), (offsets - offsets[0]) // np.dtype(dtype).itemsize
