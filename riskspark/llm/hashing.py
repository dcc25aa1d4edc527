"""Vectorised hashing of texts: words, word shingles and byte windows.

All functions work on the UTF-8 bytes of many texts at once, as Arrow holds
them: one byte array and the offsets of the texts in it.  The hash of a stretch
of bytes is a polynomial over random 64-bit codes, read off prefix sums, so any
stretch costs two look-ups whatever its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at a time; a longer text is taken whole.
BLOCK_BYTES = 1 << 17

WHITE_SPACE = b" \t\n\x0b\x0c\r"

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_codes = np.random.default_rng(20240229).integers(1, 1 << 63, size=(2, 256), dtype=np.uint64)
_order = np.random.default_rng(20240301).integers(1, 1 << 63, size=16, dtype=np.uint64) | np.uint64(1)
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i < n."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        size = max(n, 1 << 20)
        row = np.full(size, base, dtype=np.uint64)
        row[0] = 1
        known = np.multiply.accumulate(row)
        if size <= 1 << 22:
            _powers[base] = known
    return known[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_blocks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Consecutive texts of a string column in blocks of about BLOCK_BYTES:
    index of the first text, the bytes, and the offsets of the texts in them.
    Null texts are empty."""
    column = column.fill_null("")
    _, ends, data = column.buffers()
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    if not len(column):
        return
    ends = np.frombuffer(ends, dtype=kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(ends, ends[first] + BLOCK_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, data[ends[first]:ends[last]], ends[first:last + 1] - ends[first]
        first = last


class PrefixHash:
    """Hashes of arbitrary stretches of one byte array."""

    def __init__(self, data: np.ndarray, fold_case: bool = False, seed: int = 0):
        codes = _codes[seed]
        if fold_case:
            codes = codes.copy()
            codes[65:91] = codes[97:123]
        self._sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(codes[data] * _power(_BASE, len(data)), out=self._sums[1:])

    def stretches(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        raw = (self._sums[end] - self._sums[start]) * _power(_INVERSE, len(self._sums))[start]
        return mix(raw + (end - start).astype(np.uint64))


def words(data: np.ndarray, offsets: np.ndarray, separators: bytes = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word (A-Z folded to a-z), and where the words of each text begin."""
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = np.ones(256, dtype=bool)
    inside[list(separators)] = False
    word = inside[data]
    before, after = np.zeros_like(word), np.zeros_like(word)
    before[1:], after[:-1] = word[:-1], word[1:]
    before[offsets[:-1][offsets[:-1] < len(data)]] = False
    after[offsets[1:] - 1] = False
    start, end = np.flatnonzero(word & ~before), np.flatnonzero(word & ~after) + 1
    return PrefixHash(data, fold_case=True).stretches(start, end), np.searchsorted(start, offsets)


def shingles(word: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words."""
    n = max(len(word) - size + 1, 0)
    out = np.zeros(n, dtype=np.uint64)
    for i in range(size):
        out += word[i:i + n] * _order[i]
    return mix(out)


def shingle_sets(column: pa.Array, size: int, separators: bytes = WHITE_SPACE,
                 short: bool = True) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of every text of the column.

    A text of fewer than ``size`` words is one shingle of all its words if
    ``short``, else it has none.  A null text or one without words has none.
    """
    for _, data, offsets in text_blocks(column):
        word, bounds = words(data, offsets, separators)
        every = shingles(word, size)
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if b - a >= size:
                yield np.unique(every[a:b - size + 1])
            elif b > a and short:
                yield shingles(word[a:b], b - a) ^ np.uint64(b - a)
            else:
                yield np.empty(0, np.uint64)
