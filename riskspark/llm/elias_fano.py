"""Elias-Fano coding of ascending integers with constant-time access."""

from __future__ import annotations

import numpy as np

#: Every so many values, the place of the value's upper bit is stored.
SAMPLE = 256


class EliasFano:
    """n ascending integers below u in about 2 + log2(u / n) bits each.

    The lower bits of every value are packed side by side.  The upper bits are
    written in unary: value i sets bit ``(value >> low_bits) + i``.  ``select``
    finds the i-th set bit from the nearest sampled one.
    """

    def __init__(self, n: int, low_bits: int, low: np.ndarray, high: np.ndarray, samples: np.ndarray):
        self.n, self.low_bits, self.low, self.high, self.samples = n, low_bits, low, high, samples

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        """``values``: ascending, not negative."""
        values, n = np.asarray(values, dtype=np.int64), len(values)
        low_bits = max(int(values[-1] // n).bit_length() - 1, 0) if n else 0
        bits = (values[:, None] >> np.arange(low_bits)) & 1
        ones = (values >> low_bits) + np.arange(n)
        high = np.zeros(int(ones[-1]) + 1 if n else 0, dtype=np.uint8)
        high[ones] = 1
        return cls(n, low_bits, np.packbits(bits.astype(np.uint8).ravel(), bitorder="little"),
                   np.packbits(high, bitorder="little"), ones[::SAMPLE].astype(np.uint32))

    def _low(self, first: int, last: int) -> np.ndarray:
        start, stop = first * self.low_bits, last * self.low_bits
        bits = np.unpackbits(self.low[start // 8:(stop + 7) // 8], bitorder="little")[start % 8:start % 8 + stop - start]
        return bits.reshape(last - first, self.low_bits).astype(np.int64) @ (1 << np.arange(self.low_bits, dtype=np.int64))

    def select(self, i: int) -> int:
        """The i-th value, from 0."""
        at, left = int(self.samples[i // SAMPLE]), i % SAMPLE
        byte = at // 8
        skip = int(self.high[byte] & ((1 << at % 8) - 1)).bit_count()
        while (ones := int(self.high[byte]).bit_count() - skip) <= left:
            left, byte, skip = left - ones, byte + 1, 0
        place = np.flatnonzero(np.unpackbits(self.high[byte:byte + 1], bitorder="little"))[left + skip]
        return (8 * byte + int(place) - i << self.low_bits) + int(self._low(i, i + 1)[0])

    def values(self) -> np.ndarray:
        """All values."""
        ones = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))
        return (ones - np.arange(self.n) << self.low_bits) + self._low(0, self.n)

    def to_bytes(self) -> bytes:
        head = np.array([self.n, self.low_bits, len(self.low), len(self.high), len(self.samples)], dtype="<u8")
        return b"".join([head.tobytes(), self.low.tobytes(), self.high.tobytes(), self.samples.astype("<u4").tobytes()])

    @classmethod
    def from_bytes(cls, data: bytes) -> EliasFano:
        n, low_bits, low, high, samples = np.frombuffer(data, "<u8", 5).tolist()
        part = np.frombuffer(data, np.uint8, offset=40)
        return cls(n, low_bits, part[:low], part[low:low + high],
                   part[low + high:low + high + 4 * samples].view("<u4"))
