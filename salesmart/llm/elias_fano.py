"""Elias-Fano code of a non-decreasing sequence, with constant-time access.

Each value is split: the low bits are stored as they are, the high parts as a
bit vector in which value i sets bit ``high + i``. That takes about
``2 + log2(universe / n)`` bits a value. Every ``SAMPLE``-th set bit's position
is kept, so reading value i scans only a few words from the nearest sample.
"""

from __future__ import annotations

import struct

import numpy as np

SAMPLE = 256
_HEAD = struct.Struct("<QB")


def _width(n: int, last: int) -> int:
    return max(0, (last // n).bit_length() - 1) if n else 0


def encode(values: np.ndarray) -> bytes:
    """Code a non-decreasing array of non-negative integers."""
    values = np.asarray(values, np.uint64)
    n = len(values)
    width = _width(n, int(values[-1]) if n else 0)
    low = np.zeros((n, width), np.uint8)
    for bit in range(width):
        low[:, bit] = (values >> np.uint64(bit)) & np.uint64(1)
    ones = (values >> np.uint64(width)).astype(np.int64) + np.arange(n)
    high = np.zeros(int(ones[-1]) + 1 if n else 0, np.uint8)
    high[ones] = 1
    return b"".join((_HEAD.pack(n, width), ones[::SAMPLE].astype("<u4").tobytes(),
                     np.packbits(low, bitorder="little").tobytes(), np.packbits(high, bitorder="little").tobytes()))


class EliasFano:
    """Reads coded values without decoding the others."""

    def __init__(self, data: bytes):
        self.n, self.width = _HEAD.unpack_from(data)
        samples = -(-self.n // SAMPLE)
        at = _HEAD.size
        self.samples = np.frombuffer(data, "<u4", samples, at)
        at += 4 * samples
        low_bytes = -(-self.n * self.width // 8)
        self.low = np.frombuffer(data, np.uint8, low_bytes, at)
        self.high = np.frombuffer(data, np.uint8, offset=at + low_bytes)

    def __len__(self) -> int:
        return self.n

    def _select(self, i: int) -> int:
        """Position of set bit i of the high parts."""
        position = int(self.samples[i // SAMPLE])
        left = i % SAMPLE
        first = position // 8
        skipped = int(np.bitwise_count(self.high[first] & np.uint8((1 << position % 8) - 1)))
        left += skipped
        while True:
            window = self.high[first:first + 64]
            counts = np.cumsum(np.bitwise_count(window), dtype=np.int64)
            if counts[-1] > left:
                byte = int(np.searchsorted(counts, left, side="right"))
                within = left - (int(counts[byte - 1]) if byte else 0)
                bits = np.flatnonzero(np.unpackbits(window[byte:byte + 1], bitorder="little"))
                return (first + byte) * 8 + int(bits[within])
            left -= int(counts[-1])
            first += 64

    def __getitem__(self, i: int) -> int:
        if not 0 <= i < self.n:
            raise IndexError(i)
        first, last = i * self.width, (i + 1) * self.width
        part = int.from_bytes(self.low[first // 8:-(-last // 8)].tobytes(), "little")
        low = part >> first % 8 & ((1 << self.width) - 1)
        return (self._select(i) - i) << self.width | low

    def decode(self) -> np.ndarray:
        """All values."""
        ones = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[:self.n]
        bits = np.unpackbits(self.low, bitorder="little")[:self.n * self.width].reshape(self.n, self.width)
        low = bits.astype(np.int64) @ (1 << np.arange(self.width, dtype=np.int64)) if self.width else 0
        return (ones - np.arange(self.n)) << self.width | low
