"""Elias-Fano coding of rising sequences, readable from a memory-mapped file.

A value is split into high and low bits.  Low bits are packed; the high part
is a bit per value and a bit per step, so n values below u take about
2 + log2(u / n) bits each.  All reads work on arrays of queries.
"""

from __future__ import annotations

import numpy as np

_ONE = np.uint64(1)


def _pack(bits: np.ndarray) -> np.ndarray:
    """Bits as 64-bit words, lowest bit first, with a spare word at the end."""
    packed = np.packbits(bits, bitorder="little")
    return np.concatenate([packed, np.zeros(16 - len(packed) % 8, np.uint8)]).view(np.uint64)


class EliasFano:
    """A sequence of rising (or equal) unsigned numbers."""

    def __init__(self, n: int, shift: int, low: np.ndarray, high: np.ndarray):
        self.n, self.shift, self.low, self.high = n, shift, low, high
        # Ones and zeros before each word: the only part not in the file.
        ones = np.bitwise_count(high).astype(np.int64)
        self.ones = np.concatenate([[0], np.cumsum(ones)])
        self.zeros = np.arange(len(self.ones)) * 64 - self.ones

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        values = values.astype(np.uint64)
        n = len(values)
        shift = max(0, (int(values[-1]) // n).bit_length() - 1) if n else 0
        columns = np.arange(shift, dtype=np.uint64)
        low = _pack(((values[:, None] >> columns) & _ONE).astype(np.uint8).ravel())
        steps = (values >> np.uint64(shift)).astype(np.int64)
        bits = np.zeros(n + (int(steps[-1]) if n else 0) + 2, np.uint8)
        bits[steps + np.arange(n)] = 1
        return cls(n, shift, low, _pack(bits))

    def arrays(self) -> list[np.ndarray]:
        """What a file has to hold, to be passed to :meth:`load`."""
        return [np.array([self.n, self.shift], np.uint64), self.low, self.high]

    @classmethod
    def load(cls, head: np.ndarray, low: np.ndarray, high: np.ndarray) -> EliasFano:
        return cls(int(head[0]), int(head[1]), low, high)

    def _select(self, rank: np.ndarray, ones: bool) -> np.ndarray:
        """Place of the one (or zero) with ``rank`` of its kind before it."""
        before = self.ones if ones else self.zeros
        word = np.minimum(np.searchsorted(before, rank, side="right") - 1, len(self.high) - 1)
        bits = self.high[word] if ones else ~self.high[word]
        left, place = rank - before[word], np.zeros(len(rank), np.int64)
        for width in (32, 16, 8, 4, 2, 1):
            part = bits & np.uint64((1 << width) - 1)
            count = np.bitwise_count(part).astype(np.int64)
            beyond = left >= count
            left = left - np.where(beyond, count, 0)
            place = place + np.where(beyond, width, 0)
            bits = np.where(beyond, bits >> np.uint64(width), part)
        return word * 64 + place

    def _low(self, i: np.ndarray) -> np.ndarray:
        if not self.shift:
            return np.zeros(len(i), np.uint64)
        at = i * self.shift
        word, offset = at >> 6, (at & 63).astype(np.uint64)
        upper = (self.low[word + 1] << _ONE) << (np.uint64(63) - offset)
        return ((self.low[word] >> offset) | upper) & np.uint64((1 << self.shift) - 1)

    def get(self, i: np.ndarray) -> np.ndarray:
        """Values at the places ``i``."""
        high = (self._select(i, ones=True) - i).astype(np.uint64)
        return (high << np.uint64(self.shift)) | self._low(i)

    def successor(self, x: np.ndarray) -> np.ndarray:
        """Place of the first value of at least ``x``; n if there is none."""
        if not self.n:
            return np.zeros(len(x), np.int64)
        steps = int(self.zeros[-1])
        high = np.minimum(x >> np.uint64(self.shift), np.uint64(steps - 1)).astype(np.int64)
        # Values with this high part lie between two zeros.
        end = np.minimum(self._select(high, ones=False) - high, self.n)
        start = np.where(high > 0, self._select(np.maximum(high - 1, 0), ones=False) - high + 1, 0)
        start, wanted = np.minimum(start, self.n), x & np.uint64((1 << self.shift) - 1)
        start = np.where(x >> np.uint64(self.shift) > high.astype(np.uint64), end, start)
        open_ = np.flatnonzero(start < end)
        lo, hi = start.copy(), end
        while len(open_):
            middle = (lo[open_] + hi[open_]) >> 1
            less = self._low(middle) < wanted[open_]
            lo[open_[less]] = middle[less] + 1
            hi[open_[~less]] = middle[~less]
            open_ = open_[lo[open_] < hi[open_]]
        return lo
