"""Elias-Fano coding: a non-decreasing sequence in about two bits a value beside its low bits."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

U = np.uint64
# For each byte and r: the place of its (r + 1)-th set bit.
BYTES = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")
NTH_BIT = np.argsort(1 - BYTES, axis=1, kind="stable").astype(np.int64)


def encode(values: np.ndarray) -> dict[str, np.ndarray]:
    """Flat arrays that hold the sorted unsigned 64-bit ``values``.

    Each value's low bits are packed side by side. Its high part h is a set bit in ``high``, after h clear bits
    and the bits of the values before it. ``ones`` counts the set bits before each 64-bit word.
    """
    values, n = values.astype(U), len(values)
    last = int(values[-1]) if n else 0
    width = max(0, (last // max(n, 1)).bit_length() - 1)
    high = np.zeros((n + (last >> width) + 2 + 127) // 64 * 64, bool)
    high[(values >> U(width)).astype(np.int64) + np.arange(n)] = True
    high = np.packbits(high, bitorder="little").view(U)
    low = np.zeros(n * width // 64 + 2, U)
    if width:
        rest, at = values & U((1 << width) - 1), np.arange(n) * width
        shift = (at & 63).astype(U)
        np.bitwise_or.at(low, at >> 6, rest << shift)
        over = np.flatnonzero(shift + U(width) > 64)
        np.bitwise_or.at(low, (at[over] >> 6) + 1, rest[over] >> (U(64) - shift[over]))
    counts = np.bitwise_count(high).astype(np.int64)
    return {"shape": np.array([n, width, last >> width], np.int64), "low": low, "high": high, "ones": np.cumsum(counts) - counts}


class Monotone:
    """Reads an encoded sequence without unpacking it; ``load`` returns an array by its name."""

    def __init__(self, load: Callable[[str], np.ndarray]):
        self.size, self.width, self.top = map(int, load("shape"))
        self.low, self.high, self.ones = load("low"), load("high"), load("ones")
        self.zeros = np.arange(len(self.ones)) * 64 - self.ones

    def _select(self, k: np.ndarray, before: np.ndarray, flip: bool) -> np.ndarray:
        """Where the (k + 1)-th set bit, or clear bit, stands."""
        word = np.searchsorted(before, k, "right") - 1
        bits = self.high[word]
        octets = np.ascontiguousarray(~bits if flip else bits).view(np.uint8).reshape(-1, 8)
        sums = np.cumsum(np.bitwise_count(octets), axis=1, dtype=np.int64)
        rest = k - before[word]
        octet = (sums <= rest[:, None]).sum(1)
        row = np.arange(len(k))
        rest = rest - np.where(octet > 0, sums[row, octet - 1], 0)
        return word * 64 + octet * 8 + NTH_BIT[octets[row, octet], rest]

    def _low(self, i: np.ndarray) -> np.ndarray:
        if not self.width:
            return np.zeros(len(i), U)
        at = i * self.width
        shift = (at & 63).astype(U)
        # Two shifts, since one by 64 is undefined.
        value = (self.low[at >> 6] >> shift) | ((self.low[(at >> 6) + 1] << U(1)) << (U(63) - shift))
        return value & U((1 << self.width) - 1)

    def get(self, i: np.ndarray) -> np.ndarray:
        """The values at the positions ``i``."""
        return ((self._select(i, self.ones, False) - i).astype(U) << U(self.width)) | self._low(i)

    def find(self, values: np.ndarray) -> np.ndarray:
        """The position of each value, or -1."""
        high = np.minimum((values >> U(self.width)), U(self.top + 1)).astype(np.int64)
        start = np.where(high > 0, self._select(np.maximum(high - 1, 0), self.zeros, True) + 1 - high, 0)
        end = self._select(high, self.zeros, True) - high
        wanted = values & U((1 << self.width) - 1)
        return first_match(self._low, start, end, wanted)


def first_match(read: Callable[[np.ndarray], np.ndarray], start: np.ndarray, end: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """For each sorted range [start, end): the first position that holds the wanted value, or -1."""
    low, high = start.copy(), end.copy()
    active = np.flatnonzero(low < high)
    while len(active):
        middle = (low[active] + high[active]) >> 1
        less = read(middle) < wanted[active]
        low[active[less]] = middle[less] + 1
        high[active[~less]] = middle[~less]
        active = active[low[active] < high[active]]
    out = np.full(len(start), -1)
    inside = np.flatnonzero(low < end)
    hit = inside[read(low[inside]) == wanted[inside]]
    out[hit] = low[hit]
    return out
