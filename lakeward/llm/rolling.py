"""Hashes of arbitrary substrings of a byte array, from one pass over it."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_rng = np.random.default_rng(20)
_CODES = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 | 5
_INVERSE = pow(_BASE, -1, 1 << 64)


@lru_cache(8)
def _power_table(base: int, bits: int) -> np.ndarray:
    factors = np.full(1 << bits, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


def _powers(base: int, n: int) -> np.ndarray:
    return _power_table(base, max(n, 1).bit_length())[:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit hashes, so that their high bits depend on all of them."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class RollingHash:
    """Hashes of any substrings of one byte array."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_CODES[data] * _powers(_BASE, len(data)), out=self.sums[1:])
        self.inverse = _powers(_INVERSE, len(data) + 1)

    def of(self, starts, stops) -> np.ndarray:
        return mixed((self.sums[stops] - self.sums[starts]) * self.inverse[starts])
