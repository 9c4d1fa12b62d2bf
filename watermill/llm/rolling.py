"""Hashes of any stretch of a byte string, from one pass over it."""

from __future__ import annotations

from functools import cache

import numpy as np

# An odd factor, its inverse modulo 2^64, and a random number for each byte.
FACTOR = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(FACTOR), -1, 1 << 64))
LETTERS = np.random.default_rng(20).integers(1, 1 << 63, 256, np.uint64)


@cache
def powers(factor: int, bits: int) -> np.ndarray:
    """The first ``2^bits`` powers of ``factor``, modulo 2^64."""
    return np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full((1 << bits) - 1, factor, np.uint64))])


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, so that close ones end up far apart."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class StretchHash:
    """Equal stretches of ``data`` have equal hashes wherever they start; others differ but for chance."""

    def __init__(self, data: bytes) -> None:
        letters = LETTERS[np.frombuffer(data, np.uint8)]
        bits = max(16, len(data).bit_length())
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(letters * powers(int(FACTOR), bits)[: len(data)], dtype=np.uint64)])
        self._back = powers(int(INVERSE), bits)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._back[starts])

    def windows(self, size: int) -> np.ndarray:
        """The hashes of all stretches of ``size`` bytes, by their start."""
        count = max(0, len(self._sums) - size)
        return mix((self._sums[size : size + count] - self._sums[:count]) * self._back[:count])
