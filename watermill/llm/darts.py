"""DartMinHash: signatures of weighted sets from hashed darts.

Every element throws darts at a board whose width is its weight and whose height is time.  Where
and when they land is a hash of the element alone, so two sets see the same darts wherever both
have the weight.  Each dart hits one coordinate of the signature, and the earliest one stays.  Two
signatures then agree in a coordinate with the probability of the sets' weighted Jaccard
similarity, and a set of n elements needs about n + k log k darts for k coordinates.
"""

from __future__ import annotations

from functools import cache

import numpy as np

from watermill.llm.rolling import mix

FIRST_PERIOD, LONGEST_PERIOD = 1 / 8, 256.0


@cache
def poisson(mean: float) -> np.ndarray:
    """Chances of at most 0, 1, 2 ... darts in a period."""
    counts = np.arange(int(mean + 12 * mean**0.5 + 12))
    logs = np.concatenate([[0.0], np.cumsum(np.log(counts[1:]))])
    return np.cumsum(np.exp(counts * np.log(mean) - mean - logs))


def chance(values: np.ndarray) -> np.ndarray:
    """Hashes as numbers from 0 up to 1."""
    return (values >> np.uint64(11)) * 2.0**-53


def signatures(owner: np.ndarray, element: np.ndarray, weight: np.ndarray, sets: int, size: int) -> np.ndarray:
    """One row of ``size`` darts for each of the ``sets``; set ``owner[i]`` has ``element[i]`` with ``weight[i]``.

    An element of weight w owns the strips 0 to w of the board, the last one in part.  Periods of
    time follow each other until every coordinate of a set is hit; later darts cannot change it.
    Sets without elements keep zeros.
    """
    strips = np.ceil(weight).astype(np.int64)
    row = np.repeat(np.arange(len(element)), strips)
    strip = np.arange(len(row)) - np.repeat(np.cumsum(strips) - strips, strips)
    owner, weight = owner[row], weight[row]
    seed = mix(element[row] + mix(strip.astype(np.uint64)))
    first, dart = np.full(sets * size, np.inf), np.zeros(sets * size, np.uint64)
    start, period = 0.0, FIRST_PERIOD
    while len(owner):
        thrown = mix(seed + np.uint64(int(start / FIRST_PERIOD) + 1))
        number = np.searchsorted(poisson(period), chance(thrown), "right")
        source = np.repeat(np.arange(len(owner)), number)
        turn = np.arange(len(source)) - np.repeat(np.cumsum(number) - number, number)
        darts = mix(thrown[source] + turn.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        inside = strip[source] + chance(mix(darts + np.uint64(1))) < weight[source]
        darts, source = darts[inside], source[inside]
        time = start + period * chance(mix(darts + np.uint64(2)))
        slot = owner[source] * size + (darts % np.uint64(size)).astype(np.int64)
        np.minimum.at(first, slot, time)
        earliest = time == first[slot]
        dart[slot[earliest]] = darts[earliest]
        start += period
        period = min(start, LONGEST_PERIOD)
        open_sets = np.isinf(first.reshape(sets, size)).any(axis=1)
        left = open_sets[owner]
        owner, weight, strip, seed = owner[left], weight[left], strip[left], seed[left]
    return dart.reshape(sets, size)
