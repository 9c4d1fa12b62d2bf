"""The largest eigenvalues of a symmetric matrix and their vectors, by contour integration.

Inertia counts tell how many eigenvalues lie above any number, so the wanted ones are first boxed into
intervals.  An integral of shifted solves along a circle around an interval projects random vectors onto
its eigenvectors; a Rayleigh-Ritz step extracts them, and the count of the interval proves that none is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Eigenvalues in one interval at most, unless they lie too close to be told apart.
BAND = 12
# Points of the quadrature on the upper half of a circle; the lower half mirrors it.
POINTS = 8
# Eigenvalues this close, as a share of the largest one, are not separated.
CLOSE = 1e-7


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues exceed ``shift``: those of a symmetric elimination have the same signs.

    It eliminates the largest diagonal entry, or a pair of rows whose shared entry is much larger and
    which has one eigenvalue of each sign.
    """
    rest, found = matrix - shift * np.eye(len(matrix)), 0
    while len(rest):
        i = np.abs(np.diag(rest)).argmax()
        a, b = np.unravel_index(np.abs(rest).argmax(), rest.shape)
        if abs(rest[i, i]) >= 0.6 * abs(rest[a, b]):
            if rest[i, i] == 0:
                break
            rows = [i]
            found += int(rest[i, i] > 0)
        else:
            rows = [a, b]
            found += 1
        left = np.delete(np.arange(len(rest)), rows)
        side = rest[np.ix_(left, rows)]
        rest = rest[np.ix_(left, left)] - side @ np.linalg.solve(rest[np.ix_(rows, rows)], side.T)
    return found


def intervals(matrix: np.ndarray, wanted: int) -> Iterator[tuple[float, float, int]]:
    """Intervals from the top that hold the ``wanted`` largest positive eigenvalues, with the number in each."""
    top = np.abs(matrix).sum(axis=1).max() * (1 + CLOSE)
    # What rounding leaves of an eigenvalue of zero is below this.
    least = top * len(matrix) * 1e-14
    left = [(least, count_above(matrix, least), top, 0)]
    found = 0
    while left and found < wanted:
        low, above_low, high, above_high = left.pop()
        n = above_low - above_high
        if n and (n <= BAND or high - low <= CLOSE * top):
            yield low, high, n
            found += n
        elif n:
            # A bound amid eigenvalues that are nearly equal would part them.
            for share in (0.5, 0.45, 0.55, 0.4, 0.6, 0.35, 0.65):
                middle = low + share * (high - low)
                above, *beside = (count_above(matrix, middle + step * CLOSE * top) for step in (0, -0.01, 0.01))
                if beside == [above, above]:
                    break
            left += [(low, above_low, middle, above), (middle, above, high, above_high)]


def ritz(matrix: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The best approximations of eigenvalues and unit eigenvectors within the space of ``vectors``, the largest first."""
    basis = np.linalg.qr(vectors)[0]
    values, turned = np.linalg.eigh(basis.T @ matrix @ basis)
    return values[::-1], (basis @ turned)[:, ::-1]


def within(matrix: np.ndarray, low: float, high: float, n: int) -> np.ndarray:
    """The eigenvectors of the ``n`` eigenvalues between ``low`` and ``high``."""
    size, centre, radius = len(matrix), (low + high) / 2, (high - low) / 2
    angles = np.exp(1j * np.pi * (np.arange(POINTS) + 0.5) / POINTS)
    vectors = np.random.default_rng(1).standard_normal((size, min(size, 2 * n + 4)))
    scale = np.abs(matrix).max()
    for _ in range(60):
        shifted = (centre + radius * angles)[:, None, None] * np.eye(size) - matrix
        parts = np.linalg.solve(shifted, np.broadcast_to(vectors, (POINTS, *vectors.shape)).astype(complex))
        values, vectors = ritz(matrix, (radius * angles[:, None, None] * parts).real.mean(axis=0))
        inside = (values > low) & (values <= high)
        error = np.abs(matrix @ vectors[:, inside] - vectors[:, inside] * values[inside]).max(initial=0)
        if inside.sum() == n and error <= 1e-13 * size * scale:
            return vectors[:, inside]
    raise ArithmeticError(f"{inside.sum()} of {n} eigenvalues found between {low} and {high}")


def largest(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``wanted`` largest positive eigenvalues, falling, and their unit eigenvectors as columns.

    Fewer come back if the others are zero.  Of equal eigenvalues any basis is right.
    """
    found = [within(matrix, *interval) for interval in intervals(matrix, wanted)]
    if not found:
        return np.empty(0), np.empty((len(matrix), 0))
    values, vectors = ritz(matrix, np.hstack(found))
    return values[:wanted], vectors[:, :wanted]
