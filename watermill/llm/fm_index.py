"""Searching a vocabulary for words with one error, by suffix ranks."""

from __future__ import annotations

import numpy as np

# Queries searched at once, a bound on memory.
AT_ONCE = 20_000


class FmIndex:
    """An FM-index over distinct words, each closed by a delimiter that sorts before all letters.

    The suffixes that start with a given string fill an interval of ranks.  Putting a letter before
    the string takes two look-ups, whatever the number of words.
    """

    def __init__(self, words: list[str]) -> None:
        """``words`` are distinct and in code-point order."""
        codes = np.frombuffer("\0".join([*words, ""]).encode("utf-32-le"), "<u4")
        self._letters = np.unique(codes)
        text = np.searchsorted(self._letters, codes)
        self._words, self._size = len(words), len(text)
        ends = np.flatnonzero(text == 0)
        # A suffix ends at its delimiter; equal ones rank like the words they belong to.
        rank = text + len(words)
        rank[ends] = np.arange(len(words))
        reach, longest = 1, int(np.diff(ends, prepend=-1).max(initial=1))
        while True:
            pair = rank * (rank.max(initial=0) + 1) + np.concatenate([rank[reach:], np.zeros(min(reach, len(rank)), np.int64)])[: len(rank)]
            suffixes = np.argsort(pair, kind="stable")
            rank[suffixes] = np.cumsum(np.diff(pair[suffixes], prepend=-1) != 0) - 1
            reach *= 2
            if reach >= longest:
                break
        before = text[suffixes - 1].astype(np.int64)
        self._places = np.sort(before * (self._size + 1) + np.arange(self._size))

    def _before(self, letter: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """The rank of a suffix, or a bound between suffixes, once ``letter`` stands before it."""
        return np.searchsorted(self._places, letter * (self._size + 1) + rank)

    def one_error(self, queries: np.ndarray, exact: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a query's place and a word that differs from it by one replaced or deleted letter.

        ``queries`` are words of equal length, a row of code points each.  Their last ``exact`` letters
        are matched as they are, and then the others, with one error among them.
        """
        found = [self._search(queries[at : at + AT_ONCE], exact, at) for at in range(0, len(queries), AT_ONCE)]
        return tuple(np.concatenate(part) for part in zip(*found, strict=True))

    def _search(self, queries: np.ndarray, exact: int, at: int) -> tuple[np.ndarray, np.ndarray]:
        codes = np.searchsorted(self._letters, queries)
        codes[self._letters[np.minimum(codes, len(self._letters) - 1)] != queries] = len(self._letters)
        every = np.arange(1, len(self._letters))

        def extend(query, low, high, letter):
            """The intervals with ``letter`` put before them, without the empty ones."""
            low, high = self._before(letter, low), self._before(letter, high)
            some = high > low
            return query[some], low[some], high[some]

        right = np.arange(len(codes)), np.zeros(len(codes), np.int64), np.full(len(codes), self._words)
        wrong = tuple(np.zeros(0, np.int64) for _ in right)
        for place in range(codes.shape[1] - 1, -1, -1):
            wrong = extend(*wrong, codes[wrong[0], place])
            if place < codes.shape[1] - exact:
                query, low, high = (np.repeat(part, len(every)) for part in right)
                letter = np.tile(every, len(right[0]))
                other = letter != codes[query, place]
                replaced = extend(query[other], low[other], high[other], letter[other])
                wrong = tuple(np.concatenate(parts) for parts in zip(wrong, right, replaced, strict=True))
            right = extend(*right, codes[right[0], place])
        query, low, high = wrong
        # Of the suffixes that start like this, the one behind a delimiter is a whole word.
        first, last = self._before(np.zeros_like(low), low), self._before(np.zeros_like(high), high)
        return at + query[last > first], first[last > first]
