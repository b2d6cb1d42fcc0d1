"""Longest common prefixes of any two suffixes, from a sorted sample of the suffixes.

The sample is a difference cover: of every 13 neighbouring positions it holds
four, chosen so that any two positions reach sampled ones by moving on equally
far, at most 12 symbols. Only sampled suffixes are sorted. A query compares the
few symbols on the way to the sampled positions, and looks the rest up as a
range minimum over the common prefixes of sorted neighbours.
"""

from __future__ import annotations

import numpy as np

PERIOD = 13
COVER = (0, 1, 3, 9)


def _steps() -> np.ndarray:
    """How far to move on from positions of two remainders until both are in the cover."""
    steps = np.zeros((PERIOD, PERIOD), dtype=np.int64)
    for a in range(PERIOD):
        for b in range(PERIOD):
            steps[a, b] = next(d for d in range(PERIOD)
                               if (a + d) % PERIOD in COVER and (b + d) % PERIOD in COVER)
    return steps


_STEPS = _steps()


class CommonPrefixes:
    """Answers how many symbols two suffixes of ``symbols`` have in common.

    Every suffix must hold a symbol that occurs only once, such as an end mark
    of its own after each text; matches never run past it.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        n = len(symbols)
        self._symbols = np.concatenate([symbols, np.full(PERIOD, -1, dtype=symbols.dtype)])
        sampled = np.isin(np.arange(n) % PERIOD, COVER)
        self._at = np.flatnonzero(sampled)
        self._place = np.cumsum(sampled, dtype=np.int32) - 1
        spans, ranks = self._sort()
        self._rank = ranks[-1]
        self._minima = self._neighbours(spans, ranks)

    def _sort(self) -> tuple[list[int], list[np.ndarray]]:
        """Ranks of the sampled suffixes by their first 13, 26, 52, ... symbols, until all differ."""
        at, m = self._at, len(self._at)
        rank = np.zeros(m, dtype=np.int64)
        for ahead in range(PERIOD):
            rank = self._ranked(rank, self._symbols[at + ahead])
        spans, ranks = [PERIOD], [rank.astype(np.int32)]
        while m and rank.max() < m - 1:
            further = at + spans[-1]
            inside = further < len(self._place)
            following = np.zeros(m, dtype=np.int64)
            following[inside] = rank[self._place[further[inside]]] + 1
            rank = self._ranked(rank, following)
            spans.append(2 * spans[-1])
            ranks.append(rank.astype(np.int32))
        return spans, ranks

    @staticmethod
    def _ranked(first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Dense ranks of pairs."""
        if not len(first):
            return first
        low = int(second.min())
        width = int(second.max()) - low + 1
        return np.unique(first * width + (second - low), return_inverse=True)[1]

    def _neighbours(self, spans: list[int], ranks: list[np.ndarray]) -> list[np.ndarray]:
        """Range minima over the common prefixes of neighbours in sorted order."""
        order = self._at[np.argsort(ranks[-1])]
        a, b = order[:-1].copy(), order[1:].copy()
        for span, rank in zip(spans[-2::-1], ranks[-2::-1]):
            same = span * (rank[self._place[a]] == rank[self._place[b]])
            a += same
            b += same
        a += self._direct(a, b, np.full(len(a), PERIOD))
        minima = [(a - order[:-1]).astype(np.int32)]
        while 2 << (len(minima) - 1) <= len(a):
            half = 1 << (len(minima) - 1)
            minima.append(np.minimum(minima[-1][:-half], minima[-1][half:]))
        return minima

    def _direct(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """The common prefix by comparing symbols, ``most`` of them at most."""
        common = np.zeros(len(a), dtype=np.int64)
        going = np.flatnonzero(most > 0)
        while len(going):
            going = going[self._symbols[a[going] + common[going]]
                          == self._symbols[b[going] + common[going]]]
            common[going] += 1
            going = going[common[going] < most[going]]
        return common

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The length of the common prefix of the suffixes at ``a`` and ``b``, for each pair."""
        steps = _STEPS[a % PERIOD, b % PERIOD]
        out = self._direct(a, b, steps)
        on = np.flatnonzero(out == steps)
        ranks = [self._rank[self._place[x[on] + steps[on]]] for x in (a, b)]
        low, high = np.minimum(*ranks), np.maximum(*ranks)
        level = np.frexp(np.maximum(high - low, 1))[1] - 1
        for size in np.unique(level):
            use = np.flatnonzero(level == size)
            row = self._minima[size]
            out[on[use]] += np.minimum(row[low[use]], row[high[use] - (1 << size)])
        return out
