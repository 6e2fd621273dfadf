"""Recompression: a sequence as a run-length grammar that answers how far two places of it read alike."""

from __future__ import annotations

import numpy as np

from lakelayers.llm.textarrays import MULTIPLIER, mix


def _joined(parts: list[tuple[np.ndarray, ...]]) -> list[np.ndarray]:
    return [np.concatenate(x) for x in zip(*parts)] if parts else [np.zeros(0, np.int64)] * 3


class _Level:
    """One row of the derivation tree, read in one direction; a last symbol that equals none ends it."""

    def __init__(self, symbols: np.ndarray, sizes: np.ndarray, children: np.ndarray | None):
        ends = np.flatnonzero(np.append(symbols[1:] != symbols[:-1], True))
        place = np.arange(len(symbols))
        self.symbols, self.sizes = np.append(symbols, -1), np.append(sizes, 0)
        # How many equal symbols follow, this one included.
        self.equal = np.append(ends[np.searchsorted(ends, place)] - place + 1, 0)
        # The first child of each symbol.
        self.below = None if children is None else np.append(0, np.cumsum(children))
        # The parent of each symbol that is a first child, else -1.
        self.above = np.full(len(self.symbols), -1)

    def equal_symbols(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols can be passed at once, being one and the same from a and from b on."""
        return np.where(self.symbols[a] == self.symbols[b], np.minimum(self.equal[a], self.equal[b]), 0)


class Grammar:
    """Longest common extensions of a sequence of numbers from 0 on.

    In turn, blocks of one symbol and pairs of a left and a right symbol get names; which symbols are
    left is drawn anew each time. Equal stretches so get equal names, but for a few at their ends. Two
    places are compared by names, upwards while both begin a longer one, and down again where they differ.
    """

    def __init__(self, symbols: np.ndarray):
        rows = [(symbols, np.ones(len(symbols), np.int64), None)]
        names, turn = int(symbols.max(initial=-1)) + 1, 0
        while len(rows[-1][0]) > 1:
            symbols, sizes, _ = rows[-1]
            if turn % 2 == 0:
                first = np.flatnonzero(np.append(True, symbols[1:] != symbols[:-1]))
                count = np.diff(np.append(first, len(symbols)))
                second = count
            else:
                left = (mix(symbols.astype(np.uint64) * np.uint64(MULTIPLIER) + np.uint64(turn)) & np.uint64(1)) > 0
                pair = np.append(left[:-1] & ~left[1:], False)
                first = np.flatnonzero(~np.append(False, pair[:-1]))
                count = 1 + pair[first]
                second = symbols[np.minimum(first + 1, len(symbols) - 1)]
            turn += 1
            joins = count > 1
            if joins.any():
                upper = symbols[first]
                made, name = np.unique(upper[joins] * (int(second.max()) + 1) + second[joins], return_inverse=True)
                upper[joins] = names + name
                names += len(made)
                rows.append((upper, np.add.reduceat(sizes, first), count))
        self.length = len(rows[0][0])
        self._onwards = self._linked(rows)
        self._backwards = self._linked([tuple(x if x is None else x[::-1] for x in row) for row in rows])

    @staticmethod
    def _linked(rows: list[tuple]) -> list[_Level]:
        levels = [_Level(*row) for row in rows]
        for low, high in zip(levels, levels[1:]):
            low.above[high.below[:-1]] = np.arange(len(high.below) - 1)
        return levels

    def after(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many numbers from places a on equal those from the other places b on."""
        return self._alike(self._onwards, a, b)

    def before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many numbers before places a equal those before the other places b."""
        return self._alike(self._backwards, self.length - a, self.length - b)

    @staticmethod
    def _alike(levels: list[_Level], a: np.ndarray, b: np.ndarray) -> np.ndarray:
        found = np.zeros(len(a), np.int64)

        def passed(level: _Level, query, a, b):
            """Queries that still read alike after a step, and those that don't."""
            step = level.equal_symbols(a, b)
            found[query] += step * level.sizes[a]
            on = step > 0
            return (query[on], (a + step)[on], (b + step)[on]), (query[~on], a[~on], b[~on])

        differ, here = [], (np.arange(len(a)), a, b)
        for level in levels:
            risen, ended = [], []
            while len(here[0]):
                query, a, b = here
                up = (level.above[a] >= 0) & (level.above[b] >= 0)
                risen.append((query[up], level.above[a[up]], level.above[b[up]]))
                here, other = passed(level, query[~up], a[~up], b[~up])
                ended.append(other)
            differ.append(_joined(ended))
            here = _joined(risen)
        down = differ.pop()
        for level, lower in zip(levels[:0:-1], levels[-2::-1]):
            query, a, b = down
            here, ended = (query, level.below[a], level.below[b]), [differ.pop()]
            while len(here[0]):
                here, other = passed(lower, *here)
                ended.append(other)
            down = _joined(ended)
        return found
