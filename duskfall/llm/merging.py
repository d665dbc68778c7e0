"""Merges of byte-pair vocabularies over many words at a time.

A word starts as single symbols; of all adjacent pairs that merge, the one of the lowest rank merges
first, the leftmost of equals, until none is left. Every round makes one merge in each word that has
any, so the work is a few array operations a round instead of a loop for each word.
"""

from __future__ import annotations

import numpy as np

MOST_SYMBOLS = 50  # of a word
PLACE_BITS, SYMBOL_BITS = 8, 24
NONE = np.int64(1 << 62)
FACTOR = np.uint64(0x9E3779B97F4A7C15)


class Merges:
    """Which pairs of symbols merge. Symbols are numbers from 0 up to ``edge``, which is none itself."""

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray, ranks: np.ndarray,
                 edge: int):
        """Pair ``left[i], right[i]`` becomes ``merged[i]``; ranks are not negative."""
        self.edge = edge
        pairs = self._pair(left, right)
        bits = max(4, (4 * len(pairs)).bit_length())
        self.shift = np.uint64(64 - bits)
        home = self._home(pairs)
        order = np.argsort(home, kind="stable")
        # Every pair lies at its home or in the unbroken run of places after it.
        count = np.arange(len(pairs))
        at = np.maximum.accumulate(home[order] - count) + count
        self.pairs = np.full((1 << bits) + len(pairs) + 1, -1, dtype=np.int64)
        self.pairs[at] = pairs[order]
        self.values = np.full(len(self.pairs), NONE)
        self.values[at] = (ranks.astype(np.int64) << PLACE_BITS + SYMBOL_BITS | merged)[order]

    @staticmethod
    def _pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) << SYMBOL_BITS | right

    def _home(self, pairs: np.ndarray) -> np.ndarray:
        return (pairs.view(np.uint64) * FACTOR >> self.shift).view(np.int64)

    def _find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank and result of each pair in one number, ``NONE`` for pairs that don't merge."""
        pairs = self._pair(left, right)
        at = self._home(pairs)
        held = self.pairs[at]
        further = np.flatnonzero((held != pairs) & (held >= 0))
        while len(further):
            at[further] += 1
            held = self.pairs[at[further]]
            further = further[(held != pairs[further]) & (held >= 0)]
        return self.values[at]

    def apply(self, symbols: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What is left of each word, and how many symbols that is.

        ``symbols`` holds the words one after the other, each followed by one place of any content;
        ``sizes`` are their numbers of symbols, from 1 to ``MOST_SYMBOLS``. Words in order of size
        take the least time.
        """
        ends = np.cumsum(sizes + 1)
        starts = ends - sizes - 1
        symbols = np.append(self.edge, symbols).astype(np.int32)  # an edge before the first word
        symbols[ends] = self.edge
        first = starts = starts + 1
        after, before = np.arange(1, len(symbols) + 1), np.arange(-1, len(symbols) - 1)
        place = np.arange(len(symbols)) - np.repeat(np.append(0, starts), np.append(1, sizes + 1))
        place <<= SYMBOL_BITS
        state = np.append(self._find(symbols[:-1], symbols[1:]), NONE)
        state += place
        while len(starts):
            low = starts[0]
            best = np.minimum.reduceat(state[low:], starts - low)
            live = best < NONE
            starts, best = starts[live], best[live]
            at = starts + (best >> SYMBOL_BITS & (1 << PLACE_BITS) - 1)
            gone = after[at]
            following, previous = after[gone], before[at]
            merged = best & (1 << SYMBOL_BITS) - 1
            symbols[at], symbols[gone] = merged, -1
            after[at], before[following] = following, at
            state[gone] = NONE
            state[at] = self._find(merged, symbols[following]) + place[at]
            state[previous] = self._find(symbols[previous], merged) + place[previous]
        kept = symbols >= 0
        counts = np.add.reduceat(kept, first, dtype=np.int64) - 1 if len(first) else sizes
        kept[ends] = kept[0] = False
        return symbols[kept], counts


def split_ids(ids: np.ndarray, counts: np.ndarray) -> list[bytes]:
    """The ids of each word as little-endian 32-bit integers."""
    data, ends = ids.astype("<i4").tobytes(), 4 * np.cumsum(counts)
    return [data[low:high] for low, high in zip((ends - 4 * counts).tolist(), ends.tolist(), strict=True)]
