"""Words of whole texts as 64-bit hashes, many texts at a time.

A word is a run of bytes other than the six ASCII white-space characters. A word's hash is a
polynomial in its bytes, so the hashes of all words of a batch come from one running sum.
Memory follows the batch size, not the longest text: hashing goes window by window.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LETTER = np.random.default_rng(20_240_229).integers(0, 2**64, 256, dtype=np.uint64)
LETTER_ANY_CASE = LETTER.copy()
LETTER_ANY_CASE[65:91] = LETTER[97:123]
BASE = 0x9E3779B97F4A7C15
WINDOW = 1 << 16


@cache
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def _power_table(base: int, size: int) -> np.ndarray:
    return _powers(base % 2**64, 1 << (max(size, WINDOW) - 1).bit_length())


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


class Words:
    """All words of some texts. ``first[i]:first[i + 1]`` are those of text i."""

    def __init__(self, texts: list[bytes], ignore_case: bool = False):
        self.data = np.frombuffer(b"\n".join([b"", *texts, b""]), dtype=np.uint8)
        sizes = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
        self.begin = 1 + np.cumsum(sizes + 1) - (sizes + 1)
        self.end = self.begin + sizes
        self.space = SPACE[self.data]
        change = np.flatnonzero(self.space[1:] != self.space[:-1]) + 1
        self.starts, self.stops = change[::2], change[1::2]
        self.first = np.append(np.searchsorted(self.starts, self.begin), len(self.starts))
        self._letters = LETTER_ANY_CASE if ignore_case else LETTER

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """How many bytes of each text have their flag set."""
        total = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
        return total[self.end] - total[self.begin]

    def hashes(self) -> np.ndarray:
        out, i = np.empty(len(self.starts), dtype=np.uint64), 0
        inverse = pow(BASE, -1, 2**64)
        while i < len(out):
            low = self.starts[i]
            j = max(i + 1, int(np.searchsorted(self.stops, low + WINDOW, side="right")))
            size = int(self.stops[j - 1] - low)
            part = self._letters[self.data[low:low + size]] * _power_table(BASE, size)[:size]
            total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(part, dtype=np.uint64)))
            at = self.starts[i:j] - low
            out[i:j] = (total[self.stops[i:j] - low] - total[at]) * _power_table(inverse, size)[at]
            i = j
        return mix(out)

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """The hash of the ``size`` words from each word on, and whether they lie in one text."""
        words = self.hashes()
        if not len(words):
            return words, np.zeros(0, dtype=bool)
        out = np.zeros(len(words), dtype=np.uint64)
        for k in range(size):
            out[:len(words) - k] = mix(out[:len(words) - k] * np.uint64(BASE) + words[k:])
        last = np.repeat(self.first[1:], self.counts)
        return out, np.arange(len(words)) + size <= last


def give_memory_back() -> None:
    """Return freed memory to the system. Python workers live on after a task, and what they hold
    is missing to other tasks and later stages."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def portions(texts: pa.Array, limit: int = 1 << 18) -> Iterator[list[bytes]]:
    """The texts in order as UTF-8 (null: empty), in lists of about ``limit`` bytes. After the
    last one, freed memory goes back to the system."""
    part, size = [], 0
    for value in texts.cast(pa.binary()):
        text = value.as_py() or b""
        if part and size + len(text) > limit:
            yield part
            part, size = [], 0
        part.append(text)
        size += len(text)
    if part:
        yield part
    del part
    give_memory_back()
