"""A compressed full-text index (FM-index) over symbols, searched for many patterns at once with numpy.

The index keeps the Burrows-Wheeler transform of its text in a wavelet matrix:
one bit vector per bit of a symbol, 64 positions to a machine word, with running
counts. A backward search narrows the rows whose suffix begins with a pattern by
one symbol of it per step.
"""

from __future__ import annotations

import numpy as np


class FmIndex:
    """`symbols` are non-negative; patterns of up to `depth` symbols can be searched."""

    def __init__(self, symbols: np.ndarray, depth: int):
        order = symbols.astype(np.int64)
        reach = 1
        while reach < depth:  # ranks of suffixes by their first 1, 2, 4, ... symbols
            following = np.zeros_like(order)
            following[:-reach] = order[reach:] + 1
            order = np.unique(order * (int(order.max(initial=0)) + 2) + following, return_inverse=True)[1]
            reach *= 2
        #: The text position at which each row's suffix begins.
        self.positions = np.argsort(order, kind="stable")
        last = symbols[self.positions - 1].astype(np.int64)
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(symbols))])
        self.levels = []
        for shift in range(int(symbols.max(initial=0)).bit_length() - 1, -1, -1):
            bits = last >> shift & 1
            packed = np.packbits(np.pad(bits, (0, -len(bits) % 64 + 64)).astype(np.uint8), bitorder="little").view(np.uint64)
            counts = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)])
            zeros = len(bits) - int(counts[-1])
            self.levels.append((shift, packed, counts, zeros))
            last = np.concatenate([last[bits == 0], last[bits == 1]])
        # Where each symbol's own run begins on the last level.
        every = np.arange(len(self.smaller) - 1)
        self.origin = self._descend(every, np.zeros(len(every), dtype=np.int64))

    def _descend(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        for shift, packed, counts, zeros in self.levels:
            word = at >> 6
            below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
            ones = counts[word] + np.bitwise_count(packed[word] & below)
            at = np.where(symbols >> shift & 1, zeros + ones, at - ones)
        return at

    def start(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows (low, high) whose suffix begins with each of the symbols."""
        return self.smaller[symbols], self.smaller[symbols + 1]

    def extend(self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows for each pattern with one more symbol in front."""
        both = self._descend(np.concatenate([symbols, symbols]), np.concatenate([low, high]))
        base = self.smaller[symbols] - self.origin[symbols]
        return base + both[: len(symbols)], base + both[len(symbols) :]
