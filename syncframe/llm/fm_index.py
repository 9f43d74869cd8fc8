"""An FM-index over a sequence of small integers, searched for many phrases at once."""

from __future__ import annotations

import numpy as np

SAMPLE = 16


def suffix_array(sequence: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by doubling the compared length."""
    rank, width, n = np.unique(sequence, return_inverse=True)[1].astype(np.int64), 1, len(sequence)
    while True:
        following = np.zeros(n, np.int64)
        following[: n - width] = rank[width:] + 1 if width < n else 0
        keys = rank * (n + 1) + following
        order = np.argsort(keys, kind="stable")
        rank[order] = np.concatenate([[0], np.cumsum(np.diff(keys[order]) > 0)])
        if rank[order[-1]] == n - 1:
            return order
        width *= 2


class WaveletTree:
    """Counts how often a symbol occurs before a position, one bit level at a time."""

    def __init__(self, symbols: np.ndarray):
        self.levels = []
        for bit in range(max(int(symbols.max()).bit_length(), 1) - 1, -1, -1):
            ones = (symbols >> bit & 1).astype(bool)
            before = np.concatenate([[0], np.cumsum(ones)])
            self.levels.append((bit, before, len(symbols) - int(before[-1])))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: np.ndarray, position: np.ndarray) -> np.ndarray:
        start, end = np.zeros_like(position), position
        for bit, before, zeros in self.levels:
            one = (symbol >> bit & 1).astype(bool)
            start = np.where(one, zeros + before[start], start - before[start])
            end = np.where(one, zeros + before[end], end - before[end])
        return end - start


class FMIndex:
    """Finds phrases in a sequence of integers over 0 by backward search."""

    def __init__(self, sequence: np.ndarray):
        sequence = np.append(sequence, 0)
        suffixes = suffix_array(sequence)
        self.last = sequence[suffixes - 1]
        self.tree = WaveletTree(self.last)
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(sequence))])
        self.sampled = suffixes % SAMPLE == 0
        self.samples = np.where(self.sampled, suffixes, -1)

    def _step(self, symbol: np.ndarray, position: np.ndarray) -> np.ndarray:
        return self.smaller[symbol] + self.tree.rank(symbol, position)

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix ranges [low, high) that begin with each row of ``phrases``, all of one length."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), len(self.last), np.int64)
        open_ = np.flatnonzero(phrases.max(axis=1) < len(self.smaller) - 1)
        high[phrases.max(axis=1) >= len(self.smaller) - 1] = 0
        for column in phrases.T[::-1]:
            symbol = column[open_]
            low[open_], high[open_] = self._step(symbol, low[open_]), self._step(symbol, high[open_])
            open_ = open_[high[open_] > low[open_]]
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Where the suffixes of these rows start: walk back to the next sampled position."""
        place, steps, rows = np.full(len(rows), -1, np.int64), 0, rows.copy()
        walking = np.arange(len(rows))
        while len(walking):
            here = self.sampled[rows[walking]]
            place[walking[here]] = self.samples[rows[walking[here]]] + steps
            walking = walking[~here]
            rows[walking] = self._step(self.last[rows[walking]], rows[walking])
            steps += 1
        return place
