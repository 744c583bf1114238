"""FM-index over a sequence of small integers: suffix array, wavelet ranks, backward search.

All patterns are searched at once, one symbol a step, so a step costs a few vector operations
for each bit of the alphabet.
"""

from __future__ import annotations

import numpy as np


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in order, by sorting on prefixes of doubling length."""
    n = len(text)
    rank = np.unique(text, return_inverse=True)[1].astype(np.int64)
    width = 1
    while True:
        follow = np.zeros(n, np.int64)
        follow[: max(0, n - width)] = rank[width:] + 1
        key = rank * (n + 1) + follow
        order = np.argsort(key, kind="stable")
        changed = np.diff(key[order]) != 0
        rank = np.empty(n, np.int64)
        rank[order] = np.concatenate([[0], np.cumsum(changed)])
        if n < 2 or changed.all():
            return order
        width *= 2


class WaveletRanks:
    """How often a symbol occurs before a position, by one bit vector for each bit of the symbols."""

    def __init__(self, text: np.ndarray, bits: int):
        self.levels = []
        for bit in reversed(range(bits)):
            ones = (text >> bit) & 1
            before = np.concatenate([[0], np.cumsum(ones)])
            self.levels.append((bit, before, len(text) - int(before[-1])))
            text = np.concatenate([text[ones == 0], text[ones == 1]])

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Occurrences of ``symbol`` among the first ``end`` entries."""
        start = np.zeros_like(end)
        for bit, before, zeros in self.levels:
            one = (symbol >> bit) & 1 == 1
            start = np.where(one, zeros + before[start], start - before[start])
            end = np.where(one, zeros + before[end], end - before[end])
        return end - start


class FMIndex:
    """Index of a text of positive symbols; 0 separates passages and never matches."""

    def __init__(self, text: np.ndarray, sample: int = 8):
        text = np.append(text.astype(np.int64) + 1, 0)  # a unique end sorts first
        order = suffix_array(text)
        self.last = text[order - 1]
        self.ranks = WaveletRanks(self.last, max(1, int(text.max()).bit_length()))
        self.before = np.concatenate([[0], np.cumsum(np.bincount(text))])
        sampled = order % sample == 0
        self.sampled, self.sample_rank, self.starts = sampled, np.cumsum(sampled) - 1, order[sampled]

    def _step(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        return self.before[symbol] + self.ranks.rank(symbol, row)

    def search(self, patterns: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First row and end of the suffixes that begin with each pattern (rows padded at the end)."""
        low, high = np.zeros(len(patterns), np.int64), np.full(len(patterns), len(self.last))
        live = np.flatnonzero(lengths > 0)
        for step in range(int(lengths.max(initial=0))):
            live = live[(lengths[live] > step) & (low[live] < high[live])]
            symbol = patterns[live, lengths[live] - 1 - step] + 1
            known = symbol < len(self.before) - 1
            high[live[~known]] = low[live[~known]]
            live, symbol = live[known], symbol[known]
            low[live], high[live] = self._step(symbol, low[live]), self._step(symbol, high[live])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text position of each row: walk back to the nearest sampled suffix."""
        rows, walked = rows.copy(), np.zeros(len(rows), np.int64)
        todo = np.flatnonzero(~self.sampled[rows])
        while len(todo):
            rows[todo] = self._step(self.last[rows[todo]], rows[todo])
            walked[todo] += 1
            todo = todo[~self.sampled[rows[todo]]]
        return self.starts[self.sample_rank[rows]] + walked
