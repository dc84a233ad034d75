"""FM-index over a sequence of small integers: counts and locates phrases by backward search.

Symbols run from 1; 0 stands for anything that no phrase holds. The last column of the
sorted suffixes lies in a wavelet tree in level order, one array of counts for each bit,
and every ``SAMPLE``-th position keeps its place in the sequence.
"""

from __future__ import annotations

import numpy as np

#: Every position that is a multiple of this is stored; others are found in fewer steps back.
SAMPLE = 8


def sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order, by doubling the compared length."""
    n = len(text)
    rank = text.astype(np.int64)
    step = 1
    while True:
        key = rank * (int(rank.max()) + 2)
        key[:n - step] += rank[step:] + 1
        order = np.argsort(key, kind="stable")
        rank = np.empty(n, dtype=np.int64)
        ordered = key[order]
        rank[order] = np.cumsum(np.concatenate([[0], ordered[1:] != ordered[:-1]]))
        if rank[order[-1]] == n - 1:
            return order
        step *= 2
        if step >= n:
            return order


class FMIndex:
    """An index of ``text``, whose symbols lie in 0..``symbols``."""

    def __init__(self, text: np.ndarray, symbols: int):
        # The end mark sorts first and never matches, so that each row has a symbol before it.
        text = np.concatenate([text.astype(np.int64) + 1, [0]])
        order = sort_suffixes(text)
        last = text[order - 1]
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=symbols + 2))])
        self.levels = []
        self.bits = max(1, int(symbols + 1).bit_length())
        for bit in reversed(range(self.bits)):
            ones = (last >> bit) & 1
            count = np.concatenate([[0], np.cumsum(ones)])
            self.levels.append((count, len(last) - count[-1]))
            last = np.concatenate([last[ones == 0], last[ones == 1]])
        self.marked = order % SAMPLE == 0
        self.marked_before = np.cumsum(self.marked) - self.marked
        self.samples = order[self.marked]

    def rank(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """How often each symbol occurs in the last column before each row."""
        start, end = np.zeros_like(row), row
        for depth, (ones, zeros) in enumerate(self.levels):
            one = (symbol >> (self.bits - 1 - depth)) & 1 == 1
            start = np.where(one, zeros + ones[start], start - ones[start])
            end = np.where(one, zeros + ones[end], end - ones[end])
        return end - start

    def _last(self, row: np.ndarray) -> np.ndarray:
        """The symbol that stands before the suffix of each row."""
        symbol = np.zeros_like(row)
        for ones, zeros in self.levels:
            one = ones[row + 1] > ones[row]
            symbol = symbol * 2 + one
            row = np.where(one, zeros + ones[row], row - ones[row])
        return symbol

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First row and end row of the suffixes that start with each phrase.

        ``phrases`` has one phrase a row, filled up on the right. All are matched together,
        from their last symbol backwards.
        """
        low = np.zeros(len(phrases), dtype=np.int64)
        high = np.full(len(phrases), self.first[-1], dtype=np.int64)
        for k in reversed(range(phrases.shape[1])):
            live = np.flatnonzero((k < lengths) & (low < high))
            symbol = phrases[live, k].astype(np.int64) + 1
            low[live] = self.first[symbol] + self.rank(symbol, low[live])
            high[live] = self.first[symbol] + self.rank(symbol, high[live])
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Position in the text of each row's suffix: step back to a stored position, then add the steps."""
        place = np.zeros(len(rows), dtype=np.int64)
        left, row, steps = np.arange(len(rows)), rows, 0
        while len(left):
            known = self.marked[row]
            place[left[known]] = self.samples[self.marked_before[row[known]]] + steps
            left, row = left[~known], row[~known]
            symbol = self._last(row)
            row = self.first[symbol] + self.rank(symbol, row)
            steps += 1
        return place
