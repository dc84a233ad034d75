"""Where a factor of a sequence occurs next: suffix order and a wavelet tree over it, in numpy."""

from __future__ import annotations

import numpy as np


class SuffixOrder:
    """The suffixes of a sequence of numbers in order, with names for all factors of length 2^k.

    ``names[k][i]`` is the number of suffixes that sort before all those that start with
    the 2^k symbols at i, so equal factors have equal names and the suffixes that start
    with one stand together in ``order`` from its name on. Levels stop where no two
    factors are equal.
    """

    def __init__(self, symbols: np.ndarray):
        n = len(symbols)
        self.names, self.sizes = [], []
        keys = symbols.astype(np.int64)
        while True:
            self.order = np.argsort(keys, kind="stable")
            new = np.ones(n, dtype=bool)
            new[1:] = np.diff(keys[self.order]) != 0
            heads = np.flatnonzero(new)
            group = np.cumsum(new) - 1
            name = np.empty(n, dtype=np.int64)
            name[self.order] = heads[group]
            self.names.append(name)
            self.sizes.append(np.diff(np.append(heads, n)))
            length = 1 << (len(self.names) - 1)
            if len(heads) == n:
                return
            # The next level pairs each name with the one that follows; the end of the sequence sorts first.
            after = np.zeros(n, dtype=np.int64)
            after[:n - length] = name[length:] + 1
            keys = name * (n + 1) + after

    def common(self, i: np.ndarray, j: np.ndarray, back: bool = False) -> np.ndarray:
        """How many symbols agree from i and j on (i < j), or with ``back`` just before them."""
        i, j, start = i.copy(), j.copy(), i.copy()
        n = len(self.order)
        for k in range(len(self.names) - 1, -1, -1):
            step = 1 << k
            shift = step if back else 0
            inside = np.flatnonzero(i >= step if back else j + step <= n)
            equal = inside[self.names[k][i[inside] - shift] == self.names[k][j[inside] - shift]]
            i[equal] += -step if back else step
            j[equal] += -step if back else step
        return np.abs(i - start)


class WaveletTree:
    """Counts and order statistics of the values within any stretch of an array of numbers from 0 to n - 1."""

    def __init__(self, values: np.ndarray):
        self.bits = max(1, int(len(values)).bit_length())
        self.zeros = []
        for bit in range(self.bits - 1, -1, -1):
            ones = (values >> bit) & 1 == 1
            self.zeros.append(np.concatenate([[0], np.cumsum(~ones)]))
            values = np.concatenate([values[~ones], values[ones]])

    def count_below(self, low: np.ndarray, high: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """How many values in [low, high) are less than ``limit``."""
        total = np.where(limit >= 1 << self.bits, high - low, 0)
        limit = np.minimum(limit, (1 << self.bits) - 1)
        open_ = total == 0
        for bit, zeros in zip(range(self.bits - 1, -1, -1), self.zeros):
            low_0, high_0 = zeros[low], zeros[high]
            up = (limit >> bit) & 1 == 1
            total += np.where(up & open_, high_0 - low_0, 0)
            low, high = np.where(up, zeros[-1] + low - low_0, low_0), np.where(up, zeros[-1] + high - high_0, high_0)
        return total

    def smallest(self, low: np.ndarray, high: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """The value in [low, high) that exactly ``rank`` others precede."""
        found = np.zeros(len(low), dtype=np.int64)
        for bit, zeros in zip(range(self.bits - 1, -1, -1), self.zeros):
            low_0, high_0 = zeros[low], zeros[high]
            up = rank >= high_0 - low_0
            rank = np.where(up, rank - (high_0 - low_0), rank)
            found |= up.astype(np.int64) << bit
            low, high = np.where(up, zeros[-1] + low - low_0, low_0), np.where(up, zeros[-1] + high - high_0, high_0)
        return found
