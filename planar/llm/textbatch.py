"""Work on a whole Arrow batch of texts at once: bytes, words and rolling hashes as numpy arrays.

The operators hand batches of texts to Python through Arrow. These helpers look at
the UTF-8 bytes of a whole batch as one numpy array, so that words, lines and their
hashes come from a few array passes rather than from a loop over texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are turned into arrays at a time; bounds a task's memory.
PIECE_BYTES = 2 << 20

_MIX_1, _MIX_2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_BASE = 0x9E3779B97F4A7C15 | 5
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * _MIX_1
    h = (h ^ (h >> np.uint64(27))) * _MIX_2
    return h ^ (h >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A table of 256 booleans, true for the bytes inside the inclusive ranges."""
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


#: Words are runs of anything but space and the control characters tab to carriage return.
SPACES = byte_set((0x20, 0x20), (0x09, 0x0D))


def pieces(batches: Iterator[pa.RecordBatch], column: str, limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices whose ``column`` holds about ``limit`` bytes, never cutting a text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        group = (np.cumsum(sizes) - sizes) // limit
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)


class Texts:
    """The texts of one batch as a single byte array; a null text counts as empty.

    ``data`` holds all bytes, ``starts`` the first byte of each text plus the total.
    """

    def __init__(self, column: pa.Array):
        column = pc.fill_null(column.cast(pa.large_binary()), b"")
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
        whole = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
        self.data = whole[bounds[0]:bounds[-1]]
        self.starts = bounds - bounds[0]

    def __len__(self) -> int:
        return len(self.starts) - 1

    def row_of(self, positions: np.ndarray) -> np.ndarray:
        """The text that holds each byte position."""
        return np.searchsorted(self.starts, positions, side="right") - 1

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        """Per text, the sum of one small number per byte."""
        total = np.zeros(len(values) + 1, dtype=np.int64)
        np.cumsum(values, out=total[1:])
        return np.diff(total[self.starts])

    def lowered(self) -> np.ndarray:
        """The bytes with A-Z in lower case and everything else as it was."""
        upper = (self.data >= 0x41) & (self.data <= 0x5A)
        return self.data + (upper * np.uint8(0x20))

    def runs(self, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of every maximal run of bytes outside ``breaks``, cut where a text ends."""
        inside = np.zeros(len(self.data) + 2, dtype=bool)
        inside[1:-1] = ~breaks[self.data]
        edges = inside[1:] != inside[:-1]
        edge_starts, edge_ends = edges & inside[1:], edges & inside[:-1]
        cuts = self.starts[1:-1]
        joined = cuts[inside[cuts] & inside[cuts + 1]]
        edge_starts[joined] = edge_ends[joined] = True
        return np.flatnonzero(edge_starts), np.flatnonzero(edge_ends)


_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(length: int) -> list[np.ndarray]:
    """Powers of the hash base and of its inverse, kept for the next batch of this worker."""
    if len(_powers[0]) < length:
        for i, base in enumerate((_BASE, _BASE_INVERSE)):
            table = np.full(length + length // 8, base, dtype=np.uint64)
            table[0] = 1
            _powers[i] = np.multiply.accumulate(table)
    return _powers


class SpanHasher:
    """64-bit hashes of any byte spans of an array, from one pass of prefix sums."""

    def __init__(self, data: np.ndarray):
        powers, self._back = _power_tables(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, dtype=np.uint64)
        values = _BYTE_VALUES[data]
        values *= powers[:len(data)]
        np.cumsum(values, out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._back[starts] + (ends - starts).astype(np.uint64))


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """One hash for every ``length`` neighbouring hashes, in order; empty if there are fewer."""
    count = max(0, len(hashes) - length + 1)
    total = np.zeros(count, dtype=np.uint64)
    for k in range(length):
        total = total * np.uint64(_BASE) + hashes[k:k + count]
    return mix(total)
