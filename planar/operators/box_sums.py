"""Sums over the places inside each of many boxes, without pairing boxes and places.

The map is cut into vertical and horizontal strips that hold about as many places each. A box
looks for places only in the strips at its edges; what lies between them is whole tiles, whose
sums are known. So a box costs a few rows, however many places it holds, and the work grows
with places plus boxes, not with their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planar.session import stored

BOX = ("x1", "y1", "x2", "y2")
#: Places in a strip, about; a column of places with one x is never cut.
STRIP_PLACES = 250_000
#: Strips each way at most, as the sums of all tiles go to every task.
MAX_STRIPS = 1024
#: Boxes answered at once.
BOXES_AT_ONCE = 1 << 19

_LOWEST, _HIGHEST = np.iinfo(np.int64).min, np.iinfo(np.int64).max


class _Strips:
    """Strips of one direction; the first and the last have no outer border."""

    def __init__(self, cuts):
        self.first = np.unique(np.array([_LOWEST, *cuts], dtype=np.int64))
        self.last = np.append(self.first[1:] - 1, _HIGHEST)

    def of(self, values: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.first, values, side="right") - 1

    def covered(self, low: np.ndarray, high: np.ndarray):
        """First and last strip touched, and first and last strip covered in full (none if the first is greater)."""
        i, j = self.of(low), self.of(high)
        return i, j, i + (low > self.first[i]), j - (high < self.last[j])


class _Ranks:
    """Sums of weights by place in line and value: a wavelet matrix over values sorted by ``a``."""

    def __init__(self, a: np.ndarray, b: np.ndarray, weights: np.ndarray):
        order = np.argsort(a, kind="stable")
        self.a, self.values = a[order], np.unique(b)
        code, weights = np.searchsorted(self.values, b[order]), weights[order]
        self.levels = []
        for bit in reversed(range(len(self.values).bit_length())):
            high = (code >> bit & 1).astype(bool)
            lows = np.concatenate([[0], np.cumsum(~high)])
            order = np.concatenate([np.flatnonzero(~high), np.flatnonzero(high)])
            code, weights = code[order], weights[order]
            sums = np.concatenate([np.zeros((1, weights.shape[1]), np.int64), np.cumsum(weights, axis=0)])
            self.levels.append((bit, lows, sums))

    def _below(self, start: np.ndarray, end: np.ndarray, limit: np.ndarray, width: int) -> np.ndarray:
        total = np.zeros((len(start), width), np.int64)
        for bit, lows, sums in self.levels:
            high = (limit >> bit & 1).astype(bool)
            low_start, low_end = lows[start], lows[end]
            total[high] += sums[low_end[high]] - sums[low_start[high]]
            start = np.where(high, lows[-1] + start - low_start, low_start)
            end = np.where(high, lows[-1] + end - low_end, low_end)
        return total

    def within(self, a1, a2, b1, b2, width: int) -> np.ndarray:
        """Sums of the weights with a1 <= a <= a2 and b1 <= b <= b2."""
        start, end = np.searchsorted(self.a, a1, side="left"), np.searchsorted(self.a, a2, side="right")
        end = np.maximum(start, end)
        total = self._below(start, end, np.searchsorted(self.values, b2, side="right"), width)
        under = np.searchsorted(self.values, b1, side="left")
        some = under > 0
        total[some] -= self._below(start[some], end[some], under[some], width)
        return total


def _numbers(batch) -> list[np.ndarray]:
    return [c.to_numpy(zero_copy_only=False) if isinstance(c, pa.Array) else c.to_numpy() for c in batch.columns]


def _batch(columns, names) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=list(names))


def _schema(names) -> str:
    return ", ".join(f"{n} bigint" for n in names)


def _strips(places: DataFrame, boxes: DataFrame) -> tuple[_Strips, _Strips]:
    """Strips with about equal shares of the places and of the boxes' edges."""
    ends = F.explode(F.array(F.struct(F.col("x1").alias("x"), F.col("y1").alias("y")), F.struct(F.col("x2").alias("x"), F.col("y2").alias("y"))))
    edges = boxes.select(ends.alias("end")).select("end.x", "end.y").where(F.col("x") > _LOWEST)
    spots = places.select("x", "y").unionByName(edges)
    count = min(MAX_STRIPS, -(-spots.count() // STRIP_PLACES))
    if count < 2:
        return _Strips([]), _Strips([])
    shares = [i / count for i in range(1, count)]
    across, up = spots.agg(*(F.percentile_approx(c, shares, max(10_000, 20 * count)) for c in ("x", "y"))).first()
    return _Strips(across), _Strips(up)


def _tile_sums(places: DataFrame, weights: list[str], across: _Strips, up: _Strips) -> np.ndarray:
    """Running sums over the tiles: [i, j] holds all strips before i and j."""
    rows = len(up.first)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y, *w = _numbers(batch)
            tiles, at = np.unique(across.of(x) * rows + up.of(y), return_inverse=True)
            sums = np.zeros((len(w), len(tiles)), np.int64)
            for total, weight in zip(sums, w):
                np.add.at(total, at, weight)
            yield _batch([tiles, *sums], ["tile", *weights])

    found = places.mapInArrow(add_up, _schema(["tile", *weights])).groupBy("tile").agg(*(F.sum(w).alias(w) for w in weights)).toArrow()
    tile, *sums = _numbers(found)
    grid = np.zeros((len(across.first) + 1, rows + 1, len(weights)), np.int64)
    for k, total in enumerate(sums):
        grid[tile // rows + 1, tile % rows + 1, k] = total
    return grid.cumsum(axis=0).cumsum(axis=1)


def sums_in_boxes(places: DataFrame, boxes: DataFrame, weights: list[str]) -> DataFrame:
    """x1, y1, x2, y2 and, for each of ``weights``, its sum over the places inside (edges included).

    ``places`` has BIGINT x, y and weights, best one row for each location; ``boxes`` are
    distinct and not inverted. A box without places has sums of 0.
    """
    spark, width = places.sparkSession, len(weights)
    places = stored(spark, places.select("x", "y", *(F.col(w).cast("bigint").alias(w) for w in weights)), "places")
    boxes = stored(spark, boxes.select(*BOX), "boxes")
    across, up = _strips(places, boxes)
    tiles = _tile_sums(places, weights, across, up)

    def spread_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y, *w = _numbers(batch)
            i, j = across.of(x), up.of(y)
            yield _batch([2 * i, x, y, *w], ["strip", "a", "b", *weights])
            yield _batch([2 * j + 1, i, y, *w], ["strip", "a", "b", *weights])

    def spread_boxes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            box = np.array(_numbers(batch))
            x1, y1, x2, y2 = box
            left, right, i1, i2 = across.covered(x1, x2)
            bottom, top, j1, j2 = up.covered(y1, y2)
            cut = lambda strip, first, last: (strip < first) | (strip > last)
            asked = [(cut(left, i1, i2), 2 * left, x1, x2), (cut(right, i1, i2) & (right > left), 2 * right, x1, x2)]
            asked += [(cut(bottom, j1, j2) & (i1 <= i2), 2 * bottom + 1, i1, i2), (cut(top, j1, j2) & (top > bottom) & (i1 <= i2), 2 * top + 1, i1, i2)]
            nowhere = ~np.any([chosen for chosen, *_ in asked], axis=0)
            asked.append((nowhere, 2 * left, np.ones_like(x1), np.zeros_like(x1)))
            for chosen, strip, a1, a2 in asked:
                yield _batch([strip[chosen], a1[chosen], a2[chosen], *box[:, chosen]], ["strip", "a1", "a2", *BOX])

    def answer(held: pa.Table, asking: pa.Table) -> pa.Table:
        _, a, b, *w = _numbers(held)
        _, a1, a2, *box = _numbers(asking)
        ranks = _Ranks(a, b, np.array(w, np.int64).reshape(width, -1).T) if len(a1) else None
        parts = [_batch([[]] * (4 + width), [*BOX, *weights])]
        for at in range(0, len(a1), BOXES_AT_ONCE):
            now = slice(at, at + BOXES_AT_ONCE)
            sums = ranks.within(a1[now], a2[now], box[1][now], box[3][now], width)
            parts.append(_batch([*(c[now] for c in box), *sums.T], [*BOX, *weights]))
        return pa.Table.from_batches(parts)

    def add_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x1, y1, x2, y2, *sums = _numbers(batch)
            _, _, i1, i2 = across.covered(x1, x2)
            _, _, j1, j2 = up.covered(y1, y2)
            i2, j2 = np.maximum(i1, i2 + 1), np.maximum(j1, j2 + 1)
            whole = tiles[i2, j2] - tiles[i1, j2] - tiles[i2, j1] + tiles[i1, j1]
            yield _batch([x1, y1, x2, y2, *(s + t for s, t in zip(sums, whole.T))], [*BOX, *weights])

    held = places.mapInArrow(spread_places, _schema(["strip", "a", "b", *weights])).groupBy("strip")
    asking = boxes.mapInArrow(spread_boxes, _schema(["strip", "a1", "a2", *BOX])).groupBy("strip")
    schema = _schema([*BOX, *weights])
    found = held.cogroup(asking).applyInArrow(answer, schema)
    return found.groupBy(*BOX).agg(*(F.sum(w).alias(w) for w in weights)).mapInArrow(add_tiles, schema)


def boxes_over_places(places: DataFrame, boxes: DataFrame) -> DataFrame:
    """x, y and ``depth``, the number of ``boxes`` rows that cover it, for distinct ``places`` (x, y).

    A box adds 1 to all places above and to the right of its lower left corner, and its other
    corners take that back beyond its edges; the depth of a place is the sum of the corners below it.
    """
    corner = lambda x, y, n: F.struct(x.alias("x"), y.alias("y"), F.lit(n).cast("bigint").alias("n"))
    x1, y1, x2, y2 = F.col("x1"), F.col("y1"), F.col("x2") + 1, F.col("y2") + 1
    corners = boxes.where((F.col("x1") <= F.col("x2")) & (F.col("y1") <= F.col("y2"))).select(
        F.explode(F.array(corner(x1, y1, 1), corner(x2, y1, -1), corner(x1, y2, -1), corner(x2, y2, 1))).alias("c"))
    changes = corners.groupBy("c.x", "c.y").agg(F.sum("c.n").alias("depth")).where(F.col("depth") != 0)
    lowest = F.lit(_LOWEST).cast("bigint")
    below = places.select(lowest.alias("x1"), lowest.alias("y1"), F.col("x").alias("x2"), F.col("y").alias("y2"))
    return sums_in_boxes(changes, below, ["depth"]).select(F.col("x2").alias("x"), F.col("y2").alias("y"), "depth")
