"""Overlap depth of rectangles against a count of every cell."""

import collections
import random

import pytest

from planar.operators import depth

RECTS = "rect_id string, x1 long, y1 long, x2 long, y2 long"
EDGE = 2 ** 63


def by_corners(rects):
    """Depth changes at left and lower edges only, so each rectangle need look only at those it holds."""
    proper = [r for r in rects if r[1] <= r[3] and r[2] <= r[4]]
    rows = collections.Counter()
    for r in proper:
        near = [o for o in proper if o[1] <= r[3] and r[1] <= o[3] and o[2] <= r[4] and r[2] <= o[4]]
        deepest = max(sum(o[1] <= x <= o[3] and o[2] <= y <= o[4] for o in near)
                      for x in {max(o[1], r[1]) for o in near} for y in {max(o[2], r[2]) for o in near})
        rows[*r, deepest - 1] += 1
    return rows


def found(spark, rects, **parameters):
    return collections.Counter(map(tuple, depth.overlap_depth(spark, spark.createDataFrame(rects, RECTS), **parameters).collect()))


@pytest.mark.parametrize("side, asking", [(3, 7), (20, 500_000), (256, 500_000)])
def test_equals_brute_force(spark, monkeypatch, side, asking):
    monkeypatch.setattr(depth, "ASKING", asking)
    monkeypatch.setattr(depth, "ROWS_AT_ONCE", 50)
    rng = random.Random(12)
    size = lambda: rng.choice([0, 1, 5, 60])
    rects = [(f"r{i % 50}", x, y, x + size(), y + size()) for i, (x, y) in enumerate((rng.randint(-40, 40), rng.randint(-40, 40)) for _ in range(70))]
    rects += rects[:4] * 3 + [("inverted", 3, 3, 1, 9), ("all", -EDGE, -EDGE, EDGE - 1, EDGE - 1), ("far", 10 ** 17, 5, 10 ** 17, 5)]
    assert found(spark, rects, side=side) == by_corners(rects)


def test_cells_hold_several_positions(spark):
    rects = [("a", -1, 0, -1, 0), ("b", -3, 0, -2, 2), ("c", 0, 0, 0, 0), ("d", 2, 2, 3, 3), ("d", 3, 3, 3, 3)]
    # "a" and "b" share the cell left of zero. The wide "d" meets "c" in one cell and the small "d" in another.
    assert {r[:5]: r[5] for r in found(spark, rects, cell=3)} == dict.fromkeys(rects, 1)
    with pytest.raises(ValueError):
        found(spark, rects, cell=0)


def test_no_rectangle(spark):
    assert not found(spark, [("inverted", 3, 3, 1, 9)])
