"""Sums over places in boxes against looking at every pair."""

import random

import pytest

from planar.operators import box_sums as B


@pytest.mark.parametrize("strip_places", [7, 40, 10_000])
def test_sums_and_depths_equal_brute_force(spark, monkeypatch, strip_places):
    monkeypatch.setattr(B, "STRIP_PLACES", strip_places)
    rng = random.Random(strip_places)
    far = 10**18 - 1
    places = {(rng.randint(-30, 30), rng.randint(-30, 30)): rng.randint(1, 9) for _ in range(200)}
    places |= {(5, y): 2 for y in range(-30, 30)} | {(far, -far): 3}
    boxes = {(x, y, x + rng.choice([0, 2, 9, 50]), y + rng.choice([0, 3, 12, 70]))
             for x, y in ((rng.randint(-40, 30), rng.randint(-40, 30)) for _ in range(80))}
    boxes |= {(-far, -far, far, far), (500, 500, 600, 600)}
    spots = spark.createDataFrame([(x, y, n, 1) for (x, y), n in places.items()], "x bigint, y bigint, n bigint, one bigint")
    shapes = spark.createDataFrame(sorted(boxes), "x1 bigint, y1 bigint, x2 bigint, y2 bigint")
    inside = lambda b, p: b[0] <= p[0] <= b[2] and b[1] <= p[1] <= b[3]
    got = {tuple(r) for r in B.sums_in_boxes(spots, shapes, ["n", "one"]).collect()}
    assert got == {(*b, sum(n for p, n in places.items() if inside(b, p)), sum(inside(b, p) for p in places)) for b in boxes}
    depths = {tuple(r) for r in B.boxes_over_places(spots, shapes.unionAll(shapes.limit(1))).collect()}
    assert depths == {(*p, sum(inside(b, p) for b in boxes) + inside(sorted(boxes)[0], p)) for p in places}
