"""Adaptive tiles against SQL and brute force, and windows that read only the tiles they touch."""

import collections
import os
import random

import pytest

from planar.operators import tiles


def brute_tiles(places, max_points):
    levels = [collections.Counter((x >> k, y >> k) for x, y in places) for k in range(15)]
    used = collections.Counter()
    for x, y in places:
        fitting = [k for k in range(15) if levels[k][x >> k, y >> k] <= max_points]
        k = max(fitting, default=0)
        used[1 << k, x >> k, y >> k] += 1
    return {(*tile, n) for tile, n in used.items()}


def test_windows_read_only_their_tiles(spark, scratch_dir):
    rng = random.Random(14)
    places = [(rng.randint(-3000, 3000), rng.randint(-3000, 3000)) for _ in range(300)] + [(7, 7)] * 60 + [(20_000, -1)]
    places += [(rng.randint(0, 15), rng.randint(0, 15)) for _ in range(100)]
    folder = os.path.join(scratch_dir, "tiles")
    points = spark.createDataFrame([(f"f{i % 3}", x, y) for i, (x, y) in enumerate(places)], "src string, x long, y long")
    found = tiles.store_tiles(spark, points, folder, 40)
    assert {tuple(r) for r in found.select(*tiles.TILE, "n").collect()} == brute_tiles(places, 40)
    for window in ((-10, -10, 9, 9), (7, 7, 7, 7), (-3000, -3000, 20_000, 3000), (5, 5, 4, 4), (100, 0, 900, 50)):
        x1, y1, x2, y2 = window
        answer = tiles.window_points(spark, folder, window)
        expected = sorted((f"f{i % 3}", x, y) for i, (x, y) in enumerate(places) if x1 <= x <= x2 and y1 <= y <= y2)
        assert sorted(tuple(r) for r in answer.collect()) == expected
    plan = tiles.window_points(spark, folder, (7, 7, 7, 7))._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(tile_x" in plan or "PartitionFilters: [isnotnull(side" in plan
    read = {row["side"] for row in spark.read.parquet(folder).where("x = 7 and y = 7").select("side").distinct().collect()}
    assert read == {1}


def test_tiles_of_no_points(spark, scratch_dir):
    none = spark.createDataFrame([], "x long, y long")
    assert tiles.store_tiles(spark, none, os.path.join(scratch_dir, "tiles"), 5).collect() == []
    with pytest.raises(ValueError):
        tiles.plan_tiles(spark, none, 0)


def test_only_crowded_ground_is_counted_place_by_place(spark, monkeypatch):
    on_levels, sizes = tiles._on_levels, []
    monkeypatch.setattr(tiles, "_on_levels", lambda places, levels: sizes.append(places.count()) or on_levels(places, levels))
    places = [(x, y) for x in range(16) for y in range(16)] + [(100, 100 + i % 4) for i in range(400)]
    found = tiles.plan_tiles(spark, spark.createDataFrame(places, "x long, y long"), 300)
    assert {tuple(r) for r in found.collect()} == brute_tiles(places, 300)
    assert sum(sizes) <= 2 + 4
