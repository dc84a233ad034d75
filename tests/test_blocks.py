"""Assigning whole blocks of locations gives what looking at each location gives."""

import numpy as np
import pytest

from planar.operators import clustering as C


@pytest.mark.parametrize("centres", [1, 2, 9, 60])
def test_blocks_add_up_like_single_locations(centres):
    rng = np.random.default_rng(centres)
    x, y = np.divmod(np.arange(10_000.0), 100)
    n = rng.integers(1, 9, len(x)).astype(float)
    order = np.lexsort((y, x // 11))
    x, y = x[order], y[order]
    at = rng.integers(-5, 110, (centres, 2)).astype(float)
    at[-1] = at[0]
    got = np.zeros((4, centres))
    C._Blocks(x, y, n).add_to(got, at)
    near = C._nearest_row(x, y, at)
    cost = ((x - at[near, 0]) ** 2 + (y - at[near, 1]) ** 2) * n
    want = [np.bincount(near, weights=v, minlength=centres) for v in (x * n, y * n, n, cost)]
    assert np.array_equal(got[:3], want[:3]) and np.allclose(got[3], want[3], rtol=1e-12)


def test_most_blocks_are_assigned_as_a_whole(monkeypatch):
    x, y = np.divmod(np.arange(65_536.0), 256)
    blocks = C._Blocks(*np.array([x, y, np.ones_like(x)])[:, np.lexsort((y, x // 11))])
    single = []
    monkeypatch.setattr(C._Blocks, "_count", staticmethod(lambda total, centre, *values: single.append(len(centre))))
    blocks.add_to(np.zeros((4, 4)), np.array([[60.0, 60], [60, 190], [190, 60], [190, 190]]))
    assert sum(single[1:]) < len(x) / 4


def test_work_grows_with_borders_not_with_locations(monkeypatch):
    looked_at = []
    monkeypatch.setattr(C._Blocks, "_count", staticmethod(lambda total, centre, *values: looked_at.append(len(centre))))

    def work(side):
        x, y = np.divmod(np.arange(side * side), side) / np.float64(side)
        order = C._halved(x, y)
        looked_at.clear()
        C._Blocks(x[order], y[order], np.ones_like(x)).add_to(np.zeros((4, 4)), np.array([[0.2, 0.3], [0.2, 0.7], [0.7, 0.2], [0.8, 0.7]]))
        return sum(looked_at)

    assert work(512) < 2.5 * work(256)


@pytest.mark.parametrize("sets", [1, 2])
def test_arranged_locations_give_the_same_sums(spark, sets):
    rows = [(float(i * 7 % 101), float(i * 13 % 97), 1 + i % 3) for i in range(500)]
    locations = spark.createDataFrame(rows, "x double, y double, n bigint")
    seeds = {s: [(1, 20.0 + s, 30.0), (4, 80.0, 60.0), (9, 900.0, 0.0)] for s in range(sets)}
    found = lambda df: {s: sorted((r["cluster_id"], r["sx"], r["sy"], r["n"], pytest.approx(r["sse"])) for r in rows) for s, rows in C.location_sums(df, seeds).items()}
    assert found(C.in_blocks(locations)) == found(locations)
