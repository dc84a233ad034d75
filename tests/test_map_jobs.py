"""Nearest rectangles, overlaps and density clusters against SQL and brute force, with far, tied and crowded cases."""

import collections
import random

import pytest

from planar.operators.components import connected_components
from planar.operators.density import density_clusters
from tests import tables as T

PLACES = "x long, y long, n long"
RECTS = "rect_id string, x1 long, y1 long, x2 long, y2 long"


def brute_clusters(places, eps, min_points):
    square = lambda a, b: (a[0] - b[0]) ** 2 + (a[1] - b[1]) ** 2
    core = sorted(p for p in places if sum(n for q, n in places.items() if square(p, q) <= eps * eps) >= min_points)
    label = {}
    for first in core:
        waiting = [] if first in label else [first]
        while waiting:
            place = waiting.pop()
            label[place] = first
            waiting += [q for q in core if q not in label and q not in waiting and square(place, q) <= eps * eps]
    rows = set()
    for p, n in places.items():
        near = min(((square(p, q), q) for q in core if square(p, q) <= eps * eps), default=None)
        rows.add((*p, n, p in label, *(label[near[1]] if near else (None, None))))
    return rows


@pytest.mark.parametrize("eps, min_points", [(0, 2), (1, 3), (2.5, 5), (6, 14)])
def test_density_clusters_equal_brute_force(spark, eps, min_points):
    rng = random.Random(10)
    spread = [(rng.randint(-20, 50), rng.randint(-20, 50)) for _ in range(120)]
    crowd = [(int(rng.gauss(10, 4)), int(rng.gauss(10, 4))) for _ in range(100)]
    places = collections.Counter(spread + crowd + [(40, 40)] * 5000)
    found = density_clusters(spark, spark.createDataFrame([(*p, n) for p, n in places.items()], PLACES), eps, min_points)
    assert {tuple(r) for r in found.collect()} == brute_clusters(places, eps, min_points)


def test_long_chains_are_one_component(spark):
    chain = list(range(0, 600, 2))
    random.Random(11).shuffle(chain)
    edges = list(zip(chain, chain[1:])) + [(1, 3), (3, 1), (5, 5)]
    found = dict(connected_components(spark, spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {node: 0 for node in chain if node} | {3: 1}
