"""Hot spot scores, nearest places on the globe and agreement of clusterings, against SQL and brute force."""

import datetime
import itertools
import json
import math
import random

import pytest

from planar.operators.clustering import pair_agreement
from planar.operators.globe import nearest_places
from planar.operators.hotspots import hot_spot_scores
from planar.plans import kmeans_jobs
from tests import tables as T


def test_scores_without_contrast_are_null(spark):
    day = datetime.date(2026, 3, 1)
    points = lambda rows: spark.createDataFrame(rows, "x long, y long, day date")
    even = [(x, y, day) for x in (1, 5001) for y in (1, 10_000)]
    assert {tuple(r)[3:] for r in hot_spot_scores(spark, points(even), 5000).collect()} == {(1, 4, None)}
    assert [tuple(r) for r in hot_spot_scores(spark, points(even[:1] + [(0, 5, day), (5, 10_001, day)]), 10_000).collect()] == [(day, 0, 0, 1, 1, None)]
    assert hot_spot_scores(spark, points([]), 100).collect() == []
    with pytest.raises(ValueError):
        hot_spot_scores(spark, points(even), 300)


def km(a, b):
    up, along = (math.sin(math.radians(d) / 2) for d in (a[0] - b[0], a[1] - b[1]))
    h = up * up + math.cos(math.radians(a[0])) * math.cos(math.radians(b[0])) * along * along
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


@pytest.mark.parametrize("k", [1, 4])
def test_nearest_places_equal_brute_force(spark, k):
    rng = random.Random(12)
    at = [(math.degrees(math.asin(rng.uniform(-1, 1))), rng.uniform(-180, 180)) for _ in range(150)]
    at += [(47 + rng.random() / 50, 8 + rng.random() / 50) for _ in range(150)]
    at += [(10.0, 180.0), (10.0, -180.0), (10.0, -179.9), (90.0, 5.0), (90.0, -70.0), (-90.0, 0.0)] + [(1.5, 2.5)] * 40
    places = dict(enumerate(at))
    found = {i: {} for i in places}
    for r in nearest_places(spark, spark.createDataFrame([(i, *p) for i, p in places.items()], "id long, lat double, lon double"), k).collect():
        found[r["id"]][r["rank"]] = (r["other_id"], r["distance_km"])
    places |= {151 + 150: (10.0, 180.0), 304: (90.0, 0.0), 303: (90.0, 0.0)}
    for i, p in places.items():
        expected = sorted((km(p, q), j) for j, q in places.items() if j != i)[:k]
        assert {rank: j for rank, (j, _) in found[i].items()} == {rank: j for rank, (_, j) in enumerate(expected, 1)}
        assert [d for _, (_, d) in sorted(found[i].items())] == pytest.approx([d for d, _ in expected], abs=1e-6)


def test_few_places(spark):
    places = lambda rows: spark.createDataFrame(rows, "id long, lat double, lon double")
    assert nearest_places(spark, places([]), 3).collect() == []
    assert nearest_places(spark, places([(1, 0.0, 0.0)]), 3).collect() == []
    found = nearest_places(spark, places([(1, 0.0, 0.0), (2, 0.0, 180.0)]), 3).collect()
    assert sorted((r["id"], r["rank"], r["other_id"]) for r in found) == [(1, 1, 2), (2, 1, 1)]
    assert all(abs(r["distance_km"] - math.pi * 6371) < 1e-6 for r in found)


def agreement(a, b):
    pairs = list(itertools.combinations(range(len(a)), 2))
    same = [(a[i] == a[j], b[i] == b[j]) for i, j in pairs]
    in_a, in_b, both = sum(x for x, _ in same), sum(y for _, y in same), sum(x and y for x, y in same)
    if in_a == in_b and in_a in (0, len(pairs)):
        return None
    chance = in_a * in_b / len(pairs)
    return (both - chance) / ((in_a + in_b) / 2 - chance)


def test_agreement_equals_counting_pairs(spark):
    rng = random.Random(13)
    first = [rng.randint(0, 3) for _ in range(60)]
    sets = [first, [3 - v for v in first], [rng.randint(0, 2) for _ in first], [0] * 60, [0] * 60, list(range(60))]
    rows = [(1, [s[i] for s in sets]) for i in range(60)]
    found = {(r["set_a"], r["set_b"]): r["agreement"] for r in pair_agreement(spark.createDataFrame(rows, "n long, labels array<int>"), [2, 3, 5, 7, 8, 9]).collect()}
    expected = {(a, b): agreement(sets[i], sets[j]) for (i, a), (j, b) in itertools.combinations(enumerate([2, 3, 5, 7, 8, 9]), 2)}
    assert found == pytest.approx(expected)
    assert found[2, 3] == 1.0 and found[7, 8] is None


def test_agreement_of_seed_sets(spark, scratch_dir):
    seeds = [{"set_id": i, "line": line} for i, lines in {1: ("1,0,0", "2,100,100"), 2: ("5,101,100", "9,1,0"), 3: ("1,50,0",), 4: ("bad",)}.items() for line in lines]
    folder = T.write_tables(f"{scratch_dir}/a", point_lines=T.points((0, 0), (0, 0), (1, 1), (99, 100)), seed_lines=seeds)
    assert {tuple(r) for r in kmeans_jobs.seed_set_agreement(spark, folder).collect()} == {(1, 2, 1.0), (1, 3, 0.0), (2, 3, 0.0)}
    empty = T.write_tables(f"{scratch_dir}/b", seed_lines=seeds)
    assert {tuple(r) for r in kmeans_jobs.seed_set_agreement(spark, empty).collect()} == {(1, 2, None), (1, 3, None), (2, 3, None)}
