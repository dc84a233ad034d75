"""Generators: row counts, ranges, unique ids and independence from partitioning."""

from planar.operators.spatial import spatial_join
from planar.sources import generate as G


def test_points_and_rectangles_follow_their_ranges(spark):
    pts = G.generate_points(spark, 5000, seed=1, partitions=3)
    again = G.generate_points(spark, 5000, seed=1, partitions=7)
    assert sorted(map(tuple, pts.collect())) == sorted(map(tuple, again.collect()))
    s = pts.selectExpr("count(*) n", "min(x) a", "max(x) b", "min(y) c", "max(y) d").first()
    assert s["n"] == 5000 and s["a"] >= 1 and s["b"] <= 10000 and s["c"] >= 1 and s["d"] <= 10000
    r = G.generate_rectangles(spark, 2000, seed=1)
    s = r.selectExpr("count(distinct rect_id) ids", "min(x2 - x1) w0", "max(x2 - x1) w1", "min(y2 - y1) h0",
                     "max(y2 - y1) h1", "max(x1) mx", "max(y1) my").first()
    assert (s["ids"], s["w0"], s["w1"], s["h0"], s["h1"]) == (2000, 1, 5, 1, 20) and s["mx"] <= 9995 and s["my"] <= 9980
    c = G.seed_centroids(spark, 5, seed=3).collect()
    assert [row["cluster_id"] for row in c] == [1, 2, 3, 4, 5] and all(0 <= row["cx"] <= 9999 for row in c)


def test_generated_join_matches_brute_force(spark):
    pts = G.generate_points(spark, 3000, seed=5)
    rects = G.generate_rectangles(spark, 3000, seed=5)
    got = spatial_join(pts, rects).count()
    p, r = pts.collect(), rects.collect()
    want = sum(1 for a in p for b in r if b["x1"] <= a["x"] <= b["x2"] and b["y1"] <= a["y"] <= b["y2"])
    assert got == want
