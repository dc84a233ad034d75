"""Spatial readers and joins: small hand-made cases, expected-result SQL and plan shape."""

import random

import pytest
from pyspark.sql import functions as F

from planar.operators import spatial as S
from planar.plans import spatial_jobs as J
from planar.plans import spatial_sql as Q
from planar.sources.points import read_points
from planar.sources.rectangles import read_rectangles
from tests import tables as T
from tests.helpers import assert_same, sql_rows, sf_dir

POINTS = [(2, 2), (3, 4), (3, 4), (5, 6), (4, 9), (6, 5)]
RECTS = ["r1,2,2,5,6", "r2,3,4,6,8", "r3,20,20,21,21"]
WINDOWS = [
    {"window_id": 1, "x1": 3, "y1": 4, "x2": 5, "y2": 6},
    {"window_id": 2, "x1": 5, "y1": 6, "x2": 3, "y2": 4},
    {"window_id": 3, "x1": None, "y1": None, "x2": None, "y2": None},
    {"window_id": 4, "x1": 1, "y1": None, "x2": 9, "y2": 9},
]
ALL_PAIRS = sorted([("r1", 2, 2), ("r1", 3, 4), ("r1", 3, 4), ("r1", 5, 6),
                    ("r2", 3, 4), ("r2", 3, 4), ("r2", 5, 6), ("r2", 6, 5)])


@pytest.fixture()
def small(scratch_dir):
    return T.write_tables(scratch_dir, point_lines=T.points(*POINTS), rect_lines=T.rects(*RECTS), window_args=WINDOWS)


def pairs(df):
    return sorted(tuple(r) for r in df.select("rect_id", "x", "y").collect())


def test_join_keeps_duplicates_and_inclusive_edges(spark, small):
    assert pairs(J.join_pairs(spark, small)) == ALL_PAIRS


def test_window_filters_points_only(spark, small):
    assert pairs(J.spatial_join_window(spark, small, 1)) == sorted(
        [("r1", 3, 4), ("r1", 3, 4), ("r1", 5, 6), ("r2", 3, 4), ("r2", 3, 4), ("r2", 5, 6)])
    assert pairs(J.spatial_join_window(spark, small, 2)) == []
    assert pairs(J.spatial_join_window(spark, small, 3)) == ALL_PAIRS


def test_rectangles_are_ranked_within_windows(spark, scratch_dir):
    folder = T.write_tables(scratch_dir, point_lines=T.points(*POINTS), rect_lines=T.rects(*RECTS, "r10,6,5,6,5", "r1,6,5,6,5", "q,2,2,2,2"),
                            window_args=WINDOWS)
    ranked = sorted(tuple(r) for r in J.window_rectangle_counts(spark, folder).select("window_id", "rank", "rect_id", "n").collect())
    assert ranked == [(1, 1, "r1", 3), (1, 2, "r2", 3), (3, 1, "r1", 5), (3, 2, "r2", 4), (3, 3, "q", 1), (3, 4, "r10", 1)]


def test_quarantine_keeps_rejected_lines(spark, scratch_dir):
    rows = T.points(*POINTS) + [{"src": "pts/a.txt", "landed_at": T.T0, "line": "oops"}]
    folder = T.write_tables(scratch_dir + "/q", point_lines=rows, rect_lines=T.rects(*RECTS, "r9,1"))
    out = scratch_dir + "/qpairs"
    assert pairs(J.spatial_join_all(spark, folder, output=out)) == ALL_PAIRS
    q = {(r["line"], r["reason"]) for r in spark.read.parquet(out + ".quarantine/points").collect()}
    assert q == {("oops", "too_few_fields")}
    assert spark.read.parquet(out + ".quarantine/rectangles").first()["reason"] == "too_few_fields"


def test_point_outside_every_rectangle_and_inverted_rectangle(spark, scratch_dir):
    folder = T.write_tables(scratch_dir, point_lines=T.points(*POINTS, (9, 9)), rect_lines=T.rects(*RECTS, "r4,5,2,2,6"))
    assert pairs(J.join_pairs(spark, folder)) == ALL_PAIRS


def test_written_pairs_refuse_existing_folder(spark, small, scratch_dir):
    out = scratch_dir + "/pairs"
    assert pairs(J.spatial_join_all(spark, small, output=out)) == ALL_PAIRS
    lines = sorted(r[0] for r in spark.read.text(out).collect())
    assert "r1\t(2,2)" in lines
    assert spark.read.parquet(out + ".quarantine/points").count() == 0
    with pytest.raises(Exception):
        J.spatial_join_all(spark, small, output=out)


def test_dirty_lines_get_reasons(spark, scratch_dir):
    # Made-up dirty point and rectangle lines covering every rule.
    pts = ["﻿ 0045 , +7 ", "1,2\r", "", "   ", "5", "1;2", "x,y", "1.5,2", "1e3,2", "NaN,1",
           "１,2", "3,4,extra note", ",5", "-3,-4", "1234567890123456789,1"]
    rows = [{"src": "p", "landed_at": T.T0, "line": s} for s in pts]
    rl = ["r1, 1, 2, 3, 4", "r2,1,2,3", " ,1,2,3,4", "r3,1,x,3,4", "r4,5,2,2,6,zone:a", "Zone-Long,0,0,0,0\r"]
    folder = T.write_tables(scratch_dir, point_lines=rows, rect_lines=[{"src": "r", "line": s} for s in rl])
    got = {r["line"]: (r["x"], r["y"], r["reason"]) for r in read_points(spark, folder).collect()}
    assert got["﻿ 0045 , +7 "] == (45, 7, None)
    assert got["1,2\r"] == (1, 2, None)
    assert got[""][2] == "blank" and got["   "][2] == "blank"
    assert got["5"][2] == "too_few_fields" and got["1;2"][2] == "too_few_fields"
    for bad in ["x,y", "1.5,2", "1e3,2", "NaN,1", "１,2", ",5", "1234567890123456789,1"]:
        assert got[bad] == (None, None, "bad_number"), bad
    assert got["3,4,extra note"] == (3, 4, None) and got["-3,-4"] == (-3, -4, None)
    rr = {r["line"]: (r["rect_id"], r["x1"], r["reason"]) for r in read_rectangles(spark, folder).collect()}
    assert rr["r1, 1, 2, 3, 4"] == ("r1", 1, None)
    assert rr["r2,1,2,3"][2] == "too_few_fields"
    assert rr[" ,1,2,3,4"][2] == "empty_id"
    assert rr["r3,1,x,3,4"][2] == "bad_number"
    assert rr["r4,5,2,2,6,zone:a"] == ("r4", 5, None)
    assert rr["Zone-Long,0,0,0,0\r"] == ("Zone-Long", 0, None)


@pytest.mark.parametrize("cell", [1, 2, 3, 8, 64, 1024])
def test_grid_join_equals_theta_join_for_any_cell(spark, cell):
    rng = random.Random(cell)
    pts = [(rng.randint(-60, 60), rng.randint(-60, 60)) for _ in range(300)] + [(0, 0)] * 5
    rects = []
    for i in range(60):
        x, y = rng.randint(-70, 60), rng.randint(-70, 60)
        w, h = rng.choice([0, 1, 3, 10, 40, 400]), rng.choice([0, 2, 7, 30, 900])
        rects.append((f"r{i}", x, y, x + w, y + h))
    rects += [("inv", 5, 5, 1, 9), ("neg", -1000, -1000, -1, -1), ("dup", 0, 0, 0, 0), ("dup", 0, 0, 0, 0)]
    pdf = spark.createDataFrame(pts, "x bigint, y bigint")
    rdf = spark.createDataFrame(rects, "rect_id string, x1 bigint, y1 bigint, x2 bigint, y2 bigint")
    got = sorted(tuple(r) for r in S.spatial_join(pdf, rdf, cell_size=cell).select("rect_id", "x", "y").collect())
    want = sorted((rid, x, y) for x, y in pts for rid, x1, y1, x2, y2 in rects if x1 <= x <= x2 and y1 <= y <= y2)
    assert got == want


def test_large_levels_join_like_small_ones(spark, monkeypatch):
    """Without room to broadcast, and with a location that holds most points."""
    monkeypatch.setattr(S, "EXPAND_CHUNK", 100)
    rng = random.Random(8)
    pts = [(rng.randint(0, 50), rng.randint(0, 50), "a") for _ in range(100)] + [(7, 7, "b")] * 250
    rects = [(f"r{i}", x, y, x + w, y + w) for i in range(40) for x, y, w in [(rng.randint(-9, 50), rng.randint(-9, 50), rng.choice([0, 5, 300]))]]
    pdf = spark.createDataFrame(pts, "x bigint, y bigint, src string")
    rdf = spark.createDataFrame(rects + rects[:2], "rect_id string, x1 bigint, y1 bigint, x2 bigint, y2 bigint")
    got = S.spatial_join(pdf, rdf, broadcast_bytes=0)
    assert got.columns == pdf.columns + rdf.columns
    want = S.spatial_join(pdf, rdf)
    assert got.count() > 250 and sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    held = sorted(map(tuple, S.boxes_with_points(rdf, pdf, broadcast_bytes=0).collect()))
    assert held == sorted(set(map(tuple, want.select(*rdf.columns).collect())))
    assert held == sorted(map(tuple, S.boxes_with_points(rdf, pdf).collect()))


def test_many_boxes_are_not_paired_with_the_places_inside(spark, monkeypatch):
    boxes = spark.createDataFrame([("a", 0, 0, 900, 900), ("b", 5, 5, 6, 6), ("c", 9, 9, 8, 8)], "rect_id string, x1 bigint, y1 bigint, x2 bigint, y2 bigint")
    places = spark.createDataFrame([(i, i) for i in range(10, 99)], "x bigint, y bigint")
    monkeypatch.setattr(S, "cover_cells", None)
    assert [r["rect_id"] for r in S.boxes_with_points(boxes, places, broadcast_bytes=0).collect()] == ["a"]


def test_spatial_join_plans_an_equi_join_without_python(spark):
    d = sf_dir("sf0.001")
    plan = J.join_pairs(spark, d)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "HashJoin" in plan or "SortMergeJoin" in plan


def test_window_filter_reaches_the_scan_stage(spark):
    d = sf_dir("sf0.001")
    plan = J.window_filter_points(spark, d)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan


SQL_CASES = [
    (read_points, Q.READ_POINTS), (read_rectangles, Q.READ_RECTANGLES),
    (J.join_pairs, Q.JOIN_PAIRS), (J.spatial_join_window, Q.JOIN_PAIRS_IN_DEFAULT_WINDOW),
    (J.window_filter_points, Q.POINTS_IN_DEFAULT_WINDOW), (J.rectangle_columns, Q.RECTANGLE_COLUMNS),
    (J.join_pair_lines, Q.JOIN_PAIR_LINES), (J.spatial_join_all_windows, Q.PAIRS_IN_EVERY_WINDOW),
    (J.window_counts, Q.WINDOW_COUNTS),
    (J.window_rectangle_counts, Q.RECTANGLES_RANKED_IN_WINDOWS), (J.points_per_rectangle, Q.POINTS_PER_RECTANGLE),
    (J.top_rectangles, Q.TOP_RECTANGLES), (J.empty_rectangles, Q.EMPTY_RECTANGLES),
    (J.coverage_depth, Q.COVERAGE_DEPTH), (J.grid_cell_counts, Q.GRID_CELL_COUNTS),
    (J.hot_locations, Q.HOT_LOCATIONS), (J.pairs_per_point_file, Q.PAIRS_PER_POINT_FILE),
    (J.repeated_rectangle_ids, Q.REPEATED_RECTANGLE_IDS),
]


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[j.__name__ for j, _ in SQL_CASES])
def test_matches_sql(spark, data, job, sql):
    d = sf_dir(data)
    assert_same(job(spark, d), sql_rows(d, sql))


def test_small_inputs_with_many_pairs_keep_their_tasks(spark):
    points = spark.range(400).select((F.col("id") % 20 * 40).alias("x"), (F.floor(F.col("id") / 20) * 40).cast("bigint").alias("y"))
    rects = spark.range(400).select(F.concat(F.lit("r"), "id").alias("rect_id"), *(
        (c + d).cast("bigint").alias(n) for n, c, d in (
            ("x1", F.col("id") % 20 * 40, 0), ("y1", F.floor(F.col("id") / 20) * 40, 0), ("x2", F.col("id") % 20 * 40, 9), ("y2", F.floor(F.col("id") / 20) * 40, 9))))
    counted = points.withColumn("n", F.lit(1).cast("bigint"))
    for joined in (S.spatial_join(points, rects, broadcast_bytes=0), S.spatial_join(counted, rects, broadcast_bytes=0, copies="n")):
        tasks = joined.select(F.spark_partition_id().alias("task"), "x", "y").collect()
        assert len(tasks) == 400 and len({r["task"] for r in tasks}) > 4


def test_windows_and_equal_points_repeat_pairs(spark, scratch_dir):
    folder = T.write_tables(scratch_dir, point_lines=T.points(*POINTS), rect_lines=T.rects(*RECTS, RECTS[0]),
                            window_args=WINDOWS + [{**WINDOWS[0], "window_id": 5}])
    got = sorted(tuple(r) for r in J.spatial_join_all_windows(spark, folder).collect())
    inside = [p for p in ALL_PAIRS if 3 <= p[1] <= 5 and 4 <= p[2] <= 6]
    twice = lambda found: found + [p for p in found if p[0] == "r1"]
    assert got == sorted([(3, *p) for p in twice(ALL_PAIRS)] + [(w, *p) for w in (1, 5) for p in twice(inside)])
