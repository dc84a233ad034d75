"""Deliveries stored as several files, restarts, line ends and the files that jobs write."""

import datetime
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from planar.plans import kmeans_jobs, quality_jobs, record_jobs, spatial_jobs
from planar.sources.points import latest_deliveries, read_points
from planar.sources.rectangles import read_rectangles
from planar.sources.seeds import seed_set_validation
from tests import tables as T

POINTS = pa.schema([("src", pa.string()), ("landed_at", pa.timestamp("us", tz="UTC")), ("line", pa.string())])
RECORDS = pa.schema([("path", pa.string()), ("line_no", pa.int64()), ("line", pa.string())])


def land(folder: str, name: str, rows: list[dict], schema: pa.Schema) -> None:
    os.makedirs(folder, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema=schema), f"{folder}/{name}.parquet")


def test_superseded_deliveries_leave_without_a_shuffle_of_lines(spark):
    later = T.T0 + datetime.timedelta(hours=1)
    rows = T.points((1, 1), src="a") + T.points((2, 2), src="a", landed_at=later) + T.points((3, 3), src="b")
    lines = spark.createDataFrame(rows, "src string, landed_at timestamp, line string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = latest_deliveries(lines)
        plan = kept._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
        assert sorted(r["line"] for r in kept.collect()) == ["2,2", "3,3"]
        assert sorted(r["line"] for r in latest_deliveries(lines, max_superseded=0).collect()) == ["2,2", "3,3"]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_only_the_very_end_of_a_line_ends_it(spark, scratch_dir):
    ends = {"1,2\r": None, "1,2\r\r": "bad_number", "\r\r": "too_few_fields", "3,4\u2028": "bad_number", "3,4\u0085": "bad_number"}
    points = [{"src": "a", "landed_at": T.T0, "line": line} for line in ends]
    seeds = [{"set_id": 1, "line": "1,5,5\r"}, {"set_id": 2, "line": "1,5,5"}, {"set_id": 2, "line": "\r"}, {"set_id": 3, "line": "1,5,5"}]
    tables = T.write_tables(scratch_dir + "/t", point_lines=points, rect_lines=T.rects("odd\u2028\u0085id,0,0,9,9", "r2,0,0,1,1\u2028"), seed_lines=seeds)
    assert {r["line"]: r["reason"] for r in read_points(spark, tables).collect()} == ends
    assert {r["rect_id"]: r["reason"] for r in read_rectangles(spark, tables).collect()}["odd\u2028\u0085id"] is None
    assert {r["set_id"]: r["valid"] for r in seed_set_validation(spark, tables).collect()} == {1: False, 2: False, 3: True}
    assert [tuple(r) for r in spatial_jobs.spatial_join_all(spark, tables).collect()] == [("odd\u2028\u0085id", 1, 2)]


def test_a_converged_run_can_be_repeated_but_not_continued_from_other_seeds(spark, scratch_dir):
    points = T.points((1, 1), (1, 3), (101, 101), (101, 103))
    seeds = [{"set_id": s, "line": line} for s, lines in {1: ("1,0,0", "2,90,90"), 2: ("1,50,50", "2,90,91")}.items() for line in lines]
    tables = T.write_tables(scratch_dir + "/t", point_lines=points, seed_lines=seeds)
    run = lambda set_id: sorted(tuple(r) for r in kmeans_jobs.kmeans_centers_status(spark, tables, set_id, snapshot_dir=f"{scratch_dir}/s").collect())
    first = run(1)
    assert first == [(1, 1.0, 2.0, "Converged"), (2, 101.0, 102.0, "Converged")]
    assert run(1) == first
    with pytest.raises(ValueError):
        run(2)


def test_labelled_lines_and_short_records_are_written(spark, scratch_dir):
    seeds = [{"set_id": 1, "line": "1,0,0"}, {"set_id": 1, "line": "2,90,90"}]
    tables = T.write_tables(scratch_dir + "/t", point_lines=T.points((1, 1), (101, 101)), seed_lines=seeds, record_lines=T.record_file("a", "{1,2,3}\n{4}"))
    kmeans_jobs.kmeans_label_points(spark, tables, output=f"{scratch_dir}/labels")
    assert sorted(r[0] for r in spark.read.text(f"{scratch_dir}/labels").collect()) == ["1,centroid: 1.0,1.0\t1,1", "2,centroid: 101.0,101.0\t101,101"]
    assert record_jobs.count_by_record_field(spark, tables, 1, f"{scratch_dir}/short").collect() == [("2", 1)]
    assert [r["record"] for r in spark.read.parquet(f"{scratch_dir}/short").collect()] == ["{4}"]


def test_lines_of_files_delivered_once_are_not_grouped(spark, scratch_dir):
    later = T.T0 + datetime.timedelta(hours=1)
    rows = T.points((1, 1), (1, 1), src="a") + T.points((1, 1), src="a", landed_at=later) + T.points((2, 2), src="b") + T.points((2, 2), src="b", landed_at=later)
    found = quality_jobs.redelivered_point_files(spark, T.write_tables(scratch_dir, point_lines=rows + T.points((3, 3), src="once")))
    assert sorted((r["src"], r["same_content"]) for r in found.collect()) == [("a", False), ("b", True)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    grouped = plan[plan.index("Aggregate [src#"):]
    assert "Join LeftSemi" in grouped
