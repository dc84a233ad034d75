"""Quality reports, sketches and sampling."""

import re

import pytest

from planar.operators.copies import expand_copies
from planar.plans import approx_jobs as A
from planar.plans import quality_jobs as J
from planar.plans import quality_sql as Q
from planar.plans.parsing_sql import POINT_ROWS
from planar.plans.quality_sql import ASSIGN_NEAREST
from tests.helpers import assert_same, sql_rows, sf_dir

SQL_CASES = [
    (J.point_line_quality, Q.POINT_LINE_QUALITY), (J.rect_line_quality, Q.RECT_LINE_QUALITY),
    (J.redelivered_point_files, Q.REDELIVERED_POINT_FILES),
]


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[j.__name__ for j, _ in SQL_CASES])
def test_matches_sql(spark, data, job, sql):
    d = sf_dir(data)
    assert_same(job(spark, d), sql_rows(d, sql))


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_sketches_stay_within_their_bounds(spark, data):
    d = sf_dir(data)
    exact = sql_rows(d, f"WITH {POINT_ROWS} SELECT count(DISTINCT (x, y)) AS locs, count(*) AS n FROM valid_points")
    locs, n = int(exact.locs[0]), int(exact.n[0])
    r = A.approx_distinct_locations(spark, d).first()
    assert r["points"] == n and abs(r["estimate"] - locs) <= 0.02 * locs
    counts = sql_rows(d, f"WITH {POINT_ROWS} SELECT x, y, count(*) AS c FROM valid_points GROUP BY 1, 2")
    true = {(int(a), int(b)): int(c) for a, b, c in counts.itertuples(index=False)}
    hot = {(r["x"], r["y"]): r["estimate"] for r in A.approx_hot_locations(spark, d, 0.01).collect()}
    assert all(k in hot for k, c in true.items() if c >= 0.01 * n)
    assert all(true[k] >= 0.005 * n and abs(v - true[k]) <= 0.001 * n for k, v in hot.items())
    dist = sorted(sql_rows(d, ASSIGN_NEAREST).distance)
    for row in A.approx_distance_quantiles(spark, d).collect():
        rank = sum(1 for x in dist if x <= row["distance"])
        assert abs(rank - row["q"] * len(dist)) <= 0.001 * len(dist) + 1


def test_sample_is_reproducible_and_sized(spark):
    d = sf_dir("sf0.01")
    n = int(sql_rows(d, f"WITH {POINT_ROWS} SELECT count(*) AS n FROM valid_points").n[0])
    a = sorted(tuple(r) for r in A.sample_point_lines(spark, d, 0.2, 7).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = sorted(tuple(r) for r in A.sample_point_lines(spark, d, 0.2, 7).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b
    assert abs(len(a) - 0.2 * n) <= 5 * (n * 0.2 * 0.8) ** 0.5


def test_expand_copies_splits_large_groups(spark):
    groups = spark.createDataFrame([("a", 250), ("b", 1)], "k string, c bigint")
    out = expand_copies(groups, "c", chunk=100)
    got = sorted((r["k"], r["copy"]) for r in out.collect())
    assert got == sorted([("a", i) for i in range(1, 251)] + [("b", 1)])


def test_sample_groups_lines_without_their_coordinates(spark):
    plan = A.sample_point_lines(spark, sf_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"Aggregate \[src#\d+, line#\d+\],", plan)
