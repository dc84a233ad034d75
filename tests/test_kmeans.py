"""k-means: hand-made cases, a brute-force k-means, laws between jobs and restart."""

import numpy as np
import pytest

from planar.operators import clustering as C
from planar.plans import kmeans_jobs as K
from planar.plans import quality_sql as Q
from planar.plans.parsing_sql import POINT_ROWS_DOUBLE, SEED_ROWS
from planar.sources.seeds import SeedSetRejected, read_seed_centroids, seed_set_validation
from tests import tables as T
from tests.helpers import assert_same, sql_rows, sf_dir
from tests.kmeans_brute import lloyd

PTS = [(0, 0), (0, 2), (100, 100), (100, 102)]


def seeds(set_id, *lines):
    return [{"set_id": set_id, "line": s} for s in lines]


@pytest.fixture()
def small(scratch_dir):
    return T.write_tables(
        scratch_dir, point_lines=T.points(*PTS),
        seed_lines=seeds(1, "1,10,1", "2,100,90", "3,9000,9000") + seeds(2, "1,3,5", "2,100,101")
        + seeds(3, "1,1,1", "01,2,2") + seeds(4, "1\t5\t5\tseeded", "") + seeds(5, "  ") + seeds(6, "1,2"),
    )


def rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_vanishing_cluster_and_convergence(spark, small):
    hist = rows(K.kmeans_until_converged(spark, small, 1, 10), ["iteration", "cluster_id", "cx", "cy"])
    assert hist[:2] == [(0, 1, 0.0, 1.0), (0, 2, 100.0, 101.0)]
    assert [h[0] for h in hist] == [0, 0, 1, 1]  # round 2 (iteration 1) converges
    shifts = rows(K.centroid_shifts_per_round(spark, small, 1, 10), ["iteration", "cluster_id", "shift"])
    assert shifts[0][2] == pytest.approx(np.hypot(10, 0)) and shifts[1][2] == pytest.approx(11.0)


def test_status_after_one_round_and_zero_rounds(spark, small):
    st = rows(K.kmeans_centers_status(spark, small, 1, 1), ["cluster_id", "cx", "cy", "status"])
    assert st == [(1, 0.0, 1.0, "Not Converged"), (2, 100.0, 101.0, "Not Converged")]
    labels = rows(K.kmeans_label_points(spark, small, 1, 0), ["x", "y", "cluster_id", "cx", "cy"])
    assert [r[2] for r in labels] == [1, 1, 2, 2] and labels[0][3:] == (10.0, 1.0)


def test_exact_threshold_converges_and_reports_entering_centres(spark, small):
    hist = rows(K.kmeans_until_converged(spark, small, 2, 10), ["iteration", "cluster_id", "cx", "cy"])
    assert hist == [(0, 1, 0.0, 1.0), (0, 2, 100.0, 101.0)]
    st = rows(K.kmeans_centers_status(spark, small, 2, 10), ["cluster_id", "cx", "cy", "status"])
    assert st == [(1, 3.0, 5.0, "Converged"), (2, 100.0, 101.0, "Converged")]


def test_seed_set_checks(spark, small):
    v = {r["set_id"]: (r["k"], r["valid"], r["reason"]) for r in seed_set_validation(spark, small).collect()}
    assert v[1] == (3, True, None) and v[3] == (2, False, "repeated_id")
    assert v[4] == (1, True, None) and v[5] == (0, False, "empty") and v[6] == (1, False, "malformed_line")
    with pytest.raises(SeedSetRejected):
        read_seed_centroids(spark, small, 3)
    assert rows(read_seed_centroids(spark, small, 4), ["cluster_id", "cx", "cy"]) == [(1, 5.0, 5.0)]


def test_tie_goes_to_lowest_id(spark):
    pts = spark.createDataFrame([(5.0, 0.0)], "x double, y double")
    got = C.assign_nearest(pts, [(2, 10.0, 0.0), (1, 0.0, 0.0)]).first()
    assert got["cluster_id"] == 1 and got["distance"] == 5.0


def test_large_k_uses_same_rule(spark):
    rng = np.random.default_rng(3)
    centres = [(i + 1, float(x), float(y)) for i, (x, y) in enumerate(rng.integers(0, 100, (200, 2)))]
    pts = rng.integers(0, 100, (300, 2)).astype(float)
    df = spark.createDataFrame([(float(a), float(b)) for a, b in pts], "x double, y double")
    got = [r["cluster_id"] for r in C.assign_nearest(df, centres).collect()]
    from tests.kmeans_brute import nearest
    want, _ = nearest(pts, centres)
    assert got == list(want)


def test_merging_partial_sums_is_not_averaging_means(spark):
    parts = spark.createDataFrame([(1, 10.0, 20.0, 1), (1, 6.0, 12.0, 3)], "cluster_id int, sum_x double, sum_y double, n bigint")
    r = C.merge_cluster_sums(parts).first()
    assert (r["cx"], r["cy"], r["n"]) == (4.0, 8.0, 4)


def _expected_inputs(d):
    pts = sql_rows(d, f"WITH {POINT_ROWS_DOUBLE} SELECT x, y FROM points WHERE reason IS NULL").to_numpy(dtype=float)
    sid = int(sql_rows(d, f"WITH {SEED_ROWS} SELECT min(set_id) AS s FROM seed_sets WHERE reason IS NULL").s[0])
    sd = sql_rows(d, f"WITH {SEED_ROWS} SELECT cluster_id, cx, cy FROM seed_centres WHERE set_id = {sid}")
    return pts, sid, [tuple(r) for r in sd.itertuples(index=False)]


def close(a, b):
    return len(a) == len(b) and all(x[:2] == y[:2] and abs(x[2] - y[2]) < 1e-6 and abs(x[3] - y[3]) < 1e-6 for x, y in zip(a, b))


@pytest.mark.parametrize("data", ["sf0.001", "sf0.01"])
def test_rounds_match_brute_force(spark, data):
    d = sf_dir(data)
    pts, sid, sd = _expected_inputs(d)
    hist, sizes, stopped, entering = lloyd(pts, sd, 20, 5.0)
    want = [(it, c, x, y) for it, cs in hist for c, (x, y) in sorted(cs.items())]
    got = rows(K.kmeans_until_converged(spark, d), ["iteration", "cluster_id", "cx", "cy"])
    assert close(got, want)
    fixed = rows(K.kmeans_fixed_rounds(spark, d, max_iter=4), ["iteration", "cluster_id", "cx", "cy"])
    h4, _, _, _ = lloyd(pts, sd, 4, None)
    assert close(fixed, [(it, c, x, y) for it, cs in h4 for c, (x, y) in sorted(cs.items())])
    got_sizes = rows(K.cluster_sizes_per_round(spark, d), ["iteration", "cluster_id", "n"])
    assert got_sizes == sorted((it, c, n) for it, s in enumerate(sizes) for c, n in s.items())
    cost = rows(K.kmeans_cost_per_round(spark, d), ["iteration", "sse", "clusters"])
    assert all(a[1] >= b[1] - 1e-6 for a, b in zip(cost, cost[1:])) and all(a[2] >= b[2] for a, b in zip(cost, cost[1:]))
    labels = K.kmeans_label_points(spark, d)
    assert labels.count() == len(pts)


def test_restart_from_snapshots_gives_the_same_history(spark, scratch_dir):
    d = sf_dir("sf0.001")
    snap = scratch_dir + "/snap"
    K.kmeans_fixed_rounds(spark, d, max_iter=2, snapshot_dir=snap).collect()
    resumed = rows(K.kmeans_fixed_rounds(spark, d, max_iter=5, snapshot_dir=snap), ["iteration", "cluster_id", "cx", "cy"])
    fresh = rows(K.kmeans_fixed_rounds(spark, d, max_iter=5), ["iteration", "cluster_id", "cx", "cy"])
    assert resumed == fresh
    lines = spark.read.text(snap + "/round=00001").collect()
    assert all(len(r[0].split(",")) == 3 for r in lines)


def test_status_snapshots_and_lines(spark, small, scratch_dir):
    snap = scratch_dir + "/status"
    K.kmeans_centers_status(spark, small, 2, 10, snapshot_dir=snap).collect()
    assert sorted(r[0] for r in spark.read.text(snap + "/round=00000").collect()) == ["1,0.0,1.0,Not Converged", "2,100.0,101.0,Not Converged"]
    assert sorted(r[0] for r in spark.read.text(snap + "/converged").collect()) == ["1,3.0,5.0\tConverged", "2,100.0,101.0\tConverged"]
    lines = sorted(r["line"] for r in K.labelled_point_lines(spark, small, 1, 10).collect())
    assert lines[0] == "1,centroid: 0.0,1.0\t0,0"


SQL_CASES = [
    (K.assign_nearest, Q.ASSIGN_NEAREST), (K.kmeans_one_round, Q.KMEANS_ONE_ROUND),
    (K.cluster_sums_by_file, Q.CLUSTER_SUMS_BY_FILE), (read_seed_centroids, Q.READ_SEED_CENTROIDS),
    (seed_set_validation, Q.SEED_SET_VALIDATION),
]


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[j.__name__ for j, _ in SQL_CASES])
def test_matches_sql(spark, data, job, sql):
    d = sf_dir(data)
    assert_same(job(spark, d), sql_rows(d, sql))


def test_every_seed_set_runs_like_a_single_run(spark):
    d = sf_dir("sf0.001")
    allsets = K.kmeans_all_seed_sets(spark, d)
    sid = K.default_set_id(spark, d)
    single = rows(K.kmeans_centers_status(spark, d, sid), ["cluster_id", "cx", "cy", "status"])
    batch = rows(allsets.where(f"set_id = {sid}"), ["cluster_id", "cx", "cy", "status"])
    assert close([(a, 0, b, c) for a, b, c, _ in single], [(a, 0, b, c) for a, b, c, _ in batch])


def test_jobs_over_all_seed_sets(spark, small):
    # Accepted are set 1 (three seeds, one of them far from every point), set 2 and set 4 (one seed).
    status = rows(K.kmeans_all_seed_sets(spark, small, 10), ["set_id", "cluster_id", "cx", "cy", "status", "rounds"])
    assert status == [(1, 1, 0.0, 1.0, "Converged", 2), (1, 2, 100.0, 101.0, "Converged", 2),
                      (2, 1, 3.0, 5.0, "Converged", 1), (2, 2, 100.0, 101.0, "Converged", 1),
                      (4, 1, 50.0, 51.0, "Converged", 2)]
    assert rows(K.vanished_clusters(spark, small, 10), ["set_id", "cluster_id", "iteration"]) == [(1, 3, 0)]
    costs = rows(K.kmeans_cost_by_k(spark, small, 10), ["set_id", "k", "clusters", "converged", "sse"])
    # Set 2 reports the centres that entered its only round: 9+25 and 9+9 on the left, 1+1 on the right.
    # Set 4 ends in the middle, 50 from every point in x and 51 or 49 in y.
    assert costs == [(1, 3, 2, True, 4.0), (2, 2, 2, True, 54.0), (4, 1, 1, True, 4 * 50**2 + 2 * 51**2 + 2 * 49**2)]
    best = rows(K.kmeans_best_seed_set(spark, small, 2, 10), ["set_id", "cluster_id", "cx", "cy", "sse"])
    assert best == [(2, 1, 3.0, 5.0, 54.0), (2, 2, 100.0, 101.0, 54.0)]


def test_many_sets_in_one_pass_agree_with_one_set(spark):
    rng = np.random.default_rng(5)
    places = [(float(x), float(y), int(n)) for x, y, n in rng.integers(1, 60, (500, 3))]
    locations = spark.createDataFrame(places, "x double, y double, n bigint")
    sets = {sid: [(i, float(x), float(y)) for i, (x, y) in enumerate(rng.integers(0, 60, (k, 2)))] for sid, k in ((1, 4), (2, 70), (3, 1))}
    together = C.location_sums(locations, sets)
    for sid, centres in sets.items():
        columns = ["cluster_id", "sx", "sy", "n", "sse"]
        alone = sorted(tuple(r[c] for c in columns) for r in C.location_sums(locations, {sid: centres})[sid])
        assert sorted(tuple(r[c] for c in columns) for r in together[sid]) == alone


def test_distances_from_the_final_centres(spark, small):
    radius = rows(K.cluster_radius(spark, small, 2, 10), ["cluster_id", "n", "max_distance"])
    assert radius == [(1, 2, pytest.approx(34 ** 0.5)), (2, 2, 1.0)]
    far = rows(K.far_points(spark, small, 2, 10, d=5.0), ["x", "y", "cluster_id"])
    assert far == [(0.0, 0.0, 1)]


def test_labels_per_file(spark, scratch_dir):
    folder = T.write_tables(scratch_dir, point_lines=T.points((1, 1), (1, 1), (90, 90), src="a") + T.points((2, 1), src="b"),
                            seed_lines=seeds(1, "1,0,0", "2,100,100"))
    assert rows(K.kmeans_labels_by_file(spark, folder), ["src", "cluster_id", "n"]) == [("a", 1, 2), ("a", 2, 1), ("b", 1, 1)]


def test_window_limits_the_clustered_points(spark, scratch_dir):
    folder = T.write_tables(scratch_dir, point_lines=T.points(*PTS), seed_lines=seeds(1, "1,10,1", "2,100,90"),
                            window_args=[{"window_id": 1, "x1": 0, "y1": 0, "x2": 100, "y2": 100}])
    got = rows(K.kmeans_in_window(spark, folder, 1, 1, 1), ["cluster_id", "cx", "cy", "status"])
    assert got == [(1, 0.0, 1.0, "Not Converged"), (2, 100.0, 100.0, "Not Converged")]


def test_snapshot_lines_and_minibatch(spark, small):
    lines = rows(K.centroid_snapshot_lines(spark, small, 2, 10), ["iteration", "line"])
    assert lines == [(0, "1,0.0,1.0,Not Converged"), (0, "2,100.0,101.0,Not Converged")]
    # Batches that hold every point move each centre to the mean of its points.
    fitted = rows(K.kmeans_minibatch(spark, small, 1, batches=3, fraction=1.0), ["cluster_id", "cx", "cy", "n"])
    assert fitted == [(1, 0.0, 1.0, 6), (2, pytest.approx(100.0), pytest.approx(101.0), 6), (3, 9000.0, 9000.0, 0)]


def test_table_forms_of_means_shifts_and_convergence(spark):
    assigned = spark.createDataFrame([(1, 0.0, 0.0), (1, 0.0, 2.0), (2, 5.0, 5.0)], "cluster_id int, x double, y double")
    means = C.cluster_means(assigned)
    assert rows(means, ["cluster_id", "n", "cx", "cy"]) == [(1, 2, 0.0, 1.0), (2, 1, 5.0, 5.0)]
    shifts = C.centroid_shift(spark.createDataFrame([(1, 3.0, 5.0), (3, 0.0, 0.0)], "cluster_id int, cx double, cy double"), means)
    assert rows(shifts, ["cluster_id", "shift"]) == [(1, 5.0)]
    assert C.has_converged(shifts, 5.0).first()[0] and not C.has_converged(shifts, 4.9).first()[0]
