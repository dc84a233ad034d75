"""The daily clustering against a brute-force chain of runs, with replaced files and a stop in between."""

import datetime
import os
import random

import numpy as np
import pytest

from planar.plans import refresh_jobs as J
from planar.session import list_dir
from planar.sources.seeds import SeedSetRejected
from tests import tables as T
from tests.kmeans_brute import lloyd


def deliveries():
    rng = random.Random(15)
    cloud = lambda x, y: [(rng.randint(x, x + 60), rng.randint(y, y + 60)) for _ in range(40)]
    hours = lambda day, hour: T.T0 + datetime.timedelta(days=day, hours=hour)
    # File b lands twice on one day and again later; nothing lands on the day between.
    return [("a", hours(0, 1), cloud(0, 0)), ("b", hours(0, 2), cloud(900, 900)), ("b", hours(0, 23), cloud(200, 0)),
            ("c", hours(1, 0), cloud(0, 300)), ("b", hours(3, 5), cloud(500, 500)), ("d", hours(3, 6), cloud(90, 90))]


@pytest.fixture()
def folder(scratch_dir):
    rows = [row for src, at, xy in deliveries() for row in T.points(*xy, src=src, landed_at=at)]
    seeds = [{"set_id": 4, "line": line} for line in ("1,0,0", "2,210,10", "3,9000,9000", "7,0,310")] + [{"set_id": 5, "line": "x"}]
    return T.write_tables(os.path.join(scratch_dir, "in"), point_lines=rows, seed_lines=seeds)


def chain(max_iter, threshold):
    centres, expected = [(1, 0.0, 0.0), (2, 210.0, 10.0), (3, 9000.0, 9000.0), (7, 0.0, 310.0)], []
    for day in sorted({at.date() for _, at, _ in deliveries()}):
        latest = {src: xy for src, at, xy in sorted(deliveries(), key=lambda d: d[1]) if at.date() <= day}
        points = np.array([p for xy in latest.values() for p in xy], dtype=float)
        history, _, stopped, entering = lloyd(points, centres, max_iter, threshold)
        reported = entering if stopped else history[-1][1] if history else {c[0]: c[1:] for c in centres}
        centres = sorted((cid, *xy) for cid, xy in reported.items())
        expected += [(day, *c, "Converged" if stopped else "Not Converged", len(history)) for c in centres]
    return expected


def rows(df):
    return [(r["day"], r["cluster_id"], pytest.approx(r["cx"]), pytest.approx(r["cy"]), r["status"], r["rounds"]) for r in df.orderBy("day", "cluster_id").collect()]


@pytest.mark.parametrize("max_iter", [0, 1, 20])
def test_each_day_goes_on_from_the_day_before(spark, folder, max_iter):
    assert rows(J.kmeans_daily_refresh(spark, folder, 4, max_iter)) == chain(max_iter, 5.0)


def test_a_stopped_chain_is_resumed(spark, folder, scratch_dir, monkeypatch):
    store = os.path.join(scratch_dir, "days")
    run, calls = J.run_kmeans_many, []

    def stop_on_second(*args):
        calls.append(1)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        return run(*args)

    monkeypatch.setattr(J, "run_kmeans_many", stop_on_second)
    with pytest.raises(RuntimeError):
        J.kmeans_daily_refresh(spark, folder, 4, store=store)
    assert list_dir(spark, store) == ["day=2026-03-01", "start"]
    assert rows(J.kmeans_daily_refresh(spark, folder, 4, store=store)) == chain(20, 5.0)
    assert len(calls) == 4
    J.kmeans_daily_refresh(spark, folder, 4, store=store)
    assert len(calls) == 4
    with pytest.raises(ValueError):
        J.kmeans_daily_refresh(spark, folder, 4, max_iter=3, store=store)


def test_an_invalid_seed_set_is_refused(spark, folder):
    with pytest.raises(SeedSetRejected):
        J.kmeans_daily_refresh(spark, folder, 5)
