"""k-means jobs over the valid points (double coordinates) and the seed files.

Every job shares one loop (:func:`planar.operators.clustering.run_kmeans_many`):
rounds run on distinct point locations weighted by their counts, cached for the
duration of the run; each round returns at most K rows per seed set to the
driver. Jobs over every seed file run a batch of sets in the same passes over the
cached locations.

Snapshots: the single-set jobs write each round's centres as text lines
``id,x,y`` (or ``id,x,y,Not Converged`` for the status job) into
``<snapshot_dir>/round=<n>``. A run started again on the same folder reloads
the completed rounds and continues from the last one, giving the same result. The
folder also holds what the run started from; a run from other seeds or points is refused.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from planar.functions import formatting as fmt
from planar.functions.parsing import clean_line
from planar.operators import clustering as C
from planar.operators.spatial import window_filter
from planar.session import fresh_folder, list_dir, stored, write_small_text
from planar.sources import text
from planar.sources.points import point_lines, valid_point_rows
from planar.sources.seeds import (
    checked_centres, default_set_id, load_centres, parse_seed_lines, seed_lines, seed_set_validation,
)
from planar.sources.windows import default_window_id, window_bounds

log = logging.getLogger("planar.kmeans")

DEFAULT_MAX_ITER = 20
DEFAULT_FIXED_ROUNDS = 10
DEFAULT_THRESHOLD = 5.0
# Centres of the seed sets that share their passes.
BATCH_CENTRES = 2048

HISTORY_SCHEMA = T.StructType([
    T.StructField("iteration", T.IntegerType(), False),
    T.StructField("cluster_id", T.IntegerType(), False),
    T.StructField("cx", T.DoubleType(), False),
    T.StructField("cy", T.DoubleType(), False),
])
STATUS_SCHEMA = T.StructType([
    T.StructField("cluster_id", T.IntegerType(), False),
    T.StructField("cx", T.DoubleType(), False),
    T.StructField("cy", T.DoubleType(), False),
    T.StructField("status", T.StringType(), False),
])


# ---------------------------------------------------------------- inputs

def clustering_points(spark: SparkSession, tables_dir: str, window=None) -> DataFrame:
    """src, line, x, y (DOUBLE) of every valid point of the latest deliveries, optionally in a window."""
    pts = valid_point_rows(point_lines(spark, tables_dir), "double").select("src", "line", "x", "y")
    return window_filter(pts, window)


def _locations(spark, tables_dir, window=None) -> DataFrame:
    return C.weighted_locations(clustering_points(spark, tables_dir, window).select("x", "y"))


def _seeds(spark, tables_dir, set_id, centres=None):
    """Set id and centres of a seed set, or 0 and the ``centres`` given instead."""
    if centres is not None:
        return 0, checked_centres(centres)
    if set_id is None:
        set_id = default_set_id(spark, tables_dir)
    return int(set_id), load_centres(seed_lines(spark, tables_dir), set_id)


# ---------------------------------------------------------------- snapshots

def _round_folder(snapshot_dir: str, iteration: int) -> str:
    return f"{snapshot_dir}/round={iteration:05d}"


def snapshot_lines(centres: dict, with_status: bool) -> list[str]:
    """``id,x,y`` lines (``id,x,y,Not Converged`` with a status) of centres held on the driver."""
    suffix = "," + fmt.NOT_CONVERGED if with_status else ""
    return [
        f"{int(cid)},{fmt.java_double_text(xy[0])},{fmt.java_double_text(xy[1])}{suffix}"
        for cid, xy in sorted(centres.items())
    ]


def _snapshot_writer(spark: SparkSession, snapshot_dir: str, with_status: bool):
    def write(_sid, rnd: C.Round):
        write_small_text(spark, _round_folder(snapshot_dir, rnd.iteration), snapshot_lines(rnd.produced, with_status))
    return write


def claim_folder(spark: SparkSession, snapshot_dir: str, start: list[str]) -> None:
    """Note in ``snapshot_dir`` what a run starts from, or check that an earlier run started from the same."""
    folder = f"{snapshot_dir}/start"
    if "_SUCCESS" not in list_dir(spark, folder):
        write_small_text(spark, folder, start)
    elif sorted(r[0] for r in text.read_lines(spark, folder).collect()) != sorted(start):
        raise ValueError(f"{snapshot_dir} holds a run from other seeds or with other settings")


def _restore_rounds(spark: SparkSession, snapshot_dir: str, seeds: dict, threshold, max_iter: int) -> list:
    """Completed rounds found in ``snapshot_dir``, contiguous from round 0."""
    done = []
    for name in list_dir(spark, snapshot_dir):
        if name.startswith("round=") and "_SUCCESS" in list_dir(spark, f"{snapshot_dir}/{name}"):
            done.append(int(name.split("=", 1)[1]))
    done = sorted(done)
    count = 0
    while count < len(done) and done[count] == count and count < max_iter:
        count += 1
    if count == 0:
        return []
    folders = [_round_folder(snapshot_dir, i) for i in range(count)]
    lines = spark.read.option("lineSep", "\n").option("basePath", snapshot_dir).text(folders)
    parsed = parse_seed_lines(lines.withColumnRenamed("value", "line")).where(~F.col("blank"))
    rows = parsed.select("round", "cluster_id", "cx", "cy").collect()
    by_round = {i: {} for i in range(count)}
    for r in rows:
        by_round[int(r["round"])][int(r["cluster_id"])] = (float(r["cx"]), float(r["cy"]))
    rounds, entering = [], seeds
    for i in range(count):
        produced = by_round[i]
        shifts, converged = C._round_done(entering, produced, threshold)
        rounds.append(C.Round(i, entering, produced, {}, None, shifts, converged))
        entering = produced
    return rounds


def run_single(
    spark: SparkSession, tables_dir: str, set_id=None, max_iter: int = DEFAULT_MAX_ITER,
    threshold: float | None = DEFAULT_THRESHOLD, stop_early: bool = True, window=None,
    snapshot_dir: str | None = None, status_lines: bool = False, write_snapshots: bool = True, centres=None, locations: DataFrame | None = None,
):
    """Run k-means from one seed set, or from ``centres``; returns (set_id, Run, snapshot_dir or None).

    ``locations`` (see :func:`planar.operators.clustering.weighted_locations`) replace the points of ``tables_dir``.
    """
    if max_iter < 0:
        raise ValueError("max_iter must be >= 0")
    sid, centres = _seeds(spark, tables_dir, set_id, centres)
    seeds = {c[0]: (c[1], c[2]) for c in centres}
    restored, on_round = {}, None
    if write_snapshots:
        snapshot_dir = snapshot_dir or fresh_folder(spark, f"kmeans-{sid}")
        claim_folder(spark, snapshot_dir, [f"window {window}", *snapshot_lines(seeds, False)])
        restored = {sid: _restore_rounds(spark, snapshot_dir, seeds, threshold if stop_early else None, max_iter)}
        on_round = _snapshot_writer(spark, snapshot_dir, status_lines)
    runs = C.run_kmeans_many(
        _locations(spark, tables_dir, window) if locations is None else locations, {sid: centres}, max_iter,
        threshold if stop_early else None, stop_early, restored, on_round,
    )
    return sid, runs[sid], snapshot_dir if write_snapshots else None


def _history(spark: SparkSession, run: C.Run) -> DataFrame:
    rows = [
        (r.iteration, int(cid), float(xy[0]), float(xy[1]))
        for r in run.rounds for cid, xy in sorted(r.produced.items())
    ]
    return spark.createDataFrame(rows, HISTORY_SCHEMA)


def rounds_from(spark: SparkSession, locations: DataFrame, centres, max_iter: int, threshold: float, snapshot_dir: str) -> DataFrame:
    """The centres of every round over weighted ``locations``, started from ``centres``, until they settle."""
    return _history(spark, run_single(spark, "", None, max_iter, threshold, snapshot_dir=snapshot_dir, centres=centres, locations=locations)[1])


def _status_rows(run: C.Run):
    centres, converged = run.reported()
    status = fmt.CONVERGED if converged else fmt.NOT_CONVERGED
    return [(int(cid), float(xy[0]), float(xy[1]), status) for cid, xy in sorted(centres.items())], converged


# ---------------------------------------------------------------- single-set jobs

def kmeans_fixed_rounds(
    spark: SparkSession, tables_dir: str, set_id: int | None = None, max_iter: int = DEFAULT_FIXED_ROUNDS,
    snapshot_dir: str | None = None, centres=None,
) -> DataFrame:
    """Exactly ``max_iter`` rounds from one seed set; every round's surviving centres.

    ``centres``, a list of (cluster_id, x, y), starts the run instead of a seed set; see
    :func:`planar.sources.seeds.read_centre_files`.
    """
    _, run, _ = run_single(spark, tables_dir, set_id, max_iter, None, False, snapshot_dir=snapshot_dir, centres=centres)
    return _history(spark, run)


def kmeans_until_converged(
    spark: SparkSession, tables_dir: str, set_id: int | None = None, max_iter: int = DEFAULT_MAX_ITER,
    threshold: float = DEFAULT_THRESHOLD, snapshot_dir: str | None = None, centres=None,
) -> DataFrame:
    """Rounds until no centre moves more than ``threshold`` (that round included) or ``max_iter``.

    ``centres``, a list of (cluster_id, x, y), starts the run instead of a seed set.
    """
    _, run, _ = run_single(spark, tables_dir, set_id, max_iter, threshold, True, snapshot_dir=snapshot_dir, centres=centres)
    return _history(spark, run)


def kmeans_centers_status(
    spark: SparkSession, tables_dir: str, set_id: int | None = None, max_iter: int = DEFAULT_MAX_ITER,
    threshold: float = DEFAULT_THRESHOLD, snapshot_dir: str | None = None, window=None, centres=None,
) -> DataFrame:
    """Final centres with 'Converged' or 'Not Converged'.

    ``centres``, a list of (cluster_id, x, y), starts the run instead of a seed set.

    On convergence in round r the centres that entered round r are reported;
    otherwise the newest centres. Every round's snapshot says Not Converged; after
    convergence the reported centres are also written as ``id,x,y TAB Converged``
    to ``<snapshot_dir>/converged``.
    """
    _, run, folder = run_single(
        spark, tables_dir, set_id, max_iter, threshold, True, window=window,
        snapshot_dir=snapshot_dir, status_lines=True, centres=centres,
    )
    rows, converged = _status_rows(run)
    out = spark.createDataFrame(rows, STATUS_SCHEMA)
    if converged and folder:
        lines = [f"{cid},{fmt.java_double_text(x)},{fmt.java_double_text(y)}\t{fmt.CONVERGED}" for cid, x, y, _ in rows]
        write_small_text(spark, f"{folder}/converged", lines)
    return out


def kmeans_in_window(
    spark: SparkSession, tables_dir: str, set_id: int | None = None, window_id: int | None = None,
    max_iter: int = DEFAULT_MAX_ITER, threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """The status job over the points inside one query window (none: all points)."""
    if window_id is None:
        window_id = default_window_id(spark, tables_dir)
    window = window_bounds(spark, tables_dir, window_id)
    return kmeans_centers_status(spark, tables_dir, set_id, max_iter, threshold, window=window)


def _final_centres(spark, tables_dir, set_id, max_iter, threshold):
    _, run, _ = run_single(spark, tables_dir, set_id, max_iter, threshold, True, write_snapshots=False)
    centres, _ = run.reported()
    return sorted((cid, xy[0], xy[1]) for cid, xy in centres.items())


def _labelled_points(spark, tables_dir, set_id, max_iter, threshold) -> DataFrame:
    centres = _final_centres(spark, tables_dir, set_id, max_iter, threshold)
    labelled = C.assign_nearest(clustering_points(spark, tables_dir), centres)
    return labelled.select("src", "line", "x", "y", "cluster_id", "cx", "cy")


def _labelled_line():
    return fmt.labelled_point_line(F.col("cluster_id"), F.col("cx"), F.col("cy"), clean_line(F.col("line")))


def kmeans_label_points(
    spark: SparkSession, tables_dir: str, set_id: int | None = None, max_iter: int = DEFAULT_MAX_ITER,
    threshold: float = DEFAULT_THRESHOLD, output: str | None = None,
) -> DataFrame:
    """Every valid point with its nearest reported centre: src, line, x, y, cluster_id, cx, cy.

    Also writes ``id,centroid: cx,cy TAB original line`` for each point to ``output`` (a new
    folder under the checkpoint root when not given; an existing folder is refused).
    """
    labelled = stored(spark, _labelled_points(spark, tables_dir, set_id, max_iter, threshold), "labels")
    text.write_lines(labelled, _labelled_line(), output or fresh_folder(spark, "labelled-points"))
    return labelled


def labelled_point_lines(
    spark: SparkSession, tables_dir: str, set_id: int | None = None, max_iter: int = DEFAULT_MAX_ITER,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Labelled points as ``id,centroid: cx,cy TAB original line`` (line cleaned of BOM and CR)."""
    return _labelled_points(spark, tables_dir, set_id, max_iter, threshold).select(_labelled_line().alias("line"))


def cluster_radius(
    spark: SparkSession, tables_dir: str, set_id: int | None = None, max_iter: int = DEFAULT_MAX_ITER,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Per labelling centre: points, mean and largest distance to the centre."""
    centres = _final_centres(spark, tables_dir, set_id, max_iter, threshold)
    labelled = C.assign_nearest(clustering_points(spark, tables_dir).select("x", "y"), centres)
    return labelled.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg("distance").alias("mean_distance"), F.max("distance").alias("max_distance")
    )


def kmeans_labels_by_file(
    spark: SparkSession, tables_dir: str, set_id: int | None = None, max_iter: int = DEFAULT_MAX_ITER,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Labelled points per point file and final cluster, to compare deliveries: src, cluster_id, n."""
    centres = _final_centres(spark, tables_dir, set_id, max_iter, threshold)
    labelled = C.assign_nearest(clustering_points(spark, tables_dir).select("src", "x", "y"), centres)
    return labelled.groupBy("src", "cluster_id").agg(F.count(F.lit(1)).alias("n"))


def far_points(
    spark: SparkSession, tables_dir: str, set_id: int | None = None, max_iter: int = DEFAULT_MAX_ITER,
    threshold: float = DEFAULT_THRESHOLD, d: float = 1500.0,
) -> DataFrame:
    """Labelled points farther than ``d`` from their centre."""
    centres = _final_centres(spark, tables_dir, set_id, max_iter, threshold)
    labelled = C.assign_nearest(clustering_points(spark, tables_dir), centres)
    return labelled.where(F.col("distance") > F.lit(float(d))).select("src", "line", "x", "y", "cluster_id", "distance")


def assign_nearest(spark: SparkSession, tables_dir: str, set_id: int | None = None) -> DataFrame:
    """Score every valid point against one seed set: src, x, y, cluster_id, distance."""
    _, centres = _seeds(spark, tables_dir, set_id)
    return C.assign_nearest(clustering_points(spark, tables_dir), centres).select("src", "x", "y", "cluster_id", "distance")


def kmeans_one_round(spark: SparkSession, tables_dir: str, set_id: int | None = None) -> DataFrame:
    """One round from one seed set: per cluster with points, n and the new centre."""
    _, centres = _seeds(spark, tables_dir, set_id)
    assigned = C.assign_nearest(clustering_points(spark, tables_dir).select("x", "y"), centres)
    sums = C.cluster_sums(assigned)
    return C.merge_cluster_sums(sums).select("cluster_id", "n", "cx", "cy")


def cluster_sums_by_file(spark: SparkSession, tables_dir: str, set_id: int | None = None) -> DataFrame:
    """Mergeable partial sums of one round per point file and cluster."""
    _, centres = _seeds(spark, tables_dir, set_id)
    assigned = C.assign_nearest(clustering_points(spark, tables_dir).select("src", "x", "y"), centres)
    return C.cluster_sums(assigned, keys=("src", "cluster_id")).select("src", "cluster_id", "sum_x", "sum_y", "n")


def kmeans_cost_per_round(
    spark: SparkSession, tables_dir: str, set_id: int | None = None, max_iter: int = DEFAULT_MAX_ITER,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Per round: cost (sse) against the entering centres, surviving clusters, largest shift."""
    _, run, _ = run_single(spark, tables_dir, set_id, max_iter, threshold, True, write_snapshots=False)
    rows = []
    for r in run.rounds:
        max_shift = max(r.shifts.values()) if r.shifts else 0.0
        rows.append((r.iteration, float(r.sse), len(r.produced), float(max_shift), bool(max_shift <= threshold)))
    return spark.createDataFrame(rows, "iteration int, sse double, clusters int, max_shift double, converged boolean")


def cluster_sizes_per_round(
    spark: SparkSession, tables_dir: str, set_id: int | None = None, max_iter: int = DEFAULT_MAX_ITER,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Points per cluster in every round (clusters with no point give no row)."""
    _, run, _ = run_single(spark, tables_dir, set_id, max_iter, threshold, True, write_snapshots=False)
    rows = [(r.iteration, int(cid), int(n)) for r in run.rounds for cid, n in sorted(r.sizes.items())]
    return spark.createDataFrame(rows, "iteration int, cluster_id int, n bigint")


def centroid_shifts_per_round(
    spark: SparkSession, tables_dir: str, set_id: int | None = None, max_iter: int = DEFAULT_MAX_ITER,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Per round and cluster present before and after: the shift and whether it is within the threshold."""
    _, run, _ = run_single(spark, tables_dir, set_id, max_iter, threshold, True, write_snapshots=False)
    rows = [
        (r.iteration, int(cid), float(s), bool(s <= threshold))
        for r in run.rounds for cid, s in sorted(r.shifts.items())
    ]
    return spark.createDataFrame(rows, "iteration int, cluster_id int, shift double, within_threshold boolean")


def centroid_snapshot_lines(
    spark: SparkSession, tables_dir: str, set_id: int | None = None, max_iter: int = DEFAULT_MAX_ITER,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Each round's centres as ``id,x,y,Not Converged`` lines, tagged with the iteration."""
    history = kmeans_until_converged(spark, tables_dir, set_id, max_iter, threshold)
    line = fmt.round_snapshot_line(F.col("cluster_id"), F.col("cx"), F.col("cy"))
    return history.select("iteration", line.alias("line"))


# ---------------------------------------------------------------- every seed set

def _accepted_seed_sets(spark: SparkSession, tables_dir: str):
    """Centres of every accepted seed set; rejected sets are logged and skipped."""
    validation = seed_set_validation(spark, tables_dir).collect()
    for r in validation:
        if not r["valid"]:
            log.warning("seed set %s rejected: %s", r["set_id"], r["reason"])
    accepted = sorted(int(r["set_id"]) for r in validation if r["valid"])
    return accepted, {int(r["set_id"]): int(r["k"]) for r in validation if r["valid"]}


def _batches(accepted, sizes):
    batch, total = [], 0
    for sid in accepted:
        if batch and total + sizes[sid] > BATCH_CENTRES:
            yield batch
            batch, total = [], 0
        batch.append(sid)
        total += sizes[sid]
    if batch:
        yield batch


def _load_sets(spark, tables_dir, set_ids):
    parsed = parse_seed_lines(seed_lines(spark, tables_dir).where(F.col("set_id").isin(set_ids))).where(~F.col("blank"))
    out = {sid: [] for sid in set_ids}
    for r in parsed.select("set_id", "cluster_id", "cx", "cy").collect():
        out[int(r["set_id"])].append((int(r["cluster_id"]), float(r["cx"]), float(r["cy"])))
    return {sid: sorted(c) for sid, c in out.items()}


def run_all_sets(spark: SparkSession, tables_dir: str, max_iter: int, threshold: float,
                 with_costs: bool = False, only_k: Callable[[dict], int | None] | None = None):
    """Run every accepted seed set to convergence (or max_iter); set id -> (k, Run, cost).

    Sets of up to ``BATCH_CENTRES`` centres together run in the same passes, so the
    number of passes grows with rounds and batches, not with sets. ``cost`` is that of
    labelling every point with the reported centres, or None without ``with_costs``.
    ``only_k`` picks, from the accepted sets' sizes, the one size to run.
    """
    accepted, sizes = _accepted_seed_sets(spark, tables_dir)
    if only_k is not None and accepted:
        k = only_k(sizes)
        accepted = [sid for sid in accepted if sizes[sid] == k]
    if not accepted:
        return {}
    locations = C.in_blocks(_locations(spark, tables_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    results = {}
    try:
        for batch in _batches(accepted, sizes):
            runs = C.run_kmeans_many(locations, _load_sets(spark, tables_dir, batch), max_iter, threshold, cache=False)
            costs = {}
            if with_costs:
                reported = {sid: [(c, *xy) for c, xy in run.reported()[0].items()] for sid, run in runs.items()}
                sums = C.location_sums(locations, {sid: centres for sid, centres in reported.items() if centres})
                costs = {sid: float(sum(r["sse"] for r in sums.get(sid, []))) for sid in runs}
            results |= {sid: (sizes[sid], run, costs.get(sid)) for sid, run in runs.items()}
    finally:
        locations.unpersist()
    return results


def vanished_clusters(spark: SparkSession, tables_dir: str, max_iter: int = DEFAULT_MAX_ITER,
                      threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Per accepted seed set: clusters that receive no point in some round, and the first such round."""
    rows = []
    for sid, (_, run, _) in sorted(run_all_sets(spark, tables_dir, max_iter, threshold).items()):
        for r in run.rounds:
            for cid in sorted(set(r.entering) - set(r.produced)):
                rows.append((sid, int(cid), r.iteration))
    return spark.createDataFrame(rows, "set_id bigint, cluster_id int, iteration int")


def kmeans_all_seed_sets(spark: SparkSession, tables_dir: str, max_iter: int = DEFAULT_MAX_ITER,
                         threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Reported centres and status of every accepted seed set, with the rounds it ran."""
    rows = []
    for sid, (_, run, _) in sorted(run_all_sets(spark, tables_dir, max_iter, threshold).items()):
        status_rows, _ = _status_rows(run)
        rows.extend((sid, *row, len(run.rounds)) for row in status_rows)
    return spark.createDataFrame(
        rows, "set_id bigint, cluster_id int, cx double, cy double, status string, rounds int"
    )


def kmeans_cost_by_k(spark: SparkSession, tables_dir: str, max_iter: int = DEFAULT_MAX_ITER,
                     threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Per accepted seed set: k, reported clusters, converged and the labelling cost (sse)."""
    rows = []
    for sid, (k, run, sse) in sorted(run_all_sets(spark, tables_dir, max_iter, threshold, with_costs=True).items()):
        centres, converged = run.reported()
        rows.append((sid, int(k), len(centres), bool(converged), sse))
    return spark.createDataFrame(rows, "set_id bigint, k int, clusters int, converged boolean, sse double")


def kmeans_best_seed_set(spark: SparkSession, tables_dir: str, k: int | None = None,
                         max_iter: int = DEFAULT_MAX_ITER, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Among accepted sets with ``k`` seeds, the run with the least cost (ties: lowest set id).

    ``k`` defaults to the seed count of the lowest accepted set.
    """
    lowest = lambda sizes: sizes[min(sizes)] if k is None else k
    costs = run_all_sets(spark, tables_dir, max_iter, threshold, with_costs=True, only_k=lowest)
    candidates = sorted((sse, sid) for sid, (_, _, sse) in costs.items())
    rows = []
    if candidates:
        sse, sid = candidates[0]
        status_rows, _ = _status_rows(costs[sid][1])
        rows = [(sid, *row, sse) for row in status_rows]
    return spark.createDataFrame(rows, "set_id bigint, cluster_id int, cx double, cy double, status string, sse double")


def seed_set_agreement(spark: SparkSession, tables_dir: str, max_iter: int = DEFAULT_MAX_ITER,
                       threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """How far the runs of every two accepted seed sets group the points alike, to tell stable clusters from accidents of the start."""
    runs = run_all_sets(spark, tables_dir, max_iter, threshold)
    reported = {sid: [(c, *xy) for c, xy in run.reported()[0].items()] for sid, (_, run, _) in runs.items()}
    set_ids = sorted(reported)
    locations = _locations(spark, tables_dir)
    if len(set_ids) < 2 or locations.isEmpty():
        pairs = [(a, b, None) for i, a in enumerate(set_ids) for b in set_ids[i + 1:]]
        return spark.createDataFrame(pairs, "set_a bigint, set_b bigint, agreement double")
    return C.pair_agreement(C.labels_in_sets(locations, reported), set_ids)


def kmeans_minibatch(
    spark: SparkSession, tables_dir: str, set_id: int | None = None, batches: int = 10,
    fraction: float = 0.1, seed: int = 7,
) -> DataFrame:
    """Centres fitted from random mini-batches of point locations instead of full passes.

    Batch b keeps each location with probability ``fraction`` (a hash of seed, b
    and the location, so runs are reproducible), weighted by its point count.
    Each centre moves towards the batch mean of its points with a step of
    (batch points / all points it has seen so far), the mini-batch update rule
    of Sculley (2010); centres without points keep their place. Output: the
    final centres and how many sampled points each has absorbed.
    """
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be in (0, 1]")
    sid, centres = _seeds(spark, tables_dir, set_id)
    state = {c[0]: [c[1], c[2], 0] for c in centres}
    locations = _locations(spark, tables_dir).persist()
    try:
        for b in range(int(batches)):
            u = F.pmod(F.xxhash64(F.lit(int(seed)), F.lit(b), "x", "y"), F.lit(1 << 53)) / float(1 << 53)
            sample = locations.where(u < F.lit(float(fraction)))
            current = sorted((cid, v[0], v[1]) for cid, v in state.items())
            assigned = C.assign_nearest(sample, current)
            for r in C.cluster_sums(assigned, weight="n").collect():
                v = state[int(r["cluster_id"])]
                n = int(r["n"])
                if n == 0:
                    continue
                v[2] += n
                v[0] += (n / v[2]) * (r["sum_x"] / n - v[0])
                v[1] += (n / v[2]) * (r["sum_y"] / n - v[1])
    finally:
        locations.unpersist()
    rows = [(int(cid), float(v[0]), float(v[1]), int(v[2])) for cid, v in sorted(state.items())]
    return spark.createDataFrame(rows, "cluster_id int, cx double, cy double, n bigint")
