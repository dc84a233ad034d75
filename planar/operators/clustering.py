"""k-means building blocks and the round loop (Lloyd's algorithm).

Centres are few (K per seed file), so each round ships them to the tasks as
literals inside the expression: assignment is a shuffle-free projection over
the points, and the per-cluster sums are a partial (map-side) aggregation whose
shuffle carries at most K rows per task. Only those K rows reach the driver,
which owns the loop: it compares centres, decides convergence and starts the
next round from the cached points, so lineage never grows across rounds.

Distances are Euclidean with ``sqrt``; ties go to the lowest cluster id, which
falls out of comparing (distance, cluster_id) structs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from planar.functions.geometry import euclidean, squared_distance

# Up to this many centres per expression the nearest-centre search is unrolled
# into generated code; above it, a higher-order function scans a constant array.
UNROLL_LIMIT = 64
# Distances that a task holds at once while it assigns locations in several seed sets.
BLOCK_DISTANCES = 1_000_000
# Neighbouring locations in the smallest blocks, and how many blocks make one of the next size.
# A block is assigned as one where only one centre can be nearest to all of it.
BLOCK = 16
FAN = 8
# Locations that a task arranges in blocks at once.
PIECE = BLOCK * FAN ** 5


def nearest_centre(x: Column, y: Column, centres) -> Column:
    """struct(distance, cluster_id, cx, cy) of the nearest centre, ties to the lowest id.

    ``centres`` is a non-empty sequence of (cluster_id, cx, cy). Ids and
    coordinates enter the plan as constant arrays, which generated code reads through
    an object handle: successive rounds with the same K reuse the compiled code.
    """
    if not centres:
        raise ValueError("no centres to assign to")
    ids = F.array(*[F.lit(int(c[0])) for c in centres])
    xs = F.array(*[F.lit(float(c[1])) for c in centres])
    ys = F.array(*[F.lit(float(c[2])) for c in centres])
    if len(centres) <= UNROLL_LIMIT:
        options = [
            F.struct(
                euclidean(x, y, xs.getItem(i), ys.getItem(i)).alias("distance"),
                ids.getItem(i).alias("cluster_id"),
                xs.getItem(i).alias("cx"),
                ys.getItem(i).alias("cy"),
            )
            for i in range(len(centres))
        ]
        return F.array_min(F.array(*options))
    table = F.arrays_zip(ids.alias("cluster_id"), xs.alias("cx"), ys.alias("cy"))
    return F.array_min(F.transform(table, lambda c: F.struct(
        euclidean(x, y, c["cx"], c["cy"]).alias("distance"),
        c["cluster_id"].alias("cluster_id"), c["cx"].alias("cx"), c["cy"].alias("cy"),
    )))


def assign_nearest(points: DataFrame, centres) -> DataFrame:
    """Add cluster_id, distance, cx and cy of the nearest centre to every point (x, y)."""
    near = nearest_centre(F.col("x"), F.col("y"), centres)
    # Exploding a one-element array materialises the struct once per row; as a
    # plain column the optimizer would inline it into each of the four fields.
    return (
        points.select("*", F.explode(F.array(near)).alias("_near"))
        .withColumn("cluster_id", F.col("_near.cluster_id"))
        .withColumn("distance", F.col("_near.distance"))
        .withColumn("cx", F.col("_near.cx"))
        .withColumn("cy", F.col("_near.cy"))
        .drop("_near")
    )


def cluster_sums(assigned: DataFrame, keys=("cluster_id",), weight: str | None = None) -> DataFrame:
    """Mergeable partial sums per cluster: sum_x, sum_y and the point count n."""
    w = F.col(weight) if weight else F.lit(1)
    return assigned.groupBy(*keys).agg(
        F.sum(F.col("x") * w).cast("double").alias("sum_x"),
        F.sum(F.col("y") * w).cast("double").alias("sum_y"),
        F.sum(w).cast("bigint").alias("n"),
    )


def merge_cluster_sums(sums: DataFrame) -> DataFrame:
    """Centres from any number of partial sums: total sum divided by total count."""
    return sums.groupBy("cluster_id").agg(
        F.sum("n").cast("bigint").alias("n"),
        (F.sum("sum_x") / F.sum("n")).alias("cx"),
        (F.sum("sum_y") / F.sum("n")).alias("cy"),
    )


def cluster_means(assigned: DataFrame) -> DataFrame:
    """Mean position of the points of each cluster that has any."""
    return assigned.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg("x").alias("cx"), F.avg("y").alias("cy")
    )


def centroid_shift(old: DataFrame, new: DataFrame) -> DataFrame:
    """How far each centre present in both tables moved (inner join on cluster_id)."""
    o = old.select("cluster_id", F.col("cx").alias("ox"), F.col("cy").alias("oy"))
    n = new.select("cluster_id", "cx", "cy")
    return o.join(n, "cluster_id").select("cluster_id", euclidean(F.col("cx"), F.col("cy"), F.col("ox"), F.col("oy")).alias("shift"))


def has_converged(shifts: DataFrame, threshold: float = 5.0) -> DataFrame:
    """One row: true when no centre moved more than ``threshold`` (also with no rows)."""
    return shifts.agg((F.count_if(F.col("shift") > threshold) == 0).alias("converged"))


def shift_between(a, b) -> float:
    return math.sqrt((a[0] - b[0]) * (a[0] - b[0]) + (a[1] - b[1]) * (a[1] - b[1]))


@dataclass
class Round:
    """One k-means round: the centres that entered it and what it produced."""

    iteration: int
    entering: dict  # cluster_id -> (cx, cy)
    produced: dict  # cluster_id -> (cx, cy)
    sizes: dict = field(default_factory=dict)  # cluster_id -> points assigned (None when restored)
    sse: float | None = None
    shifts: dict = field(default_factory=dict)  # cluster_id -> shift, ids present before and after
    converged: bool = False


@dataclass
class Run:
    """A k-means run from one seed set."""

    seeds: dict
    rounds: list = field(default_factory=list)
    stopped_early: bool = False

    @property
    def converged_round(self):
        for r in self.rounds:
            if r.converged and self.stopped_early:
                return r
        return None

    def reported(self):
        """Centres the status job reports and their status.

        On convergence in round r: the centres that entered round r, 'Converged'.
        Otherwise the newest centres (the seeds when no round ran), 'Not Converged'.
        """
        r = self.converged_round
        if r is not None:
            return r.entering, True
        if self.rounds:
            return self.rounds[-1].produced, False
        return self.seeds, False


def _round_done(entering: dict, produced: dict, threshold: float | None):
    shifts = {cid: shift_between(entering[cid], produced[cid]) for cid in produced if cid in entering}
    converged = threshold is not None and all(s <= threshold for s in shifts.values())
    return shifts, converged


def weighted_locations(points: DataFrame) -> DataFrame:
    """Collapse points (x, y) into distinct locations with a weight ``n``.

    Assignment depends only on the location, so every round runs on distinct
    locations; repeated points (hot spots) cost one row instead of many.
    """
    return points.groupBy("x", "y").agg(F.count(F.lit(1)).alias("n"))


def _sums_in_one_set(locations: DataFrame, centres) -> DataFrame:
    # The explode (a Generate) materialises the nearest-centre struct once per row;
    # referenced directly, the optimizer would inline it into every aggregate.
    near = F.explode(F.array(nearest_centre(F.col("x"), F.col("y"), centres)))
    tagged = locations.select("x", "y", "n", near.alias("near"))
    d2 = squared_distance(F.col("x"), F.col("y"), F.col("near.cx"), F.col("near.cy"))
    return tagged.groupBy(F.col("near.cluster_id").alias("cluster_id")).agg(
        F.sum(F.col("x") * F.col("n")).alias("sx"), F.sum(F.col("y") * F.col("n")).alias("sy"),
        F.sum("n").alias("n"), F.sum(d2 * F.col("n")).alias("sse"))


def _nearest_row(x: np.ndarray, y: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The row of the nearest of ``centres``, sorted by id; the first of equal distances is that of the lowest id."""
    return np.sqrt((x[:, None] - centres[:, 0]) ** 2 + (y[:, None] - centres[:, 1]) ** 2).argmin(axis=1)


def _pieces(batches: Iterator[pa.RecordBatch], columns=("x", "y", "n")) -> Iterator[np.ndarray]:
    """The columns as rows of an array, ``PIECE`` locations at a time."""
    held, size = [], 0
    for batch in batches:
        held.append(np.array([batch.column(c).to_numpy(zero_copy_only=False) for c in columns], float))
        size += batch.num_rows
        if size >= PIECE:
            rows = np.concatenate(held, axis=1)
            full = size - size % PIECE
            yield from np.split(rows[:, :full], range(PIECE, full, PIECE), axis=1)
            held, size = [rows[:, full:]], size - full
    if size:
        yield np.concatenate(held, axis=1)


def _halved(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """An order of places in which each half, quarter and so on, down to ``BLOCK`` places, lies close together."""
    size = BLOCK
    while size < len(x):
        size *= 2
    # What fills up the last block lies beyond all places and so stays behind them.
    at = np.full((2, 1, size), np.inf)
    at[:, 0, :len(x)] = x, y
    order = np.arange(size)[None]
    while size > BLOCK:
        wide, tall = np.where(np.isfinite(at), at, -np.inf).max(axis=2) - at.min(axis=2)
        half = np.argpartition(np.where((wide > tall)[:, None], *at), size // 2, axis=1)
        size //= 2
        order = np.take_along_axis(order, half, axis=1).reshape(-1, size)
        at = np.take_along_axis(at, half[None], axis=2).reshape(2, -1, size)
        held = (order < len(x)).any(axis=1)
        order, at = order[held], at[:, held]
    order = order.ravel()
    return order[order < len(x)]


def in_blocks(locations: DataFrame, *more: str) -> DataFrame:
    """Weighted locations (x, y, n) in an order where blocks of neighbours lie close together.

    A row holds the coordinates and weights of a whole piece of locations, which makes it quick
    to read many times. ``more`` names further columns of numbers to keep.
    """
    columns = ["x", "y", "n", *more]

    def arrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in _pieces(batches, columns):
            yield _packed_piece(piece[:, _halved(*piece[:2])], columns)

    ordered = locations.select(*columns).repartitionByRange("x", "y").sortWithinPartitions("x", "y")
    return ordered.mapInArrow(arrange, ", ".join(f"{c} binary" for c in columns))


def _packed_piece(piece: np.ndarray, columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([row.tobytes()], pa.binary()) for row in piece], names=list(columns))


def blocks_at(blocks: DataFrame, time: int) -> DataFrame:
    """Those locations of :func:`in_blocks` that count at ``time``: from their ``since`` until before their ``until``."""
    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for *piece, since, until in _arranged_pieces(batches):
            counting = (since <= time) & (time < until)
            if counting.any():
                yield _packed_piece(np.array(piece)[:, counting], ("x", "y", "n"))

    return blocks.select("x", "y", "n", "since", "until").mapInArrow(choose, "x binary, y binary, n binary")


def _is_in_blocks(locations: DataFrame) -> bool:
    return locations.schema["x"].dataType == T.BinaryType()


def _arranged_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The pieces that :func:`in_blocks` arranged, as :func:`_pieces` gives them."""
    for batch in batches:
        for row in zip(*batch.columns):
            yield np.array([np.frombuffer(v.as_buffer()) for v in row])


class _Level:
    """Blocks of one size: the bounds, weight, sums and spread around the mean of each."""

    def __init__(self, low, high, weight, sums, mean, spread, size: int):
        starts = np.arange(0, len(weight), size)
        self.low, self.high = np.minimum.reduceat(low, starts, axis=1), np.maximum.reduceat(high, starts, axis=1)
        self.weight, self.sums = np.add.reduceat(weight, starts), np.add.reduceat(sums, starts, axis=1)
        self.mean = self.sums / self.weight
        apart = ((mean - np.repeat(self.mean, size, axis=1)[:, :len(weight)]) ** 2).sum(axis=0)
        self.spread = np.add.reduceat(spread + apart * weight, starts)

    def up(self) -> "_Level":
        return _Level(self.low, self.high, self.weight, self.sums, self.mean, self.spread, FAN)


def _parts(blocks: np.ndarray, size: int, count: int):
    """The parts of ``blocks``, of which ``count`` exist, and the row of the block that each belongs to."""
    parts = (blocks[:, None] * size + np.arange(size)).ravel()
    there = parts < count
    return parts[there], np.repeat(np.arange(len(blocks)), size)[there]


class _Blocks:
    """A piece of weighted locations in blocks, and blocks of blocks.

    Only blocks on the border between centres are looked into, so the work for a set of
    centres grows with the length of its borders and not with the number of locations.
    """

    def __init__(self, x: np.ndarray, y: np.ndarray, n: np.ndarray):
        self.at, self.n = np.array([x, y]), n
        self.levels = [_Level(self.at, self.at, n, self.at * n, self.at, np.zeros(len(n)), BLOCK)]
        while len(self.levels[-1].weight) > FAN:
            self.levels.append(self.levels[-1].up())

    def add_to(self, total: np.ndarray, centres: np.ndarray) -> None:
        """Add sx, sy, n and sse of every centre's locations to the rows of ``total``."""
        blocks = np.arange(len(self.levels[-1].weight))
        self._assign(total, centres, len(self.levels) - 1, blocks, np.tile(np.arange(len(centres)), (len(blocks), 1)))

    def _assign(self, total: np.ndarray, centres: np.ndarray, depth: int, blocks: np.ndarray, options: np.ndarray) -> None:
        """Add up ``blocks`` of a level; each row of ``options`` has the centres that can be nearest to a block."""
        step = max(1, BLOCK_DISTANCES // options.shape[1])
        if len(blocks) > step:
            for i in range(0, len(blocks), step):
                self._assign(total, centres, depth, blocks[i:i + step], options[i:i + step])
            return
        if depth < 0:
            (x, y), w = self.at[:, blocks], self.n[blocks]
            distance = np.sqrt((x[:, None] - centres[options, 0]) ** 2 + (y[:, None] - centres[options, 1]) ** 2)
            best = options[np.arange(len(blocks)), distance.argmin(axis=1)]
            self._count(total, best, x * w, y * w, w, ((x - centres[best, 0]) ** 2 + (y - centres[best, 1]) ** 2) * w)
            return
        level = self.levels[depth]
        low, high, mean = level.low[:, blocks], level.high[:, blocks], level.mean[:, blocks]
        others, middle = (centres[options, 0], centres[options, 1]), (low + high) / 2
        first = ((others[0] - middle[0][:, None]) ** 2 + (others[1] - middle[1][:, None]) ** 2).argmin(axis=1)
        near = options[np.arange(len(blocks)), first]
        here, gap = centres[near].T, 0.0
        for k in (0, 1):
            # The corner of the block that lies farthest towards the other centre decides between the two.
            corner = np.where(others[k] > here[k][:, None], high[k][:, None], low[k][:, None])
            gap = gap + (others[k] - corner) ** 2 - (here[k][:, None] - corner) ** 2
        scale = ((high - low) ** 2).sum(axis=0) + ((here - mean) ** 2).sum(axis=0)
        possible = ~(gap > 1e-9 * scale[:, None])
        possible[np.arange(len(near)), first] = True
        count = possible.sum(axis=1)
        alone, mixed = count == 1, np.flatnonzero(count > 1)
        whole = blocks[alone]
        cost = level.spread[whole] + level.weight[whole] * ((mean - here)[:, alone] ** 2).sum(axis=0)
        self._count(total, near[alone], *level.sums[:, whole], level.weight[whole], cost)
        if len(mixed):
            # Centres that can be nearest come first, in their old order, so that ties still go to the lowest id.
            kept = np.argsort(~possible[mixed], axis=1, kind="stable")[:, :count.max()]
            size, there = (FAN, len(self.levels[depth - 1].weight)) if depth else (BLOCK, len(self.n))
            parts, row = _parts(blocks[mixed], size, there)
            self._assign(total, centres, depth - 1, parts, np.take_along_axis(options[mixed], kept, axis=1)[row])

    @staticmethod
    def _count(total: np.ndarray, centre: np.ndarray, *values: np.ndarray) -> None:
        for row, value in enumerate(values):
            total[row] += np.bincount(centre, weights=value, minlength=total.shape[1])


def _sums_in_many_sets(locations: DataFrame, seed_sets: dict) -> DataFrame:
    """Centres of many sets are data, not code: one pass serves all sets and compiles nothing new.

    Locations from :func:`in_blocks` are mostly assigned a block at a time; any
    order gives the same result.
    """
    pieces = _arranged_pieces if _is_in_blocks(locations) else _pieces
    tables = [(sid, np.array([c[0] for c in cs], np.int32), np.array([c[1:] for c in cs], float)) for sid, cs in seed_sets.items()]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [np.zeros((4, len(ids))) for _, ids, _ in tables]
        for piece in pieces(batches):
            blocks = _Blocks(*piece)
            for (_, _, at), total in zip(tables, sums):
                blocks.add_to(total, at)
        for (sid, ids, _), total in zip(tables, sums):
            seen = total[2] > 0
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(seen.sum(), sid, np.int64)), pa.array(ids[seen]), *map(pa.array, total[:2, seen]),
                 pa.array(total[2, seen].astype(np.int64)), pa.array(total[3, seen])],
                names=["set_id", "cluster_id", "sx", "sy", "n", "sse"])

    partial = locations.select("x", "y", "n").mapInArrow(
        add_up, "set_id bigint, cluster_id int, sx double, sy double, n bigint, sse double")
    return partial.groupBy("set_id", "cluster_id").agg(*[F.sum(c).alias(c) for c in ("sx", "sy", "n", "sse")])


def location_sums(locations: DataFrame, seed_sets: dict) -> dict:
    """Assign weighted locations (x, y, n), or those of :func:`in_blocks`, to the nearest centre of every set, in one pass.

    ``seed_sets`` maps set ids to non-empty lists of (cluster_id, cx, cy). Returns, per set
    id, rows with cluster_id, sx, sy, n and sse of the clusters that have a point; there
    are at most as many rows as centres.
    """
    seed_sets = {sid: sorted(centres) for sid, centres in seed_sets.items()}
    if len(seed_sets) == 1 and not _is_in_blocks(locations):
        (sid, centres), = seed_sets.items()
        return {sid: _sums_in_one_set(locations, centres).collect()}
    found = {sid: [] for sid in seed_sets}
    for row in _sums_in_many_sets(locations, seed_sets).collect() if seed_sets else []:
        found[row["set_id"]].append(row)
    return found


def labels_in_sets(locations: DataFrame, seed_sets: dict) -> DataFrame:
    """n and ``labels`` of weighted locations (x, y, n): the row of the nearest centre in every set.

    ``seed_sets`` maps set ids to non-empty lists of (cluster_id, cx, cy); labels follow the
    order of the set ids and count each set's centres from 0 by their ids.
    """
    tables = [np.array([c[1:] for c in sorted(centres)], float) for _, centres in sorted(seed_sets.items())]

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("x", "y"))
            labels = np.empty((len(x), len(tables)), np.int32)
            for at, column in zip(tables, labels.T):
                step = max(1, BLOCK_DISTANCES // len(at))
                for i in range(0, len(x), step):
                    column[i:i + step] = _nearest_row(x[i:i + step], y[i:i + step], at)
            ends = pa.array(np.arange(len(x) + 1, dtype=np.int32) * len(tables))
            yield pa.RecordBatch.from_arrays([batch.column("n"), pa.ListArray.from_arrays(ends, pa.array(labels.ravel()))], names=["n", "labels"])

    return locations.select("x", "y", "n").mapInArrow(label, "n bigint, labels array<int>")


def pair_agreement(labelled: DataFrame, set_ids: list) -> DataFrame:
    """set_a, set_b and agreement for every two sets of ``labelled`` (n, labels in the order of ``set_ids``).

    The agreement is the adjusted Rand index over all pairs of points: 1 if both sets
    group them alike, about 0 if no more alike than by chance, null if there is nothing to compare.
    Points are summed up by their labels in all sets first; pairs of points are only counted.
    """
    ids = F.array(*(F.lit(int(i)) for i in set_ids))
    pairs = F.flatten(F.transform(F.sequence(F.lit(0), F.lit(len(set_ids) - 2)), lambda i: F.transform(
        F.sequence(i + 1, F.lit(len(set_ids) - 1)), lambda j: F.struct(
            F.get(ids, i).alias("set_a"), F.get(ids, j).alias("set_b"), F.get("labels", i).alias("a"), F.get("labels", j).alias("b")))))
    shared = labelled.groupBy("labels").agg(F.sum("n").alias("n")).select(F.explode(pairs).alias("p"), "n").groupBy("p.set_a", "p.set_b", "p.a", "p.b").agg(F.sum("n").alias("n"))
    # Each group under both sets also counts towards its group under one set, and towards all points.
    views = F.array(*(F.struct(F.lit(kind).alias("kind"), F.when(F.lit(a), F.col("a")).alias("a"), F.when(F.lit(b), F.col("b")).alias("b"))
                      for kind, a, b in (("both", True, True), ("a", True, False), ("b", False, True), ("all", False, False))))
    groups = shared.select("set_a", "set_b", F.explode(views).alias("v"), "n").groupBy("set_a", "set_b", "v").agg(F.sum("n").cast("decimal(18,0)").alias("n"))
    within = F.col("n") * (F.col("n") - 1).cast("decimal(18,0)") / 2
    counts = groups.groupBy("set_a", "set_b").agg(*(
        F.sum(F.when(F.col("v.kind") == kind, within.cast("decimal(38,0)"))).alias(kind) for kind in ("both", "a", "b", "all")))
    telling = ~((F.col("a") == F.col("b")) & ((F.col("a") == F.col("all")) | (F.col("a") == 0)))
    both, a, b, total = (F.col(c).cast("double") for c in ("both", "a", "b", "all"))
    chance = F.try_divide(a * b, total)
    return counts.select("set_a", "set_b", F.when(telling, F.try_divide(both - chance, (a + b) / 2 - chance)).alias("agreement"))


def _packed(points: DataFrame) -> DataFrame:
    """Points (step, x, y) with the coordinates of some thousand points of a step in each row, quick to read many times."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            step, x, y = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("step", "x", "y"))
            found = np.unique(step)
            packed = ([v[step == s].astype(float).tobytes() for s in found] for v in (x, y))
            yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32)), *(pa.array(v, pa.binary()) for v in packed)], names=["step", "x", "y"])

    return points.select("step", "x", "y").mapInArrow(pack, "step int, x binary, y binary")


def _sums_by_step(packed: DataFrame, path: np.ndarray) -> DataFrame:
    """sx, sy and n of packed points per step and row of the nearest of that step's centres in ``path``."""
    steps, count, _ = path.shape
    size = max(1, BLOCK_DISTANCES // count)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((steps, 3, count))
        for batch in batches:
            for step, *xy in zip(*(batch.column(c).to_pylist() for c in ("step", "x", "y"))):
                x, y = map(np.frombuffer, xy)
                for i in range(0, len(x), size):
                    px, py = x[i:i + size], y[i:i + size]
                    near = _nearest_row(px, py, path[step])
                    total[step] += [np.bincount(near, weights=w, minlength=count) for w in (px, py, None)]
        step, row = np.nonzero(total[:, 2])
        yield pa.RecordBatch.from_arrays([pa.array(step), pa.array(row), *map(pa.array, total[step, :, row].T)], names=["step", "row", "sx", "sy", "n"])

    partial = packed.mapInArrow(add_up, "step bigint, row bigint, sx double, sy double, n double")
    return partial.groupBy("step", "row").agg(*(F.sum(c).alias(c) for c in ("sx", "sy", "n")))


def follow_centres(points: DataFrame, steps: int, centres: np.ndarray, weights: np.ndarray, decay: float):
    """Centres (rows of x, y) and their weights after ``steps`` steps that each forget older points by ``decay``.

    In each step its points (step, x, y; steps count from 0) go to the nearest centre, which moves
    to w' = decay * w + n, c' = (decay * w * c + sum) / w'; centres without points lose weight only.

    A step needs the centres that the one before it left. All steps are therefore worked out at once
    from assumed centres, and again from the centres that follow, until these stay as they are. Each
    pass settles at least one more step, and mostly all but a few, so the result is that of single steps.
    """
    packed = _packed(points).persist(StorageLevel.MEMORY_AND_DISK)
    path = np.repeat(centres[None], steps, axis=0)
    sums = np.zeros((steps, len(centres), 3))
    settled = 0
    while settled < steps:
        sums[settled:] = 0
        for r in _sums_by_step(packed.where(F.col("step") >= settled), path).collect():
            sums[r["step"], r["row"]] = r["sx"], r["sy"], r["n"]
        at, weight, followed = centres, weights, []
        for step in sums:
            followed.append(at)
            kept, n = decay * weight, step[:, 2]
            weight = kept + n
            moved = (kept[:, None] * at + step[:, :2]) / np.where(n > 0, weight, 1)[:, None]
            at = np.where(n[:, None] > 0, moved, at)
        same = np.isclose(followed, path, rtol=1e-12, atol=1e-9, equal_nan=True).all(axis=(1, 2))
        path = np.array(followed)
        settled = steps if same.all() else int(same.argmin())
    packed.unpersist()
    return at, weight


def run_kmeans_many(
    locations: DataFrame,
    seed_sets: dict,
    max_iter: int,
    threshold: float | None = 5.0,
    stop_early: bool = True,
    restored: dict | None = None,
    on_round=None,
    cache: bool = True,
) -> dict:
    """Run k-means for several seed sets at once over weighted locations (x, y, n) or those of :func:`in_blocks`.

    ``seed_sets`` maps a set id to its centres [(cluster_id, cx, cy), ...].
    Each round is one pass over the locations for all sets that still run, and the
    partial sums per (set, cluster) are the only rows shuffled and collected.
    ``restored`` maps a set id to rounds already completed (from snapshots);
    those rounds are not recomputed. ``on_round(set_id, round)`` is called after
    each computed round (used to write snapshots). Returns set id -> :class:`Run`.
    """
    runs = {}
    current = {}
    for sid, centres in seed_sets.items():
        seeds = {int(c[0]): (float(c[1]), float(c[2])) for c in centres}
        run = Run(seeds=seeds)
        for r in (restored or {}).get(sid, []):
            run.rounds.append(r)
            if stop_early and r.converged:
                run.stopped_early = True
        runs[sid] = run
        current[sid] = run.rounds[-1].produced if run.rounds else seeds
    cached = locations.select("x", "y", "n")
    if cache:
        cached = cached.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        while True:
            active = [
                sid for sid, run in runs.items()
                if len(run.rounds) < max_iter and not run.stopped_early and current[sid]
            ]
            if not active:
                break
            by_set = location_sums(cached, {sid: [(cid, *xy) for cid, xy in current[sid].items()] for sid in active})
            for sid in active:
                run = runs[sid]
                entering = current[sid]
                produced, sizes, sse = {}, {}, 0.0
                for row in sorted(by_set[sid], key=lambda r: r["cluster_id"]):
                    cid, n = int(row["cluster_id"]), int(row["n"])
                    produced[cid] = (row["sx"] / n, row["sy"] / n)
                    sizes[cid] = n
                    sse += row["sse"]
                shifts, converged = _round_done(entering, produced, threshold)
                rnd = Round(len(run.rounds), entering, produced, sizes, sse, shifts, converged)
                run.rounds.append(rnd)
                if on_round is not None:
                    on_round(sid, rnd)
                current[sid] = produced
                if stop_early and converged:
                    run.stopped_early = True
    finally:
        if cache:
            cached.unpersist()
    return runs
