"""Point-in-rectangle operators: window filter, column expansion and the grid join.

The containment join ``x1 <= x <= x2 AND y1 <= y <= y2`` has no equality, so
Spark would plan it as a nested-loop join. :func:`spatial_join` turns it into an
equi-join on grid cells instead: every point falls in exactly one cell, every
rectangle is expanded into the cells it overlaps, and the exact containment test
runs as the join's residual condition. Because a point has one cell per level
and a rectangle's cells are distinct, each (point, rectangle) pair is produced
exactly once and no deduplication is needed.

Rectangles of very different sizes are placed on a hierarchy of grids whose
cell size grows by a factor of 16 per level, choosing for each rectangle the
finest level at which it spans at most 17 cells per axis. No rectangle can
therefore expand into more than 289 rows, however large it is, while points
are keyed once per level that actually holds rectangles. Each level is joined
separately: a level whose expanded rectangles are measured to be small is
broadcast (points are then never shuffled for it); larger levels use a shuffle
join of distinct points, whose pairs are repeated afterwards, so that a location
with a large share of all points is one row of its cell.

Pairs grow with points times rectangles on the same ground. A caller that only counts them
asks the join for totals, which come from sums over boxes and never list a pair.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from planar.functions.geometry import floor_div, inside_box
from planar.operators.box_sums import boxes_over_places, sums_in_boxes
from planar.operators.copies import EXPAND_CHUNK, expand_large, expand_small, spread

FANOUT = 16
MIN_CELL = 8
MAX_CELL = 1 << 20
# Upper bound on the estimated size of one level's expanded rectangles that may be broadcast.
DEFAULT_BROADCAST_BYTES = 64 << 20
# Rectangles wider than this are expanded into columns in two steps (see rectangle_columns).
COLUMN_CHUNK = 4096


def window_filter(points: DataFrame, window) -> DataFrame:
    """Points inside an inclusive box ``(x1, y1, x2, y2)``; ``None`` keeps every point."""
    if window is None:
        return points
    x1, y1, x2, y2 = (F.lit(int(v)).cast("bigint") for v in window)
    return points.where(inside_box(F.col("x"), F.col("y"), x1, y1, x2, y2))


def rectangles_overlapping(rects: DataFrame, window) -> DataFrame:
    """Rectangles that can hold a point of the window (prunes the join's build side)."""
    if window is None:
        return rects
    x1, y1, x2, y2 = (int(v) for v in window)
    return rects.where((F.col("x1") <= x2) & (F.col("x2") >= x1) & (F.col("y1") <= y2) & (F.col("y2") >= y1))


def proper(rects: DataFrame) -> DataFrame:
    return rects.where((F.col("x1") <= F.col("x2")) & (F.col("y1") <= F.col("y2")))


def rectangle_columns(rects: DataFrame) -> DataFrame:
    """One row per integer x a non-inverted rectangle spans: rect_id, x, y1, y2.

    Narrow rectangles explode in place. Wide ones first explode into chunks of
    ``COLUMN_CHUNK`` columns, which are spread over tasks before the second
    explode, so a single huge rectangle does not pin all its rows on one task.
    """
    good = proper(rects).select("rect_id", "x1", "y1", "x2", "y2")
    span = F.col("x2") - F.col("x1")
    narrow = good.where(span < COLUMN_CHUNK).select(
        "rect_id", F.explode(F.sequence("x1", "x2")).alias("x"), "y1", "y2"
    )
    chunk = F.lit(COLUMN_CHUNK).cast("bigint")
    wide = (
        good.where(span >= COLUMN_CHUNK)
        .withColumn("c", F.explode(F.sequence(floor_div(F.col("x1"), COLUMN_CHUNK), floor_div(F.col("x2"), COLUMN_CHUNK))))
        .repartition("rect_id", "c")
        .withColumn("lo", F.greatest(F.col("x1"), F.col("c") * chunk))
        .withColumn("hi", F.least(F.col("x2"), F.col("c") * chunk + chunk - 1))
        .select("rect_id", F.explode(F.sequence("lo", "hi")).alias("x"), "y1", "y2")
    )
    return narrow.unionByName(wide)


def _span_histogram(good: DataFrame, id_col: str) -> list:
    """One pass over proper rectangles: per power-of-two bucket of their larger side,
    the row count and the sums needed to estimate expanded cells for any cell size."""
    w = (F.col("x2") - F.col("x1")).cast("double")
    h = (F.col("y2") - F.col("y1")).cast("double")
    side = F.greatest(w, h)
    bucket = F.when(side < 1, F.lit(-1)).otherwise(F.floor(F.log2(side))).cast("int")
    id_type = good.schema[id_col].dataType
    b = (F.octet_length(id_col) if isinstance(id_type, T.StringType) else F.lit(8)).cast("double") + 64.0
    rows = good.groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(b).alias("b"), F.sum(b * w).alias("bw"), F.sum(b * h).alias("bh"), F.sum(b * w * h).alias("bwh"),
    ).collect()
    return sorted((int(r["bucket"]), int(r["n"]), r["b"], r["bw"], r["bh"], r["bwh"]) for r in rows)


def _base_from_histogram(hist: list) -> int:
    """A base cell size of about twice the median side: most rectangles then take one or two
    cells per axis, while few rectangles share a cell."""
    total = sum(r[1] for r in hist)
    if total == 0:
        return 32
    seen, median_side = 0, 1
    for bucket, n, *_ in hist:
        seen += n
        if 2 * seen >= total:
            median_side = 2 ** (bucket + 1) if bucket >= 0 else 1
            break
    size = MIN_CELL
    while size < 2 * median_side and size < MAX_CELL:
        size *= 2
    return size


# Boxes standing for "no window" reach this far; every valid coordinate (at most
# 18 digits) lies strictly inside.
UNBOUNDED = 1 << 61


def _levels(base: int) -> list[int]:
    """Cell sizes of the grid hierarchy, from ``base`` up to one near 2^57."""
    sizes = [base]
    while sizes[-1] * FANOUT <= (1 << 58):
        sizes.append(sizes[-1] * FANOUT)
    return sizes


def _level_of(base: int, top: int):
    """The grid level of a rectangle from its larger side: floor((floor(log2 side) - log2 base) / 4).

    With a power-of-two base this is floor(log16(side / base)), clamped to [0, top]:
    at that level the rectangle spans at most about FANOUT + 1 cells per axis.
    Rounding can only move a rectangle to a neighbouring level, which changes the
    cost of the join, never its result.
    """
    side = F.greatest(F.col("x2") - F.col("x1"), F.col("y2") - F.col("y1")).cast("double")
    bucket = F.floor(F.log2(F.greatest(side, F.lit(1.0))))
    lb = int(base).bit_length() - 1
    raw = F.floor((bucket - F.lit(lb)) / 4)
    return F.least(F.greatest(raw, F.lit(0)), F.lit(top)).cast("int")


def cover_cells(rects: DataFrame, size: int) -> DataFrame:
    """One row for each cell (_cx, _cy) of side ``size`` that a rectangle touches."""
    return rects.withColumn(
        "_cx", F.explode(F.sequence(floor_div(F.col("x1"), size), floor_div(F.col("x2"), size)))
    ).withColumn("_cy", F.explode(F.sequence(floor_div(F.col("y1"), size), floor_div(F.col("y2"), size))))


def _plan_levels(rects: DataFrame, cell_size: int | None, id_col: str):
    """Assign grid levels to proper rectangles and estimate each level's expanded size.

    A single aggregation over the rectangles (a histogram of their sides) gives
    both the default cell size and, per level present, an upper estimate of the
    bytes its expanded cells take. Returns the rectangles with ``_level``, the
    cell size of every level and [(level, estimated bytes)].
    """
    good = proper(rects)
    hist = _span_histogram(good, id_col)
    base = int(cell_size) if cell_size else _base_from_histogram(hist)
    if base & (base - 1):
        base = 1 << base.bit_length()  # levels are computed for power-of-two sizes
    sizes = _levels(base)
    lb = base.bit_length() - 1
    per_level = {}
    for bucket, n, b, bw, bh, bwh in hist:
        level = min(max((bucket - lb) // 4, 0), len(sizes) - 1) if bucket >= 0 else 0
        s = float(sizes[level])
        # sum over rectangles of (w/s + 2)(h/s + 2) * row bytes
        est = bwh / (s * s) + 2 * (bw + bh) / s + 4 * b
        per_level[level] = per_level.get(level, 0.0) + est
    leveled = good.withColumn("_level", _level_of(base, len(sizes) - 1))
    return leveled, sizes, sorted((lv, int(v)) for lv, v in per_level.items())


def _keyed(points: DataFrame, size: int) -> DataFrame:
    return points.withColumn("_cx", floor_div(F.col("x"), size)).withColumn("_cy", floor_div(F.col("y"), size))


def _keyed_levels(points: DataFrame, levels: list[int], sizes: list[int]) -> DataFrame:
    """One row per point and level in ``levels`` with that level's cell (_level, _cx, _cy)."""
    keys = F.array(*[
        F.struct(F.lit(lv).alias("_level"), floor_div(F.col("x"), sizes[lv]).alias("_cx"),
                 floor_div(F.col("y"), sizes[lv]).alias("_cy"))
        for lv in levels
    ])
    return points.withColumn("_k", F.explode(keys)).select(*points.columns, "_k._level", "_k._cx", "_k._cy")


def _split_levels(stats, broadcast_bytes: int):
    """Levels whose expanded rectangles together fit the broadcast budget, and the rest."""
    small, large, total = [], [], 0
    for level, est in sorted(stats, key=lambda s: s[1]):
        if total + est <= broadcast_bytes:
            small.append(level)
            total += est
        else:
            large.append(level)
    return sorted(small), sorted(large)


def _contains():
    return inside_box(F.col("x"), F.col("y"), F.col("x1"), F.col("y1"), F.col("x2"), F.col("y2"))


def _level_covers(leveled: DataFrame, levels: list[int], sizes: list[int]) -> DataFrame:
    covers = [cover_cells(leveled.where(F.col("_level") == lv), sizes[lv]) for lv in levels]
    return reduce(DataFrame.unionByName, covers)


class RectangleGrid:
    """Rectangles placed on the grid hierarchy once, for joining many point sets.

    Planning a join measures the rectangles (one aggregation); jobs that join
    several point sets against the same rectangles (incremental runs, stream
    batches) prepare the grid once and pass it instead of the DataFrame.
    """

    def __init__(self, rects: DataFrame, cell_size: int | None = None, id_col: str = "rect_id"):
        self.rects = rects
        self.columns = list(rects.columns)
        self.schema = rects.schema
        self.leveled, self.sizes, self.stats = _plan_levels(rects, cell_size, id_col)


def spatial_join(
    points: DataFrame,
    rects,
    cell_size: int | None = None,
    broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
    id_col: str = "rect_id",
    totals: str | None = None,
    copies: str | None = None,
) -> DataFrame:
    """Inner containment join of points (x, y, ...) with rectangles (rect_id, x1, y1, x2, y2, ...).

    Returns every point column followed by every rectangle column, one row per
    point row and rectangle row with the point inside the rectangle (edges
    included). Inverted rectangles and null coordinates match nothing; repeated
    rows on either side repeat in the output. The two inputs must not share
    column names. ``id_col`` names the rectangle side's identifier, whose
    length enters the size estimate when it is a string.

    One small aggregation over the rectangles measures each grid level (an
    estimated size of its expanded cells). Levels that fit the broadcast budget
    together are answered in one pass over the points with a broadcast hash
    join on (level, cell); each remaining level gets its own shuffle join of distinct points.

    ``totals`` counts the pairs of distinct locations (x, y, n) instead of listing them:
    "rectangles" gives every rectangle row that holds a point, with the points ``n`` and the
    ``locations`` inside; "locations" gives x, y and ``depth``, the rectangle rows around it,
    if there are any.

    ``copies`` names a column of ``points`` that says how many equal rows each row stands for.
    Such a row meets each rectangle once and keeps its count, so that the pairs of a crowded
    location can be stored or tagged before ``expand_copies`` repeats them.
    """
    if totals is not None:
        return _join_totals(points, rects.rects if isinstance(rects, RectangleGrid) else rects, totals)
    grid = rects if isinstance(rects, RectangleGrid) else RectangleGrid(rects, cell_size, id_col)
    leveled, sizes, stats = grid.leveled, grid.sizes, grid.stats
    rect_columns = grid.columns
    small, large = _split_levels(stats, broadcast_bytes)
    parts = []
    if small:
        cover = F.broadcast(_level_covers(leveled, small, sizes))
        keyed = _keyed_levels(points, small, sizes)
        joined = keyed.join(cover, on=["_level", "_cx", "_cy"], how="inner").where(_contains())
        parts.append(joined.select(*points.columns, *rect_columns))
    distinct = points.groupBy(*points.columns).agg(F.count(F.lit(1)).alias("_copies")) if large and copies is None else None
    for level in large:
        cover = spread(cover_cells(leveled.where(F.col("_level") == level).drop("_level"), sizes[level]), "_cx", "_cy")
        if copies is not None:
            joined = spread(_keyed(points, sizes[level]), "_cx", "_cy").join(cover, on=["_cx", "_cy"], how="inner").where(_contains())
            parts.append(joined.select(*points.columns, *rect_columns))
            continue
        for repeated, expand in ((F.col("_copies") <= EXPAND_CHUNK, expand_small), (F.col("_copies") > EXPAND_CHUNK, expand_large)):
            keyed = spread(_keyed(distinct.where(repeated), sizes[level]), "_cx", "_cy")
            joined = keyed.join(cover, on=["_cx", "_cy"], how="inner").where(_contains())
            parts.append(expand(joined.select("_copies", *points.columns, *rect_columns), "_copies").select(*points.columns, *rect_columns))
    if not parts:
        schema = T.StructType(list(points.schema.fields) + list(grid.schema.fields))
        return points.sparkSession.createDataFrame([], schema)
    return reduce(DataFrame.unionByName, parts)


def _join_totals(locations: DataFrame, rects: DataFrame, totals: str) -> DataFrame:
    if totals == "locations":
        return boxes_over_places(locations, rects).where(F.col("depth") > 0)
    if totals != "rectangles":
        raise ValueError(f"totals must be 'rectangles' or 'locations', not {totals!r}")
    corners = ["x1", "y1", "x2", "y2"]
    weighted = locations.select("x", "y", "n", F.lit(1).alias("locations"))
    sums = sums_in_boxes(weighted, proper(rects).select(*corners).distinct(), ["n", "locations"])
    return rects.join(sums.where(F.col("locations") > 0), corners).select(*rects.columns, "n", "locations")


def boxes_with_points(
    boxes: DataFrame,
    locations: DataFrame,
    cell_size: int | None = None,
    broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
    id_col: str = "rect_id",
) -> DataFrame:
    """The distinct proper boxes that contain at least one of ``locations`` (x, y).

    Boxes whose cells fit ``broadcast_bytes`` together are sent to the locations, which
    then stay where they are; each task reports a box once. More boxes are answered by
    totals, as large ones would meet every location inside them.
    """
    leveled, sizes, stats = _plan_levels(boxes, cell_size, id_col)
    small, large = _split_levels(stats, broadcast_bytes)
    places = locations.select("x", "y")
    if large:
        return _join_totals(places.withColumn("n", F.lit(1)), proper(boxes).distinct(), "rectangles").select(*boxes.columns)
    if not small:
        return boxes.limit(0)
    cover = F.broadcast(_level_covers(leveled, small, sizes))
    hits = _keyed_levels(places, small, sizes).join(cover, on=["_level", "_cx", "_cy"]).where(_contains())
    return hits.select(*boxes.columns).distinct()


def location_counts(points: DataFrame, keys=("x", "y"), weight: str | None = None) -> DataFrame:
    """Collapse repeated locations into one row with ``n`` (partial aggregation map-side).

    Many point lines repeat the same location (hot spots, default positions), so
    joins that only need counts run on distinct locations instead of raw rows.
    """
    n = F.sum(weight) if weight else F.count(F.lit(1))
    return points.groupBy(*keys).agg(n.alias("n"))
