"""Spatial jobs over delivered point files and rectangle files.

Points are the valid lines of each point file's latest delivery; rectangles are
the valid rectangle lines. Jobs that only need counts first collapse repeated
locations (``location_counts``) so that hot spots become single rows before
any join or shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from planar.functions.formatting import join_pair_line
from planar.functions.geometry import floor_div
from planar.operators import spatial as S
from planar.operators.copies import expand_copies
from planar.operators.overlaps import separate_boxes, shared_ground
from planar.session import fresh_folder, stored
from planar.sources import text
from planar.sources.points import point_lines, valid_points
from planar.sources.rectangles import CORNERS, valid_rectangles
from planar.sources.windows import (
    BOUNDS, NO_WINDOW, OK, REJECTED, default_window_id, window_args, window_bounds, with_status,
)

#: First characters of a rectangle id that split the ranking of a large window.
RANK_PREFIX = 4


def _points(spark, tables_dir, columns=("x", "y")) -> DataFrame:
    return valid_points(spark, tables_dir, "integer", columns)


def _rects(spark, tables_dir, columns=("rect_id",) + CORNERS) -> DataFrame:
    return valid_rectangles(spark, tables_dir, columns)


def join_pairs(spark: SparkSession, tables_dir: str, window=None, cell_size: int | None = None) -> DataFrame:
    """rect_id, x, y for every point (inside ``window``, if given) and containing rectangle."""
    points = S.window_filter(_points(spark, tables_dir), window)
    rects = S.rectangles_overlapping(_rects(spark, tables_dir), window)
    return S.spatial_join(points, rects, cell_size).select("rect_id", "x", "y")


def write_quarantine(spark: SparkSession, tables_dir: str, folder: str) -> None:
    """Write the rejected point lines (latest deliveries) and rectangle lines with their reasons."""
    from planar.sources.points import read_points
    from planar.sources.rectangles import read_rectangles

    read_points(spark, tables_dir).where(F.col("reason").isNotNull()).select("src", "line", "reason") \
        .write.mode(text.ERROR_IF_EXISTS).parquet(f"{folder}/points")
    read_rectangles(spark, tables_dir).where(F.col("reason").isNotNull()).select("src", "line", "reason") \
        .write.mode(text.ERROR_IF_EXISTS).parquet(f"{folder}/rectangles")


def _write_and_read_back(spark: SparkSession, tables_dir: str, pairs: DataFrame, output: str | None) -> DataFrame:
    """Write pairs as text to ``output`` (refusing an existing folder), rejected input lines to
    ``output + ".quarantine"``, and return the written lines parsed back."""
    path = output or fresh_folder(spark, "join-pairs")
    text.write_lines(pairs, join_pair_line(F.col("rect_id"), F.col("x"), F.col("y")), path, text.ERROR_IF_EXISTS)
    write_quarantine(spark, tables_dir, path.rstrip("/") + ".quarantine")
    return text.parse_pair_lines(text.read_lines(spark, path))


def spatial_join_all(spark: SparkSession, tables_dir: str, output: str | None = None, cell_size: int | None = None) -> DataFrame:
    """Pair every point with every rectangle containing it and write ``rect_id TAB (x,y)`` lines.

    The pairs are written to ``output`` (a new folder under the checkpoint root when
    not given; an existing folder is refused), rejected point and rectangle lines
    with their reasons to ``output.quarantine``, and the written lines are
    returned parsed back as rect_id, x, y.
    """
    return _write_and_read_back(spark, tables_dir, join_pairs(spark, tables_dir, None, cell_size), output)


def spatial_join_window(
    spark: SparkSession, tables_dir: str, window_id: int | None = None, output: str | None = None,
    cell_size: int | None = None,
) -> DataFrame:
    """The spatial join restricted to points inside one query window.

    A window with no bounds means the whole join; a partial window is rejected
    before anything runs. ``window_id`` defaults to the lowest id with a proper box.
    """
    if window_id is None:
        window_id = default_window_id(spark, tables_dir)
    window = window_bounds(spark, tables_dir, window_id)
    return _write_and_read_back(spark, tables_dir, join_pairs(spark, tables_dir, window, cell_size), output)


def window_filter_points(spark: SparkSession, tables_dir: str, window_id: int | None = None) -> DataFrame:
    """src, x, y of the points inside one window (edges included)."""
    if window_id is None:
        window_id = default_window_id(spark, tables_dir)
    window = window_bounds(spark, tables_dir, window_id)
    return S.window_filter(_points(spark, tables_dir, ("src", "x", "y")), window)


def rectangle_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """rect_id, x, y1, y2 for every integer x a non-inverted rectangle spans."""
    return S.rectangle_columns(_rects(spark, tables_dir))


def join_pair_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The join pairs in the text layout ``rect_id TAB (x,y)``."""
    pairs = join_pairs(spark, tables_dir)
    return pairs.select(join_pair_line(F.col("rect_id"), F.col("x"), F.col("y")).alias("line"))


def window_boxes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Windows as boxes: ``ok`` windows keep their bounds, ``no_window`` rows get an
    unbounded box; rejected windows are dropped. Columns: window_id, x1, y1, x2, y2."""
    w = with_status(window_args(spark, tables_dir)).where(F.col("status") != REJECTED)
    unbounded = F.col("status") == NO_WINDOW
    lo, hi = F.lit(-S.UNBOUNDED).cast("bigint"), F.lit(S.UNBOUNDED).cast("bigint")
    return w.select(
        "window_id",
        *[F.when(unbounded, lo if b in ("x1", "y1") else hi).otherwise(F.col(b)).alias(b) for b in BOUNDS],
    )


def spatial_join_all_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every window's join pairs at once, tagged with window_id.

    Every point location is first joined to the windows around it, then, with the list
    of its windows, to the rectangles. Pairs are repeated for equal points and for
    windows only at the end, so no join has to handle the repeated rows.
    """
    locations = S.location_counts(_points(spark, tables_dir))
    inside = S.spatial_join(locations, window_boxes(spark, tables_dir), id_col="window_id", copies="n") \
        .groupBy("x", "y", "n").agg(F.collect_list("window_id").alias("windows"))
    pairs = S.spatial_join(stored(spark, inside, "window-locations"), _rects(spark, tables_dir), copies="n")
    return expand_copies(pairs, "n").select(F.explode("windows").alias("window_id"), "rect_id", "x", "y")


def _location_depth(spark, tables_dir, locations: DataFrame) -> DataFrame:
    """x, y, depth for locations inside at least one rectangle row."""
    return S.spatial_join(locations.select("x", "y"), _rects(spark, tables_dir), totals="locations")


def window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per window: status, points inside, join pairs and distinct rectangles touched."""
    return window_counts_of(spark, tables_dir, S.location_counts(_points(spark, tables_dir)))


_WINDOW = [f"w{c}" for c in CORNERS]


def _same_window():
    return [F.col(c) == F.col(w) for c, w in zip(CORNERS, _WINDOW)]


def rectangles_in_windows(locations: DataFrame, windows: DataFrame, rects: DataFrame) -> DataFrame:
    """wx1, wy1, wx2, wy2, rect_id and the pairs ``n`` for every distinct window and the rectangles with a point in it.

    Only the ground that a window and a rectangle share is asked for its points, and
    windows with equal boxes are answered once.
    """
    boxes = S.proper(windows).select(*(F.col(c).alias(w) for c, w in zip(CORNERS, _WINDOW))).distinct()
    lines = rects.groupBy("rect_id", *CORNERS).agg(F.count(F.lit(1)).alias("lines"))
    held = S.spatial_join(locations, shared_ground(boxes, lines), totals="rectangles")
    return held.groupBy(*_WINDOW, "rect_id").agg(F.sum(F.col("n") * F.col("lines")).cast("bigint").alias("n"))


def window_counts_of(spark: SparkSession, tables_dir: str, locations: DataFrame) -> DataFrame:
    """Window counts for given point locations (x, y, n) against the stored windows and rectangles."""
    windows = window_boxes(spark, tables_dir)
    points_in = S.spatial_join(locations, windows, totals="rectangles").select("window_id", F.col("n").alias("points"))
    held = rectangles_in_windows(locations, windows, _rects(spark, tables_dir))
    pairs_in = windows.join(
        held.groupBy(*_WINDOW).agg(F.sum("n").alias("pairs"), F.count(F.lit(1)).alias("rects")), _same_window()
    ).select("window_id", "pairs", "rects")
    w = with_status(window_args(spark, tables_dir)).select("window_id", "status")
    out = w.join(points_in, "window_id", "left").join(pairs_in, "window_id", "left")
    counted = F.col("status") != REJECTED
    return out.select(
        "window_id", "status",
        *[F.when(counted, F.coalesce(F.col(c), F.lit(0))).cast("bigint").alias(c) for c in ("points", "pairs", "rects")],
    )


def window_rectangle_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per window, its rectangles ranked by the points inside both: window_id, rank, rect_id, n.

    Ties go to the rect_id that comes first. A window may hold every rectangle, so ranks
    are counted within blocks of equal ``n`` and equal first characters of the id, and
    start where the blocks before end; no task has to sort a whole window.
    """
    locations = S.location_counts(_points(spark, tables_dir))
    windows = window_boxes(spark, tables_dir)
    counts = rectangles_in_windows(locations, windows, _rects(spark, tables_dir)) \
        .withColumn("head", F.substring("rect_id", 1, RANK_PREFIX))
    block = [*_WINDOW, "n", "head"]
    before = Window.partitionBy(*_WINDOW).orderBy(F.col("n").desc(), "head").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.groupBy(*block).agg(F.count(F.lit(1)).alias("rects")) \
        .select(*block, F.coalesce(F.sum("rects").over(before), F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy(*block).orderBy("rect_id"))
    ranked = counts.withColumn("place", within).join(starts, block)
    return ranked.join(F.broadcast(windows), _same_window()).select(
        "window_id", (F.col("start") + F.col("place")).cast("int").alias("rank"), "rect_id", "n")


def points_per_rectangle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per rect_id: join pairs ``n`` and distinct point locations."""
    return rectangle_totals(S.location_counts(_points(spark, tables_dir)), _rects(spark, tables_dir))


def rectangle_totals(locations: DataFrame, rects: DataFrame) -> DataFrame:
    """Per rect_id: pairs ``n`` with the points of ``locations`` (x, y, n) and distinct locations.

    Boxes of one id may share ground, whose locations count once; they are cut into boxes
    that do not.
    """
    shapes = S.proper(rects).groupBy("rect_id", *CORNERS).agg(F.count(F.lit(1)).alias("lines"))
    per_id = shapes.groupBy("rect_id").agg(F.collect_list(F.struct(*CORNERS, "lines")).alias("boxes"))
    several = F.size("boxes") > 1
    listed = per_id.select("rect_id", F.explode("boxes").alias("b"), (~several).cast("int").alias("apart")) \
        .select("rect_id", *(f"b.{c}" for c in CORNERS), "b.lines", "apart")
    cut = separate_boxes(per_id.where(several)).select("rect_id", *CORNERS, F.lit(0).alias("lines"), F.lit(1).alias("apart"))
    held = S.spatial_join(locations, listed.unionByName(cut), totals="rectangles")
    return held.groupBy("rect_id").agg(
        F.sum(F.col("n") * F.col("lines")).cast("bigint").alias("n"),
        F.sum(F.col("locations") * F.col("apart")).cast("bigint").alias("locations"))


def _top(df: DataFrame, k: int, order) -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based rank (a distributed top-k)."""
    top = df.orderBy(*order).limit(int(k))
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_rectangles(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    ranked = _top(points_per_rectangle(spark, tables_dir), k, [F.col("n").desc(), F.col("rect_id").asc()])
    return ranked.select("rank", "rect_id", "n")


def empty_rectangles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid, non-inverted rectangle rows that contain no valid point.

    Distinct boxes are tested against distinct locations; boxes that hold a point are
    kept once, not once per point.
    """
    rects = S.proper(_rects(spark, tables_dir))
    boxes = rects.distinct()
    locations = _points(spark, tables_dir).select("x", "y").distinct()
    hit = S.boxes_with_points(boxes, locations)
    return rects.join(hit, on=["rect_id", *CORNERS], how="left_anti").select("rect_id", *CORNERS)


def coverage_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per distinct point location: point rows ``n`` and covering rectangle rows ``depth``."""
    locations = S.location_counts(_points(spark, tables_dir))
    depth = _location_depth(spark, tables_dir, locations)
    out = locations.join(depth, ["x", "y"], "left")
    return out.select("x", "y", F.col("n").cast("bigint").alias("n"),
                      F.coalesce(F.col("depth"), F.lit(0)).cast("bigint").alias("depth"))


def grid_cell_counts(spark: SparkSession, tables_dir: str, cell: int = 100) -> DataFrame:
    """Points per square cell of side ``cell`` (floor division, also for negatives)."""
    if int(cell) <= 0:
        raise ValueError("cell must be a positive integer")
    p = _points(spark, tables_dir)
    return p.groupBy(
        floor_div(F.col("x"), int(cell)).alias("cell_x"), floor_div(F.col("y"), int(cell)).alias("cell_y")
    ).agg(F.count(F.lit(1)).alias("n"))


def hot_locations(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most repeated locations with their share of all valid points."""
    locations = S.location_counts(_points(spark, tables_dir))
    total = locations.agg(F.sum("n")).scalar()
    ranked = _top(locations, k, [F.col("n").desc(), F.col("x").asc(), F.col("y").asc()])
    return ranked.select("rank", "x", "y", F.col("n").cast("bigint").alias("n"), (F.col("n") / total).alias("share"))


def pairs_per_point_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per point file (latest delivery): valid points, points inside a rectangle, pairs."""
    per_file = S.location_counts(_points(spark, tables_dir, ("src", "x", "y")), keys=("src", "x", "y"))
    depth = _location_depth(spark, tables_dir, per_file.select("x", "y").distinct())
    joined = per_file.join(depth, ["x", "y"], "left").withColumn("depth", F.coalesce("depth", F.lit(0)))
    stats = joined.groupBy("src").agg(
        F.sum("n").alias("points"),
        F.sum(F.when(F.col("depth") > 0, F.col("n")).otherwise(0)).alias("matched"),
        F.sum(F.col("n") * F.col("depth")).alias("pairs"),
    )
    files = point_lines(spark, tables_dir).select("src").distinct()
    out = files.join(stats, "src", "left")
    return out.select("src", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("points", "matched", "pairs")])


def repeated_rectangle_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rectangle ids on two or more valid lines, with the number of distinct boxes."""
    r = _rects(spark, tables_dir)
    per_box = r.groupBy("rect_id", *CORNERS).agg(F.count(F.lit(1)).alias("c"))
    per_id = per_box.groupBy("rect_id").agg(
        F.sum("c").cast("bigint").alias("lines"), F.count(F.lit(1)).cast("bigint").alias("boxes")
    )
    return per_id.where(F.col("lines") >= 2)
