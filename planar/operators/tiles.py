"""Points stored in square tiles of bounded size, so that a window reads only the tiles it touches.

A tile has a side of 1, 2, 4, ... up to ``LARGEST`` and a place in the grid of that side.
Crowded areas are split into smaller tiles: every point belongs to the largest tile
around it that holds few enough points. Each tile is a folder of the stored table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from planar.functions.geometry import inside_box
from planar.operators.spatial import location_counts
from planar.session import stored

LARGEST_LEVEL = 14
LARGEST = 1 << LARGEST_LEVEL
#: Points are first counted in tiles of this level.
SMALL_LEVEL = 4
TILE = ["side", "tile_x", "tile_y"]
#: Rows that one task writes of a tile; only a single position can hold more than a tile should.
ROWS_PER_FILE = 1_000_000


def _on_levels(places: DataFrame, levels: Column) -> DataFrame:
    """Each row once per level, with the tile of that level around it; shifts round towards minus infinity."""
    at = F.col("level")
    return places.withColumn("level", F.explode(levels)).withColumns(
        {"tile_x": F.call_function("shiftright", F.col("x"), at), "tile_y": F.call_function("shiftright", F.col("y"), at)})


def plan_tiles(spark: SparkSession, points: DataFrame, max_points: int) -> DataFrame:
    """side, tile_x, tile_y and n of the tiles that the points (x, y) belong to."""
    if max_points < 1:
        raise ValueError("max_points must be a positive integer")
    keys = ["level", "tile_x", "tile_y"]
    shift = lambda c: F.call_function("shiftright", F.col(c), F.lit(SMALL_LEVEL)).alias(c)
    small = stored(spark, points.groupBy(shift("x"), shift("y")).agg(F.count(F.lit(1)).alias("n")), "small-tiles")
    # Larger tiles are added up from small ones; only crowded small tiles are looked into.
    upper = _on_levels(small, F.sequence(F.lit(0), F.lit(LARGEST_LEVEL - SMALL_LEVEL))).groupBy(*keys).agg(F.sum("n").alias("n")) \
        .withColumn("level", F.col("level") + SMALL_LEVEL)
    inside = small.where(F.col("n") > max_points).select(F.col("x").alias("up_x"), F.col("y").alias("up_y"))
    crowd = points.join(inside, [shift("x") == F.col("up_x"), shift("y") == F.col("up_y")], "left_semi")
    lower = _on_levels(location_counts(crowd), F.sequence(F.lit(0), F.lit(SMALL_LEVEL - 1))).groupBy(*keys).agg(F.sum("n").alias("n"))
    counts = stored(spark, upper.unionByName(lower), "tile-counts")
    # A tile is in use if it is small enough and the one around it is not.
    crowded = counts.where((F.col("n") > max_points) & (F.col("level") > 0)).select(
        (F.col("level") - 1).alias("level"), F.col("tile_x").alias("up_x"), F.col("tile_y").alias("up_y"))
    fitting = counts.where((F.col("n") <= max_points) | (F.col("level") == 0)).withColumns(
        {"up_x": F.shiftright("tile_x", 1), "up_y": F.shiftright("tile_y", 1)})
    split = fitting.where(F.col("level") < LARGEST_LEVEL).join(crowded, ["level", "up_x", "up_y"], "left_semi")
    used = split.unionByName(fitting.where(F.col("level") == LARGEST_LEVEL))
    return stored(spark, used.select(F.call_function("shiftleft", F.lit(1), F.col("level")).alias("side"), "tile_x", "tile_y", "n"), "tiles")


def store_tiles(spark: SparkSession, points: DataFrame, folder: str, max_points: int) -> DataFrame:
    """Write ``points`` (x, y and other columns) by tile to ``folder``, which must not exist; returns the tiles.

    Only the sizes of tiles in use are tried for each point. The tiles are few next to the
    points, and Spark sends them to the points if their stored size allows it.
    """
    tiles = plan_tiles(spark, points, max_points)
    levels = [r["side"].bit_length() - 1 for r in tiles.select("side").distinct().collect()]
    parts = F.ceil(F.col("n") / ROWS_PER_FILE)
    placed = _on_levels(points, F.array(*(F.lit(level) for level in sorted(levels))).cast("array<int>")).withColumn(
        "side", F.call_function("shiftleft", F.lit(1), F.col("level"))).join(tiles, TILE)
    spread = placed.withColumn("part", F.pmod(F.xxhash64(*points.columns, F.monotonically_increasing_id()), parts))
    spread.repartition(*TILE, "part").select(*points.columns, *TILE).write.partitionBy(*TILE).parquet(folder)
    return tiles


def window_points(spark: SparkSession, folder: str, window: tuple[int, int, int, int]) -> DataFrame:
    """The stored points inside an inclusive box (x1, y1, x2, y2), read from the tiles that it touches."""
    x1, y1, x2, y2 = (F.lit(int(v)).cast("bigint") for v in window)
    stored_points = spark.read.parquet(folder)
    side = F.col("side").cast("bigint")
    touched = (F.col("tile_x") * side <= x2) & ((F.col("tile_x") + 1) * side > x1) & (F.col("tile_y") * side <= y2) & ((F.col("tile_y") + 1) * side > y1)
    return stored_points.where(touched & inside_box(F.col("x"), F.col("y"), x1, y1, x2, y2)).drop(*TILE)
