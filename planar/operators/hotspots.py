"""Scores that tell crowded and deserted places from chance (the Getis-Ord Gi* statistic).

The plane is cut into square cells and each cell into days. The points of such a cube and
of the cubes around it are held against what as many cubes hold on average. Points are
counted per cube before anything moves, so the work behind that grows with the map and
the days, not with the points.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from planar.functions.geometry import floor_div
from planar.session import stored

#: Coordinates of the map run from 1 to this.
MAP_SIDE = 10_000


def _steps(name: str, end: int) -> Column:
    """The value of a column and those one step away, from 0 to before ``end``."""
    return F.sequence(F.greatest(F.col(name) - 1, F.lit(0)), F.least(F.col(name) + 1, F.lit(end - 1)))


def _width(name: str, end: int) -> Column:
    return F.least(F.col(name) + 1, F.lit(end - 1)) - F.greatest(F.col(name) - 1, F.lit(0)) + 1


def hot_spot_scores(spark: SparkSession, points: DataFrame, cell: int) -> DataFrame:
    """day, cell_x, cell_y, n, around and score of every cube, for ``points`` (x, y, day).

    Points off the map are left out. Only days with a point count, and each is next to the
    listed day before and after it. ``around`` counts the points of a cube and its
    neighbours in all three directions. ``score`` is null where nothing can stand out:
    if all cubes hold the same, or if a cube's neighbourhood is the whole map.
    """
    if cell < 1 or MAP_SIDE % cell:
        raise ValueError(f"cell must divide {MAP_SIDE}, not {cell}")
    side = MAP_SIDE // cell
    on_map = points.where(F.col("x").between(1, MAP_SIDE) & F.col("y").between(1, MAP_SIDE))
    counts = stored(spark, on_map.groupBy("day", floor_div(F.col("x") - 1, cell).alias("cell_x"), floor_div(F.col("y") - 1, cell).alias("cell_y")).agg(
        F.count("*").alias("n")), "cube-counts")
    # The calendar is short, however many points there are.
    days = [r["day"] for r in counts.select("day").distinct().orderBy("day").collect()]
    if not days:
        return counts.select("day", "cell_x", "cell_y", "n", F.lit(0).cast("bigint").alias("around"), F.lit(None).cast("double").alias("score"))
    calendar = F.broadcast(spark.createDataFrame(list(enumerate(days)), "day_no bigint, day date"))

    axes = {"day_no": len(days), "cell_x": side, "cell_y": side}
    nearby = counts.join(calendar, "day").select("day_no", "cell_x", "cell_y", "n")
    for name, end in axes.items():
        # One direction after the other: a cube sends 3 + 3 + 3 rows rather than 27.
        shares = nearby.select(*(c for c in axes if c != name), "n", F.explode(_steps(name, end)).alias(name))
        nearby = shares.groupBy(*axes).agg(F.sum("n").alias("n"))
    cubes = spark.range(len(days) * side * side).select(
        floor_div(F.col("id"), side * side).alias("day_no"), floor_div(F.col("id") % (side * side), side).alias("cell_x"), (F.col("id") % side).alias("cell_y"))
    table = stored(spark, cubes.join(calendar, "day_no").join(counts, ["day", "cell_x", "cell_y"], "left").join(
        nearby.withColumnRenamed("n", "around"), list(axes), "left").fillna(0, ["n", "around"]), "cube-sums")

    total = len(days) * side * side
    mean, spread, least, most = table.agg(F.avg("n"), F.stddev_pop("n"), F.min("n"), F.max("n")).first()
    width = _width("day_no", len(days)) * _width("cell_x", side) * _width("cell_y", side)
    w = width.cast("double")
    chance = F.lit(float(spread)) * F.sqrt((total * w - w * w) / F.lit(float(max(total - 1, 1))))
    score = F.when((width < total) & F.lit(least < most), F.try_divide(F.col("around") - F.lit(float(mean)) * w, chance))
    return table.select("day", "cell_x", "cell_y", "n", "around", score.alias("score"))
