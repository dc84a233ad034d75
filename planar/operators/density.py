"""Clusters of points by density: places with enough points around them, and chains of such places.

The plane is cut into cells so small that all places in one are neighbours. A cell with
enough points holds core places only, and one with too few in reach holds none; only the
places of the cells in between have their neighbours counted. The core places of a cell
belong together, so clusters are connected components of cells, not of places.

Coordinates are whole numbers. A cell therefore holds a bounded number of distinct places,
however many points the data have, and no task meets more than that at once.
"""

from __future__ import annotations

from fractions import Fraction
from math import floor, isqrt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from planar.functions.geometry import floor_div, squared_distance
from planar.operators.components import connected_components
from planar.session import stored

CELL = ["cx", "cy"]


class Neighbourhood:
    """Cells for a given distance, and the offsets of those that a place's neighbours can be in."""

    def __init__(self, eps: float):
        self.square = floor(Fraction(eps) ** 2)
        self.side = isqrt(self.square // 2) + 1
        gap = lambda k: max(0, (abs(k) - 1) * self.side + 1) if k else 0
        reach = range(-isqrt(self.square) - 1, isqrt(self.square) + 2)
        near = [k for k in reach if gap(k) ** 2 <= self.square]
        self.offsets = [(i, j) for i in near for j in near if gap(i) ** 2 + gap(j) ** 2 <= self.square]

    def cells(self, places: DataFrame) -> DataFrame:
        return places.withColumns({"cx": floor_div(F.col("x"), self.side), "cy": floor_div(F.col("y"), self.side)})

    def spread(self, rows: DataFrame, offsets: list[tuple[int, int]] | None = None) -> DataFrame:
        """Each row once for every cell in reach of its own, with that cell in place of its own and the step taken."""
        steps = F.array(*(F.struct(F.lit(i).alias("dx"), F.lit(j).alias("dy")) for i, j in offsets or self.offsets))
        return rows.withColumn("step", F.explode(steps)).withColumns({"cx": F.col("cx") + F.col("step.dx"), "cy": F.col("cy") + F.col("step.dy")})

    def pairs(self, places: DataFrame, others: DataFrame) -> DataFrame:
        """Every place with each of ``others`` (ox, oy, ...) that is near enough, and the ``square`` of their distance."""
        square = squared_distance(F.col("x"), F.col("y"), F.col("ox"), F.col("oy"))
        return self.spread(places).join(others, CELL).withColumn("square", square).where(F.col("square") <= self.square)


def _core_places(near: Neighbourhood, places: DataFrame, min_points: int) -> DataFrame:
    cells = places.groupBy(*CELL).agg(F.sum("n").alias("own"))
    around = near.spread(cells).groupBy(*CELL).agg(F.sum("own").alias("around"))
    cells = cells.join(around, CELL).where(F.col("around") >= min_points)
    dense = F.col("own") >= min_points
    open_places = places.join(cells.where(~dense), CELL, "left_semi").select("x", "y", *CELL)
    counts = near.pairs(open_places, places.select(F.col("x").alias("ox"), F.col("y").alias("oy"), "n", *CELL)).groupBy("x", "y").agg(F.sum("n").alias("points"))
    return near.cells(counts.where(F.col("points") >= min_points).select("x", "y")).unionByName(
        places.join(cells.where(dense), CELL, "left_semi").select("x", "y", *CELL))


def _touching(near: Neighbourhood) -> Column:
    """Whether core places of two cells are near enough.

    The nearest places of two cells side by side are the outermost of their lines, so
    those stand for all; of cells one above the other, the outermost of their columns.
    """
    def close(mine: str, theirs: str, edge: str, other_edge: str) -> Column:
        return F.exists(mine, lambda a: F.exists(theirs, lambda b: squared_distance(a["at"], a[edge], b["at"], b[other_edge]) <= near.square))
    return F.when(F.col("step.dx") > 0, close("lines", "other_lines", "high", "low")).otherwise(close("columns", "other_columns", "high", "low"))


def _cell_components(spark: SparkSession, near: Neighbourhood, core: DataFrame) -> DataFrame:
    """cx, cy and the least core place of the cluster that the cell's core places belong to."""
    def edges(across: str, along: str, name: str) -> DataFrame:
        ends = core.groupBy(*CELL, F.col(across).alias("at")).agg(F.min(along).alias("low"), F.max(along).alias("high"))
        return ends.groupBy(*CELL).agg(F.collect_list(F.struct("at", "low", "high")).alias(name))

    least = core.groupBy(*CELL).agg(F.min(F.struct("x", "y")).alias("least"))
    cells = stored(spark, edges("y", "x", "lines").join(edges("x", "y", "columns"), CELL).join(least, CELL).withColumn(
        "id", F.monotonically_increasing_id()), "core-cells")
    ahead = [(i, j) for i, j in near.offsets if (i, j) > (0, 0)]
    if not ahead:
        return cells.select(*CELL, "least")
    others = cells.select(*CELL, F.col("id").alias("b"), F.col("lines").alias("other_lines"), F.col("columns").alias("other_columns"))
    links = near.spread(cells.drop("least"), ahead).join(others, CELL).where(_touching(near)).select(F.col("id").alias("a"), "b")
    found = cells.join(connected_components(spark, links).withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    firsts = found.groupBy("component").agg(F.min("least").alias("first"))
    return found.join(firsts, "component").select(*CELL, F.col("first").alias("least"))


def density_clusters(spark: SparkSession, locations: DataFrame, eps: float, min_points: int) -> DataFrame:
    """x, y, n, core, cluster_x and cluster_y for every row of ``locations`` (distinct whole x, y with n).

    A location is core when at least ``min_points`` points, its own included, lie within
    ``eps`` of it. Core locations within ``eps`` of each other share a cluster, named by
    the core location of least x, then y. Other locations join the cluster of the nearest
    core location within ``eps`` (ties to the least x, then y), or are noise with nulls.
    """
    if eps < 0:
        raise ValueError("eps must not be negative")
    near = Neighbourhood(eps)
    places = stored(spark, near.cells(locations.select("x", "y", "n")), "density-places")
    core = stored(spark, _core_places(near, places, min_points), "density-core")
    clusters = stored(spark, _cell_components(spark, near, core), "density-clusters")
    members = core.join(clusters, CELL).select("x", "y", F.lit(True).alias("core"), F.col("least").alias("cluster"))
    # Only places in reach of a core cell can be on the edge of a cluster.
    close = near.spread(clusters.select(*CELL)).select(*CELL).distinct()
    outer = places.join(close, CELL, "left_semi").join(core, ["x", "y"], "left_anti").select("x", "y", *CELL)
    nearest = near.pairs(outer, core.select(F.col("x").alias("ox"), F.col("y").alias("oy"), *CELL)).groupBy("x", "y").agg(
        F.min(F.struct("square", "ox", "oy")).alias("to"))
    joined = nearest.select("x", "y", F.col("to.ox").alias("ox"), F.col("to.oy").alias("oy")).withColumns(
        {"cx": floor_div(F.col("ox"), near.side), "cy": floor_div(F.col("oy"), near.side)}).join(clusters, CELL).select(
        "x", "y", F.lit(False).alias("core"), F.col("least").alias("cluster"))
    return places.join(members.unionByName(joined), ["x", "y"], "left").select(
        "x", "y", "n", F.coalesce("core", F.lit(False)).alias("core"), F.col("cluster.x").alias("cluster_x"), F.col("cluster.y").alias("cluster_y"))
