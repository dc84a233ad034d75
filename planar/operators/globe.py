"""The nearest other places of every place on the globe.

Places become points of the unit sphere, so neither a pole nor the line where longitudes
start again is an edge. The space is cut into cubes, each into 64 smaller ones and so on,
until no cube holds many positions. A cube of places keeps, on the way down, only the cubes
that can hold one of the wanted neighbours: those no farther off than the far end of the
nearest cubes that hold enough places. However far the neighbours are, they are found.

Places at one position are handled once, and only the first few ids there can be
neighbours of anything, so a crowded position costs no more than another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from planar.session import stored

RADIUS_KM = 6371.0
STEP = 4
#: Cubes are not cut any more once none holds more positions than this.
FEW = 8
#: At the last level a cube is less than a metre wide.
LEVELS = 12
#: Far above the rounding errors of distances on the unit sphere, and far below a metre.
SLACK = 1e-12

POSITION = ("lat", "lon")
AXES = ("x", "y", "z")


def _normal(places: DataFrame) -> DataFrame:
    """One way to write each position: 180 for -180, longitude 0 at the poles, no negative zero."""
    lon = F.when(F.abs("lat") == 90, 0.0).when(F.col("lon") == -180, 180.0).otherwise(F.col("lon"))
    return places.select("id", (F.col("lat") + 0.0).alias("lat"), (lon + 0.0).alias("lon"))


def _on_sphere(positions: DataFrame) -> DataFrame:
    lat, lon = F.radians("lat"), F.radians("lon")
    return positions.withColumns({"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)})


def _cell(axis: str, level: int | Column) -> Column:
    """The cube of a coordinate; at level 0 the whole sphere is in one."""
    scale = F.pow(F.lit(float(STEP)), level if isinstance(level, Column) else F.lit(level)) / 2.0001
    return F.floor((F.col(axis) + 1) * scale)


def _cubes(positions: DataFrame, level: int, prefix: str) -> DataFrame:
    keys = [f"{prefix}{a}" for a in AXES]
    ends = [f(a).alias(f"{prefix}{a}_{end}") for a in AXES for f, end in ((F.min, "low"), (F.max, "high"))]
    cubes = positions.groupBy(*(_cell(a, level).alias(k) for a, k in zip(AXES, keys))).agg(F.sum(F.size("ids")).alias(f"{prefix}n"), *ends)
    return cubes.withColumns({f"{k}_up": F.floor(F.col(k) / STEP) for k in keys})


def _apart(far: bool) -> Column:
    """The least, or greatest, distance between positions of two cubes."""
    total = F.lit(0.0)
    for a in AXES:
        one, other = F.col(f"p{a}_high") - F.col(f"r{a}_low"), F.col(f"r{a}_high") - F.col(f"p{a}_low")
        gap = F.greatest(one, other) if far else F.greatest(-one, -other, F.lit(0.0))
        total = total + gap * gap
    return F.sqrt(total)


def distance_km(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """The shortest way over the sphere between two positions in degrees (the haversine formula)."""
    turn = F.abs(lon - other_lon)
    up, along = (F.sin(F.radians(angle) / 2) for angle in (lat - other_lat, F.least(turn, 360 - turn)))
    h = up * up + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * along * along
    return 2 * RADIUS_KM * F.asin(F.least(F.sqrt(h), F.lit(1.0)))


def nearest_places(spark: SparkSession, places: DataFrame, k: int) -> DataFrame:
    """id, rank, other_id and distance_km of the ``k`` nearest others of every place (id, lat, lon).

    Ids are unique, latitudes and longitudes are degrees. Equal distances go to the lower
    id. Where there are fewer than ``k`` others, all are listed.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    places = stored(spark, _normal(places), "globe-places")
    first = Window.partitionBy(*POSITION).orderBy("id")
    # The limit on the row number is applied before the shuffle too.
    low_ids = places.withColumn("row", F.row_number().over(first)).where(F.col("row") <= k + 1)
    positions = stored(spark, _on_sphere(low_ids.groupBy(*POSITION).agg(F.array_sort(F.collect_list("id")).alias("ids"))), "globe-positions")

    levels = positions.select(*AXES, F.explode(F.sequence(F.lit(0), F.lit(LEVELS))).alias("level"))
    fullest = levels.groupBy("level", *(_cell(a, F.col("level")) for a in AXES)).count().groupBy("level").agg(F.max("count").alias("most"))
    last = fullest.where(F.col("most") <= FEW).agg(F.coalesce(F.min("level"), F.lit(LEVELS))).first()[0]

    p_keys, r_keys = [f"p{a}" for a in AXES], [f"r{a}" for a in AXES]
    pairs = spark.createDataFrame([(0,) * 6], ", ".join(f"{key} bigint" for key in p_keys + r_keys))
    own = Window.partitionBy(*p_keys)
    for level in range(1, last + 1):
        up = pairs.toDF(*(f"{key}_up" for key in p_keys + r_keys))
        met = up.join(_cubes(positions, level, "p"), [f"{key}_up" for key in p_keys]).join(_cubes(positions, level, "r"), [f"{key}_up" for key in r_keys])
        apart = met.select(*p_keys, *r_keys, "rn", _apart(False).alias("near"), _apart(True).alias("far"))
        reached = apart.withColumn("held", F.sum("rn").over(own.orderBy("far")))
        bound = F.coalesce(F.min(F.when(F.col("held") > k, F.col("far"))).over(own), F.lit(float("inf")))
        pairs = stored(spark, reached.withColumn("bound", bound).where(F.col("near") <= F.col("bound") + SLACK).select(*p_keys, *r_keys), "globe-cubes")

    at = positions.select(*POSITION, *(_cell(a, last).alias(f"p{a}") for a in AXES))
    others = positions.select(F.col("lat").alias("other_lat"), F.col("lon").alias("other_lon"), "ids", *(_cell(a, last).alias(f"r{a}") for a in AXES))
    away = distance_km(F.col("lat"), F.col("lon"), F.col("other_lat"), F.col("other_lon"))
    found = pairs.join(at, p_keys).join(others, r_keys).select(*POSITION, away.alias("distance_km"), F.explode("ids").alias("other_id"))
    by_distance = Window.partitionBy(*POSITION).orderBy("distance_km", "other_id")
    near = found.withColumn("row", F.row_number().over(by_distance)).where(F.col("row") <= k + 1).groupBy(*POSITION).agg(
        F.array_sort(F.collect_list(F.struct("distance_km", "other_id"))).alias("near"))
    listed = places.join(near, list(POSITION)).select("id", F.posexplode(F.slice(F.filter("near", lambda o: o["other_id"] != F.col("id")), 1, k)).alias("at", "other"))
    return listed.select("id", (F.col("at") + 1).alias("rank"), "other.other_id", "other.distance_km")
