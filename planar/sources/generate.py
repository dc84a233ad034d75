"""Distributed generators of synthetic inputs: points, rectangles and seed centres.

Every value is drawn from a hash of (seed, row id, draw tag), so the output
depends only on the parameters, never on partitioning or task retries (unlike
``rand(seed)``, whose sequence follows the partition layout). Ranges follow the
original workload: points uniform on [1, 10000]^2; rectangles with a lower-left
corner in [1, 9995] x [1, 9980], width 1-5 and height 1-20; seed centres
uniform on [0, 9999]^2.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def uniform_int(seed: int, tag: int, low: int, high: int, row: Column | None = None) -> Column:
    """An integer uniform on [low, high] drawn from a hash of (seed, row id, tag)."""
    row = F.col("id") if row is None else row
    return F.pmod(F.xxhash64(F.lit(int(seed)), row, F.lit(int(tag))), F.lit(high - low + 1)) + F.lit(low)


def generate_points(spark: SparkSession, n: int = 15_000_000, seed: int = 2000, partitions: int | None = None) -> DataFrame:
    """``n`` points (x, y BIGINT) uniform on [1, 10000]^2."""
    ids = spark.range(0, n, numPartitions=partitions) if partitions else spark.range(0, n)
    return ids.select(uniform_int(seed, 1, 1, 10000).alias("x"), uniform_int(seed, 2, 1, 10000).alias("y"))


def generate_rectangles(spark: SparkSession, n: int = 1_000_000, seed: int = 2000, partitions: int | None = None) -> DataFrame:
    """``n`` rectangles ``r1``..``rn`` as (rect_id, x1, y1, x2, y2)."""
    ids = spark.range(1, n + 1, numPartitions=partitions) if partitions else spark.range(1, n + 1)
    x1, y1 = uniform_int(seed, 3, 1, 9995), uniform_int(seed, 4, 1, 9980)
    return ids.select(
        F.concat(F.lit("r"), F.col("id").cast("string")).alias("rect_id"),
        x1.alias("x1"), y1.alias("y1"),
        (x1 + uniform_int(seed, 5, 1, 5)).alias("x2"), (y1 + uniform_int(seed, 6, 1, 20)).alias("y2"),
    )


def seed_centroids(spark: SparkSession, k: int, seed: int, low: int = 0, high: int = 9999) -> DataFrame:
    """``k`` seed centres with ids 1..k at integer positions uniform on [low, high]^2."""
    return spark.range(1, k + 1).select(
        F.col("id").cast("int").alias("cluster_id"),
        uniform_int(seed, 7, low, high).cast("double").alias("cx"),
        uniform_int(seed, 8, low, high).cast("double").alias("cy"),
    )


def as_point_lines(points: DataFrame, src: str = "generated/points.txt") -> DataFrame:
    """Generated points laid out as ``point_lines`` rows (one delivery of one file)."""
    return points.select(
        F.lit(src).alias("src"), F.lit("2026-03-01 00:00:00").cast("timestamp").alias("landed_at"),
        F.concat_ws(",", F.col("x").cast("string"), F.col("y").cast("string")).alias("line"),
    )


def as_rect_lines(rects: DataFrame, src: str = "generated/rects.txt") -> DataFrame:
    """Generated rectangles laid out as ``rect_lines`` rows."""
    return rects.select(
        F.lit(src).alias("src"),
        F.concat_ws(",", "rect_id", *[F.col(c).cast("string") for c in ("x1", "y1", "x2", "y2")]).alias("line"),
    )
