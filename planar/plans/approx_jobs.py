"""Approximate and sampling jobs: sketches with stated error bounds, in bounded memory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planar.operators import clustering as C
from planar.operators.copies import expand_copies
from planar.plans.kmeans_jobs import clustering_points, _seeds
from planar.sources.points import point_lines, valid_point_rows, valid_points

# HyperLogLog sketch size (log2 of the register count) for distinct locations:
# 2^16 registers give a relative standard error near 0.4 %, so a 2 % error is
# about five standard errors away.
LG_CONFIG_K = 16
# percentile_approx accuracy: rank error at most N / ACCURACY.
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.5, 0.9, 0.99, 0.999)


def approx_distinct_locations(spark: SparkSession, tables_dir: str, lg_config_k: int = LG_CONFIG_K) -> DataFrame:
    """Estimated distinct point locations (one-pass HyperLogLog sketch) and the exact number of valid points.

    The sketch is built per task and merged, so memory stays fixed whatever the
    number of points; repeated points and re-delivered files do not change it.
    """
    pts = valid_points(spark, tables_dir, "integer", ("x", "y"))
    return pts.agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64("x", "y"), lg_config_k)).cast("double").alias("estimate"),
        F.count(F.lit(1)).alias("points"),
    )


# Least share that the frequent-items summary takes; below it every location is counted.
MIN_SUPPORT = 0.0001


def approx_hot_locations(spark: SparkSession, tables_dir: str, s: float = 0.01) -> DataFrame:
    """Locations holding at least a share ``s`` of all valid points, found in bounded memory.

    Pass 1 keeps a frequent-items summary of at most about 2/s locations per task
    (Misra-Gries style, no false negatives above s/2). Pass 2 counts only those
    candidates exactly; the candidate list is bounded by 2/s, so it is shipped
    to the tasks as a literal. Locations with count >= s * N are reported with
    their exact count as the estimate.
    """
    if not 0 < s <= 1:
        raise ValueError("s must be in (0, 1]")
    pts = valid_points(spark, tables_dir, "integer", ("x", "y")).withColumn(
        "loc", F.concat_ws(",", F.col("x").cast("string"), F.col("y").cast("string"))
    )
    if s / 2 < MIN_SUPPORT:
        counts = pts.groupBy("x", "y").agg(F.count(F.lit(1)).alias("n"))
        total = counts.agg(F.sum("n")).scalar()
        return counts.where(F.col("n") >= F.lit(s) * total).select("x", "y", F.col("n").cast("double").alias("estimate"))
    candidates = pts.stat.freqItems(["loc"], support=s / 2).first()[0] or []
    is_candidate = F.col("loc").isin(list(candidates)) if candidates else F.lit(False)
    counted = pts.groupBy(F.when(is_candidate, F.col("loc")).alias("cand")).agg(F.count(F.lit(1)).alias("n"))
    total = counted.agg(F.sum("n")).scalar()
    hot = counted.where(F.col("cand").isNotNull() & (F.col("n") >= F.lit(s) * total))
    parts = F.split("cand", ",")
    return hot.select(
        parts.getItem(0).cast("bigint").alias("x"), parts.getItem(1).cast("bigint").alias("y"),
        F.col("n").cast("double").alias("estimate"),
    )


def approx_distance_quantiles(spark: SparkSession, tables_dir: str, set_id: int | None = None,
                              accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Quantiles 0.5, 0.9, 0.99 and 0.999 of the distance from each point to its nearest seed centre."""
    _, centres = _seeds(spark, tables_dir, set_id)
    dist = C.assign_nearest(clustering_points(spark, tables_dir).select("x", "y"), centres)
    qs = F.percentile_approx("distance", list(QUANTILES), accuracy)
    row = dist.agg(qs.alias("d"))
    return row.select(F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in QUANTILES]).alias("q"), F.col("d").alias("distance"))).alias("z")).select(
        F.col("z.q").alias("q"), F.col("z.distance").alias("distance")
    )


def sample_point_lines(spark: SparkSession, tables_dir: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Each valid point kept independently with probability ``fraction``; reproducible for a seed.

    Identical lines of a file are numbered copy 1, 2, ... and each copy draws
    its own uniform number from a hash of (seed, src, line, copy), so the sample
    does not depend on partitioning and repeated lines are sampled independently.
    """
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be in (0, 1]")
    # Coordinates follow from the line, so only sampled lines are parsed and groups stay narrow.
    groups = point_lines(spark, tables_dir).groupBy("src", "line").agg(F.count(F.lit(1)).alias("c"))
    copies = expand_copies(groups, "c")
    u = F.pmod(F.xxhash64(F.lit(int(seed)), "src", "line", "copy"), F.lit(1 << 53)) / float(1 << 53)
    return valid_point_rows(copies.where(u < F.lit(float(fraction)))).select("src", "x", "y")
