"""Seed-centroid files ``id,x,y`` (commas or tabs), validated as a whole set.

A seed file is one k-means start. It is accepted only when every non-blank line
holds an integer id and two decimal coordinates, no id repeats (ids compare as
integers, so ``01`` repeats ``1``) and at least one line remains. A rejected set
stops the job before anything is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from planar.functions import parsing as P
from planar.sources.tables import SEED_LINES, raw_table

EMPTY = "empty"
MALFORMED_LINE = "malformed_line"
REPEATED_ID = "repeated_id"

CENTRE_SCHEMA = T.StructType([
    T.StructField("cluster_id", T.IntegerType(), False),
    T.StructField("cx", T.DoubleType(), False),
    T.StructField("cy", T.DoubleType(), False),
])


class SeedSetRejected(ValueError):
    """The chosen seed file cannot start a k-means run."""


def parse_seed_lines(lines: DataFrame) -> DataFrame:
    """Per line: ``blank``, ``ok`` and the parsed ``cluster_id``, ``cx``, ``cy``."""
    steps = lines.withColumn("_p", P.pieces(F.col("line"), "[,\t]"))
    for i, name in enumerate(("_i", "_x", "_y")):
        steps = steps.withColumn(name, F.trim(F.col("_p").getItem(i)))
    steps = steps.withColumn("_cid", F.col("_i").try_cast("int"))
    ok = (
        (F.size("_p") >= 3) & F.col("_i").rlike(P.INTEGER_ANY) & F.col("_cid").isNotNull()
        & F.col("_x").rlike(P.DECIMAL) & F.col("_y").rlike(P.DECIMAL)
    )
    return (
        steps.withColumn("blank", P.is_blank(F.col("line")))
        .withColumn("ok", ok)
        .withColumn("cluster_id", F.when(F.col("ok"), F.col("_cid")))
        .withColumn("cx", F.when(F.col("ok"), F.col("_x").try_cast("double")))
        .withColumn("cy", F.when(F.col("ok"), F.col("_y").try_cast("double")))
        .drop("_p", "_i", "_x", "_y", "_cid")
    )


def validate_seed_sets(lines: DataFrame) -> DataFrame:
    """One row per set_id: k (non-blank lines), valid and the rejection reason."""
    parsed = parse_seed_lines(lines).where(~F.col("blank"))
    per_set = parsed.groupBy("set_id").agg(
        F.count("*").alias("k"),
        F.count_if(~F.col("ok")).alias("malformed"),
        F.count_distinct("cluster_id").alias("ids"),
    )
    all_sets = lines.select("set_id").distinct()
    stats = all_sets.join(per_set, "set_id", "left").fillna(0, ["k", "malformed", "ids"])
    reason = P.first_reason(
        (F.col("k") == 0, EMPTY),
        (F.col("malformed") > 0, MALFORMED_LINE),
        (F.col("ids") < F.col("k"), REPEATED_ID),
    )
    return stats.select(
        "set_id",
        F.col("k").cast("bigint").alias("k"),
        reason.isNull().alias("valid"),
        reason.alias("reason"),
    )


def seed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw_table(spark, tables_dir, SEED_LINES).select("set_id", "line")


def seed_set_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which seed files a k-means run accepts, and why the others are rejected."""
    return validate_seed_sets(seed_lines(spark, tables_dir))


def accepted_set_ids(spark: SparkSession, tables_dir: str) -> list[int]:
    rows = seed_set_validation(spark, tables_dir).where("valid").select("set_id").collect()
    return sorted(int(r[0]) for r in rows)


def default_set_id(spark: SparkSession, tables_dir: str) -> int:
    """The lowest accepted set_id."""
    ids = accepted_set_ids(spark, tables_dir)
    if not ids:
        raise SeedSetRejected("no seed set is accepted")
    return ids[0]


def load_centres(lines: DataFrame, set_id: int | None = None) -> list[tuple[int, float, float]]:
    """Validate one seed file and return its centres as (cluster_id, cx, cy), by id.

    ``lines`` has a ``line`` column (and ``set_id`` when ``set_id`` is given).
    The validation runs in Spark; only the K accepted centres reach the driver.
    """
    if set_id is not None:
        lines = lines.where(F.col("set_id") == F.lit(set_id))
    parsed = parse_seed_lines(lines.select("line")).where(~F.col("blank"))
    stats = parsed.agg(
        F.count("*").alias("k"),
        F.count_if(~F.col("ok")).alias("malformed"),
        F.count_distinct("cluster_id").alias("ids"),
    ).first()
    label = f"seed set {set_id}" if set_id is not None else "seed file"
    if stats["k"] == 0:
        raise SeedSetRejected(f"{label} is empty")
    if stats["malformed"] > 0:
        raise SeedSetRejected(f"{label} has {stats['malformed']} malformed line(s)")
    if stats["ids"] < stats["k"]:
        raise SeedSetRejected(f"{label} repeats a cluster id")
    rows = parsed.select("cluster_id", "cx", "cy").collect()
    return sorted((int(r[0]), float(r[1]), float(r[2])) for r in rows)


def checked_centres(centres) -> list[tuple[int, float, float]]:
    """``centres`` by id; none at all or a repeated id is refused, as in a seed file."""
    found = sorted((int(cid), float(x), float(y)) for cid, x, y in centres)
    if not found:
        raise SeedSetRejected("no centres given")
    if len({c[0] for c in found}) < len(found):
        raise SeedSetRejected("the given centres repeat a cluster id")
    return found


def read_centre_files(spark: SparkSession, path: str) -> list[tuple[int, float, float]]:
    """Centres from a text file or folder of ``id,x,y`` lines, such as a round's snapshot."""
    return load_centres(spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", "line"))


def centres_frame(spark: SparkSession, centres) -> DataFrame:
    """A small DataFrame (cluster_id INT, cx, cy) of driver-side centres."""
    return spark.createDataFrame([tuple(c) for c in centres], CENTRE_SCHEMA)


def read_seed_centroids(spark: SparkSession, tables_dir: str, set_id: int | None = None) -> DataFrame:
    """The centres of one accepted seed file; raises for a rejected one.

    ``set_id`` defaults to the lowest accepted set.
    """
    if set_id is None:
        set_id = default_set_id(spark, tables_dir)
    return centres_frame(spark, load_centres(seed_lines(spark, tables_dir), set_id))
