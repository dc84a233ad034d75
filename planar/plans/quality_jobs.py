"""Data-quality reports over the delivered line files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planar.functions import parsing as P
from planar.sources.points import latest_deliveries, parse_point_lines, point_lines
from planar.sources.rectangles import parse_rect_lines
from planar.sources.tables import RECT_LINES, raw_table


def _count(reason: str | None):
    cond = F.col("reason").isNull() if reason is None else (F.col("reason") == reason)
    return F.count_if(cond).cast("bigint")


def point_line_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per point file: deliveries, lines of the latest delivery, valid lines and rejections by reason."""
    raw = point_lines(spark, tables_dir, latest_only=False)
    deliveries = raw.groupBy("src").agg(F.count_distinct("landed_at").cast("bigint").alias("deliveries"))
    parsed = parse_point_lines(latest_deliveries(raw), "integer")
    per_file = parsed.groupBy("src").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"), _count(None).alias("valid"),
        _count(P.BLANK).alias("blank"), _count(P.TOO_FEW_FIELDS).alias("too_few_fields"),
        _count(P.BAD_NUMBER).alias("bad_number"),
    )
    return deliveries.join(per_file, "src").select(
        "src", "deliveries", "lines", "valid", "blank", "too_few_fields", "bad_number"
    )


def rect_line_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per rectangle file: lines, valid, inverted (among valid) and rejections by reason."""
    parsed = parse_rect_lines(raw_table(spark, tables_dir, RECT_LINES).select("src", "line"))
    inverted = F.col("reason").isNull() & ((F.col("x1") > F.col("x2")) | (F.col("y1") > F.col("y2")))
    return parsed.groupBy("src").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"), _count(None).alias("valid"),
        F.count_if(inverted).cast("bigint").alias("inverted"),
        _count(P.BLANK).alias("blank"), _count(P.TOO_FEW_FIELDS).alias("too_few_fields"),
        _count(P.EMPTY_ID).alias("empty_id"), _count(P.BAD_NUMBER).alias("bad_number"),
    )


def redelivered_point_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Point files delivered more than once, their first and last landing and whether all deliveries match.

    Deliveries are compared exactly as multisets of lines: every line must occur
    in every delivery of the file, the same number of times.
    """
    raw = point_lines(spark, tables_dir, latest_only=False)
    files = raw.groupBy("src").agg(
        F.count_distinct("landed_at").cast("bigint").alias("deliveries"),
        F.min("landed_at").alias("first_landed"), F.max("landed_at").alias("last_landed"),
    ).where(F.col("deliveries") >= 2)
    # Most files land once; their lines leave before anything is grouped.
    again = raw.join(F.broadcast(files.select("src")), "src", "left_semi")
    per_delivery_line = again.groupBy("src", "landed_at", "line").agg(F.count(F.lit(1)).alias("c"))
    per_line = per_delivery_line.groupBy("src", "line").agg(
        F.count(F.lit(1)).alias("in_deliveries"), F.min("c").alias("lo"), F.max("c").alias("hi")
    )
    mismatched = per_line.join(files.select("src", "deliveries"), "src").where(
        (F.col("in_deliveries") != F.col("deliveries")) | (F.col("lo") != F.col("hi"))
    ).select("src").distinct()
    return files.join(mismatched.withColumn("differs", F.lit(True)), "src", "left").select(
        "src", "deliveries", "first_landed", "last_landed", F.col("differs").isNull().alias("same_content")
    )
