"""Point lines: keep each file's latest delivery, then parse ``x,y`` with a reason.

Delivered point files may land more than once (same ``src``, later
``landed_at``); only the latest delivery of a file counts. The few superseded
deliveries are found from two narrow columns and removed by a broadcast anti
join, so the lines themselves are not shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planar.functions import parsing as P
from planar.sources.tables import POINT_LINES, raw_table


# Superseded deliveries that are broadcast at most; more are removed by a shuffle join.
MAX_SUPERSEDED = 50_000


def latest_deliveries(lines: DataFrame, max_superseded: int = MAX_SUPERSEDED) -> DataFrame:
    """Rows of ``lines`` (src, landed_at, ...) that belong to the latest delivery of their src.

    Reads the two key columns once when called, to learn which deliveries are superseded.
    """
    deliveries = lines.groupBy("src", "landed_at").agg(F.lit(1).alias("one"))
    latest = lines.groupBy("src").agg(F.max("landed_at").alias("latest"))
    old = deliveries.join(latest, "src").where(F.col("landed_at") < F.col("latest"))
    found = old.select("src", F.unix_micros("landed_at").alias("landed")).limit(max_superseded + 1).collect()
    if not found:
        return lines
    if len(found) > max_superseded:
        return lines.join(latest.withColumnRenamed("latest", "landed_at"), on=["src", "landed_at"], how="left_semi")
    gone = lines.sparkSession.createDataFrame(found, "old_src string, old_landed bigint")
    superseded = (F.col("src") == F.col("old_src")) & (F.unix_micros("landed_at") == F.col("old_landed"))
    return lines.join(F.broadcast(gone), superseded, "left_anti")


def parse_point_lines(lines: DataFrame, numbers: str = "integer") -> DataFrame:
    """Add ``x``, ``y`` and ``reason`` to a DataFrame with a ``line`` column.

    ``numbers="integer"`` reads BIGINT coordinates (optional sign, 1-18 digits);
    ``numbers="double"`` reads decimal coordinates with an optional exponent.
    Invalid lines keep null coordinates and carry the first failing reason:
    blank, too_few_fields (no comma), bad_number. Pieces after the second are
    ignored. The validity test is one regex over the cleaned line.
    """
    if numbers == "integer":
        form, dtype = P.INTEGER_POINT_LINE, "bigint"
    elif numbers == "double":
        form, dtype = P.DECIMAL_POINT_LINE, "double"
    else:
        raise ValueError(f"numbers must be 'integer' or 'double', not {numbers!r}")
    t = P.clean_line(F.col("line"))
    reason = P.first_reason(
        (P.is_blank(t), P.BLANK),
        (~t.contains(","), P.TOO_FEW_FIELDS),
        (~t.rlike(form), P.BAD_NUMBER),
    )
    out = lines.withColumn("reason", reason)
    valid = F.col("reason").isNull()
    return (
        out.withColumn("x", F.when(valid, P.nth_piece(t, 0).try_cast(dtype)))
        .withColumn("y", F.when(valid, P.nth_piece(t, 1).try_cast(dtype)))
    )


def point_lines(spark: SparkSession, tables_dir: str, latest_only: bool = True) -> DataFrame:
    lines = raw_table(spark, tables_dir, POINT_LINES).select("src", "landed_at", "line")
    return latest_deliveries(lines) if latest_only else lines


def read_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of each file's latest delivery: src, line, x BIGINT, y BIGINT, reason."""
    parsed = parse_point_lines(point_lines(spark, tables_dir), "integer")
    return parsed.select("src", "line", "x", "y", "reason")


def read_points_double(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As :func:`read_points` with DOUBLE coordinates, for clustering."""
    parsed = parse_point_lines(point_lines(spark, tables_dir), "double")
    return parsed.select("src", "line", "x", "y", "reason")


def valid_points(spark: SparkSession, tables_dir: str, numbers: str = "integer", columns=("src", "x", "y")) -> DataFrame:
    """Only the valid points of the latest deliveries, with the requested columns.

    Validity is the single whole-line rule, so the filter stays one regex even
    after the optimizer pushes it into the scan's stage.
    """
    return valid_point_rows(point_lines(spark, tables_dir), numbers).select(*columns)


def valid_point_rows(lines: DataFrame, numbers: str = "integer") -> DataFrame:
    """The valid rows of a DataFrame with ``line``, with ``x`` and ``y`` added."""
    form, dtype = (P.INTEGER_POINT_LINE, "bigint") if numbers == "integer" else (P.DECIMAL_POINT_LINE, "double")
    t = P.clean_line(F.col("line"))
    return (
        lines.where(t.rlike(form))
        .withColumn("x", P.nth_piece(t, 0).try_cast(dtype))
        .withColumn("y", P.nth_piece(t, 1).try_cast(dtype))
    )
