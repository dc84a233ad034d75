"""Rectangle lines ``id,x1,y1,x2,y2``: parse and quarantine with a reason."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planar.functions import parsing as P
from planar.sources.tables import RECT_LINES, raw_table

CORNERS = ("x1", "y1", "x2", "y2")


def parse_rect_lines(lines: DataFrame) -> DataFrame:
    """Add ``rect_id``, the four corners and ``reason`` to a DataFrame with ``line``.

    Reasons in order: blank, too_few_fields (< 5 pieces), empty_id, bad_number.
    The id is the trimmed first piece, case and Unicode kept. Inverted corners
    stay valid and are not swapped; they simply contain no point.
    """
    t = P.clean_line(F.col("line"))
    rect_id = P.nth_piece(t, 0)
    reason = P.first_reason(
        (P.is_blank(t), P.BLANK),
        (~t.rlike(r"^(?:[^,]*,){4}"), P.TOO_FEW_FIELDS),
        (rect_id == F.lit(""), P.EMPTY_ID),
        (~t.rlike(P.RECT_CORNERS), P.BAD_NUMBER),
    )
    out = lines.withColumn("reason", reason)
    valid = F.col("reason").isNull()
    out = out.withColumn("rect_id", F.when(valid, rect_id))
    for i, name in enumerate(CORNERS, start=1):
        out = out.withColumn(name, F.when(valid, P.nth_piece(t, i).try_cast("bigint")))
    return out


def read_rectangles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rectangle line: src, line, rect_id, x1, y1, x2, y2, reason."""
    lines = raw_table(spark, tables_dir, RECT_LINES).select("src", "line")
    return parse_rect_lines(lines).select("src", "line", "rect_id", *CORNERS, "reason")


def valid_rectangles(spark: SparkSession, tables_dir: str, columns=("rect_id",) + CORNERS) -> DataFrame:
    """Valid rectangle rows (inverted ones included) with the requested columns."""
    lines = raw_table(spark, tables_dir, RECT_LINES).select("src", "line")
    return valid_rect_rows(lines).select(*columns)


def valid_rect_rows(lines: DataFrame) -> DataFrame:
    """The valid rows of a DataFrame with ``line``, with the id and corners added."""
    t = P.clean_line(F.col("line"))
    out = lines.where(t.rlike(P.RECT_CORNERS) & (P.nth_piece(t, 0) != F.lit("")))
    out = out.withColumn("rect_id", P.nth_piece(t, 0))
    for i, name in enumerate(CORNERS, start=1):
        out = out.withColumn(name, P.nth_piece(t, i).try_cast("bigint"))
    return out


def proper(rects: DataFrame) -> DataFrame:
    """Rectangles that can contain a point (x1 <= x2 and y1 <= y2)."""
    return rects.where((F.col("x1") <= F.col("x2")) & (F.col("y1") <= F.col("y2")))
