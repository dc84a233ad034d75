"""Text sinks: the key TAB value layouts of the job outputs, one line per row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ERROR_IF_EXISTS = "errorifexists"
OVERWRITE = "overwrite"


def write_lines(df: DataFrame, line: Column | str, path: str, mode: str = ERROR_IF_EXISTS) -> None:
    """Write one text line per row to ``path`` (part files, ``\\n`` separated).

    The default mode refuses to replace an existing output folder.
    """
    col = F.col(line) if isinstance(line, str) else line
    df.select(col.alias("value")).write.mode(mode).option("lineSep", "\n").text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of a text output folder as a ``value`` column."""
    return spark.read.option("lineSep", "\n").text(path)


def parse_pair_lines(lines: DataFrame) -> DataFrame:
    """Read ``rect_id TAB (x,y)`` lines back into rect_id, x, y."""
    pattern = r"(?s)^(.*)\t\((-?[0-9]+),(-?[0-9]+)\)\z"
    return lines.select(
        F.regexp_extract("value", pattern, 1).alias("rect_id"),
        F.regexp_extract("value", pattern, 2).cast("bigint").alias("x"),
        F.regexp_extract("value", pattern, 3).cast("bigint").alias("y"),
    )
