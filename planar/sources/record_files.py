"""``{...}`` records straight from raw export files, read in byte ranges by many tasks.

A record ends at the first ``}`` after its ``{``, whatever lies between. The files are
therefore read as text whose lines end in ``}``: Spark cuts a large file into ranges
anywhere, and the task that a line begins with reads on to its end, so neither records
nor letters are ever cut. A record is what follows the first ``{`` of such a line.

Only the end of a file needs care. Its last line may be a tail that no ``}`` closes, which
the lengths of all its lines tell from the size of the file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bytes of the mark that may open a UTF-8 file; the reader takes it off.
BYTE_ORDER_MARK = 3


def _closed_lines(spark: SparkSession, folder: str) -> DataFrame:
    text = spark.read.option("lineSep", "}").option("recursiveFileLookup", True).text(folder)
    return text.select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("size"),
        F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("id"), "value")


def _open_tails(lines: DataFrame) -> DataFrame:
    """The ``id`` of the last line of every file that does not end in ``}``."""
    blocks = lines.groupBy("path", "size", "block").agg(F.max("id").alias("id"), F.sum(F.octet_length("value") + 1).alias("bytes"))
    files = blocks.groupBy("path", "size").agg(F.max(F.struct("block", "id"))["id"].alias("id"), F.sum("bytes").alias("bytes"))
    return files.where((F.col("bytes") - F.col("size")).isin(1, 1 - BYTE_ORDER_MARK)).select("id")


def read_record_files(spark: SparkSession, folder: str) -> DataFrame:
    """path and record for every ``{...}`` record in the files under ``folder``, which must not be compressed.

    The records are those of reading each file from its start: nesting and quotes do not
    count, text between records is skipped, and a ``{`` that is never closed gives none.
    """
    lines = _closed_lines(spark, folder)
    framed = lines.where(F.col("value").contains("{")).join(_open_tails(lines), "id", "left_anti")
    return framed.select("path", F.concat(F.expr("substring(value, instr(value, '{'))"), F.lit("}")).alias("record"))
