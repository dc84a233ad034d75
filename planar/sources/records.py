"""Framing ``{...}`` records out of exported text files stored line by line.

A file's text is its lines in ``line_no`` order joined by ``\\n``. Scanning from
the start, each ``{`` opens a record that ends at the next ``}``, whatever the
nesting or quotes; text between records is skipped and a ``{`` with no later
``}`` gives no record (it is reported as an unterminated tail instead).

The scan is distributed without ever placing a whole file in one task:

* Whether a line starts inside a record depends only on the last brace
  character before it: after any brace both possible scanner states agree
  (``{`` leaves the scanner inside a record, ``}`` outside). So the state at
  each line start, the byte offset of each line and the next line holding a
  ``}`` are prefix/suffix scans over the lines of a file.
* Those scans run in two levels: a summary per chunk of ``CHUNK_LINES`` lines,
  scanned per file, then a scan inside each chunk. Windows are partitioned by
  (path, chunk), so a very large file spreads over many tasks.
* Records that start and end on one line are cut out where the line is. Only
  the pieces of records spanning lines are shuffled, keyed by the line that
  closes the record, and joined back in line order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from planar.sources.tables import RECORD_LINES, raw_table

CHUNK_LINES = 1024


def record_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw_table(spark, tables_dir, RECORD_LINES).select("path", "line_no", "line")


def _line_states(lines: DataFrame, chunk_lines: int) -> DataFrame:
    """Per line: start byte offset, whether it starts inside a record and the next line with a '}'."""
    base = lines.select(
        "path", "line_no", "line",
        F.call_function("div", F.col("line_no"), F.lit(int(chunk_lines)).cast("bigint")).alias("chunk"),
        (F.octet_length("line") + 1).cast("bigint").alias("nbytes"),
        F.nullif(F.regexp_extract("line", r"([{}])[^{}]*$", 1), F.lit("")).alias("last_brace"),
        F.col("line").contains("}").alias("has_close"),
    )
    chunks = base.groupBy("path", "chunk").agg(
        F.sum("nbytes").alias("chunk_bytes"),
        F.max_by("last_brace", F.when(F.col("last_brace").isNotNull(), F.col("line_no"))).alias("chunk_last_brace"),
        F.min(F.when(F.col("has_close"), F.col("line_no"))).alias("chunk_first_close"),
    )
    by_file = Window.partitionBy("path").orderBy("chunk")
    before = by_file.rowsBetween(Window.unboundedPreceding, -1)
    after = by_file.rowsBetween(1, Window.unboundedFollowing)
    chunks = chunks.select(
        "path", "chunk",
        F.coalesce(F.sum("chunk_bytes").over(before), F.lit(0)).alias("chunk_start"),
        F.last("chunk_last_brace", ignorenulls=True).over(before).alias("brace_before_chunk"),
        F.first("chunk_first_close", ignorenulls=True).over(after).alias("close_after_chunk"),
    )
    in_chunk = Window.partitionBy("path", "chunk").orderBy("line_no")
    before_l = in_chunk.rowsBetween(Window.unboundedPreceding, -1)
    after_l = in_chunk.rowsBetween(1, Window.unboundedFollowing)
    joined = base.join(chunks, ["path", "chunk"], "inner")
    return joined.select(
        "path", "chunk", "line_no", "line", "has_close",
        (F.col("chunk_start") + F.coalesce(F.sum("nbytes").over(before_l), F.lit(0))).alias("start"),
        (F.coalesce(F.last("last_brace", ignorenulls=True).over(before_l), F.col("brace_before_chunk")) == F.lit("{"))
        .alias("inside"),
        F.coalesce(
            F.first(F.when(F.col("has_close"), F.col("line_no")), ignorenulls=True).over(after_l),
            F.col("close_after_chunk"),
        ).alias("next_close"),
    )


def _frame(lines: DataFrame, chunk_lines: int = CHUNK_LINES):
    """(records, tails): framed records (path, end_offset, record) and unterminated tails."""
    inside = F.coalesce("inside", F.lit(False))
    lines_used = _line_states(lines, chunk_lines).where(inside | F.col("line").contains("{"))
    # Each '}' ends a piece of its line. Only the first piece can belong to a record of an earlier line.
    parts = F.split("line", "}", -1)
    pieces = lines_used.select(
        "path", "chunk", "line_no", "start", "next_close", inside.alias("inside"),
        F.size(parts).alias("npieces"), F.posexplode(parts).alias("pos", "piece"))
    through = Window.partitionBy("path", "chunk", "line_no").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    end = F.col("start") + F.sum(F.octet_length("piece") + 1).over(through)
    continued = F.col("inside") & (F.col("pos") == 0)
    closed = F.col("pos") < F.col("npieces") - 1
    text = F.when(continued, F.col("piece")).otherwise(F.expr("substring(piece, instr(piece, '{'))"))
    fragments = pieces.withColumn("end", end).where(continued | F.col("piece").contains("{")).select(
        "path", "line_no", (closed & ~continued).alias("whole"),
        F.when(closed, F.col("line_no")).otherwise(F.col("next_close")).alias("key"),
        F.when(closed, F.concat(text, F.lit("}"))).otherwise(text).alias("text"),
        F.when(closed, F.col("end")).alias("end_offset"),
        F.when(~continued, F.col("end") - 1 - F.octet_length(text)).alias("open_offset"))
    single = fragments.where("whole").select("path", "end_offset", F.col("text").alias("record"))
    fragments = fragments.where("not whole")
    joined_text = F.concat_ws("\n", F.transform(
        F.array_sort(F.collect_list(F.struct("line_no", "text"))), lambda f: f["text"]
    ))
    spanning = fragments.where(F.col("key").isNotNull()).groupBy("path", "key").agg(
        F.max("end_offset").alias("end_offset"), joined_text.alias("record")
    ).select("path", "end_offset", "record")
    unterminated = fragments.where(F.col("key").isNull()).groupBy("path").agg(
        F.min("open_offset").alias("start_offset"), joined_text.alias("tail")
    )
    return single.unionByName(spanning), unterminated


def frame_records(lines: DataFrame, chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """path, end_offset, record for every ``{...}`` record of the files in ``lines``."""
    return _frame(lines, chunk_lines)[0]


def unterminated_tails(lines: DataFrame, chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """path, start_offset, tail for files that end inside an unterminated record."""
    return _frame(lines, chunk_lines)[1]


def read_brace_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every brace record of every export file with the byte offset after its '}'."""
    return frame_records(record_lines(spark, tables_dir))


def record_pieces(records: DataFrame, index: int = 8) -> DataFrame:
    """Add ``pieces`` (comma-separated piece count) and the raw ``field`` at ``index``.

    Every comma splits, also inside quotes; the field keeps names, quotes,
    spaces and line breaks. It is null when the record has ``index`` or fewer pieces.
    """
    parts = F.split("record", ",", -1)
    return records.withColumn("pieces", F.size(parts)).withColumn(
        "field", F.when(F.size(parts) > index, F.try_element_at(parts, F.lit(index + 1)))
    )
