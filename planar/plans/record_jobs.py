"""Jobs over exported brace-record files: framing, raw-field counts and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from planar.functions.formatting import field_count_line
from planar.session import fresh_folder
from planar.sources import records as R
from planar.sources import text
from planar.sources.json_objects import read_json_objects
from planar.sources.record_files import read_record_files

FIELD_INDEX = 8
# HyperLogLog sketch size per export file (2^14 registers, about 0.8 % standard error).
LG_CONFIG_K = 14
#: Members of an exported airfield that its table keeps.
AIRFIELD_COLUMNS = {
    "id": "bigint", "ident": "string", "kind": "string", "name": "string", "lat": "double", "lon": "double", "elev_ft": "bigint",
    "country": "string", "zone": "string", "city": "string", "runways": "bigint"}


def _records(spark, tables_dir) -> DataFrame:
    return R.read_brace_records(spark, tables_dir)


def extract_record_field(spark: SparkSession, tables_dir: str, index: int = FIELD_INDEX) -> DataFrame:
    """path, end_offset and the raw comma piece at ``index`` of every record (null when too short)."""
    return R.record_pieces(_records(spark, tables_dir), index).select("path", "end_offset", "field")


def counted_fields(spark: SparkSession, tables_dir: str, index: int = FIELD_INDEX) -> DataFrame:
    """Records long enough to have a field at ``index``: path, end_offset, field."""
    return R.record_pieces(_records(spark, tables_dir), index).where(F.col("pieces") > index).select(
        "path", "end_offset", "field"
    )


def _count_fields(spark: SparkSession, records: DataFrame, index: int, quarantine: str) -> DataFrame:
    """Records per raw field at ``index``; shorter records go to ``quarantine``.

    Records are framed once for both. The counts are stored, so nothing stays cached.
    """
    recs = R.record_pieces(records, index).persist()
    try:
        counts = recs.where(F.col("pieces") > index).groupBy("field").agg(F.count(F.lit(1)).alias("n"))
        folder = fresh_folder(spark, "field-counts")
        counts.write.parquet(folder)
        short = recs.where(F.col("pieces") <= index).select(*records.columns, F.col("pieces").cast("int"))
        short.write.mode(text.OVERWRITE).parquet(quarantine)
    finally:
        recs.unpersist()
    return spark.read.parquet(folder)


def count_by_record_field(
    spark: SparkSession, tables_dir: str, index: int = FIELD_INDEX, quarantine: str | None = None,
) -> DataFrame:
    """Records per raw field value at ``index``.

    Records too short to have that field are written to ``quarantine`` (a new folder
    under the checkpoint root when not given).
    """
    return _count_fields(spark, _records(spark, tables_dir), index, quarantine or fresh_folder(spark, "short-records"))


def brace_field_count(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Records per raw ninth field, also written as ``field TAB n`` lines.

    The lines replace whatever ``output`` held before (a new folder under the
    checkpoint root when not given); records with fewer than nine pieces are
    written to ``output.quarantine``.
    """
    return _write_field_counts(spark, _records(spark, tables_dir), output)


def brace_field_count_files(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """As :func:`brace_field_count`, straight from the raw export files under ``folder``.

    Large files are read in several parts at once, also when all of a file is one line.
    """
    return _write_field_counts(spark, read_record_files(spark, folder), output)


def _write_field_counts(spark: SparkSession, records: DataFrame, output: str | None) -> DataFrame:
    path = output or fresh_folder(spark, "field-count")
    counts = _count_fields(spark, records, FIELD_INDEX, path.rstrip("/") + ".quarantine")
    text.write_lines(counts, field_count_line(F.col("field"), F.col("n")), path, text.OVERWRITE)
    return counts


def field_count_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ninth-field counts as ``field TAB n`` lines."""
    counts = counted_fields(spark, tables_dir).groupBy("field").agg(F.count(F.lit(1)).alias("n"))
    return counts.select(field_count_line(F.col("field"), F.col("n")).alias("line"))


def field_count_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per export file and raw ninth field."""
    return counted_fields(spark, tables_dir).groupBy("path", "field").agg(F.count(F.lit(1)).alias("n"))


def top_record_fields(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent ninth fields (ties by field in code point order)."""
    counts = count_by_record_field(spark, tables_dir)
    order = [F.col("n").desc(), F.col("field").asc()]
    top = counts.orderBy(*order).limit(int(k))
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).select("rank", "field", "n")


def record_field_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: records framed, counted, short, distinct ninth fields and files."""
    recs = R.record_pieces(_records(spark, tables_dir), FIELD_INDEX)
    counted = F.col("pieces") > FIELD_INDEX
    per_field = recs.groupBy(F.when(counted, F.col("field")).alias("field"), counted.alias("counted")).agg(
        F.count(F.lit(1)).alias("n")
    )
    totals = per_field.agg(
        F.sum("n").alias("records"),
        F.sum(F.when(F.col("counted"), F.col("n")).otherwise(0)).alias("counted"),
        F.count_if(F.col("counted")).alias("fields"),
    )
    files = R.record_lines(spark, tables_dir).select("path").distinct().agg(F.count(F.lit(1))).scalar()
    return totals.withColumn("files", files).select(
        F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
        F.coalesce("counted", F.lit(0)).cast("bigint").alias("counted"),
        (F.coalesce("records", F.lit(0)) - F.coalesce("counted", F.lit(0))).cast("bigint").alias("short"),
        F.col("fields").cast("bigint").alias("fields"),
        F.col("files").cast("bigint").alias("files"),
    )


def short_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records with fewer than nine comma pieces, quarantined from the field count."""
    recs = R.record_pieces(_records(spark, tables_dir), FIELD_INDEX)
    return recs.where(F.col("pieces") <= FIELD_INDEX).select("path", "end_offset", "record", F.col("pieces").cast("int"))


def unterminated_tails(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files ending inside an unterminated record: byte offset of its '{' and the tail text."""
    return R.unterminated_tails(R.record_lines(spark, tables_dir))


def repeated_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record texts occurring more than once, with occurrences and distinct files."""
    per_file = _records(spark, tables_dir).groupBy("record", "path").agg(F.count(F.lit(1)).alias("c"))
    out = per_file.groupBy("record").agg(F.sum("c").cast("bigint").alias("n"), F.count(F.lit(1)).cast("bigint").alias("files"))
    return out.where(F.col("n") >= 2)


def records_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export file: text bytes, lines, records and the longest record in bytes."""
    lines = R.record_lines(spark, tables_dir).groupBy("path").agg(
        (F.sum(F.octet_length("line") + 1) - 1).cast("bigint").alias("bytes"),
        F.count(F.lit(1)).cast("bigint").alias("lines"),
    )
    recs = _records(spark, tables_dir).groupBy("path").agg(
        F.count(F.lit(1)).cast("bigint").alias("records"),
        F.max(F.octet_length("record")).cast("bigint").alias("max_record_bytes"),
    )
    out = lines.join(recs, "path", "left")
    return out.select("path", "bytes", "lines", F.coalesce("records", F.lit(0)).alias("records"),
                      F.coalesce("max_record_bytes", F.lit(0)).cast("bigint").alias("max_record_bytes"))


def approx_distinct_fields_per_file(spark: SparkSession, tables_dir: str, lg_config_k: int = LG_CONFIG_K) -> DataFrame:
    """Per export file with counted records: estimated distinct ninth fields (HyperLogLog sketch) and records."""
    return counted_fields(spark, tables_dir).groupBy("path").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("field", lg_config_k)).cast("double").alias("estimate"),
        F.count(F.lit(1)).alias("records"),
    )


def read_brace_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of every export file: path, end_offset, record."""
    return _records(spark, tables_dir)


def airfield_table(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """The exported airfields as typed rows under real JSON rules, written to ``output``.

    Unlike the raw fields of the other jobs, commas and braces in quotes and nested
    objects do not break a record. An existing ``output`` is refused; without one the
    table goes to a new folder under the checkpoint root.
    """
    folder = output or fresh_folder(spark, "airfields")
    read_json_objects(spark, R.record_lines(spark, tables_dir), AIRFIELD_COLUMNS).write.mode(text.ERROR_IF_EXISTS).parquet(folder)
    return spark.read.parquet(folder)
