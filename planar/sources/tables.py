"""Loading the raw tables of a data folder.

Each raw table is a parquet dataset named ``<name>.parquet`` inside the folder the
caller passes; only the columns a job selects are read (parquet column pruning).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from planar.session import table_path

POINT_LINES = "point_lines"
RECT_LINES = "rect_lines"
SEED_LINES = "seed_lines"
WINDOW_ARGS = "window_args"
RECORD_LINES = "record_lines"


def raw_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))
