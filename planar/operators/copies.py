"""Turning rows with a count back into that many rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Copies of one row that one task generates.
EXPAND_CHUNK = 100_000


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` shuffled by ``keys`` into the session's number of shuffle partitions, no fewer.

    For rows that grow many times after the shuffle: adaptive execution sees how small they
    are before, and would leave the work to a few tasks.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def expand_small(groups: DataFrame, count_col: str) -> DataFrame:
    """One row per copy of each row, where the row is; ``copy`` runs from 1 to the count."""
    return groups.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col(count_col))))


def expand_large(groups: DataFrame, count_col: str, chunk: int = EXPAND_CHUNK) -> DataFrame:
    """As :func:`expand_small`, with chunks of ``chunk`` copies spread over tasks."""
    c = F.col(count_col)
    last = F.call_function("div", c - 1, F.lit(chunk).cast("bigint"))
    chunks = groups.withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("bigint"), last)))
    first = F.col("_chunk") * chunk
    return spread(chunks, "_chunk", *groups.columns).withColumn("copy", F.explode(F.sequence(first + 1, F.least(c, first + chunk)))).drop("_chunk")


def expand_copies(groups: DataFrame, count_col: str, chunk: int = EXPAND_CHUNK) -> DataFrame:
    """One row per copy of each row; a row with a large share of all copies keeps no task busy alone."""
    large = F.col(count_col) > chunk
    return expand_small(groups.where(~large), count_col).unionByName(expand_large(groups.where(large), count_col, chunk))
