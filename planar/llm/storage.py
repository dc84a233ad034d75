"""Intermediate results in the session's shared folder."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from planar.session import fresh_folder


def written(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Write ``df`` under the checkpoint folder and read it back.

    Cuts the lineage: what follows reads files that every executor shares, so a lost
    executor costs only its running tasks.
    """
    folder = fresh_folder(spark, "corpus")
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def held_by(spark: SparkSession, df: DataFrame, key: str, buckets: int = 64) -> tuple[DataFrame, Callable[[], None]]:
    """Write ``df`` as a table bucketed by ``key``, so that joins on it move only the other side.

    Returns the table and a function that drops it, to be called once nothing reads it any more.
    """
    name = f"corpus_{uuid.uuid4().hex}"
    df.write.bucketBy(buckets, key).sortBy(key).saveAsTable(name)
    return spark.table(name), lambda: spark.sql(f"DROP TABLE {name}")
