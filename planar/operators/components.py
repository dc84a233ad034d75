"""Connected components of a graph of any size, by turning it into stars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planar.session import stored


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected to, for every node but those smallest ones.

    ``edges`` has two long columns ``a`` and ``b`` in any order; repeats and loops do no
    harm. In each round every node first links its larger neighbours to its smallest one,
    then its smaller neighbours likewise, until all links lead to the smallest node of
    their component. The rounds grow with the logarithm of the longest path. A node with
    very many links is reduced to its smallest neighbour before anything is moved.
    """
    links = stored(spark, edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")).distinct(), "links")
    while True:
        both = links.unionByName(links.select(F.col("to").alias("node"), F.col("node").alias("to")))
        lowest = both.groupBy("node").agg(F.least(F.min("to"), F.first("node")).alias("low"))
        upper = stored(spark, both.where("to > node").join(lowest, "node").select(F.col("to").alias("node"), F.col("low").alias("to")).distinct(), "links")
        lowest = upper.groupBy("node").agg(F.min("to").alias("low"))
        lower = upper.join(lowest, "node").where("to <> low").select(F.col("to").alias("node"), F.col("low").alias("to"))
        stars = stored(spark, lower.unionByName(lowest.withColumnRenamed("low", "to")).distinct(), "links")
        if stars.count() == links.count() and stars.join(links, ["node", "to"], "left_anti").isEmpty():
            return stars.withColumnRenamed("to", "component")
        links = stars
