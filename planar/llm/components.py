"""Connected components of nodes that share groups, by passing on the smallest label."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planar.llm.storage import written


def connect(spark: SparkSession, members: DataFrame) -> DataFrame:
    """``node`` and ``label``, the smallest node reachable over shared groups.

    ``members`` has one row (node, group_key) for each group that a node is in. In each
    round a group takes the smallest label of its nodes, a node the smallest of its
    groups, and then the label of that label, so chains shorten by half or more. Every
    sum is pre-aggregated, so that a group or node with very many rows stays cheap.
    """
    members = written(spark, members.select("node", "group_key").distinct())
    labels = members.groupBy("node").agg(F.first("node").alias("label"))
    while True:
        groups = members.join(labels, "node").groupBy("group_key").agg(F.min("label").alias("label"))
        nearer = written(spark, members.join(groups, "group_key").groupBy("node").agg(F.min("label").alias("label")))
        ahead = nearer.select(F.col("node").alias("label"), F.col("label").alias("further"))
        jumped = written(spark, nearer.join(ahead, "label").select("node", F.col("further").alias("label"), (F.col("label") != F.col("further")).alias("moved")))
        before = labels.select("node", F.col("label").alias("old"))
        if jumped.join(before, "node").where(F.col("label") != F.col("old")).isEmpty():
            return jumped.select("node", "label")
        labels = jumped.select("node", "label")
