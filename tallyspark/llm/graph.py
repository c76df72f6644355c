"""Connected components of an edge table, by Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node on an edge ``(a, b)``; the component is its smallest node.

    Each round gives a node the smallest label among its neighbours, then the
    label of that label, so labels travel twice as far in every round.  Every
    round is checkpointed: a lost executor costs one round at most.  A
    self-loop counts as a node without neighbours; edges with a null end are
    left out.
    """
    edges = edges.select("a", "b").where("a IS NOT NULL AND b IS NOT NULL")
    both = edges.union(edges.select("b", "a")).distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("label")).select(
        "node", F.least("node", "label").alias("label")).checkpoint()
    while True:
        near = (both.join(labels, F.col("b") == F.col("node")).groupBy(F.col("a").alias("near"))
                .agg(F.min("label").alias("offer")))
        lower = labels.join(near, F.col("node") == F.col("near")).select(
            "node", F.col("label").alias("before"), F.least("label", "offer").alias("via")).checkpoint()
        onward = labels.select(F.col("node").alias("via"), F.col("label").alias("onward"))
        moved = lower.join(onward, "via").select(
            "node", "before", F.least("via", "onward").alias("label")).checkpoint()
        labels = moved.select("node", "label")
        if moved.where("label <> before").isEmpty():
            return labels.withColumnRenamed("label", "component")
