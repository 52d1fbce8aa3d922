"""Connected components of a large, sparse link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the rows (a, b); the component is its smallest node.

    Each pass takes the smallest label among a node and its neighbours, then the
    label of that label, so paths shrink by half and more.  Labels are combined
    before they are shuffled, so a node with very many links is no burden.
    """
    both = stored(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))), "links")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("a"), F.min("b")).alias("label")), "labels")
    while True:
        near = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("label").alias("near"))
        lower = labels.join(near, labels["node"] == near["a"]).select("node", F.col("label").alias("old"), F.least("label", "near").alias("next"))
        jump = labels.select(F.col("node").alias("next"), F.col("label").alias("beyond"))
        new = stored(lower.join(jump, "next").select("node", "old", F.least("next", "beyond").alias("label")), "labels")
        labels = new.select("node", "label")
        if new.where("label < old").isEmpty():
            return labels.withColumnRenamed("label", "component")
