"""Groups of nodes that links connect."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpointed


def components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """The smallest id that each node reaches: columns id and label.

    ``nodes`` has each id once, ``links`` has the ids a and b of linked nodes. In each
    round a node takes the smallest label of its neighbours and then the label of
    the node so named, so labels travel further with every round.
    """
    both = checkpointed(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = checkpointed(nodes.select("id", F.col("id").alias("label")))
    while True:
        near = both.join(labels, F.col("b") == F.col("id")).groupBy("a").agg(F.min("label").alias("near"))
        hooked = checkpointed(labels.join(near, F.col("id") == F.col("a"), "left").select(
            "id", F.col("label").alias("before"), F.least("label", "near").alias("label")))
        named = hooked.select(F.col("id").alias("label"), F.col("label").alias("further"))
        labels = checkpointed(hooked.join(named, "label").select("id", "before", F.col("further").alias("label")))
        if labels.where("label <> before").isEmpty():
            return labels.select("id", "label")
        labels = labels.select("id", "label")
