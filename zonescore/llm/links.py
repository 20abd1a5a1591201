"""Groups of rows connected by links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonescore.session import checkpointed


def connected(links: DataFrame) -> DataFrame:
    """Smallest id reachable from each linked id: columns id, smallest.

    ``links`` has columns a and b. Each round links larger neighbours, then all
    smaller ones, to the smallest neighbour, until every group is a star; the
    number of rounds grows with the logarithm of the group's size. Links stay
    distributed, and a group of any size is only grouped for its minimum.
    """
    edges = checkpointed(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                         .distinct())
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        edges = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        smallest = edges.groupBy("a").agg(F.min("b").alias("m"))
        edges = edges.join(smallest, "a").select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        edges = checkpointed(edges.select("e.*").where("a <> b").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("id"), F.col("b").alias("smallest")).union(
        edges.select(F.col("b").alias("id"), F.col("b").alias("smallest")).distinct())
