"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.llm.saving import saved

#: Links are pairs of numbers; so many of them take a few megabytes.
LINKS_PER_TASK = 250_000


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """For links ``a``, ``b``: every ``node`` with its ``component``, the lowest node it is linked to.

    Every node hands its lowest neighbour to its higher ones and then to its lower ones, until all
    links lead straight to the lowest node of a component. The number of rounds grows with the
    logarithm of a component's size; each is a grouping and a join on nodes, so that a node with very
    many links is combined before the shuffle. Links with a null end are ignored.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    rows, before = links.count(), None
    links = links.coalesce(1 + rows // LINKS_PER_TASK).distinct()  # many links can join the same two nodes
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        # Higher neighbours move to the lowest neighbour of each node.
        links = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        # Each node and its lower neighbours move to the lowest of them.
        least = links.groupBy("a").agg(F.min("b").alias("low"))
        links = links.join(least, "a").select(
            F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("x")
        ).select("x.a", "x.b").where("a <> b").distinct()
        links = saved(links, spark, "components", rows, LINKS_PER_TASK)
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            break
        before = state
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
