"""Connected components of an undirected graph that no single machine can hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isobar.llm.frames import saved


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; a component is
    named by its smallest node.

    Every round merges each node into the neighbour (or itself) that comes first
    in a pseudo-random order, so a constant share of the nodes is expected to go
    whatever the graph's shape.  Only links between different merged nodes stay.
    Minima are combined before they are shuffled and no neighbour list is built,
    so one node may have any number of links.
    """
    edges = saved(links.select("a", "b").where("a <> b").distinct(), "links")
    rounds = []
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        order = lambda c: F.struct(F.xxhash64(c).alias("h"), F.col(c).alias("node"))
        into = saved(
            both.groupBy(F.col("a").alias("node")).agg(F.min(order("b")).alias("m"))
            .select("node", F.least("m", order("node"))["node"].alias("into")), "merge")
        rounds.append(into)
        edges = saved(
            edges.join(into.select(F.col("node").alias("a"), F.col("into").alias("x")), "a")
            .join(into.select(F.col("node").alias("b"), F.col("into").alias("y")), "b")
            .where("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
            .distinct(), "links")
    if not rounds:
        return links.select(F.col("a").alias("node"), F.col("a").alias("component")).limit(0)
    found = rounds[0].select("node", F.col("into").alias("top"))
    for into in rounds[1:]:
        step = into.select(F.col("node").alias("top"), "into")
        found = found.join(step, "top", "left").select("node", F.coalesce("into", "top").alias("top"))
    found = saved(found, "components")
    least = found.groupBy("top").agg(F.min("node").alias("component"))
    return found.join(least, "top").select("node", "component")
