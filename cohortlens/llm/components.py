"""Connected components of graphs too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _are_stars(links: DataFrame) -> bool:
    """Whether every node with a smaller neighbour has only that one neighbour."""
    larger = F.struct(F.col("a").alias("node"), F.lit(1).alias("up"))
    smaller = F.struct(F.col("b").alias("node"), F.lit(0).alias("up"))
    ends = links.select(F.explode(F.array(larger, smaller)).alias("end")).select("end.*")
    nodes = ends.groupBy("node").agg(F.sum("up").alias("up"), F.count("*").alias("all"))
    return nodes.where("up > 0 and all > 1").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Each node of ``edges`` (columns ``a`` and ``b``) with its ``component``: the smallest connected node.

    A distributed union-find. Every round links all neighbours of a node to the smallest of them, first
    the larger neighbours, then the smaller ones, until the graph is a set of stars. The number of edges
    never grows, no node's neighbours are gathered, and the number of rounds grows with the logarithm
    of the number of nodes. Each round is checkpointed. Edges with a null end are ignored.
    """
    links = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = links.distinct().checkpoint()
    while not _are_stars(links):
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(
            F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("low").alias("b")
        )
        links = small.where("a != b").distinct().checkpoint()
    roots = links.select("b").distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        roots.select(F.col("b").alias("node"), F.col("b").alias("component"))
    )
