"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repolens.llm.frames import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for the nodes of ``edges`` (two columns); a component is named by its
    smallest node.

    Large-star and small-star steps alternate: the first links every larger neighbour of a node to
    the node's smallest neighbour, the second does so with the smaller ones.  The number of edges
    never grows, and a logarithmic number of rounds turns every component into a star.
    """
    def linked(pairs: DataFrame) -> DataFrame:
        return pairs.where("u != v").distinct()

    graph = stored(linked(edges.toDF("u", "v").select(F.greatest("u", "v").alias("u"),
                                                      F.least("u", "v").alias("v"))), "edges")
    before = None
    while True:
        both = graph.union(graph.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = linked(both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")))
        large = stored(large, "large-star")
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = linked(large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                       .union(least.select("u", "m")))
        graph = stored(small, "small-star")
        state = graph.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = graph.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return graph.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
