"""Connected components of large graphs, without gathering any of them in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rotorlog.llm.storage import saved


def components(links: DataFrame) -> DataFrame:
    """node and component (the smallest node reachable) of every node in ``links`` (a, b).

    Alternates two steps that hang nodes on the smallest neighbour: first larger
    neighbours, then smaller ones. The graph keeps its components and turns into
    stars in a number of turns that grows with the logarithm of its size.
    """
    def smallest(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("u").agg(F.min("v").alias("least")).withColumn("least", F.least("u", "least"))

    edges = links.filter("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    edges = saved(edges, "links")
    before = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (both.join(smallest(both), "u").filter("v > u")
                 .select(F.col("v").alias("u"), F.col("least").alias("v")).filter("u > v").distinct())
        least = smallest(large)
        small = (large.join(least, "u").filter("v <> least").select(F.col("v").alias("u"), F.col("least").alias("v"))
                 .union(least.select("u", F.col("least").alias("v"))).filter("u > v").distinct())
        edges = saved(small, "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return (edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .union(edges.select("v", "v").distinct()))
