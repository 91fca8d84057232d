"""Connected components of a graph of any size, by alternating star contractions on its edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.tables import stored


def _large_star(edges: DataFrame) -> DataFrame:
    """Join every larger neighbour of a node to the smallest node around it."""
    both = edges.union(edges.select("low", "high")).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    joined = both.where("other > node").join(least, "node")
    return joined.select(F.col("other").alias("high"), F.least("least", "node").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Join a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    joined = edges.join(least, "high").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return joined.where("high > low").union(least).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``links`` but the smallest ones.

    ``links`` has two columns, either way round; loops are ignored. A node that
    is missing from the result is its own component. Each turn stores the edge
    table, and the number of turns grows with the logarithm of the graph.
    """
    a, b = links.columns
    edges = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
    edges = stored(edges.distinct(), "edges")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low") % 1_000_003)).first()
        if state == before or not state[0]:
            return edges.toDF("node", "component")
        before = state
        edges = stored(_small_star(_large_star(edges)), "edges")
