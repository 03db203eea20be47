"""Connected components of an edge table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.storage import stored


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.select("high", "low").union(edges.select("low", "high")).toDF("node", "next")
    least = both.groupBy("node").agg(F.least("node", F.min("next")).alias("least"))
    return (both.where("next > node").join(least, "node")
            .select(F.col("next").alias("high"), F.col("least").alias("low")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    moved = edges.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.union(least.toDF("high", "low")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns (node, component): each node that has an edge, and the smallest node it reaches.

    ``edges`` has two columns of one orderable type, in any direction; self
    links and nulls are left out, repeated links do no harm. An empty table
    gives an empty result. Runs until the links form stars, each round in a
    stored table, so no task or driver ever holds a component.
    """
    a, b = edges.columns
    links = edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct()
    links, before = stored(links, "components"), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        links = stored(_small_star(_large_star(links)), "components")
    roots = links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(roots)
