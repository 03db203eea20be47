"""The directed route network: hop distances and PageRank, as iterated joins.

Edges are aggregated from flights first (one row per directed route), so
each iteration joins the small node state with the route table, never with
flights. Iteration state is checkpointed to the shared work folder, which
cuts the lineage and lets a lost executor recover from the last iteration
instead of replaying all of them.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.session import checkpointed


def route_edges(flights: DataFrame) -> DataFrame:
    """One row per directed route (src, dst) with its flight count ``w``."""
    return (
        flights.where(F.col("Dest").isNotNull())
        .groupBy(F.col("Origin").alias("src"), F.col("Dest").alias("dst"))
        .agg(F.count(F.lit(1)).alias("w"))
    )


def busiest_origin(edges: DataFrame) -> str | None:
    """The origin with the most flights (summed route weights), ties to the smallest code."""
    row = (
        edges.groupBy("src").agg(F.sum("w").alias("_n"))
        .orderBy(F.col("_n").desc(), F.col("src").asc())
        .first()
    )
    return None if row is None else row["src"]


def hops_from(edges: DataFrame, source: str) -> DataFrame:
    """Fewest edges from ``source`` to every reachable node (breadth first).

    Each round expands the frontier by one edge and keeps only nodes not
    reached before; it stops when the frontier is empty.
    """
    spark = edges.sparkSession
    links = checkpointed(edges.select("src", "dst").distinct())
    reached = spark.createDataFrame([(source, 0)], "Airport string, Hops int")
    frontier = reached
    for hop in itertools.count(1):
        nxt = (
            frontier.join(links, frontier["Airport"] == links["src"], "inner")
            .select(F.col("dst").alias("Airport"))
            .distinct()
            .join(reached, "Airport", "left_anti")
            .withColumn("Hops", F.lit(hop))
        )
        nxt = checkpointed(nxt)
        if nxt.isEmpty():
            break
        reached = checkpointed(reached.unionByName(nxt))
        frontier = nxt
    return reached


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-7,
             max_rounds: int = 1000, rounds_per_checkpoint: int = 10) -> DataFrame:
    """Flight-weighted PageRank; dangling nodes spread their rank evenly.

    rank(B) = (1 - d) / N + d * (sum_A rank(A) w(A,B) / out(A) + D / N),
    with D the rank held by nodes without out-edges. The iteration runs on
    x = (1 - d) / N + d * sum_A x(A) w(A,B) / out(A), whose fixed point is
    proportional to the ranks, so no global sum is needed between rounds;
    the result is normalised to sum to one at the end. Rounds are unrolled
    ``rounds_per_checkpoint`` at a time, then checkpointed, and stop when
    the largest relative change in a round falls below ``tol``; without that
    after ``max_rounds`` an error is raised.
    """
    spark = edges.sparkSession
    nodes = checkpointed(
        edges.select(F.col("src").alias("node"))
        .union(edges.select(F.col("dst").alias("node")))
        .distinct()
    )
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "Airport string, Rank double")
    out = edges.groupBy("src").agg(F.sum("w").alias("_out"))
    trans = checkpointed(
        edges.join(out, "src").select("src", "dst", (F.col("w") / F.col("_out")).alias("p"))
    )
    teleport = F.lit((1.0 - damping) / n)

    def step(x: DataFrame) -> DataFrame:
        contrib = (
            trans.join(x, trans["src"] == x["node"], "inner")
            .groupBy(F.col("dst").alias("node"))
            .agg(F.sum(F.col("x") * F.col("p")).alias("_c"))
        )
        return nodes.join(contrib, "node", "left").select(
            "node", (teleport + damping * F.coalesce(F.col("_c"), F.lit(0.0))).alias("x")
        )

    x = checkpointed(nodes.withColumn("x", F.lit(1.0 / n)))
    done = 0
    while done < max_rounds:
        for _ in range(rounds_per_checkpoint - 1):
            x = step(x)
        before = checkpointed(x)
        x = checkpointed(step(before))
        done += rounds_per_checkpoint
        change = (
            x.join(before.withColumnRenamed("x", "_prev"), "node")
            .agg(F.max(F.abs(F.col("x") - F.col("_prev")) / F.col("x")))
            .first()[0]
        )
        if change is not None and change < tol:
            break
    else:
        raise RuntimeError(f"ranks still changed by more than {tol} after {max_rounds} rounds")
    total = x.agg(F.sum("x")).first()[0]
    return x.select(F.col("node").alias("Airport"), (F.col("x") / F.lit(total)).alias("Rank"))
