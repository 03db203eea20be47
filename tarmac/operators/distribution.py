"""Quantiles and distinct counts per group, exact and approximate.

The exact versions never collect a group's values into one buffer: values
are first counted per (group, value), which shrinks a hot group to one row
per distinct delay, and the cumulative counts run over that histogram.
The approximate versions use Spark's mergeable sketches (quantile summaries
and HyperLogLog++), which aggregate partially on every executor.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.session import bounded_broadcast, checkpointed


def exact_quantiles(df: DataFrame, group: str, value: str,
                    probs: dict[str, float]) -> DataFrame:
    """Nearest-rank quantiles per group: smallest v with count(<= v) >= p * n.

    ``probs`` maps output column names to probabilities. The comparison is
    done in integers (p as an exact fraction), so 0.9 * n never suffers a
    rounding error.
    """
    hist = df.where(F.col(value).isNotNull() & ~F.isnan(value)).groupBy(group, value).agg(
        F.count(F.lit(1)).alias("_c")
    )
    w = Window.partitionBy(group).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    cum = hist.withColumns(
        {"_cum": F.sum("_c").over(w), "_n": F.sum("_c").over(Window.partitionBy(group))}
    )
    aggs = [F.max("_n").alias("Flights")]
    for name, p in probs.items():
        frac = Fraction(p).limit_denominator(10**6)
        reached = F.col("_cum") * frac.denominator >= F.col("_n") * frac.numerator
        aggs.append(F.min(F.when(reached, F.col(value))).alias(name))
    return cum.groupBy(group).agg(*aggs)


def approx_quantiles(df: DataFrame, group: str, value: str, probs: dict[str, float],
                     accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles per group; rank error about 1 / ``accuracy``."""
    names = list(probs)
    q = F.percentile_approx(value, [probs[n] for n in names], accuracy)
    agg = df.where(F.col(value).isNotNull() & ~F.isnan(value)).groupBy(group).agg(
        F.count(F.lit(1)).alias("Flights"), q.alias("_q")
    )
    return agg.select(group, "Flights", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def approx_distinct_pairs(df: DataFrame, group: str, a: str, b: str, rsd: float = 0.02,
                          exact_below: int = 100) -> DataFrame:
    """Approximate distinct (a, b) pairs per group, exact for small groups.

    HyperLogLog++ gives every group's estimate in one pass. Groups whose
    estimate falls below twice ``exact_below`` are recounted exactly (a
    distinct then a count, both partial aggregations) over their rows only,
    so a small count is always exact.
    """
    pair = F.concat_ws("\u0001", F.col(a), F.col(b))
    est = checkpointed(df.groupBy(group).agg(F.approx_count_distinct(pair, rsd).alias("_est")))
    small = est.where(F.col("_est") < 2 * exact_below).select(group)
    exact = (
        df.join(bounded_broadcast(small), group, "left_semi")
        .select(group, a, b)
        .distinct()
        .groupBy(group)
        .agg(F.count(F.lit(1)).alias("_exact"))
    )
    return est.join(exact, group, "left").select(
        group, F.coalesce(F.col("_exact"), F.col("_est")).cast("bigint").alias("Routes")
    )
