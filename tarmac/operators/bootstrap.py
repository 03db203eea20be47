"""How far an AUROC may be off: its distribution over records drawn anew.

Every replicate gives each record a random weight, Poisson with mean 1, as if
records were drawn with replacement. The weight is a function of the record's id
and the replicate alone, so neither partitioning nor row order changes it, and
all rows of a record share it. All replicates are counted in one pass over the
rows in score order: each range of scores yields its sums per replicate, and the
ranges are joined by running sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import exp, factorial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

REPLICATES = 1000
# Rows weighted at once; with 1,000 replicates, a few tens of megabytes.
CHUNK = 4096

_LIMITS = np.cumsum([exp(-1) / factorial(k) for k in range(12)])


def record_weights(ids: np.ndarray, replicates: int) -> np.ndarray:
    """Poisson weights with mean 1, one row for each id and one column for each replicate."""
    x = ids.astype(np.uint64)[:, None] * np.uint64(0x9E3779B97F4A7C15) + np.arange(1, replicates + 1, dtype=np.uint64) * np.uint64(0xD1B54A32D192ED03)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    share = (x ^ (x >> np.uint64(31))) / 2.0**64
    return np.searchsorted(_LIMITS, share, "right").astype(float)


def _range_sums(replicates: int):
    """Per range of scores and replicate: late and punctual weight, and the weighted pairs within the range in the right order."""
    def sums(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        late, punctual, pairs = np.zeros((3, replicates))
        # Weights of the last score so far, which may go on in the next chunk.
        tied, tied_late, tied_punctual, part = None, np.zeros(replicates), np.zeros(replicates), None
        for frame in frames:
            for k in range(0, len(frame), CHUNK):
                rows = frame.iloc[k : k + CHUNK]
                part, scores, is_late = rows["part"].iloc[0], rows["score"].to_numpy(), rows["label"].to_numpy() == 1.0
                weights = record_weights(rows["record_id"].to_numpy(), replicates)
                starts = np.flatnonzero(np.diff(scores, prepend=np.nan) != 0)
                late_at = np.add.reduceat(weights * is_late[:, None], starts)
                punctual_at = np.add.reduceat(weights * ~is_late[:, None], starts)
                if scores[0] == tied:
                    late_at[0] += tied_late
                    punctual_at[0] += tied_punctual
                elif tied is not None:
                    late_at, punctual_at = np.vstack([tied_late, late_at]), np.vstack([tied_punctual, punctual_at])
                below = punctual + np.cumsum(punctual_at, axis=0) - punctual_at
                pairs += (late_at * (below + punctual_at / 2))[:-1].sum(axis=0)
                late, punctual = late + late_at[:-1].sum(axis=0), punctual + punctual_at[:-1].sum(axis=0)
                tied, tied_late, tied_punctual = scores[-1], late_at[-1], punctual_at[-1]
        if part is not None:
            yield pd.DataFrame({"part": part, "replicate": range(replicates), "late": late + tied_late, "punctual": punctual + tied_punctual,
                                "pairs": pairs + tied_late * (punctual + tied_punctual / 2)})
    return sums


def auroc_replicates(scored: DataFrame, score: str, label: str = "label", record: str = "record_id", replicates: int = REPLICATES) -> DataFrame:
    """One AUROC (replicate, auroc) for each time the records are drawn anew; null where a class is missing."""
    rows = (scored.select(F.col(record).alias("record_id"), F.col(score).cast("double").alias("score"), F.col(label).alias("label"))
            .repartitionByRange("score").sortWithinPartitions("score").withColumn("part", F.spark_partition_id()))
    ranges = rows.mapInPandas(_range_sums(replicates), "part int, replicate int, late double, punctual double, pairs double")
    before = Window.partitionBy("replicate").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    whole = ranges.withColumn("pairs", F.col("pairs") + F.col("late") * F.coalesce(F.sum("punctual").over(before), F.lit(0.0)))
    total = whole.groupBy("replicate").agg(*[F.sum(c).alias(c) for c in ("late", "punctual", "pairs")])
    possible = F.col("late") * F.col("punctual")
    return total.select("replicate", F.when(possible > 0, F.col("pairs") / possible).alias("auroc"))


def auroc_interval(scored: DataFrame, score: str, label: str = "label", record: str = "record_id", replicates: int = REPLICATES) -> DataFrame:
    """Columns Lower and Upper: the 2.5 % and 97.5 % points of the AUROC over the replicates."""
    points = F.percentile("auroc", F.array(F.lit(0.025), F.lit(0.975)))
    return (auroc_replicates(scored, score, label, record, replicates).agg(points.alias("p"))
            .select(F.col("p")[0].alias("Lower"), F.col("p")[1].alias("Upper")))
