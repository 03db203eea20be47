"""Exact ranking metrics over a score and a 0/1 label: AUROC, average precision.

Both reduce the scored rows to a histogram of distinct scores first (one
row per score with its positive and negative counts, built with map-side
partial aggregation), then need, for each score, the counts of rows with a
lower score: a prefix sum in score order.

The distinct scores of a table, or of a large group such as one carrier, can
be as many as its rows (model margins are continuous), so a single window
would pull them all into one task. Beyond a size, the scores are therefore cut
into ranges at approximate quantiles, each range of a group is summed in its
own task, and the small table of range totals supplies each range's offset.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.session import bounded_broadcast, checkpointed

# Distinct scores handled per range task when a global prefix sum is split.
SCORES_PER_RANGE = 500_000
MAX_RANGES = 4096


def score_histogram(scored: DataFrame, score: str, label: str, by: list[str]) -> DataFrame:
    """One row per (group, distinct score) with positive and negative counts."""
    return scored.groupBy(*by, F.col(score).alias("_s")).agg(
        F.count_if(F.col(label) == 1.0).alias("_pos"),
        F.count_if(F.col(label) == 0.0).alias("_neg"),
    )


def _with_prefix_below(hist: DataFrame, by: list[str], values: list[str]) -> DataFrame:
    """Add ``<v>_below``: the sum of ``v`` over rows of the group with lower score."""
    below = lambda w, name: {name(v): F.coalesce(F.sum(v).over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) for v in values}
    # Materialised once: the count below and the prefix sums then read the
    # stored histogram instead of recomputing it from the scored rows.
    hist = checkpointed(hist)
    n = hist.count()
    ranges = min(MAX_RANGES, max(1, math.ceil(n / SCORES_PER_RANGE)))
    if ranges == 1:
        return hist.withColumns(below(Window.partitionBy(*by).orderBy("_s"), "{}_below".format))

    probs = [i / ranges for i in range(1, ranges)]
    cuts = sorted(set(hist.approxQuantile("_s", probs, 1.0 / (4 * ranges))))
    splits = [-math.inf] + [c for c in cuts if math.isfinite(c)] + [math.inf]
    bucketed = Bucketizer(splits=splits, inputCol="_s", outputCol="_range").transform(
        hist.withColumn("_s", F.col("_s").cast("double"))
    )
    # One row per group and range; each range of a group is a task of its own.
    totals = bucketed.groupBy(*by, "_range").agg(*[F.sum(v).alias(v) for v in values])
    offsets = totals.withColumns(below(Window.partitionBy(*by).orderBy("_range"), "{}_off".format)).drop(*values)
    local = bucketed.withColumns(below(Window.partitionBy(*by, "_range").orderBy("_s"), "{}_in".format))
    same = [F.col(f"l.{c}").eqNullSafe(F.col(f"o.{c}")) for c in [*by, "_range"]]
    joined = local.alias("l").join(bounded_broadcast(offsets).alias("o"), same)
    return joined.select(*[f"l.{c}" for c in hist.columns], *[(F.col(f"{v}_off") + F.col(f"{v}_in")).alias(f"{v}_below") for v in values])


def _ranked(scored: DataFrame, score: str, label: str, by: list[str]) -> DataFrame:
    """Positives, Negatives, mean score and exact AUROC per group."""
    valid = scored.where(
        F.col(score).isNotNull() & ~F.isnan(F.col(score)) & F.col(label).isin(0.0, 1.0)
    )
    hist = _with_prefix_below(score_histogram(valid, score, label, by), by, ["_neg"])
    agg = hist.groupBy(*by).agg(
        F.coalesce(F.sum("_pos"), F.lit(0)).cast("bigint").alias("Positives"),
        F.coalesce(F.sum("_neg"), F.lit(0)).cast("bigint").alias("Negatives"),
        F.sum(F.col("_pos") * (F.col("_neg_below") + F.col("_neg") * 0.5)).alias("_u"),
        (F.sum(F.col("_s") * (F.col("_pos") + F.col("_neg"))) / F.sum(F.col("_pos") + F.col("_neg"))).alias("mean"),
    )
    auroc = F.when(
        (F.col("Positives") > 0) & (F.col("Negatives") > 0),
        F.col("_u") / (F.col("Positives").cast("double") * F.col("Negatives")),
    )
    return agg.select(*by, "Positives", "Negatives", "mean", auroc.alias("auroc"))


def exact_auroc(scored: DataFrame, score: str, label: str = "label",
                by: list[str] | None = None) -> DataFrame:
    """Positives, Negatives and the exact AUROC (ties count one half).

    AUROC = sum over scores s of pos(s) * (negatives below s + neg(s) / 2),
    divided by Positives * Negatives; null when either class is missing.
    Rows with a null or NaN score or label are ignored. Without ``by`` the
    result is always one row, also for an empty input.
    """
    return _ranked(scored, score, label, list(by or [])).drop("mean")


def quality_by_segment(scored: DataFrame, segments: dict[str, str], probability: str = "probability", label: str = "label") -> DataFrame:
    """How well a model ranks and estimates within each value of several columns.

    ``segments`` maps a name for the report to a column. One row per name and
    value, with rows, positives, mean probability and exact AUROC.
    """
    each = F.inline(F.array(*[F.struct(F.lit(name).alias("Segment"), F.col(c).alias("Value")) for name, c in segments.items()]))
    ranked = _ranked(scored.select(probability, label, each), probability, label, ["Segment", "Value"])
    return ranked.select("Segment", "Value", (F.col("Positives") + F.col("Negatives")).alias("Rows"), F.col("Positives").alias("LateRows"),
                         F.col("mean").alias("MeanProbability"), "auroc")


def average_precision(scored: DataFrame, score: str, label: str = "label") -> DataFrame:
    """Positives, Negatives and exact average precision (tied scores together).

    AP = sum over distinct thresholds t of pos(t) / P * precision(t), where
    precision(t) counts every row with score >= t. The histogram of distinct
    scores is materialised once; the two class totals (two numbers) are
    read from it, and the sum itself stays distributed.
    """
    valid = scored.where(
        F.col(score).isNotNull() & ~F.isnan(F.col(score)) & F.col(label).isin(0.0, 1.0)
    )
    hist = checkpointed(
        score_histogram(valid, score, label, []).withColumn("_all", F.col("_pos") + F.col("_neg"))
    )
    totals = hist.agg(
        F.coalesce(F.sum("_pos"), F.lit(0)).alias("P"), F.coalesce(F.sum("_all"), F.lit(0)).alias("A")
    ).first()
    p_total, a_total = int(totals["P"]), int(totals["A"])
    hist = _with_prefix_below(hist, [], ["_pos", "_all"])
    at_or_above_pos = F.lit(p_total) - F.col("_pos_below")
    at_or_above_all = F.lit(a_total) - F.col("_all_below")
    term = F.col("_pos") / F.lit(float(max(p_total, 1))) * (at_or_above_pos / at_or_above_all)
    return hist.agg(F.sum(term).alias("_ap")).select(
        F.lit(p_total).cast("bigint").alias("Positives"),
        F.lit(a_total - p_total).cast("bigint").alias("Negatives"),
        F.when(F.lit(p_total) > 0, F.coalesce(F.col("_ap"), F.lit(0.0))).alias("AveragePrecision"),
    )


def binned_auroc(scored: DataFrame, score: str, label: str = "label",
                 num_bins: int = 1000) -> DataFrame:
    """AUROC from at most ``num_bins`` score thresholds (Spark's evaluator)."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    valid = scored.where(
        F.col(score).isNotNull() & ~F.isnan(F.col(score)) & F.col(label).isin(0.0, 1.0)
    ).select(F.col(score).cast("double").alias("_score"), F.col(label).cast("double").alias("_label"))
    counts = valid.agg(
        F.count_if(F.col("_label") == 1.0).alias("P"), F.count_if(F.col("_label") == 0.0).alias("N")
    ).first()
    p, n = int(counts["P"]), int(counts["N"])
    value = None
    if p > 0 and n > 0:
        ev = BinaryClassificationEvaluator(
            rawPredictionCol="_score", labelCol="_label", metricName="areaUnderROC", numBins=num_bins
        )
        value = float(ev.evaluate(valid))
    return scored.sparkSession.createDataFrame(
        [(p, n, value)], "Positives bigint, Negatives bigint, auroc double"
    )


def confusion(scored: DataFrame, prediction, label: str = "label") -> DataFrame:
    """TP, FP, TN, FN, accuracy, precision and recall of a 0/1 prediction."""
    pred = prediction if not isinstance(prediction, str) else F.col(prediction)
    lab = F.col(label)
    agg = scored.agg(
        F.count_if((pred == 1) & (lab == 1.0)).alias("TP"),
        F.count_if((pred == 1) & (lab == 0.0)).alias("FP"),
        F.count_if((pred == 0) & (lab == 0.0)).alias("TN"),
        F.count_if((pred == 0) & (lab == 1.0)).alias("FN"),
    )
    total = F.col("TP") + F.col("FP") + F.col("TN") + F.col("FN")
    return agg.select(
        "TP", "FP", "TN", "FN",
        F.when(total > 0, (F.col("TP") + F.col("TN")) / total).alias("Accuracy"),
        F.when(F.col("TP") + F.col("FP") > 0, F.col("TP") / (F.col("TP") + F.col("FP"))).alias("Precision"),
        F.when(F.col("TP") + F.col("FN") > 0, F.col("TP") / (F.col("TP") + F.col("FN"))).alias("Recall"),
    )


def calibration(scored: DataFrame, probability: str = "probability", label: str = "label",
                bins: int = 10) -> DataFrame:
    """Rows, mean probability and positive share per probability bin."""
    b = F.least(F.floor(F.col(probability) * bins), F.lit(bins - 1)).cast("int")
    return (
        scored.groupBy(b.alias("Bin"))
        .agg(
            F.count(F.lit(1)).alias("Rows"),
            F.avg(probability).alias("MeanProbability"),
            F.avg(F.when(F.col(label) == 1.0, 1.0).otherwise(0.0)).alias("PositiveShare"),
        )
        .orderBy("Bin")
    )
