"""Sampling and splitting: the seeded Bernoulli mode and a key-hash mode.

Spark's seeded ``sample`` and ``randomSplit`` draw from a per-partition
random generator, so the rows chosen change with partitioning. The key-hash
mode decides each row from md5 of its record id alone: the same rows are
chosen on any cluster, and all copies of a record share one fate. Sample and
split use different salts so that the split is independent of the sample.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.labels import bucket_threshold, hash_bucket, late_label
from tarmac.session import checkpointed

LABELLED_COLUMNS = [
    "Month", "DayofMonth", "Distance", "CRSDepTime", "CarrierCode", "Origin", "ArrDelay",
]


def delay_label(clean: DataFrame, keep_id: bool = False) -> DataFrame:
    """The model's columns plus ``label`` (1.0 when ArrDelay > 15)."""
    cols = (["record_id"] if keep_id else []) + LABELLED_COLUMNS
    return clean.select(*cols, late_label("ArrDelay").alias("label"))


def seeded_sample(df: DataFrame, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Bernoulli sample without replacement (Spark's seeded generator)."""
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def seeded_split(df: DataFrame, weights=(0.8, 0.2), seed: int = 42,
                 names=("train", "test")) -> DataFrame:
    """Random split into named sides, returned as one frame with ``side``.

    The input is checkpointed first so both sides are drawn from the same
    materialised rows: every row lands on exactly one side.
    """
    base = checkpointed(df)
    parts = base.randomSplit(list(weights), seed=seed)
    out = None
    for name, part in zip(names, parts):
        tagged = part.withColumn("side", F.lit(name))
        out = tagged if out is None else out.unionByName(tagged)
    return out


def in_keyed_sample(fraction: float = 0.1, seed: int = 42, key: str = "record_id"):
    """Whether the md5 bucket of ``'<seed>:sample:<key>'`` is below the fraction."""
    return hash_bucket(seed, "sample", key) < F.lit(bucket_threshold(fraction))


def keyed_sample(df: DataFrame, fraction: float = 0.1, seed: int = 42,
                 key: str = "record_id") -> DataFrame:
    """The rows that :func:`in_keyed_sample` picks."""
    return df.where(in_keyed_sample(fraction, seed, key))


def keyed_side(test_fraction: float = 0.2, seed: int = 42, key: str = "record_id"):
    """'test' when the md5 bucket of ``'<seed>:split:<key>'`` is in the top fraction."""
    bound = bucket_threshold(1.0 - test_fraction)
    return F.when(hash_bucket(seed, "split", key) >= F.lit(bound), F.lit("test")).otherwise(
        F.lit("train")
    )


def keyed_split(df: DataFrame, test_fraction: float = 0.2, seed: int = 42,
                key: str = "record_id") -> DataFrame:
    """``df`` with a ``side`` column from the key hash; nothing is dropped."""
    return df.withColumn("side", keyed_side(test_fraction, seed, key))
