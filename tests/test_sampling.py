"""Samples and splits: key-hash results are independent of partitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from tarmac.operators.sampling import keyed_sample, keyed_split, seeded_split


def _ids(spark, n=5000):
    return spark.range(1, n + 1).withColumnRenamed("id", "record_id")


def test_keyed_sample_ignores_partitioning(spark):
    base = _ids(spark)
    a = {r[0] for r in keyed_sample(base.repartition(1)).collect()}
    b = {r[0] for r in keyed_sample(base.repartition(13)).collect()}
    assert a == b and 350 < len(a) < 650


def test_keyed_split_disjoint_complete_and_copies_together(spark):
    base = _ids(spark)
    doubled = base.unionByName(base)
    sides = keyed_split(doubled).groupBy("record_id").agg(F.count_distinct("side").alias("n"))
    assert sides.where("n > 1").count() == 0
    split = keyed_split(base)
    assert split.count() == 5000
    test_share = split.where(F.col("side") == "test").count() / 5000
    assert 0.17 < test_share < 0.23


def test_seeded_split_is_a_partition_of_its_input(spark):
    base = _ids(spark, 2000)
    out = seeded_split(base)
    assert out.count() == 2000
    assert out.select("record_id").distinct().count() == 2000
    assert set(r[0] for r in out.select("side").distinct().collect()) == {"train", "test"}
