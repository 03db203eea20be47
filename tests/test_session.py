"""Size-checked broadcasts and the shared work folder."""

from __future__ import annotations

import os

import pytest

from tarmac.session import bounded_broadcast, checkpointed, fresh_dir, read_if_present, work_root


def test_broadcast_only_below_the_bound(spark):
    small = spark.range(10)
    assert bounded_broadcast(small, max_rows=10) is not small
    assert bounded_broadcast(small, max_rows=9) is small


def test_fresh_dirs_live_under_the_work_root(spark):
    a, b = fresh_dir(spark, "x"), fresh_dir(spark, "x")
    assert a != b and a.startswith(work_root(spark))


def test_checkpoint_cuts_lineage_and_keeps_rows(spark):
    df = spark.range(100).selectExpr("id", "id * 2 AS twice")
    cut = checkpointed(df.where("id % 2 = 0"))
    assert cut.count() == 50
    assert "Range" not in cut._jdf.queryExecution().optimizedPlan().toString()


def test_only_a_missing_table_reads_as_empty(spark):
    folder = fresh_dir(spark, "test_session")
    assert read_if_present(spark, folder, "a int").count() == 0
    os.makedirs(folder)
    with open(os.path.join(folder, "part-0.parquet"), "w") as file:
        file.write("deliberately not a Parquet file")
    with pytest.raises(Exception, match="(?i)parquet"):
        read_if_present(spark, folder, "a int").count()
