"""Stored intermediate tables and small-table checks shared by the operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tarmac.session import fresh_dir, remove_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    Cuts the lineage: later steps see the same rows, and a lost executor costs
    no recomputation of what came before.
    """
    return _store(df, fresh_dir(df.sparkSession, purpose))


def _store(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession, purpose: str) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Gives a function like ``stored`` whose tables are deleted at the end of the block.

    What is needed later must be stored inside the block.
    """
    paths: list[str] = []

    def keep(df: DataFrame) -> DataFrame:
        paths.append(fresh_dir(spark, purpose))
        return _store(df, paths[-1])

    try:
        yield keep
    finally:
        for path in paths:
            remove_dir(spark, path)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")
