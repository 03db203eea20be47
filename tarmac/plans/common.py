"""Shared inputs of the query plans: the raw feed and the clean flight table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators.cleaning import clean_flights
from tarmac.sources.feed import read_carriers, read_flights


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_flights(spark, data_dir)


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean flight table built from the feed and the carrier lookup."""
    return clean_flights(read_flights(spark, data_dir), read_carriers(spark, data_dir))
