"""Feed ingestion: type every field leniently and split accepted from rejected.

A delivered file is read by header names as text (see
:func:`tarmac.sources.feed.read_feed_csv`), converted without raising, and
each row is tagged with the first required field it lacks. Accepted rows go
to the typed table, the others to a quarantine table with their reason, in
one pass over the input: the tagged rows are materialised once and both
tables are written from that copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.casts import lenient_float, lenient_int
from tarmac.functions.dates import flight_date
from tarmac.operators.cleaning import reject_reason
from tarmac.session import read_if_present

INGEST_COLUMNS = [
    "record_id", "received_at", "FlightDate", "Month", "DayofMonth", "CRSDepTime",
    "Distance", "ArrDelay", "DepDelay", "Cancelled", "reject_reason",
]


def tag_feed(feed: DataFrame) -> DataFrame:
    """Typed feed rows with ``reject_reason`` (null when the row passes)."""
    typed = feed.select(
        "record_id",
        "received_at",
        "Origin",
        flight_date("Year", "Month", "DayofMonth").alias("FlightDate"),
        lenient_int("Month").alias("Month"),
        lenient_int("DayofMonth").alias("DayofMonth"),
        lenient_float("CRSDepTime").alias("CRSDepTime"),
        lenient_float("Distance").alias("Distance"),
        lenient_float("ArrDelay").alias("ArrDelay"),
        lenient_float("DepDelay").alias("DepDelay"),
        lenient_int("Cancelled").alias("Cancelled"),
    )
    return typed.withColumn("reject_reason", reject_reason()).select(*INGEST_COLUMNS)


def ingest_feed(feed: DataFrame, root: str) -> tuple[str, str]:
    """Write typed rows to ``root/typed`` and rejected rows to ``root/rejected``.

    The tagged rows are written once to ``root/tagged`` partitioned by
    whether they were accepted; the two tables are the two partitions, so
    the feed is scanned and typed exactly once.
    """
    tagged = tag_feed(feed).withColumn(
        "accepted", F.when(F.col("reject_reason").isNull(), "typed").otherwise("rejected")
    )
    tagged.write.mode("overwrite").partitionBy("accepted").parquet(f"{root}/tagged")
    typed_path = f"{root}/tagged/accepted=typed"
    rejected_path = f"{root}/tagged/accepted=rejected"
    spark = feed.sparkSession
    # A side with no rows writes no partition folder; give it an empty table.
    for path in (typed_path, rejected_path):
        empty = read_if_present(spark, path, tag_feed(feed).schema)
        if not empty.inputFiles():
            empty.write.parquet(path)
    return typed_path, rejected_path
