"""Incremental upsert of delivery batches into a current-flights table.

Without a table format that offers MERGE, the merge is built from plain
Parquet folders under one root, all partitioned by the flight's Year and
Month (every version of a flight shares them, since they are key parts):

* ``versions`` - every delivered record with a complete key, once per
  record_id. A batch appends only records the log does not hold yet (an
  anti join restricted to the batch's flight months), so re-applying a
  batch appends nothing.
* ``current`` - per flight key, the latest version (largest received_at,
  ties to the larger record_id) and the number of distinct record ids.
  Only the flight months a batch touched are recomputed from the log and
  rewritten (dynamic partition overwrite); all other months stay as they
  are.
* ``quarantine`` - records with a null key part, also once per record_id.

Because ``current`` is a function of the set of logged records, applying
batches in any order, or applying one twice, yields the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.casts import lenient_float, lenient_int
from tarmac.operators.feed_quality import FLIGHT_KEY
from tarmac.session import bounded_broadcast, checkpointed, read_if_present

VERSION_SCHEMA = (
    "Year int, Month int, DayofMonth int, UniqueCarrier string, FlightNum int, Origin string, "
    "record_id bigint, received_at timestamp, ArrDelay float, DepDelay float, Cancelled int"
)
CURRENT_SCHEMA = VERSION_SCHEMA + ", versions bigint"
CURRENT_COLUMNS = [part.strip().split(" ")[0] for part in CURRENT_SCHEMA.split(",")]
QUARANTINE_SCHEMA = "record_id bigint, received_at timestamp, source_file string, Year int, Month string"

_MONTHS = ["Year", "Month"]


def _typed(batch: DataFrame) -> DataFrame:
    return batch.select(
        "Year",
        lenient_int("Month").alias("Month"),
        lenient_int("DayofMonth").alias("DayofMonth"),
        "UniqueCarrier",
        "FlightNum",
        "Origin",
        "record_id",
        "received_at",
        lenient_float("ArrDelay").alias("ArrDelay"),
        lenient_float("DepDelay").alias("DepDelay"),
        lenient_int("Cancelled").alias("Cancelled"),
        F.col("source_file"),
        F.col("Month").alias("_month_text"),
    )


def _key_complete():
    cond = None
    for c in FLIGHT_KEY:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return cond


def latest_versions(versions: DataFrame) -> DataFrame:
    """Per flight key: the latest version and the number of records.

    ``versions`` holds each record once, as the log does, so a plain count
    is exact and one shuffle is enough. Partial aggregation spreads even a
    key shared by very many records over many tasks before it meets in one row.
    """
    payload = F.struct(
        "received_at", "record_id", "ArrDelay", "DepDelay", "Cancelled"
    )
    return versions.groupBy(*FLIGHT_KEY).agg(
        F.max(payload).alias("_v"), F.count("record_id").alias("versions")
    ).select(
        *FLIGHT_KEY, "_v.record_id", "_v.received_at", "_v.ArrDelay", "_v.DepDelay",
        "_v.Cancelled", "versions",
    )


def merge_batch(spark: SparkSession, root: str, batch: DataFrame) -> int:
    """Merge one delivery batch into the tables under ``root``.

    Returns the number of newly logged records (0 when the batch was
    already logged). The batch's months are rebuilt from the log either way,
    so a run that broke off between the two writes is mended by a retry.
    """
    versions_path, current_path, quarantine_path = (
        f"{root}/versions", f"{root}/current", f"{root}/quarantine",
    )
    typed = _typed(batch)

    rejected = typed.where(~_key_complete()).select(
        "record_id", "received_at", "source_file", "Year", F.col("_month_text").alias("Month")
    ).dropDuplicates(["record_id"])
    known_rejects = read_if_present(spark, quarantine_path, QUARANTINE_SCHEMA).select("record_id")
    new_rejects = checkpointed(rejected.join(known_rejects, "record_id", "left_anti"))
    if not new_rejects.isEmpty():
        new_rejects.write.mode("append").parquet(quarantine_path)

    complete = typed.where(_key_complete()).select(*VERSION_SCHEMA_COLUMNS).dropDuplicates(["record_id"])
    log = read_if_present(spark, versions_path, VERSION_SCHEMA)
    months = complete.select(*_MONTHS).distinct()
    logged = log.join(bounded_broadcast(months), _MONTHS, "left_semi").select(*_MONTHS, "record_id")
    fresh = checkpointed(complete.join(logged, [*_MONTHS, "record_id"], "left_anti"))
    added = fresh.count()
    if added:
        fresh.repartitionByRange(*FLIGHT_KEY).write.mode("append").partitionBy(*_MONTHS).parquet(
            versions_path
        )
    elif complete.isEmpty():
        return 0

    touched = bounded_broadcast(months)
    log = spark.read.schema(VERSION_SCHEMA).parquet(versions_path)
    rebuilt = latest_versions(log.join(touched, _MONTHS, "left_semi"))
    # One row per key now: range partitioning by the key keeps each task on
    # a contiguous run of flight days, so it writes one or two month folders.
    (
        rebuilt.select(*CURRENT_COLUMNS)
        .repartitionByRange(*FLIGHT_KEY)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*_MONTHS)
        .parquet(current_path)
    )
    return added


VERSION_SCHEMA_COLUMNS = [part.strip().split(" ")[0] for part in VERSION_SCHEMA.split(",")]


def read_current(spark: SparkSession, root: str) -> DataFrame:
    return read_if_present(spark, f"{root}/current", CURRENT_SCHEMA).select(*CURRENT_COLUMNS)


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return read_if_present(spark, f"{root}/quarantine", QUARANTINE_SCHEMA)
