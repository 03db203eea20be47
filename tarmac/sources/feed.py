"""Readers for the on-time feed and its lookups.

Every reader binds columns by name. CSV files are read with their header and
without schema inference, so each field arrives as text and is typed later by
the lenient casts; giving the CSV reader a schema would bind by position and
silently shift fields when a delivery reorders or adds columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Columns of a delivered on-time record, in feed order, with their types.
FEED_SCHEMA = (
    "record_id bigint, Year int, Month string, DayofMonth string, DayOfWeek int, "
    "DepTime string, CRSDepTime string, ArrTime string, CRSArrTime string, "
    "UniqueCarrier string, FlightNum int, TailNum string, ActualElapsedTime string, "
    "CRSElapsedTime string, AirTime string, ArrDelay string, DepDelay string, "
    "Origin string, Dest string, Distance string, TaxiIn string, TaxiOut string, "
    "Cancelled string, CancellationCode string, Diverted int, CarrierDelay string, "
    "WeatherDelay string, NASDelay string, SecurityDelay string, "
    "LateAircraftDelay string, received_at timestamp, source_file string"
)

FEED_COLUMNS = [part.strip().split(" ")[0] for part in FEED_SCHEMA.split(",")]

# Fields the feed delivers as typed values rather than text.
_TYPED_FIELDS = {
    "record_id": "bigint",
    "Year": "int",
    "DayOfWeek": "int",
    "FlightNum": "int",
    "Diverted": "int",
    "received_at": "timestamp",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A Parquet table stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivered on-time records (Parquet)."""
    return read_table(spark, data_dir, "flight_rows")


def read_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The carrier code-to-name lookup (columns Code, Description)."""
    return read_table(spark, data_dir, "carrier_lookup")


def read_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "airport_lookup")


def read_planes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "plane_registry")


# Stands for a quoted empty field while a file is read: only unquoted ones are null.
_QUOTED_EMPTY = "\0"


def _read_csv(spark: SparkSession, path: str, infer_schema: bool, line_breaks: bool) -> DataFrame:
    raw = spark.read.csv(path, header=True, inferSchema=infer_schema, multiLine=line_breaks, escape='"', emptyValue=_QUOTED_EMPTY,
                         ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    text = {name for name, kind in raw.dtypes if kind == "string"}
    plain = lambda c: F.when(c == _QUOTED_EMPTY, "").otherwise(c)
    return raw.select(*[plain(F.col(f"`{c}`")).alias(c) if c in text else F.col(f"`{c}`") for c in raw.columns])


def read_feed_csv(spark: SparkSession, path: str, infer_schema: bool = False, line_breaks: bool = False) -> DataFrame:
    """Delivered on-time CSV files, bound by header name.

    Text fields stay text; the few fields the feed types (ids, year, flags,
    delivery time) are cast by name when present. Columns missing from a
    delivery come back as null, so downstream code sees one stable shape.
    With ``line_breaks``, quoted fields may hold line breaks; each file is then
    read by one task, so leave it off for large files without any.
    """
    raw = _read_csv(spark, path, infer_schema, line_breaks)
    present_cols = set(raw.columns)
    cols = []
    for name in FEED_COLUMNS:
        dtype = _TYPED_FIELDS.get(name, "string")
        if name in present_cols:
            c = F.col(f"`{name}`")
            cols.append((c.try_cast(dtype) if dtype != "string" else c.cast("string")).alias(name))
        else:
            cols.append(F.lit(None).cast(dtype).alias(name))
    return raw.select(*cols)


def read_lookup_csv(spark: SparkSession, path: str) -> DataFrame:
    """The carrier lookup CSV (header Code, Description), all text."""
    return _read_csv(spark, path, infer_schema=False, line_breaks=True).select(
        F.col("Code").cast("string"), F.col("Description").cast("string")
    )
