"""Queries over the raw delivered feed: typing, matching, de-duplication, audits.

Each function takes a session and the folder holding the tables. The
``*_SQL`` constants restate the expected results in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.functions.casts import lenient_float, lenient_int
from tarmac.functions.dates import flight_date
from tarmac.operators import cleaning, feed_quality
from tarmac.plans.common import clean
from tarmac.plans.reporting import CLEAN_FLIGHTS_SQL
from tarmac.session import fresh_dir
from tarmac.sources.feed import read_airports, read_carriers, read_flights
from tarmac.sources.sinks import store_and_reload

# Decimal-number test used by every lenient read in SQL.
_NUM = "'[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'"


def _float_sql(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match(trim({c}), {_NUM}) THEN TRY_CAST(trim({c}) AS FLOAT) "
        f"WHEN trim({c}) = 'NaN' THEN CAST('NaN' AS FLOAT) END"
    )


def _int_sql(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match(trim({c}), {_NUM}) "
        f"THEN TRY_CAST(trunc(TRY_CAST(trim({c}) AS DOUBLE)) AS INTEGER) END"
    )


_DATE_SQL = (
    "CASE WHEN \"Year\" BETWEEN 1 AND 9999 AND regexp_full_match(Month, '[0-9]{1,2}') "
    "AND regexp_full_match(DayofMonth, '[0-9]{1,2}') THEN TRY_CAST(printf('%04d-%02d-%02d', "
    "\"Year\", CAST(Month AS INTEGER), CAST(DayofMonth AS INTEGER)) AS DATE) END"
)

LENIENT_CASTS_SQL = f"""
SELECT record_id, {_float_sql('ArrDelay')} AS ArrDelay, {_float_sql('DepDelay')} AS DepDelay,
       {_float_sql('Distance')} AS Distance, {_float_sql('CRSDepTime')} AS CRSDepTime,
       {_int_sql('Month')} AS Month, {_int_sql('DayofMonth')} AS DayofMonth,
       {_int_sql('Cancelled')} AS Cancelled
FROM flight_rows
"""

FLIGHT_DATE_BUILD_SQL = f"SELECT record_id, {_DATE_SQL} AS FlightDate FROM flight_rows"

CARRIER_LOOKUP_INGEST_SQL = "SELECT Code AS CarrierCode, Description AS CarrierName FROM carrier_lookup"

CARRIER_ENRICH_SQL = """
SELECT f.record_id, f.UniqueCarrier, c.Code AS CarrierCode, c.Description AS CarrierName
FROM flight_rows f LEFT JOIN carrier_lookup c ON f.UniqueCarrier = c.Code
"""

CLEAN_FLIGHTS_QUERY_SQL = CLEAN_FLIGHTS_SQL + "SELECT * FROM clean_flights"

UNKNOWN_CARRIER_QUARANTINE_SQL = """
SELECT record_id, UniqueCarrier, received_at, source_file FROM flight_rows f
WHERE NOT EXISTS (SELECT 1 FROM carrier_lookup c WHERE c.Code = f.UniqueCarrier)
"""

EXACT_REDELIVERY_DEDUP_SQL = "SELECT DISTINCT * FROM flight_rows"

AIRPORT_ENRICH_SQL = CLEAN_FLIGHTS_SQL + """
SELECT c.record_id, c.Origin, o.airport AS OriginName, o.state AS OriginState,
       c.Dest, d.airport AS DestName, d.state AS DestState
FROM clean_flights c LEFT JOIN airport_lookup o ON c.Origin = o.iata
LEFT JOIN airport_lookup d ON c.Dest = d.iata
"""

CARRIER_NAME_MERGE_SQL = """
SELECT Description AS CarrierName, list_sort(list(DISTINCT Code)) AS Codes,
       CAST(count(DISTINCT Code) AS INTEGER) AS CodeCount
FROM carrier_lookup GROUP BY Description
"""

DISTINCT_TAILS_EXACT_SQL = """
SELECT UniqueCarrier, count(*) AS Flights, count(DISTINCT TailNum) AS Tails
FROM (SELECT DISTINCT * FROM flight_rows) GROUP BY UniqueCarrier
"""

DELAY_CAUSE_BREAKDOWN_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM flight_rows)
SELECT UniqueCarrier, count({_float_sql('CarrierDelay')}) AS ReportedFlights,
  CAST(coalesce(sum({_float_sql('CarrierDelay')}), 0) AS BIGINT) AS CarrierMinutes,
  CAST(coalesce(sum({_float_sql('WeatherDelay')}), 0) AS BIGINT) AS WeatherMinutes,
  CAST(coalesce(sum({_float_sql('NASDelay')}), 0) AS BIGINT) AS NASMinutes,
  CAST(coalesce(sum({_float_sql('SecurityDelay')}), 0) AS BIGINT) AS SecurityMinutes,
  CAST(coalesce(sum({_float_sql('LateAircraftDelay')}), 0) AS BIGINT) AS LateAircraftMinutes
FROM r GROUP BY UniqueCarrier
"""

CANCELLATION_CODE_BREAKDOWN_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM flight_rows),
c AS (SELECT UniqueCarrier, CancellationCode, count(*) AS Cancellations
      FROM r WHERE {_int_sql('Cancelled')} = 1 GROUP BY UniqueCarrier, CancellationCode)
SELECT UniqueCarrier, CancellationCode, Cancellations,
       Cancellations / sum(Cancellations) OVER (PARTITION BY UniqueCarrier) AS Share
FROM c
"""

DIVERTED_FLIGHTS_REPORT_SQL = """
SELECT Origin, count(*) AS Flights, count(*) FILTER (WHERE Diverted = 1) AS Diverted,
       count(*) FILTER (WHERE Diverted = 1) / count(*) AS DivertedShare
FROM (SELECT DISTINCT * FROM flight_rows) GROUP BY Origin
ORDER BY Diverted DESC, Origin
"""

TAXI_TIME_REPORT_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM flight_rows),
u AS (
  SELECT Origin AS Airport, CAST({_float_sql('TaxiOut')} AS DOUBLE) AS o, NULL::DOUBLE AS i FROM r
  WHERE Origin IS NOT NULL AND {_float_sql('TaxiOut')} IS NOT NULL
  UNION ALL
  SELECT Dest, NULL::DOUBLE, CAST({_float_sql('TaxiIn')} AS DOUBLE) FROM r
  WHERE Dest IS NOT NULL AND {_float_sql('TaxiIn')} IS NOT NULL
)
SELECT Airport, count(o) AS Departures, avg(o) AS AvgTaxiOut, count(i) AS Arrivals, avg(i) AS AvgTaxiIn
FROM u GROUP BY Airport
"""

TAXI_OUT_CONGESTION_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM flight_rows),
t AS (
  SELECT Origin, CAST(floor({_float_sql('CRSDepTime')} / 100) AS INTEGER) AS DepHour,
         CAST({_float_sql('TaxiOut')} AS DOUBLE) AS o
  FROM r
)
SELECT Origin, DepHour, count(*) AS Departures, avg(o) AS AvgTaxiOut
FROM t WHERE Origin IS NOT NULL AND DepHour IS NOT NULL AND o IS NOT NULL AND NOT isnan(o)
GROUP BY Origin, DepHour
"""

DIVERSION_DESTINATIONS_SQL = """
SELECT Dest, UniqueCarrier, count(*) AS Flights, count(*) FILTER (WHERE Diverted = 1) AS Diverted,
       count(*) FILTER (WHERE Diverted = 1) / count(*) AS DivertedShare
FROM (SELECT DISTINCT * FROM flight_rows) GROUP BY Dest, UniqueCarrier
"""

LATE_DELIVERY_AUDIT_SQL = f"""
WITH t AS (
  SELECT source_file,
    (year(received_at AT TIME ZONE 'UTC') * 12 + month(received_at AT TIME ZONE 'UTC'))
      - ("Year" * 12 + {_int_sql('Month')}) AS Lag,
    ("Year" IS NULL OR {_int_sql('Month')} IS NULL) AS unknown
  FROM flight_rows
)
SELECT source_file, count(*) AS Rows, count(*) FILTER (WHERE Lag >= 2) AS LateRows,
       count(*) FILTER (WHERE unknown) AS UnknownMonth, CAST(max(Lag) AS INTEGER) AS MaxLag
FROM t GROUP BY source_file ORDER BY source_file
"""

NATURAL_KEY_CONFLICTS_SQL = f"""
WITH k AS (
  SELECT "Year", {_int_sql('Month')} AS Month, {_int_sql('DayofMonth')} AS DayofMonth,
         UniqueCarrier, FlightNum, Origin, record_id, received_at, ArrDelay
  FROM flight_rows
)
SELECT "Year", Month, DayofMonth, UniqueCarrier, FlightNum, Origin,
       count(DISTINCT record_id) AS Versions, min(received_at) AS FirstReceived,
       max(received_at) AS LastReceived,
       count(DISTINCT coalesce(ArrDelay, chr(0))) > 1 AS ArrDelayChanged
FROM k
WHERE "Year" IS NOT NULL AND Month IS NOT NULL AND DayofMonth IS NOT NULL
  AND UniqueCarrier IS NOT NULL AND FlightNum IS NOT NULL AND Origin IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT record_id) > 1
"""


def _profile_sql() -> str:
    parts = []
    for f in feed_quality.PROFILED_FIELDS:
        parts.append(
            f"SELECT '{f}' AS FieldName, count(*) AS Rows, count(*) FILTER (WHERE {f} IS NULL) AS Nulls, "
            f"count(*) FILTER (WHERE {f} = 'NA') AS NATokens, "
            f"count(*) FILTER (WHERE {f} IS NOT NULL AND {f} <> trim({f})) AS Padded, "
            f"count(*) FILTER (WHERE trim({f}) = 'NaN') AS NaNs, "
            f"count(*) FILTER (WHERE {f} IS NOT NULL AND {f} <> 'NA' AND NOT regexp_full_match(trim({f}), {_NUM}) "
            f"AND trim({f}) <> 'NaN') AS Unreadable FROM flight_rows"
        )
    return "\nUNION ALL\n".join(parts)


COLUMN_QUALITY_PROFILE_SQL = _profile_sql()


def lenient_casts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven text number fields converted without failing."""
    return read_flights(spark, data_dir).select(
        "record_id",
        lenient_float("ArrDelay").alias("ArrDelay"),
        lenient_float("DepDelay").alias("DepDelay"),
        lenient_float("Distance").alias("Distance"),
        lenient_float("CRSDepTime").alias("CRSDepTime"),
        lenient_int("Month").alias("Month"),
        lenient_int("DayofMonth").alias("DayofMonth"),
        lenient_int("Cancelled").alias("Cancelled"),
    )


def flight_date_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar date of each flight, null where the parts form no real date."""
    return read_flights(spark, data_dir).select(
        "record_id", flight_date("Year", "Month", "DayofMonth").alias("FlightDate")
    )


def carrier_lookup_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The carrier lookup with Code and Description renamed, values kept exactly."""
    return cleaning.carrier_names(read_carriers(spark, data_dir))


def carrier_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flight rows with their carrier names; unknown codes kept with null names."""
    return cleaning.carrier_enrich(read_flights(spark, data_dir), read_carriers(spark, data_dir))


def clean_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean flight table: matched carriers, converted fields, required fields present."""
    return clean(spark, data_dir)


def unknown_carrier_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with an unknown carrier code, written to a quarantine table.

    Returns the quarantine table as read back from storage.
    """
    rows = cleaning.unknown_carriers(read_flights(spark, data_dir), read_carriers(spark, data_dir))
    return store_and_reload(rows, fresh_dir(spark, "carrier_quarantine"))


def exact_redelivery_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per delivered record: byte-identical redeliveries removed."""
    return feed_quality.distinct_records(read_flights(spark, data_dir))


def airport_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean flights with origin and destination airport names and states."""
    return cleaning.airport_enrich(clean(spark, data_dir), read_airports(spark, data_dir))


def carrier_name_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per carrier name, the codes that share it (names that merge carriers)."""
    return feed_quality.carrier_name_merge(read_carriers(spark, data_dir))


def _records(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    return feed_quality.distinct_records(read_flights(spark, data_dir), columns)


def distinct_tails_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights and exact distinct tail numbers per carrier code."""
    return feed_quality.distinct_tails(_records(spark, data_dir, ["UniqueCarrier", "TailNum"]))


def delay_cause_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total delay minutes per cause and carrier code."""
    causes = [field for field, _ in feed_quality.CAUSE_FIELDS]
    return feed_quality.delay_cause_breakdown(_records(spark, data_dir, ["UniqueCarrier", *causes]))


def cancellation_code_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancelled flights per carrier code and reason, with shares."""
    return feed_quality.cancellation_code_breakdown(
        _records(spark, data_dir, ["UniqueCarrier", "Cancelled", "CancellationCode"])
    )


def diverted_flights_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diverted flights and share per origin airport."""
    return feed_quality.diverted_flights_report(_records(spark, data_dir, ["Origin", "Diverted"]))


def taxi_time_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean taxi-out per departure airport and taxi-in per arrival airport."""
    return feed_quality.taxi_time_report(
        _records(spark, data_dir, ["Origin", "Dest", "TaxiIn", "TaxiOut"])
    )


def taxi_out_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean taxi-out per origin and scheduled hour, from distinct delivered records."""
    return feed_quality.taxi_out_congestion(
        _records(spark, data_dir, ["Origin", "CRSDepTime", "TaxiOut"])
    )


def diversion_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diverted flights and share per planned destination and carrier code."""
    return feed_quality.diversion_destinations(
        _records(spark, data_dir, ["Dest", "UniqueCarrier", "Diverted"])
    )


def column_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls, NA tokens, padding, NaN and unreadable values per text number field."""
    return feed_quality.column_quality_profile(read_flights(spark, data_dir))


def late_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery file, records arriving two or more months after the flight month."""
    return feed_quality.late_delivery_audit(read_flights(spark, data_dir))


def natural_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights delivered in more than one version, and whether the delay changed."""
    return feed_quality.natural_key_conflicts(read_flights(spark, data_dir))


def clean_flights_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the clean table as Parquet (overwriting) and read it back."""
    return store_and_reload(clean(spark, data_dir), fresh_dir(spark, "clean_flights"))


def flight_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type the feed, then write accepted and rejected rows to separate tables.

    Returns the union of both tables as read back, so every input row is
    accounted for exactly once.
    """
    from tarmac.operators.ingest import ingest_feed

    root = fresh_dir(spark, "feed_ingest")
    typed_path, rejected_path = ingest_feed(read_flights(spark, data_dir), root)
    return spark.read.parquet(typed_path).unionByName(spark.read.parquet(rejected_path))

