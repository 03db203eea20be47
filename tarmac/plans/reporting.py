"""Report queries over the clean flight table, one function per report.

Each function takes a session and the folder holding the tables and returns
a lazy DataFrame. The ``*_SQL`` constants state the same results in plain
SQL over the raw tables (DuckDB dialect) and serve as independent checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import reports
from tarmac.operators.cleaning import clean_flights, matched_carriers
from tarmac.functions.casts import lenient_int
from tarmac.plans.common import clean
from tarmac.session import fresh_dir
from tarmac.sources.feed import read_carriers, read_flights, read_planes
from tarmac.sources.sinks import store_and_reload

# Clean flight table in SQL: exact carrier match, lenient number reading,
# strict date parts, required-field rule.
CLEAN_FLIGHTS_SQL = r"""
WITH typed AS (
  SELECT record_id, "Year", UniqueCarrier, Origin, Dest,
    CASE WHEN regexp_full_match(trim(ArrDelay), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(ArrDelay) AS FLOAT)
         WHEN trim(ArrDelay) = 'NaN' THEN CAST('NaN' AS FLOAT) END AS ArrDelay,
    CASE WHEN regexp_full_match(trim(DepDelay), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(DepDelay) AS FLOAT)
         WHEN trim(DepDelay) = 'NaN' THEN CAST('NaN' AS FLOAT) END AS DepDelay,
    CASE WHEN regexp_full_match(trim(Distance), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(Distance) AS FLOAT)
         WHEN trim(Distance) = 'NaN' THEN CAST('NaN' AS FLOAT) END AS Distance,
    CASE WHEN regexp_full_match(trim(CRSDepTime), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(CRSDepTime) AS FLOAT)
         WHEN trim(CRSDepTime) = 'NaN' THEN CAST('NaN' AS FLOAT) END AS CRSDepTime,
    CASE WHEN regexp_full_match(trim(Month), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trunc(TRY_CAST(trim(Month) AS DOUBLE)) AS INTEGER) END AS Month,
    CASE WHEN regexp_full_match(trim(DayofMonth), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trunc(TRY_CAST(trim(DayofMonth) AS DOUBLE)) AS INTEGER) END AS DayofMonth,
    CASE WHEN regexp_full_match(trim(Cancelled), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trunc(TRY_CAST(trim(Cancelled) AS DOUBLE)) AS INTEGER) END AS Cancelled,
    CASE WHEN "Year" BETWEEN 1 AND 9999 AND regexp_full_match(Month, '[0-9]{1,2}') AND regexp_full_match(DayofMonth, '[0-9]{1,2}')
         THEN TRY_CAST(printf('%04d-%02d-%02d', "Year", CAST(Month AS INTEGER), CAST(DayofMonth AS INTEGER)) AS DATE) END AS FlightDate
  FROM flight_rows
),
clean_flights AS (
  SELECT t.record_id, t."Year", t.Month, t.DayofMonth, t.FlightDate, t.CRSDepTime,
         t.UniqueCarrier, c.Code AS CarrierCode, c.Description AS CarrierName,
         t.Origin, t.Dest, t.Distance, t.DepDelay, t.ArrDelay, t.Cancelled
  FROM typed t JOIN carrier_lookup c ON t.UniqueCarrier = c.Code
  WHERE t.ArrDelay IS NOT NULL AND NOT isnan(t.ArrDelay)
    AND t.Month IS NOT NULL AND t.DayofMonth IS NOT NULL
    AND t.Distance IS NOT NULL AND NOT isnan(t.Distance)
    AND t.CRSDepTime IS NOT NULL AND NOT isnan(t.CRSDepTime)
    AND t.Origin IS NOT NULL
)
"""

DAILY_DELAY_REPORT_SQL = CLEAN_FLIGHTS_SQL + """
SELECT FlightDate, round(avg(DepDelay), 2) AS AvgDepDelay, round(avg(ArrDelay), 2) AS AvgArrDelay,
       count(*) AS TotalFlights
FROM clean_flights GROUP BY FlightDate ORDER BY FlightDate NULLS FIRST
"""

CARRIER_DELAY_REPORT_SQL = CLEAN_FLIGHTS_SQL + """
SELECT CarrierName, round(avg(ArrDelay), 2) AS AvgArrDelay, count(*) AS TotalFlights,
       round(count(*) FILTER (WHERE Cancelled = 1) / count(*) * 100, 2) AS CancelRate
FROM clean_flights GROUP BY CarrierName ORDER BY TotalFlights DESC, CarrierName
"""

AIRPORT_DEPARTURE_REPORT_SQL = CLEAN_FLIGHTS_SQL + """
SELECT Origin, count(*) AS TotalDepartures, round(avg(DepDelay), 2) AS AvgDepDelay
FROM clean_flights GROUP BY Origin ORDER BY TotalDepartures DESC, Origin
"""

ROUTE_DELAY_REPORT_SQL = CLEAN_FLIGHTS_SQL + """
SELECT Origin, Dest, count(*) AS Flights, avg(ArrDelay) AS AvgArrDelay,
       count(*) FILTER (WHERE ArrDelay > 15) / count(*) AS LateShare
FROM clean_flights GROUP BY Origin, Dest
"""

TOP_DELAYED_ROUTES_SQL = CLEAN_FLIGHTS_SQL + """
, routes AS (
  SELECT Origin, Dest, count(*) AS Flights, avg(ArrDelay) AS AvgArrDelay
  FROM clean_flights WHERE Dest IS NOT NULL GROUP BY Origin, Dest HAVING count(*) >= 30
)
SELECT CAST(row_number() OVER (ORDER BY AvgArrDelay DESC, Origin, Dest) AS INTEGER) AS "Rank",
       Origin, Dest, Flights, AvgArrDelay
FROM routes ORDER BY AvgArrDelay DESC, Origin, Dest LIMIT 20
"""

HOURLY_DELAY_PROFILE_SQL = CLEAN_FLIGHTS_SQL + """
SELECT CAST(floor(CRSDepTime / 100) AS INTEGER) AS DepHour, count(*) AS Flights,
       avg(DepDelay) AS AvgDepDelay, avg(ArrDelay) AS AvgArrDelay,
       count(*) FILTER (WHERE ArrDelay > 15) / count(*) AS LateShare
FROM clean_flights GROUP BY 1 ORDER BY 1
"""

DAY_OF_WEEK_REPORT_SQL = CLEAN_FLIGHTS_SQL + """
SELECT CAST(isodow(FlightDate) AS INTEGER) AS Weekday, count(*) AS Flights, avg(ArrDelay) AS AvgArrDelay,
       count(*) FILTER (WHERE ArrDelay > 15) / count(*) AS LateShare
FROM clean_flights WHERE FlightDate IS NOT NULL GROUP BY 1
"""

MONTHLY_ONTIME_RATE_SQL = CLEAN_FLIGHTS_SQL + """
SELECT CarrierCode, "Year", Month, count(*) AS Flights,
       count(*) FILTER (WHERE ArrDelay <= 15) AS OnTime,
       count(*) FILTER (WHERE ArrDelay <= 15) / count(*) AS OnTimeShare
FROM clean_flights GROUP BY CarrierCode, "Year", Month
"""

DELAY_HISTOGRAM_SQL = CLEAN_FLIGHTS_SQL + """
SELECT CAST(floor(ArrDelay / 15) * 15 AS INTEGER) AS Bin, count(*) AS Flights
FROM clean_flights GROUP BY 1 ORDER BY 1
"""

CARRIER_MARKET_SHARE_SQL = CLEAN_FLIGHTS_SQL + """
SELECT Origin, CarrierCode, count(*) AS Flights,
       count(*) / sum(count(*)) OVER (PARTITION BY Origin) AS Share
FROM clean_flights GROUP BY Origin, CarrierCode
"""

CARRIER_ORIGIN_ROLLUP_SQL = CLEAN_FLIGHTS_SQL + """
SELECT CASE grouping(CarrierName, Origin) WHEN 0 THEN 'carrier_origin' WHEN 1 THEN 'carrier' ELSE 'total' END AS Level,
       CarrierName, Origin, count(*) AS Flights, avg(ArrDelay) AS AvgArrDelay
FROM clean_flights GROUP BY ROLLUP (CarrierName, Origin)
"""

MONTHLY_CARRIER_PIVOT_SQL = CLEAN_FLIGHTS_SQL + """
SELECT CarrierName,
  count(*) FILTER (WHERE Month = 1) AS M01, count(*) FILTER (WHERE Month = 2) AS M02,
  count(*) FILTER (WHERE Month = 3) AS M03, count(*) FILTER (WHERE Month = 4) AS M04,
  count(*) FILTER (WHERE Month = 5) AS M05, count(*) FILTER (WHERE Month = 6) AS M06,
  count(*) FILTER (WHERE Month = 7) AS M07, count(*) FILTER (WHERE Month = 8) AS M08,
  count(*) FILTER (WHERE Month = 9) AS M09, count(*) FILTER (WHERE Month = 10) AS M10,
  count(*) FILTER (WHERE Month = 11) AS M11, count(*) FILTER (WHERE Month = 12) AS M12,
  count(*) AS Total
FROM clean_flights GROUP BY CarrierName
"""

CARRIER_MONTH_RANK_SQL = CLEAN_FLIGHTS_SQL + """
, agg AS (
  SELECT "Year", Month, CarrierName, avg(ArrDelay) AS AvgArrDelay, count(*) AS Flights
  FROM clean_flights WHERE "Year" IS NOT NULL GROUP BY "Year", Month, CarrierName
)
SELECT "Year", Month, CarrierName, AvgArrDelay, Flights,
       CAST(rank() OVER (PARTITION BY "Year", Month ORDER BY AvgArrDelay) AS INTEGER) AS "Rank"
FROM agg
"""

TRUE_CANCEL_RATE_SQL = r"""
WITH m AS (
  SELECT c.Description AS CarrierName,
    CASE WHEN regexp_full_match(trim(f.Cancelled), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(trunc(TRY_CAST(trim(f.Cancelled) AS DOUBLE)) AS INTEGER) END AS Cancelled
  FROM flight_rows f JOIN carrier_lookup c ON f.UniqueCarrier = c.Code
)
SELECT CarrierName, count(*) AS TotalFlights, count(*) FILTER (WHERE Cancelled = 1) AS CancelledFlights,
       round(count(*) FILTER (WHERE Cancelled = 1) / count(*) * 100, 2) AS CancelRate
FROM m GROUP BY CarrierName ORDER BY TotalFlights DESC, CarrierName
"""

REPORT_RECONCILIATION_SQL = CLEAN_FLIGHTS_SQL + """
SELECT count(*) AS CleanRows, count(*) AS DailyTotal, count(*) AS CarrierTotal,
       count(*) AS AirportTotal, true AS Consistent
FROM clean_flights
"""

AIRCRAFT_AGE_DELAY_SQL = CLEAN_FLIGHTS_SQL + r"""
, reg AS (
  SELECT tailnum,
    CASE WHEN regexp_full_match(year, '\s*[0-9]+\s*') AND TRY_CAST(trim(year) AS INTEGER) > 0
         THEN TRY_CAST(trim(year) AS INTEGER) END AS BuildYear
  FROM plane_registry
),
tails AS (SELECT DISTINCT record_id, TailNum FROM flight_rows)
SELECT CAST(r.BuildYear - r.BuildYear % 10 AS INTEGER) AS BuildDecade, count(*) AS Flights,
       avg(c.ArrDelay) AS AvgArrDelay, count(*) FILTER (WHERE c.ArrDelay > 15) / count(*) AS LateShare
FROM clean_flights c LEFT JOIN tails t ON c.record_id = t.record_id
LEFT JOIN reg r ON t.TailNum = r.tailnum
GROUP BY 1
"""


def daily_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean departure and arrival delay and flight count per flight date."""
    return reports.daily_delay_report(clean(spark, data_dir))


def carrier_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean arrival delay, flights and cancellation rate per carrier name."""
    return reports.carrier_delay_report(clean(spark, data_dir))


def airport_departure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures and mean departure delay per origin airport."""
    return reports.airport_departure_report(clean(spark, data_dir))


def route_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights, mean arrival delay and late share per directed route."""
    return reports.route_delay_report(clean(spark, data_dir))


def top_delayed_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 routes with the highest mean arrival delay (30 flights or more)."""
    return reports.top_delayed_routes(clean(spark, data_dir))


def hourly_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights, mean delays and late share per scheduled departure hour."""
    return reports.hourly_delay_profile(clean(spark, data_dir))


def day_of_week_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights, mean arrival delay and late share per weekday (1 = Monday)."""
    return reports.day_of_week_report(clean(spark, data_dir))


def monthly_ontime_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """On-time share per carrier code, year and month."""
    return reports.monthly_ontime_rate(clean(spark, data_dir))


def delay_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights per 15-minute arrival-delay bin."""
    return reports.delay_histogram(clean(spark, data_dir))


def carrier_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each carrier code's share of each origin airport's departures."""
    return reports.carrier_market_share(clean(spark, data_dir))


def carrier_origin_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights and mean arrival delay per carrier name and origin, with subtotals."""
    return reports.carrier_origin_rollup(clean(spark, data_dir))


def monthly_carrier_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights per carrier name with one column per calendar month."""
    return reports.monthly_carrier_pivot(clean(spark, data_dir))


def carrier_month_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carrier names ranked within each month by mean arrival delay."""
    return reports.carrier_month_rank(clean(spark, data_dir))


def true_cancel_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancellation rate per carrier name before rows without a delay drop."""
    flights = read_flights(spark, data_dir).select(
        "UniqueCarrier", lenient_int("Cancelled").alias("Cancelled")
    )
    matched = matched_carriers(flights, read_carriers(spark, data_dir), ["Cancelled"])
    return reports.true_cancel_rate(matched)


def report_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the three reports account for every clean flight.

    The clean flights are stored once, with only the columns the reports use;
    each report is then built from them on its own, as it is for its readers.
    """
    columns = ["FlightDate", "CarrierName", "Origin", "DepDelay", "ArrDelay", "Cancelled"]
    flights = store_and_reload(clean(spark, data_dir).select(*columns), fresh_dir(spark, "reconciliation"))
    return reports.report_reconciliation(
        flights.agg(F.count(F.lit(1)).alias("CleanRows")), reports.daily_delay_report(flights),
        reports.carrier_delay_report(flights), reports.airport_departure_report(flights))


def aircraft_age_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay by decade of build, joining clean flights to the registry."""
    c = clean_flights(read_flights(spark, data_dir), read_carriers(spark, data_dir), ["TailNum"])
    return reports.aircraft_age_delay(c, read_planes(spark, data_dir))


REPORT_CSV_EXPORT_SQL = CLEAN_FLIGHTS_SQL + """
SELECT 'daily' AS report, 'FlightDate,AvgDepDelay,AvgArrDelay,TotalFlights' AS header,
       count(DISTINCT FlightDate) + CASE WHEN count(*) FILTER (WHERE FlightDate IS NULL) > 0 THEN 1 ELSE 0 END AS data_rows
FROM clean_flights
UNION ALL
SELECT 'carrier', 'CarrierName,AvgArrDelay,TotalFlights,CancelRate', count(DISTINCT CarrierName) FROM clean_flights
UNION ALL
SELECT 'airport', 'Origin,TotalDepartures,AvgDepDelay', count(DISTINCT Origin) FROM clean_flights
"""


def report_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three delay reports as one CSV file each, for dashboard tools.

    The three reports come from one grouping-sets pass over the clean
    table, materialised once; each is written with a header in its sort
    order (replacing earlier output) and checked by reading the file back:
    the header line as written and the data rows.
    """
    from tarmac.session import checkpointed
    from tarmac.sources.sinks import read_report_csv, write_single_csv

    root = fresh_dir(spark, "report_csv")
    built = reports.delay_reports(clean(spark, data_dir), stored=checkpointed)
    written = []
    for name in ("daily", "carrier", "airport"):
        path = write_single_csv(built[name], f"{root}/{name}")
        rows = read_report_csv(spark, path)
        written.append((name, ",".join(rows.columns), rows.count()))
    return spark.createDataFrame(written, "report string, header string, data_rows bigint")


CARRIER_MONTHLY_DELAY_TREND_SQL = CLEAN_FLIGHTS_SQL + """
SELECT CarrierName, "Year", Month, count(*) AS Flights, avg(ArrDelay) AS AvgArrDelay,
       count(*) FILTER (WHERE ArrDelay > 15) / count(*) AS LateShare
FROM clean_flights WHERE "Year" IS NOT NULL GROUP BY CarrierName, "Year", Month
"""

CANCELLATION_RATE_BY_MONTH_SQL = r"""
WITH m AS (
  SELECT f."Year",
    CASE WHEN regexp_full_match(trim(f.Month), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(trunc(TRY_CAST(trim(f.Month) AS DOUBLE)) AS INTEGER) END AS Month,
    CASE WHEN regexp_full_match(trim(f.Cancelled), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(trunc(TRY_CAST(trim(f.Cancelled) AS DOUBLE)) AS INTEGER) END AS Cancelled
  FROM flight_rows f JOIN carrier_lookup c ON f.UniqueCarrier = c.Code
)
SELECT "Year", Month, count(*) AS Flights, count(*) FILTER (WHERE Cancelled = 1) AS Cancelled,
       count(*) FILTER (WHERE Cancelled = 1) / count(*) AS CancelShare
FROM m WHERE "Year" IS NOT NULL AND Month IS NOT NULL GROUP BY "Year", Month
"""


def carrier_monthly_delay_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly delay trend per carrier name, for per-airline trend lines."""
    return reports.carrier_monthly_delay_trend(clean(spark, data_dir))


def cancellation_rate_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancelled share per month over every carrier-matched flight row."""
    flights = read_flights(spark, data_dir).select(
        "UniqueCarrier", "Year", lenient_int("Month").alias("Month"),
        lenient_int("Cancelled").alias("Cancelled"),
    )
    matched = matched_carriers(flights, read_carriers(spark, data_dir), ["Year", "Month", "Cancelled"])
    return reports.cancellation_rate_by_month(matched)
