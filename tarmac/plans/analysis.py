"""Analysis queries: distributions, time windows, aircraft rotations, the route
network, and the incrementally merged current-flights table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import distribution, network, timeline, upsert
from tarmac.plans.common import clean
from tarmac.plans.feed import _float_sql, _int_sql, _DATE_SQL
from tarmac.plans.reporting import CLEAN_FLIGHTS_SQL
from tarmac.session import checkpointed, fresh_dir
from tarmac.sources.feed import read_flights

DELAY_QUANTILES_EXACT_SQL = CLEAN_FLIGHTS_SQL + """
, h AS (SELECT CarrierCode, ArrDelay, count(*) AS c FROM clean_flights GROUP BY ALL),
cum AS (
  SELECT CarrierCode, ArrDelay, sum(c) OVER (PARTITION BY CarrierCode ORDER BY ArrDelay) AS cum,
         sum(c) OVER (PARTITION BY CarrierCode) AS n
  FROM h
)
SELECT CarrierCode, max(n) AS Flights,
       min(ArrDelay) FILTER (WHERE cum * 2 >= n) AS P50,
       min(ArrDelay) FILTER (WHERE cum * 10 >= n * 9) AS P90
FROM cum GROUP BY CarrierCode
"""

ROLLING_7DAY_AIRPORT_DELAY_SQL = CLEAN_FLIGHTS_SQL + """
, d AS (
  SELECT Origin, FlightDate, count(*) AS n, sum(CAST(ArrDelay AS DOUBLE)) AS s
  FROM clean_flights WHERE FlightDate IS NOT NULL GROUP BY Origin, FlightDate
)
SELECT Origin, FlightDate,
  sum(n) OVER w AS Flights7, sum(s) OVER w / sum(n) OVER w AS AvgArrDelay7
FROM d
WINDOW w AS (PARTITION BY Origin ORDER BY FlightDate RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
"""

ON_TIME_STREAKS_SQL = CLEAN_FLIGHTS_SQL + """
, d AS (
  SELECT CarrierCode, FlightDate, count(*) FILTER (WHERE ArrDelay <= 15) / count(*) AS share
  FROM clean_flights WHERE FlightDate IS NOT NULL GROUP BY CarrierCode, FlightDate
),
g AS (
  SELECT CarrierCode, FlightDate,
    date_diff('day', DATE '1970-01-01', FlightDate) - row_number() OVER (PARTITION BY CarrierCode ORDER BY FlightDate) AS isl
  FROM d WHERE share >= 0.8
),
s AS (SELECT CarrierCode, isl, count(*) AS len, min(FlightDate) AS st FROM g GROUP BY ALL),
b AS (
  SELECT CarrierCode, len, st, row_number() OVER (PARTITION BY CarrierCode ORDER BY len DESC, st) AS r,
         sum(len) OVER (PARTITION BY CarrierCode) AS good
  FROM s
)
SELECT c.CarrierCode, CAST(coalesce(b.len, 0) AS INTEGER) AS LongestStreak, b.st AS StreakStart,
       CAST(coalesce(b.good, 0) AS BIGINT) AS GoodDays
FROM (SELECT DISTINCT CarrierCode FROM d) c LEFT JOIN b ON b.CarrierCode = c.CarrierCode AND b.r = 1
"""

ROUTE_DELAY_OUTLIERS_SQL = CLEAN_FLIGHTS_SQL + """
, st AS (
  SELECT Origin, Dest, avg(ArrDelay) AS RouteMean, stddev_pop(ArrDelay) AS RouteStd
  FROM clean_flights WHERE Dest IS NOT NULL GROUP BY Origin, Dest HAVING count(*) >= 30
)
SELECT c.record_id, c.Origin, c.Dest, c.ArrDelay, st.RouteMean, st.RouteStd
FROM clean_flights c JOIN st ON c.Origin = st.Origin AND c.Dest = st.Dest
WHERE c.ArrDelay > st.RouteMean + 3 * st.RouteStd
"""

_CURRENT_SQL = f"""
WITH k AS (
  SELECT "Year", {_int_sql('Month')} AS Month, {_int_sql('DayofMonth')} AS DayofMonth,
         UniqueCarrier, FlightNum, Origin, Dest, record_id, received_at, TailNum,
         {_float_sql('CRSDepTime')} AS CRSDepTime, {_float_sql('ArrDelay')} AS ArrDelay,
         {_float_sql('DepDelay')} AS DepDelay, {_int_sql('Cancelled')} AS Cancelled, {_DATE_SQL} AS FlightDate
  FROM flight_rows
),
kk AS (
  SELECT * FROM k WHERE "Year" IS NOT NULL AND Month IS NOT NULL AND DayofMonth IS NOT NULL
    AND UniqueCarrier IS NOT NULL AND FlightNum IS NOT NULL AND Origin IS NOT NULL
),
cur AS (
  SELECT * EXCLUDE (rn), count(DISTINCT record_id) OVER (PARTITION BY "Year", Month, DayofMonth, UniqueCarrier, FlightNum, Origin) AS versions
  FROM (
    SELECT *, row_number() OVER (PARTITION BY "Year", Month, DayofMonth, UniqueCarrier, FlightNum, Origin
                                 ORDER BY received_at DESC, record_id DESC) AS rn
    FROM kk
  ) WHERE rn = 1
)
"""

FLIGHT_UPSERT_MERGE_SQL = f"""
WITH k AS (
  SELECT "Year", {_int_sql('Month')} AS Month, {_int_sql('DayofMonth')} AS DayofMonth,
         UniqueCarrier, FlightNum, Origin, record_id, received_at,
         {_float_sql('ArrDelay')} AS ArrDelay, {_float_sql('DepDelay')} AS DepDelay, {_int_sql('Cancelled')} AS Cancelled
  FROM flight_rows
),
kk AS (
  SELECT * FROM k WHERE "Year" IS NOT NULL AND Month IS NOT NULL AND DayofMonth IS NOT NULL
    AND UniqueCarrier IS NOT NULL AND FlightNum IS NOT NULL AND Origin IS NOT NULL
),
v AS (
  SELECT "Year", Month, DayofMonth, UniqueCarrier, FlightNum, Origin, count(DISTINCT record_id) AS versions
  FROM kk GROUP BY ALL
),
l AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY "Year", Month, DayofMonth, UniqueCarrier, FlightNum, Origin
                                 ORDER BY received_at DESC, record_id DESC) AS rn FROM kk
  ) WHERE rn = 1
)
SELECT l."Year", l.Month, l.DayofMonth, l.UniqueCarrier, l.FlightNum, l.Origin, l.record_id,
       l.received_at, l.ArrDelay, l.DepDelay, l.Cancelled, v.versions
FROM l JOIN v USING ("Year", Month, DayofMonth, UniqueCarrier, FlightNum, Origin)
"""

TAIL_DELAY_PROPAGATION_SQL = _CURRENT_SQL + """
, t AS (
  SELECT record_id, DepDelay,
    lag(record_id) OVER (PARTITION BY TailNum, FlightDate ORDER BY CRSDepTime, record_id) AS PrevRecordId,
    lag(ArrDelay) OVER (PARTITION BY TailNum, FlightDate ORDER BY CRSDepTime, record_id) AS PrevArrDelay
  FROM cur WHERE TailNum IS NOT NULL AND FlightDate IS NOT NULL AND CRSDepTime IS NOT NULL
)
SELECT record_id, PrevRecordId, PrevArrDelay, DepDelay FROM t WHERE PrevRecordId IS NOT NULL
"""

TAIL_DAILY_ROTATION_SQL = _CURRENT_SQL + """
SELECT TailNum, FlightDate, count(*) AS Legs,
  (list(Origin ORDER BY CRSDepTime, record_id))[1] AS FirstOrigin,
  (list(Dest ORDER BY CRSDepTime DESC, record_id DESC))[1] AS LastDest,
  max(ArrDelay) FILTER (WHERE ArrDelay IS NOT NULL AND NOT isnan(ArrDelay)) AS MaxArrDelay
FROM cur WHERE TailNum IS NOT NULL AND FlightDate IS NOT NULL AND CRSDepTime IS NOT NULL
GROUP BY TailNum, FlightDate
"""

DELAY_PROPAGATION_BY_CARRIER_SQL = _CURRENT_SQL + """
, t AS (
  SELECT UniqueCarrier, CAST(DepDelay AS DOUBLE) AS dep,
    CAST(lag(ArrDelay) OVER (PARTITION BY TailNum, FlightDate ORDER BY CRSDepTime, record_id) AS DOUBLE) AS prev
  FROM cur WHERE TailNum IS NOT NULL AND FlightDate IS NOT NULL AND CRSDepTime IS NOT NULL
)
SELECT UniqueCarrier, count(*) AS Pairs,
       CASE WHEN count(*) > 1 AND stddev_pop(prev) > 0 AND stddev_pop(dep) > 0 THEN corr(prev, dep) END AS Correlation,
       avg(dep) FILTER (WHERE prev > 15) AS DepDelayAfterLate,
       avg(dep) FILTER (WHERE prev <= 15) AS DepDelayAfterOnTime
FROM t WHERE dep IS NOT NULL AND NOT isnan(dep) AND prev IS NOT NULL AND NOT isnan(prev)
GROUP BY UniqueCarrier
"""

FEATURE_DRIFT_MONITOR_SQL = CLEAN_FLIGHTS_SQL + """
, c AS (
  SELECT "Year", Month, "Year" * 12 + Month AS ym, CAST(floor(CRSDepTime / 100) AS INTEGER) AS h, count(*) AS n
  FROM clean_flights WHERE "Year" IS NOT NULL GROUP BY ALL
),
s AS (SELECT *, n / sum(n) OVER (PARTITION BY ym) AS p FROM c),
b AS (SELECT h, p AS q FROM s WHERE ym = (SELECT min(ym) FROM s)),
months AS (SELECT "Year", Month, ym, sum(n) AS Rows FROM c GROUP BY ALL),
hours AS (
  SELECT m.ym, x.h FROM months m, (SELECT DISTINCT h FROM c) x
),
grid AS (
  SELECT hr.ym, hr.h, coalesce(s.p, 0.0001) AS p, coalesce(b.q, 0.0001) AS q
  FROM hours hr LEFT JOIN s ON s.ym = hr.ym AND s.h = hr.h LEFT JOIN b ON b.h = hr.h
  WHERE s.p IS NOT NULL OR b.q IS NOT NULL
)
SELECT m."Year", m.Month, m.Rows,
  CASE WHEN m.ym = (SELECT min(ym) FROM c) THEN 0.0 ELSE (SELECT sum((p - q) * ln(p / q)) FROM grid g WHERE g.ym = m.ym) END AS PSI
FROM months m
"""


def delay_quantiles_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact nearest-rank median and 90th percentile of arrival delay per carrier code."""
    return distribution.exact_quantiles(
        clean(spark, data_dir), "CarrierCode", "ArrDelay", {"P50": 0.5, "P90": 0.9}
    )


def delay_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of arrival delay per carrier code."""
    return distribution.approx_quantiles(
        clean(spark, data_dir), "CarrierCode", "ArrDelay", {"P50": 0.5, "P90": 0.9}
    )


def distinct_routes_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct directed routes per carrier code (exact when small)."""
    flights = clean(spark, data_dir).where(F.col("Dest").isNotNull())
    return distribution.approx_distinct_pairs(flights, "CarrierCode", "Origin", "Dest")


def rolling_7day_airport_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-day trailing flights and mean arrival delay per origin and date."""
    return timeline.rolling_airport_delay(clean(spark, data_dir), days=7)


def on_time_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest run of consecutive good on-time days per carrier code."""
    return timeline.on_time_streaks(clean(spark, data_dir))


def route_delay_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights more than three deviations above their route mean arrival delay."""
    return timeline.route_delay_outliers(clean(spark, data_dir))


def feature_drift_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly drift of the departure-hour mix against the first month (PSI)."""
    return timeline.departure_hour_drift(clean(spark, data_dir))


def tail_delay_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each flight paired with the same aircraft's previous flight that day."""
    return timeline.tail_delay_propagation(timeline.current_flights(read_flights(spark, data_dir)))


def tail_daily_rotation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each aircraft day: legs, first origin, last destination, worst delay."""
    return timeline.tail_daily_rotation(timeline.current_flights(read_flights(spark, data_dir)))


def delay_propagation_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per carrier: how previous-leg arrival delay carries into departure delay."""
    return timeline.delay_propagation_by_carrier(timeline.current_flights(read_flights(spark, data_dir)))


def route_network_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fewest legs from the busiest origin to every reachable airport."""
    flights = clean(spark, data_dir).where(F.col("Dest").isNotNull()).select("Origin", "Dest")
    edges = checkpointed(network.route_edges(flights))
    hub = network.busiest_origin(edges)
    if hub is None:
        return spark.createDataFrame([], "Airport string, Hops int")
    return network.hops_from(edges, hub)


def hub_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airports ranked by flight-weighted PageRank with damping 0.85."""
    flights = clean(spark, data_dir).where(F.col("Dest").isNotNull()).select("Origin", "Dest")
    return network.pagerank(checkpointed(network.route_edges(flights)))


def flight_upsert_merge(spark: SparkSession, data_dir: str, batches: int = 3) -> DataFrame:
    """Merge the feed into a current-flights table one delivery batch at a time.

    The feed is cut into ``batches`` consecutive delivery-time ranges (at
    approximate quantiles of received_at). The ranges are merged newest
    first, then the oldest range is applied a second time, so the run also
    exercises out-of-order and repeated deliveries; the table read back
    equals a single in-order pass over every row.
    """
    feed = read_flights(spark, data_dir)
    root = fresh_dir(spark, "current_flights")
    t = F.unix_micros("received_at")
    cuts = sorted(set(feed.select(t.alias("t")).approxQuantile(
        "t", [i / batches for i in range(1, batches)], 0.001)))
    bounds = [None] + [int(c) for c in cuts] + [None]
    ranges = []
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("received_at") >= F.timestamp_micros(F.lit(lo)))
        if hi is not None:
            cond = cond & (F.col("received_at") < F.timestamp_micros(F.lit(hi)))
        ranges.append(feed.where(cond))
    for batch in list(reversed(ranges)) + ranges[:1]:
        upsert.merge_batch(spark, root, batch)
    return upsert.read_current(spark, root)
