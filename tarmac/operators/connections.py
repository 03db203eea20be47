"""Connections at airports, hub dependence of carriers, and published figures over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.casts import lenient_float, present
from tarmac.functions.dates import flight_date, hhmm_minutes, utc_month_start
from tarmac.operators.feed_quality import FLIGHT_KEY, keyed_versions

DAY = 24 * 60
# Departures are joined by the hour they fall in.
BUCKET = 60


def _clock_ok(time: str) -> Column:
    """Whether an hhmm number names a minute of the day; 2400 is the midnight after it."""
    t = F.col(time)
    return t.between(0, 2400) & (t == F.floor(t)) & (F.pmod(t, F.lit(100)) < 60)


def scheduled_flights(feed: DataFrame) -> DataFrame:
    """The latest record of each flight, with scheduled minutes since 1970 and its delays.

    Flights without a date or with a missing or impossible time are left out.
    """
    fields = F.struct("received_at", "record_id", "_date", "Dest", *[lenient_float(c).alias(c) for c in ("CRSDepTime", "CRSArrTime", "DepDelay", "ArrDelay")])
    latest = (keyed_versions(feed.withColumn("_date", flight_date("Year", "Month", "DayofMonth")))
              .groupBy(*FLIGHT_KEY).agg(F.max(fields).alias("r")).select("UniqueCarrier", "Origin", "r.*"))
    day = F.unix_date("_date").cast("long") * DAY
    overnight = F.when(F.col("CRSArrTime") < F.col("CRSDepTime"), DAY).otherwise(0)
    return (latest.where(F.col("_date").isNotNull() & _clock_ok("CRSDepTime") & _clock_ok("CRSArrTime"))
            .select("UniqueCarrier", "Origin", "Dest", "DepDelay", "ArrDelay",
                    (day + hhmm_minutes("CRSDepTime")).alias("leaves"), (day + hhmm_minutes("CRSArrTime") + overnight).alias("arrives")))


def missed_connections(flights: DataFrame, least: int = 30, most: int = 180) -> DataFrame:
    """Scheduled connections per airport and carrier code, and how many delays broke.

    A connection is an arrival and a departure of one carrier, ``least`` to
    ``most`` minutes apart by schedule. Flights with equal times are counted
    first and joined as one row, and an arrival meets only the departures of
    the hours it can reach, so a busy hub costs no more rows than there are
    different times in a few hours.
    """
    arrivals = (flights.where(F.col("Dest").isNotNull() & present("ArrDelay"))
                .groupBy(F.col("Dest").alias("Airport"), "UniqueCarrier", "arrives", (F.col("arrives") + F.col("ArrDelay").cast("double")).alias("arrived"))
                .agg(F.count("*").alias("incoming")))
    hours = F.sequence(F.floor((F.col("arrives") + least) / BUCKET), F.floor((F.col("arrives") + most) / BUCKET))
    departures = (flights.where(present("DepDelay"))
                  .groupBy(F.col("Origin").alias("Airport"), "UniqueCarrier", "leaves", (F.col("leaves") + F.col("DepDelay").cast("double")).alias("left"))
                  .agg(F.count("*").alias("outgoing")).withColumn("hour", F.floor(F.col("leaves") / BUCKET)))
    pairs = F.col("incoming") * F.col("outgoing")
    return (arrivals.withColumn("hour", F.explode(hours)).join(departures, ["Airport", "UniqueCarrier", "hour"])
            .where((F.col("leaves") - F.col("arrives")).between(least, most))
            .groupBy("Airport", "UniqueCarrier")
            .agg(F.sum(pairs).alias("Connections"), F.coalesce(F.sum(F.when(F.col("left") < F.col("arrived"), pairs)), F.lit(0)).alias("Missed"))
            .withColumn("MissedShare", F.col("Missed") / F.col("Connections")))


def hub_dependence(clean: DataFrame) -> DataFrame:
    """Per carrier code, the airport that most of its clean flights touch, and their share.

    Flights are counted per route first; what follows handles one row per
    carrier and route. Ties go to the code that sorts first.
    """
    routes = clean.groupBy("CarrierCode", "Origin", "Dest").agg(F.count("*").alias("n"))
    touched = F.filter(F.array_distinct(F.array("Origin", "Dest")), F.isnotnull)
    # A null airport stands for the carrier's total.
    counts = (routes.select("CarrierCode", "n", F.explode(F.concat(touched, F.array(F.lit(None).cast("string")))).alias("airport"))
              .groupBy("CarrierCode", "airport").agg(F.sum("n").alias("n")))
    busiest = F.min(F.when(F.col("airport").isNotNull(), F.struct((-F.col("n")).alias("minus"), "airport")))
    return (counts.groupBy("CarrierCode").agg(busiest.alias("hub"), F.sum(F.when(F.col("airport").isNull(), F.col("n"))).alias("Flights"))
            .select("CarrierCode", F.col("hub.airport").alias("HubAirport"), (-F.col("hub.minus")).alias("HubFlights"), "Flights",
                    (-F.col("hub.minus") / F.col("Flights")).alias("HubShare")))


def ontime_vintages(feed: DataFrame, late_minutes: float = 15.0) -> DataFrame:
    """On-time share of each flight month as known at the end of each delivery month.

    Of each flight, the last record of every delivery month counts. It adds
    what it says and takes back what the record before it said; running sums
    of these changes over the delivery months give each month's figures, with
    one pass over the feed.
    """
    arrival = F.when(present("delay"), (F.col("delay") <= late_minutes).cast("int"))
    last = (keyed_versions(feed).withColumn("AsOf", utc_month_start("received_at"))
            .groupBy(*FLIGHT_KEY, "AsOf").agg(F.max(F.struct("received_at", "record_id", lenient_float("ArrDelay").alias("delay"))).alias("r"))
            .select(*FLIGHT_KEY, "AsOf", "r.delay").withColumn("on_time", arrival))
    # A flight has one row per delivery month at most.
    before = Window.partitionBy(*FLIGHT_KEY).orderBy("AsOf")
    arrived = lambda c: F.when(c.isNull(), 0).otherwise(1)
    was, first = F.lag("on_time").over(before), F.row_number().over(before) == 1
    changes = last.select("Year", "Month", "AsOf", first.cast("int").alias("flights"), (arrived(F.col("on_time")) - arrived(was)).alias("arrived"),
                          (F.coalesce("on_time", F.lit(0)) - F.coalesce(was, F.lit(0))).alias("on_time"))
    so_far = Window.partitionBy("Year", "Month").orderBy("AsOf")
    known = changes.groupBy("Year", "Month", "AsOf").agg(*[F.sum(c).alias(c) for c in ("flights", "arrived", "on_time")])
    flights, arrived_so_far, on_time = (F.sum(c).over(so_far) for c in ("flights", "arrived", "on_time"))
    return known.select("Year", "Month", "AsOf", flights.alias("Flights"), arrived_so_far.alias("Arrived"), on_time.alias("_on_time")).select(
        "Year", "Month", "AsOf", "Flights", "Arrived", F.when(F.col("Arrived") > 0, F.col("_on_time") / F.col("Arrived")).alias("OnTimeShare"))
