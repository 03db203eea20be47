"""Time-ordered operators: rolling windows, streaks, aircraft rotations, drift.

Every window here runs over pre-aggregated rows (one per group and day) or
over one aircraft's day, never over all flights of a hot key: a hub airport
with a tenth of all flights still contributes only one row per day to its
rolling window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.casts import lenient_float, present
from tarmac.functions.dates import departure_hour, flight_date
from tarmac.operators.feed_quality import FLIGHT_KEY, keyed_versions
from tarmac.operators.sequence import HOT_GROUP_ROWS, with_previous
from tarmac.session import bounded_broadcast, checkpointed


def rolling_airport_delay(clean: DataFrame, days: int = 7) -> DataFrame:
    """Trailing ``days``-day flights and mean arrival delay per origin and date.

    A calendar window: days without flights contribute nothing.
    """
    daily = (
        clean.where(F.col("FlightDate").isNotNull())
        .groupBy("Origin", "FlightDate")
        .agg(F.count(F.lit(1)).alias("_n"), F.sum(F.col("ArrDelay").cast("double")).alias("_s"))
        .withColumn("_day", F.unix_date("FlightDate"))
    )
    w = Window.partitionBy("Origin").orderBy("_day").rangeBetween(-(days - 1), 0)
    return daily.select(
        "Origin",
        "FlightDate",
        F.sum("_n").over(w).alias("Flights7"),
        (F.sum("_s").over(w) / F.sum("_n").over(w)).alias("AvgArrDelay7"),
    )


def on_time_streaks(clean: DataFrame, good_share: float = 0.8, late_minutes: float = 15.0) -> DataFrame:
    """Longest run of consecutive good days per carrier code.

    A day is good when at least ``good_share`` of the carrier's flights
    that day arrived within ``late_minutes``. Consecutive good days share
    ``day number - rank among good days`` (gaps and islands).
    """
    # One row per carrier and day, materialised once: both the streaks and
    # the list of carriers are read from it.
    days = checkpointed(
        clean.where(F.col("FlightDate").isNotNull())
        .groupBy("CarrierCode", "FlightDate")
        .agg((F.count_if(F.col("ArrDelay") <= late_minutes) / F.count(F.lit(1))).alias("_share"))
    )
    good = days.where(F.col("_share") >= good_share).withColumn("_day", F.unix_date("FlightDate"))
    w = Window.partitionBy("CarrierCode").orderBy("_day")
    islands = good.withColumn("_island", F.col("_day") - F.row_number().over(w))
    streaks = islands.groupBy("CarrierCode", "_island").agg(
        F.count(F.lit(1)).alias("_len"), F.min("_day").alias("_start")
    )
    best = streaks.groupBy("CarrierCode").agg(
        F.max(F.struct(F.col("_len"), (-F.col("_start")).alias("_neg_start"))).alias("_best"),
        F.sum("_len").alias("GoodDays"),
    )
    carriers = days.select("CarrierCode").distinct()
    return carriers.join(best, "CarrierCode", "left").select(
        "CarrierCode",
        F.coalesce(F.col("_best._len"), F.lit(0)).cast("int").alias("LongestStreak"),
        F.date_from_unix_date(-F.col("_best._neg_start")).alias("StreakStart"),
        F.coalesce(F.col("GoodDays"), F.lit(0)).cast("bigint").alias("GoodDays"),
    )


def current_flights(feed: DataFrame) -> DataFrame:
    """The latest delivered version of each flight (by natural key).

    Latest = largest received_at, ties to the larger record_id, picked with
    ``max`` over a struct. Spark plans the pick and the distinct count of
    record ids as partial aggregations on (key, record_id) and then on the
    key, so copies collapse before the shuffle and even a key shared by
    very many records is spread over many tasks first. Carries the fields
    needed downstream.
    """
    payload = F.struct(
        F.col("received_at"),
        F.col("record_id"),
        F.col("TailNum"),
        lenient_float("CRSDepTime").alias("CRSDepTime"),
        F.col("_flight_date").alias("FlightDate"),
        F.col("Dest"),
        lenient_float("ArrDelay").alias("ArrDelay"),
        lenient_float("DepDelay").alias("DepDelay"),
    )
    keyed = keyed_versions(
        feed.withColumn("_flight_date", flight_date("Year", "Month", "DayofMonth"))
    )
    latest = keyed.groupBy(*FLIGHT_KEY).agg(
        F.max(payload).alias("_v"), F.count_distinct("record_id").alias("versions")
    )
    return latest.select(*FLIGHT_KEY, "_v.*", "versions")


def _tail_days(current: DataFrame) -> DataFrame:
    return current.where(
        F.col("TailNum").isNotNull() & F.col("FlightDate").isNotNull() & F.col("CRSDepTime").isNotNull()
    )


_AIRCRAFT_DAY = ["TailNum", "FlightDate"]
_LEG_ORDER = ["CRSDepTime", "record_id"]


def tail_delay_propagation(current: DataFrame, hot_rows: int = HOT_GROUP_ROWS) -> DataFrame:
    """Each flight paired with the same aircraft's previous flight that day.

    An aircraft day is a handful of legs, but a placeholder tail number can
    gather many flights; such hot days are split across tasks (see
    :mod:`tarmac.operators.sequence`).
    """
    # Materialised once: the group sizes and the pairing both read it.
    legs = checkpointed(_tail_days(current).select(*_AIRCRAFT_DAY, *_LEG_ORDER, "ArrDelay", "DepDelay"))
    paired = with_previous(legs, _AIRCRAFT_DAY, _LEG_ORDER, ["record_id", "ArrDelay"], hot_rows=hot_rows)
    return paired.where(F.col("prev_record_id").isNotNull()).select(
        "record_id",
        F.col("prev_record_id").alias("PrevRecordId"),
        F.col("prev_ArrDelay").alias("PrevArrDelay"),
        "DepDelay",
    )


def delay_propagation_by_carrier(current: DataFrame, late_minutes: float = 15.0,
                                 hot_rows: int = HOT_GROUP_ROWS) -> DataFrame:
    """How an aircraft's arrival delay carries into its next departure, per carrier.

    Pairs come from the same (aircraft, day) ordering as
    :func:`tail_delay_propagation`; only pairs with both delays known count.
    ``Correlation`` is Pearson's between the previous arrival delay and the
    departure delay, null when it is undefined (fewer than two pairs or a
    constant side); the two means split pairs by whether the previous leg
    arrived late. All statistics are partial aggregations per carrier.
    """
    legs = checkpointed(
        _tail_days(current).select(*_AIRCRAFT_DAY, *_LEG_ORDER, "UniqueCarrier", "ArrDelay", "DepDelay")
    )
    paired = with_previous(legs, _AIRCRAFT_DAY, _LEG_ORDER, ["ArrDelay"], hot_rows=hot_rows)
    pairs = paired.select(
        "UniqueCarrier",
        F.col("DepDelay").cast("double").alias("dep"),
        F.col("prev_ArrDelay").cast("double").alias("prev"),
    ).where(present("dep") & present("prev"))
    return pairs.groupBy("UniqueCarrier").agg(
        F.count(F.lit(1)).alias("Pairs"),
        F.when(
            (F.count(F.lit(1)) > 1) & (F.stddev_pop("prev") > 0) & (F.stddev_pop("dep") > 0),
            F.corr("prev", "dep"),
        ).alias("Correlation"),
        F.avg(F.when(F.col("prev") > late_minutes, F.col("dep"))).alias("DepDelayAfterLate"),
        F.avg(F.when(F.col("prev") <= late_minutes, F.col("dep"))).alias("DepDelayAfterOnTime"),
    )


def tail_daily_rotation(current: DataFrame) -> DataFrame:
    """Legs, first origin, last destination and worst arrival delay per aircraft day.

    First and last legs come from ``min``/``max`` over (departure time,
    record id, airport) structs: one aggregation, no window.
    """
    arr = F.when(present("ArrDelay"), F.col("ArrDelay"))
    return (
        _tail_days(current)
        .groupBy("TailNum", "FlightDate")
        .agg(
            F.count(F.lit(1)).alias("Legs"),
            F.min(F.struct("CRSDepTime", "record_id", "Origin")).alias("_first"),
            F.max(F.struct("CRSDepTime", "record_id", "Dest")).alias("_last"),
            F.max(arr).alias("MaxArrDelay"),
        )
        .select(
            "TailNum", "FlightDate", "Legs",
            F.col("_first.Origin").alias("FirstOrigin"),
            F.col("_last.Dest").alias("LastDest"),
            "MaxArrDelay",
        )
    )


def route_delay_outliers(clean: DataFrame, min_flights: int = 30, sigmas: float = 3.0) -> DataFrame:
    """Flights more than ``sigmas`` population deviations above their route mean.

    Route statistics are one row per route (bounded by airport pairs) and
    are broadcast back to the flights after a size check.
    """
    flights = clean.where(F.col("Dest").isNotNull())
    stats = (
        flights.groupBy("Origin", "Dest")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.avg("ArrDelay").alias("RouteMean"),
            F.stddev_pop("ArrDelay").alias("RouteStd"),
        )
        .where(F.col("_n") >= min_flights)
        .select(F.col("Origin").alias("_o"), F.col("Dest").alias("_d"), "RouteMean", "RouteStd")
    )
    joined = flights.join(
        bounded_broadcast(stats),
        (flights["Origin"] == F.col("_o")) & (flights["Dest"] == F.col("_d")),
        "inner",
    )
    return joined.where(F.col("ArrDelay") > F.col("RouteMean") + sigmas * F.col("RouteStd")).select(
        "record_id", "Origin", "Dest", "ArrDelay", "RouteMean", "RouteStd"
    )


def departure_hour_drift(clean: DataFrame, floor_share: float = 0.0001) -> DataFrame:
    """Population stability index of each month's departure-hour mix vs the first month.

    PSI(M) = sum over hours in M or the baseline of (p - q) * ln(p / q),
    a share missing on one side counting as ``floor_share``. Hours of the
    baseline absent from M are added through a baseline-only constant, so
    no month-by-hour grid is ever built.
    """
    rows = clean.where(F.col("Year").isNotNull()).withColumn("_ym", F.col("Year") * 12 + F.col("Month"))
    # One row per (month, hour): materialised once, read by every step below.
    counts = checkpointed(
        rows.groupBy("Year", "Month", "_ym", departure_hour("CRSDepTime").alias("_h")).agg(
            F.count(F.lit(1)).alias("_n")
        )
    )
    per_month = Window.partitionBy("_ym")
    shares = counts.withColumn("_p", F.col("_n") / F.sum("_n").over(per_month))
    base_ym = counts.agg(F.min("_ym")).first()[0]
    eps = F.lit(floor_share)

    def term(p, q):
        return (p - q) * F.log(p / q)

    base = shares.where(F.col("_ym") == base_ym).select(F.col("_h").alias("_bh"), F.col("_p").alias("_q"))
    const = base.agg(F.coalesce(F.sum(term(eps, F.col("_q"))), F.lit(0.0))).first()[0]
    joined = shares.join(bounded_broadcast(base), F.col("_h") == F.col("_bh"), "left")
    return joined.groupBy("Year", "Month").agg(
        F.sum("_n").alias("Rows"),
        (
            F.sum(term(F.col("_p"), F.coalesce(F.col("_q"), eps)))
            - F.coalesce(F.sum(F.when(F.col("_q").isNotNull(), term(eps, F.col("_q")))), F.lit(0.0))
            + F.lit(const)
        ).alias("PSI"),
    ).withColumn(
        "PSI", F.when((F.col("Year") * 12 + F.col("Month")) == base_ym, F.lit(0.0)).otherwise(F.col("PSI"))
    )
