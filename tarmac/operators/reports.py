"""Delay reports over the clean flight table.

Every report is a hash aggregation with partial (map-side) aggregation, so
a hot group such as the hub airport or the largest carrier is folded into
one partial row per task before the shuffle; only one row per group and
task crosses the network. Sorting happens on the aggregated output only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.dates import departure_hour
from tarmac.functions.labels import is_late, round_half_away


def daily_delay_report(clean: DataFrame) -> DataFrame:
    """Mean delays (2 decimals) and flights per flight date; null date first."""
    return (
        clean.groupBy("FlightDate")
        .agg(
            round_half_away(F.avg("DepDelay")).alias("AvgDepDelay"),
            round_half_away(F.avg("ArrDelay")).alias("AvgArrDelay"),
            F.count(F.lit(1)).alias("TotalFlights"),
        )
        .orderBy(F.col("FlightDate").asc_nulls_first())
    )


def carrier_delay_report(clean: DataFrame) -> DataFrame:
    """Mean arrival delay, flights and cancellation percentage per carrier name.

    Carriers are grouped by name, so two codes sharing a name merge here.
    A null Cancelled counts only in the denominator. Busiest carrier first.
    """
    return (
        clean.groupBy("CarrierName")
        .agg(
            round_half_away(F.avg("ArrDelay")).alias("AvgArrDelay"),
            F.count(F.lit(1)).alias("TotalFlights"),
            round_half_away(
                F.count_if(F.col("Cancelled") == 1) / F.count(F.lit(1)) * 100
            ).alias("CancelRate"),
        )
        .orderBy(F.col("TotalFlights").desc(), F.col("CarrierName").asc())
    )


def airport_departure_report(clean: DataFrame) -> DataFrame:
    """Departures and mean departure delay per origin, busiest first."""
    return (
        clean.groupBy("Origin")
        .agg(
            F.count(F.lit(1)).alias("TotalDepartures"),
            round_half_away(F.avg("DepDelay")).alias("AvgDepDelay"),
        )
        .orderBy(F.col("TotalDepartures").desc(), F.col("Origin").asc())
    )


# grouping_id() of each report's grouping set over (FlightDate, CarrierName, Origin).
_DAILY_GID, _CARRIER_GID, _AIRPORT_GID, _TOTAL_GID = 3, 5, 6, 7


def delay_reports(clean: DataFrame, stored=None) -> dict[str, DataFrame]:
    """The daily, carrier and airport reports (and the clean row count) in one pass.

    One GROUPING SETS aggregation over the clean table computes every
    group of the three reports plus the grand total, so the feed is scanned
    and typed once instead of once per report; only partial aggregates are
    shuffled. ``stored`` (optional) materialises the small aggregated
    result, for example ``tarmac.session.checkpointed``, before the reports
    are cut from it. Values equal those of the single-report functions.
    """
    agg = clean.groupingSets(
        [["FlightDate"], ["CarrierName"], ["Origin"], []], "FlightDate", "CarrierName", "Origin"
    ).agg(
        F.grouping_id().alias("_gid"),
        F.avg("DepDelay").alias("_dep"),
        F.avg("ArrDelay").alias("_arr"),
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("Cancelled") == 1).alias("_cancelled"),
    )
    if stored is not None:
        agg = stored(agg)

    def part(gid: int) -> DataFrame:
        return agg.where(F.col("_gid") == gid)

    daily = part(_DAILY_GID).select(
        "FlightDate",
        round_half_away(F.col("_dep")).alias("AvgDepDelay"),
        round_half_away(F.col("_arr")).alias("AvgArrDelay"),
        F.col("_n").alias("TotalFlights"),
    ).orderBy(F.col("FlightDate").asc_nulls_first())
    carrier = part(_CARRIER_GID).select(
        "CarrierName",
        round_half_away(F.col("_arr")).alias("AvgArrDelay"),
        F.col("_n").alias("TotalFlights"),
        round_half_away(F.col("_cancelled") / F.col("_n") * 100).alias("CancelRate"),
    ).orderBy(F.col("TotalFlights").desc(), F.col("CarrierName").asc())
    airport = part(_AIRPORT_GID).select(
        "Origin",
        F.col("_n").alias("TotalDepartures"),
        round_half_away(F.col("_dep")).alias("AvgDepDelay"),
    ).orderBy(F.col("TotalDepartures").desc(), F.col("Origin").asc())
    total = part(_TOTAL_GID).select(F.col("_n").alias("CleanRows"))
    return {"daily": daily, "carrier": carrier, "airport": airport, "total": total}


def true_cancel_rate(matched: DataFrame) -> DataFrame:
    """Cancellation percentage per carrier name before the required-field rule.

    ``matched`` holds every flight row that found a carrier, with Cancelled
    converted. Unlike the carrier report, cancelled flights without an
    arrival delay are still counted.
    """
    return (
        matched.groupBy("CarrierName")
        .agg(
            F.count(F.lit(1)).alias("TotalFlights"),
            F.count_if(F.col("Cancelled") == 1).alias("CancelledFlights"),
        )
        .withColumn(
            "CancelRate",
            round_half_away(F.col("CancelledFlights") / F.col("TotalFlights") * 100),
        )
        .orderBy(F.col("TotalFlights").desc(), F.col("CarrierName").asc())
    )


def route_delay_report(clean: DataFrame) -> DataFrame:
    """Flights, mean arrival delay and late share per directed route."""
    return clean.groupBy("Origin", "Dest").agg(
        F.count(F.lit(1)).alias("Flights"),
        F.avg("ArrDelay").alias("AvgArrDelay"),
        (F.count_if(is_late()) / F.count(F.lit(1))).alias("LateShare"),
    )


def top_delayed_routes(clean: DataFrame, min_flights: int = 30, top: int = 20) -> DataFrame:
    """The ``top`` routes with the highest mean arrival delay.

    Only routes with at least ``min_flights`` flights and a known
    destination qualify. The top-k runs on the aggregated routes (one row
    per route), where Spark plans it as a TakeOrderedAndProject.
    """
    routes = route_delay_report(clean.where(F.col("Dest").isNotNull())).where(
        F.col("Flights") >= min_flights
    )
    ranked = routes.orderBy(
        F.col("AvgArrDelay").desc(), F.col("Origin").asc(), F.col("Dest").asc()
    ).limit(top)
    from pyspark.sql import Window

    w = Window.orderBy(F.col("AvgArrDelay").desc(), F.col("Origin").asc(), F.col("Dest").asc())
    return ranked.select(
        F.row_number().over(w).cast("int").alias("Rank"),
        "Origin", "Dest", "Flights", "AvgArrDelay",
    )


def hourly_delay_profile(clean: DataFrame) -> DataFrame:
    """Flights, mean delays and late share per scheduled departure hour."""
    return (
        clean.withColumn("DepHour", departure_hour("CRSDepTime"))
        .groupBy("DepHour")
        .agg(
            F.count(F.lit(1)).alias("Flights"),
            F.avg("DepDelay").alias("AvgDepDelay"),
            F.avg("ArrDelay").alias("AvgArrDelay"),
            (F.count_if(is_late()) / F.count(F.lit(1))).alias("LateShare"),
        )
        .orderBy("DepHour")
    )


def day_of_week_report(clean: DataFrame) -> DataFrame:
    """Flights, mean arrival delay and late share by weekday (1 = Monday)."""
    weekday = ((F.dayofweek("FlightDate") + 5) % 7 + 1).cast("int")
    return (
        clean.where(F.col("FlightDate").isNotNull())
        .groupBy(weekday.alias("Weekday"))
        .agg(
            F.count(F.lit(1)).alias("Flights"),
            F.avg("ArrDelay").alias("AvgArrDelay"),
            (F.count_if(is_late()) / F.count(F.lit(1))).alias("LateShare"),
        )
    )


def monthly_ontime_rate(clean: DataFrame) -> DataFrame:
    """On-time share per carrier code, year and month (null year kept)."""
    return clean.groupBy("CarrierCode", "Year", "Month").agg(
        F.count(F.lit(1)).alias("Flights"),
        F.count_if(~is_late()).alias("OnTime"),
        (F.count_if(~is_late()) / F.count(F.lit(1))).alias("OnTimeShare"),
    )


def delay_histogram(clean: DataFrame, width: int = 15) -> DataFrame:
    """Flights per arrival-delay bin [k*width, (k+1)*width)."""
    bin_col = (F.floor(F.col("ArrDelay") / width) * width).cast("int")
    return (
        clean.groupBy(bin_col.alias("Bin"))
        .agg(F.count(F.lit(1)).alias("Flights"))
        .orderBy("Bin")
    )


def carrier_market_share(clean: DataFrame) -> DataFrame:
    """Share of each origin's departures flown by each carrier code.

    Counts are aggregated per (Origin, CarrierCode) first; the per-origin
    total is then a window over that small aggregate, never over flights.
    """
    from pyspark.sql import Window

    counts = clean.groupBy("Origin", "CarrierCode").agg(F.count(F.lit(1)).alias("Flights"))
    total = F.sum("Flights").over(Window.partitionBy("Origin"))
    return counts.withColumn("Share", F.col("Flights") / total)


def carrier_origin_rollup(clean: DataFrame) -> DataFrame:
    """Flights and mean arrival delay per (carrier name, origin), with subtotals.

    A ROLLUP in one aggregation; ``grouping_id`` tells the levels apart so a
    null name or origin in the data is not mistaken for a subtotal.
    """
    agg = clean.rollup("CarrierName", "Origin").agg(
        F.count(F.lit(1)).alias("Flights"),
        F.avg("ArrDelay").alias("AvgArrDelay"),
        F.grouping_id().alias("_gid"),
    )
    level = (
        F.when(F.col("_gid") == 0, "carrier_origin")
        .when(F.col("_gid") == 1, "carrier")
        .otherwise("total")
    )
    return agg.select(level.alias("Level"), "CarrierName", "Origin", "Flights", "AvgArrDelay")


def monthly_carrier_pivot(clean: DataFrame) -> DataFrame:
    """Flights per carrier name with one column per calendar month.

    The twelve month columns and the total come from one aggregation with
    conditional counts: one pass, no pivot-value discovery, no join.
    """
    cols = [
        F.count_if(F.col("Month") == m).alias(f"M{m:02d}") for m in range(1, 13)
    ]
    return clean.groupBy("CarrierName").agg(*cols, F.count(F.lit(1)).alias("Total"))


def carrier_month_rank(clean: DataFrame) -> DataFrame:
    """Rank carrier names within each (Year, Month) by mean arrival delay.

    Ties share a rank and the next rank skips. The window runs over the
    aggregated (month, carrier) rows, a few dozen per month.
    """
    from pyspark.sql import Window

    agg = (
        clean.where(F.col("Year").isNotNull())
        .groupBy("Year", "Month", "CarrierName")
        .agg(F.avg("ArrDelay").alias("AvgArrDelay"), F.count(F.lit(1)).alias("Flights"))
    )
    w = Window.partitionBy("Year", "Month").orderBy(F.col("AvgArrDelay").asc())
    return agg.withColumn("Rank", F.rank().over(w).cast("int"))


def aircraft_age_delay(clean: DataFrame, planes: DataFrame) -> DataFrame:
    """Mean arrival delay and late share by decade the aircraft was built.

    ``clean`` carries each record's TailNum. The registry is a dimension
    broadcast after a size check; unknown or unreadable build years (and
    tails missing from the registry) form one null decade.
    """
    from tarmac.session import bounded_broadcast

    year = F.col("year")
    build = F.when(year.rlike(r"^\s*[0-9]+\s*$"), F.trim(year).try_cast("int"))
    build = F.when(build > 0, build)
    reg = bounded_broadcast(
        planes.select(F.col("tailnum").alias("_reg_tail"), build.alias("BuildYear"))
    )
    # One row per aircraft meets the registry, however many flights it has.
    aircraft = clean.groupBy("TailNum").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("ArrDelay").alias("_delay"), F.count_if(is_late()).alias("_late")
    )
    joined = aircraft.join(reg, F.col("TailNum") == F.col("_reg_tail"), "left")
    decade = (F.col("BuildYear") - F.pmod(F.col("BuildYear"), F.lit(10))).cast("int")
    return joined.groupBy(decade.alias("BuildDecade")).agg(
        F.sum("_n").alias("Flights"),
        (F.sum("_delay") / F.sum("_n")).alias("AvgArrDelay"),
        (F.sum("_late") / F.sum("_n")).alias("LateShare"),
    )


def report_reconciliation(clean_count: DataFrame, daily: DataFrame, carrier: DataFrame,
                          airport: DataFrame) -> DataFrame:
    """One row checking that every report accounts for every clean flight.

    ``clean_count`` holds the clean row count in a column ``CleanRows`` (one
    row). The four totals come from one aggregation over a tagged union, so
    no join is needed.
    """
    tagged = (
        clean_count.select(F.lit("clean").alias("part"), F.col("CleanRows").cast("bigint").alias("n"))
        .unionByName(daily.select(F.lit("daily").alias("part"), F.col("TotalFlights").alias("n")))
        .unionByName(carrier.select(F.lit("carrier").alias("part"), F.col("TotalFlights").alias("n")))
        .unionByName(airport.select(F.lit("airport").alias("part"), F.col("TotalDepartures").alias("n")))
    )

    def total(part: str, name: str):
        return F.coalesce(F.sum(F.when(F.col("part") == part, F.col("n"))), F.lit(0)).cast("bigint").alias(name)

    sums = tagged.agg(
        total("clean", "CleanRows"), total("daily", "DailyTotal"),
        total("carrier", "CarrierTotal"), total("airport", "AirportTotal"),
    )
    return sums.withColumn(
        "Consistent",
        (F.col("CleanRows") == F.col("DailyTotal"))
        & (F.col("CleanRows") == F.col("CarrierTotal"))
        & (F.col("CleanRows") == F.col("AirportTotal")),
    )


def carrier_monthly_delay_trend(clean: DataFrame) -> DataFrame:
    """Flights, mean arrival delay and late share per carrier name and month.

    Rows without a year are left out, so each row sits on a calendar axis.
    """
    return (
        clean.where(F.col("Year").isNotNull())
        .groupBy("CarrierName", "Year", "Month")
        .agg(
            F.count(F.lit(1)).alias("Flights"),
            F.avg("ArrDelay").alias("AvgArrDelay"),
            (F.count_if(is_late()) / F.count(F.lit(1))).alias("LateShare"),
        )
    )


def cancellation_rate_by_month(matched: DataFrame) -> DataFrame:
    """Cancelled share of carrier-matched flight rows per calendar month.

    Measured before the required-field rule, so cancelled flights without
    an arrival delay count (the carrier report cannot see them).
    """
    return (
        matched.where(F.col("Year").isNotNull() & F.col("Month").isNotNull())
        .groupBy("Year", "Month")
        .agg(
            F.count(F.lit(1)).alias("Flights"),
            F.count_if(F.col("Cancelled") == 1).alias("Cancelled"),
        )
        .withColumn("CancelShare", F.col("Cancelled") / F.col("Flights"))
    )
