"""Operators on the raw delivered feed: de-duplication, versions, audits.

The feed redelivers about one record in a hundred byte for byte (same
record_id) and corrects about two flights in a hundred with a new record
that shares the flight's natural key. These operators separate the two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.casts import NA_TOKEN, NAN_TOKEN, lenient_double, lenient_float, lenient_int
from tarmac.functions.dates import utc_month_index
from tarmac.session import bounded_broadcast, checkpointed

# The flight's natural key; Month and DayofMonth are read as integers.
FLIGHT_KEY = ["Year", "Month", "DayofMonth", "UniqueCarrier", "FlightNum", "Origin"]

# Ids of repeated records that are broadcast, at most; more are joined by a shuffle.
REPEATED_MAX_ROWS = 2_000_000

# Text number fields whose quality the profile tracks, in feed order.
PROFILED_FIELDS = [
    "Month", "DayofMonth", "DepTime", "CRSDepTime", "ArrTime", "ActualElapsedTime",
    "AirTime", "ArrDelay", "DepDelay", "Distance", "TaxiIn", "TaxiOut", "Cancelled",
]

CAUSE_FIELDS = [
    ("CarrierDelay", "CarrierMinutes"),
    ("WeatherDelay", "WeatherMinutes"),
    ("NASDelay", "NASMinutes"),
    ("SecurityDelay", "SecurityMinutes"),
    ("LateAircraftDelay", "LateAircraftMinutes"),
]


def distinct_records(feed: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per record_id: copies of a redelivered record are identical.

    Because copies are equal in every column, a plain ``distinct`` over the
    needed columns (record_id included) is exact. It plans as a hash
    aggregation with map-side de-duplication, so a record delivered many
    times collapses before the shuffle, and only the projected columns move.

    For whole rows, a first pass over the ids alone finds the repeated ones.
    Other rows then stay where they are, neither shuffled nor held in memory.
    """
    if columns is not None:
        return feed.select("record_id", *[c for c in columns if c != "record_id"]).distinct()
    counts = feed.where("record_id IS NOT NULL").groupBy(F.col("record_id").alias("_repeated")).count()
    repeated = bounded_broadcast(checkpointed(counts.where("count > 1").select("_repeated")), REPEATED_MAX_ROWS)
    same = F.col("record_id") == F.col("_repeated")
    copies = feed.join(repeated, same, "left_semi").unionByName(feed.where("record_id IS NULL"))
    return feed.where("record_id IS NOT NULL").join(repeated, same, "left_anti").unionByName(copies.distinct())


def keyed_versions(feed: DataFrame) -> DataFrame:
    """Feed rows with the natural key typed; rows with a null key part removed."""
    keyed = feed.withColumns(
        {"Month": lenient_int("Month"), "DayofMonth": lenient_int("DayofMonth")}
    )
    cond = None
    for c in FLIGHT_KEY:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return keyed.where(cond)


def natural_key_conflicts(feed: DataFrame) -> DataFrame:
    """Flights delivered in more than one version (distinct record_ids).

    Two aggregations, each with map-side partial aggregation: the first per
    (key, record_id) collapses copies and spreads even a very busy key over
    many tasks, the second per key only receives one partial row per task.
    ArrDelayChanged compares the raw texts, a null counting as one value:
    with nulls replaced by a marker no text can hold, the key has more than
    one text exactly when the smallest and largest differ.
    """
    null_text = F.lit("\u0000")
    per_record = (
        keyed_versions(feed)
        .groupBy(*FLIGHT_KEY, "record_id")
        .agg(F.min("received_at").alias("_first"), F.max("received_at").alias("_last"),
             F.min(F.coalesce(F.col("ArrDelay"), null_text)).alias("_text"))
    )
    return (
        per_record.groupBy(*FLIGHT_KEY)
        .agg(
            F.count(F.lit(1)).alias("Versions"),
            F.min("_first").alias("FirstReceived"),
            F.max("_last").alias("LastReceived"),
            (F.min("_text") != F.max("_text")).alias("ArrDelayChanged"),
        )
        .where(F.col("Versions") > 1)
    )


def column_quality_profile(feed: DataFrame, fields: list[str] = PROFILED_FIELDS) -> DataFrame:
    """Nulls, NA tokens, padded, NaN and unreadable values per text field.

    One aggregation pass computes every counter for every field; the wide
    single row is then unpivoted with ``stack`` (no join, no second scan).
    """
    aggs: list[Column] = [F.count(F.lit(1)).alias("Rows")]
    for f in fields:
        c = F.col(f)
        t = F.trim(c)
        aggs += [
            F.count_if(c.isNull()).alias(f"{f}__Nulls"),
            F.count_if(c == NA_TOKEN).alias(f"{f}__NATokens"),
            F.count_if(c.isNotNull() & (c != t)).alias(f"{f}__Padded"),
            F.count_if(t == NAN_TOKEN).alias(f"{f}__NaNs"),
            F.count_if(
                c.isNotNull() & (c != NA_TOKEN) & lenient_float(c).isNull()
            ).alias(f"{f}__Unreadable"),
        ]
    wide = feed.agg(*aggs)
    parts = ", ".join(
        f"'{f}', `{f}__Nulls`, `{f}__NATokens`, `{f}__Padded`, `{f}__NaNs`, `{f}__Unreadable`"
        for f in fields
    )
    return wide.selectExpr(
        f"stack({len(fields)}, {parts}) AS (FieldName, Nulls, NATokens, Padded, NaNs, Unreadable)",
        "Rows",
    ).select("FieldName", "Rows", "Nulls", "NATokens", "Padded", "NaNs", "Unreadable")


def late_delivery_audit(feed: DataFrame, min_lag: int = 2) -> DataFrame:
    """Per delivery file: rows, rows arriving ``min_lag``+ months late, unknowns."""
    month = lenient_int("Month")
    lag = (utc_month_index("received_at") - (F.col("Year") * 12 + month)).cast("int")
    return (
        feed.select("source_file", lag.alias("Lag"), (F.col("Year").isNull() | month.isNull()).alias("_unknown"))
        .groupBy("source_file")
        .agg(
            F.count(F.lit(1)).alias("Rows"),
            F.count_if(F.col("Lag") >= min_lag).alias("LateRows"),
            F.count_if(F.col("_unknown")).alias("UnknownMonth"),
            F.max("Lag").alias("MaxLag"),
        )
        .orderBy("source_file")
    )


def carrier_name_merge(carriers: DataFrame) -> DataFrame:
    """Per carrier name, the sorted distinct codes that share it."""
    return (
        carriers.groupBy(F.col("Description").alias("CarrierName"))
        .agg(F.array_sort(F.collect_set("Code")).alias("Codes"))
        .withColumn("CodeCount", F.size("Codes").cast("int"))
    )


def distinct_tails(records: DataFrame) -> DataFrame:
    """Flights and exact distinct tail numbers per carrier code.

    An exact distinct count is planned as two partial aggregations (on
    (carrier, tail), then on carrier), so no carrier's tails are gathered
    into one task.
    """
    return records.groupBy("UniqueCarrier").agg(
        F.count(F.lit(1)).alias("Flights"),
        F.count_distinct("TailNum").alias("Tails"),
    )


def delay_cause_breakdown(records: DataFrame) -> DataFrame:
    """Total minutes per delay cause and carrier code (NA and NaN count nothing)."""
    aggs = [F.count(lenient_double("CarrierDelay")).alias("ReportedFlights")]
    for field, name in CAUSE_FIELDS:
        aggs.append(
            F.coalesce(F.sum(F.when(~F.isnan(lenient_double(field)), lenient_double(field))), F.lit(0.0)).cast("bigint").alias(name)
        )
    return records.groupBy("UniqueCarrier").agg(*aggs)


def cancellation_code_breakdown(records: DataFrame) -> DataFrame:
    """Cancelled flights per carrier code and reason, with each reason's share."""
    from pyspark.sql import Window

    counts = (
        records.where(lenient_int("Cancelled") == 1)
        .groupBy("UniqueCarrier", "CancellationCode")
        .agg(F.count(F.lit(1)).alias("Cancellations"))
    )
    total = F.sum("Cancellations").over(Window.partitionBy("UniqueCarrier"))
    return counts.withColumn("Share", F.col("Cancellations") / total)


def diverted_flights_report(records: DataFrame) -> DataFrame:
    """Diverted flights and share per origin, most diversions first."""
    return (
        records.groupBy("Origin")
        .agg(
            F.count(F.lit(1)).alias("Flights"),
            F.count_if(F.col("Diverted") == 1).alias("Diverted"),
        )
        .withColumn("DivertedShare", F.col("Diverted") / F.col("Flights"))
        .orderBy(F.col("Diverted").desc(), F.col("Origin").asc())
    )


def taxi_time_report(records: DataFrame) -> DataFrame:
    """Mean taxi-out per departure airport and taxi-in per arrival airport.

    Each record gives an (airport, out, in) row for either end of the flight,
    so the records are read once and aggregated once.
    """
    none = F.lit(None).cast("double")
    ends = records.select("Origin", "Dest", lenient_float("TaxiOut").cast("double").alias("_out"), lenient_float("TaxiIn").cast("double").alias("_in"))
    rows = ends.select(F.inline(F.array(
        F.struct(F.col("Origin").alias("Airport"), F.col("_out").alias("out"), none.alias("in_")),
        F.struct(F.col("Dest").alias("Airport"), none.alias("out"), F.col("_in").alias("in_")),
    ))).where("Airport is not null and (out is not null or in_ is not null)")
    return rows.groupBy("Airport").agg(
        F.count("out").alias("Departures"),
        F.avg("out").alias("AvgTaxiOut"),
        F.count("in_").alias("Arrivals"),
        F.avg("in_").alias("AvgTaxiIn"),
    )


def taxi_out_congestion(records: DataFrame) -> DataFrame:
    """Departures and mean taxi-out time per origin and scheduled departure hour.

    Shows when a hub's departure queue builds up during the day. Rows need
    an origin, a readable scheduled departure time and a taxi-out time.
    """
    from tarmac.functions.dates import departure_hour

    taxi_out = lenient_float("TaxiOut").cast("double")
    hour = departure_hour(lenient_float("CRSDepTime"))
    rows = records.select("Origin", hour.alias("DepHour"), taxi_out.alias("_out")).where(
        F.col("Origin").isNotNull() & F.col("DepHour").isNotNull() & F.col("_out").isNotNull()
        & ~F.isnan("_out")
    )
    return rows.groupBy("Origin", "DepHour").agg(
        F.count(F.lit(1)).alias("Departures"), F.avg("_out").alias("AvgTaxiOut")
    )


def diversion_destinations(records: DataFrame) -> DataFrame:
    """Diverted flights and share per planned destination and carrier code.

    Shows which destinations and carriers lose flights to diversions. A null
    destination forms its own group; codes are compared exactly.
    """
    return (
        records.groupBy("Dest", "UniqueCarrier")
        .agg(
            F.count(F.lit(1)).alias("Flights"),
            F.count_if(F.col("Diverted") == 1).alias("Diverted"),
        )
        .withColumn("DivertedShare", F.col("Diverted") / F.col("Flights"))
    )
