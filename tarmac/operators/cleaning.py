"""Typing, carrier matching and the required-field rule.

The clean flight table is the input of every report and of the delay model:
feed rows joined to carrier names, with text numbers converted leniently and
rows lacking a field the model or reports need dropped.

Semantics kept on purpose:

* The carrier join matches codes exactly (case and blanks count). A code
  listed twice in the lookup yields the flight once per name; a flight with
  an unknown code is dropped from the clean table. Unknown codes can be set
  aside with :func:`unknown_carriers` so the loss is visible.
* Nothing is de-duplicated: redeliveries and corrections stay separate rows.
* Text is kept as given, so ``NA`` is an ordinary airport code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.casts import is_decimal_text, lenient_float, lenient_int, present
from tarmac.functions.dates import flight_date
from tarmac.session import bounded_broadcast

# Fields the required-field rule checks, in the order rejections name them.
REQUIRED_NUMBERS = ["ArrDelay", "Month", "DayofMonth", "Distance", "CRSDepTime"]
REQUIRED_TEXT = ["Origin"]

FLOAT_FIELDS = ["ArrDelay", "DepDelay", "Distance", "CRSDepTime"]
INT_FIELDS = ["Month", "DayofMonth", "Cancelled"]

CLEAN_COLUMNS = [
    "record_id", "Year", "Month", "DayofMonth", "FlightDate", "CRSDepTime",
    "UniqueCarrier", "CarrierCode", "CarrierName", "Origin", "Dest",
    "Distance", "DepDelay", "ArrDelay", "Cancelled",
]


def carrier_names(carriers: DataFrame) -> DataFrame:
    """Rename the lookup's Code and Description to CarrierCode and CarrierName.

    Values are kept exactly: no trimming, case change or de-duplication.
    """
    return carriers.select(
        F.col("Code").alias("CarrierCode"), F.col("Description").alias("CarrierName")
    )


def lenient_fields(feed: DataFrame) -> list[Column]:
    """The seven converted number fields, named as in the feed."""
    return [lenient_float(c).alias(c) for c in FLOAT_FIELDS] + [
        lenient_int(c).alias(c) for c in INT_FIELDS
    ]


def typed_flights(feed: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Feed rows with numbers converted and the flight date built.

    One row per input row; nothing is filtered. ``extra`` names further feed
    columns to carry along unchanged.
    """
    keep = ["record_id", "Year", "UniqueCarrier", "Origin", "Dest"] + list(extra or [])
    return feed.select(
        *[F.col(c) for c in keep],
        *lenient_fields(feed),
        flight_date("Year", "Month", "DayofMonth").alias("FlightDate"),
    )


def required_ok() -> Column:
    """The required-field rule: numbers neither null nor NaN, Origin present."""
    cond = None
    for c in REQUIRED_TEXT:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    for c in REQUIRED_NUMBERS:
        cond = cond & present(c)
    return cond


def required_text_ok() -> Column:
    """The required-field rule tested on the feed's text, before conversion.

    Equivalent to :func:`required_ok` on the converted row: a float field is
    present exactly when its trimmed text is a decimal number (``NaN``, ``NA``
    and junk are not), an integer field when that decimal also fits an int.
    Testing the text lets the filter skip the float conversions, which the
    projection then performs once for the rows that stay.
    """
    cond = None
    for c in REQUIRED_TEXT:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    for c in REQUIRED_NUMBERS:
        test = is_decimal_text(c) if c in FLOAT_FIELDS else lenient_int(c).isNotNull()
        cond = cond & test
    return cond


def reject_reason() -> Column:
    """Name of the first required field that fails, null when the row passes."""
    expr = None
    for c in REQUIRED_NUMBERS:
        cond = ~present(c)
        expr = F.when(cond, F.lit(c)) if expr is None else expr.when(cond, F.lit(c))
    for c in REQUIRED_TEXT:
        expr = expr.when(F.col(c).isNull(), F.lit(c))
    return expr


def carrier_enrich(feed: DataFrame, carriers: DataFrame) -> DataFrame:
    """Left join of flight rows to carrier names, unmatched flights kept.

    Output rows = sum over flights of max(1, matching lookup rows).
    """
    names = bounded_broadcast(carrier_names(carriers))
    return feed.join(names, feed["UniqueCarrier"] == names["CarrierCode"], "left").select(
        "record_id", "UniqueCarrier", "CarrierCode", "CarrierName"
    )


def clean_flights(feed: DataFrame, carriers: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """The clean flight table (see module docstring).

    ``extra`` names further feed columns to carry along (for example
    TailNum), which saves joining the feed back by record id later. The
    lookup is broadcast after a size check. The required-field filter is
    written per column so Catalyst pushes it below the join, and the join
    plans as an inner broadcast hash join with no shuffle of the feed.
    """
    extra = list(extra or [])
    typed = typed_flights(feed.where(required_text_ok()), extra)
    names = bounded_broadcast(carrier_names(carriers))
    joined = typed.join(names, typed["UniqueCarrier"] == names["CarrierCode"], "inner")
    return joined.select(*CLEAN_COLUMNS, *extra)


def unknown_carriers(feed: DataFrame, carriers: DataFrame) -> DataFrame:
    """Flight rows whose code matches no lookup entry exactly (repeats kept)."""
    codes = bounded_broadcast(carriers.select(F.col("Code")).distinct())
    return feed.join(codes, feed["UniqueCarrier"] == codes["Code"], "left_anti").select(
        "record_id", "UniqueCarrier", "received_at", "source_file"
    )


def matched_carriers(feed: DataFrame, carriers: DataFrame, extra: list[str]) -> DataFrame:
    """Flight rows that found a carrier, one per matching lookup row."""
    names = bounded_broadcast(carrier_names(carriers))
    return feed.select("UniqueCarrier", *extra).join(
        names, F.col("UniqueCarrier") == names["CarrierCode"], "inner"
    )


def has_carrier(feed: DataFrame, carriers: DataFrame) -> DataFrame:
    """Flight rows with at least one carrier match, each kept once.

    A semi join: a code listed twice does not duplicate the row. Used where a
    record must count once whatever the lookup holds.
    """
    codes = bounded_broadcast(carriers.select(F.col("Code")))
    return feed.join(codes, feed["UniqueCarrier"] == codes["Code"], "left_semi")


def airport_enrich(clean: DataFrame, airports: DataFrame) -> DataFrame:
    """Attach origin and destination names and states, unmatched kept.

    Codes match exactly; a lower-case or padded code finds nothing. The
    airport list is a dimension of a few thousand rows at most and is
    broadcast after a size check, so the clean table is not shuffled.
    """
    a = bounded_broadcast(airports.select("iata", "airport", "state"))
    o = a.select(
        F.col("iata").alias("_o_iata"),
        F.col("airport").alias("OriginName"),
        F.col("state").alias("OriginState"),
    )
    d = a.select(
        F.col("iata").alias("_d_iata"),
        F.col("airport").alias("DestName"),
        F.col("state").alias("DestState"),
    )
    return (
        clean.select("record_id", "Origin", "Dest")
        .join(o, F.col("Origin") == F.col("_o_iata"), "left")
        .join(d, F.col("Dest") == F.col("_d_iata"), "left")
        .select("record_id", "Origin", "OriginName", "OriginState", "Dest", "DestName", "DestState")
    )
