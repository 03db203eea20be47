"""Calendar helpers: flight dates from feed parts, clock times, delivery lag."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One or two digits, nothing else: '7' and '07' are valid parts, ' 7' and
# '7.0' are not.
DATE_PART_PATTERN = r"^[0-9]{1,2}$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _date_part(c: Column) -> Column:
    return c.rlike(DATE_PART_PATTERN)


def flight_date(year: str | Column, month: str | Column, day: str | Column) -> Column:
    """Date written Year-Month-Day, null unless every part forms a real date.

    ``year`` is an integer column; ``month`` and ``day`` are the feed's text.
    Impossible days (30 February, 31 April) give null rather than rolling over.
    """
    y, m, d = _col(year), _col(month), _col(day)
    ok = y.between(1, 9999) & _date_part(m) & _date_part(d)
    text = F.format_string("%04d-%02d-%02d", y, m.cast("int"), d.cast("int"))
    return F.when(ok, text.try_cast("date"))


def hhmm_minutes(c: str | Column) -> Column:
    """Minutes after midnight of a numeric hhmm value (2400 gives 1440)."""
    v = _col(c)
    return (F.floor(v / 100) * 60 + F.pmod(v, F.lit(100))).cast("int")


def departure_hour(crs_dep_time: str | Column) -> Column:
    """Integer part of hhmm / 100, so 905 gives 9 and 2400 gives 24."""
    return F.floor(_col(crs_dep_time) / 100).cast("int")


def scheduled_departure(flight_date_col: str | Column, crs_dep_time: str | Column) -> Column:
    """Timestamp of the scheduled departure, clock time taken as UTC.

    2400 is midnight of the next day. The result is built from epoch
    seconds so it does not depend on the session time zone.
    """
    day_start = F.unix_date(_col(flight_date_col)).cast("bigint") * 86400
    return F.timestamp_seconds(day_start + hhmm_minutes(crs_dep_time).cast("bigint") * 60)


def utc_month_index(ts: str | Column) -> Column:
    """Month index of an instant in UTC, independent of the session zone."""
    days = F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int")
    d = F.date_from_unix_date(days)
    return F.year(d) * 12 + F.month(d)


def utc_month_start(ts: str | Column) -> Column:
    """First day of the UTC calendar month of an instant."""
    days = F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int")
    return F.trunc(F.date_from_unix_date(days), "month")


def utc_midnight_after(date_col: str | Column, days: int) -> Column:
    """Instant of midnight UTC starting ``date + days``."""
    return F.timestamp_seconds(
        (F.unix_date(_col(date_col)).cast("bigint") + days) * 86400
    )
