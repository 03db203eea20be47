"""Column expressions: lenient casts, calendar helpers, labels and hashing."""

from tarmac.functions.casts import (
    is_missing,
    lenient_double,
    lenient_float,
    lenient_int,
    lenient_long,
    present,
)
from tarmac.functions.dates import departure_hour, flight_date, scheduled_departure
from tarmac.functions.labels import hash_bucket, late_label, round_half_away

__all__ = [
    "departure_hour",
    "flight_date",
    "hash_bucket",
    "is_missing",
    "late_label",
    "lenient_double",
    "lenient_float",
    "lenient_int",
    "lenient_long",
    "present",
    "round_half_away",
    "scheduled_departure",
]
