"""Label, hashing and rounding expressions shared by reports and the model."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Arrival delay, in minutes, above which a flight counts as late.
LATE_MINUTES = 15.0


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def late_label(arr_delay: str | Column = "ArrDelay", minutes: float = LATE_MINUTES) -> Column:
    """1.0 when the delay is strictly above ``minutes``, else 0.0.

    Apply after the required-field rule: a null delay would give 0.0.
    """
    return F.when(_col(arr_delay) > minutes, F.lit(1.0)).otherwise(F.lit(0.0))


def is_late(arr_delay: str | Column = "ArrDelay", minutes: float = LATE_MINUTES) -> Column:
    return _col(arr_delay) > minutes


def hash_bucket(seed: int, purpose: str, key: str | Column) -> Column:
    """Unsigned 32-bit bucket from md5('<seed>:<purpose>:<key>').

    The first eight hex digits of the digest, read as an unsigned integer.
    Depends only on the key, so a sample or split drawn with it does not
    change with partitioning, row order or the number of executors.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:{purpose}:"), _col(key).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def bucket_threshold(fraction: float) -> int:
    """Bucket bound for keeping ``fraction`` of keys: ceil(fraction * 2^32)."""
    return int(math.ceil(fraction * 2**32))


def round_half_away(c: str | Column, places: int = 2) -> Column:
    """Round to ``places`` decimals, halves away from zero (Spark's round)."""
    return F.round(_col(c), places)
