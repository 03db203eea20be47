"""Lenient text-to-number conversion for the on-time feed.

The feed delivers every numeric field as text: plain numbers, numbers padded
with blanks, ``NA`` for unknown, the occasional ``NaN`` and now and then junk.
These helpers turn such text into numbers without ever raising, whatever the
session's ANSI setting, and stay inside whole-stage codegen (no Python UDF).

Rules: the text is trimmed of blanks; a decimal number (optionally signed,
optionally with a fraction or an exponent) is read as such; the exact text
``NaN`` reads as NaN for floating columns and as null for integer columns;
anything else (``NA``, empty text, ``1.5f``, ``inf``, ``1,0``) reads as null.
Integer columns truncate toward zero, so ``7.0`` gives 7.

A decimal is recognised by a regular expression before Spark's cast runs,
so the extra forms the cast alone would accept (``inf``, ``1.5f``, ``1d``)
read as null too.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: sign, digits with an optional fraction (or a bare
# fraction), optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

NAN_TOKEN = "NaN"
NA_TOKEN = "NA"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _is_decimal(t: Column) -> Column:
    return t.rlike(DECIMAL_PATTERN)


def is_decimal_text(c: str | Column) -> Column:
    """True when the trimmed text is a decimal number."""
    return _is_decimal(F.trim(_col(c)))


def lenient_float(c: str | Column, dtype: str = "float") -> Column:
    """Text to float (or ``dtype``); NaN kept, unreadable text null."""
    t = F.trim(_col(c))
    return (
        F.when(_is_decimal(t), t.try_cast(dtype))
        .when(t == NAN_TOKEN, F.lit(float("nan")).cast(dtype))
    )


def lenient_double(c: str | Column) -> Column:
    return lenient_float(c, "double")


def lenient_int(c: str | Column, dtype: str = "int") -> Column:
    """Text to integer, truncating toward zero; NaN and junk give null."""
    t = F.trim(_col(c))
    return F.when(_is_decimal(t), t.try_cast("double").try_cast(dtype))


def lenient_long(c: str | Column) -> Column:
    return lenient_int(c, "bigint")


def is_missing(c: str | Column) -> Column:
    """Null or NaN, the test the required-field rule applies."""
    c = _col(c)
    return c.isNull() | F.isnan(c)


def present(c: str | Column) -> Column:
    """Neither null nor NaN."""
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c)
