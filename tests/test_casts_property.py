"""Lenient casts against a plain-Python statement of the same rules."""

from __future__ import annotations

import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from tarmac.functions.casts import lenient_float, lenient_int

DECIMAL = re.compile(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?")


def expected(text):
    if text is None:
        return None, None
    t = text.strip(" ")
    if t == "NaN":
        return math.nan, None
    if not DECIMAL.fullmatch(t):
        return None, None
    value = float(t)
    as_int = int(value) if math.isfinite(value) and abs(value) < 2**31 else None
    return value, as_int


texts = st.one_of(
    st.none(),
    st.text(alphabet=" 0123456789+-.eEaNnfdx,", max_size=8),
    st.sampled_from(["NA", "  NA", "NaN", " NaN ", "07", "7.0", "1e2", "-0", "2400"]),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(texts, min_size=200, max_size=200))
def test_casts_follow_the_rules(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = df.select("s", lenient_float("s", "double").alias("f"), lenient_int("s").alias("i")).collect()
    for row in got:
        want_f, want_i = expected(row["s"])
        if want_f is None:
            assert row["f"] is None, row
        elif math.isnan(want_f):
            assert row["f"] is not None and math.isnan(row["f"]), row
        else:
            assert row["f"] == want_f, row
        assert row["i"] == want_i, row


def expected_date(year, month, day):
    import datetime

    part = re.compile(r"[0-9]{1,2}")
    if year is None or month is None or day is None:
        return None
    if not (part.fullmatch(month) and part.fullmatch(day)) or not 1 <= year <= 9999:
        return None
    try:
        return datetime.date(year, int(month), int(day))
    except ValueError:
        return None


parts = st.one_of(st.none(), st.text(alphabet="0123456789 .", max_size=3))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(1990, 2030)), parts, parts),
                min_size=200, max_size=200))
def test_flight_dates_follow_the_rules(spark, rows):
    from tarmac.functions.dates import flight_date

    df = spark.createDataFrame(rows, "y int, m string, d string")
    got = [r[0] for r in df.select(flight_date("y", "m", "d")).collect()]
    assert got == [expected_date(*r) for r in rows]
