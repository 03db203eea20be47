"""Column expressions: lenient casts, flight dates, labels and key hashes."""

from __future__ import annotations

import hashlib
import math

from pyspark.sql import functions as F

from tarmac.functions.casts import lenient_float, lenient_int
from tarmac.functions.dates import departure_hour, flight_date, scheduled_departure
from tarmac.functions.labels import bucket_threshold, hash_bucket, late_label

TEXTS = ["7", "07", "  7", "7.0", " 7 ", "NA", "   NA", "NaN", "", None, "1.5f", "1e2",
         "2400", "-17", "  -17", "inf", "Infinity", "+5", ".5", "5.", "1,0", "0x10", "1d", "na"]


def test_lenient_float_and_int(spark):
    df = spark.createDataFrame([(t,) for t in TEXTS], "s string")
    got = {r["s"]: (r["f"], r["i"]) for r in df.select(
        "s", lenient_float("s").alias("f"), lenient_int("s").alias("i")).collect()}
    assert got["7"] == (7.0, 7) and got["07"] == (7.0, 7) and got["  7"] == (7.0, 7)
    assert got["7.0"] == (7.0, 7) and got[" 7 "] == (7.0, 7)
    assert got["2400"] == (2400.0, 2400) and got["  -17"] == (-17.0, -17)
    assert got["+5"] == (5.0, 5) and got[".5"] == (0.5, 0) and got["5."] == (5.0, 5)
    assert got["1e2"] == (100.0, 100)
    assert math.isnan(got["NaN"][0]) and got["NaN"][1] is None
    for junk in ["NA", "   NA", "", None, "1.5f", "inf", "Infinity", "1,0", "0x10", "1d", "na"]:
        assert got[junk] == (None, None), junk


def test_int_truncates_toward_zero(spark):
    df = spark.createDataFrame([("7.9",), ("-7.9",), ("1.0",)], "s string")
    assert [r[0] for r in df.select(lenient_int("s")).collect()] == [7, -7, 1]


def test_flight_date_rules(spark):
    rows = [(2020, "7", "3"), (2020, "07", "03"), (2020, " 7", "3"), (2020, "7.0", "3"),
            (2020, "2", "30"), (2021, "4", "31"), (2020, "2", "29"), (None, "1", "1"),
            (2020, None, "1"), (2020, "1", None), (2020, "13", "1"), (2020, "007", "1")]
    df = spark.createDataFrame(rows, "y int, m string, d string")
    got = [r[0] for r in df.select(flight_date("y", "m", "d").cast("string")).collect()]
    assert got == ["2020-07-03", "2020-07-03", None, None, None, None, "2020-02-29",
                   None, None, None, None, None]


def test_late_label_boundary(spark):
    df = spark.createDataFrame([(15.0,), (15.5,), (-3.0,), (16.0,)], "a float")
    assert [r[0] for r in df.select(late_label("a")).collect()] == [0.0, 1.0, 0.0, 1.0]


def test_hash_bucket_matches_md5(spark):
    ids = [1, 42, 10001027271, 99999999999]
    df = spark.createDataFrame([(i,) for i in ids], "record_id bigint")
    got = [r[0] for r in df.select(hash_bucket(42, "sample", "record_id")).collect()]
    want = [int(hashlib.md5(f"42:sample:{i}".encode()).hexdigest()[:8], 16) for i in ids]
    assert got == want
    assert bucket_threshold(0.1) == 429496730
    assert bucket_threshold(0.8) == 3435973837


def test_departure_hour_and_clock(spark):
    df = spark.createDataFrame([("2020-01-01", 905.0), ("2020-01-01", 2400.0)], "d string, t float")
    df = df.withColumn("d", F.col("d").cast("date"))
    rows = df.select(departure_hour("t"), F.unix_seconds(scheduled_departure("d", "t"))).collect()
    base = 1577836800
    assert [tuple(r) for r in rows] == [(9, base + 9 * 3600 + 5 * 60), (24, base + 86400)]
