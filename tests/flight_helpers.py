"""Helpers shared by the tests: made-up feed rows, and comparison with SQL.

Tables are read from ``$TEST_DATA_DIR/sf0.001`` (and sf0.01 where a test
needs more rows). Expected results come from plain SQL run by DuckDB over
the same Parquet files.
"""

from __future__ import annotations

import math
import os

TABLES = ["flight_rows", "carrier_lookup", "airport_lookup", "plane_registry"]


def data_dir(scale: str = "sf0.001") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(sql: str, folder: str):
    """Run ``sql`` in DuckDB with the tables of ``folder`` as views."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _sort_key(r):
    out = []
    for x in r:
        if isinstance(x, float):
            x = "nan" if math.isnan(x) else round(x, 1)
        out.append((x is None, str(type(x)), str(x)))
    return tuple(out)


def _close(a, b, tol, absolute=False):
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return abs(a - b) <= tol * (1.0 if absolute else max(1.0, abs(b)))
    if isinstance(a, float) and isinstance(b, int) or isinstance(b, float) and isinstance(a, int):
        return abs(a - b) <= tol * (1.0 if absolute else max(1.0, abs(b)))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol, absolute) for x, y in zip(a, b))
    return a == b


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def same_rows(got, expected, tol: float = 1e-6, ordered: bool = False, absolute: bool = False) -> None:
    """Assert two row lists hold the same rows, floats within ``tol``, relative to large ones unless ``absolute``."""
    g = [tuple(_norm(v) for v in r) for r in got]
    e = [tuple(_norm(v) for v in r) for r in expected]
    if not ordered:
        g, e = sorted(g, key=_sort_key), sorted(e, key=_sort_key)
    assert len(g) == len(e), f"{len(g)} rows, expected {len(e)}"
    for a, b in zip(g, e):
        assert _close(a, b, tol, absolute), f"{a} != {b}"


FEED_DEFAULTS = {
    "record_id": 1, "Year": 2020, "Month": "1", "DayofMonth": "3", "DayOfWeek": 5,
    "DepTime": "900", "CRSDepTime": "905", "ArrTime": "1100", "CRSArrTime": "1100",
    "UniqueCarrier": "AA", "FlightNum": 100, "TailNum": "N1", "ActualElapsedTime": "120",
    "CRSElapsedTime": "120", "AirTime": "100", "ArrDelay": "0", "DepDelay": "0",
    "Origin": "SFO", "Dest": "LAX", "Distance": "400", "TaxiIn": "5", "TaxiOut": "10",
    "Cancelled": "0", "CancellationCode": "", "Diverted": 0, "CarrierDelay": "NA",
    "WeatherDelay": "NA", "NASDelay": "NA", "SecurityDelay": "NA", "LateAircraftDelay": "NA",
    "received_at": None, "source_file": "otp_delivery_202002_1.csv",
}


def make_feed(spark, rows):
    """Feed-shaped rows (made up for the tests), unspecified fields defaulted."""
    import datetime

    from tarmac.sources.feed import FEED_COLUMNS, FEED_SCHEMA

    out = []
    for i, r in enumerate(rows):
        full = dict(FEED_DEFAULTS)
        full["record_id"] = i + 1
        full["received_at"] = datetime.datetime(2020, 2, 10, 0, 0, i % 60)
        full.update(r)
        out.append(tuple(full[c] for c in FEED_COLUMNS))
    return spark.createDataFrame(out, FEED_SCHEMA)


def make_carriers(spark, pairs):
    return spark.createDataFrame(pairs, "Code string, Description string")
