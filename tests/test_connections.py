"""Connections, hubs and figures over time: made-up rows, and plain SQL over the tables."""

from __future__ import annotations

import datetime
import os

import pytest
from flight_helpers import  make_feed

from tarmac.operators import connections


def test_connection_borders_and_midnight(spark):
    """An evening arrival after midnight and made-up departures 29, 30, 180 and 181 minutes later."""
    arrival = dict(Origin="LAX", Dest="SFO", CRSDepTime="2230", CRSArrTime="10", ArrDelay="20")
    leaves = lambda number, time, delay, **more: dict(Origin="SFO", Dest="SEA", FlightNum=number, DayofMonth="4", CRSDepTime=time, CRSArrTime="900", DepDelay=delay) | more
    rows = [arrival, leaves(1, "39", "0"), leaves(2, "40", "-11"), leaves(3, "40", "-10"), leaves(4, "310", "0"), leaves(5, "311", "0"),
            leaves(6, "100", "NaN"), leaves(7, "100", "0", UniqueCarrier="BB"), leaves(8, "175", "0"), leaves(9, "2400", "0", DayofMonth="3")]
    got = connections.missed_connections(connections.scheduled_flights(make_feed(spark, rows))).collect()
    assert [tuple(r) for r in got] == [("SFO", "AA", 3, 1, 1 / 3)]


def test_equal_times_are_joined_once(spark):
    """Many made-up flights with equal times: all pairs count, but each time is one row in the join."""
    rows = [dict(FlightNum=i, Origin="LAX", Dest="SFO", CRSDepTime="800", CRSArrTime="900", ArrDelay="0") for i in range(60)]
    rows += [dict(FlightNum=i, Origin="SFO", Dest="SEA", CRSDepTime="1000", CRSArrTime="1200", DepDelay="0") for i in range(50)]
    got = connections.missed_connections(connections.scheduled_flights(make_feed(spark, rows)))
    assert [tuple(r) for r in got.collect()] == [("SFO", "AA", 3000, 0, 0.0)]


def test_hub_ties_round_trips_and_missing_destinations(spark):
    rows = [("A", "X", "Y"), ("A", "Y", "Y"), ("A", "X", None), ("B", "b", "a"), ("B", "B", None), ("C", "NA", "NA")]
    clean = spark.createDataFrame(rows, "CarrierCode string, Origin string, Dest string")
    got = sorted(tuple(r) for r in connections.hub_dependence(clean).collect())
    assert got == [("A", "X", 2, 3, 2 / 3), ("B", "B", 1, 2, 0.5), ("C", "NA", 1, 1, 1.0)]


def test_a_correction_takes_back_what_was_known(spark):
    at = lambda month: datetime.datetime(2020, month, 10)
    rows = [dict(record_id=1, ArrDelay="5", received_at=at(2)), dict(record_id=2, ArrDelay="50", received_at=at(3)),
            dict(record_id=3, ArrDelay="NA", received_at=at(5)), dict(record_id=4, FlightNum=7, ArrDelay="1", received_at=at(5))]
    got = sorted(tuple(r)[2:] for r in connections.ontime_vintages(make_feed(spark, rows)).collect())
    day = lambda month: datetime.date(2020, month, 1)
    assert got == [(day(2), 1, 1, 1.0), (day(3), 1, 1, 0.0), (day(5), 2, 1, 1.0)]
