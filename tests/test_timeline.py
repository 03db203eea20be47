"""Windows over days and aircraft, checked against plain Python."""

from __future__ import annotations

import datetime
import random

from flight_helpers import make_carriers, make_feed

from tarmac.operators import timeline
from tarmac.operators.cleaning import clean_flights

D0 = datetime.date(2020, 3, 1)


def _clean_from(spark, rows):
    return clean_flights(make_feed(spark, rows), make_carriers(spark, [("AA", "Alpha"), ("BB", "Beta")]))


def _row(day, delay, carrier="AA", origin="SFO", **kw):
    d = D0 + datetime.timedelta(days=day)
    base = dict(Year=d.year, Month=str(d.month), DayofMonth=str(d.day), ArrDelay=str(delay),
                UniqueCarrier=carrier, Origin=origin)
    base.update(kw)
    return base


def test_rolling_window_is_calendar_based(spark):
    rnd = random.Random(4)
    days = [0, 1, 1, 3, 9, 10, 16]
    rows = [_row(d, rnd.randint(-20, 60)) for d in days]
    got = {r["FlightDate"]: (r["Flights7"], r["AvgArrDelay7"])
           for r in timeline.rolling_airport_delay(_clean_from(spark, rows)).collect()}
    for d in set(days):
        date = D0 + datetime.timedelta(days=d)
        window = [int(r["ArrDelay"]) for r, dd in zip(rows, days) if d - 6 <= dd <= d]
        assert got[date][0] == len(window)
        assert abs(got[date][1] - sum(window) / len(window)) < 1e-9


def test_streaks_gaps_and_islands(spark):
    good, bad = 0, 30
    # AA: good on days 0,1,2 then bad 3, good 4,5,6 (gap on 7), good 8.
    plan = {0: good, 1: good, 2: good, 3: bad, 4: good, 5: good, 6: good, 8: good}
    rows = [_row(d, v) for d, v in plan.items()] + [_row(0, bad, carrier="BB")]
    got = {r["CarrierCode"]: (r["LongestStreak"], r["StreakStart"], r["GoodDays"])
           for r in timeline.on_time_streaks(_clean_from(spark, rows)).collect()}
    assert got["AA"] == (3, D0, 7)
    assert got["BB"] == (0, None, 0)


def test_aircraft_day_pairs_and_rotation(spark):
    rows = [
        dict(TailNum="N1", CRSDepTime="900", Origin="SFO", Dest="LAX", ArrDelay="10", DepDelay="0", FlightNum=1),
        dict(TailNum="N1", CRSDepTime="1300", Origin="LAX", Dest="JFK", ArrDelay="25", DepDelay="12", FlightNum=2),
        dict(TailNum="N1", CRSDepTime="1300", Origin="JFK", Dest=None, ArrDelay="NA", DepDelay="3", FlightNum=3),
        dict(TailNum="N2", CRSDepTime="800", Origin="ORD", Dest="DEN", ArrDelay="5", DepDelay="1", FlightNum=4),
        dict(TailNum=None, CRSDepTime="800", Origin="ORD", Dest="DEN", ArrDelay="5", DepDelay="1", FlightNum=5),
    ]
    current = timeline.current_flights(make_feed(spark, rows))
    pairs = {r["record_id"]: (r["PrevRecordId"], r["PrevArrDelay"], r["DepDelay"])
             for r in timeline.tail_delay_propagation(current).collect()}
    assert pairs == {2: (1, 10.0, 12.0), 3: (2, 25.0, 3.0)}
    rot = {r["TailNum"]: (r["Legs"], r["FirstOrigin"], r["LastDest"], r["MaxArrDelay"])
           for r in timeline.tail_daily_rotation(current).collect()}
    assert rot == {"N1": (3, "SFO", None, 25.0), "N2": (1, "ORD", "DEN", 5.0)}


def test_current_flight_is_latest_delivery(spark):
    t = datetime.datetime(2020, 2, 10)
    rows = [
        dict(FlightNum=7, ArrDelay="5", received_at=t),
        dict(FlightNum=7, ArrDelay="45", received_at=t + datetime.timedelta(days=2)),
        dict(FlightNum=7, ArrDelay="9", received_at=t + datetime.timedelta(days=1)),
    ]
    cur = timeline.current_flights(make_feed(spark, rows)).collect()
    assert len(cur) == 1 and cur[0]["ArrDelay"] == 45.0 and cur[0]["versions"] == 3


def test_hot_aircraft_days_split_across_tasks_give_the_same_pairs(spark):
    rnd = random.Random(8)
    # Made-up legs: one placeholder tail flies a large share of each day.
    rows = []
    for i in range(300):
        tail = "0" if i % 3 else f"N{i % 7}"
        rows.append(dict(TailNum=tail, CRSDepTime=str(rnd.choice([600, 900, 1200, 1500])),
                         FlightNum=i, DayofMonth=str(1 + i % 2), ArrDelay=str(rnd.randint(-10, 90)),
                         DepDelay=str(rnd.randint(-5, 60))))
    current = timeline.current_flights(make_feed(spark, rows))
    window = sorted(tuple(r) for r in timeline.tail_delay_propagation(current).collect())
    split = sorted(tuple(r) for r in timeline.tail_delay_propagation(current, hot_rows=5).collect())
    assert split == window and len(window) > 250
    a = sorted(tuple(r) for r in timeline.delay_propagation_by_carrier(current).collect())
    b = sorted(tuple(r) for r in timeline.delay_propagation_by_carrier(current, hot_rows=5).collect())
    assert len(a) == len(b) and all(x[:2] == y[:2] for x, y in zip(a, b))
