"""The incremental current-flights merge: order-independent and idempotent."""

from __future__ import annotations

import datetime

import pytest
from flight_helpers import make_feed

from tarmac.operators import upsert
from tarmac.session import fresh_dir

T = datetime.datetime(2020, 2, 10)


def _rows():
    """Made-up deliveries: a corrected flight, a redelivery and a null key."""
    return [
        dict(record_id=1, FlightNum=10, ArrDelay="5", received_at=T),
        dict(record_id=2, FlightNum=10, ArrDelay="50", received_at=T + datetime.timedelta(days=3)),
        dict(record_id=3, FlightNum=11, ArrDelay="7", received_at=T),
        dict(record_id=3, FlightNum=11, ArrDelay="7", received_at=T),
        dict(record_id=4, FlightNum=12, Month="2", ArrDelay="1", received_at=T),
        dict(record_id=5, FlightNum=13, Origin=None, ArrDelay="1", received_at=T),
    ]


def _table(spark, order):
    rows = _rows()
    feed = make_feed(spark, rows).drop("record_id", "received_at")
    base = make_feed(spark, rows)
    batches = {
        "a": base.where("record_id IN (1, 3)"),
        "b": base.where("record_id IN (2, 5)"),
        "c": base.where("record_id = 4"),
    }
    del feed
    root = fresh_dir(spark, "test_upsert")
    for name in order:
        upsert.merge_batch(spark, root, batches[name])
    cur = sorted(tuple(r) for r in upsert.read_current(spark, root).collect())
    quarantined = sorted(r["record_id"] for r in upsert.read_quarantine(spark, root).collect())
    return cur, quarantined


def test_any_order_and_reapplying_give_one_table(spark):
    first = _table(spark, "abc")
    assert _table(spark, "cba") == first
    assert _table(spark, "abcab") == first
    cur, quarantined = first
    assert quarantined == [5]
    by_flight = {r[4]: r for r in cur}
    assert by_flight[10][6] == 2 and by_flight[10][8] == 50.0 and by_flight[10][-1] == 2
    assert by_flight[11][-1] == 1 and set(by_flight) == {10, 11, 12}


def test_retry_after_a_run_that_broke_off(spark, monkeypatch):
    base = make_feed(spark, _rows())
    root = fresh_dir(spark, "test_upsert")

    def fail(versions):
        raise RuntimeError("made-up failure between the two writes")

    with monkeypatch.context() as patch:
        patch.setattr(upsert, "latest_versions", fail)
        with pytest.raises(RuntimeError):
            upsert.merge_batch(spark, root, base)
    upsert.merge_batch(spark, root, base)
    whole = fresh_dir(spark, "test_upsert")
    upsert.merge_batch(spark, whole, base)
    rows = lambda path: sorted(tuple(r) for r in upsert.read_current(spark, path).collect())
    assert rows(root) == rows(whole) != []


def test_versions_are_shuffled_once(spark):
    versions = make_feed(spark, _rows()).selectExpr("Year", "int(Month) Month", "int(DayofMonth) DayofMonth", "UniqueCarrier", "FlightNum", "Origin", "record_id",
                                                    "received_at", "float(ArrDelay) ArrDelay", "float(DepDelay) DepDelay", "int(Cancelled) Cancelled")
    plan = upsert.latest_versions(versions)._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("HashAggregate") + plan.count("SortAggregate") == 2
