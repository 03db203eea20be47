"""The clean flight table and the three delay reports on hand-made edge cases."""

from __future__ import annotations

import datetime

from flight_helpers import make_carriers, make_feed

from tarmac.operators import reports
from tarmac.operators.feed_quality import distinct_records
from tarmac.operators.cleaning import carrier_enrich, clean_flights, unknown_carriers
from tarmac.operators.ingest import tag_feed

CARRIERS = [("AA", "Alpha Air"), ("BB", "Beta Air"), ("B2", "Beta Air"), ("ZZ", "Unused Air")]

# Made-up flights covering each rule of the clean table (None is a null field).
EDGE_ROWS = [
    dict(Year=2008, Month="1", DayofMonth="3", CRSDepTime="905", UniqueCarrier="AA", Origin="SFO",
         Distance="400", DepDelay="10", ArrDelay="15", Cancelled="0"),
    dict(Year=2008, Month="1", DayofMonth="3", CRSDepTime="1730", UniqueCarrier="AA", Origin="SFO",
         Distance="400", DepDelay="NA", ArrDelay="16", Cancelled="0"),
    dict(Year=2008, Month="1", DayofMonth="3", CRSDepTime="600", UniqueCarrier="AA", Origin="LAX",
         Distance="400", DepDelay="NA", ArrDelay="NA", Cancelled="1"),
    dict(Year=2008, Month="1", DayofMonth="4", CRSDepTime="600", UniqueCarrier="XX", Origin="LAX",
         Distance="400", DepDelay="0", ArrDelay="0", Cancelled="0"),
    dict(Year=2008, Month="2", DayofMonth="30", CRSDepTime="600", UniqueCarrier="BB", Origin="LAX",
         Distance="250", DepDelay="-5", ArrDelay="-7", Cancelled="0"),
    dict(Year=None, Month="1", DayofMonth="4", CRSDepTime="600", UniqueCarrier="B2", Origin="NA",
         Distance="250", DepDelay="3", ArrDelay="2", Cancelled="1"),
    dict(Year=2008, Month=None, DayofMonth="4", CRSDepTime="600", UniqueCarrier="BB", Origin="LAX",
         Distance="250", DepDelay="1", ArrDelay="1", Cancelled="0"),
    dict(Year=2008, Month="1", DayofMonth="4", CRSDepTime="600", UniqueCarrier="BB", Origin="LAX",
         Distance="NA", DepDelay="1", ArrDelay="1", Cancelled="0"),
    dict(Year=2008, Month="1", DayofMonth="4", CRSDepTime="600", UniqueCarrier="BB", Origin=None,
         Distance="250", DepDelay="1", ArrDelay="1", Cancelled="0"),
    dict(Year=2008, Month="1", DayofMonth="4", CRSDepTime="600", UniqueCarrier="BB", Origin="LAX",
         Distance="250", DepDelay="1", ArrDelay="NaN", Cancelled="0"),
    dict(Year=2008, Month="1", DayofMonth="4", CRSDepTime="2400", UniqueCarrier="BB", Origin="JFK",
         Distance="250", DepDelay="NA", ArrDelay="40", Cancelled=None),
    dict(Year=2008, Month="1", DayofMonth="4", CRSDepTime=None, UniqueCarrier="AA", Origin="SFO",
         Distance="400", DepDelay="1", ArrDelay="1", Cancelled="0"),
]


def _clean(spark, carriers=CARRIERS):
    return clean_flights(make_feed(spark, EDGE_ROWS), make_carriers(spark, carriers))


def test_clean_keeps_exactly_the_valid_rows(spark):
    kept = sorted(r["record_id"] for r in _clean(spark).collect())
    assert kept == [1, 2, 5, 6, 11]


def test_daily_report(spark):
    got = [tuple(r) for r in reports.daily_delay_report(_clean(spark)).collect()]
    assert got == [
        (None, -1.0, -2.5, 2),
        (datetime.date(2008, 1, 3), 10.0, 15.5, 2),
        (datetime.date(2008, 1, 4), None, 40.0, 1),
    ]


def test_carrier_report_groups_by_name(spark):
    got = [tuple(r) for r in reports.carrier_delay_report(_clean(spark)).collect()]
    assert got == [("Beta Air", 11.67, 3, 33.33), ("Alpha Air", 15.5, 2, 0.0)]


def test_airport_report(spark):
    got = [tuple(r) for r in reports.airport_departure_report(_clean(spark)).collect()]
    assert got == [("SFO", 2, 10.0), ("JFK", 1, None), ("LAX", 1, -5.0), ("NA", 1, 3.0)]


def test_repeated_lookup_code_multiplies_rows(spark):
    c = _clean(spark, CARRIERS + [("AA", "Alpha Air Shuttle")])
    ids = sorted(r["record_id"] for r in c.collect())
    assert ids == [1, 1, 2, 2, 5, 6, 11]


def test_enrich_keeps_unknown_and_quarantine_finds_them(spark):
    feed = make_feed(spark, EDGE_ROWS + [dict(UniqueCarrier="AA "), dict(UniqueCarrier="aa")])
    carriers = make_carriers(spark, CARRIERS)
    enriched = carrier_enrich(feed, carriers).collect()
    assert len(enriched) == len(EDGE_ROWS) + 2
    unknown = sorted(r["UniqueCarrier"] for r in unknown_carriers(feed, carriers).collect())
    assert unknown == ["AA ", "XX", "aa"]


def test_reject_reason_names_first_failing_field(spark):
    tagged = {r["record_id"]: r["reject_reason"] for r in tag_feed(make_feed(spark, EDGE_ROWS)).collect()}
    assert tagged[1] is None and tagged[3] == "ArrDelay" and tagged[7] == "Month"
    assert tagged[8] == "Distance" and tagged[9] == "Origin" and tagged[10] == "ArrDelay"
    assert tagged[12] == "CRSDepTime" and tagged[4] is None


def test_rounding_half_away_from_zero(spark):
    rows = [dict(ArrDelay="2", DepDelay="0")] + [dict(ArrDelay="1", DepDelay="0")] * 199
    c = clean_flights(make_feed(spark, rows), make_carriers(spark, CARRIERS))
    assert reports.daily_delay_report(c).collect()[0]["AvgArrDelay"] == 1.01


def test_report_counts_reconcile(spark):
    built = reports.delay_reports(_clean(spark))
    row = reports.report_reconciliation(
        built["total"], built["daily"], built["carrier"], built["airport"]).collect()[0]
    assert row["Consistent"] and row["CleanRows"] == 5


def test_one_pass_reports_equal_single_reports(spark, small_dir):
    from tarmac.plans.common import clean

    c = clean(spark, small_dir)
    built = reports.delay_reports(c)
    for name, single in (("daily", reports.daily_delay_report), ("carrier", reports.carrier_delay_report),
                         ("airport", reports.airport_departure_report)):
        assert [tuple(r) for r in built[name].collect()] == [tuple(r) for r in single(c).collect()]
    assert built["total"].collect()[0]["CleanRows"] == c.count()


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_clean_plan_broadcasts_lookup_without_shuffling_flights(spark, small_dir):
    from tarmac.plans.common import clean

    plan = _plan(clean(spark, small_dir))
    assert "BroadcastHashJoin" in plan and "Inner" in plan
    assert "Exchange hashpartitioning" not in plan and "SortMergeJoin" not in plan


def test_no_python_udfs_in_report_plans(spark, small_dir):
    from tarmac.plans import analysis, feed, reporting

    for q in (reporting.daily_delay_report, reporting.carrier_month_rank, feed.column_quality_profile,
              analysis.delay_quantiles_exact, analysis.rolling_7day_airport_delay):
        plan = _plan(q(spark, small_dir))
        assert "Python" not in plan and "ArrowEval" not in plan


def test_edge_cases_hold_with_ansi_off(spark):
    key = "spark.sql.ansi.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        c = _clean(spark)
        assert sorted(r["record_id"] for r in c.collect()) == [1, 2, 5, 6, 11]
        got = [tuple(r) for r in reports.carrier_delay_report(c).collect()]
        assert got == [("Beta Air", 11.67, 3, 33.33), ("Alpha Air", 15.5, 2, 0.0)]
    finally:
        spark.conf.set(key, before)


def test_prepare_stage_plan_has_no_shuffle_and_prunes_columns(spark, small_dir):
    from tarmac.operators.sampling import delay_label, seeded_sample
    from tarmac.sources.feed import read_carriers, read_flights

    df = delay_label(seeded_sample(clean_flights(read_flights(spark, small_dir), read_carriers(spark, small_dir))))
    plan = _plan(df)
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan
    assert "TaxiIn" not in plan and "source_file" not in plan


def test_ingest_with_no_rejects_still_writes_both_tables(spark):
    from tarmac.operators.ingest import ingest_feed
    from tarmac.session import fresh_dir

    feed = make_feed(spark, [dict(ArrDelay="5"), dict(ArrDelay="20")])
    typed, rejected = ingest_feed(feed, fresh_dir(spark, "test_ingest"))
    assert spark.read.parquet(typed).count() == 2
    assert spark.read.parquet(rejected).count() == 0


def test_only_repeated_records_are_moved(spark):
    single = [dict(record_id=i, TailNum=None) for i in range(1, 60)]
    feed = make_feed(spark, single).coalesce(1)
    assert [r.record_id for r in distinct_records(feed).collect()] == list(range(1, 60))
    copies = make_feed(spark, single + single[5:9] * 3 + [dict(record_id=None), dict(record_id=None, Dest="SEA")] * 2)
    got = distinct_records(copies)
    assert got.columns == copies.columns
    assert sorted(map(str, got.collect())) == sorted(set(map(str, copies.collect())))
