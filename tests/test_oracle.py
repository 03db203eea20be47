"""Each query against plain SQL over the same tables, run by DuckDB."""

from __future__ import annotations

import os

import pytest
from flight_helpers import data_dir, duck, same_rows

from tarmac.plans import analysis, feed, modelling, reporting

# (query function, SQL, float tolerance); rounded reports may differ by one
# unit in the last place where a mean lies within 1e-9 of a half.
# Two-decimal figures may differ by one hundredth where a mean lies on a half.
ROUNDED = 0.0101

CASES = {
    "lenient_casts": (feed.lenient_casts, feed.LENIENT_CASTS_SQL, 1e-9),
    "flight_date_build": (feed.flight_date_build, feed.FLIGHT_DATE_BUILD_SQL, 1e-9),
    "carrier_lookup_ingest": (feed.carrier_lookup_ingest, feed.CARRIER_LOOKUP_INGEST_SQL, 1e-9),
    "carrier_enrich": (feed.carrier_enrich, feed.CARRIER_ENRICH_SQL, 1e-9),
    "clean_flights": (feed.clean_flights, feed.CLEAN_FLIGHTS_QUERY_SQL, 1e-9),
    "clean_flights_store": (feed.clean_flights_store, feed.CLEAN_FLIGHTS_QUERY_SQL, 1e-9),
    "unknown_carrier_quarantine": (feed.unknown_carrier_quarantine, feed.UNKNOWN_CARRIER_QUARANTINE_SQL, 1e-9),
    "exact_redelivery_dedup": (feed.exact_redelivery_dedup, feed.EXACT_REDELIVERY_DEDUP_SQL, 1e-9),
    "airport_enrich": (feed.airport_enrich, feed.AIRPORT_ENRICH_SQL, 1e-9),
    "carrier_name_merge": (feed.carrier_name_merge, feed.CARRIER_NAME_MERGE_SQL, 1e-9),
    "distinct_tails_exact": (feed.distinct_tails_exact, feed.DISTINCT_TAILS_EXACT_SQL, 1e-9),
    "delay_cause_breakdown": (feed.delay_cause_breakdown, feed.DELAY_CAUSE_BREAKDOWN_SQL, 1e-9),
    "cancellation_code_breakdown": (feed.cancellation_code_breakdown, feed.CANCELLATION_CODE_BREAKDOWN_SQL, 1e-9),
    "diverted_flights_report": (feed.diverted_flights_report, feed.DIVERTED_FLIGHTS_REPORT_SQL, 1e-9),
    "taxi_time_report": (feed.taxi_time_report, feed.TAXI_TIME_REPORT_SQL, 1e-9),
    "taxi_out_congestion": (feed.taxi_out_congestion, feed.TAXI_OUT_CONGESTION_SQL, 1e-9),
    "diversion_destinations": (feed.diversion_destinations, feed.DIVERSION_DESTINATIONS_SQL, 1e-9),
    "column_quality_profile": (feed.column_quality_profile, feed.COLUMN_QUALITY_PROFILE_SQL, 1e-9),
    "late_delivery_audit": (feed.late_delivery_audit, feed.LATE_DELIVERY_AUDIT_SQL, 1e-9),
    "natural_key_conflicts": (feed.natural_key_conflicts, feed.NATURAL_KEY_CONFLICTS_SQL, 1e-9),
    "daily_delay_report": (reporting.daily_delay_report, reporting.DAILY_DELAY_REPORT_SQL, ROUNDED),
    "carrier_delay_report": (reporting.carrier_delay_report, reporting.CARRIER_DELAY_REPORT_SQL, ROUNDED),
    "airport_departure_report": (reporting.airport_departure_report, reporting.AIRPORT_DEPARTURE_REPORT_SQL, ROUNDED),
    "route_delay_report": (reporting.route_delay_report, reporting.ROUTE_DELAY_REPORT_SQL, 1e-9),
    "top_delayed_routes": (reporting.top_delayed_routes, reporting.TOP_DELAYED_ROUTES_SQL, 1e-9),
    "hourly_delay_profile": (reporting.hourly_delay_profile, reporting.HOURLY_DELAY_PROFILE_SQL, 1e-9),
    "day_of_week_report": (reporting.day_of_week_report, reporting.DAY_OF_WEEK_REPORT_SQL, 1e-9),
    "monthly_ontime_rate": (reporting.monthly_ontime_rate, reporting.MONTHLY_ONTIME_RATE_SQL, 1e-9),
    "delay_histogram": (reporting.delay_histogram, reporting.DELAY_HISTOGRAM_SQL, 1e-9),
    "carrier_market_share": (reporting.carrier_market_share, reporting.CARRIER_MARKET_SHARE_SQL, 1e-9),
    "carrier_origin_rollup": (reporting.carrier_origin_rollup, reporting.CARRIER_ORIGIN_ROLLUP_SQL, 1e-9),
    "monthly_carrier_pivot": (reporting.monthly_carrier_pivot, reporting.MONTHLY_CARRIER_PIVOT_SQL, 1e-9),
    "carrier_month_rank": (reporting.carrier_month_rank, reporting.CARRIER_MONTH_RANK_SQL, 1e-9),
    "true_cancel_rate": (reporting.true_cancel_rate, reporting.TRUE_CANCEL_RATE_SQL, ROUNDED),
    "report_reconciliation": (reporting.report_reconciliation, reporting.REPORT_RECONCILIATION_SQL, 1e-9),
    "aircraft_age_delay": (reporting.aircraft_age_delay, reporting.AIRCRAFT_AGE_DELAY_SQL, 1e-9),
    "report_csv_export": (reporting.report_csv_export, reporting.REPORT_CSV_EXPORT_SQL, 1e-9),
    "carrier_monthly_delay_trend": (reporting.carrier_monthly_delay_trend,
                                    reporting.CARRIER_MONTHLY_DELAY_TREND_SQL, 1e-9),
    "cancellation_rate_by_month": (reporting.cancellation_rate_by_month,
                                   reporting.CANCELLATION_RATE_BY_MONTH_SQL, 1e-9),
    "delay_label": (modelling.labelled_clean_flights, modelling.LABELLED_CLEAN_FLIGHTS_SQL, 1e-9),
    "keyed_sample": (modelling.keyed_sample, modelling.KEYED_SAMPLE_SQL, 1e-9),
    "keyed_split": (modelling.keyed_split, modelling.KEYED_SPLIT_SQL, 1e-9),
    "label_balance_report": (modelling.label_balance_report, modelling.LABEL_BALANCE_REPORT_SQL, 1e-9),
    "split_leakage_check": (modelling.split_leakage_check, modelling.SPLIT_LEAKAGE_CHECK_SQL, 1e-9),
    "category_index": (modelling.category_index, modelling.CATEGORY_INDEX_SQL, 1e-9),
    "one_hot_encode": (modelling.one_hot_encode, modelling.ONE_HOT_ENCODE_SQL, 1e-9),
    "departure_delay_auroc": (modelling.departure_delay_auroc, modelling.DEPARTURE_DELAY_AUROC_SQL, 1e-9),
    "per_carrier_auroc": (modelling.per_carrier_auroc, modelling.PER_CARRIER_AUROC_SQL, 1e-9),
    "precision_recall_summary": (modelling.precision_recall_summary, modelling.PRECISION_RECALL_SUMMARY_SQL, 1e-9),
    "departure_rule_confusion": (modelling.departure_rule_confusion, modelling.DEPARTURE_RULE_CONFUSION_SQL, 1e-9),
    "quality_gate": (modelling.quality_gate, modelling.QUALITY_GATE_SQL, 1e-9),
    "delay_quantiles_exact": (analysis.delay_quantiles_exact, analysis.DELAY_QUANTILES_EXACT_SQL, 1e-9),
    "rolling_7day_airport_delay": (analysis.rolling_7day_airport_delay, analysis.ROLLING_7DAY_AIRPORT_DELAY_SQL, 1e-9),
    "on_time_streaks": (analysis.on_time_streaks, analysis.ON_TIME_STREAKS_SQL, 1e-9),
    "route_delay_outliers": (analysis.route_delay_outliers, analysis.ROUTE_DELAY_OUTLIERS_SQL, 1e-9),
    "feature_drift_monitor": (analysis.feature_drift_monitor, analysis.FEATURE_DRIFT_MONITOR_SQL, 1e-9),
    "tail_delay_propagation": (analysis.tail_delay_propagation, analysis.TAIL_DELAY_PROPAGATION_SQL, 1e-9),
    "tail_daily_rotation": (analysis.tail_daily_rotation, analysis.TAIL_DAILY_ROTATION_SQL, 1e-9),
    "flight_upsert_merge": (analysis.flight_upsert_merge, analysis.FLIGHT_UPSERT_MERGE_SQL, 1e-9),
    "delay_propagation_by_carrier": (analysis.delay_propagation_by_carrier,
                                     analysis.DELAY_PROPAGATION_BY_CARRIER_SQL, 1e-9),
}

FOLDERS = ["sf0.001"] + (["odd"] if os.path.isdir(data_dir("odd")) else [])


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, name, folder):
    query, sql, tol = CASES[name]
    d = data_dir(folder)
    same_rows([tuple(r) for r in query(spark, d).collect()], duck(sql, d), tol=tol, absolute=tol == ROUNDED)
