"""Every exact report, computed by Spark, equals its reference SQL run in DuckDB."""

import os

import pytest

from flightdeck.plans import jobs
from flightdeck.plans import reports_sql as Q
from flightdeck.sources import feeds_sql as FQ
from tests.compare import assert_same_rows, duckdb_rows

CASES = {
    "service_level_worst": (jobs.service_level_worst, Q.SERVICE_LEVEL_WORST_SQL),
    "service_level_best": (jobs.service_level_best, Q.SERVICE_LEVEL_BEST_SQL),
    "carrier_punctuality": (jobs.carrier_punctuality, Q.CARRIER_PUNCTUALITY_SQL),
    "route_punctuality": (jobs.route_punctuality, Q.ROUTE_PUNCTUALITY_SQL),
    "carrier_monthly_service_level": (jobs.carrier_monthly_service_level, Q.CARRIER_MONTHLY_SERVICE_LEVEL_SQL),
    "carrier_rank_by_month": (jobs.carrier_rank_by_month, Q.CARRIER_RANK_BY_MONTH_SQL),
    "weekday_service_level": (jobs.weekday_service_level, Q.WEEKDAY_SERVICE_LEVEL_SQL),
    "delay_minutes_by_carrier": (jobs.delay_minutes_by_carrier, Q.DELAY_MINUTES_BY_CARRIER_SQL),
    "hourly_departure_profile": (jobs.hourly_departure_profile, Q.HOURLY_DEPARTURE_PROFILE_SQL),
    "delay_reasons": (jobs.delay_reasons, Q.DELAY_REASONS_SQL),
    "delay_reasons_true_share": (jobs.delay_reasons_true_share, Q.DELAY_REASONS_TRUE_SHARE_SQL),
    "reasons_in_year": (jobs.reasons_in_year, Q.REASONS_IN_YEAR_SQL),
    "reason_prefix_groups": (jobs.reason_prefix_groups, Q.REASON_PREFIX_GROUPS_SQL),
    "reason_share_by_year": (jobs.reason_share_by_year, Q.REASON_SHARE_BY_YEAR_SQL),
    "late_departures_with_baseline": (jobs.late_departures_with_baseline, Q.LATE_DEPARTURES_WITH_BASELINE_SQL),
    "reason_trend_by_month": (jobs.reason_trend_by_month, Q.REASON_TREND_BY_MONTH_SQL),
    "arrival_punctuality": (jobs.arrival_punctuality, Q.ARRIVAL_PUNCTUALITY_SQL),
    "flight_version_history": (jobs.flight_version_history, Q.FLIGHT_VERSION_HISTORY_SQL),
    "cancellation_rate_by_carrier": (jobs.cancellation_rate_by_carrier, Q.CANCELLATION_RATE_BY_CARRIER_SQL),
    "carrier_status_counts": (jobs.carrier_status_counts, Q.CARRIER_STATUS_COUNTS_SQL),
    "departures_by_year_month": (jobs.departures_by_year_month, Q.DEPARTURES_BY_YEAR_MONTH_SQL),
    "outbound_cancellation_share_by_month": (
        jobs.outbound_cancellation_share_by_month,
        Q.OUTBOUND_CANCELLATION_SHARE_BY_MONTH_SQL,
    ),
    "cancellations_by_month": (jobs.cancellations_by_month, Q.CANCELLATIONS_BY_MONTH_SQL),
    "flights_by_month": (jobs.flights_by_month, Q.FLIGHTS_BY_MONTH_SQL),
    "monthly_flight_series": (jobs.monthly_flight_series, Q.MONTHLY_FLIGHT_SERIES_SQL),
    "monthly_cancellation_series": (jobs.monthly_cancellation_series, Q.MONTHLY_CANCELLATION_SERIES_SQL),
    "flight_totals": (jobs.flight_totals, Q.FLIGHT_TOTALS_SQL),
    "destination_points": (jobs.destination_points, Q.DESTINATION_POINTS_SQL),
    "destination_density": (jobs.destination_density, Q.DESTINATION_DENSITY_SQL),
    "destination_terms": (jobs.destination_terms, Q.DESTINATION_TERMS_SQL),
    "destination_country_year_counts": (jobs.destination_country_year_counts, Q.DESTINATION_COUNTRY_YEAR_COUNTS_SQL),
    "top_destinations_per_carrier": (jobs.top_destinations_per_carrier, Q.TOP_DESTINATIONS_PER_CARRIER_SQL),
    "airport_traffic_by_country": (jobs.airport_traffic_by_country, Q.AIRPORT_TRAFFIC_BY_COUNTRY_SQL),
    "rolling_cancellation_rate": (jobs.rolling_cancellation_rate, Q.ROLLING_CANCELLATION_RATE_SQL),
    "filter_foreign_dest": (jobs.filter_foreign_dest, Q.FILTER_FOREIGN_DEST_SQL),
    "filter_outbound": (jobs.filter_outbound, Q.FILTER_OUTBOUND_SQL),
    "filter_known_carrier": (jobs.filter_known_carrier, Q.FILTER_KNOWN_CARRIER_SQL),
    "filter_not_cancelled": (jobs.filter_not_cancelled, Q.FILTER_NOT_CANCELLED_SQL),
    "filter_cancelled": (jobs.filter_cancelled, Q.FILTER_CANCELLED_SQL),
    "filter_has_reason": (jobs.filter_has_reason, Q.FILTER_HAS_REASON_SQL),
    "filter_in_year": (jobs.filter_in_year, Q.FILTER_IN_YEAR_SQL),
    "filter_not_in_year": (jobs.filter_not_in_year, Q.FILTER_NOT_IN_YEAR_SQL),
    "filter_late": (jobs.filter_late, Q.FILTER_LATE_SQL),
    "dedup_exact_rows": (jobs.dedup_exact_rows, Q.DEDUP_EXACT_ROWS_SQL),
    "late_published_records": (jobs.late_published_records, Q.LATE_PUBLISHED_RECORDS_SQL),
    "unparseable_time_rows": (jobs.unparseable_time_rows, Q.UNPARSEABLE_TIME_ROWS_SQL),
    "column_quality_profile": (jobs.column_quality_profile, Q.COLUMN_QUALITY_PROFILE_SQL),
    "country_spelling_variants": (jobs.country_spelling_variants, Q.COUNTRY_SPELLING_VARIANTS_SQL),
    "unknown_destination_airports": (jobs.unknown_destination_airports, Q.UNKNOWN_DESTINATION_AIRPORTS_SQL),
    "carrier_name_reconciliation": (jobs.carrier_name_reconciliation, Q.CARRIER_NAME_RECONCILIATION_SQL),
    "coordinate_mismatch": (jobs.coordinate_mismatch, Q.COORDINATE_MISMATCH_SQL),
    "approx_top_destinations": (jobs.approx_top_destinations, Q.APPROX_TOP_DESTINATIONS_SQL),
    "approx_distinct_routes_by_carrier": (jobs.approx_distinct_routes_by_carrier, Q.APPROX_DISTINCT_ROUTES_BY_CARRIER_SQL),
    "normalize_flights": (jobs.normalize_flights, Q.NORMALIZE_FLIGHTS_SQL),
    "route_delay_minutes": (jobs.route_delay_minutes, Q.ROUTE_DELAY_MINUTES_SQL),
    "carrier_reason_matrix": (jobs.carrier_reason_matrix, Q.CARRIER_REASON_MATRIX_SQL),
    "airport_departure_punctuality": (jobs.airport_departure_punctuality, Q.AIRPORT_DEPARTURE_PUNCTUALITY_SQL),
    "aircraft_turnarounds": (jobs.aircraft_turnarounds, Q.AIRCRAFT_TURNAROUNDS_SQL),
    "knock_on_delays": (jobs.knock_on_delays, Q.KNOCK_ON_DELAYS_SQL),
    "flight_durations": (jobs.flight_durations, Q.FLIGHT_DURATIONS_SQL),
    "unreported_legs": (jobs.unreported_legs, Q.UNREPORTED_LEGS_SQL),
    "missed_connections": (jobs.missed_connections, Q.MISSED_CONNECTIONS_SQL),
    "airport_stand_demand": (jobs.airport_stand_demand, Q.AIRPORT_STAND_DEMAND_SQL),
    "rebooking_options": (jobs.rebooking_options, Q.REBOOKING_OPTIONS_SQL),
    "delay_circumstances": (jobs.delay_circumstances, Q.DELAY_CIRCUMSTANCES_SQL),
}

FEED_CASES = {
    "ingest_feed_files": (jobs.ingest_feed_files, FQ.INGEST_FEED_FILES_SQL),
    "quarantine_malformed_lines": (jobs.quarantine_malformed_lines, FQ.QUARANTINE_MALFORMED_LINES_SQL),
    "ingest_headerless_tsv": (jobs.ingest_headerless_tsv, FQ.INGEST_HEADERLESS_TSV_SQL),
    "feed_file_reconciliation": (jobs.feed_file_reconciliation, FQ.FEED_FILE_RECONCILIATION_SQL),
    "duplicate_deliveries": (jobs.duplicate_deliveries, FQ.DUPLICATE_DELIVERIES_SQL),
    "feed_delivery_lag": (jobs.feed_delivery_lag, FQ.FEED_DELIVERY_LAG_SQL),
}

# Any of several records tied on received_at may be a flight's current one;
# only the small odd-rows table has such ties, so these are compared on sf0.01.
SF_ONLY = {
    "latest_flight_version": (jobs.latest_flight_version, Q.LATEST_FLIGHT_VERSION_SQL),
    "disruption_spells": (jobs.disruption_spells, Q.DISRUPTION_SPELLS_SQL),
    "monthly_figures_revised": (jobs.monthly_figures_revised, Q.MONTHLY_FIGURES_REVISED_SQL),
}


def _check(spark, tables_dir, job, sql):
    got = job(spark, tables_dir)
    cols, rows = duckdb_rows(tables_dir, sql)
    assert got.columns == cols, (got.columns, cols)
    assert_same_rows([tuple(r) for r in got.collect()], rows)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_sf001(spark, data_root, name):
    job, sql = CASES[name]
    _check(spark, os.path.join(data_root, "sf0.01"), job, sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_odd_rows(spark, data_root, name):
    job, sql = CASES[name]
    _check(spark, os.path.join(data_root, "odd"), job, sql)


@pytest.mark.parametrize("name", sorted(SF_ONLY))
def test_matches_sql_without_ties(spark, data_root, name):
    job, sql = SF_ONLY[name]
    _check(spark, os.path.join(data_root, "sf0.01"), job, sql)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
@pytest.mark.parametrize("name", sorted(FEED_CASES))
def test_feeds_match_sql(spark, data_root, name, folder):
    job, sql = FEED_CASES[name]
    _check(spark, os.path.join(data_root, folder), job, sql)
