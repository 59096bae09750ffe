"""Runnable jobs: each reads the stored tables under ``tables_dir`` and returns a report.

Every job has the signature ``job(spark, tables_dir) -> DataFrame`` and reads
the whole tables, so its work grows with them.  Jobs that write tables put
them under the session's checkpoint folder (see
:func:`flightdeck.workspace.work_dir`).
"""

from __future__ import annotations

import hashlib
import math
import os

from pyspark.sql import DataFrame, SparkSession

from flightdeck.functions.text import is_misdecoded, repair_misdecoded
from flightdeck.operators import approx, versions
from flightdeck.plans import aircraft, clean, filters, journeys, patterns, pipeline, quality, reports
from flightdeck.sources import feeds
from flightdeck.sources import tables as stored
from flightdeck.sources.tables import read_flights, read_table, register_views
from flightdeck.streaming import feeds as sf
from flightdeck.streaming import flights as st
from flightdeck.workspace import work_dir


def _typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored.normalize_flights(read_flights(spark, tables_dir))


# Reports over typed flights ---------------------------------------------------


def service_level_worst(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.service_level(_typed(spark, tables_dir), worst=True)


def service_level_best(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.service_level(_typed(spark, tables_dir), worst=False)


def carrier_punctuality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.carrier_punctuality(_typed(spark, tables_dir))


def route_punctuality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.route_punctuality(_typed(spark, tables_dir))


def carrier_monthly_service_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.carrier_monthly_service_level(_typed(spark, tables_dir))


def carrier_rank_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.carrier_rank_by_month(_typed(spark, tables_dir))


def weekday_service_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.weekday_service_level(_typed(spark, tables_dir))


def delay_minutes_by_carrier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.delay_minutes_by_carrier(_typed(spark, tables_dir))


def hourly_departure_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.hourly_departure_profile(_typed(spark, tables_dir))


def delay_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.delay_reasons(_typed(spark, tables_dir))


def delay_reasons_true_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.delay_reasons(_typed(spark, tables_dir), baseline_year=None)


def reasons_in_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.reasons_in_year(_typed(spark, tables_dir))


def reason_prefix_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.reason_prefix_groups(_typed(spark, tables_dir))


def reason_share_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.reason_share_by_year(_typed(spark, tables_dir))


def late_departures_with_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.late_departures_with_baseline(read_flights(spark, tables_dir))


def cancellation_rate_by_carrier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.cancellation_rate_by_carrier(_typed(spark, tables_dir))


def carrier_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.carrier_status_counts(read_flights(spark, tables_dir))


def departures_by_year_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.departures_by_year_month(_typed(spark, tables_dir))


def outbound_cancellation_share_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.outbound_cancellation_share_by_month(_typed(spark, tables_dir))


def cancellations_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.cancellations_by_month(_typed(spark, tables_dir))


def flights_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.flights_by_month(_typed(spark, tables_dir))


def monthly_flight_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_series(reports.flights_by_month(_typed(spark, tables_dir)))


def monthly_cancellation_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_series(reports.cancellations_by_month(_typed(spark, tables_dir)))


def flight_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.flight_totals(_typed(spark, tables_dir))


def destination_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.destination_points(_typed(spark, tables_dir))


def destination_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.destination_density(_typed(spark, tables_dir))


def destination_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.destination_terms(_typed(spark, tables_dir))


def destination_country_year_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.destination_country_year_counts(_typed(spark, tables_dir))


def top_destinations_per_carrier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_destinations_per_carrier(_typed(spark, tables_dir))


def airport_traffic_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.airport_traffic_by_country(_typed(spark, tables_dir), read_table(spark, tables_dir, "airports"))


def normalize_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the typed flights table (times and coordinates parsed) to a fresh folder and read it back."""
    out_dir = pipeline.new_run_dir(work_dir(spark, "normalize_flights"))
    return stored.write_typed_flights(read_flights(spark, tables_dir), os.path.join(out_dir, "flights"))


# Filters over raw records -----------------------------------------------------


def filter_foreign_dest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filters.filter_foreign_dest(read_flights(spark, tables_dir))


def filter_outbound(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filters.filter_outbound(read_flights(spark, tables_dir))


def filter_known_carrier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filters.filter_known_carrier(read_flights(spark, tables_dir))


def filter_not_cancelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filters.filter_not_cancelled(read_flights(spark, tables_dir))


def filter_cancelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filters.filter_cancelled(read_flights(spark, tables_dir))


def filter_has_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filters.filter_has_reason(read_flights(spark, tables_dir))


def filter_in_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filters.filter_in_year(read_flights(spark, tables_dir))


def filter_not_in_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filters.filter_not_in_year(read_flights(spark, tables_dir))


def filter_late(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filters.filter_late(read_flights(spark, tables_dir))


# Order-dependent and approximate reports --------------------------------------


def rolling_cancellation_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.rolling_cancellation_rate(_typed(spark, tables_dir))


def late_streaks_by_flight(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.late_streaks_by_flight(read_flights(spark, tables_dir))


def approx_delay_percentiles_by_carrier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_delay_percentiles_by_carrier(_typed(spark, tables_dir))


def approx_distinct_routes_by_carrier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_distinct_routes_by_carrier(_typed(spark, tables_dir))


def approx_top_destinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_top_destinations(_typed(spark, tables_dir))


def sample_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.bernoulli_sample(read_flights(spark, tables_dir), fraction=0.01, seed=42)


# Versions and data quality ----------------------------------------------------


def dedup_exact_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return versions.dedup_exact_rows(read_flights(spark, tables_dir))


def latest_flight_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    return versions.latest_version(read_flights(spark, tables_dir))


def late_published_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.late_published_records(read_flights(spark, tables_dir))


def column_quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.column_quality_profile(read_flights(spark, tables_dir))


def unparseable_time_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.unparseable_time_rows(read_flights(spark, tables_dir))


def country_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.country_spelling_variants(read_flights(spark, tables_dir))


def unknown_destination_airports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.unknown_destination_airports(read_flights(spark, tables_dir), read_table(spark, tables_dir, "airports"))


def carrier_name_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.carrier_name_reconciliation(read_flights(spark, tables_dir), read_table(spark, tables_dir, "carriers"))


def coordinate_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.coordinate_mismatch(read_flights(spark, tables_dir), read_table(spark, tables_dir, "airports"))


# Delivered files ----------------------------------------------------------------


def _feeds(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "feed_files"), read_table(spark, tables_dir, "feed_lines")


def ingest_feed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the raw flights table from all delivered files and return it as written."""
    path = os.path.join(pipeline.new_run_dir(work_dir(spark, "ingest_feed_files")), "raw_flights")
    feeds.ingest_feed_files(*_feeds(spark, tables_dir)).write.parquet(path)
    return spark.read.parquet(path)


def quarantine_malformed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feeds.quarantine_malformed_lines(*_feeds(spark, tables_dir))


def ingest_headerless_tsv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feeds.ingest_headerless(*_feeds(spark, tables_dir), delimiter="\t")


def feed_file_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feeds.feed_file_reconciliation(*_feeds(spark, tables_dir))


def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feeds.duplicate_deliveries(*_feeds(spark, tables_dir))


# Pipelines, exports and SQL ---------------------------------------------------


def run_all_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every report of the run, written anew at one location; returns the manifest."""
    return pipeline.run_all(read_flights(spark, tables_dir), work_dir(spark, "run_all_reports"))


def export_service_level_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pipeline.export_service_level_csv(_typed(spark, tables_dir), work_dir(spark, "export_service_level_csv"))


# Examples of user queries over the registered tables.  The first joins flights
# with both reference lists: departures, cancellations and late departures per
# airline country and destination airport's country.  The second joins the
# delivery tables: lines received per delimiter.  Values are bound parameters.
FLIGHTS_BY_COUNTRY_SQL = """
SELECT c.country AS carrier_country,
       a.country AS dest_country,
       count(*) AS flights,
       count_if(f.status = :cancelled) AS cancelled,
       count_if(try_cast(f.actual_dep AS TIMESTAMP_NTZ) > try_cast(f.scheduled_dep AS TIMESTAMP_NTZ)) AS late
FROM flight_legs f
JOIN carriers c ON c.carrier_code = left(f.flight_no, 3)
JOIN airports a ON a.airport_code = f.dest_airport
GROUP BY c.country, a.country
"""
DELIVERED_LINES_SQL = """
SELECT d.delimiter, count(DISTINCT d.file_id) AS files, count(l.line_no) AS lines
FROM feed_files d
LEFT JOIN feed_lines l ON l.file_id = d.file_id
GROUP BY d.delimiter
"""


def ad_hoc_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register the stored tables as views and run both example queries; one result with a row per group."""
    register_views(spark, tables_dir)
    flights = pipeline.ad_hoc_sql(spark, FLIGHTS_BY_COUNTRY_SQL, {"cancelled": "Cancelado"})
    delivered = pipeline.ad_hoc_sql(spark, DELIVERED_LINES_SQL)
    return flights.unionByName(delivered, allowMissingColumns=True)


# Streams ------------------------------------------------------------------------
#
# Each job runs its stream over everything published since its last call, in a
# few batches of stored files, and returns the resulting table.

#: Batches that a whole stored table makes, at most: each costs seconds, however few records it has.
MAX_BATCHES = 8


def _stream_dirs(spark: SparkSession, tables_dir: str, name: str, table: str = "flight_legs") -> tuple[str, str]:
    """Output and checkpoint of a stream over a stored table: the same ones at every call, so that it resumes.

    A stream never reads a file twice, so a table that is one file gets a fresh
    stream whenever the file was written anew.
    """
    part = read_table(spark, tables_dir, table).select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").first()
    version = part[1:] if part and part.file_path.endswith(f"/{table}.parquet") else ()
    source = hashlib.sha256(repr((tables_dir, *version)).encode()).hexdigest()[:16]
    return st.stream_locations(work_dir(spark, "streams", source), name)


def _stream_path(tables_dir: str, name: str) -> str:
    """A stored table as a stream source: a pattern finds a single file and a folder of part files alike."""
    return os.path.join(tables_dir, "{" + name + ".parquet}")


def _files_per_batch(spark: SparkSession, tables_dir: str, name: str) -> int:
    return max(1, math.ceil(len(read_table(spark, tables_dir, name).inputFiles()) / MAX_BATCHES))


def _flight_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    files = _files_per_batch(spark, tables_dir, "flight_legs")
    return st.read_flight_stream(spark, _stream_path(tables_dir, "flight_legs"), max_files_per_trigger=files)


def stream_flights_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ckpt = _stream_dirs(spark, tables_dir, "flights_by_month_by_batch")
    st.stream_flights_by_month(_flight_stream(spark, tables_dir), out, ckpt)
    return st.flights_by_month_result(spark, out)


def stream_carrier_punctuality(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ckpt = _stream_dirs(spark, tables_dir, "carrier_punctuality_by_batch")
    st.stream_carrier_punctuality(_flight_stream(spark, tables_dir), out, ckpt)
    return st.carrier_punctuality_result(spark, out)


def stream_daily_departures(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ckpt = _stream_dirs(spark, tables_dir, "daily_departures_by_batch")
    st.stream_daily_departures(_flight_stream(spark, tables_dir), out, ckpt)
    return st.daily_departures_result(spark, out)


def stream_watermarked_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ckpt = _stream_dirs(spark, tables_dir, "watermarked_daily_counts")
    st.stream_watermarked_daily_counts(_flight_stream(spark, tables_dir), out, ckpt)
    return st.watermarked_daily_counts_result(spark, out)


def stream_dedup_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ckpt = _stream_dirs(spark, tables_dir, "distinct_records")
    st.stream_dedup_records(_flight_stream(spark, tables_dir), out, ckpt)
    return st.dedup_records_result(spark, out)


def upsert_flight_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ckpt = _stream_dirs(spark, tables_dir, "flight_state_table")
    st.stream_upsert_flight_state(_flight_stream(spark, tables_dir), out, ckpt)
    return st.flight_state_result(spark, out)


def incremental_feed_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ckpt = _stream_dirs(spark, tables_dir, "feed_ingest", "feed_files")
    files = _files_per_batch(spark, tables_dir, "feed_files")
    deliveries = sf.read_delivery_stream(spark, _stream_path(tables_dir, "feed_files"), max_files_per_trigger=files)
    sf.incremental_feed_ingest(deliveries, lambda: read_table(spark, tables_dir, "feed_lines"), out, ckpt)
    return sf.ingested_records(spark, out)


# Models -------------------------------------------------------------------------


def destination_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.destination_hotspots(_typed(spark, tables_dir))


def late_departure_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.late_departure_model(_typed(spark, tables_dir))


def cancellation_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.cancellation_forecast(_typed(spark, tables_dir))


# Further analyses ---------------------------------------------------------------


def route_delay_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.route_delay_minutes(_typed(spark, tables_dir))


def carrier_reason_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.carrier_reason_matrix(_typed(spark, tables_dir))


def publication_lag_by_carrier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.publication_lag_by_carrier(_typed(spark, tables_dir))


def airport_departure_punctuality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.airport_departure_punctuality(_typed(spark, tables_dir))


def feed_delivery_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    files, lines = _feeds(spark, tables_dir)
    return reports.feed_delivery_lag(feeds.ingest_feed_files(files, lines), files)


def reason_trend_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.reason_trend_by_month(_typed(spark, tables_dir))


def arrival_punctuality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.arrival_punctuality(read_table(spark, tables_dir, "aircraft_legs"), read_table(spark, tables_dir, "carriers"))


def flight_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return versions.version_history(read_flights(spark, tables_dir))


def monthly_figures_revised(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_figures_revised(read_flights(spark, tables_dir))


def airport_hub_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.airport_hub_rank(read_flights(spark, tables_dir), pipeline.new_run_dir(work_dir(spark, "airport_hub_rank")))


def aircraft_turnarounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aircraft.aircraft_turnarounds(read_table(spark, tables_dir, "aircraft_legs"))


def knock_on_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aircraft.knock_on_delays(read_table(spark, tables_dir, "aircraft_legs"))


def flight_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aircraft.flight_durations(read_table(spark, tables_dir, "aircraft_legs"))


def unreported_legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aircraft.unreported_legs(read_table(spark, tables_dir, "aircraft_legs"))


def clean_flight_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the clean flight table from all records, and those set aside, and return it as written."""
    records = clean.all_records(read_flights(spark, tables_dir), *_feeds(spark, tables_dir))
    lists = (read_table(spark, tables_dir, name) for name in ("airports", "carriers"))
    return clean.write_clean_flights(records, *lists, pipeline.new_run_dir(work_dir(spark, "clean_flight_table")))


def missed_connections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return journeys.missed_connections(read_table(spark, tables_dir, "aircraft_legs"))


def airport_stand_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    return journeys.airport_stand_demand(read_table(spark, tables_dir, "aircraft_legs"))


def earliest_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return journeys.earliest_arrivals(read_table(spark, tables_dir, "aircraft_legs"), pipeline.new_run_dir(work_dir(spark, "earliest_arrivals")))


def rebooking_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    return journeys.rebooking_options(read_flights(spark, tables_dir), read_table(spark, tables_dir, "airports"))


def service_level_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return patterns.service_level_shifts(_typed(spark, tables_dir))


def disruption_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return patterns.disruption_spells(read_flights(spark, tables_dir))


def delay_circumstances(spark: SparkSession, tables_dir: str) -> DataFrame:
    return patterns.delay_circumstances(_typed(spark, tables_dir), pipeline.new_run_dir(work_dir(spark, "delay_circumstances")))


def lateness_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return patterns.lateness_effects(_typed(spark, tables_dir), pipeline.new_run_dir(work_dir(spark, "lateness_effects")))


def repair_misdecoded_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered lines with their accented letters as meant, each with whether it was repaired."""
    lines = read_table(spark, tables_dir, "feed_lines")
    return lines.select("file_id", "line_no", repair_misdecoded("line").alias("line"), is_misdecoded("line").alias("repaired"))
