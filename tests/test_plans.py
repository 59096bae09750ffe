"""Plan shape: reports stay in built-in expressions and top-k reports avoid a full sort."""

import os

import pytest

from flightdeck.plans import clean, jobs
from flightdeck.sources.tables import read_flights, read_table

BATCH_JOBS = [
    jobs.service_level_worst, jobs.carrier_punctuality, jobs.route_punctuality, jobs.carrier_rank_by_month,
    jobs.delay_reasons, jobs.reasons_in_year, jobs.reason_share_by_year, jobs.cancellations_by_month,
    jobs.flights_by_month, jobs.destination_density, jobs.destination_terms, jobs.top_destinations_per_carrier,
    jobs.rolling_cancellation_rate, jobs.late_streaks_by_flight, jobs.latest_flight_version, jobs.dedup_exact_rows,
    jobs.column_quality_profile, jobs.coordinate_mismatch, jobs.ingest_feed_files, jobs.feed_file_reconciliation,
    jobs.duplicate_deliveries, jobs.filter_late, jobs.approx_delay_percentiles_by_carrier,
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", BATCH_JOBS, ids=lambda j: j.__name__)
def test_no_python_in_plan(spark, data_root, job):
    plan = _plan(job(spark, os.path.join(data_root, "sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


@pytest.mark.parametrize("job", [jobs.service_level_worst, jobs.service_level_best, jobs.delay_reasons, jobs.reasons_in_year])
def test_top_k_is_take_ordered(spark, data_root, job):
    plan = job(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution().sparkPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_scan_reads_only_needed_columns(spark, data_root):
    plan = _plan(jobs.cancellation_rate_by_carrier(spark, os.path.join(data_root, "sf0.001")))
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "carrier" in read_schema and "status" in read_schema
    assert "reason" not in read_schema and "dest_lat" not in read_schema


def test_current_versions_are_limited_before_the_shuffle(spark, data_root):
    plan = _plan(jobs.latest_flight_version(spark, os.path.join(data_root, "sf0.001")))
    assert plan.rindex("WindowGroupLimit") > plan.index("Exchange hashpartitioning")


def test_version_history_shuffles_and_sorts_records_once(spark, data_root):
    plan = _plan(jobs.flight_version_history(spark, os.path.join(data_root, "sf0.001")))
    assert plan.count("Exchange ") == 1 and plan.count("Sort [") == 1 and "Join" not in plan


def test_clean_flights_compare_only_needed_columns(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    lists = (read_table(spark, tables, name) for name in ("airports", "carriers"))
    plan = _plan(clean.clean_flights(read_flights(spark, tables), *lists))
    columns = next(line for line in plan.split("\n") if "FileScan" in line and "received_at" in line).split("]")[0]
    assert "dest_airport#" in columns
    assert not any(f"{name}#" in columns for name in ("carrier", "origin_country", "dest_country", "dest_lat", "dest_lon"))
