"""The run-all pipeline, the CSV export and ad hoc SQL return what the single reports say."""

import os

import pytest

from flightdeck.plans import jobs, pipeline
from flightdeck.sources.delimited import read_locale_csv
from flightdeck.sources.tables import normalize_flights, read_flights
from tests.compare import assert_same_rows, duckdb_rows


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.001")


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_a_later_run_replaces_an_earlier_one(spark, tables, scratch):
    raw = read_flights(spark, tables)
    pipeline.run_all(raw.limit(50), scratch)
    manifest = dict(_rows(pipeline.run_all(raw, scratch)))
    run = pipeline.newest_run(spark, scratch)
    assert set(manifest) == set(pipeline.REPORTS)
    for name in pipeline.REPORTS:
        expected = _rows(getattr(jobs, name)(spark, tables))
        assert_same_rows(_rows(spark.read.parquet(os.path.join(run, "reports", name))), expected)
        assert manifest[name] == len(expected)
    for name in ("service_level_worst", "service_level_best"):
        written = _rows(read_locale_csv(spark, os.path.join(run, "csv", name)))
        expected = _rows(getattr(jobs, name)(spark, tables))
        assert [(r[0], *map(int, r[1:4]), float(r[4].replace(",", ".")), int(r[5])) for r in written] == expected


def test_csv_export_equals_the_report(spark, tables, scratch):
    flights = normalize_flights(read_flights(spark, tables))
    for _ in range(2):
        got = _rows(pipeline.export_service_level_csv(flights, scratch))
    assert [(r[0], float(r[4].replace(",", "."))) for r in got] == [(r[0], r[4]) for r in _rows(jobs.service_level_worst(spark, tables))]


def test_ad_hoc_sql_reads_all_tables(spark, tables):
    got = jobs.ad_hoc_sql(spark, tables)
    times = "try_cast(f.actual_dep AS TIMESTAMP) > try_cast(f.scheduled_dep AS TIMESTAMP)"
    _, flights = duckdb_rows(
        tables,
        f"""SELECT c.country, a.country, count(*), count(*) FILTER (f.status = 'Cancelado'), count(*) FILTER ({times})
        FROM flight_legs f JOIN carriers c ON c.carrier_code = f.flight_no[:3] JOIN airports a ON a.airport_code = f.dest_airport
        GROUP BY ALL""",
    )
    assert_same_rows(_rows(got.where("flights IS NOT NULL").select("carrier_country", "dest_country", "flights", "cancelled", "late")), flights)
    _, delivered = duckdb_rows(
        tables, "SELECT delimiter, count(DISTINCT file_id), count(line_no) FROM feed_files LEFT JOIN feed_lines USING (file_id) GROUP BY 1"
    )
    assert_same_rows(_rows(got.where("delimiter IS NOT NULL").select("delimiter", "files", "lines")), delivered)
