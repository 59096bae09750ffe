"""Laws the reports obey on the stored tables, and independence from partitioning and time zone."""

import os

import pytest
from pyspark.sql import functions as F

from flightdeck.plans import reports
from flightdeck.sources import feeds
from flightdeck.sources.tables import normalize_flights, read_flights, read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def test_counting_laws(spark, tables):
    raw = read_flights(spark, tables)
    typed = normalize_flights(raw)
    n = raw.count()
    assert reports.carrier_status_counts(raw).agg(F.sum("flights")).first()[0] == n
    terms = {r["term"]: r["flights"] for r in reports.destination_terms(typed).collect()}
    by_year = reports.destination_country_year_counts(typed).groupBy("term").agg(F.sum("flights").alias("f"))
    assert {r["term"]: r["f"] for r in by_year.collect()} == terms
    assert sum(terms.values()) == reports.destination_points(typed).count()
    shares = reports.reason_share_by_year(typed).groupBy("year").agg(F.sum("share").alias("s")).collect()
    assert all(abs(r["s"] - 1.0) < 1e-9 for r in shares)
    true_share = reports.delay_reasons(typed, baseline_year=None, k=10_000)
    assert abs(true_share.agg(F.sum("pct_of_baseline")).first()[0] - 100.0) < 1e-6 or true_share.count() == 0


def test_month_reports_dominate(spark, tables):
    typed = normalize_flights(read_flights(spark, tables))
    flights = {r["month"]: r for r in reports.flights_by_month(typed).collect()}
    for r in reports.cancellations_by_month(typed).collect():
        for y in ("y2015", "y2016", "y2017"):
            assert r[y] <= flights[r["month"]][y]
    wide = reports.flights_by_month(typed)
    series = reports.monthly_series(wide)
    assert series.count() == 3 * wide.count()


def test_punctuality_buckets_within_flights(spark, tables):
    typed = normalize_flights(read_flights(spark, tables))
    bad = reports.carrier_punctuality(typed).where(F.col("on_time") + F.col("early") + F.col("late") > F.col("flights"))
    assert bad.count() == 0


def test_every_delivered_line_accounted_once(spark, tables):
    files, lines = read_table(spark, tables, "feed_files"), read_table(spark, tables, "feed_lines")
    kinds = {r["kind"]: r["count"] for r in feeds.classify_lines(files, lines).groupBy("kind").count().collect()}
    assert kinds.get("data", 0) == feeds.ingest_feed_files(files, lines).count()
    assert kinds.get("malformed", 0) == feeds.quarantine_malformed_lines(files, lines).count()
    assert sum(kinds.values()) == lines.count()


def test_results_do_not_depend_on_partitions_or_time_zone(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")

    def run():
        typed = normalize_flights(read_flights(spark, tables))
        return (
            sorted(map(tuple, reports.carrier_monthly_service_level(typed).collect()), key=repr),
            sorted(map(tuple, reports.rolling_cancellation_rate(typed).collect()), key=repr),
            sorted(map(tuple, reports.late_streaks_by_flight(read_flights(spark, tables)).collect()), key=repr),
        )

    before = (spark.conf.get("spark.sql.shuffle.partitions"), spark.conf.get("spark.sql.session.timeZone"))
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        first = run()
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        second = run()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before[0])
        spark.conf.set("spark.sql.session.timeZone", before[1])
    assert first == second
