"""Order-dependent reports against plain-Python statements of them."""

import datetime as dt
import os

from flightdeck import schema as S
from flightdeck.plans import reports
from flightdeck.operators.versions import latest_version
from tests import brute


def _made_up_rows(spark):
    # Made-up records of two flight numbers: runs across days, a skipped
    # cancellation, an unreadable actual time, a correction and a stale resend.
    t = dt.datetime
    recs = [
        ("AAA 1", "2017-01-01T10:00:00Z", "2017-01-01T10:30:00Z", "Realizado", t(2017, 1, 1, 12)),
        ("AAA 1", "2017-01-02T10:00:00Z", "2017-01-02T10:05:00Z", "Realizado", t(2017, 1, 2, 12)),
        ("AAA 1", "2017-01-03T10:00:00Z", "NA", "Cancelado", t(2017, 1, 3, 12)),
        ("AAA 1", "2017-01-04T10:00:00Z", "2017-01-04T11:00:00Z", "Realizado", t(2017, 1, 4, 12)),
        ("AAA 1", "2017-01-05T10:00:00Z", "2017-01-05T10:00:00Z", "Realizado", t(2017, 1, 5, 12)),
        ("AAA 1", "2017-01-05T10:00:00Z", "2017-01-05T10:20:00Z", "Realizado", t(2017, 1, 6, 12)),  # correction
        ("AAA 1", "2017-01-05T10:00:00Z", "2017-01-05T10:00:00Z", "Realizado", t(2017, 1, 5, 11)),  # stale
        ("AAA 1", "2017-01-06T10:00:00Z", "NA", "Realizado", t(2017, 1, 6, 12)),
        ("AAA 1", "2017-01-07T09:00:00Z", "2017-01-07T09:10:00Z", "Realizado", t(2017, 1, 7, 12)),
        ("AAA 1", "2017-01-07T18:00:00Z", "2017-01-07T18:10:00Z", "Realizado", t(2017, 1, 7, 20)),
        ("BBB 2", "2017-01-01T08:00:00Z", "2017-01-01T07:55:00Z", "Realizado", t(2017, 1, 1, 9)),
        ("BBB 2", "01/02/2017 08:00", "2017-01-02T09:00:00Z", "Realizado", t(2017, 1, 2, 9)),
        ("BBB 2", "2017-01-03T08:00:00Z", "2017-01-03T09:00:00Z", None, t(2017, 1, 3, 9)),
        ("CCC 3", "2017-01-01T08:00:00Z", "NA", "Cancelado", t(2017, 1, 1, 9)),
        (None, "2017-01-01T08:00:00Z", "2017-01-01T09:00:00Z", "Realizado", t(2017, 1, 1, 9)),
    ]
    full = [(f, "ALFA", s, a, st, "NA", "SBAA", "Brasil", "SCBB", "Chile", "1.0", "2.0", r) for f, s, a, st, r in recs]
    return spark.createDataFrame(full, S.RAW_FLIGHT_SCHEMA)


def _as_dicts(df):
    return [r.asDict() for r in df.collect()]


def test_late_streaks_made_up(spark):
    raw = _made_up_rows(spark)
    got = {r["flight_no"]: (r["departures"], r["late"], r["longest_late_streak"]) for r in reports.late_streaks_by_flight(raw).collect()}
    assert got == brute.late_streaks(_as_dicts(raw))
    assert got["AAA 1"] == (7, 6, 4)


def test_late_streaks_on_tables(spark, data_root):
    raw = spark.read.parquet(os.path.join(data_root, "sf0.01", "flight_legs.parquet"))
    got = {r["flight_no"]: (r["departures"], r["late"], r["longest_late_streak"]) for r in reports.late_streaks_by_flight(raw).collect()}
    assert got == brute.late_streaks(_as_dicts(raw))


def test_latest_version_against_plain_python(spark, data_root):
    for folder in ("sf0.01", "odd"):
        raw = spark.read.parquet(os.path.join(data_root, folder, "flight_legs.parquet"))
        got = sorted((tuple(r) for r in latest_version(raw).collect()), key=repr)
        exp = sorted((tuple(r.values()) for r in brute.latest_versions(_as_dicts(raw))), key=repr)
        assert got == exp


def test_stale_record_never_replaces_newer(spark):
    raw = _made_up_rows(spark)
    current = {(r["flight_no"], r["scheduled_dep"]): r for r in latest_version(raw).collect()}
    assert current[("AAA 1", "2017-01-05T10:00:00Z")]["actual_dep"] == "2017-01-05T10:20:00Z"


def test_late_streaks_spread_over_all_shuffle_partitions(spark):
    plan = reports.late_streaks_by_flight(_made_up_rows(spark))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("REPARTITION_BY_NUM") == 2
    assert plan.count("Exchange ") == 3  # none besides these and the one that finds current records
