"""Approximate reports within their stated bounds, and the laws of the models."""

import math
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from flightdeck.plans import jobs, reports
from flightdeck.sources.tables import normalize_flights, read_flights


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


def test_percentiles_are_group_values_within_rank_error(spark, tables):
    typed = normalize_flights(read_flights(spark, tables))
    got = {r["carrier"]: r for r in reports.approx_delay_percentiles_by_carrier(typed).collect()}
    late = typed.where((F.col("status") != "Cancelado") & (F.col("actual_dep") > F.col("scheduled_dep")))
    delays = late.select(
        "carrier", (F.timestamp_diff("MICROSECOND", "scheduled_dep", "actual_dep") / 6e7).alias("d")
    ).toPandas()
    for carrier, grp in delays.groupby("carrier", dropna=False):
        key = None if (isinstance(carrier, float) and math.isnan(carrier)) else carrier
        vals = sorted(grp["d"])
        n = len(vals)
        row = got[key]
        assert row["late_flights"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = row[name]
            assert v in vals
            lo = sum(x < v for x in vals)
            hi = sum(x <= v for x in vals)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_distinct_routes_within_five_percent(spark, tables):
    got = {r["carrier"]: (r["flights"], r["routes"]) for r in jobs.approx_distinct_routes_by_carrier(spark, tables).collect()}
    raw = read_flights(spark, tables).where(F.col("origin_airport").isNotNull() & F.col("dest_airport").isNotNull())
    exact = raw.groupBy("carrier").agg(F.count("*").alias("n"), F.countDistinct("origin_airport", "dest_airport").alias("r"))
    for row in exact.collect():
        flights, routes = got[row["carrier"]]
        assert flights == row["n"]
        assert abs(routes - row["r"]) <= 0.05 * row["r"]


def test_heavy_hitters_bounds(spark, tables):
    typed = normalize_flights(read_flights(spark, tables))
    got = {r["term"]: r["flights"] for r in reports.approx_top_destinations(typed).collect()}
    counts = reports.destination_terms(typed).toPandas()
    n = counts["flights"].sum()
    for _, row in counts.iterrows():
        if row["flights"] >= 0.01 * n:
            assert abs(got[row["term"]] - row["flights"]) <= 0.001 * n
        if row["flights"] < 0.009 * n:
            assert row["term"] not in got


def test_sample_size_and_subset(spark, tables):
    raw = read_flights(spark, tables)
    n = raw.count()
    sample = jobs.sample_flights(spark, tables)
    k = sample.count()
    assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.01 * n)
    assert sample.exceptAll(raw).count() == 0
    assert sorted(map(repr, sample.collect())) == sorted(map(repr, jobs.sample_flights(spark, tables).collect()))


def test_hotspot_laws(spark, tables):
    out = jobs.destination_hotspots(spark, tables).toPandas()
    assert out["cluster"].nunique() <= 8
    centres = out.groupby("cluster").apply(
        lambda g: pd.Series(
            {
                "lat": (g["dest_lat"] * g["flights"]).sum() / g["flights"].sum(),
                "lon": (g["dest_lon"] * g["flights"]).sum() / g["flights"].sum(),
            }
        ),
        include_groups=False,
    )
    for _, row in out.iterrows():
        c = centres.loc[row["cluster"]]
        assert math.isclose(row["center_lat"], c["lat"], abs_tol=1e-9)
        assert math.isclose(row["center_lon"], c["lon"], abs_tol=1e-9)
        own = (row["dest_lat"] - c["lat"]) ** 2 + (row["dest_lon"] - c["lon"]) ** 2
        nearest = ((row["dest_lat"] - centres["lat"]) ** 2 + (row["dest_lon"] - centres["lon"]) ** 2).min()
        assert own <= nearest + 1e-9
    points = reports.valid_points(normalize_flights(read_flights(spark, tables)))
    assert out["flights"].sum() == points.count()


def test_late_model_scores(spark, data_root):
    scored = jobs.late_departure_model(spark, os.path.join(data_root, "sf0.001"))
    stats = scored.agg(F.min("late_probability"), F.max("late_probability"), F.count("*")).first()
    assert 0.0 <= stats[0] <= stats[1] <= 1.0
    typed = normalize_flights(read_flights(spark, os.path.join(data_root, "sf0.001")))
    expected = typed.where(
        (F.col("status") != "Cancelado") & F.col("scheduled_dep").isNotNull() & F.col("actual_dep").isNotNull()
    ).count()
    assert stats[2] == expected


def test_cancellation_forecast(spark, tables):
    fc = jobs.cancellation_forecast(spark, tables)
    assert fc.where(F.col("forecast_cancelled") < 0).count() == 0
    assert fc.groupBy("carrier").count().where("count > 1").count() == 0


def test_late_model_beats_chance_on_held_out_flights(spark, tables):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    from flightdeck.operators.modeling import late_departure_features, late_departure_pipeline

    data = late_departure_features(normalize_flights(read_flights(spark, tables)))
    fold = F.xxhash64("flight_no", "scheduled_dep") % 5
    model = late_departure_pipeline().fit(data.where(fold != 0))
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(data.where(fold == 0)))
    assert auc > 0.55


def test_forecast_matches_least_squares(spark):
    import datetime as dt

    import numpy as np

    from flightdeck.operators.modeling import cancellation_forecast

    # Made-up monthly cancellation counts: a rising airline, a flat one with a
    # gap month, and one with a single month of history.
    rows = [("UP", dt.date(2017, m, 1), 2 * m) for m in range(1, 7)]
    rows += [("FLAT", dt.date(2016, m, 1), 5) for m in (10, 11)] + [("FLAT", dt.date(2017, 1, 1), 5)]  # stops flying early
    rows += [("ONE", dt.date(2017, 3, 1), 4)]
    monthly = spark.createDataFrame(rows, "carrier string, month_start date, cancelled long")
    got = {r["carrier"]: r for r in cancellation_forecast(monthly).collect()}
    assert {r["forecast_month"] for r in got.values()} == {dt.date(2017, 7, 1)}
    slope, intercept = np.polyfit(np.arange(6), [2.0 * m for m in range(1, 7)], 1)
    assert abs(got["UP"]["forecast_cancelled"] - (intercept + slope * 6)) < 1e-9
    flat = np.array([5.0, 5.0, 0.0, 5.0, 0.0, 0.0, 0.0, 0.0, 0.0])  # October to June, no cancellations in December and from February on
    s2, i2 = np.polyfit(np.arange(9), flat, 1)
    assert abs(got["FLAT"]["forecast_cancelled"] - max(0.0, i2 + s2 * 9)) < 1e-9
    in_march = {r["carrier"]: r for r in cancellation_forecast(monthly, as_of=dt.date(2017, 3, 1)).collect()}
    assert in_march["ONE"]["forecast_cancelled"] == 4.0 and in_march["ONE"]["forecast_month"] == dt.date(2017, 4, 1)


def test_watermark_drops_records_older_than_two_days(spark, scratch):
    import datetime as dt

    from flightdeck import schema as S
    from flightdeck.streaming import flights as st

    def record(sched):
        return ("AAA 1", "ALFA", sched, sched, "Realizado", "NA", "SBAA", "Brasil", "SCBB", "Chile", "1", "2",
                dt.datetime(2017, 1, 1))

    # Made-up arrivals: the second delivery moves the watermark to Jan 8; the
    # third brings a record for Jan 9 (within the watermark) and the fourth a
    # stale record for Jan 2, which is dropped.
    landing = os.path.join(scratch, "landing")
    batches = [
        ["2017-01-01T10:00:00Z", "2017-01-02T10:00:00Z"],
        ["2017-01-10T10:00:00Z"],
        ["2017-01-09T10:00:00Z"],
        ["2017-01-02T11:00:00Z"],
    ]
    for i, scheds in enumerate(batches):
        spark.createDataFrame([record(s) for s in scheds], S.RAW_FLIGHT_SCHEMA).coalesce(1).write.parquet(
            os.path.join(landing, f"part{i}")
        )
    out, ckpt = st.stream_locations(scratch, "wm")
    records = spark.readStream.schema(S.RAW_FLIGHT_SCHEMA).option("maxFilesPerTrigger", 1).option(
        "recursiveFileLookup", True
    ).parquet(landing)
    st.stream_watermarked_daily_counts(records, out, ckpt)
    got = {r["day"]: r["flights"] for r in st.watermarked_daily_counts_result(spark, out).collect()}
    assert got == {dt.date(2017, 1, 1): 1, dt.date(2017, 1, 2): 1, dt.date(2017, 1, 9): 1, dt.date(2017, 1, 10): 1}


def test_hotspots_of_no_points_is_empty(spark):
    from flightdeck.operators.clustering import weighted_kmeans

    empty = spark.createDataFrame([], "lat double, lon double, w long")
    out = weighted_kmeans(empty, k=8)
    assert out.count() == 0
    assert out.columns == ["lat", "lon", "w", "cluster", "center_lat", "center_lon"]


def test_publication_lag_percentiles_within_rank_error(spark, tables):
    typed = normalize_flights(read_flights(spark, tables))
    got = {(r["carrier"], r["month"]): r for r in reports.publication_lag_by_carrier(typed).collect()}
    lags = typed.where(F.col("scheduled_dep").isNotNull()).select(
        "carrier",
        F.trunc(F.to_date("scheduled_dep"), "month").alias("month"),
        (F.timestamp_diff("MICROSECOND", "scheduled_dep", "received_at") / 3.6e9).alias("lag"),
    ).toPandas()
    assert sum(r["records"] for r in got.values()) == len(lags)
    for (carrier, month), grp in lags.groupby(["carrier", "month"], dropna=False):
        key = (None if isinstance(carrier, float) else carrier, month)
        row = got[key]
        vals = sorted(grp["lag"])
        n = len(vals)
        assert row["records"] == n
        assert row["late_published"] == sum(v > 168 for v in vals)
        for q, name in ((0.5, "median_lag_hours"), (0.9, "p90_lag_hours")):
            v = row[name]
            lo = sum(x < v - 1e-9 for x in vals)
            hi = sum(x <= v + 1e-9 for x in vals)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1
