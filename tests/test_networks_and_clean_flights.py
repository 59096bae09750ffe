"""Looking back across months, network scores and the clean flight table."""

import datetime as dt
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from flightdeck import schema as S
from flightdeck.operators.network import hub_scores
from flightdeck.operators.sequences import last_before
from flightdeck.plans import clean, jobs
from flightdeck.sources.tables import read_table
from tests.brute import parse_time


def test_last_before_equals_a_plain_scan(spark):
    rng = random.Random(3)
    rows = [("hot" if rng.random() < 0.6 else rng.choice("abc"), n, rng.randrange(9) if rng.random() < 0.2 else None) for n in range(600)]
    df = spark.createDataFrame(rows, "k string, n int, v int").repartition(5)
    got = {(r.k, r.n): (r.seen, r.back) for r in last_before(df, "k", F.floor(F.col("n") / 40), ["n"], F.col("v"), "seen", "back").collect()}
    expected, seen = {}, {}
    for k, n, v in rows:
        value, back = seen.get(k, (None, None))
        expected[k, n] = (value, back)
        seen[k] = (v, 1) if v is not None else (value, back + 1 if back else None)
    assert got == expected


def exact_scores(routes, damping):
    places = sorted({p for o, d, _ in routes for p in (o, d)})
    at = {p: i for i, p in enumerate(places)}
    flights = np.zeros((len(places), len(places)))
    for o, d, n in routes:
        flights[at[d], at[o]] += n
    departures = flights.sum(axis=0)
    moves = np.where(departures > 0, flights / np.maximum(departures, 1), 1 / len(places))
    scores = np.linalg.solve(np.eye(len(places)) - damping * moves, np.full(len(places), (1 - damping) / len(places)))
    return dict(zip(places, scores))


@pytest.mark.parametrize("routes", [
    [("A", "B", 1)],
    [("A", "A", 2)],
    [("A", "B", 3), ("B", "A", 1)],
    [("A", "B", 3), ("B", "C", 1), ("C", "D", 5), ("E", "B", 2)],
])
def test_hub_scores_solve_the_equations(spark, scratch, routes):
    got = {r.place: r.score for r in hub_scores(spark.createDataFrame(routes, "origin string, dest string, flights bigint"), scratch).collect()}
    expected = exact_scores(routes, 0.85)
    assert got.keys() == expected.keys() and abs(sum(got.values()) - 1) < 1e-9
    assert all(abs(got[p] / expected[p] - 1) < 0.001 for p in got)


def test_hub_scores_of_no_routes(spark, scratch):
    assert hub_scores(spark.createDataFrame([], "origin string, dest string, flights bigint"), scratch).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_airport_hub_rank(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    flown = read_table(spark, tables, "flight_legs").where("status <> 'Cancelado' AND origin_airport IS NOT NULL AND dest_airport IS NOT NULL")
    routes = [tuple(r) for r in flown.groupBy("origin_airport", "dest_airport").count().collect()]
    expected = exact_scores(routes, 0.85)
    got = {r.airport_code: r for r in jobs.airport_hub_rank(spark, tables).collect()}
    assert got.keys() == expected.keys()
    for code, row in got.items():
        assert abs(row.score / expected[code] - 1) < 0.001
        assert row.departures == sum(n for o, _, n in routes if o == code) and row.arrivals == sum(n for _, d, n in routes if d == code)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_clean_flight_table(spark, data_root, folder):
    """One row per flight, from a newest record, with names from the lists; everything else is set aside."""
    tables = os.path.join(data_root, folder)
    flights, files, lines, airports, carriers = (read_table(spark, tables, n) for n in ("flight_legs", "feed_files", "feed_lines", "airports", "carriers"))
    delivered_at = {r.file_id: r.delivered_at for r in files.collect()}
    records = [r.asDict() for r in flights.collect()]
    records += [{c: r[c] for c in S.FLIGHT_COLUMNS} | {"received_at": delivered_at[r.file_id]} for r in jobs.ingest_feed_files(spark, tables).collect()]
    newest = {}
    for r in records:
        key = r["flight_no"], parse_time(r["scheduled_dep"])
        if None not in key:
            rows = newest.setdefault(key, [r])
            if r["received_at"] > rows[0]["received_at"]:
                newest[key] = [r]
            elif r["received_at"] == rows[0]["received_at"]:
                rows.append(r)
    airport = {r.airport_code: r for r in airports.collect()}
    carrier = {r.carrier_code: r.carrier_name for r in carriers.collect()}

    def cleaned(r):
        scheduled, actual = parse_time(r["scheduled_dep"]), parse_time(r["actual_dep"])
        origin, dest = airport.get(r["origin_airport"]), airport.get(r["dest_airport"])
        return (
            r["flight_no"], scheduled, actual, r["status"], None if r["reason"] == "NA" else r["reason"], carrier.get(r["flight_no"].split(" ")[0]),
            r["origin_airport"], origin and origin.country, r["dest_airport"], dest and dest.country, dest and dest.lat, dest and dest.lon,
            actual and (actual - scheduled) / dt.timedelta(minutes=1), r["received_at"],
        )

    got = [tuple(r) for r in jobs.clean_flight_table(spark, tables).collect()]
    assert len(got) == len(newest)
    for row in got:
        assert row in [cleaned(r) for r in newest[row[:2]]]
    kept = spark.createDataFrame([(None, "2016-01-01T10:00:00Z"), ("AAA 1", "NA"), ("AAA 1", "2016-01-01T10:00:00Z")], "flight_no string, scheduled_dep string")
    assert kept.where(clean.identified()).count() == 1
