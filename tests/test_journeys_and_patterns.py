"""Journeys, lasting shifts and repaired text against plain Python."""

import datetime as dt
import os
import random
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from flightdeck import schema as S
from flightdeck.functions.text import is_misdecoded, repair_misdecoded
from flightdeck.operators.effects import additive_effects
from flightdeck.plans import jobs, journeys, patterns
from flightdeck.sources.tables import normalize_flights, read_table


def _journeys(legs, start):
    """Earliest landing at each airport for each day, by going through the flights in order of departure."""
    flights = sorted((l for l in legs if l.origin_airport and l.dest_airport and l.scheduled_dep and l.scheduled_arr and l.scheduled_arr > l.scheduled_dep), key=lambda l: l.scheduled_dep)
    best = {}
    for day in {l.scheduled_dep.date() for l in flights if l.origin_airport == start}:
        midnight = dt.datetime.combine(day, dt.time())
        ready, landed = {start: midnight}, {}
        for l in flights:
            if midnight <= l.scheduled_dep and l.scheduled_arr <= midnight + dt.timedelta(hours=48) and ready.get(l.origin_airport, dt.datetime.max) <= l.scheduled_dep:
                if l.dest_airport != start and l.scheduled_arr < landed.get(l.dest_airport, dt.datetime.max):
                    landed[l.dest_airport] = l.scheduled_arr
                    ready[l.dest_airport] = l.scheduled_arr + dt.timedelta(minutes=45)
        best |= {(day, airport): time for airport, time in landed.items()}
    return best


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_earliest_arrivals(spark, data_root, scratch, folder):
    legs = read_table(spark, os.path.join(data_root, folder), "aircraft_legs")
    rows = legs.collect()
    arrivals = {l.leg_id: l.scheduled_arr for l in rows}
    valid = legs.where("dest_airport IS NOT NULL AND scheduled_arr > scheduled_dep AND origin_airport IS NOT NULL")
    busiest = valid.groupBy("origin_airport").count().orderBy(F.desc("count"), "origin_airport").first().origin_airport
    got = jobs.earliest_arrivals(spark, os.path.join(data_root, folder)).collect()
    assert {(r.day, r.airport_code): r.arrival for r in got} == _journeys(rows, busiest) and len(got) > 100
    assert all(arrivals[r.last_leg_id] == r.arrival for r in got)
    assert journeys.earliest_arrivals(legs.limit(0), scratch).count() == 0


def test_airports_near_the_date_line(spark):
    airports = spark.createDataFrame([("A", 0.0, 179.5), ("B", 0.0, -179.5), ("C", 0.0, 170.0), ("D", 89.5, 0.0), ("E", 89.5, 180.0)], "airport_code string, lat double, lon double")
    got = {(r.airport_code, r.near) for r in journeys.nearby_airports(airports, 200.0).collect() if r.airport_code < r.near}
    assert got == {("A", "B"), ("D", "E")}


def test_cheapest_periods():
    rng = np.random.default_rng(4)
    for n in (1, 2, 7, 12):
        x = rng.random(n) + np.where(np.arange(n) > n // 2, 1.5, 0)

        def cost(starts):
            return sum(((x[a:b] - x[a:b].mean()) ** 2).sum() for a, b in pairwise([*starts, n])) + 0.3 * (len(starts) - 1)

        every = [[0, *[k for k in range(1, n) if bits >> k & 1]] for bits in range(0, 1 << n, 2)]
        assert cost(patterns.cheapest_periods(x, 0.3)) == pytest.approx(min(map(cost, every)))
    assert patterns.cheapest_periods(np.full(50, 0.1), 0.0) == [0]


def test_planted_shift_is_found(spark, data_root):
    # Made-up flights: a level of nine in ten punctual flights falls to five in ten on day 60.
    rng, start = random.Random(5), dt.datetime(2016, 1, 1, 12)
    rows = [("X", start + dt.timedelta(days=day), start + dt.timedelta(days=day, minutes=30 * (rng.random() > (0.9 if day < 60 else 0.5)))) for day in range(100) for _ in range(40)]
    flights = spark.createDataFrame(rows, "carrier string, scheduled_dep timestamp_ntz, actual_dep timestamp_ntz").withColumns({"dest_country": F.lit("Chile"), "status": F.lit("Realizado")})
    got = patterns.service_level_shifts(flights).orderBy("first_day").collect()
    assert [r.first_day for r in got] == [dt.date(2016, 1, 1), dt.date(2016, 3, 1)] and [r.days for r in got] == [60, 40]
    tables = os.path.join(data_root, "odd")
    days = {r.carrier: r.days for r in jobs.service_level_shifts(spark, tables).groupBy("carrier").agg(F.sum("days").alias("days")).collect()}
    monthly = jobs.carrier_monthly_service_level(spark, tables).where("year IS NOT NULL").select("carrier").distinct().count()
    assert len(days) == monthly


def test_disruption_spells(spark):
    # Made-up flights from one airport: days 3, 4 and 6 are bad ones, day 8 has too few flights.
    rows = []
    for day, flights, delay in [(1, 6, 10), (2, 6, 59), (3, 6, 60), (4, 6, None), (5, 6, 0), (6, 5, 90), (8, 4, 90)]:
        for k in range(flights):
            planned = dt.datetime(2016, 2, day, 23, k)
            actual = f"{planned + dt.timedelta(minutes=delay):%Y-%m-%dT%H:%M:%SZ}" if delay is not None else "NA"
            rows += [(f"X {k}", f"{planned:%Y-%m-%dT%H:%M:%SZ}", actual, "Realizado" if delay is not None else "Cancelado", "A", planned)] * 2
    records = spark.createDataFrame(rows, "flight_no string, scheduled_dep string, actual_dep string, status string, origin_airport string, received_at timestamp_ntz")
    got = patterns.disruption_spells(records).orderBy("first_day").collect()
    assert [tuple(r) for r in got] == [("A", dt.date(2016, 2, 3), dt.date(2016, 2, 4), 2, 12, 6, 6), ("A", dt.date(2016, 2, 6), dt.date(2016, 2, 6), 1, 5, 0, 5)]
    assert patterns.disruption_spells(records.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_lateness_effects(spark, data_root, scratch, folder):
    tables = os.path.join(data_root, folder)
    factors = ["carrier", "origin_airport", "dest_airport", "month", "hour"]
    flights = jobs._typed(spark, tables).where("actual_dep IS NOT NULL AND scheduled_dep IS NOT NULL")
    counted = flights.where("carrier <> 'NAO INFORMADO' AND status <> 'Cancelado' AND lower(dest_country) NOT LIKE 'brasil%'").collect()
    values = [(r.carrier, r.origin_airport, r.dest_airport, f"{r.scheduled_dep:%m}", f"{r.scheduled_dep:%H}") for r in counted]
    late = np.array([r.actual_dep > r.scheduled_dep for r in counted], float)
    columns = {key: k for k, key in enumerate({(factor, value) for row in values for factor, value in zip(factors, row)})}
    held = np.zeros((len(values), len(columns)))
    for k, row in enumerate(values):
        held[k, [columns[key] for key in zip(factors, row)]] = 1
    exact = np.linalg.solve(held.T @ held + 10 * np.eye(len(columns)), held.T @ (late - late.mean()))
    got = {(r.factor, r.value): r for r in jobs.lateness_effects(spark, tables).collect()}
    assert got.keys() == columns.keys()
    for key, k in columns.items():
        assert got[key].effect == pytest.approx(exact[k], abs=1e-4)
        assert (got[key].flights, got[key].late) == (held[:, k].sum(), late @ held[:, k])


def test_effects_of_few_rows(spark, scratch):
    # Made-up counts: no rows at all, rows that are all alike, and a null beside an empty value.
    schema = "a string, b string, rows bigint, hits bigint"
    assert additive_effects(spark.createDataFrame([], schema), ["a", "b"], f"{scratch}/none").collect() == []
    alike = additive_effects(spark.createDataFrame([("x", "y", 5, 5)], schema), ["a", "b"], f"{scratch}/alike").collect()
    assert sorted((r.factor, r.value, r.rows, r.hits, r.effect) for r in alike) == [("a", "x", 5, 5, 0.0), ("b", "y", 5, 5, 0.0)]
    rows = [(None, "y", 10, 10), ("", "y", 10, 0)]
    apart = {(r.factor, r.value): r.effect for r in additive_effects(spark.createDataFrame(rows, schema), ["a", "b"], f"{scratch}/apart").collect()}
    assert apart == {("a", None): pytest.approx(0.25, abs=1e-4), ("a", ""): pytest.approx(-0.25, abs=1e-4), ("b", "y"): pytest.approx(0, abs=1e-4)}


def _repaired(line):
    try:
        return line.encode("latin-1").decode("utf-8") if not line.isascii() else line
    except UnicodeError:
        return line


def test_misdecoded_text(spark, data_root):
    meant = ["São Paulo ç", "naïve €", "plain", "", "ã", "日本", "\x80", "é"]
    lines = [*meant, *[m.encode().decode("latin-1") for m in meant], "Ã", "À\x80", "í\xa0\x80", "õ\x80\x80\x80", "Ã§ and €"]
    table = spark.createDataFrame([(line,) for line in [*lines, None]], "line string")
    stored = read_table(spark, os.path.join(data_root, "sf0.01"), "feed_lines").select("line")
    for rows in (table, stored):
        for r in rows.select("line", repair_misdecoded("line").alias("repaired"), is_misdecoded("line").alias("was")).collect():
            expected = None if r.line is None else _repaired(r.line)
            assert (r.repaired, r.was) == (expected, r.line is not None and expected != r.line), r


def test_rebooking_takes_the_newest_record_and_shuffles_flights_once(spark, scratch):
    def record(number, hour, day, status, origin="SAAA", dest="SBBB"):
        return {"flight_no": number, "scheduled_dep": f"2016-03-14T{hour:02}:00:00Z", "status": status, "origin_airport": origin, "dest_airport": dest, "received_at": dt.datetime(2016, 3, day)}

    rows = [
        record("A 1", 9, 15, "Cancelado"),
        record("A 1", 9, 15, "Cancelado"),
        record("A 1", 9, 14, "Realizado"),
        record("A 2", 10, 15, None),  # has no status, so nobody can take it
        record("A 3", 11, 15, "Cancelado", dest=None),
        record("A 3", 11, 15, "Adiado"),  # published together with the row above: the larger texts count
        record("A 5", 12, 15, "Realizado", dest="SCCC"),
        record("A 4", 12, 15, "Realizado", dest="SCCC"),
        record("A 6", 13, 15, "Cancelado"),
        record(None, 14, 15, "Realizado"),
    ]
    spark.createDataFrame(rows, S.RAW_FLIGHT_SCHEMA).write.parquet(f"{scratch}/flight_legs.parquet")
    places = [("SAAA", -10.0, -50.0), ("SBBB", -20.0, -50.0), ("SCCC", -20.5, -50.0)]
    airports = spark.createDataFrame(places, "airport_code string, lat double, lon double")
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # for a plan that shows which shuffles are reused
    try:
        found = journeys.rebooking_options(read_table(spark, scratch, "flight_legs"), airports)
        plan = found._jdf.queryExecution().executedPlan().toString()
        got = {r.flight_no: (r.next_flight_no, r.next_airport, r.wait_min) for r in found.collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    assert got == {"A 1": ("A 4", "SCCC", 180.0), "A 3": ("A 4", "SCCC", 60.0), "A 6": (None, None, None)}
    assert plan.count("FileScan parquet") == 1


def test_delay_circumstances_of_repeated_and_missing_values(spark, scratch):
    rng = random.Random(5)

    def pick(values):
        return rng.choices(values, weights=range(len(values), 0, -1))[0]

    rows = [
        {
            "flight_no": "KQZ 0412",
            "carrier": pick(["DIQUELI AIR", "RETA AIR", "LIVI TAXI AEREO"]),
            "scheduled_dep": f"2016-{pick([3, 4, 5]):02}-14T{pick([9, 10, 11]):02}:05:00Z",
            "actual_dep": "2016-12-31T00:00:00Z",
            "status": "Realizado",
            "reason": pick(["NEVOEIRO", "PISTA EM OBRAS", "GREVE"]),
            "origin_airport": pick(["SAAA", None, "SBBB"]),
            "dest_airport": pick(["XAAA", "XBBB", None]),
            "dest_country": "Uruguai",
            "received_at": dt.datetime(2017, 1, 1),
        }
        for _ in range(150)
    ] * 2
    flights = normalize_flights(spark.createDataFrame(rows, S.RAW_FLIGHT_SCHEMA))
    found = patterns.delay_circumstances(flights, f"{scratch}/run", share=0.05)
    held = [(r["reason"], r["carrier"], r["origin_airport"], r["dest_airport"], int(r["scheduled_dep"][5:7]), int(r["scheduled_dep"][11:13])) for r in rows]
    counts = {}
    for row in held:
        for size in range(1, 7):
            for places in combinations(range(6), size):
                if all(row[i] is not None for i in places):
                    key = tuple(v if i in places else None for i, v in enumerate(row))
                    counts[key] = counts.get(key, 0) + 1
    expected = {key: n for key, n in counts.items() if n >= 15 and sum(v is not None for v in key) > 1}
    got = {tuple(r)[:6]: r for r in found.collect()}
    assert {key: r.flights for key, r in got.items()} == expected
    assert {sum(v is not None for v in key) for key in expected} >= {2, 3, 4}
    for key, r in got.items():
        alone = [counts[tuple(v if i == j else None for j in range(6))] / len(rows) for i, v in enumerate(key) if v is not None]
        assert r.lift == pytest.approx(r.flights / len(rows) / np.prod(alone))
    # Larger combinations are counted only where they begin with a frequent one.
    assert "LeftSemi" in found._jdf.queryExecution().executedPlan().toString()
