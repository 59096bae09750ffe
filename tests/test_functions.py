"""Column expressions on small, made-up values, including odd ones."""

import datetime as dt

from pyspark.sql import functions as F

from flightdeck.functions import (
    canonical_name,
    foreign_dest,
    in_year,
    known_carrier,
    late,
    not_cancelled,
    cancelled,
    outbound,
    parse_coordinate,
    parse_time,
    plain_decimal_text,
    reason_prefix,
    term,
)
from flightdeck.functions.text import ACCENTED_LETTERS, BASE_LETTERS


def test_parse_time_keeps_written_clock(spark):
    rows = [
        ("2015-01-01T07:35:00Z", dt.datetime(2015, 1, 1, 7, 35)),
        ("2016-01-01T23:59:59+03:00", dt.datetime(2016, 1, 1, 23, 59, 59)),
        ("2016-10-16T00:30:00Z", dt.datetime(2016, 10, 16, 0, 30)),  # inside a DST gap of the session zone
        ("14/03/2016 09:05", None),
        ("NA", None),
        ("2017", None),
        ("", None),
        (None, None),
    ]
    df = spark.createDataFrame([(r[0],) for r in rows], "s string")
    got = [r[0] for r in df.select(parse_time("s")).collect()]
    assert got == [r[1] for r in rows]


def test_parse_coordinate(spark):
    rows = [("-23.4356", -23.4356), ("-234356", -234356.0), ("1,5", None), ("NA", None), ("1e5", None),
            ("NaN", None), (" 1.5", None), ("1.5\n", None), ("+3", 3.0), (None, None)]
    df = spark.createDataFrame([(r[0],) for r in rows], "s string")
    assert [r[0] for r in df.select(parse_coordinate("s")).collect()] == [r[1] for r in rows]


def test_predicates_drop_nulls_and_keep_odd_cases(spark):
    df = spark.createDataFrame(
        [("Brasil", "Brasil "), ("Brasil", "Ilha Brasil"), ("Chile", "Argentina"), ("BRASIL", None),
         (None, "Chile"), ("brasil", "França")],
        "origin_country string, dest_country string",
    )
    fd = [r[0] for r in df.select(foreign_dest()).collect()]
    ob = [r[0] for r in df.select(outbound()).collect()]
    assert fd == [False, True, True, None, True, True]
    assert ob == [False, False, False, None, None, True]


def test_status_and_carrier_markers(spark):
    df = spark.createDataFrame(
        [("Cancelado",), ("Cancelado Parcial",), ("cancelado",), ("Realizado ",), (None,)], "status string"
    )
    assert [r[0] for r in df.select(not_cancelled()).collect()] == [False, True, True, True, None]
    assert [r[0] for r in df.select(cancelled()).collect()] == [True, True, False, False, None]
    c = spark.createDataFrame([("NAO INFORMADO",), ("nao informado",), ("NAO INFORMADO ",), (None,)], "carrier string")
    assert [r[0] for r in c.select(known_carrier()).collect()] == [False, True, True, None]


def test_late_and_year_on_times(spark):
    df = spark.createDataFrame(
        [("2016-12-31T23:50:00Z", "2017-01-01T00:10:00Z"), ("2017-03-01T10:00:00Z", "2017-03-01T10:01:00Z"),
         ("2017-03-01T10:00:00Z", "2017-03-01T10:00:00Z"), ("NA", "2017-01-01T00:00:00Z")],
        "s string, a string",
    )
    typed = df.select(parse_time("s").alias("s"), parse_time("a").alias("a"))
    assert [r[0] for r in typed.select(late("a", "s")).collect()] == [True, True, False, None]
    assert [r[0] for r in typed.select(in_year(2017, "s")).collect()] == [False, True, True, None]


def test_term_and_prefix_count_characters(spark):
    df = spark.createDataFrame([("Estados Unidos ",), ("França",)], "c string")
    assert [r[0] for r in df.select(term("c")).collect()] == ["ESTADOS_UNIDOS_", "FRANÇA"]
    long = "Á" * 45
    r = spark.createDataFrame([(long,)], "r string").select(reason_prefix("r")).first()[0]
    assert r == "Á" * 40


def test_canonical_name_ignores_case_accents_padding(spark):
    assert len(ACCENTED_LETTERS) == len(BASE_LETTERS)
    nfd = "Franc\u0327a"  # decomposed c-cedilla: c followed by a combining mark
    df = spark.createDataFrame([("França",), (nfd,), ("  FRANCA ",), ("França ",)], "c string")
    assert {r[0] for r in df.select(canonical_name("c")).collect()} == {"franca"}


def test_plain_decimal_text_reads_back_exactly(spark):
    values = [1 / 3, 0.00001, 0.0, 1.0, 0.25, 1.2345e-7, 12345678.5, 1e21, -0.000123]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    out = [r[0] for r in df.select(plain_decimal_text("v")).collect()]
    assert all("E" not in s for s in out)
    assert [float(s) for s in out] == values


def test_time_zone_does_not_change_results(spark):
    from flightdeck.functions.text import minutes_between

    df = spark.createDataFrame([("2016-10-15T23:30:00Z", "2016-10-16T01:30:00Z")], "s string, a string")
    typed = df.select(parse_time("s").alias("s"), parse_time("a").alias("a"))
    assert typed.select(minutes_between("s", "a")).first()[0] == 120.0
    assert typed.select(F.year("s")).first()[0] == 2016


def test_explicit_time_format_for_day_first_feeds(spark):
    from flightdeck import schema as S
    from flightdeck.sources.tables import normalize_flights

    row = ("AAA 1", "ALFA", "14/03/2016 09:05", "16/10/2016 00:30", "Realizado", "NA", "SBAA", "Brasil",
           "SCBB", "Chile", "1.5", "2,5", dt.datetime(2016, 3, 14, 12))
    typed = normalize_flights(spark.createDataFrame([row], S.RAW_FLIGHT_SCHEMA), time_format="dd/MM/yyyy HH:mm").first()
    assert typed["scheduled_dep"] == dt.datetime(2016, 3, 14, 9, 5)
    assert typed["actual_dep"] == dt.datetime(2016, 10, 16, 0, 30)  # inside a DST gap of the session zone
    assert (typed["dest_lat"], typed["dest_lon"]) == (1.5, None)


def test_canonical_name_beyond_latin1(spark):
    df = spark.createDataFrame([("Őrség",), ("Việt Nam",), ("São Tomé e Príncipe",)], "c string")
    assert [r[0] for r in df.select(canonical_name("c")).collect()] == ["orseg", "viet nam", "sao tome e principe"]


def test_plain_decimal_text_round_trips_across_magnitudes(spark):
    import random

    rng = random.Random(11)
    values = [5e-324, 2.2250738585072014e-308, 1e-300, 1e300, 1.7976931348623157e308, 1e7, 9999999.999, 0.001]
    values += [rng.choice([-1, 1]) * rng.random() * 10 ** rng.randint(-320, 300) for _ in range(500)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    out = [r[0] for r in df.select(plain_decimal_text("v")).collect()]
    assert all("E" not in s for s in out)
    assert [float(s) for s in out] == values


def test_accents_of_every_script_fold_alike(spark):
    import unicodedata

    from flightdeck.functions.text import canonical_name

    names = ["Китай", "Ελλάδα", "Ǿland", "Türkiye"]
    rows = [(unicodedata.normalize(form, name), name) for name in names for form in ("NFC", "NFD")]
    got = spark.createDataFrame(rows, "written string, name string").select("name", canonical_name("written")).distinct().collect()
    assert len(got) == len(names)


def test_minutes_between_ignores_daylight_saving(spark):
    """Clocks in the session's zone skipped the first hour of 18 October 2015 and repeated one on 21 February 2016."""
    from flightdeck.functions.text import micros_between, minutes_between

    times = [("2015-10-17T21:30:00", "2015-10-18T00:35:00", 185.0), ("2016-02-20T23:30:00", "2016-02-21T01:00:00", 90.0),
             ("2015-10-18T00:35:00", "2015-10-17T21:30:30", -184.5), ("2015-01-01T00:00:00", "2016-01-02T00:00:00.000001", 366 * 1440 + 1 / 6e7)]
    df = spark.createDataFrame(times, "s string, e string, m double").select(parse_time("s").alias("s"), parse_time("e").alias("e"), "m")
    for row in df.select(minutes_between("s", "e").alias("got"), micros_between("s", "e").alias("micros"), "m").collect():
        assert row.got == row.m and row.micros == round(row.m * 6e7)
