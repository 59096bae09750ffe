"""Golden results on a small delimited file of edge cases.

The flight records below are made up for the test: every line exercises one
rule (on time, early, late across midnight, cancelled, reasons that merge at
40 characters, unreadable times and coordinates, markers, malformed lines).
"""

import os

import pytest
from pyspark.sql import functions as F

from flightdeck.plans import reports
from flightdeck.sources.delimited import flights_from_csv, read_locale_csv, scan_csv, scan_tsv, write_locale_csv
from flightdeck.sources.tables import normalize_flights

EDGE_LINES = [
    "Companhia.Aerea,Partida.Prevista,Partida.Real,Situacao.Voo,Codigo.Justificativa,Pais.Origem,Pais.Destino,LatDest,LongDest",
    "ALFA,2017-01-10T10:00:00Z,2017-01-10T10:00:00Z,Realizado,NA,Brasil,Argentina,-34.75,-58.5",
    "ALFA,2017-01-11T10:00:00Z,2017-01-11T09:50:00Z,Realizado,ANTECIPACAO,Brasil,Argentina,-34.75,-58.5",
    "ALFA,2017-02-01T23:50:00Z,2017-02-02T00:20:00Z,Realizado,CLIMA,Brasil,Estados Unidos,25.75,-80.25",
    "ALFA,2016-02-02T10:00:00Z,NA,Cancelado,CLIMA,Brasil,Estados Unidos,25.75,-80.25",
    "BETA,2015-01-05T08:00:00Z,2015-01-05T09:00:00Z,Realizado,RESTRICAO OPERACIONAL NO AEROPORTO COM FILA A,Brasil,França,49.0,2.5",
    "BETA,2016-01-01T01:00:00Z,2016-01-01T02:00:00Z,Realizado,RESTRICAO OPERACIONAL NO AEROPORTO COM FILA B,Brasil,França,49.0,2.5",
    "BETA,2017-03-01T08:00:00Z,NA,Realizado,CLIMA,Brasil,Argentina,-34.5,-58.25",
    "BETA,2017-03-02T08:00:00Z,2017-03-02T08:00:00Z,Realizado,NA,Chile,Argentina,NA,NA",
    "GAMA,2020-04-01T08:00:00Z,2020-04-01T09:00:00Z,Realizado,CLIMA,Brasil,Chile,-33.25,-70.75",
    "GAMA,2017-02-03T08:00:00Z,2017-02-03T09:00:00Z,Cancelado,DEFEITO,Brasil,Chile,-33.25,-70.75",
    "OMEGA,2017-02-04T08:00:00Z,,Cancelado Parcial,NA,Brasil,Chile,-33.25,-70.75",
    "NAO INFORMADO,2015-01-06T08:00:00Z,2015-01-06T08:00:00Z,Realizado,NA,Brasil,Chile,-33.25,-70.75",
    "ALFA,2017-01-12T10:00:00Z,2017-01-12T11:00:00Z,Realizado,CLIMA,Brasil,BRASIL,-23.5,-46.5",
    "ALFA,2017-01-13T10:00:00Z,2017-01-13T10:00:00Z,Realizado,NA,Brasil,Ilha Brasil,51.0,-15.0",
    "ALFA,2017-01-14T10:00:00Z,2017-01-14T10:00:00Z,Realizado,NA,Brasil,,0.0,0.0",
    "GAMA,NA,NA,Cancelado,NA,Brasil,Chile,-33.25,-70.75",
    "CURTA,2017-01-15T10:00:00Z",
    "LONGA,2017-01-16T10:00:00Z,2017-01-16T10:00:00Z,Realizado,NA,Brasil,Chile,-33.25,-70.75,EXTRA",
]


def _write(path, lines, sep=",", encoding="utf-8"):
    with open(path, "w", encoding=encoding) as fh:
        fh.write("\n".join(line.replace(",", sep) for line in lines) + "\n")
    return path


@pytest.fixture()
def edge_flights(spark, scratch):
    path = _write(os.path.join(scratch, "edge.csv"), EDGE_LINES)
    return normalize_flights(flights_from_csv(scan_csv(spark, path)))


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_scan_drops_malformed_rows_whatever_is_read(spark, scratch):
    path = _write(os.path.join(scratch, "edge.csv"), EDGE_LINES)
    df = scan_csv(spark, path)
    assert df.count() == 16
    assert len(df.collect()) == 16
    assert df.select("`Pais.Destino`").count() == 16


def test_scan_with_separator_and_encoding(spark, scratch):
    path = _write(os.path.join(scratch, "edge_latin1.csv"), EDGE_LINES, sep=";", encoding="iso-8859-1")
    df = scan_csv(spark, path, sep=";", encoding="ISO-8859-1")
    assert df.count() == 16
    assert df.where(F.col("`Pais.Destino`") == "França").count() == 2


def test_scan_tsv_header_is_data_unless_asked(spark, scratch):
    path = _write(os.path.join(scratch, "edge.tsv"), EDGE_LINES, sep="\t")
    positional = scan_tsv(spark, path)
    assert positional.columns == [f"_c{i}" for i in range(9)]
    assert positional.count() == 17
    assert scan_tsv(spark, path, header=True).count() == 16


def test_service_level(edge_flights):
    worst = rows(reports.service_level(edge_flights, worst=True))
    assert worst == [
        ("GAMA", 0, 0, 1, 0.0, 1),
        ("OMEGA", 0, 0, 0, 0.0, 1),
        ("BETA", 1, 0, 2, 0.25, 4),
        ("ALFA", 2, 1, 1, 0.75, 4),
    ]
    best = rows(reports.service_level(edge_flights, worst=False))
    assert [r[0] for r in best] == ["ALFA", "BETA", "GAMA", "OMEGA"]


def test_delay_reasons_and_true_share(edge_flights):
    got = rows(reports.delay_reasons(edge_flights))
    assert got == [("RESTRICAO OPERACIONAL NO AEROPORTO COM F", 2, 2, 100.0), ("CLIMA", 2, 1, 50.0)]
    true_share = rows(reports.delay_reasons(edge_flights, baseline_year=None))
    assert [r[1] for r in true_share] == [3, 3]


def test_reasons_in_year(edge_flights):
    assert rows(reports.reasons_in_year(edge_flights)) == [("CLIMA", 2), ("ANTECIPACAO", 1)]


def test_month_reports(edge_flights):
    assert rows(reports.cancellations_by_month(edge_flights)) == [(None, 0, 0, 0), ("02", 0, 1, 2)]
    assert rows(reports.flights_by_month(edge_flights)) == [
        (None, 0, 0, 0), ("01", 2, 1, 2), ("02", 0, 1, 3), ("03", 0, 0, 1), ("04", 0, 0, 0)
    ]
    series = reports.monthly_series(reports.flights_by_month(edge_flights))
    assert series.count() == 15
    assert series.agg(F.sum("flights")).first()[0] == 10


def test_destinations(edge_flights):
    points = reports.destination_points(edge_flights)
    assert points.count() == 13
    assert points.where(F.col("dest_lat").isNull()).count() == 1
    assert sorted(rows(reports.destination_density(edge_flights))) == sorted(
        [(-34, -71, 4), (-35, -59, 3), (25, -81, 2), (49, 2, 2), (51, -15, 1)]
    )
    assert sorted(rows(reports.destination_terms(edge_flights))) == sorted(
        [("ARGENTINA", 4, 1.0), ("CHILE", 4, 1.0), ("ESTADOS_UNIDOS", 2, 0.5), ("FRANÇA", 2, 0.5), ("ILHA_BRASIL", 1, 0.25)]
    )


def test_empty_input_gives_empty_reports(spark, scratch):
    path = _write(os.path.join(scratch, "empty.csv"), EDGE_LINES[:1])
    empty = normalize_flights(flights_from_csv(scan_csv(spark, path)))
    for report in (reports.service_level, reports.delay_reasons, reports.reasons_in_year,
                   reports.cancellations_by_month, reports.flights_by_month, reports.destination_points,
                   reports.destination_density, reports.destination_terms):
        assert report(empty).count() == 0


def test_locale_csv_of_service_level(spark, edge_flights, scratch):
    out = os.path.join(scratch, "worst")
    write_locale_csv(reports.service_level(edge_flights), out, single_file=True)
    text = "".join(open(os.path.join(out, f)).read() for f in sorted(os.listdir(out)) if f.endswith(".csv"))
    assert text.splitlines()[0] == "carrier;on_time;early;late;service_level;flights"
    assert "BETA;1;0;2;0,25;4" in text.splitlines()
    back = read_locale_csv(spark, out)
    assert back.count() == 4


def test_locale_csv_round_trip_of_awkward_values(spark, scratch):
    df = spark.createDataFrame(
        [("a;b", 1 / 3), ('say "hi"', 0.00001), ("  padded  ", 0.5), ("dot.ted", 1.0)], "name string, x double"
    )
    out = os.path.join(scratch, "awkward")
    write_locale_csv(df, out)
    back = read_locale_csv(spark, out)
    got = sorted((r["name"], float(r["x"].replace(",", "."))) for r in back.collect())
    assert got == sorted([("a;b", 1 / 3), ('say "hi"', 0.00001), ("  padded  ", 0.5), ("dot.ted", 1.0)])


def test_text_comparison_mode(spark, scratch):
    path = _write(os.path.join(scratch, "edge.csv"), EDGE_LINES)
    text_times = normalize_flights(flights_from_csv(scan_csv(spark, path)), cast=False)
    beta = [r for r in rows(reports.service_level(text_times)) if r[0] == "BETA"][0]
    assert beta[3] == 3  # an NA actual time sorts after every date, so it counts as late
    clima = [r for r in rows(reports.delay_reasons(text_times)) if r[0] == "CLIMA"][0]
    assert (clima[1], clima[2]) == (3, 2)
