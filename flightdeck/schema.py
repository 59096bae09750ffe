"""Column names, types and marker values of flight departure records.

Departure records arrive as text, exactly as a header-driven CSV reader yields
them: every field is a string, an empty field is NULL and marker strings such as
``NA`` stay as text.  ``normalize_flights`` turns them into the typed form the
reports work on.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Record columns, in the standard (headerless) field order of a delivered file.
FLIGHT_COLUMNS = (
    "flight_no",
    "carrier",
    "scheduled_dep",
    "actual_dep",
    "status",
    "reason",
    "origin_airport",
    "origin_country",
    "dest_airport",
    "dest_country",
    "dest_lat",
    "dest_lon",
)

# Header names used by delivered files, mapped to our column names, in the
# standard field order.
HEADER_TO_COLUMN = {
    "Voos": "flight_no",
    "Companhia.Aerea": "carrier",
    "Partida.Prevista": "scheduled_dep",
    "Partida.Real": "actual_dep",
    "Situacao.Voo": "status",
    "Codigo.Justificativa": "reason",
    "Aeroporto.Origem": "origin_airport",
    "Pais.Origem": "origin_country",
    "Aeroporto.Destino": "dest_airport",
    "Pais.Destino": "dest_country",
    "LatDest": "dest_lat",
    "LongDest": "dest_lon",
}

RAW_FLIGHT_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in FLIGHT_COLUMNS]
    + [T.StructField("received_at", T.TimestampNTZType(), True)]
)

TIME_COLUMNS = ("scheduled_dep", "actual_dep")
COORDINATE_COLUMNS = ("dest_lat", "dest_lon")

# Default business constants of the reports.
HOME_COUNTRY = "Brasil"
UNKNOWN_CARRIER = "NAO INFORMADO"
CANCELLED = "Cancelado"
NO_REASON = "NA"
REASON_WIDTH = 40
REPORT_YEARS = (2015, 2016, 2017)
BASELINE_YEAR = 2017
EXCLUDED_YEAR = 2020
