"""The clean flight table: one typed row per flight from published records and delivered files."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightdeck import schema as S
from flightdeck.functions.parsing import parse_time
from flightdeck.functions.text import minutes_between
from flightdeck.operators.versions import latest_version
from flightdeck.sources.feeds import ingest_feed_files


def all_records(published: DataFrame, files: DataFrame, lines: DataFrame) -> DataFrame:
    """Published records and those of delivered files, which count as published on delivery."""
    delivered = ingest_feed_files(files, lines).join(files.select("file_id", F.col("delivered_at").alias("received_at")), "file_id")
    columns = [*S.FLIGHT_COLUMNS, "received_at"]
    return published.select(*columns).unionByName(delivered.select(*columns))


def identified() -> Column:
    """A record says which flight it is about: flight number and a readable scheduled time."""
    return F.col("flight_no").isNotNull() & parse_time("scheduled_dep").isNotNull()


def clean_flights(records: DataFrame, airports: DataFrame, carriers: DataFrame, missing: str = S.NO_REASON) -> DataFrame:
    """The current record of each flight, typed, with airline and airports looked up by code.

    A flight is a flight number and the time that its scheduled departure
    says, however that is written.  Airline and country names as written in
    the records play no part, so they are left out before records are compared.
    """
    needed = records.select(
        "flight_no", "scheduled_dep", "actual_dep", "status", "reason", "origin_airport", "dest_airport", "received_at",
        parse_time("scheduled_dep").alias("departs"),
    )
    current = latest_version(needed, key=("flight_no", "departs"))
    airlines = carriers.select(F.col("carrier_code").alias("_airline"), "carrier_name")
    origins = airports.select(F.col("airport_code").alias("_origin"), F.col("country").alias("_origin_country"))
    dests = airports.select(F.col("airport_code").alias("_dest"), F.col("country").alias("_dest_country"), "lat", "lon")
    looked_up = (
        current.join(airlines, F.substring_index("flight_no", " ", 1) == F.col("_airline"), "left")
        .join(origins, F.col("origin_airport") == F.col("_origin"), "left")
        .join(dests, F.col("dest_airport") == F.col("_dest"), "left")
    )
    actual = parse_time("actual_dep")
    return looked_up.select(
        "flight_no",
        F.col("departs").alias("scheduled_dep"),
        actual.alias("actual_dep"),
        "status",
        F.nullif("reason", F.lit(missing)).alias("reason"),
        "carrier_name",
        "origin_airport",
        F.col("_origin_country").alias("origin_country"),
        "dest_airport",
        F.col("_dest_country").alias("dest_country"),
        F.col("lat").alias("dest_lat"),
        F.col("lon").alias("dest_lon"),
        minutes_between("departs", actual).alias("delay_min"),
        "received_at",
    )


def write_clean_flights(records: DataFrame, airports: DataFrame, carriers: DataFrame, out_dir: str) -> DataFrame:
    """Write ``flights`` and, unchanged, the records ``set_aside`` to new folders under ``out_dir``; returns the flights as written."""
    records.where(~identified()).write.parquet(os.path.join(out_dir, "set_aside"))
    flights = os.path.join(out_dir, "flights")
    clean_flights(records, airports, carriers).write.parquet(flights)
    return records.sparkSession.read.parquet(flights)
