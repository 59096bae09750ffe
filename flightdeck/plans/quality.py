"""Data-quality reports over raw flight records.

They find what the punctuality reports silently drop or merge: unreadable
times and coordinates, spelling variants, codes missing from the reference
lists, repeats, corrections and late publication.  Wherever a reference list
is consulted, the flight records are first reduced to their distinct values
with counts, so the join sees one row per value, not one per flight.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightdeck import schema as S
from flightdeck.functions.parsing import (
    is_unparseable_coordinate,
    is_unparseable_time,
    parse_coordinate,
    parse_time,
)
from flightdeck.functions.text import canonical_name, hours_between, micros_between, strip_space
from flightdeck.operators.aggregates import count_by


def late_published_records(raw: DataFrame, days: int = 7) -> DataFrame:
    """Records published more than ``days`` days after their scheduled departure."""
    sched = parse_time("scheduled_dep")
    lag_micros = micros_between(sched, "received_at")
    return raw.where(lag_micros > F.lit(days * 86_400_000_000)).select(
        "flight_no",
        "carrier",
        "scheduled_dep",
        "received_at",
        hours_between(sched, F.col("received_at")).alias("lag_hours"),
    )


def unparseable_time_rows(raw: DataFrame) -> DataFrame:
    """Records whose scheduled or actual time is present but not an ISO date-time."""
    return raw.where(
        F.coalesce(is_unparseable_time("scheduled_dep"), F.lit(False))
        | F.coalesce(is_unparseable_time("actual_dep"), F.lit(False))
    )


def column_quality_profile(raw: DataFrame, columns=S.FLIGHT_COLUMNS, missing: str = S.NO_REASON) -> DataFrame:
    """Per raw string column: rows, NULLs, ``NA`` markers, distinct and unparseable values.

    The columns are unpivoted into (column, value) pairs and counted per
    distinct pair first; the per-column figures, including the parse checks,
    are then computed once per distinct value rather than once per row.
    """
    pairs = raw.unpivot([], list(columns), "column", "value")
    per_value = pairs.groupBy("column", "value").agg(F.count(F.lit(1)).alias("_n"))
    value = F.col("value")
    col = F.col("column")
    unparseable = (
        F.when(col.isin(*S.TIME_COLUMNS), is_unparseable_time(value))
        .when(col.isin(*S.COORDINATE_COLUMNS), is_unparseable_coordinate(value))
    )
    is_checked = col.isin(*S.TIME_COLUMNS, *S.COORDINATE_COLUMNS)
    return per_value.groupBy("column").agg(
        F.sum("_n").cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(value.isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("nulls"),
        F.coalesce(F.sum(F.when(value == F.lit(missing), F.col("_n"))), F.lit(0)).cast("bigint").alias("na_markers"),
        F.count(value).alias("distinct_values"),
        F.when(
            F.max(is_checked),
            F.coalesce(F.sum(F.when(unparseable, F.col("_n"))), F.lit(0)),
        ).cast("bigint").alias("unparseable"),
    )


def country_spelling_variants(raw: DataFrame) -> DataFrame:
    """Every written destination-country spelling with its canonical form and row count."""
    counts = count_by(raw.where(F.col("dest_country").isNotNull()), F.col("dest_country").alias("variant"))
    return counts.select("variant", canonical_name("variant").alias("canonical"), "flights")


def unknown_destination_airports(raw: DataFrame, airports: DataFrame) -> DataFrame:
    """Destination codes the airport list does not know, with their row counts."""
    counts = count_by(raw.where(F.col("dest_airport").isNotNull()), "dest_airport")
    known = airports.select(F.col("airport_code").alias("dest_airport"))
    return counts.join(known, "dest_airport", "left_anti")


def carrier_name_reconciliation(raw: DataFrame, carriers: DataFrame) -> DataFrame:
    """Match each written airline name to the carrier list, exactly or after normalizing.

    'exact' when the text equals a carrier name; else 'normalized' when, trimmed
    and upper-cased, it equals an upper-cased carrier name; else 'none'.  If
    several carriers share a name, the smallest code is reported.
    """
    counts = count_by(raw.where(F.col("carrier").isNotNull()), "carrier")
    exact = carriers.groupBy(F.col("carrier_name").alias("carrier")).agg(
        F.min("carrier_code").alias("_exact_code")
    )
    folded = carriers.groupBy(F.upper("carrier_name").alias("_folded")).agg(
        F.min("carrier_code").alias("_folded_code")
    )
    joined = counts.join(exact, "carrier", "left").join(
        folded, F.upper(strip_space(counts["carrier"])) == folded["_folded"], "left"
    )
    return joined.select(
        "carrier",
        F.when(F.col("_exact_code").isNotNull(), F.lit("exact"))
        .when(F.col("_folded_code").isNotNull(), F.lit("normalized"))
        .otherwise(F.lit("none"))
        .alias("match_kind"),
        F.coalesce("_exact_code", "_folded_code").alias("carrier_code"),
        "flights",
    )


def coordinate_mismatch(raw: DataFrame, airports: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Per known destination airport: records with missing, unreadable or disagreeing coordinates."""
    per_text = raw.groupBy("dest_airport", "dest_lat", "dest_lon").agg(F.count(F.lit(1)).alias("_n"))
    ref = airports.select(F.col("airport_code").alias("dest_airport"), F.col("lat").alias("_alat"), F.col("lon").alias("_alon"))
    lat = parse_coordinate("dest_lat")
    lon = parse_coordinate("dest_lon")
    unparsed = lat.isNull() | lon.isNull()
    off = (F.abs(lat - F.col("_alat")) > F.lit(tolerance)) | (F.abs(lon - F.col("_alon")) > F.lit(tolerance))
    return (
        per_text.join(ref, "dest_airport")
        .groupBy("dest_airport")
        .agg(
            F.sum("_n").cast("bigint").alias("flights"),
            F.coalesce(F.sum(F.when(unparsed, F.col("_n"))), F.lit(0)).cast("bigint").alias("unparsed"),
            F.coalesce(F.sum(F.when(~unparsed & off, F.col("_n"))), F.lit(0)).cast("bigint").alias("mismatched"),
        )
    )
