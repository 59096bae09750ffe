"""Reading the stored flight tables and typing raw flight records."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck import schema as S
from flightdeck.functions.parsing import parse_coordinate, parse_time, parse_time_with_format

TABLE_NAMES = ("flight_legs", "feed_files", "feed_lines", "airports", "carriers")


def table_path(tables_dir: str, name: str) -> str:
    """Location of a stored table: ``<tables_dir>/<name>.parquet``."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw flight records (all strings plus ``received_at``)."""
    return read_table(spark, tables_dir, "flight_legs")


def normalize_flights(raw: DataFrame, time_format: str | None = None, cast: bool = True) -> DataFrame:
    """Type raw flight records: parsed departure times and numeric coordinates.

    Times become ``timestamp_ntz`` holding the written clock time; unreadable
    text becomes NULL.  Coordinates become doubles when they are plain decimal
    numbers.  Every other column, markers included, is copied unchanged, and
    the column order is kept.  ``time_format`` switches time parsing to an
    explicit pattern for feeds that do not write ISO date-times.

    ``cast=False`` keeps the departure times as written, so punctuality
    compares them as text: an ``NA`` actual time sorts after every date and
    counts as late, as a text-only reading of the feed would report.  Calendar
    parts (year, month, day) are still read from the text where it is a
    date-time.
    """

    def typed(name: str):
        c = F.col(name)
        if name in S.TIME_COLUMNS:
            if not cast:
                return c
            parsed = parse_time(c) if time_format is None else parse_time_with_format(c, time_format)
            return parsed.alias(name)
        if name in S.COORDINATE_COLUMNS:
            return parse_coordinate(c).alias(name)
        return c

    return raw.select(*[typed(n) for n in raw.columns])


def register_views(spark: SparkSession, tables_dir: str, names=TABLE_NAMES) -> None:
    """Register each stored table as a temporary view under its own name."""
    for name in names:
        read_table(spark, tables_dir, name).createOrReplaceTempView(name)


def write_typed_flights(raw: DataFrame, path: str, time_format: str | None = None) -> DataFrame:
    """Write the typed flights table as Parquet at ``path`` (a new folder) and return it read back.

    Reports that read the typed table get column pruning and predicate
    pushdown on parsed values, and never re-parse the raw text.  Each task
    sorts its rows by scheduled time before writing (no shuffle), so the
    Parquet row-group statistics are narrow and a year filter skips most row
    groups.
    """
    normalize_flights(raw, time_format).sortWithinPartitions("scheduled_dep").write.parquet(path)
    return raw.sparkSession.read.parquet(path)
