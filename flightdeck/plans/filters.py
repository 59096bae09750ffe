"""Filters over raw flight records that return the matching records unchanged.

Times are parsed inside the predicate only; the output keeps every column as
delivered.  A NULL tested value drops the row, for negated tests too, and
repeated rows are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from flightdeck import schema as S
from flightdeck.functions import predicates as P
from flightdeck.functions.parsing import parse_time


def filter_foreign_dest(raw: DataFrame, home: str = S.HOME_COUNTRY) -> DataFrame:
    return raw.where(P.foreign_dest(home))


def filter_outbound(raw: DataFrame, home: str = S.HOME_COUNTRY) -> DataFrame:
    return raw.where(P.outbound(home))


def filter_known_carrier(raw: DataFrame, unknown: str = S.UNKNOWN_CARRIER) -> DataFrame:
    return raw.where(P.known_carrier(unknown))


def filter_not_cancelled(raw: DataFrame, marker: str = S.CANCELLED) -> DataFrame:
    return raw.where(P.not_cancelled(marker))


def filter_cancelled(raw: DataFrame, marker: str = S.CANCELLED) -> DataFrame:
    return raw.where(P.cancelled(marker))


def filter_has_reason(raw: DataFrame, missing: str = S.NO_REASON) -> DataFrame:
    return raw.where(P.has_reason(missing))


def filter_in_year(raw: DataFrame, year: int = S.BASELINE_YEAR) -> DataFrame:
    return raw.where(P.in_year(year, parse_time("scheduled_dep")))


def filter_not_in_year(raw: DataFrame, year: int = S.EXCLUDED_YEAR) -> DataFrame:
    return raw.where(P.not_in_year(year, parse_time("scheduled_dep")))


def filter_late(raw: DataFrame) -> DataFrame:
    return raw.where(P.late(parse_time("actual_dep"), parse_time("scheduled_dep")))
