"""Column expressions: parsing of raw text, row predicates and scalar helpers."""

from flightdeck.functions.parsing import (
    is_iso_datetime,
    is_plain_decimal,
    is_unparseable_coordinate,
    is_unparseable_time,
    parse_coordinate,
    parse_time,
    parse_time_with_format,
)
from flightdeck.functions.predicates import (
    cancelled,
    early,
    foreign_dest,
    has_reason,
    in_year,
    is_cancelled_flag,
    known_carrier,
    late,
    not_cancelled,
    not_in_year,
    on_time,
    outbound,
)
from flightdeck.functions.text import (
    canonical_name,
    strip_space,
    hours_between,
    minutes_between,
    month_label,
    month_of,
    percent,
    plain_decimal_text,
    ratio,
    reason_prefix,
    term,
    year_of,
)

__all__ = [
    "canonical_name",
    "strip_space",
    "cancelled",
    "early",
    "foreign_dest",
    "has_reason",
    "hours_between",
    "in_year",
    "is_cancelled_flag",
    "is_iso_datetime",
    "is_plain_decimal",
    "is_unparseable_coordinate",
    "is_unparseable_time",
    "known_carrier",
    "late",
    "minutes_between",
    "month_label",
    "month_of",
    "not_cancelled",
    "not_in_year",
    "on_time",
    "outbound",
    "parse_coordinate",
    "parse_time",
    "parse_time_with_format",
    "percent",
    "plain_decimal_text",
    "ratio",
    "reason_prefix",
    "term",
    "year_of",
]
