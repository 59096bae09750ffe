"""Column expressions that turn raw text fields into typed values.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ISO date-time: date, 'T' or space, hours and minutes; seconds, fraction and
# a zone suffix may follow and the zone is ignored.  Anything else (day-first
# text, 'NA', a bare year) is not a date-time.
ISO_DATETIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}"

# A plain decimal number: optional sign, digits, optional point and digits.
# \z anchors at the very end of the text ($ would also accept a final newline).
PLAIN_DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_iso_datetime(c: Column | str) -> Column:
    """True when the text has the shape of an ISO date-time; NULL for NULL."""
    return _col(c).rlike(ISO_DATETIME_PATTERN)


def parse_time(c: Column | str) -> Column:
    """Parse an ISO date-time, keeping the written clock time.

    The result is a ``timestamp_ntz``: the session time zone plays no part and
    a zone suffix such as ``Z`` or ``+03:00`` is discarded.  ``NA``, day-first
    text, other text and NULL give NULL.
    """
    c = _col(c)
    return F.when(is_iso_datetime(c), c.try_cast("timestamp_ntz"))


def parse_time_with_format(c: Column | str, fmt: str) -> Column:
    """Parse a date-time written in an explicit pattern (e.g. ``dd/MM/yyyy HH:mm``).

    ``try_to_timestamp`` guards against unreadable text; the value itself is
    produced by ``to_timestamp_ntz`` so it is not shifted by the session zone.
    """
    c = _col(c)
    fmt_lit = F.lit(fmt)
    return F.when(F.try_to_timestamp(c, fmt_lit).isNotNull(), F.to_timestamp_ntz(c, fmt_lit))


def is_plain_decimal(c: Column | str) -> Column:
    return _col(c).rlike(PLAIN_DECIMAL_PATTERN)


def parse_coordinate(c: Column | str) -> Column:
    """Parse a plain decimal number; decimal commas, ``NA`` and other text give NULL.

    A value that lost its decimal point (``-234356``) parses to that number; range
    checks are left to the reports that need them.
    """
    c = _col(c)
    return F.when(is_plain_decimal(c), c.cast("double"))


def is_unparseable_time(c: Column | str) -> Column:
    """Present (not NULL, not ``NA``) but not an ISO date-time."""
    c = _col(c)
    return c.isNotNull() & (c != F.lit("NA")) & parse_time(c).isNull()


def is_unparseable_coordinate(c: Column | str) -> Column:
    c = _col(c)
    return c.isNotNull() & (c != F.lit("NA")) & ~is_plain_decimal(c)
