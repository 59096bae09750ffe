"""Row predicates shared by the reports.

Every predicate is a boolean ``Column``.  A NULL input makes the predicate
NULL, which ``where`` treats as false, so rows with a NULL tested value are
dropped by the negated tests too.

Column arguments default to the columns of a normalized (typed) flights frame;
pass parsed expressions to test raw records.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from flightdeck import schema as S


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def foreign_dest(home: str = S.HOME_COUNTRY, dest: Column | str = "dest_country") -> Column:
    """Destination does not start with the home country name, ignoring case.

    A prefix test: ``Brasil ``, ``BRASIL`` and ``brasil`` are home, while a
    foreign-to-foreign leg passes.  The origin is not checked.
    """
    return ~F.lower(_col(dest)).startswith(home.lower())


def outbound(
    home: str = S.HOME_COUNTRY,
    origin: Column | str = "origin_country",
    dest: Column | str = "dest_country",
) -> Column:
    """Origin contains the home name and destination does not, ignoring case."""
    h = home.upper()
    return F.upper(_col(origin)).contains(h) & ~F.upper(_col(dest)).contains(h)


def known_carrier(unknown: str = S.UNKNOWN_CARRIER, carrier: Column | str = "carrier") -> Column:
    """Airline recorded: exact, case-sensitive comparison with the unknown marker."""
    return _col(carrier) != F.lit(unknown)


def not_cancelled(marker: str = S.CANCELLED, status: Column | str = "status") -> Column:
    """Status is not exactly the cancelled marker (``Cancelado Parcial`` passes)."""
    return _col(status) != F.lit(marker)


def cancelled(marker: str = S.CANCELLED, status: Column | str = "status") -> Column:
    """Status contains the cancelled marker, case-sensitive."""
    return _col(status).contains(marker)


def is_cancelled_flag(marker: str = S.CANCELLED, status: Column | str = "status") -> Column:
    """Like :func:`cancelled` but false, not NULL, for a NULL status (for counting)."""
    return F.coalesce(cancelled(marker, status), F.lit(False))


def has_reason(missing: str = S.NO_REASON, reason: Column | str = "reason") -> Column:
    """A justification was recorded: reason is not exactly the missing marker."""
    return _col(reason) != F.lit(missing)


def in_year(year: int = S.BASELINE_YEAR, ts: Column | str = "scheduled_dep") -> Column:
    """Scheduled in one calendar year, written as a half-open timestamp range."""
    lo = F.lit(f"{year:04d}-01-01 00:00:00").cast("timestamp_ntz")
    hi = F.lit(f"{year + 1:04d}-01-01 00:00:00").cast("timestamp_ntz")
    t = _col(ts).try_cast("timestamp_ntz")
    return (t >= lo) & (t < hi)


def not_in_year(year: int = S.EXCLUDED_YEAR, ts: Column | str = "scheduled_dep") -> Column:
    """Scheduled outside one calendar year; an unknown time fails both tests."""
    return ~in_year(year, ts)


def late(actual: Column | str = "actual_dep", scheduled: Column | str = "scheduled_dep") -> Column:
    """Left strictly after schedule; no grace period."""
    return _col(actual) > _col(scheduled)


def early(actual: Column | str = "actual_dep", scheduled: Column | str = "scheduled_dep") -> Column:
    return _col(actual) < _col(scheduled)


def on_time(actual: Column | str = "actual_dep", scheduled: Column | str = "scheduled_dep") -> Column:
    return _col(actual) == _col(scheduled)
