"""Scalar text, date and arithmetic expressions used by the reports."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from flightdeck import schema as S

# Spark has no Unicode normalizer, so accents are removed in two steps:
# combining marks (decomposed accents) by pattern, and precomposed letters by
# translation to their base letter.  The translation table is derived by rule:
# every character of the Basic Multilingual Plane whose canonical decomposition
# is one character followed only by marks.


def _precomposed_letters() -> tuple[str, str]:
    split = ((chr(cp), unicodedata.normalize("NFD", chr(cp))) for cp in range(0xC0, 0xFFFE) if not 0xD800 <= cp < 0xE000)
    pairs = [(ch, parts[0]) for ch, parts in split if len(parts) > 1 and all(unicodedata.category(m)[0] == "M" for m in parts[1:])]
    return "".join(ch for ch, _ in pairs), "".join(base for _, base in pairs)


ACCENTED_LETTERS, BASE_LETTERS = _precomposed_letters()

_SCI = r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def term(c: Column | str = "dest_country") -> Column:
    """One word-cloud term per name: each space becomes ``_``, then upper case.

    No trimming and no Unicode normalization, so padded or decomposed spellings
    stay distinct terms.
    """
    return F.upper(F.translate(_col(c), " ", "_"))


def reason_prefix(c: Column | str = "reason", width: int = S.REASON_WIDTH) -> Column:
    """First ``width`` characters (not bytes) of a reason."""
    return F.left(_col(c), F.lit(width))


def clock_time(c: Column | str) -> Column:
    """A departure time as ``timestamp_ntz``.

    Unchanged for a typed column (the cast is removed by the optimizer, so
    filters still reach the scan); for times kept as text it reads the text,
    with ``NA`` and other unreadable text giving NULL.
    """
    return _col(c).try_cast("timestamp_ntz")


def year_of(ts: Column | str = "scheduled_dep") -> Column:
    return F.year(clock_time(ts))


def month_of(ts: Column | str = "scheduled_dep") -> Column:
    return F.month(clock_time(ts))


def month_label(ts: Column | str = "scheduled_dep") -> Column:
    """Month as two-digit text, ``01`` to ``12``; NULL for a NULL time."""
    return F.date_format(clock_time(ts), "MM")


def percent(n: Column | str, d: Column | str) -> Column:
    """``n / d * 100`` without rounding; NULL when ``d`` is 0."""
    return F.try_divide(_col(n).cast("double"), _col(d)) * F.lit(100.0)


def ratio(n: Column | str, d: Column | str) -> Column:
    """``n / d`` as a double; NULL when ``d`` is 0."""
    return F.try_divide(_col(n).cast("double"), _col(d))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Microseconds from ``start`` to ``end`` (wall-clock timestamps).

    The difference of two ``timestamp_ntz`` values is an interval that knows no
    time zone; ``timestamp_diff`` would read both in the session's zone, where
    hours are missing or double when daylight-saving time begins or ends.
    """
    interval = clock_time(end) - clock_time(start)
    days, hours, minutes, seconds = (F.extract(F.lit(unit), interval) for unit in ("DAY", "HOUR", "MINUTE", "SECOND"))
    whole = (days.cast("bigint") * 24 + hours) * 60 + minutes
    return whole * 60_000_000 + (seconds * 1_000_000).cast("bigint")


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Minutes from ``start`` to ``end`` (wall-clock timestamps), fractional."""
    return micros_between(start, end) / F.lit(60_000_000.0)


def hours_between(start: Column | str, end: Column | str) -> Column:
    return minutes_between(start, end) / F.lit(60.0)


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing white space, Unicode space separators included."""
    return F.regexp_replace(_col(c), r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")


def canonical_name(c: Column | str) -> Column:
    """Trimmed, accent-free, lower-case form of a name.

    Composed and decomposed accents give the same result, as do case and
    surrounding white space.
    """
    stripped = F.regexp_replace(strip_space(c), r"\p{M}+", "")
    return F.lower(F.translate(stripped, ACCENTED_LETTERS, BASE_LETTERS))


def plain_decimal_text(c: Column | str) -> Column:
    """Text of a double in plain decimal notation, never scientific.

    Spark prints doubles with the shortest digits that read back exactly, but
    switches to ``1.0E-5`` style outside [1e-3, 1e7).  Such text is rewritten
    with the same digits, so the value still reads back exactly.
    """
    s = _col(c).cast("string")
    sign = F.regexp_extract(s, _SCI, 1)
    lead = F.regexp_extract(s, _SCI, 2)
    frac = F.regexp_extract(s, _SCI, 3)
    exp = F.regexp_extract(s, _SCI, 4)
    e = F.when(exp == F.lit(""), F.lit(0)).otherwise(exp.cast("int"))
    digits = F.concat(lead, F.regexp_replace(frac, "0+$", ""))
    ndig = F.length(digits)
    negative_exp = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -e - 1), digits)
    whole = F.concat(sign, digits, F.repeat(F.lit("0"), e + 1 - ndig), F.lit(".0"))
    split = F.concat(sign, F.left(digits, e + 1), F.lit("."), F.right(digits, ndig - e - 1))
    return (
        F.when(~s.rlike(_SCI), s)
        .when(e < 0, negative_exp)
        .when(e + 1 >= ndig, whole)
        .otherwise(split)
    )


def is_misdecoded(c: Column | str) -> Column:
    """Whether a text is UTF-8 that was read as if each byte were one character, such as ``Ã§`` for ``ç``."""
    text = _col(c)
    possible = text.rlike(r"[^\x{00}-\x{7F}]") & ~text.rlike(r"[^\x{00}-\x{FF}]")
    return F.coalesce(F.when(possible, F.is_valid_utf8(F.encode(text, "ISO-8859-1").cast("string"))), F.lit(False))


def repair_misdecoded(c: Column | str) -> Column:
    """The text that was meant where :func:`is_misdecoded` holds, any other text unchanged."""
    text = _col(c)
    return F.when(is_misdecoded(text), F.encode(text, "ISO-8859-1").cast("string")).otherwise(text)
