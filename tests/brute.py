"""Plain-Python statements of order-dependent reports, used as expected results in tests."""

from __future__ import annotations

import datetime as dt
import re

ISO = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}")


def parse_time(s):
    if s is None or not ISO.match(s):
        return None
    try:
        return dt.datetime.fromisoformat(s).replace(tzinfo=None)
    except ValueError:
        return None


def latest_versions(rows):
    """Newest record per (flight_no, scheduled_dep); ties broken by the remaining fields."""
    best = {}
    for r in rows:
        if r["flight_no"] is None or parse_time(r["scheduled_dep"]) is None:
            continue
        k = (r["flight_no"], r["scheduled_dep"])
        rank = (r["received_at"], tuple((v is not None, v) for c, v in r.items() if c != "received_at"))
        if k not in best or rank > best[k][0]:
            best[k] = (rank, r)
    return [v[1] for v in best.values()]


def late_streaks(rows):
    by_flight = {}
    for r in latest_versions(rows):
        if r["status"] is None or "Cancelado" in r["status"]:
            continue
        s, a = parse_time(r["scheduled_dep"]), parse_time(r["actual_dep"])
        by_flight.setdefault(r["flight_no"], []).append((s, r["scheduled_dep"], a is not None and a > s))
    out = {}
    for f, deps in by_flight.items():
        deps.sort()
        best = run = late = 0
        for _, _, is_late in deps:
            run = run + 1 if is_late else 0
            late += is_late
            best = max(best, run)
        out[f] = (len(deps), late, best)
    return out
