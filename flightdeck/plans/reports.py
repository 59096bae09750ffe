"""Flight-operations reports.

Every report is a function from a normalized flights DataFrame (see
:func:`flightdeck.sources.tables.normalize_flights`) to a DataFrame, so reports
chain with ``DataFrame.transform`` and never collect to the driver.  Defaults
are the service's business constants: home country ``Brasil``, unknown-airline
marker ``NAO INFORMADO``, cancelled marker ``Cancelado`` and missing-reason
marker ``NA``.

Punctuality compares parsed timestamps.  A flight whose time cannot be read is
in no punctuality bucket but still counts as a flight.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightdeck import schema as S
from flightdeck.functions import predicates as P
from flightdeck.functions.parsing import parse_time
from flightdeck.functions.text import (
    clock_time,
    minutes_between,
    month_label,
    month_of,
    percent,
    ratio,
    reason_prefix,
    term,
    year_of,
)
from flightdeck.operators.aggregates import (
    month_by_year,
    punctuality_aggs,
    sort_by,
    top_k,
    unpivot_years,
    with_total,
)
from flightdeck.operators.approx import approx_percentiles, distinct_count, heavy_hitters
from flightdeck.operators.clustering import weighted_kmeans
from flightdeck.operators.modeling import cancellation_forecast as forecast_from_monthly
from flightdeck.operators.modeling import monthly_cancellations, score_late_departures
from flightdeck.operators.network import hub_scores
from flightdeck.operators.sequences import longest_runs, rolling_day_counts
from flightdeck.operators.versions import latest_version


def _flag(cond):
    return F.coalesce(cond, F.lit(False))


def _reporting_departures(flights: DataFrame, home: str, unknown: str, marker: str) -> DataFrame:
    """Foreign-bound, non-cancelled departures of known airlines."""
    return flights.where(P.foreign_dest(home) & P.known_carrier(unknown) & P.not_cancelled(marker))


# ---------------------------------------------------------------- punctuality


def carrier_punctuality(
    flights: DataFrame,
    home: str = S.HOME_COUNTRY,
    unknown: str = S.UNKNOWN_CARRIER,
    marker: str = S.CANCELLED,
) -> DataFrame:
    """On-time, early and late counts and service level of every qualifying airline."""
    return _reporting_departures(flights, home, unknown, marker).groupBy("carrier").agg(*punctuality_aggs())


def service_level(
    flights: DataFrame,
    worst: bool = True,
    k: int = 10,
    home: str = S.HOME_COUNTRY,
    unknown: str = S.UNKNOWN_CARRIER,
    marker: str = S.CANCELLED,
) -> DataFrame:
    """The ``k`` airlines with the lowest (``worst``) or highest service level.

    Ties are broken by airline name, ascending.
    """
    return rank_service_levels(carrier_punctuality(flights, home, unknown, marker), worst, k)


def rank_service_levels(airlines: DataFrame, worst: bool = True, k: int = 10) -> DataFrame:
    """The ``k`` lowest or highest service levels of a :func:`carrier_punctuality` table."""
    return top_k(airlines, "service_level", ["carrier"], k=k, ascending=worst)


def route_punctuality(flights: DataFrame, marker: str = S.CANCELLED) -> DataFrame:
    """Punctuality of every origin-destination airport pair, non-cancelled departures."""
    return flights.where(P.not_cancelled(marker)).groupBy("origin_airport", "dest_airport").agg(*punctuality_aggs())


def carrier_monthly_service_level(
    flights: DataFrame,
    home: str = S.HOME_COUNTRY,
    unknown: str = S.UNKNOWN_CARRIER,
    marker: str = S.CANCELLED,
) -> DataFrame:
    """Punctuality of every airline per scheduled year and month."""
    return (
        _reporting_departures(flights, home, unknown, marker)
        .groupBy(
            "carrier",
            year_of("scheduled_dep").alias("year"),
            month_of("scheduled_dep").alias("month"),
        )
        .agg(*punctuality_aggs())
    )


def carrier_rank_by_month(
    flights: DataFrame,
    home: str = S.HOME_COUNTRY,
    unknown: str = S.UNKNOWN_CARRIER,
    marker: str = S.CANCELLED,
) -> DataFrame:
    """Rank airlines by service level within each scheduled year and month.

    The ranking window runs over the aggregated (year, month, carrier) table,
    whose size is bounded by months times airlines, not by the flight count.
    """
    monthly = carrier_monthly_service_level(flights, home, unknown, marker).where(
        F.col("year").isNotNull()
    )
    w = Window.partitionBy("year", "month").orderBy(
        F.col("service_level").desc_nulls_last(), F.col("carrier").asc_nulls_first()
    )
    return monthly.select(
        "year", "month", "carrier", "service_level", "flights", F.row_number().over(w).alias("rank")
    )


def weekday_service_level(
    flights: DataFrame,
    home: str = S.HOME_COUNTRY,
    unknown: str = S.UNKNOWN_CARRIER,
    marker: str = S.CANCELLED,
) -> DataFrame:
    """Punctuality by ISO day of week of the scheduled time (1 Monday .. 7 Sunday)."""
    weekday = (F.weekday(clock_time("scheduled_dep")) + F.lit(1)).alias("weekday")
    return _reporting_departures(flights, home, unknown, marker).groupBy(weekday).agg(*punctuality_aggs())


def delay_minutes_by_carrier(flights: DataFrame, marker: str = S.CANCELLED) -> DataFrame:
    """Count, mean and maximum delay in minutes of each airline's late departures."""
    delay = minutes_between("scheduled_dep", "actual_dep")
    return (
        flights.where(P.not_cancelled(marker) & P.late())
        .groupBy("carrier")
        .agg(
            F.count(F.lit(1)).alias("late_flights"),
            F.avg(delay).alias("avg_delay_min"),
            F.max(delay).alias("max_delay_min"),
        )
    )


def hourly_departure_profile(flights: DataFrame, marker: str = S.CANCELLED) -> DataFrame:
    """Departures, cancellations and late departures by scheduled hour of day."""
    return flights.groupBy(F.hour(clock_time("scheduled_dep")).alias("hour")).agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(P.is_cancelled_flag(marker)).alias("cancelled"),
        F.count_if(_flag(P.not_cancelled(marker) & P.late())).alias("late"),
    )


# ------------------------------------------------------------------- reasons


def delay_reasons(
    flights: DataFrame,
    baseline_year: int | None = S.BASELINE_YEAR,
    exclude_year: int = S.EXCLUDED_YEAR,
    width: int = S.REASON_WIDTH,
    k: int = 10,
    home: str = S.HOME_COUNTRY,
    unknown: str = S.UNKNOWN_CARRIER,
    marker: str = S.CANCELLED,
    missing: str = S.NO_REASON,
) -> DataFrame:
    """Commonest reasons for late foreign-bound departures against a baseline.

    Base rows are late, foreign-bound departures of known airlines with a
    recorded reason.  Counted rows are base rows that are not cancelled and
    not scheduled in ``exclude_year``; they are grouped by the reason cut to
    ``width`` characters, so reasons sharing that prefix merge.  The baseline is
    the number of base rows scheduled in ``baseline_year``, cancelled ones
    included, so a percentage can exceed 100.  With ``baseline_year=None`` the
    baseline is the number of counted rows and percentages are true shares.

    Both counts come from one grouped pass; the baseline is a one-row sum of
    that (already small) grouped table, attached as a scalar subquery.
    """
    base = flights.where(
        P.foreign_dest(home) & P.known_carrier(unknown) & P.has_reason(missing) & P.late()
    )
    counted = _flag(P.not_cancelled(marker) & P.not_in_year(exclude_year))
    in_baseline = counted if baseline_year is None else _flag(P.in_year(baseline_year))
    grouped = base.groupBy(reason_prefix("reason", width).alias("reason")).agg(
        F.count_if(counted).alias("flights"),
        F.count_if(in_baseline).alias("_baseline_rows"),
    )
    # Both uses of the grouped counts keep both columns (the second condition
    # of each filter always holds), so the two branches share one partial
    # aggregate and Spark scans the flights once and reuses that shuffle.
    both = (F.col("flights") >= 0) & (F.col("_baseline_rows") >= 0)
    baseline = grouped.where(both).agg(
        F.coalesce(F.sum("_baseline_rows"), F.lit(0)).cast("bigint").alias("baseline")
    )
    counted_groups = grouped.where(both & (F.col("flights") > 0)).drop("_baseline_rows")
    result = with_total(counted_groups, baseline).select(
        "reason", "baseline", "flights", percent("flights", "baseline").alias("pct_of_baseline")
    )
    return top_k(result, "flights", ["reason"], k=k)


def reasons_in_year(
    flights: DataFrame,
    year: int = S.BASELINE_YEAR,
    k: int = 10,
    home: str = S.HOME_COUNTRY,
    unknown: str = S.UNKNOWN_CARRIER,
    marker: str = S.CANCELLED,
    missing: str = S.NO_REASON,
) -> DataFrame:
    """Commonest full-length reasons of one year's foreign-bound departures, late or not."""
    rows = _reporting_departures(flights, home, unknown, marker).where(
        P.has_reason(missing) & P.in_year(year)
    )
    counts = rows.groupBy("reason").agg(F.count(F.lit(1)).alias("flights"))
    return top_k(counts, "flights", ["reason"], k=k)


def reason_prefix_groups(flights: DataFrame, width: int = S.REASON_WIDTH, missing: str = S.NO_REASON) -> DataFrame:
    """Which distinct reasons merge when cut to ``width`` characters, with row counts."""
    return (
        flights.where(P.has_reason(missing))
        .groupBy(reason_prefix("reason", width).alias("reason_prefix"))
        .agg(
            F.count_distinct("reason").alias("variants"),
            F.count(F.lit(1)).alias("flights"),
        )
    )


def reason_share_by_year(
    flights: DataFrame,
    width: int = S.REASON_WIDTH,
    home: str = S.HOME_COUNTRY,
    unknown: str = S.UNKNOWN_CARRIER,
    marker: str = S.CANCELLED,
    missing: str = S.NO_REASON,
) -> DataFrame:
    """Each truncated reason's share of its scheduled year's counted late departures.

    Year totals come from the grouped table; there are at most 10,000 of them
    (four-digit years), so the join to them is a bounded broadcast.
    """
    rows = _reporting_departures(flights, home, unknown, marker).where(P.has_reason(missing) & P.late())
    grouped = rows.groupBy(
        year_of("scheduled_dep").alias("year"), reason_prefix("reason", width).alias("reason_prefix")
    ).agg(F.count(F.lit(1)).alias("flights"))
    year_totals = grouped.groupBy("year").agg(F.sum("flights").alias("_year_flights"))
    return grouped.join(F.broadcast(year_totals), "year").select(
        "year", "reason_prefix", "flights", ratio("flights", "_year_flights").alias("share")
    )


def late_departures_with_baseline(
    raw: DataFrame,
    year: int = S.BASELINE_YEAR,
    home: str = S.HOME_COUNTRY,
    unknown: str = S.UNKNOWN_CARRIER,
    missing: str = S.NO_REASON,
) -> DataFrame:
    """Late foreign-bound departures with a reason, each with the year's count of them.

    Works on raw records and returns them unchanged plus ``baseline``.
    """
    sched = parse_time("scheduled_dep")
    rows = raw.where(
        P.foreign_dest(home)
        & P.known_carrier(unknown)
        & P.has_reason(missing)
        & P.late(parse_time("actual_dep"), sched)
    )
    baseline = rows.agg(F.count_if(_flag(P.in_year(year, sched))).alias("baseline"))
    return with_total(rows, baseline)


# ------------------------------------------------------------------- volumes


def cancellation_rate_by_carrier(flights: DataFrame, marker: str = S.CANCELLED) -> DataFrame:
    """Share of each airline's departures that were cancelled."""
    return flights.groupBy("carrier").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(P.is_cancelled_flag(marker)).alias("cancelled"),
        ratio(F.count_if(P.is_cancelled_flag(marker)), F.count(F.lit(1))).alias("cancel_rate"),
    )


def carrier_status_counts(flights: DataFrame) -> DataFrame:
    """Departure count of every (airline text, status text) pair as written."""
    return flights.groupBy("carrier", "status").agg(F.count(F.lit(1)).alias("flights"))


def departures_by_year_month(flights: DataFrame, marker: str = S.CANCELLED) -> DataFrame:
    """Departures and cancellations per scheduled year and month, all routes."""
    return flights.groupBy(
        year_of("scheduled_dep").alias("year"), month_of("scheduled_dep").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(P.is_cancelled_flag(marker)).alias("cancelled"),
    )


def outbound_cancellation_share_by_month(
    flights: DataFrame, home: str = S.HOME_COUNTRY, marker: str = S.CANCELLED
) -> DataFrame:
    """Share of outbound flights cancelled per scheduled year and month label."""
    cancelled = F.count_if(P.is_cancelled_flag(marker))
    flights_n = F.count(F.lit(1))
    return (
        flights.where(P.outbound(home))
        .groupBy(year_of("scheduled_dep").alias("year"), month_label("scheduled_dep").alias("month"))
        .agg(
            flights_n.alias("flights"),
            cancelled.alias("cancelled"),
            ratio(cancelled, flights_n).alias("cancel_share"),
        )
    )


def cancellations_by_month(
    flights: DataFrame,
    years: Iterable[int] = S.REPORT_YEARS,
    home: str = S.HOME_COUNTRY,
    marker: str = S.CANCELLED,
) -> DataFrame:
    """Cancelled outbound flights per month label, one count column per year."""
    rows = flights.where(P.outbound(home) & P.cancelled(marker))
    return sort_by(month_by_year(rows, "scheduled_dep", years), "month")


def flights_by_month(
    flights: DataFrame, years: Iterable[int] = S.REPORT_YEARS, home: str = S.HOME_COUNTRY
) -> DataFrame:
    """All outbound flights, cancelled included, per month label and year."""
    return sort_by(month_by_year(flights.where(P.outbound(home)), "scheduled_dep", years), "month")


def monthly_series(wide: DataFrame, years: Iterable[int] = S.REPORT_YEARS) -> DataFrame:
    """Long form of a month-by-year report: one ``(month, year, flights)`` row per cell."""
    return unpivot_years(wide, years, "month")


def flight_totals(
    flights: DataFrame,
    home: str = S.HOME_COUNTRY,
    unknown: str = S.UNKNOWN_CARRIER,
    marker: str = S.CANCELLED,
    missing: str = S.NO_REASON,
) -> DataFrame:
    """One row: record count and the count passing each basic test of the reports."""
    return flights.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(_flag(P.foreign_dest(home))).alias("foreign_bound"),
        F.count_if(_flag(P.outbound(home))).alias("outbound"),
        F.count_if(_flag(P.known_carrier(unknown))).alias("known_carrier"),
        F.count_if(P.is_cancelled_flag(marker)).alias("cancelled"),
        F.count_if(_flag(P.late())).alias("late"),
        F.count_if(_flag(P.has_reason(missing))).alias("with_reason"),
    )


# -------------------------------------------------------------- destinations


def _foreign_known(flights: DataFrame, home: str, unknown: str) -> DataFrame:
    return flights.where(P.foreign_dest(home) & P.known_carrier(unknown))


def destination_points(
    flights: DataFrame, home: str = S.HOME_COUNTRY, unknown: str = S.UNKNOWN_CARRIER
) -> DataFrame:
    """One coordinate pair per foreign-bound departure of a known airline (a multiset)."""
    return _foreign_known(flights, home, unknown).select("dest_lat", "dest_lon")


def valid_points(flights: DataFrame, home: str = S.HOME_COUNTRY, unknown: str = S.UNKNOWN_CARRIER) -> DataFrame:
    """Destination points with latitude in [-90, 90] and longitude in [-180, 180]."""
    return destination_points(flights, home, unknown).where(
        F.col("dest_lat").between(-90.0, 90.0) & F.col("dest_lon").between(-180.0, 180.0)
    )


def destination_density(
    flights: DataFrame,
    cell_deg: float = 1.0,
    home: str = S.HOME_COUNTRY,
    unknown: str = S.UNKNOWN_CARRIER,
) -> DataFrame:
    """Heat-map grid: departures per ``cell_deg`` latitude/longitude cell."""
    cell = F.lit(float(cell_deg))
    return (
        valid_points(flights, home, unknown)
        .groupBy(
            F.floor(F.col("dest_lat") / cell).cast("bigint").alias("lat_cell"),
            F.floor(F.col("dest_lon") / cell).cast("bigint").alias("lon_cell"),
        )
        .agg(F.count(F.lit(1)).alias("flights"))
    )


def destination_terms(
    flights: DataFrame, home: str = S.HOME_COUNTRY, unknown: str = S.UNKNOWN_CARRIER
) -> DataFrame:
    """Word-cloud data: departures per destination term and weight against the commonest."""
    counts = _foreign_known(flights, home, unknown).groupBy(term("dest_country").alias("term")).agg(
        F.count(F.lit(1)).alias("flights")
    )
    largest = counts.agg(F.max("flights").alias("_largest"))
    return with_total(counts, largest).select("term", "flights", ratio("flights", "_largest").alias("weight"))


def destination_country_year_counts(
    flights: DataFrame, home: str = S.HOME_COUNTRY, unknown: str = S.UNKNOWN_CARRIER
) -> DataFrame:
    """Foreign-bound departures of known airlines per destination term and scheduled year."""
    return (
        _foreign_known(flights, home, unknown)
        .groupBy(term("dest_country").alias("term"), year_of("scheduled_dep").alias("year"))
        .agg(F.count(F.lit(1)).alias("flights"))
    )


def top_destinations_per_carrier(
    flights: DataFrame, k: int = 3, home: str = S.HOME_COUNTRY, unknown: str = S.UNKNOWN_CARRIER
) -> DataFrame:
    """Each airline's ``k`` commonest foreign destination terms, ties by term.

    Counting first means the ranking window sees one row per (airline, term),
    so a dominant airline does not put its raw rows into one task.
    """
    counts = _foreign_known(flights, home, unknown).groupBy("carrier", term("dest_country").alias("term")).agg(
        F.count(F.lit(1)).alias("flights")
    )
    w = Window.partitionBy("carrier").orderBy(F.col("flights").desc(), F.col("term").asc_nulls_first())
    return (
        counts.select("carrier", "term", "flights", F.row_number().over(w).alias("rank"))
        .where(F.col("rank") <= k)
        .select("carrier", "rank", "term", "flights")
    )


def airport_traffic_by_country(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Departures per destination country (from the airport list) and year.

    Flights are counted per (airport code, year) before the join, so the join
    sees one row per airport and year rather than one per flight.
    """
    per_airport = flights.groupBy("dest_airport", year_of("scheduled_dep").alias("year")).agg(
        F.count(F.lit(1)).alias("flights")
    )
    ref = airports.select(F.col("airport_code").alias("dest_airport"), "country")
    return (
        per_airport.join(ref, "dest_airport")
        .groupBy("country", "year")
        .agg(F.sum("flights").cast("bigint").alias("flights"))
    )


# ------------------------------------------------------------ order-dependent


def rolling_cancellation_rate(flights: DataFrame, days: int = 7, marker: str = S.CANCELLED) -> DataFrame:
    """Rolling ``days``-day cancellation rate of every airline for each day it flew.

    Flights are first counted per (airline, day); the rolling window then runs
    over those daily counts, so its partitions hold days, not flights.
    """
    daily = (
        flights.where(F.col("carrier").isNotNull() & clock_time("scheduled_dep").isNotNull())
        .groupBy("carrier", F.to_date(clock_time("scheduled_dep")).alias("day"))
        .agg(
            F.count(F.lit(1)).alias("flights"),
            F.count_if(P.is_cancelled_flag(marker)).alias("cancelled"),
        )
    )
    rolled = rolling_day_counts(daily, "carrier", "day", ["flights", "cancelled"], days=days)
    return rolled.select(
        "carrier",
        "day",
        "flights_7d",
        "cancelled_7d",
        ratio("cancelled_7d", "flights_7d").alias("cancel_rate_7d"),
    )


def late_streaks_by_flight(raw: DataFrame, marker: str = S.CANCELLED) -> DataFrame:
    """Longest run of consecutive late departures per flight number, on current records.

    The current record of each (flight number, scheduled time) is the latest
    published one.  Cancelled records and records without a status are skipped;
    any other departure that was not late breaks a run.
    """
    # Only the columns the streaks need go through the (sort-based) version
    # aggregate, which keeps its rows narrow.
    needed = raw.select("flight_no", "scheduled_dep", "actual_dep", "status", "received_at")
    current = latest_version(needed)
    departures = current.where(F.col("status").isNotNull() & ~P.cancelled(marker))
    sched = parse_time("scheduled_dep")
    runs = longest_runs(
        departures,
        key="flight_no",
        order=[sched, F.col("scheduled_dep")],
        segment=F.to_date(sched),
        flag=P.late(parse_time("actual_dep"), sched),
    )
    return runs.select(
        "flight_no",
        F.col("rows").alias("departures"),
        F.col("flagged").alias("late"),
        F.col("longest_run").alias("longest_late_streak"),
    )


# ------------------------------------------------------------- approximations


def approx_delay_percentiles_by_carrier(flights: DataFrame, marker: str = S.CANCELLED) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile delay minutes of late departures per airline."""
    late_rows = flights.where(P.not_cancelled(marker) & P.late())
    return approx_percentiles(
        late_rows, "carrier", minutes_between("scheduled_dep", "actual_dep"), count_name="late_flights"
    )


def approx_distinct_routes_by_carrier(flights: DataFrame) -> DataFrame:
    """Distinct origin-destination airport pairs per airline (counted exactly; see ``distinct_count``)."""
    rows = flights.where(F.col("origin_airport").isNotNull() & F.col("dest_airport").isNotNull())
    return distinct_count(
        rows, "carrier", ["origin_airport", "dest_airport"], count_name="flights", distinct_name="routes"
    )


def approx_top_destinations(
    flights: DataFrame, share: float = 0.01, home: str = S.HOME_COUNTRY, unknown: str = S.UNKNOWN_CARRIER
) -> DataFrame:
    """Destination terms holding at least ``share`` of foreign-bound departures."""
    return heavy_hitters(_foreign_known(flights, home, unknown), term("dest_country"), share, name="term")


# ------------------------------------------------------------------- models


def destination_hotspots(
    flights: DataFrame, k: int = 8, home: str = S.HOME_COUNTRY, unknown: str = S.UNKNOWN_CARRIER
) -> DataFrame:
    """Group distinct destination points into ``k`` hot spots with flight-weighted centres."""
    points = valid_points(flights, home, unknown).groupBy(
        F.col("dest_lat").alias("lat"), F.col("dest_lon").alias("lon")
    ).agg(F.count(F.lit(1)).alias("w"))
    clustered = weighted_kmeans(points, k=k)
    return clustered.select(
        F.col("lat").alias("dest_lat"),
        F.col("lon").alias("dest_lon"),
        F.col("w").cast("bigint").alias("flights"),
        "cluster",
        "center_lat",
        "center_lon",
    )


def late_departure_model(flights: DataFrame, marker: str = S.CANCELLED) -> DataFrame:
    """Train a late-departure model from airline, route, month and hour and score every departure."""
    return score_late_departures(flights, marker)


def cancellation_forecast(
    flights: DataFrame, history_months: int | None = None, home: str = S.HOME_COUNTRY, marker: str = S.CANCELLED
) -> DataFrame:
    """Next month's cancelled outbound flights per airline, from a linear trend of its monthly history."""
    monthly = monthly_cancellations(flights, P.is_cancelled_flag(marker), P.outbound(home))
    return forecast_from_monthly(monthly, history_months)


# ---------------------------------------------------------- further analyses


def route_delay_minutes(flights: DataFrame, marker: str = S.CANCELLED) -> DataFrame:
    """Count, mean and maximum delay in minutes of late departures per origin-destination pair."""
    delay = minutes_between("scheduled_dep", "actual_dep")
    return (
        flights.where(P.not_cancelled(marker) & P.late())
        .groupBy("origin_airport", "dest_airport")
        .agg(
            F.count(F.lit(1)).alias("late_flights"),
            F.avg(delay).alias("avg_delay_min"),
            F.max(delay).alias("max_delay_min"),
        )
    )


def carrier_reason_matrix(
    flights: DataFrame,
    width: int = S.REASON_WIDTH,
    home: str = S.HOME_COUNTRY,
    unknown: str = S.UNKNOWN_CARRIER,
    marker: str = S.CANCELLED,
    missing: str = S.NO_REASON,
) -> DataFrame:
    """Late foreign-bound departures per airline and truncated reason, with the reason's share of the airline."""
    rows = _reporting_departures(flights, home, unknown, marker).where(P.has_reason(missing) & P.late())
    cells = rows.groupBy("carrier", reason_prefix("reason", width).alias("reason_prefix")).agg(
        F.count(F.lit(1)).alias("flights")
    )
    per_carrier = cells.groupBy("carrier").agg(F.sum("flights").alias("_carrier_flights"))
    return cells.join(per_carrier, "carrier").select(
        "carrier", "reason_prefix", "flights", ratio("flights", "_carrier_flights").alias("share")
    )


def publication_lag_by_carrier(flights: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """How long after departure each airline's records are published, per scheduled month.

    ``records`` counts records with a readable scheduled time; ``median_lag_hours``
    and ``p90_lag_hours`` are approximate percentiles (rank error at most
    ``1 / accuracy`` of the group) of the hours from scheduled departure to
    publication; ``late_published`` counts records published more than seven
    days after departure.
    """
    lag = minutes_between("scheduled_dep", "received_at") / F.lit(60.0)
    rows = flights.where(clock_time("scheduled_dep").isNotNull())
    q = F.percentile_approx(lag, [0.5, 0.9], accuracy)
    agg = rows.groupBy("carrier", F.trunc(F.to_date(clock_time("scheduled_dep")), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("records"),
        q.alias("_q"),
        F.count_if(lag > F.lit(24.0 * 7)).alias("late_published"),
    )
    return agg.select(
        "carrier",
        "month",
        "records",
        F.col("_q")[0].alias("median_lag_hours"),
        F.col("_q")[1].alias("p90_lag_hours"),
        "late_published",
    )


def airport_departure_punctuality(flights: DataFrame, marker: str = S.CANCELLED) -> DataFrame:
    """Punctuality of non-cancelled departures per origin airport and scheduled year and month."""
    return (
        flights.where(P.not_cancelled(marker))
        .groupBy("origin_airport", year_of("scheduled_dep").alias("year"), month_of("scheduled_dep").alias("month"))
        .agg(*punctuality_aggs())
    )


def feed_delivery_lag(records: DataFrame, files: DataFrame) -> DataFrame:
    """Per delivered file: its accepted records, their latest scheduled departure, and the delivery lag.

    ``records`` are raw records read from delivered files (with ``file_id``);
    ``lag_hours`` is the time from the latest readable scheduled departure in
    the file to the file's delivery.  Files without records are listed with
    zero records and NULL times.
    """
    per_file = records.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("records"), F.max(parse_time("scheduled_dep")).alias("latest_scheduled")
    )
    return (
        files.select("file_id", "file_name", "delivered_at")
        .join(per_file, "file_id", "left")
        .select(
            "file_id",
            "file_name",
            "delivered_at",
            F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
            "latest_scheduled",
            (minutes_between("latest_scheduled", "delivered_at") / F.lit(60.0)).alias("lag_hours"),
        )
    )


def reason_trend_by_month(
    flights: DataFrame,
    width: int = S.REASON_WIDTH,
    home: str = S.HOME_COUNTRY,
    unknown: str = S.UNKNOWN_CARRIER,
    marker: str = S.CANCELLED,
    missing: str = S.NO_REASON,
) -> DataFrame:
    """Late foreign-bound departures per scheduled month and truncated reason, to see causes rise and fall."""
    rows = _reporting_departures(flights, home, unknown, marker).where(P.has_reason(missing) & P.late())
    return rows.groupBy(
        year_of("scheduled_dep").alias("year"),
        month_of("scheduled_dep").alias("month"),
        reason_prefix("reason", width).alias("reason_prefix"),
    ).agg(F.count(F.lit(1)).alias("flights"))


def arrival_punctuality(legs: DataFrame, carriers: DataFrame) -> DataFrame:
    """How punctually each airline's legs arrive, and how many late departures made up the time on the way."""
    left_late = F.col("actual_dep") > F.col("scheduled_dep")
    arrived = legs.groupBy("carrier_code").agg(
        *punctuality_aggs("actual_arr", "scheduled_arr"),
        F.count_if(left_late).alias("late_departures"),
        F.count_if(left_late & (F.col("actual_arr") <= F.col("scheduled_arr"))).alias("made_up"),
    )
    named = arrived.join(carriers.select("carrier_code", "carrier_name"), "carrier_code", "left")
    return named.select("carrier_code", "carrier_name", *arrived.columns[1:])


def airport_hub_rank(flights: DataFrame, work_dir: str, damping: float = 0.85, marker: str = S.CANCELLED) -> DataFrame:
    """Departures, arrivals and network score of every airport; flights from central airports count for more.

    ``work_dir`` takes the interim tables of :func:`flightdeck.operators.network.hub_scores`.
    """
    flown = flights.where(P.not_cancelled(marker) & F.col("origin_airport").isNotNull() & F.col("dest_airport").isNotNull())
    routes = flown.groupBy(F.col("origin_airport").alias("origin"), F.col("dest_airport").alias("dest")).agg(F.count(F.lit(1)).alias("flights"))
    path = os.path.join(work_dir, "routes")
    routes.write.parquet(path)
    routes = flights.sparkSession.read.parquet(path)
    ends = F.inline(
        F.array(
            F.struct(F.col("origin").alias("place"), F.col("flights").alias("out"), F.lit(0).cast("bigint").alias("in")),
            F.struct(F.col("dest").alias("place"), F.lit(0).cast("bigint").alias("out"), F.col("flights").alias("in")),
        )
    )
    traffic = routes.select(ends).groupBy("place").agg(F.sum("out").alias("departures"), F.sum("in").alias("arrivals"))
    scored = traffic.join(hub_scores(routes, work_dir, damping), "place")
    return scored.select(F.col("place").alias("airport_code"), "departures", "arrivals", "score")


def monthly_figures_revised(records: DataFrame, days: int = 30, marker: str = S.CANCELLED) -> DataFrame:
    """Flights, cancellations and late departures of each month as known ``days`` days after it, and now.

    ``records`` are raw.  Both states of a flight come from one aggregate, in
    which a record is a small number, so that nothing is sorted.
    """
    scheduled, actual = parse_time("scheduled_dep"), parse_time("actual_dep")
    cancelled = F.when(P.is_cancelled_flag(marker), 1).otherwise(0)
    late = F.when(P.not_cancelled(marker) & (actual > scheduled), 2).otherwise(0)
    month = F.trunc(F.to_date(scheduled), "month")
    cutoff = F.date_add(F.add_months(month, 1), days).cast("timestamp_ntz")
    known = records.where(F.col("flight_no").isNotNull() & scheduled.isNotNull()).select(
        "flight_no", "scheduled_dep", "received_at", month.alias("_month"), (cancelled + late).alias("_state"), (F.col("received_at") <= cutoff).alias("_by_then")
    )
    flights = known.groupBy("flight_no", "scheduled_dep", "_month").agg(
        F.max_by("_state", F.when(F.col("_by_then"), F.col("received_at"))).alias("_then"),
        F.max_by("_state", "received_at").alias("_now"),
    )
    figures = [
        figure
        for moment in ("then", "now")
        for figure in (
            F.count(f"_{moment}").alias(f"flights_{moment}"),
            F.count_if(F.col(f"_{moment}").bitwiseAND(1) > 0).alias(f"cancelled_{moment}"),
            F.count_if(F.col(f"_{moment}").bitwiseAND(2) > 0).alias(f"late_{moment}"),
        )
    ]
    return flights.groupBy(F.year("_month").alias("year"), F.month("_month").alias("month")).agg(*figures)
