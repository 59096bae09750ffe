"""Reference SQL (DuckDB dialect) stating what each exact report returns.

Each constant is an independent, row-by-row statement of one report over the
stored tables registered as views under their own names (``flight_legs``,
``airports``, ``carriers``).  The tests run them in DuckDB and compare the
results with the Spark reports.  They share one typed view of the flights,
``f``, written out in :data:`TYPED_FLIGHTS`.
"""

from __future__ import annotations

_ISO = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}"
_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"

RAW_COLUMNS = (
    "flight_no, carrier, scheduled_dep, actual_dep, status, reason, origin_airport, origin_country, "
    "dest_airport, dest_country, dest_lat, dest_lon, received_at"
)

# Typed flights with one flag per report predicate.
TYPED_FLIGHTS = f"""
WITH f AS (
  SELECT *,
    CASE WHEN regexp_matches(scheduled_dep, '{_ISO}') THEN try_cast(scheduled_dep AS TIMESTAMP) END AS sched,
    CASE WHEN regexp_matches(actual_dep, '{_ISO}') THEN try_cast(actual_dep AS TIMESTAMP) END AS actual,
    CASE WHEN regexp_matches(dest_lat, '{_DECIMAL}') THEN CAST(dest_lat AS DOUBLE) END AS lat,
    CASE WHEN regexp_matches(dest_lon, '{_DECIMAL}') THEN CAST(dest_lon AS DOUBLE) END AS lon,
    coalesce(NOT starts_with(lower(dest_country), 'brasil'), false) AS is_foreign,
    coalesce(contains(upper(origin_country), 'BRASIL') AND NOT contains(upper(dest_country), 'BRASIL'), false)
      AS is_outbound,
    coalesce(carrier <> 'NAO INFORMADO', false) AS is_known,
    coalesce(status <> 'Cancelado', false) AS is_not_cancelled,
    coalesce(contains(status, 'Cancelado'), false) AS is_cancelled,
    coalesce(reason <> 'NA', false) AS has_reason
  FROM flight_legs
), t AS (
  SELECT *, coalesce(actual > sched, false) AS is_late FROM f
)
"""

_PUNCTUALITY = """
  count(*) FILTER (WHERE actual = sched) AS on_time,
  count(*) FILTER (WHERE actual < sched) AS early,
  count(*) FILTER (WHERE actual > sched) AS late,
  (count(*) FILTER (WHERE actual = sched) + count(*) FILTER (WHERE actual < sched))::DOUBLE / count(*)
    AS service_level,
  count(*) AS flights
"""

_REPORTING = "is_foreign AND is_known AND is_not_cancelled"

CARRIER_PUNCTUALITY_SQL = f"""{TYPED_FLIGHTS}
SELECT carrier, {_PUNCTUALITY} FROM t WHERE {_REPORTING} GROUP BY carrier
"""

SERVICE_LEVEL_WORST_SQL = f"""{TYPED_FLIGHTS}
SELECT carrier, {_PUNCTUALITY} FROM t WHERE {_REPORTING} GROUP BY carrier
ORDER BY service_level ASC, carrier ASC LIMIT 10
"""

SERVICE_LEVEL_BEST_SQL = f"""{TYPED_FLIGHTS}
SELECT carrier, {_PUNCTUALITY} FROM t WHERE {_REPORTING} GROUP BY carrier
ORDER BY service_level DESC, carrier ASC LIMIT 10
"""

ROUTE_PUNCTUALITY_SQL = f"""{TYPED_FLIGHTS}
SELECT origin_airport, dest_airport, {_PUNCTUALITY} FROM t WHERE is_not_cancelled
GROUP BY origin_airport, dest_airport
"""

CARRIER_MONTHLY_SERVICE_LEVEL_SQL = f"""{TYPED_FLIGHTS}
SELECT carrier, CAST(year(sched) AS INTEGER) AS year, CAST(month(sched) AS INTEGER) AS month, {_PUNCTUALITY}
FROM t WHERE {_REPORTING} GROUP BY ALL
"""

CARRIER_RANK_BY_MONTH_SQL = f"""{TYPED_FLIGHTS}
, m AS (
  SELECT CAST(year(sched) AS INTEGER) AS year, CAST(month(sched) AS INTEGER) AS month, carrier,
         (count(*) FILTER (WHERE actual <= sched))::DOUBLE / count(*) AS service_level, count(*) AS flights
  FROM t WHERE {_REPORTING} AND sched IS NOT NULL GROUP BY ALL
)
SELECT year, month, carrier, service_level, flights,
       CAST(row_number() OVER (PARTITION BY year, month ORDER BY service_level DESC, carrier ASC) AS INTEGER) AS rank
FROM m
"""

WEEKDAY_SERVICE_LEVEL_SQL = f"""{TYPED_FLIGHTS}
SELECT CAST(isodow(sched) AS INTEGER) AS weekday, {_PUNCTUALITY} FROM t WHERE {_REPORTING} GROUP BY ALL
"""

DELAY_MINUTES_BY_CARRIER_SQL = f"""{TYPED_FLIGHTS}
SELECT carrier, count(*) AS late_flights,
       avg(date_diff('microsecond', sched, actual) / 60000000.0) AS avg_delay_min,
       max(date_diff('microsecond', sched, actual) / 60000000.0) AS max_delay_min
FROM t WHERE is_not_cancelled AND is_late GROUP BY carrier
"""

HOURLY_DEPARTURE_PROFILE_SQL = f"""{TYPED_FLIGHTS}
SELECT CAST(hour(sched) AS INTEGER) AS hour, count(*) AS flights,
       count(*) FILTER (WHERE is_cancelled) AS cancelled,
       count(*) FILTER (WHERE is_not_cancelled AND is_late) AS late
FROM t GROUP BY ALL
"""


def _delay_reasons(true_share: bool) -> str:
    baseline_rows = "counted" if true_share else "base WHERE year(sched) = 2017"
    return f"""{TYPED_FLIGHTS}
, base AS (SELECT * FROM t WHERE is_foreign AND is_known AND has_reason AND is_late)
, counted AS (SELECT left(reason, 40) AS reason FROM base WHERE is_not_cancelled AND year(sched) <> 2020)
, b AS (SELECT count(*) AS baseline FROM {baseline_rows})
SELECT reason, b.baseline, count(*) AS flights, count(*)::DOUBLE / nullif(b.baseline, 0) * 100 AS pct_of_baseline
FROM counted, b GROUP BY reason, b.baseline
ORDER BY flights DESC, reason ASC LIMIT 10
"""


DELAY_REASONS_SQL = _delay_reasons(False)
DELAY_REASONS_TRUE_SHARE_SQL = _delay_reasons(True)

REASONS_IN_YEAR_SQL = f"""{TYPED_FLIGHTS}
SELECT reason, count(*) AS flights FROM t WHERE {_REPORTING} AND has_reason AND year(sched) = 2017
GROUP BY reason ORDER BY flights DESC, reason ASC LIMIT 10
"""

REASON_PREFIX_GROUPS_SQL = f"""{TYPED_FLIGHTS}
SELECT left(reason, 40) AS reason_prefix, count(DISTINCT reason) AS variants, count(*) AS flights
FROM t WHERE has_reason GROUP BY ALL
"""

REASON_SHARE_BY_YEAR_SQL = f"""{TYPED_FLIGHTS}
, g AS (
  SELECT CAST(year(sched) AS INTEGER) AS year, left(reason, 40) AS reason_prefix, count(*) AS flights
  FROM t WHERE {_REPORTING} AND has_reason AND is_late GROUP BY ALL
)
SELECT year, reason_prefix, flights, flights::DOUBLE / sum(flights) OVER (PARTITION BY year) AS share FROM g
"""

LATE_DEPARTURES_WITH_BASELINE_SQL = f"""{TYPED_FLIGHTS}
, rows AS (SELECT * FROM t WHERE is_foreign AND is_known AND has_reason AND is_late)
SELECT {RAW_COLUMNS}, (SELECT count(*) FROM rows WHERE year(sched) = 2017) AS baseline FROM rows
"""

CANCELLATION_RATE_BY_CARRIER_SQL = f"""{TYPED_FLIGHTS}
SELECT carrier, count(*) AS flights, count(*) FILTER (WHERE is_cancelled) AS cancelled,
       (count(*) FILTER (WHERE is_cancelled))::DOUBLE / count(*) AS cancel_rate
FROM t GROUP BY carrier
"""

CARRIER_STATUS_COUNTS_SQL = """
SELECT carrier, status, count(*) AS flights FROM flight_legs GROUP BY carrier, status
"""

DEPARTURES_BY_YEAR_MONTH_SQL = f"""{TYPED_FLIGHTS}
SELECT CAST(year(sched) AS INTEGER) AS year, CAST(month(sched) AS INTEGER) AS month, count(*) AS flights,
       count(*) FILTER (WHERE is_cancelled) AS cancelled
FROM t GROUP BY ALL
"""

OUTBOUND_CANCELLATION_SHARE_BY_MONTH_SQL = f"""{TYPED_FLIGHTS}
SELECT CAST(year(sched) AS INTEGER) AS year, strftime(sched, '%m') AS month, count(*) AS flights,
       count(*) FILTER (WHERE is_cancelled) AS cancelled,
       (count(*) FILTER (WHERE is_cancelled))::DOUBLE / count(*) AS cancel_share
FROM t WHERE is_outbound GROUP BY ALL
"""


def _month_by_year(where: str) -> str:
    return f"""{TYPED_FLIGHTS}
SELECT strftime(sched, '%m') AS month,
       count(*) FILTER (WHERE year(sched) = 2015) AS y2015,
       count(*) FILTER (WHERE year(sched) = 2016) AS y2016,
       count(*) FILTER (WHERE year(sched) = 2017) AS y2017
FROM t WHERE {where} GROUP BY ALL ORDER BY month ASC NULLS FIRST
"""


CANCELLATIONS_BY_MONTH_SQL = _month_by_year("is_outbound AND is_cancelled")
FLIGHTS_BY_MONTH_SQL = _month_by_year("is_outbound")


def _series(wide_sql: str) -> str:
    return f"""
WITH w AS ({wide_sql.replace("ORDER BY month ASC NULLS FIRST", "")})
SELECT month, 2015 AS year, y2015 AS flights FROM w
UNION ALL SELECT month, 2016, y2016 FROM w
UNION ALL SELECT month, 2017, y2017 FROM w
"""


MONTHLY_FLIGHT_SERIES_SQL = _series(FLIGHTS_BY_MONTH_SQL)
MONTHLY_CANCELLATION_SERIES_SQL = _series(CANCELLATIONS_BY_MONTH_SQL)

FLIGHT_TOTALS_SQL = f"""{TYPED_FLIGHTS}
SELECT count(*) AS rows,
       count(*) FILTER (WHERE is_foreign) AS foreign_bound,
       count(*) FILTER (WHERE is_outbound) AS outbound,
       count(*) FILTER (WHERE is_known) AS known_carrier,
       count(*) FILTER (WHERE is_cancelled) AS cancelled,
       count(*) FILTER (WHERE is_late) AS late,
       count(*) FILTER (WHERE has_reason) AS with_reason
FROM t
"""

DESTINATION_POINTS_SQL = f"""{TYPED_FLIGHTS}
SELECT lat AS dest_lat, lon AS dest_lon FROM t WHERE is_foreign AND is_known
"""

DESTINATION_DENSITY_SQL = f"""{TYPED_FLIGHTS}
SELECT CAST(floor(lat / 1.0) AS BIGINT) AS lat_cell, CAST(floor(lon / 1.0) AS BIGINT) AS lon_cell, count(*) AS flights
FROM t WHERE is_foreign AND is_known AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
GROUP BY ALL
"""

DESTINATION_TERMS_SQL = f"""{TYPED_FLIGHTS}
, c AS (SELECT upper(replace(dest_country, ' ', '_')) AS term, count(*) AS flights
        FROM t WHERE is_foreign AND is_known GROUP BY ALL)
SELECT term, flights, flights::DOUBLE / max(flights) OVER () AS weight FROM c
"""

DESTINATION_COUNTRY_YEAR_COUNTS_SQL = f"""{TYPED_FLIGHTS}
SELECT upper(replace(dest_country, ' ', '_')) AS term, CAST(year(sched) AS INTEGER) AS year, count(*) AS flights
FROM t WHERE is_foreign AND is_known GROUP BY ALL
"""

TOP_DESTINATIONS_PER_CARRIER_SQL = f"""{TYPED_FLIGHTS}
, c AS (SELECT carrier, upper(replace(dest_country, ' ', '_')) AS term, count(*) AS flights
        FROM t WHERE is_foreign AND is_known GROUP BY ALL)
, r AS (SELECT *, CAST(row_number() OVER (PARTITION BY carrier ORDER BY flights DESC, term ASC) AS INTEGER) AS rank
        FROM c)
SELECT carrier, rank, term, flights FROM r WHERE rank <= 3
"""

AIRPORT_TRAFFIC_BY_COUNTRY_SQL = f"""{TYPED_FLIGHTS}
SELECT a.country, CAST(year(t.sched) AS INTEGER) AS year, count(*) AS flights
FROM t JOIN airports a ON t.dest_airport = a.airport_code GROUP BY ALL
"""

ROLLING_CANCELLATION_RATE_SQL = f"""{TYPED_FLIGHTS}
, d AS (
  SELECT carrier, CAST(sched AS DATE) AS day, count(*) AS flights, count(*) FILTER (WHERE is_cancelled) AS cancelled
  FROM t WHERE carrier IS NOT NULL AND sched IS NOT NULL GROUP BY ALL
), w AS (
  SELECT carrier, day,
    CAST(sum(flights) OVER win AS BIGINT) AS flights_7d,
    CAST(sum(cancelled) OVER win AS BIGINT) AS cancelled_7d
  FROM d
  WINDOW win AS (PARTITION BY carrier ORDER BY day RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
)
SELECT carrier, day, flights_7d, cancelled_7d, cancelled_7d::DOUBLE / flights_7d AS cancel_rate_7d FROM w
"""


def _filter(where: str) -> str:
    return f"{TYPED_FLIGHTS}\nSELECT {RAW_COLUMNS} FROM t WHERE {where}\n"


FILTER_FOREIGN_DEST_SQL = _filter("is_foreign")
FILTER_OUTBOUND_SQL = _filter("is_outbound")
FILTER_KNOWN_CARRIER_SQL = _filter("is_known")
FILTER_NOT_CANCELLED_SQL = _filter("is_not_cancelled")
FILTER_CANCELLED_SQL = _filter("is_cancelled")
FILTER_HAS_REASON_SQL = _filter("has_reason")
FILTER_IN_YEAR_SQL = _filter("year(sched) = 2017")
FILTER_NOT_IN_YEAR_SQL = _filter("year(sched) <> 2020")
FILTER_LATE_SQL = _filter("is_late")

DEDUP_EXACT_ROWS_SQL = f"""
SELECT {RAW_COLUMNS}, count(*) AS copies FROM flight_legs GROUP BY ALL
"""

LATEST_FLIGHT_VERSION_SQL = f"""{TYPED_FLIGHTS}
, r AS (SELECT *, row_number() OVER (PARTITION BY flight_no, scheduled_dep ORDER BY received_at DESC) AS rn
        FROM t WHERE flight_no IS NOT NULL AND sched IS NOT NULL)
SELECT {RAW_COLUMNS} FROM r WHERE rn = 1
"""

LATE_PUBLISHED_RECORDS_SQL = f"""{TYPED_FLIGHTS}
SELECT flight_no, carrier, scheduled_dep, received_at,
       date_diff('microsecond', sched, received_at) / 3600000000.0 AS lag_hours
FROM t WHERE date_diff('microsecond', sched, received_at) > 7 * 86400000000
"""



def _unparseable_time(col: str) -> str:
    """Present, not ``NA``, and not an ISO date-time."""
    return (
        f"({col} IS NOT NULL AND {col} <> 'NA' AND NOT coalesce(regexp_matches({col}, '{_ISO}') "
        f"AND try_cast({col} AS TIMESTAMP) IS NOT NULL, false))"
    )


UNPARSEABLE_TIME_ROWS_SQL = f"""
SELECT {RAW_COLUMNS} FROM flight_legs
WHERE {_unparseable_time("scheduled_dep")} OR {_unparseable_time("actual_dep")}
"""

COLUMN_QUALITY_PROFILE_SQL = f"""
WITH p AS (
  SELECT "column", v FROM flight_legs UNPIVOT INCLUDE NULLS (
    v FOR "column" IN (flight_no, carrier, scheduled_dep, actual_dep, status, reason, origin_airport,
                       origin_country, dest_airport, dest_country, dest_lat, dest_lon))
)
SELECT "column", count(*) AS rows, count(*) FILTER (WHERE v IS NULL) AS nulls,
       count(*) FILTER (WHERE v = 'NA') AS na_markers, count(DISTINCT v) AS distinct_values,
       CASE WHEN "column" IN ('scheduled_dep', 'actual_dep')
              THEN count(*) FILTER (WHERE {_unparseable_time("v")})
            WHEN "column" IN ('dest_lat', 'dest_lon')
              THEN count(*) FILTER (WHERE v IS NOT NULL AND v <> 'NA' AND NOT regexp_matches(v, '{_DECIMAL}'))
       END AS unparseable
FROM p GROUP BY "column"
"""

COUNTRY_SPELLING_VARIANTS_SQL = """
SELECT dest_country AS variant, lower(strip_accents(trim(dest_country))) AS canonical, count(*) AS flights
FROM flight_legs WHERE dest_country IS NOT NULL GROUP BY dest_country
"""

UNKNOWN_DESTINATION_AIRPORTS_SQL = """
SELECT dest_airport, count(*) AS flights FROM flight_legs
WHERE dest_airport IS NOT NULL AND dest_airport NOT IN (SELECT airport_code FROM airports)
GROUP BY dest_airport
"""

CARRIER_NAME_RECONCILIATION_SQL = """
WITH c AS (SELECT carrier, count(*) AS flights FROM flight_legs WHERE carrier IS NOT NULL GROUP BY carrier),
     e AS (SELECT carrier_name, min(carrier_code) AS code FROM carriers GROUP BY carrier_name),
     n AS (SELECT upper(carrier_name) AS folded, min(carrier_code) AS code FROM carriers GROUP BY ALL)
SELECT c.carrier,
       CASE WHEN e.code IS NOT NULL THEN 'exact' WHEN n.code IS NOT NULL THEN 'normalized' ELSE 'none' END AS match_kind,
       coalesce(e.code, n.code) AS carrier_code, c.flights
FROM c LEFT JOIN e ON c.carrier = e.carrier_name LEFT JOIN n ON upper(trim(c.carrier)) = n.folded
"""

COORDINATE_MISMATCH_SQL = f"""{TYPED_FLIGHTS}
SELECT t.dest_airport, count(*) AS flights,
       count(*) FILTER (WHERE t.lat IS NULL OR t.lon IS NULL) AS unparsed,
       count(*) FILTER (WHERE t.lat IS NOT NULL AND t.lon IS NOT NULL
                          AND (abs(t.lat - a.lat) > 0.01 OR abs(t.lon - a.lon) > 0.01)) AS mismatched
FROM t JOIN airports a ON t.dest_airport = a.airport_code GROUP BY t.dest_airport
"""

APPROX_TOP_DESTINATIONS_SQL = f"""{TYPED_FLIGHTS}
, c AS (SELECT upper(replace(dest_country, ' ', '_')) AS term, count(*) AS flights
        FROM t WHERE is_foreign AND is_known GROUP BY ALL)
SELECT term, flights FROM c WHERE flights >= 0.01 * (SELECT sum(flights) FROM c)
"""

STREAM_DAILY_DEPARTURES_SQL = f"""{TYPED_FLIGHTS}
SELECT CAST(sched AS DATE) AS day, count(*) AS flights, count(*) FILTER (WHERE is_cancelled) AS cancelled,
       count(*) FILTER (WHERE is_not_cancelled AND is_late) AS late
FROM t WHERE sched IS NOT NULL GROUP BY ALL
"""

STREAM_DEDUP_RECORDS_SQL = f"SELECT DISTINCT {RAW_COLUMNS} FROM flight_legs"

APPROX_DISTINCT_ROUTES_BY_CARRIER_SQL = """
SELECT carrier, count(*) AS flights, count(DISTINCT (origin_airport, dest_airport)) AS routes
FROM flight_legs WHERE origin_airport IS NOT NULL AND dest_airport IS NOT NULL GROUP BY carrier
"""

NORMALIZE_FLIGHTS_SQL = f"""{TYPED_FLIGHTS}
SELECT flight_no, carrier, sched AS scheduled_dep, actual AS actual_dep, status, reason, origin_airport,
       origin_country, dest_airport, dest_country, lat AS dest_lat, lon AS dest_lon, received_at
FROM t
"""

ROUTE_DELAY_MINUTES_SQL = f"""{TYPED_FLIGHTS}
SELECT origin_airport, dest_airport, count(*) AS late_flights,
       avg(date_diff('microsecond', sched, actual) / 60000000.0) AS avg_delay_min,
       max(date_diff('microsecond', sched, actual) / 60000000.0) AS max_delay_min
FROM t WHERE is_not_cancelled AND is_late GROUP BY origin_airport, dest_airport
"""

CARRIER_REASON_MATRIX_SQL = f"""{TYPED_FLIGHTS}
, c AS (
  SELECT carrier, left(reason, 40) AS reason_prefix, count(*) AS flights
  FROM t WHERE {_REPORTING} AND has_reason AND is_late GROUP BY ALL
)
SELECT carrier, reason_prefix, flights, flights::DOUBLE / sum(flights) OVER (PARTITION BY carrier) AS share FROM c
"""

AIRPORT_DEPARTURE_PUNCTUALITY_SQL = f"""{TYPED_FLIGHTS}
SELECT origin_airport, CAST(year(sched) AS INTEGER) AS year, CAST(month(sched) AS INTEGER) AS month, {_PUNCTUALITY}
FROM t WHERE is_not_cancelled GROUP BY ALL
"""

REASON_TREND_BY_MONTH_SQL = f"""{TYPED_FLIGHTS}
SELECT CAST(year(sched) AS INTEGER) AS year, CAST(month(sched) AS INTEGER) AS month, left(reason, 40) AS reason_prefix,
       count(*) AS flights
FROM t WHERE {_REPORTING} AND has_reason AND is_late GROUP BY ALL
"""

ARRIVAL_PUNCTUALITY_SQL = """
SELECT l.carrier_code, any_value(c.carrier_name) AS carrier_name,
       count(*) FILTER (actual_arr = scheduled_arr) AS on_time,
       count(*) FILTER (actual_arr < scheduled_arr) AS early,
       count(*) FILTER (actual_arr > scheduled_arr) AS late,
       (count(*) FILTER (actual_arr <= scheduled_arr))::DOUBLE / count(*) AS service_level,
       count(*) AS flights,
       count(*) FILTER (actual_dep > scheduled_dep) AS late_departures,
       count(*) FILTER (actual_dep > scheduled_dep AND actual_arr <= scheduled_arr) AS made_up
FROM aircraft_legs l LEFT JOIN carriers c ON c.carrier_code = l.carrier_code
GROUP BY l.carrier_code
"""

FLIGHT_VERSION_HISTORY_SQL = f"""{TYPED_FLIGHTS}
, records AS (SELECT DISTINCT {RAW_COLUMNS} FROM t WHERE flight_no IS NOT NULL AND sched IS NOT NULL)
SELECT *, dense_rank() OVER flight AS version,
       min(received_at) OVER (PARTITION BY flight_no, scheduled_dep ORDER BY received_at
                              RANGE BETWEEN INTERVAL 1 MICROSECOND FOLLOWING AND UNBOUNDED FOLLOWING) AS valid_to
FROM records
WINDOW flight AS (PARTITION BY flight_no, scheduled_dep ORDER BY received_at)
"""

MONTHLY_FIGURES_REVISED_SQL = f"""{TYPED_FLIGHTS}
, k AS (
  SELECT flight_no, scheduled_dep, received_at, date_trunc('month', sched) AS m, is_cancelled, is_not_cancelled AND is_late AS is_late,
         received_at <= date_trunc('month', sched) + INTERVAL 1 MONTH + INTERVAL 30 DAY AS by_then
  FROM t WHERE flight_no IS NOT NULL AND sched IS NOT NULL
), states AS (
  SELECT m, bool_or(by_then) AS known_then,
         arg_max(is_cancelled, received_at) FILTER (by_then) AS cancelled_then, arg_max(is_late, received_at) FILTER (by_then) AS late_then,
         arg_max(is_cancelled, received_at) AS cancelled_now, arg_max(is_late, received_at) AS late_now
  FROM k GROUP BY flight_no, scheduled_dep, m
)
SELECT CAST(year(m) AS INTEGER) AS year, CAST(month(m) AS INTEGER) AS month,
       count(*) FILTER (known_then) AS flights_then, count(*) FILTER (cancelled_then) AS cancelled_then, count(*) FILTER (late_then) AS late_then,
       count(*) AS flights_now, count(*) FILTER (cancelled_now) AS cancelled_now, count(*) FILTER (late_now) AS late_now
FROM states GROUP BY ALL
"""

_LEGS_IN_ORDER = """
WITH legs AS (
  SELECT *, lag(leg_id) OVER a AS previous_leg_id, lag(dest_airport) OVER a AS previous_dest,
         lag(scheduled_arr) OVER a AS planned_landing, lag(actual_arr) OVER a AS landing, row_number() OVER a AS place
  FROM aircraft_legs WHERE aircraft IS NOT NULL AND scheduled_dep IS NOT NULL
  WINDOW a AS (PARTITION BY aircraft ORDER BY scheduled_dep, leg_id)
)
"""

AIRCRAFT_TURNAROUNDS_SQL = f"""{_LEGS_IN_ORDER}
SELECT leg_id, previous_leg_id, aircraft, origin_airport AS airport,
       date_diff('microsecond', planned_landing, scheduled_dep) / 60000000.0 AS planned_min,
       date_diff('microsecond', landing, actual_dep) / 60000000.0 AS actual_min
FROM legs WHERE origin_airport = previous_dest
"""

KNOCK_ON_DELAYS_SQL = f"""{_LEGS_IN_ORDER}
, k AS (
  SELECT *, coalesce(actual_dep > scheduled_dep AND origin_airport = previous_dest
                     AND landing > scheduled_dep - INTERVAL 30 MINUTE, false) AS knocked_on
  FROM legs
), r AS (
  SELECT *, max(place) FILTER (NOT knocked_on) OVER (PARTITION BY aircraft ORDER BY place) AS root FROM k
)
SELECT r.leg_id, r.aircraft, s.leg_id AS root_leg_id, s.origin_airport AS root_airport, r.place - r.root AS steps,
       date_diff('microsecond', r.scheduled_dep, r.actual_dep) / 60000000.0 AS delay_min
FROM r JOIN r s ON s.aircraft = r.aircraft AND s.place = r.root WHERE r.knocked_on
"""

FLIGHT_DURATIONS_SQL = """
  SELECT origin_airport, dest_airport, count(*) AS flights,
         quantile_cont(date_diff('microsecond', scheduled_dep, scheduled_arr) / 60000000.0, 0.5) AS planned_min,
         quantile_cont(date_diff('microsecond', actual_dep, actual_arr) / 60000000.0, 0.5) AS median_min,
         quantile_cont(date_diff('microsecond', actual_dep, actual_arr) / 60000000.0, 0.9) AS advised_min
  FROM aircraft_legs
  WHERE actual_arr > actual_dep AND scheduled_arr > scheduled_dep AND origin_airport IS NOT NULL AND dest_airport IS NOT NULL
  GROUP BY origin_airport, dest_airport
"""

UNREPORTED_LEGS_SQL = f"""{_LEGS_IN_ORDER}
, durations AS ({FLIGHT_DURATIONS_SQL})
SELECT leg_id, previous_leg_id, aircraft, previous_dest AS origin_airport, legs.origin_airport AS dest_airport,
       landing AS earliest_dep, actual_dep AS latest_arr, median_min AS usual_min,
       date_diff('microsecond', landing, actual_dep) / 60000000.0 >= median_min AS one_flight
FROM legs LEFT JOIN durations d ON d.origin_airport = previous_dest AND d.dest_airport = legs.origin_airport
WHERE legs.origin_airport <> previous_dest
"""

MISSED_CONNECTIONS_SQL = """
SELECT a.dest_airport AS airport_code, CAST(year(a.scheduled_arr) AS INTEGER) AS year, CAST(month(a.scheduled_arr) AS INTEGER) AS month,
       count(*) AS connections,
       count(*) FILTER (o.actual_dep < a.actual_arr + INTERVAL 45 MINUTE) AS missed,
       count(*) FILTER (o.actual_dep IS NULL OR a.actual_arr IS NULL) AS unknown
FROM aircraft_legs a
JOIN aircraft_legs o
  ON o.origin_airport = a.dest_airport AND o.dest_airport <> a.origin_airport
 AND o.scheduled_dep BETWEEN a.scheduled_arr + INTERVAL 45 MINUTE AND a.scheduled_arr + INTERVAL 180 MINUTE
GROUP BY ALL
"""

AIRPORT_STAND_DEMAND_SQL = f"""{_LEGS_IN_ORDER}
, stops AS (
  SELECT origin_airport AS airport_code, landing, actual_dep FROM legs WHERE origin_airport = previous_dest AND landing < actual_dep
), days AS (
  SELECT airport_code, greatest(landing, day) AS begins, least(actual_dep, day + INTERVAL 1 DAY) AS ends, day
  FROM (SELECT *, unnest(generate_series(date_trunc('day', landing), actual_dep - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS day FROM stops)
), moments AS (
  SELECT m.airport_code, m.day, m.begins AS moment, count(*) AS standing
  FROM (SELECT DISTINCT airport_code, day, begins FROM days) m
  JOIN days d ON d.airport_code = m.airport_code AND d.day = m.day AND d.begins <= m.begins AND d.ends > m.begins
  GROUP BY ALL
)
SELECT airport_code, CAST(day AS DATE) AS day, any_value(stops) AS stops, max(standing) AS most_standing,
       min(moment) FILTER (standing = most) AS most_from
FROM (SELECT *, max(standing) OVER (PARTITION BY airport_code, day) AS most FROM moments)
JOIN (SELECT airport_code, day, count(*) AS stops FROM days GROUP BY ALL) USING (airport_code, day)
GROUP BY airport_code, day
"""

REBOOKING_OPTIONS_SQL = f"""{TYPED_FLIGHTS}
, newest AS (
  SELECT flight_no, scheduled_dep, sched, max(status) AS status, max(origin_airport) AS origin, max(dest_airport) AS dest
  FROM (SELECT *, max(received_at) OVER (PARTITION BY flight_no, scheduled_dep) AS last FROM t WHERE flight_no IS NOT NULL AND sched IS NOT NULL)
  WHERE received_at = last GROUP BY ALL
), flights AS (
  SELECT n.*, d.lat, d.lon FROM newest n JOIN airports o ON o.airport_code = origin JOIN airports d ON d.airport_code = dest
), options AS (
  SELECT c.flight_no, c.scheduled_dep, s.flight_no AS next_flight_no, s.dest AS next_airport, s.sched, date_diff('microsecond', c.sched, s.sched) / 60000000.0 AS wait_min,
         2 * 6371 * asin(sqrt(least(1, sin(radians(s.lat - c.lat) / 2) ^ 2 + cos(radians(s.lat)) * cos(radians(c.lat)) * sin(radians(s.lon - c.lon) / 2) ^ 2))) AS km
  FROM flights c JOIN flights s ON s.origin = c.origin AND s.sched > c.sched
  WHERE contains(c.status, 'Cancelado') AND NOT contains(s.status, 'Cancelado')
), first AS (
  SELECT * FROM options WHERE km <= 200
  QUALIFY row_number() OVER (PARTITION BY flight_no, scheduled_dep ORDER BY sched, km, next_flight_no) = 1
)
SELECT c.flight_no, c.scheduled_dep, next_flight_no, next_airport, wait_min
FROM flights c LEFT JOIN first f ON f.flight_no = c.flight_no AND f.scheduled_dep = c.scheduled_dep WHERE contains(c.status, 'Cancelado')
"""

DELAY_CIRCUMSTANCES_SQL = f"""{TYPED_FLIGHTS}
, r AS (
  SELECT left(reason, 40) AS reason_prefix, carrier, origin_airport, dest_airport, CAST(month(sched) AS INTEGER) AS month, CAST(hour(sched) AS INTEGER) AS hour
  FROM t WHERE is_foreign AND is_known AND has_reason AND is_late AND is_not_cancelled AND year(sched) <> 2020
), sets AS (
  SELECT *, count(*) AS flights, grouping(reason_prefix, carrier, origin_airport, dest_airport, month, hour) AS left_out FROM r
  GROUP BY CUBE (reason_prefix, carrier, origin_airport, dest_airport, month, hour)
), held AS (
  SELECT *, (SELECT count(*) FROM r) AS n, 6 - bit_count(left_out) AS items FROM sets
  WHERE (reason_prefix IS NOT NULL)::INT + (carrier IS NOT NULL)::INT + (origin_airport IS NOT NULL)::INT + (dest_airport IS NOT NULL)::INT
      + (month IS NOT NULL)::INT + (hour IS NOT NULL)::INT = 6 - bit_count(left_out)
), single AS (SELECT * FROM held WHERE items = 1)
SELECT h.reason_prefix, h.carrier, h.origin_airport, h.dest_airport, h.month, h.hour, h.flights,
       any_value(h.flights) / any_value(h.n) / product(s.flights / s.n) AS lift
FROM held h JOIN single s
  ON s.reason_prefix = h.reason_prefix OR s.carrier = h.carrier OR s.origin_airport = h.origin_airport OR s.dest_airport = h.dest_airport
  OR s.month = h.month OR s.hour = h.hour
WHERE h.items > 1 AND h.flights >= 0.001 * h.n
GROUP BY ALL
"""

# Each spell begins on a bad day after one that wasn't, and lasts until the next beginning.
DISRUPTION_SPELLS_SQL = f"""{TYPED_FLIGHTS}
, r AS (SELECT *, row_number() OVER (PARTITION BY flight_no, scheduled_dep ORDER BY received_at DESC) AS rn
        FROM t WHERE flight_no IS NOT NULL AND sched IS NOT NULL)
, daily AS (
  SELECT origin_airport AS airport_code, CAST(sched AS DATE) AS day, count(*) AS departures,
         count(*) FILTER (is_cancelled) AS cancelled,
         count(*) FILTER (NOT is_cancelled AND actual >= sched + INTERVAL 60 MINUTE) AS delayed
  FROM r WHERE rn = 1 AND origin_airport IS NOT NULL GROUP BY ALL
), bad AS (SELECT * FROM daily WHERE departures >= 5 AND 2 * (cancelled + delayed) >= departures)
, begun AS (SELECT *, (SELECT max(b.day) FROM bad b WHERE b.airport_code = bad.airport_code AND b.day <= bad.day
                       AND NOT EXISTS (FROM bad p WHERE p.airport_code = b.airport_code AND p.day = b.day - 1)) AS first_day FROM bad)
SELECT airport_code, first_day, max(day) AS last_day, count(*) AS days,
       sum(departures)::BIGINT AS departures, sum(cancelled)::BIGINT AS cancelled, sum(delayed)::BIGINT AS delayed
FROM begun GROUP BY airport_code, first_day
"""
