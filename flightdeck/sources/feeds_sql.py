"""Reference SQL (DuckDB dialect) stating what the delivered-file readers return.

Tables ``feed_files`` and ``feed_lines`` are registered as views under their
own names.  :data:`CLASSIFIED_LINES` splits every line with its file's
delimiter by the same field rules as :mod:`flightdeck.sources.feeds` and gives
each line its kind; the queries below build on it.
"""

from __future__ import annotations

_QUOTED = '"(?:[^"]|"")*"'


def _field(d: str) -> str:
    return f'(?:{_QUOTED}|[^"{d}][^{d}]*|)'


def _split(d: str, literal: str) -> str:
    """Fields of ``l`` (the line without its carriage return) for one delimiter, or NULL if malformed."""
    prefixed = f"({literal} || l)"
    return (
        f"CASE WHEN regexp_full_match({prefixed}, '(?:{d}{_field(d)})+') "
        f"THEN regexp_extract_all({prefixed}, '{d}({_field(d)})', 1) END"
    )


_HEADERS = (
    "'Voos', 'Companhia.Aerea', 'Partida.Prevista', 'Partida.Real', 'Situacao.Voo', 'Codigo.Justificativa', "
    "'Aeroporto.Origem', 'Pais.Origem', 'Aeroporto.Destino', 'Pais.Destino', 'LatDest', 'LongDest'"
)
_COLUMNS = (
    "flight_no", "carrier", "scheduled_dep", "actual_dep", "status", "reason", "origin_airport",
    "origin_country", "dest_airport", "dest_country", "dest_lat", "dest_lon",
)

CLASSIFIED_LINES = f"""
WITH base AS (
  SELECT l.file_id, l.line_no, l.line, f.delimiter, f.has_header,
         CASE WHEN suffix(l.line, chr(13)) THEN l.line[1:-2] ELSE l.line END AS l
  FROM feed_lines l JOIN feed_files f USING (file_id)
), split AS (
  SELECT *,
    list_transform(
      CASE delimiter WHEN ',' THEN {_split(",", "','")}
                     WHEN ';' THEN {_split(";", "';'")}
                     WHEN chr(9) THEN {_split(chr(92) + "t", "chr(9)")} END,
      lambda x: CASE WHEN x = '' THEN NULL WHEN starts_with(x, '"') THEN replace(x[2:-2], '""', '"') ELSE x END
    ) AS fields
  FROM base
), classified AS (
  SELECT *,
    CASE WHEN has_header AND line_no = 1 THEN 'header'
         WHEN l = '' THEN 'blank'
         WHEN len(fields) = 12 THEN 'data'
         ELSE 'malformed' END AS kind
  FROM split
)
"""

_POSITIONS = ", ".join(f"list_position(fields, {h}) AS p{i}" for i, h in enumerate(_HEADERS.split(", ")))

INGEST_FEED_FILES_SQL = f"""{CLASSIFIED_LINES}
, positions AS (SELECT file_id, {_POSITIONS} FROM classified WHERE kind = 'header')
SELECT c.file_id, c.line_no,
  {", ".join(f"c.fields[CASE WHEN p.file_id IS NULL THEN {i + 1} ELSE coalesce(p.p{i}, 0) END] AS {col}" for i, col in enumerate(_COLUMNS))}
FROM classified c LEFT JOIN positions p USING (file_id)
WHERE c.kind = 'data'
"""

QUARANTINE_MALFORMED_LINES_SQL = f"""{CLASSIFIED_LINES}
SELECT file_id, line_no, line FROM classified WHERE kind = 'malformed'
"""

INGEST_HEADERLESS_TSV_SQL = f"""{CLASSIFIED_LINES.replace("WHEN has_header AND line_no = 1 THEN 'header'", "WHEN false THEN 'header'")}
SELECT file_id, line_no, {", ".join(f"fields[{i + 1}] AS _c{i}" for i in range(12))}
FROM classified WHERE delimiter = chr(9) AND kind = 'data'
"""

FEED_FILE_RECONCILIATION_SQL = f"""{CLASSIFIED_LINES}
, per_file AS (
  SELECT file_id, count(*) FILTER (WHERE kind <> 'header') AS data_lines,
         count(*) FILTER (WHERE kind = 'data') AS accepted, count(*) FILTER (WHERE kind = 'malformed') AS rejected
  FROM classified GROUP BY file_id
)
SELECT f.file_id, f.file_name, f.declared_rows, coalesce(p.data_lines, 0) AS data_lines,
       coalesce(p.accepted, 0) AS accepted, coalesce(p.rejected, 0) AS rejected,
       CASE WHEN f.declared_rows IS NULL THEN 'missing'
            WHEN f.declared_rows = coalesce(p.data_lines, 0) THEN 'match' ELSE 'mismatch' END AS verdict
FROM feed_files f LEFT JOIN per_file p USING (file_id)
"""

DUPLICATE_DELIVERIES_SQL = """
WITH names AS (
  SELECT file_name, count(*) AS deliveries,
         arg_min(file_id, (delivered_at, file_id)) AS first_file_id,
         arg_max(file_id, (delivered_at, file_id)) AS last_file_id
  FROM feed_files GROUP BY file_name HAVING count(*) > 1
), contents AS (
  SELECT f.file_name, f.file_id, list_sort(list((l.line_no, l.line))) AS pairs
  FROM feed_files f LEFT JOIN feed_lines l USING (file_id)
  WHERE f.file_name IN (SELECT file_name FROM names)
  GROUP BY f.file_name, f.file_id
)
SELECT n.file_name, n.deliveries, n.first_file_id, n.last_file_id,
       (SELECT count(DISTINCT c.pairs) FROM contents c WHERE c.file_name = n.file_name) = 1 AS identical
FROM names n
"""

FEED_DELIVERY_LAG_SQL = f"""
WITH records AS ({INGEST_FEED_FILES_SQL}),
per_file AS (
  SELECT file_id, count(*) AS records,
         max(CASE WHEN regexp_matches(scheduled_dep, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[T ][0-9]{{2}}:[0-9]{{2}}')
                  THEN try_cast(scheduled_dep AS TIMESTAMP) END) AS latest_scheduled
  FROM records GROUP BY file_id
)
SELECT f.file_id, f.file_name, f.delivered_at, coalesce(p.records, 0) AS records, p.latest_scheduled,
       date_diff('microsecond', p.latest_scheduled, f.delivered_at) / 60000000.0 / 60.0 AS lag_hours
FROM feed_files f LEFT JOIN per_file p USING (file_id)
"""
