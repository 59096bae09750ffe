"""Helpers to compare Spark results with DuckDB results as multisets."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb


def duckdb_rows(tables_dir: str, sql: str, tables=("flight_legs", "airports", "carriers", "feed_files", "feed_lines", "aircraft_legs")):
    con = duckdb.connect()
    for t in tables:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalized(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same_rows(spark_rows, duck_rows, rel=1e-9):
    a, b = normalized(spark_rows), normalized(duck_rows)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs duckdb {len(b)}"
    for ra, rb in zip(a, b):
        assert len(ra) == len(rb)
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-9), (ra, rb)
            else:
                assert x == y, (ra, rb)
