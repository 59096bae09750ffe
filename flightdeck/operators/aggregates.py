"""Grouping, counting, ranking and scalar-join operators.

All aggregations are built-in declarative aggregates, so Spark plans them as a
partial (map-side) aggregate, a shuffle of the partial results and a final
aggregate.  A hot key, such as an airline holding a large share of the rows,
is therefore collapsed on every mapper before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightdeck.functions import predicates as P
from flightdeck.functions.text import month_label, ratio, year_of


def count_by(df: DataFrame, *keys: Column | str, name: str = "flights") -> DataFrame:
    """Row count per group; keys may be expressions."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def punctuality_aggs(actual: str = "actual_dep", scheduled: str = "scheduled_dep") -> list[Column]:
    """On-time, early and late counts, service level and flight count.

    A row with an unreadable time is in no bucket but still counts in
    ``flights``.  ``service_level`` is ``(on_time + early) / flights``.
    """
    on_time = F.count_if(P.on_time(actual, scheduled))
    early = F.count_if(P.early(actual, scheduled))
    late = F.count_if(P.late(actual, scheduled))
    flights = F.count(F.lit(1))
    return [
        on_time.alias("on_time"),
        early.alias("early"),
        late.alias("late"),
        ratio(on_time + early, flights).alias("service_level"),
        flights.alias("flights"),
    ]


def month_by_year(df: DataFrame, ts: str = "scheduled_dep", years: Iterable[int] = (2015, 2016, 2017)) -> DataFrame:
    """Counts per two-digit month label with one zero-filled column per year.

    Every month label present gets a row, NULL included, even when none of its
    rows falls in a listed year; the rows are not pre-filtered by year.
    """
    year = year_of(ts)
    aggs = [F.count_if(F.coalesce(year == F.lit(y), F.lit(False))).alias(f"y{y}") for y in years]
    return df.groupBy(month_label(ts).alias("month")).agg(*aggs)


def with_total(df: DataFrame, total_df: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row.

    Each column becomes an uncorrelated scalar subquery: Spark computes the
    global aggregate once and passes the value to every task, with no join.
    When the aggregate reads the same data as ``df``, Spark reuses that shuffle.
    """
    return df.select("*", *[total_df.select(c).scalar().alias(c) for c in total_df.columns])


def top_k(
    df: DataFrame,
    by: Column | str,
    tie_break: Iterable[Column | str] = (),
    k: int = 10,
    ascending: bool = False,
) -> DataFrame:
    """The ``k`` highest (or lowest) rows by a metric, ties broken by keys ascending.

    ``orderBy`` directly followed by ``limit`` plans as TakeOrderedAndProject:
    each partition keeps its own top ``k`` and only those rows are merged.
    """
    metric = F.col(by) if isinstance(by, str) else by
    order = metric.asc_nulls_last() if ascending else metric.desc_nulls_last()
    ties = [(F.col(t) if isinstance(t, str) else t).asc_nulls_first() for t in tie_break]
    return df.orderBy(order, *ties).limit(k)


def sort_by(df: DataFrame, *keys: str) -> DataFrame:
    """Sort a whole result by keys, ascending, NULL first."""
    return df.orderBy(*[F.col(k).asc_nulls_first() for k in keys])


def unpivot_years(wide: DataFrame, years: Iterable[int] = (2015, 2016, 2017), key: str = "month") -> DataFrame:
    """Turn ``y<year>`` count columns into ``(key, year, flights)`` rows."""
    cols = [f"y{y}" for y in years]
    long = wide.unpivot([key], cols, "year_label", "flights")
    return long.select(
        key,
        F.regexp_extract("year_label", r"([0-9]+)$", 1).cast("int").alias("year"),
        F.col("flights").cast("bigint").alias("flights"),
    )
