"""Approximate aggregates, distinct counts and sampling.

``percentile_approx`` keeps a bounded quantile summary per group in every
task and merges the summaries after the shuffle, so a group's memory does not
grow with its size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightdeck.operators.aggregates import with_total


def approx_percentiles(
    df: DataFrame,
    key: str,
    value: Column,
    percentages: Sequence[float] = (0.5, 0.9, 0.99),
    names: Sequence[str] = ("p50", "p90", "p99"),
    accuracy: int = 10_000,
    count_name: str = "n",
) -> DataFrame:
    """Exact count and approximate percentiles of ``value`` per key.

    The rank error is at most ``1 / accuracy`` of the group size, and every
    returned value occurs in the group.
    """
    q = F.percentile_approx(value, list(percentages), accuracy)
    agg = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name), q.alias("_q"))
    return agg.select(key, count_name, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def distinct_count(
    df: DataFrame,
    key: str,
    items: Sequence[str],
    count_name: str = "n",
    distinct_name: str = "distinct",
) -> DataFrame:
    """Row count and number of distinct ``items`` tuples per key, exactly, in two aggregation levels.

    The first level groups by key and items with a mapper-side combine, so a
    task ships each distinct tuple once however often it repeats; the second
    counts tuples per key.  When the tuple domain is bounded (routes of a
    route network) this moves less data than per-group HyperLogLog sketches,
    whose buffers hold ``2^p`` registers per group in every task, and it has
    no error even for the smallest groups.
    """
    tuples = df.groupBy(key, *items).agg(F.count(F.lit(1)).alias("_n"))
    return tuples.groupBy(key).agg(
        F.sum("_n").cast("bigint").alias(count_name), F.count(F.lit(1)).alias(distinct_name)
    )


def heavy_hitters(df: DataFrame, item: Column, share: float = 0.01, name: str = "item") -> DataFrame:
    """Items holding at least ``share`` of all rows, with their counts.

    The per-item count is a partial aggregate, so the shuffle carries one row
    per item and mapper; the threshold compares with the total, attached as a
    scalar subquery.  Counts are exact, which the approximate
    contract (a count within a small share of the total) allows.
    """
    counts = df.groupBy(item.alias(name)).agg(F.count(F.lit(1)).alias("flights"))
    n = counts.agg(F.sum("flights").alias("_n"))
    return with_total(counts, n).where(F.col("flights") >= F.lit(share) * F.col("_n")).select(name, "flights")


def bernoulli_sample(df: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    The same seed gives the same sample on the same input and partitioning.
    """
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)
