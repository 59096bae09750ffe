"""Collapsing repeated records and picking the current version of each flight."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightdeck.functions.parsing import parse_time

FLIGHT_KEY = ("flight_no", "scheduled_dep")


def dedup_exact_rows(df: DataFrame, name: str = "copies") -> DataFrame:
    """One row per distinct record over all columns, NULL equal to NULL, with its copy count.

    A grouped count: each mapper collapses its own copies before the shuffle,
    so even a record repeated across a large share of the input moves little.
    """
    cols = df.columns
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(name)).select(*cols, name)


def latest_version(
    df: DataFrame,
    key: Sequence[str] = FLIGHT_KEY,
    version_col: str = "received_at",
) -> DataFrame:
    """The most recently published record per flight key, all columns unchanged.

    Records without a flight number or with an unreadable scheduled time are
    left out.  The first row of each key is taken by ``row_number``; Spark
    limits every task to its own first row per key before it shuffles
    (``WindowGroupLimit``), so a key with very many records moves one row per
    task.  Records tied on ``version_col`` are ordered by their remaining
    fields, so the choice is deterministic; exact repeats collapse to one.
    """
    cols = df.columns
    rest = [c for c in cols if c != version_col]
    valid = df.where(F.col("flight_no").isNotNull() & parse_time("scheduled_dep").isNotNull())
    newest_first = Window.partitionBy(*key).orderBy(F.desc(version_col), *[F.desc(c) for c in rest if c not in key])
    return valid.withColumn("_place", F.row_number().over(newest_first)).where("_place = 1").select(*cols)


def version_history(df: DataFrame, key: Sequence[str] = FLIGHT_KEY, version_col: str = "received_at") -> DataFrame:
    """Every distinct record of a flight with its ``version``, from 1, and ``valid_to``, when the next one replaced it.

    Records published at the same time share both; ``valid_to`` of the newest
    is NULL.  Records are shuffled once, by flight, and sorted once: repeats
    are dropped and versions numbered in the same order.
    """
    valid = df.where(F.col("flight_no").isNotNull() & parse_time("scheduled_dep").isNotNull())
    rest = [c for c in df.columns if c not in (*key, version_col)]
    repeats = Window.partitionBy(*key, version_col, *rest).orderBy(version_col)
    records = valid.repartition(*key).withColumn("_copy", F.row_number().over(repeats)).where("_copy = 1").drop("_copy")
    in_order = Window.partitionBy(*key).orderBy(version_col)
    following = F.lead(version_col).over(in_order)
    numbered = records.withColumn("version", F.dense_rank().over(in_order).cast("bigint")).withColumn("_next", following)
    # Of records published together, only the last one is followed by a later time.
    later = F.when(F.col("_next") > F.col(version_col), F.col("_next"))
    return numbered.withColumn("valid_to", F.max(later).over(Window.partitionBy(*key, version_col))).select(*df.columns, "version", "valid_to")
