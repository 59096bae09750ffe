"""Order-dependent operators: rolling windows, runs of consecutive events and looking back.

All are written so that no window ever holds the raw rows of a whole key.
Rolling rates run over per-day counts; run lengths and earlier values are
found per day or month first and then carried across these, so a key holding
a large share of the rows is spread over as many tasks as it has of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rolling_day_counts(
    daily: DataFrame,
    key: str,
    day: str,
    counts: list[str],
    days: int = 7,
    suffix: str = "_7d",
) -> DataFrame:
    """Sum per-day counts over the ``days`` days ending at each day, per key.

    ``daily`` holds one row per (key, day) present.  The frame is a range over
    the day number, so days without rows still bound the window correctly.
    """
    day_no = F.unix_date(F.col(day))
    w = Window.partitionBy(key).orderBy(day_no).rangeBetween(-(days - 1), 0)
    return daily.select(key, day, *[F.sum(c).over(w).cast("bigint").alias(c + suffix) for c in counts])


def longest_runs(
    df: DataFrame,
    key: str,
    order: list[Column],
    segment: Column,
    flag: Column,
) -> DataFrame:
    """Per key: row count, flagged count and the longest run of consecutive flagged rows.

    Rows are ordered by ``order`` within each key; ``segment`` must be a
    non-decreasing function of that order (for example the date of an ordered
    timestamp).  A non-flagged row breaks a run.

    Step 1 (one shuffle by key and segment): a running count of non-flagged
    rows numbers the runs inside each segment; grouping by that number gives
    every run's length, and from them each segment's size, flagged rows,
    longest inner run, and the runs touching its start and its end.

    Step 2 (one shuffle by key, over one row per segment): a run crossing
    segment boundaries is the end run of one segment, every following fully
    flagged segment and the start run of the next segment that is not fully
    flagged.  Segments are numbered into such chains by a running count of
    segments that are not fully flagged.  Every later aggregate groups by the
    key plus more columns, so it reuses that partitioning without a shuffle.

    Both shuffles name their number of partitions: these narrow rows compress so
    well that Spark would otherwise merge millions of them into one task.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = df.select(
        F.col(key).alias("_k"),
        segment.alias("_seg"),
        *[o.alias(f"_o{i}") for i, o in enumerate(order)],
        F.coalesce(flag, F.lit(False)).alias("_f"),
    ).repartition(parts, "_k", "_seg")
    order_cols = [F.col(f"_o{i}").asc_nulls_first() for i in range(len(order))]
    w_seg = Window.partitionBy("_k", "_seg").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, 0)
    # A non-flagged row starts a new group: itself plus the flagged rows after it.
    numbered = rows.withColumn("_b", F.sum(F.when(F.col("_f"), 0).otherwise(1)).over(w_seg))
    groups = numbered.groupBy("_k", "_seg", "_b").agg(
        F.count(F.lit(1)).alias("_rows"), F.count_if("_f").alias("_run")
    )
    segs = groups.groupBy("_k", "_seg").agg(
        F.sum("_rows").alias("_n"),
        F.sum("_run").alias("_flagged"),
        F.max("_run").alias("_inner"),
        F.coalesce(F.max(F.when(F.col("_b") == 0, F.col("_run"))), F.lit(0)).alias("_head"),
        F.max_by("_run", "_b").alias("_tail"),
    ).repartition(parts, "_k")
    all_flagged = F.col("_flagged") == F.col("_n")
    w_key = Window.partitionBy("_k").orderBy("_seg").rowsBetween(Window.unboundedPreceding, 0)
    chained = segs.withColumn("_chain", F.sum(F.when(all_flagged, 0).otherwise(1)).over(w_key))
    chains = chained.groupBy("_k", "_chain").agg(
        F.sum("_n").alias("_n"),
        F.sum("_flagged").alias("_flagged"),
        F.max("_inner").alias("_inner"),
        F.coalesce(F.max(F.when(~all_flagged, F.col("_tail"))), F.lit(0)).alias("_start_tail"),
        F.coalesce(F.max(F.when(~all_flagged, F.col("_head"))), F.lit(0)).alias("_start_head"),
        F.coalesce(F.sum(F.when(all_flagged, F.col("_n"))), F.lit(0)).alias("_full"),
    )
    w_chain = Window.partitionBy("_k").orderBy("_chain")
    span = F.col("_start_tail") + F.col("_full") + F.coalesce(F.lead("_start_head").over(w_chain), F.lit(0))
    spans = chains.withColumn("_span", span)
    return spans.groupBy("_k").agg(
        F.sum("_n").cast("bigint").alias("rows"),
        F.sum("_flagged").cast("bigint").alias("flagged"),
        F.max(F.greatest("_inner", "_span")).cast("bigint").alias("longest_run"),
    ).withColumnRenamed("_k", key)


def last_before(df: DataFrame, key: str, segment: Column, order: list[str], value: Column, name: str, distance: str) -> DataFrame:
    """Add to each row the newest non-null ``value`` of its key's earlier rows, and how many rows back that is.

    Rows are ordered by ``order`` within each key, without ties; ``segment``
    must be a non-decreasing function of that order.  Both new columns are
    NULL where no earlier row has a value.  Windows hold the rows of one
    segment; what a segment's first rows look back to comes from a table with
    one row per segment.
    """
    inside = Window.partitionBy(key, "_seg").orderBy(*order)
    earlier_rows = inside.rowsBetween(Window.unboundedPreceding, -1)
    mark = F.when(F.col("_value").isNotNull(), F.struct(F.col("_place").alias("place"), F.col("_value").alias("value")))
    rows = df.withColumn("_seg", segment).withColumn("_value", value).withColumn("_place", F.row_number().over(inside).cast("bigint"))
    marked = rows.withColumn("_mark", mark)

    segments = marked.groupBy(key, "_seg").agg(F.count(F.lit(1)).alias("_rows"), F.max_by("_mark", "_mark.place").alias("_last"))
    earlier_segments = Window.partitionBy(key).orderBy("_seg").rowsBetween(Window.unboundedPreceding, -1)
    segments = segments.withColumn("_offset", F.coalesce(F.sum("_rows").over(earlier_segments), F.lit(0)))
    last = F.when(F.col("_last").isNotNull(), F.struct((F.col("_last.place") + F.col("_offset")).alias("place"), F.col("_last.value").alias("value")))
    segments = segments.withColumn("_last", last).withColumn("_carried", F.last("_last", ignorenulls=True).over(earlier_segments))

    looked = marked.withColumn("_here", F.last("_mark", ignorenulls=True).over(earlier_rows))
    joined = looked.join(segments.select(key, "_seg", "_offset", "_carried"), [key, "_seg"])
    here = F.col("_here").isNotNull()
    back = F.when(here, F.col("_place") - F.col("_here.place")).otherwise(F.col("_place") + F.col("_offset") - F.col("_carried.place"))
    found = F.when(here, F.col("_here.value")).otherwise(F.col("_carried.value"))
    return joined.select(*df.columns, found.alias(name), back.alias(distance))
