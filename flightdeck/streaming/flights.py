"""Streaming flight reports and tables, kept current as records are published.

Each job reads published flight records as a file stream, keeps its running
result in its output table or, where a watermark closes it, in Spark's
checkpointed state store, and writes every micro-batch's output through an
exactly-once sink.  Calling a job again with the same
``checkpoint_dir`` and ``out_dir`` resumes where it stopped: input already
processed is not read again, and a batch interrupted mid-write is redone
without double counting.

By default a job processes everything available and stops (an
available-now trigger), which suits scheduled runs; pass
``available_now=False`` to keep it running.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from flightdeck import schema as S
from flightdeck.functions import predicates as P
from flightdeck.functions.parsing import parse_time
from flightdeck.functions.text import micros_between, ratio
from flightdeck.operators.aggregates import month_by_year, punctuality_aggs
from flightdeck.operators.versions import FLIGHT_KEY, latest_version
from flightdeck.sources.tables import normalize_flights
from flightdeck.streaming.sinks import newest_rows, read_all_batches, write_batch_output


def read_flight_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Published flight records as a stream: every new Parquet file under ``path`` is new input.

    Files are taken in the order in which they were written.
    """
    reader = spark.readStream.schema(S.RAW_FLIGHT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _start(writer, checkpoint_dir: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _run(writer, checkpoint_dir: str, available_now: bool) -> StreamingQuery:
    query = _start(writer, checkpoint_dir, available_now)
    if available_now:
        query.awaitTermination()
    return query


def _counts_job(
    records: DataFrame, count: Callable[[DataFrame], DataFrame], out_dir: str, checkpoint_dir: str, available_now: bool
) -> StreamingQuery:
    """Every batch appends the counts of its own records; readers add them up.

    Nothing is kept between batches, so a batch costs no more than counting its
    records.  ``records`` should have no columns besides those that ``count`` reads.
    """
    writer = records.writeStream.foreachBatch(lambda batch, batch_id: write_batch_output(count(batch), out_dir, batch_id))
    return _run(writer, checkpoint_dir, available_now)


def _summed(spark: SparkSession, out_dir: str, schema: T.StructType, key: str) -> DataFrame:
    """The counts of all finished batches, added up for each key."""
    counts = [f.name for f in schema if isinstance(f.dataType, T.LongType)]
    return read_all_batches(spark, out_dir, schema).groupBy(key).agg(*[F.sum(c).alias(c) for c in counts])


# Month-by-year outbound counts --------------------------------------------------------

FLIGHTS_BY_MONTH_SCHEMA = T.StructType(
    [T.StructField("month", T.StringType())] + [T.StructField(f"y{y}", T.LongType()) for y in S.REPORT_YEARS]
)


def stream_flights_by_month(
    records: DataFrame, out_dir: str, checkpoint_dir: str, home: str = S.HOME_COUNTRY, available_now: bool = True
) -> StreamingQuery:
    """Keep the monthly outbound flight counts per year current; late records count in their month."""
    flights = normalize_flights(records).where(P.outbound(home)).select("scheduled_dep")
    return _counts_job(flights, lambda batch: month_by_year(batch, "scheduled_dep", S.REPORT_YEARS), out_dir, checkpoint_dir, available_now)


def flights_by_month_result(spark: SparkSession, out_dir: str) -> DataFrame:
    return _summed(spark, out_dir, FLIGHTS_BY_MONTH_SCHEMA, "month").orderBy(F.col("month").asc_nulls_first())


# Airline punctuality ------------------------------------------------------------------

PUNCTUALITY_SCHEMA = T.StructType(
    [
        T.StructField("carrier", T.StringType()),
        T.StructField("on_time", T.LongType()),
        T.StructField("early", T.LongType()),
        T.StructField("late", T.LongType()),
        T.StructField("service_level", T.DoubleType()),
        T.StructField("flights", T.LongType()),
    ]
)


def stream_carrier_punctuality(
    records: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    home: str = S.HOME_COUNTRY,
    unknown: str = S.UNKNOWN_CARRIER,
    marker: str = S.CANCELLED,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep every airline's on-time, early and late counts and service level current."""
    flights = normalize_flights(records).where(
        P.foreign_dest(home) & P.known_carrier(unknown) & P.not_cancelled(marker)
    )
    flights = flights.select("carrier", "scheduled_dep", "actual_dep")
    return _counts_job(flights, lambda batch: batch.groupBy("carrier").agg(*punctuality_aggs()), out_dir, checkpoint_dir, available_now)


def carrier_punctuality_result(spark: SparkSession, out_dir: str) -> DataFrame:
    counts = _summed(spark, out_dir, PUNCTUALITY_SCHEMA, "carrier")
    service_level = ratio(F.col("on_time") + F.col("early"), "flights")
    return counts.withColumn("service_level", service_level).select(*PUNCTUALITY_SCHEMA.names)


# Daily departures ---------------------------------------------------------------------

DAILY_SCHEMA = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("flights", T.LongType()),
        T.StructField("cancelled", T.LongType()),
        T.StructField("late", T.LongType()),
    ]
)


def stream_daily_departures(
    records: DataFrame, out_dir: str, checkpoint_dir: str, marker: str = S.CANCELLED, available_now: bool = True
) -> StreamingQuery:
    """Departures, cancellations and late departures per scheduled day; late records still count."""

    def daily(batch: DataFrame) -> DataFrame:
        return batch.groupBy(F.to_date("scheduled_dep").alias("day")).agg(
            F.count(F.lit(1)).alias("flights"),
            F.count_if(P.is_cancelled_flag(marker)).alias("cancelled"),
            F.count_if(F.coalesce(P.not_cancelled(marker) & P.late(), F.lit(False))).alias("late"),
        )

    flights = normalize_flights(records).where(F.col("scheduled_dep").isNotNull()).select("scheduled_dep", "actual_dep", "status")
    return _counts_job(flights, daily, out_dir, checkpoint_dir, available_now)


def daily_departures_result(spark: SparkSession, out_dir: str) -> DataFrame:
    return _summed(spark, out_dir, DAILY_SCHEMA, "day")


# Watermarked daily counts -------------------------------------------------------------

WATERMARKED_SCHEMA = T.StructType([T.StructField("day", T.DateType()), T.StructField("flights", T.LongType())])

#: Parts of the state of open days.  It has a row for each day, and every batch opens and saves every part.
STATE_PARTS = 4


def stream_watermarked_daily_counts(
    records: DataFrame, out_dir: str, checkpoint_dir: str, delay: str = "2 days", available_now: bool = True
) -> StreamingQuery:
    """Daily departure counts with an event-time watermark on the scheduled time.

    The watermark trails the latest scheduled time seen by ``delay``.  A
    record whose day closed under the watermark is dropped, and the state of
    closed days is released, so state stays bounded however long the stream
    runs.  As Spark applies the watermark of the previous micro-batch to
    incoming records, a record arriving in the very batch that moves the
    watermark past its day is still counted.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    # The written clock time as an instant on the UTC time line, so one-day
    # windows are calendar days whatever the session time zone.
    event = F.timestamp_micros(micros_between(epoch, parse_time("scheduled_dep")))
    rows = records.where(parse_time("scheduled_dep").isNotNull()).select(event.alias("event_time"))
    day = F.date_from_unix_date(F.floor(F.unix_micros(F.col("window.start")) / F.lit(86_400_000_000)).cast("int"))
    counts = (
        rows.withWatermark("event_time", delay)
        .groupBy(F.window("event_time", "1 day"))
        .agg(F.count(F.lit(1)).alias("flights"))
        .select(day.alias("day"), "flights")
    )
    writer = counts.writeStream.outputMode("update").foreachBatch(
        lambda batch, batch_id: write_batch_output(batch, out_dir, batch_id)
    )
    # A stream keeps the settings that the session had when it started.
    conf, name = records.sparkSession.conf, "spark.sql.shuffle.partitions"
    before = conf.get(name)
    conf.set(name, min(STATE_PARTS, int(before)))
    try:
        query = _start(writer, checkpoint_dir, available_now)
    finally:
        conf.set(name, before)
    if available_now:
        query.awaitTermination()
    return query


def watermarked_daily_counts_result(spark: SparkSession, out_dir: str) -> DataFrame:
    return newest_rows(read_all_batches(spark, out_dir, WATERMARKED_SCHEMA), ["day"]).drop("batch_id")


# Exact-repeat removal -----------------------------------------------------------------


def _record_id(records: DataFrame) -> Column:
    """A digest of a whole record that tells NULL from any text, and where each text ends."""
    texts = [F.col(c).cast("string") for c in records.columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.substring(F.unhex(F.sha2(F.concat(*parts).cast("binary"), 256)), 1, 16)


_RECORD_ID_SCHEMA = T.StructType([T.StructField("record_id", T.BinaryType())])


def stream_dedup_records(records: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Pass each distinct record once, however late a repeat arrives.

    Each batch appends the records that no earlier batch has passed.  They are
    looked up in the output table itself by their digests, so no record is
    forgotten and none has to stay in memory.
    """

    def pass_new(batch: DataFrame, batch_id: int) -> None:
        distinct = batch.withColumn("record_id", _record_id(batch)).repartition("record_id").distinct()
        passed = read_all_batches(batch.sparkSession, out_dir, _RECORD_ID_SCHEMA).where(F.col("batch_id") < batch_id)
        write_batch_output(distinct.join(passed, "record_id", "left_anti"), out_dir, batch_id)

    return _run(records.writeStream.foreachBatch(pass_new), checkpoint_dir, available_now)


def dedup_records_result(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_all_batches(spark, out_dir, S.RAW_FLIGHT_SCHEMA).drop("batch_id")


# Flight state upserts -----------------------------------------------------------------


_VERSION_SCHEMA = T.StructType([f for f in S.RAW_FLIGHT_SCHEMA if f.name in (*FLIGHT_KEY, "received_at")])


def stream_upsert_flight_state(records: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Merge published records into a flight state table, newest ``received_at`` winning.

    Each batch takes its newest record of every (flight number, scheduled
    time) and writes those that the table has nothing newer for.  A record
    older than the stored one changes nothing, whatever order records arrive in.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        earlier = read_all_batches(batch.sparkSession, out_dir, _VERSION_SCHEMA).where(F.col("batch_id") < batch_id)
        # Only records published after the batch's oldest one can be newer than any of it; undated ones are older than all.
        published = F.coalesce("received_at", F.lit("0001-01-01 00:00:00").cast("timestamp_ntz"))
        later = earlier.where(F.col("received_at") >= batch.agg(F.min(published)).scalar())
        newest, stored = latest_version(batch).alias("new"), later.alias("stored")
        same_flight = [F.col(f"new.{c}") == F.col(f"stored.{c}") for c in FLIGHT_KEY]
        newer = F.coalesce(F.col("stored.received_at") > F.col("new.received_at"), F.lit(True))
        write_batch_output(newest.join(stored, [*same_flight, newer], "left_anti"), out_dir, batch_id)

    return _run(records.writeStream.foreachBatch(merge), checkpoint_dir, available_now)


def flight_state_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """The flight state table: for each key, the newest record written by any batch.

    A batch writes a key at most once, so no key has many rows to thin out
    before the shuffle.  Dealt by key first, rows are sorted only in the small
    partitions after it, never a whole input split at once.
    """
    written = read_all_batches(spark, out_dir, S.RAW_FLIGHT_SCHEMA).drop("batch_id")
    return latest_version(written.repartition(*FLIGHT_KEY))


def stream_locations(base_dir: str, name: str) -> tuple[str, str]:
    """Output and checkpoint folders of one streaming job under ``base_dir``."""
    return os.path.join(base_dir, name, "out"), os.path.join(base_dir, name, "checkpoint")
