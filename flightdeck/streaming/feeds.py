"""Incremental loading of delivered files as they arrive.

New deliveries (rows of ``feed_files``) are read as a file stream, in the
order the stream source sees them; each micro-batch parses the lines of its
files with the same rules as the batch reader and appends the records through
the exactly-once batch sink.  The checkpoint records which deliveries were
processed, so a stopped run resumes without losing or repeating a file, and a
resent file (same name, new id) is loaded as its own delivery.

For large feeds, store ``feed_lines`` partitioned or sorted by ``file_id``:
each batch joins its few files against the lines, and that layout lets the
scan skip every other file's lines.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from flightdeck import schema as S
from flightdeck.sources.feeds import ingest_feed_files
from flightdeck.streaming.sinks import read_all_batches, write_batch_output

FEED_FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("delivered_at", T.TimestampNTZType()),
        T.StructField("delimiter", T.StringType()),
        T.StructField("has_header", T.BooleanType()),
        T.StructField("declared_rows", T.IntegerType()),
    ]
)

RAW_RECORDS_SCHEMA = T.StructType(
    [T.StructField("file_id", T.LongType()), T.StructField("line_no", T.IntegerType())]
    + [T.StructField(c, T.StringType()) for c in S.FLIGHT_COLUMNS]
)


def read_delivery_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(FEED_FILES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def incremental_feed_ingest(
    deliveries: DataFrame,
    read_lines: Callable[[], DataFrame],
    out_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Append the records of each newly delivered file to the raw flights table at ``out_dir``.

    ``read_lines`` is called for every batch, so that lines which landed after
    the stream began are seen.  A delivery's lines must land before its row.
    Within a batch, records are appended in order of delivery.
    """

    def load(batch: DataFrame, batch_id: int) -> None:
        records = ingest_feed_files(batch, read_lines())
        delivered = batch.select(F.col("file_id").cast("bigint").alias("file_id"), "delivered_at")
        order = ["delivered_at", "file_id", "line_no"]
        ordered = records.join(delivered, "file_id").repartitionByRange(*order).sortWithinPartitions(*order)
        write_batch_output(ordered.select(*records.columns), out_dir, batch_id)

    writer = deliveries.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def ingested_records(spark: SparkSession, out_dir: str) -> DataFrame:
    """The raw flights table built so far: every record of every finished batch."""
    return read_all_batches(spark, out_dir, RAW_RECORDS_SCHEMA).drop("batch_id")
