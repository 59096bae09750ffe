"""Exactly-once batch outputs for ``foreachBatch`` streams, as plain Parquet tables.

A micro-batch may run more than once: when a query stops after writing a
batch but before recording it in its checkpoint, the restarted query runs the
same batch (same id, same input) again.  Every row therefore carries its
``batch_id`` and the ``attempt`` that wrote it.  Once all rows of an attempt
are in the table ``rows``, one row goes to the table ``finished``; readers keep
one finished attempt of each batch.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NAMES = [T.StructField("batch_id", T.LongType()), T.StructField("attempt", T.StringType())]


def write_batch_output(df: DataFrame, out_dir: str, batch_id: int) -> None:
    """Append one attempt of one micro-batch's output."""
    names = [F.lit(batch_id).cast("bigint").alias("batch_id"), F.lit(uuid.uuid4().hex).alias("attempt")]
    df.select("*", *names).write.mode("append").parquet(f"{out_dir}/rows")
    df.sparkSession.range(1).select(*names).coalesce(1).write.mode("append").parquet(f"{out_dir}/finished")


def _table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The stored rows; none before the first batch."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _finished(spark: SparkSession, out_dir: str) -> DataFrame:
    """One attempt of every finished batch."""
    return _table(spark, f"{out_dir}/finished", T.StructType(_NAMES)).groupBy("batch_id").agg(F.min("attempt").alias("attempt"))


def read_all_batches(spark: SparkSession, out_dir: str, schema: T.StructType) -> DataFrame:
    """Every finished batch's output, with its ``batch_id``."""
    rows = _table(spark, f"{out_dir}/rows", T.StructType([*schema.fields, *_NAMES]))
    return rows.join(_finished(spark, out_dir), ["batch_id", "attempt"], "left_semi").select(*schema.names, "batch_id")


def read_latest_batch(spark: SparkSession, out_dir: str, schema: T.StructType) -> DataFrame:
    """Output of the newest finished batch (for complete-mode results)."""
    newest = _finished(spark, out_dir).orderBy(F.desc("batch_id")).first()
    if newest is None:
        return spark.createDataFrame([], schema)
    # A literal, so that the scan skips the files of other batches by their statistics.
    rows = _table(spark, f"{out_dir}/rows", T.StructType([*schema.fields, *_NAMES]))
    return rows.where((F.col("batch_id") == newest.batch_id) & (F.col("attempt") == newest.attempt)).select(*schema.names)


def newest_rows(changes: DataFrame, key: list[str]) -> DataFrame:
    """The row of each key that the newest batch wrote."""
    rest = [c for c in changes.columns if c not in key and c != "batch_id"]
    newest = changes.groupBy(*key).agg(F.max(F.struct("batch_id", *rest)).alias("_v"))
    return newest.select(*key, "_v.*").select(*changes.columns)
