"""Intermediate tables in the shared folder, so that a lost executor never costs earlier work."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from flightdeck.workspace import work_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """A path for a table that nothing has written yet."""
    return work_dir(spark, "llm", f"{name}-{uuid.uuid4().hex}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """The same rows, written as Parquet and read back: what follows reads them instead of computing them again."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
