"""Delimited text files: reading flight files and writing locale-formatted reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightdeck import schema as S
from flightdeck.functions.text import plain_decimal_text


def scan_csv(
    spark: SparkSession,
    path: str,
    view_name: str | None = None,
    sep: str = ",",
    encoding: str = "UTF-8",
    header: bool = True,
    quote: str = '"',
    escape: str = '"',
) -> DataFrame:
    """Read delimited text with a header; every column a nullable string.

    Malformed rows (too few or too many fields) are always dropped: column
    pruning inside the CSV parser is switched off, so which rows survive does
    not depend on the columns a later query reads.  Empty fields become NULL;
    marker text such as ``NA`` stays as it is.  Quoted fields follow RFC 4180:
    a double quote inside a quoted field is written twice.
    """
    df = (
        spark.read.option("header", header)
        .option("sep", sep)
        .option("encoding", encoding)
        .option("quote", quote)
        .option("escape", escape)
        .option("mode", "DROPMALFORMED")
        .option("columnPruning", False)
        .option("inferSchema", False)
        .csv(path)
    )
    if view_name:
        df.createOrReplaceTempView(view_name)
    return df


def scan_tsv(
    spark: SparkSession, path: str, view_name: str | None = None, header: bool = False
) -> DataFrame:
    """Read UTF-8 tab-separated text positionally (``_c0``, ``_c1`` ...) unless ``header``."""
    return scan_csv(spark, path, view_name, sep="\t", encoding="UTF-8", header=header)


def flights_from_csv(df: DataFrame) -> DataFrame:
    """Rename the delivered header columns of a scanned flight file to record columns.

    Columns are selected by name, so any order and any extra columns work;
    a missing column becomes NULL.
    """
    present = set(df.columns)
    return df.select(
        *[
            (F.col(f"`{h}`") if h in present else F.lit(None).cast("string")).alias(c)
            for h, c in S.HEADER_TO_COLUMN.items()
        ]
    )


def write_locale_csv(df: DataFrame, path: str, sep: str = ";", single_file: bool = False) -> None:
    """Write a report as delimited text with a header and decimal commas into a new folder ``path``.

    Fractional columns are written in plain decimal notation with ``,`` as the
    decimal mark; integers as plain digits.  Text is written as it is: padding
    kept, and a value holding the separator or a double quote is quoted with
    inner quotes doubled.  ``single_file`` gathers the output into one part
    file and is meant for bounded reports such as a top ten.  Existing output
    is never removed: writing to a folder that already exists fails.
    """

    def formatted(field: T.StructField):
        c = F.col(field.name)
        if isinstance(field.dataType, (T.DoubleType, T.FloatType, T.DecimalType)):
            return F.translate(plain_decimal_text(c), ".", ",").alias(field.name)
        return c.cast("string").alias(field.name)

    out = df.select(*[formatted(f) for f in df.schema.fields])
    if single_file:
        out = out.coalesce(1)
    (
        out.write.option("header", True)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_locale_csv(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """Read back a report written by :func:`write_locale_csv`; every field a string."""
    return (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("inferSchema", False)
        .csv(path)
    )
