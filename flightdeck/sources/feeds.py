"""Delivered delimited flight files, stored one physical line per row.

A delivery is a row of ``feed_files`` (its delimiter and whether line 1 is a
header) plus its lines in ``feed_lines``.  Lines are parsed with Spark's
built-in regular expressions, so parsing stays inside generated code and every
file is read with its own settings.  The common delimiters have a constant
pattern each; for any other character the pattern is built from the file's row.

Field rules: one trailing carriage return is removed; a field that starts
with a double quote runs to the next lone quote, doubled quotes inside giving
one quote; a quote left open, or text between a closing quote and the next
delimiter, makes the line malformed; an empty field is NULL; all other text
stays as it is.  A data line is well formed when it has exactly 12 fields.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightdeck import schema as S

#: Delimiters with a constant, so precompiled, pattern; all others work too.
DELIMITERS = (",", ";", "\t")
N_FIELDS = len(S.FLIGHT_COLUMNS)

_QUOTED = r'"(?:[^"]++|"")*+"'


def _field(d: str) -> str:
    """Regex of one field for delimiter ``d``: quoted, plain (not starting with a quote) or empty."""
    return rf'(?:{_QUOTED}|[^"{d}][^{d}]*+|)'


def _escape(delimiter: str) -> str:
    return "\\t" if delimiter == "\t" else re.escape(delimiter)


def strip_carriage_return(line: Column) -> Column:
    """Remove one trailing carriage return."""
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - F.lit(1))).otherwise(line)


def split_fields(line: Column, delimiter: Column, delimiters: Sequence[str] = DELIMITERS) -> Column:
    """Fields of a delimited line as an array of strings, or NULL when the line is malformed.

    The delimiter is prepended so that every field, the first included, is
    matched together with the delimiter before it; a line is well formed when
    the whole of it is a sequence of such pairs, which one pattern pass both
    checks and splits.  Empty fields become NULL and quoted fields lose their
    quotes.
    """

    def parsed(d: Column, pattern: Column) -> Column:
        prefixed = F.concat(d, line)
        raw = F.regexp_extract_all(prefixed, pattern, 1)
        # The matches tile the whole line exactly when it is well formed: any
        # text the pattern had to skip is missing from the re-joined fields.
        whole = F.concat(d, F.aggregate(raw, F.lit(None).cast("string"), lambda a, b: F.coalesce(F.concat(a, d, b), b)))
        return F.when(whole == prefixed, raw)

    written = F.regexp_replace(delimiter, r"([^\p{L}\p{N}])", r"\\$1")
    parts = _field("\0").split("\0")
    field = F.concat(F.lit(parts[0]), *[x for part in parts[1:] for x in (written, F.lit(part))])
    other = ~delimiter.isin(list(delimiters))
    result = F.when(other, parsed(delimiter, F.concat(written, F.lit("("), field, F.lit(")"))))
    for d in delimiters:
        e = _escape(d)
        result = result.when(delimiter == F.lit(d), parsed(F.lit(d), F.lit(rf"{e}({_field(e)})")))
    return F.transform(result, _unquote)


def _unquote(x: Column) -> Column:
    """Field text to value: empty is NULL; a quoted field loses its quotes and undoubles inner ones."""
    inner = F.substr(x, F.lit(2), F.length(x) - F.lit(2))
    return (
        F.when(x == F.lit(""), F.lit(None).cast("string"))
        .when(x.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"')))
        .otherwise(x)
    )


def classify_lines(files: DataFrame, lines: DataFrame, delimiters: Sequence[str] = DELIMITERS) -> DataFrame:
    """Every delivered line with its file settings, parsed fields and kind.

    ``kind`` is ``header`` (line 1 of a file with a header), ``blank``,
    ``data`` (exactly 12 fields) or ``malformed``.
    """
    info = files.select("file_id", "delimiter", "has_header")
    clean = strip_carriage_return(F.col("line"))
    joined = lines.join(info, "file_id")
    parsed = joined.select(
        "file_id",
        "line_no",
        "line",
        "delimiter",
        "has_header",
        split_fields(clean, F.col("delimiter"), delimiters).alias("fields"),
        (clean == F.lit("")).alias("_blank"),
    )
    kind = (
        F.when(F.col("has_header") & (F.col("line_no") == 1), F.lit("header"))
        .when(F.col("_blank"), F.lit("blank"))
        .when(F.size("fields") == F.lit(N_FIELDS), F.lit("data"))
        .otherwise(F.lit("malformed"))
    )
    return parsed.withColumn("kind", kind).drop("_blank")


def header_positions(files: DataFrame, lines: DataFrame, delimiters: Sequence[str] = DELIMITERS) -> DataFrame:
    """Per file with a header: the 1-based field position of each record column (0 if absent).

    Only line 1 of each file is read; the filter reaches the Parquet scan, so
    row groups without a first line are skipped.
    """
    first_lines = lines.where(F.col("line_no") == F.lit(1))
    headers = classify_lines(files.where(F.col("has_header")), first_lines, delimiters).where(
        F.col("kind") == F.lit("header")
    )
    return headers.select(
        "file_id",
        *[
            F.coalesce(F.array_position("fields", F.lit(h)), F.lit(0)).cast("int").alias(f"_pos_{c}")
            for h, c in S.HEADER_TO_COLUMN.items()
        ],
    )


def records_from_lines(classified: DataFrame, positions: DataFrame) -> DataFrame:
    """Raw flight records from the well-formed data lines, columns mapped by header name.

    ``positions`` comes from :func:`header_positions`.  Files without a header
    use the standard field order; a header that lacks a column name leaves
    that column NULL.
    """
    data = classified.where(F.col("kind") == F.lit("data"))
    with_pos = data.join(positions, "file_id", "left")

    def column(i: int, name: str) -> Column:
        pos = F.coalesce(F.col(f"_pos_{name}"), F.lit(i + 1))
        return F.when(pos > 0, F.try_element_at("fields", pos)).alias(name)

    return with_pos.select(
        F.col("file_id").cast("bigint"),
        F.col("line_no").cast("int"),
        *[column(i, c) for i, c in enumerate(S.FLIGHT_COLUMNS)],
    )


def ingest_feed_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Read every delivered file by its header into raw all-string flight records.

    Malformed and blank lines are dropped; repeated lines and resent files
    are all kept.
    """
    return records_from_lines(classify_lines(files, lines), header_positions(files, lines))


def quarantine_malformed_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Every line that is neither a header, blank, nor a well-formed data line, as stored."""
    classified = classify_lines(files, lines)
    return classified.where(F.col("kind") == F.lit("malformed")).select(
        F.col("file_id").cast("bigint"), F.col("line_no").cast("int"), "line"
    )


def ingest_headerless(files: DataFrame, lines: DataFrame, delimiter: str = "\t") -> DataFrame:
    """Read the files of one delimiter positionally, ignoring any header.

    Every non-blank line is data, a header line included; lines with exactly
    12 fields become ``_c0`` .. ``_c11``.
    """
    chosen = files.where(F.col("delimiter") == F.lit(delimiter)).withColumn("has_header", F.lit(False))
    classified = classify_lines(chosen, lines)
    return classified.where(F.col("kind") == F.lit("data")).select(
        F.col("file_id").cast("bigint"),
        F.col("line_no").cast("int"),
        *[F.col("fields")[i].alias(f"_c{i}") for i in range(N_FIELDS)],
    )


def feed_file_reconciliation(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Per delivered file: declared count against data lines, accepted rows and rejected lines."""
    classified = classify_lines(files, lines)
    per_file = classified.groupBy("file_id").agg(
        F.count_if(F.col("kind") != F.lit("header")).alias("data_lines"),
        F.count_if(F.col("kind") == F.lit("data")).alias("accepted"),
        F.count_if(F.col("kind") == F.lit("malformed")).alias("rejected"),
    )
    out = files.join(per_file, "file_id", "left")

    def zero(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)

    verdict = (
        F.when(F.col("declared_rows").isNull(), F.lit("missing"))
        .when(F.col("declared_rows") == F.coalesce(F.col("data_lines"), F.lit(0)), F.lit("match"))
        .otherwise(F.lit("mismatch"))
    )
    return out.select(
        F.col("file_id").cast("bigint"),
        "file_name",
        F.col("declared_rows").cast("int"),
        zero("data_lines"),
        zero("accepted"),
        zero("rejected"),
        verdict.alias("verdict"),
    )


def duplicate_deliveries(files: DataFrame, lines: DataFrame) -> DataFrame:
    """File names delivered more than once, and whether all deliveries hold the same lines.

    Content equality is exact: for each (file name, line number, text) the
    number of deliveries holding it is counted, and the deliveries are
    identical when every such pair is held by all of them.  Only lines of
    resent names take part in that count.
    """
    by_name = files.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min(F.struct("delivered_at", "file_id"))["file_id"].alias("first_file_id"),
        F.max(F.struct("delivered_at", "file_id"))["file_id"].alias("last_file_id"),
    )
    resent = by_name.where(F.col("deliveries") > 1)
    resent_files = files.select("file_id", "file_name").join(resent.select("file_name"), "file_name", "left_semi")
    held = (
        lines.join(resent_files, "file_id")
        .groupBy("file_name", "line_no", "line")
        .agg(F.count_distinct("file_id").alias("_holders"))
        .groupBy("file_name")
        .agg(F.min("_holders").alias("_min_holders"))
    )
    return resent.join(held, "file_name", "left").select(
        "file_name",
        F.col("deliveries").cast("bigint"),
        F.col("first_file_id").cast("bigint"),
        F.col("last_file_id").cast("bigint"),
        F.coalesce(F.col("_min_holders") == F.col("deliveries"), F.lit(True)).alias("identical"),
    )
