"""Exact duplicates among texts, found by refining groups step by step with Spark's own functions.

Texts are grouped by length, then by a hash of their beginning, and only texts
whose group still has company get a digest of their full content.  Which
groups those are reaches the texts as a bitmap of fixed size, so texts without
company never leave their task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightdeck.llm.key_filter import may_match
from flightdeck.llm.stored import stored

#: Characters of the normalised text in the second step's hash.
PREFIX_CHARS = 256
#: Reference: one row per document with the document that stays for its text.
EXACT_DUPLICATES_SQL = """
WITH texts AS (
    SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\\x20\\x09-\\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id,
       min(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept,
       text_sha256
FROM texts
WINDOW same AS (PARTITION BY text_sha256)
"""


def normalised(text: Column) -> Column:
    """The text with every run of ASCII white space as one space; null as empty.

    Single characters are replaced without a regular expression, which only
    texts with longer runs need then.
    """
    spaced = F.coalesce(text, F.lit(""))
    for character in "\t\n\x0b\x0c\r":
        spaced = F.replace(spaced, F.lit(character), F.lit(" "))
    return F.when(F.contains(spaced, F.lit("  ")), F.regexp_replace(spaced, " {2,}", " ")).otherwise(spaced)


def _rough_key(content: Column) -> Column:
    return F.xxhash64(F.length(content), F.substring(content, 1, PREFIX_CHARS))


def mark_shared_lengths(rows: DataFrame, content: Column, name: str) -> DataFrame:
    """``rows`` with the boolean ``name``: false only if no other row's content has the same length.

    Lengths are counted in each task first, so that a common one moves a few times only.
    """
    lengths = rows.select(F.length(content).alias("length")).groupBy("length").count().where("count > 1")
    return may_match(rows, F.length(content), stored(lengths.select("length"), "shared-lengths"), name)


def _mark_shared(rows: DataFrame, content: Column, name: str) -> DataFrame:
    """``rows`` with the boolean ``name``: false only if no other row's content has the same length and beginning.

    Beginnings are hashed only where the length is shared.
    """
    rows = mark_shared_lengths(rows, content, "__same_length")
    rough = F.when(F.col("__same_length"), _rough_key(content))
    keys = rows.where("__same_length").select(_rough_key(content).alias("rough")).groupBy("rough").count().where("count > 1")
    marked = may_match(rows, rough, stored(keys.select("rough"), "shared-beginnings"), name)
    return marked.withColumn(name, F.col("__same_length") & F.col(name)).drop("__same_length")


def duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Texts that several rows share: ``text_sha256``, ``keep_id`` (smallest id, null only if all are null) and ``group_size``."""
    texts = docs.select(F.col(doc_id).alias("doc_id"), normalised(F.col(text)).alias("content"))
    shared = _mark_shared(texts, F.col("content"), "shared").where("shared")
    groups = shared.groupBy(F.sha2("content", 256).alias("text_sha256")).agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    # Written out, the groups are no part of a later join's plan, and Spark can split the rows of a hot text there.
    return stored(groups.where("group_size > 1"), "duplicate-groups")


def first_of_each(rows: DataFrame, key: Column, doc_id: str) -> DataFrame:
    """For each key the whole row with the smallest id; rows without an id come last."""
    order = F.struct(F.col(doc_id).isNull(), F.col(doc_id))
    return rows.groupBy(key.alias("__key")).agg(F.min_by(F.struct(*rows.columns), order).alias("__row")).select("__row.*")


def mark_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` of its normalised text.

    Null and empty texts are equal to each other.  Rows without an id stay
    only where no row of their group has one.  Rows that repeat the smallest
    id of a group are all marked as kept; ``drop_duplicates`` leaves one.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.sha2(normalised(F.col(text)), 256).alias("text_sha256"))
    marked = rows.join(duplicate_groups(docs, doc_id, text), "text_sha256", "left")
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return marked.select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("bigint")).alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        "text_sha256",
    )


def drop_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents, all columns unchanged, with the smallest id's row left of each group of equal texts.

    Texts whose length and beginning no other shares stay where they are.  Of
    the others each task keeps one row per text before anything is shuffled,
    so that a text with very many copies moves a few times only.
    """
    # As a column of its own, the normalised text is computed once for each use of the rows.
    content = F.col("__content")
    rows = _mark_shared(docs.withColumn("__content", normalised(F.col(text))), content, "__shared")
    digested = rows.where("__shared").select(*docs.columns, F.sha2(content, 256).alias("__digest"))
    once = first_of_each(digested, F.col("__digest"), doc_id)
    return rows.where("NOT __shared").select(docs.columns).unionByName(once.select(docs.columns))
