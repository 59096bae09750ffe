"""Drawing the documents that look most like a target text set, by importance weights of hashed n-grams.

Every run of one to three words falls into a bucket by its checksum.  A bucket
that is commoner in the target than in the corpus has a positive gain; a
document's weight is the sum of its features' gains, and seeded noise turns
the highest weights into a random draw (the Gumbel top-k trick).
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightdeck.llm.stored import stored
from flightdeck.llm.words import ALPHANUMERIC

BUCKETS = 10_000
#: Lower-cases A to Z only and turns every byte between words into a space.
_PLAIN = bytes(b + 32 if 0x41 <= b <= 0x5A else b if ALPHANUMERIC[b] else 0x20 for b in range(256))
#: A word at a word boundary, with up to two more; overlapping matches begin at every word.
_RUNS = regex.compile(rb"(?<![^ ])([^ ]++)(?:( [^ ]++)( [^ ]++)?)?")
_BUCKET_TYPE = np.dtype("<u2")


def feature_buckets(text: bytes) -> tuple[int, np.ndarray]:
    """Number of words of a text, and the bucket of each of its runs of one to three words."""
    plain = b" ".join(text.translate(_PLAIN).split())
    sums, words = [], 0
    add = sums.append
    for run in _RUNS.finditer(plain, overlapped=True):
        one, second, third = run.groups()
        # A checksum goes on where that of the shorter run ended.
        add(one_sum := crc32(one))
        words += 1
        if second:
            add(two_sum := crc32(second, one_sum))
            if third:
                add(crc32(third, two_sum))
    return words, (np.array(sums, np.uint32) % BUCKETS).astype(_BUCKET_TYPE)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, packed = [], []
        for text in batch.column("text").cast(pa.large_binary()):
            n, buckets = feature_buckets(text.as_py() or b"")
            words.append(n)
            packed.append(buckets.tobytes())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(words, pa.int64()), pa.array(packed, pa.binary())], ["doc_id", "n_words", "buckets"])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for packed in batch.column("buckets"):
            totals += np.bincount(np.frombuffer(packed.as_buffer(), _BUCKET_TYPE), minlength=BUCKETS)
    yield pa.RecordBatch.from_arrays([pa.array(range(BUCKETS), pa.int32()), pa.array(totals)], ["bucket", "features"])


def _features_of(rows: DataFrame, doc_id: Column, text: str) -> DataFrame:
    return rows.select(doc_id.cast("bigint").alias("doc_id"), F.col(text).alias("text")).mapInArrow(_features, "doc_id bigint, n_words bigint, buckets binary")


def bucket_counts(features: DataFrame) -> np.ndarray:
    """How many features each bucket holds: each task sums up its own rows, so a common one moves once for each task."""
    totals = features.select("buckets").mapInArrow(_count, "bucket int, features bigint").groupBy("bucket").agg(F.sum("features").alias("features"))
    counts = np.zeros(BUCKETS)
    for row in totals.collect():  # at most one row for each bucket
        counts[row.bucket] = row.features
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares in the target and the corpus, rounded down."""
    ratio = (target + 1) * (corpus.sum() + BUCKETS) / ((corpus + 1) * (target.sum() + BUCKETS))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def _noise(doc_id: Column, seed: int) -> Column:
    """A Gumbel value in thousandths from a hash of seed and id; a null id hashes as empty."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("bigint")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296)))


def _ranked(scored: DataFrame, percent: int, min_words: int) -> DataFrame:
    """Number the highest scores of documents with enough words across all tasks, without bringing them together."""
    order = [(F.col("n_words") >= min_words).desc(), F.col("score").desc(), F.col("doc_id").asc_nulls_last()]
    placed = scored.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id())
    placed = stored(placed, "documents-by-score")  # the place holds the task's number above 33 bits of the row's
    part, row = F.shiftright("place", 33), F.col("place").bitwiseAND((1 << 33) - 1)
    # One row for each task that sorted.
    parts = placed.groupBy(part.alias("part")).agg(F.count("*").alias("rows"), F.count_if(F.col("n_words") >= min_words).alias("long_enough"))
    before = F.coalesce(F.sum("rows").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    drawn = F.floor(F.sum("long_enough").over(Window.partitionBy()) * percent / 100)
    parts = parts.select("part", before.alias("before"), drawn.alias("drawn"))
    rank = F.col("before") + row + 1
    joined = placed.withColumn("part", part).join(F.broadcast(parts), "part")
    return joined.withColumn("rank", F.when(rank <= F.col("drawn"), rank))


def draw_like_target(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, seed: int = 42, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank``.

    ``rank`` numbers the drawn documents, best first, and is null for others.
    Drawn are ``percent`` of the documents with at least ``min_words`` words,
    those with the highest scores; ties go to the smaller id, and null ids
    come last.  A null or empty text has no features and weight 0.  Rows that
    repeat an id are documents of their own.  Only ``text`` is read of
    ``target``; an empty target has equal shares in all buckets.  Other columns
    are ignored.
    """
    features = stored(_features_of(docs, F.col(doc_id), text), "document-features")
    gains = bucket_gains(bucket_counts(features), bucket_counts(_features_of(target, F.lit(0), text)))

    @F.arrow_udf("bigint")
    def weight(buckets: pa.Array) -> pa.Array:
        return pa.array([int(gains[np.frombuffer(packed.as_buffer(), _BUCKET_TYPE)].sum()) for packed in buckets], pa.int64())

    weighed = features.select("doc_id", "n_words", (F.octet_length("buckets") / _BUCKET_TYPE.itemsize).cast("bigint").alias("n_features"), weight("buckets").alias("weight"))
    scored = stored(weighed.withColumn("score", F.col("weight") + _noise(F.col("doc_id"), seed)), "document-scores")
    return _ranked(scored, percent, min_words).select("doc_id", "n_features", "weight", "score", "rank")
