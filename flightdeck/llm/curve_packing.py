"""Packing documents into token sequences so that similar documents share a sequence.

Each text becomes a vector of hashed words projected to three dimensions, and
its place on a Hilbert curve through that space is a sort key: documents close
on the curve are close in vocabulary.  The curve is cut into stretches of about
equal bytes, and the task of a stretch lays its documents end to end and cuts
every ``length`` tokens.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightdeck.llm.stored import stored
from flightdeck.llm.tokens import ID_TYPE, tokenizer_table
from flightdeck.llm.words import hashed_words, mix

DIMENSIONS = 3
#: Bits for each dimension on the curve.
CURVE_BITS = 10
#: Cells of the curve whose bytes are summed up to place the cuts.
CELLS = 1 << 15
#: Text of one stretch of the curve.
STRETCH_BYTES = 1 << 26
_PROJECTION = np.random.default_rng(11).standard_normal((1 << 14, DIMENSIONS)).astype(np.float32)

PIECE_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("start", pa.int64()),
        ("length", pa.int64()),
        ("ids", pa.binary()),
        ("doc_tokens", pa.int64()),
        ("sequence_id", pa.int64()),
        ("offset", pa.int64()),
    ]
)
_PIECE_COLUMNS = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Positions on the Hilbert curve of cells given as one row of non-negative coordinates each.

    Works down from the highest bit: within each half-size cube the remaining
    coordinates are reflected or swapped into the curve's standard position,
    and the Gray code of the cubes is undone at the end.
    """
    x = cells.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):
        bit, below = 1 << level, (1 << level) - 1
        for axis in range(len(x)):
            upper = (x[axis] & bit) != 0
            exchanged = np.where(upper, 0, (x[0] ^ x[axis]) & below)
            x[0] ^= np.where(upper, below, exchanged)
            x[axis] ^= exchanged
    for axis in range(1, len(x)):
        x[axis] ^= x[axis - 1]
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] & (1 << level), (1 << level) - 1, 0)
    x ^= flip
    index = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for axis in range(len(x)):
            index = index << 1 | x[axis] >> level & 1
    return index


def _curve_keys(texts: pa.Array, doc_ids: pa.Array) -> pa.Array:
    vectors = np.zeros((len(texts), DIMENSIONS))
    for words in hashed_words(texts):
        values = _PROJECTION[words.hashes >> np.uint64(50)]
        sums = np.concatenate([np.zeros((1, DIMENSIONS)), np.cumsum(values, axis=0, dtype=np.float64)])[words.bounds]
        counts = np.maximum(1, np.diff(words.bounds))
        vectors[words.first_row : words.first_row + words.rows] = np.diff(sums, axis=0) / np.sqrt(counts)[:, None]
    cells = (1 << CURVE_BITS) / (1 + np.exp(-vectors))
    index = hilbert_index(np.clip(cells, 0, (1 << CURVE_BITS) - 1), CURVE_BITS)
    ties = mix(doc_ids.cast(pa.int64()).fill_null(0).to_numpy(zero_copy_only=False).astype(np.uint64)) >> np.uint64(32)
    return pa.array(index << 32 | ties.astype(np.int64))


def curve_key(text: Column, doc_id: Column) -> Column:
    """Place of a whole text on the curve, with ties spread by a hash of the id so that copies can be split."""

    @F.arrow_udf("bigint")
    def key(texts: pa.Array, doc_ids: pa.Array) -> pa.Array:
        return _curve_keys(texts, doc_ids)

    return key(text, doc_id)


def _powers_of_two(n: int) -> list[int]:
    return [1 << k for k in range(n.bit_length() - 1, -1, -1) if n >> k & 1]


def _pack(batches: Iterator[pa.RecordBatch], tokenizer_file: str, end_id: int, length: int) -> Iterator[pa.RecordBatch]:
    table, end = tokenizer_table(tokenizer_file), np.array([end_id], ID_TYPE)
    sequence = TaskContext.get().partitionId() << 40
    rows: list[tuple] = []  # pieces, in the schema's order

    def take(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else [()] * len(PIECE_SCHEMA)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, PIECE_SCHEMA)], schema=PIECE_SCHEMA)

    filled, opened = 0, 0  # tokens of the open sequence, and where its pieces begin in rows
    for batch in batches:
        doc_ids = batch.column(0).to_pylist()
        for row, ids, bounds in table.encode(batch.column(1)):
            for k in range(len(bounds) - 1):
                tokens = np.concatenate([ids[bounds[k] : bounds[k + 1]], end])
                start = 0
                while start < len(tokens):
                    piece = tokens[start : start + length - filled]
                    rows.append((doc_ids[row + k], start, len(piece), piece.tobytes(), len(tokens), sequence, filled))
                    start, filled = start + len(piece), filled + len(piece)
                    if filled == length:
                        sequence, filled, opened = sequence + 1, 0, len(rows)
            yield take(rows[:opened])
            rows, opened = rows[opened:], 0
    sizes = iter(_powers_of_two(filled))
    left, offset, tail = 0, 0, []
    for doc_id, start, _, packed, doc_tokens, _, _ in rows:
        while packed:
            if not left:
                left, offset, sequence = next(sizes), 0, sequence + 1
            n = min(left, len(packed) // ID_TYPE.itemsize)
            tail.append((doc_id, start, n, packed[: n * ID_TYPE.itemsize], doc_tokens, sequence, offset))
            packed = packed[n * ID_TYPE.itemsize :]
            start, offset, left = start + n, offset + n, left - n
    yield take(tail)


def _stretches(keyed: DataFrame) -> tuple[DataFrame, int]:
    """Documents with the number of their ``stretch``, and how many there are.

    Bytes are summed by cells of the curve, so that long documents and crowded
    places get stretches of their own.  A cell of more than a stretch's bytes,
    such as the copies of one text, is dealt evenly over several.
    """
    shift = 32 + DIMENSIONS * CURVE_BITS - (CELLS.bit_length() - 1)
    cell, size = F.shiftright("key", shift), F.octet_length(F.coalesce("text", F.lit(""))) + 8
    cells = stored(keyed.groupBy(cell.alias("cell")).agg(F.sum(size).alias("bytes")), "curve-cells")
    total = cells.agg(F.sum("bytes")).first()[0] or 0
    stretches = max(int(keyed.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-total // STRETCH_BYTES))
    # At most CELLS rows.
    before = F.coalesce(F.sum("bytes").over(Window.orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    places = cells.select("cell", "bytes", before.alias("before"))
    within = F.pmod(F.xxhash64("key"), F.lit(1 << 20)) / (1 << 20)
    stretch = F.floor((F.col("before") + within * F.col("bytes")) * stretches / max(total, 1)).cast("int")
    # Every cell is there; an inner join would test its key for nulls first, and so compute the keys twice.
    return keyed.withColumn("cell", cell).join(F.broadcast(places), "cell", "left").withColumn("stretch", stretch).drop("cell", "bytes", "before"), stretches


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int, length: int = 2048, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut all documents, each ended by ``end_id``, into pieces that fill sequences of ``length`` tokens.

    One row per piece: its document, ``start`` (tokens of the document before
    it), ``length``, ``ids`` (packed ``<u4``), ``doc_tokens``, ``sequence_id``
    and ``offset`` in the sequence.  Every token lies in exactly one piece.
    Each task's last tokens form sequences with lengths of powers of two, so
    nothing is padded.  A null or empty text is a document of only its end id;
    null and repeated document ids are packed like any other; other columns
    are ignored; an empty table has no pieces.
    """
    rows = docs.select(F.col(doc_id).cast("bigint"), F.col(text)).toDF("doc_id", "text")
    placed, stretches = _stretches(rows.withColumn("key", curve_key(F.col("text"), F.col("doc_id"))))
    return placed.repartitionById(stretches, "stretch").sortWithinPartitions("key", "doc_id").select("doc_id", "text").mapInArrow(
        lambda batches: _pack(batches, tokenizer_file, end_id, length), _PIECE_COLUMNS
    )
