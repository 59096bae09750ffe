"""Token ids of a corpus as compact binary pages, written and read back in document order.

Ids are kept in patched frame-of-reference blocks of 128: each block stores
its minimum and, packed at a common bit width, every id's distance from it.
The width fits most of the block's distances; the high parts of the others go
to an exception list.  Pages hold whole documents and are rows of a Parquet
table, so that a write is complete or absent, a lost executor's pages are
simply written again, and any shared store serves.

The table's columns: ``part`` and ``page`` (order of the pages), ``first``
(tokens of the part before the page), ``doc_ids``
and ``n_tokens`` (the page's documents), ``widths``, ``minimums`` and
``block_starts`` (the index of the page's blocks: bit width, minimum, and first
byte in ``packed``), ``packed``, ``exception_at`` and ``exception_high``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightdeck.llm.tokens import ID_TYPE, tokenizer_table

BLOCK = 128
#: A page is closed once it holds this many ids.
PAGE_IDS = 1 << 17
#: Share of a block's distances that its bit width must fit.
PACKED_SHARE = 0.9

PAGE_SCHEMA = pa.schema(
    [
        ("part", pa.int32()),
        ("page", pa.int32()),
        ("first", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("n_tokens", pa.list_(pa.int64())),
        ("widths", pa.binary()),
        ("minimums", pa.binary()),
        ("block_starts", pa.binary()),
        ("packed", pa.binary()),
        ("exception_at", pa.binary()),
        ("exception_high", pa.binary()),
    ]
)
PAGE_COLUMNS = (
    "part int, page int, first bigint, doc_ids array<bigint>, n_tokens array<bigint>, widths binary, minimums binary, "
    "block_starts binary, packed binary, exception_at binary, exception_high binary"
)


def _bits(distances: np.ndarray) -> np.ndarray:
    """The last 32 axis: each distance's bits, highest first."""
    return np.unpackbits(distances.astype(">u4").view(np.uint8).reshape(*distances.shape, 4), axis=-1)


def pack_ids(ids: np.ndarray) -> dict[str, bytes]:
    """Pack ids; the last block is filled up with its last id."""
    fill = -len(ids) % BLOCK
    blocks = np.concatenate([ids, np.repeat(ids[-1:], fill)]).reshape(-1, BLOCK)
    minimums = blocks.min(axis=1)
    distances = blocks - minimums[:, None]
    common = np.partition(distances, int(BLOCK * PACKED_SHARE), axis=1)[:, int(BLOCK * PACKED_SHARE)]
    widths = np.ceil(np.log2(common.astype(np.float64) + 1)).astype(np.uint8)
    block_bytes = widths.astype(np.int64) * (BLOCK // 8)
    starts = np.cumsum(block_bytes) - block_bytes
    packed = np.zeros(int(block_bytes.sum()), np.uint8)
    for width in np.unique(widths[widths > 0]):
        chosen = np.flatnonzero(widths == width)
        bits = _bits(distances[chosen])[:, :, 32 - width :].reshape(len(chosen), -1)
        packed[starts[chosen][:, None] + np.arange(int(width) * (BLOCK // 8))] = np.packbits(bits, axis=1)
    high = distances.astype(np.int64) >> widths[:, None].astype(np.int64)
    at = np.flatnonzero(high)
    return {
        "widths": widths.tobytes(),
        "minimums": minimums.astype(ID_TYPE).tobytes(),
        "block_starts": starts.astype("<i8").tobytes(),
        "packed": packed.tobytes(),
        "exception_at": at.astype("<u4").tobytes(),
        "exception_high": high.reshape(-1)[at].astype("<u4").tobytes(),
    }


def unpack_ids(page: dict[str, bytes], n: int) -> np.ndarray:
    """The first ``n`` ids of a packed page."""
    widths = np.frombuffer(page["widths"], np.uint8)
    starts, packed = np.frombuffer(page["block_starts"], "<i8"), np.frombuffer(page["packed"], np.uint8)
    blocks = np.zeros((len(widths), BLOCK), np.int64)
    for width in np.unique(widths[widths > 0]):
        chosen = np.flatnonzero(widths == width)
        rows = packed[starts[chosen][:, None] + np.arange(int(width) * (BLOCK // 8))]
        bits = np.zeros((len(chosen), BLOCK, 32), np.uint8)
        bits[:, :, 32 - width :] = np.unpackbits(rows, axis=1).reshape(len(chosen), BLOCK, width)
        blocks[chosen] = np.packbits(bits, axis=-1).view(">u4")[:, :, 0]
    at = np.frombuffer(page["exception_at"], "<u4")
    blocks.reshape(-1)[at] += np.frombuffer(page["exception_high"], "<u4").astype(np.int64) << widths[at // BLOCK].astype(np.int64)
    blocks += np.frombuffer(page["minimums"], ID_TYPE).astype(np.int64)[:, None]
    return blocks.reshape(-1)[:n].astype(ID_TYPE)


def _pages(batches: Iterator[pa.RecordBatch], tokenizer_file: str, end_id: int) -> Iterator[pa.RecordBatch]:
    table, end = tokenizer_table(tokenizer_file), np.array([end_id], ID_TYPE)
    part, page, first = TaskContext.get().partitionId(), 0, 0
    doc_ids, counts, held, size = [], [], [], 0

    def close() -> pa.RecordBatch:
        place = {"part": part, "page": page, "first": first, "doc_ids": doc_ids, "n_tokens": counts}
        return pa.RecordBatch.from_pylist([place | pack_ids(np.concatenate(held))], PAGE_SCHEMA)

    for batch in batches:
        ids_of_rows = batch.column(0).to_pylist()
        for row, ids, bounds in table.encode(batch.column(1)):
            for k, n in enumerate(np.diff(bounds).tolist()):
                held += [ids[bounds[k] : bounds[k + 1]], end]
                doc_ids.append(ids_of_rows[row + k])
                counts.append(n + 1)
                size += n + 1
                if size >= PAGE_IDS:
                    yield close()
                    page, first = page + 1, first + size
                    doc_ids, counts, held, size = [], [], [], 0
    if held:
        yield close()


def write_token_pages(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, doc_id: str = "doc_id", text: str = "text") -> None:
    """Encode every whole text, end each document with ``end_id``, and write pages in ascending document order.

    A null or empty text is a document of only its end id.  A null document id
    comes first; rows that repeat an id are documents of their own, ordered by
    text.  Other columns are ignored.  An empty table writes an empty table.
    """
    ordered = docs.select(F.col(doc_id).cast("bigint"), F.col(text)).toDF("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(lambda batches: _pages(batches, tokenizer_file, end_id), PAGE_COLUMNS).write.parquet(path)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for page in batch.to_pylist():
            counts = np.array(page["n_tokens"], np.int64)
            ends = np.cumsum(counts)
            bounds = np.concatenate([[0], ends]).astype(np.int32) * ID_TYPE.itemsize
            ids = pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(bounds), pa.py_buffer(unpack_ids(page, int(ends[-1])))])
            starts = pa.array(page["before_part"] + page["first"] + ends - counts)
            yield pa.RecordBatch.from_arrays([pa.array(page["doc_ids"], pa.int64()), starts, ids], ["doc_id", "start", "ids"])


def read_token_pages(spark: SparkSession, path: str) -> DataFrame:
    """Documents of written pages: ``doc_id``, ``start`` (ids of all documents before it) and ``ids`` (packed ``<u4``)."""
    pages = spark.read.schema(PAGE_COLUMNS).parquet(path)
    tokens = F.aggregate("n_tokens", F.lit(0).cast("bigint"), lambda total, n: total + n)
    # One row for each writing task, so neither the running sum nor the broadcast grows with the documents.
    parts = pages.groupBy("part").agg(F.sum(tokens).alias("tokens"))
    before: Column = F.coalesce(F.sum("tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = parts.select("part", before.alias("before_part"))
    return pages.join(F.broadcast(starts), "part").mapInArrow(_documents, "doc_id bigint, start bigint, ids binary")
