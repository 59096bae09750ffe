"""Telling rows that cannot have a match in a join from those that may, before anything is shuffled.

The keys of one side set bits in a bitmap of bounded size, which is broadcast.
A row whose bit is not set has no match; the others still go through the join
itself, so a bit that another key has set too costs work but no correctness.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most parts of the bitmap, of 4 KB each: 32 MB.  From some hundred million keys on most bits are set, and fewer rows are told apart.
PARTS = 8192
#: Bits for each key as long as the bitmap may grow.
KEY_BITS = 16
_PART_BITS = 32768


def _place(key: Column, parts: int) -> tuple[Column, Column]:
    place = F.pmod(F.xxhash64(key), F.lit(parts * _PART_BITS))
    return (place / _PART_BITS).cast("int"), place % _PART_BITS


def may_match(rows: DataFrame, key: Column, keys: DataFrame, name: str) -> DataFrame:
    """``rows`` with the boolean ``name``: false only if ``key`` is not in the one column of ``keys``, a written table."""
    parts = min(PARTS, keys.count() * KEY_BITS // _PART_BITS + 1)
    part, bit = _place(F.col(keys.columns[0]), parts)
    bitmap = keys.groupBy(part.alias("__part")).agg(F.bitmap_construct_agg(bit).alias("__bits"))
    part, bit = _place(key, parts)
    byte = F.conv(F.hex(F.substring("__bits", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False))
    return rows.withColumn("__part", part).join(F.broadcast(bitmap), "__part", "left").withColumn(name, found).drop("__part", "__bits")
