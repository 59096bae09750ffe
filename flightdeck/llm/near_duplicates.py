"""Texts whose sets of word n-grams are similar, joined through MinHash bands.

Every text gets a MinHash signature, cut into bands; texts that agree in a
band meet in a bucket and are compared there on their full n-gram sets.

A large bucket is cut into blocks.  To count links, every two blocks are
compared, so the work grows with the square of a group of near copies.  Where
only classes are needed, each text is compared with its own block and with one
representative of the bucket.  That brings almost all texts of a large group
into one class, with work in proportion to the group.  Texts of the bucket
that are still in other classes are then compared with all of it, block
against block, so no class is missed.  Neither pairs nor whole buckets ever lie
in one place: a task returns, for each of its texts, the number of similar
ones and the first text it hangs together with.

Words are compared in lower case and without punctuation, in any language.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightdeck.llm.components import connected_components
from flightdeck.llm.exact_dedup import first_of_each
from flightdeck.llm.key_filter import may_match
from flightdeck.llm.stored import stored
from flightdeck.llm.words import hashed_language_words, mix, shingles

#: Longest signature; more hashes allow longer bands and so fewer comparisons in vain.
MAX_HASHES = 128
#: Texts of a bucket compared with each other at once, and their bytes on average.
BLOCK_TEXTS = 512
BLOCK_BYTES = 1 << 24
#: N-grams counted at once in a comparison.
GRAMS_AT_ONCE = 4096
#: The band's number stands above this many bits of its hash in a bucket's name.
_BAND_SHIFT = 58


def choose_bands(similarity: float, recall: float) -> tuple[int, int]:
    """Bands and rows per band: the longest bands with which a pair at ``similarity`` meets with probability ``recall``."""
    for rows in range(MAX_HASHES, 0, -1):
        miss = 1 - similarity**rows
        bands = math.ceil(math.log(1 - recall) / math.log(miss)) if miss > 0 else 1
        if bands * rows <= MAX_HASHES and bands < 32:
            return bands, rows
    raise ValueError(f"no signature of {MAX_HASHES} hashes reaches a recall of {recall} at {similarity}")


def _sign(batches: Iterator[pa.RecordBatch], n: int, bands: int, rows: int) -> Iterator[pa.RecordBatch]:
    factors, shifts = np.random.default_rng(5).integers(0, 1 << 63, (2, bands * rows), dtype=np.uint64)
    factors = factors * np.uint64(2) + np.uint64(1)
    numbers = np.arange(bands, dtype=np.uint64) << np.uint64(_BAND_SHIFT)
    for batch in batches:
        for words in hashed_language_words(batch.column("text")):
            grams, bounds = shingles(words, n)
            filled = np.flatnonzero(np.diff(bounds))
            names = np.zeros((len(filled), bands), np.uint64)
            for k in range(bands * rows if len(filled) else 0):
                least = np.minimum.reduceat(grams * factors[k] + shifts[k], bounds[filled])
                names[:, k // rows] = mix(names[:, k // rows] * np.uint64(31) + least)
            names = (names >> np.uint64(64 - _BAND_SHIFT)) | numbers
            ends = np.concatenate([[0], np.cumsum(np.diff(bounds) > 0)]) * bands
            listed = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(names.astype(np.int64).reshape(-1)))
            part = batch.slice(words.first_row, words.rows)
            size = pc.binary_length(part.column("text")).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("text_id"), size, listed], ["doc_id", "text_id", "bytes", "buckets"])


def _shared_grams(sets: list[np.ndarray]) -> np.ndarray:
    """How many n-grams each two of the sets share."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, gram, copies = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    renumbered = np.cumsum(copies > 1) - 1
    common = copies[gram] > 1
    owner, gram = owner[common], renumbered[gram[common]]
    order = np.argsort(gram, kind="stable")
    owner, gram = owner[order], gram[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(gram[-1]) + 1 if len(gram) else 0, GRAMS_AT_ONCE):
        a, b = np.searchsorted(gram, [first, first + GRAMS_AT_ONCE])
        has = np.zeros((len(sets), min(GRAMS_AT_ONCE, int(gram[-1]) + 1 - first)), np.float32)
        has[owner[a:b], gram[a:b] - first] = 1
        shared += has @ has.T
    return shared


def _compare(texts: pa.Array, classes: np.ndarray, nodes: np.ndarray, buckets: np.ndarray, band: int, n: int, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """For each text: similar texts counted here, and the smallest node it hangs together with here.

    Texts that already share a class aren't compared.  A pair counts in the
    first band in which it agrees.
    """
    sets = []
    for words in hashed_language_words(texts):
        grams, bounds = shingles(words, n)
        sets += [np.unique(grams[bounds[k] : bounds[k + 1]]) for k in range(words.rows)]
    sizes = np.array([len(s) for s in sets], np.float32)
    shared = _shared_grams(sets)
    similar = np.triu(shared >= np.float32(similarity) * (sizes[:, None] + sizes - shared) - 1e-3, 1)
    similar &= classes[:, None] != classes
    one, other = np.nonzero(similar)
    counted = np.ones(len(one), bool)
    for earlier in range(band):
        counted &= buckets[one, earlier] != buckets[other, earlier]
    links = np.bincount(one[counted], minlength=len(texts)) + np.bincount(other[counted], minlength=len(texts))
    roots = nodes.copy()
    while len(one):
        before = roots.copy()
        np.minimum.at(roots, one, before[other])
        np.minimum.at(roots, other, before[one])
        if (roots == before).all():
            break
    return links, roots


def _compare_buckets(batches: Iterator[pa.RecordBatch], n: int, similarity: float) -> Iterator[pa.RecordBatch]:
    """Rows of a comparison arrive one after another, maybe over several batches."""

    def results(comparison: pa.Table) -> pa.RecordBatch:
        nodes = comparison["node"].to_numpy()
        _, once = np.unique(nodes, return_index=True)  # a repeated row of the input is one text
        comparison, nodes = comparison.take(once), nodes[once]
        buckets = np.array(comparison["buckets"].to_pylist(), np.int64)
        band = comparison["bucket"][0].as_py() >> _BAND_SHIFT
        links, roots = _compare(comparison["text"].combine_chunks(), comparison["class"].to_numpy(), nodes, buckets, band, n, similarity)
        linked = (links > 0) | (roots < nodes)
        return pa.RecordBatch.from_arrays([pa.array(nodes[linked]), pa.array(links[linked]), pa.array(roots[linked])], ["node", "links", "root"])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        names = np.stack([batch.column(name).to_numpy() for name in ("bucket", "low", "high")])
        starts = [0, *(np.flatnonzero((names[:, 1:] != names[:, :-1]).any(axis=0)) + 1).tolist()]
        if held and [held[0].column(name)[0].as_py() for name in ("bucket", "low", "high")] != names[:, 0].tolist():
            yield results(pa.Table.from_batches(held))
            held = []
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            held.append(batch.slice(start, end - start))
            if end < batch.num_rows:
                yield results(pa.Table.from_batches(held))
                held = []
    if held:
        yield results(pa.Table.from_batches(held))


def _text_id(text: Column) -> Column:
    return F.substring(F.sha2(F.coalesce(text, F.lit("")), 256), 1, 32)


def _blocks(size: Column, bytes_: Column) -> Column:
    return F.greatest(F.ceil(size / BLOCK_TEXTS), F.ceil(bytes_ / BLOCK_BYTES), F.lit(1))


def _block(blocks: Column) -> Column:
    return F.pmod(F.xxhash64("node"), blocks)


def _numbers(count: Column) -> Column:
    """An array of 0 to ``count`` - 1."""
    return F.when(count > 0, F.sequence(F.lit(0).cast("bigint"), F.greatest(count, F.lit(1)) - 1)).otherwise(F.array().cast("array<bigint>"))


def _different_buckets(members: DataFrame) -> DataFrame:
    """Buckets to compare, with their number of blocks and first text."""
    buckets = members.groupBy("bucket").agg(F.count("*").alias("size"), F.sum("bytes").alias("bytes"), F.min("node").alias("first"), F.bit_xor(F.xxhash64("node")).alias("who"))
    # Buckets of the same texts need one comparison: in the first of their bands.
    once = buckets.where("size > 1").groupBy("size", "first", "who").agg(F.min("bucket").alias("bucket"), F.first("bytes").alias("bytes"))
    return once.select("bucket", "first", _blocks(F.col("size"), F.col("bytes")).alias("blocks"))


def all_comparisons(members: DataFrame) -> DataFrame:
    """Each text of a bucket against every block of it, so that every two texts meet once."""
    met = members.join(_different_buckets(members).drop("first"), "bucket").withColumn("own", _block(F.col("blocks")))
    met = met.select("node", "bucket", "own", F.explode(_numbers(F.col("blocks"))).alias("against"))
    # Texts of one block are compared where it meets itself; elsewhere they share a class, which leaves them out.
    kind = F.when(F.col("own") == F.col("against"), F.col("node")).otherwise(F.col("own"))
    return met.select("node", "bucket", F.least("own", "against").alias("low"), F.greatest("own", "against").alias("high"), kind.alias("class"))


def first_comparisons(members: DataFrame) -> DataFrame:
    """Each text of a bucket in one block of it, and the bucket's first text in every block."""
    once = _different_buckets(members)
    met = members.join(once.drop("first"), "bucket").select("node", "bucket", "blocks", _block(F.col("blocks")).alias("low"), F.lit(0).cast("bigint").alias("high"), F.col("node").alias("class"))
    first = once.where("blocks > 1").select(F.col("first").alias("node"), "bucket", F.lit(None).cast("bigint").alias("blocks"), F.explode(_numbers(F.col("blocks"))).alias("low"))
    return met.unionByName(first.select("*", F.lit(0).cast("bigint").alias("high"), F.col("node").alias("class")))


def further_comparisons(members: DataFrame) -> DataFrame:
    """Texts outside the main class of their bucket against the whole bucket; ``members`` has ``class``."""
    classes = members.groupBy("bucket", "class").agg(F.count("*").alias("size"), F.sum("bytes").alias("bytes"))
    main = F.max(F.struct("size", "bytes", "class"))
    buckets = classes.groupBy("bucket").agg(F.sum("size").alias("size"), F.sum("bytes").alias("bytes"), main.alias("main")).where("size > main.size")
    others = _blocks(F.col("size") - F.col("main.size"), F.col("bytes") - F.col("main.bytes"))
    buckets = buckets.select("bucket", F.col("main.class").alias("main"), others.alias("others"), _blocks(F.col("main.size"), F.col("main.bytes")).alias("mains"))
    rows = members.join(buckets, "bucket").withColumn("in_main", F.col("class") == F.col("main"))
    # Blocks are numbered with those of the main class last.
    own = F.when(F.col("in_main"), F.col("others") + _block(F.col("mains"))).otherwise(_block(F.col("others")))
    against = F.explode(_numbers(F.when(F.col("in_main"), F.col("others")).otherwise(F.col("others") + F.col("mains"))))
    met = rows.select("node", "bucket", "class", own.alias("own"), against.alias("against"))
    return met.select("node", "bucket", F.least("own", "against").alias("low"), F.greatest("own", "against").alias("high"), "class")


def similar_texts(docs: DataFrame, doc_id: str, text: str, n: int, similarity: float, recall: float, count_links: bool) -> tuple[DataFrame, DataFrame]:
    """Documents with their ``text_id``, and a row for each different text.

    The latter has ``text_id``, ``first_id`` (its smallest document),
    ``copies``, ``class_id``, the smallest document of all texts that hang
    together, and with ``count_links`` also ``links``.
    """
    bands, rows = choose_bands(similarity, recall)
    named = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), _text_id(F.col(text)).alias("text_id"), F.lower(F.coalesce(F.col(text), F.lit(""))).alias("text"))
    signed = stored(named.mapInArrow(lambda batches: _sign(batches, n, bands, rows), "doc_id bigint, text_id string, bytes bigint, buckets array<bigint>"), "signatures")
    texts = signed.groupBy("text_id").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"), F.first("bytes").alias("bytes"), F.first("buckets").alias("buckets"))
    texts = stored(texts.withColumn("node", F.monotonically_increasing_id()), "texts")

    def compare(comparisons: DataFrame) -> DataFrame:
        wanted = comparisons.select("node").distinct().join(texts, "node").select("node", F.col("text_id").alias("wanted_id"), F.col("first_id").alias("wanted_doc"), "buckets")
        wanted = stored(wanted, "texts-to-compare")
        candidates = may_match(named, F.col("text_id"), wanted.select("wanted_id"), "compared").where("compared")
        contents = candidates.join(wanted, (F.col("text_id") == F.col("wanted_id")) & F.col("doc_id").eqNullSafe(F.col("wanted_doc"))).select("node", "buckets", "text")
        met = comparisons.join(contents, "node").repartition("bucket", "low", "high").sortWithinPartitions("bucket", "low", "high")
        return stored(met.mapInArrow(lambda batches: _compare_buckets(batches, n, similarity), "node bigint, links bigint, root bigint"), "links")

    members = texts.select("node", "bytes", F.explode("buckets").alias("bucket"))
    if count_links:
        found = compare(stored(all_comparisons(members), "comparisons"))
        roots = connected_components(found.select("node", "root"))
        links = found.groupBy("node").agg(F.sum("links").alias("links"))
        texts = texts.join(links, "node", "left").withColumn("links", F.coalesce("links", F.lit(0).cast("bigint")))
    else:
        comparisons = stored(first_comparisons(members), "comparisons")
        roots = connected_components(compare(comparisons.drop("blocks")).select("node", "root"))
        large = comparisons.where("blocks > 1").select("node", "bucket").join(texts.select("node", "bytes"), "node").join(roots, "node", "left")
        further = stored(further_comparisons(large.select("node", "bucket", "bytes", F.coalesce("root", "node").alias("class"))), "further-comparisons")
        if not further.isEmpty():
            roots = connected_components(roots.unionByName(compare(further).select("node", "root")))

    rooted = texts.drop("buckets", "bytes").join(roots, "node", "left")
    rooted = stored(rooted.withColumn("root", F.coalesce("root", "node")), "classes")
    classes = rooted.groupBy("root").agg(F.min("first_id").alias("class_id"))
    return signed.select("doc_id", "text_id"), rooted.join(classes, "root").drop("root", "node")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", n: int = 5, similarity: float = 0.8, recall: float = 0.9999) -> DataFrame:
    """One row per document: ``doc_id``, ``class_id``, ``links`` and ``copies`` (documents with its text).

    Two texts are similar if the Jaccard similarity of their sets of ``n``
    successive words is at least ``similarity``; a pair just there is found
    with probability ``recall``, and more similar pairs more surely.  Texts
    linked directly or through others share a class, named for its smallest
    id.  ``links`` counts all other texts found similar to its own, however many
    there are.  A text of fewer than ``n`` words counts as one n-gram; null and
    blank texts have none and no links, but copies share a class.  Rows
    without an id take part; a class of only such rows has a null name.
    """
    documents, texts = similar_texts(docs, doc_id, text, n, similarity, recall, count_links=True)
    return documents.join(texts, "text_id").select("doc_id", "class_id", "links", "copies")


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", n: int = 5, similarity: float = 0.8, recall: float = 0.9999) -> DataFrame:
    """The documents, all columns unchanged, with the smallest id left of each class of similar texts."""
    _, texts = similar_texts(docs, doc_id, text, n, similarity, recall, count_links=False)
    stays = F.col("first_id").eqNullSafe(F.col("class_id"))
    doubtful = stored(texts.where((F.col("copies") > 1) | ~stays).select(F.col("text_id").alias("__text_id"), stays.alias("__stays")), "texts-with-company")
    text_id = _text_id(F.col(text))
    rows = may_match(docs, text_id, doubtful.select("__text_id"), "__doubtful")
    once = first_of_each(rows.where("__doubtful").select(docs.columns), text_id, doc_id).withColumn("__text_id", text_id)
    staying = once.join(doubtful, "__text_id", "left").where(F.coalesce("__stays", F.lit(True)))
    return rows.where("NOT __doubtful").select(docs.columns).unionByName(staying.select(docs.columns))
