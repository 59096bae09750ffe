"""The best documents for each of a set of queries, ranked by the words they share.

Documents are scored by term frequency, length and rarity of the terms (a
BM25 in whole numbers).  Each task groups its documents by which terms of a
query they hold; a group's terms bound its scores, so groups are looked at
from the highest bound down, until no further one can reach the best ten.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightdeck.llm.stored import stored
from flightdeck.llm.tokens import SHORT, short_words
from flightdeck.llm.words import ALPHANUMERIC, mix, text_runs, word_spans

#: Bytes of query texts searched for at once; more queries are searched for in blocks.
QUERY_BYTES = 1 << 24
#: Documents scored first in a task, doubled until no further group can matter.
FIRST_SCORED = 64
_TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_LOWER_BYTES = np.array([b + 32 if 0x41 <= b <= 0x5A else b for b in range(256)], np.uint8)
_NO_ID = np.iinfo(np.int64).max

#: Reference: the ten best documents of each query.
BEST_DOCUMENTS_SQL = r"""
WITH terms AS (
    SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')) AS term
    FROM documents
), wanted AS (
    SELECT DISTINCT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')) AS term
    FROM benchmark
), lengths AS (
    SELECT doc_id, count(*) AS n FROM terms GROUP BY doc_id
), corpus AS (
    SELECT count(*) AS docs, sum(n)::BIGINT AS words FROM lengths
), counts AS (
    SELECT term, doc_id, count(*) AS tf FROM terms SEMI JOIN wanted USING (term) GROUP BY ALL
), weights AS (
    SELECT term, floor(1000 * ln((2 * docs + 2)::DOUBLE / (2 * count(*) + 1)))::BIGINT AS w FROM counts, corpus GROUP BY term, docs
), scores AS (
    SELECT item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 8 * (10 + (90 * n * docs) // words))))::BIGINT AS score
    FROM wanted JOIN counts USING (term) JOIN weights USING (term) JOIN lengths USING (doc_id), corpus
    GROUP BY ALL
)
SELECT item_id, (row_number() OVER best)::INT AS rank, doc_id, score
FROM scores WHERE score > 0
WINDOW best AS (PARTITION BY item_id ORDER BY score DESC, doc_id)
QUALIFY rank <= 10
"""


class TermNumbers:
    """Numbers of known terms, looked up for many words at once and compared in full."""

    def __init__(self, terms: list[str]):
        known = [term.encode() for term in terms]
        self.long = {term: k for k, term in enumerate(known) if len(term) > SHORT}
        short = np.array([k for k, term in enumerate(known) if len(term) <= SHORT], np.int64)
        lengths = np.array([len(known[k]) for k in short], np.int64)
        data = np.frombuffer(b"".join(known[k] for k in short), np.uint8)
        low, high = short_words(data, np.cumsum(lengths) - lengths, lengths)
        hashes = self._hash(low, high)
        order = np.argsort(hashes)
        self.hashes, self.low, self.high, self.numbers = hashes[order], low[order], high[order], short[order]
        if (self.hashes[1:] == self.hashes[:-1]).any():
            raise ValueError("two terms share a hash of 64 bits")

    @staticmethod
    def _hash(low: np.ndarray, high: np.ndarray) -> np.ndarray:
        return mix(mix(low) + high)

    def find(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The term number of each word, -1 for unknown ones."""
        found, lengths = np.full(len(starts), -1, np.int64), ends - starts
        short = np.flatnonzero(lengths <= SHORT)
        if len(self.hashes):
            low, high = short_words(data, starts[short], lengths[short])
            at = np.minimum(np.searchsorted(self.hashes, self._hash(low, high)), len(self.hashes) - 1)
            same = (self.low[at] == low) & (self.high[at] == high)
            found[short[same]] = self.numbers[at[same]]
        if self.long:
            text = data.tobytes()
            for k in np.flatnonzero(lengths > SHORT).tolist():
                found[k] = self.long.get(text[starts[k] : ends[k]], -1)
        return found


def _count_terms(batches: Iterator[pa.RecordBatch], terms: TermNumbers) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, offsets in text_runs(batch.column("text")):
            data = _LOWER_BYTES[data]
            starts, ends = word_spans(ALPHANUMERIC[data], offsets)
            bounds = np.searchsorted(starts, offsets)
            found = terms.find(data, starts, ends)
            held = np.flatnonzero(found >= 0)
            document = np.searchsorted(bounds, held, "right") - 1
            pairs, times = np.unique(document << 32 | found[held], return_counts=True)
            documents = len(offsets) - 1
            at = pa.array(np.searchsorted(pairs >> 32, np.arange(documents + 1)).astype(np.int32))
            numbers = pa.ListArray.from_arrays(at, pa.array((pairs & 0xFFFFFFFF).astype(np.int32)))
            counts = pa.ListArray.from_arrays(at, pa.array(times.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(row, documents), pa.array(np.diff(bounds)), numbers, counts], ["doc_id", "n_terms", "terms", "counts"])


@dataclass
class Queries:
    """Terms of each query, by number, and what a term weighs."""

    terms: list[np.ndarray]
    weights: np.ndarray


def _groups(masks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different masks (columns of 64-bit words), and the group of each document."""
    if len(masks) == 1:
        groups, which = np.unique(masks[0], return_inverse=True)
        return groups[None], which
    return np.unique(masks, axis=1, return_inverse=True)


class _Shard:
    """Documents of a batch with their scores for each term."""

    def __init__(self, batch: pa.RecordBatch, weights: np.ndarray, docs: int, words: int):
        lists = batch.column("terms")
        self.ids = batch.column("doc_id").fill_null(_NO_ID).to_numpy()
        self.bounds = lists.offsets.to_numpy().astype(np.int64)
        self.term = lists.values.to_numpy()
        tf = batch.column("counts").values.to_numpy().astype(np.int64)
        length = 10 + 90 * batch.column("n_terms").to_numpy() * docs // max(words, 1)
        self.doc = np.repeat(np.arange(len(self.ids)), np.diff(self.bounds))
        self.score = weights[self.term] * (1_000_000_000 * tf // (1000 * tf + 8 * length[self.doc]))
        order = np.argsort(self.term, kind="stable")
        self.by_term, self.term_bounds = self.doc[order], np.searchsorted(self.term[order], np.arange(len(weights) + 1))
        self.highest = np.zeros(len(weights), np.int64)
        np.maximum.at(self.highest, self.term, self.score)

    def scores(self, docs: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """Exact scores of documents over the wanted terms."""
        counts = self.bounds[docs + 1] - self.bounds[docs]
        ends = np.cumsum(counts)
        pairs = np.repeat(self.bounds[docs] - (ends - counts), counts) + np.arange(ends[-1])
        sums = np.concatenate([[0], np.cumsum(np.where(wanted[self.term[pairs]], self.score[pairs], 0))])
        return sums[ends] - sums[ends - counts]

    def search(self, terms: np.ndarray, best: np.ndarray, k: int) -> np.ndarray:
        """The ``k`` best rows of score and id, given the best so far."""
        terms = terms[self.term_bounds[terms] < self.term_bounds[terms + 1]]
        masks = np.zeros((-(-len(terms) // 64), len(self.ids)), np.uint64)
        for bit, term in enumerate(terms):
            masks[bit // 64][self.by_term[self.term_bounds[term] : self.term_bounds[term + 1]]] |= np.uint64(1 << bit % 64)
        docs = np.flatnonzero(masks.any(axis=0))
        if not len(docs):
            return best
        groups, which = _groups(masks[:, docs])
        bounds = sum(np.where(groups[bit // 64] >> np.uint64(bit % 64) & np.uint64(1), self.highest[term], 0) for bit, term in enumerate(terms))
        order = np.argsort(-bounds[which], kind="stable")
        docs, bound = docs[order], bounds[which[order]]
        wanted = np.zeros(len(self.highest), bool)
        wanted[terms] = True
        at, step = 0, FIRST_SCORED
        while at < len(docs) and bound[at] > 0 and (len(best) < k or bound[at] >= best[-1, 0]):
            chosen = docs[at : at + step]
            scored = np.stack([self.scores(chosen, wanted), self.ids[chosen]], axis=1)
            best = np.concatenate([best, scored[scored[:, 0] > 0]])
            best = best[np.lexsort((best[:, 1], -best[:, 0]))[:k]]
            at, step = at + step, 2 * step
        return best


def _search(batches: Iterator[pa.RecordBatch], queries: Queries, docs: int, words: int, k: int) -> Iterator[pa.RecordBatch]:
    best = [np.zeros((0, 2), np.int64)] * len(queries.terms)
    for batch in batches:
        shard = _Shard(batch, queries.weights, docs, words)
        best = [shard.search(terms, rows, k) for terms, rows in zip(queries.terms, best)]
    query = np.repeat(np.arange(len(best)), [len(rows) for rows in best])
    rows = np.concatenate([np.zeros((0, 2), np.int64), *best])
    yield pa.RecordBatch.from_arrays([pa.array(query.astype(np.int32)), pa.array(rows[:, 1]), pa.array(rows[:, 0])], ["query", "doc_id", "score"])


def _best_of_block(rows: DataFrame, items: list, k: int) -> DataFrame:
    """Candidates of each task for a block of queries: ``query`` (place in ``items``), ``doc_id`` and ``score``."""
    vocabulary = sorted({term for item in items for term in item.terms})
    number = {term: n for n, term in enumerate(vocabulary)}
    known = TermNumbers(vocabulary)
    counted = stored(
        rows.mapInArrow(lambda batches: _count_terms(batches, known), "doc_id bigint, n_terms bigint, terms array<int>, counts array<int>"), "term-counts"
    )
    docs, words = counted.where("n_terms > 0").agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    holding = np.zeros(len(vocabulary))
    for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # a row for each term of the queries
        holding[term] = n
    weights = np.floor(1000 * np.log((2 * docs + 2) / (2 * holding + 1))).astype(np.int64)
    queries = Queries([np.array([number[term] for term in item.terms], np.int64) for item in items], weights)
    return counted.mapInArrow(lambda batches: _search(batches, queries, docs, words, k), "query int, doc_id bigint, score bigint")


def best_documents(docs: DataFrame, queries: DataFrame, k: int = 10, doc_id: str = "doc_id", text: str = "text", query_id: str = "item_id", query_text: str = "text") -> DataFrame:
    """The ``k`` highest-scoring documents of each query: its id, ``rank`` from 1, ``doc_id`` and ``score``.

    A term is a run of ASCII letters, digits and other characters beyond
    ASCII, with A to Z in lower case.  Equal scores follow the document's id,
    null ids last; documents that share no term with the query are left out.
    A null or empty text has no terms.  Rows that repeat a query's id form one
    query, and rows that repeat a document's id are documents of their own.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    terms = F.array_distinct(F.regexp_extract_all(F.translate(F.col(query_text), _UPPER, _LOWER), F.lit(_TERM), F.lit(0)))
    wanted = queries.select(F.col(query_id).alias("query_id"), F.explode(terms).alias("term")).groupBy("query_id").agg(F.sort_array(F.collect_set("term")).alias("terms"))
    wanted = stored(wanted, "queries")
    size = wanted.agg(F.sum(F.octet_length(F.array_join("terms", " ")))).first()[0] or 0
    blocks = size // QUERY_BYTES + 1
    rows = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    best = []
    for block in range(blocks):
        items = wanted.where(F.pmod(F.xxhash64("query_id"), F.lit(blocks)) == block).collect()  # about QUERY_BYTES of terms
        names = spark.createDataFrame([(n, item.query_id) for n, item in enumerate(items)], f"query int, query_id {wanted.schema['query_id'].dataType.simpleString()}")
        best.append(_best_of_block(rows, items, k).join(names, "query").drop("query"))
    found = best[0]
    for more in best[1:]:
        found = found.unionByName(more)
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(F.col("query_id").alias(query_id), "rank", F.nullif("doc_id", F.lit(_NO_ID)).alias("doc_id"), "score")
