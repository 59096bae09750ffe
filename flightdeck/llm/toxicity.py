"""A convolutional text classifier for toxic documents, trained and applied by Spark.

Words become sums of two learned vectors, one for the hashed word and one for
its hashed beginning, which lets inflected and compound forms share what is
learned.  Filters over one, two and three words keep their largest value in
the document, and a logistic layer turns these into a score.  The score sees
nothing but the text; each language has its own threshold for calling a
document toxic, set on labelled documents that the training left out.

Training uses all labelled documents.  In each of its passes, every task learns
from its own share of them, and the model goes on from the tasks' average.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightdeck.llm.key_filter import may_match
from flightdeck.llm.words import hashed_words

#: Labelled documents in a task's share, at most about.
EXAMPLES_PER_TASK = 12_000
#: One labelled document in so many is kept from training to set the thresholds.
CALIBRATION_PART = 5
#: Toxic and harmless documents that a threshold needs at least.
MIN_CALIBRATION = 10
#: Share of the documents above a threshold that must be toxic.
MIN_PRECISION = 0.95
VOCABULARY_BITS = 15
PREFIX_BYTES = 7
DIMENSIONS = 8
WIDTHS = (1, 2, 3)
FILTERS = 8
EPOCHS = 8
#: Words and beginnings in fewer texts say nothing: their vectors stay 0, like those of unseen ones.
MIN_TEXTS = 3
BATCH = 32


def word_buckets(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For runs of texts: the first one's index, two bucket numbers for every word, and bounds of each text's words."""
    for words in hashed_words(texts, prefix_bytes=PREFIX_BYTES):
        shift = np.uint64(64 - VOCABULARY_BITS)
        buckets = np.stack([words.hashes >> shift, (words.prefixes >> shift) + np.uint64(1 << VOCABULARY_BITS)], axis=1)
        yield words.first_row, buckets.astype(np.uint16), words.bounds


@dataclass
class ToxicityModel:
    vectors: np.ndarray  # (2 x buckets, DIMENSIONS)
    filters: list[np.ndarray]  # for each width: (width, DIMENSIONS, FILTERS)
    offsets: np.ndarray  # (filters of all widths)
    weights: np.ndarray
    bias: np.ndarray  # (1,)
    thresholds: dict[str, float] = field(default_factory=dict)

    @classmethod
    def fresh(cls, seed: int) -> ToxicityModel:
        random = np.random.default_rng(seed)
        return cls(
            random.normal(0, 0.1, (2 << VOCABULARY_BITS, DIMENSIONS)).astype(np.float32),
            [random.normal(0, 0.5, (width, DIMENSIONS, FILTERS)).astype(np.float32) for width in WIDTHS],
            np.zeros(len(WIDTHS) * FILTERS, np.float32),
            random.normal(0, 0.3, len(WIDTHS) * FILTERS).astype(np.float32),
            np.full(1, -2, np.float32),
        )

    def responses(self, buckets: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A row for each filter with its response at every word; ``ends`` is where the word's text ends, and nothing follows it."""
        words = self.vectors[buckets[:, 0]] + self.vectors[buckets[:, 1]]
        parts = np.concatenate([tap for taps in self.filters for tap in taps], axis=1).T @ words.T
        left = ends - np.arange(len(words))
        responses, part = np.repeat(self.offsets[:, None], len(words), axis=1), 0
        for row, width in zip(range(0, len(self.offsets), FILTERS), WIDTHS):
            total = responses[row : row + FILTERS]
            for k in range(width):
                last = np.flatnonzero(left <= k)
                kept = total[:, last]
                total[:, : len(words) - k] += parts[part : part + FILTERS, k:]
                total[:, last] = kept
                part += FILTERS
        return responses

    def pooled(self, buckets: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each text's largest response to each filter, at least 0, and all responses."""
        counts = np.diff(bounds)
        responses = self.responses(buckets, np.repeat(bounds[1:], counts))
        largest = np.zeros((len(counts), len(self.offsets)), np.float32)
        filled = np.flatnonzero(counts)
        if len(filled):
            largest[filled] = np.maximum(0, np.maximum.reduceat(responses, bounds[filled], axis=1).T)
        return largest, responses

    def scores(self, buckets: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        largest, _ = self.pooled(buckets, bounds)
        return 1 / (1 + np.exp(-np.clip(largest @ self.weights + self.bias[0], -30, 30)))

    def gradients(self, buckets: np.ndarray, bounds: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean logistic loss, in the order of ``parameters``; only the largest responses pass any back."""
        largest, responses = self.pooled(buckets, bounds)
        error = (1 / (1 + np.exp(-(largest @ self.weights + self.bias[0]))) - labels) / len(labels)
        back = error[:, None] * self.weights * (largest > 0)
        text_of = np.repeat(np.arange(len(labels)), np.diff(bounds))
        vectors, filters = np.zeros_like(self.vectors), [np.zeros_like(taps) for taps in self.filters]
        largest_at = responses == np.where(back != 0, largest, np.nan).T[:, text_of]
        for column in range(len(self.offsets)):
            taps, width, f = self.filters[column // FILTERS], WIDTHS[column // FILTERS], column % FILTERS
            at = np.flatnonzero(largest_at[column])
            texts, once = np.unique(text_of[at], return_index=True)
            at, passed = at[once], back[texts, column]
            for k in range(width):
                inside = at + k < bounds[texts + 1]
                words, step = buckets[at[inside] + k], passed[inside, None]
                filters[column // FILTERS][k, :, f] += ((self.vectors[words[:, 0]] + self.vectors[words[:, 1]]) * step).sum(axis=0)
                for kind in (0, 1):
                    np.add.at(vectors, words[:, kind], step * taps[k, :, f])
        return [vectors, *filters, back.sum(axis=0), largest.T @ error, np.array([error.sum()])]

    @property
    def parameters(self) -> list[np.ndarray]:
        return [self.vectors, *self.filters, self.offsets, self.weights, self.bias]

    def rows(self) -> np.ndarray:
        """A copy of all parameters as rows of ``DIMENSIONS`` numbers, the last one filled up with 0."""
        flat = np.concatenate([p.reshape(-1) for p in self.parameters])
        return np.pad(flat, (0, -len(flat) % DIMENSIONS)).reshape(-1, DIMENSIONS)

    def set_rows(self, rows: np.ndarray) -> None:
        flat, first = rows.reshape(-1), 0
        for parameter in self.parameters:
            parameter[:] = flat[first : first + parameter.size].reshape(parameter.shape)
            first += parameter.size


def _joined(examples: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    return np.concatenate(examples), np.concatenate([[0], np.cumsum([len(e) for e in examples])])


def _examples(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [np.frombuffer(words, np.uint16).reshape(-1, 2) for words in batch.column("words").to_pylist()]


def _texts_with(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts each word and each beginning stands."""
    texts = np.zeros(2 << VOCABULARY_BITS, np.int64)
    for batch in batches:
        for example in _examples(batch):
            texts[np.unique(example)] += 1
    found = np.flatnonzero(texts)
    yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(texts[found])], ["bucket", "texts"])


_ROWS = ", ".join(["row bigint", *(f"v{k} double" for k in range(DIMENSIONS))])


def _learn(batches: Iterator[pa.RecordBatch], model: ToxicityModel, done: int, steps: int) -> Iterator[pa.RecordBatch]:
    """One pass over a task's documents (Adam, falling step size); returns the rows of parameters that it changed."""
    before, random = model.rows(), np.random.default_rng(done)
    unused = ~model.vectors.any(axis=1)
    means = [np.zeros_like(p) for p in model.parameters]
    squares = [np.zeros_like(p) for p in model.parameters]
    step = 0
    for batch in batches:
        examples, labels = _examples(batch), batch.column("label").to_numpy()
        order = random.permutation(len(examples))
        for first in range(0, len(order), BATCH):
            chosen = order[first : first + BATCH]
            gradients = model.gradients(*_joined([examples[i] for i in chosen]), labels[chosen])
            gradients[0][unused] = 0
            step += 1
            rate = 0.01 * max(0, 1 - (done + step) / (steps + 1)) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
            for parameter, gradient, mean, square in zip(model.parameters, gradients, means, squares):
                # In place: new arrays of this size would take most of the time.
                mean *= 0.9
                square *= 0.999
                mean += np.multiply(gradient, 0.1, out=(change := np.empty_like(gradient)))
                square += np.multiply(np.square(gradient, out=gradient), 0.001, out=change)
                np.add(np.sqrt(square, out=change), 1e-8, out=change)
                parameter -= np.multiply(np.divide(mean, change, out=change), rate, out=change)
    after = model.rows()
    changed = np.flatnonzero((after != before).any(axis=1))
    columns = [pa.array(after[changed, k].astype(np.float64)) for k in range(DIMENSIONS)]
    yield pa.RecordBatch.from_arrays([pa.array(changed), *columns], ["row", *(f"v{k}" for k in range(DIMENSIONS))])


def train(examples: DataFrame, shares: int, seed: int = 0) -> ToxicityModel:
    """Fit the network to ``words`` and ``label``; each of the ``shares`` partitions of ``examples`` is one task's share.

    Spark averages the parameters over the tasks that changed them, so the
    driver gets one model after each pass, however many documents there are.
    """
    model = ToxicityModel.fresh(seed)
    texts = examples.select("words").mapInArrow(_texts_with, "bucket bigint, texts bigint").groupBy("bucket").agg(F.sum("texts").alias("texts"))
    frequent = texts.where(F.col("texts") >= MIN_TEXTS).toPandas()["bucket"].to_numpy(np.int64)
    model.vectors[np.setdiff1d(np.arange(len(model.vectors)), frequent)] = 0
    steps = math.ceil(examples.count() / shares / BATCH)
    for epoch in range(EPOCHS):
        learned = examples.select("words", "label").mapInArrow(lambda batches: _learn(batches, model, epoch * steps, EPOCHS * steps), _ROWS)
        average = learned.groupBy("row").agg(*(F.avg(f"v{k}").alias(f"v{k}") for k in range(DIMENSIONS))).toPandas()
        rows = model.rows()
        rows[average["row"].to_numpy(np.int64)] = average.drop(columns="row").to_numpy(np.float32)
        model.set_rows(rows)
    return model


def _threshold(scores: np.ndarray, texts: np.ndarray, toxic: np.ndarray) -> float | None:
    """The lowest score from which ``MIN_PRECISION`` of the texts are toxic, if there is one; both are counted for each score."""
    order = np.argsort(-scores)
    precise = np.flatnonzero(np.cumsum(toxic[order]) >= MIN_PRECISION * np.cumsum(texts[order]))
    if not len(precise):
        return None
    following = min(precise[-1] + 1, len(order) - 1)
    return float((scores[order[precise[-1]]] + scores[order[following]]) / 2)


def _thresholds(examples: DataFrame, model: ToxicityModel) -> dict[str, float]:
    """Thresholds by language, and under "" that of all together, from counts for each score, its log-odds rounded to hundredths."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.array([model.scores(e, np.array([0, len(e)]))[0] for e in _examples(batch)], np.float64)
            with np.errstate(divide="ignore"):
                odds = np.round(np.log(scores) - np.log1p(-scores), 2)
            yield pa.RecordBatch.from_arrays([batch.column("lang"), batch.column("label"), pa.array(1 / (1 + np.exp(-odds)))], ["lang", "label", "score"])

    scored = examples.select("lang", "label", "words").mapInArrow(score, "lang string, label float, score double")
    counts = scored.groupBy(F.coalesce("lang", F.lit("")).alias("lang"), "score").agg(F.count("*").alias("texts"), F.sum("label").alias("toxic")).toPandas()
    found = {}
    for name in ["", *sorted(set(counts["lang"]) - {""})]:
        own = (counts if name == "" else counts[counts["lang"] == name]).groupby("score")[["texts", "toxic"]].sum()
        enough = MIN_CALIBRATION <= own["toxic"].sum() <= own["texts"].sum() - MIN_CALIBRATION
        value = _threshold(own.index.to_numpy(), own["texts"].to_numpy(), own["toxic"].to_numpy()) if enough else None
        if value is not None:
            found[name] = value
    return found


def fit(docs: DataFrame, labels: DataFrame, label: str = "toxic", doc_id: str = "doc_id", text: str = "text", lang: str = "lang") -> ToxicityModel:
    """Train on all labelled documents but those kept for calibration, and set a threshold for each language.

    ``labels`` has one row per labelled document.  Rows with a null label or
    id are left out.  A language with under ``MIN_CALIBRATION`` documents of
    either kind among those kept for calibration uses the threshold of all
    languages together, and 0.5 serves where these are too few as well.
    """
    labelled = labels.select(F.col(doc_id).alias("doc_id"), F.col(label).cast("float").alias("label")).dropna()
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(lang).cast("string").alias("lang"), F.col(text).alias("text"))

    def to_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, buckets, bounds in word_buckets(batch.column("text")):
                words = [buckets[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]
                part = batch.slice(first, len(words))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("lang"), pa.array(words, pa.binary())], ["doc_id", "lang", "words"])

    # Only words of labelled documents are shuffled, never texts; the merge join needs no table of labels in memory.
    likely = may_match(texts, F.col("doc_id"), labelled.select("doc_id"), "labelled").where("labelled").select("doc_id", "lang", "text")
    rows = likely.mapInArrow(to_words, "doc_id bigint, lang string, words binary").join(labelled.hint("merge"), "doc_id")
    shares = max(1, math.ceil(labelled.count() / EXAMPLES_PER_TASK))
    examples = rows.repartition(shares).sortWithinPartitions(F.xxhash64("doc_id"), "doc_id", "label", "words").persist()
    kept = F.pmod(F.xxhash64(F.lit("calibration"), "doc_id"), F.lit(CALIBRATION_PART)) == 0
    model = train(examples.where(~kept), shares)
    model.thresholds = _thresholds(examples.where(kept), model)
    examples.unpersist()
    return model


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Score of a whole text from 0 to 1; a null text counts as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scores = [model.scores(buckets, bounds) for _, buckets, bounds in word_buckets(texts)]
        return pa.array(np.concatenate([np.zeros(0), *scores]).astype(np.float64))

    return score(text)


def threshold(lang: Column, model: ToxicityModel) -> Column:
    """The score from which a document of a language counts as toxic."""
    other = F.lit(model.thresholds.get("", 0.5))
    known = [F.lit(x) for name, value in model.thresholds.items() if name for x in (name, value)]
    return F.coalesce(F.create_map(*known)[lang], other) if known else other


def drop_toxic(docs: DataFrame, model: ToxicityModel, text: str = "text", lang: str = "lang") -> DataFrame:
    """The documents, all columns unchanged, whose score stays below their language's threshold."""
    return docs.where(toxicity_score(F.col(text), model) < threshold(F.col(lang), model))
