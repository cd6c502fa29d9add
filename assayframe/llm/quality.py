"""Document quality from random-indexing word vectors and a small neural network.

Every token has a sparse random index vector, drawn from its hash.  A word's
vector is the sum of the index vectors that stand next to it anywhere in the
corpus.  Words share ``BUCKETS`` vectors by hash, so the table has one size
whatever the corpus holds.  A document is the mean and the spread of its words'
vectors and of the steps from word to word; a two-layer network scores it, and a
temperature fitted on rows that it was not trained on makes the score a
probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from assayframe.functions.shipping import ship_by_value
from assayframe.llm.common import documents, held_out, labelled_sample
from assayframe.llm.tokens import AS_IS, WORDS_AND_MARKS, hashed_tokens, mix, row_sums
from assayframe.sources.tables import read_table

ship_by_value(__name__)

BUCKETS, DIMS = 2**15, 32
#: Words whose whole vectors are in memory together.
WORDS_AT_ONCE = 2**14
#: Labelled documents that the network learns from, at most.
MAX_EXAMPLES = 20_000
HIDDEN, EPOCHS, BATCH, RATE = 32, 60, 128, 3e-3


def _context_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of neighbours' index vectors for each word bucket of a partition."""
    total = np.zeros(BUCKETS * DIMS)
    for batch in batches:
        for _, places, tokens, _ in hashed_tokens(batch["text"], WORDS_AND_MARKS, AS_IS):
            if len(tokens) < 2:
                continue
            same_row = np.ones(len(tokens) - 1, bool)
            ends = places[1:-1]
            same_row[ends[(ends > 0) & (ends < len(tokens))] - 1] = False
            a, b = tokens[:-1][same_row], tokens[1:][same_row]
            word, near = np.concatenate([a, b]), mix(np.concatenate([b, a]))
            bucket = (word % np.uint64(BUCKETS)).astype(np.int64) * DIMS
            for shift in (0, 6):  # two entries of each index vector are not zero
                cell = near >> np.uint64(shift)
                sign = 1.0 - 2.0 * ((cell >> np.uint64(5)) & np.uint64(1))
                total += np.bincount(bucket + (cell % np.uint64(DIMS)).astype(np.int64), sign, BUCKETS * DIMS)
    total = total.reshape(BUCKETS, DIMS)
    used = np.flatnonzero(total.any(axis=1))
    yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(total[used, d].astype(np.int64)) for d in range(DIMS))], ["bucket", *(f"d{d}" for d in range(DIMS))])


def word_vectors(docs: DataFrame) -> np.ndarray:
    """The corpus's word vectors, one of length 1 for each bucket: an array of (BUCKETS, DIMS)."""
    columns = [f"d{d}" for d in range(DIMS)]
    kind = ", ".join(f"{c} bigint" for c in ["bucket", *columns])
    sums = docs.select("text").mapInArrow(_context_batches, kind).groupBy("bucket").agg(*[F.sum(c).alias(c) for c in columns]).toArrow()
    vectors = np.zeros((BUCKETS, DIMS), np.float32)
    vectors[sums["bucket"].to_numpy()] = np.column_stack([sums[c].to_numpy() for c in columns])
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def pooled(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """A row for each text: mean and spread of its words' vectors and of the steps between words.

    It takes one dimension or some words at a time: the vectors of all words at once
    would need a hundred times the memory of the texts.
    """
    out = np.zeros((len(texts), 3 * DIMS + 3), np.float32)
    columns = np.ascontiguousarray(vectors.T)
    for row, places, tokens, _ in hashed_tokens(texts, WORDS_AND_MARKS, AS_IS):
        size = np.maximum(np.diff(places), 1)
        part = out[row : row + len(size)]
        words = (tokens % np.uint64(BUCKETS)).astype(np.int64)
        for d, column in enumerate(columns):
            values = column[words]
            mean = row_sums(values, places) / size
            part[:, d] = mean
            part[:, DIMS + d] = np.sqrt(np.maximum(row_sums(values * values, places) / size - mean * mean, 0))
            step = np.zeros_like(values)
            step[1:] = np.abs(values[1:] - values[:-1])
            part[:, 2 * DIMS + 3 + d] = row_sums(step, places) / size
        for lag in (1, 2, 3):
            again = np.zeros(len(words), np.float32)
            for at in range(lag, len(words), WORDS_AT_ONCE):
                now = words[at : at + WORDS_AT_ONCE]
                again[at : at + len(now)] = (vectors[now] * vectors[words[at - lag : at - lag + len(now)]]).sum(axis=1)
            part[:, 2 * DIMS + lag - 1] = row_sums(again, places) / size
    return out


class Network:
    """Two layers over standardised inputs, trained by Adam, with a temperature for its logits."""

    def __init__(self, x: np.ndarray, y: np.ndarray, seed: int = 11) -> None:
        rng = np.random.default_rng(seed)
        self.mean, self.scale, self.temperature = x.mean(axis=0), x.std(axis=0) + 1e-6, 1.0
        self.weights = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN), rng.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(1)]
        order = rng.permutation(len(x))
        kept, rest = order[: len(x) // 5], order[len(x) // 5 :]
        self._fit((x[rest] - self.mean) / self.scale, y[rest], rng)
        logits, truth = self.logits(x[kept]), y[kept]
        loss = lambda t: np.logaddexp(0, np.where(truth > 0, -logits, logits) / t).sum()
        self.temperature = min(np.geomspace(0.25, 8, 60), key=loss)

    def _fit(self, x: np.ndarray, y: np.ndarray, rng: np.random.Generator) -> None:
        first, second, step = [np.zeros_like(w) for w in self.weights], [np.zeros_like(w) for w in self.weights], 0
        for epoch in range(EPOCHS):
            order, rate = rng.permutation(len(x)), RATE * (1 - epoch / EPOCHS)
            for at in range(0, len(x), BATCH):
                rows = order[at : at + BATCH]
                hidden = np.tanh(x[rows] @ self.weights[0] + self.weights[1])
                error = (1 / (1 + np.exp(-hidden @ self.weights[2] - self.weights[3])) - y[rows]) / len(rows)
                back = np.outer(error, self.weights[2]) * (1 - hidden**2)
                slopes = [x[rows].T @ back + 1e-4 * self.weights[0], back.sum(axis=0), hidden.T @ error, error.sum(keepdims=True)]
                step += 1
                for w, g, a, b in zip(self.weights, slopes, first, second):
                    a += 0.1 * (g - a)
                    b += 0.001 * (g * g - b)
                    w -= rate * (a / (1 - 0.9**step)) / (np.sqrt(b / (1 - 0.999**step)) + 1e-8)

    def logits(self, x: np.ndarray) -> np.ndarray:
        hidden = np.tanh((x - self.mean) / self.scale @ self.weights[0] + self.weights[1])
        return (hidden @ self.weights[2] + self.weights[3]) / self.temperature

    def scores(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x), -30, 30)))


def quality_score(docs: DataFrame, labels: DataFrame):
    """Learn from ``labels.quality`` and return a function from a text column to its score.

    The word vectors come from all of ``docs``, the network from a sample of at most
    ``MAX_EXAMPLES`` labelled ones.  Without labels of both kinds every score is the
    share of good ones, or 0.5 without any.
    """
    vectors = word_vectors(docs)
    features = F.arrow_udf(lambda texts: pa.array(list(pooled(texts, vectors)), pa.list_(pa.float32())), "array<float>")
    sample = labelled_sample(docs, labels, "quality", MAX_EXAMPLES).select("label", features("text").alias("x")).toArrow()
    y = sample["label"].to_numpy().astype(float)
    if len(set(y)) < 2:
        constant = float(y[0]) if len(y) else 0.5
        return lambda text: F.lit(constant)
    network = Network(np.stack(sample["x"].to_numpy()).astype(float), y)
    return F.arrow_udf(lambda texts: pa.array(network.scores(pooled(texts, vectors))), "double")


def quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (0 to 1, higher is better) and ``predicted`` of every row.

    Null and empty texts get the score of a text without words.  Repeated rows are
    scored one by one; other columns are ignored.
    """
    scored = docs.select("doc_id", held_out("doc_id").alias("held_out"), quality_score(docs, labels)("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def keep_good(docs: DataFrame, labels: DataFrame, at_least: float = 0.5) -> DataFrame:
    """``docs`` whose quality score reaches ``at_least``, columns unchanged."""
    return docs.filter(quality_score(docs, labels)("text") >= at_least)


def document_quality(spark, sf_dir: str) -> DataFrame:
    """Quality of every document, learnt from the labels of the same folder."""
    return quality(documents(spark, sf_dir), read_table(spark, sf_dir, "labels"))
