"""Text quality from random-indexing word vectors and a small neural network.

Random indexing gives every word a fixed sparse vector of a few +1 and -1, and
describes a word by the sum of its neighbours' vectors over the whole corpus.
Words share a table of fixed size by hash. A document is the average of its
words' vectors, and of the products of vectors next to each other, which show
repetition. A two-layer network turns that into a probability, and a
temperature fitted on documents it hasn't seen makes the probability honest.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlegs.llm.corpus_counts import sum_over_tasks
from flightlegs.llm.examples import logistic
from flightlegs.llm.words import WHITE_SPACE, Words, text_chunks, words_of

#: Rows of the table of word vectors (a power of two), and their length.
WORD_BITS, LENGTH = 15, 32
#: Numbers other than 0 in the fixed vector of a word.
SPIKES = 2
HIDDEN = 24
CHUNK_BYTES = 1_000_000

#: Runs of these are words of their own: punctuation says much about quality.
MARKS = bytes(b for b in range(33, 127) if not chr(b).isalnum())


def _rows(words: Words) -> np.ndarray:
    return (words.hashes >> np.uint64(64 - WORD_BITS)).astype(np.int64)


def _neighbours(words: Words) -> np.ndarray:
    """Words that the next word follows in the same text."""
    last = np.zeros(len(words.hashes), bool)
    last[words.first[1:][np.diff(words.first) > 0] - 1] = True
    return np.flatnonzero(~last)


def learn_word_vectors(texts: DataFrame) -> np.ndarray:
    """Vectors for all words of column ``text``, as a table of ``2**WORD_BITS`` rows."""
    size = LENGTH << WORD_BITS

    def count(batches):
        sums = np.zeros(size)
        for batch in text_chunks(batches, "text", CHUNK_BYTES):
            words = words_of(batch["text"], WHITE_SPACE, marks=MARKS)
            left = _neighbours(words)
            rows = _rows(words)
            for spike in range(SPIKES):
                digits = (words.hashes >> np.uint64(8 * spike)).astype(np.int64)
                place, sign = digits % LENGTH, 1 - 2 * (digits // LENGTH % 2)
                for here, there in ((left, left + 1), (left + 1, left)):
                    sums += np.bincount(rows[here] * LENGTH + place[there], sign[there], minlength=size)
        return sums.astype(np.int64)

    vectors = sum_over_tasks(texts.select("text"), size, count).reshape(-1, LENGTH).astype(float)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
    used = np.abs(vectors).sum(axis=1) > 0
    vectors[used] -= vectors[used].mean(axis=0) if used.any() else 0
    return vectors.astype(np.float32)


def pool(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """``[text, 2 * LENGTH]``: mean word vector, and mean product of neighbours; zeros for a text without words."""
    words = words_of(texts, WHITE_SPACE, marks=MARKS)
    pooled = np.zeros((len(texts), 2 * LENGTH))
    if not len(words.hashes):
        return pooled
    values = vectors[_rows(words)]
    count = np.diff(words.first)
    some = count > 0
    begins = words.first[:-1][some]
    pooled[some, :LENGTH] = np.add.reduceat(values, begins) / count[some, None]
    products = np.zeros_like(values)
    left = _neighbours(words)
    products[left] = values[left] * values[left + 1]
    pooled[some, LENGTH:] = np.add.reduceat(products, begins) / count[some, None]
    return pooled


@dataclass
class QualityModel:
    vectors: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return (np.tanh((pooled - self.centre) / self.scale @ w1 + b1) @ w2 + b2)[:, 0]

    def score(self, texts: pa.Array) -> np.ndarray:
        return logistic(self.logits(pool(texts, self.vectors)) / self.temperature)


def _train(x: np.ndarray, y: np.ndarray, epochs: int = 60, batch: int = 256, seed: int = 1) -> list[np.ndarray]:
    """Weights of the two layers, by Adam on the cross entropy with a little weight decay."""
    rng = np.random.default_rng(seed)
    layers = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN),
              rng.normal(0, HIDDEN ** -0.5, (HIDDEN, 1)), np.zeros(1)]
    means, squares = [np.zeros_like(w) for w in layers], [np.zeros_like(w) for w in layers]
    step = 0
    for epoch in range(epochs):
        order = rng.permutation(len(x))
        for at in (order[i:i + batch] for i in range(0, len(order), batch)):
            step += 1
            hidden = np.tanh(x[at] @ layers[0] + layers[1])
            error = (logistic((hidden @ layers[2] + layers[3])[:, 0]) - y[at])[:, None] / len(at)
            back = error @ layers[2].T * (1 - hidden**2)
            gradients = [x[at].T @ back, back.sum(axis=0), hidden.T @ error, error.sum(axis=0)]
            for i, gradient in enumerate(gradients):
                gradient = gradient + 1e-4 * layers[i]
                means[i] = 0.9 * means[i] + 0.1 * gradient
                squares[i] = 0.999 * squares[i] + 0.001 * gradient**2
                rate = 0.01 * (1 - epoch / epochs)
                layers[i] = layers[i] - rate * (means[i] / (1 - 0.9**step)) / (
                    np.sqrt(squares[i] / (1 - 0.999**step)) + 1e-8)
    return layers


def _best_temperature(logits: np.ndarray, y: np.ndarray) -> float:
    def loss(t: float) -> float:
        return float(np.mean(np.logaddexp(0, logits / t) - y * logits / t))
    return min(np.geomspace(0.25, 8, 60), key=loss)


def fit_quality(texts: DataFrame, examples: DataFrame) -> QualityModel:
    """Word vectors from all rows of ``texts``; the network from a bounded table of ``text, label`` (1: good).

    Every fifth example only serves to fit the temperature. Without examples
    of both kinds every score is one half.
    """
    vectors = learn_word_vectors(texts)
    shared = texts.sparkSession.sparkContext.broadcast(vectors)

    def pooled(batches):
        for batch in text_chunks(batches, "text", CHUNK_BYTES):
            yield pa.RecordBatch.from_arrays([pa.array(list(pool(batch["text"], shared.value)), pa.list_(pa.float64())),
                                              batch["label"].cast(pa.float64())], ["x", "y"])
    rows = examples.mapInArrow(pooled, "x array<double>, y double").orderBy("x").toArrow()
    x = np.array(rows["x"].to_pylist()).reshape(-1, 2 * LENGTH)
    y = rows["y"].to_numpy()
    if len(np.unique(y)) < 2:
        layers = [np.zeros((2 * LENGTH, HIDDEN)), np.zeros(HIDDEN), np.zeros((HIDDEN, 1)), np.zeros(1)]
        return QualityModel(vectors, np.zeros(2 * LENGTH), np.ones(2 * LENGTH), layers)
    centre, scale = x.mean(axis=0), x.std(axis=0) + 1e-6
    unseen = np.arange(len(x)) % 5 == 4
    model = QualityModel(vectors, centre, scale, _train((x[~unseen] - centre) / scale, y[~unseen]))
    model.temperature = _best_temperature(model.logits(x[unseen]), y[unseen]) if unseen.sum() >= 20 else 1.0
    return model


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, score`` for every row of ``docs``, repeated ones too; a null text scores as an empty one."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        for batch in text_chunks(batches, "text", CHUNK_BYTES):
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(shared.value.score(batch["text"]))], ["id", "score"])
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(score, f"id {kind}, score double").withColumnRenamed("id", id_col)
