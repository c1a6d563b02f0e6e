"""Quality scores for documents.

Word vectors come from random indexing: every token has a fixed sparse random vector, and a
token's meaning is the sum of those of its neighbours over all documents. A document is the
mean of its tokens' vectors. A two-layer network scores it, and a temperature fitted on
rows the network hasn't seen turns its output into probabilities.

Tokens are hashed into a fixed number of buckets, so the vectors take 4 MB whatever the size of
the corpus. Shouted words, numbers and tokens that repeat one just before have buckets of
their own, since their spelling says little about quality and their frequency much.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorekit.llm.tables import materialise
from scorekit.llm.words import SPACE, hash_spans, slices, text_bytes

BUCKETS = 1 << 14
DIMENSIONS = 64
#: Labelled documents that the network is trained on at most.
TRAINING_ROWS = 20_000
SHOUTED, REPEATED, NUMBER, OWN_BUCKETS = 0, 1, 2, 3
_SPREAD = (1, 2)
_REPEAT_WITHIN = 4
#: Bytes of text that are pooled at once.
_SCORED_BYTES = 1 << 20

_UPPER = np.zeros(256, bool)
_UPPER[65:91] = True
_KIND = np.full(256, 3, np.int8)
_KIND[SPACE] = 0
_KIND[[*range(65, 91), *range(97, 123), *range(128, 256)]] = 1
_KIND[48:58] = 2


def _index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Two places and their signs for every bucket; all other places are zero."""
    random = np.random.default_rng(7)
    return random.integers(0, DIMENSIONS, (BUCKETS, 2)), random.choice([-1, 1], (BUCKETS, 2))


def token_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of each token and where each text's tokens begin.

    Tokens are runs of letters, of digits or of other characters.
    """
    data, at = text_bytes(texts)
    kind = _KIND[data]
    change = np.ones(len(data) + 1, bool)
    np.not_equal(kind[1:], kind[:-1], out=change[1:-1])
    change[at] = True
    edges = np.flatnonzero(change)
    starts, ends = edges[:-1], edges[1:]
    solid = kind[starts] > 0
    starts, ends = starts[solid], ends[solid]
    hashes = hash_spans(data, starts, ends)
    buckets = (hashes % np.uint64(BUCKETS - OWN_BUCKETS)).astype(np.int64) + OWN_BUCKETS
    first = np.searchsorted(starts, at)
    text_of = np.repeat(np.arange(len(at) - 1), np.diff(first))
    for k in range(1, _REPEAT_WITHIN + 1):
        buckets[k:][(hashes[k:] == hashes[:-k]) & (text_of[k:] == text_of[:-k])] = REPEATED
    capitals = np.concatenate([[0], np.cumsum(_UPPER[data])])
    capitals = capitals[ends] - capitals[starts]
    buckets[(capitals > 1) & (2 * capitals > ends - starts)] = SHOUTED
    buckets[kind[starts] == 2] = NUMBER
    return buckets, first


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    places, signs = _index_vectors()
    total = np.zeros(BUCKETS * DIMENSIONS)
    for batch in batches:
        for part in slices(batch):
            buckets, first = token_buckets(part.column("text"))
            text_of = np.repeat(np.arange(part.num_rows), np.diff(first))
            for k in _SPREAD:
                near = text_of[k:] == text_of[:-k]
                left, right = buckets[:-k][near], buckets[k:][near]
                for word, other in ((left, right), (right, left)):
                    for j in range(2):
                        total += np.bincount(word * DIMENSIONS + places[other, j], signs[other, j], len(total))
    total = total.reshape(BUCKETS, DIMENSIONS)
    seen = np.flatnonzero(total.any(axis=1))
    yield pa.RecordBatch.from_arrays([pa.array(seen), *(pa.array(c) for c in total[seen].T.copy())],
                                     ["bucket", *(f"d{k}" for k in range(DIMENSIONS))])


def word_vectors(docs: DataFrame, text_column: str = "text") -> np.ndarray:
    """A unit vector per bucket, from the neighbours of its tokens in all documents."""
    columns = [f"d{k}" for k in range(DIMENSIONS)]
    summed = (docs.select(F.col(text_column).alias("text"))
              .mapInArrow(_contexts, "bucket long, " + ", ".join(f"{c} double" for c in columns))
              .groupBy("bucket").agg(*(F.sum(c).alias(c) for c in columns)).toArrow())
    vectors = np.zeros((BUCKETS, DIMENSIONS), np.float32)
    if summed.num_rows:
        found = np.column_stack([summed.column(c).to_numpy() for c in columns])
        found /= np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)
        vectors[summed.column("bucket").to_numpy()] = found
    return vectors


def pooled(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """A row per text: the mean of its tokens' vectors and the logarithm of their number."""
    buckets, first = token_buckets(texts)
    count = np.diff(first)
    features = np.zeros((len(texts), DIMENSIONS + 1), np.float32)
    filled = np.flatnonzero(count)
    if len(filled):
        features[filled, :-1] = np.add.reduceat(vectors[buckets], first[filled]) / count[filled, None]
    features[:, -1] = np.log1p(count) / 10
    return features


def _training_rows(docs: DataFrame, labels: DataFrame, vectors: np.ndarray, id_column: str, text_column: str,
                   label_column: str, limit: int) -> pa.Table:
    """Features and label of at most ``limit`` labelled rows.

    The ids are chosen first, so only the texts of those few rows are pooled.
    """
    order = F.xxhash64("id"), F.col("id"), F.col("label")
    known = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("double").alias("label")).where("label IS NOT NULL")
    chosen = F.broadcast(materialise(
        known.join(docs.select(F.col(id_column).alias("id")), "id", "left_semi").orderBy(*order).limit(limit), "training_ids"))
    shared = docs.sparkSession.sparkContext.broadcast(vectors)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, limit=_SCORED_BYTES):
                features = pooled(part.column("text"), shared.value)
                ends = np.arange(part.num_rows + 1, dtype=np.int32) * features.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), part.column("label"), pa.ListArray.from_arrays(ends, features.ravel())],
                    ["id", "label", "features"])

    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(chosen, "id")
    return (texts.mapInArrow(run, f"id {texts.schema['id'].dataType.simpleString()}, label double, features array<float>")
            .orderBy(*order).limit(limit).select("features", "label").toArrow())


@dataclass
class Network:
    """Two layers and a temperature; ``probability`` is that of label 1."""

    mean: np.ndarray
    spread: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    def output(self, features: np.ndarray) -> np.ndarray:
        first, first_bias, second, second_bias = self.weights
        hidden = np.maximum((features - self.mean) / self.spread @ first + first_bias, 0)
        return hidden @ second + second_bias[0]

    def probability(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.output(features) / self.temperature, -500, 500)))


def train_network(features: np.ndarray, labels: np.ndarray, hidden: int = 32, epochs: int = 60, batch: int = 128,
                  step: float = 0.003, decay: float = 1e-4) -> Network:
    """Train on four fifths of the rows with Adam and fit the temperature on the rest.

    With fewer than ten rows or a single label the score is the share of label 1, or a half
    without any rows.
    """
    random = np.random.default_rng(11)
    width = features.shape[1]
    share = float(np.clip(labels.mean(), 0.01, 0.99)) if len(labels) else 0.5
    network = Network(np.zeros(width), np.ones(width),
                      [np.zeros((width, hidden)), np.zeros(hidden), np.zeros(hidden), np.array([np.log(share / (1 - share))])])
    if len(labels) < 10 or labels.min() == labels.max():
        return network
    order = random.permutation(len(labels))
    kept, tested = order[len(order) // 5:], order[:len(order) // 5]
    network.mean, network.spread = features[kept].mean(axis=0), features[kept].std(axis=0) + 1e-6
    network.weights[0] = random.normal(0, np.sqrt(2 / width), (width, hidden))
    network.weights[2] = random.normal(0, np.sqrt(1 / hidden), hidden)
    scaled, target = (features[kept] - network.mean) / network.spread, labels[kept]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in network.weights]
    steps = 0
    for epoch in range(epochs):
        rate = step * (1 - epoch / epochs)
        for rows in np.array_split(random.permutation(len(kept)), max(1, len(kept) // batch)):
            first, first_bias, second, second_bias = network.weights
            inner = np.maximum(scaled[rows] @ first + first_bias, 0)
            error = (1 / (1 + np.exp(-np.clip(inner @ second + second_bias[0], -500, 500))) - target[rows]) / len(rows)
            back = np.outer(error, second) * (inner > 0)
            slopes = [scaled[rows].T @ back + decay * first, back.sum(axis=0), inner.T @ error + decay * second,
                      np.array([error.sum()])]
            steps += 1
            for weight, slope, (mean, square) in zip(network.weights, slopes, moments):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope ** 2 - square)
                weight -= rate * (mean / (1 - 0.9 ** steps)) / (np.sqrt(square / (1 - 0.999 ** steps)) + 1e-8)
    outputs, truth = network.output(features[tested]), labels[tested]
    heats = np.geomspace(0.25, 8, 101)
    losses = [np.mean(np.logaddexp(0, np.where(truth == 1, -outputs, outputs) / heat)) for heat in heats]
    network.temperature = float(heats[int(np.argmin(losses))])
    return network


@dataclass
class QualityModel:
    """Word vectors and the network over their means."""

    vectors: np.ndarray
    network: Network

    def score(self, texts: pa.Array) -> np.ndarray:
        """The probability of label 1 for each text."""
        return self.network.probability(pooled(texts, self.vectors).astype(np.float64))


def fit_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                label_column: str = "quality", training_rows: int = TRAINING_ROWS) -> QualityModel:
    """Learn word vectors from all of ``docs`` and the network from the labelled ones.

    ``labels`` holds the rows to learn from; null labels are ignored. Of more than
    ``training_rows`` labelled documents those with the smallest hash of the id are used.
    """
    vectors = word_vectors(docs, text_column)
    sample = _training_rows(docs, labels, vectors, id_column, text_column, label_column, training_rows)
    features = sample.column("features").combine_chunks()
    features = features.flatten().to_numpy().astype(np.float64).reshape(-1, DIMENSIONS + 1)
    return QualityModel(vectors, train_network(features, sample.column("label").to_numpy()))


def score_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  label_column: str = "quality", training_rows: int = TRAINING_ROWS) -> DataFrame:
    """One row per input row: its id and ``score``, the probability of label 1.

    The model is that of ``fit_quality``. Null and empty texts get a score like any other.
    """
    model = docs.sparkSession.sparkContext.broadcast(
        fit_quality(docs, labels, id_column, text_column, label_column, training_rows))
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, limit=_SCORED_BYTES):
                scores = pa.array(model.value.score(part.column("text")), pa.float64())
                yield pa.RecordBatch.from_arrays([part.column("id"), scores], [id_column, "score"])

    return texts.mapInArrow(run, f"`{id_column}` {texts.schema['id'].dataType.simpleString()}, score double")


def keep_good(docs: DataFrame, model: QualityModel, min_score: float = 0.5, text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``min_score``, as they are.

    Rows are scored where they are read, so no text is shuffled.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text_column, _SCORED_BYTES):
                yield part.filter(pa.array(shared.value.score(part.column(text_column)) >= min_score))

    return docs.mapInArrow(run, docs.schema)
