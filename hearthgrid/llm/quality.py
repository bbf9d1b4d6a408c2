"""Quality classifier: random-indexing word vectors pooled per document, and a small neural network.

Each word has a fixed sparse random index vector; its word vector is the sum of the index
vectors of the words beside it, over the whole corpus. Words are told apart by a hash
into `BUCKETS` rows, so the table has one size for any corpus. A document is the mean of
its words' vectors, with that mean's length (high for repetitive text) and the number of
words. A network with one hidden layer, fitted on labelled documents, scores it; a
temperature fitted on documents set aside makes the scores calibrated probabilities.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthgrid.llm.statistics import labelled_sample, summed

BUCKETS, SIZE, ONES = 1 << 13, 64, 4
#: Labelled documents that the network is fitted on, at most.
MAX_LABELLED = 20_000
_TOKEN = re.compile(r"\w+|[^\w\s]+")
_AT_ONCE = 1 << 18
MAX_KEPT_WORDS = 150_000


class _Buckets(dict):
    """Bucket of each word; 0 is kept for the gaps between documents."""

    def __missing__(self, word: str) -> int:
        if len(self) >= MAX_KEPT_WORDS:
            self.clear()
        self[word] = bucket = 1 + zlib.crc32(word.encode()) % (BUCKETS - 1)
        return bucket


_buckets = _Buckets()


def _ids(text: str | None) -> np.ndarray:
    words = _TOKEN.findall(text or "")
    return np.fromiter(map(_buckets.__getitem__, words), np.int32, len(words))


def _index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Places and signs of each bucket's ones; the gap's are 0."""
    rng = np.random.default_rng(7)
    places, signs = rng.integers(0, SIZE, (BUCKETS, ONES)), rng.choice([-1.0, 1.0], (BUCKETS, ONES))
    signs[0] = 0
    return places, signs


def word_vectors(docs: DataFrame) -> np.ndarray:
    """(bucket, SIZE) unit vectors learned from the neighbours of all words of `docs` (text); 0 for unseen buckets."""
    def count(batches: Iterator[pd.DataFrame]) -> np.ndarray:
        places, signs = _index_vectors()
        table, uses = np.zeros(BUCKETS * SIZE), np.zeros(BUCKETS)
        gap = np.zeros(1, np.int32)

        def add(some: list[np.ndarray]) -> None:
            ids = np.concatenate(some)
            uses[:] += np.bincount(ids, minlength=BUCKETS)
            for word, beside in ((ids[1:], ids[:-1]), (ids[:-1], ids[1:])):
                for k in range(ONES):
                    table[:] += np.bincount(word * SIZE + places[beside, k], signs[beside, k], BUCKETS * SIZE)

        some, held = [], 0
        for batch in batches:
            for text in batch["text"]:
                some += [_ids(text), gap]
                held += len(some[-2]) + 1
                if held > _AT_ONCE:
                    add(some)
                    some, held = [], 0
        if some:
            add(some)
        return np.concatenate((table, uses))

    both = summed(docs.select("text"), count, BUCKETS * (SIZE + 1))
    vectors, uses = both[:BUCKETS * SIZE].reshape(BUCKETS, SIZE), both[BUCKETS * SIZE:]
    vectors[0] = uses[0] = 0
    vectors = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    common = uses @ vectors / max(uses.sum(), 1)  # what all words share says nothing
    vectors = np.where(uses[:, None] > 0, vectors - common, 0)
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def pooled(text: str | None, vectors: np.ndarray) -> np.ndarray:
    """A document's features; a text without words has zeros."""
    ids = _ids(text)
    total = sum((vectors[ids[k:k + _AT_ONCE]].sum(0, dtype=np.float64) for k in range(0, len(ids), _AT_ONCE)), np.zeros(SIZE))
    mean = total / max(len(ids), 1)
    return np.concatenate((mean, [np.linalg.norm(mean), np.log1p(len(ids)) / 10]))


class Network:
    """One hidden layer of tanh units and a logistic output, on standardised features."""

    def __init__(self, x: np.ndarray, y: np.ndarray, hidden: int = 32, epochs: int = 60, batch: int = 256):
        rng = np.random.default_rng(11)
        self.mean, self.scale = x.mean(0), x.std(0) + 1e-6
        self.temperature = 1.0
        aside = rng.random(len(x)) < 0.2 if len(x) >= 50 else np.zeros(len(x), bool)
        self.w = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], hidden)), np.zeros(hidden), rng.normal(0, hidden ** -0.5, hidden), np.zeros(1)]
        self._fit((x[~aside] - self.mean) / self.scale, y[~aside], epochs, batch, rng)
        if aside.any():
            z = self.logits(x[aside])
            loss = lambda t: np.logaddexp(0, np.where(y[aside] > 0, -z, z) / t).mean()
            self.temperature = min(np.geomspace(0.25, 8, 60), key=loss)

    def _fit(self, x: np.ndarray, y: np.ndarray, epochs: int, batch: int, rng: np.random.Generator) -> None:
        """Adam on the cross-entropy with a small weight penalty."""
        first, second, step = [np.zeros_like(w) for w in self.w], [np.zeros_like(w) for w in self.w], 0
        for epoch in range(epochs):
            rate = 0.01 * (1 - epoch / epochs) + 1e-4
            order = rng.permutation(len(x))
            for k in range(0, len(x), batch):
                some = order[k:k + batch]
                h = np.tanh(x[some] @ self.w[0] + self.w[1])
                error = (_logistic(h @ self.w[2] + self.w[3]) - y[some]) / len(some)
                back = np.outer(error, self.w[2]) * (1 - h * h)
                step += 1
                for i, g in enumerate((x[some].T @ back + 1e-4 * self.w[0], back.sum(0), h.T @ error + 1e-4 * self.w[2], error.sum(keepdims=True))):
                    first[i] = 0.9 * first[i] + 0.1 * g
                    second[i] = 0.999 * second[i] + 0.001 * g * g
                    self.w[i] -= rate * (first[i] / (1 - 0.9 ** step)) / (np.sqrt(second[i] / (1 - 0.999 ** step)) + 1e-8)

    def logits(self, x: np.ndarray) -> np.ndarray:
        return np.tanh((x - self.mean) / self.scale @ self.w[0] + self.w[1]) @ self.w[2] + self.w[3]

    def probability(self, x: np.ndarray) -> np.ndarray:
        return _logistic(self.logits(x) / self.temperature)


def _logistic(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -500, 500)))


def score(docs: DataFrame, labels: DataFrame, label: str = "quality", max_labelled: int = MAX_LABELLED) -> DataFrame:
    """Each row of `docs` (doc_id, text, any others) as `row`, with the probability that its label is 1 as `score`.

    `labels` (doc_id and the label, 0 or 1) teaches the network, which sees at most `max_labelled` of them
    and none that is held out. Without labels every score is 0.5. A null text is scored like an empty one.
    """
    vectors = word_vectors(docs)

    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([pooled(t, vectors) for t in texts])

    known = labelled_sample(docs, labels, label, max_labelled).select(features("text").alias("x"), "label").toPandas()
    network = Network(np.stack(known["x"]), known["label"].to_numpy(float)) if len(known) else None

    @F.pandas_udf("double")
    def predict(texts: pd.Series) -> pd.Series:
        if network is None or not len(texts):
            return pd.Series(np.full(len(texts), 0.5))
        return pd.Series(network.probability(np.stack([pooled(t, vectors) for t in texts])))

    return docs.select(F.struct("*").alias("row"), predict("text").alias("score"))
