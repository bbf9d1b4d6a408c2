"""Toxicity: a linear classifier of character n-grams scaled by naive Bayes log-count ratios.

A document's features are the distinct n-grams of its bytes, in lower case and with runs
of white space as one blank, told apart by a hash. A feature's value is the logarithm of
how much more often toxic documents have it than others (Wang and Manning, "Baselines and
Bigrams", 2012). Ratios that chance explains count as 0, so the wording of long harmless
documents adds up to nothing. A logistic regression on these values gives the score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthgrid.llm.statistics import labelled_sample, summed

GRAMS = (4, 5, 6)
FEATURE_BITS = 20
FEATURES = 1 << FEATURE_BITS
#: Labelled documents that the regression is fitted on, at most, since it runs on one machine.
MAX_FITTED = 5_000
#: Standard errors by which a log-count ratio must differ from 0.
SIGNIFICANT = 3.0
_AT_ONCE = 1 << 20


def _grams(text: str | None, wanted: np.ndarray | None = None) -> np.ndarray:
    """The distinct features of a text, or those of them that are wanted."""
    data = np.frombuffer((" " + " ".join((text or "").lower().split()) + " ").encode(), np.uint8).astype(np.uint32)
    found = []
    for start in range(0, len(data), _AT_ONCE):
        some = data[start:start + _AT_ONCE + GRAMS[-1] - 1]
        h = np.zeros(len(some), np.uint32)
        for n in range(1, min(GRAMS[-1], len(some)) + 1):
            h = (h[:len(some) - n + 1] + some[n - 1:] + np.uint32(1)) * np.uint32(0x9E3779B1)
            if n in GRAMS:
                feature = h >> np.uint32(32 - FEATURE_BITS)
                found.append(feature if wanted is None else feature[wanted[feature]])
    every = np.sort(np.concatenate([*found, np.zeros(0, np.uint32)]))
    return every[np.diff(every, prepend=FEATURES) != 0].astype(np.int64)


def log_count_ratios(sample: DataFrame) -> np.ndarray:
    """The ratio of each feature, 0 where it isn't significant, from rows (text, label)."""
    def count(batches: Iterator[pd.DataFrame]) -> np.ndarray:
        table, documents = np.zeros((2, FEATURES)), np.zeros(2)
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"], strict=True):
                table[int(label > 0), _grams(text)] += 1
                documents[int(label > 0)] += 1
        return np.concatenate((table.ravel(), documents))

    both = summed(sample, count, 2 * FEATURES + 2)
    uses, documents = both[:-2].reshape(2, FEATURES) + 1, both[-2:] + 2
    ratio = np.log(uses[1] / documents[1]) - np.log(uses[0] / documents[0])
    return np.where(np.abs(ratio) >= SIGNIFICANT * np.sqrt(1 / uses[0] + 1 / uses[1]), ratio, 0)


def fit(rows: list[np.ndarray], labels: np.ndarray, ratios: np.ndarray, steps: int = 600, batch: int = 256,
        penalty: float = 1e-3) -> tuple[np.ndarray, float]:
    """Feature weights, with the ratios in them, and the intercept of a penalised logistic regression.

    Each step of Adam sees one batch of documents; the weights of the second half are averaged.
    """
    columns = np.flatnonzero(ratios)
    place = np.zeros(FEATURES, np.int64)
    place[columns] = np.arange(len(columns))
    scale, b = ratios[columns], len(columns)
    w, mean = np.zeros(b + 1), np.zeros(b + 1)
    first, second = np.zeros_like(w), np.zeros_like(w)
    rng = np.random.default_rng(3)
    for step in range(1, steps + 1):
        some = rng.integers(0, len(rows), batch)
        owner = np.repeat(np.arange(batch), [len(rows[i]) for i in some])
        feature = place[np.concatenate([rows[i] for i in some]).astype(np.int64)]
        value = scale[feature]
        z = np.bincount(owner, value * w[feature], batch) + w[b]
        error = _logistic(z) - labels[some]
        g = np.append(np.bincount(feature, value * error[owner], b), error.sum()) / batch
        g[:b] += penalty * w[:b]
        first, second = 0.9 * first + 0.1 * g, 0.999 * second + 0.001 * g * g
        w -= 0.03 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
        if 2 * step > steps:
            mean += w / (steps - steps // 2)
    weights = np.zeros(FEATURES, np.float32)
    weights[columns] = mean[:b] * scale
    return weights, float(mean[b])


def _logistic(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -500, 500)))


def score(docs: DataFrame, labels: DataFrame, label: str = "toxic", max_fitted: int = MAX_FITTED) -> DataFrame:
    """Each row of `docs` (doc_id, text, any others) as `row`, with the probability that it is toxic as `score`.

    `labels` (doc_id and the label, 0 or 1) teaches the classifier. The log-count ratios come from all labelled documents that
    are not held out, the weights of the regression from at most `max_fitted` of them. Without labels every score is 0.5. A null text is scored like an empty one.
    """
    ratios = log_count_ratios(labelled_sample(docs, labels, label))
    wanted = ratios != 0

    @F.pandas_udf("binary")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([_grams(t, wanted).astype("<i4").tobytes() for t in texts])

    some = labelled_sample(docs, labels, label, max_fitted)
    known = some.select(features("text").alias("x"), "label").toPandas()
    weights, intercept = fit([np.frombuffer(x, "<i4") for x in known["x"]], (known["label"] > 0).to_numpy(float), ratios) if len(known) else (ratios.astype(np.float32), 0.0)
    wanted = weights != 0

    @F.pandas_udf("double")
    def predict(texts: pd.Series) -> pd.Series:
        z = np.array([weights[_grams(t, wanted)].sum(dtype=float) for t in texts], float) + intercept
        return pd.Series(_logistic(z))

    return docs.select(F.struct("*").alias("row"), predict("text").alias("score"))
