"""Toxicity classifier: sparse logistic regression learned by FTRL-proximal.

Features are hashed words, word pairs and pairs that skip one word, and words cut to
their first bytes, which stand for all their inflected forms. A document has each
feature once, however often it occurs. Every coordinate has its own learning
rate, and the L1 penalty leaves most weights at zero, so the model that is sent to
the executors is a short list of buckets and weights.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelab.llm.common import labelled_rows, labelled_sample, remainder, table, text_udf, texts_and_marks, train_in_task
from stridelab.llm.words import ALPHANUMERIC, Words

BITS = 20
STEM_BYTES = (5, 6, 7, 8, 10)
THRESHOLD = 0.3


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and text of every word, stem, pair and skip-pair."""
    words = Words(texts, ALPHANUMERIC)
    h, owner = words.hashes, words.owners
    found, owners = [h], [owner]
    for gap in (1, 2):
        same = owner[gap:] == owner[:-gap]
        found.append(((h[:-gap] * np.uint64(3 + 2 * gap)) ^ (h[gap:] >> np.uint64(1)))[same])
        owners.append(owner[gap:][same])
    for n in STEM_BYTES:
        long = np.flatnonzero(words.ends - words.starts >= n)
        found.append(words.span_hashes(words.starts[long], words.starts[long] + n) + np.uint64(n << 48))
        owners.append(owner[long])
    return (np.concatenate(found) >> np.uint64(64 - BITS)).astype(np.int64), np.concatenate(owners)


@dataclass
class ToxicityModel:
    """The buckets whose weight isn't zero, their weights, and the bias."""

    buckets: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> pa.Array:
        table = np.zeros(1 << BITS, np.float32)
        table[self.buckets] = self.weights
        buckets, owners = _features(texts)
        used = np.flatnonzero(table[buckets])
        once = np.unique((owners[used] << BITS) + buckets[used])
        total = np.bincount(once >> BITS, table[once & ((1 << BITS) - 1)], len(texts))
        return pa.array(1 / (1 + np.exp(-np.clip(total + self.bias, -30, 30))))


def train_toxicity(texts: pa.Array, labels: np.ndarray, alpha: float = 0.1, beta: float = 1.0, l1: float = 1.0, l2: float = 1.0, epochs: int = 4) -> ToxicityModel:
    """Learn from whole texts with 0/1 labels, one document at a time."""
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
        return -shrunk / ((beta + np.sqrt(n[at])) / alpha + l2)

    documents = []
    for at in range(0, len(labels), 200):
        buckets, owners = _features(texts[at : at + 200])
        once = np.unique((owners << BITS) + buckets)
        bounds = np.searchsorted(once >> BITS, np.arange(min(200, len(labels) - at) + 1))
        once = np.append((once & ((1 << BITS) - 1)).astype(np.int32), np.int32(1 << BITS))
        documents += [np.append(once[a:b], once[-1]) for a, b in zip(bounds[:-1], bounds[1:])]
    rng = np.random.default_rng(2)
    for _ in range(epochs):
        for i in rng.permutation(len(labels)):
            at = documents[i]
            w = weights(at)
            off = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - labels[i]
            z[at] += off - (np.sqrt(n[at] + off**2) - np.sqrt(n[at])) / alpha * w
            n[at] += off**2
    learned = weights(slice(None))
    used = np.flatnonzero(learned[:-1])
    return ToxicityModel(used, learned[used].astype(np.float32), float(learned[-1]))


def toxicity_score(model: ToxicityModel, text: str | Column) -> Column:
    """Probability that each whole text is toxic; null and empty texts get the bias's
    probability."""
    return text_udf(model.score, "double")(text)


def fit_toxicity(documents: DataFrame, labels: DataFrame, per_class: int = 4000) -> ToxicityModel:
    """Train on about ``per_class`` labelled documents of each class."""
    return train_toxicity(*labelled_sample(documents, labels, "toxic", per_class))


def fit_toxicity_in_task(documents: DataFrame, labels: DataFrame, per_class: int = 4000) -> ToxicityModel:
    """The same model, trained on an executor."""
    return train_in_task(labelled_rows(documents, labels, "toxic", per_class), lambda rows: train_toxicity(*texts_and_marks(rows)))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Score every document for toxicity, learning outside the held-out quarter."""
    documents = table(spark, root, "documents")
    held_out = remainder("doc_id", 4) == 2
    model = fit_toxicity(documents, table(spark, root, "labels").where(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), toxicity_score(model, "text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
