"""Quality classifier on learned subword embeddings.

Every word has a hashed vector of its own and one for each of its character n-grams.
A document is the average of the vectors of its words; a softmax layer turns it into
the probability of good quality. Vectors and layer are learned together by stochastic
gradient descent in numpy. A word that repeats the one before it adds a special
repetition token, as repeated words tell junk in any language.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelab.llm.common import labelled_sample, remainder, table, text_udf
from stridelab.llm.words import Words

BUCKETS = 1 << 17
NGRAMS = (3, 4)


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, int]:
    """Buckets and word index of every subword; word index and text of every token."""
    words = Words(texts)
    where, which = words.distinct()
    found, owners = words.subwords(where, NGRAMS)
    texts_of = words.owners
    repeats = np.flatnonzero((which[1:] == which[:-1]) & (texts_of[1:] == texts_of[:-1])) + 1
    buckets = np.append((found % np.uint64(BUCKETS - 1)).astype(np.int64), BUCKETS - 1)
    return (buckets, np.append(owners, len(where)), np.append(which, np.full(len(repeats), len(where))), np.append(texts_of, texts_of[repeats]), len(where) + 1)


@dataclass
class QualityModel:
    """Each bucket's share in the log-odds of good quality, and the bias."""

    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> pa.Array:
        buckets, owners, tokens, texts_of, n = _features(texts)
        per_word = np.bincount(owners, self.weights[buckets], n)
        sizes = np.bincount(owners, minlength=n)
        total = np.bincount(texts_of, per_word[tokens], len(texts))
        size = np.bincount(texts_of, sizes[tokens], len(texts))
        return pa.array(1 / (1 + np.exp(-np.clip(total / np.maximum(size, 1) + self.bias, -30, 30))))


def train_quality(texts: pa.Array, labels: np.ndarray, dimensions: int = 4, epochs: int = 4, batch: int = 128, rate: float = 0.2) -> QualityModel:
    """Learn vectors and output layer from whole texts with 0/1 labels.

    Step sizes shrink for buckets that have moved much (Adagrad). Without texts the
    model gives 0.5 to everything.
    """
    rng = np.random.default_rng(1)
    vectors = rng.uniform(-1, 1, (BUCKETS, dimensions)) / dimensions
    output, bias = rng.normal(0, 0.5, (dimensions, 2)), np.zeros(2)
    moved = np.full((BUCKETS, dimensions), 1e-6)
    output_moved, bias_moved = np.full(output.shape, 1e-6), np.full(2, 1e-6)
    for _ in range(epochs):
        order = rng.permutation(len(labels))
        for at in range(0, len(order), batch):
            rows = order[at : at + batch]
            buckets, owners, tokens, texts_of, n = _features(texts.take(pa.array(rows)))
            size = np.maximum(np.bincount(texts_of, np.bincount(owners, minlength=n)[tokens], len(rows)), 1)
            mean = np.empty((len(rows), dimensions))
            for d in range(dimensions):
                per_word = np.bincount(owners, vectors[buckets, d], n)
                mean[:, d] = np.bincount(texts_of, per_word[tokens], len(rows)) / size
            odds = mean @ output + bias
            wrong = np.exp(odds - odds.max(1, keepdims=True))
            wrong /= wrong.sum(1, keepdims=True)
            wrong[np.arange(len(rows)), labels[rows]] -= 1
            wrong /= len(rows)
            back = wrong @ output.T / size[:, None]
            step = mean.T @ wrong
            output_moved += step**2
            output -= rate * step / np.sqrt(output_moved)
            bias_moved += wrong.sum(0) ** 2
            bias -= rate * wrong.sum(0) / np.sqrt(bias_moved)
            for d in range(dimensions):
                per_word = np.bincount(tokens, back[texts_of, d], n)
                step = np.bincount(buckets, per_word[owners], BUCKETS)
                moved[:, d] += step**2
                vectors[:, d] -= rate * step / np.sqrt(moved[:, d])
    return QualityModel((vectors @ (output[:, 1] - output[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


def quality_score(model: QualityModel, text: str | Column) -> Column:
    """Probability of good quality of each whole text; null and empty texts get the
    bias's probability."""
    return text_udf(model.score, "double")(text)


def document_quality(spark: SparkSession, root: str, per_class: int = 1500) -> DataFrame:
    """Score every document for quality, learning from about ``per_class`` labelled
    documents of each class outside the held-out third."""
    documents = table(spark, root, "documents")
    held_out = remainder("doc_id", 3) == 1
    model = train_quality(*labelled_sample(documents, table(spark, root, "labels").where(~held_out), "quality", per_class))
    scored = documents.select("doc_id", held_out.alias("held_out"), quality_score(model, "text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
