"""Reading the corpus tables, choosing training rows and building text scorers."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from stridelab.llm.words import CHUNK_BYTES, chunks
from stridelab.session import ship_code


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    ship_code(spark)
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def remainder(key: str, folds: int) -> Column:
    """The fold of a row: CRC-32 of its key's text, modulo ``folds``."""
    return F.crc32(F.col(key).cast("string")) % folds


def balanced_sample(rows: DataFrame, key: str, by: str, per_class: int) -> DataFrame:
    """About ``per_class`` rows of every value of ``by``, chosen by a hash of ``key``.

    Classes with fewer rows are kept whole; rows with a null ``by`` are left out.
    The counts are taken over all rows, so the size of the sample doesn't grow.
    """
    counts = {r[by]: r["count"] for r in rows.where(F.col(by).isNotNull()).groupBy(by).count().collect()}
    place = F.pmod(F.xxhash64(key), F.lit(1_000_000)) / 1_000_000
    chosen = F.lit(False)
    for value, count in sorted(counts.items()):
        chosen = chosen | ((F.col(by) == value) & (place < per_class / count))
    return rows.where(chosen)


def labelled_rows(documents: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """Whole texts and 0/1 labels (``mark``) of about ``per_class`` labelled documents of each class.

    Only the sample's ids are broadcast. A document labelled twice counts as 1 if any of
    its labels is 1. ``at`` is the order in which to learn.
    """
    marks = labels.where(F.col(label).isNotNull()).groupBy("doc_id").agg(F.max(label).alias("mark"))
    chosen = balanced_sample(marks, "doc_id", "mark", per_class)
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "mark", F.xxhash64("doc_id").alias("at"))


def texts_and_marks(sample: pa.Table) -> tuple[pa.Array, np.ndarray]:
    rows = sample.sort_by("at").combine_chunks()
    return pa.concat_arrays(rows["text"].chunks or [pa.array([], pa.string())]), rows["mark"].to_numpy().astype(np.int64)


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, per_class: int) -> tuple[pa.Array, np.ndarray]:
    """The texts and labels of :func:`labelled_rows`, fetched."""
    return texts_and_marks(labelled_rows(documents, labels, label, per_class).toArrow())


def train_in_task(sample: DataFrame, train: Callable[[pa.Table], Any]) -> Any:
    """What ``train`` makes of a sample of bounded size.

    It runs in one task, so texts and working memory stay on an executor, and only the
    model comes back. Another executor takes over if that one is lost.
    """
    schema = to_arrow_schema(sample.schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches([x.cast(schema) for x in batches], schema)
        yield pa.record_batch({"model": pa.array([pickle.dumps(train(rows))], pa.binary())})

    made = sample.repartition(1).mapInArrow(run, "model binary").first()
    return pickle.loads(made.model) if made else train(schema.empty_table())


def text_udf(score: Callable[[pa.Array], pa.Array], kind: str, limit: int = CHUNK_BYTES) -> Callable[..., Column]:
    """A column function that applies ``score`` to bounded pieces of each Arrow batch.

    Other columns of the DataFrame stay with Spark; only the text reaches Python.
    """

    @F.arrow_udf(kind)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [score(texts[a:b]) for a, b in chunks(texts, limit)]
            yield pa.concat_arrays(parts) if parts else score(texts)

    return apply
