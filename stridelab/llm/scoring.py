"""Language-model scores of documents, beside a word-count baseline.

The attention model takes its first steps on a bounded sample. Then all training
documents teach it, a part of them in each pass: every task goes on from the same model
with its own documents, and what the tasks have learned is averaged by their tokens.
Subword and word counts cover all training documents too. The most frequent words'
counts are broadcast, up to a fixed number of words, and the rarer words of each document
are joined with theirs.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelab.llm.attention import Adam, AttentionModel, _encoding, learn_all, start_attention, subwords, token_stream, train_attention
from stridelab.llm.common import remainder, table, text_udf
from stridelab.llm.words import Words, chunks
from stridelab.session import fresh_path

TOKENIZER = "byte_bpe_multi_50k.tiktoken"
CHUNK = 1 << 20
PASSES = 4
TASK_TOKENS = 500_000  # fewer teach a task too little between two averages


def _counter(ranks: bytes):
    """How often each word's hash, and each subword's id, occurs in a piece of a task's texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in chunks(batch["text"], CHUNK):
                words = Words(batch["text"][a:b])
                hashes, where, n = np.unique(words.hashes, return_index=True, return_counts=True)
                yield pa.record_batch({"subword": np.zeros(len(n), bool), "word": hashes.view(np.int64), "n": n})
                ids, starts = subwords(ranks, words, where)
                often = np.bincount(ids, np.repeat(n, np.diff(starts))).astype(np.int64)
                found = np.flatnonzero(often)
                yield pa.record_batch({"subword": np.ones(len(found), bool), "word": found, "n": often[found]})

    return count


def _learner(model: AttentionModel, ranks: bytes, rate: float):
    """The parameters after learning from a task's texts, times the number of their tokens, which comes first."""

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        adam, tokens = Adam(AttentionModel(model.slot, model.rare, model.parameters)), 0
        for batch in batches:
            for a, b in chunks(batch["text"], CHUNK):
                words = Words(batch["text"][a:b])
                stream, bounds = token_stream(ranks, words, *words.distinct())
                learn_all(adam, stream, bounds, rate)
                tokens += len(stream)
        if tokens:
            values = np.append(1.0, adam.values) * tokens
            yield pa.record_batch({"place": np.arange(len(values)), "value": values})

    return learn


def teach(model: AttentionModel, training: DataFrame, ranks: bytes, tokens: int, rate: float = 0.01) -> None:
    """Learn from every row of ``training``, which have about ``tokens`` subwords, once."""
    tasks = max(1, tokens // (PASSES * TASK_TOKENS))
    for i in range(PASSES):
        part = training.where(F.pmod(F.xxhash64(*training.columns, F.lit(2)), F.lit(PASSES)) == i).select("text").coalesce(tasks)
        learned = part.mapInArrow(_learner(model, ranks, rate * (1 - i / PASSES)), "place long, value double")
        sums = learned.groupBy("place").agg(F.sum("value").alias("value")).toArrow().sort_by("place")["value"].to_numpy()
        if len(sums):
            model.parameters = model.shaped((sums[1:] / sums[0]).astype(np.float32))


def _scorer(model: AttentionModel, ranks: bytes, known: np.ndarray, logs: np.ndarray):
    """Everything about a text that the broadcast tables can tell, and its other words."""

    def score(texts: pa.Array) -> pa.Array:
        words = Words(texts)
        where, which = words.distinct()
        owners, hashes = words.owners, words.hashes[where].view(np.int64)
        at = np.minimum(np.searchsorted(known, hashes), max(len(known) - 1, 0))
        found = known[at] == hashes if len(known) else np.zeros(len(hashes), bool)
        value = np.where(found, logs[at] if len(known) else 0, 0)
        rare = np.flatnonzero(~found[which])
        lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(np.bincount(owners[rare], minlength=len(texts)))), pa.int32()), pa.array(hashes[which[rare]]))
        stream, bounds = token_stream(ranks, words, where, which)
        columns = [words.counts, np.bincount(owners, found[which], len(texts)).astype(np.int64), np.bincount(owners, value[which], len(texts)), lists, model.score(stream, bounds)]
        return pa.StructArray.from_arrays([x if isinstance(x, pa.Array) else pa.array(x) for x in columns], ["words", "common", "base", "rare", "score"])

    return text_udf(score, "struct<words: long, common: long, base: double, rare: array<long>, score: double>", CHUNK)


def score_texts(documents: DataFrame, training: DataFrame, ranks: bytes, sample: int = 1500, common: int = 500_000) -> DataFrame:
    """Score every row's whole text; ``training`` has the texts to learn from.
    Its other columns, such as an id, only tell equal texts apart when rows are dealt out.

    Adds n_tokens (words and the end), n_known (those seen in training), train_tokens,
    base_score (add-one word probabilities) and score (the model's), both as log10 of the
    text's probability. Null texts count as empty: their only token is the end. The model
    begins with about ``sample`` training texts, never more than twice as many, and goes
    on with all; ``common`` words' counts are broadcast.
    """
    spark = documents.sparkSession
    rows = training.count()
    counts_path, scored_path = fresh_path(spark, "word-counts"), fresh_path(spark, "text-scores")
    training.select("text").mapInArrow(_counter(ranks), "subword boolean, word long, n long").groupBy("subword", "word").agg(F.sum("n").alias("n")).write.partitionBy("subword").parquet(counts_path)
    stored = spark.read.schema("word long, n long, subword boolean").parquet(counts_path)
    counts, pieces = stored.where("not subword").select("word", "n"), stored.where("subword").toArrow()
    words, total = counts.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    total, vocabulary = total + rows, words + (rows > 0)  # with every text's end
    frequent = counts.orderBy(F.desc("n"), "word").limit(common).toArrow()
    order = np.argsort(frequent["word"].to_numpy())
    known, n = frequent["word"].to_numpy()[order], frequent["n"].to_numpy()[order]
    share = 1.0 if rows <= sample else sample / rows
    chosen = training.where(F.pmod(F.xxhash64(*training.columns), F.lit(1_000_000_000)) < 1_000_000_000 * share)
    texts = chosen.select(F.coalesce("text", F.lit("")).alias("text")).limit(2 * sample).toArrow()["text"]
    taught = Words(pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], pa.string()))
    often = np.zeros(len(_encoding(ranks)[1]), np.int64)
    often[pieces["word"].to_numpy()] = pieces["n"].to_numpy()
    often[-1] = rows
    model = start_attention(often)
    train_attention(model, *token_stream(ranks, taught, *taught.distinct()))
    teach(model, training, ranks, int(often.sum()))
    smooth = total + vocabulary + 1
    scorer = _scorer(model, ranks, known, np.log10((n + 1) / smooth))
    kept = [F.col(x) for x in documents.columns if x != "text"]
    documents.select(F.expr("uuid()").alias("scored_row"), *kept, scorer("text").alias("scored")).write.parquet(scored_path)
    scored = spark.read.parquet(scored_path)
    others = scored.select("scored_row", F.explode("scored.rare").alias("word")).groupBy("scored_row", "word").count()
    seen = others.join(counts, "word", "left").groupBy("scored_row").agg(
        F.sum(F.when(F.col("n") > 0, F.col("count")).otherwise(0)).alias("rare_known"),
        F.sum(F.col("count") * F.log10((F.coalesce("n", F.lit(0)) + 1) / F.lit(float(smooth)))).alias("rare_base"),
    )
    end = float(np.log10((rows + 1) / smooth))
    return scored.join(seen, "scored_row", "left").select(
        *kept,
        (F.col("scored.words") + 1).alias("n_tokens"),
        (F.col("scored.common") + F.coalesce("rare_known", F.lit(0)) + int(rows > 0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("scored.base") + F.coalesce("rare_base", F.lit(0.0)) + end).alias("base_score"),
        F.col("scored.score").alias("score"),
    )


def document_scores(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Score every document, learning outside the held-out seventh. ``tokenizer`` is a rank
    file; by default one from the folder in TOKENIZER_DIR."""
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), "rb") as file:
        ranks = file.read()
    documents = table(spark, root, "documents")
    held_out = remainder("doc_id", 7) == 2
    return score_texts(documents.select("doc_id", held_out.alias("held_out"), "text"), documents.where(~held_out).select("doc_id", "text"), ranks)
