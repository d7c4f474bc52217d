"""Ranked lexical search: the best documents for every item of a query table.

A document scores by how often it holds an item's terms, the rarer the term the more,
with less for each repetition and for longer documents. All arithmetic is in integers,
so scores don't depend on how documents are dealt over tasks.

One pass over the texts keeps, for every document, its length and the items' terms in
it. From then on texts aren't read again. For each item, a task sets the bit of every
matched term in its documents' masks, and groups the documents by mask. A mask's best
possible score is the sum of its terms' largest parts. Masks are scored from the highest
bound down, until no mask left can reach the k-th best score. A task carries its best
documents from batch to batch, so later batches have few masks to score.

Items are handled in blocks of bounded size; more items take more passes, not more memory.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stridelab.llm.common import table, text_udf
from stridelab.llm.words import ALPHANUMERIC, Words
from stridelab.session import fresh_path

TOP = 50
#: Bytes of item text handled in one pass over the documents.
BLOCK_BYTES = 4 << 20
#: Documents that a task scores at once when it starts on an item's masks.
FIRST_SCORED = 200


@dataclass
class Postings:
    """The documents of a batch by term: those of term t are ``first[t]:first[t + 1]``."""

    first: np.ndarray
    documents: np.ndarray  # rows of the batch
    parts: np.ndarray  # what the term adds to the document's score, before its weight
    largest: np.ndarray  # of each term

    @staticmethod
    def read(batch: pa.RecordBatch, n_terms: int, corpus: int, total: int) -> Postings:
        lists = batch["terms"]
        terms, times = lists.flatten().to_numpy(), batch["times"].flatten().to_numpy()
        owners = np.repeat(np.arange(batch.num_rows), np.diff(lists.offsets.to_numpy()))
        penalty = 50 + 50 * batch["n_words"].to_numpy() * corpus // max(total, 1)
        parts = 1_000_000_000 * times // (1000 * times + 20 * penalty[owners])
        order = np.argsort(terms, kind="stable")
        first = np.searchsorted(terms[order], np.arange(n_terms + 1))
        largest = np.zeros(n_terms, np.int64)
        np.maximum.at(largest, terms, parts)
        return Postings(first, owners[order], parts[order], largest)

    def masks(self, terms: np.ndarray, n_rows: int) -> np.ndarray:
        """For every document one bit for each of the given terms, 64 to a column."""
        masks = np.zeros((n_rows, max(1, -(-len(terms) // 64))), np.uint64)
        for bit, term in enumerate(terms.tolist()):
            masks[self.documents[self.first[term] : self.first[term + 1]], bit // 64] |= np.uint64(1 << bit % 64)
        return masks

    def best(self, terms: np.ndarray, weights: np.ndarray, ids: np.ndarray, scores: np.ndarray, found: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``top`` best documents, ids and scores, of this batch and of those found before."""
        masks = self.masks(terms, len(ids))
        rows = np.flatnonzero(masks.any(1))
        keys = masks[rows].view(f"V{8 * masks.shape[1]}" if masks.shape[1] > 1 else np.uint64).ravel()
        order = np.argsort(keys, kind="stable")
        starts = np.flatnonzero(np.append(True, keys[order][1:] != keys[order][:-1])) if len(rows) else np.zeros(0, np.int64)
        distinct = masks[rows[order[starts]]]
        bounds = np.zeros(len(distinct), np.int64)
        for bit, bound in enumerate((weights * self.largest[terms]).tolist()):
            bounds += (distinct[:, bit // 64] >> np.uint64(bit % 64) & np.uint64(1)).astype(np.int64) * bound
        sizes = np.diff(starts, append=len(rows))
        group_of = np.zeros(len(ids), np.int64)  # of each row, one more than its mask's place by falling bound
        by_bound = np.argsort(-bounds, kind="stable")
        places = np.empty(len(distinct), np.int64)
        places[by_bound] = np.arange(1, len(distinct) + 1)
        group_of[rows[order]] = np.repeat(places, sizes)
        bounds, ends = bounds[by_bound], np.cumsum(sizes[by_bound])
        done, many = 0, FIRST_SCORED
        while done < len(bounds):
            # Equal scores still count, as the smaller id comes first.
            reach = np.searchsorted(-bounds, -max(1, int(scores[-1]) if len(scores) == top else 1), "right")
            stop = min(reach, max(done + 1, int(np.searchsorted(ends, many, "right"))))
            if stop <= done:
                break
            totals = np.zeros(len(ids), np.int64)
            for term, weight in zip(terms.tolist(), weights.tolist()):
                span = slice(self.first[term], self.first[term + 1])
                held = self.documents[span]
                chosen = (group_of[held] > done) & (group_of[held] <= stop)
                totals[held[chosen]] += weight * self.parts[span][chosen]
            new = np.flatnonzero(totals)
            found, scores = np.concatenate([found, ids[new]]), np.concatenate([scores, totals[new]])
            keep = np.lexsort((found, -scores))[:top]
            found, scores = found[keep], scores[keep]
            done, many = stop, len(ids)
        return found, scores


def _counted(hashes: np.ndarray):
    """A scorer that gives each text's number of words, and which of the sorted hashes it holds how often."""

    def count(texts: pa.Array) -> pa.Array:
        words = Words(texts, ALPHANUMERIC)
        at = np.minimum(np.searchsorted(hashes, words.hashes), max(len(hashes) - 1, 0))
        known = np.flatnonzero(hashes[at] == words.hashes) if len(hashes) else np.zeros(0, np.int64)
        held, times = np.unique(words.owners[known] * max(len(hashes), 1) + at[known], return_counts=True)
        ends = pa.array(np.append(0, np.cumsum(np.bincount(held // max(len(hashes), 1), minlength=len(texts)))), pa.int32())
        lists = [pa.ListArray.from_arrays(ends, pa.array(x, pa.int64())) for x in (held % max(len(hashes), 1), times)]
        return pa.StructArray.from_arrays([pa.array(words.counts, pa.int64()), *lists], ["n_words", "terms", "times"])

    return count


def search(documents: DataFrame, items: DataFrame, top: int = TOP, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The ``top`` documents of each item: item_id, rank, doc_id and score, scores above 0 only.

    Equal scores are ranked by doc_id. Items that share an item_id are one item with the
    terms of all; one without terms finds nothing. Documents without a doc_id are
    left out of the ranking, but count among the texts. Repeated doc_ids are ranked each.
    """
    texts = items.where(F.col("text").isNotNull()).select("item_id", "text")
    blocks = max(1, math.ceil((texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / block_bytes))
    results = [_search_block(documents, texts.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == i), top) for i in range(blocks)]
    found = results[0]
    for more in results[1:]:
        found = found.union(more)
    return found


def _search_block(documents: DataFrame, items: DataFrame, top: int) -> DataFrame:
    spark = documents.sparkSession
    rows = items.groupBy("item_id").agg(F.concat_ws(" ", F.collect_list("text")).alias("text")).toArrow()
    words = Words(pa.concat_arrays(rows["text"].chunks) if rows.num_rows else pa.array([], pa.string()), ALPHANUMERIC)
    hashes = np.unique(words.hashes)
    terms = [np.unique(np.searchsorted(hashes, words.hashes[a:b])) for a, b in zip(words.bounds, words.bounds[1:])]
    counted = documents.select("doc_id", text_udf(_counted(hashes), "n_words: long, terms: array<long>, times: array<long>")("text").alias("held")).select("doc_id", "held.*")
    counted.write.parquet(path := fresh_path(spark, "terms"))
    counted = spark.read.parquet(path)
    corpus, total = counted.agg(F.count_if(F.col("n_words") > 0), F.coalesce(F.sum("n_words"), F.lit(0))).first()
    often = np.zeros(len(hashes))
    for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        often[term] = n
    weights = np.floor(1000 * np.log((2 * corpus + 2) / (2 * often + 1))).astype(np.int64)

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in terms]
        for batch in batches:
            postings, ids = Postings.read(batch, len(hashes), corpus, total), batch["doc_id"].to_numpy()
            for i, own in enumerate(terms):
                found, scores = best[i]
                best[i] = postings.best(own, weights[own], ids, scores, found, top)
        counts = [len(x) for x, _ in best]
        yield pa.record_batch({"item": np.repeat(np.arange(len(best)), counts), **{k: np.concatenate([np.zeros(0, np.int64), *(x[i] for x in best)]) for i, k in enumerate(("doc_id", "score"))}})

    ranked = counted.where(F.col("doc_id").isNotNull() & (F.size("terms") > 0)).withColumn("doc_id", F.col("doc_id").cast("long")).mapInArrow(rank, "item long, doc_id long, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    ids = spark.createDataFrame(pa.table({"item": pa.array(range(rows.num_rows), pa.int64()), "item_id": rows["item_id"]}))
    return ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).join(F.broadcast(ids), "item").select("item_id", "rank", "doc_id", "score")


def benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    """The 50 documents nearest in wording to each benchmark item, to inspect what a corpus says on it."""
    return search(table(spark, root, "documents"), table(spark, root, "benchmark"))
