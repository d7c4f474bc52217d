"""Finding benchmark passages in documents: a prefix-filtered set join.

A window is ten consecutive words of an item, or all of a shorter item's. A document
can only hold a window if it holds every one of its shingles, so one shingle is enough
to find candidates: the one that is rarest in the documents. Where it occurs, the
window must fit between the text's ends, and then all its words are compared.

The index of the items is sent to the executors in blocks of bounded size; a larger
benchmark takes more passes over the documents, not more memory.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelab.llm.common import table
from stridelab.llm.words import ALPHANUMERIC, Words, chunks, ranges
from stridelab.session import fresh_path

WINDOW = 10
SHINGLE = 3
BLOCK_BYTES = 16 << 20
OVERLAP = "n_words long, n_hit long, spans array<long>, items array<string>"


@dataclass
class Items:
    """The windows of a block of benchmark items and the shingles that lead to them.

    A shingle entry names a window and the shingle's offset in it; entries are sorted
    by the shingle's hash.
    """

    ids: np.ndarray
    words: np.ndarray  # hashes of all items' words, end to end
    first: np.ndarray  # of each window: its first word,
    length: np.ndarray  # its number of words,
    item: np.ndarray  # and the item it is from
    shingles: np.ndarray
    window: np.ndarray
    offset: np.ndarray
    sizes: tuple[int, ...]

    @staticmethod
    def read(ids: list[str], texts: pa.Array) -> Items:
        words = Words(texts, ALPHANUMERIC)
        many = np.where(words.counts > 0, np.maximum(words.counts - WINDOW + 1, 1), 0)
        first, item = ranges(words.bounds[:-1], many), np.repeat(np.arange(len(ids)), many)
        length = np.minimum(words.counts[item], WINDOW)
        size = np.minimum(length, SHINGLE)
        shingles, window, offset = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for n in np.unique(size).tolist():
            hashes, at = words.runs(n)
            own = np.flatnonzero(size == n)
            places = ranges(np.zeros(len(own), np.int64), length[own] - n + 1)
            own = np.repeat(own, length[own] - n + 1)
            shingles.append(hashes[np.searchsorted(at, first[own] + places)])
            window.append(own)
            offset.append(places)
        return Items(np.array(ids, object), words.hashes, first, length, item, *map(np.concatenate, (shingles, window, offset)), tuple(np.unique(size).tolist())).ordered()

    def ordered(self, keep: np.ndarray | slice = slice(None)) -> Items:
        order = np.argsort(self.shingles[keep], kind="stable")
        for name in ("shingles", "window", "offset"):
            setattr(self, name, getattr(self, name)[keep][order])
        return self

    def rarest(self, counts: dict[int, int]) -> Items:
        """Keep one entry of every window: its rarest shingle, the first one on a tie."""
        often = np.array([counts.get(int(x), 0) for x in self.shingles.view(np.int64)], np.int64)
        order = np.lexsort((self.offset, often, self.window))
        new = np.ones(len(order), bool)
        new[1:] = np.diff(self.window[order]) > 0
        return self.ordered(order[new])

    def matches(self, words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Where a shingle of the index starts in the texts, and the hash's first entry."""
        maybe = np.zeros(1 << 20, bool)
        maybe[self.shingles >> np.uint64(44)] = True
        for n in self.sizes:
            hashes, at = words.runs(n)
            some = np.flatnonzero(maybe[hashes >> np.uint64(44)])
            entry = np.searchsorted(self.shingles, hashes[some])
            entry[entry == len(self.shingles)] = 0
            found = self.shingles[entry] == hashes[some]
            yield at[some[found]], entry[found]

    def count(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """How often each shingle of the index occurs in a task's texts."""
        total = np.zeros(len(self.shingles) + 1, np.int64)
        for batch in batches:
            for a, b in chunks(batch[0]):
                for _, entry in self.matches(Words(batch[0][a:b], ALPHANUMERIC)):
                    total += np.bincount(entry, minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.record_batch({"shingle": self.shingles[seen].view(np.int64), "n": total[seen]})

    def find(self, texts: pa.Array, before: pa.Array) -> pa.Array:
        """Mark the words inside any occurrence of a window, on top of what earlier blocks found."""
        words = Words(texts, ALPHANUMERIC)
        cover = np.zeros(len(words) + 1, np.int64)
        ends = np.searchsorted(self.shingles, self.shingles, "right")
        owners, pairs = words.owners, [np.zeros(0, np.int64)]
        for at, entry in self.matches(words):
            many = ends[entry] - entry
            entry, at = ranges(entry, many), np.repeat(at, many)
            window, start = self.window[entry], at - self.offset[entry]
            stop, owner = start + self.length[window], owners[at]
            fits = (start >= words.bounds[owner]) & (stop <= words.bounds[owner + 1])
            window, start, stop, owner = window[fits], start[fits], stop[fits], owner[fits]
            same = np.ones(len(start), bool)
            for i in range(WINDOW):
                more = np.flatnonzero(same & (start + i < stop))
                same[more] = words.hashes[start[more] + i] == self.words[self.first[window[more]] + i]
            np.add.at(cover, start[same], 1)
            np.add.at(cover, stop[same], -1)
            pairs.append(owner[same] * len(self.ids) + self.item[window[same]])
        for row, spans in enumerate(before.field("spans").to_pylist()):
            for a, b in zip((spans or [])[::2], (spans or [])[1::2]):
                cover[words.bounds[row] + a] += 1
                cover[words.bounds[row] + b] -= 1
        hit = np.cumsum(cover)[:-1] > 0
        turns = np.diff(hit, prepend=False, append=False)
        turns[words.bounds] = True  # a span never runs from one text into the next
        edge, stop = np.flatnonzero(turns[:-1] & hit), np.flatnonzero(turns[1:] & hit) + 1
        spans = np.stack([edge, stop], 1) - words.bounds[owners[edge]][:, None]
        pairs = np.unique(np.concatenate(pairs))
        items = [list(x or []) for x in before.field("items").to_pylist()]
        for owner, item in zip((pairs // max(len(self.ids), 1)).tolist(), (pairs % max(len(self.ids), 1)).tolist()):
            if self.ids[item] is not None:
                items[owner].append(self.ids[item])
        offsets = 2 * np.append(0, np.cumsum(np.bincount(owners[edge], minlength=len(texts))))
        return pa.StructArray.from_arrays(
            [
                pa.array(words.counts),
                pa.array(np.bincount(owners[hit], minlength=len(texts))),
                pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(spans.ravel())),
                pa.array([sorted(set(x)) for x in items], pa.list_(pa.string())),
            ],
            ["n_words", "n_hit", "spans", "items"],
        )


def find_overlap(documents: DataFrame, benchmark: DataFrame, column: str = "overlap", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Add what each document's whole text shares with the benchmark's windows.

    The new struct has n_words, n_hit (words inside any occurrence of a window), spans
    (first and end word of each such passage, one after another) and items (ids as
    text, sorted). Null texts have no words; items without words match nothing, and
    items without an id count in n_hit but are not named. Repeated rows are each judged.
    """
    spark = documents.sparkSession
    items = benchmark.where(F.col("text").isNotNull()).select(F.col("item_id").cast("string").alias("id"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / block_bytes))
    found = documents.withColumn(column, F.lit(None).cast(f"struct<{', '.join(x.replace(' ', ': ', 1) for x in OVERLAP.split(', '))}>"))
    for i in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == i).toArrow()
        index = Items.read(rows["id"].to_pylist(), pa.concat_arrays(rows["text"].chunks) if rows.num_rows else pa.array([], pa.string()))
        counts = documents.select("text").mapInArrow(index.count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n")).toArrow()
        index = index.rarest(dict(zip(counts["shingle"].to_pylist(), counts["n"].to_pylist())))
        if i:  # the pass before is written out, so that one block is in memory at a time
            found.write.parquet(path := fresh_path(spark, "overlap"))
            found = spark.read.parquet(path)
        found = found.withColumn(column, _finder(index)(F.col("text"), F.col(column)))
    return found


def _finder(index: Items):
    @F.arrow_udf(f"struct<{', '.join(x.replace(' ', ': ', 1) for x in OVERLAP.split(', '))}>")
    def find(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, before in batches:
            parts = [index.find(texts[a:b], before[a:b]) for a, b in chunks(texts)]
            yield pa.concat_arrays(parts) if parts else index.find(texts, before)

    return find


def items_digest(items: Column) -> Column:
    """SHA-256 of the comma-joined sorted ids."""
    return F.sha2(F.concat_ws(",", items), 256)


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """For every document: its words, those inside benchmark windows, and the items found."""
    found = find_overlap(table(spark, root, "documents").select("doc_id", "text"), table(spark, root, "benchmark"))
    return found.select(
        "doc_id",
        "overlap.n_words",
        "overlap.n_hit",
        F.size("overlap.items").cast("long").alias("n_items"),
        items_digest(F.col("overlap.items")).alias("items_sha256"),
        (F.col("overlap.n_hit") > 0).alias("contaminated"),
    )
