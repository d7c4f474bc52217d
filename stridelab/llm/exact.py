"""Exact duplicates by an index of text digests behind cuckoo filters.

A text's digest is the SHA-256 of the text with A-Z in lower case. Digests are dealt over
buckets by their first bytes. A bucket holds its content, one entry for every live
digest, and a cuckoo filter of the digests: two bytes a digest, from which digests can
also be deleted. A digest that the filter doesn't know is new. A hit is verified against
the bucket's content, as two digests can share a fingerprint. A filter that overflows is
built again, twice as large, from the digests in the content.

The index is a table of two parts, so a look-up reads only the small filters, and the
content for hits alone. The number of buckets grows with the table, which keeps one
bucket small enough for a task. Copies are first combined where they are read, so that a
text that fills a third of the table doesn't crowd its bucket.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelab.llm.common import table, text_udf
from stridelab.session import fresh_path

#: Digests that a bucket should hold at most, on average.
BUCKET_DIGESTS = 20_000
FEWEST_BUCKETS = 32
SLOTS = 4  # fingerprints that share a cell of a filter
MAX_MOVES = 200
ENTRY = "bucket long, digest binary, keep_id long, copies long, filter binary, part string"
FILTER, CONTENT, REMOVED, ADDED, ASKED = "filter", "content", "removed", "added", "asked"


class CuckooFilter:
    """A set of digests that may also claim to hold one that it doesn't, but never misses one."""

    def __init__(self, cells: int = 64, slots: bytes = b"") -> None:
        self.slots = array("H", slots or bytes(2 * SLOTS * cells))
        self.mask = len(self.slots) // SLOTS - 1

    @staticmethod
    def of(digests: Iterator[bytes] | dict[bytes, list], cells: int = 64) -> CuckooFilter:
        """A filter of the given digests, as large as they need."""
        while True:
            made = CuckooFilter(cells)
            if all(made.insert(x) for x in digests):
                return made
            cells *= 2

    def _places(self, digest: bytes) -> tuple[int, int]:
        """A fingerprint, never 0, and the first of its two cells."""
        return int.from_bytes(digest[8:10]) or 1, int.from_bytes(digest[10:18]) & self.mask

    def _other(self, cell: int, print_: int) -> int:
        return cell ^ (print_ * 0x5BD1E995 & self.mask)

    def __contains__(self, digest: bytes) -> bool:
        mark, cell = self._places(digest)
        other = self._other(cell, mark)
        return mark in self.slots[cell * SLOTS : cell * SLOTS + SLOTS] or mark in self.slots[other * SLOTS : other * SLOTS + SLOTS]

    def _put(self, cell: int, old: int, new: int) -> bool:
        """Replace one fingerprint of a cell; 0 is a free place."""
        for i in range(cell * SLOTS, cell * SLOTS + SLOTS):
            if self.slots[i] == old:
                self.slots[i] = new
                return True
        return False

    def insert(self, digest: bytes) -> bool:
        """Add a digest; False if the filter is too full, which leaves it without some digest."""
        mark, cell = self._places(digest)
        if self._put(cell, 0, mark):
            return True
        for move in range(MAX_MOVES):
            cell = self._other(cell, mark)
            if self._put(cell, 0, mark):
                return True
            i = cell * SLOTS + move % SLOTS  # it takes another's place, which moves on to its other cell
            self.slots[i], mark = mark, self.slots[i]
        return False

    def delete(self, digest: bytes) -> None:
        """Remove a digest that was inserted."""
        mark, cell = self._places(digest)
        if not self._put(cell, mark, 0):
            self._put(self._other(cell, mark), mark, 0)


class Bucket:
    """The live digests of one bucket: each with the largest doc_id and the number of copies."""

    def __init__(self, number: int) -> None:
        self.number, self.content, self.filter = number, {}, None

    def take(self, part: str, digest: bytes | None, keep_id: int | None, copies: int | None, slots: bytes | None) -> None:
        if part == FILTER:
            self.filter = CuckooFilter(slots=slots)
        elif part == CONTENT:
            self.content[digest] = [keep_id, copies]
        else:
            if self.filter is None:
                self.filter = CuckooFilter.of(self.content)
            entry = self.content.get(digest) if digest in self.filter else None
            if part == REMOVED and entry:
                del self.content[digest]
                self.filter.delete(digest)
            elif part == ADDED and entry:
                entry[0] = keep_id if entry[0] is None else max(entry[0], entry[0] if keep_id is None else keep_id)
                entry[1] += copies
            elif part == ADDED:
                self.content[digest] = [keep_id, copies]
                if not self.filter.insert(digest):
                    self.filter = CuckooFilter.of(self.content, 2 * (self.filter.mask + 1))

    def rows(self) -> pa.RecordBatch:
        n, slots = len(self.content), (self.filter or CuckooFilter.of(self.content)).slots.tobytes()
        ids, copies = ([x[i] for x in self.content.values()] for i in (0, 1))
        return pa.record_batch(
            {
                "bucket": pa.array([self.number] * (n + 1), pa.int64()),
                "digest": pa.array([*self.content, None], pa.binary()),
                "keep_id": pa.array([*ids, None], pa.int64()),
                "copies": pa.array([*copies, None], pa.int64()),
                "filter": pa.array([None] * n + [slots], pa.binary()),
                "part": [CONTENT] * n + [FILTER],
            }
        )


def _digests(texts: pa.Array) -> pa.Array:
    lower = pc.ascii_lower(pc.fill_null(texts, "")).cast(pa.large_binary())
    return pa.array([hashlib.sha256(x.as_buffer()).digest() for x in lower], pa.binary())


def text_digest(text: Column | str) -> Column:
    """SHA-256 of the text with A-Z in lower case; a null text counts as empty."""
    return text_udf(_digests, "binary")(text)


def _combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for all equal digests of a batch."""
    for batch in batches:
        found = pa.table(batch).group_by("digest").aggregate([("doc_id", "max"), ("doc_id", "count", pc.CountOptions(mode="all"))])
        yield from found.select(["digest", "doc_id_max", "doc_id_count"]).rename_columns(["digest", "keep_id", "copies"]).to_batches()


def _update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bring the buckets up to date; rows come bucket by bucket, those of the index first."""
    bucket = None
    for batch in batches:
        for number, *row in zip(*(batch[x].to_pylist() for x in ("bucket", "part", "digest", "keep_id", "copies", "filter"))):
            if bucket is None or bucket.number != number:
                if bucket:
                    yield bucket.rows()
                bucket = Bucket(number)
            bucket.take(*row)
    if bucket:
        yield bucket.rows()


def _bucket(buckets: int) -> Column:
    """A digest's bucket: its first seven bytes, modulo their number."""
    return F.conv(F.hex(F.substring("digest", 1, 7)), 16, 10).cast("long") % buckets


def _by_bucket(rows: DataFrame, buckets: int) -> DataFrame:
    first = F.array_position(F.array(*map(F.lit, (FILTER, CONTENT, REMOVED, ADDED, ASKED))), F.col("part"))
    return rows.repartition(min(buckets, 10_000), "bucket").sortWithinPartitions("bucket", first)


class DigestIndex:
    """A stored index of live digests. Every change makes a new version and leaves the old one as it is."""

    def __init__(self, spark: SparkSession, path: str | None = None, buckets: int = FEWEST_BUCKETS) -> None:
        self.spark, self.path, self.buckets = spark, path, buckets

    def part(self, name: str) -> DataFrame:
        """The filters or the content; only that part is read."""
        rows = self.spark.read.schema(ENTRY).parquet(self.path) if self.path else self.spark.createDataFrame([], ENTRY)
        return rows.where(F.col("part") == name)

    def update(self, added: DataFrame | None = None, removed: DataFrame | None = None) -> DigestIndex:
        """Delete the digests of ``removed`` with all their copies, then insert the rows of ``added``.

        ``added`` has digest and doc_id, ``removed`` has digest. The copy with the largest doc_id stays.
        """
        content, changes = self.part(CONTENT), []
        if removed is not None:
            changes.append(removed.select("digest", F.lit(None).cast("long").alias("keep_id"), F.lit(None).cast("long").alias("copies"), F.lit(REMOVED).alias("part")))
        size = content.count()
        if added is not None:
            size += added.count()
            changes.append(added.select("digest", F.col("doc_id").cast("long")).mapInArrow(_combine, "digest binary, keep_id long, copies long").withColumn("part", F.lit(ADDED)))
        buckets = self.buckets
        while buckets * BUCKET_DIGESTS < size:
            buckets *= 2
        rows = content.select("digest", "keep_id", "copies", "part")
        for change in changes:
            rows = rows.union(change)
        rows = rows.withColumn("bucket", _bucket(buckets)).withColumn("filter", F.lit(None).cast("binary"))
        if buckets == self.buckets:  # otherwise the filters are made anew from the content
            rows = rows.unionByName(self.part(FILTER))
        path = fresh_path(self.spark, "digests")
        _by_bucket(rows, buckets).mapInArrow(_update, ENTRY).write.partitionBy("part").parquet(path)
        return DigestIndex(self.spark, path, buckets)

    def find(self, digests: DataFrame) -> DataFrame:
        """keep_id and copies of those digests that are live: the filters choose which to look up."""

        def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            number = known = None
            for batch in batches:
                hits = []
                for bucket, digest, slots in zip(*(batch[x].to_pylist() for x in ("bucket", "digest", "filter"))):
                    if slots is not None:
                        number, known = bucket, CuckooFilter(slots=slots)
                    elif bucket == number and digest in known:
                        hits.append(digest)
                yield pa.record_batch({"digest": pa.array(hits, pa.binary())})

        asked = digests.select("digest").distinct().select("digest", _bucket(self.buckets).alias("bucket"), F.lit(None).cast("binary").alias("filter"), F.lit(ASKED).alias("part"))
        hits = _by_bucket(asked.unionByName(self.part(FILTER).select("digest", "bucket", "filter", "part")), self.buckets).mapInArrow(ask, "digest binary")
        return hits.join(self.part(CONTENT), "digest").select("digest", "keep_id", "copies")


def exact_duplicates(documents: DataFrame) -> DataFrame:
    """For every row: the doc_id that stays of all equal texts, their number, and the text's digest.

    Null and empty texts are equal. Of rows without a doc_id, the one with an id stays; if none
    has one, keep_id is null and all are kept. Rows that share the largest doc_id are all kept.
    """
    spark = documents.sparkSession
    documents.select("doc_id", text_digest("text").alias("digest")).write.parquet(path := fresh_path(spark, "digests"))
    rows = spark.read.parquet(path)
    groups = DigestIndex(spark).update(rows).part(CONTENT)
    return rows.join(groups.select("digest", "keep_id", "copies"), "digest").select(
        "doc_id", "keep_id", F.col("copies").alias("group_size"), F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256")
    )


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document's group of equal texts; the one with the largest doc_id is kept."""
    return exact_duplicates(table(spark, root, "documents"))
