"""Near-duplicate documents by similarity sketches, banding and exact verification.

A document's set is its distinct five-word shingles. The sketch has a fixed number of
coordinates. In each round every shingle is hashed into one coordinate, which keeps its
smallest value; rounds go on until no coordinate is empty, and after as many rounds as
there are coordinates, round t + i fills coordinate i for certain. Two sketches agree
in a coordinate with a probability equal to the similarity of the sets, and the share
of agreeing coordinates concentrates around it as for independent hash functions.

Documents that agree in a whole band of coordinates meet in a bucket. Large groups of
copies are joined up first: in two passes, one member of each bucket, the hub, is
compared with the members that aren't yet connected with it. Buckets whose members are
all connected are then done. In the others, every two members are compared, so no link is
missed: a bucket is cut into tiles of bounded size, and a task compares the texts of two
tiles at a time and returns only links that connect something new.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelab.llm.common import table
from stridelab.llm.words import Words, chunks, mix, run_hashes
from stridelab.session import fresh_path

SHINGLE = 5
BANDS = 30
ROWS = 6
COORDINATES = BANDS * ROWS
HUB_PASSES = 2
TILE = 256


def shingle_sets(words: Words, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles, sorted, end to end, and where each set begins.

    A text of fewer words has all of them as its one shingle; a text without words has none.
    """
    hashes, first = words.runs(size)
    bounds = np.searchsorted(first, words.bounds)
    sets = []
    for i, count in enumerate(words.counts.tolist()):
        if count >= size:
            sets.append(np.unique(hashes[bounds[i] : bounds[i + 1]]))
        else:
            sets.append(run_hashes(words.hashes, words.bounds[i : i + 1], count) if count else np.zeros(0, np.uint64))
    return np.concatenate([np.zeros(0, np.uint64), *sets]), np.append(0, np.cumsum([len(x) for x in sets], dtype=np.int64))


def sketch(sets: np.ndarray, bounds: np.ndarray, coordinates: int = COORDINATES) -> np.ndarray:
    """One row of coordinates for every set; an empty set's stay at the largest value."""
    sizes = np.diff(bounds)
    filled = np.full((len(sizes), coordinates), np.iinfo(np.uint64).max, np.uint64)
    rows = np.flatnonzero(sizes)  # of the sets that still have empty coordinates
    owners, left = np.repeat(rows, sizes[rows]), sets
    low = np.uint64((1 << 40) - 1)
    for turn in range(2 * coordinates):
        if not len(rows):
            break
        hashes = mix(left ^ np.uint64((turn + 1) * 0x9E3779B97F4A7C15 % (1 << 64)))
        places = (hashes >> np.uint64(40)).astype(np.int64) % coordinates if turn < coordinates else turn - coordinates
        # A value of an earlier round is always smaller, so a filled coordinate stays.
        np.minimum.at(filled.reshape(-1), owners * coordinates + places, (np.uint64(turn) << np.uint64(40)) | (hashes & low))
        still = filled[rows].max(1) == np.iinfo(np.uint64).max
        if not still.all():
            keep = np.zeros(len(sizes), bool)
            keep[rows[still]] = True
            rows, more = rows[still], keep[owners]
            owners, left = owners[more], left[more]
    return filled


def _describe(texts: pa.Array) -> pa.Array:
    """Size of each text's set, a 128-bit digest of it, and its band hashes."""
    sets, bounds = shingle_sets(Words(texts))
    sizes = np.diff(bounds)
    digests = []
    for salt in (0x51, 0xA7):
        total = np.append(np.uint64(0), np.cumsum(mix(sets ^ np.uint64(salt)), dtype=np.uint64))
        digests.append(pa.array((total[bounds[1:]] - total[bounds[:-1]]).view(np.int64)))
    rows = sketch(sets, bounds).reshape(-1, ROWS)
    bands = run_hashes(rows.reshape(-1), np.arange(len(rows)) * ROWS, ROWS).reshape(-1, BANDS) + np.arange(BANDS, dtype=np.uint64)
    offsets = pa.array(np.arange(len(sizes) + 1) * BANDS, pa.int32())
    return pa.StructArray.from_arrays([pa.array(sizes), *digests, pa.ListArray.from_arrays(offsets, pa.array(bands.reshape(-1).view(np.int64)))], ["size", "first", "second", "bands"])


def _similarity(percent: int):
    """Whether two texts' whole sets are at least that similar."""

    @F.arrow_udf("boolean")
    def linked(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for left, right in batches:
            found = np.zeros(len(left), bool)
            for a, b in chunks(right):
                (one, at), (two, to) = (shingle_sets(Words(x[a:b])) for x in (left, right))
                for i in range(b - a):
                    x, y = one[at[i] : at[i + 1]], two[to[i] : to[i + 1]]
                    both = len(x) + len(y) - len(np.unique(np.concatenate([x, y])))
                    found[a + i] = both > 0 and 100 * both >= percent * (len(x) + len(y) - both)
            yield pa.array(found)

    return linked


def _compare(percent: int):
    """Links between the differently labelled texts of a group, without those that others imply."""

    def compare(rows: pa.Table) -> pa.Table:
        nodes, labels = rows["node"].to_numpy(), rows["label"].to_pylist()
        sets, bounds = shingle_sets(Words(pa.concat_arrays(rows["text"].chunks)))
        sizes = np.diff(bounds)
        _, which, often = np.unique(sets, return_inverse=True, return_counts=True)
        owners = np.repeat(np.arange(len(nodes)), sizes)
        both = np.zeros((len(nodes), len(nodes)), np.float32)
        shared = np.flatnonzero(often > 1)
        place = np.full(len(often), -1)
        place[shared] = np.arange(len(shared))
        where = place[which]
        order = np.argsort(where, kind="stable")
        for at in range(0, len(shared), 4096):
            part = order[slice(*np.searchsorted(where[order], (at, at + 4096)))]
            holds = np.zeros((len(nodes), 4096), np.float32)
            holds[owners[part], where[part] - at] = 1
            both += holds @ holds.T
        near = np.triu(100 * both >= percent * (sizes[:, None] + sizes - both), 1)
        group = {x: x for x in labels}

        def top(x: int) -> int:
            while group[x] != x:
                group[x] = x = group[group[x]]
            return x

        links = []
        for i, j in zip(*(x.tolist() for x in np.nonzero(near))):
            a, b = top(labels[i]), top(labels[j])
            if a != b:
                group[a] = b
                links.append((nodes[i], nodes[j]))
        return pa.table({"a": pa.array([min(x) for x in links], pa.int64()), "b": pa.array([max(x) for x in links], pa.int64())})

    return compare


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows, written to the shared folder and read again, which cuts their lineage."""
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def connect(links: DataFrame) -> DataFrame:
    """The smallest id each id is connected with, over links (a, b).

    In each pass every id takes the smallest label among itself and its neighbours, and
    then that label's own label. Ids whose label can't change any more still take part,
    so passes are few: about the logarithm of the longest shortest path.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    labels = stored(both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("label")), "labels")
    while True:
        near = both.join(labels.select(F.col("a").alias("b"), "label"), "b").groupBy("a").agg(F.min("label").alias("near"))
        closer = labels.join(near, "a").select("a", "label", F.least("label", "near").alias("next"))
        jump = labels.select(F.col("a").alias("next"), F.col("label").alias("jumped"))
        after = stored(closer.join(jump, "next").select("a", F.col("label").alias("old"), F.col("jumped").alias("label")), "labels")
        labels = after.select("a", "label")
        if after.where("old != label").isEmpty():
            return labels


def near_duplicates(documents: DataFrame, percent: int = 85) -> DataFrame:
    """n_shingles and component_id of every doc_id.

    Documents whose sets have a similarity of at least ``percent`` are linked; a
    component's id is the smallest doc_id that links lead to. Documents without words
    are linked with nothing. Rows that repeat a doc_id count as one document with the
    text of one of them (the smallest); rows without a doc_id are left out.
    """
    describe = F.arrow_udf(_described, "size: long, first: long, second: long, bands: array<long>")
    texts = documents.where(F.col("doc_id").isNotNull()).select("doc_id", "text")
    sets = stored(texts.select("doc_id", describe("text").alias("set")).select("doc_id", "set.*"), "sets")
    # Equal sets are one node from here on, so exact copies cost nothing more.
    nodes = sets.where("size > 0").groupBy("size", "first", "second").agg(F.min("doc_id").alias("node"))
    kept = stored(sets.join(nodes.select("node", F.lit(True).alias("is_node")), F.col("doc_id") == F.col("node")).select("node", "size", F.explode("bands").alias("bucket")).distinct(), "bands")
    shared = kept.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    members = stored(kept.join(shared, "bucket").withColumn("label", F.col("node")), "members")
    candidates = members.select(F.col("node").alias("doc_id")).distinct()
    whole = stored(texts.join(candidates, "doc_id").groupBy("doc_id").agg(F.min("text").alias("text")), "texts")
    linked, links, labels = _similarity(percent), None, None
    for turn in range(HUB_PASSES + 1):
        mixed = members.groupBy("bucket").agg(F.count("*").alias("n"), F.min("label").alias("low"), F.max("label").alias("high")).where("low < high").select("bucket", "n")
        members = stored(members.drop("n").join(mixed, "bucket"), "members")
        if turn < HUB_PASSES:
            hubs = members.groupBy("bucket").agg(F.min_by(F.struct("node", "size", "label"), F.xxhash64("node", F.lit(turn))).alias("hub"))
            # Sets whose sizes differ too much can't be similar enough.
            pairs = (
                members.join(hubs, "bucket")
                .where("label != hub.label")
                .where(100 * F.least("size", "hub.size") >= percent * F.greatest("size", "hub.size"))
                .select(F.least("hub.node", "node").alias("a"), F.greatest("hub.node", "node").alias("b"))
                .distinct()
            )
            one, two = (whole.select(F.col("doc_id").alias(k), F.col("text").alias(f"text_{k}")) for k in "ab")
            found = pairs.join(one, "a").join(two, "b").where(linked("text_a", "text_b")).select("a", "b")
        else:
            tiles = F.ceil(F.col("n") / TILE)
            own = members.withColumn("own", F.pmod(F.xxhash64("node"), tiles)).withColumn("other", F.explode(F.sequence(F.lit(0), tiles - 1)))
            tiled = own.select("bucket", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "node", "label").join(whole.withColumnRenamed("doc_id", "node"), "node")
            found = tiled.groupBy("bucket", "low", "high").applyInArrow(_compare(percent), "a long, b long").distinct()
        found = stored(found, "links")
        if not found.isEmpty():
            links = found if links is None else links.union(found)
            labels = connect(links)
            members = members.drop("label").join(labels.withColumnRenamed("a", "node"), "node", "left").withColumn("label", F.coalesce("label", "node"))
    classes = nodes.withColumn("component", F.col("node")) if labels is None else nodes.join(labels, F.col("node") == F.col("a"), "left").withColumn("component", F.coalesce("label", "node"))
    one_each = sets.groupBy("doc_id").agg(F.min(F.struct("size", "first", "second")).alias("set")).select("doc_id", "set.*")
    return one_each.join(classes.select("size", "first", "second", "component"), ["size", "first", "second"], "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id")
    )


def _described(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        parts = [_describe(texts[a:b]) for a, b in chunks(texts)]
        yield pa.concat_arrays(parts) if parts else _describe(texts)


def document_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document's group of near duplicates; the first of each group is kept."""
    return near_duplicates(table(spark, root, "documents")).withColumn("kept", F.col("doc_id") == F.col("component_id"))
