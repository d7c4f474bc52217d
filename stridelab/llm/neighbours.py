"""Approximate nearest neighbours by multiprobe p-stable hashing.

A table hashes a vector to the cells of a few random projections. A query visits its
own bucket in every table and then the buckets around it, in the order in which they
are likely to hold near vectors: by how far the query lies from the cell borders that
lead there. Candidates of all tables are merged and ranked by their exact distance.

The number of buckets to visit is fitted on a bounded sample of vectors; all vectors
are hashed. Queries are sent to the executors in blocks of bounded size, and every task
keeps only the nearest vectors it has seen for each query.

Queries that lie apart from the sample's usual distances find too few vectors that way, or
only vectors further away than the buckets around them reach. These are compared with
all vectors, in blocks too.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stridelab.llm.common import table
from stridelab.llm.dedup import stored

PROJECTIONS = 5
TABLES = 8
ROWS = 2048
PIECE = 256
_MOVES = np.array(list(itertools.product((-1, 0, 1), repeat=PROJECTIONS)))


def matrix(vectors: pa.ListArray, dimensions: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), dimensions)


@dataclass
class Tables:
    """Random projections [dimension, table * projection], cell borders' shifts and width."""

    directions: np.ndarray
    shifts: np.ndarray
    width: float

    def places(self, vectors: np.ndarray) -> np.ndarray:
        """Where each vector lies on every projection, in cells: [vector, table, projection]."""
        return (vectors @ self.directions / self.width + self.shifts).reshape(len(vectors), -1, PROJECTIONS)

    @staticmethod
    def keys(cells: np.ndarray) -> np.ndarray:
        """One number for the cells of a bucket."""
        total = np.zeros(cells.shape[:-1], np.int64)
        for i in range(PROJECTIONS):
            total = total * 1_000_003 + cells[..., i].astype(np.int64)
        return total

    def probes(self, queries: np.ndarray, visits: int) -> np.ndarray:
        """The buckets each query visits in every table: [query, table, visit]."""
        places = self.places(queries)
        cells = np.floor(places)
        down = places - cells
        cost = np.stack([down, np.zeros_like(down), 1 - down], -1) ** 2  # of a step down, none, up
        costs = sum(cost[:, :, i, :][..., _MOVES[:, i] + 1] for i in range(PROJECTIONS))
        order = np.argsort(costs, -1, kind="stable")[..., :visits]
        return self.keys(cells[:, :, None, :] + _MOVES[order])


def fit_tables(sample: np.ndarray, k: int = 10, recall: float = 0.97, seed: int = 5) -> tuple[Tables, int]:
    """Projections for the sample's spread, and the fewest visits that find ``recall`` of
    the true neighbours of sampled queries."""
    rng = np.random.default_rng(seed)
    dimensions = sample.shape[1]
    directions = rng.normal(size=(dimensions, TABLES * PROJECTIONS))
    queries = sample[rng.permutation(len(sample))[:100]]
    distances = ((queries[:, None] - sample[None]) ** 2).sum(2) ** 0.5
    near = np.argsort(distances, 1)[:, 1 : k + 1]
    reach = np.take_along_axis(distances, near, 1)
    width = float(np.median(reach)) * 2 if near.size and np.median(reach) > 0 else 1.0
    tables = Tables(directions, rng.uniform(0, 1, TABLES * PROJECTIONS), width)
    if not near.size:
        return tables, len(_MOVES)
    keys = tables.keys(np.floor(tables.places(sample)))
    visits = tables.probes(queries, len(_MOVES))
    needed = np.full(near.shape, len(_MOVES) + 1)
    for j in range(near.shape[1]):
        same = visits == keys[near[:, j]][:, :, None]
        needed[:, j] = np.where(same.any(2), same.argmax(2), len(_MOVES)).min(1) + 1
    return tables, int(min(np.quantile(needed, recall, method="higher"), len(_MOVES)))


@dataclass
class Scan:
    """Finds the nearest vectors of a block of queries by comparing them with all of a task's vectors."""

    ids: np.ndarray
    queries: np.ndarray
    k: int

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = (np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64))  # query, distance, vector
        lengths = (self.queries**2).sum(1)
        limit = np.full(len(self.ids), np.inf)  # of the squared distance, once k vectors are known
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                ids, vectors = part[0].to_numpy(), matrix(part[1], self.queries.shape[1])
                sizes = (vectors**2).sum(1)[:, None] + lengths
                # Products round differently from differences, so the limit has some room.
                near = (sizes - 2 * vectors @ self.queries.T <= limit + 1e-9 * sizes) & (ids[:, None] != self.ids)
                best = with_pairs(near, ids, vectors, self.queries, self.k, best, limit)
        yield pa.record_batch({"query_id": self.ids[best[0]], "vec_id": best[2], "score": best[1]})


@dataclass
class Search:
    """Finds the nearest vectors of a block of queries among a task's vectors."""

    tables: Tables
    ids: np.ndarray
    queries: np.ndarray
    visits: int
    k: int

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        probes = self.tables.probes(self.queries, self.visits)
        visits, owners = [], []
        for t in range(TABLES):
            flat = probes[:, t].ravel()
            order = np.argsort(flat, kind="stable")
            visits.append(flat[order])
            owners.append(order // self.visits)
        best = (np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64))  # query, distance, vector
        lengths = (self.queries**2).sum(1)
        limit = np.full(len(self.ids), np.inf)  # of the squared distance, once k vectors are known
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                ids, vectors = part[0].to_numpy(), matrix(part[1], self.queries.shape[1])
                keys = self.tables.keys(np.floor(self.tables.places(vectors)))
                candidates = np.zeros((len(ids), len(self.ids)), bool)
                for t in range(TABLES):
                    unique, which = np.unique(keys[:, t], return_inverse=True)
                    low, high = (np.searchsorted(visits[t], unique, side) for side in ("left", "right"))
                    for u in np.flatnonzero(high > low):
                        candidates[np.ix_(which == u, owners[t][low[u] : high[u]])] = True
                candidates &= ids[:, None] != self.ids
                # Most candidates lie further away than the k nearest of the pieces before, and need no exact distance or rank.
                for first in range(0, len(ids), PIECE):
                    piece = vectors[first : first + PIECE]
                    sizes = (piece**2).sum(1)[:, None] + lengths
                    # Products round differently from differences, so the limit has some room.
                    further = sizes - 2 * piece @ self.queries.T > limit + 1e-9 * sizes
                    near = candidates[first : first + PIECE] & ~further
                    best = with_pairs(near, ids[first : first + PIECE], piece, self.queries, self.k, best, limit)
        yield pa.record_batch({"query_id": self.ids[best[0]], "vec_id": best[2], "score": best[1]})


def with_pairs(near: np.ndarray, ids: np.ndarray, vectors: np.ndarray, queries: np.ndarray, k: int, best: tuple[np.ndarray, ...], limit: np.ndarray) -> tuple[np.ndarray, ...]:
    """The ``k`` nearest vectors of each query among ``best`` and the pairs [vector, query] marked in ``near``.

    ``limit`` is set to the squared distance of the last one of every query that has ``k``.
    """
    rows, query = np.nonzero(near)
    for i in range(0, len(rows), 50_000):
        one, two = rows[i : i + 50_000], query[i : i + 50_000]
        distance = np.sqrt(((vectors[one] - queries[two]) ** 2).sum(1))
        best = nearest(k, *(np.concatenate(x) for x in zip(best, (two, distance, ids[one]))))
    full = np.flatnonzero(np.bincount(best[0], minlength=len(queries)) == k)
    limit[full] = best[1][np.searchsorted(best[0], full, "right") - 1] ** 2
    return best


def nearest(k: int, query: np.ndarray, distance: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, ...]:
    """The ``k`` nearest vectors of each query, by query and distance."""
    order = np.lexsort((distance, ids, query))
    first = np.ones(len(order), bool)  # a vector stored twice counts once, at its nearest
    first[1:] = (np.diff(query[order]) != 0) | (np.diff(ids[order]) != 0)
    order = order[first]
    order = order[np.lexsort((ids[order], distance[order], query[order]))]
    rank = np.arange(len(order)) - np.searchsorted(query[order], query[order])
    order = order[rank < k]
    return query[order], distance[order], ids[order]


def usable(vector: Column) -> Column:
    """Whether a vector can be compared: not null or empty, finite everywhere, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, sample: int = 4000, block: int = 2000) -> DataFrame:
    """The ``k`` nearest (vec_id, embedding) rows of every query row, by Euclidean distance.

    A query isn't its own neighbour. Ties go to the smaller vec_id. Vectors that can't be
    compared, or whose length isn't the most common one, take no part. At most about
    ``sample`` vectors fit the tables, and ``block`` queries are searched at once.
    """
    spark = vectors.sparkSession
    good, asked = (x.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))) for x in (vectors, queries))
    sizes = good.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    schema = "query_id long, vec_id long, score double"
    if sizes is None:
        return spark.createDataFrame([], schema).select("query_id", F.lit(1).alias("rank"), "vec_id", "score")
    good, asked = (x.where(F.size("embedding") == sizes["size"]) for x in (good, asked))
    share = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(1_000_000)) < 1_000_000 * sample / sizes["count"]
    tables, visits = fit_tables(matrix(good.where(share).select("embedding").toArrow()[0].combine_chunks(), sizes["size"]), k)
    nearest_first = Window.partitionBy("query_id").orderBy("score", "vec_id")

    def search(queries: DataFrame, make: Callable[[np.ndarray, np.ndarray], Search | Scan]) -> DataFrame:
        blocks, found = max(1, math.ceil(queries.count() / block)), None
        for i in range(blocks):
            rows = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == i).dropDuplicates(["vec_id"]).toArrow()
            part = good.mapInArrow(make(rows[0].to_numpy(), matrix(rows[1].combine_chunks(), sizes["size"])), schema)
            found = part if found is None else found.union(part)
        return found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score")).withColumn("rank", F.row_number().over(nearest_first)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

    hashed = stored(search(asked, lambda ids, queries: Search(tables, ids, queries, visits, k)), "neighbours")
    # A vector lies about its distance away on a projection, and the cells next to a query's own
    # cover one width on each side, so further neighbours may have been missed.
    sure = hashed.groupBy("query_id").agg(F.count("*").alias("n"), F.max("score").alias("furthest")).where((F.col("n") == k) & (F.col("furthest") <= tables.width)).select(F.col("query_id").alias("vec_id"))
    apart = stored(asked.join(sure, "vec_id", "left_anti"), "queries-apart")
    if apart.isEmpty():
        return hashed
    return hashed.join(sure.withColumnRenamed("vec_id", "query_id"), "query_id", "left_semi").union(search(apart, lambda ids, queries: Scan(ids, queries, k)))


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = table(spark, root, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))
