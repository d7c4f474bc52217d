"""k-means fitted separately for every athlete, all athletes at once.

An athlete with up to ``BLOCK`` points is one group, whose task fits all models (k,
start). With up to ``WHOLE`` points every start is a group of its own, as starts don't need
each other. Both go on within the task until no centre moves, so they take one Spark job.

The points of still larger athletes are dealt into blocks of about ``BLOCK`` points. A
round is one Spark job over these athletes: every block meets its athlete's current
centres, finds each point's nearest centre in every model, and returns sums per centre;
their totals are the next centres. Models whose centres no longer move are finished and
cost nothing more.

Seeding is k-means++: one pass over the points for each further centre, which is drawn
with a probability in proportion to the squared distance from those drawn before.
Draws come from a generator seeded by (seed, athlete, block, start, step), so fitting
again gives the same clusters. Among starts the lowest within-cluster sum of squares
wins (ties: earliest start). A centre that loses all its points moves to the point
farthest from its own centre, one such centre a round.

Points are dealt over the executors once and kept there; a round moves centres and sums
only. Points and the centres of every round are also written to the shared folder, so a
lost executor costs at most its blocks and the round at work.
"""

from __future__ import annotations

from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stridelab.session import fresh_path

#: Points of one athlete that a task handles at once.
BLOCK = 4096

#: Points of one athlete that a task holds to fit one start.
WHOLE = 200_000

#: Relative differences up to this size are rounding, which depends on the order of a sum.
ROUNDING = 1e-9

CENTRES = "athlete_id long, n long, k int, start int, cluster int, c array<double>, cost double, moved boolean"
ASSIGNED = "athlete_id long, activity_id long, k int, cluster int, d double, x array<double>"


def sq_dist(a: Column, b: Column) -> Column:
    """Squared Euclidean distance of two equal-length double arrays."""
    return F.aggregate(F.zip_with(a, b, lambda u, v: (u - v) * (u - v)),
                       F.lit(0.0), lambda acc, t: acc + t)


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda u, v: u * v), F.lit(0.0), lambda acc, t: acc + t)


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _table(rows: list[tuple], schema: str) -> pa.Table:
    kinds = {"long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "boolean": pa.bool_(),
             "array<double>": pa.list_(pa.float64())}
    fields = [f.split() for f in schema.split(", ")]
    columns = list(zip(*rows)) or [()] * len(fields)
    return pa.table({name: pa.array(values, kinds[kind])
                     for (name, kind), values in zip(fields, columns)})


def _vectors(points: pa.Table) -> np.ndarray:
    flat = points["x"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(points), -1) if len(points) else np.zeros((0, 0))


def _distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)


def _models(centres: pa.Table):
    """((k, start), rows by cluster) of every model of a block's athlete."""
    rows = sorted(centres.to_pylist(), key=lambda r: (r["k"], r["start"], r["cluster"]))
    return [(key, list(model)) for key, model in groupby(rows, lambda r: (r["k"], r["start"]))]


def _meet(points: DataFrame, centres: DataFrame, work, schema: str) -> DataFrame:
    """``work`` on each block of points together with all centres of its athlete."""
    blocks = F.sequence(F.lit(0), F.ceil(F.col("n") / BLOCK).cast("int") - 1)
    per_block = centres.withColumn("block", F.explode(blocks))
    return points.groupBy("athlete_id", "block").cogroup(
        per_block.groupBy("athlete_id", "block")).applyInArrow(work, schema)


DRAWN = "athlete_id long, n long, start int, cluster int, wait double, c array<double>"


def _candidate(weight: np.ndarray, seeds: list[int]) -> tuple[int, float]:
    """A point drawn in proportion to its weight, and its rank among those of other blocks."""
    # The smallest of exponential draws falls on each point in proportion to its weight.
    with np.errstate(divide="ignore"):
        wait = np.random.default_rng(seeds).exponential(size=len(weight)) / weight
    best = int(wait.argmin())
    return best, float(wait[best])


def _draw(starts: int, seed: int, step: int):
    """Each start's candidate for the next centre within a block, and its rank."""
    def draw(points: pa.Table, centres: pa.Table) -> pa.Table:
        x, out = _vectors(points), []
        chosen = {start: [r["c"] for r in rows] for (_, start), rows in _models(centres)}
        for start in range(starts if len(x) else 0):
            athlete, block, n = (points[c][0].as_py() for c in ("athlete_id", "block", "n"))
            taken = chosen.get(start, [])
            weight = _distances(x, np.array(taken)).min(axis=1) if taken else np.ones(len(x))
            best, wait = _candidate(weight, [seed, athlete % (1 << 64), block, start, step])
            if weight[best] > 0:
                out.append((athlete, n, start, step, wait, x[best]))
        return _table(out, DRAWN)
    return draw


def _seed_centres(points: DataFrame, most: int, starts: int, seed: int) -> DataFrame:
    """Up to ``most`` distinct points of every athlete and start as first centres."""
    chosen = points.sparkSession.createDataFrame([], CENTRES)
    for step in range(most):
        drawn = (_meet(points, chosen, _draw(starts, seed, step), DRAWN)
                 .groupBy("athlete_id", "n", "start", "cluster").agg(F.min_by("c", F.struct("wait", "c")).alias("c"))
                 .select("athlete_id", "n", F.lit(0).alias("k"), "start", "cluster",
                         "c", F.lit(0.0).alias("cost"), F.lit(True).alias("moved")))
        chosen = _stored(chosen.union(drawn), "seeds")
    return chosen


SUMS = ("athlete_id long, n long, k int, start int, cluster int, c array<double>, cost double, "
        "size long, sums array<double>, far double, farthest array<double>")


def _round(x: np.ndarray, c: np.ndarray) -> tuple:
    """Cost, size and sum of every cluster; the point farthest from its centre, and how far."""
    distances = _distances(x, c)
    nearest, least = distances.argmin(axis=1), distances.min(axis=1)
    sums = np.zeros_like(c)
    np.add.at(sums, nearest, x)
    far = int(least.argmax())
    return np.bincount(nearest, least, len(c)), np.bincount(nearest, minlength=len(c)), sums, float(least[far]), x[far]


def _settle(x: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Where the centres come to rest, if ``x`` is all of the athlete's points.

    ``c`` is [cluster, dimension], or has one more dimension in front: starts that settle side by side.
    """
    settled = c.reshape(-1, *c.shape[-2:]).astype(float)
    active, (k, dim) = np.arange(len(settled)), c.shape[-2:]
    while len(active):
        now = settled[active]
        distances = np.stack([_distances(x, one) for one in now]) if len(x) > BLOCK else ((x[None, :, None] - now[:, None]) ** 2).sum(axis=3)
        nearest, least = distances.argmin(axis=2), distances.min(axis=2)
        owners = nearest + k * np.arange(len(now))[:, None]
        sizes = np.bincount(owners.ravel(), minlength=len(now) * k).reshape(-1, k, 1)
        sums = np.stack([np.bincount(owners.ravel(), np.tile(x[:, i], len(now)), len(now) * k) for i in range(dim)], 1).reshape(now.shape)
        after = np.where(sizes > 0, sums / np.maximum(sizes, 1), now)
        for i in np.flatnonzero((sizes == 0).any(axis=(1, 2)) & (least.max(axis=1) > ROUNDING)):
            after[i, np.flatnonzero(sizes[i] == 0)[0]] = x[least[i].argmax()]
        moved = (np.abs(after - now) > ROUNDING * (1 + np.abs(now))).any(axis=(1, 2))
        settled[active[moved]] = after[moved]
        active = active[moved]
    return settled.reshape(c.shape)


def _models_of(x: np.ndarray, athlete: int, ks: list[int], starts: list[int], seed: int):
    """(k, start, centres, cost of each) of every model, fitted to all points of an athlete."""
    seeds = []
    for start in starts:
        taken, weight = [], np.ones(len(x))
        for cluster in range(max(ks, default=0)):
            best, _ = _candidate(weight, [seed, athlete % (1 << 64), 0, start, cluster])
            if weight[best] <= 0:
                break
            distance = _distances(x, x[best][None])[:, 0]
            weight = np.minimum(weight, distance) if taken else distance
            taken.append(x[best])
        seeds.append(taken)
    for k in ks:
        first = min(k, *map(len, seeds))
        for start, c in zip(starts, _settle(x, np.array([taken[:first] for taken in seeds]))):
            cost, sizes, sums, *_ = _round(x, c)
            yield k, start, np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], c), cost


def _fit_all(ks: list[int], starts: int, seed: int, cap_by_half: bool):
    """Fit every model of an athlete and assign the points, within one task."""
    def fit(points: pa.Table) -> pa.Table:
        x, models = _vectors(points), {}
        allowed = [k for k in ks if not cap_by_half or k <= len(x) // 2 - 1]
        for k, _, c, cost in _models_of(x, points["athlete_id"][0].as_py(), allowed, list(range(starts)), seed):
            models.setdefault(k, []).append((sum(cost.tolist()), c))
        return _nearest(points, x, {k: _best(found) for k, found in models.items()})
    return fit


def _fit_start(ks: list[int], seed: int, cap_by_half: bool):
    """The centres of one start for every k, from all points of an athlete."""
    def fit(points: pa.Table) -> pa.Table:
        x = _vectors(points)
        x = x[np.lexsort((*x.T, points["activity_id"].to_numpy()))]
        athlete, start = (points[c][0].as_py() for c in ("athlete_id", "start"))
        allowed = [k for k in ks if not cap_by_half or k <= len(x) // 2 - 1]
        return _table([(athlete, len(x), k, start, i, own, paid, False) for k, _, c, cost in _models_of(x, athlete, allowed, [start], seed)
                       for i, (own, paid) in enumerate(zip(c, cost))], CENTRES)
    return fit


def _sum_up(points: pa.Table, centres: pa.Table) -> pa.Table:
    """Size, sum and cost of every cluster within a block."""
    x, out = _vectors(points), []
    first = centres["block"][0].as_py() == 0 if len(centres) else False
    for (k, start), rows in _models(centres):
        keys = [(r["athlete_id"], r["n"], k, start, r["cluster"]) for r in rows]
        c = np.array([r["c"] for r in rows])
        if not any(r["moved"] for r in rows):  # finished: handed on once
            out += [(*key, r["c"], r["cost"], 0, np.zeros(c.shape[1]), 0.0, r["c"]) for key, r in zip(keys, rows) if first]
        elif len(x):
            *sums, far, farthest = _round(x, c)
            out += [(*key, own, *rest, far, farthest) for key, own, *rest in zip(keys, c, *sums)]
    return _table(out, SUMS)


def _best(models: list[tuple[float, np.ndarray]]) -> np.ndarray:
    """The centres of the first model with the lowest cost."""
    lowest = min(cost for cost, _ in models)
    return next(c for cost, c in models if cost <= lowest * (1 + ROUNDING) + ROUNDING ** 2)


def _nearest(points: pa.Table, x: np.ndarray, centres: dict[int, np.ndarray]) -> pa.Table:
    """Each point's cluster among the centres of every k."""
    if not len(x) or not centres:
        return _table([], ASSIGNED)
    distances = [_distances(x, c) for c in centres.values()]
    many, flat = len(centres), np.tile(x.ravel(), len(centres))
    return pa.table({
        "athlete_id": pa.chunked_array(points["athlete_id"].chunks * many), "activity_id": pa.chunked_array(points["activity_id"].chunks * many),
        "k": np.repeat(np.array(list(centres), np.int32), len(x)),
        "cluster": np.concatenate([d.argmin(axis=1) for d in distances]).astype(np.int32),
        "d": np.concatenate([d.min(axis=1) for d in distances]),
        "x": pa.ListArray.from_arrays(np.arange(0, len(flat) + 1, x.shape[1], np.int32), flat)})


def _assign(points: pa.Table, centres: pa.Table) -> pa.Table:
    """Each point's cluster in the best start of every k."""
    best = {k: _best([(sum(r["cost"] for r in rows), np.array([r["c"] for r in rows])) for _, rows in models])
            for k, models in groupby(_models(centres), lambda m: m[0][0])}
    return _nearest(points, _vectors(points), best)


def fit_assign(points: DataFrame, ks: list[int], dim: int, starts: int = 10, seed: int = 42,
               cap_by_half: bool = False) -> DataFrame:
    """Fit k-means for every athlete and every k in ``ks``; assign each point.

    ``points`` has (athlete_id, activity_id, x array<double>) with vectors of length
    ``dim``; rows without an athlete are left out. With ``cap_by_half`` an athlete with
    n points is fitted only for k <= n // 2 - 1. Rounds go on until no centre moves.
    Returns (athlete_id, activity_id, k, cluster, d, x), where d is the squared
    distance from the cluster's centre, for the best start of each (athlete, k).
    """
    points = _stored(points.where("athlete_id IS NOT NULL").select("athlete_id", "activity_id", "x"), "points")
    counts = points.groupBy("athlete_id").agg(F.count(F.lit(1)).alias("n"))
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    block = F.pmod(F.xxhash64("activity_id"), F.col("blocks")).cast("int")
    # One order of the points within a block, whatever task they come from.
    tasks = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    points = (points.join(counts, "athlete_id", "left").withColumn("blocks", blocks).withColumn("block", block)
              .repartition(tasks, "athlete_id", "block").sortWithinPartitions("athlete_id", "block", "activity_id", "x").persist())
    small = points.where("blocks = 1").groupBy("athlete_id", "block").applyInArrow(_fit_all(ks, starts, seed, cap_by_half), ASSIGNED)
    larger = points.where(F.col("blocks") > 1)
    medium, large = larger.where(F.col("n") <= WHOLE), larger.where(F.col("n") > WHOLE)
    found = [small]
    if not medium.isEmpty():
        every = medium.select("athlete_id", "activity_id", "x", F.explode(F.sequence(F.lit(0), F.lit(starts - 1))).alias("start"))
        centres = every.groupBy("athlete_id", "start").applyInArrow(_fit_start(ks, seed, cap_by_half), CENTRES)
        found.append(_meet(medium, _stored(centres, "centres"), _assign, ASSIGNED))
    if not large.isEmpty():
        found.append(_meet(large, _fit_in_rounds(large, ks, dim, starts, seed, cap_by_half), _assign, ASSIGNED))
    assigned = _stored(reduce(DataFrame.union, found), "assigned")
    points.unpersist()
    return assigned


def _fit_in_rounds(points: DataFrame, ks: list[int], dim: int, starts: int, seed: int, cap_by_half: bool) -> DataFrame:
    """The centres of every model of athletes whose points are in several blocks."""
    allowed = F.col("k") <= F.floor(F.col("n") / 2) - 1 if cap_by_half else F.lit(True)
    centres = (_seed_centres(points, max(ks), starts, seed)
               .withColumn("k", F.explode(F.array(*[F.lit(k) for k in ks])))
               .where((F.col("cluster") < F.col("k")) & allowed))
    lost = F.min(F.when(F.col("size") == 0, F.col("cluster"))).over(Window.partitionBy("athlete_id", "k", "start"))
    after = (F.when(F.col("size") > 0, F.transform("sums", lambda s: s / F.col("size")))
             .when((F.col("far") > ROUNDING) & (F.col("cluster") == lost), F.col("farthest")).otherwise(F.col("c")))
    moved = F.exists(F.zip_with("c", "next", lambda a, b: F.abs(a - b) > ROUNDING * (1 + F.abs(a))), lambda far: far)
    while True:
        totals = _meet(points, centres, _sum_up, SUMS).groupBy("athlete_id", "n", "k", "start", "cluster").agg(
            F.first("c").alias("c"), F.sum("cost").alias("cost"), F.sum("size").alias("size"),
            F.array(*[F.sum(F.col("sums")[i]) for i in range(dim)]).alias("sums"),
            F.max("far").alias("far"), F.max_by("farthest", F.struct("far", "farthest")).alias("farthest"))
        centres = _stored(totals.withColumn("next", after).select(
            "athlete_id", "n", "k", "start", "cluster", F.col("next").alias("c"), "cost", moved.alias("moved")), "centres")
        if centres.where("moved").isEmpty():
            return centres


def silhouette(assigned: DataFrame, dim: int) -> DataFrame:
    """Mean silhouette per (athlete, k) with squared Euclidean distance.

    For a point x and cluster C with n members, sum S and sum of squared norms
    Q, the summed squared distance to C's members is n|x|^2 - 2 x.S + Q, so
    the exact silhouette needs only per-cluster sums: no pairs of runs are ever
    formed. A point alone in its cluster scores 0, and so does a model with a
    single cluster.
    """
    stats = assigned.groupBy("athlete_id", "k", "cluster").agg(
        F.count(F.lit(1)).alias("n"),
        F.array(*[F.sum(F.col("x")[i]) for i in range(dim)]).alias("s"),
        F.sum(_dot(F.col("x"), F.col("x"))).alias("q"))
    lists = stats.groupBy("athlete_id", "k").agg(
        F.collect_list(F.struct("cluster", "n", "s", "q")).alias("cl"))
    xx = _dot(F.col("x"), F.col("x"))

    def total(e):
        return e["n"] * xx - 2 * _dot(F.col("x"), e["s"]) + e["q"]

    scored = assigned.join(lists, ["athlete_id", "k"], "left").select(
        "athlete_id", "k", "cluster",
        F.aggregate(F.filter("cl", lambda e: e["cluster"] == F.col("cluster")),
                    F.lit(None).cast("struct<n:bigint,t:double>"),
                    lambda acc, e: F.struct(e["n"].alias("n"), total(e).alias("t"))).alias("own"),
        F.array_min(F.transform(F.filter("cl", lambda e: e["cluster"] != F.col("cluster")),
                                lambda e: total(e) / e["n"])).alias("b"))
    a = F.col("own.t") / (F.col("own.n") - 1)
    b = F.col("b")
    s = (F.when(F.col("b").isNull() | (F.col("own.n") <= 1), F.lit(0.0))
         .otherwise(F.try_divide(b - a, F.greatest(a, b))))
    return (scored.select("athlete_id", "k", F.coalesce(s, F.lit(0.0)).alias("s"))
            .groupBy("athlete_id", "k").agg(F.avg("s").alias("silhouette")))
