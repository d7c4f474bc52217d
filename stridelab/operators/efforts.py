"""Fastest race distances inside recorded runs.

A stretch is the way between two samples of one run. It counts for a race if it is at
least as long, and is void if a velocity glitch lies inside it. Runs are searched side
by side, one at a time per task; a run is at most a few thousand samples, and all its
stretches are measured at once.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelab.operators.predict import RACES

GLITCH = 20.0


def shortest_time(samples: Iterable[tuple[int, float, float]], metres: float) -> int | None:
    """Shortest time in which the distance grows by ``metres``.

    ``samples`` are (time, smallest distance, largest distance) in order of time.
    """
    best, starts = None, deque()
    for time, low, high in samples:
        while starts and high - starts[0][1] >= metres:
            taken = time - starts.popleft()[0]
            best = taken if best is None else min(best, taken)
        # A later start with no more distance behind it beats the earlier ones.
        while starts and starts[-1][1] >= low:
            starts.pop()
        starts.append((time, low))
    return best


def _shortest_forward(times: np.ndarray, low: np.ndarray, high: np.ndarray, metres: float) -> int | None:
    """:func:`shortest_time` where ``low`` never falls, for all ends at once."""
    ends = np.arange(len(low))
    starts = np.searchsorted(low, high - metres, side="right") - 1
    # The subtraction above rounds, so starts right beside the limit are measured again.
    while (late := (starts + 1 < ends) & (high - low[np.minimum(starts + 1, ends)] >= metres)).any():
        starts += late
    starts = np.minimum(starts, ends - 1)
    while (short := (starts >= 0) & (high - low[starts] < metres)).any():
        starts -= short
    valid = starts >= 0
    return int((times[valid] - times[starts[valid]]).min()) if valid.any() else None


def _run_efforts(times: np.ndarray, distance: np.ndarray, velocity: np.ndarray) -> list[tuple[str, int]]:
    """The shortest time of every race that fits into one run's samples, by part between glitches."""
    glitches = np.sort(times[velocity >= GLITCH])
    placed = ~np.isnan(distance)
    times, distance = times[placed].astype(np.int64), distance[placed]
    order = np.lexsort((distance, times))
    times, distance = times[order], distance[order]
    # The smallest and the largest distance of every moment.
    last = np.flatnonzero(np.append(times[1:] != times[:-1], True)[: len(times)])
    first = np.append(0, last + 1)[: len(last)]
    times, low, high = times[first], distance[first], distance[last]
    cuts = np.flatnonzero(np.diff(np.searchsorted(glitches, times, side="right"))) + 1
    found = []
    for start, end in zip([0, *cuts], [*cuts, len(times)]):
        part = times[start:end], low[start:end], high[start:end]
        reach = part[2].max() - part[1].min() if end > start else 0.0
        forward = (np.diff(part[1]) >= 0).all()
        for name, km in RACES:
            metres = round(km * 1000)
            if reach >= metres:
                taken = _shortest_forward(*part, metres) if forward else shortest_time(zip(*(x.tolist() for x in part)), metres)
                found += [(name, taken)] if taken is not None else []
    return found


def _efforts_by_run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Search the runs of a partition sorted by ``activity_id``; one may go on in the next batch."""
    rest = None
    for batch in chain(batches, [None]):
        columns = rest if batch is None else [c.to_numpy(zero_copy_only=False) for c in batch.columns]
        if not columns or not len(columns[0]):
            continue
        if batch is not None and rest:
            columns = [np.concatenate(parts) for parts in zip(rest, columns)]
        starts = np.append(0, np.flatnonzero(np.diff(columns[0])) + 1)
        ends = np.append(starts[1:], len(columns[0]))
        if batch is not None:
            rest, starts, ends = [c[starts[-1]:] for c in columns], starts[:-1], ends[:-1]
        found = [(int(columns[0][i]), *effort) for i, j in zip(starts, ends) for effort in _run_efforts(*(c[i:j] for c in columns[1:]))]
        ids, names, seconds = zip(*found) if found else ((), (), ())
        yield pa.record_batch({"activity_id": pa.array(ids, pa.int64()), "race": pa.array(names, pa.string()), "seconds": pa.array(seconds, pa.int64())})


def best_efforts(runs: DataFrame, samples: DataFrame) -> DataFrame:
    """Each athlete's fastest time over every race distance within any of their runs.

    Equal times go to the smallest ``activity_id``. Samples without a time are left out;
    those without a distance can't begin or end a stretch, but can still void one.
    """
    timed = samples.filter(F.col("activity_id").isNotNull() & F.col("time_sec").isNotNull())
    efforts = (timed.select("activity_id", "time_sec", "distance_m", "velocity_smooth")
               .repartition("activity_id").sortWithinPartitions("activity_id")
               .mapInArrow(_efforts_by_run, "activity_id bigint, race string, seconds bigint"))
    km = F.create_map(*[F.lit(x) for race in RACES for x in race])
    return (efforts.join(runs.select("activity_id", "athlete_id"), "activity_id")
            .groupBy("athlete_id", "race")
            .agg(F.min(F.struct("seconds", "activity_id")).alias("best"))
            .select("athlete_id", "race", "best.activity_id", "best.seconds",
                    (F.col("best.seconds") / 60 / km[F.col("race")]).alias("pace_min_per_km")))
