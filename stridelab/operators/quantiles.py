"""Exact per-group quantiles without gathering a group's values in one place.

Spark's exact ``percentile`` keeps every distinct value of a group in one
aggregation buffer, so a group holding a third of all rows (a shared account's
runs) must fit in one task's memory. Groups of at most ``accuracy`` rows are
small enough to be sorted as one array, all columns in one pass. For larger
groups this operator reaches the same exact, linearly interpolated quantiles in a
fixed number of distributed passes:

1. A mergeable ``percentile_approx`` sketch per group (rank error at most
   n / accuracy) brackets each wanted order statistic between two values a few
   ranks-per-accuracy apart; groups of at most ``accuracy`` values are
   bracketed by their minimum and maximum.
2. One aggregate counts each group's values below the lower bracket.
3. The values inside a bracket are counted per distinct value (partial
   aggregation collapses repeats) and ranked with a running count; a bracket
   holds about 6 n / accuracy ranks, so even the largest group's bracket is
   small.
4. The order statistics are read off the running counts and interpolated as
   ``percentile`` does: position (n - 1) p, weight of the upper neighbour equal
   to its fractional part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _by_size(df: DataFrame, keys: list[str], accuracy: int) -> tuple[DataFrame, DataFrame | None]:
    """The rows of groups of at most ``accuracy`` rows, and those of larger groups, if any.

    There is at most one larger group for every ``accuracy`` rows, so their keys are few.
    """
    large = df.groupBy(*keys).count().filter(F.col("count") > accuracy).select(*keys).collect()
    if not large:
        return df, None
    named = F.broadcast(df.sparkSession.createDataFrame(large, df.select(*keys).schema))
    return df.join(named, keys, "left_anti"), df.join(named, keys, "left_semi")


def _sorted_quantiles(df: DataFrame, keys: list[str], columns: dict[str, str], probs: list[float]) -> DataFrame:
    """Quantiles of small groups by sorting their values; ``columns`` maps result to value columns.

    A column without values in a group is NULL there.
    """
    values = [F.col(c).cast("double") for c in columns.values()]
    lists = df.groupBy(*keys).agg(*[F.sort_array(F.collect_list(F.when(~F.isnan(v), v))).alias(name)
                                    for name, v in zip(columns, values)])

    def at(ordered: Column, prob: Column) -> Column:
        place = (F.size(ordered) - 1) * prob
        lower, upper = (F.get(ordered, f(place).cast("int")) for f in (F.floor, F.ceil))
        return lower + (place - F.floor(place)) * (upper - lower)

    # One expression for all columns and quantiles: written out for each, planning takes longer than sorting.
    places = F.array(*[F.lit(float(p)) for p in probs])
    every = lists.select(*keys, F.transform(F.array(*columns), lambda x: F.when(F.size(x) > 0, F.transform(places, lambda p: at(x, p)))).alias("found"))
    return every.select(*keys, *[F.col("found")[i].alias(name) for i, name in enumerate(columns)])


def exact_quantiles(df: DataFrame, keys: list[str], value: str, probs: list[float],
                    accuracy: int = 10000, alias: str = "quantiles") -> DataFrame:
    """Per group of ``keys``: an array of the exact ``probs`` quantiles of
    ``value`` (NULLs skipped), interpolated linearly between order statistics.

    Groups whose values are all NULL give no row.
    """
    small, large = _by_size(df.filter(F.col(value).isNotNull()).select(*keys, value), keys, accuracy)
    found = _sorted_quantiles(small, keys, {alias: value}, probs).filter(F.col(alias).isNotNull())
    return found if large is None else found.union(_bracketed_quantiles(large, keys, value, probs, accuracy, alias))


def _bracketed_quantiles(df: DataFrame, keys: list[str], value: str, probs: list[float],
                         accuracy: int, alias: str) -> DataFrame:
    """Quantiles of groups of any size, in the passes that the module describes."""
    margin = 3.0 / accuracy
    lo_probs = [max(0.0, p - margin) for p in probs]
    hi_probs = [min(1.0, p + margin) for p in probs]
    vals = df.select(*keys, F.col(value).cast("double").alias("_v")).filter(
        F.col("_v").isNotNull() & ~F.isnan(F.col("_v")))

    sketch = vals.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_v").alias("_min"), F.max("_v").alias("_max"),
        F.percentile_approx("_v", lo_probs + hi_probs, accuracy).alias("_approx"))
    small = F.col("_n") <= accuracy
    bounds = sketch.select(
        *keys, "_n",
        F.array(*[F.when(small, F.col("_min")).otherwise(F.col("_approx")[i])
                  for i in range(len(probs))]).alias("_lo"),
        F.array(*[F.when(small, F.col("_max")).otherwise(F.col("_approx")[len(probs) + i])
                  for i in range(len(probs))]).alias("_hi"))

    # One row per (value, wanted quantile) whose bracket holds the value; the
    # index k names the quantile.
    per_k = F.explode(F.array(*[F.struct(F.lit(k).alias("k"), F.col("_lo")[k].alias("lo"),
                                         F.col("_hi")[k].alias("hi"))
                                for k in range(len(probs))])).alias("_b")
    # Per-group tables always sit on the right of a left join, so only they
    # can ever be broadcast; the values are never shipped whole to a task.
    joined = vals.join(bounds, keys, "left")
    below = joined.groupBy(*keys).agg(
        F.array(*[F.count_if(F.col("_v") < F.col("_lo")[k]) for k in range(len(probs))])
        .alias("_below"))
    band = (joined.select(*keys, "_v", per_k)
            .filter((F.col("_v") >= F.col("_b.lo")) & (F.col("_v") <= F.col("_b.hi")))
            .groupBy(*keys, F.col("_b.k").alias("_k"), "_v")
            .agg(F.count(F.lit(1)).alias("_c")))
    running = Window.partitionBy(*keys, "_k").orderBy("_v").rowsBetween(
        Window.unboundedPreceding, 0)
    ranked = band.withColumn("_cum", F.sum("_c").over(running))

    prob = F.element_at(F.array(*[F.lit(float(p)) for p in probs]), F.col("_k") + 1)
    located = (ranked.join(bounds.select(*keys, "_n"), keys, "left")
               .join(below, keys, "left")
               .withColumn("_pos", (F.col("_n") - 1).cast("double") * prob)
               .withColumn("_first", F.element_at("_below", F.col("_k") + 1)))
    lower_rank = F.floor(F.col("_pos")) + 1
    upper_rank = F.ceil(F.col("_pos")) + 1
    at_ranks = located.groupBy(*keys, "_k").agg(
        F.min(F.when(F.col("_first") + F.col("_cum") >= lower_rank, F.col("_v"))).alias("_a"),
        F.min(F.when(F.col("_first") + F.col("_cum") >= upper_rank, F.col("_v"))).alias("_b"),
        F.first("_pos").alias("_pos"))
    frac = F.col("_pos") - F.floor(F.col("_pos"))
    quantile = F.col("_a") + frac * (F.col("_b") - F.col("_a"))
    return (at_ranks.groupBy(*keys)
            .agg(F.array_sort(F.collect_list(F.struct(F.col("_k"), quantile.alias("q"))))
                 .alias("_qs"))
            .select(*keys, F.transform("_qs", lambda s: s["q"]).alias(alias)))


def melt(df: DataFrame, keys: list[str], columns: list[str], name: str = "feature",
         value: str = "value") -> DataFrame:
    """Long form of ``columns``: one (keys, name, value) row per column."""
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias(name), F.col(c).cast("double")
                                         .alias(value)) for c in columns])).alias("_p")
    return df.select(*keys, pairs).select(*keys, f"_p.{name}", f"_p.{value}")


def grouped_quantiles(df: DataFrame, group: str, columns: list[str], probs: list[float],
                      accuracy: int = 10000) -> DataFrame:
    """Exact ``probs`` quantiles of every column in ``columns`` per ``group``.

    Returns ``group`` and one array column per input column, named
    ``_q_<column>``; a column with no values in a group is NULL there.
    """
    small, large = _by_size(df, [group], accuracy)
    names = {f"_q_{c}": c for c in columns}
    found = _sorted_quantiles(small, [group], names, probs)
    if large is None:
        return found
    q = _bracketed_quantiles(melt(large, [group], columns), [group, "feature"], "value", probs, accuracy, "quantiles")
    return found.union(q.groupBy(group).pivot("feature", columns)
                       .agg(F.first("quantiles"))
                       .select(group, *[F.col(c).alias(name) for name, c in names.items()]))
