"""Row numbers within a key that never put one key's rows in one task.

``row_number()`` over a window partitioned by the key sorts each key's rows in
a single task, which a key holding a third of all rows turns into one huge
task. Here the rows are range-partitioned on (key, order), so a heavy key is
spread over many contiguous partitions; each task numbers its own rows per
key, and each key's per-partition counts (a small table: partitions x keys at
most) give the offset of every partition's first row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stridelab.session import fresh_path


def spread_row_number(df: DataFrame, key: str, order: list[Column], alias: str = "rank",
                      partitions: int | None = None) -> DataFrame:
    """``df`` with ``alias`` = row number of each row within ``key`` in ``order``.

    Rows whose ``order`` values tie are numbered in an arbitrary order, as with
    ``row_number()``.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Range bounds are sampled anew each time they are planned, so the numbers and
    # the counts below have to come from one written partitioning.
    path = fresh_path(spark, "ranged")
    df.repartitionByRange(n, F.col(key), *order).withColumn(
        "_part", F.spark_partition_id()).write.parquet(path)
    ranged = spark.read.parquet(path)
    numbered = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part", key).orderBy(*order)))
    counts = ranged.groupBy("_part", key).agg(F.count(F.lit(1)).alias("_rows"))
    before = (Window.partitionBy(key).orderBy("_part")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select("_part", key,
                            F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    return (numbered.join(offsets, ["_part", key], "left")
            .withColumn(alias, (F.col("_offset") + F.col("_local")).cast("int"))
            .drop("_part", "_local", "_offset"))
