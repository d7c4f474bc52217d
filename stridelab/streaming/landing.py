"""Structured Streaming plumbing shared by the streaming jobs.

Landed feeds are read as file streams with their fixed schemas. Micro-batch
outputs go into a new attempt folder under the batch id, so a retried batch
overwrites nothing; the query checkpoint records which files each batch consumed,
so a restart neither loses nor re-reads a landed file.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelab import schemas
from stridelab.session import fresh_path
from stridelab.sources.tables import table_path


def feed_source(root: str, name: str) -> str:
    """Streaming source path of feed ``name`` under ``root``.

    A landing folder is used as is. A feed stored as one file is matched by a
    one-file glob, since a file stream lists a folder.
    """
    path = table_path(root, name)
    if "://" not in path and os.path.isfile(path):
        return path[:-1] + "[" + path[-1] + "]"
    return path


def read_feed_stream(spark: SparkSession, source: str, name: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of feed ``name`` with its fixed schema."""
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def attempt_path(log_path: str, batch_id: int) -> str:
    """A new folder for one attempt at writing micro-batch ``batch_id``."""
    return f"{log_path}/batch_id={batch_id}/attempt={uuid.uuid4().hex}"


def run_until_drained(stream: DataFrame, checkpoint: str, writer: Callable) -> None:
    """Process everything landed so far in micro-batches, then stop."""
    query = (stream.writeStream.foreachBatch(writer)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def new_checkpoint(spark: SparkSession, job: str) -> str:
    """A fresh checkpoint folder: running a job with it is a full sync."""
    return fresh_path(spark, f"checkpoints/{job}")


def processing_time() -> F.Column:
    """The micro-batch's processing time (constant within one batch)."""
    return F.current_timestamp()
