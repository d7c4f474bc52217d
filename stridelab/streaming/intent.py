"""Streaming prediction-intent flags for incoming chat messages.

Chat turns arrive as a file stream. User turns pass a stateful operator keyed
by (conv_id, turn) (``applyInPandasWithState`` on the RocksDB state store, so
the state spills to local disk rather than living in executor memory) that
lets a version of a turn through only when it ranks above every version seen
before - the one sent last, then the larger content - so a copy arriving in a
later micro-batch is dropped. Passing versions are flagged and appended to a
file sink; the sink's commit log and the query checkpoint make that output
exactly once across restarts. The result keeps the best version per turn, so
it is the same however the input is split into micro-batches, even when two
stored versions of a turn differ.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from stridelab.operators.coaching import keyword_intent
from stridelab.operators.merge import latest_per_key
from stridelab.streaming.landing import feed_source, new_checkpoint, read_feed_stream

INTENT_SCHEMA = T.StructType([
    T.StructField("conv_id", T.LongType()), T.StructField("turn", T.LongType()),
    T.StructField("athlete_id", T.LongType()), T.StructField("intent", T.BooleanType()),
])

_CANDIDATES = T.StructType(INTENT_SCHEMA.fields + [
    T.StructField("sent_us", T.LongType()), T.StructField("role", T.StringType()),
    T.StructField("content", T.StringType()),
])

_STATE = "sent_us long, role string, content string"

ROCKSDB_PROVIDER = ("org.apache.spark.sql.execution.streaming.state."
                    "RocksDBStateStoreProvider")


def _rank(sent_us, role, content) -> tuple:
    """Version order of a turn: sent last, then role, then content; NULL lowest."""
    def part(v):
        return (0, 0) if v is None or (isinstance(v, float) and pd.isna(v)) else (1, v)
    return part(sent_us), part(role), part(content)


def _keep_best(key: tuple, frames, state):
    """Per turn: pass on the batch's best version only if it ranks above every
    version of the turn seen in earlier micro-batches (held in the state)."""
    rows = pd.concat(list(frames), ignore_index=True)
    if len(rows) == 0:
        return
    ranks = [_rank(*r) for r in rows[["sent_us", "role", "content"]].itertuples(index=False)]
    best_at = max(range(len(ranks)), key=ranks.__getitem__)
    if state.exists and _rank(*state.get) >= ranks[best_at]:
        return
    best = rows.iloc[[best_at]]
    state.update((None if pd.isna(best["sent_us"].iloc[0]) else int(best["sent_us"].iloc[0]),
                  best["role"].iloc[0], best["content"].iloc[0]))
    yield best


def intent_stream(turns: DataFrame) -> DataFrame:
    """Streaming transformation: flagged versions of user turns, each better
    than every earlier version of its turn."""
    users = turns.filter(F.col("role") == "user").select(
        "conv_id", "turn", "athlete_id", keyword_intent(F.col("content")).alias("intent"),
        F.unix_micros("sent_at").alias("sent_us"), "role", "content")
    return users.groupBy("conv_id", "turn").applyInPandasWithState(
        _keep_best, _CANDIDATES, _STATE, "append", GroupStateTimeout.NoTimeout)


def best_versions(candidates: DataFrame) -> DataFrame:
    """One flagged row per turn: its best version among the candidates."""
    best = latest_per_key(candidates, ["conv_id", "turn"],
                          [F.col(c).desc_nulls_last() for c in ("sent_us", "role", "content")])
    return best.select(*INTENT_SCHEMA.fieldNames())


def flag_messages(spark: SparkSession, source: str, checkpoint: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Flag every message landed under ``source`` not yet processed under
    ``checkpoint``; returns every turn flagged so far under that checkpoint."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    output = f"{checkpoint}/output"
    flagged = intent_stream(read_feed_stream(spark, source, "chat_turns", max_files_per_trigger))
    query = (flagged.writeStream.format("parquet")
             .option("path", output)
             .option("checkpointLocation", f"{checkpoint}/query")
             .outputMode("append")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return best_versions(spark.read.schema(_CANDIDATES).parquet(output))


def streaming_prediction_intent(spark: SparkSession, root: str) -> DataFrame:
    """Flag the stored chat turns as a stream, from a fresh checkpoint."""
    return flag_messages(spark, feed_source(root, "chat_turns"),
                         new_checkpoint(spark, "prediction_intent"))
