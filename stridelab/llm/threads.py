"""Conversations from messages that quote each other.

Replies hold what they answer as quoted lines, each with one ``>`` per level. A quoted
passage is normalised and hashed, and the hash leads to the message that first wrote it.
A passage may stand in many messages ("thanks!"), so a reply's parent is found by its
rarest one; a quote counts together with the quote below it, whole, and by line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridelab.session import fresh_path

MARKS = r"^\s*((?:>\s?)*)"


def _level(line: Column) -> Column:
    return F.length(F.regexp_replace(F.regexp_extract(line, MARKS, 1), r"\s", ""))


def _normalised(lines: Column) -> Column:
    """One lower-case text without marks and with single spaces."""
    bare = F.transform(lines, lambda x: F.regexp_replace(x, MARKS, ""))
    return F.trim(F.regexp_replace(F.lower(F.array_join(bare, " ")), r"\s+", " "))


def split_quotes(text: Column) -> dict[str, Column]:
    """A message's own lines and those quoted once and twice.

    A line that ends in a colon right above a quote only announces it and is left out.
    """
    lines = F.split(F.coalesce(text, F.lit("")), "\n", -1)

    def at(level: int) -> Column:
        def belongs(line: Column, i: Column) -> Column:
            announces = line.rlike(r":\s*$") & (_level(F.coalesce(F.get(lines, i + 1), F.lit(""))) > level)
            return (_level(line) == level) & ~announces

        return F.filter(lines, belongs)

    return {"own": at(0), "quoted_1": at(1), "quoted_2": at(2)}


def _passages(lines: Column, below: Column) -> Column:
    """Hashes of a passage with the quote below it, alone, and line by line."""
    whole = _normalised(lines)
    each = F.transform(lines, lambda x: _normalised(F.array(x)))
    return F.when(
        whole != "",
        F.concat(F.array(F.xxhash64(F.lit(2), whole, _normalised(below)), F.xxhash64(F.lit(1), whole)), F.transform(F.filter(each, lambda x: x != ""), lambda x: F.xxhash64(F.lit(0), x))),
    )


def link_conversations(messages: DataFrame) -> DataFrame:
    """Conversations in reply order, without quotes.

    messages: message_id (in the order of sending), text, and any other columns, which
    are kept. Adds parent_id (null for a first message), conversation_id (the first
    message's id) and depth (replies since then) and replaces text by the message's own.
    Ordered by conversation_id, depth and message_id, every reply follows what it
    answers. A quote of a passage that several messages wrote means the earliest one.
    Messages without text, and quotes nobody wrote, start conversations of their own.
    """
    spark = messages.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(path := fresh_path(spark, name))
        return spark.read.parquet(path)

    parts = split_quotes(F.col("text"))
    read = stored(
        messages.select(*(F.col(x) for x in messages.columns if x != "text"), F.trim(F.array_join(parts["own"], "\n")).alias("text"), _passages(parts["own"], parts["quoted_1"]).alias("thread_wrote"), _passages(parts["quoted_1"], parts["quoted_2"]).alias("thread_quotes")),
        "messages",
    )
    writers = read.select("message_id", F.explode(F.array_distinct("thread_wrote")).alias("passage")).groupBy("passage").agg(F.count("*").alias("n"), F.min("message_id").alias("writer"))
    quotes = read.select("message_id", F.posexplode("thread_quotes").alias("place", "passage"))
    found = quotes.join(writers, "passage").where("writer < message_id")
    parents = found.groupBy("message_id").agg(F.min(F.struct("n", "place", "writer")).alias("best")).select("message_id", F.col("best.writer").alias("parent_id"))
    linked = stored(read.select("message_id").distinct().join(parents, "message_id", "left"), "parents")
    # Messages look up their ancestor's ancestor until they have reached the first one.
    reach = stored(linked.select("message_id", F.coalesce("parent_id", "message_id").alias("root"), F.col("parent_id").isNotNull().cast("long").alias("depth"), F.col("parent_id").isNotNull().alias("open")), "reach")
    while not (climbing := reach.where("open")).isEmpty():
        up = reach.select(F.col("message_id").alias("root"), F.col("root").alias("above"), F.col("depth").alias("more"), F.col("open").alias("goes_on"))
        moved = climbing.join(up, "root").select("message_id", F.col("above").alias("root"), (F.col("depth") + F.col("more")).alias("depth"), F.col("goes_on").alias("open"))
        reach = stored(reach.where("not open").union(moved), "reach")
    places = linked.join(reach, "message_id").select("message_id", "parent_id", F.col("root").alias("conversation_id"), "depth")
    return read.drop("thread_wrote", "thread_quotes").join(places, "message_id", "left")
