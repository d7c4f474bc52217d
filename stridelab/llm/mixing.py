"""Mixing sources to target weights over a domain-language-source tree.

A token budget is divided from the root down, by the weights of each node's children.
No node gets more than its leaves can give in the allowed epochs. What a node can't
give goes to its siblings, and beyond the parent only when all siblings are exhausted.

A leaf's share is some whole epochs and a prefix of one more. Each epoch has its own
seeded order. The order is by slot first: slots are hashed, their token counts are
known from one pass over the corpus, and an epoch visits them in its own order, so only
the documents of the slot in which the prefix ends need a running sum.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stridelab.llm.common import table

SLOTS = 4096
LEVELS = ["domain", "lang", "source"]
LONG_FORM_TOKENS = 400
TARGET_WEIGHTS = {("long",): 2.0, ("short",): 1.0} | {(d, lang): w for d in ("long", "short") for lang, w in {"en": 3.0, "de": 1.0, "fr": 1.0, "es": 1.0}.items()}


def allocate(capacity: dict[tuple, float], weights: dict[tuple, float], budget: float) -> dict[tuple, float]:
    """Divide ``budget`` among leaves (paths from the root) that can give ``capacity``.

    ``weights`` has the weight of any node by its path; others weigh 1, and a node of
    weight 0 gets nothing.
    """
    shares: dict[tuple, float] = {}

    def divide(leaves: dict[tuple, float], depth: int, amount: float) -> None:
        if len(next(iter(leaves))) == depth:
            shares[next(iter(leaves))] = min(amount, sum(leaves.values()))
            return
        children: dict[tuple, dict] = defaultdict(dict)
        for path, most in leaves.items():
            children[path[: depth + 1]][path] = most
        room = {node: sum(below.values()) if weights.get(node, 1) > 0 else 0.0 for node, below in children.items()}
        given = dict.fromkeys(children, 0.0)
        hungry = {node for node in children if room[node] > 0}
        left = min(amount, sum(room.values()))
        while hungry and left > 1e-9:
            total = sum(weights.get(node, 1) for node in hungry)
            full = {node for node in hungry if given[node] + left * weights.get(node, 1) / total >= room[node]}
            for node in full or hungry:
                more = room[node] - given[node] if full else left * weights.get(node, 1) / total
                given[node] += more
            left = min(amount, sum(room.values())) - sum(given.values())
            hungry = hungry - full if full else set()
        for node, below in children.items():
            divide(below, depth + 1, given[node])

    if capacity:
        divide(capacity, 0, budget)
    return shares


def mix_sources(documents: DataFrame, levels: list[str], tokens: str, weights: dict[tuple, float] | None = None, share: float = 0.5, epochs: int = 4, seed: int = 11) -> DataFrame:
    """Choose documents so that the leaves' token counts follow the weights.

    documents: rows with a doc_id, the ``levels`` columns from the top of the tree down,
    and their ``tokens``. The budget is ``share`` of all tokens. Returns the chosen rows
    with ``copies``, how many epochs each is in. The document in which a leaf's prefix
    ends is taken whole. A null level is a node of its own; rows with no tokens cost
    nothing and are chosen when their place in the order is reached.
    """
    spark = documents.sparkSession
    slot = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(SLOTS))
    size = F.coalesce(F.col(tokens), F.lit(0)).cast("long")
    per_slot = documents.groupBy(*levels, slot.alias("slot")).agg(F.sum(size).alias("tokens"))
    filled: dict[tuple, dict[int, int]] = defaultdict(dict)
    for row in per_slot.collect():  # at most SLOTS rows of each leaf
        filled[tuple(row[x] for x in levels)][row["slot"]] = row["tokens"]
    sizes = {path: sum(x.values()) for path, x in filled.items()}
    shares = allocate({path: float(n * epochs) for path, n in sizes.items()}, weights or {}, share * sum(sizes.values()))
    plan = []
    for path, amount in shares.items():
        whole, rest = divmod(round(amount), sizes[path]) if sizes[path] else (0, 0)
        turn, last, before = (seed + whole) * 2654435761 % SLOTS, -1, 0
        for place in range(SLOTS if rest else 0):
            last, n = place, filled[path].get(place ^ turn, 0)
            if before + n >= rest:
                break
            before += n
        plan.append((*path, int(whole), int(turn), last, int(rest - before)))
    kinds = {f.name: f.dataType.simpleString() for f in documents.schema}
    leaves = spark.createDataFrame(plan, ", ".join([*(f"`at_{i}` {kinds[x]}" for i, x in enumerate(levels)), "whole long", "turn long", "last_slot long", "rest long"]))
    same = [F.col(f"doc.{x}").eqNullSafe(F.col(f"leaf.at_{i}")) for i, x in enumerate(levels)]
    placed = documents.withColumn("mix_slot", slot).alias("doc").join(leaves.alias("leaf"), same).withColumn("mix_place", F.col("mix_slot").bitwiseXOR(F.col("turn")))
    ends_here = F.col("mix_place") == F.col("last_slot")
    order = Window.partitionBy("whole", "last_slot", *(f"leaf.at_{i}" for i in range(len(levels)))).orderBy(F.xxhash64("doc_id", "whole"), "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    kept = [F.col(f"doc.{x}") for x in documents.columns]
    within = placed.where(ends_here).withColumn("mix_before", F.coalesce(F.sum(size).over(order), F.lit(0))).select(*kept, (F.col("whole") + (F.col("mix_before") < F.col("rest")).cast("long")).alias("copies"))
    outside = placed.where(~ends_here).select(*kept, (F.col("whole") + (F.col("mix_place") < F.col("last_slot")).cast("long")).alias("copies"))
    return outside.union(within).where("copies > 0")


def with_levels(documents: DataFrame) -> DataFrame:
    """Add each document's tokens (words) and its domain: long or short form."""
    counted = documents.withColumn("n_tokens", F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)))
    return counted.withColumn("domain", F.when(F.col("n_tokens") >= LONG_FORM_TOKENS, "long").otherwise("short"))


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """Half of the corpus's tokens, mixed to the target weights of form, language and source."""
    documents = with_levels(table(spark, root, "documents")).select("doc_id", *LEVELS, "n_tokens")
    return mix_sources(documents, LEVELS, "n_tokens", TARGET_WEIGHTS)
