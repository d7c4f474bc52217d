"""A training corpus from raw documents, in five stages.

Each stage takes the documents that the one before kept. ``run`` writes every stage's
result to the shared folder and reads it again, so a lost executor costs at most the
stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelab.llm.common import table
from stridelab.llm.decontaminate import find_overlap
from stridelab.llm.dedup import near_duplicates, stored
from stridelab.llm.language import in_known_language
from stridelab.llm.mixing import LEVELS, TARGET_WEIGHTS, mix_sources, with_levels
from stridelab.llm.toxicity import THRESHOLD, fit_toxicity_in_task, toxicity_score
from stridelab.session import fresh_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Identify the language of every document's words; drop documents without text that
    reads like any of the corpus's languages."""
    return docs.where(in_known_language(docs, "text"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the classifier, taught by the labels, calls toxic."""
    return docs.where(toxicity_score(fit_toxicity_in_task(docs, table(spark, sf_dir, "labels")), "text") < THRESHOLD)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of every group whose texts are at least 80 percent similar.

    Rows without a doc_id, or with one that other rows have too, are compared like all
    others, under a key made of their content. Rows that are equal throughout count once.
    """
    repeated = stored(docs.groupBy("doc_id").count().where("count > 1 and doc_id is not null").select("doc_id", F.lit(True).alias("is_shared")), "repeated-ids")
    # Above all usual ids, so that a document with an id of its own comes first in its group.
    content = F.xxhash64(*docs.columns).bitwiseAND(F.lit((1 << 62) - 1)).bitwiseOR(F.lit(1 << 62))
    keyed = docs.join(repeated, "doc_id", "left").withColumn("is_shared", F.col("doc_id").isNull() | F.col("is_shared").isNotNull())
    keyed = keyed.withColumn("row_key", F.when(F.col("is_shared"), content).otherwise(F.col("doc_id")))
    groups = near_duplicates(keyed.select(F.col("row_key").alias("doc_id"), "text"), percent=80)
    copies = groups.where("doc_id != component_id").select(F.col("doc_id").alias("row_key"))
    kept = keyed.join(copies, "row_key", "left_anti")
    return kept.where("not is_shared").union(kept.where("is_shared").dropDuplicates(["row_key"])).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return find_overlap(docs, table(spark, sf_dir, "benchmark"), "benchmark_overlap").where("benchmark_overlap.n_hit = 0").select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """As many tokens as there are, mixed to the target weights; ``copies`` says how often
    a document is repeated."""
    return mix_sources(with_levels(docs), LEVELS, "n_tokens", TARGET_WEIGHTS, share=1.0)


STAGES = [
    ("language", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(path := fresh_path(spark, name.replace(" ", "-")))
        docs = spark.read.parquet(path)
    return docs
