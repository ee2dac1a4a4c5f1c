"""From raw documents to training shards: reject poor texts, deduplicate, decontaminate, balance, pack.

Every stage takes (spark, documents, folder), where ``folder`` holds the other
tables, and returns what it keeps.  Stages are written as Parquet, so a later
one never repeats an earlier one's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from atlasfold.llm import chosen_path, decontamination, mixing, quality, sharding
from atlasfold.llm.tables import saved

SHARDS = 8
KEPT_TOKENS = 0.8


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the classifier, fitted to ``labels``, takes for good ones."""
    return quality.keep_good(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return chosen_path.keep_one_of_each(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that repeat no passage of ``benchmark``."""
    return decontamination.remove_documents(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def balanced(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """A sample of most tokens, with tempered shares of sources, languages and topics as far as the rare ones last."""
    return mixing.sample_to_targets(docs, keep=KEPT_TOKENS)


def in_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents that are left, with the shard of each."""
    return sharding.with_shard(docs, SHARDS)


STAGES = [
    ("quality", good_quality),
    ("near_copies", without_near_copies),
    ("benchmarks", without_benchmarks),
    ("mixing", balanced),
    ("shards", in_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, folder))
    return docs
