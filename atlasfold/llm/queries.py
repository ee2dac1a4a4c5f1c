"""The corpus operators as jobs over a folder of tables."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atlasfold.llm import (
    alignment,
    chosen_path,
    compact_windows,
    decontamination,
    mixing,
    neighbours,
    quality,
    sharding,
    sparse_suffixes,
    token_counts,
    token_files,
    warc,
)
from atlasfold.llm.tables import saved
from atlasfold.operators.util import checkpoint_dir

SHARDS = 8


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, its probability under tempered source, language and topic shares, and whether it is sampled."""
    documents = _table(spark, folder, "documents")
    cells = saved(mixing.calibrated_cells(documents))
    return mixing.drawn(documents, cells).select("row.doc_id", *mixing.DIMENSIONS, "probability", "sampled")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, the words and items of benchmark passages it repeats."""
    return decontamination.contamination_report(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, a quality score learned from labels outside the held-out quarter of ids."""
    measured = saved(quality.with_statistics(_table(spark, folder, "documents")))
    held_out = F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")), F.lit(4)) == 2
    model = quality.fit(measured, quality.learned_rows(_table(spark, folder, "labels"), held_out))
    scored = measured.select("doc_id", held_out.alias("held_out"), quality.scores(F.col("x"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= quality.THRESHOLD).cast("int"))


def document_tokens(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Tokens of each document; the vocabulary is by default byte_bpe_50k.json in the folder TOKENIZER_DIR names."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_counts.with_token_counts(_table(spark, folder, "documents"), vocabulary)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's place in one of eight shards of nearly equal size; equal texts share a shard."""
    placed = sharding.shard_slots(_table(spark, folder, "documents"), SHARDS)
    return placed.withColumns({"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")})


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """What the web archives of all pages hold once they are read back."""
    records = warc.archived_pages(_table(spark, folder, "pages"), checkpoint_dir(spark))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, its class of near copies and the number of other texts similar to it."""
    return chosen_path.document_classes(_table(spark, folder, "documents"))


def near_duplicate_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that, with few changes, stand in other documents too."""
    return compact_windows.near_duplicate_passages(_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that stand word for word in other documents too."""
    return sparse_suffixes.repeated_passages(_table(spark, folder, "documents"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings found for each one whose id is divisible by 100."""
    found = neighbours.nearest(_table(spark, folder, "embeddings"), F.col("id") % 100 == 0)
    return found.withColumnRenamed("id", "vec_id")


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def stored_token_ids(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Each document's place, length and checksum in the binary files of all documents' token ids, read back from them."""
    files = f"{checkpoint_dir(spark).rstrip('/')}/ids-{uuid.uuid4().hex}"
    token_files.write_token_files(_table(spark, folder, "documents"), files, vocabulary or _vocabulary("byte_bpe_50k.json"))
    return token_files.read_token_files(spark, files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def aligned_vocabularies(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two public vocabularies cover each document, and how usual its links between their ids are."""
    return alignment.token_alignment(_table(spark, folder, "documents"), _vocabulary("byte_bpe_50k.json"), _vocabulary("piece_bpe_32k.model"))
