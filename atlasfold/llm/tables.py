"""Saving intermediate tables where every executor can read them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atlasfold.operators.util import checkpoint_dir

BROADCAST_BYTES = 32 << 20


def saved(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet to a new folder of the shared checkpoint folder and read it back.

    Later plans start from the files: nothing before is computed twice, a lost
    executor costs nothing already written, and the planner knows the size.
    """
    spark = df.sparkSession
    folder = f"{checkpoint_dir(spark).rstrip('/')}/table-{uuid.uuid4().hex}"
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def text_key(text: str = "text"):
    """The 64-bit key that equal texts share; a null text counts as empty."""
    return F.xxhash64(F.coalesce(F.col(text), F.lit("")))


def sized_for_join(keys: DataFrame) -> DataFrame:
    """A saved table of one or two long columns, to be broadcast if its counted rows take 32 MB at most."""
    return F.broadcast(keys) if keys.count() * 8 * len(keys.columns) <= BROADCAST_BYTES else keys


def distinct_texts(documents: DataFrame) -> DataFrame:
    """(text_id, text) once for each distinct text; only texts that have copies are grouped."""
    keyed = documents.select(text_key().alias("text_id"), "text")
    copied = saved(keyed.groupBy("text_id").agg(F.count("*").alias("n")).where("n > 1").select("text_id"))
    return keyed.join(sized_for_join(copied), "text_id", "left_anti").unionByName(one_text_each(documents, copied))


def one_text_each(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """(text_id, text) once for each text_id of ``ids``; copies are dropped before the shuffle where they can be."""
    keyed = documents.select(text_key().alias("text_id"), F.coalesce("text", F.lit("")).alias("text"))
    return keyed.join(sized_for_join(saved(ids.select("text_id"))), "text_id", "left_semi").groupBy("text_id").agg(F.first("text").alias("text"))
