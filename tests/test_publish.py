"""Publishing: overwrite semantics, types, comments, guards and plan shape."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from atlasfold.plans import queries
from atlasfold.plans.stages import Inputs, Stages
from tests.compare import spark_rows


def test_extra_columns_do_not_matter(spark, data_root):
    folder = f"{data_root}/sf0.001"
    inputs = Inputs(spark, folder)
    base = spark_rows(Stages(inputs).conformed_cells)
    # Made up for the test: every complete, non-blank record gains a leading
    # unknown column (after any byte-order mark, so short rows stay aligned);
    # the conformed cells must not change.
    text = F.regexp_replace("record", "\r$", "")
    quotes = F.length(text) - F.length(F.replace(text, F.lit('"'), F.lit("")))
    widened = inputs.manifest_records.withColumn(
        "record",
        F.when(
            (text != "") & (text != "\ufeff") & (quotes % 2 == 0),
            F.regexp_replace(text, "^(\ufeff?)", "$1zz_extra,"),
        ).otherwise(F.col("record")),
    )
    noisy = spark_rows(Stages(inputs.replace(manifest_records=widened)).conformed_cells)
    assert sum(base.values()) > 0
    assert noisy == base


def test_model_fingerprint_sees_text_that_moves_between_columns(spark, data_root):
    from atlasfold.plans.incremental import dictionary_fingerprint

    inputs = Inputs(spark, f"{data_root}/sf0.001")
    model = inputs.data_model
    swapped = F.when(F.col("DependsOn").isNull(), F.col("Valid_Values")).otherwise(F.col("DependsOn"))
    kept = F.when(F.col("DependsOn").isNull(), F.lit(None)).otherwise(F.col("Valid_Values"))
    moved = model.withColumns({"DependsOn": swapped, "Valid_Values": kept}).select(model.columns)
    assert dictionary_fingerprint(inputs) != dictionary_fingerprint(inputs.replace(data_model=moved))


def test_a_job_reads_only_its_own_tables(spark, data_root, scratch):
    for name in ("file_view", "projects", "centers"):
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    assert queries.chosen_manifests(spark, scratch).count() > 0
