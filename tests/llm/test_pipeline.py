"""What each stage of the corpus pipeline removes, and what it leaves alone."""

from __future__ import annotations

import random

import corpus_pipeline
from tests.llm.helpers import prose

DOCUMENTS = "doc_id long, text string, lang string, source string, _hit string"


def test_pipeline(spark, data_root):
    folder = f"{data_root}/odd"
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    got = corpus_pipeline.run(spark, folder)
    assert got.columns == [*documents.columns, "shard"]
    assert 0 < got.count() < documents.count()
    assert got.select("shard").distinct().count() == corpus_pipeline.SHARDS


def test_each_stage(spark, scratch):
    rng = random.Random(7)

    def good() -> str:
        return ". ".join(prose(rng, 12).capitalize() for _ in range(rng.randint(4, 12))) + "."

    def poor() -> str:
        # Made-up junk: one word over and over, with symbols and digits.
        return " ".join(rng.choices(["WIN$$", "4411!!", "click>>", "click>>"], k=rng.randint(30, 90)))

    texts = {i: good() if i % 3 else poor() for i in range(300)}
    item = prose(rng, 30)
    near = texts[1].split()
    near[-1] = "other"
    texts |= {1000: texts[1], 1001: " ".join(near), 1002: good() + " " + item + " " + good(), 1003: None, 1004: ""}
    rows = [(i, t, "en", f"source {i % 2}", "kept") for i, t in texts.items()]
    spark.createDataFrame([(i, 1 if i % 3 else 0, 0) for i in range(240)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([("a", item)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.createDataFrame(rows, DOCUMENTS)

    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.saved(stage(spark, docs, scratch))
        kept[name] = {r["doc_id"] for r in docs.collect()}
        assert docs.columns[:5] == ["doc_id", "text", "lang", "source", "_hit"]
    clean = {i for i in range(300) if i % 3}
    assert clean <= kept["quality"] and not kept["quality"] & set(range(0, 300, 3))
    # The null and the empty text are equal, so one of them goes too.
    assert kept["quality"] - kept["near_copies"] == {1000, 1001, 1004}
    assert kept["near_copies"] - kept["benchmarks"] == {1002}
    assert len(kept["mixing"]) > 0.6 * len(kept["benchmarks"]) and kept["mixing"] <= kept["benchmarks"]
    assert kept["shards"] == kept["mixing"]
