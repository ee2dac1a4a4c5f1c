"""The other corpus operators against brute force, libraries, round trips and held-out labels."""

from __future__ import annotations

import base64
import hashlib
import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from atlasfold.llm import decontamination, mixing, neighbours, quality, queries, sharding, token_counts, warc
from atlasfold.llm.tables import saved
from atlasfold.operators.util import checkpoint_dir
from tests.llm.helpers import prose, words

DOCUMENTS = "doc_id long, text string, lang string, source string, topic string"


def test_contamination_report(spark):
    rng = random.Random(1)
    items = [(1, prose(rng, 30)), (2, prose(rng, 4)), (3, None), (4, "?!"), (10, prose(rng, 12)), (10, prose(rng, 12))]
    texts = [prose(rng, 50), None, "", items[1][1].upper(), items[0][1] + " " + items[0][1]]
    texts += [prose(rng, 9) + " -- " + " ".join(items[k][1].split()[:11]) + ". " + prose(rng, 5) for k in (0, 4, 5)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(3, texts[3])]
    windows = [(i, w[k : k + 10]) for i, t in items if (w := words(t)) for k in range(max(1, len(w) - 9))]
    want = []
    for doc_id, text in rows:
        w, hit, found = words(text), set(), set()
        for item, window in windows:
            for k in range(len(w)):
                if w[k : k + len(window)] == window:
                    hit.update(range(k, k + len(window)))
                    found.add(str(item))
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        want.append((doc_id, len(w), len(hit), len(found), digest, bool(hit)))
    documents, benchmark = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    got = [tuple(r) for r in decontamination.contamination_report(documents, benchmark).collect()]
    assert sorted(got) == sorted(want)
    clean = {r["doc_id"] for r in decontamination.remove_documents(documents, benchmark).collect()}
    assert clean == {r[0] for r in want if not r[5]}
    cut = {r["doc_id"]: r["text"] for r in decontamination.remove_spans(documents, benchmark).collect()}
    assert cut[0] == texts[0] and cut[1] is None and all(len(words(cut[r[0]])) == r[1] - r[2] for r in want)


def test_token_counts_match_the_library(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    rng = random.Random(2)
    parts = [" ", "  ", "\n", "\t", "　", "\x1f", "a", "Word", "é", "中文", "12", "'s", "'", "!?", "<|endoftext|>", "<|end", "\U0001f600"]
    texts = [None, "", "ab" * 20_000, *("".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(2000))]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r for r in token_counts.with_token_counts(df, path).collect()}
    for i, text in enumerate(texts):
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        assert (got[i]["n_tokens"], got[i]["n_bytes"], got[i]["over_limit"]) == (n, len((text or "").encode()), n > 1024), text


def test_samples_meet_their_targets(spark):
    rng = random.Random(3)
    rows = [(i, prose(rng, 20), rng.choice(["en", "en", "fr", None]), rng.choice("aaaab"), None) for i in range(4000)]
    df = spark.createDataFrame([*rows, (None, None, None, None, None)], DOCUMENTS)
    cells = saved(mixing.token_cells(df))
    targets = {d: saved(mixing.tempered_targets(cells, d, 0.5)) for d in mixing.DIMENSIONS}
    raked = saved(mixing.rake(cells, targets))
    total = raked.agg(F.sum("expected")).first()[0]
    for d, rows in targets.items():
        got = dict(raked.groupBy(d).agg(F.sum("expected") / total).collect())
        assert all(math.isclose(got[v], share, abs_tol=0.01) for v, share in rows.collect())
    drawn = mixing.drawn(df, raked)
    sampled = drawn.where("sampled").groupBy("source").count().collect()
    expected = dict(drawn.groupBy("source").agg(F.sum("probability")).collect())
    assert all(abs(n - expected[s]) < 5 * math.sqrt(expected[s]) + 1 for s, n in sampled)
    assert mixing.sample_to_targets(df).columns == df.columns
    assert mixing.sample_to_targets(df.limit(0)).count() == 0


def test_packing():
    rng = random.Random(4)
    sizes = sorted((rng.randint(1, 400) for _ in range(300)), reverse=True)
    capacity, room, plain = 1000, [], []
    for size in sizes:
        fits = min(((r, i) for i, r in enumerate(room) if r >= size), default=None)
        if fits is None:
            room.append(capacity)
            fits = (capacity, len(room) - 1)
        room[fits[1]] -= size
        plain.append(fits[1])
    assert sharding.best_fit_decreasing(sizes, capacity) == plain
    loads = np.bincount(sharding.pack_into(sizes, 8), weights=sizes)
    assert len(loads) == 8 and loads.max() - loads.min() <= 0.01 * loads.mean()
    assert sharding.pack_into([90, 3, 2, 1], 3) == [0, 1, 2, 2]


def test_shards_keep_equal_texts_together(spark):
    rng = random.Random(5)
    texts = [prose(rng, rng.randint(1, 60)) for _ in range(400)]
    rows = [(i, t) for i, t in enumerate(texts + texts[:50] + [None, "", None])]
    df = spark.createDataFrame([*rows, rows[7]], "doc_id long, text string").repartition(6)
    got = sharding.shard_slots(df, 8).collect()
    assert len(got) == len(rows) + 1
    text = dict(rows)
    assert len({(text[r["doc_id"]] or "", r["shard"]) for r in got}) == len({t or "" for t in text.values()})
    for shard in range(8):
        slots = sorted(r["slot"] for r in got if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    loads = np.bincount([r["shard"] for r in got], weights=[r["size"] for r in got])
    assert loads.max() - loads.min() < 0.05 * loads.mean()
    assert sharding.shard_slots(df.limit(0), 8).count() == 0
    assert sharding.with_shard(df.withColumn("shard", F.lit("old")), 8).columns == ["doc_id", "text", "shard"]


@pytest.mark.parametrize("shards_a_task", [3, 1000])
def test_fixed_capacity_holds(spark, monkeypatch, shards_a_task):
    monkeypatch.setattr(sharding, "RANGE_SHARDS", shards_a_task)
    rng = random.Random(15)
    texts = [f"{i:03}" + "x" * rng.choice([6, 6, 20, 43]) for i in range(300)] + ["y" * 150, "999"] + ["998"] * 9
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = sharding.with_shard(df, capacity=100).collect()
    loads, groups = {}, {}
    for r in got:
        loads[r["shard"]] = loads.get(r["shard"], 0) + len(r["text"]) + 1
        groups.setdefault(r["text"], set()).add(r["shard"])
    assert len(got) == len(texts) and all(len(s) == 1 for s in groups.values())
    assert {s for s, load in loads.items() if load > 100} == groups["y" * 150]
    assert sorted(loads) == list(range(len(loads)))
    equal = sharding.with_shard(df, 7).groupBy("shard").count().collect()
    assert sorted(r["shard"] for r in equal) == list(range(7))


def test_archives_round_trip(spark):
    pages = [(1, "http://a", "<p>x</p>"), (2, None, "<p>x</p>"), (9, "http://b\r\nX: 1", "é\r\n\r\nWARC/1.1"), (3, "u", None), (4, "u", ""), (5, "u", "z" * 300_000), (None, "n", "q")]
    df = spark.createDataFrame([*pages, pages[2]], "page_id long, url string, html string")
    folder = f"{checkpoint_dir(spark)}/warc-test-{os.urandom(4).hex()}"
    warc.write_archives(warc.with_originals(df), f"{folder}/a", archive_bytes=50)
    warc.normalise_archives(spark, f"{folder}/a", f"{folder}/b")
    got = {r["page_id"]: r for r in warc.read_archives(spark, f"{folder}/b").collect()}
    refers = {1: 2, 3: 4}
    for page_id, _, html in pages:
        payload, row = (html or "").encode(), got[page_id]
        assert row["payload_bytes"] == len(payload) and row["refers_to"] == refers.get(page_id)
        assert row["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert row["payload"] == (None if page_id in refers else payload)
    assert warc.archived_pages(df, folder).count() == 8
    assert warc.archived_pages(df.limit(0), folder).count() == 0


def test_neighbours(spark):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(3000, 16)).round(3)
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(5000, None), (5100, [0.0] * 16), (5200, [float("nan")] * 16), (5300, [None] * 16), (5400, [1.0]), (None, [1.0] * 16), rows[7]]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = {}
    for r in neighbours.nearest(df, F.col("id") % 100 == 0).collect():
        got.setdefault(r["query_id"], {})[r["id"]] = r["score"]
    assert set(got) == set(range(0, 3000, 100))
    hits = 0
    for q, found in got.items():
        distance = np.sqrt(((x - x[q]) ** 2).sum(axis=1))
        hits += len(set(np.argsort(distance)[1:11]) & set(found))
        assert len(found) == 10 and all(math.isclose(distance[i], s) for i, s in found.items())
    assert hits >= 0.9 * 10 * len(got)
    few = neighbours.nearest(df.where("vec_id < 4"), F.col("id") == 0).collect()
    assert [r["rank"] for r in few] == [1, 2, 3]
    assert neighbours.nearest(df.limit(0), F.col("id") == 0).count() == 0


def test_quality_of_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = queries.document_quality(spark, folder)
    right = scored.where("held_out").join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col("quality")).cast("double")))
    assert right.first()[0] > 0.97


def test_quality_of_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, "a"), (None, "b c d"), (4, "word " * 50_000)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 0), (2, 0), (3, None), (4, 1), (4, 0)], "doc_id long, quality int")
    assert quality.keep_good(df, labels, threshold=0.0).count() == 5
    assert quality.with_statistics(df.limit(0)).count() == 0


@pytest.mark.parametrize("name", ["mixed_documents", "contaminated_documents", "document_tokens", "document_shards", "near_duplicate_documents"])
def test_jobs_return_every_document(spark, data_root, name):
    folder = f"{data_root}/odd"
    assert getattr(queries, name)(spark, folder).count() == spark.read.parquet(f"{folder}/documents.parquet").count()
