"""Near-duplicate texts and repeated passages against brute force, on made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from atlasfold.llm import chosen_path, compact_windows, passages, sparse_suffixes
from atlasfold.llm.words import split_words
from tests.llm.helpers import prose, shingles, words

SCHEMA = "doc_id long, text string, extra string, shard string"


def _near_copy(rng: random.Random, text: str, edits: int) -> str:
    w = text.split()
    for _ in range(edits):
        w[rng.randrange(len(w))] = prose(rng, 1) + "x"
    return " ".join(w)


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(5)
    base, passage = prose(rng, 200), prose(rng, 70)
    texts = [base] + [_near_copy(rng, base, rng.randint(1, 4)) for _ in range(40)]
    texts += [prose(rng, 60) + " " + passage + ", " + prose(rng, 80) for _ in range(5)]
    texts += [prose(rng, rng.randint(1, 300)) for _ in range(60)]
    texts += [texts[60]] * 4 + [None, None, "", "...", "one two", "One, two!", "one two", "spam " * 90, "spam " * 70 + "end"]
    rows = [(i, t, None, "x") for i, t in enumerate(texts)]
    rows += [rows[3], (None, prose(rng, 90), "y", None)]
    return rows, spark.createDataFrame(rows, SCHEMA).repartition(5)


def _classes(rows):
    texts = sorted({r[1] or "" for r in rows})
    sets = [shingles(t) for t in texts]
    root, links = list(range(len(texts))), [0] * len(texts)

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and len(a & b) >= 0.8 * len(a | b):
                links[i] += 1
                links[j] += 1
                root[find(i)] = find(j)
    number = {t: i for i, t in enumerate(texts)}
    members = {}
    for doc_id, text, *_ in rows:
        members.setdefault(find(number[text or ""]), []).append(doc_id)
    lowest = {r: min((d for d in ids if d is not None), default=None) for r, ids in members.items()}
    return sorted(((d, lowest[find(number[t or ""])], links[number[t or ""]]) for d, t, *_ in rows), key=str)


@pytest.mark.parametrize("block", [256, 4])
def test_classes_and_links(corpus, block):
    rows, df = corpus
    found = chosen_path.document_classes(df, block=block, missed=1e-6).select("doc_id", "class_id", "n_links").collect()
    assert sorted((tuple(r) for r in found), key=str) == _classes(rows)


def test_one_document_of_each_class_stays(corpus):
    rows, df = corpus
    kept = chosen_path.keep_one_of_each(df, missed=1e-6)
    assert kept.columns == df.columns
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == sorted({str(c) for _, c, _ in _classes(rows)})


def _repeated(rows, size=50):
    where, texts = {}, [words(r[1]) for r in rows]
    for i, w in enumerate(texts):
        for k in range(len(w) - size + 1):
            where.setdefault(tuple(w[k : k + size]), set()).add(i)
    covered = {}
    for i, w in enumerate(texts):
        for k in range(len(w) - size + 1):
            if len(where[tuple(w[k : k + size])]) > 1:
                covered.setdefault(rows[i][0], set()).update(range(k, k + size))
    return covered


def _covered(df):
    found = {}
    for r in df.collect():
        found.setdefault(r["doc_id"], set()).update(range(r["first_word"], r["end_word"]))
    return found


def test_repeated_passages(corpus):
    rows, df = corpus
    assert _covered(sparse_suffixes.repeated_passages(df)) == _repeated(rows)


def _shared_words(texts):
    """Words in stretches of 50 that two texts share, found through the suffixes kept."""
    split, method = split_words(pa.array(texts)), sparse_suffixes.METHOD
    row, key, word, before, after = method.seeds(split)
    order = np.argsort(key, kind="stable")
    row, key, word, before, after = (x[order] for x in (row, key, word, before, after))
    around = passages.surroundings(*method.values(split), row, (word << 16) | (before << 8) | after, method)
    covered = {}
    for rows, start, end, others in method.meetings(key, row, row, around):
        assert (row[rows] != others).all()
        for r, first, last in zip(rows, start, end):
            at = int(word[r]) - method.left
            covered.setdefault(int(row[r]), set()).update(range(at + int(first), at + int(last)))
    return covered


def test_passages_that_begin_or_end_in_a_run_of_one_word():
    rng = random.Random(4)
    for _ in range(60):
        middle = prose(rng, rng.randint(1, 30))
        texts = [
            f"{prose(rng, 9)} {'x ' * rng.randint(1, 90)} {middle} {'y ' * rng.randint(1, 90)} {prose(rng, 30)}" for _ in range(2)
        ]
        assert _shared_words(texts) == _repeated([(i, t) for i, t in enumerate(texts)])
    texts = ["x " * n + middle_end for n, middle_end in ((40, "a b c d e f g h i j k l " + prose(rng, 40)), (45, "a b c d e f g h i j k l " + prose(rng, 40)))]
    assert {r: min(c) for r, c in _shared_words(texts).items()} == {0: 0, 1: 5}


def test_near_duplicate_passages(corpus):
    rows, df = corpus
    found, exact = _covered(compact_windows.near_duplicate_passages(df)), _repeated(rows)
    assert all(span <= found[doc] for doc, span in exact.items())
    alone = set(range(46, 106)) - set(exact)
    assert not alone & set(found)


def test_differently_edited_copies_of_a_passage(spark):
    rng = random.Random(8)
    passage = prose(rng, 60).split()
    copies = [passage] + [[*passage[:k], f"edited{k}", *passage[k + 1 :]] for k in range(20, 40)]
    rng.shuffle(copies)
    rows = [(i, f"{prose(rng, 80)} {' '.join(c)} {prose(rng, 80)}", None, "x") for i, c in enumerate(copies)]
    found = _covered(compact_windows.near_duplicate_passages(spark.createDataFrame(rows, SCHEMA)))
    assert all(set(range(85, 135)) <= found.get(i, set()) for i in range(len(rows)))


def test_windows_meet_all_near_ones():
    rng = np.random.default_rng(3)
    width, n = 2 * compact_windows.WIDTH - 1, 240
    originals = rng.integers(1, 1 << 32, (4, width), dtype=np.uint32)
    values = originals[rng.integers(0, 4, n)]
    values[:, 40:48] = originals[0, 40:48]
    for row in range(n):
        for at in rng.integers(0, width, rng.integers(0, 4)):
            values[row, at : at + 5] = rng.integers(1, 1 << 32, len(values[row, at : at + 5]), dtype=np.uint32)
    text, group = rng.integers(0, 200, n), np.sort(rng.integers(0, 3, n))
    expected, found = np.zeros((2, n, compact_windows.WIDTH), dtype=bool)
    for a in range(n):
        others = np.flatnonzero((group == group[a]) & (text != text[a]))
        one = np.repeat(values[a : a + 1], len(others), axis=0)
        there, back = compact_windows.near_stretches(one, values[others]), compact_windows.near_stretches(values[others], one)
        expected[a] = there[back.any(axis=1)].any(axis=0)
    for rows, start, end, others in compact_windows.near_meetings(group, text, text, values):
        assert (text[rows] != others).all()
        for row, first, last in zip(rows, start, end - compact_windows.WIDTH):
            found[row, first : last + 1] = True
    assert expected.any() and not expected.all()
    assert (found >= expected).all()
    assert (found.any(axis=1) == expected.any(axis=1)).all()


def _lowest_linked(n, links):
    """For each of ``n`` nodes, the lowest that links lead to."""
    lowest = list(range(n))
    while True:
        before = list(lowest)
        for a, b in links:
            lowest[a] = lowest[b] = min(lowest[a], lowest[b])
        if lowest == before:
            return lowest


def test_near_windows_are_linked_directly_or_through_others():
    rng = np.random.default_rng(9)
    width, n = 2 * compact_windows.WIDTH - 1, 150
    values = rng.integers(1, 1 << 32, (3, width), dtype=np.uint32)[np.arange(n) % 3]
    for row in range(n):
        values[row, rng.integers(0, width, rng.integers(1, 12))] = rng.integers(1, 1 << 32, dtype=np.uint32)
    values[:, compact_windows.WIDTH - 1] = 7
    text, one_group = np.arange(n), np.zeros(n, dtype=np.int64)
    links = [(r, o) for rows, _, _, others in compact_windows.near_meetings(one_group, text, text, values) for r, o in zip(rows.tolist(), others.tolist())]
    near = []
    for a in range(n):
        others = np.arange(a)
        one = np.repeat(values[a : a + 1], a, axis=0)
        both = compact_windows.near_stretches(one, values[others]).any(axis=1) & compact_windows.near_stretches(values[others], one).any(axis=1)
        near += [(a, b) for b in np.flatnonzero(both).tolist()]
    assert set(links) <= set(near) | {(b, a) for a, b in near}
    assert _lowest_linked(n, links) == _lowest_linked(n, near)
    # Each pair of near windows would be far more.
    assert len(near) > 1000 and len(links) < 6 * n


def test_every_edited_copy_is_in_one_class(spark):
    # The method may miss a pair at the threshold, with a probability under 1 %; it misses none of these texts.
    rng = random.Random(16)
    passage, other = prose(rng, 60).split(), prose(rng, 60)
    copies = [[*passage[:30], f"edited{k}", *passage[31:]] for k in range(5)] + [[other]] * 2
    rows = [(i, f"{prose(rng, 80)} {' '.join(c)} {prose(rng, 80)}", None, "x") for i, c in enumerate(copies)]
    found = compact_windows.near_duplicate_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r["doc_id"], r["class_id"]) for r in found) == [(0, 0), (1, 0), (2, 0), (3, 0), (4, 0), (5, 5), (6, 5)]


def test_all_parts_of_a_key_meet(spark):
    rows = spark.range(40).selectExpr("id", "7L as key", "if(id < 30, 5, 1) as parts")
    joined = rows.select("id", "parts", F.explode(passages.part_pairs("key", "parts", F.xxhash64("id"))).alias("group"))
    met = {}
    for r in joined.collect():
        met.setdefault(r["group"], set()).add(r["id"])
    assert all(any({a, b} <= ids for ids in met.values()) for a in range(30) for b in range(a))


def test_many_texts_with_one_key(spark, monkeypatch):
    monkeypatch.setattr(passages, "GROUP_SEEDS", 4)
    rng = random.Random(6)
    header, bodies = prose(rng, 30), [prose(rng, 30).split() for _ in range(12)]
    texts = [f"{header} {' '.join(b)} {prose(rng, 60)}" for b in bodies for _ in range(2)]
    df = spark.createDataFrame([(i, t, None, "x") for i, t in enumerate(texts)], SCHEMA)
    expected = _repeated(list(enumerate(texts)))
    for find in (sparse_suffixes.repeated_passages, compact_windows.near_duplicate_passages):
        found = _covered(find(df))
        assert all(span <= found.get(doc, set()) for doc, span in expected.items())


def test_links_to_several_texts_stay(spark):
    rng = random.Random(7)
    p, q = prose(rng, 60), prose(rng, 60)
    a, b, c = f"{p} {prose(rng, 20)}", f"{q} {prose(rng, 20)}", f"{p} {q}"
    df = spark.createDataFrame([(i, t, None, "x") for i, t in enumerate([a, b, b, c, c])], SCHEMA)
    found = {tuple(r) for r in sparse_suffixes.repeated_passages(df).select("doc_id", "first_word", "end_word", "other_doc_id").collect()}
    assert found == {
        (0, 0, 60, 3), (1, 0, 60, 3), (2, 0, 60, 3), (1, 0, 80, 2), (2, 0, 80, 1),
        (3, 0, 60, 0), (3, 60, 120, 1), (4, 0, 60, 0), (4, 60, 120, 1), (3, 0, 120, 4), (4, 0, 120, 3),
    }


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert chosen_path.document_classes(empty).count() == 0
    assert sparse_suffixes.repeated_passages(empty).count() == 0
    assert compact_windows.near_duplicate_passages(empty).count() == 0


def test_near_passage_at_two_places_of_a_text(spark):
    rng = random.Random(12)
    passage = prose(rng, 300)
    edited = passage.split()
    for k in range(20, 300, 40):
        edited[k] = "edited"
    twice = " ".join([prose(rng, 30), passage, prose(rng, 30), passage, prose(rng, 30)])
    documents = spark.createDataFrame([(1, twice), (2, " ".join([prose(rng, 40), *edited]))], "doc_id long, text string")
    found = [r for r in compact_windows.near_duplicate_passages(documents).collect() if r["doc_id"] == 1]
    covered = {word for r in found for word in range(r["first_word"], r["end_word"])}
    assert len(covered & {*range(30, 330)}) > 290 and len(covered & {*range(360, 660)}) > 290
