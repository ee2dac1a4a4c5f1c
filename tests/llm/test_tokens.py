"""Token files and the alignment of two vocabularies against the libraries and plain Python."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest

from atlasfold.llm import alignment, token_files
from tests.llm.helpers import prose

DOCUMENTS = "doc_id long, text string"
#: Pieces of made-up texts that are hard to cut into words.
PARTS = [" ", "  ", "\n", "\t", "　", "\x1f", "\x00", "▁", "a", "Word", "é", "中文", "12", "'s", "'", "!?", "<|endoftext|>", "<|end", "</s>", "\U0001f600"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    some = ["".join(rng.choices(PARTS, k=rng.randint(1, 12))) for _ in range(600)]
    return [None, "", " ", "ab" * 20_000, *some, *(prose(rng, 40) for _ in range(100)), *(["the same text, three times"] * 3)]


@pytest.fixture(scope="module")
def vocabularies():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def test_token_files_give_back_all_ids(spark, scratch, texts, vocabularies):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(vocabularies[0])
    rows = list(enumerate(texts)) + [(7, "another text under an id that is taken")]
    random.Random(1).shuffle(rows)
    documents = spark.createDataFrame([(i, t, t) for i, t in rows], f"{DOCUMENTS}, ids string").repartition(5)
    token_files.write_token_files(documents, scratch, vocabularies[0], file_bytes=4000)
    got = sorted(token_files.read_token_files(spark, scratch).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in got] == sorted(i for i, _ in rows)
    want = {(i, tuple([*library.encode(t or "", add_special_tokens=False).ids, 0])) for i, t in rows}
    start = 0
    for r in got:
        ids = tuple(np.frombuffer(r["ids"], dtype="<u4").tolist())
        assert (r["doc_id"], ids) in want and r["n_tokens"] == len(ids) and r["start"] == start
        start += len(ids)
    assert len(got) == len(rows)


def test_token_files_without_rows_and_ids(spark, scratch, vocabularies):
    token_files.write_token_files(spark.createDataFrame([], DOCUMENTS), f"{scratch}/none", vocabularies[0])
    assert token_files.read_token_files(spark, f"{scratch}/none").count() == 0
    token_files.write_token_files(spark.createDataFrame([(None, "a b"), (-3, None)], DOCUMENTS), f"{scratch}/two", vocabularies[0])
    got = token_files.read_token_files(spark, f"{scratch}/two").orderBy("start").collect()
    assert [(r["doc_id"], r["start"], r["n_tokens"]) for r in got] == [(None, 0, 3), (-3, 3, 1)]


def test_only_words_that_need_cutting_are_cut(vocabularies):
    with open(vocabularies[0], encoding="utf-8") as file:
        encoder = token_files.TextEncoder(file.read())
    whole, cut = encoder._whole, []
    encoder._whole = lambda text: cut.append(text) or whole(text)
    text = "Plain words, größer!\nЕщё слова; 中文 한국어***"
    assert encoder.encode(text) == whole(text)
    assert cut and not any(character.isalpha() for part in cut for character in part)

    letters = [c for c in map(chr, range(0xD800)) if token_files.LETTERS.fullmatch(c)]
    text = " ".join(f"{c} a{c}b{c}" for c in letters)
    assert len(letters) > 30_000 and encoder.encode(text) == whole(text)


def test_token_file_refuses_another_dictionary():
    content = token_files.pack(0, [(1, 0, b"")], hashlib.sha256(b"one").hexdigest(), 2)
    with pytest.raises(ValueError, match="another dictionary"):
        token_files.TokenFile(content).use(b"two")


def aligned(text, a, a_bytes, b, b_bytes):
    """The tokens' ends over a whole text, found without cutting it into words."""
    whole = (" " + (text or "")).encode()
    ids_a, ids_b = a.encode(whole.decode(), add_special_tokens=False).ids, b.encode(text or "")
    if not text or b"".join(a_bytes[i] for i in ids_a) != whole or b"".join(b_bytes[i] for i in ids_b) != whole:
        return 0, 0, "", []
    ends = []
    for ids, of in ((ids_a, a_bytes), (ids_b, b_bytes)):
        at, found = 0, {}
        for k, i in enumerate(ids):
            at += len(of[i])
            found[at] = k
        ends.append(found)
    groups, links, i, j = [], [], 0, 0
    for end in sorted(ends[0].keys() & ends[1].keys()):
        k, m = ends[0][end] + 1, ends[1][end] + 1
        groups.append(",".join(map(str, ids_a[i:k])) + "|" + ",".join(map(str, ids_b[j:m])))
        links.append((ids_b[m - 1], ids_a[k - 1]))
        i, j = k, m
    return len(ids_a), len(ids_b), ";".join(groups), links


def test_alignment(spark, texts, vocabularies):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer, decoders

    a, b = Tokenizer.from_file(vocabularies[0]), SentencePieceProcessor(model_file=vocabularies[1])
    a.encode_special_tokens = True
    value = {symbol: byte for byte, symbol in enumerate(alignment.byte_symbols())}
    a_bytes = {i: bytes(value[c] for c in t) for t, i in a.get_vocab().items() if t != "<|endoftext|>"}
    assert decoders.ByteLevel().decode([a.id_to_token(262)]).encode() == a_bytes[262]
    pieces = [b.id_to_piece(i) for i in range(b.get_piece_size())]
    b_bytes = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]

    rows = [aligned(t, a, a_bytes, b, b_bytes) for t in texts]
    counts = Counter(link for row in rows for link in row[3])
    highest = {}
    for (of_b, _), n in counts.items():
        highest[of_b] = max(highest.get(of_b, 0), n)
    want = [
        (i, n_a, n_b, len(links), len(links), sum(counts[x] == highest[x[0]] for x in links), sum(counts[x] for x in links),
         hashlib.sha256(groups.encode()).hexdigest() if n_a else "")
        for i, (n_a, n_b, groups, links) in enumerate(rows)
    ]
    assert sum(r[1] == 0 for r in want) > 10 and sum(r[5] < r[4] for r in want) > 10
    documents = spark.createDataFrame(list(enumerate(texts)), DOCUMENTS).repartition(4)
    got = alignment.token_alignment(documents, *vocabularies)
    assert sorted(map(tuple, got.collect())) == want

    # More runs than merge at once.
    found, runs = alignment.aligned_documents(documents, *vocabularies, run_bytes=1000)
    assert runs.select("run").distinct().count() > 9
    several = alignment.document_sums(runs, alignment.pair_counts(runs, fan_in=3)).join(found, "row")
    sums = {r["doc_id"]: (r["n_best"], r["count_sum"]) for r in several.collect()}
    assert all(sums.get(r[0], (0, 0)) == r[5:7] for r in want)


def test_alignment_of_empty_tables(spark, vocabularies):
    assert alignment.token_alignment(spark.createDataFrame([], DOCUMENTS), *vocabularies).count() == 0
    got = alignment.token_alignment(spark.createDataFrame([(None, None)], DOCUMENTS), *vocabularies).first()
    assert tuple(got) == (None, 0, 0, 0, 0, 0, 0, "")
