"""Aligning the tokens of two vocabularies over the same texts.

Both tokenizers cut a text, with a space before it, into tokens; A is a file of
the tokenizers library, B one of sentencepiece.  Where an A and a B token end
at the same byte, the two are linked, and a group of tokens that cover the same
bytes ends.  How often two ids are linked in the whole corpus tells which A id
stands for a B id.

The pairs are counted outside memory.  Each task turns its documents into runs:
the (pair, document) records of some documents, sorted by B id, then A id, and
compressed.  Runs are cut by a radix of the B id, so a part holds all pairs of
its B ids.  For each part, a heap merges the runs' counts, a bounded number of
runs at a time; the last merge meets all pairs of a B id one after another,
which gives the highest count of each.  The counts then flow back to the runs,
where they are summed per document.  Documents themselves are never grouped by
pair, so a pair that stands in every text costs one record a run.

Special tokens inside texts are plain text.  A document has no tokens, and
zeros for results, if its text is null or empty or if either side's tokens do
not give back its bytes, as with characters that B cannot tell from spaces.
"""

from __future__ import annotations

import hashlib
import heapq
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import accumulate, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from atlasfold.llm.tables import BROADCAST_BYTES, saved
from atlasfold.llm.token_counts import byte_symbols
from atlasfold.llm.vocabularies import Remembered, spaced_words
from atlasfold.llm.words import by_bytes

#: A pair is its B id times this number, plus its A id.
_SIDE = 1 << 32
#: Parts of every run; runs merged at once; text in one run.
PARTS, FAN_IN, RUN_BYTES = 64, 256, 8 << 20
_BLOCK = 1 << 13

DOCUMENT = "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
RUN = "run long, part int, pairs binary, records binary"


class Aligner:
    """Aligns words, each once."""

    def __init__(self, a_definition: str, b_model: bytes) -> None:
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self._a = Tokenizer.from_str(a_definition)
        self._a.encode_special_tokens = True
        value = {symbol: byte for byte, symbol in enumerate(byte_symbols())}
        self._a_bytes = {i: bytes(map(value.__getitem__, token)) for token, i in self._a.get_vocab().items() if set(token) <= value.keys()}
        self._b = SentencePieceProcessor(model_proto=b_model)
        ids = range(self._b.get_piece_size())
        self._b_bytes = [bytes([int(p[3:-1], 16)]) if self._b.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(ids, map(self._b.id_to_piece, ids))]
        self._space = self._b.piece_to_id("▁")
        self._words = Remembered(self._aligned)

    def _aligned(self, word: str) -> tuple[int, int, str, bytes] | None:
        """Numbers of A and B tokens, the groups as text, and the pair of each link as 64-bit integers, of a text that begins with a space or line feed."""
        a = self._a.encode(word, add_special_tokens=False).ids
        # The library puts a space before what it is given, but finds no token in an empty text.
        b = self._b.encode(word)[1:] if word[0] == "\n" else self._b.encode(word[1:]) or [self._space]
        parts_a, parts_b = list(map(self._a_bytes.__getitem__, a)), list(map(self._b_bytes.__getitem__, b))
        if not b"".join(parts_a) == b"".join(parts_b) == word.encode():
            return None
        ends_b = dict(zip(accumulate(map(len, parts_b)), range(1, len(b) + 1)))
        texts_a, texts_b = list(map(str, a)), list(map(str, b))
        pairs, groups, at_a, at_b, i = [], [], 0, 0, 0
        for end in accumulate(map(len, parts_a)):
            i += 1
            if end in ends_b:
                j = ends_b[end]
                pairs.append(b[j - 1] * _SIDE + a[i - 1])
                groups.append(f"{','.join(texts_a[at_a:i])}|{','.join(texts_b[at_b:j])}")
                at_a, at_b = i, j
        return len(a), len(b), ";".join(groups), array("q", pairs).tobytes()

    def align(self, text: str) -> tuple[int, int, str, np.ndarray]:
        """As for a word, over a whole text; no tokens where bytes are lost."""
        if text:
            words = [self._words[word] for word in spaced_words(" " + text)]
            if all(words):
                n_a, n_b, groups, pairs = zip(*words)
                return sum(n_a), sum(n_b), ";".join(groups), np.frombuffer(b"".join(pairs), dtype=np.int64)
        return 0, 0, "", np.zeros(0, dtype=np.int64)


@lru_cache(maxsize=1)
def _aligner(a_definition: str, b_model: bytes) -> Aligner:
    """One aligner per Python worker, so that its memory lasts from task to task."""
    return Aligner(a_definition, b_model)


def _packed(columns: Iterable[np.ndarray]) -> bytes:
    """Equally long columns of numbers as zstandard frames of ``_BLOCK`` rows, each after its length."""
    columns, writer, out = list(columns), zstandard.ZstdCompressor(level=3), []
    for at in range(0, len(columns[0]), _BLOCK):
        block = np.stack([c[at : at + _BLOCK] for c in columns]).astype("<i8")
        block[0, 1:] -= block[0, :-1].copy()  # small steps compress well
        frame = writer.compress(block.tobytes())
        out += [len(frame).to_bytes(4, "little"), frame]
    return b"".join(out)


def _blocks(packed: bytes, width: int) -> Iterator[np.ndarray]:
    reader, at = zstandard.ZstdDecompressor(), 0
    while at < len(packed):
        size = int.from_bytes(packed[at : at + 4], "little")
        block = np.frombuffer(reader.decompress(packed[at + 4 : at + 4 + size]), dtype="<i8").reshape(width, -1).copy()
        block[0] = np.cumsum(block[0])
        yield block
        at += 4 + size


def _unpacked(packed: bytes, width: int) -> np.ndarray:
    return np.concatenate([np.zeros((width, 0), dtype="<i8"), *_blocks(packed, width)], axis=1)


def merged_runs(runs: Iterable[bytes]) -> Iterator[tuple[int, int]]:
    """(pair, count) in order of pairs, from runs of the same; one block of each run is unpacked at a time."""
    opened = ((row for block in _blocks(run, 2) for row in zip(*block.tolist())) for run in runs)
    for pair, same in groupby(heapq.merge(*opened), key=itemgetter(0)):
        yield pair, sum(map(itemgetter(1), same))


def with_highest(counts: Iterable[tuple[int, int]]) -> Iterator[tuple[int, int, int]]:
    """(pair, count, whether no other pair of its B id counts more), from counts in order of pairs."""
    for _, same in groupby(counts, key=lambda row: row[0] // _SIDE):
        same = list(same)
        highest = max(map(itemgetter(1), same))
        yield from ((pair, count, count == highest) for pair, count in same)


def _runs(number: int, pairs: np.ndarray, rows: np.ndarray) -> pa.RecordBatch:
    """The records of one run, a row per part."""
    order = np.lexsort((rows, pairs))
    pairs, rows = pairs[order], rows[order]
    first = np.flatnonzero(np.concatenate([[True], (np.diff(pairs) != 0) | (np.diff(rows) != 0)]))
    times = np.diff([*first, len(pairs)])
    pairs, rows = pairs[first], rows[first]
    parts, out = pairs // _SIDE % PARTS, []
    for part in np.unique(parts):
        own, own_rows, own_times = (x[parts == part] for x in (pairs, rows, times))
        each = np.flatnonzero(np.diff(own, prepend=-1))
        out.append((number, part, _packed([own[each], np.add.reduceat(own_times, each)]), _packed([own, own_rows, own_times])))
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int32(), pa.binary(), pa.binary()))], ["run", "part", "pairs", "records"])


def aligned_documents(documents: DataFrame, a_path: str, b_path: str, run_bytes: int = RUN_BYTES) -> tuple[DataFrame, DataFrame]:
    """Rows of ``DOCUMENT`` and of ``RUN``; both vocabulary files are ones that the calling process can read."""
    with open(a_path, encoding="utf-8") as a_file, open(b_path, "rb") as b_file:
        shared = documents.sparkSession.sparkContext.broadcast((a_file.read(), b_file.read()))
    names = [field.split()[0] for field in f"{DOCUMENT}, {RUN}".split(", ")]
    types = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}
    schema = pa.schema([(name, types[field.split()[1]]) for name, field in zip(names, f"{DOCUMENT}, {RUN}".split(", "))])

    def filled(batch: pa.RecordBatch) -> pa.RecordBatch:
        columns = [batch.column(f.name) if f.name in batch.schema.names else pa.nulls(batch.num_rows, f.type) for f in schema]
        return pa.RecordBatch.from_arrays(columns, schema=schema)

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*shared.value)
        run = row = TaskContext.get().partitionId() << 32
        pairs, rows, size = [], [], 0
        for batch in by_bytes(batches, limit=min(run_bytes, 1 << 22)):
            out = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                n_a, n_b, groups, links = aligner.align(text.as_py() or "")
                digest = hashlib.sha256(groups.encode()).hexdigest() if n_a else ""
                out.append((row, doc_id, n_a, n_b, len(links), len(links), digest))
                pairs.append(links)
                rows.append(np.full(len(links), row, dtype=np.int64))
                row += 1
            yield filled(pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], names[:7]))
            size += batch.column("text").nbytes
            if size >= run_bytes:
                if sum(map(len, pairs)):
                    yield filled(_runs(run, np.concatenate(pairs), np.concatenate(rows)))
                run, pairs, rows, size = run + 1, [], [], 0
        if sum(map(len, pairs)):
            yield filled(_runs(run, np.concatenate(pairs), np.concatenate(rows)))

    found = saved(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(aligned, f"{DOCUMENT}, {RUN}"))
    return found.where("row is not null").select(*names[:7]), found.where("run is not null").select(*names[7:])


def pair_counts(runs: DataFrame, fan_in: int = FAN_IN) -> DataFrame:
    """part and ``counts``: its pairs, how often each is linked, and whether that is the most for its B id.

    Where a part has more than ``fan_in`` runs, groups of them merge into longer runs first.
    """

    def merge(last: bool):
        def merging(key: tuple, table: pa.Table) -> pa.Table:
            counts = merged_runs(run.as_py() for run in table.column("pairs"))
            columns = np.array(list(with_highest(counts) if last else counts), dtype=np.int64).T
            number = pa.array([table.column("run")[0].as_py() // fan_in], pa.int64())
            return pa.table([number, pa.array([key[0].as_py()], pa.int32()), pa.array([_packed(columns)], pa.binary())], ["run", "part", "pairs"])

        return merging

    schema = "run long, part int, pairs binary"
    # Runs get consecutive numbers; there is one row for each.
    order = saved(runs.select("run").distinct().select("run", (F.row_number().over(Window.orderBy("run")) - 1).cast("long").alias("k")))
    n = order.count()
    level = runs.select("run", "part", "pairs").join(order, "run").select(F.col("k").alias("run"), "part", "pairs")
    while n > fan_in:
        level = saved(level.groupBy("part", F.expr(f"run div {fan_in}")).applyInArrow(merge(False), schema))
        n = -(-n // fan_in)
    return saved(level.groupBy("part").applyInArrow(merge(True), schema).select("part", F.col("pairs").alias("counts")))


def document_sums(runs: DataFrame, counts: DataFrame) -> DataFrame:
    """row, n_best and count_sum: the links of each document whose pair counts most for its B id, and their counts added up."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for records, packed in zip(batch.column("records"), batch.column("counts")):
                pairs, rows, times = _unpacked(records.as_py(), 3)
                known, count, highest = _unpacked(packed.as_py(), 3)
                order, at = np.argsort(rows, kind="stable"), np.searchsorted(known, pairs)
                first = np.flatnonzero(np.diff(rows[order], prepend=-1))
                sums = [np.add.reduceat((times * values[at])[order], first) for values in (highest, count)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (rows[order][first], *sums)], ["row", "n_best", "count_sum"])

    size = counts.agg(F.sum(F.octet_length("counts"))).first()[0] or 0
    parts = F.broadcast(counts) if size <= BROADCAST_BYTES else counts
    sums = runs.select("part", "records").join(parts, "part").mapInArrow(summed, "row long, n_best long, count_sum long")
    return sums.groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))


def token_alignment(documents: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum and groups_sha256 of every document."""
    rows, runs = aligned_documents(documents, a_path, b_path)
    sums = document_sums(runs, pair_counts(runs))
    filled = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")]
    return rows.join(sums, "row", "left").select("doc_id", "n_a", "n_b", "n_groups", "n_links", *filled, "groups_sha256")
