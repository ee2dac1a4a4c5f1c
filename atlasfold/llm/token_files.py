"""Binary files of token ids, compressed document by document.

A folder of token files holds a zstandard dictionary, trained on the serialized
ids of a sample of documents, and data files.  Each document is a zstandard
frame of its own under that dictionary, so short documents compress well and
any of them can be read without its neighbours.  A data file begins with its
index:

    8 bytes   magic
    8 bytes   length of the header, little-endian, as are all numbers
    header    JSON: number of the file, of documents and of ids, bytes an id takes, SHA-256 of the dictionary
    arrays    doc_id (int64), known (uint8; 0 where doc_id is null),
              n_tokens (int64), offset of each frame and of the last one's end (int64)
    frames    one per document

A zero byte may follow.  Files are numbered in ascending order of doc_id; null
ids come first, and rows with equal ids follow each other by length and content.
Null and empty texts hold the end id alone.
"""

from __future__ import annotations

import hashlib
import json
import re
from codecs import charmap_decode
from collections.abc import Iterator
from functools import lru_cache
from string import punctuation

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from atlasfold.llm.tables import saved, sized_for_join
from atlasfold.llm.token_counts import byte_symbols
from atlasfold.llm.vocabularies import Remembered, spaced_words
from atlasfold.llm.words import by_bytes

MAGIC = b"IDFILE1\n"
#: Bytes of compressed documents in one data file.
FILE_BYTES = 32 << 20
#: The dictionary is trained on the openings of so many documents, of so many characters each; its size in bytes.
SAMPLED_DOCUMENTS, SAMPLED_CHARACTERS, DICTIONARY_BYTES = 1000, 4096, 32 << 10

#: Words that byte-level vocabularies never cut before merging: Latin, Cyrillic, Chinese and Korean letters that every Unicode version has.
LETTERS = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏЀ-ҁ一-龥가-힣]+")
#: The symbols of such vocabularies by byte.
SYMBOLS = "".join(byte_symbols())


class TextEncoder:
    """Ids of whole texts as the tokenizers library gives them, without added special tokens."""

    def __init__(self, definition: str) -> None:
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        spec = json.loads(definition)
        self._special = [token["content"] for token in spec["added_tokens"]]
        cut = spec["pre_tokenizer"] or {}
        self._by_word = cut.get("type") == "ByteLevel" and not spec["normalizer"] and not cut["add_prefix_space"] and cut.get("use_regex", True)
        self.id_type = np.dtype("<u2" if self._tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self._merge = self._tokenizer.model.tokenize
        self._bytes = [i.to_bytes(self.id_type.itemsize, "little") for i in range(max(self._tokenizer.get_vocab().values()) + 1)]
        self._words = Remembered(self._word)

    def _word(self, word: str) -> bytes:
        if LETTERS.fullmatch(word):
            # There is nothing to cut, so the library's model alone gives the same ids in a third of the time.
            symbols = word.replace(" ", SYMBOLS[32]) if word.isascii() else charmap_decode(word.encode(), "strict", SYMBOLS)[0]
            return b"".join([self._bytes[token.id] for token in self._merge(symbols)])
        # A letter after a line feed and a mark after a letter begin a token, so words that differ in these share their ids.
        if word[:1] == "\n" and word[1:2].isalpha():
            return self._words["\n"] + self._words[word[1:]]
        stem = word.rstrip(punctuation)
        if stem != word and stem[-1:].isalpha():
            return self._words[stem] + self._words[word[len(stem) :]]
        return self._whole(word)

    def _whole(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, dtype=self.id_type).tobytes()

    def encode(self, text: str) -> bytes:
        """The ids as an array of ``id_type``."""
        if not self._by_word or any(token in text for token in self._special):
            return self._whole(text)
        return b"".join(map(self._words.__getitem__, spaced_words(text)))


@lru_cache(maxsize=1)
def _encoder(definition: str) -> TextEncoder:
    """One encoder per Python worker, so that its memory lasts from task to task."""
    return TextEncoder(definition)


def train_dictionary(samples: list[bytes]) -> bytes:
    """A shared dictionary; where the samples are too few to train on, the samples themselves."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:DICTIONARY_BYTES].ljust(8, b"\0")


def sampled_ids(documents: DataFrame, encoder: TextEncoder) -> list[bytes]:
    """Serialized ids of the openings of about ``SAMPLED_DOCUMENTS`` documents, chosen by a hash of doc_id."""
    one_in = documents.count() // SAMPLED_DOCUMENTS + 1
    chosen = documents.where(F.pmod(F.xxhash64("doc_id"), F.lit(one_in)) == 0).select(F.substring("text", 1, SAMPLED_CHARACTERS).alias("opening"))
    # The limit only matters where very many rows share a doc_id.
    return [encoder.encode(row["opening"] or "") for row in chosen.limit(4 * SAMPLED_DOCUMENTS).collect()]


def pack(number: int, rows: list[tuple[int | None, int, bytes]], dictionary_hash: str, id_bytes: int) -> bytes:
    """One data file of (doc_id, n_tokens, frame) rows."""
    ids, counts, frames = zip(*rows)
    header = {"number": number, "documents": len(rows), "ids": sum(counts), "id_bytes": id_bytes, "dictionary": dictionary_hash}
    head = json.dumps(header).encode()
    arrays = (
        np.array([i or 0 for i in ids], dtype="<i8"),
        np.array([i is not None for i in ids], dtype="u1"),
        np.array(counts, dtype="<i8"),
        np.cumsum([0, *map(len, frames)], dtype="<i8"),
    )
    return b"".join([MAGIC, len(head).to_bytes(8, "little"), head, *(a.tobytes() for a in arrays), *frames])


def read_header(content: memoryview | bytes) -> tuple[dict, int]:
    """The header of a data file, and where the arrays begin; 1 KB of the file is enough."""
    end = 16 + int.from_bytes(content[8:16], "little")
    return json.loads(bytes(content[16:end])), end


class TokenFile:
    """Random access to the documents of one data file held in memory or mapped from disk."""

    def __init__(self, content: memoryview | bytes) -> None:
        content = memoryview(content)
        if bytes(content[:8]) != MAGIC:
            raise ValueError("this is no file of token ids")
        self.header, at = read_header(content)
        n = self.header["documents"]
        found = []
        for kind, length in (("<i8", n), ("u1", n), ("<i8", n), ("<i8", n + 1)):
            found.append(np.frombuffer(content, dtype=kind, count=length, offset=at))
            at += found[-1].nbytes
        self.doc_ids, self.known, self.n_tokens, self._offsets = found
        self._frames = content[at:]

    def use(self, dictionary: bytes) -> TokenFile:
        """Read with this dictionary, after a check that the file was written with it."""
        if hashlib.sha256(dictionary).hexdigest() != self.header["dictionary"]:
            raise ValueError("the file was written with another dictionary")
        self._reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
        return self

    def ids(self, k: int) -> np.ndarray:
        """The ids of document ``k`` of the file."""
        frame = self._reader.decompress(self._frames[self._offsets[k] : self._offsets[k + 1]])
        return np.frombuffer(frame, dtype=f"<u{self.header['id_bytes']}")


def compressed_documents(documents: DataFrame, definition: str, dictionary: bytes, end_id: int) -> DataFrame:
    """doc_id, n_tokens and the zstandard frame of each document's ids, ``end_id`` last."""
    shared = documents.sparkSession.sparkContext.broadcast(definition)

    def compressed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        writer = zstandard.ZstdCompressor(level=1, dict_data=zstandard.ZstdCompressionDict(dictionary))
        end = np.array([end_id], dtype=encoder.id_type).tobytes()
        for batch in by_bytes(batches, limit=1 << 22):
            counts, frames = [], []
            for text in batch.column("text"):
                ids = encoder.encode(text.as_py() or "") + end
                counts.append(len(ids) // encoder.id_type.itemsize)
                frames.append(writer.compress(ids))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(frames, pa.binary())], ["doc_id", "n_tokens", "frame"])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(compressed, "doc_id long, n_tokens long, frame binary")


def _write_files(files: DataFrame, folder: str) -> None:
    """Each row's ``content`` becomes a file, with a zero byte after it."""
    files.select(F.col("content").cast("string").alias("value")).write.option("maxRecordsPerFile", 1).option("lineSep", "\0").text(folder)


def write_token_files(documents: DataFrame, folder: str, vocabulary: str, end_id: int = 0, file_bytes: int = FILE_BYTES) -> None:
    """Encode every text and write the folder.

    ``vocabulary`` is a JSON file of the tokenizers library that the calling
    process can read.  Texts are encoded once; only their compressed ids are
    sorted.
    """
    spark = documents.sparkSession
    with open(vocabulary, encoding="utf-8") as file:
        definition = file.read()
    encoder = TextEncoder(definition)
    dictionary = train_dictionary(sampled_ids(documents, encoder))
    digest, id_bytes = hashlib.sha256(dictionary).hexdigest(), encoder.id_type.itemsize

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, size = TaskContext.get().partitionId() << 20, [], 0
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                held.append(row)
                size += len(row[2]) + 25
                if size >= file_bytes:
                    yield pa.RecordBatch.from_arrays([pa.array([pack(number, held, digest, id_bytes)], pa.binary())], ["content"])
                    number, held, size = number + 1, [], 0
        if held:
            yield pa.RecordBatch.from_arrays([pa.array([pack(number, held, digest, id_bytes)], pa.binary())], ["content"])

    frames = saved(compressed_documents(documents, definition, dictionary, end_id))
    ordered = frames.repartitionByRange("doc_id", "n_tokens").sortWithinPartitions("doc_id", "n_tokens", "frame")
    _write_files(spark.createDataFrame([(bytearray(dictionary),)], "content binary"), f"{folder}/dictionary")
    _write_files(ordered.mapInArrow(packed, "content binary"), f"{folder}/data")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, start, n_tokens and ids of every document; ids are little-endian unsigned 32-bit integers.

    ``start`` counts the ids of all documents before it, over all files.
    """
    files = spark.read.format("binaryFile").load(f"{folder}/data").where("length > 1").select("content")
    dictionary = bytes(spark.read.format("binaryFile").load(f"{folder}/dictionary").where("length > 1").first()["content"][:-1])

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            headers = [read_header(content.as_py())[0] for content in batch.column("start")]
            columns = [[header[name] for header in headers] for name in ("number", "ids")]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["number", "n"])

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                file = TokenFile(content.as_buffer()).use(dictionary)
                first = np.concatenate([[0], np.cumsum(file.n_tokens)])
                pieces = np.flatnonzero(np.diff(first[:-1] >> 21, prepend=-1))
                for a, b in zip(pieces, [*pieces[1:], len(file.doc_ids)]):
                    ids = pa.array([file.ids(k).astype("<u4").tobytes() for k in range(a, b)], pa.binary())
                    known = pa.array(file.doc_ids[a:b], mask=file.known[a:b] == 0)
                    number = pa.array(np.full(b - a, file.header["number"]))
                    yield pa.RecordBatch.from_arrays([known, number, pa.array(first[a:b]), pa.array(file.n_tokens[a:b]), ids], ["doc_id", "number", "first", "n_tokens", "ids"])

    # One row per file.
    before = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    sizes = saved(files.select(F.substring("content", 1, 1024).alias("start")).mapInArrow(totals, "number long, n long"))
    sizes = saved(sizes.select("number", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")))
    rows = files.mapInArrow(documents, "doc_id long, number long, first long, n_tokens long, ids binary")
    return rows.join(sized_for_join(sizes), "number").select("doc_id", (F.col("before") + F.col("first")).alias("start"), "n_tokens", "ids")
