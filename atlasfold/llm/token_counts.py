"""Counting the tokens of a byte-pair vocabulary without producing them.

A text is cut into chunks that never share a token.  Within a chunk the
neighbouring symbols of lowest rank merge first: the pairs wait in a heap, the
symbols form a linked list, and every merge takes one from the count.  The
count of a chunk seen before comes from a memory of bounded size.

Special tokens that the vocabulary file declares count as one token each
where their text occurs.  Null and empty texts have no tokens.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Splits words, numbers, marks and white space as byte-level vocabularies of this kind define it.
CHUNKS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: White space that a split at single spaces would get wrong.
UNEVEN_SPACE = regex.compile(r" (?=\s|\Z)")
MEMORY = 400_000


def byte_symbols() -> list[str]:
    """The character that stands for each byte: printable ones for themselves, the rest from U+0100 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


def read_merges(path: str) -> tuple[list[tuple[str, str]], list[str]]:
    """The merges, in rank order, and the special tokens of a byte-level BPE file in JSON."""
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
    return merges, [t["content"] for t in spec["added_tokens"]]


class Remembered(dict):
    """Values of a function by argument; forgets all once it holds ``MEMORY`` of them."""

    def __init__(self, function: Callable[[str], int]) -> None:
        self._function = function

    def __missing__(self, key: str) -> int:
        if len(self) >= MEMORY:
            self.clear()
        value = self[key] = self._function(key)
        return value


class TokenCounter:
    """Counts tokens of texts under one list of merges."""

    def __init__(self, merges: list[tuple[str, str]], special: list[str]) -> None:
        self._ranks = {tuple(pair): rank for rank, pair in enumerate(merges)}
        self._symbols = byte_symbols()
        self._special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None
        self._chunks = Remembered(self._merged)
        # A space before a word always begins a chunk, so a word's count is the same wherever it stands.
        self._words = Remembered(lambda word: self._all_chunks(" " + word))

    def count(self, text: str) -> int:
        if self._special is None:
            return self._plain(text)
        parts = self._special.split(text)
        return len(parts) - 1 + sum(map(self._plain, parts))

    def _plain(self, text: str) -> int:
        if UNEVEN_SPACE.search(text):
            return self._all_chunks(text)
        first, *words = text.split(" ")
        return self._all_chunks(first) + sum(map(self._words.__getitem__, words))

    def _all_chunks(self, text: str) -> int:
        return sum(map(self._chunks.__getitem__, CHUNKS.findall(text)))

    def _merged(self, chunk: str) -> int:
        """Initial symbols minus merges."""
        symbols = [self._symbols[b] for b in chunk.encode("utf-8", "replace")]
        ranks, count = self._ranks, len(symbols)
        before, after = list(range(-1, count - 1)), list(range(1, count + 1))
        heap = []
        for i in range(count - 1):
            rank = ranks.get((symbols[i], symbols[i + 1]))
            if rank is not None:
                heap.append((rank, i, symbols[i], symbols[i + 1]))
        heapq.heapify(heap)
        end, left = count, count
        while heap:
            _, i, a, b = heapq.heappop(heap)
            j = after[i]
            if symbols[i] != a or j >= end or symbols[j] != b:
                continue  # a merge nearby has changed this pair
            symbols[i], symbols[j] = a + b, ""
            left -= 1
            after[i] = k = after[j]
            if k < end:
                before[k] = i
                rank = ranks.get((symbols[i], symbols[k]))
                if rank is not None:
                    heapq.heappush(heap, (rank, i, symbols[i], symbols[k]))
            h = before[i]
            if h >= 0:
                rank = ranks.get((symbols[h], symbols[i]))
                if rank is not None:
                    heapq.heappush(heap, (rank, h, symbols[h], symbols[i]))
        return left


@lru_cache(maxsize=1)
def _counter(vocabulary: str) -> TokenCounter:
    """One counter per Python worker, so that its memory lasts from task to task."""
    return TokenCounter(*json.loads(vocabulary))


def with_token_counts(documents: DataFrame, vocabulary: str, limit: int = 1024) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit of every document; ``vocabulary`` is a file the calling process can read."""
    shared = documents.sparkSession.sparkContext.broadcast(json.dumps(read_merges(vocabulary)))

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = _counter(shared.value)
        for texts in batches:
            yield texts.map(counter.count)

    text = F.coalesce("text", F.lit(""))
    counted = documents.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), tokens(text).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
