"""Words and shingles of Arrow text columns as arrays of 64-bit hashes.

A word is a run of ASCII letters, digits and non-ASCII characters; A-Z count
as a-z.  In UTF-8 every byte of a non-ASCII character is at least 0x80, so the
split works on bytes, for a whole batch of texts at once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
BLOCK_BYTES = 1 << 19

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_WORD = np.zeros(256, dtype=bool)
_IS_WORD[48:58] = _IS_WORD[65:91] = _IS_WORD[97:123] = _IS_WORD[128:] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spread 64-bit values evenly; each seed gives another order of the same values."""
    x = x + np.uint64((seed * 0xD1342543DE82EF95 + 0x9E3779B97F4A7C15) % (1 << 64))
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@dataclass
class Words:
    """All words of a batch.  Row i has the words ``first[i]`` to ``first[i + 1]``; start and end are bytes in its text."""

    hashes: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray

    def rows(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes in one array, and the offset at which each text begins (and the last ends)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8), offsets


def split_words(column: pa.Array) -> Words:
    data, offsets = text_bytes(column)
    begins = np.unique(offsets[:-1])
    found = []
    at, stop = int(offsets[0]), int(offsets[-1])
    while at < stop:
        to = min(at + BLOCK_BYTES, stop)
        while to < stop and _IS_WORD[data[to - 1]] and _IS_WORD[data[to]]:
            gap = np.flatnonzero(~_IS_WORD[data[to : to + BLOCK_BYTES]])
            to = to + int(gap[0]) if len(gap) else min(to + BLOCK_BYTES, stop)
        found.append(_block(data[at:to], begins[(begins >= at) & (begins < to)] - at, at))
        at = to
    hashes, start, end = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, t) for t in ("u8", "i8", "i8"))
    first = np.searchsorted(start, offsets)
    base = np.repeat(offsets[:-1], np.diff(first))
    return Words(hashes, first, start - base, end - base)


def _block(data: np.ndarray, begins: np.ndarray, at: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = _IS_WORD[data]
    opens, closes = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    opens[begins] = inside[1:-1][begins]
    closes[begins[begins > 0] - 1] = inside[1:-1][begins[begins > 0] - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    # A polynomial over the whole block; the difference of two sums is one word's value.
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((_LOWER[data].astype(np.uint64) + np.uint64(1)) * _powers(_BASE, len(data)), out=sums[1:])
    hashes = mix((sums[end] - sums[start]) * _powers(_INVERSE, len(data))[start])
    return hashes, start + at, end + at


_POWERS: dict[int, np.ndarray] = {}


def _powers(base: np.uint64, n: int) -> np.ndarray:
    known = _POWERS.get(int(base))
    if known is None or len(known) < n:
        known = np.full(max(n, BLOCK_BYTES), base, dtype=np.uint64)
        known[0] = 1
        np.cumprod(known, out=known)
        if n <= BLOCK_BYTES:
            _POWERS[int(base)] = known
    return known[:n]


def shingles(words: Words, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size`` consecutive words, and each row's first shingle.

    Row i has the shingles ``first[i]`` to ``first[i + 1]``.  A row of fewer
    words, but not none, has one shingle of all its words.
    """
    counts = np.diff(words.first)
    n = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    first = np.concatenate([[0], np.cumsum(n)])
    padded = np.concatenate([words.hashes, np.zeros(size, dtype=np.uint64)])
    value = padded[: len(words.hashes)].copy()
    for k in range(1, size):
        value *= _BASE
        value += padded[k : k + len(value)]
    for row in np.flatnonzero((counts > 0) & (counts < size)):
        own = words.hashes[words.first[row] : words.first[row + 1]]
        value[words.first[row]] = np.bitwise_xor.reduce(mix(own + np.arange(len(own), dtype=np.uint64), len(own)))
    keep = np.ones(len(value), dtype=bool)
    for back in range(1, size):
        keep[(words.first[1:] - back)[counts > back]] = False
    return mix(value[keep]), first


def range_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of the values from each ``start`` up to its ``end``, the same wherever they stand."""
    found = np.zeros(len(start), dtype=np.uint64)
    length = end - start
    for k in range(int(length.max(initial=0))):
        found = np.where(k < length, found * _BASE + values[np.minimum(start + k, len(values) - 1)], found)
    return mix(found)


def by_bytes(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = 1 << 24) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices of whole rows with at most ``limit`` bytes of text (or one longer row)."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(column))
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1)
            yield batch.slice(at, to - at)
            at = to


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, enough: int = 1 << 24) -> Iterator[pa.Table]:
    """Tables that hold all rows of each of their keys, from batches sorted by ``key``."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows == 0:
            continue
        keys = batch.column(key).to_numpy()
        ends = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        if held and held[-1].column(key)[-1].as_py() != keys[0]:
            ends = np.concatenate([[0], ends])
        if len(ends) and sum(b.nbytes for b in held) + batch.nbytes >= enough:
            held.append(batch.slice(0, ends[-1]))
            yield pa.Table.from_batches(held)
            held, batch = [], batch.slice(ends[-1])
        held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def cut_groups(table: pa.Table, key: str, column: str = "text", limit: int = 1 << 22) -> Iterator[pa.Table]:
    """Cut a table of whole groups into ones with about ``limit`` bytes of text, or one larger group."""
    keys = table.column(key).to_numpy()
    starts = np.concatenate([[0], np.flatnonzero(np.diff(keys)) + 1])
    _, offsets = text_bytes(table.column(column))
    part = (offsets[starts] - offsets[0]) // limit
    edges = [0, *starts[np.flatnonzero(np.diff(part)) + 1], table.num_rows]
    for a, b in zip(edges[:-1], edges[1:]):
        yield table.slice(a, b - a)


def minimisers(values: np.ndarray, first: np.ndarray, width: int, tail: int = 1) -> np.ndarray:
    """The places that hold the lowest value of any ``width`` consecutive ones within a row, all of them among equals.

    Where one value follows itself over and over, only the first of the run, its
    last ``tail`` ones and every ``width``-th count, so that each stretch keeps one.
    """
    if len(values) < width:
        return np.zeros(0, dtype=np.int64)
    lowest = _sliding(np.minimum, values, width)
    for end in first[1:-1]:
        lowest[max(0, end - width + 1) : end] = 0
    # A place is lowest somewhere if the highest of these minima, over the stretches that hold it, is its own value.
    edge = np.zeros(width - 1, dtype=np.uint64)
    found = _sliding(np.maximum, np.concatenate([edge, lowest, edge]), width) == values
    opens = np.concatenate([[True], values[1:] != values[:-1]])
    opens[first[:-1][first[:-1] < len(values)]] = True
    begins = np.flatnonzero(opens)
    places = np.flatnonzero(found)
    run = np.searchsorted(begins, places, side="right")
    ends = np.append(begins, len(values))[run]
    return places[((places - begins[run - 1]) % width == 0) | (ends - places <= tail)]


def _sliding(best: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``best`` of every ``width`` consecutive values."""
    found, covered = values, 1
    while 2 * covered <= width:
        found, covered = best(found[:-covered], found[covered:]), 2 * covered
    return best(found[: len(values) - width + 1], found[width - covered :]) if covered < width else found.copy()
