"""Finding repeated substrings with sparse suffix arrays.

A suffix is kept where its first words have the lowest hash among 26 starts in
a row, so equal passages keep suffixes at the same words.  Any passage of 50
words holds one with 25 words to go.  Suffixes that begin with the same 25 words
meet in a task.  There they are sorted by the words that follow, and by the words
before them, read backwards.  Comparing neighbours in both orders tells how far
each match extends to the right and to the left.

Texts of fewer than 50 words, null and empty ones have no passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from atlasfold.llm.passages import PASSAGE_WORDS, Meeting, Method, document_passages, shared_passages
from atlasfold.llm.words import SHINGLE_WORDS, Words, minimisers, range_hashes, shingles

PREFIX = PASSAGE_WORDS // 2
#: Starts in a row of which one is kept.
STARTS = PASSAGE_WORDS - PREFIX + 1


def suffixes(words: Words) -> tuple[np.ndarray, ...]:
    """Row, key and first word of the suffixes kept, and how many words before and from it on can belong to a passage with it.

    The key hashes the first ``PREFIX`` words.
    """
    values, first = shingles(words)
    # Starts with fewer words to go are none.
    starts = np.maximum(np.diff(words.first) - PREFIX + 1, 0)
    row = np.repeat(np.arange(len(starts)), starts)
    edges = np.concatenate([[0], np.cumsum(starts)])
    inside = np.arange(edges[-1]) - edges[row]
    # In a run of one word, the keys differ once fewer than PREFIX words of it are left.
    chosen = minimisers(values[first[row] + inside], edges, STARTS, tail=PREFIX - SHINGLE_WORDS + 1)
    row, word = row[chosen], inside[chosen]
    at = words.first[row] + word
    reach = np.minimum(word, STARTS - 1), np.minimum(words.first[row + 1] - at, PASSAGE_WORDS)
    return row, range_hashes(words.hashes, at, at + PREFIX), word, *reach


def sorted_blocks(group: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort rows by group and values: the order, and how many values each row shares with the one before it (-1 in another group)."""
    columns = np.column_stack([group, values]).astype(">u4")
    order = np.argsort(columns.view(f"S{4 * columns.shape[1]}").ravel())
    own, last = columns[order[1:]], columns[order[:-1]]
    # Absent words are 0 and equal nothing.
    differ = (own != last) | (own == 0)
    differ[:, 0] = own[:, 0] != last[:, 0]
    agreed = np.where(differ.any(axis=1), differ.argmax(axis=1), columns.shape[1]) - 1
    return order, np.concatenate([[-1], agreed])


def suffix_meetings(group: np.ndarray, text: np.ndarray, highest: np.ndarray, values: np.ndarray) -> Iterator[Meeting]:
    """What suffixes of one group and of different texts share: row, first word, end, the other text.

    A suffix stands for all texts that have its surroundings, from ``text`` to
    ``highest``.  The other text is the lowest that has the words; for that text
    itself, the highest.
    """
    number = np.cumsum(np.concatenate([[1], group[1:] != group[:-1]]))
    left = STARTS - 1
    after, follows = sorted_blocks(number, values[:, left:])
    before, precedes = sorted_blocks(number, values[:, :left][:, ::-1])
    other, shared = np.zeros((2, len(text), STARTS), dtype=np.int64)
    blocks = np.empty((2, len(text)), dtype=np.int64)
    for k in range(STARTS):
        # Equal in k words before the suffix and in the rest of a passage from it on.
        blocks[0, after] = np.cumsum(follows < PASSAGE_WORDS - k)
        blocks[1, before] = np.cumsum(precedes < k)
        both = blocks[0] * (len(text) + 1) + blocks[1]
        order = np.argsort(both)
        begins = np.flatnonzero(np.concatenate([[True], np.diff(both[order]) != 0]))
        size = np.diff(np.append(begins, len(order)))
        lowest, last = np.minimum.reduceat(text[order], begins), np.maximum.reduceat(highest[order], begins)
        several = np.repeat((size > 1) & (lowest < last), size)
        lowest, last = np.repeat(lowest, size), np.repeat(last, size)
        shared[order, k] = several
        other[order, k] = np.where(text[order] == lowest, last, lowest)
    row, k = np.nonzero(shared)
    if not len(row):
        return
    partner = other[row, k]
    opens = np.concatenate([[True], (np.diff(row) != 0) | (np.diff(k) != 1) | (np.diff(partner) != 0)])
    first = np.flatnonzero(opens)
    last = np.append(first[1:], len(row)) - 1
    yield row[first], left - k[last], left + PASSAGE_WORDS - k[first], partner[first]


METHOD = Method(lambda words: (words.hashes, words.first), suffixes, suffix_meetings, STARTS - 1, PASSAGE_WORDS, PASSAGE_WORDS)


def repeated_passages(documents: DataFrame) -> DataFrame:
    """(doc_id, first_word, end_word, other_doc_id): passages of 50 words or more that stand in other documents too."""
    return document_passages(documents, shared_passages(documents, METHOD))
