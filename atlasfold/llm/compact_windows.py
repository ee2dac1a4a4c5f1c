"""Finding near-duplicate passages with compact windows.

Hash every five-word shingle of a text.  All stretches whose lowest hash stands
at the same shingle share that part of their signature; they lie between the
nearest lower hashes on either side, which a Cartesian tree of the hashes
gives.  One compact window (left, lowest, right) stands for all of them, and a
text has few that hold a passage of 50 words.

Windows of different texts with the same lowest hash are joined.  Where the two
intervals hold stretches of 50 words that share enough shingles, both are near
duplicates.  Several hash functions make sure that a pair of stretches at the
threshold, which agree on one with its probability, meet at least once.

Texts of fewer than 50 words, null and empty ones have no passages.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from atlasfold.llm.passages import PASSAGE_WORDS, Meeting, Method, passage_classes
from atlasfold.llm.words import SHINGLE_WORDS, Words, minimisers, mix, shingles

SIMILARITY = 0.8
#: Pairs of stretches at the threshold are missed with a probability of (1 - SIMILARITY) ** HASHES, under 1 %.
HASHES = 3
WIDTH = PASSAGE_WORDS - SHINGLE_WORDS + 1
#: Of two stretches of WIDTH shingles with this many in common, the Jaccard similarity is SIMILARITY.
COMMON = math.ceil(2 * SIMILARITY / (1 + SIMILARITY) * WIDTH)
#: Of so many shingles of a stretch, each near copy has one.
RARE = WIDTH - COMMON + 1
#: Pairs of windows compared at a time.
PAIRS = 20_000
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def tree_limits(values: np.ndarray, places: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each of the ``places``, in order, the range around it in its row that has no lower value.

    The places must hold all minima of stretches of some width.  An ancestor in
    the Cartesian tree spans more than its descendants, so it is among them.
    """
    row = np.searchsorted(first, places, side="right") - 1
    left, right = first[row].tolist(), first[row + 1].tolist()
    stack: list[int] = []
    order, value, rows = places.tolist(), values[places].tolist(), row.tolist()
    for i in range(len(order)):
        while stack and (rows[stack[-1]] != rows[i] or value[stack[-1]] > value[i]):
            last = stack.pop()
            if rows[last] == rows[i]:
                right[last] = order[i]
        if stack:
            left[i] = left[stack[-1]] if value[stack[-1]] == value[i] else order[stack[-1]] + 1
        stack.append(i)
    return np.array(left, dtype=np.int64), np.array(right, dtype=np.int64)


def windows(words: Words) -> tuple[np.ndarray, ...]:
    """Row, key and place of the lowest shingle of every compact window of at least ``WIDTH`` shingles, and its reach.

    The reach to either side is as far as stretches of ``WIDTH`` shingles around the lowest one go.
    """
    values, first = shingles(words)
    found = []
    for seed in range(HASHES):
        hashes = mix(values, seed + 1)
        lowest = minimisers(hashes, first, WIDTH)
        left, right = tree_limits(hashes, lowest, first)
        row = np.searchsorted(first, lowest, side="right") - 1
        reach = np.minimum(lowest - left, WIDTH - 1), np.minimum(right - lowest, WIDTH)
        found.append((row, hashes[lowest], lowest - first[row], *reach))
    return tuple(np.concatenate(c) for c in zip(*found))


def near_stretches(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Which stretches of ``WIDTH`` shingles of each window have ``COMMON`` of them in the other window."""
    shared = np.zeros(one.shape, dtype=bool)
    # By columns, few enough windows at a time to stay in a processor's cache.
    for k in range(0, len(one), 1024):
        columns, others = (np.ascontiguousarray(x[k : k + 1024].T) for x in (one, two))
        for place, column in enumerate(columns):
            shared[k : k + 1024, place] = (others == column).any(axis=0)
    return _enough(shared & (one != 0), one)


def _enough(shared: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The stretches of ``WIDTH`` values, none of them absent, of which ``COMMON`` are shared."""
    shared, there = (np.cumsum(np.pad(x, ((0, 0), (1, 0))), axis=1, dtype=np.int16) for x in (shared, values != 0))
    return (shared[:, WIDTH:] - shared[:, :-WIDTH] >= COMMON) & (there[:, WIDTH:] - there[:, :-WIDTH] == WIDTH)


def near_meetings(group: np.ndarray, text: np.ndarray, highest: np.ndarray, values: np.ndarray) -> Iterator[Meeting]:
    """What windows of one group and of different texts share: row, first value, end, the other text.

    A window stands for all texts that have it, from ``text`` to ``highest``.

    A stretch can have a near copy only if other texts of its group have
    ``COMMON`` of its shingles, and of any ``RARE`` of its shingles a near copy
    has at least one.  So each window meets all those that have one of the
    rarest shingles of a stretch.

    Near texts are linked, directly or through others of the group.  So windows
    meet only while their texts are not linked yet.  Those that have a stretch
    word for word in common are kin; each meets the first of its kin first.
    Then windows with a stretch that has no near copy yet meet the others, the
    ones with the most common content first, until none is left to meet.
    """
    number = np.cumsum(np.concatenate([[0], group[1:] != group[:-1]]))
    rows = np.arange(len(group))
    while True:
        order, begins, counts = _postings(number[rows], values[rows])
        owner = rows[order // values.shape[1]]
        several = np.minimum.reduceat(text[owner], begins) != np.maximum.reduceat(highest[owner], begins)
        posting = np.empty(len(order), dtype=np.int64)
        posting[order] = np.repeat(np.arange(len(begins)), counts)
        posting = posting.reshape(len(rows), -1)
        open_ = _enough(several[posting] & (values[rows] != 0), values[rows])
        some = open_.any(axis=1)
        if some.all():
            break
        rows = rows[some]
        if not len(rows):
            return
    frequency = np.where(several, counts, 0)[posting] * (values[rows] != 0)
    members = order // values.shape[1]
    central = np.argsort(np.lexsort((text[rows], -frequency.sum(axis=1))))
    members = members[np.lexsort((central[members], np.repeat(np.arange(len(begins)), counts)))]
    probes = []
    for start in range(open_.shape[1]):
        own = np.flatnonzero(open_[:, start])
        rarest = np.argpartition(frequency[own, start : start + WIDTH], RARE - 1, axis=1)[:, :RARE] + start
        found = np.repeat(own, RARE) * len(begins) + posting[own[:, None], rarest].ravel()
        probes.append(np.unique(found))
    row, probed = np.divmod(np.unique(np.concatenate(probes)), len(begins))
    row, probed = row[several[probed]], probed[several[probed]]

    texts, linked = np.unique(text[rows], return_inverse=True)
    root = list(range(len(texts)))

    def top(a: int) -> int:
        while root[a] != a:
            root[a] = a = root[root[a]]
        return a

    def shared(one: np.ndarray, two: np.ndarray, links: bool) -> Iterator[Meeting]:
        """What pairs of windows share, where it links their texts or is the first near copy of a stretch.

        With ``links``, pairs of texts that are linked by now do not meet.
        """
        nonlocal linked
        differ = np.minimum(text[rows[one]], text[rows[two]]) != np.maximum(highest[rows[one]], highest[rows[two]])
        one, two = one[differ & (one != two)], two[differ & (one != two)]
        while len(one):
            if links:
                apart = linked[one] != linked[two]
                one, two = one[apart], two[apart]
            a, b, one, two = one[:PAIRS], two[:PAIRS], one[PAIRS:], two[PAIRS:]
            there, back = near_stretches(values[rows[a]], values[rows[b]]), near_stretches(values[rows[b]], values[rows[a]])
            both = there.any(axis=1) & back.any(axis=1)
            a, b, there, back = a[both], b[both], there[both], back[both]
            joins = np.zeros(len(a), dtype=bool)
            for k in np.unique(linked[a] * len(root) + linked[b], return_index=True)[1].tolist():
                low, high = sorted((top(int(linked[a[k]])), top(int(linked[b[k]]))))
                root[high], joins[k] = low, low != high
            if joins.any():
                linked = np.array([top(k) for k in range(len(root))])[linked]
            for a, b, near, new in ((a, b, there, joins), (b, a, back, np.zeros_like(joins))):
                pair, start = np.nonzero(near & open_[a])
                new[pair[np.unique(a[pair] * near.shape[1] + start, return_index=True)[1]]] = True
                open_[a[pair], start] = False
                a, b, near = a[new], b[new], near[new]
                other = np.where(text[rows[b]] != text[rows[a]], text[rows[b]], highest[rows[b]])
                # Else only this text has the other window, and further texts have this one: known as equal.
                other = np.where(other != text[rows[a]], other, highest[rows[a]])
                yield rows[a], near.argmax(axis=1), near.shape[1] - near[:, ::-1].argmax(axis=1) + WIDTH - 1, other

    kin, first = _kin(number[rows], values[rows])
    yield from shared(np.arange(len(rows)), first, links=True)
    # Of two windows that are not kin, the one whose kin come later looks for the other.
    lists = np.repeat(np.arange(len(begins)), counts) * len(rows)
    earlier = np.argsort(lists + kin[members])
    n = np.searchsorted((lists + kin[members])[earlier], probed * len(rows) + kin[row]) - begins[probed]
    parts = np.cumsum(n)[np.searchsorted(row, row)] // PAIRS
    for part in np.split(np.arange(len(row)), np.flatnonzero(np.diff(parts)) + 1):
        at = np.arange(n[part].sum()) - np.repeat(np.cumsum(n[part]) - n[part], n[part])
        two = members[earlier[np.repeat(begins[probed[part]], n[part]) + at]]
        yield from shared(*np.divmod(np.unique(np.repeat(row[part], n[part]) * len(rows) + two), len(rows)), links=True)
    low, high = 0, 1
    while len(row):
        # Members number ``low`` to ``high`` of each list, a part at a time.
        n = np.minimum(counts[probed], high) - low
        edges = np.cumsum(n)
        for part in np.split(np.arange(len(row)), np.flatnonzero(np.diff(edges // PAIRS)) + 1):
            part = part[open_[row[part]].any(axis=1)]
            one = np.repeat(row[part], n[part])
            at = np.arange(len(one)) - np.repeat(np.cumsum(n[part]) - n[part], n[part])
            two = members[np.repeat(begins[probed[part]] + low, n[part]) + at]
            pairs = np.unique(np.minimum(one, two) * len(rows) + np.maximum(one, two))
            yield from shared(*np.divmod(pairs, len(rows)), links=False)
        left = open_[row].any(axis=1) & (counts[probed] > high)
        row, probed = row[left], probed[left]
        low, high = high, 2 * high + 1


def _kin(number: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each window's kin, those of its group with one same stretch, as a number; and the first window that has this stretch.

    Of its stretches, a window takes the one that most windows have.
    """
    stretch = np.repeat(mix(number.astype(np.uint64))[:, None], values.shape[1] - WIDTH + 1, axis=1)
    for k in range(WIDTH):
        stretch = stretch * _FACTOR + values[:, k : k + stretch.shape[1]]
    gaps = np.cumsum(np.pad(values == 0, ((0, 0), (1, 0))), axis=1, dtype=np.int16)
    row, start = np.nonzero(gaps[:, WIDTH:] == gaps[:, :-WIDTH])
    _, first, same, counts = np.unique(stretch[row, start], return_index=True, return_inverse=True, return_counts=True)
    own = np.lexsort((same, -counts[same], row))
    own = same[own[np.unique(row[own], return_index=True)[1]]]
    return np.unique(own, return_inverse=True)[1], row[first[own]]


def _postings(number: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The flat places of all values, ordered by group and value, and where each list of equal ones begins and its length."""
    flat = ((number.astype(np.uint64) << np.uint64(32))[:, None] | values).ravel()
    order = np.argsort(flat)
    flat = flat[order]
    begins = np.flatnonzero(np.concatenate([[True], flat[1:] != flat[:-1]]))
    return order, begins, np.diff(np.append(begins, len(flat)))


METHOD = Method(shingles, windows, near_meetings, WIDTH - 1, WIDTH, WIDTH)


def near_duplicate_passages(documents: DataFrame) -> DataFrame:
    """(doc_id, first_word, end_word, class_id): passages of 50 words or more with near copies in other documents.

    Documents linked by near copies, directly or through others, have the same class_id, the lowest doc_id among them.
    """
    return passage_classes(documents, METHOD)
