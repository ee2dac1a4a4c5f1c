"""Conversations that begin alike, as a trie of their turns.

A node stands for a sequence of turns that some conversation begins with, and
its members are the conversations that do.  A model that reads all members
needs the node's last turn only once, so each node tells how many words sharing
it saves in its subtree.

Conversations are range-partitioned by their turns, so that each shard holds a
stretch of the trie in order.  Within a shard a double-array trie is packed: a
node is a slot, and its child over turn t stands at ``base[slot] + t`` if
``check`` names the slot there.  Walking all sequences through it, one turn at
a time, gives the slots whose values are summed.  Only nodes on a shard's first
and last path can continue in other shards.  Their sums are merged globally,
less what two neighbouring shards both counted of the path they share.  Equal
conversations may fill many shards.

Turns of one conversation are ordered by ``turn``, null first; turns of equal
number follow an arbitrary but fixed order.  Null roles and texts count as
empty.  Rows without conv_id belong to no conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from atlasfold.llm.tables import saved, sized_for_join
from atlasfold.llm.words import mix

#: Turns in one shard.
SHARD_TURNS = 1 << 20
#: A word is a run of anything but these characters.
WORD = "[^\\x20\\x09-\\x0D]+"
NODES = "node long, parent long, depth long, conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"
#: ``open`` marks nodes that other shards may hold too; ``ends`` has their members' ids, ``ends_sha256`` the other nodes' hash.
_PARTS = f"{NODES}, parent_conv_id long, open boolean, parent_open boolean, ends binary, ends_sha256 string"
#: One row per shard: the nodes on its first path; those on its last one, and the words from the root to each.
_BORDERS = "shard long, first array<long>, last array<long>, words array<long>"
_ROOT = np.uint64(0x5851F42D4C957F2D)


def conversation_paths(conversations: DataFrame) -> DataFrame:
    """conv_id, ``turns``: a hash of each turn in order, and ``words``: the number of words of each."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turn = F.struct("turn", F.xxhash64(role, text).alias("key"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
    ordered = conversations.where("conv_id is not null").groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list(turn)).alias("t"))
    return ordered.select("conv_id", F.col("t.key").alias("turns"), F.col("t.words").alias("words"))


class DoubleArrayTrie:
    """A trie over sequences of turn ids 0, 1, 2, ..., filled one depth after another."""

    def __init__(self) -> None:
        # Slot 0 is the root; a check of -1 marks a free slot.
        self.base, self.check = np.zeros(1, dtype=np.int64), np.full(1, -2, dtype=np.int64)
        self._tried = 0

    def _grow(self, size: int) -> None:
        more = max(size, 2 * len(self.check)) - len(self.check)
        if size > len(self.check):
            self.base = np.append(self.base, np.zeros(more, dtype=np.int64))
            self.check = np.append(self.check, np.full(more, -1, dtype=np.int64))

    def add_children(self, parents: np.ndarray, turns: np.ndarray) -> None:
        """One child for each (parent, turn), sorted and distinct; no parent may have children yet."""
        first = np.flatnonzero(np.diff(parents, prepend=-1))
        size = np.diff([*first, len(parents)])
        for at, n in zip(first[size > 1].tolist(), size[size > 1].tolist()):
            self._place(int(parents[at]), turns[at : at + n])
        # An only child fits into any free slot.
        only = first[size == 1]
        self._grow(len(self.check) + max(0, len(only) - np.count_nonzero(self.check == -1)))
        free = np.flatnonzero(self.check == -1)[: len(only)]
        self.base[parents[only]] = free - turns[only]
        self.check[free] = parents[only]

    def _place(self, parent: int, turns: np.ndarray, width: int = 4096) -> None:
        """Take the first place, from where the last one was found, at which the slots of all children are free."""
        offsets = turns - turns[0]
        while True:
            self._grow(self._tried + width + int(offsets[-1]))
            starts = self._tried + np.flatnonzero(self.check[self._tried : self._tried + width] == -1)
            for offset in offsets[1:]:
                starts = starts[self.check[starts + offset] == -1]
                if not len(starts):
                    break
            else:
                if len(starts):
                    break
            self._tried += width
        self.base[parent] = starts[0] - turns[0]
        self.check[starts[0] + offsets] = parent

    def children(self, slots: np.ndarray, turns: np.ndarray) -> np.ndarray:
        """The slots that lie one turn further."""
        found = self.base[slots] + turns
        if not (self.check[found] == slots).all():
            raise KeyError("a sequence is not in the trie")
        return found


def shard_columns(number: int, conv_ids: np.ndarray, size: np.ndarray, turns: np.ndarray, words: np.ndarray) -> tuple[dict, dict]:
    """Columns of ``_PARTS`` and ``_BORDERS`` for conversations in order of their turns, which lie end to end."""
    trie, begin = DoubleArrayTrie(), np.cumsum(size) - size
    kinds, kind_of = np.unique(turns, return_inverse=True)
    on = np.arange(len(size))
    at, key = np.zeros(len(size), dtype=np.int64), np.full(len(size), _ROOT)
    # For each depth: its slots, their parents, keys and words; and which conversations reach which slot.
    levels, reached = [tuple(x.copy() for x in (at[:1], at[:0], key[:1], at[:1]))], [(at.copy(), on)]
    while len(on := on[size[on] >= len(levels)]):
        place = begin[on] + len(levels) - 1
        pairs, one = np.unique(at[on] * len(kinds) + kind_of[place], return_index=True)
        parents, own = np.divmod(pairs, len(kinds))
        trie.add_children(parents, own)
        at[on] = trie.children(at[on], kind_of[place])
        key[on] = mix(key[on] * np.uint64(31) + turns[place].astype(np.uint64))
        levels.append((at[on][one], parents, key[on][one], words[place][one]))
        reached.append((at[on], on))

    slots, parents, keys, own_words = (np.concatenate(c) for c in zip(*levels))
    passed, who = (np.concatenate(c) for c in zip(*reached))
    n = len(trie.check)
    convs, children = np.bincount(passed, minlength=n), np.bincount(parents, minlength=n)
    least, key_of, words_of = np.full(n, np.iinfo(np.int64).max), np.zeros(n, dtype=np.int64), np.zeros(n, dtype=np.int64)
    np.minimum.at(least, passed, conv_ids[who])
    key_of[slots], words_of[slots] = keys.view(np.int64), own_words
    saved_words, leaves = (convs - 1) * words_of, (children == 0).astype(np.int64)
    for below, above, _, _ in levels[:0:-1]:
        np.add.at(saved_words, above, saved_words[below])
        np.add.at(leaves, above, leaves[below])

    first, last = (np.concatenate([s[w == k] for s, w in reached]) for k in (0, len(size) - 1))
    shared = np.zeros(n, dtype=bool)
    shared[first] = shared[last] = True
    order = np.lexsort((conv_ids, at))
    edges = np.flatnonzero(np.diff(at[order], prepend=-1, append=n))
    ends = {int(at[order[a]]): ",".join(map(str, conv_ids[order[a:b]].tolist())).encode() for a, b in zip(edges[:-1], edges[1:])}
    is_open, above = shared[slots], np.concatenate([[0], parents])
    no_parent = np.arange(len(slots)) == 0
    parts = {
        "node": key_of[slots],
        "parent": pa.array(key_of[above], mask=no_parent),
        "depth": np.repeat(np.arange(len(levels)), [len(level[0]) for level in levels]),
        "conv_id": least[slots],
        "n_convs": convs[slots],
        "n_children": children[slots],
        "n_leaves": leaves[slots],
        "saved_tokens": saved_words[slots],
        "parent_conv_id": pa.array(least[above], mask=no_parent),
        "open": is_open,
        "parent_open": shared[above] & ~no_parent,
        "ends": [ends.get(slot) if o else None for slot, o in zip(slots.tolist(), is_open)],
        "ends_sha256": [None if o else hashlib.sha256(ends.get(slot, b"")).hexdigest() for slot, o in zip(slots.tolist(), is_open)],
        "shard": np.full(len(slots), number),
    }
    borders = {"shard": [number], "first": [key_of[first]], "last": [key_of[last]], "words": [np.cumsum(words_of[last])]}
    return parts, borders


def _shards(paths: DataFrame, shard_turns: int) -> DataFrame:
    """Rows of ``_PARTS`` with their shard, and rows of ``_BORDERS``, where ``node`` is null."""
    types = {"long": pa.int64(), "boolean": pa.bool_(), "binary": pa.binary(), "string": pa.string(), "array<long>": pa.list_(pa.int64())}
    columns = f"{_PARTS}, {_BORDERS}"
    schema = pa.schema([(name, types[kind]) for name, kind in map(str.split, columns.split(", "))])

    def batch_of(found: dict) -> pa.RecordBatch:
        n = len(found["shard"])
        return pa.RecordBatch.from_arrays([pa.array(found[f.name], f.type) if f.name in found else pa.nulls(n, f.type) for f in schema], schema=schema)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, turns = TaskContext.get().partitionId() << 32, [], 0

        def shard() -> Iterator[pa.RecordBatch]:
            rows = pa.Table.from_batches(held).combine_chunks()
            lists = [rows.column(c).combine_chunks() for c in ("turns", "words")]
            size = lists[0].value_lengths().to_numpy().astype(np.int64)
            yield from map(batch_of, shard_columns(number, rows.column("conv_id").to_numpy(), size, *(x.flatten().to_numpy() for x in lists)))

        for batch in batches:
            ends = np.cumsum(batch.column("turns").value_lengths().to_numpy())
            at = 0
            while at < batch.num_rows:
                before = ends[at - 1] if at else 0
                to = max(at + 1, int(np.searchsorted(ends, before + shard_turns - turns, side="right")))
                held.append(batch.slice(at, to - at))
                turns, at = turns + ends[to - 1] - before, to
                if turns >= shard_turns or at < batch.num_rows:
                    yield from shard()
                    number, held, turns = number + 1, [], 0
        if held:
            yield from shard()

    ordered = paths.repartitionByRange("turns", "conv_id").sortWithinPartitions("turns", "conv_id")
    return ordered.mapInArrow(packed, columns)


def _counted_twice(borders: DataFrame) -> DataFrame:
    """For each path that neighbouring shards share, what both have counted of its nodes, as numbers to add."""
    # One row per shard.
    before = Window.orderBy("shard")
    pairs = borders.select("first", F.lag("last").over(before).alias("last"), F.lag("words").over(before).alias("words")).where("last is not null")
    # Nodes are known by the hash of all their turns, so paths that part never meet again.
    same = F.zip_with("first", "last", lambda a, b: F.coalesce(a == b, F.lit(False)))
    pairs = pairs.withColumn("shared", F.size(F.filter(same, lambda x: x)))
    path = pairs.select("last", "words", "shared", F.posexplode(F.slice("last", F.lit(1), F.col("shared"))).alias("d", "node"))

    def words_to(i: Column) -> Column:
        return F.when(i >= 0, F.get("words", i)).otherwise(0)

    return path.select(
        "node",
        F.when(F.col("d") < F.col("shared") - 1, -1).otherwise(0).alias("n_children"),
        # A last path that the next shard goes on with, or repeats, has not ended.
        F.when(F.col("shared") == F.size("last"), -1).otherwise(0).alias("n_leaves"),
        (words_to(F.col("shared") - 1) - words_to(F.col("d") - 1)).alias("saved_tokens"),
    )


def _joined_digests(ends: DataFrame) -> DataFrame:
    """node and the hash of its ``ends``, joined in order of shards; one piece is held at a time."""

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, digest = None, None
        for batch in batches:
            done = []
            for node, piece in zip(batch.column("node").to_pylist(), batch.column("ends")):
                if node == last:
                    digest.update(b",")
                else:
                    if last is not None:
                        done.append((last, digest.hexdigest()))
                    last, digest = node, hashlib.sha256()
                digest.update(piece.as_buffer())
            yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.int64()), pa.array([d[1] for d in done], pa.string())], ["node", "ends_sha256"])
        if last is not None:
            yield pa.RecordBatch.from_arrays([pa.array([last]), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])

    ordered = ends.where("ends is not null").select("node", "shard", "ends").repartition("node").sortWithinPartitions("node", "shard")
    return ordered.select("node", "ends").mapInArrow(digests, "node long, ends_sha256 string")


def prefix_nodes(paths: DataFrame, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row per node of the trie of ``paths``, which has a row (conv_id, turns, words) per conversation.

    conv_id is the node's smallest member and parent_conv_id its parent's, null
    for the root; depth counts turns; n_convs, n_children and n_leaves count
    members, children, and childless nodes in the subtree.  saved_tokens adds up
    each node's words times its members but one, over the subtree.  ends_sha256
    hashes the ids of the members that end here, ascending and comma-joined.
    Conversations without turns end at the root.
    """
    found = saved(_shards(saved(paths.select("conv_id", "turns", "words")), shard_turns))
    parts = found.where("node is not null")
    twice = _counted_twice(found.where("node is null").select("shard", "first", "last", "words"))
    several = parts.where("open").unionByName(twice, allowMissingColumns=True).groupBy("node")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    merged = several.agg(F.max("parent").alias("parent"), F.max("depth").alias("depth"), F.min("conv_id").alias("conv_id"), *sums)
    merged = saved(merged.join(_joined_digests(parts.where("open")), "node", "left"))
    nothing = F.lit(hashlib.sha256(b"").hexdigest())
    of_parent = sized_for_join(saved(merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("merged_conv_id"))))
    shared = merged.withColumn("ends_sha256", F.coalesce("ends_sha256", nothing)).join(of_parent, "parent", "left")
    whole = parts.where("not open")
    below = whole.where("parent_open").join(of_parent, "parent").withColumn("parent_conv_id", F.col("merged_conv_id"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    shared = shared.withColumn("parent_conv_id", F.col("merged_conv_id"))
    return shared.select(columns).union(below.select(columns)).union(whole.where("not parent_open").select(columns))
