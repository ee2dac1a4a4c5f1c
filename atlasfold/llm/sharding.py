"""Packing documents into shards without splitting groups of equal texts.

Best-fit decreasing: groups, largest first, each go to the fullest shard that
still has room, found in a balanced tree of remaining capacities.  Spark sums
the groups' sizes.  Groups above a small share of a shard are packed one by
one; all smaller ones are first bundled by hash.  Above 1,000 shards the pieces
are divided by hash into ranges of shards, each packed in a task of its own, so
that a task handles a bounded number of pieces however many documents there are.

Null texts count as empty.  Repeated rows are kept, each with its own slot.
"""

from __future__ import annotations

import random

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from atlasfold.llm.tables import saved, sized_for_join, text_key

#: Pieces per shard: bundles of small groups, and at most as many large groups.
PIECES = 256
#: Shards that one task packs.
RANGE_SHARDS = 1000


class CapacityTree:
    """Shards by remaining capacity in a treap, a search tree that random priorities keep balanced."""

    def __init__(self) -> None:
        self._root = None
        self._random = random.Random(0)

    def add(self, remaining: int, shard: int) -> None:
        low, high = self._split(self._root, (remaining, shard))
        node = [(remaining, shard), self._random.random(), None, None]
        self._root = self._merge(self._merge(low, node), high)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the (remaining, shard) with the least room of at least ``size``."""
        low, high = self._split(self._root, (size, -1))
        if high is None:
            self._root = low
            return None
        first = high
        while first[2] is not None:
            first = first[2]
        _, rest = self._split(high, (first[0][0], first[0][1] + 1))
        self._root = self._merge(low, rest)
        return first[0]

    def _split(self, node, key):
        """Trees of the keys below ``key`` and of the others."""
        if node is None:
            return None, None
        if node[0] < key:
            low, high = self._split(node[3], key)
            return [node[0], node[1], node[2], low], high
        low, high = self._split(node[2], key)
        return low, [node[0], node[1], high, node[3]]

    def _merge(self, low, high):
        if low is None or high is None:
            return low or high
        if low[1] < high[1]:
            return [low[0], low[1], low[2], self._merge(low[3], high)]
        return [high[0], high[1], self._merge(low, high[2]), high[3]]


def best_fit_decreasing(sizes: list[int], capacity: int) -> list[int]:
    """The shard of each size, given from largest to smallest; a size above the capacity has a shard of its own."""
    tree, shards, used = CapacityTree(), [], 0
    for size in sizes:
        room = tree.take_tightest(size)
        if room is None:
            room = (max(capacity, size), used)
            used += 1
        tree.add(room[0] - size, room[1])
        shards.append(room[1])
    return shards


def pack_into(sizes: list[int], shards: int) -> list[int]:
    """The shard of each size, given from largest to smallest, for the least capacity that ``shards`` shards allow.

    A size beyond an equal share of what is left takes a shard of its own.
    """
    alone, rest = 0, sum(sizes)
    while alone < min(len(sizes), shards - 1) and sizes[alone] * (shards - alone) >= rest:
        rest -= sizes[alone]
        alone += 1
    left, free = sizes[alone:], shards - alone
    low = max([-(-rest // free), *left[:1]])
    high = low + (left[0] if left else 0)
    while low < high:
        middle = (low + high) // 2
        if max(best_fit_decreasing(left, middle), default=0) < free:
            high = middle
        else:
            low = middle + 1
    return [*range(alone), *(alone + shard for shard in best_fit_decreasing(left, low))]


def text_size(text: str = "text"):
    """UTF-8 bytes of the text, and one for the line end that a shard file adds."""
    return (F.octet_length(F.coalesce(F.col(text), F.lit(""))) + 1).cast("long")


def group_shards(groups: DataFrame, shards: int | None = None, capacity: int | None = None) -> tuple[DataFrame, DataFrame, int]:
    """Pack groups (group_id, size): the shards of large groups, those of bundles, and the number of bundles.

    Give the number of ``shards`` to make them equal, or a fixed ``capacity`` to need as few as possible.
    """
    total = groups.agg(F.sum("size")).first()[0] or 0
    expected = shards or max(1, -(-total // capacity))
    bundles, ranges = expected * PIECES, -(-expected // RANGE_SHARDS)
    bundle = F.pmod("group_id", F.lit(bundles))
    # At most ``bundles`` groups are as large as that.
    is_large = F.col("size") >= -(-total // bundles)
    large = groups.where(is_large).select(F.pmod(bundle, F.lit(ranges)).alias("range"), F.lit(True).alias("alone"), F.col("group_id").alias("piece"), "size")
    small = groups.where(~is_large).groupBy(bundle.alias("piece")).agg(F.sum("size").alias("size"))
    pieces = large.union(small.select(F.pmod("piece", F.lit(ranges)), F.lit(False), "piece", "size"))

    def packed(key: tuple, pieces: pd.DataFrame) -> pd.DataFrame:
        pieces = pieces.sort_values(["size", "alone", "piece"], ascending=[False, True, True])
        sizes = pieces["size"].tolist()
        if shards:
            own = range(shards * key[0] // ranges, shards * (key[0] + 1) // ranges)
            placed = [own[shard] for shard in pack_into(sizes, len(own))]
        else:
            placed = best_fit_decreasing(sizes, capacity)
        return pieces[["range", "alone", "piece"]].assign(shard=placed)

    placed = saved(pieces.groupBy("range").applyInPandas(packed, "range long, alone boolean, piece long, shard long"))
    if not shards:
        # One row per range: its shards follow those of the ranges before it.
        before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
        used = placed.groupBy("range").agg((F.max("shard") + 1).alias("used"))
        first = used.select("range", F.coalesce(F.sum("used").over(before), F.lit(0)).alias("first"))
        placed = saved(placed.join(F.broadcast(first), "range").withColumn("shard", F.col("first") + F.col("shard")))
    large, small = (
        sized_for_join(placed.where(F.col("alone") == alone).select(F.col("piece").alias(key), F.col("shard").alias(f"{key}_shard")))
        for alone, key in ((True, "group_id"), (False, "bundle"))
    )
    return large, small, bundles


def with_shard(documents: DataFrame, shards: int | None = None, capacity: int | None = None) -> DataFrame:
    """The documents with the int column ``shard``, in place of one they may have; equal texts share one."""
    kept = documents.drop("shard")
    keyed = kept.select(F.struct("*").alias("row"), text_key().alias("group_id"), text_size().alias("size"))
    groups = saved(keyed.groupBy("group_id").agg(F.sum("size").alias("size")))
    return placed_in_shards(keyed, groups, shards, capacity).select("row.*", "shard")


def placed_in_shards(rows: DataFrame, groups: DataFrame, shards: int | None, capacity: int | None = None) -> DataFrame:
    """``rows`` with the shard of their ``group_id``."""
    large, small, bundles = group_shards(groups, shards, capacity)
    return (
        rows.join(large, "group_id", "left")
        .join(small, F.pmod("group_id", F.lit(bundles)) == F.col("bundle"), "left")
        .withColumn("shard", F.coalesce("group_id_shard", "bundle_shard").cast("int"))
    )


def shard_slots(documents: DataFrame, shards: int) -> DataFrame:
    """One row per document with its shard and its slot there, numbered from 0 without gaps.

    Rows are numbered within (shard, input partition), a bounded group, and
    each such group starts where the one before it ends.
    """
    text = F.coalesce("text", F.lit(""))
    rows = documents.select(
        "doc_id", text_size().alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        text_key().alias("group_id"), F.monotonically_increasing_id().alias("row"),
    )
    rows = saved(rows)
    groups = saved(rows.groupBy("group_id").agg(F.sum("size").alias("size")))
    placed = placed_in_shards(rows, groups, shards).withColumn("part", F.shiftright("row", 33))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("shard", "part").agg(F.count("*").alias("n"))
    starts = starts.select("shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    number = F.row_number().over(Window.partitionBy("shard", "part").orderBy("row")) - 1
    return (
        placed.withColumn("number", number)
        .join(starts, ["shard", "part"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("number")).alias("slot"))
    )
