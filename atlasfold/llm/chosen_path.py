"""Finding all pairs of texts that share most of their five-word shingles.

Chosen-path join: a text's shingle of lowest hash is a sample of its set that
similar sets mostly have in common.  Each run files every text under one such
shingle.  Buckets that are still large are split again by further sampled
shingles, and small ones are compared pair by pair.  Runs repeat until a pair
at the threshold is missed with less than the allowed probability.

A large bucket that further samples do not split consists of near copies.  It
is cut into blocks, and each two blocks meet in a task of their own.  No pair
leaves its task: what comes out is each text's number of links, and one edge to
a text it is connected with.

Equal texts are one text here, the null and the empty one included.  A text of
one to four words has one shingle; texts without words link to nothing else.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atlasfold.llm.components import connected_components
from atlasfold.llm.tables import one_text_each, saved, sized_for_join, text_key
from atlasfold.llm.words import by_bytes, cut_groups, mix, shingles, split_words, whole_groups

SIMILARITY = 0.8
MISSED = 0.001
#: Texts in one block of a bucket; a task compares two blocks at most.
BLOCK_TEXTS = 256
#: How often a large bucket is split before its blocks are compared.
SPLITS = 3
_CELLS = 1 << 22


def runs_for(similarity: float, missed: float = MISSED) -> int:
    """How many samples miss a pair of this similarity with at most the given probability."""
    return max(1, math.ceil(math.log(missed) / math.log(1 - min(similarity, 0.99))))


def sampled_shingles(documents: DataFrame, samples: int) -> DataFrame:
    """One row (text_id, doc_id, n_copies, samples) per distinct text; ``samples`` is null without words."""

    def sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, limit=1 << 21):
            values, first = shingles(split_words(batch.column("text")))
            some = np.flatnonzero(np.diff(first))
            lowest = np.zeros((len(some), samples), dtype=np.uint64)
            for k in range(samples if len(some) else 0):
                lowest[:, k] = np.minimum.reduceat(mix(values, k + 1), first[:-1][some])
            has = np.isin(np.arange(batch.num_rows), some)
            edges = pa.array(np.concatenate([[0], np.cumsum(has)]).astype(np.int32) * samples, mask=np.append(~has, False))
            lists = pa.ListArray.from_arrays(edges, pa.array(lowest.view(np.int64).ravel()))
            yield pa.RecordBatch.from_arrays([batch.column("text_id"), batch.column("doc_id"), lists], ["text_id", "doc_id", "samples"])

    keyed = documents.select(text_key().alias("text_id"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    each = keyed.mapInArrow(sampled, "text_id long, doc_id long, samples array<long>")
    return each.groupBy("text_id").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n_copies"), F.max("samples").alias("samples"))


def buckets(texts: DataFrame, runs: int, block: int) -> DataFrame:
    """(text_id, path, n): every bucket of two or more texts that is to be compared, with its size."""

    def sized(rows: DataFrame, *more: str) -> DataFrame:
        members = F.sum(F.xxhash64("text_id").cast("decimal(38,0)")).alias("members")
        return saved(rows.groupBy("path", *more).agg(F.count("*").alias("n"), members).where("n > 1"))

    def filed(rows: DataFrame, first: int, count: int, parent: Column) -> DataFrame:
        """The texts once for each of ``count`` sampled shingles, which stay behind: they are most of a row's bytes."""
        own = rows.select("text_id", parent.alias("parent"), F.posexplode(F.slice("samples", first + 1, count)).alias("k", "sample"))
        return own.select("text_id", "parent", F.xxhash64("parent", F.lit(first) + F.col("k"), "sample").alias("path"))

    rows = filed(texts.where("samples is not null"), 0, runs, F.lit(0).cast("long"))
    sizes = sized(rows)
    done = [(rows, sizes.where(F.col("n") <= 2 * block))]
    large = sizes.where(F.col("n") > 2 * block)
    for split in range(SPLITS):
        if large.isEmpty():
            break
        inside = rows.select("text_id", "path").join(sized_for_join(large.select("path")), "path")
        sampled = inside.join(texts.select("text_id", "samples"), "text_id")
        parts = saved(filed(sampled, runs * (split + 1), runs, F.col("path")))
        sizes = sized(parts, "parent")
        most = sizes.groupBy(F.col("parent").alias("path")).agg(F.max("n").alias("most"))
        split_up = large.join(most, "path", "left").withColumn("dense", F.coalesce("most", F.lit(0)) * 2 > F.col("n"))
        split_up = saved(split_up)
        done.append((rows, split_up.where("dense").select("path", "n", "members")))
        sizes = sizes.join(split_up.where("not dense").select(F.col("path").alias("parent")), "parent", "left_semi")
        rows = saved(parts.join(split_up.where("not dense").select(F.col("path").alias("parent")), "parent", "left_semi"))
        done.append((rows, sizes.where(F.col("n") <= 2 * block).select("path", "n", "members")))
        large = saved(sizes.where(F.col("n") > 2 * block).select("path", "n", "members"))
    else:
        done.append((rows, large))
    found = [rows.select("text_id", "path").join(chosen.select("path", "n", "members"), "path") for rows, chosen in done]
    every = found[0]
    for more in found[1:]:
        every = every.union(more)
    every = saved(every)
    # Of buckets with the same members, one is enough.
    once = every.groupBy("members", "n").agg(F.min("path").alias("path")).select("path")
    return every.join(once, "path", "left_semi").select("text_id", "path", "n")


def shared_counts(values: np.ndarray, rows: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """How many distinct values each two rows have in common, and how many each row has."""
    distinct, column = np.unique(values, return_inverse=True)
    cells = np.unique(rows * len(distinct) + column)
    rows, column = np.divmod(cells, max(len(distinct), 1))
    sizes = np.bincount(rows, minlength=n)
    common = np.bincount(column, minlength=len(distinct)) > 1
    rows, column = rows[common[column]], (np.cumsum(common) - 1)[column[common[column]]]
    shared, width = np.zeros((n, n), dtype=np.float32), max(1, _CELLS // n)
    for at in range(0, int(common.sum()), width):
        there = (column >= at) & (column < at + width)
        holds = np.zeros((n, min(width, int(common.sum()) - at)), dtype=np.float32)
        holds[rows[there], column[there] - at] = 1
        shared += holds @ holds.T
    return shared, sizes


def linked(cell: dict[str, np.ndarray], values: np.ndarray, rows: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """For each text of a cell: a text it is connected to there, and its links that no earlier bucket counts."""
    n = len(cell["text_id"])
    shared, sizes = shared_counts(values, rows, n)
    near = shared >= similarity * (sizes[:, None] + sizes[None, :] - shared) - 1e-4
    np.fill_diagonal(near, False)
    if cell["low"][0] != cell["high"][0]:
        near &= cell["block"][:, None] != cell["block"][None, :]
    counted = near.copy()
    if near.any():
        earlier = [path[path < cell["path"][0]] for path in cell["paths"]]
        if sum(map(len, earlier)):
            both, _ = shared_counts(np.concatenate(earlier), np.repeat(np.arange(n), [len(e) for e in earlier]), n)
            counted &= both == 0
    root = np.arange(n)
    while True:
        lower = np.minimum(root, np.where(near, root[None, :], n).min(axis=1, initial=n))
        if (lower == root).all():
            return cell["text_id"][root], counted.sum(axis=1)
        root = lower


def text_links(documents: DataFrame, texts: DataFrame, similarity: float, runs: int, block: int) -> DataFrame:
    """(text_id, other, links): edges that connect all similar texts, and parts of each text's number of links."""
    filed = saved(buckets(texts, runs, block))
    paths = filed.groupBy("text_id").agg(F.collect_list("path").alias("paths"))
    one = one_text_each(documents, paths)
    blocks = F.ceil(F.col("n") / (2 * block)) * 2
    blocks = F.when(F.col("n") <= 2 * block, 1).otherwise(blocks).cast("int")
    placed = filed.select("text_id", "path", blocks.alias("blocks")).withColumn("block", F.pmod(F.xxhash64("text_id"), F.col("blocks")).cast("int"))
    meets = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    cells = meets.select("text_id", "path", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    cells = cells.withColumn("cell", F.xxhash64("path", "low", "high")).join(paths.join(one, "text_id"), "text_id")

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The words of a text take many times its bytes, so few texts are split at a time.
        for table in (part for whole in whole_groups(batches, "cell", 1 << 22) for part in cut_groups(whole, "cell")):
            values, first = shingles(split_words(table.column("text")))
            names = ("cell", "text_id", "path", "block", "low", "high")
            whole = {name: table.column(name).to_numpy() for name in names}
            lists = table.column("paths").combine_chunks()
            whole["paths"] = np.array([None, *np.split(lists.flatten().to_numpy(), np.cumsum(lists.value_lengths().to_numpy())[:-1])], dtype=object)[1:]
            starts = np.concatenate([[0], np.flatnonzero(np.diff(whole["cell"])) + 1, [table.num_rows]])
            out = []
            for a, b in zip(starts[:-1], starts[1:]):
                if b - a > 1:
                    rows = np.repeat(np.arange(b - a), np.diff(first[a : b + 1]))
                    other, links = linked({k: v[a:b] for k, v in whole.items()}, values[first[a] : first[b]], rows, similarity)
                    some = (links > 0) | (other != whole["text_id"][a:b])
                    out.append((whole["text_id"][a:b][some], other[some], links[some]))
            columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, np.int64)] * 3
            yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], ["text_id", "other", "links"])

    return cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(compared, "text_id long, other long, links long")


def near_duplicate_classes(
    documents: DataFrame, similarity: float = SIMILARITY, missed: float = MISSED, block: int = BLOCK_TEXTS
) -> DataFrame:
    """One row (text_id, doc_id, n_copies, class_id, n_links) per distinct text.

    doc_id is the smallest of the text's copies, class_id the smallest of all
    documents connected with it, and n_links counts the other texts that are
    similar to this one.
    """
    runs = runs_for(similarity, missed)
    texts = saved(sampled_shingles(documents, runs * (SPLITS + 1)))
    links = saved(text_links(documents, texts, similarity, runs, block))
    roots = connected_components(links.select(F.col("text_id").alias("a"), F.col("other").alias("b")))
    counts = links.groupBy("text_id").agg(F.sum("links").alias("n_links"))
    known = (
        texts.drop("samples")
        .join(roots.toDF("text_id", "root"), "text_id", "left")
        .join(counts, "text_id", "left")
        .withColumns({"root": F.coalesce("root", "text_id"), "n_links": F.coalesce("n_links", F.lit(0))})
    )
    classes = known.groupBy("root").agg(F.min("doc_id").alias("class_id"))
    return known.join(classes, "root").select("text_id", "doc_id", "n_copies", "class_id", "n_links")


def document_classes(documents: DataFrame, **options) -> DataFrame:
    """One row (doc_id, class_id, n_links, n_copies) per document."""
    classes = saved(near_duplicate_classes(documents, **options)).drop("doc_id")
    return documents.select("doc_id", text_key().alias("text_id")).join(classes, "text_id").drop("text_id")


def keep_one_of_each(documents: DataFrame, **options) -> DataFrame:
    """The document of smallest id of each class, with all its columns; of repeated rows, one."""
    classes = saved(near_duplicate_classes(documents, **options))
    lowest = classes.where(F.col("doc_id").eqNullSafe(F.col("class_id"))).groupBy("class_id").agg(F.min("text_id").alias("text_id"))
    # Texts that go altogether, and texts of which one of several copies stays, are far fewer than all.
    others = sized_for_join(saved(classes.join(lowest, "text_id", "left_anti").select("text_id")))
    copied = sized_for_join(saved(classes.where("n_copies > 1").select("text_id", F.col("doc_id").alias("lowest"))))
    rows = documents.select(F.struct("*").alias("row"), text_key().alias("text_id"), F.col("doc_id").cast("long").alias("doc_id"))
    rows = rows.join(others, "text_id", "left_anti")
    single = rows.join(copied, "text_id", "left_anti").select("row.*")
    several = rows.join(copied, "text_id").where(F.col("doc_id").eqNullSafe(F.col("lowest")))
    return single.union(several.groupBy("text_id").agg(F.first("row").alias("row")).select("row.*"))
