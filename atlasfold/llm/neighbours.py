"""Approximate nearest neighbours by shifted space-filling curves.

Every ordering projects the vectors to a few dimensions, shifts them, and
numbers them along a Hilbert curve, so that near vectors mostly get near
numbers.  Each ordering is cut into windows with equal shares of all vectors.
A query is compared with its own window and the two beside it; what it finds in
all orderings is merged and ranked by the exact distance.

Projections, bins and window bounds are fitted to a sample of at most
``SAMPLE`` vectors; every vector is placed.  A query sees about 1.5 times as
many vectors as there are, with repeats, which a search without structure in
the data needs for a recall above 0.9; fewer ``orderings`` or more ``windows``
cost less where vectors form clusters.

Vectors that are null, zero, of another length than most, or that hold null or
non-finite components take no part, nor do rows without an id.  Rows that
repeat an id are one item, at its smallest distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from atlasfold.llm.words import whole_groups

SAMPLE = 5000
ORDERINGS = 16
WINDOWS = 32
#: A window holds at least so many vectors; small tables have fewer windows, very small ones a single one.
LEAST_WINDOW = 256
#: Vectors of a window that one task holds at a time.
BLOCK_VECTORS = 8192
DIMENSIONS = 8
BITS = 7


def hilbert_number(coordinates: np.ndarray, bits: int = BITS) -> np.ndarray:
    """The place along a Hilbert curve of points with integer coordinates below 2 ** bits, one point a row."""
    axes = [a.astype(np.int64) for a in coordinates.T]
    for level in range(bits - 1, 0, -1):
        bit, below = 1 << level, (1 << level) - 1
        for i, axis in enumerate(axes):
            upper = (axis & bit) != 0
            swap = np.where(upper, 0, (axes[0] ^ axis) & below)
            axes[0] = axes[0] ^ np.where(upper, below, swap)
            if i:
                axes[i] = axis ^ swap
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    turn = np.zeros_like(axes[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where((axes[-1] & (1 << level)) != 0, (1 << level) - 1, 0)
    number = np.zeros_like(axes[0])
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            number = (number << 1) | (((axis ^ turn) >> level) & 1)
    return number


@dataclass(frozen=True)
class Ordering:
    """One projection with its shift, the bins of each coordinate, and the numbers at which windows begin."""

    projection: np.ndarray
    bins: np.ndarray
    shift: np.ndarray
    bounds: np.ndarray

    def numbers(self, vectors: np.ndarray) -> np.ndarray:
        ranks = [np.searchsorted(b, x) for b, x in zip(self.bins, (vectors @ self.projection).T)]
        return hilbert_number(np.column_stack(ranks) + self.shift)

    def windows(self, vectors: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, self.numbers(vectors), side="right")


def fit_orderings(sample: np.ndarray, orderings: int, windows: int, seed: int = 0) -> list[Ordering]:
    random, size = np.random.default_rng(seed), sample.shape[1]
    parts, half = np.linspace(0, 1, windows + 1)[1:-1], 1 << (BITS - 1)
    found = []
    for _ in range(orderings):
        projection = np.linalg.qr(random.normal(size=(size, min(DIMENSIONS, size))))[0]
        bins = np.quantile(sample @ projection, np.linspace(0, 1, half + 1)[1:-1], axis=0).T
        shift = random.integers(0, half, projection.shape[1])
        open_ended = Ordering(projection, bins, shift, np.zeros(0))
        found.append(Ordering(projection, bins, shift, np.quantile(open_ended.numbers(sample), parts)))
    return found


def usable(vectors: DataFrame, id_column: str, column: str) -> DataFrame:
    """(id, vector) of the rows that take part."""
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    some = F.exists(column, lambda x: x != 0)
    rows = vectors.where(F.col(id_column).isNotNull() & finite & some).select(
        F.col(id_column).cast("long").alias("id"), F.col(column).cast("array<double>").alias("vector")
    )
    lengths = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (lengths["n"] if lengths else 0))


def nearest(
    vectors: DataFrame,
    is_query: Column,
    k: int = 10,
    id_column: str = "vec_id",
    column: str = "embedding",
    orderings: int = ORDERINGS,
    windows: int = WINDOWS,
) -> DataFrame:
    """(query_id, rank, id, score): the ``k`` nearest found of each query, by Euclidean distance, then by id.

    ``is_query`` is a condition on the column ``id``.
    """
    rows = usable(vectors, id_column, column)
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("vector").toPandas()["vector"]
    total = rows.count()
    windows = max(1, min(windows, total // LEAST_WINDOW))
    blocks = 1 + total // windows // BLOCK_VECTORS
    fitted = fit_orderings(np.stack(sample), orderings, windows) if total else []

    def matrix(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
        column = batch.column("vector")
        column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        return column.flatten().to_numpy().reshape(len(column), -1)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch) if batch.num_rows else np.zeros((0, 1))
            for number, ordering in enumerate(fitted if len(x) else []):
                places = pa.array(ordering.windows(x) + number * windows, pa.int64())
                yield pa.RecordBatch.from_arrays([*batch.columns, places], [*batch.schema.names, "window"])

    in_windows = rows.withColumn("query", is_query).mapInArrow(placed, "id long, vector array<double>, query boolean, window long")
    own_block = F.pmod(F.xxhash64("id"), F.lit(blocks))
    stored = in_windows.select("window", own_block.alias("block"), F.lit(False).alias("query"), "id", "vector")
    # The windows beside the first and the last one of an ordering belong to others.
    first = F.floor(F.col("window") / windows) * windows
    near = F.sequence(F.greatest(F.col("window") - 1, first), F.least(F.col("window") + 1, first + windows - 1))
    asked = in_windows.where("query").withColumn("window", F.explode(near)).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    cells = stored.union(asked.select("window", F.col("block").cast("long"), "query", "id", "vector"))
    cells = cells.withColumn("cell", F.col("window") * blocks + F.col("block")).drop("window", "block")

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "cell"):
            cell, ids, x = table.column("cell").to_numpy(), table.column("id").to_numpy(), matrix(table)
            query = table.column("query").to_numpy()
            edges = np.concatenate([[0], np.flatnonzero(np.diff(cell)) + 1, [len(cell)]])
            found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
            for a, b in zip(edges[:-1], edges[1:]):
                here = np.flatnonzero(~query[a:b]) + a
                for q in np.flatnonzero(query[a:b]) + a:
                    others = here[ids[here] != ids[q]]
                    score = np.sqrt(((x[others] - x[q]) ** 2).sum(axis=1))
                    # Repeated ids may take several places.
                    best = np.lexsort((ids[others], score))
                    best = best[np.sort(np.unique(ids[others][best], return_index=True)[1])[:k]]
                    found.append((np.full(len(best), ids[q]), ids[others][best], score[best]))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["query_id", "id", "score"])

    pairs = cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(compared, "query_id long, id long, score double")
    once = pairs.groupBy("query_id", "id").agg(F.min("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))
    return once.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
