"""A quality classifier: regularised quadratic discriminant analysis of document statistics.

Each text becomes a short vector of statistics: how long its words are, how
much of it is capitals, digits, marks or symbols, how often words and phrases
repeat.  Counts and shares are put on a log scale.  For each class, Spark sums
the vectors and their products over all labelled rows; mean and covariance
follow from the sums.  Covariances shrink towards the pooled one and its
diagonal, and their Cholesky factors are kept in the model.  The score is the
probability of the good class from the difference of the two log densities.

Null and empty texts score like a text without words.  Rows whose label is
null, or is not 0 or 1, are not learned from.  Repeated rows count each time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from atlasfold.llm.tables import saved, sized_for_join
from atlasfold.llm.words import by_bytes, mix, shingles, split_words, text_bytes

STATISTICS = (
    "words",
    "word_length",
    "capitals",
    "digits",
    "marks",
    "symbols",
    "non_ascii",
    "lines",
    "repeats_next",
    "repeats_any",
    "repeated_phrases",
    "marked_words",
)
THRESHOLD = 0.7

#: Kinds of bytes: small letters, capitals, digits, marks, symbols, non-ASCII characters, line feeds.
KINDS = (range(97, 123), range(65, 91), range(48, 58), b".,;:'\"-()?", b"#$%&*+/<=>@[\\]^_`{|}~!", range(128, 256), b"\n")
_SYMBOL = 4
_KIND_OF = np.full(256, len(KINDS), dtype=np.uint8)
for _kind, _bytes in enumerate(KINDS):
    _KIND_OF[list(_bytes)] = _kind


def statistics(column: pa.Array) -> np.ndarray:
    """One row of log-scaled statistics per text."""
    words, n = split_words(column), len(column)
    rows, count = words.rows(), np.diff(words.first).astype(float)
    data, offsets = text_bytes(column)
    kinds = _KIND_OF[data[offsets[0] : offsets[-1]]]
    edges = offsets - offsets[0]

    def of_kind(kind: int) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(kinds == kind, dtype=np.int64)])
        return (sums[edges[1:]] - sums[edges[:-1]]).astype(float)

    lower, capitals, digits, marks, symbols, non_ascii, lines = map(of_kind, range(len(KINDS)))
    letters = lower + capitals + digits + non_ascii
    phrases, first = shingles(words)
    same = (words.hashes[1:] == words.hashes[:-1]) & (rows[1:] == rows[:-1])
    # Words that a symbol follows at once, as in "word!!" or "word***".
    after = words.end + edges[rows]
    marked = kinds[np.minimum(after, len(kinds) - 1)] == _SYMBOL if len(rows) else np.zeros(0, dtype=bool)
    parts = (
        (capitals, letters),
        (digits, letters),
        (marks, count),
        (symbols, count),
        (non_ascii, letters),
        (lines, count),
        (np.bincount(rows[1:][same], minlength=n), count),
        (_repeats(words.hashes, rows, n), count),
        (_repeats(phrases, np.repeat(np.arange(n), np.diff(first)), n), count),
        (np.bincount(rows[marked], minlength=n), count),
    )
    shares = [np.log((part + 0.1) / (whole + 10.0)) for part, whole in parts]
    return np.column_stack([np.log1p(count), np.log((letters + 5.0) / (count + 1.0)), *shares])


def _repeats(values: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    """For each row, how many of its values occurred in it before."""
    own = rows.astype(np.uint64) << np.uint64(40)
    keys = np.sort(own | (mix(values) >> np.uint64(24)))
    again = keys[1:][keys[1:] == keys[:-1]] >> np.uint64(40)
    return np.bincount(again.astype(np.int64), minlength=n)


def with_statistics(documents: DataFrame) -> DataFrame:
    """doc_id and ``x``, the statistics of each document's text."""
    schema = T.StructType([documents.schema["doc_id"], T.StructField("x", T.ArrayType(T.DoubleType()))])

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, limit=1 << 21):
            x = statistics(batch.column("text"))
            edges = pa.array(np.arange(len(x) + 1, dtype=np.int32) * x.shape[1])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.ListArray.from_arrays(edges, x.ravel())], ["doc_id", "x"])

    return documents.select("doc_id", "text").mapInArrow(measured, schema)


@dataclass(frozen=True)
class QualityModel:
    """For each class (0, 1): the log of its share, its mean, and the Cholesky factor of its covariance."""

    log_share: tuple[float, float]
    means: tuple[np.ndarray, np.ndarray]
    factors: tuple[np.ndarray, np.ndarray]

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of class 1 for each row of statistics."""
        logs = []
        for log_share, mean, factor in zip(self.log_share, self.means, self.factors):
            z = np.linalg.solve(factor, (x - mean).T)
            logs.append(log_share - np.log(np.diag(factor)).sum() - (z**2).sum(axis=0) / 2)
        return 1.0 / (1.0 + np.exp(np.clip(logs[0] - logs[1], -500.0, 500.0)))


def fit(measured: DataFrame, labels: DataFrame, shrink: float = 0.3) -> QualityModel:
    """Learn from rows of ``with_statistics`` and their labels (doc_id, quality).

    ``shrink`` moves each covariance towards the mean of the pooled covariance
    and its diagonal.  A class without rows gets the pooled mean and covariance.
    """
    size = len(STATISTICS)
    known = measured.join(labels.where(F.col("quality").isin(0, 1)).select("doc_id", "quality"), "doc_id")

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, size + 1, size + 1))
        for batch in batches:
            x = np.column_stack([np.ones(batch.num_rows), batch.column("x").flatten().to_numpy().reshape(-1, size)])
            quality = batch.column("quality").to_numpy(zero_copy_only=False)
            for label in (0, 1):
                sums[label] += x[quality == label].T @ x[quality == label]
        i, j, k = np.indices(sums.shape)
        yield pa.RecordBatch.from_arrays([pa.array(v.ravel()) for v in (i, j, k, sums)], ["label", "i", "j", "value"])

    parts = known.select("x", "quality").mapInArrow(summed, "label long, i long, j long, value double")
    moments = np.zeros((2, size + 1, size + 1))
    # 2 x 13 x 13 sums, however many rows there are.
    for label, i, j, value in parts.groupBy("label", "i", "j").agg(F.sum("value")).collect():
        moments[label, i, j] = value

    def shape(m: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        n = max(m[0, 0], 1.0)
        return m[0, 1:] / n, m[1:, 1:] / n - np.outer(m[0, 1:] / n, m[0, 1:] / n)

    mean_all, pooled = shape(moments.sum(axis=0))
    target = (pooled + np.diag(np.diag(pooled))) / 2 + 1e-6 * np.eye(size)
    means, factors, shares = [], [], []
    for label in (0, 1):
        n = moments[label, 0, 0]
        mean, own = shape(moments[label]) if n else (mean_all, pooled)
        means.append(mean)
        factors.append(np.linalg.cholesky((1 - shrink) * own + shrink * target))
        shares.append(float(np.log((n + 1) / (moments[:, 0, 0].sum() + 2))))
    return QualityModel(tuple(shares), tuple(means), tuple(factors))


def scores(x: Column, model: QualityModel) -> Column:
    """The score, from 0 to 1, of a column of statistics."""

    @F.pandas_udf("double")
    def score(rows: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.stack(rows)) if len(rows) else np.zeros(0))

    return score(x)


def learned_rows(labels: DataFrame, held_out: Column) -> DataFrame:
    """One label for each doc_id outside the held-out part; ids with contradicting labels are left out."""
    per_id = labels.where(~held_out).groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("quality").alias("top"))
    return per_id.where(F.col("quality") == F.col("top")).drop("top")


def keep_good(documents: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score at least ``threshold``, with all their columns, under a model fitted to all labels."""
    learned = saved(learned_rows(labels, F.lit(False)))
    labelled = documents.select("doc_id", "text").join(sized_for_join(learned.select("doc_id")), "doc_id", "left_semi")
    model = fit(with_statistics(labelled), learned)

    def good(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in by_bytes(batches, limit=1 << 21):
            yield part.filter(pa.array(model.score(statistics(part.column("text"))) >= threshold))

    return documents.mapInArrow(good, documents.schema)
