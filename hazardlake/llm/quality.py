"""Text quality by kernel ridge regression on document statistics.

Random Fourier features stand for a Gaussian kernel over a few statistics of
the whole text. Tasks sum their share of the normal equations, the driver
solves them, and an isotonic fit on a part of the rows kept aside turns the
outputs into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardlake.llm.calibration import isotonic
from hazardlake.llm.tables import keep
from hazardlake.llm.textbytes import Words, flat, separators, slices

FEATURES = 256
BINS = 1000
CLASSES = [  # bytes whose share of a text counts
    separators(range(65, 91)), separators(range(97, 123)), separators(range(48, 58)), separators([0x20]), separators([0x0A]),
    separators([ord(c) for c in ".,;:'\"-()"]), separators([ord(c) for c in "!?"]),
    separators([ord(c) for c in "#$%&*+/<=>@[\\]^_`{|}~"]), separators(range(128, 256))]
STATISTICS = 4 + len(CLASSES) + 3


def statistics(finder: Words, column) -> np.ndarray:
    """One row of numbers per text; empty texts give zeros."""
    data, offsets = flat(column)
    words, starts, ends, first = finder.of(data, offsets)
    size, count = np.diff(offsets), np.diff(first)
    sums = lambda values, at: np.diff(np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])[at])
    repeated = np.zeros(len(words))
    repeated[1:] = words[1:] == words[:-1]
    distinct = np.array([len(np.unique(words[a:b])) for a, b in zip(first[:-1], first[1:])], np.float64)
    length = (ends - starts).astype(np.float64)
    some, any_word = np.maximum(size, 1), np.maximum(count, 1)
    mean = sums(length, first) / any_word
    spread = np.sqrt(np.maximum(sums(length**2, first) / any_word - mean**2, 0))
    shares = [sums(table[data], offsets) / some for table in CLASSES]
    symbols = np.sqrt(shares[-2])
    return np.stack([np.log1p(size), np.log1p(count), mean, spread, *shares, symbols, distinct / any_word, sums(repeated, first) / any_word], 1)


def document_statistics(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """doc_id and ``stats`` (array of double) of each row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = Words()
        for batch in slices(batches, 1):
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(list(statistics(finder, batch.column(1))), pa.list_(pa.float64()))], names=["doc_id", "stats"])

    return docs.select(doc_id, text).mapInArrow(run, f"doc_id {docs.schema[doc_id].dataType.simpleString()}, stats array<double>")


class KernelRidge:
    """Fourier features with fixed random directions, a linear fit, and its calibration."""

    def __init__(self, mean: np.ndarray, deviation: np.ndarray, width: float = 3.0):
        random = np.random.default_rng(20)
        self.mean, self.deviation = mean, np.where(deviation > 1e-9, deviation, 1.0)
        self.directions = random.normal(0, 1 / width, (len(mean), FEATURES))
        self.phases = random.uniform(0, 2 * np.pi, FEATURES)
        self.weights = np.zeros(FEATURES + 1)
        self.shares = np.full(BINS, 0.5)

    def features(self, stats: np.ndarray) -> np.ndarray:
        scaled = np.clip((stats - self.mean) / self.deviation, -8, 8)
        waves = np.sqrt(2 / FEATURES) * np.cos(scaled @ self.directions + self.phases)
        return np.concatenate([waves, np.ones((len(stats), 1))], 1)

    def bins(self, stats: np.ndarray) -> np.ndarray:
        return np.clip((self.features(stats) @ self.weights + 0.5) / 2 * BINS, 0, BINS - 1).astype(np.int64)

    def __call__(self, stats: np.ndarray) -> np.ndarray:
        return self.shares[self.bins(stats)]


def stacked(column) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def summed(rows: DataFrame, part) -> np.ndarray:
    """The sum over all rows of ``part(stats, label)``, added up in tasks and then in eight of them."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((part(stacked(b.column("stats")), b.column("label").to_numpy(zero_copy_only=False)) for b in batches if len(b)), 0)
        if not isinstance(total, int):
            yield pa.RecordBatch.from_pydict({"total": [total.astype("<f8").tobytes()]})

    def again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((np.frombuffer(v.as_py(), "<f8") for b in batches for v in b.column(0)), 0)
        if not isinstance(total, int):
            yield pa.RecordBatch.from_pydict({"total": [total.tobytes()]})

    parts = rows.select("stats", "label").mapInArrow(add, "total binary").repartition(8).mapInArrow(again, "total binary").collect()
    return sum((np.frombuffer(r.total, "<f8") for r in parts), 0)


def learn(rows: DataFrame, ridge: float = 1.0) -> KernelRidge:
    """Fit on ``rows`` (stats, label 0 or 1). A fifth of them, by hash, is kept for calibration."""
    aside = F.pmod(F.xxhash64("stats"), F.lit(5)) == 0
    fitting, checking = rows.where(~aside), rows.where(aside)
    moments = summed(fitting, lambda x, y: np.concatenate([[len(x)], x.sum(0), (x**2).sum(0)]))
    if isinstance(moments, int):
        return KernelRidge(np.zeros(STATISTICS), np.ones(STATISTICS))
    n, first, second = moments[0], *np.split(moments[1:], 2)
    model = KernelRidge(first / n, np.sqrt(np.maximum(second / n - (first / n) ** 2, 0)))

    def equations(stats, label):
        z = model.features(stats)
        return np.concatenate([(z.T @ z).ravel(), z.T @ label])

    sums, size = summed(fitting, equations), FEATURES + 1
    left, right = sums[:size * size].reshape(size, size), sums[size * size:]
    model.weights = np.linalg.solve(left + ridge * np.eye(size), right)

    def counts(stats, label):
        at = model.bins(stats)
        return np.concatenate([np.bincount(at, label, BINS), np.bincount(at, minlength=BINS)])

    found = summed(checking, counts)
    if not isinstance(found, int):
        # One row of each label at the ends keeps scores off 0 and 1.
        found[0], found[BINS - 1], found[BINS], found[-1] = found[0], found[BINS - 1] + 1, found[BINS] + 1, found[-1] + 1
        model.shares = isotonic(found[:BINS], found[BINS:])
    return model


def scored(stats: DataFrame, model: KernelRidge) -> DataFrame:
    """doc_id and score of each row of :func:`document_statistics`."""
    shared = stats.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(shared.value(stacked(batch.column("stats"))), pa.float64())], names=["doc_id", "score"])

    return stats.mapInArrow(run, f"doc_id {stats.schema['doc_id'].dataType.simpleString()}, score double")


def quality_scores(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "quality") -> DataFrame:
    """doc_id and score (0 to 1) of every row of ``docs``, learned from ``labels`` (same id column).

    Null and empty texts are scored like any other. Null labels are skipped,
    repeated ones count again. Without usable labels every score is 0.5. Other
    columns are not read.
    """
    stats = keep(document_statistics(docs, doc_id, text), "text_statistics")
    known = labels.where(F.col(label).isNotNull()).select(F.col(doc_id).alias("doc_id"), F.col(label).cast("double").alias("label"))
    return scored(stats, learn(keep(stats.join(known, "doc_id").select("stats", "label"), "labelled_statistics")))
