"""Exact search for the largest inner products between integer vectors.

Vectors are stored by descending length and rotated onto the singular vectors
of the data, so that the first coordinates carry most of every product. What
the others can add is at most the product of the two residual lengths
(Cauchy-Schwarz). A pair is worked out in full only if its partial sum and that
bound together reach the query's threshold, and vectors too short to reach any
threshold are not read at all.

Queries go through in blocks of bounded size: a block is sent to all
executors, which compare it with their part of the vectors and return at most
k candidates per query and task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazardlake.llm.tables import keep

SAMPLE_CELLS = 1 << 20   # the rotation is fitted on as many vectors as fit in these cells; it changes speed, never results
BLOCK_CELLS = 1 << 22    # a block of queries: 32 MB
LONGEST = 4096           # vectors that give each query its first threshold
TILE = 1 << 21           # pairs looked at together: 16 MB
ENERGY = 0.75            # share of all squared lengths that the first coordinates hold


def matrix(vectors: pa.Array) -> np.ndarray:
    """Rows of a list column of equal lengths."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(vectors), -1) if len(vectors) else np.zeros((0, 0), np.int64)


def rotation(sample: np.ndarray) -> tuple[np.ndarray, int]:
    """The sample's right singular vectors as columns, and how many of them hold ``ENERGY``."""
    # Rows of zeros change no axis and make sure that there is one per dimension.
    whole = np.vstack([sample, np.zeros((sample.shape[1],) * 2)])
    _, strengths, axes = np.linalg.svd(whole, full_matrices=False)
    held = np.cumsum(strengths**2)
    first = int(np.searchsorted(held, ENERGY * held[-1])) + 1 if len(held) and held[-1] else 1
    return axes.T, min(first, axes.shape[0])


def bounds(vectors: np.ndarray, axes: np.ndarray, first: int) -> np.ndarray:
    """Leading rotated coordinates and the residual length; products of two such rows are upper bounds."""
    rotated = vectors.astype(np.float64) @ axes
    lengths = (rotated**2).sum(axis=1)
    rest = (rotated[:, first:] ** 2).sum(axis=1)
    # The added share of the length outweighs the rounding of all sums.
    return np.column_stack([rotated[:, :first], np.sqrt(rest + 1e-9 * lengths)])


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Row-wise inner products of integer vectors."""
    return np.einsum("ij,ij->i", a, b)


class Best:
    """The k best candidates of each query so far: highest score, then smallest id."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int, axes: np.ndarray, first: int, least: np.ndarray):
        self.ids, self.vectors, self.k, self.axes, self.first = ids, vectors, k, axes, first
        self.bounds, self.least = bounds(vectors, axes, first), least.copy()
        self.query, self.candidate, self.score = (np.zeros(0, np.int64) for _ in range(3))
        self.new, self.waiting = [], 0

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Take in candidates, the longest first."""
        limits = bounds(vectors, self.axes, self.first)
        low, width = 0, 2 * self.k
        while low < len(ids):
            q, c = np.nonzero(~(self.bounds @ limits[low:low + width].T < self.least[:, None]))
            c += low
            for at in range(0, len(q), TILE // 8):
                self._check(q[at:at + TILE // 8], c[at:at + TILE // 8], ids, vectors)
            # Narrow at first, while thresholds are low and let all pairs pass.
            low, width = low + width, max(1, min(2 * width, TILE // len(self.ids)))

    def _check(self, q: np.ndarray, c: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Full products of pairs within reach."""
        score = products(self.vectors[q], vectors[c])
        near = (score >= self.least[q]) & (self.ids[q] != ids[c])
        self.new.append((q[near], ids[c[near]], score[near]))
        self.waiting += int(near.sum())
        if self.waiting > len(self.query):
            self._merge()

    def _merge(self) -> None:
        """Keep the k best of each query and raise its threshold to the last of them."""
        q, candidate, score = (np.concatenate(c) for c in zip((self.query, self.candidate, self.score), *self.new))
        self.new, self.waiting = [], 0
        order = np.lexsort((candidate, -score, q))
        q, candidate, score = q[order], candidate[order], score[order]
        place = np.arange(len(q)) - np.searchsorted(q, q)
        kth = place == self.k - 1
        self.least[q[kth]] = np.maximum(self.least[q[kth]], score[kth])
        best = place < self.k
        self.query, self.candidate, self.score = q[best], candidate[best], score[best]

    def found(self) -> pa.RecordBatch:
        self._merge()
        return pa.RecordBatch.from_pydict({"query_id": self.ids[self.query], "vec_id": self.candidate, "score": self.score})


def ranked(found: DataFrame, k: int) -> DataFrame:
    """The k best rows of each query, with their rank."""
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def largest_products(vectors: DataFrame, queries: DataFrame, k: int = 5, vec_id: str = "vec_id", vector: str = "vector") -> DataFrame:
    """query_id, rank (from 1), vec_id, score: for each query the ``k`` vectors with the largest inner product.

    Both tables hold a long ``vec_id`` and a ``vector`` of longs, all of one
    dimension, whose products fit a long. A query is not its own candidate:
    vectors with its id are left out. Ties go to the smaller id; fewer than
    ``k`` candidates give fewer rows. Rows that repeat an id count as one, the
    one with the smallest vector; rows with a null id, vector or component take
    no part. Either table may be empty. Other columns are not read.
    """
    def plain(table: DataFrame, name: str) -> DataFrame:
        whole = table.select(F.col(vec_id).alias("id"), F.col(vector).alias("v")).where("id is not null and v is not null and not exists(v, x -> x is null)")
        return keep(whole.groupBy("id").agg(F.min("v").alias("v")), name)

    spark = vectors.sparkSession
    length = F.aggregate("v", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    every = plain(vectors, "vectors").withColumn("length", length)
    every = keep(every.repartitionByRange(F.desc("length"), "id").sortWithinPartitions(F.desc("length"), "id"), "vectors_by_length")
    asked = plain(queries, "queries")
    result = "query_id long, vec_id long, score long"
    top = every.select(F.size("v").alias("n")).first()
    count = asked.count()
    if not top or not count:
        return ranked(spark.createDataFrame([], result), k)

    dimension = max(1, top["n"])
    sample = every.orderBy(F.xxhash64("id")).limit(max(dimension, SAMPLE_CELLS // dimension)).select("v").toArrow()
    axes, first = rotation(matrix(sample["v"].combine_chunks()))
    head = every.select("length", "id").orderBy(F.desc("length"), "id").limit(LONGEST).toArrow()
    edge_length, edge_id = head["length"][-1].as_py(), head["id"][-1].as_py()
    longest = (F.col("length") > edge_length) | ((F.col("length") == edge_length) & (F.col("id") <= edge_id))

    def compared(part: DataFrame, shared) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            best = Best(*shared.value)
            for batch in batches:
                best.add(batch.column(0).to_numpy(), matrix(batch.column(1)))
            yield best.found()

        return part.select("id", "v").mapInArrow(run, result)

    blocks = -(-count * dimension // BLOCK_CELLS)
    asked = asked.withColumn("block", F.pmod(F.xxhash64(F.lit(1), "id"), F.lit(blocks)))
    found = []
    for block in range(blocks):
        part = asked.where(F.col("block") == block).select("id", "v").toArrow()
        if not len(part):
            continue
        ids, values = part["id"].to_numpy(), matrix(part["v"].combine_chunks())
        least = np.full(len(ids), np.iinfo(np.int64).min)
        shared = spark.sparkContext.broadcast((ids, values, k, axes, first, least))
        near = keep(ranked(compared(every.where(longest).repartition(spark.sparkContext.defaultParallelism), shared), k), "longest_found")
        reached = near.where(F.col("rank") == k).select("query_id", "score").toArrow()
        order = np.argsort(ids)
        least[order[np.searchsorted(ids, reached["query_id"].to_numpy(), sorter=order)]] = reached["score"].to_numpy()
        # No vector shorter than this reaches any threshold; the scan skips them.
        own = np.sqrt((values.astype(np.float64) ** 2).sum(axis=1))
        needed = float(np.min(np.where(least > 0, least, 0) / np.maximum(own, 1e-300))) * (1 - 1e-9)
        rest = every.where(~longest & (F.col("length") >= needed * needed))
        shared = spark.sparkContext.broadcast((ids, values, k, axes, first, least))
        found.append(keep(near.drop("rank").unionByName(compared(rest, shared)), "products"))
    together = found[0]
    for more in found[1:]:
        together = together.unionByName(more)
    return ranked(together, k)
