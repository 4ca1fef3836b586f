"""Exact deduplication by composable polynomial fingerprints.

A text is hashed chunk by chunk; two neighbouring hashes combine into that of
the joined text by shifting the left one by the length of the right one, so
chunks may be hashed in any order or place. Texts with equal fingerprints are
then compared chunk by chunk, and only texts that agree throughout are copies.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardlake.llm.tables import keep

CHUNK = 1 << 16
MODULUS = (1 << 31) - 1
BASES = (1_000_003_001 % MODULUS, 7_919_191)


class Fingerprint(NamedTuple):
    """Length of a byte string and its polynomial value under each base."""

    length: int
    values: tuple[int, ...]

    def __add__(self, right: "Fingerprint") -> "Fingerprint":
        """The fingerprint of this text followed by ``right``."""
        return Fingerprint(self.length + right.length, tuple(
            (a * pow(base, right.length, MODULUS) + b) % MODULUS
            for a, b, base in zip(self.values, right.values, BASES)))


EMPTY = Fingerprint(0, (0,) * len(BASES))


def _descending_powers(base: int) -> np.ndarray:
    powers = [1]
    for _ in range(CHUNK - 1):
        powers.append(powers[-1] * base % MODULUS)
    return np.array(powers[::-1], np.uint64)


POWERS = [_descending_powers(base) for base in BASES]


def chunks(data: bytes) -> list[bytes]:
    return [data[k:k + CHUNK] for k in range(0, len(data), CHUNK)]


def chunk_fingerprint(chunk: bytes) -> Fingerprint:
    """Products stay under 2^39 and a chunk has 2^16 bytes, so sums fit 64 bits."""
    symbols = np.frombuffer(chunk, np.uint8).astype(np.uint64) + np.uint64(1)
    return Fingerprint(len(chunk), tuple(int(symbols @ powers[CHUNK - len(chunk):]) % MODULUS for powers in POWERS))


def fingerprint(data: bytes) -> Fingerprint:
    return reduce(Fingerprint.__add__, map(chunk_fingerprint, chunks(data)), EMPTY)


def normalised(text: str | None) -> bytes:
    """UTF-8 bytes with A-Z lower-cased; null counts as empty."""
    return (text or "").encode().lower()


def packed(mark: Fingerprint, bits: int) -> int:
    """Both values as one number of ``bits`` bits (fewer bits collide sooner)."""
    return (mark.values[0] << 31 | mark.values[1]) & (1 << bits) - 1


def fingerprints(docs: DataFrame, doc_id: str, text: str, bits: int) -> DataFrame:
    """doc_id, n_bytes, fingerprint and text_sha256 of every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = [normalised(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(map(len, data), pa.int64()),
                pa.array([packed(fingerprint(d), bits) for d in data], pa.int64()),
                pa.array([hashlib.sha256(d).hexdigest() for d in data], pa.string())],
                names=["doc_id", "n_bytes", "fingerprint", "text_sha256"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(doc_id, text).mapInArrow(run, f"doc_id {kind}, n_bytes long, fingerprint long, text_sha256 string")


def differing(docs: DataFrame, doc_id: str, text: str, suspects: DataFrame, bits: int) -> DataFrame:
    """The (n_bytes, fingerprint) of ``suspects`` whose texts are not all alike.

    Chunks at the same place meet by content: equal ones collapse before the
    shuffle, so a group of any size sends one copy per task.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for value in batch.column(0):
                data = normalised(value.as_py())
                mark, parts = packed(fingerprint(data), bits), chunks(data)
                yield pa.RecordBatch.from_pydict({
                    "n_bytes": pa.array([len(data)] * len(parts), pa.int64()),
                    "fingerprint": pa.array([mark] * len(parts), pa.int64()),
                    "place": pa.array(range(len(parts)), pa.int64()), "chunk": pa.array(parts, pa.binary())})

    members = docs.join(suspects, docs[doc_id].eqNullSafe(suspects["doc_id"]), "left_semi").select(text)
    parts = members.mapInArrow(run, "n_bytes long, fingerprint long, place long, chunk binary").distinct()
    return (parts.groupBy("n_bytes", "fingerprint", "place").count().where("count > 1")
            .select("n_bytes", "fingerprint").distinct())


def exact_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", bits: int = 62) -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept, text_sha256, n_bytes.

    Texts are copies when identical after lower-casing A-Z; null counts as
    empty. The row with the largest id stays (null ids come last; among rows
    that repeat an id, one stays). Other columns of ``docs`` are not read.
    """
    # The row number tells repeated ids apart; it is fixed by storing the rows.
    marks = keep(fingerprints(docs, doc_id, text, bits).withColumn("row_no", F.monotonically_increasing_id()), "exact_marks")
    same = ["n_bytes", "fingerprint"]

    def grouped(rows: DataFrame) -> DataFrame:
        return keep(rows.groupBy(*same).agg(F.max(F.struct("doc_id", "row_no")).alias("stays"), F.count("*").alias("group_size")), "exact_groups")

    groups = grouped(marks)
    suspects = marks.join(groups.where("group_size > 1"), same).select("doc_id").distinct()
    collided = keep(differing(docs, doc_id, text, suspects, bits), "exact_collisions")
    if not collided.isEmpty():
        told_apart = collided.select(*same, F.lit(True).alias("collided"))
        marks = marks.join(told_apart, same, "left").withColumn("variant", F.when(F.col("collided"), F.col("text_sha256")).otherwise("")).drop("collided")
        same = [*same, "variant"]
        groups = grouped(marks)
    return marks.join(groups, same).select(
        "doc_id", F.col("stays.doc_id").alias("keep_id"), "group_size",
        (F.col("row_no") == F.col("stays.row_no")).alias("kept"), "text_sha256", "n_bytes")


def without_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` less the copies. Rows that repeat both id and text count as one row."""
    found = keep(exact_copies(docs, doc_id, text), "exact_copies")
    by_id = found.groupBy(F.col("doc_id").alias("_id")).agg(F.bool_and("kept").alias("_all"), F.bool_or("kept").alias("_some"))
    dropped = by_id.where("not _all")
    rest = docs.join(dropped, docs[doc_id].eqNullSafe(dropped["_id"]), "left_anti")
    mixed = by_id.where("_some and not _all").select("_id")
    if mixed.isEmpty():
        return rest
    # An id shared by kept and dropped rows: decide these few rows by their texts.
    stays = found.where("kept").select(F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_sha"))
    lowered = F.translate(F.coalesce(F.col(text), F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    key = "_" + max(docs.columns, key=len)  # a name that no column has
    unsure = docs.join(mixed, docs[doc_id].eqNullSafe(mixed["_id"]), "left_semi").withColumn(key, F.sha2(lowered, 256))
    chosen = unsure.dropDuplicates([doc_id, key])
    return rest.unionByName(chosen.join(stays, chosen[doc_id].eqNullSafe(stays["_id"]) & (chosen[key] == stays["_sha"]), "left_semi").drop(key))
