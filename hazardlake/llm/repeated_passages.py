"""Removal of long passages that occur more than once anywhere in a corpus.

A passage of ``length`` bytes is repeated when the same bytes start at another
place too. Equal passages hold equal anchors: of the half-length runs inside a
passage, the one with the smallest hash. So only passages whose anchor repeats
need a look. They are told apart in blocks of neighbours around the anchor: a
block whose common core is unique repeats nowhere, one whose whole extent
always recurs repeats throughout. Those are counts by fingerprint, summed up
before the shuffle, so a passage in any number of documents costs one row per
task. The stretches of text in between are brought together by anchor, each
distinct one once, and their suffixes are sorted: a passage repeats if a
neighbour in that order shares all of its bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardlake.llm.suffix_order import common_prefixes, room, suffix_order
from hazardlake.llm.tables import keep
from hazardlake.llm.textbytes import BASE, GOLDEN, _powers, mix

NEAR = 16  # passages per block
PIECE = 1 << 19  # passages looked at together, which bounds memory in long texts
SHARD = 1 << 22  # bytes whose suffixes are sorted together; one anchor's stretches always are
CODES = mix((np.arange(256, dtype=np.uint64) + np.uint64(11)) * GOLDEN)


class Passages:
    """The passages of a run of text that start in one piece of it."""

    up = down = np.zeros(0, np.uint64)

    def __init__(self, data: np.ndarray, length: int):
        if len(Passages.up) <= len(data):
            Passages.up = _powers(BASE, len(data) + 1)
            Passages.down = _powers(pow(BASE, -1, 1 << 64), len(data) + 1)
        self.size, self.length, self.half = len(data), length, length // 2
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(CODES[data] * Passages.up[:len(data)], out=self.sums[1:])
        self.count = len(data) - length + 1
        runs = self.prints(np.arange(len(data) - self.half + 1), self.half)
        # The hash's upper part, then the place: the leftmost wins among equals.
        order = (runs & ~np.uint64((1 << 24) - 1)) | np.arange(len(runs), dtype=np.uint64)
        self.anchor = (_sliding_min(order, length - self.half + 1) & np.uint64((1 << 24) - 1)).astype(np.int64)
        self.anchor_print = runs[self.anchor].view(np.int64)

    def prints(self, start: np.ndarray, length: int) -> np.ndarray:
        """Fingerprint of the ``length`` bytes from each start on."""
        return mix((self.sums[start + length] - self.sums[start]) * Passages.down[start] + np.uint64(length))

    def blocks(self, which: np.ndarray):
        """(last start, core print, extent print or 0) of the blocks that hold passages ``which``."""
        # Counted from the anchor on, so that equal passages lie in like blocks;
        # one place may be reached from two anchors.
        anchor = self.anchor[which]
        last = np.unique(anchor - (anchor - which) // NEAR * NEAR)
        first = last - NEAR + 1
        core = self.prints(last, self.length - NEAR + 1)
        inside = (first >= 0) & (last + self.length <= self.size)
        extent = np.where(inside, self.prints(np.where(inside, first, 0), self.length + NEAR - 1), 0) if self.size >= self.length + NEAR - 1 else np.zeros(len(last), np.uint64)
        return last, core.view(np.int64), extent.astype(np.uint64).view(np.int64)


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` neighbours, from running minima within chunks of that width."""
    n = len(values)
    padded = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:n] = values
    chunks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(chunks, 1).ravel()
    behind = np.minimum.accumulate(chunks[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(behind[:n - width + 1], ahead[width - 1:n])


def pieces(text: str | None, length: int) -> Iterator[tuple[int, Passages]]:
    """(offset, passages) for each piece of a text; none for short texts."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    for start in range(0, len(data) - length + 1, PIECE):
        yield start, Passages(data[start:start + PIECE + length - 1], length)


def _batch(columns: list[list], schema: list[tuple[str, pa.DataType]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c) if c else [], t) for c, (_, t) in zip(columns, schema)], names=[n for n, _ in schema])


def _shared_runs(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Runs of passages that occur twice or more in stretches with one anchor.

    Stretches arrive sorted by anchor and are sorted out in shards of whole groups.
    """
    shard: list[tuple] = []
    group: list[tuple] = []
    size = 0
    for print_, digest, times, held in (row for b in batches for row in zip(*(b.column(c).to_pylist() for c in ("print", "digest", "times", "held")))):
        if group and group[0][0] != print_:
            known = [g for g in group if g[2] > 1]
            if len(known) == len(group):  # each stretch repeats as a whole
                yield _runs([g[1] for g in group], [0] * len(group), [len(g[3]) - length + 1 for g in group])
            elif len(group) > 1:  # a single stretch has nothing to be compared with
                shard += group
                size += sum(len(g[3]) for g in group)
            group = []
            if size > SHARD:
                yield _sort_shard(shard, length)
                shard, size = [], 0
        group.append((print_, digest, times, held))
    if shard or group:
        yield _sort_shard(shard + group, length)


def _runs(digests: list, low, high) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(digests, pa.binary()), pa.array(low, pa.int64()), pa.array(high, pa.int64())], names=["digest", "low", "high"])


def _sort_shard(shard: list[tuple], length: int) -> pa.RecordBatch:
    """Passages with a neighbour among the sorted suffixes that shares all their bytes."""
    begins = np.cumsum([0, *(len(row[3]) + 1 for row in shard)])
    text = room(int(begins[-1]) + 1, np.int16)
    for begin, (_, _, times, held) in zip(begins, shard):  # bytes from 2 on, 1 between stretches, 0 at the end
        text[begin:begin + len(held)] = np.frombuffer(held, np.uint8)
        text[begin:begin + len(held)] += 2
        text[begin + len(held)] = 1
    before, shared = common_prefixes(text, suffix_order(text))
    alike = np.flatnonzero(shared >= length)
    gone = room(len(text) + 1, bool)
    gone[alike] = gone[before[alike]] = True
    for begin, end, (_, _, times, _) in zip(begins, begins[1:], shard):
        gone[begin:end] |= times > 1
        gone[max(begin, end - length):end] = False  # starts too close to the end of their stretch
    edges = np.flatnonzero(np.diff(gone, prepend=False))
    low, high = edges[::2], edges[1::2]
    own = np.searchsorted(begins, low, "right") - 1
    return _runs([shard[k][1] for k in own], low - begins[own], high - begins[own])


def repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = 400) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_bytes, n_removed, n_spans, kept_sha256.

    Texts count as UTF-8 bytes, null as empty. Every byte inside a repeated
    passage of ``length`` bytes is removed, overlapping and self-overlapping
    ones included; n_spans counts the removed runs and kept_sha256 is of what
    is left. Repeated rows repeat each other. Other columns are not read.
    """
    # Rows that repeat id and text give equal results, so the pair is the key.
    keyed = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(text, F.lit("")).alias("text")).withColumn("key", F.xxhash64("doc_id", "text"))
    kind = docs.schema[doc_id].dataType.simpleString()

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, hashes, prints, times = [], [], [], []
            for value in batch.column("text").to_pylist():
                data = value.encode()
                sizes.append(len(data))
                hashes.append(hashlib.sha256(data).hexdigest())
                # An anchor counts once for each place it stands at.
                found = [p.anchor_print[np.unique(p.anchor, return_index=True)[1]] for _, p in pieces(value, length)]
                own, count = np.unique(np.concatenate(found), return_counts=True) if found else (np.zeros(0, np.int64), np.zeros(0, np.int64))
                prints.append(own)
                times.append(count)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("key"), pa.array(sizes, pa.int64()), pa.array(hashes, pa.string()),
                                              pa.array(prints, pa.list_(pa.int64())), pa.array(times, pa.list_(pa.int64()))],
                                             names=["doc_id", "key", "n_bytes", "sha256", "prints", "times"])

    whole = keep(keyed.mapInArrow(anchors, f"doc_id {kind}, key long, n_bytes long, sha256 string, prints array<long>, times array<long>"), "passage_anchors")
    placed = whole.select("key", F.explode(F.arrays_zip("prints", "times")).alias("a")).select("key", F.col("a.prints").alias("print"), F.col("a.times").alias("times"))
    met = keep(placed.groupBy("print").agg(F.sum("times").alias("times")).where("times > 1").select("print"), "repeated_anchors")
    active = keep(placed.join(met, "print").groupBy("key").agg(F.collect_set("print").alias("prints")), "active_texts")  # one text's own anchors
    texts = keep(keyed.dropDuplicates(["key"]).join(active, "key").select("key", "text", "prints")
                 .join(whole.groupBy("key").agg(F.count("*").alias("rows")), "key"), "texts_with_repeats")

    def candidates(passages: Passages, prints) -> np.ndarray:
        return np.flatnonzero(np.isin(passages.anchor_print, np.asarray(prints, np.int64)))

    block = [("key", pa.int64()), ("offset", pa.int64()), ("last", pa.int64()), ("core", pa.int64()), ("extent", pa.int64())]

    def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, value, prints in zip(*(batch.column(c).to_pylist() for c in ("key", "text", "prints"))):
                for offset, passages in pieces(value, length):
                    which = candidates(passages, prints)
                    if len(which):
                        # A text's own repeats need no partner; one of each goes on.
                        which = which[np.unique(passages.prints(which, length), return_index=True)[1]]
                        found = passages.blocks(which)
                        same = [np.full(len(found[0]), v, np.int64) for v in (key, offset)]
                        yield _batch([[c] for c in (*same, *found)], block)

    blocks = keep(texts.mapInArrow(to_blocks, ", ".join(f"{n} long" for n, _ in block)), "passage_blocks")
    cores = blocks.groupBy("core").agg(F.count("*").alias("n"), F.min("extent").alias("low"), F.max("extent").alias("high")).where("n > 1")
    alike = (F.col("low") == F.col("high")) & (F.col("low") != 0)
    judged = keep(blocks.join(keep(cores.select("core", alike.alias("whole")), "repeated_cores"), "core").select("key", "offset", "last", "whole"), "judged_blocks")

    def listed(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("key").agg(F.collect_list(F.struct("offset", "last")).alias(name))

    def inside(found, offset: int, passages: Passages) -> np.ndarray:
        """The passages of the listed blocks of this piece."""
        last = np.array([b["last"] for b in found or [] if b["offset"] == offset], np.int64)
        starts = (last[:, None] - np.arange(NEAR)).ravel()
        return np.unique(starts[(starts >= 0) & (starts < passages.count)])

    def to_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, value, found in zip(*(batch.column(c).to_pylist() for c in ("key", "text", "open"))):
                data, rows = value.encode(), []
                for offset, passages in pieces(value, length):
                    starts = inside(found, offset, passages)
                    if not len(starts):
                        continue
                    anchor = passages.anchor[starts]
                    cuts = np.flatnonzero((np.diff(starts) != 1) | (np.diff(anchor) != 0)) + 1
                    for low, high in zip([0, *cuts], [*cuts, len(starts)]):
                        held = data[offset + starts[low]:offset + starts[high - 1] + length]
                        rows.append((key, offset, int(starts[low]), int(passages.anchor_print[starts[low]]), hashlib.sha256(held).digest(), held))
                for at in range(0, len(rows), 4096):
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows[at:at + 4096])], names=["key", "offset", "start", "print", "digest", "held"])

    stretches = keep(texts.join(listed(judged.where("not whole"), "open"), "key").select("key", "text", "open")
                     .mapInArrow(to_stretches, "key long, offset long, start long, print long, digest binary, held binary"), "open_stretches")
    # Equal passages have equal anchors, so all that may be equal meet in one shard.
    held = stretches.agg(F.sum(F.length("held"))).first()[0] or 0
    shards = max(docs.sparkSession.sparkContext.defaultParallelism, held // SHARD)
    sorted_out = (stretches.groupBy("print", "digest").agg(F.count("*").alias("times"), F.first("held").alias("held"))
                  .repartition(shards, "print").sortWithinPartitions("print")
                  .mapInArrow(partial(_shared_runs, length=length), "digest binary, low long, high long"))
    again = (stretches.select("key", "offset", "start", "digest").join(keep(sorted_out, "shared_runs"), "digest")
             .select("key", "offset", (F.col("start") + F.col("low")).alias("low"), (F.col("start") + F.col("high")).alias("high")))
    single = again.groupBy("key").agg(F.collect_list(F.struct("offset", "low", "high")).alias("single"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, value, prints, count, found, single in zip(*(batch.column(c).to_pylist() for c in ("key", "text", "prints", "rows", "found", "single"))):
                data = np.frombuffer(value.encode(), np.uint8)
                starts, marks, known = [], [], []
                for offset, passages in pieces(value, length):
                    which = candidates(passages, prints)
                    starts.append(which + offset)
                    marks.append(passages.prints(which, length).view(np.int64))
                    runs = [np.arange(r["low"], r["high"]) for r in single or [] if r["offset"] == offset]
                    known.append(passages.prints(np.concatenate([inside(found, offset, passages), *runs]), length).view(np.int64))
                starts, marks = np.concatenate(starts), np.concatenate(marks)
                _, back, times = np.unique(marks, return_inverse=True, return_counts=True)
                gone = starts[(count > 1) | (times[back] > 1) | np.isin(marks, np.concatenate(known))]
                edges = np.zeros(len(data) + 1, np.int64)
                np.add.at(edges, gone, 1)
                np.add.at(edges, gone + length, -1)
                covered = np.cumsum(edges[:-1]) > 0
                rows.append((key, int(covered.sum()), int(np.count_nonzero(np.diff(np.concatenate([[False], covered]).astype(np.int8)) == 1)),
                             hashlib.sha256(data[~covered].tobytes()).hexdigest()))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["key", "n_removed", "n_spans", "kept_sha256"])

    cut = (texts.join(listed(judged.where("whole"), "found"), "key", "left").join(single, "key", "left")
           .mapInArrow(remove, "key long, n_removed long, n_spans long, kept_sha256 string"))
    return whole.select("doc_id", "key", "n_bytes", "sha256").join(keep(cut, "cut_texts"), "key", "left").select(
        "doc_id", "n_bytes", F.coalesce("n_removed", F.lit(0)).alias("n_removed"), F.coalesce("n_spans", F.lit(0)).alias("n_spans"),
        F.coalesce("kept_sha256", "sha256").alias("kept_sha256"))
