"""Benchmark decontamination with spaced seeds.

A seed is a fixed mask over a run of words: positions marked ``1`` are hashed,
the others are ignored, so two runs still meet when words at ignored places
were substituted. Where a document and a benchmark item share a seed, both are
aligned there and compared word by word; the longest stretch that agrees well
enough decides. The seeds are chosen so that every overlap holds one, whichever
of its words were substituted. The benchmark is applied in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardlake.llm.textbytes import SLICE, TEXT_SLICE, Words, flat, mix, separators, slices

LEAST_WORDS = 13  # an overlap counts from so many words on, or when it covers a shorter item
PER_DIFFERENCE = 4  # words that agree for each one that differs, so 80% of an overlap
# Seeds by the number of words from which on an item is sought with them; items
# of fewer than the first are too common to tell anything. Longer items need
# longer overlaps, in which rarer seeds are still sure to occur.
SEEDS = {5: ("1111", "11011", "10111", "11101"),
         10: ("11111", "110111", "11010011"),
         17: ("111111", "1101111", "11010111", "11100010011")}
BLOCK_CHARS = 4_000_000
FILTER_BITS = 22  # at most; a small benchmark needs fewer

# Words are runs of ASCII letters and digits and of non-ASCII characters.
NOT_WORD = separators(c for c in range(128) if not chr(c).isalnum())


def word_hashes(finder: Words, column) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word (A-Z and accented Latin capitals lower-cased), first word of each row."""
    data, offsets = flat(column)
    accented = np.zeros(len(data), bool)
    accented[1:] = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)
    hashes, _, _, first = finder.of(np.where(accented, data + 32, data).astype(np.uint8), offsets)
    return hashes, first


def seed_hashes(words: np.ndarray, seed: str, number: int) -> np.ndarray:
    """Hash of the marked words from each position on."""
    n = max(0, len(words) - len(seed) + 1)
    total = np.full(n, number + len(seed) * 256, np.uint64)
    for k, mark in enumerate(seed):
        if mark == "1":
            total += words[k:k + n] * (mix(np.array([k + 1]))[0] | np.uint64(1))
    return total


def least_overlap(item_words):
    """Words that an overlap with an item of so many words must have."""
    share = PER_DIFFERENCE + 1
    return np.minimum(LEAST_WORDS, (PER_DIFFERENCE * item_words + share - 1) // share)


def longest_stretches(same: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(words that agree, length, start) of the longest stretch of each row in which
    enough words agree; ``same`` holds rows of ``sizes`` words one after the other.

    With 1 for each word that agrees and -PER_DIFFERENCE for each other, enough
    agree where the sum is not negative. So a stretch that ends at a place starts
    best at the first place whose sum from the row's start is no higher.
    """
    row = np.repeat(np.arange(len(sizes)), sizes + 1)  # one place before each word and one at the end
    first = np.cumsum(sizes + 1) - sizes - 1
    gain = np.zeros(len(row), np.int64)
    gain[np.delete(np.arange(len(row)), first)] = np.where(same, 1, -PER_DIFFERENCE)
    sums = np.cumsum(gain)
    # Each row lies wholly below the one before, so one search serves all.
    sums -= sums[first][row] + row * ((PER_DIFFERENCE + 1) * int(sizes.max(initial=0)) + 1)
    start = np.searchsorted(-np.minimum.accumulate(sums), -sums)
    length = np.arange(len(row)) - start
    agree = (sums - sums[start] + PER_DIFFERENCE * length) // (PER_DIFFERENCE + 1)
    rank = length * (len(row) + 1) + agree
    best = np.flatnonzero(rank == np.maximum.reduceat(rank, first)[row])
    end = best[np.searchsorted(best, first)]
    return agree[end], length[end], start[end] - first


class BenchmarkBlock:
    """Items of a benchmark with the seeds of each, ready to look up."""

    def __init__(self, items: list[tuple]):
        self.items = [key for key, _ in items]
        self.words, self.first = word_hashes(Words(NOT_WORD), pa.array([text for _, text in items], pa.string()))
        lengths = np.diff(self.first)
        self.least = least_overlap(lengths)
        self.item_of = np.repeat(np.arange(len(items)), lengths)
        group = np.searchsorted(list(SEEDS), lengths, "right") - 1
        self.seeds = [(seed, g) for g, seeds in enumerate(SEEDS.values()) if (group == g).any() for seed in seeds]
        self.tables = []
        for number, (seed, g) in enumerate(self.seeds):
            at = np.arange(max(0, len(self.words) - len(seed) + 1))
            inside = (self.item_of[at] == self.item_of[at + len(seed) - 1]) & (group[self.item_of[at]] == g)
            hashes, at = seed_hashes(self.words, seed, number)[inside], at[inside]
            order = np.argsort(hashes, kind="stable")
            bits = min(FILTER_BITS, len(hashes).bit_length() + 6)
            seen = np.zeros(1 << bits, bool)
            seen[mix(hashes) >> np.uint64(64 - bits)] = True
            self.tables.append((hashes[order], at[order], seen, np.uint64(64 - bits)))

    def overlaps(self, words: np.ndarray, first: np.ndarray) -> dict[tuple[int, int], tuple[int, int, int]]:
        """(row, item) -> (words that agree, length, first word in the row) of the longest overlap."""
        sought = [np.zeros((0, 3), np.int64)]
        for number, ((seed, _), (hashes, at, seen, unused)) in enumerate(zip(self.seeds, self.tables)):
            found = seed_hashes(words, seed, number)
            place = np.flatnonzero(seen[mix(found) >> unused])
            low, high = np.searchsorted(hashes, found[place]), np.searchsorted(hashes, found[place], "right")
            times = high - low
            where = np.repeat(place, times)
            nth = np.arange(len(where)) - np.repeat(np.cumsum(times) - times, times)
            there = at[np.repeat(low, times) + nth]
            sought.append(np.stack([where - there, self.item_of[there], np.searchsorted(first, where, "right") - 1], 1))
        shift, item, row = np.unique(np.concatenate(sought), axis=0).T
        low = np.maximum(self.first[item], first[row] - shift)
        sizes = np.minimum(self.first[item + 1], first[row + 1] - shift) - low
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        # Alignments are compared in groups of about SLICE words.
        for part in np.split(np.arange(len(item)), np.flatnonzero(np.diff(np.cumsum(sizes) // SLICE)) + 1):
            if not len(part):
                continue
            size = sizes[part]
            at = np.arange(size.sum()) + np.repeat(low[part] - np.cumsum(size) + size, size)
            agree, length, start = longest_stretches(self.words[at] == words[at + np.repeat(shift[part], size)], size)
            start += (low + shift - first[row])[part]
            for k in np.flatnonzero(length >= self.least[item[part]]).tolist():
                key = int(row[part[k]]), int(item[part[k]])
                best[key] = max(best.get(key, (0, 0, 0)), (int(agree[k]), int(length[k]), int(start[k])))
        return best


def blocks(benchmark: DataFrame, item_id: str, text: str) -> Iterator[BenchmarkBlock]:
    """The whole benchmark, in blocks of about ``BLOCK_CHARS`` characters."""
    rows = benchmark.select(item_id, text).where(F.length(text) > 0)
    parts = -(-(rows.agg(F.sum(F.length(text))).first()[0] or 0) // BLOCK_CHARS)
    for part in range(parts):
        yield BenchmarkBlock([tuple(r) for r in rows.where(F.pmod(F.xxhash64(text), F.lit(parts)) == part).collect()])


def contaminated(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id") -> DataFrame:
    """One row per document and benchmark item that overlap: doc_id, item_id,
    matched_words, overlap_words, first_word (counted from 0 in the document).

    An overlap has at least 13 words (or 80% of a shorter item), of which 80%
    agree in place. Clean documents, null and empty texts give no row; items of
    under five words are not sought. Other columns are not read.
    """
    result = None
    key, item = (t.schema[c].dataType.simpleString() for t, c in ((docs, doc_id), (benchmark, item_id)))
    schema = f"doc_id {key}, item_id {item}, matched_words long, overlap_words long, first_word long"
    for block in blocks(benchmark, item_id, text):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            finder = Words(NOT_WORD)
            for batch in slices(batches, 1, TEXT_SLICE):
                found = shared.value.overlaps(*word_hashes(finder, batch.column(1)))
                if found:
                    rows, items = zip(*found)
                    agree, length, start = zip(*found.values())
                    yield pa.RecordBatch.from_arrays([
                        batch.column(0).take(pa.array(rows)), pa.array([shared.value.items[k] for k in items]),
                        pa.array(agree, pa.int64()), pa.array(length, pa.int64()), pa.array(start, pa.int64())],
                        names=["doc_id", "item_id", "matched_words", "overlap_words", "first_word"])

        part = docs.select(doc_id, text).mapInArrow(run, schema)
        result = part if result is None else result.union(part)
    return result if result is not None else docs.sparkSession.createDataFrame([], schema)


def without_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id") -> DataFrame:
    """``docs`` less the rows that overlap a benchmark item."""
    for block in blocks(benchmark, item_id, text):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            finder = Words(NOT_WORD)
            for batch in slices(batches, text, TEXT_SLICE):
                hit = {row for row, _ in shared.value.overlaps(*word_hashes(finder, batch.column(text)))}
                yield batch.filter(pa.array([k not in hit for k in range(len(batch))], pa.bool_()))

        docs = docs.mapInArrow(run, docs.schema)
    return docs
