"""Arrow text columns as numpy arrays: bytes, words and 64-bit hashes.

Everything works on whole columns of a batch at once; large inputs go through
in slices cut between words, so scratch memory stays at a few dozen MB.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE = 1 << 20
TEXT_SLICE = 1 << 18  # bytes of text for steps that hold many arrays as long as their slice


def flat(column) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column, and where each row starts (nulls are empty)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    text = pc.fill_null(column, "").cast(pa.large_string())
    if not len(text):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(text.buffers()[1], np.int64)[text.offset:text.offset + len(text) + 1]
    data = np.frombuffer(text.buffers()[2], np.uint8) if text.buffers()[2] else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], text: str | int, size: int = 4 * SLICE) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``size`` bytes of text, or one row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        at = 0
        while at < len(batch):
            upto = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + size, "right")))
            yield batch.slice(at, upto - at)
            at = upto


def mix(x: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit value of each 64-bit value (the splitmix64 finaliser)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


GOLDEN = np.uint64(0x9E3779B97F4A7C15)
BASE = 0x5851F42D4C957F2D  # any odd number: powers must have an inverse


def _powers(base: int, n: int) -> np.ndarray:
    out = np.ones(1, np.uint64)
    step = base
    while len(out) < n:
        out = np.concatenate([out, out * np.uint64(step)])
        step = step * step & (1 << 64) - 1
    return out[:n]


def lower_table() -> np.ndarray:
    """Each byte with A-Z lower-cased."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


def separators(codes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(codes)] = True
    return table


WHITE = separators([0x20, *range(0x09, 0x0E)])


class Words:
    """Finds the words of a batch: runs of bytes that are no separator.

    ``hashes`` are equal for words with the same bytes after lower-casing A-Z.
    """

    def __init__(self, separator: np.ndarray = WHITE):
        self.separator = separator
        self.codes = mix(lower_table().astype(np.uint64) * GOLDEN + GOLDEN)
        self.up = self.down = np.zeros(0, np.uint64)

    def _hashes(self, data, starts, ends):
        if len(self.up) < len(data) + 1:
            self.up = _powers(BASE, len(data) + 1)
            self.down = _powers(pow(BASE, -1, 1 << 64), len(data) + 1)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.codes[data] * self.up[:len(data)], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * self.down[starts] + (ends - starts).astype(np.uint64))

    def of(self, data: np.ndarray, offsets: np.ndarray):
        """(hash of each word, start byte, end byte, first word of each row)."""
        if not len(data):
            return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
        inside = ~self.separator[data]
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        before = np.empty(len(data), bool)
        before[0], before[1:] = True, ~inside[:-1]
        starts = np.flatnonzero(inside & (before | edge[:-1]))
        after = np.empty(len(data), bool)
        after[-1], after[:-1] = True, ~inside[1:]
        ends = np.flatnonzero(inside & (after | edge[1:])) + 1
        hashes = np.empty(len(starts), np.uint64)
        at = 0
        while at < len(starts):
            upto = max(at + 1, int(np.searchsorted(ends, starts[at] + SLICE, "right")))
            low, high = starts[at], ends[upto - 1]
            hashes[at:upto] = self._hashes(data[low:high], starts[at:upto] - low, ends[at:upto] - low)
            at = upto
        return hashes, starts, ends, np.searchsorted(starts, offsets)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of runs of ``size`` words; shorter texts count as
    one run of all their words, texts without words give none."""
    if not len(words):
        return words
    size = min(size, len(words))
    n = len(words) - size + 1
    total = np.full(n, size, np.uint64)
    for k in range(size):
        total = mix(total * GOLDEN + words[k:k + n]) if k else total * GOLDEN + words[:n]
    return np.unique(mix(total))
