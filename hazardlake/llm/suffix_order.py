"""Sorted suffixes of a text and their common prefixes, by external induced sorting.

Only suffixes that start a rise (``stars``) are sorted themselves: their pieces
get names, and the text of names is sorted the same way, recursively. A queue
then induces the falling suffixes from the stars, and a second one the rising
suffixes from the falling ones. Queues leave in order of key and keep all but
the range of keys at hand on disk; texts and orders are memory-mapped. So a
text may be far larger than memory, as long as no single range is.
"""

from __future__ import annotations

import os
import tempfile
from collections.abc import Iterator

import numpy as np

BLOCK = 1 << 18
MEMORY = 1 << 26  # bytes that an array or a queue holds before it goes to disk
RANGES = 250  # at most 255
LAST = np.iinfo(np.int64).max


def spill_file():
    """A nameless file in the folder where Spark spills, gone with the task."""
    return tempfile.TemporaryFile(dir=os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0] or None)


def room(size: int, kind=np.int64, memory: int = MEMORY) -> np.ndarray:
    """Zeros, on disk if there are many."""
    if size * np.dtype(kind).itemsize <= memory:
        return np.zeros(size, kind)
    return np.memmap(spill_file(), kind, "w+", shape=(size,))


def blocks(size: int) -> Iterator[slice]:
    return (slice(at, min(at + BLOCK, size)) for at in range(0, size, BLOCK))


class Queue:
    """Pairs (key, value) that leave by key, equal keys in order of arrival.

    Nothing may arrive with a smaller key than the last one that left.
    """

    def __init__(self, sample: np.ndarray, memory: int = MEMORY):
        sample = np.sort(sample)
        self.bounds = np.unique(sample[::len(sample) // RANGES + 1])
        self.held: list[list[np.ndarray]] = [[] for _ in range(len(self.bounds) + 1)]
        self.files: dict[int, object] = {}
        self.size, self.memory = 0, memory
        self.at, self.front = -1, np.zeros((2, 0), np.int64)

    def push(self, keys: np.ndarray, values: np.ndarray) -> None:
        into = np.searchsorted(self.bounds, keys, "right").astype(np.uint8)
        order = np.argsort(into, kind="stable")
        pairs, into = np.stack([keys[order], values[order]]), into[order]
        cuts = np.flatnonzero(np.diff(into)) + 1
        for low, high in zip([0, *cuts], [*cuts, len(into)]):
            if high > low and into[low] == self.at:
                self._join(pairs[:, low:high])
            elif high > low:
                self.held[into[low]].append(pairs[:, low:high])
                self.size += 16 * int(high - low)
        if self.size > self.memory:
            self._spill()

    def _join(self, new: np.ndarray) -> None:
        new = new[:, np.argsort(new[0], kind="stable")]
        to = np.searchsorted(self.front[0], new[0], "right") + np.arange(new.shape[1])
        joined = np.empty((2, self.front.shape[1] + new.shape[1]), np.int64)
        old = np.ones(joined.shape[1], bool)
        old[to] = False
        joined[:, to], joined[:, old] = new, self.front
        self.front = joined

    def _spill(self) -> None:
        for k, parts in enumerate(self.held):
            if parts:
                file = self.files.setdefault(k, None) or spill_file()
                self.files[k] = file
                file.write(np.concatenate(parts, 1).T.tobytes())
                self.held[k] = []
        self.size = 0

    def head(self, most: int) -> np.ndarray | None:
        """The next pairs, at least one and at most ``most``; None at the end."""
        while not self.front.shape[1]:
            self.at += 1
            if self.at == len(self.held):
                return None
            parts, self.held[self.at] = self.held[self.at], []
            self.size -= 16 * sum(p.shape[1] for p in parts)
            if file := self.files.pop(self.at, None):
                file.seek(0)
                parts.insert(0, np.frombuffer(file.read(), np.int64).reshape(-1, 2).T)
            if parts:
                pairs = np.concatenate(parts, 1)
                self.front = pairs[:, np.argsort(pairs[0], kind="stable")]
        return self.front[:, :most]

    def drop(self, count: int) -> None:
        self.front = self.front[:, count:]


def _rising(text: np.ndarray, memory: int) -> np.ndarray:
    """Whether each suffix is smaller than the next one; the last one counts as rising."""
    rising = room(len(text), bool, memory)
    rising[-1] = True
    for part in reversed(list(blocks(len(text) - 1))):
        own, after = text[part], text[part.start + 1:part.stop + 1]
        turns = np.flatnonzero(own != after)
        sizes = np.diff(np.concatenate([[-1], turns, [len(own) - 1]]))
        rising[part] = np.repeat(np.append(own[turns] < after[turns], rising[part.stop]), sizes)
    return rising


def _names(text: np.ndarray, rising: np.ndarray, stars: np.ndarray, memory: int) -> tuple[np.ndarray, bool]:
    """A number for the piece from each star to the next, in the order of the pieces, and whether all differ."""
    count, top = len(stars), int(text.max())
    bits = (2 * top + 1).bit_length()
    names, depth = room(count, np.int64, memory), 0
    ends = np.append(stars[1:], len(text) - 1)
    left = np.arange(count)
    while len(left):
        width = max(1, (63 - (count.bit_length() if depth else 0)) // bits)

        def keys(which: np.ndarray) -> np.ndarray:
            key = names[which]
            for k in range(depth, depth + width):
                at = stars[which] + k
                inside = at <= ends[which]
                at = np.where(inside, at, 0)
                key = key << bits | np.where(inside, 2 * text[at].astype(np.int64) + rising[at], 0)
            return key

        queue = Queue(keys(left[::len(left) // 4096 + 1]), memory)
        for part in blocks(len(left)):
            queue.push(keys(left[part]), left[part])
        seen, key_before, group_before, key_start, group_start = 0, -1, -1, 0, 0
        while (pairs := queue.head(BLOCK)) is not None:
            key, which = pairs
            place = np.arange(seen, seen + len(key))
            group = names[which]
            new = np.maximum.accumulate(np.where(key != np.append(key_before, key[:-1]), place, key_start))
            first = np.maximum.accumulate(np.where(group != np.append(group_before, group[:-1]), place, group_start))
            names[which] = group + new - first
            seen, key_before, group_before, key_start, group_start = seen + len(key), key[-1], group[-1], new[-1], first[-1]
            queue.drop(len(key))
        depth += width
        left = left[stars[left] + depth <= ends[left]]
    used = room(count, bool, memory)
    used[names] = True
    return names, bool(used.all())


def _induce(text: np.ndarray, wanted, top: int | None, seeds: np.ndarray, size: int, memory: int) -> np.ndarray:
    """The ``wanted`` suffixes and the seeds in order; in falling order if ``top`` is given."""
    def key(at: np.ndarray) -> np.ndarray:
        symbols = text[at].astype(np.int64)
        return 2 * (symbols if top is None else top - symbols)

    queue = Queue(key(np.arange(0, len(text), len(text) // 4096 + 1)), memory)
    for part in blocks(len(seeds)):
        queue.push(key(seeds[part]) + 1, seeds[part])
    order, done, ahead = room(size, np.int64, memory), 0, 1024
    while (pairs := queue.head(ahead)) is not None:
        keys, places = pairs
        before = np.maximum(places - 1, 0)
        found = (places > 0) & wanted(before)
        new = np.where(found, key(before), LAST)
        # What these suffixes induce must not belong between them.
        count = int(np.count_nonzero(np.minimum.accumulate(new) >= keys))
        order[done:done + count] = places[:count]
        done += count
        queue.drop(count)
        if (found := found[:count]).any():
            queue.push(new[:count][found], before[:count][found])
        ahead = min(BLOCK, 2 * count + 64)
    return order[:done]


def suffix_order(text: np.ndarray, memory: int = MEMORY) -> np.ndarray:
    """Starts of all suffixes in order. The last symbol must be the smallest, and occur once."""
    if len(text) == 1:
        return np.zeros(1, np.int64)
    rising = _rising(text, memory)
    found = [part.start + 1 + np.flatnonzero(rising[part.start + 1:part.stop + 1] & ~rising[part][:len(text) - 1 - part.start]) for part in blocks(len(text) - 1)]
    stars = room(sum(map(len, found)), np.int64, memory)
    np.concatenate(found, out=stars)
    names, differ = _names(text, rising, stars, memory)
    if differ:
        sorted_stars = room(len(stars), np.int64, memory)
        sorted_stars[names] = stars
    else:
        sorted_stars = stars[suffix_order(names, memory)]
    falling = _induce(text, lambda at: ~rising[at], None, sorted_stars, len(text), memory)
    falling = falling[~rising[falling]][::-1]
    order = _induce(text, lambda at: rising[at], int(text.max()), falling, len(text), memory)[::-1]
    # Nothing precedes the smallest suffix that could induce it.
    return order if len(order) == len(text) else np.append(len(text) - 1, order)


def common_prefixes(text: np.ndarray, order: np.ndarray, memory: int = MEMORY) -> tuple[np.ndarray, np.ndarray]:
    """For each place the suffix before its own in order (-1: none), and how many symbols they share.

    Where both suffixes continue a pair one place earlier, they share one symbol
    less than that pair; only the others are compared.
    """
    previous, shared = room(len(text), np.int64, memory), room(len(text), np.int64, memory)
    previous[order[0]] = -1
    for part in blocks(len(order) - 1):
        previous[order[part.start + 1:part.stop + 1]] = order[part]
    reach = 0
    for part in blocks(len(text)):
        place, other = np.arange(part.start, part.stop), previous[part]
        fresh = (place == 0) | (other <= 0) | (text[place - 1] != text[np.maximum(other, 1) - 1])
        a, b = place[fresh & (other >= 0)], other[fresh & (other >= 0)]
        length, live = np.zeros(len(a), np.int64), np.arange(len(a))
        while len(live):  # the single last symbol ends every comparison
            live = live[text[a[live] + length[live]] == text[b[live] + length[live]]]
            length[live] += 1
        ends = np.where(fresh, place, 0)
        ends[fresh & (other >= 0)] += length
        ends[0] = max(ends[0], reach)
        ends = np.maximum.accumulate(ends)
        shared[part] = ends - place
        reach = ends[-1]
    return previous, shared
