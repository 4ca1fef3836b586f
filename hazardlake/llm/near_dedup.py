"""Near-duplicate detection with bottom-k sketches of word shingles.

One hash function orders all shingles; the k smallest of a text are its
sketch. Texts that retain the same value meet in that value's inverted list,
the sketch of their union estimates how alike they are, and the full shingle
sets decide.

No list is paired out. A text enters only the lists of its rarest values, as
many as a true partner cannot all miss. In a list of up to ``SHORT`` texts the
sketches choose the pairs worth checking; a longer list joins its texts into
one group. Such a group is first compared on wider sketches alone, and falls
apart where no two of them are alike enough, as with texts that only share a
common paragraph. What is left of the groups is compared on full sets,
block against block, and each comparison returns only links that join what was
still apart, so the output stays below the number of texts.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardlake.llm.components import components
from hazardlake.llm.tables import keep
from hazardlake.llm.textbytes import TEXT_SLICE, Words, flat, mix, shingles, slices

SKETCH = 32
WIDE = 128           # sketches that decide what a large group consists of
SHORT = 64
BLOCK = 128          # texts compared together on full sets
SKETCH_BLOCK = 1024  # and on sketches
STRIP = 128          # rows of a comparison judged at a time
MISS = 1e-6  # accepted chance that a true link escapes the sketches


def least_shared(size: int, threshold: float, sketch: int = SKETCH) -> int:
    """Values that two sketches share at least when the texts are alike enough.

    ``size`` counts the distinct shingles. A sketch that holds the whole of
    both sets is exact; else the count is binomial, and the result is passed
    with probability 1 - MISS.
    """
    if size <= sketch * threshold:
        return max(1, math.ceil(threshold * size - 1e-9))
    n, total, k = min(size, sketch), 0.0, 0
    while total <= MISS:
        total += math.comb(n, k) * threshold**k * (1 - threshold) ** (n - k)
        k += 1
    return max(1, k - 1)


def shingle_sets(docs: DataFrame, doc_id: str, text: str, words: int, sketch: int = SKETCH) -> DataFrame:
    """doc_id, n_shingles, two sums that stand for the whole set, and the sketch."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = Words()
        for batch in slices(batches, 1, TEXT_SLICE):
            hashes, _, _, first = finder.of(*flat(batch.column(1)))
            sizes, sums, others, sketches = [], [], [], []
            for low, high in zip(first[:-1], first[1:]):
                found = shingles(hashes[low:high], words)
                sizes.append(len(found))
                sums.append(found.sum(dtype=np.uint64))
                others.append(mix(found + np.uint64(1)).sum(dtype=np.uint64))
                sketches.append(found[:sketch].view(np.int64))
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(sizes, pa.int64()),
                pa.array(np.array(sums, np.uint64).view(np.int64)), pa.array(np.array(others, np.uint64).view(np.int64)),
                pa.array(sketches, pa.list_(pa.int64()))], names=["doc_id", "n_shingles", "sum1", "sum2", "sketch"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(doc_id, text).mapInArrow(run, f"doc_id {kind}, n_shingles long, sum1 long, sum2 long, sketch array<long>")


def candidate_links(sets: DataFrame, threshold: float) -> DataFrame:
    """(a, b) links whose groups hold every pair that may be alike enough.

    ``sets`` has one row per different shingle set: node, n_shingles, sketch.
    """
    shared = F.array(*[F.lit(least_shared(n, threshold)) for n in range(SKETCH + 1)])
    # Beyond the sketch's size the bound no longer changes with the set's.
    least = F.element_at(shared, F.least(F.col("n_shingles"), F.lit(SKETCH)).cast("int") + 1)
    entries = sets.select("node", F.size("sketch").alias("held"), least.alias("least"), F.explode("sketch").alias("value"))
    often = entries.groupBy("value").agg(F.count("*").alias("texts")).where("texts > 1")
    met = keep(entries.join(keep(often, "value_counts"), "value"), "met_values")
    # Values met nowhere else come first in the order; they take up places of
    # the prefix and need no list.
    ranked = met.groupBy("node").agg(F.first("held").alias("held"), F.first("least").alias("least"),
                                     F.sort_array(F.collect_list(F.struct("texts", "value"))).alias("values"))
    places = F.col("held") - F.col("least") + 1 - (F.col("held") - F.size("values"))
    lists = keep(ranked.where(places > 0).select("node", F.explode(F.slice("values", F.lit(1), F.greatest(places, F.lit(1)))).alias("v"))
                 .select("node", "v.value", "v.texts"), "inverted_lists")
    long = lists.where(F.col("texts") > SHORT)
    centre = keep(long.groupBy("value").agg(F.min("node").alias("centre")), "long_lists")
    stars = long.join(centre, "value").select(F.col("node").alias("a"), F.col("centre").alias("b"))

    short = lists.where(F.col("texts") <= SHORT).select("node", "value")
    sketched = keep(short.join(sets.select("node", "n_shingles", "sketch"), "node"), "short_lists")
    left = sketched.select(F.col("node").alias("a"), "value", F.col("n_shingles").alias("n"), F.col("sketch").alias("s"))
    right = sketched.select(F.col("node").alias("b"), "value", F.col("n_shingles").alias("m"), F.col("sketch").alias("t"))
    # The union's sketch: its smallest values, of which the shared ones count.
    overlap = F.size(F.array_intersect("s", "t"))
    fewest = F.element_at(shared, F.least("n", "m", F.lit(SKETCH)).cast("int") + 1)
    alike = ((F.col("a") < F.col("b")) & (F.least("n", "m") >= F.lit(threshold) * F.greatest("n", "m") - 1e-6) & (overlap >= fewest))
    pairs = left.join(right, "value").where(alike).select("a", "b")
    return stars.union(pairs)


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many values each two of the sets share."""
    sizes = np.array([len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # Only shared values can meet; columns go through in slices of bounded size.
    place = np.cumsum(count > 1) - 1
    rows = np.repeat(np.arange(len(sets)), sizes)
    use = count[column] > 1
    rows, column = rows[use], place[column[use]]
    both = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    rows, column = rows[order], column[order]
    width = max(256, (1 << 21) // len(sets))
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [low, low + width])
        held = np.zeros((len(sets), width), np.float32)
        held[rows[a:b], column[a:b] - low] = 1
        both += held @ held.T
    return both


def spanning(size: int, alike: Callable[[slice], np.ndarray], split: int | None) -> list[tuple[int, int]]:
    """Links between ``size`` items, less those inside what is already joined.

    ``alike`` tells for a strip of rows which items each is linked with, so no
    more than a strip is held at once. With ``split``, only rows before it are
    linked with columns from it on.
    """
    group = np.arange(size)
    found = []
    for low in range(0, size if split is None else split, STRIP):
        for a, row in enumerate(alike(slice(low, low + STRIP)), low):
            if split is not None and a >= split:
                break
            first = a + 1 if split is None else split
            others = first + np.flatnonzero(row[first:])
            for b in others[group[others] != group[a]]:
                if group[b] != group[a]:
                    group[group == group[b]] = group[a]
                    found.append((a, int(b)))
    return found


def joined(sets: list[np.ndarray], percent: int, split: int | None = None) -> list[tuple[int, int]]:
    """Links (positions in ``sets``) that join sets with 100 x intersection >= percent x union."""
    sizes = np.array([len(s) for s in sets])
    if len(sets) == 2:
        both = len(np.intersect1d(*sets, assume_unique=True))
        return [(0, 1)] if 100 * both >= percent * (sizes.sum() - both) else []
    shared = shared_counts(sets)

    def alike(rows: slice) -> np.ndarray:
        both = shared[rows].astype(np.int64)
        return 100 * both >= percent * (sizes[rows, None] + sizes - both)

    return spanning(len(sets), alike, split)


def fewest_shared(percent: int) -> np.ndarray:
    """Values that wide sketches share at least, by size of the larger set's sketch and the whole percent of it expected."""
    return np.array([[least_shared(n, p / 100, WIDE) if p >= percent else 0 for p in range(101)] for n in range(WIDE + 1)])


def sketch_links(found: list[tuple[int, np.ndarray]], percent: int, fewest: np.ndarray, split: int | None = None) -> list[tuple[int, int]]:
    """Links (positions in ``found``) between sets, given as size and wide sketch, that may be alike enough."""
    sizes = np.array([n for n, _ in found])
    shared = shared_counts([s for _, s in found])
    threshold = percent / 100

    def alike(rows: slice) -> np.ndarray:
        larger = np.maximum(sizes[rows, None], sizes)
        share = np.floor(100 * threshold / (1 + threshold) * (sizes[rows, None] + sizes) / larger + 1e-9).astype(int)
        return (shared[rows] >= fewest[np.minimum(larger, WIDE), np.minimum(share, 100)]) & (share >= percent)

    return spanning(len(found), alike, split)


def in_blocks(members: DataFrame, groups: DataFrame, block: int, content: str,
              read: Callable[[pa.RecordBatch], Iterator], link: Callable[[list, int | None], list[tuple[int, int]]]) -> DataFrame:
    """Links that ``link`` finds between the members (node, ``content``) of each group of ``groups`` (node, root).

    A group is dealt into blocks of about ``block`` members; each block meets
    itself and every other one of its group once. ``read`` turns a batch into
    what ``link`` compares, one item per row.
    """
    sized = groups.groupBy("root").agg(F.count("*").alias("texts"))
    blocks = F.ceil(F.col("texts") / block).cast("int")
    placed = keep(groups.join(keep(sized, "group_sizes"), "root").select(
        "node", "root", blocks.alias("blocks"), F.pmod(F.xxhash64("node"), blocks).cast("int").alias("own")), "group_blocks")
    meets = F.expr("transform(sequence(0, blocks - 1), other -> struct(least(own, other) as low, greatest(own, other) as high))")
    spread = (members.join(placed, "node").select("node", content, "root", "own", F.explode(meets).alias("at"))
              .select("node", content, "root", "own", "at.low", "at.high"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, nodes, owns, items = None, [], [], []

        def links():
            if len(items) > 1 and (key[1] == key[2] or len(set(owns)) == 2):
                found = link(items, None if key[1] == key[2] else owns.index(key[2]))
                if found:
                    a, b = zip(*found)
                    yield pa.RecordBatch.from_pydict({"a": pa.array([nodes[k] for k in a], pa.int64()), "b": pa.array([nodes[k] for k in b], pa.int64())})

        for batch in batches:
            for part, contents in read(batch):
                columns = [part.column(c).to_pylist() for c in ("root", "low", "high", "node", "own")]
                for root, low, high, node, own, item in zip(*columns, contents):
                    if (root, low, high) != key:
                        yield from links()
                        key, nodes, owns, items = (root, low, high), [], [], []
                    nodes.append(node)
                    owns.append(own)
                    items.append(item)
        yield from links()

    together = spread.repartition("root", "low", "high").sortWithinPartitions("root", "low", "high", "own", "node")
    return together.mapInArrow(compare, "a long, b long")


def supported_groups(docs: DataFrame, doc_id: str, text: str, words: int, percent: int, groups: DataFrame) -> DataFrame:
    """The groups (node, root), those of more than ``SHORT`` texts split where wide sketches hold nothing together."""
    fewest = fewest_shared(percent)

    def read(batch: pa.RecordBatch) -> Iterator:
        sketches = batch.column("found").field("sketch")
        values, ends = sketches.flatten().to_numpy(), sketches.offsets.to_numpy()
        yield batch, zip(batch.column("found").field("n_shingles").to_pylist(), np.split(values, ends[1:-1] - ends[0]))

    sized = keep(groups.groupBy("root").agg((F.count("*") > SHORT).alias("long")), "long_groups")
    marked = keep(groups.join(sized, "root"), "marked_groups")
    long = marked.where("long").select("node", "root")
    members = docs.select(F.col(doc_id).alias("node"), F.col(text).alias("text")).join(long, "node", "left_semi")
    wide = shingle_sets(members, "node", "text", words, WIDE).select(F.col("doc_id").alias("node"), F.struct("n_shingles", "sketch").alias("found"))
    links = in_blocks(keep(wide, "wide_sketches"), long, SKETCH_BLOCK, "found", read,
                      lambda found, split: sketch_links(found, percent, fewest, split))
    return marked.where("not long").select("node", "root").unionByName(components(links))


def confirmed_links(docs: DataFrame, doc_id: str, text: str, words: int, percent: int, groups: DataFrame) -> DataFrame:
    """Links between the texts of each group of ``groups`` (node, root), on full sets."""
    finder = []

    def read(batch: pa.RecordBatch) -> Iterator:
        if not finder:
            finder.append(Words())
        for part in slices([batch], "text", TEXT_SLICE):
            hashes, _, _, first = finder[0].of(*flat(part.column("text")))
            yield part, (shingles(hashes[low:high], words) for low, high in zip(first[:-1], first[1:]))

    members = docs.select(F.col(doc_id).alias("node"), F.col(text).alias("text"))
    return in_blocks(members, groups, BLOCK, "text", read, lambda sets, split: joined(sets, percent, split))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_shingles, component_id, kept.

    Texts are linked when their sets of ``words``-word shingles (words are runs
    without white space, A-Z lower-cased) have 100 x intersection >= percent x
    union. component_id is the smallest id reachable through links; kept marks
    the row that carries it. Texts without words are linked with nothing; rows
    that repeat an id count as one document, and a null id as none. Ids are
    integers; other columns are not read.
    """
    sets = keep(shingle_sets(docs, doc_id, text, words), "shingle_sets")
    same = ["n_shingles", "sum1", "sum2"]
    full = sets.where("n_shingles > 0 and doc_id is not null")
    different = keep(full.groupBy(*same).agg(F.min("doc_id").alias("node"), F.first("sketch").alias("sketch")), "different_sets")
    groups = components(candidate_links(different, percent / 100))
    groups = supported_groups(docs, doc_id, text, words, percent, groups)
    links = confirmed_links(docs, doc_id, text, words, percent, groups)
    joined_sets = keep(components(links), "joined_sets")
    labelled = different.join(joined_sets, "node", "left").select(*same, "node", F.coalesce("root", "node").alias("root"))
    lowest = keep(labelled.groupBy("root").agg(F.min("node").alias("component")), "components")
    by_set = keep(labelled.join(lowest, "root").select(*same, "component"), "component_of_set")
    component = F.when(F.col("n_shingles") > 0, F.col("component"))
    return (sets.drop("sketch").join(by_set, same, "left")
            .select("doc_id", "n_shingles", F.coalesce(component, "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def without_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document left of each group of near-duplicates."""
    found = near_duplicates(docs, doc_id, text, words, percent)
    dropped = found.groupBy(F.col("doc_id").alias("id")).agg(F.bool_or("kept").alias("kept")).where("not kept")
    dropped = keep(dropped, "near_dropped")
    return docs.join(dropped, docs[doc_id] == dropped["id"], "left_anti")
