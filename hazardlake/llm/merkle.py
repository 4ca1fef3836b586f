"""A hash tree over a corpus, with a proof for every document.

Each group of documents (a source, say) has its own tree, and the groups'
roots are the leaves of one tree above. Every node is labelled with the
interval of leaf ranks that it covers. All nodes of one level cover intervals
of the same width, so the ancestor that contains a leaf is found by the
interval's number, and the siblings are what is left of the parent's interval
without the own one.

Levels are handled ``BAND`` at a time: the intervals of a band's uppermost
level deal the nodes into buckets of at most 3**BAND, whatever the size of the
group. Going up, each bucket leaves one node; going down, each bucket gets the
siblings of all levels above it once and hands them to its nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hazardlake.llm.tables import keep

FAN = 3
BAND = 6
BUCKET = FAN**BAND


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def record_digest(*fields: Column) -> Column:
    """SHA-256 of a record: each field as byte count, colon and value, or ``-`` if null."""
    written = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(w).cast("string"), F.lit(":"), w), F.lit("-")) for w in written]), 256)


def ranked(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` with their rank in the group (from 0) and the group's size.

    Rows are sorted across the cluster; only row counts per partition are
    summed up, so a group of any size takes part in parallel.
    """
    placed = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    placed = keep(placed.withColumn("place", F.monotonically_increasing_id()).withColumn("part", F.spark_partition_id()), "sorted_nodes")
    counts = placed.groupBy(F.col(group).alias("g"), F.col("part").alias("p")).agg(F.min("place").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy("g")
    before = F.coalesce(F.sum("n").over(whole.orderBy("p").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    counts = keep(counts.select("g", "p", (before - F.col("first")).alias("shift"), F.sum("n").over(whole).alias("size")), "node_counts")
    return (placed.join(counts, placed[group].eqNullSafe(counts["g"]) & (placed["part"] == counts["p"]))
            .withColumn("rank", F.col("place") + F.col("shift")).drop("place", "part", "g", "p", "shift"))


def height(size: int) -> int:
    """Levels above ``size`` nodes until one remains, within one band."""
    levels = 0
    while levels < BAND and size > 1:
        size = -(-size // FAN)
        levels += 1
    return levels


def levels_of(digests: list[str], size: int) -> list[list[str]]:
    """The nodes of a bucket, level by level; ``size`` counts the nodes of the whole level."""
    levels = [digests]
    for _ in range(height(size)):
        below = levels[-1]
        levels.append([digest("".join(below[k:k + FAN])) for k in range(0, len(below), FAN)])
    return levels


def siblings(levels: list[list[str]], at: int) -> str:
    """For each level the digests left and right of the own one in its parent's interval."""
    steps = []
    for level in levels[:-1]:
        low = at - at % FAN
        steps.append("".join(level[low:at]) + "." + "".join(level[at + 1:low + FAN]))
        at //= FAN
    return " ".join(steps)


def folded(leaf: str, path: str) -> str:
    """The root that ``leaf`` leads to along the siblings of ``path``."""
    for step in path.split():
        left, right = step.split(".")
        leaf = digest(left + leaf + right)
    return leaf


def in_buckets(nodes: DataFrame, each: Callable[[list[dict]], Iterator[dict]], schema: str) -> DataFrame:
    """``each`` applied to the nodes of every bucket (columns tree, rank), in rank order; a row without rank comes first."""
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        done = []
        for _, bucket in groupby(rows, key=lambda r: (r["tree"], r["bucket"])):
            done.extend(each(list(bucket)))
            if len(done) >= BUCKET:
                yield pa.RecordBatch.from_pylist(done, arrow)
                done = []
        if done:
            yield pa.RecordBatch.from_pylist(done, arrow)

    return nodes.repartition("tree", "bucket").sortWithinPartitions("tree", "bucket", "rank").mapInArrow(run, schema)


def bucket_of(rank: str) -> Column:
    return F.floor(F.col(rank) / BUCKET)


def bands_up(nodes: DataFrame, name: str) -> tuple[list[DataFrame], DataFrame]:
    """The nodes (tree, rank, size, digest) at the foot of each band, and each tree's root (tree, digest)."""
    def top(bucket: list[dict]) -> Iterator[dict]:
        size = bucket[0]["size"]
        yield {"tree": bucket[0]["tree"], "rank": bucket[0]["bucket"], "size": -(-size // BUCKET),
               "digest": levels_of([r["digest"] for r in bucket], size)[-1][0]}

    kind = nodes.schema["tree"].dataType.simpleString()
    bands, largest = [], 2
    while largest > 1:
        bands.append(nodes)
        short = nodes.select("tree", "rank", "size", "digest", bucket_of("rank").alias("bucket"))
        nodes = keep(in_buckets(short, top, f"tree {kind}, rank long, size long, digest string"), name)
        largest = nodes.agg(F.max("size")).first()[0] or 1
    return bands, nodes.select("tree", "digest")


def with_above(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """The nodes of a band, and in front of each bucket a row with what ``above`` (tree, bucket, path, subroot) knows of it."""
    return nodes.withColumn("bucket", bucket_of("rank")).unionByName(above, allowMissingColumns=True)


def path_down(bucket: list[dict]) -> Iterator[dict]:
    head, nodes = bucket[0], bucket[1:]
    levels = levels_of([r["digest"] for r in nodes], nodes[0]["size"])
    for at, node in enumerate(nodes):
        yield {**node, "bucket": node["rank"], "path": f"{siblings(levels, at)} {head['path']}".strip(), "subroot": head["subroot"]}


def paths_down(bands: list[DataFrame], above: DataFrame) -> DataFrame:
    """``above`` for the lowest band, from that of the uppermost one."""
    kind = above.schema["tree"].dataType.simpleString()
    for nodes in reversed(bands[1:]):
        above = keep(in_buckets(with_above(nodes, above), path_down, f"tree {kind}, bucket long, path string, subroot string"), "paths")
    return above


def proofs(leaves: DataFrame, group: str = "source", order: str = "doc_id", leaf: str = "leaf", claimed: str = "claimed", paths: bool = False) -> DataFrame:
    """One row per row of ``leaves``: ``order``, leaf, subroot, root, proof_sha256, folded_root, verified.

    ``leaf`` and ``claimed`` hold hex SHA-256 digests. Leaves of a group ascend
    by ``order`` (nulls first, ties by ``leaf``, then ``claimed``); three
    consecutive nodes make one node above them, the last run of a level may be
    shorter, until one node is left: the subroot. Subroots ascend by ``group``
    (null first, bytewise) and make the root in the same way. proof_sha256 is
    the digest of all siblings on the way to the root. folded_root is what
    ``claimed`` leads to along them, verified whether that is the root. With
    ``paths`` a column ``path`` holds the siblings: a step per level, those
    left of the own node, a dot, and those right of it.

    Repeated rows are leaves of their own; a null ``group`` is a group. An
    empty table gives an empty result. Other columns are not read.
    """
    spark = leaves.sparkSession
    kind = leaves.schema[order].dataType.simpleString()
    named = leaves.select(F.col(group).alias("tree"), F.col(order).alias("id"), F.col(leaf).alias("digest"), F.col(claimed).alias("claimed"))
    bands, subroots = bands_up(keep(ranked(named, "tree", ["id", "digest", "claimed"]), "leaves"), "group_nodes")
    sources = keep(ranked(subroots.withColumn("all", F.lit(0)), "all", ["tree"]), "subroots")
    tops, roots = bands_up(sources.select(F.col("all").alias("tree"), "rank", "size", "digest", F.col("tree").alias("of")), "top_nodes")
    found = roots.first()
    root = found["digest"] if found else ""

    # Above the root there is nothing; each subroot then heads its group's uppermost bucket.
    start = spark.createDataFrame([(0, 0, "", "")], "tree int, bucket long, path string, subroot string")
    kind_of_group = named.schema["tree"].dataType.simpleString()

    def head_groups(bucket: list[dict]) -> Iterator[dict]:
        for node in path_down(bucket):
            yield {"tree": node["of"], "bucket": 0, "path": node["path"], "subroot": node["digest"]}

    above = paths_down(tops, start if found else start.limit(0))
    heads = keep(in_buckets(with_above(tops[0], above), head_groups, f"tree {kind_of_group}, bucket long, path string, subroot string"), "group_heads")

    def prove(bucket: list[dict]) -> Iterator[dict]:
        for node in path_down(bucket):
            reached = folded(node["claimed"], node["path"])
            yield {order: node["id"], "leaf": node["digest"], "subroot": node["subroot"], "root": root,
                   "proof_sha256": digest(node["path"].replace(".", "").replace(" ", "")), "folded_root": reached, "verified": reached == root,
                   **({"path": node["path"]} if paths else {})}

    return in_buckets(with_above(bands[0], paths_down(bands, heads)), prove,
                      f"`{order}` {kind}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
                      + (", path string" if paths else ""))
