"""Connected components of a link table, without collecting it anywhere."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardlake.llm.tables import keep


def components(links: DataFrame) -> DataFrame:
    """(node, root) for each node of ``links`` (columns a, b; any orientation).

    ``root`` is the same node for all nodes that links connect. Each pass
    renames every node to its first neighbour in an order that is shuffled
    anew, so chains and stars alike shrink by a constant share per pass; the
    renamings are chained at the end.
    """
    links = keep(links.where("a <> b").select("a", "b").distinct(), "links")
    renamed = []
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        order = lambda c: F.struct(F.xxhash64(F.lit(len(renamed)), c).alias("o"), F.col(c).alias("n"))
        first = both.groupBy("a").agg(F.min(order("b")).alias("m"))
        to = keep(first.select(F.col("a").alias("old"), F.least("m", order("a")).getField("n").alias("new")), "renamed")
        renamed.append(to)
        half = links.join(to, links["a"] == to["old"]).select(F.col("new").alias("a"), "b")
        links = keep(half.join(to, half["b"] == to["old"]).select("a", F.col("new").alias("b"))
                     .where("a <> b").distinct(), "links")
    if not renamed:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))

    def chained(earlier: DataFrame, later: DataFrame) -> DataFrame:
        later = later.select(F.col("old").alias("new"), F.col("new").alias("last"))
        return earlier.join(later, "new", "left").select("old", F.coalesce("last", "new").alias("new"))

    return reduce(chained, renamed).select(F.col("old").alias("node"), F.col("new").alias("root"))
